"""Streams over a folder of landed tables: each call starts a new output and checkpoint, takes in every
file that has landed, and returns the table it has written.

To keep a table current, call the stream itself (``streaming.trips``, ``streaming.selections``) with
folders of your own: its checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcube.operators.cube import CUBE_COLUMNS, CUBE_KEY
from tripcube.operators.trips import ENRICHED_COLUMNS
from tripcube.plans.build import build_for
from tripcube.session import new_work_dir
from tripcube.sources import landed
from tripcube.streaming import rollups, selections, trips

FILES_PER_BATCH = 1000


def landed_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The files of a landed table as a stream."""
    schema = landed.read_table(spark, folder, name).schema
    # In braces the path is a pattern, which may name one file as well as a folder of files.
    return trips.landed_file_stream(spark, f"{folder.rstrip('/')}/{{{name}.parquet}}", schema, FILES_PER_BATCH)


def stream_enrich_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with the observation of their pickup hour, appended as trip files land."""
    build, out = build_for(spark, folder), new_work_dir(spark, "stream-enriched")
    lines = landed_stream(spark, folder, landed.TRIP_LINES)
    trips.enrich_trip_stream(
        lines, build.hourly, build.hourly_rows, f"{out}/table", f"{out}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{out}/table").select(*ENRICHED_COLUMNS)


def stream_cube_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed-grid cube, kept up to date as trip files land."""
    build, out = build_for(spark, folder), new_work_dir(spark, "stream-cube")
    lines = landed_stream(spark, folder, landed.TRIP_LINES)
    trips.cube_count_stream(
        lines, build.hourly, build.hourly_rows, build.fixed_grid(), f"{out}/table", f"{out}/checkpoint"
    ).awaitTermination()
    return trips.read_counts(spark, f"{out}/table", list(CUBE_KEY)).select(*CUBE_COLUMNS)


def stream_dashboard_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """The heatmap of every single-filter question, kept ready as trip files land."""
    build, out = build_for(spark, folder), new_work_dir(spark, "stream-rollups")
    lines = landed_stream(spark, folder, landed.TRIP_LINES)
    rollups.rollup_stream(
        lines, build.hourly, build.hourly_rows, build.fixed_grid(), f"{out}/table", f"{out}/checkpoint"
    ).awaitTermination()
    return rollups.read_heatmaps(spark, f"{out}/table")


def stream_hourly_pickup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per local pickup hour, late ones counted in their own hour."""
    out = new_work_dir(spark, "stream-pickup-hours")
    lines = landed_stream(spark, folder, landed.TRIP_LINES)
    trips.hourly_pickup_count_stream(lines, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return trips.read_counts(spark, f"{out}/table", ["pickup_hour"], "n_trips")


def dedupe_selection_log(spark: SparkSession, folder: str) -> DataFrame:
    """The selection log with each request once."""
    out = new_work_dir(spark, "stream-selection-log")
    log = landed_stream(spark, folder, landed.SELECTIONS)
    selections.dedupe_selection_stream(log, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/table").select(*selections.SELECTION_COLUMNS)


def stream_selection_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged request answered once with its trip total."""
    build, out = build_for(spark, folder), new_work_dir(spark, "stream-selection-totals")
    log = landed_stream(spark, folder, landed.SELECTIONS)
    selections.selection_total_stream(
        log, build.slices, build.domains, f"{out}/table", f"{out}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{out}/table").select("selection_id", "total", "total_text", "n_slices")
