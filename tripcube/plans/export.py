"""File exports of a build: enriched-trip CSV part files and the dashboard's cube document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube.functions.calendar import KEY, key_timestamp
from tripcube.functions.parsing import whitespace_tokens
from tripcube.operators.cube import nest_heatmaps, unnest_heatmaps
from tripcube.plans.build import CubeBuild, build_for
from tripcube.session import maybe_broadcast
from tripcube.sources.cube_document import read_cube_document, write_cube_document
from tripcube.sources.enriched_csv import enriched_line, read_enriched_csv, write_enriched_csv
from tripcube.sources.trips import exact_timestamp, is_data_line, with_trip_fields


def enriched_lines(build: CubeBuild) -> DataFrame:
    """One 56-field text line per enriched trip: key, trip fields and observation tokens as landed.

    The kept observation of each hour is looked up once in the (small) weather lines, and the
    hour table with its tokens is broadcast to the trip scan when its row count allows.
    """
    trips = with_trip_fields(build.trip_lines.where(is_data_line(F.col("line"))))
    # The hour is cut from the pickup text itself (cheap, and cheap to re-derive in the join
    # filters Catalyst infers); the full field array is only built for the output line.
    pickup = F.when(F.instr("line", ",") > 0, F.substring_index(F.substring_index("line", ",", 2), ",", -1))
    pickup_hour = F.when(
        exact_timestamp(pickup).isNotNull(),
        F.concat(F.substring(pickup, 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz"),
    )
    keyed = trips.select("_fields", pickup_hour.alias("_hour")).where(F.col("_hour").isNotNull())
    kept = build.hourly.select(
        key_timestamp(F.col("year"), F.col("month"), F.col("day"), F.col("hour")).alias("_hour"),
        *KEY, "source_file", "line_no",
    )
    tokens = build.weather_lines.select(
        "source_file", "line_no", whitespace_tokens(F.col("line")).alias("tokens")
    ).dropDuplicates(["source_file", "line_no"])
    kept_tokens = kept.join(tokens, ["source_file", "line_no"], "inner").select("_hour", *KEY, "tokens")
    joined = keyed.join(maybe_broadcast(kept_tokens, build.hourly_rows), "_hour", "inner")
    return joined.select(enriched_line(F.col("_fields"), F.col("tokens")).alias("value"))


def write_enriched(build: CubeBuild, path: str | None = None) -> str:
    path = path or build.new_path("enriched_csv")
    write_enriched_csv(enriched_lines(build), path)
    return path


def enrich_trips_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the enriched part files and returns the enriched trips as a table."""
    build = build_for(spark, folder)
    write_enriched(build)
    return build.enriched


def enriched_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the enriched part files and reads every line back by position."""
    build = build_for(spark, folder)
    return read_enriched_csv(spark, write_enriched(build, build.new_path("enriched_roundtrip")))


def write_document(build: CubeBuild, path: str | None = None) -> str:
    path = path or build.new_path("cube_document")
    write_cube_document(nest_heatmaps(build.cube), build.cell_grid, path)
    return path


def export_cube_document(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the cube document and returns its slices as read back from the written files."""
    build = build_for(spark, folder)
    slices, _ = read_cube_document(spark, write_document(build))
    return slices


def load_cube_document(spark: SparkSession, folder: str) -> DataFrame:
    """Reads a written cube document back into the long cube table."""
    build = build_for(spark, folder)
    slices, _ = read_cube_document(spark, write_document(build, build.new_path("cube_document_load")))
    return unnest_heatmaps(slices)


def load_cube_document_grid(spark: SparkSession, path: str) -> DataFrame:
    """The one-row grid table of a written cube document."""
    return read_cube_document(spark, path)[1]
