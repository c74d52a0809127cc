"""Loads that once went wrong: stray line ends, header lines with a time, no clean trip at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import golden
from tripcube.functions.parsing import decimal_text, exact_timestamp, integer_text
from tripcube.plans import export, queries
from tripcube.plans.build import CubeBuild
from tripcube.session import new_work_dir
from tripcube.sources.enriched_csv import read_enriched_fields, write_enriched_csv

# Made up: a header line whose fields would pass for a trip.
TIMED_HEADER = golden.TRIPS[0].replace("1,", "VendorID,", 1)

# Answers from a cube without cells.
EMPTY_ANSWERS = (
    "selection_heatmaps", "selection_heatmaps_wrapped", "selection_facets", "compare_panels", "selection_net_flow",
    "selection_cell_shares", "selection_top_cells", "smooth_selection_heatmaps", "sampled_heatmap_estimate",
    "od_cell_flows", "top_cells_by_month", "wet_dry_cell_shift", "approx_heavy_cells",
    "approx_distinct_cells_per_slice", "hotspot_regions", "rain_dropoff_heatmap", "cube_grid",
)


def test_line_ends_are_no_part_of_a_value(spark):
    rows = spark.createDataFrame([("5\n", "6.8\r", "2015-01-05 08:05:00\n")], "i string, d string, t string")
    assert rows.select(integer_text(F.col("i")), decimal_text(F.col("d")), exact_timestamp(F.col("t"))).first() == (None,) * 3


def test_header_with_a_time_is_no_trip(spark):
    trips = golden.trip_lines(spark)
    timed = trips.limit(1).withColumn("line", F.lit(TIMED_HEADER)).withColumn("line_no", F.lit(99).cast("bigint"))
    count = lambda lines: CubeBuild(spark, lines, golden.weather_lines(spark)).enriched.count()
    assert count(trips.unionByName(timed)) == count(trips)


def test_carriage_return_stays_in_its_enriched_line(spark):
    path = f"{new_work_dir(spark, 'enriched')}/lines"
    write_enriched_csv(spark.createDataFrame([("1,2\r",), ("3,4\r",)], "value string"), path)
    assert read_enriched_fields(spark, path).count() == 2


@pytest.fixture(scope="module")
def no_clean_trips(spark, sf001):
    """A load whose trips all miss the study box."""
    folder = new_work_dir(spark, "no-clean-trips")
    outside = golden.trip_lines(spark).withColumn("line", F.regexp_replace("line", "-7[34][.]", "-70."))
    outside.write.parquet(f"{folder}/trip_lines.parquet")
    golden.weather_lines(spark).write.parquet(f"{folder}/weather_lines.parquet")
    spark.read.parquet(f"{sf001}/selections.parquet").write.parquet(f"{folder}/selections.parquet")
    return folder


@pytest.mark.parametrize("name", EMPTY_ANSWERS)
def test_no_clean_trips_give_empty_answers(spark, no_clean_trips, name):
    assert getattr(queries, name)(spark, no_clean_trips).count() == 0


def test_no_clean_trips_still_export_and_audit(spark, no_clean_trips):
    assert queries.cube_consistency_audit(spark, no_clean_trips).count() == 1
    export.export_cube_document(spark, no_clean_trips).collect()
    assert export.load_cube_document(spark, no_clean_trips).count() == 0


