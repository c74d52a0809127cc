"""Merges of late files into growing tables, and builds of folders that grow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import golden
from tripcube.operators.cube import CUBE_KEY
from tripcube.operators.quality import StrictInputError, enforce_strict_inputs
from tripcube.plans import incremental, queries
from tripcube.plans.build import CubeBuild
from tripcube.session import new_work_dir


@pytest.fixture(scope="module")
def deliveries(spark):
    """The second report of the morning alone, then a later file with every report."""
    lines = golden.weather_lines(spark)
    late = lines.withColumns({
        "source_file": F.lit("weather/w2.txt"), "loaded_at": F.expr("loaded_at + INTERVAL 14 DAYS")
    })
    return lines.where("line_no = 2"), late


def test_hours_keep_their_row_when_late_weather_lands(spark, deliveries):
    table = incremental.MergedTable(spark, f"{new_work_dir(spark, 'test')}/hourly")
    first, late = deliveries
    for lines in (first, first.unionByName(late), late):
        hours = incremental.upsert_hourly_weather(table, lines)
    got = {(r.month, r.day, r.hour): (r.source_file[8:], r.line_no) for r in hours.collect()}
    # The last two reports fall into the hour that the end of daylight saving repeats: one key.
    assert hours.count() == 5
    assert got == {
        (1, 5, 8): ("w.txt", 2), (1, 5, 9): ("w2.txt", 3), (1, 5, 10): ("w2.txt", 4),
        (7, 4, 21): ("w2.txt", 6), (11, 1, 1): ("w2.txt", 7),
    }
    assert table.version() == 2


def test_trip_files_are_counted_once(spark):
    build = CubeBuild(spark, golden.trip_lines(spark), golden.weather_lines(spark))
    early = build.trip_lines.where("line_no < 3")
    late = build.trip_lines.where("line_no >= 3").withColumn("source_file", F.lit("trips/t2.csv"))
    table = incremental.MergedTable(spark, f"{new_work_dir(spark, 'test')}/cube")
    for lines in (early, early.unionByName(late), late):
        cube = incremental.merge_files_into_cube(table, lines, build.hourly, build.hourly_rows, build.grid)
    assert {tuple(r[c] for c in CUBE_KEY): r.n for r in cube.collect()} == golden.EXPECTED_CUBE


def test_waiting_trips_are_enriched_once_their_hour_has_weather(spark, deliveries):
    first, late = deliveries
    path = new_work_dir(spark, "test")
    before = CubeBuild(spark, golden.trip_lines(spark), first).hourly
    after = CubeBuild(spark, golden.trip_lines(spark), late).hourly
    assert incremental.write_enriched_table(golden.trip_lines(spark), before, 1, path).count() == 3
    incremental.backfill_enriched(spark, path, after)
    rows = incremental.backfill_enriched(spark, path, after).collect()
    assert sorted(r.line_no for r in rows) == [1, 2, 3, 4, 7, 8, 9]
    assert {r.obs_source_file for r in rows if r.hour == 8} == {"weather/w.txt"}


def test_answers_follow_a_folder_that_grows(spark):
    folder = new_work_dir(spark, "test")
    golden.weather_lines(spark).write.parquet(f"{folder}/weather_lines.parquet")
    golden.trip_lines(spark).write.parquet(f"{folder}/trip_lines.parquet")
    rejected = queries.quarantine_trip_lines(spark, folder)
    n_clean, n_rejected = queries.clean_trip_points(spark, folder).count(), rejected.count()
    more = golden.trip_lines(spark).withColumn("source_file", F.lit("trips/t2.csv"))
    more.write.mode("append").parquet(f"{folder}/trip_lines.parquet")
    assert queries.clean_trip_points(spark, folder).count() == 2 * n_clean
    assert queries.quarantine_trip_lines(spark, folder).count() == 2 * n_rejected
    assert rejected.count() == n_rejected


def test_strict_inputs_fail_after_the_report(spark):
    report = f"{new_work_dir(spark, 'test')}/report"
    bad = spark.createDataFrame([("trip_lines", "trips/t.csv", 3, "short")], "table_name string, source_file string, line_no long, problem string")
    with pytest.raises(StrictInputError):
        enforce_strict_inputs(bad, report)
    assert spark.read.parquet(report).count() == 1
    assert enforce_strict_inputs(bad.where("false"), report + "-none").count() == 0


def test_merges_into_tables_without_rows(spark):
    """A load whose files are all late, and one without any line."""
    build = CubeBuild(spark, golden.trip_lines(spark), golden.weather_lines(spark))
    none = build.trip_lines.where("false")
    table = incremental.MergedTable(spark, f"{new_work_dir(spark, 'test')}/cube")
    merge = lambda lines: incremental.merge_files_into_cube(table, lines, build.hourly, build.hourly_rows, build.grid)
    assert merge(none).count() == 0
    assert {tuple(r[c] for c in CUBE_KEY): r.n for r in merge(build.trip_lines).collect()} == golden.EXPECTED_CUBE
    folder = new_work_dir(spark, "test")
    none.write.parquet(f"{folder}/trip_lines.parquet")
    golden.weather_lines(spark).where("false").write.parquet(f"{folder}/weather_lines.parquet")
    for job in (incremental.hourly_weather_by_delivery, incremental.cube_by_file_merges, incremental.enriched_with_backfill):
        assert job(spark, folder).count() == 0
