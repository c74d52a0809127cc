"""Streams over small landed files built by the test: restart safety and batch equality."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import golden
from tripcube.operators.cube import CUBE_COLUMNS, CUBE_KEY
from tripcube.plans.build import CubeBuild
from tripcube.streaming import selections as sel_stream
from tripcube.streaming import trips as trip_stream


def _land(df, folder, name, mtime):
    """Writes one landed file (a single Parquet file) with a chosen modification time."""
    staging = tempfile.mkdtemp(prefix="tripcube-stage-")
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    dest = os.path.join(folder, name)
    os.rename(os.path.join(staging, part), dest)
    os.utime(dest, (mtime, mtime))


@pytest.fixture(scope="module")
def build(spark):
    return CubeBuild(spark, golden.trip_lines(spark), golden.weather_lines(spark))


def test_trip_streams_survive_a_restart(spark, build):
    lines = golden.trip_lines(spark)
    first = lines.where(F.col("line_no") < 5)
    second = lines.where(F.col("line_no") >= 5).withColumn("source_file", F.lit("trips/t2.csv"))
    work = tempfile.mkdtemp(prefix="tripcube-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    grid = build.grid

    def run_all():
        stream = trip_stream.landed_file_stream(spark, landing, lines.schema)
        trip_stream.enrich_trip_stream(
            stream, build.hourly, build.hourly_rows, f"{work}/enriched", f"{work}/ck-enriched"
        ).awaitTermination()
        stream = trip_stream.landed_file_stream(spark, landing, lines.schema)
        trip_stream.cube_count_stream(
            stream, build.hourly, build.hourly_rows, grid, f"{work}/cube", f"{work}/ck-cube"
        ).awaitTermination()

    _land(first, landing, "00001.parquet", 1_600_000_001)
    run_all()
    run_all()  # a restart with nothing new adds nothing
    _land(second, landing, "00002.parquet", 1_600_000_002)
    run_all()

    both = first.unionByName(second)
    batch = CubeBuild(spark, both, golden.weather_lines(spark))
    got = spark.read.parquet(f"{work}/enriched")
    want = batch.enriched
    assert got.count() == want.count() == 7
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    cube = trip_stream.read_counts(spark, f"{work}/cube", list(CUBE_KEY)).select(*CUBE_COLUMNS)
    want_cube = {tuple(r[c] for c in CUBE_KEY): r.n for r in batch.cube.collect()}
    assert {tuple(r[c] for c in CUBE_KEY): r.n for r in cube.collect()} == want_cube


def test_selection_log_deduplicated_across_files(spark, build):
    schema = ("selection_id bigint, session_id bigint, panel int, requested_at timestamp_ntz, "
              "endpoint string, months array<int>, weekdays array<int>, hour_bands array<int>, "
              "weathers array<string>, temp_bands array<int>")
    t = dt.datetime(2016, 2, 1, 10, 0)
    row = (1, 1, 1, t, "dropoff", [1], [], None, [" RAIN"], [])
    day1 = spark.createDataFrame([row, row, (2, 1, 2, t, None, [], [], [], [], [])], schema)
    day2 = spark.createDataFrame([row, (3, 2, 1, t + dt.timedelta(hours=3), "pickup", [], [], [], [], [])], schema)
    work = tempfile.mkdtemp(prefix="tripcube-log-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)

    def run():
        stream = trip_stream.landed_file_stream(spark, landing, day1.schema, files_per_batch=1)
        sel_stream.dedupe_selection_stream(stream, f"{work}/log", f"{work}/ck-log").awaitTermination()
        stream = trip_stream.landed_file_stream(spark, landing, day1.schema, files_per_batch=1)
        sel_stream.selection_total_stream(
            stream, build.slices, build.domains, f"{work}/totals", f"{work}/ck-totals"
        ).awaitTermination()

    _land(day1, landing, "00001.parquet", 1_600_000_001)
    run()
    _land(day2, landing, "00002.parquet", 1_600_000_002)
    run()
    # An entry that lands a week late, beside a repetition of an old one.
    late = (4, 2, 1, t - dt.timedelta(days=7), "pickup", [], [], [], [], [])
    _land(spark.createDataFrame([late, row], schema), landing, "00003.parquet", 1_600_000_003)
    run()
    log = spark.read.parquet(f"{work}/log")
    assert sorted(r.selection_id for r in log.collect()) == [1, 2, 3, 4]
    totals = {r.selection_id: r.total for r in spark.read.parquet(f"{work}/totals").collect()}
    assert totals == {1: 2, 2: 10, 3: 5, 4: 5}
