"""Plan shape: broadcast weather join, no trip shuffle before the cube, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests import golden
from tripcube.operators.cube import CUBE_KEY
from tripcube.operators.trips import classify_trip_lines
from tripcube.plans import queries as jobs
from tripcube.plans.build import CubeBuild, build_for


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_trip_classification_broadcasts_weather_and_never_shuffles_trips(spark, sf001):
    build = build_for(spark, sf001)
    plan = _plan(classify_trip_lines(build.trip_lines, build.hourly, build.hourly_rows))
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"(?<!Broadcast)Exchange", plan)


@pytest.mark.parametrize("name", [
    "parse_trip_lines", "clean_trip_points", "rain_dropoff_heatmap", "selection_heatmaps",
    "selection_totals", "selection_facets", "compare_panels", "quarantine_trip_lines",
    "od_cell_flows", "hourly_trip_weather_series",
])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("tz, partitions", [("Asia/Tokyo", "3"), ("America/Los_Angeles", "17")])
def test_cube_independent_of_session_zone_and_partitions(spark, tz, partitions):
    spark.conf.set("spark.sql.session.timeZone", tz)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        build = CubeBuild(spark, golden.trip_lines(spark), golden.weather_lines(spark))
        got = {tuple(r[c] for c in CUBE_KEY): r.n for r in build.cube.collect()}
        assert got == golden.EXPECTED_CUBE
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
