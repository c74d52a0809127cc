from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import golden
from tripcube.operators import selection as sel_ops
from tripcube.operators.cube import CUBE_KEY, nest_heatmaps, unnest_heatmaps
from tripcube.plans.build import CubeBuild


@pytest.fixture(scope="module")
def build(spark):
    return CubeBuild(spark, golden.trip_lines(spark), golden.weather_lines(spark))


def test_hourly_weather_keeps_first_per_local_hour(build):
    got = {(r.year, r.month, r.day, r.hour): r.line_no for r in build.hourly.collect()}
    # o1 (Jan 5, 8), o3 (9), o4 (10), o6 (Jul 4, 21), o7 (Nov 1, 1); line 0 is the header
    assert got == {(2015, 1, 5, 8): 1, (2015, 1, 5, 9): 3, (2015, 1, 5, 10): 4,
                   (2015, 7, 4, 21): 6, (2015, 11, 1, 1): 7}


def test_enriched_and_clean_counts(build):
    assert build.enriched.count() == 7
    assert build.clean.count() == 5
    assert build.n_clean == 5


def test_grid_is_sized_from_clean_trips_only(build):
    g = build.grid
    assert (g.min_latitude, g.min_longitude) == (40.75, -74.0)
    assert (g.nbins_latitude, g.nbins_longitude) == (4, 4)
    assert g.size_bin_latitude == 1 / 1024 and g.size_bin_longitude == 1 / 1024


def test_cube_matches_hand_worked_counts(build):
    got = {tuple(r[c] for c in CUBE_KEY): r.n for r in build.cube.collect()}
    assert got == golden.EXPECTED_CUBE


def _cells(df, weight="weight"):
    return {(r.bin_lat, r.bin_lon): r[weight] for r in df.collect()}


def test_dropoff_heatmap_clamped_and_wrapped(build):
    clamp = sel_ops.query_heatmap(build.cube, build.grid, {"endpoint": "dropoff"})
    assert _cells(clamp) == {(0, 0): 1, (1, 2): 2, (1, 3): 1, (3, 3): 1}
    wrap = sel_ops.query_heatmap(build.cube, build.grid, {"endpoint": "dropoff"}, placement="wrap")
    assert _cells(wrap) == {(0, 0): 1, (1, 2): 2, (2, 0): 1}
    total = sel_ops.selected_total(build.cube, {"endpoint": "dropoff"}).first()
    assert (total.total, total.total_text) == (5, "5")


def test_cell_centre(build):
    row = sel_ops.query_heatmap(build.cube, build.grid, {"endpoint": "dropoff"}).where(
        (F.col("bin_lat") == 0) & (F.col("bin_lon") == 0)
    ).first()
    assert (row.latitude, row.longitude) == (40.75048828125, -73.99951171875)


def test_empty_selection_result(build):
    assert sel_ops.query_heatmap(build.cube, build.grid, {"month": 2}).count() == 0
    assert sel_ops.selected_total(build.cube, {"month": 2}).first().total == 0


def _selections(spark, rows):
    schema = ("selection_id bigint, session_id bigint, panel int, requested_at timestamp_ntz, "
              "endpoint string, months array<int>, weekdays array<int>, hour_bands array<int>, "
              "weathers array<string>, temp_bands array<int>")
    return spark.createDataFrame(rows, schema)


def test_facets_for_month_one_dropoffs(spark, build):
    import datetime as dt

    t = dt.datetime(2016, 2, 1)
    sels = _selections(spark, [(1, 1, 1, t, "dropoff", [1], [], None, [], [])])
    facets = sel_ops.selection_facets(sels, build.slices, build.domains)
    got = {(r.dimension, r.value): (r.n_slices, r.n_points) for r in facets.collect()}
    assert got[("month", "1")] == (2, 3)
    assert got[("month", "7")] == (1, 1)
    assert got[("month", "11")] == (1, 1)
    assert got[("weather", "Rain")] == (1, 2)
    assert got[("weather", "NoPrecipitation")] == (1, 1)
    assert got[("weather", "Drizzle")] == (0, 0)
    assert got[("weather", "ShoweryPrecipitation")] == (0, 0)
    assert got[("endpoint", "pickup")] == (2, 3)
    assert got[("endpoint", "dropoff")] == (2, 3)


def test_compare_and_smooth(spark, build):
    import datetime as dt

    t = dt.datetime(2016, 2, 1)
    later = dt.datetime(2016, 2, 2)
    # Weather names in odd case and padding on purpose, plus a repeated row and a stale request.
    sels = _selections(spark, [
        (1, 9, 1, t, "pickup", [], [], [], ["Rain"], []),
        (2, 9, 2, t, "dropoff", [], [], [], [" rain "], []),
        (2, 9, 2, t, "dropoff", [], [], [], [" rain "], []),
        (3, 9, 1, later, "pickup", [], [], [], ["RAIN"], []),
    ])
    cmp_ = sel_ops.compare_panels(sels, build.rollups, build.domains, build.grid)
    got = {(r.bin_lat, r.bin_lon): (r.weight_left, r.weight_right, r.left_selection_id)
           for r in cmp_.collect()}
    assert got == {(0, 0): (2, 0, 3), (1, 2): (0, 2, 3)}

    heat = sel_ops.selection_heatmaps(sels, build.rollups, build.domains, build.grid).where("selection_id = 2")
    smooth = _cells(sel_ops.smooth_heatmaps(heat, 1), "smoothed")
    assert smooth[(1, 2)] == 0.5  # weight 2 times the centre share 4/16
    assert smooth[(0, 2)] == 0.25 and smooth[(1, 1)] == 0.25
    assert smooth[(0, 1)] == 0.125 and smooth[(2, 3)] == 0.125
    assert sum(smooth.values()) == 2.0


def test_nest_then_unnest_gives_back_the_cube(build):
    back = unnest_heatmaps(nest_heatmaps(build.cube))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, build.cube.collect()))
