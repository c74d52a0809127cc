"""Map tables against plain Python: tiles, hotspots, points of a rectangle and streamed heatmaps."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import golden
from tripcube.config import STUDY_BOX, Box
from tripcube.operators import point_store, tiles, weather_hotspots
from tripcube.operators.cube import clamp_cells
from tripcube.plans import queries
from tripcube.plans.build import CubeBuild, build_for
from tripcube.session import new_work_dir
from tripcube.streaming import rollups


@pytest.fixture(scope="module")
def build(spark, sf001):
    return build_for(spark, sf001)


def ends(trips):
    for t in trips:
        yield t, "pickup", t.pickup_lat, t.pickup_lon
        yield t, "dropoff", t.dropoff_lat, t.dropoff_lon


def test_every_zoom_level_counts_all_points(spark, build):
    path = new_work_dir(spark, "test")
    got = {tuple(r)[:5]: r.weight for r in tiles.write_tiles(build.clean, path).collect()}
    want = Counter()
    for t, end, lat, lon in ends(build.clean_trips.collect()):
        for zoom in range(10, 19):
            x = math.floor((lon + 180) / 360 * 2**zoom)
            y = math.floor((1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2 * 2**zoom)
            want[zoom, x, y, end, t.weather] += 1
    assert got == want
    one = spark.read.parquet(path).where("zoom = 12")
    assert all("/zoom=12/" in f for f in one.select(F.col("_metadata.file_path")).distinct().toPandas()["file_path"])


def test_poisson_tail():
    counts, means = np.array([0, 1, 3, 40, 5, 2, 900, 1100, 300]), np.array([2.0, 2.0, 0.5, 3.0, 5.0, 0.0, 1000.0, 1000.0, 1e-3])
    for count, mean, got in zip(counts, means, weather_hotspots.poisson_tail(counts, means)):
        term = lambda k: math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else float(k == 0)
        assert math.isclose(got, 1.0 if count == 0 else math.fsum(term(k) for k in range(count, count + 3000)), rel_tol=1e-9, abs_tol=1e-300)


def test_hotspots_against_plain_counts(spark, sf001, build):
    grid = build.fixed_grid()
    place = lambda v, low, size, n: min(math.floor((v - low) / size), n - 1)
    trips = build.clean_trips.collect()
    share, slots, counts, expected = Counter(), Counter(), defaultdict(Counter), defaultdict(Counter)
    for t in trips:
        share[t.month, t.hour_band, t.weather] += 1
        slots[t.month, t.hour_band] += 1
    classes = {t.weather for t in trips}
    for t, end, lat, lon in ends(trips):
        at = (end, place(lat, grid.min_latitude, grid.size_bin_latitude, grid.nbins_latitude),
              place(lon, grid.min_longitude, grid.size_bin_longitude, grid.nbins_longitude))
        counts[at][t.weather] += 1
        for w in classes:
            expected[at][w] += share[t.month, t.hour_band, w] / slots[t.month, t.hour_band]
    rows = queries.weather_hotspots(spark, sf001).collect()
    assert len(rows) == len(counts) * len(classes)
    for r in rows:
        block = [(r.endpoint, r.bin_lat + i, r.bin_lon + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        block = [b for b in block if b in counts]
        assert (r.n_points, r.n_weather) == (sum(counts[b].total() for b in block), sum(counts[b][r.weather] for b in block))
        assert math.isclose(r.expected, sum(expected[b][r.weather] for b in block), rel_tol=1e-9, abs_tol=1e-12)
    values = sorted(r.p_value for r in rows)
    k = max((i for i, p in enumerate(values, 1) if p <= 0.05 * i / len(values)), default=0)
    assert all(r.significant == (k > 0 and r.p_value <= values[k - 1]) for r in rows)


def test_weather_without_effect_gives_no_hotspots(spark, build):
    """Made up: one busy grid, with the weather dealt out at random, and then all rain moved to one cell."""
    rng = random.Random(3)
    deal = [(1, 0, 0, "Rain" if rng.random() < 0.2 else "NoPrecipitation", 3, end, rng.randrange(30), rng.randrange(30), 1)
            for _ in range(20_000) for end in ("pickup", "dropoff")]
    schema = "month int, weekday int, hour_band int, weather string, temp_band int, endpoint string, bin_lat long, bin_lon long, n long"
    cube = spark.createDataFrame(deal, schema)
    found = weather_hotspots.weather_hotspots(cube, build.fixed_grid(), new_work_dir(spark, "test"))
    assert found.where("significant").count() <= 2
    moved = cube.withColumn("bin_lat", F.when(F.col("weather") == "Rain", 5).otherwise(F.col("bin_lat")))
    found = weather_hotspots.weather_hotspots(moved, build.fixed_grid(), new_work_dir(spark, "test"))
    assert {r.bin_lat for r in found.where("significant AND weather = 'Rain'").collect()} == {4, 5, 6}


def test_a_small_rectangle_reads_few_files(spark, build):
    path = new_work_dir(spark, "test")
    point_store.write_points(build.clean_trips, build.n_clean, path)
    trips = build.clean_trips.collect()
    stored = spark.read.parquet(f"{path}/index").count()
    assert stored >= 16
    for box, most in ((queries.MAP_VIEW, stored // 3), (STUDY_BOX, stored), (Box(10.0, 11.0, 0.0, 1.0), 0)):
        inside = {(t.source_file, t.line_no, end) for t, end, lat, lon in ends(trips)
                  if box.min_latitude <= lat <= box.max_latitude and box.min_longitude <= lon <= box.max_longitude}
        got = point_store.points_in(spark, path, box).collect()
        assert {(r.source_file, r.line_no, r.endpoint) for r in got} == inside and len(got) == len(inside)
        assert len(point_store.files_in(spark, path, box)) <= most


def test_streamed_heatmaps_survive_restarts_and_replays(spark):
    """Two trip files in two runs, with the last batch written again, as after a stop before its commit."""
    build = CubeBuild(spark, golden.trip_lines(spark), golden.weather_lines(spark))
    work = new_work_dir(spark, "test")
    landing, args = f"{work}/landing", (build.hourly, build.hourly_rows, build.fixed_grid(), f"{work}/table", f"{work}/checkpoint")
    for part in ("line_no < 3", "line_no >= 3"):
        build.trip_lines.where(part).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(build.trip_lines.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        rollups.rollup_stream(stream, *args).awaitTermination()
    want = rollups.single_filter_heatmaps(clamp_cells(build.fixed_grid_cube, build.fixed_grid())).select(*rollups.ROLLUP_COLUMNS)
    assert sorted(map(tuple, rollups.read_heatmaps(spark, f"{work}/table").collect())) == sorted(map(tuple, want.collect()))
    last = spark.read.parquet(f"{work}/table/touched").agg(F.max("batch")).first()[0]
    late = CubeBuild(spark, build.trip_lines.where("line_no >= 3"), golden.weather_lines(spark))
    counts = rollups.single_filter_heatmaps(clamp_cells(late.fixed_grid_cube, build.fixed_grid()))
    rollups.merge_batch(counts, f"{work}/table", last)
    assert sorted(map(tuple, rollups.read_heatmaps(spark, f"{work}/table").collect())) == sorted(map(tuple, want.collect()))
    # The second file has no trip in rain: the heatmaps of rain stay where the first batch left them.
    touched = spark.read.parquet(f"{work}/table/touched").where("value = 'Rain'").select("batch").distinct().collect()
    assert len(touched) == 1
