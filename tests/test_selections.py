"""Selection jobs against a brute-force evaluation over the sf0.01 cube."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, spark_rows
from tripcube.config import DIMENSIONS, ENDPOINTS
from tripcube.operators import selection as sel_ops
from tripcube.operators.cube import clamp_cells, wrap_cells
from tripcube.plans import queries as jobs
from tripcube.plans.build import build_for
from tripcube.sources import landed


@pytest.fixture(scope="module")
def setup(spark, sf001):
    build = build_for(spark, sf001)
    return build, landed.selections(spark, sf001)


def brute_force_cells(sels, build, placement, ignore_endpoint=False):
    """Every (selection, cube row) pair tested with the selection's predicate, then summed."""
    d = sel_ops.distinct_selections(sels)
    weathers = F.transform("weathers", sel_ops.canonical_weather_name)

    def admits(lst, value):
        return (F.coalesce(F.size(lst), F.lit(0)) == 0) | F.array_contains(lst, value)

    cube = build.cube
    placed = clamp_cells(cube, build.grid) if placement == "clamp" else wrap_cells(cube, build.grid)
    pred = (
        admits(F.col("months"), F.col("month")) & admits(F.col("weekdays"), F.col("weekday"))
        & admits(F.col("hour_bands"), F.col("hour_band")) & admits(F.col("temp_bands"), F.col("temp_band"))
        & admits(weathers, F.col("weather"))
    )
    if not ignore_endpoint:
        pred = pred & (F.col("sel_endpoint").isNull() | (F.col("sel_endpoint") == F.col("endpoint")))
    pairs = d.withColumnRenamed("endpoint", "sel_endpoint").crossJoin(placed).where(pred)
    return pairs


def test_heatmaps_equal_brute_force(setup):
    build, sels = setup
    got = sel_ops.selection_heatmaps(sels, build.rollups, build.domains, build.grid).select("selection_id", "bin_lat", "bin_lon", "weight")
    want = brute_force_cells(sels, build, "clamp").groupBy("selection_id", "bin_lat", "bin_lon").agg(
        F.sum("n").cast("bigint").alias("weight")).where("weight > 0")
    a, b = spark_rows(got), spark_rows(want.select(*got.columns))
    assert a == b, diff(a, b)


def test_wrapped_heatmaps_equal_brute_force(setup):
    build, sels = setup
    got = sel_ops.selection_heatmaps(sels, build.rollups, build.domains, build.grid, "wrap").select("selection_id", "bin_lat", "bin_lon", "weight")
    want = brute_force_cells(sels, build, "wrap").groupBy("selection_id", "bin_lat", "bin_lon").agg(
        F.sum("n").cast("bigint").alias("weight")).where("weight > 0")
    a, b = spark_rows(got), spark_rows(want.select(*got.columns))
    assert a == b, diff(a, b)


def test_net_flow_equals_brute_force(setup):
    build, sels = setup
    got = sel_ops.selection_net_flow(sels, build.rollups, build.domains, build.grid)
    pairs = brute_force_cells(sels, build, "clamp", ignore_endpoint=True)
    want = pairs.groupBy("selection_id", "bin_lat", "bin_lon").agg(
        F.sum(F.when(F.col("endpoint") == ENDPOINTS[0], F.col("n")).otherwise(0)).cast("bigint").alias("pickups"),
        F.sum(F.when(F.col("endpoint") == ENDPOINTS[1], F.col("n")).otherwise(0)).cast("bigint").alias("dropoffs"),
    ).withColumn("net", F.col("dropoffs") - F.col("pickups"))
    a, b = spark_rows(got), spark_rows(want.select(*got.columns))
    assert a == b, diff(a, b)


def test_totals_and_laws(spark, sf001, setup):
    build, sels = setup
    totals = jobs.selection_totals(spark, sf001)
    heat = jobs.selection_heatmaps(spark, sf001).groupBy("selection_id").agg(F.sum("weight").alias("w"))
    joined = totals.join(heat, "selection_id", "left").fillna(0, ["w"])
    assert joined.where(F.col("w") != F.col("total")).count() == 0
    wrapped = jobs.selection_heatmaps_wrapped(spark, sf001).groupBy("selection_id").agg(F.sum("weight").alias("w"))
    assert wrapped.join(totals, "selection_id").where(F.col("w") > F.col("total")).count() == 0
    shares = jobs.selection_cell_shares(spark, sf001).groupBy("selection_id").agg(F.sum("share").alias("s"))
    assert shares.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    net = jobs.selection_net_flow(spark, sf001).groupBy("selection_id").agg(F.sum("net").alias("s"))
    assert net.where(F.col("s") != 0).count() == 0
    smooth = jobs.smooth_selection_heatmaps(spark, sf001).groupBy("selection_id").agg(F.sum("smoothed").alias("s"))
    assert smooth.join(heat, "selection_id").where(F.abs(F.col("s") - F.col("w")) > 1e-6).count() == 0


def test_facets_equal_brute_force(spark, setup):
    build, sels = setup
    got = sel_ops.selection_facets(sels, build.slices, build.domains)
    chosen = sel_ops.distinct_selections(sels).orderBy("selection_id").limit(40).collect()
    ids = [s.selection_id for s in chosen]
    got = got.where(F.col("selection_id").isin(ids))
    rows = {(r.selection_id, r.dimension, r.value): (r.n_slices, r.n_points) for r in got.collect()}
    slices = build.slices.collect()
    for s in chosen:
        for dim in DIMENSIONS:
            for value in build.domains[dim]:
                n = p = 0
                for sl in slices:
                    if sl[dim] != value:
                        continue
                    if all(_admits(s, other, sl[other]) for other in DIMENSIONS if other != dim):
                        n += 1
                        p += sl["n_points"]
                assert rows[(s.selection_id, dim, str(value))] == (n, p)


def _admits(sel, dim, value):
    if dim == "endpoint":
        return sel.endpoint is None or sel.endpoint == value
    lst = sel[sel_ops.CHOICE_COLUMNS[dim]]
    if not lst:
        return True
    if dim == "weather":
        return any(w is not None and w.strip().lower() == value.lower() for w in lst)
    return value in lst
