"""Connected hotspot regions of busy grid cells.

Busy cells are linked to busy cells among their eight neighbours (an equi-join on generated
neighbour ids, so no pairs beyond real neighbours are formed). Components are found with the
alternating large-star / small-star edge rewriting of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014), which needs O(log^2 n) rounds of plain groupBy/join work
and ends with every edge pointing at its component's smallest node id. Each round is written
to the shared checkpoint folder, so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcube.operators.grid import Grid
from tripcube.session import stage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(low, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    joined = oriented.join(low, "u")
    spokes = joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = low.select("u", F.col("m").alias("v"))
    return spokes.unionByName(centre).where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """(node, component) with component = the smallest node id in the node's component."""
    current = stage(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct(), f"{work_dir}/e0")
    for i in count(1):
        nxt = stage(_small_star(_large_star(current)), f"{work_dir}/e{i}")
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    label = current.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.select(F.col("id").alias("u")).join(label, "u", "left").select(
        F.col("u").alias("id"), F.least(F.coalesce("component", "u"), F.col("u")).alias("component")
    )


def hotspot_regions(
    cube: DataFrame, grid: Grid, work_dir: str, endpoint: str = "pickup", min_weight: int = 2
) -> DataFrame:
    """Busy cells (clamped, weight >= min_weight) with their region id, size and total weight."""
    nx = grid.nbins_longitude
    cells = (
        cube.where(F.col("endpoint") == endpoint)
        .select(grid.clamp_lat(F.col("bin_lat")).alias("bin_lat"),
                grid.clamp_lon(F.col("bin_lon")).alias("bin_lon"), "n")
        .groupBy("bin_lat", "bin_lon")
        .agg(F.sum("n").cast("bigint").alias("weight"))
        .where(F.col("weight") >= min_weight)
        .withColumn("id", F.col("bin_lat") * F.lit(nx) + F.col("bin_lon"))
    )
    busy = stage(cells, f"{work_dir}/busy")
    offsets = F.array(*[
        F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"))
        for di in (-1, 0, 1) for dj in (-1, 0, 1) if (di, dj) > (0, 0)
    ])
    probes = busy.select("id", "bin_lat", "bin_lon", F.inline(offsets)).select(
        F.col("id").alias("u"),
        (F.col("bin_lat") + F.col("di")).alias("nlat"),
        (F.col("bin_lon") + F.col("dj")).alias("nlon"),
    )
    targets = busy.select(F.col("bin_lat").alias("nlat"), F.col("bin_lon").alias("nlon"), F.col("id").alias("v"))
    edges = probes.join(targets, ["nlat", "nlon"]).select("u", "v")
    labels = connected_components(busy, edges, f"{work_dir}/components")
    labelled = busy.join(labels, "id")
    regions = labelled.groupBy("component").agg(
        F.count(F.lit(1)).alias("region_cells"), F.sum("weight").cast("bigint").alias("region_weight")
    )
    return labelled.join(regions, "component").select(
        "bin_lat", "bin_lon", "weight", F.col("component").alias("region_id"),
        "region_cells", "region_weight",
    )
