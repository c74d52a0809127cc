"""The heatmap cube: endpoint counts per six dimensions and grid cell, and its reshapings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcube.config import DIMENSIONS
from tripcube.operators.grid import Grid

SLICE_DIMS = ("month", "weekday", "hour_band", "weather", "temp_band")
CUBE_KEY = DIMENSIONS + ("bin_lat", "bin_lon")
CUBE_COLUMNS = CUBE_KEY + ("n",)

# Names of the dimensions in the exported document.
DOCUMENT_NAMES = {
    "month": "month",
    "weekday": "weekday",
    "hour_band": "hour",
    "weather": "weather",
    "temp_band": "temperature",
    "endpoint": "typeOp",
}


def stack_endpoints(clean: DataFrame) -> DataFrame:
    """Two points per trip, tagged pickup and dropoff, both with the trip's dimensions (one scan)."""
    points = F.array(
        F.struct(F.lit("pickup").alias("endpoint"), F.col("pickup_lat").alias("lat"),
                 F.col("pickup_lon").alias("lon")),
        F.struct(F.lit("dropoff").alias("endpoint"), F.col("dropoff_lat").alias("lat"),
                 F.col("dropoff_lon").alias("lon")),
    )
    return clean.select(*SLICE_DIMS, F.inline(points))


def assign_cells(points: DataFrame, grid: Grid) -> DataFrame:
    """Raw cell indices; the greatest coordinate normally gets index nbins (not clamped)."""
    return points.select(
        *SLICE_DIMS, "endpoint",
        grid.bin_lat(F.col("lat")).alias("bin_lat"),
        grid.bin_lon(F.col("lon")).alias("bin_lon"),
    )


def count_cube(cells: DataFrame) -> DataFrame:
    """Row count per six dimensions and cell; empty cells are absent (map-side partial counts)."""
    return cells.groupBy(*CUBE_KEY).agg(F.count(F.lit(1)).alias("n")).select(*CUBE_COLUMNS)


def build_cube(clean: DataFrame, grid: Grid) -> DataFrame:
    return count_cube(assign_cells(stack_endpoints(clean), grid))


def clamp_cells(cube: DataFrame, grid: Grid) -> DataFrame:
    """Places far-edge cells (index nbins) in the last row or column."""
    return cube.withColumns(
        {
            "bin_lat": grid.clamp_lat(F.col("bin_lat")),
            "bin_lon": grid.clamp_lon(F.col("bin_lon")),
        }
    )


def wrap_cells(cube: DataFrame, grid: Grid) -> DataFrame:
    """The flat row-major placement: an east-edge cell moves to column 0 of the next row and
    anything past the last cell is dropped."""
    k = F.col("bin_lat") * F.lit(grid.nbins_longitude) + F.col("bin_lon")
    flat = cube.withColumn("_k", k).where(F.col("_k") < F.lit(grid.n_cells))
    return flat.withColumns(
        {
            "bin_lat": F.floor(F.col("_k") / F.lit(grid.nbins_longitude)).cast("bigint"),
            "bin_lon": F.pmod(F.col("_k"), F.lit(grid.nbins_longitude)).cast("bigint"),
        }
    ).drop("_k")


def slice_summary(cube: DataFrame) -> DataFrame:
    """Per slice: number of cells, points and the largest cell count."""
    return cube.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("n").cast("bigint").alias("n_points"),
        F.max("n").cast("bigint").alias("max_cell_n"),
    )


def nest_heatmaps(cube: DataFrame) -> DataFrame:
    """One row per slice with its [bin_lat, bin_lon, n] triples sorted by bin_lat then bin_lon.

    A list is bounded by the grid size, so no group grows with the data beyond that.
    """
    triples = F.sort_array(F.collect_list(F.struct("bin_lat", "bin_lon", "n")))
    nested = cube.groupBy(*DIMENSIONS).agg(triples.alias("_cells"))
    heatmap = F.transform(F.col("_cells"), lambda t: F.array(t["bin_lat"], t["bin_lon"], t["n"]))
    return nested.select(
        *[F.col(d).alias(DOCUMENT_NAMES[d]) for d in DIMENSIONS], heatmap.alias("heatmap")
    )


def unnest_heatmaps(slices: DataFrame) -> DataFrame:
    """Inverse of ``nest_heatmaps``: one cube row per triple."""
    exploded = slices.select(
        *[F.col(DOCUMENT_NAMES[d]).alias(d) for d in DIMENSIONS],
        F.explode("heatmap").alias("_t"),
    )
    return exploded.select(
        *DIMENSIONS,
        F.get("_t", 0).alias("bin_lat"),
        F.get("_t", 1).alias("bin_lon"),
        F.get("_t", 2).alias("n"),
    )
