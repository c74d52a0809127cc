"""Heatmaps as a pyramid of web-map tiles, so that a map loads only the squares in view at its zoom level."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcube.operators.cube import stack_endpoints

# City overview to squares about as wide as a grid cell.
ZOOMS = (10, 18)
TILE_COLUMNS = ("x", "y", "endpoint", "weather")


def tile_x(longitude: Column, zoom: int) -> Column:
    return F.floor((longitude + 180.0) / 360.0 * float(1 << zoom)).cast("bigint")


def tile_y(latitude: Column, zoom: int) -> Column:
    """Row of the square, counted from the north, in the Mercator projection of web maps."""
    return F.floor((1.0 - F.asinh(F.tan(F.radians(latitude))) / math.pi) / 2.0 * float(1 << zoom)).cast("bigint")


def write_tiles(clean: DataFrame, path: str, zooms: tuple[int, int] = ZOOMS) -> DataFrame:
    """Writes the number of points per square, endpoint and weather for each zoom level, and returns the table.

    Only the finest level counts points. Each other level adds up the four parts of its squares from the next finer
    one. A level has a folder of its own, `zoom=<z>`, which can be read without the others.
    """
    spark = clean.sparkSession
    lowest, highest = zooms
    counts = stack_endpoints(clean).groupBy(
        tile_x(F.col("lon"), highest).alias("x"), tile_y(F.col("lat"), highest).alias("y"), "endpoint", "weather"
    ).agg(F.count(F.lit(1)).alias("weight"))
    for zoom in range(highest, lowest - 1, -1):
        counts.sortWithinPartitions("y", "x").write.mode("overwrite").parquet(f"{path}/zoom={zoom}")
        finer = spark.read.schema(counts.schema).parquet(f"{path}/zoom={zoom}")
        halves = finer.withColumns({"x": F.shiftright("x", 1), "y": F.shiftright("y", 1)})
        counts = halves.groupBy(*TILE_COLUMNS).agg(F.sum("weight").alias("weight"))
    return spark.read.parquet(path).select("zoom", *TILE_COLUMNS, "weight")
