"""All trip endpoints in one table, laid out so that a small part of the map is read from a few files.

Points are sorted along a space-filling curve, which keeps near points near, and cut into files of equal size. An
index holds the bounds of each file; a rectangle reads only the files whose bounds meet it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube.config import STUDY_BOX, Box

# Bits of each axis in a point's place on the curve.
CURVE_BITS = 12
POINTS_PER_FILE, LEAST_FILES = 4_000_000, 32
POINT_COLUMNS = ("source_file", "line_no", "endpoint", "latitude", "longitude", "pickup_ts", "weather")


def curve_place(latitude: Column, longitude: Column, box: Box = STUDY_BOX) -> Column:
    """Place on the Z-order curve: the bits of both axes in turn."""

    def scaled(value: Column, low: float, high: float) -> Column:
        return F.least(F.floor((value - low) / (high - low) * (1 << CURVE_BITS)), F.lit((1 << CURVE_BITS) - 1))

    x = scaled(longitude, box.min_longitude, box.max_longitude)
    y = scaled(latitude, box.min_latitude, box.max_latitude)
    place = F.lit(0).cast("bigint")
    for bit in range(CURVE_BITS):
        place = place + F.shiftleft(F.shiftright(x, bit).bitwiseAND(F.lit(1)), 2 * bit)
        place = place + F.shiftleft(F.shiftright(y, bit).bitwiseAND(F.lit(1)), 2 * bit + 1)
    return place


def write_points(trips: DataFrame, n_trips: int, path: str) -> None:
    """Writes both endpoints of all clean trips, and the index of the files.

    Points at one spot are spread over several files if they are many.
    """
    ends = F.array(*[
        F.struct(F.lit(end).alias("endpoint"), F.col(f"{end}_lat").alias("latitude"), F.col(f"{end}_lon").alias("longitude"))
        for end in ("pickup", "dropoff")
    ])
    points = trips.select("source_file", "line_no", "pickup_ts", "weather", F.inline(ends)).select(*POINT_COLUMNS)
    order = [curve_place(F.col("latitude"), F.col("longitude")), F.col("source_file"), F.col("line_no")]
    files = max(LEAST_FILES, 2 * n_trips // POINTS_PER_FILE)
    points.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(f"{path}/points")
    stored = trips.sparkSession.read.parquet(f"{path}/points")
    stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min("latitude").alias("south"), F.max("latitude").alias("north"),
        F.min("longitude").alias("west"), F.max("longitude").alias("east"),
    ).write.parquet(f"{path}/index")


def files_in(spark: SparkSession, path: str, box: Box) -> list[str]:
    """The files that can hold points of a rectangle."""
    meets = (
        (F.col("south") <= box.max_latitude) & (F.col("north") >= box.min_latitude)
        & (F.col("west") <= box.max_longitude) & (F.col("east") >= box.min_longitude)
    )
    return [r.file for r in spark.read.parquet(f"{path}/index").where(meets).collect()]


def points_in(spark: SparkSession, path: str, box: Box) -> DataFrame:
    """All stored points inside a rectangle, bounds included."""
    schema = spark.read.parquet(f"{path}/points").schema
    files = files_in(spark, path, box)
    points = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return points.where(
        F.col("latitude").between(box.min_latitude, box.max_latitude)
        & F.col("longitude").between(box.min_longitude, box.max_longitude)
    ).select(*POINT_COLUMNS)
