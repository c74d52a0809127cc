"""Readers for the landed raw tables: trip CSV lines, weather-station lines and the selection log.

Each landed table keeps its text byte for byte, one row per line, with the file it came from,
the line's position in that file and when the file landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_LINES = "trip_lines"
WEATHER_LINES = "weather_lines"
SELECTIONS = "selections"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_state(spark: SparkSession, folder: str, name: str) -> tuple[int, int, int]:
    """Files, bytes and modification time of a landed table: another value once more has landed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = files.getContentSummary(path)
    return content.getFileCount(), content.getLength(), files.getFileStatus(path).getModificationTime()


def trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIP_LINES)


def weather_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEATHER_LINES)


def selections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SELECTIONS)
