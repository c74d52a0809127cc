"""Headerless 56-field enriched-trip part files and their positional reader.

Layout: 0-3 the local hour key (unpadded), 4-22 the 19 trip fields as landed, 23-55 the 33
observation tokens as landed ('*' runs included). Absent trip fields are written empty and
absent observation tokens as '*', so every line has 56 fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube.functions.parsing import decimal_text, exact_timestamp, integer_text
from tripcube.functions.weather import weather_code
from tripcube.sources.trips import N_FIELDS
from tripcube.sources.weather import N_TOKENS

N_ENRICHED_FIELDS = 4 + N_FIELDS + N_TOKENS

ROUNDTRIP_COLUMNS = (
    "year", "month", "day", "hour", "pickup_ts", "pickup_lon", "pickup_lat",
    "dropoff_lon", "dropoff_lat", "weather_code", "temp_f",
)


def _padded(values: Column, n: int, filler: str) -> Column:
    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(F.get(values, i), F.lit(filler))),
        ",",
    )


def enriched_line(fields: Column, tokens: Column) -> Column:
    """One 56-field line from the hour key columns, trip fields and observation tokens."""
    return F.concat_ws(
        ",",
        F.col("year").cast("string"), F.col("month").cast("string"),
        F.col("day").cast("string"), F.col("hour").cast("string"),
        _padded(fields, N_FIELDS, ""),
        _padded(tokens, N_TOKENS, "*"),
    )


def write_enriched_csv(lines: DataFrame, path: str) -> None:
    """Writes a one-column DataFrame of enriched lines as headerless text part files."""
    lines.write.mode("overwrite").text(path)


def read_enriched_fields(spark: SparkSession, path: str) -> DataFrame:
    """Every written line as its field array; no row is taken for a header, and a CR is part of its line."""
    return spark.read.text(path, lineSep="\n").select(F.split("value", ",", -1).alias("f"))


def read_enriched_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows by position: key, pickup time, coordinates, combined weather code, temperature."""
    f = F.col("f")

    def field(i: int) -> Column:
        return F.get(f, i)

    codes = [integer_text(field(i)) for i in range(4 + N_FIELDS + 12, 4 + N_FIELDS + 20)]
    return read_enriched_fields(spark, path).select(
        integer_text(field(0)).alias("year"),
        integer_text(field(1)).alias("month"),
        integer_text(field(2)).alias("day"),
        integer_text(field(3)).alias("hour"),
        exact_timestamp(field(5)).alias("pickup_ts"),
        decimal_text(field(9)).alias("pickup_lon"),
        decimal_text(field(10)).alias("pickup_lat"),
        decimal_text(field(13)).alias("dropoff_lon"),
        decimal_text(field(14)).alias("dropoff_lat"),
        weather_code(*codes).alias("weather_code"),
        integer_text(field(4 + N_FIELDS + 21)).alias("temp_f"),
    )
