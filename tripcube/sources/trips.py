"""Trip CSV lines: 19 comma-separated fields, no quoting, header lines anywhere.

Field layout (0-based): VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
trip_distance, pickup_longitude, pickup_latitude, RateCodeID, store_and_fwd_flag,
dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount,
tolls_amount, improvement_surcharge, total_amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcube.functions.parsing import decimal_text, empty_as_null, exact_timestamp, integer_text

HEADER_PREFIX = "VendorID"
N_FIELDS = 19
COORDINATE_FIELDS = (5, 6, 9, 10)

PARSED_COLUMNS = (
    "source_file", "line_no", "vendor_id", "pickup_ts", "dropoff_ts", "passenger_count",
    "trip_distance", "pickup_lon", "pickup_lat", "rate_code_id", "store_and_fwd_flag",
    "dropoff_lon", "dropoff_lat", "payment_type", "fare_amount", "total_amount",
)


def is_header(line: Column) -> Column:
    return line.startswith(HEADER_PREFIX)


def is_data_line(line: Column) -> Column:
    return (line != "") & ~is_header(line)


def trip_fields(line: Column) -> Column:
    """All comma-separated fields; trailing empty fields are kept."""
    return F.split(line, ",", -1)


def decoded_trip_columns(fields: Column) -> list[Column]:
    """Typed trip columns from the field array; absent or malformed fields give NULL."""

    def f(i: int) -> Column:
        return F.get(fields, i)

    return [
        integer_text(f(0)).alias("vendor_id"),
        exact_timestamp(f(1)).alias("pickup_ts"),
        exact_timestamp(f(2)).alias("dropoff_ts"),
        integer_text(f(3)).alias("passenger_count"),
        decimal_text(f(4)).alias("trip_distance"),
        decimal_text(f(5)).alias("pickup_lon"),
        decimal_text(f(6)).alias("pickup_lat"),
        integer_text(f(7)).alias("rate_code_id"),
        empty_as_null(f(8)).alias("store_and_fwd_flag"),
        decimal_text(f(9)).alias("dropoff_lon"),
        decimal_text(f(10)).alias("dropoff_lat"),
        integer_text(f(11)).alias("payment_type"),
        decimal_text(f(12), "decimal(10,2)").alias("fare_amount"),
        decimal_text(f(18), "decimal(10,2)").alias("total_amount"),
    ]


def tip_amount(fields: Column) -> Column:
    return decimal_text(F.get(fields, 15), "decimal(10,2)")


def with_trip_fields(lines: DataFrame) -> DataFrame:
    """Adds the split field array as ``_fields`` (split once, read many times)."""
    return lines.withColumn("_fields", trip_fields(F.col("line")))


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Typed trip rows, one per data line (not empty, not a header); repeated lines each give a row."""
    data = with_trip_fields(lines.where(is_data_line(F.col("line"))))
    return data.select("source_file", "line_no", *decoded_trip_columns(F.col("_fields")))


def pickup_hour_key(pickup_ts: Column) -> list[Column]:
    """The local hour key of a trip: its pickup wall clock truncated to the hour, no zone change."""
    return [
        F.year(pickup_ts).alias("year"),
        F.month(pickup_ts).alias("month"),
        F.dayofmonth(pickup_ts).alias("day"),
        F.hour(pickup_ts).alias("hour"),
    ]
