"""Trip lines classified in one pass: decoded, keyed by pickup hour, joined to the hour's weather.

Every landed line gets exactly one outcome: 'header', 'clean' or the first reason it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcube.config import STUDY_BOX, Box
from tripcube.functions.calendar import KEY, hour_band, weekday_of
from tripcube.session import maybe_broadcast
from tripcube.sources.trips import (
    decoded_trip_columns,
    is_header,
    pickup_hour_key,
    tip_amount,
    with_trip_fields,
)

# Rejection reasons, in the order they are tested; a line gets the first that applies.
REJECT_REASONS = (
    "empty",
    "short",
    "bad_pickup_time",
    "bad_coordinate",
    "outside_box",
    "no_weather",
    "no_temperature",
)
OUTCOMES = ("header", "clean") + REJECT_REASONS

# A trip line needs fields up to the dropoff latitude (index 10) to place both endpoints.
MIN_FIELDS = 11

COORDINATES = ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")

FACT_COLUMNS = (
    "source_file", "line_no", "loaded_at", "outcome", "pickup_ts",
    "year", "month", "day", "hour", "weekday", "hour_band",
    "trip_distance", "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon",
    "dropoff_ts", "payment_type", "fare_amount", "tip_amount",
    "obs_source_file", "obs_line_no", "weather", "temp_f", "temp_band", "reject_line",
)

CLEAN_COLUMNS = (
    "source_file", "line_no", "month", "weekday", "hour_band", "weather", "temp_band",
    "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon",
)

ENRICHED_COLUMNS = (
    "source_file", "line_no", "year", "month", "day", "hour", "obs_source_file", "obs_line_no",
)


def inside_box(lat: Column, lon: Column, box: Box = STUDY_BOX) -> Column:
    return lat.between(box.min_latitude, box.max_latitude) & lon.between(
        box.min_longitude, box.max_longitude
    )


def trip_outcome(box: Box = STUDY_BOX) -> Column:
    coords = [F.col(c) for c in COORDINATES]
    both_inside = inside_box(F.col("pickup_lat"), F.col("pickup_lon"), box) & inside_box(
        F.col("dropoff_lat"), F.col("dropoff_lon"), box
    )
    return (
        F.when(is_header(F.col("line")), "header")
        .when(F.col("line") == "", "empty")
        .when(F.col("n_fields") < MIN_FIELDS, "short")
        .when(F.col("pickup_ts").isNull(), "bad_pickup_time")
        .when(F.exists(F.array(*coords), lambda c: c.isNull()), "bad_coordinate")
        .when(~both_inside, "outside_box")
        .when(F.col("obs_line_no").isNull(), "no_weather")
        .when(F.col("temp_f").isNull(), "no_temperature")
        .otherwise("clean")
    )


def classify_trip_lines(
    lines: DataFrame, hourly: DataFrame, hourly_rows: int, box: Box = STUDY_BOX
) -> DataFrame:
    """One row per landed trip line with its outcome, hour key, coordinates and hour weather.

    The hourly weather side is broadcast when its row count (one per local hour, so about
    8,800 a year) is small enough; the trip side is then never shuffled.
    """
    # A header line has no values, even if some of its fields would pass for them.
    values = F.when(~is_header(F.col("line")), F.col("_fields"))
    decoded = with_trip_fields(lines).select(
        "source_file", "line_no", "loaded_at", "line",
        F.size("_fields").alias("n_fields"),
        *decoded_trip_columns(values),
        tip_amount(values).alias("tip_amount"),
    )
    keyed = decoded.select("*", *pickup_hour_key(F.col("pickup_ts")))
    weather = hourly.select(
        *KEY,
        F.col("source_file").alias("obs_source_file"),
        F.col("line_no").alias("obs_line_no"),
        "weather", "temp_f", "temp_band",
    )
    joined = keyed.join(maybe_broadcast(weather, hourly_rows), list(KEY), "left")
    with_outcome = joined.withColumn("outcome", trip_outcome(box))
    rejected = F.col("outcome").isin(*REJECT_REASONS)
    return with_outcome.select(
        "source_file", "line_no", "loaded_at", "outcome", "pickup_ts",
        *KEY,
        weekday_of(F.col("year"), F.col("month"), F.col("day")).alias("weekday"),
        hour_band(F.col("hour")).alias("hour_band"),
        "trip_distance", *COORDINATES, "dropoff_ts", "payment_type", "fare_amount", "tip_amount",
        "obs_source_file", "obs_line_no", "weather", "temp_f", "temp_band",
        F.when(rejected, F.col("line")).alias("reject_line"),
    )


def clean_points(facts: DataFrame) -> DataFrame:
    """Trips with both endpoints in the box and a known hour temperature, with their six dimensions."""
    return facts.where(F.col("outcome") == "clean").select(*CLEAN_COLUMNS)


def enriched_trips(facts: DataFrame) -> DataFrame:
    """Trips that received the observation of their pickup hour (inner-join semantics)."""
    return facts.where(F.col("obs_line_no").isNotNull()).select(*ENRICHED_COLUMNS)


def extent_aggregates(prefix: str = "") -> list[Column]:
    """Min and max latitude and longitude over both endpoints of clean trips (NULL-safe)."""
    clean = F.col("outcome") == "clean"

    def pick(c: Column) -> Column:
        return F.when(clean, c)

    lat_lo = F.least(F.col("pickup_lat"), F.col("dropoff_lat"))
    lat_hi = F.greatest(F.col("pickup_lat"), F.col("dropoff_lat"))
    lon_lo = F.least(F.col("pickup_lon"), F.col("dropoff_lon"))
    lon_hi = F.greatest(F.col("pickup_lon"), F.col("dropoff_lon"))
    return [
        F.min(pick(lat_lo)).alias(prefix + "min_latitude"),
        F.max(pick(lat_hi)).alias(prefix + "max_latitude"),
        F.min(pick(lon_lo)).alias(prefix + "min_longitude"),
        F.max(pick(lon_hi)).alias(prefix + "max_longitude"),
        F.count_if(clean).alias(prefix + "n_clean"),
    ]
