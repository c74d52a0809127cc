"""Observations keyed by local hour, and the one-observation-per-hour weather dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcube.config import TIME_ZONE
from tripcube.functions.calendar import KEY, hour_key_columns, round_to_hour, utc_to_local
from tripcube.functions.weather import temperature_band, weather_class, weather_code

# Landing order that decides which observation of an hour is "first".
LANDING_ORDER = ("loaded_at", "source_file", "line_no")

HOURLY_COLUMNS = (
    "year", "month", "day", "hour", "source_file", "line_no", "usaf", "obs_ts",
    "weather_code", "weather", "temp_f", "temp_band",
)

OBSERVATION_CLASS_COLUMNS = (
    "source_file", "line_no", "usaf", "obs_ts", "year", "month", "day", "hour",
    "weather_code", "weather", "temp_f", "temp_band",
)


def local_hour_key(obs: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Adds the local hour key: round the UTC time to the hour, then convert it to local time.

    Rounding happens before the zone change, so the two autumn UTC hours that both become
    local 01:00 share a key and the skipped spring hour never appears.
    """
    local = utc_to_local(round_to_hour(F.col("obs_ts")), tz)
    return obs.where(F.col("obs_ts").isNotNull()).select("*", *hour_key_columns(local))


def classify_observations(obs: DataFrame) -> DataFrame:
    """Adds weather_code, weather class and temp_band computed from the line alone."""
    code = weather_code()
    return obs.withColumn("weather_code", code).select(
        "*",
        weather_class(F.col("weather_code")).alias("weather"),
        temperature_band(F.col("temp_f")).alias("temp_band"),
    )


def first_per_hour(keyed: DataFrame, keep: list[str]) -> DataFrame:
    """One whole row per hour key: the first in landing order (not the nearest in time).

    A partial-then-final aggregate: each task keeps only its own first row per key before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in LANDING_ORDER])
    kept = F.min_by(F.struct(*[F.col(c) for c in keep]), order).alias("kept")
    return keyed.groupBy(*KEY).agg(kept).select(*KEY, "kept.*")


def hourly_weather(obs: DataFrame, tz: str = TIME_ZONE, extra: tuple[str, ...] = ()) -> DataFrame:
    """The hourly weather dimension from decoded observations (``sources.weather.decode_weather_lines``).

    The kept line's temperature stands for the hour even when NULL and another line has one.
    """
    keyed = classify_observations(local_hour_key(obs, tz))
    keep = [c for c in HOURLY_COLUMNS if c not in KEY] + list(extra)
    return first_per_hour(keyed, keep).select(*HOURLY_COLUMNS, *extra)


def observation_weather_classes(obs: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Every report with a time, classified by its own codes and temperature and keyed by local hour."""
    return classify_observations(local_hour_key(obs, tz)).select(*OBSERVATION_CLASS_COLUMNS)
