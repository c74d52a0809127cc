"""Hour keys and calendar dimensions, computed on zone-free timestamps.

All arithmetic stays in TIMESTAMP_NTZ so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcube.config import HOUR_BAND_WIDTH, TIME_ZONE

KEY = ("year", "month", "day", "hour")


def truncate_to_hour(t: Column) -> Column:
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def round_to_hour(t: Column) -> Column:
    """Minutes 00-30 stay in their hour, 31-59 move to the next (rolling over day and year).

    Observation times carry whole minutes, so adding 29 minutes and truncating does it.
    """
    return truncate_to_hour(t + F.expr("INTERVAL 29 MINUTES"))


def utc_to_local(t: Column, tz: str = TIME_ZONE) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), t)


def local_to_utc(t: Column, tz: str = TIME_ZONE) -> Column:
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), t)


def hour_key_columns(t: Column) -> list[Column]:
    """year, month, day, hour of a wall-clock timestamp."""
    return [
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"),
    ]


def key_date(year: Column, month: Column, day: Column) -> Column:
    return F.make_date(year, month, day)


def weekday_of(year: Column, month: Column, day: Column) -> Column:
    """0 = Monday ... 6 = Sunday."""
    return F.weekday(key_date(year, month, day))


def hour_band(hour: Column, width: int = HOUR_BAND_WIDTH) -> Column:
    return F.floor(hour / F.lit(width)).cast("int")


def key_timestamp(year: Column, month: Column, day: Column, hour: Column) -> Column:
    return F.make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0))


def clock_seconds(t: Column) -> Column:
    """Seconds of a wall-clock timestamp since the start of 1970 on the same clock."""
    day = F.unix_date(t.cast("date")).cast("bigint")
    return day * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.floor(F.second(t))


def in_dst_gap(local: Column, tz: str = TIME_ZONE) -> Column:
    """True when a wall-clock time does not exist in the zone (clocks jump forward over it)."""
    return utc_to_local(local_to_utc(local, tz), tz) != local


def in_dst_overlap(local: Column, tz: str = TIME_ZONE) -> Column:
    """True when a wall-clock time occurs twice in the zone (clocks fall back over it)."""
    utc = local_to_utc(local, tz)
    one_hour = F.expr("INTERVAL 1 HOUR")
    return (utc_to_local(utc + one_hour, tz) == local) | (utc_to_local(utc - one_hour, tz) == local)
