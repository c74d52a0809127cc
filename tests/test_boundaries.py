from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripcube.functions.calendar import hour_band, weekday_of
from tripcube.functions.weather import temperature_band, weather_class, weather_code
from tripcube.operators.hourly import local_hour_key
from tripcube.functions.parsing import compact_minute_timestamp

HOUR_KEYS = [
    ("201501010530", (2015, 1, 1, 0)),    # :30 stays
    ("201501010531", (2015, 1, 1, 1)),    # :31 moves up
    ("201501010000", (2014, 12, 31, 19)),  # previous local year
    ("201512312351", (2015, 12, 31, 19)),  # rounding crosses the UTC year
    ("201507011551", (2015, 7, 1, 12)),   # summer offset
    ("201503080551", (2015, 3, 8, 1)),    # before the spring gap
    ("201503080651", (2015, 3, 8, 3)),    # local hour 2 is skipped
    ("201511010451", (2015, 11, 1, 1)),   # first 01:00
    ("201511010551", (2015, 11, 1, 1)),   # second 01:00, same key
]


@pytest.mark.parametrize("session_tz", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_observation_hour_keys(spark, session_tz):
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        df = spark.createDataFrame([(t,) for t, _ in HOUR_KEYS], "tok string")
        obs = df.select("tok", compact_minute_timestamp(F.col("tok")).alias("obs_ts"))
        got = {r.tok: (r.year, r.month, r.day, r.hour) for r in local_hour_key(obs).collect()}
        assert got == dict(HOUR_KEYS)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_calendar_and_classes(spark):
    row = spark.range(1).select(
        weekday_of(F.lit(2015), F.lit(1), F.lit(5)).alias("mon"),
        weekday_of(F.lit(2015), F.lit(11), F.lit(1)).alias("sun"),
        F.array(*[hour_band(F.lit(h)) for h in (0, 3, 4, 19, 20, 23)]).alias("bands"),
        weather_code(*[F.lit(None).cast("int")] * 8).alias("none"),
        weather_code(F.lit(2), F.lit(61), *[F.lit(None).cast("int")] * 6).alias("mixed"),
        F.array(*[weather_class(F.lit(c)) for c in (0, 49, 50, 59, 60, 69, 70, 79, 80, 99)]).alias("classes"),
        F.array(*[temperature_band(F.lit(t)) for t in (-41, -20, -1, 0, 19, 20, 99, 100)]).alias("temps"),
        temperature_band(F.lit(None).cast("int")).alias("no_temp"),
    ).first()
    assert (row.mon, row.sun) == (0, 6)
    assert row.bands == [0, 0, 1, 4, 5, 5]
    assert (row.none, row.mixed) == (0, 61)
    assert row.classes == ["NoPrecipitation"] * 2 + ["Drizzle"] * 2 + ["Rain"] * 2 + \
        ["SolidPrecipitation"] * 2 + ["ShoweryPrecipitation"] * 2
    assert row.temps == [0, 0, 0, 1, 1, 2, 5, 6]
    assert row.no_temp is None


def test_box_bounds_are_inclusive(spark):
    from tripcube.operators.trips import inside_box

    df = spark.createDataFrame(
        [(40.5, -74.26, True), (40.91, -73.69, True), (40.910001, -73.69, False)],
        "lat double, lon double, expected boolean",
    )
    for r in df.select(inside_box(F.col("lat"), F.col("lon")).alias("got"), "expected").collect():
        assert r.got == r.expected


def test_exact_decoders_reject_lenient_text(spark):
    from tripcube.functions.parsing import decimal_text, exact_timestamp, integer_text

    row = spark.range(1).select(
        integer_text(F.lit(" 1")).alias("padded_int"),
        integer_text(F.lit("1.5")).alias("fraction_int"),
        decimal_text(F.lit("1e5")).alias("exponent"),
        decimal_text(F.lit(".5")).alias("half"),
        exact_timestamp(F.lit("2015-1-01 00:00:00")).alias("unpadded"),
        exact_timestamp(F.lit("2015-02-29 10:00:00")).alias("no_such_day"),
        exact_timestamp(F.lit("2015-03-08 02:30:00")).alias("spring_gap"),
    ).first()
    assert row.padded_int is None and row.fraction_int is None and row.exponent is None
    assert row.half == 0.5
    assert row.unpadded is None and row.no_such_day is None
    assert row.spring_gap == dt.datetime(2015, 3, 8, 2, 30)
