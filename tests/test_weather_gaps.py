"""The nearest report for trips without weather, on hand-worked rows and against a search of all reports."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

from tripcube.operators.weather_gaps import fill_weather_gaps

T = dt.datetime
FACTS = "source_file string, line_no long, pickup_ts timestamp_ntz, obs_line_no long"
REPORTS = "source_file string, line_no long, loaded_at timestamp_ntz, obs_ts timestamp_ntz, weather string, temp_f int"
LANDED = T(2016, 1, 1)


def filled(spark, pickups, reports):
    """(report's line, seconds apart) of each pickup, in order."""
    facts = spark.createDataFrame([("t.csv", i, p, None) for i, p in enumerate(pickups)], FACTS)
    seen = spark.createDataFrame([("w.txt", i, LANDED, r, "Rain", 50) for i, r in enumerate(reports)], REPORTS)
    rows = {r.line_no: r for r in fill_weather_gaps(facts, seen).collect()}
    return [(rows[i].obs_line_no, rows[i].seconds_apart) for i in range(len(pickups))]


def test_ties_limits_and_changed_clocks(spark):
    pickups = [
        T(2015, 1, 5, 8, 0),  # 13:00 UTC, halfway between two reports: the earlier
        T(2015, 1, 5, 8, 0, 1),
        T(2015, 1, 5, 12, 0), T(2015, 1, 5, 12, 0, 1),  # three hours after the last report, and more
        T(2015, 3, 8, 2, 30),  # skipped by the clocks: 07:30 UTC
        T(2015, 11, 1, 1, 30),  # occurs twice: 05:30 UTC, not 06:30
    ]
    reports = [T(2015, 1, 5, 14, 0), T(2015, 1, 5, 12, 0), T(2015, 1, 5, 12, 0), T(2015, 3, 8, 7, 0), T(2015, 11, 1, 6, 30), T(2015, 11, 1, 5, 30)]
    assert filled(spark, pickups, reports) == [(1, 3600), (0, 3599), (0, 10800), (None, None), (3, 1800), (5, 0)]


def test_nearest_reports_equal_a_search_of_all(spark):
    rng = random.Random(8)
    start = T(2015, 3, 6)
    reports = [start + dt.timedelta(minutes=rng.randrange(6000)) for _ in range(60)]
    pickups = [start + dt.timedelta(seconds=rng.randrange(360_000)) for _ in range(500)]
    want = []
    for p in pickups:
        utc = p.replace(tzinfo=ZoneInfo("America/New_York")).astimezone(dt.UTC).replace(tzinfo=None)
        apart, _, line = min((abs((utc - r).total_seconds()), r, i) for i, r in enumerate(reports))
        want.append((line, apart) if apart <= 10800 else (None, None))
    assert filled(spark, pickups, reports) == want


def test_loads_without_reports_or_gaps(spark):
    assert filled(spark, [T(2015, 1, 5, 8)], []) == [(None, None)]
    known = spark.createDataFrame([("t.csv", 0, LANDED, 7), ("t.csv", 1, None, None)], FACTS)
    assert fill_weather_gaps(known, spark.createDataFrame([], REPORTS)).count() == 0
