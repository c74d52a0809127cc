"""Reports on labels, weather codes and demand against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import correlation, mean

from tests import golden
from tripcube.config import DRY_CLASS
from tripcube.operators import analysis
from tripcube.plans import queries
from tripcube.plans.build import CubeBuild


def test_every_value_of_the_cube_gets_its_label(spark):
    build = CubeBuild(spark, golden.trip_lines(spark), golden.weather_lines(spark))
    got = {(r.dimension, r.value): r.label for r in analysis.label_facets(build.slices).collect()}
    as_they_are = {"weather": ("Rain", "NoPrecipitation", "Drizzle", "ShoweryPrecipitation"), "endpoint": ("pickup", "dropoff")}
    assert got == {
        ("month", "1"): "January", ("month", "7"): "July", ("month", "11"): "November",
        ("weekday", "0"): "Monday", ("weekday", "5"): "Saturday", ("weekday", "6"): "Sunday",
        ("hour_band", "0"): "00:00-04:00", ("hour_band", "2"): "08:00-12:00", ("hour_band", "5"): "20:00-24:00",
        ("temp_band", "0"): "below 0 F", ("temp_band", "2"): "20-39 F", ("temp_band", "4"): "60-79 F",
        ("temp_band", "6"): "100 F and above",
        **{(dimension, v): v for dimension, values in as_they_are.items() for v in values},
    }


def test_every_report_is_classified_by_its_own_codes(spark):
    build = CubeBuild(spark, golden.trip_lines(spark), golden.weather_lines(spark))
    got = {r.line_no: (r.day, r.hour, r.weather_code, r.weather, r.temp_band) for r in build.observation_classes.collect()}
    assert got == {
        1: (5, 8, 61, "Rain", 2), 2: (5, 8, 71, "SolidPrecipitation", 2), 3: (5, 9, 0, DRY_CLASS, 0),
        4: (5, 10, 0, DRY_CLASS, None), 5: (5, 10, 0, DRY_CLASS, 2), 6: (4, 21, 95, "ShoweryPrecipitation", 6),
        7: (1, 1, 51, "Drizzle", 4), 8: (1, 1, 63, "Rain", 3),
    }


def test_demand_by_temperature_and_its_correlation(spark, sf001):
    series = queries.hourly_trip_weather_series(spark, sf001).collect()
    by_band, by_slot = defaultdict(list), defaultdict(list)
    for r in series:
        by_slot[r.hour // 4].append(r)
        if r.temp_f is not None:
            by_band[max(0, r.temp_f // 20 + 1), r.hour // 4].append(r.n_trips)
    rates = {(r.temp_band, r.hour_band): r for r in queries.trips_per_hour_by_temperature(spark, sf001).collect()}
    assert rates.keys() == by_band.keys()
    assert all(rates[k].n_hours == len(n) and math.isclose(rates[k].trips_per_hour, mean(n)) for k, n in by_band.items())
    for r in queries.weather_trip_correlation(spark, sf001).collect():
        rows = by_slot[r.hour_band]
        warm = [x for x in rows if x.temp_f is not None]
        assert r.n_hours == len(rows)
        assert math.isclose(r.corr_wet, correlation([x.weather != DRY_CLASS for x in rows], [x.n_trips for x in rows]), abs_tol=1e-9)
        assert math.isclose(r.corr_temp, correlation([x.temp_f for x in warm], [x.n_trips for x in warm]), abs_tol=1e-9)
