"""Studies of weather and demand against plain Python over the same clean trips and hours."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from tripcube.config import DRY_CLASS
from tripcube.operators.storms import BUSY_SHARE, NEAR_HOURS
from tripcube.plans import queries
from tripcube.plans.build import build_for

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def load(spark, sf001):
    """Hours and clean trips of a load as plain rows."""
    build = build_for(spark, sf001)
    hours = {dt.datetime(r.year, r.month, r.day, r.hour): r for r in build.hourly.collect()}
    return build, hours, build.clean_trips.collect()


def hour_of(trip):
    return trip.pickup_ts.replace(minute=0, second=0)


def cell(grid, lat, lon, clamp=True):
    i = math.floor((lat - grid.min_latitude) / grid.size_bin_latitude)
    j = math.floor((lon - grid.min_longitude) / grid.size_bin_longitude)
    return (min(i, grid.nbins_latitude - 1), min(j, grid.nbins_longitude - 1)) if clamp else (i, j)


def close(a, b):
    return a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_storms_are_runs_of_wet_hours(spark, sf001, load):
    _, hours, _ = load
    series = {dt.datetime(r.year, r.month, r.day, r.hour): r.n_trips for r in queries.hourly_trip_weather_series(spark, sf001).collect()}
    usual = defaultdict(list)
    for t, r in hours.items():
        if r.weather == DRY_CLASS:
            usual[t.year, t.month, t.weekday(), t.hour].append(series[t])
    storms = []
    for t in sorted(t for t, r in hours.items() if r.weather != DRY_CLASS):
        if storms and storms[-1][-1] + HOUR == t:
            storms[-1].append(t)
        else:
            storms.append([t])
    got = {r.start_hour: r for r in queries.storm_impact(spark, sf001).collect()}
    assert len(got) == len(storms)
    for storm in storms:
        row = got[storm[0]]
        means = [usual.get((t.year, t.month, t.weekday(), t.hour)) for t in storm]
        expected = sum(map(mean, means)) if all(means) else None
        n = sum(series[t] for t in storm)
        worst = max((hours[t] for t in storm), key=lambda r: r.weather_code).weather
        assert (row.end_hour, row.n_hours, row.weather, row.n_trips) == (storm[-1], len(storm), worst, n)
        assert close(row.expected_trips, expected) and close(row.lift, n / expected if expected else None)


def test_gaps_at_busy_stands_equal_those_of_sorted_pickups(spark, sf001, load):
    build, hours, trips = load
    grid = build.fixed_grid()
    wet = {t for t, r in hours.items() if r.weather != DRY_CLASS}

    def from_rain(t):
        near = [d for k in range(NEAR_HOURS + 1) for d in (k, -k) if t - d * HOUR in wet]
        return near[0] if near else None

    stands = defaultdict(list)
    for r in trips:
        stands[cell(grid, r.pickup_lat, r.pickup_lon)].append(r.pickup_ts)
    busy = {c: sorted(times) for c, times in stands.items() if len(times) > BUSY_SHARE * len(trips)}
    expected = {}
    for c, times in busy.items():
        gaps = defaultdict(list)
        for a, b in zip(times, times[1:]):
            gaps[from_rain(b.replace(minute=0, second=0)), b.hour // 4].append((b - a).total_seconds())
        pickups = Counter(from_rain(t.replace(minute=0, second=0)) for t in times)
        for distance in pickups.keys() - {None}:
            found = {band: g for (d, band), g in gaps.items() if d == distance}
            n = sum(map(len, found.values()))
            usual = None
            if n and all((None, band) in gaps for band in found):
                usual = sum(mean(gaps[None, band]) * len(g) for band, g in found.items()) / n
            expected[*c, distance] = pickups[distance], sum(map(sum, found.values())) / n if n else None, usual
    got = {(r.bin_lat, r.bin_lon, r.hours_from_rain): r for r in queries.stand_queue_after_rain(spark, sf001).collect()}
    assert got.keys() == expected.keys() and {0, 1, -1} <= {k[2] for k in got}
    for key, (n, gap, usual) in expected.items():
        row = got[key]
        assert row.n_pickups == n and close(row.mean_gap_seconds, gap) and close(row.usual_gap_seconds, usual)


def test_cells_recover_in_the_first_hour_at_the_dry_level(spark, sf001, load):
    build, hours, trips = load
    since, latest = {}, None
    for t in sorted(hours):
        if hours[t].weather != DRY_CLASS:
            latest, since[t] = t, 0
        else:
            since[t] = (t - latest) // HOUR if latest else None
    lengths = Counter(since[t] for t, r in hours.items() if r.temp_f is not None)
    counts = defaultdict(Counter)
    for trip in trips:
        counts[cell(build.grid, trip.pickup_lat, trip.pickup_lon)][since[hour_of(trip)]] += 1
    dry_hours = sum(n for k, n in lengths.items() if k != 0)
    got = {(r.bin_lat, r.bin_lon): r for r in queries.cell_recovery_after_rain(spark, sf001).collect()}
    assert got.keys() == counts.keys()
    for at, own in counts.items():
        wet, dry = own[0] / lengths[0], sum(n for k, n in own.items() if k != 0) / dry_hours
        after = [k for k in sorted(k for k in lengths if k) if (own[k] / lengths[k] <= dry if wet > dry else own[k] / lengths[k] >= dry)]
        want = 0 if wet == dry else after[0] if after else None
        assert close(got[at].wet_rate, wet) and close(got[at].dry_rate, dry) and got[at].recovery_hours == want


def test_cell_rates_by_temperature_are_held_against_the_season(spark, sf001, load):
    build, hours, trips = load
    known = [(t, r.temp_band) for t, r in hours.items() if r.temp_f is not None]
    bands, months = Counter(b for _, b in known), Counter((t.year, t.month) for t, _ in known)
    counts, monthly = defaultdict(Counter), defaultdict(Counter)
    for trip in trips:
        at = cell(build.grid, trip.pickup_lat, trip.pickup_lon)
        counts[at][trip.temp_band] += 1
        monthly[at][trip.year, trip.month] += 1
    parts = Counter((b, t.year, t.month) for t, b in known)
    got = defaultdict(dict)
    for r in queries.cell_demand_by_temperature(spark, sf001).collect():
        got[r.bin_lat, r.bin_lon][r.temp_band] = r
    assert got.keys() == counts.keys()
    for at, rows in got.items():
        assert rows.keys() == bands.keys()
        beyond = []
        for band, row in rows.items():
            usual = sum(parts[band, *m] * monthly[at][m] / n for m, n in months.items()) / bands[band]
            rate = counts[at][band] / bands[band]
            beyond.append(rate - usual)
            assert (row.n_hours, row.n_pickups) == (bands[band], counts[at][band])
            assert close(row.pickups_per_hour, rate) and close(row.usual_per_hour, usual)
        assert all(close(r.swing, max(beyond) - min(beyond)) for r in rows.values())


def metres(lat1, lon1, lat2, lon2):
    p, q = math.radians(lat1), math.radians(lat2)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))


def test_forecast_beats_the_plain_one_on_unseen_months(spark, sf001, load):
    build, _, trips = load
    grid = build.fixed_grid()
    learned, found = Counter(), Counter()
    for t in trips:
        at = tuple(b // 20 for b in cell(grid, t.pickup_lat, t.pickup_lon, clamp=False))
        (learned if t.month < 10 else found)[(*at, t.hour_band) if t.month < 10 else (*at, t.pickup_ts.date(), t.hour_band)] += 1
    rows = queries.forecast_area_demand(spark, sf001).collect()
    areas = {k[:2] for k in learned}
    assert len(rows) == len(areas) * 92 * 6 == len({tuple(r)[:4] for r in rows})
    assert all(r.n_pickups == found[tuple(r)[:4]] and r.forecast >= 0 for r in rows)
    plain = sum((learned[r.area_lat, r.area_lon, r.hour_band] / 273 - r.n_pickups) ** 2 for r in rows)
    assert sum((r.forecast - r.n_pickups) ** 2 for r in rows) <= plain
