"""Analyses checked against brute-force Python over collected rows (small sf0.01 inputs)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tripcube.plans import queries as jobs
from tripcube.plans.build import build_for


def test_hotspot_regions_equal_union_find(spark, sf001):
    build = build_for(spark, sf001)
    grid = build.grid
    got = {(r.bin_lat, r.bin_lon): (r.weight, r.region_id, r.region_cells, r.region_weight)
           for r in jobs.hotspot_regions(spark, sf001).collect()}
    cells = {}
    for r in build.cube.where(F.col("endpoint") == "pickup").collect():
        key = (min(r.bin_lat, grid.nbins_latitude - 1), min(r.bin_lon, grid.nbins_longitude - 1))
        cells[key] = cells.get(key, 0) + r.n
    busy = {k: w for k, w in cells.items() if w >= 2}
    parent = {k: k for k in busy}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for (i, j) in busy:
        for di in (-1, 0, 1):
            for dj in (-1, 0, 1):
                n = (i + di, j + dj)
                if n in busy:
                    a, b = find((i, j)), find(n)
                    if a != b:
                        parent[a] = b
    groups = {}
    for k in busy:
        groups.setdefault(find(k), []).append(k)
    want = {}
    for members in groups.values():
        rid = min(i * grid.nbins_longitude + j for i, j in members)
        total = sum(busy[m] for m in members)
        for m in members:
            want[m] = (busy[m], rid, len(members), total)
    assert got == want


def test_demand_model_equals_numpy_least_squares(spark, sf001):
    model = jobs.hourly_demand_model(spark, sf001).orderBy("year", "month", "day", "hour").collect()
    series = jobs.hourly_trip_weather_series(spark, sf001).orderBy("year", "month", "day", "hour").collect()
    import datetime as dt

    names, rows = {}, []
    for r in series:
        band = "null" if r.temp_f is None else str(max(0, r.temp_f // 20 + 1))
        wd = dt.date(r.year, r.month, r.day).weekday()
        feats = ["1", f"w{r.weather}", f"t{band}", f"h{r.hour}", f"d{wd}", f"m{r.month}"]
        rows.append([names.setdefault(f, len(names)) for f in feats])
    x = np.zeros((len(rows), len(names)))
    for i, idx in enumerate(rows):
        x[i, idx] = 1.0
    y = np.array([r.n_trips for r in series], dtype=float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fitted = x @ beta
    got = np.array([r.fitted for r in model])
    assert np.allclose(got, fitted, atol=1e-6)
    assert all(abs(r.residual - (r.n_trips - r.fitted)) < 1e-9 for r in model)


def test_cube_laws_and_audit(spark, sf001):
    audit = jobs.cube_consistency_audit(spark, sf001).first()
    assert audit.laws_hold and audit.n_points == 2 * audit.n_clean
    summary = jobs.trip_reject_summary(spark, sf001)
    assert summary.count() == 9
    total = summary.agg(F.sum("n_lines")).first()[0]
    assert total == spark.read.parquet(f"{sf001}/trip_lines.parquet").count()


def test_quantiles_are_observed_distances_within_rank_error(spark, sf001):
    q = {r.weather: r for r in jobs.distance_quantiles_by_weather(spark, sf001).collect()}
    clean = jobs.clean_trip_points(spark, sf001).select("source_file", "line_no", "weather")
    dist = jobs.trip_distance_haversine(spark, sf001)
    rows = clean.join(dist, ["source_file", "line_no"]).collect()
    by = {}
    for r in rows:
        by.setdefault(r.weather, []).append(r.distance_m)
    for w, values in by.items():
        values.sort()
        n = len(values)
        assert q[w].n_trips == n
        for p, v in ((0.5, q[w].p50), (0.9, q[w].p90), (0.99, q[w].p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_cells_close_to_exact(spark, sf001):
    approx = jobs.approx_distinct_cells_per_slice(spark, sf001)
    exact = jobs.cube_slice_summary(spark, sf001)
    keys = ["month", "weekday", "hour_band", "weather", "temp_band", "endpoint"]
    joined = exact.join(approx, keys, "full_outer").collect()
    assert all(r.n_cells is not None and r.approx_cells is not None for r in joined)
    errs = [abs(r.approx_cells - r.n_cells) / r.n_cells for r in joined]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_weather_transitions_equal_python_pairing(spark, sf001):
    import datetime as dt

    got = {(r.transition, r.hour_band): (r.n_hours, r.n_trips)
           for r in jobs.weather_transition_demand(spark, sf001).collect()}
    series = {dt.datetime(r.year, r.month, r.day, r.hour): r
              for r in jobs.hourly_trip_weather_series(spark, sf001).collect()}
    want = {}
    for t, r in series.items():
        prev = series.get(t - dt.timedelta(hours=1))
        if prev is None:
            continue
        key = (f"{_state(prev.weather)}->{_state(r.weather)}", r.hour // 4)
        h, n = want.get(key, (0, 0))
        want[key] = (h + 1, n + r.n_trips)
    assert got == want


def test_quarantine_law(spark, sf001):
    from tripcube.plans.build import build_for

    quarantined = jobs.quarantine_trip_lines(spark, sf001).select("source_file", "line_no")
    clean = jobs.clean_trip_points(spark, sf001).select("source_file", "line_no")
    lines = spark.read.parquet(f"{sf001}/trip_lines.parquet")
    headers = lines.where(F.col("line").startswith("VendorID")).select("source_file", "line_no")
    every = quarantined.unionByName(clean).unionByName(headers)
    assert every.count() == lines.count()
    assert every.distinct().count() == lines.count()
    assert build_for(spark, sf001).facts.count() == lines.count()


def _state(weather: str) -> str:
    return "dry" if weather == "NoPrecipitation" else "wet"
