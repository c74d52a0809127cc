"""Spark jobs against independent DuckDB SQL over the sf0.01 tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.compare import diff, duck_rows, spark_rows
from tripcube.plans import queries as jobs
from tripcube.plans import export
from tripcube.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "hourly_weather": jobs.hourly_weather,
    "enrich_trips_with_weather": export.enrich_trips_with_weather,
    "clean_trip_points": jobs.clean_trip_points,
    "cube_grid": jobs.cube_grid,
    "build_heatmap_cube": jobs.heatmap_cube,
    "rain_dropoff_heatmap": jobs.rain_dropoff_heatmap,
    "selection_totals": jobs.selection_totals,
    "trip_reject_summary": jobs.trip_reject_summary,
    "parse_trip_lines": jobs.parse_trip_lines,
    "parse_weather_lines": jobs.parse_weather_lines,
    "duplicate_trip_lines": jobs.duplicate_trip_lines,
    "late_trip_lines": jobs.late_trip_lines,
    "validate_weather_lines": jobs.validate_weather_lines,
    "observation_choice_audit": jobs.observation_choice_audit,
    "hourly_trip_weather_series": jobs.hourly_trip_weather_series,
    "weekday_hour_profile": jobs.weekday_hour_profile,
    "cube_slice_summary": jobs.cube_slice_summary,
    "od_cell_flows": jobs.od_cell_flows,
    "top_cells_by_month": jobs.top_cells_by_month,
    "trip_distance_haversine": jobs.trip_distance_haversine,
    "popular_selection_values": jobs.popular_selection_values,
    "session_activity": jobs.session_activity,
    "strict_input_check": jobs.strict_input_check,
    "trips_per_hour_by_weather": jobs.trips_per_hour_by_weather,
    "distance_by_weather": jobs.distance_by_weather,
    "quarantine_trip_lines": jobs.quarantine_trip_lines,
    "selection_heatmaps": jobs.selection_heatmaps,
    "wet_dry_cell_shift": jobs.wet_dry_cell_shift,
    "missing_weather_hours": jobs.missing_weather_hours,
    "dst_trip_anomalies": jobs.dst_trip_anomalies,
    "station_coverage": jobs.station_coverage,
}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in ("trip_lines", "weather_lines", "selections"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    df = JOBS[name](spark, sf001)
    got = spark_rows(df)
    want = duck_rows(duck, REFERENCE_SQL[name], df.columns)
    assert got == want, diff(got, want)
