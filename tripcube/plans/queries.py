"""Named jobs over a folder of landed tables: each takes (spark, folder) and returns a DataFrame.

Jobs that need the cube share one staged build per folder and session (``build_for``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube.config import Box
from tripcube.operators import (
    analysis,
    demand,
    forecast,
    point_store,
    quality,
    regions,
    storms,
    temperature,
    tiles,
    weather_gaps,
)
from tripcube.operators import weather_hotspots as hotspots
from tripcube.operators import selection as sel_ops
from tripcube.functions.calendar import KEY
from tripcube.operators.cube import CUBE_COLUMNS
from tripcube.operators.hourly import OBSERVATION_CLASS_COLUMNS
from tripcube.operators.trips import CLEAN_COLUMNS, ENRICHED_COLUMNS
from tripcube.plans.build import build_for
from tripcube.session import stage
from tripcube.sources import landed
from tripcube.sources.trips import parse_trip_lines as parse_trips
from tripcube.sources.weather import parse_weather_lines as parse_weather

RAIN_DROPOFFS = {"endpoint": "dropoff", "weather": "Rain"}

# Where the dashboard's map opens.
MAP_VIEW = Box(min_latitude=40.70, max_latitude=40.73, min_longitude=-74.02, max_longitude=-73.99)

# Months that the demand forecast learns from, its trial months at their end, and those it forecasts.
LEARNED_DAYS = dt.date(2015, 1, 1), dt.date(2015, 9, 30)
TRIED_FROM = dt.date(2015, 7, 1)
FORECAST_DAYS = dt.date(2015, 10, 1), dt.date(2015, 12, 31)


def parse_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trip rows from the landed trip CSV lines."""
    return parse_trips(landed.trip_lines(spark, folder))


def parse_weather_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations from the landed weather-station lines."""
    return parse_weather(landed.weather_lines(spark, folder))


def hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """One observation per local hour, with weather code, class and temperature band."""
    return build_for(spark, folder).hourly


def observation_weather_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every report classified by its own codes and keyed by local hour."""
    return build_for(spark, folder).observation_classes.select(*OBSERVATION_CLASS_COLUMNS)


def enriched_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with the observation of their local pickup hour (table form of the enrich job)."""
    return build_for(spark, folder).enriched.select(*ENRICHED_COLUMNS)


def clean_trip_points(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched trips inside the study box with a known temperature, with six dimensions."""
    return build_for(spark, folder).clean.select(*CLEAN_COLUMNS)


def cube_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The grid sized from the extent of all clean trip endpoints (no row when there are none)."""
    return build_for(spark, folder).grid_frame()


def heatmap_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The cube: endpoint counts per six dimensions and raw grid cell."""
    return build_for(spark, folder).cube.select(*CUBE_COLUMNS)


def cube_on_fixed_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The cube on the study-box grid, so cubes of different loads line up."""
    return build_for(spark, folder).fixed_grid_cube.select(*CUBE_COLUMNS)


def cube_slice_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cells, points and largest cell count of each slice."""
    return build_for(spark, folder).slices


def rain_dropoff_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Where trips end when it rains: dropoff heatmap of all rain hours as weighted cell centres."""
    build = build_for(spark, folder)
    if build.grid is None:
        return spark.createDataFrame(
            [], "bin_lat bigint, bin_lon bigint, latitude double, longitude double, weight bigint"
        )
    return sel_ops.query_heatmap(build.cube, build.grid, RAIN_DROPOFFS)


def _selection_inputs(spark: SparkSession, folder: str):
    build = build_for(spark, folder)
    return build, landed.selections(spark, folder)


def selection_heatmaps(spark: SparkSession, folder: str, placement: str = "clamp") -> DataFrame:
    """Every logged selection answered with its heatmap."""
    build, sels = _selection_inputs(spark, folder)
    return sel_ops.selection_heatmaps(sels, build.rollups, build.domains, build.cell_grid, placement)


def selection_heatmaps_wrapped(spark: SparkSession, folder: str) -> DataFrame:
    """Selection heatmaps with row-major wrap placement of far-edge cells (flat-array layout)."""
    return selection_heatmaps(spark, folder, placement="wrap")


def selection_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Selected trip points per logged selection, as a number and display text."""
    build, sels = _selection_inputs(spark, folder)
    return sel_ops.selection_totals(sels, build.slices, build.domains)


def selection_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Bar-chart counts per selection, dimension and value."""
    build, sels = _selection_inputs(spark, folder)
    return sel_ops.selection_facets(sels, build.slices, build.domains)


def compare_panels(spark: SparkSession, folder: str) -> DataFrame:
    """The two latest panels of each session side by side on one grid."""
    build, sels = _selection_inputs(spark, folder)
    return sel_ops.compare_panels(sels, build.rollups, build.domains, build.cell_grid)


def selection_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Dropoffs minus pickups per cell under each selection's time and weather filters."""
    build, sels = _selection_inputs(spark, folder)
    return sel_ops.selection_net_flow(sels, build.rollups, build.domains, build.cell_grid)


def selected_points_total(spark: SparkSession, folder: str, selection: dict) -> DataFrame:
    return sel_ops.selected_total(build_for(spark, folder).cube, selection)


# -- data quality ---------------------------------------------------------------------------


def quarantine_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected trip lines with their first failing reason, written as a quarantine table."""
    build = build_for(spark, folder)
    return stage(quality.quarantine_trip_lines(build.facts), build.new_path("trip_quarantine"))


def trip_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Landed trip lines per outcome: header, clean or each rejection reason."""
    return quality.trip_reject_summary(spark, build_for(spark, folder).facts)


def validate_weather_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Weather lines that cannot serve as an hourly observation, written as a quarantine table."""
    build = build_for(spark, folder)
    rejected = quality.validate_weather_lines(landed.weather_lines(spark, folder))
    return stage(rejected, build.new_path("weather_quarantine"))


def strict_input_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report of every line a strict reader would fail on (use ``enforce_strict_inputs`` to fail)."""
    return quality.strict_input_problems(
        landed.trip_lines(spark, folder), landed.weather_lines(spark, folder)
    )


def duplicate_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Trip lines delivered more than once."""
    return quality.duplicate_trip_lines(landed.trip_lines(spark, folder))


def late_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that landed in a later month's file than their pickup month."""
    return quality.late_trip_lines(landed.trip_lines(spark, folder))


def missing_weather_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Local hours with trips but no observation."""
    return quality.missing_weather_hours(build_for(spark, folder).facts)


def dst_trip_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Trips in daylight-saving gaps and overlaps, and how many still got weather."""
    return quality.dst_trip_anomalies(build_for(spark, folder).facts)


def observation_choice_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What the keep-first-per-hour rule kept and lost."""
    build = build_for(spark, folder)
    classes = observation_weather_classes(spark, folder)
    return analysis.observation_choice_audit(classes, build.hourly, build.hourly_rows)


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reports, hours covered and hourly choices per weather station."""
    build = build_for(spark, folder)
    return analysis.station_coverage(observation_weather_classes(spark, folder), build.hourly)


# -- weather versus demand ------------------------------------------------------------------


def hourly_trip_weather_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every local hour with weather, with its trip and clean-trip counts."""
    build = build_for(spark, folder)
    return analysis.hourly_trip_weather_series(build.hourly, build.facts)


def trips_per_hour_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.trips_per_hour_by_weather(hourly_trip_weather_series(spark, folder))


def trips_per_hour_by_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.trips_per_hour_by_temperature(hourly_trip_weather_series(spark, folder))


def weather_trip_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.weather_trip_correlation(hourly_trip_weather_series(spark, folder))


def weather_transition_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per hour when precipitation starts, stops, continues or stays away."""
    return analysis.weather_transition_demand(hourly_trip_weather_series(spark, folder))


def storm_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What each spell of precipitation did to the number of trips, against comparable dry hours."""
    codes = build_for(spark, folder).hourly.select(*KEY, "weather_code")
    return storms.storm_impact(hourly_trip_weather_series(spark, folder).join(codes, list(KEY)))


def stand_queue_after_rain(spark: SparkSession, folder: str) -> DataFrame:
    """How the time between two pickups at busy stands changes in the hours around rain."""
    build = build_for(spark, folder)
    return storms.stand_gaps_around_rain(
        build.clean_trips, build.hourly, build.hourly_rows, build.fixed_grid(), build.new_path("stands")
    )


def forecast_area_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per city area and time of day in the last quarter, beside a forecast that has not seen them."""
    build = build_for(spark, folder)
    return forecast.forecast_areas(
        build.clean_trips, build.hourly, build.fixed_grid(), build.new_path("forecast"), LEARNED_DAYS, FORECAST_DAYS, TRIED_FROM
    )


def fill_weather_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Trips without weather in their hour, with the nearest station report."""
    build = build_for(spark, folder)
    return weather_gaps.fill_weather_gaps(build.facts, build.observation_classes)


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.weekday_hour_profile(build_for(spark, folder).facts)


def trip_distance_haversine(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.trip_distance_haversine(build_for(spark, folder).facts)


def distance_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.distance_by_weather(build_for(spark, folder).facts)


def distance_quantiles_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.distance_quantiles_by_weather(build_for(spark, folder).facts)


# -- cells ----------------------------------------------------------------------------------


def _cube_and_grid(spark: SparkSession, folder: str):
    build = build_for(spark, folder)
    return build, build.cube, build.cell_grid


def od_cell_flows(spark: SparkSession, folder: str) -> DataFrame:
    build = build_for(spark, folder)
    return analysis.od_cell_flows(build.clean, build.cell_grid)


def top_cells_by_month(spark: SparkSession, folder: str) -> DataFrame:
    _, cube, grid = _cube_and_grid(spark, folder)
    return analysis.top_cells_by_month(cube, grid)


def wet_dry_cell_shift(spark: SparkSession, folder: str) -> DataFrame:
    _, cube, grid = _cube_and_grid(spark, folder)
    return analysis.wet_dry_cell_shift(cube, grid)


def cell_recovery_after_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Hours after rain until a cell's pickups are back at their dry level."""
    build = build_for(spark, folder)
    return storms.recovery_after_rain(build.clean_trips, build.hourly, build.hourly_rows, build.cell_grid)


def cell_demand_by_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per hour of each cell in each temperature band, against what the season alone would give."""
    build = build_for(spark, folder)
    path = build.new_path("cells_by_temperature")
    return temperature.demand_by_temperature(build.clean_trips, build.hourly, build.cell_grid, path)


def weather_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Places that draw more pickups or dropoffs in some weather than chance explains."""
    build = build_for(spark, folder)
    return hotspots.weather_hotspots(build.fixed_grid_cube, build.fixed_grid(), build.new_path("weather_hotspots"))


def heatmap_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Points per web-map square, endpoint and weather for every zoom level of the map."""
    build = build_for(spark, folder)
    return tiles.write_tiles(build.clean, build.new_path("tiles"))


def trips_in_map_rectangle(spark: SparkSession, folder: str, box: Box = MAP_VIEW) -> DataFrame:
    """Pickups and dropoffs inside a rectangle, read from a table of all points."""
    build = build_for(spark, folder)
    path = build.new_path("points")
    point_store.write_points(build.clean_trips, build.n_clean, path)
    return point_store.points_in(spark, path, box)


def approx_heavy_cells(spark: SparkSession, folder: str) -> DataFrame:
    _, cube, grid = _cube_and_grid(spark, folder)
    return analysis.heavy_cells(cube, grid)


def approx_distinct_cells_per_slice(spark: SparkSession, folder: str) -> DataFrame:
    build = build_for(spark, folder)
    return analysis.approx_distinct_cells_per_slice(build.clean, build.cell_grid)


def cube_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The cube's laws; raises when they do not hold."""
    build = build_for(spark, folder)
    n_clean = build.clean.count()
    audit = analysis.cube_consistency_audit(build.cube, build.cell_grid, n_clean)
    row = audit.first()
    if not row["laws_hold"]:
        raise CubeLawError(f"cube laws do not hold: {row.asDict()}")
    return spark.createDataFrame([row], audit.schema)


class CubeLawError(RuntimeError):
    """The cube does not hold twice the clean trips, or endpoints are unbalanced."""


def label_facets(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.label_facets(build_for(spark, folder).slices)


# -- selection log --------------------------------------------------------------------------


def session_activity(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.session_activity(landed.selections(spark, folder))


def popular_selection_values(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.popular_selection_values(landed.selections(spark, folder))


def selection_cell_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each selection's heatmap as shares of its total."""
    heat = selection_heatmaps(spark, folder)
    totals = selection_totals(spark, folder).where(F.col("total") > 0)
    return heat.join(totals, "selection_id").select(
        "selection_id", "bin_lat", "bin_lon", (F.col("weight") / F.col("total")).alias("share")
    )


def selection_top_cells(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return sel_ops.top_cells(selection_heatmaps(spark, folder), k)


def smooth_selection_heatmaps(spark: SparkSession, folder: str, radius: int = 1) -> DataFrame:
    return sel_ops.smooth_heatmaps(selection_heatmaps(spark, folder), radius)


def sampled_heatmap_estimate(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Selection heatmaps estimated from a Bernoulli sample of the clean trips, scaled up."""
    build, sels = _selection_inputs(spark, folder)
    return sel_ops.sampled_selection_heatmaps(
        sels, build.clean, build.cell_grid, build.domains, fraction, seed
    )


def hotspot_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Busy pickup cells grouped into connected regions (eight-neighbour links)."""
    build = build_for(spark, folder)
    return regions.hotspot_regions(build.cube, build.cell_grid, build.new_path("hotspots"))


def hourly_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares additive model of hourly trips on weather, temperature and calendar."""
    return demand.fit_hourly_demand(hourly_trip_weather_series(spark, folder))
