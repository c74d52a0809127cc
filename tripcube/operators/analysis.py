"""Weather-versus-demand studies, distances, cell rankings and audits over the staged tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcube.config import DIMENSIONS
from tripcube.functions.calendar import KEY, hour_band, key_timestamp, weekday_of
from tripcube.functions.labels import (
    hour_band_label,
    month_label,
    temperature_band_label,
    weekday_label,
)
from tripcube.functions.spatial import haversine_m
from tripcube.functions.weather import is_wet, temperature_band, trimmed_weather_name
from tripcube.operators.cube import clamp_cells, stack_endpoints
from tripcube.operators.grid import Grid
from tripcube.operators.selection import CHOICE_COLUMNS, distinct_selections
from tripcube.session import maybe_broadcast

COORDS = ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")


def trip_distance_m() -> Column:
    return haversine_m(
        F.col("pickup_lat"), F.col("pickup_lon"), F.col("dropoff_lat"), F.col("dropoff_lon")
    )


# -- hourly series --------------------------------------------------------------------------


def hourly_trip_weather_series(hourly: DataFrame, facts: DataFrame) -> DataFrame:
    """Every hour with weather, its trip count (enriched rows) and clean count, 0 when none."""
    counts = (
        facts.where(F.col("obs_line_no").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_if(F.col("outcome") == "clean").alias("n_clean"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return hourly.select(*KEY, "weather", "temp_f").join(counts, list(KEY), "left").select(
        *KEY, "weather", "temp_f",
        F.coalesce("n_trips", zero).alias("n_trips"),
        F.coalesce("n_clean", zero).alias("n_clean"),
    )


def _rates(df: DataFrame, by: list[Column]) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.sum("n_trips").cast("bigint").alias("n_trips"),
    ).withColumn("trips_per_hour", F.col("n_trips") / F.col("n_hours"))


def trips_per_hour_by_weather(series: DataFrame) -> DataFrame:
    return _rates(series, [F.col("weather"), hour_band(F.col("hour")).alias("hour_band")])


def trips_per_hour_by_temperature(series: DataFrame) -> DataFrame:
    known = series.where(F.col("temp_f").isNotNull())
    return _rates(
        known,
        [temperature_band(F.col("temp_f")).alias("temp_band"), hour_band(F.col("hour")).alias("hour_band")],
    )


def _pearson(x: Column, y: Column) -> Column:
    """Pearson correlation, NULL with fewer than two pairs or a constant variable."""
    pair = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(pair, x), F.when(pair, y)
    ok = (F.count(xs) >= 2) & (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when(ok, F.corr(xs, ys))


def weather_trip_correlation(series: DataFrame) -> DataFrame:
    wet = F.when(is_wet(F.col("weather")), 1.0).otherwise(0.0)
    trips = F.col("n_trips").cast("double")
    return series.groupBy(hour_band(F.col("hour")).alias("hour_band")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        _pearson(wet, trips).alias("corr_wet"),
        _pearson(F.col("temp_f").cast("double"), trips).alias("corr_temp"),
    )


def weekday_hour_profile(facts: DataFrame) -> DataFrame:
    enriched = facts.where(F.col("obs_line_no").isNotNull())
    return enriched.groupBy(
        weekday_of(F.col("year"), F.col("month"), F.col("day")).alias("weekday"), "hour"
    ).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(is_wet(F.col("weather"))).alias("n_wet"),
    )


# -- distances ------------------------------------------------------------------------------


def trip_distance_haversine(facts: DataFrame) -> DataFrame:
    """Great-circle metres between the two endpoints of every trip with four coordinates."""
    placed = facts.where(F.col("pickup_lat").isNotNull() & F.col("pickup_lon").isNotNull()
                         & F.col("dropoff_lat").isNotNull() & F.col("dropoff_lon").isNotNull())
    return placed.select("source_file", "line_no", trip_distance_m().alias("distance_m"), "trip_distance")


def distance_by_weather(facts: DataFrame) -> DataFrame:
    clean = facts.where(F.col("outcome") == "clean")
    return clean.groupBy("weather").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg(trip_distance_m()).alias("mean_distance_m"),
        F.avg("trip_distance").alias("mean_reported_miles"),
    )


def distance_quantiles_by_weather(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (rank error at most n / accuracy) that are actual distances."""
    clean = facts.where(F.col("outcome") == "clean")
    q = F.percentile_approx(trip_distance_m(), [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy("weather").agg(F.count(F.lit(1)).alias("n_trips"), q.alias("_q")).select(
        "weather", "n_trips",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


# -- cells ----------------------------------------------------------------------------------


def od_cell_flows(clean: DataFrame, grid: Grid) -> DataFrame:
    """Trips per (pickup cell, dropoff cell), cells clamped to the grid."""
    cells = clean.select(
        grid.clamp_lat(grid.bin_lat(F.col("pickup_lat"))).alias("from_lat"),
        grid.clamp_lon(grid.bin_lon(F.col("pickup_lon"))).alias("from_lon"),
        grid.clamp_lat(grid.bin_lat(F.col("dropoff_lat"))).alias("to_lat"),
        grid.clamp_lon(grid.bin_lon(F.col("dropoff_lon"))).alias("to_lon"),
    )
    return cells.groupBy("from_lat", "from_lon", "to_lat", "to_lon").agg(
        F.count(F.lit(1)).alias("n_trips")
    )


def top_cells_by_month(cube: DataFrame, grid: Grid, k: int = 5) -> DataFrame:
    weights = clamp_cells(cube, grid).groupBy("month", "endpoint", "bin_lat", "bin_lon").agg(
        F.sum("n").cast("bigint").alias("weight")
    )
    w = Window.partitionBy("month", "endpoint").orderBy(
        F.col("weight").desc(), F.col("bin_lat").asc(), F.col("bin_lon").asc()
    )
    ranked = weights.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", "endpoint", "rank", "bin_lat", "bin_lon", "weight")


def wet_dry_cell_shift(cube: DataFrame, grid: Grid) -> DataFrame:
    wet = is_wet(F.col("weather"))
    cells = clamp_cells(cube, grid).groupBy("endpoint", "bin_lat", "bin_lon").agg(
        F.sum(F.when(wet, F.col("n")).otherwise(0)).cast("bigint").alias("wet_n"),
        F.sum(F.when(~wet, F.col("n")).otherwise(0)).cast("bigint").alias("dry_n"),
    )
    totals = cells.groupBy("endpoint").agg(
        F.sum("wet_n").alias("_wet_total"), F.sum("dry_n").alias("_dry_total")
    )

    def share(n: str, total: str) -> Column:
        return F.when(F.col(total) > 0, F.col(n) / F.col(total)).otherwise(F.lit(0.0))

    joined = cells.join(F.broadcast(totals), "endpoint")  # two rows, one per endpoint
    out = joined.select(
        "endpoint", "bin_lat", "bin_lon", "wet_n", "dry_n",
        share("wet_n", "_wet_total").alias("share_wet"),
        share("dry_n", "_dry_total").alias("share_dry"),
    ).withColumn("shift", F.col("share_wet") - F.col("share_dry"))
    return out.where((F.col("wet_n") + F.col("dry_n")) > 0)


def heavy_cells(cube: DataFrame, grid: Grid, threshold: float = 0.01) -> DataFrame:
    """Cells holding more than ``threshold`` of an endpoint's points (counts from the cube)."""
    cells = clamp_cells(cube, grid).groupBy("endpoint", "bin_lat", "bin_lon").agg(
        F.sum("n").cast("bigint").alias("approx_n")
    )
    totals = cells.groupBy("endpoint").agg(F.sum("approx_n").alias("_total"))
    joined = cells.join(F.broadcast(totals), "endpoint")  # two rows, one per endpoint
    return joined.where(F.col("approx_n") > F.lit(threshold) * F.col("_total")).select(
        "endpoint", "bin_lat", "bin_lon", "approx_n",
        (F.col("approx_n") / F.col("_total")).alias("share"),
    )


def approx_distinct_cells_per_slice(clean: DataFrame, grid: Grid, lg_config_k: int = 14) -> DataFrame:
    """Distinct-cell estimate per slice from an HLL sketch (Apache DataSketches), straight from
    the clean trips. The sketch keeps exact coupons while a slice has few cells and switches to
    HLL registers beyond that (relative error about 0.8% at lgConfigK 14); sketches merge, so
    the aggregate is partial before the shuffle."""
    points = stack_endpoints(clean)
    cell = F.xxhash64(grid.bin_lat(F.col("lat")), grid.bin_lon(F.col("lon")))
    return points.groupBy(*DIMENSIONS).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(cell, lg_config_k)).alias("approx_cells")
    )


def cube_consistency_audit(cube: DataFrame, grid: Grid, n_clean: int) -> DataFrame:
    """One row of cube laws: point totals, endpoint balance, far-edge and wrap-lost points."""
    k = F.col("bin_lat") * F.lit(grid.nbins_longitude) + F.col("bin_lon")
    edge = (F.col("bin_lat") == F.lit(grid.nbins_latitude)) | (
        F.col("bin_lon") == F.lit(grid.nbins_longitude)
    )
    zero = F.lit(0).cast("bigint")
    agg = cube.agg(
        F.coalesce(F.sum("n"), zero).cast("bigint").alias("n_points"),
        F.coalesce(F.sum(F.when(F.col("endpoint") == "pickup", F.col("n"))), zero).cast("bigint").alias("n_pickup"),
        F.coalesce(F.sum(F.when(F.col("endpoint") == "dropoff", F.col("n"))), zero).cast("bigint").alias("n_dropoff"),
        F.coalesce(F.sum(F.when(edge, F.col("n"))), zero).cast("bigint").alias("n_edge"),
        F.coalesce(F.sum(F.when(k >= F.lit(grid.n_cells), F.col("n"))), zero).cast("bigint").alias("n_wrap_lost"),
    )
    out = agg.select(F.lit(n_clean).cast("bigint").alias("n_clean"), "*")
    laws = (F.col("n_points") == 2 * F.col("n_clean")) & (F.col("n_pickup") == F.col("n_dropoff"))
    return out.withColumn("laws_hold", laws)


def label_facets(slices: DataFrame) -> DataFrame:
    """Display label of every dimension value present in the cube."""
    labels = {
        "month": month_label(F.col("_v")),
        "weekday": weekday_label(F.col("_v")),
        "hour_band": hour_band_label(F.col("_v")),
        "temp_band": temperature_band_label(F.col("_v")),
        "weather": F.col("_v").cast("string"),
        "endpoint": F.col("_v").cast("string"),
    }
    parts = []
    for d in DIMENSIONS:
        values = slices.select(F.col(d).alias("_v")).distinct()
        parts.append(values.select(
            F.lit(d).alias("dimension"), F.col("_v").cast("string").alias("value"),
            labels[d].alias("label"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- weather audits -------------------------------------------------------------------------


def observation_choice_audit(classes: DataFrame, hourly: DataFrame, hourly_rows: int) -> DataFrame:
    """Per local hour: reports, stations, the kept report and what the keep-first rule lost."""
    kept = hourly.select(
        *KEY, F.col("usaf").alias("kept_usaf"), F.col("obs_ts").alias("kept_obs_ts"),
        F.col("temp_f").isNotNull().alias("kept_has_temp"), F.col("weather").alias("_kept_weather"),
    )
    joined = classes.join(maybe_broadcast(kept, hourly_rows), list(KEY), "inner")
    return joined.groupBy(*KEY, "kept_usaf", "kept_obs_ts", "kept_has_temp").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_distinct("usaf").alias("n_stations"),
        F.bool_or(F.col("temp_f").isNotNull()).alias("any_has_temp"),
        F.bool_or(F.col("weather") != F.col("_kept_weather")).alias("weather_disagrees"),
    ).select(
        *KEY, "n_obs", "n_stations", "kept_usaf", "kept_obs_ts", "kept_has_temp",
        "any_has_temp", "weather_disagrees",
    )


def station_coverage(classes: DataFrame, hourly: DataFrame) -> DataFrame:
    per_station = classes.groupBy("usaf").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct(*[F.col(k) for k in KEY]).alias("n_hours"),
        F.count_if(F.col("temp_f").isNull()).alias("n_no_temp"),
        F.min("obs_ts").alias("first_obs_ts"),
        F.max("obs_ts").alias("last_obs_ts"),
    )
    kept = hourly.groupBy("usaf").agg(F.count(F.lit(1)).alias("n_kept"))
    return per_station.join(kept, "usaf", "left").select(
        "usaf", "n_reports", "n_hours",
        F.coalesce("n_kept", F.lit(0).cast("bigint")).alias("n_kept"),
        "n_no_temp", "first_obs_ts", "last_obs_ts",
    )


# -- selection log --------------------------------------------------------------------------


def _clean_list(c: Column) -> Column:
    return F.array_sort(F.array_distinct(F.coalesce(c, F.array())))


def session_activity(selections: DataFrame) -> DataFrame:
    d = distinct_selections(selections)
    weathers = F.transform(
        F.coalesce(F.col("weathers"), F.array().cast("array<string>")),
        lambda w: F.lower(F.regexp_replace(w, r"^\s+|\s+$", "")),
    )
    filters = F.to_json(F.struct(
        F.col("endpoint"),
        _clean_list(F.col("months")).alias("m"),
        _clean_list(F.col("weekdays")).alias("w"),
        _clean_list(F.col("hour_bands")).alias("h"),
        F.array_sort(F.array_distinct(weathers)).alias("x"),
        _clean_list(F.col("temp_bands")).alias("t"),
    ))
    return d.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("panel") == 1).alias("n_left"),
        F.count_if(F.col("panel") == 2).alias("n_right"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count_distinct(filters).alias("n_distinct_filters"),
    )


def popular_selection_values(selections: DataFrame) -> DataFrame:
    d = distinct_selections(selections)
    values = {
        dim: F.array_distinct(F.transform(F.col(col), lambda v: v.cast("string")))
        for dim, col in CHOICE_COLUMNS.items()
    }
    values["weather"] = F.array_distinct(F.transform(F.col("weathers"), trimmed_weather_name))
    values["endpoint"] = F.when(F.col("endpoint").isNotNull(), F.array(F.col("endpoint")))
    pairs = F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.coalesce(v, F.array().cast("array<string>")).alias("values"))
        for dim, v in values.items()
    ])
    exploded = d.select(F.inline(pairs)).select("dimension", F.explode("values").alias("value"))
    return exploded.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n_selections")
    )


def weather_transition_demand(series: DataFrame) -> DataFrame:
    """Trips per hour by whether the previous local hour and this one had precipitation.

    Each hour is paired with the hour before it through an equi-join on the shifted hour
    timestamp (no window over the whole series, so no single-partition sort). Hours whose
    previous hour has no weather row are left out. Transition is 'dry->dry', 'dry->wet',
    'wet->dry' or 'wet->wet'; per time-of-day band: n_hours, n_trips, trips_per_hour.
    """
    hour_ts = key_timestamp(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    state = F.when(is_wet(F.col("weather")), F.lit("wet")).otherwise(F.lit("dry"))
    now = series.select(hour_ts.alias("_t"), "hour", "n_trips", state.alias("_now"))
    before = series.select(
        (hour_ts + F.expr("INTERVAL 1 HOUR")).alias("_t"), state.alias("_before")
    )
    paired = now.join(before, "_t", "inner")
    return _rates(
        paired,
        [
            F.concat(F.col("_before"), F.lit("->"), F.col("_now")).alias("transition"),
            hour_band(F.col("hour")).alias("hour_band"),
        ],
    )
