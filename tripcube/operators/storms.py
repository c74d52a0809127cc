"""What spells of precipitation do to demand: while they last, in each grid cell after they end, and at busy stands.

Hours are rows of the hourly weather. There are 8,760 a year whatever the number of trips, so one task
puts them in order; trips are counted by hour or by cell before they meet them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcube.functions.calendar import KEY, clock_seconds, hour_band, key_timestamp, weekday_of
from tripcube.functions.weather import is_wet, weather_class
from tripcube.operators.grid import Grid
from tripcube.session import maybe_broadcast, stage

# A cell is a busy stand if more than this share of all pickups lies in it; so there are fewer than 100.
BUSY_SHARE = 0.01
# Hours before and after rain that are told apart; those further away are usual ones.
NEAR_HOURS = 3


def _in_order():
    return Window.orderBy("clock_hour")


def _clocked(hours: DataFrame) -> DataFrame:
    """Adds `at`, the hour's wall-clock time, and `clock_hour`, its number in wall-clock hours."""
    at = key_timestamp(*[F.col(k) for k in KEY])
    return hours.withColumn("at", at).withColumn("clock_hour", F.floor(clock_seconds(F.col("at")) / 3600))


def storm_impact(series: DataFrame) -> DataFrame:
    """One row per storm: a longest run of wet hours, each one wall-clock hour after the one before.

    `series` has a row for each hour with weather: its key, weather_code, weather and n_trips. The trips expected
    in an hour are the mean of the dry hours of the same month, weekday and hour of day; where an hour has no
    such dry hour, nothing is expected of its storm.
    """
    hours = _clocked(series).withColumn("weekday", weekday_of(F.col("year"), F.col("month"), F.col("day")))
    alike = ["year", "month", "weekday", "hour"]
    dry = hours.where(~is_wet(F.col("weather"))).groupBy(*alike).agg(F.avg("n_trips").alias("usual"))
    # Hours in a row keep the same distance from their place among the wet hours.
    wet = hours.where(is_wet(F.col("weather"))).withColumn("storm", F.col("clock_hour") - F.row_number().over(_in_order()))
    expected = F.when(F.count("usual") == F.count(F.lit(1)), F.sum("usual"))
    return (
        wet.join(dry, alike, "left")
        .groupBy("storm")
        .agg(
            F.min("at").alias("start_hour"), F.max("at").alias("end_hour"), F.count(F.lit(1)).alias("n_hours"),
            weather_class(F.max("weather_code")).alias("weather"), F.sum("n_trips").alias("n_trips"),
            expected.alias("expected_trips"),
        )
        .drop("storm")
        .withColumn("lift", F.try_divide(F.col("n_trips").cast("double"), F.col("expected_trips")))
    )


def hours_since_rain(hourly: DataFrame) -> DataFrame:
    """(hour key, wet, since) of the hours with a temperature: `since` is a dry hour's distance, in wall-clock
    hours, from the latest wet hour before it, or NULL if there is none."""
    wet_hour = F.when(is_wet(F.col("weather")), F.col("clock_hour"))
    latest = F.last(wet_hour, ignorenulls=True).over(_in_order())
    return _clocked(hourly).select(
        *KEY, is_wet(F.col("weather")).alias("wet"), "temp_f",
        F.when(~is_wet(F.col("weather")), F.col("clock_hour") - latest).cast("int").alias("since"),
    ).where("temp_f IS NOT NULL").drop("temp_f")


def recovery_after_rain(trips: DataFrame, hourly: DataFrame, hourly_rows: int, grid: Grid) -> DataFrame:
    """How many hours after rain each cell's pickups per hour are back at their level of dry hours.

    `trips` are clean trips with their hour key. A cell that is busier in rain is back in the first hour after it
    whose rate is no higher than usual, a cell that is quieter in the first whose rate is no lower.
    """
    hours = hours_since_rain(hourly)
    # As many rows as the longest dry spell has hours.
    sizes = hours.groupBy("wet", "since").count().collect()
    n_wet = sum(r["count"] for r in sizes if r["wet"])
    n_dry = sum(r["count"] for r in sizes if not r["wet"])
    lengths = {r["since"]: r["count"] for r in sizes if r["since"] is not None}
    all_since = F.array(*[F.lit(k) for k in sorted(lengths)]).cast("array<int>")
    hours_of = F.create_map(*[F.lit(x) for item in lengths.items() for x in item]) if lengths else None

    counted = trips.join(maybe_broadcast(hours, hourly_rows), list(KEY)).groupBy(
        grid.clamp_lat(grid.bin_lat(F.col("pickup_lat"))).alias("bin_lat"),
        grid.clamp_lon(grid.bin_lon(F.col("pickup_lon"))).alias("bin_lon"),
        "wet", "since",
    ).agg(F.count(F.lit(1)).alias("n"))
    rate = F.lit(None).cast("double") if hours_of is None else F.col("n") / F.try_element_at(hours_of, F.col("since"))
    per_hour = lambda wet, n: F.coalesce(F.sum(F.when(F.col("wet") == wet, F.col("n"))), F.lit(0)) / F.lit(n or None)
    cells = counted.groupBy("bin_lat", "bin_lon").agg(
        per_hour(True, n_wet).cast("double").alias("wet_rate"),
        per_hour(False, n_dry).cast("double").alias("dry_rate"),
        F.collect_list(F.when(F.col("since").isNotNull(), F.struct("since", rate.alias("rate")))).alias("after"),
    )
    busier = F.filter("after", lambda h: h["rate"] > F.col("dry_rate"))
    usual_or_more = F.filter("after", lambda h: h["rate"] >= F.col("dry_rate"))
    # An hour without pickups has no entry; its rate is 0.
    recovery = (
        F.when(F.col("wet_rate") > F.col("dry_rate"), F.array_min(F.array_except(all_since, busier["since"])))
        .when(F.col("wet_rate") < F.col("dry_rate"), F.array_min(usual_or_more["since"]))
        .when(F.col("wet_rate") == F.col("dry_rate"), F.lit(0))
    )
    return cells.select("bin_lat", "bin_lon", "wet_rate", "dry_rate", recovery.cast("int").alias("recovery_hours"))


def hours_from_rain(hourly: DataFrame) -> DataFrame:
    """(hour key, hours_from_rain): 0 in a wet hour, 1 to `NEAR_HOURS` after one, the same below 0 ahead of one.

    The nearer rain counts, of two equally near the past one. Further away it is NULL.
    """
    wet_hour = F.when(is_wet(F.col("weather")), F.col("clock_hour"))
    ahead = _in_order().rowsBetween(Window.currentRow, Window.unboundedFollowing)
    since = F.col("clock_hour") - F.last(wet_hour, ignorenulls=True).over(_in_order())
    until = F.first(wet_hour, ignorenulls=True).over(ahead) - F.col("clock_hour")
    placed = _clocked(hourly).select(*KEY, since.alias("since"), until.alias("until"))
    nearest = F.when(F.col("until") < F.coalesce("since", F.col("until") + 1), -F.col("until")).otherwise(F.col("since"))
    return placed.select(*KEY, F.when(F.abs(nearest) <= NEAR_HOURS, nearest).cast("int").alias("hours_from_rain"))


def stand_gaps_around_rain(trips: DataFrame, hourly: DataFrame, hourly_rows: int, grid: Grid, work: str) -> DataFrame:
    """Seconds between one pickup and the next at busy stands, in the hours before, in and after rain.

    The time since the pickup before belongs to the hour of the later one. `usual_gap_seconds` is what the same pickups
    would have waited at the pace of hours far from rain in the same band of the day; it is NULL if a band has none.
    `trips` are clean trips with their hour key; a repeated trip counts again, with no time between.

    The times between an hour's pickups add up to the time from the last pickup before that hour to the last one in it,
    so a stand needs one row an hour, however many pickups it has. These rows are written to `work`, a new folder.
    """
    cell = ["bin_lat", "bin_lon"]
    clock = clock_seconds(F.col("pickup_ts"))
    counted = trips.groupBy(
        grid.clamp_lat(grid.bin_lat(F.col("pickup_lat"))).alias("bin_lat"),
        grid.clamp_lon(grid.bin_lon(F.col("pickup_lon"))).alias("bin_lon"),
        *KEY,
    ).agg(F.count(F.lit(1)).alias("n"), F.min(clock).alias("first"), F.max(clock).alias("last"))
    counted = stage(counted, work)
    cells = counted.groupBy(*cell).agg(F.sum("n").alias("pickups"))
    all_pickups = cells.agg(F.sum("pickups")).first()[0] or 0
    busy = cells.where(F.col("pickups") > BUSY_SHARE * all_pickups).select(*cell)

    before = F.lag("last").over(Window.partitionBy(*cell).orderBy(*KEY))
    gaps = (
        counted.join(F.broadcast(busy), cell)
        .withColumn("before", before)
        .withColumn("seconds", F.col("last") - F.coalesce("before", "first"))
        .withColumn("gaps", F.col("n") - F.col("before").isNull().cast("int"))
        .join(maybe_broadcast(hours_from_rain(hourly), hourly_rows), list(KEY))
        .groupBy(*cell, "hours_from_rain", hour_band(F.col("hour")).alias("hour_band"))
        .agg(F.sum("n").alias("n"), F.sum("gaps").alias("gaps"), F.sum("seconds").alias("seconds"))
    )
    pace = F.when(F.col("hours_from_rain").isNull(), F.try_divide("seconds", "gaps"))
    usual = F.max(pace).over(Window.partitionBy(*cell, "hour_band"))
    known = F.count(F.when((F.col("gaps") == 0) | F.col("usual").isNotNull(), 1)) == F.count(F.lit(1))
    return (
        gaps.withColumn("usual", usual)
        .where("hours_from_rain IS NOT NULL")
        .groupBy(*cell, "hours_from_rain")
        .agg(
            F.sum("n").alias("n_pickups"),
            F.try_divide(F.sum("seconds"), F.sum("gaps")).alias("mean_gap_seconds"),
            F.when(known, F.try_divide(F.sum(F.col("usual") * F.col("gaps")), F.sum("gaps"))).alias("usual_gap_seconds"),
        )
        .withColumn("change", F.try_divide("mean_gap_seconds", "usual_gap_seconds") - 1)
    )
