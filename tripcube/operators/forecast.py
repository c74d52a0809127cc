"""Forecast of pickups per city area and time of day, from the calendar and the weather.

An area's plain forecast is its mean per day in that band. The learned one spreads the city's demand, as it depends
on weekday and weather, over the areas by the share of pickups that each has on that weekday; rates and shares from
few hours or trips lean on those of all weekdays. How far the forecast moves from the plain one towards the learned one
is settled on the last months of the learning time, which the first attempt doesn't see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcube.functions.calendar import hour_band, key_date
from tripcube.operators.grid import Grid
from tripcube.session import stage

AREA = ("area_lat", "area_lon")
# Cells along each side of an area.
AREA_CELLS = 20
# Hours and pickups that the rate or share over all weekdays counts for.
PRIOR_HOURS, PRIOR_PICKUPS = 24.0, 200.0


def daily_pickups(trips: DataFrame, grid: Grid) -> DataFrame:
    """Clean trips counted per area, date, band of the day and weather."""
    return trips.groupBy(
        F.floor(grid.bin_lat(F.col("pickup_lat")) / AREA_CELLS).alias("area_lat"),
        F.floor(grid.bin_lon(F.col("pickup_lon")) / AREA_CELLS).alias("area_lon"),
        F.col("pickup_ts").cast("date").alias("date"), "hour_band", "weather",
    ).agg(F.count(F.lit(1)).alias("n"))


def usable_hours(hourly: DataFrame) -> DataFrame:
    """(date, weekday, hour_band, weather, hours) of the hours in which a trip can be clean: those with a temperature."""
    date = key_date(F.col("year"), F.col("month"), F.col("day"))
    known = hourly.where("temp_f IS NOT NULL")
    return known.groupBy(
        date.alias("date"), F.weekday(date).alias("weekday"), hour_band(F.col("hour")).alias("hour_band"), "weather"
    ).agg(F.count(F.lit(1)).alias("hours"))


def _between(days: tuple[dt.date, dt.date]):
    return F.col("date").between(*[F.lit(d) for d in days])


def _expected(
    daily: DataFrame, hours: DataFrame, learn: tuple[dt.date, dt.date], ahead: tuple[dt.date, dt.date]
) -> DataFrame:
    """(area, date, hour_band, plain, learned) for every area with a pickup in `learn` and every day of `ahead`."""
    seen = daily.where(_between(learn)).withColumn("weekday", F.weekday("date"))
    slot = ["weekday", "hour_band"]
    # City: pickups per hour by weekday, band and weather.
    spent = hours.where(_between(learn)).groupBy(*slot, "weather").agg(F.sum("hours").alias("h"))
    city = seen.groupBy(*slot, "weather").agg(F.sum("n").alias("n"))
    by_weather = spent.join(city, [*slot, "weather"], "left").na.fill(0, ["n"])
    by_slot = by_weather.groupBy(*slot).agg((F.sum("n") / F.sum("h")).alias("slot_rate"))
    rates = by_weather.join(by_slot, slot).select(
        *slot, "weather", ((F.col("n") + PRIOR_HOURS * F.col("slot_rate")) / (F.col("h") + PRIOR_HOURS)).alias("rate")
    )
    demand = hours.where(_between(ahead)).join(rates, [*slot, "weather"], "left").join(by_slot, slot, "left").groupBy(
        "date", "hour_band"
    ).agg(F.sum(F.col("hours") * F.coalesce("rate", "slot_rate", F.lit(0.0))).alias("demand"))
    # Areas: share of the city's pickups by band, and by weekday and band.
    city_slot = seen.groupBy(*slot).agg(F.sum("n").alias("slot_n"))
    city_band = seen.groupBy("hour_band").agg(F.sum("n").alias("band_n"))
    own_band = seen.groupBy(*AREA, "hour_band").agg(F.sum("n").alias("own_n"))
    own_slot = seen.groupBy(*AREA, *slot).agg(F.sum("n").alias("own_slot_n"))
    days = (learn[1] - learn[0]).days + 1
    dates = F.explode(F.sequence(F.lit(ahead[0]), F.lit(ahead[1]))).alias("date")
    bands = F.explode(F.sequence(F.lit(0), F.lit(5))).alias("hour_band")
    # Every area with every day and band: as many rows as the map and the calendar give, whatever the trips.
    rows = seen.select(*AREA).distinct().select(*AREA, dates).select("*", bands).withColumn("weekday", F.weekday("date"))
    known = (
        rows.join(own_band, [*AREA, "hour_band"], "left").join(own_slot, [*AREA, *slot], "left")
        .join(F.broadcast(city_slot), slot, "left").join(F.broadcast(city_band), "hour_band", "left")
        .join(demand, ["date", "hour_band"], "left").na.fill(0)
    )
    share = F.try_divide(F.col("own_n").cast("double"), F.col("band_n"))
    share = (F.col("own_slot_n") + PRIOR_PICKUPS * F.coalesce(share, F.lit(0.0))) / (F.col("slot_n") + PRIOR_PICKUPS)
    return known.select(
        *AREA, "date", "hour_band", (F.col("own_n") / days).alias("plain"), (share * F.col("demand")).alias("learned")
    )


def forecast_areas(
    trips: DataFrame, hourly: DataFrame, grid: Grid, path: str,
    learn: tuple[dt.date, dt.date], ahead: tuple[dt.date, dt.date], tried: dt.date,
) -> DataFrame:
    """(area, date, hour_band, n_pickups, forecast) of every area with a pickup in `learn`, for the days of `ahead`.

    Trips after `learn` count in n_pickups alone. The weather of `ahead` is taken as known. From the day `tried` on, the
    learning time serves to weigh the learned forecast against the plain one. `path` takes the daily counts.
    """
    daily = stage(daily_pickups(trips, grid), f"{path}/daily")
    hours = stage(usable_hours(hourly), f"{path}/hours")
    found = daily.groupBy(*AREA, "date", "hour_band").agg(F.sum("n").alias("n_pickups"))
    key = [*AREA, "date", "hour_band"]

    trial = _expected(daily, hours, (learn[0], tried - dt.timedelta(days=1)), (tried, learn[1]))
    trial = trial.join(found, key, "left").na.fill(0, ["n_pickups"])
    step = F.col("learned") - F.col("plain")
    # The weight with the least squared error.
    weight = trial.agg(F.try_divide(F.sum((F.col("n_pickups") - F.col("plain")) * step), F.sum(step * step))).first()[0]
    weight = min(1.0, max(0.0, weight or 0.0))

    expected = _expected(daily, hours, learn, ahead).join(found, key, "left")
    return expected.select(
        *key, F.coalesce("n_pickups", F.lit(0)).cast("bigint").alias("n_pickups"),
        (F.col("plain") + weight * step).alias("forecast"),
    )
