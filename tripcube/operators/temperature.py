"""Demand of each grid cell by temperature, held against what the season alone would give."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcube.operators.grid import Grid
from tripcube.session import stage

CELL = ("bin_lat", "bin_lon")


def demand_by_temperature(trips: DataFrame, hourly: DataFrame, grid: Grid, path: str) -> DataFrame:
    """Pickups per hour of every cell in every temperature band, and how far they swing from the usual.

    `trips` are clean trips with their hour key and temp_band. The usual rate of a cell in a band takes, for each hour
    of the band, the cell's pickups per hour in that month. A band in which a cell had no pickup is there with 0.
    `path` takes the counts per cell, month and band, from which all else follows.
    """
    hours = hourly.where("temp_f IS NOT NULL").groupBy("year", "month", "temp_band").agg(F.count(F.lit(1)).alias("hours"))
    bands = hours.groupBy("temp_band").agg(F.sum("hours").alias("n_hours"))
    # Every month with every band: the part of the month's hours that the band has, or 0.
    months = hours.groupBy("year", "month").agg(
        F.sum("hours").alias("month_hours"), F.map_from_entries(F.collect_list(F.struct("temp_band", "hours"))).alias("in_band")
    )
    all_bands = F.array(*[F.lit(r.temp_band) for r in bands.select("temp_band").collect()]).cast("array<int>")
    parts = months.withColumn("temp_band", F.explode(all_bands)).select(
        "year", "month", "temp_band",
        (F.coalesce(F.try_element_at("in_band", F.col("temp_band")), F.lit(0)) / F.col("month_hours")).alias("part"),
    )
    counts = stage(
        trips.groupBy(
            grid.clamp_lat(grid.bin_lat(F.col("pickup_lat"))).alias("bin_lat"),
            grid.clamp_lon(grid.bin_lon(F.col("pickup_lon"))).alias("bin_lon"),
            "year", "month", "temp_band",
        ).agg(F.count(F.lit(1)).alias("n")),
        path,
    )
    monthly = counts.groupBy(*CELL, "year", "month").agg(F.sum("n").alias("month_n"))
    usual = monthly.join(parts, ["year", "month"]).groupBy(*CELL, "temp_band").agg(
        F.sum(F.col("month_n") * F.col("part")).alias("usual")
    )
    found = counts.groupBy(*CELL, "temp_band").agg(F.sum("n").alias("n"))
    rates = usual.join(found, [*CELL, "temp_band"], "left").join(bands, "temp_band").select(
        *CELL, "temp_band", "n_hours", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_pickups"),
        (F.coalesce("n", F.lit(0)) / F.col("n_hours")).alias("pickups_per_hour"),
        (F.col("usual") / F.col("n_hours")).alias("usual_per_hour"),
    )
    cell = Window.partitionBy(*CELL)
    beyond = F.col("pickups_per_hour") - F.col("usual_per_hour")
    return rates.withColumn("swing", F.max(beyond).over(cell) - F.min(beyond).over(cell))
