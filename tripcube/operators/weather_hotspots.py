"""Places that draw more pickups or dropoffs in one kind of weather than chance explains.

Each cell is judged with its eight neighbours. What to expect there follows from how common the weather was in the months
and at the times of day of its own points, so neither season nor time of day passes for an effect of the weather.
"""

from __future__ import annotations

from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcube.operators.cube import clamp_cells
from tripcube.operators.grid import Grid
from tripcube.session import stage

CELL = ("endpoint", "bin_lat", "bin_lon")


def poisson_tail(count: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Chance that a Poisson count with the given mean is `count` or more."""
    count, mean = np.asarray(count, float), np.asarray(mean, float)
    result = np.where(count <= 0, 1.0, 0.0)
    some = np.flatnonzero((count > 0) & (mean > 0))
    n, m = count[some], mean[some]
    log_factorial = np.array([lgamma(x + 1) for x in n])
    first = np.exp(n * np.log(m) - m - log_factorial)
    # Terms above the count where they fall from the start, else those below it, which are taken from 1.
    upper = n >= m
    total, term, k = np.where(upper, first, 0.0), first.copy(), n.copy()
    open_ = np.ones(len(n), bool)
    while open_.any():
        up = open_ & upper
        down = open_ & ~upper
        k[up] += 1
        term[up] *= m[up] / k[up]
        term[down] *= k[down] / m[down]
        k[down] -= 1
        total[open_] += term[open_]
        open_ &= (term > total * 1e-17) & (k > 0)
    result[some] = np.where(upper, total, 1.0 - total)
    return np.clip(result, 0.0, 1.0)


def poisson_p_value(count: Column, mean: Column) -> Column:
    """``poisson_tail`` of two columns: Spark has no function for it."""

    @F.pandas_udf("double")
    def tail(counts: pd.Series, means: pd.Series) -> pd.Series:
        return pd.Series(poisson_tail(counts.to_numpy(), means.to_numpy()))

    return tail(count, mean)


def weather_hotspots(cube: DataFrame, grid: Grid, path: str, false_discoveries: float = 0.05) -> DataFrame:
    """Points, expected points and significance per endpoint, cell and weather class of the cube.

    `significant` holds at the given rate of false discoveries over all rows (Benjamini and Hochberg, 1995). Their number
    is bounded by the grid's cells. `path` takes them once they have a p-value.
    """
    cells = clamp_cells(cube, grid)
    slot = ["month", "hour_band"]
    # A trip has one pickup: shares of pickups are shares of trips.
    trips = cells.where("endpoint = 'pickup'").groupBy(*slot, "weather").agg(F.sum("n").alias("n"))
    classes = F.array(*[F.lit(r.weather) for r in trips.select("weather").distinct().collect()]).cast("array<string>")
    by_class = F.map_from_entries(F.collect_list(F.struct("weather", "n")))
    shares = trips.groupBy(*slot).agg(F.sum("n").alias("all"), by_class.alias("of")).select(
        *slot, F.explode(classes).alias("weather"), "all", "of"
    ).select(*slot, "weather", (F.coalesce(F.try_element_at("of", F.col("weather")), F.lit(0)) / F.col("all")).alias("share"))
    counted = cells.groupBy(*CELL, *slot, "weather").agg(F.sum("n").alias("n"))
    busy = counted.groupBy(*CELL, *slot).agg(F.sum("n").alias("n"), by_class.alias("of"))
    own = busy.join(F.broadcast(shares), slot).groupBy(*CELL, "weather").agg(
        F.sum("n").alias("n_points"),
        F.sum(F.coalesce(F.try_element_at("of", F.col("weather")), F.lit(0))).alias("n_weather"),
        F.sum(F.col("n") * F.col("share")).alias("expected"),
    )
    around = F.sequence(F.lit(-1), F.lit(1))
    spread = own.withColumn("up", F.explode(around)).withColumn("right", F.explode(around)).select(
        "endpoint", (F.col("bin_lat") + F.col("up")).alias("bin_lat"), (F.col("bin_lon") + F.col("right")).alias("bin_lon"),
        "weather", "n_points", "n_weather", "expected", ((F.col("up") == 0) & (F.col("right") == 0)).alias("itself"),
    )
    blocks = spread.groupBy(*CELL, "weather").agg(
        F.sum("n_points").alias("n_points"), F.sum("n_weather").alias("n_weather"), F.sum("expected").alias("expected"),
        F.bool_or("itself").alias("itself"),
    ).where("itself").drop("itself")
    judged = stage(blocks.withColumn("p_value", poisson_p_value(F.col("n_weather"), F.col("expected"))), path)
    rows = judged.count()
    ranked = judged.where(F.col("p_value") <= false_discoveries).select(
        "p_value", F.row_number().over(Window.orderBy("p_value")).alias("rank")
    )
    limit = ranked.where(F.col("p_value") <= false_discoveries * F.col("rank") / rows).agg(F.max("p_value")).first()[0] if rows else None
    return judged.withColumn("significant", F.lit(False) if limit is None else F.col("p_value") <= limit)
