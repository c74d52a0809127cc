"""An additive model of hourly demand, fitted by ordinary least squares.

Every feature is a category indicator (weather class, temperature band with NULL as its own
category, hour of day, weekday, month) plus an intercept. The normal equations only need
X'X and X'y, whose entries are co-occurrence counts and label sums per feature pair; Spark
aggregates them over all rows, and their size is bounded by the number of categories (about
60), never by the data. The small system is solved on the driver (minimum-norm solution, so
collinear indicators are fine: fitted values are unique), and the fitted value of each row is
the sum of its features' coefficients, evaluated in Spark from a literal map.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcube.functions.calendar import weekday_of
from tripcube.functions.weather import temperature_band

INTERCEPT = "intercept"


def feature_names() -> Column:
    """The active features of a row, as names."""
    band = F.coalesce(temperature_band(F.col("temp_f")).cast("string"), F.lit("null"))
    return F.array(
        F.lit(INTERCEPT),
        F.concat(F.lit("weather="), F.col("weather")),
        F.concat(F.lit("temp_band="), band),
        F.concat(F.lit("hour="), F.col("hour").cast("string")),
        F.concat(F.lit("weekday="), weekday_of(F.col("year"), F.col("month"), F.col("day")).cast("string")),
        F.concat(F.lit("month="), F.col("month").cast("string")),
    )


def fit_hourly_demand(series: DataFrame) -> DataFrame:
    """(year, month, day, hour, n_trips, fitted, residual) for every hour of the series."""
    rows = series.select("year", "month", "day", "hour", "n_trips", feature_names().alias("x"))
    pairs = rows.select(F.explode("x").alias("a"), "x").select("a", F.explode("x").alias("b"))
    gram = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("c")).collect()
    moments = rows.select(F.explode("x").alias("a"), "n_trips").groupBy("a").agg(
        F.sum("n_trips").alias("s")
    ).collect()
    names = sorted({r["a"] for r in moments})
    if not names:
        return rows.select(
            "year", "month", "day", "hour", "n_trips",
            F.lit(None).cast("double").alias("fitted"), F.lit(None).cast("double").alias("residual"),
        )
    index = {n: i for i, n in enumerate(names)}
    xtx = np.zeros((len(names), len(names)))
    for r in gram:
        xtx[index[r["a"]], index[r["b"]]] = r["c"]
    xty = np.zeros(len(names))
    for r in moments:
        xty[index[r["a"]]] = r["s"]
    beta = np.linalg.pinv(xtx, rcond=1e-10, hermitian=True) @ xty
    coef = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(float(beta[index[n]])))])
    fitted = F.aggregate(
        F.transform("x", lambda f: F.element_at(coef, f)), F.lit(0.0), lambda acc, v: acc + v
    )
    return rows.select(
        "year", "month", "day", "hour", "n_trips", fitted.alias("fitted")
    ).withColumn("residual", F.col("n_trips") - F.col("fitted"))
