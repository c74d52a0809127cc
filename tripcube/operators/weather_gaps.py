"""The nearest station report for trips whose hour has none.

Ordered in time, each report is the nearest one between the middle of the gap before it and the middle of
the gap after it. These ranges don't overlap, so a trip lies in one at most and meets it by an equi-join on the hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcube.functions.calendar import clock_seconds, local_to_utc
from tripcube.operators.hourly import LANDING_ORDER
from tripcube.session import maybe_broadcast

# Farthest report, in seconds, that still speaks for a trip.
REACH = 3 * 3600

GAP_COLUMNS = (
    "source_file", "line_no", "pickup_ts", "obs_source_file", "obs_line_no", "seconds_apart", "weather", "temp_f",
)


def nearest_ranges(observations: DataFrame, reach: int = REACH) -> DataFrame:
    """One row per report and hour in which it can be the nearest: its time range there and what it says.

    Of reports of the same time the first in landing order stands for all. All stations of a city send a few tens of
    thousands of reports a year, so one task orders them.
    """
    said = [F.col("source_file").alias("obs_source_file"), F.col("line_no").alias("obs_line_no"), "weather", "temp_f"]
    first = observations.withColumn("seen", clock_seconds(F.col("obs_ts"))).groupBy("seen").agg(
        F.min_by(F.struct(*said), F.struct(*LANDING_ORDER)).alias("report")
    )
    in_time = Window.orderBy("seen")
    # Twice the time keeps the middle of a gap whole; at the middle the earlier report is taken.
    after = F.greatest(2 * (F.col("seen") - reach) - 1, F.coalesce(F.lag("seen").over(in_time) + F.col("seen"), F.lit(-(1 << 62))))
    until = F.least(2 * (F.col("seen") + reach), F.coalesce(F.lead("seen").over(in_time) + F.col("seen"), F.lit(1 << 62)))
    ranges = first.select("seen", "report", after.alias("after"), until.alias("until"))
    hours = F.sequence(F.floor(F.col("after") / 7200), F.floor(F.col("until") / 7200))
    return ranges.select("seen", "after", "until", "report.*", F.explode(hours).alias("utc_hour"))


def fill_weather_gaps(facts: DataFrame, observations: DataFrame, reach: int = REACH) -> DataFrame:
    """Trips with a pickup time but no weather in their hour, with the nearest report of any station within reach.

    Pickup times are local: one that occurs twice means the earlier instant, one that the clocks skip is read as if they
    had not changed yet. Trips without a report in reach have NULLs.
    """
    ranges = nearest_ranges(observations, reach)
    utc = clock_seconds(local_to_utc(F.col("pickup_ts")))
    waiting = facts.where("pickup_ts IS NOT NULL AND obs_line_no IS NULL").select("source_file", "line_no", "pickup_ts", utc.alias("picked"))
    waiting = waiting.withColumn("utc_hour", F.floor(F.col("picked") / 3600))
    near = (F.col("t.utc_hour") == F.col("r.utc_hour")) & (2 * F.col("picked") > F.col("after")) & (2 * F.col("picked") <= F.col("until"))
    joined = waiting.alias("t").join(maybe_broadcast(ranges, ranges.count()).alias("r"), near, "left")
    return joined.withColumn("seconds_apart", F.abs(F.col("picked") - F.col("seen"))).select(*GAP_COLUMNS)
