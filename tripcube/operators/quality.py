"""Data-quality jobs over the landed lines: quarantine, reject counts, strict checks, repeats, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube.config import TIME_ZONE
from tripcube.functions.calendar import KEY, in_dst_gap, in_dst_overlap, key_timestamp
from tripcube.functions.parsing import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    compact_minute_timestamp,
    integer_text,
)
from tripcube.operators.trips import OUTCOMES, REJECT_REASONS
from tripcube.sources.trips import (
    COORDINATE_FIELDS,
    exact_timestamp,
    is_data_line,
    parse_trip_lines,
    trip_fields,
)
from tripcube.sources.weather import (
    CODE_TOKENS,
    TEMP_TOKEN,
    is_weather_header,
    with_tokens,
)

WEATHER_REJECT_REASONS = ("short", "bad_time", "no_temperature")


def quarantine_trip_lines(facts: DataFrame) -> DataFrame:
    """Rejected trip lines with the first reason each fails and the text unchanged."""
    return facts.where(F.col("outcome").isin(*REJECT_REASONS)).select(
        "source_file", "line_no", F.col("outcome").alias("reason"), F.col("reject_line").alias("line")
    )


def trip_reject_summary(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """Lines per outcome, all nine outcomes listed (0 when none)."""
    counts = facts.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_lines"))
    outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return outcomes.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines")
    )


def validate_weather_lines(lines: DataFrame) -> DataFrame:
    """Weather lines that cannot serve as an hourly observation, with the first reason."""
    tok = with_tokens(lines).where(~is_weather_header(F.col("_tokens")))
    n = F.size("_tokens")
    obs_ts = compact_minute_timestamp(F.get("_tokens", 2))
    temp = integer_text(F.get("_tokens", TEMP_TOKEN))
    short, bad_time, no_temp = WEATHER_REJECT_REASONS
    reason = (
        F.when(n < 3, short)
        .when(obs_ts.isNull(), bad_time)
        .when((n < TEMP_TOKEN + 1) | temp.isNull(), no_temp)
    )
    return (
        tok.select("source_file", "line_no", reason.alias("reason"), "line")
        .where(F.col("reason").isNotNull())
    )


def strict_input_problems(trip_lines: DataFrame, weather_lines: DataFrame) -> DataFrame:
    """Every data line a strict (raising) reader would fail on, with the first problem."""
    fields = trip_fields(F.col("line"))
    coord_bad = F.lit(False)
    for i in COORDINATE_FIELDS:
        c = F.get(fields, i)
        coord_bad = coord_bad | F.coalesce(~c.rlike(DECIMAL_TEXT), F.lit(True))
    trip_problem = (
        F.when(exact_timestamp(F.get(fields, 1)).isNull(), "trip_time")
        .when(coord_bad, "trip_coordinate")
    )
    trips = trip_lines.where(is_data_line(F.col("line"))).select(
        F.lit("trip_lines").alias("table_name"), "source_file", "line_no",
        trip_problem.alias("problem"),
    )

    tok = with_tokens(weather_lines).where(
        ~is_weather_header(F.col("_tokens")) & (F.size("_tokens") >= 1)
    )
    number_bad = F.lit(False)
    for i in CODE_TOKENS + (TEMP_TOKEN,):
        t = F.get("_tokens", i)
        number_bad = number_bad | F.coalesce(
            ~t.startswith("*") & ~t.rlike(INTEGER_TEXT), F.lit(False)
        )
    weather_problem = (
        F.when(compact_minute_timestamp(F.get("_tokens", 2)).isNull(), "weather_time")
        .when(number_bad, "weather_number")
    )
    weather = tok.select(
        F.lit("weather_lines").alias("table_name"), "source_file", "line_no",
        weather_problem.alias("problem"),
    )
    return trips.unionByName(weather).where(F.col("problem").isNotNull())


class StrictInputError(ValueError):
    """Raised by strict mode after the offending lines have been reported."""


def enforce_strict_inputs(problems: DataFrame, report_path: str) -> DataFrame:
    """Writes the full report, then fails when it holds any line."""
    problems.write.mode("overwrite").parquet(report_path)
    report = problems.sparkSession.read.parquet(report_path)
    n = report.count()
    if n:
        raise StrictInputError(f"{n} input lines would fail a strict reader; report at {report_path}")
    return report


def duplicate_trip_lines(trip_lines: DataFrame) -> DataFrame:
    """Data lines delivered more than once (exact text), with copies, files and the first copy.

    Lines are counted by a 64-bit hash first; only those whose hash repeats are grouped by their text.
    """
    hashed = trip_lines.where(is_data_line(F.col("line"))).withColumn("_hash", F.xxhash64("line"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_times")).where("_times > 1")
    data = hashed.join(repeated, "_hash", "left_semi")
    per_file = data.groupBy("line", "source_file").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("loaded_at", "source_file", "line_no")).alias("_first")
    )
    grouped = per_file.groupBy("line").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("n_files"), F.min("_first").alias("_first")
    )
    return grouped.where(F.col("copies") >= 2).select(
        "line", "copies", "n_files",
        F.col("_first.source_file").alias("first_source_file"),
        F.col("_first.line_no").alias("first_line_no"),
    )


FILE_MONTH_PATTERN = r"yellow_tripdata_([0-9]{4}-[0-9]{2})"


def late_trip_lines(trip_lines: DataFrame) -> DataFrame:
    """Trips that landed in a later month's file than their pickup month."""
    parsed = parse_trip_lines(trip_lines).where(F.col("pickup_ts").isNotNull())
    file_month = F.regexp_extract("source_file", FILE_MONTH_PATTERN, 1)
    fm = parsed.select(
        "source_file", "line_no", "pickup_ts",
        F.when(file_month != "", file_month).alias("file_month"),
    )
    file_index = (
        F.substring("file_month", 1, 4).cast("int") * 12 + F.substring("file_month", 6, 2).cast("int")
    )
    pickup_index = F.year("pickup_ts") * 12 + F.month("pickup_ts")
    late = fm.withColumn("months_late", (file_index - pickup_index).cast("int"))
    return late.where(F.col("months_late") >= 1).select(
        "source_file", "line_no", "pickup_ts", "file_month", "months_late"
    )


def missing_weather_hours(facts: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Local hours with trips but no observation, the trips lost there, and DST-gap hours."""
    lost = facts.where(F.col("pickup_ts").isNotNull() & F.col("obs_line_no").isNull())
    per_hour = lost.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_trips"))
    ts = key_timestamp(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    return per_hour.select(*KEY, "n_trips", in_dst_gap(ts, tz).alias("in_dst_gap"))


def dst_trip_anomalies(facts: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Trips whose local pickup time is skipped (gap) or repeated (overlap) by daylight saving."""
    timed = facts.where(F.col("pickup_ts").isNotNull())
    kind = (
        F.when(in_dst_gap(F.col("pickup_ts"), tz), "gap")
        .when(in_dst_overlap(F.col("pickup_ts"), tz), "overlap")
    )
    flagged = timed.select(
        F.to_date("pickup_ts").alias("pickup_date"), kind.alias("kind"), "obs_line_no"
    ).where(F.col("kind").isNotNull())
    return flagged.groupBy("pickup_date", "kind").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(F.col("obs_line_no").isNotNull()).alias("n_enriched"),
    )
