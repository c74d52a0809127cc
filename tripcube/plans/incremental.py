"""Re-runnable merges into tables that grow: late weather, late trip files, enrichment backfill.

A merge writes the rows it adds as a part of their own and its input files into a ledger last; the
ledger entry is the commit. A re-run finds its files in the ledger and adds nothing, a crash between
the two writes leaves a part that no reader sees and the next merge overwrites, and no merge rewrites
what earlier ones have added. File names stay in tables; only version numbers reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube.config import STUDY_BOX, TIME_ZONE, Box
from tripcube.functions.calendar import KEY
from tripcube.operators.cube import CUBE_COLUMNS, CUBE_KEY, build_cube
from tripcube.operators.grid import Grid
from tripcube.operators.hourly import HOURLY_COLUMNS, hourly_weather
from tripcube.operators.trips import ENRICHED_COLUMNS, classify_trip_lines, clean_points, enriched_trips
from tripcube.plans.build import build_for
from tripcube.session import read_if_written, stage
from tripcube.sources import landed
from tripcube.sources.weather import decode_weather_lines


class MergedTable:
    """Parts ``{path}/parts/v=<k>`` with a ledger ``{path}/ledger/v=<k>`` of the files merged into each."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self) -> int:
        """Number of the last committed merge; 0 before the first."""
        ledger = read_if_written(self.spark, f"{self.path}/ledger")
        return 0 if ledger is None else ledger.agg(F.max("v")).first()[0] or 0

    def read(self, like: DataFrame) -> DataFrame:
        """All rows that committed merges have added; before the first merge none, with the columns of `like`."""
        version = self.version()
        if not version:
            return like.where(F.lit(False))
        return self.spark.read.parquet(f"{self.path}/parts").where(F.col("v") <= version).drop("v")

    def new_lines(self, lines: DataFrame) -> DataFrame:
        """Landed lines of the files that no merge has seen."""
        ledger = read_if_written(self.spark, f"{self.path}/ledger")
        return lines if ledger is None else lines.join(ledger.select("source_file"), "source_file", "left_anti")

    def add(self, rows: DataFrame, new_lines: DataFrame) -> None:
        """Commits the rows made from new lines, with the names of their files."""
        version = self.version() + 1
        files = stage(new_lines.select("source_file").distinct(), f"{self.path}/files/v={version}")
        if files.isEmpty():
            return
        rows.write.mode("overwrite").parquet(f"{self.path}/parts/v={version}")
        files.write.mode("overwrite").parquet(f"{self.path}/ledger/v={version}")


def upsert_hourly_weather(table: MergedTable, weather_lines: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Adds the hours that files not yet merged bring.

    Hours already present keep their row, others get their first line. Files merge in landing order, so
    this equals keeping the first line of all files together.
    """
    fresh = table.new_lines(weather_lines)
    hours = hourly_weather(decode_weather_lines(fresh), tz).select(*HOURLY_COLUMNS)
    table.add(hours.join(table.read(hours).select(*KEY), list(KEY), "left_anti"), fresh)
    return table.read(hours).select(*HOURLY_COLUMNS)


def merge_files_into_cube(
    table: MergedTable, trip_lines: DataFrame, hourly: DataFrame, hourly_rows: int, grid: Grid, box: Box = STUDY_BOX
) -> DataFrame:
    """Adds the counts of trip files not yet merged; a cell's count is the sum over all merges."""
    fresh = table.new_lines(trip_lines)
    facts = classify_trip_lines(fresh, hourly, hourly_rows, box)
    counts = build_cube(clean_points(facts), grid).select(*CUBE_COLUMNS)
    table.add(counts, fresh)
    return table.read(counts).groupBy(*CUBE_KEY).agg(F.sum("n").cast("bigint").alias("n")).select(*CUBE_COLUMNS)


def write_enriched_table(
    trip_lines: DataFrame, hourly: DataFrame, hourly_rows: int, path: str, box: Box = STUDY_BOX
) -> DataFrame:
    """Writes the enriched trips, and beside them the trips whose hour has no observation yet."""
    facts = stage(classify_trip_lines(trip_lines, hourly, hourly_rows, box).select(*ENRICHED_COLUMNS, "pickup_ts"), f"{path}/timed")
    enriched_trips(facts).write.mode("overwrite").parquet(f"{path}/enriched")
    waiting = facts.where("pickup_ts IS NOT NULL AND obs_line_no IS NULL")
    waiting.select("source_file", "line_no", *KEY).write.mode("overwrite").parquet(f"{path}/waiting")
    return trip_lines.sparkSession.read.parquet(f"{path}/enriched")


def backfill_enriched(spark: SparkSession, path: str, hourly: DataFrame) -> DataFrame:
    """Appends the waiting trips whose hour has an observation by now; no trip is written twice."""
    observed = hourly.select(*KEY, F.col("source_file").alias("obs_source_file"), F.col("line_no").alias("obs_line_no"))
    gained = spark.read.parquet(f"{path}/waiting").join(observed, list(KEY))
    # Only trips of the hours that gained weather can be there already.
    hours = F.broadcast(gained.select(*KEY).distinct())
    present = spark.read.parquet(f"{path}/enriched").join(hours, list(KEY), "left_semi").select("source_file", "line_no")
    fresh = gained.join(present, ["source_file", "line_no"], "left_anti").select(*ENRICHED_COLUMNS)
    fresh.write.mode("append").parquet(f"{path}/enriched")
    return spark.read.parquet(f"{path}/enriched")


# -- jobs over a folder of landed tables: each merge runs once more at the end, and adds nothing ----

# Trip files that landed before this time form the initial cube; later files are merged in.
FIRST_LOAD_BEFORE = "2015-07-01 00:00:00"


def first_delivery(lines: DataFrame) -> DataFrame:
    """The lines of the file that landed first."""
    first = lines.agg(F.min(F.struct("loaded_at", "source_file"))["source_file"]).first()[0]
    return lines.where(F.col("source_file") == first)


def hourly_weather_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly table built from the first weather file, then filled up by the later ones."""
    lines = landed.weather_lines(spark, folder)
    table = MergedTable(spark, build_for(spark, folder).new_path("hourly_by_delivery"))
    for delivered in (first_delivery(lines), lines):
        upsert_hourly_weather(table, delivered)
    return upsert_hourly_weather(table, lines)


def cube_by_file_merges(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed-grid cube created from early trip files, then merged with later ones."""
    build = build_for(spark, folder)
    table = MergedTable(spark, build.new_path("cube_by_file_merges"))
    lines = landed.trip_lines(spark, folder)
    early = lines.where(F.col("loaded_at") < F.lit(FIRST_LOAD_BEFORE).cast("timestamp_ntz"))
    for delivered in (early, lines):
        merge_files_into_cube(table, delivered, build.hourly, build.hourly_rows, build.fixed_grid())
    return merge_files_into_cube(table, lines, build.hourly, build.hourly_rows, build.fixed_grid())


def enriched_with_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Trips enriched from the first weather file only, then backfilled once the later ones are in."""
    build = build_for(spark, folder)
    weather = landed.weather_lines(spark, folder)
    path = build.new_path("enriched_backfilled")
    table = MergedTable(spark, f"{path}/hourly")
    before = upsert_hourly_weather(table, first_delivery(weather))
    write_enriched_table(landed.trip_lines(spark, folder), before, build.hourly_rows, path)
    after = upsert_hourly_weather(table, weather)
    backfill_enriched(spark, path, after)
    return backfill_enriched(spark, path, after).select(*ENRICHED_COLUMNS)
