"""Structured Streaming jobs over landed trip files.

Trip files land in a folder as Parquet files with the landed-line layout (source_file,
line_no, loaded_at, line); the file source picks them up oldest first, a few files per
micro-batch. The hourly weather dimension is a static table joined to each batch.

Exactly-once output comes from two mechanisms:
- appends go to Spark's file sink, whose commit log in the checkpoint makes a replayed batch
  overwrite nothing and add nothing;
- running counts are written per micro-batch as that batch's partial counts into its own
  ``batch=<id>`` folder, overwritten when a batch is replayed after a restart; the current
  table is the sum over batch folders (``read_counts``), which ``compact_counts`` can fold
  into one folder at any time.
Counting per batch keeps no unbounded streaming state, and a batch only writes its own delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripcube.config import STUDY_BOX, Box
from tripcube.functions.calendar import truncate_to_hour
from tripcube.operators.cube import CUBE_COLUMNS, build_cube
from tripcube.operators.grid import Grid
from tripcube.operators.trips import ENRICHED_COLUMNS, classify_trip_lines, clean_points, enriched_trips
from tripcube.sources.trips import exact_timestamp, is_data_line, trip_fields


def landed_file_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType | str, files_per_batch: int = 1
) -> DataFrame:
    """Streaming DataFrame of the landed files, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def enrich_trip_stream(
    lines: DataFrame, hourly: DataFrame, hourly_rows: int, output_dir: str, checkpoint_dir: str,
    available_now: bool = True, box: Box = STUDY_BOX,
) -> StreamingQuery:
    """Appends enriched trips (key and kept observation) to a Parquet table as files land."""
    enriched = enriched_trips(classify_trip_lines(lines, hourly, hourly_rows, box))
    writer = (
        enriched.select(*ENRICHED_COLUMNS).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
        .outputMode("append")
    )
    return _run(writer, available_now)


def write_batch_counts(delta: DataFrame, table_path: str, batch_id: int) -> None:
    """Writes one micro-batch's partial counts; a replay of the batch overwrites the same folder."""
    delta.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")


def read_counts(spark: SparkSession, table_path: str, keys: list[str], count: str = "n") -> DataFrame:
    """The running counts: per key, the sum over every batch's partial counts."""
    parts = spark.read.parquet(table_path)
    return parts.groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count))


def compact_counts(
    spark: SparkSession, table_path: str, compacted_path: str, keys: list[str], count: str = "n"
) -> DataFrame:
    """Folds all batch folders into one table (run between stream runs, not during one)."""
    read_counts(spark, table_path, keys, count).write.mode("overwrite").parquet(compacted_path)
    return spark.read.parquet(compacted_path)


def cube_count_stream(
    lines: DataFrame, hourly: DataFrame, hourly_rows: int, grid: Grid, table_path: str,
    checkpoint_dir: str, available_now: bool = True, box: Box = STUDY_BOX,
) -> StreamingQuery:
    """Keeps the fixed-grid cube table up to date: each micro-batch's counts are merged in."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        facts = classify_trip_lines(batch, hourly, hourly_rows, box)
        write_batch_counts(build_cube(clean_points(facts), grid).select(*CUBE_COLUMNS), table_path, batch_id)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def pickup_hours(lines: DataFrame) -> DataFrame:
    """Pickup hour (wall clock, truncated) of every data line with a valid pickup time."""
    ts = exact_timestamp(F.get(trip_fields(F.col("line")), 1))
    data = lines.where(is_data_line(F.col("line"))).select(ts.alias("pickup_ts"))
    return data.where(F.col("pickup_ts").isNotNull()).select(
        truncate_to_hour(F.col("pickup_ts")).alias("pickup_hour")
    )


def hourly_pickup_count_stream(
    lines: DataFrame, table_path: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Trips per pickup hour, updated per micro-batch; late rows count in their own hour."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        delta = pickup_hours(batch).groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("n_trips"))
        write_batch_counts(delta, table_path, batch_id)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)
