"""Heatmaps of all single-filter questions, kept ready while trip files stream in.

A question is an endpoint with one value of one dimension, or no filter at all. Each micro-batch adds its counts to the
heatmaps of the questions that it touches and writes those anew, in a folder of its own; the others stay where an
earlier batch left them. A list of the touched questions, written last, makes the batch count. A replay after a
restart starts from the batches before it and overwrites its own folders, so no file is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripcube.config import STUDY_BOX, Box
from tripcube.operators.cube import SLICE_DIMS, build_cube, clamp_cells
from tripcube.operators.grid import Grid
from tripcube.operators.trips import classify_trip_lines, clean_points
from tripcube.session import read_if_written

QUESTION = ("endpoint", "dimension", "value")
ROLLUP_COLUMNS = QUESTION + ("bin_lat", "bin_lon", "weight")


def single_filter_heatmaps(cube: DataFrame) -> DataFrame:
    """The cube summed for each endpoint and single value, and for each endpoint without a filter."""
    asked = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in SLICE_DIMS],
    )
    rows = cube.select("endpoint", "bin_lat", "bin_lon", "n", F.inline(asked))
    return rows.groupBy(*QUESTION, "bin_lat", "bin_lon").agg(F.sum("n").alias("weight"))


def read_heatmaps(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The stored heatmaps, each as its latest batch left it (of those before a given one); None if there are none."""
    touched = read_if_written(spark, f"{path}/touched")
    if touched is None:
        return None
    if before is not None:
        touched = touched.where(F.col("batch") < before)
    # A few dozen questions for each batch.
    latest = touched.groupBy(*QUESTION).agg(F.max("batch").alias("batch"))
    stored = spark.read.parquet(f"{path}/heatmaps")
    if before is not None:
        stored = stored.where(F.col("batch") < before)
    return stored.join(latest, [*QUESTION, "batch"]).select(*ROLLUP_COLUMNS)


def merge_batch(counts: DataFrame, path: str, batch_id: int) -> None:
    """Adds a batch's counts to the heatmaps that it touches."""
    spark = counts.sparkSession
    new = counts.persist()
    questions = new.select(*QUESTION).distinct()
    stored = read_heatmaps(spark, path, before=batch_id)
    if stored is not None:
        new = new.unionByName(stored.join(F.broadcast(questions), list(QUESTION), "left_semi"))
    summed = new.groupBy(*QUESTION, "bin_lat", "bin_lon").agg(F.sum("weight").alias("weight"))
    summed.repartition(*QUESTION).write.mode("overwrite").parquet(f"{path}/heatmaps/batch={batch_id}")
    questions.coalesce(1).write.mode("overwrite").parquet(f"{path}/touched/batch={batch_id}")
    counts.unpersist()


def rollup_stream(
    lines: DataFrame, hourly: DataFrame, hourly_rows: int, grid: Grid, path: str, checkpoint_dir: str,
    available_now: bool = True, box: Box = STUDY_BOX,
) -> StreamingQuery:
    """Keeps the heatmaps of all single-filter questions up to date as trip files land."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        facts = classify_trip_lines(batch, hourly, hourly_rows, box)
        cube = clamp_cells(build_cube(clean_points(facts), grid), grid)
        merge_batch(single_filter_heatmaps(cube), path, batch_id)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
