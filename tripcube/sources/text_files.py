"""Trip CSV and weather-station text files as they come, read into the layout of the landed line tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcube.session import new_work_dir, stage


def file_inside(spark: SparkSession, folder: str) -> Column:
    """Path of the file that a row was read from, below a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = files.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    # File paths are URIs, in which a plus sign stands for itself.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(full, F.locate(root, full) + len(root), F.length(full))


def read_text_lines(
    spark: SparkSession, paths: str | list[str], folder: str | None = None, names: str = "*"
) -> DataFrame:
    """(source_file, line_no, loaded_at, line) of text files named by paths or globs.

    With a `folder`, source_file is the path below it, and the files whose names match `names` are looked up in all
    folders below `paths`. Lines end in LF or CRLF, and lose that end; they stay as they are otherwise. line_no counts from 0 in each file; loaded_at is the
    file's modification time on the session's clock. Large files are read by many tasks: each split counts
    its own lines, and the counts of the splits before it give their place in the file.
    """
    reader = spark.read.option("lineSep", "\n")
    if folder:
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", names)
    text = reader.text(paths).select(
        (file_inside(spark, folder) if folder else F.col("_metadata.file_path")).alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        F.monotonically_increasing_id().alias("position"),
        F.regexp_replace("value", "\\r$", "").alias("line"),
    )
    lines = stage(text, new_work_dir(spark, "text-lines"))
    splits = lines.groupBy("source_file", "split").agg(
        F.min("position").alias("first"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select(
        "source_file", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift")
    )
    return lines.join(shifts, ["source_file", "split"]).select(
        "source_file", (F.col("position") + F.col("shift")).alias("line_no"), "loaded_at", "line"
    )
