"""Shared-storage staging and join-strategy helpers.

Intermediate tables are written as Parquet under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which cuts lineage and survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube.config import BROADCAST_MAX_ROWS


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for staged tables")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder of this run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tripcube/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes a DataFrame as Parquet and returns the re-read table (lineage cut, columns kept in order)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


# Raised by a read of a folder that nothing has been written to yet.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table of a folder, or None before its first write. Any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return None


def maybe_broadcast(df: DataFrame, n_rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only for a side whose row count is known to be small; otherwise shuffle."""
    return F.broadcast(df) if n_rows <= max_rows else df
