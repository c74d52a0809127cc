"""Sharding of rows by jump consistent hashing.

A row's shard follows from its key and the number of shards alone (Lamping and Veach, "A Fast,
Minimal Memory, Consistent Hash Algorithm", 2014): no table of shards is kept, and adding a
shard moves only the rows that the new shard takes. Inside a shard, rows are numbered without
gaps; as one shard can hold far more rows than a task should sort, the numbering works on blocks
of each shard and adds the sizes of the blocks before.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripcube.llm.common import read_table

# Blocks that each shard is numbered in.
BLOCKS = 1024
# Bytes that a row takes besides its text.
ROW_BYTES = 16


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard, from 0 to n_shards - 1, of each 64-bit key."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.full(len(state), -1, np.int64)
    ahead = np.zeros(len(state), np.int64)
    open_ = np.arange(len(state))
    while len(open_):
        shard[open_] = ahead[open_]
        state[open_] = state[open_] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[open_] >> np.uint64(33)).astype(np.float64) + 1.0)
        ahead[open_] = np.minimum((shard[open_] + 1) * step, n_shards).astype(np.int64)
        open_ = open_[ahead[open_] < n_shards]
    return shard


def shard_of(key: Column, n_shards: int) -> Column:
    """Shard of a key column of any type; rows with a NULL key share one shard."""

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(), n_shards))

    return jump(F.xxhash64(key))


def number_in_groups(rows: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Adds `name`: numbers from 0, without gaps, within each value of `group`.

    Blocks of a group are numbered on their own, in the order of `key`, and shifted by the
    number of rows in the blocks before, so a group may be of any size.
    """
    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int"))
    sizes = blocked.groupBy(F.col(group).alias("_group"), F.col("_block").alias("_at")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    before = W.partitionBy("_group").orderBy("_at").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select("_group", "_at", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(W.partitionBy(group, "_block").orderBy(key)) - 1
    numbered = blocked.withColumn("_own", within).join(
        starts, (F.col(group) == F.col("_group")) & (F.col("_block") == F.col("_at"))
    )
    return numbered.select(*rows.columns, (F.col("_start") + F.col("_own")).cast("bigint").alias(name))


def write_shards(rows: DataFrame, key: str, n_shards: int, path: str) -> None:
    """Writes rows as Parquet, a folder `shard=N` for each shard, each by several tasks."""
    placed = rows.withColumn("shard", shard_of(F.col(key), n_shards))
    placed.repartition("shard", F.pmod(F.xxhash64(key), F.lit(16))).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Shard, place in the shard, size and checksum of every document, and its shard after one more is added.

    A document without text counts as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), n_shards).alias("shard"),
        shard_of(F.col("doc_id"), n_shards + 1).alias("grown_shard"),
    )
    return number_in_groups(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
