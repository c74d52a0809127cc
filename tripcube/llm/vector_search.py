"""Exact top-k search by inner product with vector-approximation files.

Each candidate vector is approximated by a quantised cell, one byte for each component (after Weber, Schek
and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods in
High-Dimensional Spaces", 1998). The grid spans the vector's own range, so an outlier blurs no other vector.
A scan of the cells bounds every score from both sides. Exact vectors are then read only for the candidates
that the bounds leave in the race for the k best.

Queries and candidates are cut into blocks, and the cells of each pair of blocks are scanned in one task: its
memory does not depend on the number of vectors. Of equal vectors only the k + 1 smallest ids are scanned; no
other one can be among the k best.

Components are integers: floor(SCALE * x). Scores are exact integers, so ties are real ties; they go to
the smaller id. Rows without a vector, or with a NULL or non-finite component, take no part. Vectors of
different length compare as if the shorter one went on with zeros.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripcube.llm.common import read_table, sorted_groups
from tripcube.session import new_work_dir, stage

SCALE = 64
# Rows of a block of queries and of candidates.
QUERY_BLOCK = 2_000
CANDIDATE_BLOCK = 16_000
# Queries whose bounds are held at a time.
QUERIES_AT_ONCE = 250
# Cells that a vector's range is cut into.
CELLS = 256


def score_bounds(queries: np.ndarray, cells: np.ndarray, low: np.ndarray, width: np.ndarray, sizes: np.ndarray):
    """(lower, upper) bounds of the inner product of each query (row) and candidate (column).

    A component of candidate c lies in the `width[c]` integers from `low[c] + cell * width[c]` on; those from
    `sizes[c]` on are zero. A width of one makes both bounds the exact score.
    """
    inside = np.arange(cells.shape[1]) < sizes[:, None]
    centre = np.where(inside, low[:, None] + cells * width[:, None] + (width[:, None] - 1) / 2, 0.0)
    weight = np.abs(queries).sum(axis=1)[:, None]
    middle = queries @ centre.T
    reach = weight * ((width - 1) / 2)
    # Room for rounding; scores are integers, so it is lost again where the bounds are exact.
    room = 1e-12 * weight * (1 + np.abs(low) + CELLS * width)
    return np.ceil(middle - reach - room), np.floor(middle + reach + room)


def in_the_race(lower: np.ndarray, upper: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Candidates, in ascending order of id, that k others don't beat for certain."""
    lower = np.where(allowed, lower, -np.inf)
    if allowed.sum() <= k:
        return np.flatnonzero(allowed)
    least = np.partition(lower, len(lower) - k)[len(lower) - k]
    ties = np.flatnonzero(lower == least)
    last = ties[k - np.count_nonzero(lower > least) - 1]
    return np.flatnonzero(allowed & ((upper > least) | ((upper == least) & (np.arange(len(lower)) <= last))))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def _scan(k: int):
    def run(batches):
        for tile in sorted_groups(batches, ["query_block", "candidate_block"]):
            asks = tile["is_query"].to_numpy()
            queries, candidates = tile[asks], tile[~asks]
            if queries.empty or candidates.empty:
                continue
            sizes = candidates["cells"].map(len).to_numpy()
            length = max(1, int(sizes.max()), int(queries["vector"].map(len).max()))
            cells = _matrix(candidates["cells"], length) + CELLS // 2
            low, width = candidates["low"].to_numpy(), candidates["width"].to_numpy()
            ids, rows = candidates["vec_id"].to_numpy(), candidates["row"].to_numpy()
            for start in range(0, len(queries), QUERIES_AT_ONCE):
                part = queries.iloc[start : start + QUERIES_AT_ONCE]
                lower, upper = score_bounds(_matrix(part["vector"], length), cells, low, width, sizes)
                found = [in_the_race(lower[i], upper[i], ids != own, k) for i, own in enumerate(part["vec_id"])]
                which = np.repeat(np.arange(len(part)), [len(f) for f in found])
                left = np.concatenate(found)
                yield pd.DataFrame(
                    {"query_row": part["row"].to_numpy()[which], "row": rows[left], "vec_id": ids[left],
                     "lower": lower[which, left], "upper": upper[which, left]}
                )

    return run


def _usable(rows: DataFrame, path: str) -> DataFrame:
    """(row, vec_id, vector) of the rows that take part; `row` tells repeated ids apart."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
    return stage(kept.select(F.monotonically_increasing_id().alias("row"), "vec_id", vector.alias("vector")), path)


def _approximate(vectors: DataFrame) -> DataFrame:
    """(row, vec_id, low, width, cells): the quantised cell of each vector, its numbers moved to fit a signed byte."""
    low = F.coalesce(F.array_min("vector"), F.lit(0)).cast("double")
    high = F.coalesce(F.array_max("vector"), F.lit(0)).cast("double")
    sized = vectors.withColumn("low", low).withColumn("width", F.floor((high - F.col("low")) / CELLS).cast("double") + 1)
    cell = lambda x: F.least(F.floor((x - F.col("low")) / F.col("width")), F.lit(CELLS - 1)) - CELLS // 2
    return sized.select("row", "vec_id", "low", "width", F.transform("vector", lambda x: cell(x).cast("tinyint")).alias("cells"))


def search_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k best candidates; both have (vec_id, embedding)."""
    work = new_work_dir(queries.sparkSession, "vector-search")
    asked, offered = _usable(queries, f"{work}/queries"), _usable(candidates, f"{work}/candidates")
    n_query, n_candidate = asked.count() // QUERY_BLOCK + 1, offered.count() // CANDIDATE_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    alike = W.partitionBy("vector").orderBy("vec_id")
    scanned = _approximate(offered.withColumn("place", F.dense_rank().over(alike)).where(F.col("place") <= k + 1))
    tiles = asked.select(
        block(n_query).alias("query_block"), every(n_candidate).alias("candidate_block"), F.lit(True).alias("is_query"), "row", "vec_id", "vector"
    ).unionByName(
        scanned.select(
            every(n_query).alias("query_block"), block(n_candidate).alias("candidate_block"), F.lit(False).alias("is_query"),
            "row", "vec_id", "low", "width", "cells",
        ),
        allowMissingColumns=True,
    )
    bounded = (
        tiles.repartition("query_block", "candidate_block")
        .sortWithinPartitions("query_block", "candidate_block", "is_query", "vec_id", "row")
        .mapInPandas(_scan(k), "query_row long, row long, vec_id long, lower double, upper double")
    )
    # The k-th best lower bound over all blocks rules out more; what is left is read and scored exactly.
    by_lower = W.partitionBy("query_row").orderBy(F.col("lower").desc(), "vec_id", "row")
    least = F.max(F.when(F.col("place") == k, F.col("lower"))).over(W.partitionBy("query_row"))
    left = bounded.withColumn("place", F.row_number().over(by_lower)).withColumn("least", least)
    left = left.where(F.col("least").isNull() | (F.col("upper") >= F.col("least"))).select("query_row", "row")
    pairs = left.join(offered, "row").join(
        asked.select(F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_row"
    )
    products = F.zip_with("query", "vector", lambda a, b: F.coalesce(a * b, F.lit(0)))
    scored = pairs.select("query_id", "vec_id", F.aggregate(products, F.lit(0).cast("bigint"), lambda total, x: total + x).alias("score"))
    best = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, among all embeddings, of each one whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return search_top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)
