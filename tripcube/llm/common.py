"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are maximal runs of characters other than the ASCII blanks.
WORD = "[^\\x20\\x09-\\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(docs: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `docs` is called that."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept from training: one in `folds`, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def mix64(x: np.ndarray) -> np.ndarray:
    """Finalizer of SplitMix64: spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sorted_groups(batches: Iterator, key: list[str]) -> Iterator:
    """Cuts a stream of pandas batches, sorted by `key`, into one frame for each key value.

    Holds one group and one batch at a time.
    """
    import pandas as pd

    held: list = []
    for batch in batches:
        if batch.empty:
            continue
        values = [batch[k].to_numpy() for k in key]
        change = np.zeros(len(batch), dtype=bool)
        for v in values:
            change[1:] |= v[1:] != v[:-1]
        cuts = [0, *np.flatnonzero(change), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = batch.iloc[a:b]
            if held and any(held[-1][k].iloc[-1] != part[k].iloc[0] for k in key):
                yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)
                held = []
            held.append(part)
    if held:
        yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)


def row_blocks(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows, in order, whose sizes add up to at most `most`; a larger row has a range of its own."""
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)
