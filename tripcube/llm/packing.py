"""Packing of tokenized documents into fixed windows by best-fit decreasing.

Each document is tokenized once. Overlong ones are cut into full windows; what remains of each
document is packed, longest first, into the window with the least room that still holds it. A
segment tree over the possible remaining capacities finds that window in a few steps. Pieces are
packed in groups of bounded size, so that no task sees them all; with thousands of pieces in each
group, only its last few windows have room left. Packing looks at lengths alone; the ids join their
places afterwards.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripcube.llm.common import read_table, sorted_groups
from tripcube.session import new_work_dir, stage

WINDOW = 2048
# Pieces that are packed together in one task.
GROUP_PIECES = 20_000
# Id that ends each document.
END_ID = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
# Runs of blanks from this length on exceed the regex stack of the fast tokenizer; the texts that hold
# one go through the slower library, which reads the same vocabulary from the .json file beside it.
END_TEXT = "<|endoftext|>"
BLANK_RUN = re.compile(r"\s{500000}")
# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> tiktoken.Encoding:
    """Byte-level tokenizer from a rank file. The end token's string is that token to it, also inside texts."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_TEXT: len(ranks)})


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(path: str, text: str) -> list[int]:
    """Ids of a whole text by the vocabulary whose rank file is at `path`."""
    if len(text) >= 500_000 and BLANK_RUN.search(text):
        return load_tokenizer(f"{os.path.splitext(path)[0]}.json").encode(text, add_special_tokens=False).ids
    vocabulary = load_vocabulary(path)
    return vocabulary.encode(text, allowed_special="all") if END_TEXT in text else vocabulary.encode_ordinary(text)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree that tells which capacities occur."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """(room, window) of the window with the least room of at least `length`, now closed; None if there is none."""
        node = self.leaves + length
        if not self.count[node]:
            # Up to the first right-hand neighbour that holds a window, then down to its first leaf.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(window, offset) of each piece; no length may exceed the capacity."""
    window = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    open_windows = OpenWindows(capacity)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_windows.take_tightest(length)
        if found is None:
            found = capacity, opened
            opened += 1
        room, window[i] = found
        offset[i] = capacity - room
        if room > length:
            open_windows.add(room - length, int(window[i]))
    return window, offset


def _pieces(path: str, window: int):
    """Arrow batches of (doc_id, text) to a row for each piece of at most `window` ids."""

    def run(batches):
        for batch in batches:
            rows: list[tuple] = []
            whole, ends = [np.zeros(0, np.int32)], [0]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = token_ids(path, text or "")
                ids.append(END_ID)
                whole.append(np.array(ids, np.int32))
                for start in range(0, len(ids), window):
                    length = min(window, len(ids) - start)
                    rows.append((doc_id, start, length, len(ids)))
                    ends.append(ends[-1] + length)
            columns = zip(*rows) if rows else [[]] * 4
            pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(whole)))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pieces], names=["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return run


def _pack(window: int):
    """Batches of (pack_group, piece_id, length), sorted by group, to each piece's sequence and offset."""

    def run(batches):
        for group in sorted_groups(batches, ["pack_group"]):
            at, offset = best_fit_decreasing(group["length"].to_numpy(), window)
            sequence = (group["pack_group"].to_numpy().astype(np.int64) << 32) + at
            yield pd.DataFrame({"of": group["piece_id"].to_numpy(), "sequence_id": sequence, "offset": offset})

    return run


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pieces of all `docs` (doc_id, text): their ids, and the sequence and the offset in it that they are packed at.

    A NULL text counts as empty: it leaves its end id alone. Rows that repeat a doc_id are packed as
    documents of their own.
    """
    spark = docs.sparkSession
    path = vocabulary or tokenizer_path(VOCABULARY)
    pieces = stage(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
            _pieces(path, window), "doc_id long, start long, length long, doc_tokens long, ids array<int>"
        ).withColumn("piece_id", F.monotonically_increasing_id()),
        f"{new_work_dir(spark, 'packing')}/pieces",
    )
    groups = pieces.count() // GROUP_PIECES + 1
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    placed = (
        pieces.select(group.alias("pack_group"), "doc_id", "start", "piece_id", "length")
        .repartition("pack_group")
        .sortWithinPartitions("pack_group", "doc_id", "start", "piece_id")
        .select("pack_group", "piece_id", "length")
        .mapInPandas(_pack(window), "of long, sequence_id long, offset long")
    )
    return pieces.join(placed, F.col("piece_id") == F.col("of")).select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


CHECKED_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def _checksums(batches):
    for batch in batches:
        flat = batch.column("ids").flatten().to_numpy(zero_copy_only=False).astype("<u4")
        ends = np.cumsum(batch.column("length").to_numpy())
        sums = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip([0, *ends[:-1]], ends)]
        own = {"ids_crc32": pa.array(sums, pa.int64())}
        yield pa.RecordBatch.from_arrays(
            [own[c] if c in own else batch.column(c) for c in CHECKED_COLUMNS], names=list(CHECKED_COLUMNS)
        )


def packed_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' pieces in the training sequences, with a checksum of each piece's ids."""
    packed = pack_documents(read_table(spark, folder, "documents"))
    return packed.mapInArrow(_checksums, ", ".join(f"{c} long" for c in CHECKED_COLUMNS))
