"""Periodic runs of words: passages that say the same few words again and again.

A run is a longest stretch of words that repeats with a period: words a period apart are equal. Runs
are found with a suffix automaton of the text. Its states form a tree by suffix links, and each state
remembers where its words last ended. Appending word i gives the path from its state to the root the
colour i, by the access operation of link-cut trees. Each segment of the path with one earlier colour j
tells that the same words, as many as the segment's deepest state holds, end at j and at i. Where they
overlap or touch, they form a square of period i - j, whose start is that of the run; the last word that
meets the run is its end.

Only text that can lie in a run of the wanted length goes through the automaton: in such a run, every
few words in sequence occur again. Stretches of repeated word sequences hold all runs whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube.llm.common import read_table, row_blocks

# A run has at least so many words, and at least so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
# Words in sequence that recur inside every such run, whatever its period: a third of its least length.
GRAM = LEAST_WORDS // LEAST_PERIODS
BLOCK_BYTES = 1 << 22

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixTree:
    """States of the suffix automaton of a word sequence, linked to their longest suffixes in other states.

    State 0 stands for no state, 1 for the empty suffix.
    """

    def __init__(self, words: list[int]):
        self.link, self.length, self.ends = [0, 0], [0, 0], []
        after: list[dict[int, int]] = [{}, {}]
        link, length, last = self.link, self.length, 1
        for word in words:
            new = len(link)
            link.append(1)
            length.append(length[last] + 1)
            after.append({})
            state = last
            while state and word not in after[state]:
                after[state][word] = new
                state = link[state]
            if state:
                target = after[state][word]
                if length[target] > length[state] + 1:
                    copy = len(link)
                    link.append(link[target])
                    length.append(length[state] + 1)
                    after.append(after[target].copy())
                    link[target] = copy
                    while state and after[state].get(word) == target:
                        after[state][word] = copy
                        state = link[state]
                    target = copy
                link[new] = target
            last = new
            self.ends.append(new)


class ColouredPaths:
    """Paths of equal colour in a rooted tree, each kept as a splay tree ordered by depth."""

    def __init__(self, parent: list[int]):
        n = len(parent)
        # Parent in the splay tree, or of the path's top where the node is the root of its splay tree.
        self.up = list(parent)
        self.left, self.right = [0] * n, [0] * n
        # Colour of a whole path, kept at the root of its splay tree; 0 for none yet.
        self.colour = [0] * n

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        up[p], up[x] = x, g

    def _raise(self, x: int) -> None:
        """Makes x the root of its splay tree."""
        up, left, right, rotate = self.up, self.left, self.right, self._rotate
        while (p := up[x]) and (left[p] == x or right[p] == x):
            g = up[p]
            if not (left[g] == p or right[g] == p) or not g:
                self.colour[x] = self.colour[p]
                rotate(x)
            else:
                if not (up[g] and (left[up[g]] == g or right[up[g]] == g)):
                    self.colour[x] = self.colour[g]
                rotate(p if (left[g] == p) == (left[p] == x) else x)
                rotate(x)

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colours the path from a node to the root; returns its segments before, as (deepest node, colour)."""
        segments = []
        below = 0
        while node:
            self._raise(node)
            segments.append((node, self.colour[node]))
            cut = self.right[node]
            if cut:
                self.colour[cut] = self.colour[node]
            self.right[node] = below
            below = node
            node = self.up[node]
        self.colour[below] = colour
        return segments


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of a word sequence that are long enough, by start, then period."""
    tree = SuffixTree(words)
    paths = ColouredPaths(tree.link)
    length, runs = tree.length, {}
    # Colours count word positions from 1.
    for end, state in enumerate(tree.ends, 1):
        for node, before in paths.access(state, end):
            period = end - before
            if before and length[node] >= period:
                runs[end - length[node] - period, period] = end
    found = [(start, end - start, period) for (start, period), end in runs.items()]
    return sorted((r for r in found if r[1] >= max(LEAST_WORDS, LEAST_PERIODS * r[2])), key=lambda r: (r[0], r[2]))


def repeated_stretches(words: list[list[bytes]]) -> list[tuple[int, int, int]]:
    """(text, first word, word after the last) of all stretches in which every GRAM words occur again in the text."""
    sizes = np.array([len(w) for w in words], np.int64)
    n = int(sizes.sum())
    if n < LEAST_WORDS:
        return []
    grams = np.fromiter((h for w in words for h in map(hash, w)), np.int64, n).view(np.uint64)
    width = 1
    while width < GRAM:
        grams = grams[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + (grams[width:] ^ (grams[width:] >> np.uint64(29)))
        width *= 2
    text = np.repeat(np.arange(len(words)), sizes)
    inside = text[: len(grams)] == text[width - 1 :]
    keys = grams[inside] ^ (text[: len(grams)][inside].astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    again = np.zeros(len(grams) + 2, bool)
    again[1:-1][inside] = pd.Series(keys).duplicated(keep=False).to_numpy()
    edges = np.flatnonzero(again[1:] != again[:-1])
    firsts, lasts = edges[::2], edges[1::2] + width - 1
    long = lasts - firsts >= LEAST_WORDS
    offsets = np.cumsum(sizes) - sizes
    return [(t, a - offsets[t], b - offsets[t]) for t, a, b in zip(text[firsts[long]], firsts[long], lasts[long])]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one blank, without those that a run repeats after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def _scan(batches):
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        for a, b in row_blocks(pc.binary_length(texts).fill_null(0).to_pylist(), BLOCK_BYTES):
            words = [(t or b"").split() for t in texts.slice(a, b - a).to_pylist()]
            runs: list[list] = [[] for _ in words]
            for i, first, end in repeated_stretches(words):
                number: dict[bytes, int] = {}
                stretch = [number.setdefault(w, len(number)) for w in words[i][first:end]]
                runs[i] += [(int(first) + start, length, period) for start, length, period in find_runs(stretch)]
            rows = [[dict(zip(("start", "length", "period"), r)) for r in sorted(own, key=lambda r: (r[0], r[2]))] for own in runs]
            collapsed = pa.array([collapse(w, r) for w, r in zip(words, runs)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array(rows, pa.list_(RUN_TYPE)), collapsed],
                names=["doc_id", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of `docs` (doc_id, text).

    runs holds (start, length, period), in words, of all runs of at least 24 words and three periods, by start, then
    period. collapsed is the text with each run cut to its first period and its words joined by one blank. A text that
    is NULL or has no words has no runs and collapses to the empty text. Repeated rows each give a row, and other
    columns of `docs` are left out.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        _scan, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def summarize_runs(found: DataFrame) -> DataFrame:
    """Number of runs, the run with most repetitions, and digests of all runs and of the collapsed text."""
    # Exact comparison of length / period; ties go to the smallest start, then period.
    more = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    order = lambda a, b: (
        F.when(more(a, b) != 0, F.signum(more(a, b))).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
        .otherwise(F.signum(a["period"] - b["period"])).cast("int")
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.get(F.array_sort("runs", order), 0)
    return found.withColumn("_top", top).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *[F.col("_top")[c].alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * F.col("_top")["length"] / F.col("_top")["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of all documents, as digests."""
    return summarize_runs(periodic_runs(read_table(spark, folder, "documents")))
