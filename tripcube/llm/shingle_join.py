"""Similarity join of documents on word shingles, exact, with PartEnum signatures.

A document's set holds its distinct k-word shingles. Two documents link when the Jaccard
similarity of their sets reaches the threshold. Comparing all pairs is out of the question, so
each set gets signatures such that every linked pair shares at least one (Arasu, Ganti and
Kaushik, "Efficient Exact Set-Similarity Joins", VLDB 2006):

* Sets are put into size bands. Within a band, the threshold turns into a bound k on the number
  of shingles in which two linked sets differ. A set near the upper end of its band also takes
  part in the next one.
* The shingle domain is partitioned into groups of parts. If two sets differ in at most k
  shingles, some group has at most `SPARE` parts that differ, so one subset of the group's other
  parts is equal in both sets. The signatures are the hashes of the set's shingles in each
  such subset.
* Subsets without any shingle would be shared by unrelated sets. A set only leaves them out where
  its other groups already guarantee a common signature; the few sets with too many thin
  groups repeat the scheme with another partition of the domain.

Sets with a common signature are not paired with each other. Each signature's smallest set is its
pivot, and all sets that meet a pivot are compared together in one task. First they meet as short
sketches: the numbers of shingles in each part of the hash range, which bound the intersection of two sets from
above. Only sets that can be similar to another one there are then sent whole and compared by exact
intersection sizes. Two sets that share several pivots are compared at the smallest, so every link counts once.
What leaves the task is a row for each set, with its number of links and its component there. A pivot
with very many sets is cut into tiles, and each pair of tiles is compared in a task of its own.

NULL texts and texts without words have an empty set and link with nothing; exact copies form one
class whatever their number.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import exp

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcube.llm.common import mix64, read_table, sorted_groups
from tripcube.operators.regions import connected_components
from tripcube.session import new_work_dir, stage

# Parts in each group of the partition, and how many of them may differ.
PARTS, SPARE = 2, 1
# Partitions of the domain that are tried before empty subsets count as signatures too.
LEVELS = 6
# Sets that are compared in one task; pivots with more are cut into tiles of this size.
TILE_SETS = 2048
# Shingles in each part of a sketch, on average, and the fewest parts.
SKETCH_LOAD, LEAST_PARTS = 4, 16
# Words hashed at a time: bounds the memory that a very long text takes.
BLOCK_WORDS = 1 << 18

_BYTE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = 1 << int(n).bit_length()
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def shingle_hashes(text: bytes | None, k: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the k-word shingles of a text (A-Z lower-cased)."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    found = []
    for at in range(0, max(1, len(words) - k + 1), BLOCK_WORDS):
        block = b" ".join(words[at : at + BLOCK_WORDS + k - 1])
        codes = np.frombuffer(block, np.uint8)
        up, down = _power_tables(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTE[codes] * up[: len(codes)], out=sums[1:])
        blanks = np.flatnonzero(codes == 32)
        starts = np.concatenate(([0], blanks + 1))
        ends = np.concatenate((blanks, [len(codes)]))
        width = min(k, len(words))
        starts, ends = starts[: len(starts) - width + 1], ends[width - 1 :]
        found.append((sums[ends] - sums[starts]) * down[starts])
    return np.unique(mix64(found[0] if len(found) == 1 else np.concatenate(found)))


@lru_cache(maxsize=65536)
def _bands(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """(band, largest set size in it) of the bands in which a set of this size takes part."""
    top, band = 1, 0
    while top < size:
        top, band = max(top + 1, top * 10_000 // (percent * percent)), band + 1
    own = ((band, top),)
    if size * 100 // percent > top:
        own += ((band + 1, max(top + 1, top * 10_000 // (percent * percent))),)
    return own


@lru_cache(maxsize=4096)
def _group_count(top: int, percent: int) -> int:
    """Groups of the partition for a band of sets up to size `top`.

    Linked sets differ in some of the parts, and others hold no shingle. There are as many groups as leave a
    common signature in nearly every set; the sets without are found by `signatures`.
    """
    differing = (100 - percent) * 2 * top // (100 + percent)
    # The smallest size at which linked sets can differ as much as the band allows.
    size = top * 2 * percent / (100 + percent)
    groups = differing // (SPARE + 1) + 1
    while groups <= 2 * differing:
        filled = 1 - exp(-size / (groups * PARTS))
        useful = groups * (SPARE + 1)
        if useful * filled - 2 * (useful * filled * (1 - filled)) ** 0.5 > differing:
            break
        groups += 1 + groups // 100
    return groups


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set: sets with a Jaccard similarity of percent/100 or more share one."""
    out = []
    size = len(hashes)
    for band, top in _bands(len(hashes), percent) if len(hashes) else ():
        groups = _group_count(top, percent)
        # Shingles in which a linked set of this band differs at most.
        differing = (size + min(top, size * 100 // percent)) * (100 - percent) // (100 + percent)
        n_parts = groups * PARTS
        for level in range(LEVELS):
            keys = hashes if level == 0 else np.sort(mix64(hashes + np.uint64(level)))
            part = ((keys >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            sums = np.zeros(n_parts, np.uint64)
            sums[part[first]] = np.add.reduceat(mix64(keys), first)
            filled = np.zeros(n_parts, bool)
            filled[part[first]] = True
            sums, filled = sums.reshape(groups, PARTS), filled.reshape(groups, PARTS)
            # Shingles that it takes to spoil every signature: a group is lost when all its filled parts differ,
            # or more than SPARE of them.
            enough = int(np.minimum(filled.sum(axis=1), SPARE + 1).sum()) > differing
            tag = np.arange(groups, dtype=np.uint64) + np.uint64((band * LEVELS + level) << 32)
            for i, subset in enumerate(combinations(range(PARTS), PARTS - SPARE)):
                own = mix64(sums[:, subset].sum(axis=1, dtype=np.uint64) + mix64(tag * np.uint64(PARTS * PARTS) + np.uint64(i)))
                last = level == LEVELS - 1 and not enough
                out.append(own if last else own[filled[:, subset].any(axis=1)])
            if enough:
                break
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _key(hashes: np.ndarray) -> int:
    return int(hashes.sum(dtype=np.uint64))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Number of hashes in each of equal parts of their range; the number of parts, a power of two, grows with the set."""
    bits = max(LEAST_PARTS, len(hashes) // SKETCH_LOAD).bit_length() - 1
    return np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint16)


def possible_partners(sizes: np.ndarray, sketches: list[np.ndarray], percent: int, tiles: np.ndarray) -> np.ndarray:
    """Whether each set can be similar to another one, by the most that their sketches let them have in common.

    With sets of two tiles, only pairs across them count. Sizes of similar sets differ so little that the larger
    one's sketch has as many parts or twice as many.
    """
    found = np.zeros(len(sizes), bool)
    across = len(np.unique(tiles)) > 1
    widths = np.array([len(s) for s in sketches])
    whole = {w: np.stack([sketches[i] for i in np.flatnonzero(widths == w)]) for w in np.unique(widths)}
    place = np.zeros(len(sizes), np.int64)
    for w in whole:
        place[widths == w] = np.arange(len(whole[w]))
    halved = {w: counts[:, ::2] + counts[:, 1::2] for w, counts in whole.items()}
    for i in range(len(sizes)):
        for width, counts in ((widths[i], whole), (2 * widths[i], halved)):
            near = (widths == width) & (sizes >= sizes[i]) & (100 * sizes[i] >= percent * sizes)
            near[i] = False
            if found[i]:
                near &= ~found
            if across:
                near &= tiles != tiles[i]
            near = np.flatnonzero(near)
            if len(near):
                common = np.minimum(counts[width][place[near]], sketches[i]).sum(axis=1, dtype=np.int64)
                near = near[100 * common >= percent * (sizes[near] + sizes[i] - common)]
                found[near] = True
                found[i] |= len(near) > 0
    return found


def _sift(percent: int):
    """Sorted batches of sketches to the sets of each group that can be similar to another one there."""

    def run(batches):
        for group in sorted_groups(batches, ["pivot", "low_tile", "high_tile"]):
            group = group.drop_duplicates("set_key")
            if len(group) < 2 or group["low_tile"].iloc[0] != group["high_tile"].iloc[0] and group["own"].nunique() < 2:
                continue
            sketches = [np.frombuffer(s, np.uint16) for s in group["sketch"]]
            kept = possible_partners(group["n_shingles"].to_numpy(), sketches, percent, group["own"].to_numpy())
            if kept.any():
                yield group.loc[kept, ["pivot", "set_key", "own", "low_tile", "high_tile"]]

    return run


def _describe(k: int):
    """Arrow batches of (doc_id, text) to set size, two set keys and the sketch."""

    def run(batches):
        for batch in batches:
            sizes, keys, checks, sketches = [], [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                hashes = shingle_hashes(text, k)
                sizes.append(len(hashes))
                keys.append(_key(hashes))
                checks.append(_key(mix64(hashes ^ np.uint64(0x9E3779B97F4A7C15))))
                sketches.append(sketch(hashes).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()),
                    pa.array(np.array(keys, np.uint64).view(np.int64)),
                    pa.array(np.array(checks, np.uint64).view(np.int64)), pa.array(sketches, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_key", "set_check", "sketch"],
            )

    return run


def _mark(k: int, percent: int):
    """Arrow batches of texts to a row for each signature of each set that is new to the task."""

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            marks, keys = [np.zeros(0, np.uint64)], []
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                hashes = shingle_hashes(text, k)
                key = _key(hashes)
                if key not in seen:
                    seen.add(key)
                    marks.append(signatures(hashes, percent))
                    keys.append(key)
            owners = np.repeat(np.array(keys, np.uint64), [len(m) for m in marks[1:]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(marks).view(np.int64)), pa.array(owners.view(np.int64))],
                names=["signature", "set_key"],
            )

    return run


def _sets(k: int):
    """Arrow batches of (rep, set_key, copies, text) to the packed shingle hashes of each text."""

    def run(batches):
        for batch in batches:
            packed = [shingle_hashes(t, k).tobytes() for t in batch.column(3).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(packed, pa.binary())],
                names=["rep", "set_key", "copies", "hashes"],
            )

    return run


def _bit_rows(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set, with a bit for each element that several sets hold."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Elements of one set alone never count towards an intersection.
    shared = times > 1
    place = np.cumsum(shared) - 1
    kept = shared[column]
    width = -(-max(1, int(shared.sum())) // 64)
    bits = np.zeros((n, width * 8), np.uint8)
    spot = place[column[kept]]
    np.bitwise_or.at(bits, (owner[kept], spot >> 3), (1 << (spot & 7)).astype(np.uint8))
    return bits.view(np.uint64)


def link_sets(
    sets: list[np.ndarray], percent: int, copies: np.ndarray, met: list[np.ndarray], tiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Component of each set, as the index of one of its sets, and the number of texts that each set links with.

    `copies` holds the texts of each set and `met` the earlier pivots at which it is compared: two sets that share
    one are left to it. With sets of two tiles, only pairs across them are compared.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    bits, earlier = _bit_rows(sets), _bit_rows(met)
    across = len(np.unique(tiles)) > 1
    component = np.arange(n)
    linked = np.zeros(n, np.int64)
    for i in range(n - 1):
        rest = i + 1 + np.flatnonzero(~(earlier[i + 1 :] & earlier[i]).any(axis=1))
        if across:
            rest = rest[tiles[rest] != tiles[i]]
        low, high = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        rest = rest[100 * low >= percent * high]
        if not len(rest):
            continue
        common = np.bitwise_count(bits[rest] & bits[i]).sum(axis=1, dtype=np.int64)
        rest = rest[100 * common >= percent * (sizes[rest] + sizes[i] - common)]
        linked[i] += copies[rest].sum()
        linked[rest] += copies[i]
        for other in np.unique(component[rest]):
            component[component == other] = component[i]
    return component, linked


def _compare(percent: int):
    """Sorted batches of sets to each linked set of a group, with one of its component there and its number of links."""

    def run(batches):
        for group in sorted_groups(batches, ["pivot", "low_tile", "high_tile"]):
            group = group.drop_duplicates("set_key")
            # The tiles of a pair meet here; one of them may be empty.
            if len(group) < 2 or group["low_tile"].iloc[0] != group["high_tile"].iloc[0] and group["own"].nunique() < 2:
                continue
            pivot = group["pivot"].iloc[0]
            met = [np.asarray(p, np.int64) for p in group["pivots"]]
            component, linked = link_sets(
                [np.frombuffer(h, np.uint64) for h in group["hashes"]], percent, group["copies"].to_numpy(),
                [p[p < pivot] for p in met], group["own"].to_numpy(),
            )
            some = np.flatnonzero(linked)
            if len(some):
                reps = group["rep"].to_numpy()
                yield pd.DataFrame(
                    {"set_key": group["set_key"].to_numpy()[some], "u": reps[some], "v": reps[component[some]], "n": linked[some]}
                )

    return run


def shingle_components(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) of every row of `docs` (doc_id, text).

    n_links is the number of other rows with a doc_id whose texts are similar, exact copies included. component_id is the smallest doc_id that links lead to, the row's own included. Rows that
    repeat a doc_id keep a row each; equal texts are always in one component. Rows without a
    doc_id link nothing and get the component of their exact copies, or NULL.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "shingle-join")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stage(
        texts.mapInArrow(
            _describe(k), "doc_id long, n_shingles long, set_key long, set_check long, sketch binary"
        ),
        f"{work}/sets",
    )
    classes = stage(
        described.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key", "set_check")
        .agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies")),
        f"{work}/classes",
    )
    # Each set meets the first set that has the same signature.
    marks = texts.where("doc_id IS NOT NULL").select("text").mapInArrow(_mark(k, percent), "signature long, set_key long")
    by_signature = F.expr("first(set_key) OVER (PARTITION BY signature ORDER BY set_key "
                          "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    met = stage(
        marks.select("set_key", by_signature.alias("pivot")).where("set_key <> pivot").distinct(), f"{work}/met"
    )
    groups = met.groupBy("pivot").agg((F.floor(F.count(F.lit(1)) / TILE_SETS) + 1).cast("int").alias("tiles"))
    members = met.unionByName(groups.select(F.col("pivot").alias("set_key"), "pivot")).join(groups, "pivot")
    own = F.pmod(F.xxhash64("set_key"), "tiles").cast("int")
    placed = members.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)"))).select(
        "pivot", "set_key", "own", F.least("own", "other").alias("low_tile"), F.greatest("own", "other").alias("high_tile")
    )
    # Rows of a set all have the same size and sketch.
    sketched = described.where("doc_id IS NOT NULL").join(
        classes.select(F.col("rep").alias("doc_id"), "set_key"), ["doc_id", "set_key"]
    ).select("set_key", "n_shingles", "sketch")
    near = stage(
        placed.join(sketched, "set_key")
        .repartition("pivot", "low_tile", "high_tile")
        .sortWithinPartitions("pivot", "low_tile", "high_tile")
        .mapInPandas(_sift(percent), placed.schema),
        f"{work}/near",
    )
    # At most as many pivots as the set has signatures.
    pivots = near.select("set_key", "pivot").distinct().groupBy("set_key").agg(F.collect_list("pivot").alias("pivots"))
    wanted = classes.join(pivots, "set_key", "left_semi").select("rep", "set_key", "copies")
    sets = wanted.join(texts, F.col("rep") == F.col("doc_id")).select("rep", "set_key", "copies", "text")
    hashed = sets.mapInArrow(_sets(k), "rep long, set_key long, copies long, hashes binary").join(pivots, "set_key")
    links = stage(
        near.join(hashed, "set_key")
        .repartition("pivot", "low_tile", "high_tile")
        .sortWithinPartitions("pivot", "low_tile", "high_tile", "rep")
        .mapInPandas(_compare(percent), "set_key long, u long, v long, n long"),
        f"{work}/links",
    )
    linked = links.groupBy("set_key").agg(F.sum("n").alias("linked"))
    labels = connected_components(classes.select(F.col("rep").alias("id")), links, f"{work}/components")
    of_class = (
        classes.join(labels, F.col("rep") == F.col("id")).join(linked, "set_key", "left")
        .select("set_key", "set_check", "component", (F.col("copies") + F.coalesce("linked", F.lit(0))).alias("alike"))
    )
    # The row itself is among its copies.
    others = F.col("alike") - F.col("doc_id").isNotNull().cast("int")
    return (
        described.select("doc_id", "n_shingles", "set_key", "set_check")
        .join(of_class, ["set_key", "set_check"], "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(others, F.lit(0)).cast("bigint").alias("n_links"),
        )
    )


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: 4-word shingles, similarity 0.85 or more."""
    return shingle_components(read_table(spark, folder, "documents"), k=4, percent=85)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keeps one document of each near-duplicate class (five words, 0.8): the one with the smallest doc_id.

    Documents without words, or without a doc_id, are no copies of each other and all stay. The
    rows of a repeated doc_id stay or go together.
    """
    copies = shingle_components(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
