"""Chat formatting with prefix trees: turns that conversations share at their start are stored once.

Each turn is written as `<s>role`, a line break, the text and `</s>`. Where a text or role holds such a
mark itself, a backslash inside it makes it plain text; reading takes the backslash out again.

Conversations are sorted by their turns, so those that begin alike lie side by side, and each task
writes its range as trees, depth first: a turn gets tokens only where it differs from the conversation
before. Each turn knows the position of its first token in the conversation and the intervals of
the tokens that it may attend to, its ancestors', so one stream of tokens serves all conversations. A
turn shared across the border of two ranges is stored in both.

A conversation may be of any length. It is sorted by the turns at which others leave its path, not by all
its turns: n such turns take n other conversations of at least 1, 2, ... n turns, so n stays below the square
root of twice the number of rows. Tasks hold a digest of those turns of one conversation that another one
shares, and never a text of an earlier turn or a whole tree.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripcube.llm.packing import VOCABULARY, load_vocabulary, token_ids, tokenizer_path
from tripcube.session import new_work_dir, stage

OPEN, CLOSE = "<s>", "</s>"
# The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"
_MARK = re.compile(r"<(\\*)(/?s>)")
_ESCAPED = re.compile(r"<\\(\\*)(/?s>)")

NODE = (
    "conv_id long, place long, node_id long, range_id long, start long, position long, ids array<int>, "
    "loss_start int, loss_length int, ancestors array<struct<start:long,end:long>>"
)


def escape(text: str) -> str:
    """Text with a backslash put into every mark, and into every mark that has some already."""
    return _MARK.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Head, body and tail of a turn; a model learns the body alone."""
    return f"{OPEN}{escape(role.encode('unicode_escape').decode())}\n", escape(text), CLOSE


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = formatted[len(OPEN) : -len(CLOSE)].partition("\n")
    return unescape(role).encode().decode("unicode_escape"), unescape(text)


def _digest(role: str, text: str) -> bytes:
    return hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()


def _joined(spans: list[tuple[int, int]]) -> list[dict]:
    """Ascending intervals of tokens, those that touch made one."""
    intervals: list[dict] = []
    for start, end in spans:
        if intervals and intervals[-1]["end"] == start:
            intervals[-1]["end"] = end
        elif end > start:
            intervals.append({"start": start, "end": end})
    return intervals


def _write_trees(path: str):
    """Turns sorted by conversation rank and place to turns with their node, and its tokens where it is new."""

    def run(batches):
        known: list[tuple] = []  # shared turns of the current conversation: digest, node, start, end, position after it
        current, place, end, following, position, shared = None, 0, 0, 0, 0, True
        ancestors: list[dict] = []
        range_id = None
        for batch in batches:
            rows = []
            for turn in batch.itertuples(index=False):
                if range_id is None:
                    range_id = int(turn.rank)
                if turn.rank != current:
                    current, place, shared = turn.rank, 0, True
                key = _digest(turn.role, turn.text) if place < turn.n_shared else None
                if shared and key and place < len(known) and known[place][0] == key:
                    rows.append((turn.conv_id, place, known[place][1], range_id, None, None, None, None, None, None))
                    place += 1
                    continue
                if shared:
                    del known[place:]
                    shared = False
                    position = known[-1][4] if known else 0
                    ancestors = _joined([(a, b) for _, _, a, b, _ in known])
                ids, cuts = [], [0]
                for part in format_turn(turn.role, turn.text):
                    ids += token_ids(path, part)
                    cuts.append(len(ids))
                loss = (cuts[1], cuts[2] - cuts[1]) if turn.role == LEARNED_ROLE else (0, 0)
                rows.append((turn.conv_id, place, following, range_id, end, position, ids, *loss, ancestors))
                position += len(ids)
                if key:
                    known.append((key, following, end, end + len(ids), position))
                # The conversation's new turns follow each other, so they lengthen one interval.
                ancestors = _joined([*((i["start"], i["end"]) for i in ancestors), (end, end + len(ids))])
                end += len(ids)
                following += 1
                place += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in NODE.split(", ")], dtype=object)

    return run


def _shared_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path, n_shared): the turns at which conversations part, and how many turns others share.

    Every start of a conversation has a hash. Conversations that begin alike have it in common, and lie
    side by side when sorted by `path`, which leaves out the turns that nobody leaves before.
    """
    key = F.xxhash64("role", "text")
    hashed = turns.select("conv_id", "turn", "role", F.xxhash64("text").alias("text_hash"), key.alias("key"))
    by_turn = W.partitionBy("conv_id").orderBy("turn", "role", "text_hash")
    placed = hashed.select("conv_id", "key", F.row_number().over(by_turn).alias("place"))
    # The place is part of each turn's hash, so the order of turns counts although XOR has none.
    so_far = W.partitionBy("conv_id").orderBy("place").rowsBetween(W.unboundedPreceding, W.currentRow)
    starts = placed.select("conv_id", "place", F.bit_xor(F.xxhash64("place", "key")).over(so_far).alias("start"))
    common = starts.groupBy("start").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = starts.join(common, "start")
    before = F.lag("n").over(W.partitionBy("conv_id").orderBy("place"))
    parting = shared.withColumn("parts", before.isNull() | (before != F.col("n")))
    step = F.when(F.col("parts"), F.struct("place", "start"))
    return parting.groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(step)), lambda s: s["start"]).alias("path"), F.max("place").alias("n_shared")
    )


def build_trees(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """A row for each row of `turns` (conv_id, turn, role, text): its place in the conversation and its node.

    The first row that reaches a node carries it: start in its range's stream of tokens, position in
    the conversation, ids, the part of them under the loss mask, and the ancestors' intervals. NULL roles and
    texts count as empty; turns of equal number keep an order by role and text.
    """
    spark = turns.sparkSession
    work = new_work_dir(spark, "chat-trees")
    clean = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    paths = _shared_paths(clean).withColumnRenamed("conv_id", "of")
    conversations = clean.select("conv_id").distinct().join(paths, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    # Ids rise from partition to partition and within each, so they keep the order of the sort.
    ranked = stage(
        conversations.orderBy("path", "conv_id").select(
            F.col("conv_id").alias("of"), F.coalesce("n_shared", F.lit(0)).alias("n_shared"), F.monotonically_increasing_id().alias("rank")
        ),
        f"{work}/ranks",
    )
    placed = clean.join(ranked, F.col("conv_id").eqNullSafe(F.col("of")))
    path = vocabulary or tokenizer_path(VOCABULARY)
    return (
        placed.repartitionByRange("rank")
        .sortWithinPartitions("rank", "turn", "role", "text")
        .select("rank", "n_shared", "conv_id", "role", "text")
        .mapInPandas(_write_trees(path), NODE)
    )


def read_conversations(trees: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(conv_id, place, formatted, role, text, learned) of every turn, read back from the tokens of its node."""
    path = vocabulary or tokenizer_path(VOCABULARY)
    nodes = trees.where("ids IS NOT NULL").select("range_id", "node_id", "ids", "loss_start", "loss_length")

    def read(batches):
        decode = load_vocabulary(path).decode
        for batch in batches:
            formatted = [decode(ids.tolist()) for ids in batch["ids"]]
            learned = [
                unescape(decode(ids[a : a + n].tolist())) for ids, a, n in zip(batch["ids"], batch["loss_start"], batch["loss_length"])
            ]
            role, text = zip(*map(read_turn, formatted))
            yield batch[["range_id", "node_id"]].assign(formatted=formatted, role=role, text=text, learned=learned)

    texts = nodes.mapInPandas(read, "range_id long, node_id long, formatted string, role string, text string, learned string")
    return trees.select("conv_id", "place", "range_id", "node_id").join(texts, ["range_id", "node_id"]).drop("range_id", "node_id")
