"""Scores whole documents with a recurrent language model trained on the corpus itself.

Words are counted over all training documents. The commonest `WORDS` are predicted one by one by a
gated recurrent network with a class-factored output; the others fall into `GROUPS` classes by
their ending. The network predicts such a class from the text so far, and the counts give the share of
the word in it, with 0.1 added to every count so that new words have a share too.

Training goes in rounds, and every training document takes part in one of them. In each, every task
trains the same model on its part of that round's documents, and the mean of the results, weighted by
their words, starts the next round. The Spark driver holds the model, which has a fixed size, and the
counts of at most `LISTED` of the commonest words; all other counts are joined.

An end mark closes each text and counts as a word. A NULL text is an end mark alone. Rows without a doc_id
take part in training; rows that repeat a doc_id are scored each on its own.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripcube.llm.common import held_out, read_table
from tripcube.llm.gated_model import GatedModel
from tripcube.session import new_work_dir, stage

WORDS = 2048
CLASSES = 32
GROUPS = 32
LISTED = 100_000
SMOOTHING = 0.1
# No word holds a blank, so this one marks the end.
END = b"\n"
# Rounds of training, each on its own part of the documents.
ROUNDS = 4
HELD_OUT_FOLDS = 10
# Distinct words that a task counts before it passes the counts on.
COUNTED = 500_000
# Parameters of the network in a row.
BLOCK = 4096


def text_words(text: bytes | None) -> list[bytes]:
    """Words of a text, A-Z lower-cased, and the end mark."""
    words = (text or b"").lower().split()
    words.append(END)
    return words


def group_of(word: bytes) -> int:
    """Class of a rarer word: by its last two bytes."""
    return crc32(word[-2:]) % GROUPS


def _count_words(batches):
    def rows(counted: Counter):
        words = list(counted)
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array(map(group_of, words), pa.int32()), pa.array(counted.values(), pa.int64())],
            names=["word", "word_group", "n"],
        )

    counted: Counter = Counter()
    for batch in batches:
        for text in batch.column(0).cast(pa.binary()).to_pylist():
            counted.update(text_words(text))
            if len(counted) > COUNTED:
                yield rows(counted)
                counted = Counter()
    yield rows(counted)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, word_group, n) over all texts of `docs`."""
    counted = docs.select(F.col("text").cast("string")).mapInArrow(_count_words, "word binary, word_group int, n long")
    return counted.groupBy("word").agg(F.first("word_group").alias("word_group"), F.sum("n").alias("n"))


class Lexicon:
    """Totals of the corpus and the counts of its commonest words."""

    def __init__(self, common: list[tuple[bytes, int, int]], groups: dict[int, tuple[int, int]]):
        """`common`: (word, group, count), commonest first; `groups`: words and distinct words by group."""
        self.index = {word: i for i, (word, _, _) in enumerate(common)}
        self.total = sum(n for n, _ in groups.values())
        self.distinct = sum(v for _, v in groups.values())
        self.words = min(WORDS, len(common))
        held = np.zeros((2, GROUPS))
        for group, (n, v) in groups.items():
            held[:, group] = n, v
        for _, group, n in common[: self.words]:
            held[:, group] -= n, 1
        self.frequency = np.concatenate(([n for _, _, n in common[: self.words]], held[0]))
        # Ids that the network knows each listed word by.
        self.ids = np.array([i if i < self.words else self.words + g for i, (_, g, _) in enumerate(common)], np.int64)
        self.log_count = np.log10([n + SMOOTHING for _, _, n in common]) if common else np.zeros(0)
        self.log_total = np.log10(self.total + SMOOTHING * (self.distinct + 1))
        # A word of a group costs its share of the group, besides what the network says of the group.
        self.log_group = np.zeros(self.words + GROUPS)
        self.log_group[self.words :] = np.log10(held[0] + SMOOTHING * (held[1] + 1))

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Network ids of the words, places of the listed ones in the list, and the words that aren't listed."""
        get = self.index.get
        places = np.array([get(w, -1) for w in words], np.int64)
        rest = np.flatnonzero(places < 0)
        ids = self.ids[places] if len(self.ids) else np.zeros(len(words), np.int64)
        others = [words[i] for i in rest.tolist()]
        ids[rest] = [self.words + group_of(w) for w in others]
        return ids, places[places >= 0], others


def build_lexicon(counts: DataFrame) -> Lexicon:
    # How many words occur how often tells the count from which on at most LISTED words remain.
    often = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words"))
    above = F.sum("words").over(W.orderBy(F.col("n").desc()))
    least = often.select("n", above.alias("above")).where(F.col("above") <= LISTED).agg(F.min("n")).first()[0]
    common = sorted(counts.where(F.col("n") >= least).collect() if least else [], key=lambda r: (-r["n"], r["word"]))
    groups = counts.groupBy("word_group").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    return Lexicon(
        [(bytes(r["word"]), r["word_group"], r["n"]) for r in common], {r["word_group"]: (r["n"], r["v"]) for r in groups}
    )


def train_model(docs: DataFrame, lexicon: Lexicon) -> GatedModel:
    """Network trained on all of `docs`, by averaging in rounds."""
    spark = docs.sparkSession
    model = GatedModel(lexicon.frequency, lexicon.words, GROUPS, CLASSES)
    words = spark.sparkContext.broadcast(lexicon)
    fold = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(ROUNDS))
    for number in range(ROUNDS):
        start = spark.sparkContext.broadcast(model)

        def learn(batches):
            # Tasks of one Python worker share the broadcast model: each trains a copy and puts the start back.
            own = start.value
            begun = own.flat
            own.flat = begun.copy()
            seen = 0
            for batch in batches:
                texts = [words.value.encode(text_words(t))[0] for t in batch.column(0).cast(pa.binary()).to_pylist()]
                own.train(texts)
                seen += sum(map(len, texts))
            if seen:
                parts = [own.flat[i : i + BLOCK] for i in range(0, len(own.flat), BLOCK)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(parts)), pa.int32()), pa.array([float(seen)] * len(parts)),
                     pa.array([(p.astype(np.float64) * seen).tolist() for p in parts], pa.list_(pa.float64()))],
                    names=["part", "weight", "total"],
                )
            own.flat = begun

        learned = docs.where(fold == number).select(F.col("text").cast("string")).mapInArrow(
            learn, "part int, weight double, total array<double>"
        )
        # Sums of the parts: one row for each, whatever the number of tasks.
        summed = learned.repartition("part").mapInArrow(_add_parts, learned.schema).collect()
        if summed:
            summed.sort(key=lambda r: r["part"])
            model.flat = np.concatenate([np.array(r["total"]) / r["weight"] for r in summed]).astype(np.float32)
    return model


def _add_parts(batches):
    totals: dict[int, list] = {}
    for batch in batches:
        for part, weight, total in zip(*(c.to_pylist() for c in batch.columns)):
            held = totals.setdefault(part, [0.0, 0.0])
            held[0] += weight
            held[1] = held[1] + np.array(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array(totals, pa.int32()), pa.array([w for w, _ in totals.values()], pa.float64()),
         pa.array([t.tolist() for _, t in totals.values()], pa.list_(pa.float64()))],
        names=["part", "weight", "total"],
    )


def score_documents(docs: DataFrame, lexicon: Lexicon, model: GatedModel, counts: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10) of every row of `docs` (doc_id, text)."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((lexicon, model))

    def score(batches):
        lexicon, model = shared.value
        for batch in batches:
            coded, known, base, own = [], [], [], []
            # Words that aren't listed, and how often each text has them.
            rarer, times, ends = [], [], [0]
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                ids, listed, others = lexicon.encode(text_words(text))
                share = float(lexicon.log_count[listed].sum())
                grouped = listed[listed >= lexicon.words]
                coded.append(ids)
                known.append(len(listed))
                base.append(share - len(ids) * lexicon.log_total)
                own.append(float(lexicon.log_count[grouped].sum() - lexicon.log_group[ids].sum()))
                counted = Counter(others)
                rarer += counted
                times += counted.values()
                ends.append(len(rarer))
            network = model.run(coded) / np.log(10)
            rest = pa.StructArray.from_arrays([pa.array(rarer, pa.binary()), pa.array(times, pa.int64())], ["word", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, coded), pa.int64()), pa.array(known, pa.int64()), pa.array(base),
                 pa.array(network + own), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rest"],
            )

    scored = stage(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
            score,
            "doc_id long, n_tokens long, n_known long, base_score double, score double, rest array<struct<word:binary,times:long>>",
        ).withColumn("row_id", F.monotonically_increasing_id()),
        f"{new_work_dir(spark, 'language-model')}/scored",
    )
    rarer = scored.select("row_id", F.inline("rest")).join(counts.select("word", "n"), "word", "left")
    added = rarer.groupBy(F.col("row_id").alias("of")).agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"),
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(added, F.col("row_id") == F.col("of"), "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).cast("bigint").alias("n_known"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of all documents by word frequencies and by the network; one in ten is held out."""
    work = new_work_dir(spark, "language-model")
    docs = read_table(spark, folder, "documents")
    kept_back = held_out(F.col("doc_id"), HELD_OUT_FOLDS)
    training = docs.where(~kept_back)
    counts = stage(count_words(training), f"{work}/counts")
    lexicon = build_lexicon(counts)
    model = train_model(training, lexicon)
    return score_documents(docs, lexicon, model, counts).select(
        "doc_id", kept_back.alias("held_out"), "n_tokens", "n_known",
        F.lit(lexicon.total).cast("bigint").alias("train_tokens"), "base_score", "score",
    )
