"""Language identification by cross-parsing entropy.

A text is parsed against labelled text of each language: take the longest stretch that occurs in
the language's text, then start anew after it. The fewer stretches, the better the text
fits (Ziv and Merhav, "A Measure of Relative Entropy between Individual Sequences", 1993). The
stretches are found with a suffix automaton of each language's text, laid out as a transition table,
so that a character costs one look-up; many windows of many texts are parsed in step.

The automata are built from a bounded sample of the labelled documents, which is the only part that
the Spark driver sees. Every text is parsed whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripcube.llm.common import free_name, held_out, read_table

# Bounds of the sample of each language: documents drawn, and characters of their texts together. A document
# gives one stretch of at most 240 characters, so about 100 documents with longer texts fill the sample.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARACTERS = 24_000
STRETCH = 4 * SAMPLE_CHARACTERS // SAMPLE_DOCUMENTS
# Letters with a code of their own; rarer ones end a stretch.
LETTERS = 62
# Characters parsed in a row; a new stretch starts at each window.
WINDOW = 512
# Characters parsed in step at a time.
BLOCK = 4_000_000
UNDETERMINED = "und"
# One fold of the labelled documents is held out.
FOLDS = 5

# Letters, and some signs for numbers such as fractions, which `letters_of` leaves out.
_LETTER = re.compile(r"[^\W\d_]")
LETTER = r"\p{L}"
OTHER, BLANK = 0, 1


def letters_of(text: str) -> Iterator[str]:
    return (found[0] for found in _LETTER.finditer(text) if found[0].isalpha())


class Alphabet:
    """Codes for the letters of a sample: lower-cased, with every run of other characters as one blank."""

    def __init__(self, texts: list[str]):
        times = Counter(letters_of("".join(texts).lower()))
        common = sorted((-n, letter) for letter, n in times.items())[:LETTERS]
        self.table = np.full(0x110000, BLANK, np.uint8)
        self.common = {letter: i + 2 for i, (_, letter) in enumerate(common)}
        self.size = len(self.common) + 2
        for letter, code in self.common.items():
            self.table[ord(letter)] = code

    def encode(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.table[points]
        # Letters outside the sample are not blanks.
        rare = np.flatnonzero((codes == BLANK) & (points > 127))
        for point in np.unique(points[rare]).tolist() if len(rare) else ():
            if chr(point).isalpha():
                codes[rare[points[rare] == point]] = OTHER
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != BLANK) | (codes[:-1] != BLANK)
        return codes[keep]


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every stretch of `codes`; state 0 is the start."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for code in codes:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                clone = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[new] = clone
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = clone
                    at = link[at]
        last = new
    return moves


def parsing_table(codes: list[int], alphabet_size: int) -> np.ndarray:
    """Next state by state and code, flat. Where a stretch ends, ~state of the one that starts with the code."""
    moves = suffix_automaton(codes)
    start = np.zeros(alphabet_size, np.int32)
    for code, state in moves[0].items():
        start[code] = state
    table = np.tile(~(start * alphabet_size), (len(moves), 1)).astype(np.int32)
    for state, out in enumerate(moves):
        for code, target in out.items():
            table[state, code] = target * alphabet_size
    table[0] = ~(start * alphabet_size)
    return table.ravel()


class LanguageModel:
    """Parsing tables of each language. Scores texts by their stretches in each."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.alphabet = Alphabet(list(samples.values()))
        coded = [self.alphabet.encode(samples[name]) for name in self.languages]
        self.tables = [parsing_table(codes.tolist(), self.alphabet.size) for codes in coded]
        # Stretches get longer with the logarithm of the text that they are sought in.
        self.unit = np.array([np.log(len(codes) + 2.0) for codes in coded])

    def stretches(self, texts: list[np.ndarray]) -> np.ndarray:
        """Number of stretches of each coded text (rows) in each language (columns)."""
        sizes = np.array([len(t) for t in texts], np.int64)
        windows = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), windows)
        joined = np.concatenate([*texts, np.zeros(WINDOW, np.uint8)])
        first = np.cumsum(sizes) - sizes
        rank = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = first[owner] + rank * WINDOW
        length = np.minimum(WINDOW, sizes[owner] - rank * WINDOW)
        order = np.argsort(-length, kind="stable")
        start, length, owner = start[order], length[order], owner[order]
        # Windows still open at each step: a prefix, as the longest come first.
        open_at = np.searchsorted(-length, -np.arange(WINDOW), side="left")
        result = np.zeros((len(texts), len(self.languages)))
        states = np.zeros((len(self.languages), len(owner)), np.int32)
        counts = np.zeros((len(self.languages), len(owner)), np.int32)
        for step in range(WINDOW):
            n = int(open_at[step])
            if not n:
                break
            codes = joined[start[:n] + step].astype(np.int32)
            for i, table in enumerate(self.tables):
                moved = table[states[i, :n] + codes]
                ended = moved >> 31
                counts[i, :n] -= ended
                states[i, :n] = moved ^ ended
        for i in range(len(self.languages)):
            result[:, i] = np.bincount(owner, counts[i], len(texts))
        return result

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and confidence (0 to 1) of each text; `und` and 0 for texts without letters."""
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        spoken = [i for i, text in enumerate(texts) if text and any(letters_of(text))] if self.languages else []
        at = 0
        while at < len(spoken):
            end, size = at, 0
            while end < len(spoken) and (end == at or size < BLOCK):
                size += len(texts[spoken[end]])
                end += 1
            block = spoken[at:end]
            coded = [self.alphabet.encode(f" {texts[i]} ") for i in block]
            cost = self.stretches(coded) * self.unit
            # Nats by which a language is worse than the best one, as weights.
            weight = np.exp(np.maximum(cost.min(axis=1, keepdims=True) - cost, -700.0))
            best = cost.argmin(axis=1)
            for i, b, share in zip(block, best.tolist(), (1 / weight.sum(axis=1)).tolist()):
                names[i], scores[i] = self.languages[b], share
            at = end
        return names, scores


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Model of the languages in `labelled` (doc_id, text, lang), from a bounded sample of each.

    Rows without text or lang teach nothing. Each document drawn gives a stretch from anywhere in its text, as
    many texts may open alike. The sample is the same on every run.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    shuffled = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        usable.select("doc_id", "lang").withColumn("place", F.row_number().over(shuffled))
        .where(F.col("place") <= SAMPLE_DOCUMENTS)
    )
    # Bounded by the number of languages times SAMPLE_DOCUMENTS.
    places = F.greatest(F.length("text") - STRETCH + 1, F.lit(1))
    first = F.pmod(F.xxhash64("doc_id", F.lit("stretch")), places).cast("int") + 1
    share = F.substring("text", first, F.lit(STRETCH))
    rows = (
        usable.select("doc_id", F.col("lang").alias("of"), share.alias("text"))
        .join(F.broadcast(chosen), ["doc_id"]).where("lang = of").select("lang", "place", "text").collect()
    )
    samples: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["place"], r["text"])):
        held = samples.get(row["lang"], "")
        if len(held) < SAMPLE_CHARACTERS:
            samples[row["lang"]] = f"{held}{row['text']} "[:SAMPLE_CHARACTERS]
    return LanguageModel(samples)


def identify_languages(docs: DataFrame, model: LanguageModel, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Adds the language and the confidence, under `names`, to `docs` (text, and columns that stay)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            found, scores = shared.value.predict(batch.column(place).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, *names],
            )

    return docs.mapInArrow(run, docs.select("*").schema.add(names[0], "string").add(names[1], "double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id"), FOLDS))
    model = learn_languages(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def keep_identified(docs: DataFrame) -> DataFrame:
    """Rows of `docs` (doc_id, text, lang, ...) whose text has a language, with the predicted one as lang.

    Learns from the rows' own labels, so a wrong label is put right. Rows whose text is NULL or has no
    letter go. Where no label teaches a language, the others keep their own lang.
    """
    model = learn_languages(docs.where(~held_out(F.col("doc_id"), FOLDS)))
    if not model.languages:
        return docs.where(F.col("text").rlike(LETTER))
    name = free_name(docs, "language")
    found = identify_languages(docs, model, (name, free_name(docs, "confidence"))).where(F.col(name) != UNDETERMINED)
    return found.select(*(F.col(name).alias("lang") if c == "lang" else F.col(c) for c in docs.columns))
