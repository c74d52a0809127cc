"""Token counts by byte-pair merging, without making the tokens.

A text's number of tokens is its number of starting symbols less the merges that its vocabulary
allows. The symbols form a linked list and the possible merges a heap; the merge of lowest rank
is taken again and again, and its neighbours offer new ones. Merges never cross from a word into
the blanks after it, so texts are counted word by word, and a word met before costs a look-up.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripcube.llm.common import read_table
from tripcube.llm.packing import tokenizer_path

VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
# The vocabulary writes a blank as this character.
BLANK = "▁"
# A word with the blanks before it.
CHUNK = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
# Words whose counts a Python worker remembers.
REMEMBERED = 1_000_000


class PieceCounter:
    """Counts the pieces of texts for a byte-pair vocabulary in which unknown characters fall back to bytes."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        pieces = [(model.id_to_piece(i), i) for i in range(model.get_piece_size())]
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        ranks = {piece: -model.get_score(i) for piece, i in pieces if not special(i)}
        self.ranks: dict[str, float] = ranks
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Number of pieces of a whole text."""
        if not text:
            return 0
        known, total = self.known, 0
        for chunk in CHUNK.findall(BLANK + text.replace(" ", BLANK)):
            n = known.get(chunk)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = known[chunk] = self.count_chunk(chunk)
            total += n
        return total

    def count_chunk(self, chunk: str) -> int:
        """Symbols of a chunk less its merges, taken from the lowest rank up, the leftmost first."""
        ranks = self.ranks
        if chunk in ranks and len(chunk) < 3:
            return 1
        symbols = list(chunk)
        n = len(symbols)
        # A character that the vocabulary lacks stands for its bytes and never merges.
        count = n + sum(len(c.encode()) - 1 for c in symbols if c not in ranks)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        while heap:
            _, i, merged = heappop(heap)
            j = after[i]
            # Stale unless both symbols are still as they were.
            if symbols[i] is None or j >= n or symbols[i] + symbols[j] != merged:
                continue
            symbols[i], symbols[j] = merged, None
            count -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                pair = merged + symbols[k]
                if pair in ranks:
                    heappush(heap, (ranks[pair], i, pair))
            h = before[i]
            if h >= 0:
                pair = symbols[h] + merged
                if pair in ranks:
                    heappush(heap, (ranks[pair], h, pair))
        return count


@lru_cache(maxsize=4)
def load_counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def _count(path: str):
    def run(batches):
        counter = load_counter(path)
        for batch in batches:
            counts = [counter.count(text or "") for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    return run


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of `docs` (doc_id, text); a NULL text counts as empty."""
    path = vocabulary or tokenizer_path(VOCABULARY)
    text = F.col("text").cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    return docs.select(F.col("doc_id").cast("bigint"), size.alias("n_bytes"), text.alias("text")).mapInArrow(
        _count(path), "doc_id long, n_bytes long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents and whether they exceed a context of 4096 tokens."""
    counted = count_tokens(read_table(spark, folder, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
