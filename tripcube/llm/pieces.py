"""Byte-pair pieces of texts and back, for SentencePiece vocabularies, in vectorised merge rounds.

A text is cut into chunks that no piece of the vocabulary crosses, and each distinct chunk is encoded
once per worker. All new chunks of a batch are merged together: their symbols lie in one flat array,
and each round finds the lowest pair rank of every chunk, merges the pairs of that rank from the left
and closes the gaps, until no pair is left. Decoding looks up the bytes of all ids of a batch at once.

Merging several pairs of a chunk in one round gives what one merge at a time gives, as long as no merge
creates a pair that would have come before the others. Where the vocabulary has such pieces, only pairs
too far apart to touch are merged in the same round.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripcube.llm.common import read_table, row_blocks
from tripcube.llm.packing import tokenizer_path

VOCABULARY = "piece_bpe_32k.model"
# The vocabulary writes a blank as this character.
BLANK = "▁"
# What an unknown piece decodes to.
UNKNOWN_TEXT = " ⁇ "
# Rank of a pair that the vocabulary doesn't merge.
NEVER = np.iinfo(np.int32).max
# Characters of text that are encoded together, and distinct chunks that a worker remembers.
BLOCK_CHARACTERS = 1 << 19
REMEMBERED = 500_000


def _replace_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace_each_byte", _replace_each_byte)


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and length, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class _Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class PieceCodec:
    """Encodes and decodes texts with a byte-pair vocabulary whose unknown characters fall back to bytes."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        self.end_id = model.eos_id()
        self.first_byte = model.piece_to_id("<0x00>")
        plain = {names[i]: i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        score = np.array([-model.get_score(i) for i in ids])
        # Equal scores share a rank.
        rank = np.unique(score, return_inverse=True)[1]
        ranks_taken = np.bincount(rank[list(plain.values())], minlength=len(names))

        self.symbol_of = np.full(0x110000, -1, np.int64)
        pairs: dict[int, int] = {}
        # Pieces whose merge can create a pair that comes before the next one of the same rank.
        spread = {i for i in plain.values() if ranks_taken[rank[i]] > 1}
        for piece, i in plain.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = plain.get(piece[:cut]), plain.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * len(names) + right] = i
                    spread.update(j for j in (left, right) if len(names[j]) > 1 and rank[j] >= rank[i])
        self.n_pieces = len(names)
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_merged = np.array([pairs[k] for k in sorted(pairs)], np.int64)
        self.rank = rank.astype(np.int32)
        self.spread = np.zeros(len(names), bool)
        self.spread[list(spread)] = True
        self.reach = 2 * max(map(len, plain), default=1)

        blanks = max((len(p) for p in plain if not p.strip(BLANK)), default=1)
        alone = "".join(c for c in "\n\t" if not any(c in p and len(p) > 1 for p in plain))
        own = f"|[{alone}]" if alone else ""
        # Whole pieces of blanks at the start of a long run, a word with the blanks before it, or blanks alone.
        self.chunk = re.compile(f"{BLANK}{{{blanks}}}(?={BLANK}{{{blanks}}})|{BLANK}*[^{BLANK}{alone}]+|{BLANK}+{own}")
        self.cut = re.compile(f"(?<=[^{BLANK}]){BLANK}")

        special = lambda i: b"" if model.is_control(i) else UNKNOWN_TEXT.encode()
        surface = {i: p.replace(BLANK, " ").encode() for p, i in plain.items()}
        surface |= {self.first_byte + b: bytes([b]) for b in range(256)}
        self.leading_blank = np.array([n.startswith(BLANK) for n in names])
        self.surface = pa.array([surface[i] if i in surface else special(i) for i in ids], pa.large_binary())
        self.forget()

    def forget(self) -> None:
        self.known = _Numbered()
        self.known_ids = np.zeros(0, np.int32)
        self.known_starts = np.zeros(1, np.int64)

    # encoding ------------------------------------------------------------------------------
    def _symbols(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Starting symbols of all chunks and the chunk of each; an unknown character gives its UTF-8 bytes."""
        codes = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32).astype(np.int64)
        chunk = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
        symbols = self.symbol_of[codes]
        width = np.where(symbols >= 0, 1, 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))
        place = ragged_positions(np.zeros(len(codes), np.int64), width)
        codes, symbols, chunk, width = (np.repeat(x, width) for x in (codes, symbols, chunk, width))
        lead = np.where(width > 1, (0xF00 >> width) & 0xFF, 0)
        bits = codes >> (6 * (width - 1 - place))
        byte = np.where(place == 0, lead | bits, 0x80 | (bits & 0x3F))
        return np.where(symbols >= 0, symbols, self.first_byte + byte), chunk

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into, or -1."""
        if not len(self.pair_keys):
            return np.full(len(left), -1, np.int64)
        keys = left * self.n_pieces + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_merged[at], -1)

    def merge_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all chunks, and how many each chunk has."""
        symbols, chunk = self._symbols(chunks)
        merged = np.full(len(symbols), -1, np.int64)
        merged[:-1] = np.where(chunk[1:] == chunk[:-1], self._merged(symbols[:-1], symbols[1:]), -1)
        done_symbols, done_chunks = [], []
        rank = np.where(merged >= 0, self.rank[merged], NEVER)
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], chunk[1:] != chunk[:-1])))
            lengths = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            open_ = lowest < NEVER
            if not open_.all():
                done_symbols.append(symbols[~open_])
                done_chunks.append(chunk[~open_])
                symbols, chunk, merged, rank, lowest = (x[open_] for x in (symbols, chunk, merged, rank, lowest))
            at = np.flatnonzero(rank == lowest)
            if not len(at):
                break
            gap = np.diff(at, prepend=-self.reach)
            first = np.concatenate(([True], chunk[at[1:]] != chunk[at[:-1]]))
            # Pairs that overlap form a chain, of which every second one merges.
            chain = np.flatnonzero(first | (gap > 1))
            odd = (np.arange(len(at)) - np.repeat(chain, np.diff(np.append(chain, len(at))))) & 1
            of_chunk = np.flatnonzero(first)
            spread = np.logical_or.reduceat(self.spread[merged[at]], of_chunk)
            spread = np.repeat(spread, np.diff(np.append(of_chunk, len(at))))
            at = at[np.where(spread, first | (gap >= self.reach), odd == 0)]
            symbols[at] = merged[at]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            place = np.cumsum(kept) - 1
            symbols, chunk, merged, rank = symbols[kept], chunk[kept], merged[kept], rank[kept]
            # Only the pairs beside a merged symbol are new.
            new = np.unique(np.concatenate((place[at], np.maximum(place[at] - 1, 0))))
            after = np.minimum(new + 1, len(symbols) - 1)
            joined = (after > new) & (chunk[after] == chunk[new])
            merged[new] = np.where(joined, self._merged(symbols[new], symbols[after]), -1)
            rank[new] = np.where(merged[new] >= 0, self.rank[merged[new]], NEVER)
        if not done_chunks:
            return np.zeros(0, np.int32), np.zeros(len(chunks), np.int64)
        chunk = np.concatenate(done_chunks)
        order = np.argsort(chunk, kind="stable")
        return np.concatenate(done_symbols)[order].astype(np.int32), np.bincount(chunk, minlength=len(chunks))

    def _parts(self, text: str) -> Iterator[list[str]]:
        """The chunks of a text, some at a time."""
        text = BLANK + text.replace(" ", BLANK)
        start = 0
        while start < len(text):
            cut = self.cut.search(text, start + BLOCK_CHARACTERS) if len(text) - start > BLOCK_CHARACTERS else None
            end = cut.start() if cut else len(text)
            yield self.chunk.findall(text, start, end)
            start = end

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, each followed by the end id, and how many each text has."""
        if len(self.known) > REMEMBERED:
            self.forget()
        known = len(self.known)
        number = self.known.__getitem__
        numbers = [
            np.concatenate([np.zeros(0, np.int64)] + [np.array(list(map(number, p)), np.int64) for p in self._parts(t)])
            if t else np.zeros(0, np.int64)
            for t in texts
        ]
        if len(self.known) > known:
            ids, counts = self.merge_chunks(list(self.known)[known:])
            self.known_starts = np.concatenate((self.known_starts, len(self.known_ids) + np.cumsum(counts)))
            self.known_ids = np.concatenate((self.known_ids, ids))
        chunks = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        starts = self.known_starts[chunks]
        lengths = self.known_starts[chunks + 1] - starts
        ids = self.known_ids[ragged_positions(starts, lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum([len(n) for n in numbers], dtype=np.int64)]
        return np.insert(ids, ends, self.end_id), np.diff(ends, prepend=0) + 1

    # decoding ------------------------------------------------------------------------------
    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of id sequences that lie one after the other, `counts` ids each."""
        surface = self.surface.take(pa.array(ids))
        edges = np.frombuffer(surface.buffers()[1], np.int64)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        data = surface.buffers()[2].to_pybytes() if len(ids) else b""
        ends = np.cumsum(counts)
        # The first id of each text that isn't silent: a blank at its start was added in encoding.
        loud = np.append(np.flatnonzero(np.diff(edges)), len(ids))
        first = loud[np.searchsorted(loud, ends - counts)]
        texts = []
        for a, b, i in zip(edges[ends - counts], edges[ends], first):
            if a < b and self.leading_blank[ids[i]]:
                a += 1
            texts.append(data[a:b].decode("utf-8", "replace_each_byte"))
        return texts


@lru_cache(maxsize=4)
def load_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def _encode(path: str):
    def run(batches):
        codec = load_codec(path)
        for batch in batches:
            texts = batch.column(1)
            for a, b in row_blocks(pc.binary_length(texts).fill_null(0).to_pylist(), BLOCK_CHARACTERS):
                ids, counts = codec.encode(texts.slice(a, b - a).to_pylist())
                offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists], names=["doc_id", "ids"])

    return run


def _decode(path: str):
    def run(batches):
        codec = load_codec(path)
        for whole in batches:
            lengths = whole.column(whole.schema.get_field_index("ids")).value_lengths().fill_null(0).to_pylist()
            for a, b in row_blocks(lengths, BLOCK_CHARACTERS):
                batch = whole.slice(a, b - a)
                ids = batch.column(batch.schema.get_field_index("ids")).flatten().to_numpy(zero_copy_only=False)
                texts = codec.decode(ids, np.array(lengths[a:b], np.int64))
                others = [(n, batch.column(i)) for i, n in enumerate(batch.schema.names) if n not in ("ids", "text")]
                yield pa.RecordBatch.from_arrays(
                    [*[c for _, c in others], pa.array(texts, pa.string())], names=[*[n for n, _ in others], "text"]
                )

    return run


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids) of every row of `docs` (doc_id, text): its piece ids and the end id.

    A NULL text counts as empty and has the end id alone. Other columns of `docs` are left out, and repeated rows
    each give a row.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_encode(vocabulary or tokenizer_path(VOCABULARY)), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Turns the column `ids` (array<int>) into `text`; a NULL list gives the empty text.

    The other columns stay, but for one that is named text already. Bytes that are no UTF-8 become U+FFFD.
    """
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name not in ("ids", "text")]
    return encoded.mapInArrow(_decode(vocabulary or tokenizer_path(VOCABULARY)), ", ".join([*kept, "text string"]))


def document_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes all documents and decodes their ids again: number of ids, and digests of the ids and of the text."""
    encoded = encode_texts(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        "ids",
    )
    return decode_ids(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text"), 256).alias("decoded_sha256")
    )
