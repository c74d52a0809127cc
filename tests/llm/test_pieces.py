"""Piece ids and decoded texts against the library whose vocabulary files are read."""

from __future__ import annotations

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.test_text_operators import DOCS, ODD
from tripcube.llm import packing, pieces


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=packing.tokenizer_path(pieces.VOCABULARY))


@pytest.fixture(scope="module")
def codec():
    return pieces.PieceCodec(packing.tokenizer_path(pieces.VOCABULARY))


def encode_each(codec, texts):
    ids, counts = codec.encode(texts)
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


def test_random_strings_give_the_ids_of_the_library(codec, library):
    rng = random.Random(11)
    # Made up: repeated syllables, control strings, characters that the vocabulary lacks, blanks of all kinds.
    alphabets = ["abcdefghijklmnop ", " \n\tab\r\0", "join ajoinjoin", "▁ a", "é漢字𝒳ñü� ⁇", "<s></s> x", "aeiou"]
    texts = ["".join(rng.choice(a) for _ in range(rng.randint(0, 70))) for a in alphabets for _ in range(400)]
    names = [library.id_to_piece(i) for i in range(3, library.get_piece_size())]
    texts += ["".join(rng.choice(names) for _ in range(rng.randint(1, 12))) for _ in range(4000)]
    texts += [" " * n + end for n in range(70) for end in ("", "x", "漢")]
    assert encode_each(codec, texts) == [ids + [codec.end_id] for ids in library.encode(texts)]


def test_a_long_text_is_cut_without_a_trace(codec, library, monkeypatch):
    monkeypatch.setattr(pieces, "BLOCK_CHARACTERS", 50)
    texts = ["the  quick brown\nfox   jumps " * 40, "ab" * 500, " " * 400, "x" + " " * 99 + "y"]
    assert encode_each(codec, texts) == [ids + [codec.end_id] for ids in library.encode(texts)]


def test_any_ids_decode_as_in_the_library(codec, library):
    rng = random.Random(12)
    # Ids of bytes, blanks, the unknown piece and any others; control pieces only at the end.
    choices = [0, 35, 200, 28705, 259, 450, *range(3, 259, 9), *range(259, 32000, 501)]
    sequences = [[rng.choice(choices) for _ in range(rng.randint(0, 8))] + [2] * rng.randint(0, 1) for _ in range(4000)]
    flat = np.array([i for s in sequences for i in s], np.int32)
    assert codec.decode(flat, np.array([len(s) for s in sequences])) == [library.decode(s) for s in sequences]


def test_tables_of_odd_texts_make_the_round_trip(spark, library):
    odd = spark.createDataFrame(ODD, DOCS).withColumnRenamed("lang", "ids")
    encoded = pieces.encode_texts(odd)
    assert sorted((r.doc_id, r.ids) for r in encoded.collect()) == sorted(
        (row[0], library.encode(row[1] or "") + [2]) for row in ODD
    )
    back = pieces.decode_ids(encoded.selectExpr("doc_id AS `odd id`", "ids", "1 AS text"))
    assert sorted(map(tuple, back.collect())) == sorted((row[0], row[1] or "") for row in ODD)
    assert pieces.decode_ids(pieces.encode_texts(odd.where("false"))).count() == 0
