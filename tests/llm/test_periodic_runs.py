"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import random

from tests.llm.test_text_operators import DOCS, ODD
from tripcube.llm import periodic_runs as runs


def every_period(words):
    found = []
    for period in range(1, len(words) // runs.LEAST_PERIODS + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            own = words[start : start + length]
            shorter = any(own[d:] == own[:-d] for d in range(1, period))
            if i > start and length >= max(runs.LEAST_WORDS, runs.LEAST_PERIODS * period) and not shorter:
                found.append((start, length, period))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng):
    """Made up: passages repeated a few times, whole or not, between random words."""
    words = []
    while len(words) < rng.randint(5, 130):
        few = rng.choice([1, 2, 9])
        passage = [rng.randint(0, few) for _ in range(rng.randint(1, 12))]
        words += (passage * 12)[: rng.randint(1, 6 * len(passage) + 6)]
        words += [rng.randint(0, 30) for _ in range(rng.randint(0, 12))]
    return words


def test_runs_equal_those_of_every_period():
    rng = random.Random(4)
    for _ in range(800):
        words = random_words(rng)
        assert runs.find_runs(words) == every_period(words)


def test_texts_with_runs_collapse_to_one_period(spark):
    rng = random.Random(5)
    texts = [(i, " ".join(map(str, random_words(rng)))) for i in range(300)]
    got = {r.doc_id: r for r in runs.periodic_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    n_runs = 0
    for doc_id, text in texts:
        words = text.split()
        want = every_period(words)
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(r) for r in got[doc_id].runs] == want
        assert got[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        n_runs += len(want)
    assert n_runs > 100


def test_odd_texts(spark):
    odd = spark.createDataFrame(ODD, DOCS).withColumnRenamed("source", "runs")
    got = {r.doc_id: r for r in runs.periodic_runs(odd).collect()}
    assert [tuple(r) for r in got[7].runs] == [(0, 50_000, 1)] and got[7].collapsed == "word"
    assert all(not got[i].runs for i in (1, 2, 3, 4, 5, 6, 8))
    assert [got[i].collapsed for i in (1, 2, 3, 6)] == ["", "", "", "A B c d e f g h"]
    assert runs.periodic_runs(odd).count() == len(ODD)
    assert runs.periodic_runs(odd.where("false")).count() == 0


def test_the_top_run_has_most_repetitions(spark):
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    rows = [(1, [(0, 30, 4), (40, 75, 10), (90, 60, 8)], "a"), (2, [], "")]
    got = {r.doc_id: r for r in runs.summarize_runs(spark.createDataFrame(rows, schema)).collect()}
    # 30/4, 75/10 and 60/8 are equal: the smallest start counts.
    assert tuple(got[1])[1:6] == (3, 0, 30, 4, 7500)
    assert tuple(got[2])[1:6] == (0, None, None, None, None)
