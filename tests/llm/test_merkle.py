"""Merkle manifests against a plain construction of the tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tripcube.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of a list of digests, and for each of them its siblings, level by level."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place // 16 * 16
            siblings[i] += [nodes[k] for k in range(first, min(first + 16, len(nodes))) if k != place]
            places[i] = place // 16
        nodes = [digest("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], siblings


@pytest.fixture(scope="module")
def rows(spark):
    """Groups of 1, 16, 17 and 300 rows, one of them without a name; keys are NULL, repeated and out of order."""
    sizes = {None: 17, "": 1, "a": 300, "é": 16}
    made = [(group, None if i == 3 else (i * 7) % 290, f"{group} {i}") for group, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(made, "source string, key long, root string").withColumn("leaf", merkle.row_digest(F.col("root")))


def test_roots_and_proofs_equal_those_of_a_plain_tree(rows):
    groups = {}
    for r in rows.collect():
        groups.setdefault(r.source, []).append((r.key is not None, r.key or 0, r.leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, upper = plain_tree([trees[g][0] for g in order])
    want = set()
    for g, above in zip(order, upper):
        subroot, siblings = trees[g]
        want |= {(leaf, subroot, root, digest("".join(own + above))) for (*_, leaf), own in zip(sorted(groups[g]), siblings)}
    proven = merkle.prove_rows(rows.withColumnRenamed("root", "text"), "source", "key")
    got = proven.select("leaf", "subroot", "root", merkle.path_digest(F.col("path"))).collect()
    assert len(got) == rows.count() and set(map(tuple, got)) == want


def test_a_changed_row_is_told_from_the_others(rows):
    changed = F.col("text").isin("a 5", "None 0")
    seen = F.when(changed, merkle.row_digest(F.upper("text"))).otherwise(F.col("leaf"))
    named = rows.withColumnRenamed("root", "text").withColumn("seen", seen)
    checked = merkle.verify_rows(merkle.prove_rows(named, "source", "key"), "seen")
    assert {r.text for r in checked.where("NOT verified").collect()} == {"a 5", "None 0"}


def test_small_tables(spark, rows):
    named = rows.withColumnRenamed("root", "text")
    assert merkle.prove_rows(named.where("false"), "source", "key").count() == 0
    alone = merkle.prove_rows(named.where("source = ''"), "source", "key").first()
    assert alone.leaf == alone.subroot == alone.root and alone.path == []


def test_fields_cannot_run_into_each_other(spark):
    row = spark.sql("SELECT 'é1' a, '' b, CAST(NULL AS string) c, 12 d").select(
        merkle.row_digest(*map(F.col, "abcd")).alias("h")
    ).first()
    assert row.h == digest("3:é10:-2:12")
