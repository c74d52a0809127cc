"""Text operators on small rows made here, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcube.llm import (
    chat_trees,
    fingerprints,
    gated_model,
    language_id,
    language_model,
    mixing,
    packing,
    sharding,
    shingle_join,
    token_counts,
    vector_search,
)
from tripcube.session import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, score double"
# Made up: NULLs, blanks, a repeated row, a very long text and one with control strings.
ODD = [
    (1, None, "en", "a", 0.5), (2, "", None, None, None), (3, " \t\n", "en", "b", 1.0), (4, "one", "en", "b", 1.0),
    (5, "a b c d e f g h", "en", "a", 0.0), (5, "a b c d e f g h", "en", "a", 0.0), (6, "A B c  d\ne f g h", "en", None, 0.1),
    (7, "word " * 50_000, "en", "a", 0.1), (8, "</s> <s> <|endoftext|> été ñ 日本", "fr", "c", 0.1),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def test_signatures_meet_for_every_similar_pair():
    rng = np.random.default_rng(5)
    for percent in (80, 85):
        for size in (1, 3, 7, 20, 61, 300):
            for _ in range(60):
                base = rng.integers(0, 2**63, size, dtype=np.uint64)
                # The most that one set may lack, and swapped shingles at the threshold.
                swapped = int(size * (100 - percent) / (100 + percent))
                other = np.concatenate((base[swapped:], rng.integers(0, 2**63, swapped, dtype=np.uint64)))
                for second in (other, base[: -(-size * percent // 100)]):
                    a, b = np.unique(base), np.unique(second)
                    common = len(np.intersect1d(a, b))
                    assert 100 * common >= percent * (len(a) + len(b) - common)
                    assert np.isin(shingle_join.signatures(a, percent), shingle_join.signatures(b, percent)).any()


def brute_components(rows, k, percent):
    """Component and number of links of each document."""
    sets = {}
    for doc_id, text in rows:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()
    label = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (label[i], links[i]) for i in sets}


def test_shingle_components_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    rows = []
    for family in range(6):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice((5, 12, 60, 150)))]
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 12)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(400)}"
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute_components(rows, 4, 85)
    for tile in (2048, 10):
        monkeypatch.setattr(shingle_join, "TILE_SETS", tile)
        got = {r.doc_id: (r.component_id, r.n_links) for r in shingle_join.shingle_components(docs, 4, 85).collect()}
        assert got == want


def test_shingle_join_on_odd_rows(spark, odd):
    got = defaultdict(set)
    for r in shingle_join.shingle_components(odd).collect():
        got[r.doc_id].add((r.n_shingles, r.component_id))
    assert got[1] == {(0, 1)} and got[3] == {(0, 3)} and got[5] == {(4, 5)} and got[6] == {(4, 5)} and got[7] == {(1, 7)}
    assert sorted(r.doc_id for r in shingle_join.drop_near_duplicates(odd).collect()) == [1, 2, 3, 4, 5, 5, 7, 8]
    assert shingle_join.shingle_components(odd.limit(0)).count() == 0


def test_network_probabilities_sum_to_one_and_improve():
    rng = np.random.default_rng(0)
    model = gated_model.GatedModel(np.arange(12, 0, -1.0), 9, 3, 3)
    # Two kinds of texts with words of their own: the words so far tell which follow.
    texts = [rng.integers(0, 6, 40) * 2 % 12 if i % 2 else rng.integers(0, 6, 40) * 2 % 12 + 1 for i in range(200)]
    before = model.run(texts).sum()
    for _ in range(3):
        model.train(texts[:150])
    assert model.run(texts[150:]).sum() > 1.2 * before / 4
    start = np.array([3, 5, 1])
    all_next = [np.append(start, i) for i in range(12)]
    assert np.exp(model.run(all_next) - model.run([start])[0]).sum() == pytest.approx(1, abs=1e-4)


def test_every_document_trains_the_network(spark):
    docs = spark.createDataFrame([(i, f"a b c a b d{i}") for i in range(4)], "doc_id long, text string")
    lexicon = language_model.build_lexicon(language_model.count_words(docs))
    start = gated_model.GatedModel(lexicon.frequency, lexicon.words, language_model.GROUPS, language_model.CLASSES)
    for i in range(4):
        assert (language_model.train_model(docs.where(F.col("doc_id") == i), lexicon).flat != start.flat).any()


def test_training_carries_the_state_through_a_text(monkeypatch):
    model = gated_model.GatedModel(np.arange(12, 0, -1.0), 9, 3, 3)
    states = []
    through_time = model._through_time

    def watch(p, grad, before, carries, cuts, steps, back):
        states.append(steps[0][0].copy())
        through_time(p, grad, before, carries, cuts, steps, back)

    monkeypatch.setattr(model, "_through_time", watch)
    model.train([np.arange(400) % 12])
    assert len(states) == -(-400 // gated_model.STEPS) and not states[0].any() and all(s.any() for s in states[1:])


def test_texts_in_one_lane_do_not_meet(monkeypatch):
    rng = np.random.default_rng(2)
    model = gated_model.GatedModel(np.arange(12, 0, -1.0), 9, 3, 3)
    texts = [rng.integers(0, 12, n) for n in (90, 1, 33, 0, 200, 32, 64, 7)]
    apart = [model.run([t])[0] for t in texts]
    monkeypatch.setattr(gated_model, "LANES", 2)
    assert model.run(texts) == pytest.approx(apart, abs=1e-3) and apart[3] == 0


def test_gradient_of_a_window_equals_differences():
    rng = np.random.default_rng(3)
    model = gated_model.GatedModel(np.arange(12, 0, -1.0), 9, 3, 3)
    before, target = rng.integers(0, 12, 12), rng.integers(0, 12, 12)
    # Two lanes of six words; in the second, another text starts at the fourth.
    carries, cuts = np.ones(12, np.float32), list(range(0, 13, 2))
    carries[[0, 1, 7]] = 0

    def loss(flat, grad=None):
        p = model.views(flat)
        steps = model._read(p, before, carries, cuts, np.zeros((gated_model.HIDDEN, 2), flat.dtype))
        log_p, back = model._predict(p, steps, target, grad)
        if grad is not None:
            model._through_time(p, grad, before, carries, cuts, steps, back)
        return -log_p.sum()

    found = np.zeros_like(model.flat)
    loss(model.flat, model.views(found))
    exact = model.flat.astype(np.float64)
    for i in rng.choice(len(exact), 300, replace=False):
        step = np.zeros_like(exact)
        step[i] = 1e-5
        assert found[i] == pytest.approx((loss(exact + step) - loss(exact - step)) / 2e-5, abs=2e-4, rel=2e-3)


def test_document_scores_count_like_plain_python(spark, tmp_path, odd):
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    rows = language_model.document_scores(spark, str(tmp_path)).collect()
    assert len(rows) == len(ODD)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].n_tokens == 1 and by_id[7].n_tokens == 50_001
    assert all(r.score < 0 and np.isfinite(r.score) and r.n_known <= r.n_tokens <= r.train_tokens + 100 for r in rows)


def test_targets_share_the_budget_by_weight(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500), (None, 300)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # b fills up at 30; the others share 1780 by 1 : 3 : 1.
    assert got == pytest.approx({"a": 356, "b": 30, "c": 1068, None: 356})


def test_mix_takes_each_source_to_its_target(spark):
    rows = [(i, " w" * (i % 9 + 1), None, "abc"[i % 3], None) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    sized = docs.select("doc_id", F.col("doc_id").alias("row_id"), "source", mixing.word_count(F.col("text")).alias("size"))
    mix = sorted(mixing.mix_sources(sized, f"{new_work_dir(spark, 'test')}/mix").collect(), key=lambda r: r.place)
    times = [min(1.0, r.finish) for r in mix]
    assert times == sorted(times)
    taken, target = defaultdict(int), {}
    for r in mix:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    # A tenth of the budget holds the start of the same mix, with the sources in the same proportions.
    share = mixing.mix_sources(sized, f"{new_work_dir(spark, 'test')}/share", budget_share=0.1).collect()
    words = sum(r.size for r in sized.collect()) // 10
    assert sum(r.taken for r in share) == words
    assert {(r.row_id, r["pass"]) for r in share} == {(r.row_id, r["pass"]) for r in mix[: len(share)]}
    for s in target:
        assert abs(sum(r.taken for r in share if r.source == s) - target[s] / 10) <= 9


def test_mix_does_not_depend_on_files_or_column_names(spark, tmp_path):
    rows = [(i, " w" * (i % 7 + 1), None, "ab"[i % 4 // 3], None) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    docs.repartition(7).write.parquet(f"{tmp_path}/a/documents.parquet")
    docs.coalesce(1).write.parquet(f"{tmp_path}/b/documents.parquet")
    a, b = (sorted(map(tuple, mixing.mix_documents(spark, f"{tmp_path}/{f}").collect())) for f in "ab")
    assert a == b
    # Names that the operators use themselves, in columns of the documents.
    named = docs.selectExpr("doc_id", "text", "lang", "source", "1 AS place", "2 AS _times", "3 AS language", "4 AS `of`", "5 AS size")
    mixed = mixing.repeat_to_targets(named)
    assert mixed.columns == named.columns and mixed.count() > 300
    assert {tuple(r)[4:] for r in mixed.collect()} == {(1, 2, 3, 4, 5)}
    labelled = named.withColumn("lang", F.lit("en"))
    assert language_id.keep_identified(labelled).columns == named.columns


def test_numbers_are_no_letters(spark):
    labelled = spark.createDataFrame([(i, "the cat and the dog", "en") for i in range(9)], "doc_id long, text string, lang string")
    model = language_id.learn_languages(labelled)
    assert model.predict(["½ ²", "٣ _ 12", "Ⅷ", "é"])[0] == ["und", "und", "und", "en"]


def test_tasks_of_one_worker_start_from_the_same_model(spark):
    rows = [(i, f"the cat {i % 3} sat on the mat and the dog {i % 5} ran " * 8, None, None, None) for i in range(64)]
    docs = spark.createDataFrame(rows, DOCS)
    lexicon = language_model.build_lexicon(language_model.count_words(docs))
    # More tasks than workers: some train one after the other in the same process.
    first, second = (language_model.train_model(docs.repartition(24, "doc_id"), lexicon).flat for _ in range(2))
    assert np.allclose(first, second, atol=1e-6)


def test_languages_of_held_out_sentences(spark):
    # Made up: sentences of the commonest words of three languages.
    words = {"en": "the of and to in is that for it was", "de": "der die und das ist nicht ein mit von auf",
             "es": "el de que los una por con para del las"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[l].split(), k=12)), l) for i, l in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.where("doc_id < 120"))
    got = language_id.identify_languages(docs.where("doc_id >= 120"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) == len(got) and all(0 <= r.score <= 1 for r in got)
    assert model.predict([None, "", "12 !?"]) == (["und"] * 3, [0.0] * 3)


def test_unlabelled_documents_stay(spark, odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.keep_identified(unlabelled).collect()
    assert sorted(r.doc_id for r in kept) == [4, 5, 5, 6, 7, 8] and all(r.lang is None for r in kept)


def test_languages_are_learned_behind_a_shared_opening(spark):
    # Made up: the same opening in all texts, then words of one of two languages.
    words = {"en": "the of and to in is that for it was", "de": "der die und das ist nicht ein mit von auf"}
    rng = random.Random(4)
    rows = [(i, "copyright notice " * 20 + " ".join(rng.choices(words[l].split(), k=600)), l) for i, l in enumerate(list(words) * 30)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict([" ".join(w.split()[::-1]) for w in words.values()])[0] == list(words)


def test_stretches_equal_plain_search():
    rng = random.Random(2)
    sample = "".join(rng.choices("abc ", k=300))
    model = language_id.LanguageModel({"x": sample, "y": sample[::-1]})
    text = "".join(rng.choices("abcd ", k=200))
    coded = bytes(model.alphabet.encode(text))
    for column, source in enumerate((sample, sample[::-1])):
        known, n, at = bytes(model.alphabet.encode(source)), 0, 0
        while at < len(coded):
            end = at + 1
            while end < len(coded) and coded[at : end + 1] in known:
                end += 1
            n, at = n + 1, end
        assert model.stretches([np.frombuffer(coded, np.uint8)])[0, column] == n


def test_top_k_over_blocks_equals_full_sort(spark, monkeypatch):
    # Small blocks; wide ranges, so that cells are coarse; ties, copies, repeated ids, unusable and short vectors.
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 15)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 90)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=8) * (1 if i % 3 else 400)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)] + [(400 + i, [float(i % 2)] * 3) for i in range(30)]
    rows += [(500, None), (501, [1.0, None]), (502, [float("nan")]), (503, [float("inf")] * 8), (504, []), (None, [1.0]), rows[1]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.search_top_k(frame.where("vec_id % 10 = 0"), frame, 7).collect()
    usable = {(n, i): np.floor(64 * np.array(v)) for n, (i, v) in enumerate(rows) if i is not None and v is not None
              and None not in v and np.isfinite(v).all()}
    want = set()
    for (_, query), q in usable.items():
        if query % 10 == 0:
            scores = sorted((-int(sum(x * y for x, y in zip(q, v))), i) for (_, i), v in usable.items() if i != query)
            want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:7], 1)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_token_counts_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    path = packing.tokenizer_path(token_counts.VOCABULARY)
    texts = [t or "" for _, t, *_ in ODD] + ["  a  ", "a▁b ▁", "x" * 3000, "1234 été\r\n\x00 😀", "." * 500]
    want = [len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)]
    assert [token_counts.PieceCounter(path).count(t) for t in texts] == want


def test_fingerprints(spark, odd):
    words = [f"w{i}" for i in range(300)]
    # Made up: a text, one with its last words changed, the same words in another order, and another text.
    texts = {"same": words, "near": words[:270] + ["x"] * 30, "turned": words[150:] + words[:150][::-1], "other": [w + "o" for w in words]}
    rows = [(" ".join(words), name, " ".join(t)) for name, t in texts.items()]
    both = spark.createDataFrame(rows, "text string, name string, second string")
    marked = fingerprints.with_fingerprint(fingerprints.with_fingerprint(both, "text", "a"), "second", "b")
    like = {r.name: r.x for r in marked.select("name", fingerprints.likeness(F.col("a"), F.col("b")).alias("x")).collect()}
    assert like["same"] == 1 and like["near"] > 0.5 > like["turned"] and like["other"] == 0
    sizes = {r.doc_id: r.n for r in fingerprints.with_fingerprint(odd, "text", "f").select("doc_id", F.size("f").alias("n")).collect()}
    assert sizes[1] == sizes[3] == 0 and sizes[4] == 1 and sizes[7] > 10


def test_best_fit_equals_plain_search():
    lengths = np.random.default_rng(6).integers(1, 101, 400)
    window, offset = packing.best_fit_decreasing(lengths, 100)
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            assert 100 - offset[i] == min(fits)
            room.remove(min(fits))
            room.append(min(fits) - lengths[i])
        else:
            assert offset[i] == 0
            room.append(100 - lengths[i])
    assert len(set(window.tolist())) == len(room)


def test_packed_pieces_cover_each_document(spark, odd):
    rows = packing.pack_documents(odd).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.WINDOW
    assert sum(r.length for r in rows if r.doc_id == 7) == next(r.doc_tokens for r in rows if r.doc_id == 7)
    assert packing.pack_documents(odd.limit(0)).count() == 0


def test_packed_pieces_hold_the_ids_of_each_document(spark, odd):
    path = packing.tokenizer_path(packing.VOCABULARY)
    found = defaultdict(list)
    for r in packing.pack_documents(odd.where("doc_id <> 5")).orderBy("doc_id", "start").collect():
        assert len(r.ids) == r.length
        found[r.doc_id] += r.ids
    assert found == {i: [*packing.token_ids(path, text or ""), packing.END_ID] for i, text, *_ in ODD if i != 5}


def test_ids_equal_the_tokenizers_library():
    path = packing.tokenizer_path(packing.VOCABULARY)
    slow = packing.load_tokenizer(f"{os.path.splitext(path)[0]}.json")
    for text in [t or "" for _, t, *_ in ODD] + ["don't  \n stop", "a" + " " * 600_000 + "b"]:
        assert packing.token_ids(path, text) == slow.encode(text, add_special_tokens=False).ids


def test_shards_move_only_to_the_new_one(spark):
    keys = np.random.default_rng(8).integers(-(2**62), 2**62, 4000)
    before, after = sharding.jump_hash(keys, 40), sharding.jump_hash(keys, 41)
    assert set(after[before != after]) == {40} and np.bincount(before, minlength=40).min() > 50
    rows = spark.createDataFrame([(i, i % 3) for i in range(500)], "id long, shard int")
    numbered = sharding.number_in_groups(rows, "shard", "id", "slot").collect()
    for shard in range(3):
        own = sorted(r.slot for r in numbered if r.shard == shard)
        assert own == list(range(len(own)))


def test_chats_read_back(spark):
    # Made up: shared starts, control strings of chat templates, marks that hold backslashes, NULLs.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>\\<\\/s> <s>"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"),
             (2, 2, "us\ner", None), (3, 0, "user", "hi"), (3, 1, "assistant", "yes"), (4, 0, None, "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1)
    trees = chat_trees.build_trees(frame)
    rows = trees.collect()
    back = {(r.conv_id, r.place): (r.role, r.text) for r in chat_trees.read_conversations(trees).collect()}
    assert back == {(c, t): (r or "", x or "") for c, t, r, x in turns}
    for r in rows:
        if r.ids is not None:
            assert r.position == sum(a.end - a.start for a in r.ancestors)


def test_chats_share_every_common_start(spark):
    # Made up: starts of one long conversation, each left by another one, and random short ones.
    rng = np.random.default_rng(5)
    long = [("user", f"turn {i}") for i in range(400)]
    chats = [long, long[:40], long] + [long[:i] + [("assistant", "bye")] for i in range(0, 40, 3)]
    chats += [[("user", "ab"[x]) for x in rng.integers(0, 2, rng.integers(1, 7))] for _ in range(60)]
    turns = [(c, t, *turn) for c, chat in enumerate(chats) for t, turn in enumerate(chat)]
    trees = chat_trees.build_trees(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.place) for r in trees) == sorted((c, t) for c, t, *_ in turns)
    starts = {(r.range_id, hash(tuple(chats[r.conv_id][: r.place + 1]))) for r in trees}
    nodes = {(r.range_id, r.node_id): r for r in trees if r.ids is not None}
    assert len(nodes) == sum(r.ids is not None for r in trees) == len(starts)
    above = {(r.conv_id, r.place): nodes[r.range_id, r.node_id] for r in trees}
    for r in trees:
        if r.ids is not None and r.place % 50 < 45:
            own = [t for a in r.ancestors for t in range(a.start, a.end)]
            path = [above[r.conv_id, p] for p in range(r.place)]
            assert own == [t for n in path for t in range(n.start, n.start + len(n.ids))] and r.position == len(own)
