"""Near-duplicate joins and repeated passages against brute force; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest

from gridstats.llm import jaccard, suffixes
from gridstats.llm.components import components
from gridstats.llm.tables import written

SCHEMA = "source int, doc_id bigint, id string, text string, keys int"  # with columns named like the operators' own


def rows_of_texts(texts):
    return [(1, i, "x", text, 2) for i, text in texts]


def made_up_texts(seed=3):
    """Near copies, passages in common, short and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgéß") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, texts = text(40), []
    for _ in range(12):
        base = text(rng.randint(5, 200)).split()
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [f"{text(30)} {passage} {text(20)}" for _ in range(10)]
    texts += [None, "", "  \n\t ", "one", "ONE", "one two", "one two", "a" * 300, "a" * 260, "ab " * 400, "Ab " * 390, texts[0], texts[0].upper()]
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


def brute_components(texts, n, percent):
    sets, parent = {}, {i: i for i, _ in texts}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, words, percent):
    texts = made_up_texts()
    got = jaccard.similar_documents(spark.createDataFrame(rows_of_texts(texts), SCHEMA).repartition(3), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(texts, words, percent)


def test_linked_sets_always_share_a_key():
    rng = np.random.default_rng(0)
    for percent in (90, 80):
        for size in (1, 2, 5, 9, 10, 19, 21, 60, 333, 2500):
            for _ in range(20):
                a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
                most = size * (100 - percent) // (100 + percent)  # as many exchanged as a link allows
                b = np.unique(np.concatenate([a[rng.permutation(len(a))[most:]], rng.integers(0, 2**63, most, dtype=np.uint64)]))
                keys, owner = jaccard.band_keys(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), percent)
                assert set(keys[owner == 0]) & set(keys[owner == 1])


def test_tiles_find_links_that_join_what_is_linked():
    rng = np.random.default_rng(1)
    base = np.unique(rng.integers(0, 2**63, 200, dtype=np.uint64))
    near = [np.sort(rng.permutation(base)[: 200 - k]) for k in range(0, 40, 3)]
    far = [np.unique(rng.integers(0, 2**63, 190, dtype=np.uint64)) for _ in range(5)]
    links = jaccard.tile_links(near + far, near + far, 90)
    assert all(jaccard._linked((near + far)[i], (near + far)[j], 90) for i, j in links)
    assert {i for i, _ in links} | {j for _, j in links} >= set(range(10)) and len(links) <= 2 * len(near + far)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(501, 530)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (9, 8), (9, 8)], "a bigint, b bigint")
    got = {r.id: r.component for r in components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 500 for i in range(500, 530)}, 8: 8, 9: 8}


@pytest.mark.parametrize("few", [0, 12])
def test_components_are_the_same_however_many_links_are_left_to_one_task(spark, monkeypatch, few):
    monkeypatch.setattr("gridstats.llm.components.FEW", few)
    chain = [(i, i + 1) for i in range(100, 140)]
    got = {r.id: r.component for r in components(spark.createDataFrame([*chain, (9, 8)], "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, 8: 8, 9: 8}


def test_a_few_links_take_no_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr("gridstats.llm.components.written", lambda df, name: stored.append(name) or written(df, name))
    assert components(spark.range(3000).selectExpr("id AS a", "id + 1 AS b")).where("component = 0").count() == 3001
    assert stored == ["links", "components"]


def test_suffix_arrays_are_sorted():
    rng = np.random.default_rng(2)
    for size, letters in ((0, 2), (1, 2), (2, 1), (7, 2), (400, 1), (3000, 3), (3000, 255)):
        text = rng.integers(0, letters, size).astype(np.uint8)
        order = suffixes.suffix_array(text, 50)
        starts = [text[i : i + 50].tobytes() for i in order]
        assert sorted(order) == list(range(size)) and starts == sorted(starts)
        reaches = suffixes.common_prefix_reaches(text, order, 50)
        assert list(reaches[1:]) == [len(a) == 50 == len(b) and a == b or a.ljust(50, b"\0") == b.ljust(50, b"\0") for a, b in zip(starts, starts[1:])]


def brute_repeats(texts, length=50):
    first, out = {}, {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if first.setdefault(data[k : k + length], i) < i:
                gone[k : k + length] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_equal_brute_force(spark):
    texts = made_up_texts(5)
    got = suffixes.repeated_passages(spark.createDataFrame(rows_of_texts(texts), SCHEMA).repartition(4)).collect()
    want = brute_repeats(texts)
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert sum(w[1] for w in want.values()) > 1000


def test_split_spans_keep_every_string_once_and_equal_ones_together():
    rng, length = np.random.default_rng(4), 50
    for letters in (2, 5):
        data = np.concatenate([part := rng.integers(97, 97 + letters, 400).astype(np.uint8), part[50:300], rng.integers(97, 97 + letters, 300).astype(np.uint8), part])
        row, start, size, owner, _ = suffixes.owned_spans(data, np.array([0, len(data)]), length)
        span, first, last, narrower = suffixes.split_spans(data, start, start + size, owner.astype(np.int64), length)
        strings = [(k, int(key)) for a, b, key in zip(first, last, narrower) for k in range(a, b - length + 1)]
        assert sorted(k for k, _ in strings) == list(range(len(data) - length + 1))
        keys = {}
        assert all(keys.setdefault(data[k : k + length].tobytes(), key) == key for k, key in strings)
        assert len(keys) < len(strings) and len(span) > len(start)


def test_a_string_in_many_surroundings_is_split_and_loses_no_match(spark):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcé ") for _ in range(n))
    around = [(letters(40), letters(40)) for _ in range(12)]
    phrase = "this phrase is everywhere"
    texts = [(i, letters(9) + rng.choice(around)[0][-rng.randint(5, 40) :] + phrase + rng.choice(around)[1][: rng.randint(5, 40)] + letters(9)) for i in range(300)]
    texts += [(400, "ab" * 90), (401, "b" + "ab" * 60), (402, phrase * 4), (403, phrase * 3)]
    df = spark.createDataFrame(rows_of_texts(texts), SCHEMA).repartition(4)
    got = suffixes.without_repeats(df.select("doc_id", "text"), keep_text=False, array_bytes=400).drop("text").collect()
    want = brute_repeats(texts)
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert sum(w[1] > 0 for w in want.values()) > 50


def test_long_texts_are_read_in_segments(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "SEGMENT", 200)
    texts = made_up_texts(6)
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"id": pa.array([i for i, _ in texts]), "text_key": pa.array([0] * len(texts)), "text": pa.array([t for _, t in texts], pa.string())})
    (spans,) = suffixes._spans([batch], 50)
    covered = {i: np.zeros(len((t or "").encode()), int) for i, t in texts}
    for i, start, size in zip(*(spans.column(c).to_pylist() for c in ("id", "start", "size"))):
        assert size >= 50
        covered[i][start : start + size] += 1
    assert all(c.all() for i, c in covered.items() if len(c) >= 50)


def test_nulls_repeats_and_empty_tables(spark):
    shared = "the very same passage of more than fifty bytes, found in several of these texts"
    rows = rows_of_texts([(None, shared), (5, shared), (5, shared), (5, "other " + shared), (8, shared), (None, None)])
    df = spark.createDataFrame(rows, SCHEMA)
    joined = sorted(((r.doc_id or -1, r.component_id or -1) for r in jaccard.similar_documents(df, 3, 90).collect()))
    assert joined == [(-1, -1), (-1, -1), (5, 5), (5, 5), (5, 5), (8, 5)]
    cut = sorted(((r.doc_id or -1, r.n_removed) for r in suffixes.repeated_passages(df).collect()))
    assert cut == [(-1, 0), (-1, 0), (5, 0), (5, 0), (5, 0), (8, len(shared))]
    empty = df.limit(0)
    assert jaccard.similar_documents(empty).count() == 0 and suffixes.repeated_passages(empty).count() == 0


def test_copies_beside_a_text_without_an_id_stay_linked(spark):
    text = "ten plain words that stand here so that copies link"
    rows = [(None, text), (5, text), (9, text), (12, "nothing in common with the others at all")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    found = {(r["doc_id"], r["component_id"]) for r in jaccard.similar_documents(docs).collect()}
    assert found == {(None, None), (5, 5), (9, 5), (12, 12)}


def test_tiles_of_short_texts_and_a_long_one_need_little_memory():
    short = [np.arange(i, i + 5, dtype=np.uint64) for i in range(0, 20000, 10)]
    sets = [np.arange(10**6, 10**6 + 60000, dtype=np.uint64), *short, *[short[0]] * 3000]
    tracemalloc.start()
    links = jaccard.tile_links(sets, sets, 80)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 300e6
    assert {i for i, j in links if np.array_equal(sets[j], short[0])} == {1, *range(2001, 5001)}


def test_a_crowded_group_is_compared_bundle_by_bundle(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 100)
    monkeypatch.setattr(jaccard, "TOGETHER", 2)
    texts = made_up_texts()
    got = jaccard.similar_documents(spark.createDataFrame(rows_of_texts(texts), SCHEMA), 3, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(texts, 3, 80)


def test_only_texts_with_candidates_are_moved(spark, monkeypatch):
    """Where the groups are too large to be sent to every task, most texts without one still stay where they are."""
    text = lambda i: f"made up text number {i} of this test"
    rows = [(i, text(i // 2 if i < 400 else i)) for i in range(5000)]
    plans, kept = {}, {}

    def noted(df, name, *options):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        kept[name] = written(df, name, *options)
        return kept[name]

    monkeypatch.setattr(jaccard, "written", noted)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        documents = spark.createDataFrame(rows, "doc_id bigint, text string")
        assert jaccard.similar_documents(documents).where("component_id <> doc_id").count() == 200
        assert "BroadcastHashJoin" in plans["sets"]
        moved = jaccard.likely_among(documents.withColumnRenamed("doc_id", "id"), kept["candidates"])
        assert 400 <= moved.count() < 1400
        assert {r.id for r in moved.collect()} >= set(range(400))
    finally:
        spark.conf.set(threshold, before)
