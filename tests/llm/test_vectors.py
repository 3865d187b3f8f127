"""Vector searches against comparing everything."""

from __future__ import annotations

import numpy as np

from gridstats.llm.neighbours import nearest_vectors
from gridstats.llm.topk import highest_products

SCHEMA = "vector string, vec_id bigint, embedding array<float>, rank int"


def table(spark, rows):
    return spark.createDataFrame([("x", i, v, 1) for i, v in rows], SCHEMA).repartition(3)


def vectors(n=1500, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 16))
    out = (centres[rng.integers(0, 12, n)] + 0.4 * rng.normal(size=(n, 16))).astype(np.float32)
    out[100:140] = out[100]  # equal vectors: ties
    return out


ODD = [(5000, None), (5100, []), (5200, [float("nan")] * 16), (5300, [1.0, None] * 8), (5400, [float("inf")] * 16), (None, [1.0] * 16), (5500, [1.0] * 3)]


def test_highest_products_are_exact(spark):
    v = vectors()
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + ODD + [(5600, [0.0] * 16)]
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in highest_products(table(spark, rows), k=5, every=50).collect()}
    ids = np.append(np.arange(len(v)), 5600)
    whole = np.floor(np.vstack([v, np.zeros(16)]).astype(float) * 256).astype(np.int64)
    want = {}
    for q in np.flatnonzero(ids % 50 == 0):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -score)) if i != q][:5]
        want |= {(ids[q], n): (ids[i], score[i]) for n, i in enumerate(order, 1)}
    assert got == want


def test_scores_beyond_a_long_are_held_at_its_end(spark):
    rows = [(0, [float(2**29), 1.0]), (1, [float(2**24), 3.0]), (2, [float(2**24), 2.0])]
    got = [(r.vec_id, r.score) for r in highest_products(table(spark, rows), k=5, every=50).orderBy("rank").collect()]
    assert got == [(1, 2**63 - 1), (2, 2**63 - 1)]  # held at the largest long, so a tie


def test_most_true_neighbours_are_found(spark):
    v = vectors()
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + ODD + [(5600, [0.0] * 16)]
    found = nearest_vectors(table(spark, rows), k=10, every=100, sample_rows=500).collect()
    hits = 0
    for q in range(0, len(v), 100):
        distance = np.sqrt(((v.astype(float) - v[q].astype(float)) ** 2).sum(axis=1))
        true = [i for i in np.lexsort((np.arange(len(v)), distance)) if i != q][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(abs(s - distance[i]) < 1e-12 for _, i, s in own)
        assert [(s, i) for _, i, s in own] == sorted((s, i) for _, i, s in own)
        hits += len(set(true) & {i for _, i, _ in own})
        if q == 100:
            assert [i for _, i, _ in own] == list(range(101, 111))
    assert hits >= 0.9 * 10 * 15


def test_rows_stored_many_times_take_no_places(spark):
    v = vectors(400)
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(7, v[7].tolist())] * 12 + [(8, (v[0] + 0.01 * n).tolist()) for n in range(9)]
    for search, k in ((nearest_vectors, 10), (highest_products, 5)):
        found = search(table(spark, rows), k=k, every=100).collect()
        for query in range(0, 400, 100):
            own = [r.vec_id for r in found if r.query_id == query]
            assert len(own) == len(set(own)) == k


def test_few_or_no_vectors(spark):
    few = table(spark, [(0, [1.0, 2.0]), (100, [1.0, 2.0]), (100, [1.0, 2.0]), (7, [0.0, 1.0])])
    assert [(r.query_id, r.vec_id) for r in nearest_vectors(few).orderBy("query_id", "rank").collect()] == [(0, 100), (0, 7), (100, 0), (100, 7)]
    assert [(r.query_id, r.vec_id) for r in highest_products(few).orderBy("query_id", "rank").collect()] == [(0, 100), (0, 7), (100, 0), (100, 7)]
    for empty in (few.limit(0), table(spark, ODD[:4])):
        assert nearest_vectors(empty).count() == 0 and highest_products(empty).count() == 0


def test_copies_of_the_queries_are_not_gathered_for_a_broadcast(spark):
    found = highest_products(table(spark, [(i, x.tolist()) for i, x in enumerate(vectors(300))]), k=5, every=50)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" in plan and "SortMergeJoin [lane" in plan
