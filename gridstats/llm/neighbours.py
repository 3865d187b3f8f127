"""Approximate nearest neighbours with a tree of k-means clusters.

The tree is learned from a bounded sample: each node splits its vectors into a
few clusters until few are left.  Every row of the table goes down to a leaf.
A query visits leaves in the order in which a priority queue yields them,
nearest centre first; how many it visits is widened until a set of trial
queries finds enough of its true neighbours, known from comparing them with
every row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstats.llm.tables import written
from gridstats.llm.vectors import best_places, in_lists, most_repeated, unpacked, usable


@dataclass
class Tree:
    """Nodes of a k-means tree; node 0 is the root, and a node without children is a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)  # of each node's children
    children: list[list[int]] = field(default_factory=list)

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector: down the nearest centres."""
        at = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            at[rows] = node
            if self.children[node] and len(rows):
                near = _squared(vectors[rows], self.centres[node]).argmin(axis=1)
                waiting += [(child, rows[near == i]) for i, child in enumerate(self.children[node])]
        return at

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
                continue
            for distance, child in zip(_squared(query[None], self.centres[node])[0], self.children[node]):
                heapq.heappush(queue, (float(distance), child))


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


def grow_tree(sample: np.ndarray, branches: int = 8, leaf_share: float = 0.01, seed: int = 2) -> Tree:
    """Split the sample by k-means until a node has at most ``leaf_share`` of it or only equal vectors.

    The number of leaves, and so that of the leaves a query visits, does not depend on the size of the table.
    """
    leaf_rows = max(32, int(leaf_share * len(sample)))
    rng, tree = np.random.default_rng(seed), Tree([np.zeros((0, 0))], [[]])
    waiting = [(0, sample)]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= leaf_rows:
            continue
        centres = rows[rng.choice(len(rows), branches, replace=len(rows) < branches)]
        for _ in range(10):
            near = _squared(rows, centres).argmin(axis=1)
            centres = np.stack([rows[near == i].mean(axis=0) for i in np.unique(near)])
        near = _squared(rows, centres).argmin(axis=1)
        used = np.unique(near)
        if len(used) < 2:
            continue
        tree.centres[node] = centres[used]
        for i in used:
            tree.children[node].append(len(tree.children))
            waiting.append((len(tree.children), rows[near == i]))
            tree.centres.append(np.zeros((0, 0)))
            tree.children.append([])
    return tree


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query place, row place, distance) of the k nearest other rows of each query, ties to the smaller id.

    Distances come from the differences themselves; the faster formula only
    picks what can be among the nearest.
    """
    out, reach = [], min(k * most_repeated(row_ids), len(rows))
    for lo in range(0, len(queries), 128):
        some = queries[lo : lo + 128]
        rough = _squared(some, rows)
        rough[query_ids[lo : lo + 128, None] == row_ids] = np.inf
        kth = np.partition(rough, reach - 1, axis=1)[:, reach - 1]
        slack = 1e-12 * ((some * some).sum(axis=1) + (rows * rows).sum(axis=1).max(initial=0))
        query, row = np.nonzero((rough <= (kth + 4 * slack)[:, None]) & (rough < np.inf))
        distance = np.sqrt(((some[query] - rows[row]) ** 2).sum(axis=1))
        keep = best_places(query, distance, row_ids[row], k)
        out.append((query[keep] + lo, row[keep], distance[keep]))
    return tuple(np.concatenate(x) for x in zip(*out))


_FOUND = "query_id bigint, vec_id bigint, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    items = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    place = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return items.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)


def _with_leaf(rows: DataFrame, tree: Tree) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.leaf(vectors))], [*batch.schema.names, "leaf"])

    return rows.select("vec_id", "vector").mapInArrow(place, "vec_id bigint, vector array<double>, leaf bigint")


def _visits(rows: DataFrame, tree: Tree, trials: list, k: int, recall: float) -> int:
    """Leaves to visit so that the trial queries find ``recall`` of their true neighbours."""
    ids, vectors = np.array([t["vec_id"] for t in trials]), np.array([t["vector"] for t in trials])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                others = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                query, row, distance = nearest(vectors, ids, others, batch.column("vec_id").to_numpy(zero_copy_only=False), k)
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), batch.column("vec_id").take(take), pa.array(distance)], ["query_id", "vec_id", "score"])

    true = _ranked(rows.mapInArrow(compare, _FOUND), k).join(rows.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect()
    turn = {int(i): {leaf: n for n, leaf in enumerate(tree.leaves(v), 1)} for i, v in zip(ids, vectors)}
    needed = np.array([turn[t["query_id"]][t["leaf"]] for t in true])
    visits, leaves = 1, sum(not c for c in tree.children)
    while visits < leaves and (needed <= visits).mean() < recall:
        visits = min(leaves, visits + max(1, visits // 4))
    return visits


def nearest_vectors(
    table: DataFrame,
    k: int = 10,
    every: int = 100,
    sample_rows: int = 20_000,
    trial_queries: int = 200,
    recall: float = 0.97,
    vector_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The k nearest rows found for each row whose id is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance
    in double precision; ties go to the smaller id.  The tree is learned from
    about ``sample_rows`` rows; every row is indexed.  ``trial_queries`` queries are compared with the whole table to
    find how many leaves reach ``recall``.  Rows that cannot be compared,
    zero vectors among them, take no part.  Of rows with equal vectors only the
    k + 1 smallest ids can be in a result, so no more are indexed.  Rows that
    repeat an id are one item at its smallest distance.
    """
    rows = usable(table, vector_id, vector, zero=False)
    counted = rows.agg(F.count("*").alias("rows"), F.count_if(F.col("vec_id") % every == 0).alias("queries")).first()
    drawn = lambda seed, wanted, n: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) < min(1 << 30, (1 << 30) * wanted // max(1, n))
    queries = rows.where(F.col("vec_id") % every == 0)
    sample = np.array([r[0] for r in rows.where(drawn(1, sample_rows, counted["rows"])).select("vector").collect()])
    trials = queries.where(drawn(2, trial_queries, counted["queries"])).dropDuplicates(["vec_id"]).collect()
    tree = grow_tree(sample) if len(sample) else Tree([np.zeros((0, 0))], [[]])

    equal = Window.partitionBy("vector").orderBy("vec_id")
    indexed = written(_with_leaf(rows.withColumn("n", F.dense_rank().over(equal)).where(F.col("n") <= k + 1), tree), "leaves")
    visits = _visits(indexed, tree, trials, k, recall) if trials else len(tree.children)

    held = dict(indexed.groupBy("leaf").agg(F.countDistinct("vec_id")).collect())

    def chosen(query: np.ndarray) -> list[int]:
        """Leaves to visit: as many as the trials needed, and more while they hold too few rows."""
        leaves, rows = [], 0
        for leaf in tree.leaves(query):
            if len(leaves) >= visits and rows > k:
                break
            leaves.append(leaf)
            rows += held.get(leaf, 0)
        return leaves

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each leaf the queries that visit it, in lists of at most 1024."""
        for whole in batches:
            for batch in (whole.slice(lo, 1024) for lo in range(0, whole.num_rows, 1024)):
                vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                leaves = [chosen(v) for v in vectors]
                query, leaf = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves]), np.concatenate(leaves)
                order = np.argsort(leaf, kind="stable")
                visited, first = np.unique(leaf[order], return_index=True)
                queries = batch.select(["vec_id", "vector"]).take(pa.array(query[order])).to_struct_array()
                yield pa.RecordBatch.from_arrays([pa.array(visited), pa.ListArray.from_arrays(pa.array([*first, len(order)], pa.int32()), queries)], ["leaf", "queries"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                query_ids, matrix, _ = unpacked(batch.column("queries")[i])
                row_ids, others, _ = unpacked(batch.column("rows")[i])
                query, row, distance = nearest(matrix, query_ids, others, row_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(row_ids[row]), pa.array(distance)], ["query_id", "vec_id", "score"])

    visiting = queries.select("vec_id", "vector").mapInArrow(visit, "leaf bigint, queries array<struct<vec_id: bigint, vector: array<double>>>")
    # A leaf's rows in lists of about 8192; there are at most as many leaves as sampled rows.
    numbers = indexed.groupBy("leaf").agg(F.ceil(F.count("*") / 8192).alias("lists"))
    listed = in_lists(indexed.join(F.broadcast(numbers), "leaf"), ["leaf"], F.col("lists"), "rows")
    pairs = visiting.join(listed, "leaf").select("queries", "rows")
    return _ranked(pairs.mapInArrow(compare, _FOUND), k).select("query_id", "rank", "vec_id", "score")
