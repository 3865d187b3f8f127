"""Exact search for the highest inner products, with a uniform threshold.

A score is a sum over slices of the dimensions, and each slice ranks the rows
in its own way.  The search has three phases:

1. *Cutoff.*  Some lists of rows report, for every query, the rows that lead
   in any slice, with their full scores.  The k-th best of those is a score
   that the result cannot fall below.
2. *Entries.*  A row that reaches the cutoff must reach an equal share of it in
   at least one slice.  Every list picks the rows that do.
3. *Resolution.*  Only for these the full score is worked out, in whole
   numbers, and what reaches the cutoff is returned and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstats.llm.tables import written
from gridstats.llm.vectors import best_places, in_lists, most_repeated, unpacked, usable

SLICES = 2
ROWS, QUERIES = 8192, 1024  # in a list


def _exact(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of paired whole-numbered vectors; beyond the range of a long they are held at its ends."""
    if np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1] < 2**53:
        return np.einsum("ij,ij->i", queries, rows).astype(np.int64)
    sums = [sum(int(a) * int(b) for a, b in zip(q, r)) for q, r in zip(queries, rows)]
    return np.array([min(max(s, -(2**63)), 2**63 - 1) for s in sums], np.int64)


def _slice_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    cuts = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)
    return [queries[:, a:b] @ rows[:, a:b].T for a, b in zip(cuts, cuts[1:])]


def entries(queries: np.ndarray, query_ids: np.ndarray, cutoffs: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int, leaders: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query place, row id, score) of at most k rows per query.

    With ``leaders`` the rows leading in a slice; else all that reach the
    query's cutoff.  A query is not its own result.
    """
    out, times = [], most_repeated(row_ids)
    for lo in range(0, len(queries), 256):
        some = slice(lo, lo + 256)
        parts = _slice_scores(queries[some], rows)
        if leaders:
            top = min((k + 1) * times, len(rows))
            near = np.zeros(parts[0].shape, bool)
            for part in parts:
                np.put_along_axis(near, np.argpartition(-part, top - 1, axis=1)[:, :top], True, axis=1)
        else:
            share = cutoffs[some, None] / SLICES
            near = np.any([part >= share - 1e-9 * np.abs(share) for part in parts], axis=0)
        query, row = np.nonzero(near & (query_ids[some, None] != row_ids))
        score = _exact(queries[some][query], rows[row])
        if not leaders:
            reach = score >= cutoffs[some][query]
            query, row, score = query[reach], row[reach], score[reach]
        keep = best_places(query, ~score, row_ids[row], k)  # ~ turns whole numbers round exactly
        out.append((query[keep] + lo, row_ids[row[keep]], score[keep]))
    return tuple(np.concatenate(x) for x in zip(*out))


def highest_products(table: DataFrame, k: int = 5, every: int = 50, scale: int = 256, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k rows of highest score for each row whose id is divisible by ``every``.

    Components are turned into ``floor(scale * x)``; the score is the inner
    product.  Returns query_id, rank (from 1), vec_id and score, ties going to
    the smaller id; a query has fewer rows if the table does.  Rows that cannot
    be compared take no part (see :func:`usable`; zero vectors do).  Rows that
    repeat an id are one item, of which the best score counts.
    """
    rows = usable(table, vector_id, vector, zero=True).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    queries = rows.where(F.col("vec_id") % every == 0)
    counted = rows.agg(F.count("*").alias("rows"), F.count_if(F.col("vec_id") % every == 0).alias("queries")).first()
    lanes, query_lists = max(1, -(-counted["rows"] // ROWS)), max(1, -(-counted["queries"] // QUERIES))
    lane = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(lanes))
    lists = written(in_lists(rows.withColumn("lane", lane), ["lane"], F.lit(1), "rows"), "rows")

    def search(asking: DataFrame, among: DataFrame, numbers: int, leaders: bool) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    query_ids, matrix, cells = unpacked(batch.column("queries")[i])
                    row_ids, others, _ = unpacked(batch.column("rows")[i])
                    cutoffs = cells.field("cutoff").to_numpy(zero_copy_only=False)
                    query, row, score = entries(matrix, query_ids, cutoffs, others, row_ids, k, leaders)
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(row), pa.array(score)], ["query_id", "vec_id", "score"])

        packed = in_lists(asking, [], F.lit(query_lists), "queries", ("cutoff",))
        met = packed.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(numbers - 1).cast("bigint"))))
        # Every list of rows takes a copy of all queries. Spark expects far less, and would gather the copies on the driver to broadcast them.
        pairs = met.join(among.hint("merge"), "lane").select("queries", "rows").mapInArrow(found, "query_id bigint, vec_id bigint, score bigint")
        place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        items = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return items.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)

    some = -(-lanes // 8)  # any rows give a safe cutoff; the first eighth of the lists gives a close one
    leading = search(queries.withColumn("cutoff", F.lit(0.0)), lists.where(F.col("lane") < some), some, leaders=True)
    cutoff = leading.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("cutoff"))
    bounded = queries.join(cutoff, "vec_id", "left").fillna({"cutoff": float("-inf")})
    return search(bounded, lists, lanes, leaders=False).select("query_id", "rank", "vec_id", "score")
