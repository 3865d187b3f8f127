"""Vector tables: which rows can be compared, and lists of rows that one task works on together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(table: DataFrame, vector_id: str, vector: str, zero: bool) -> DataFrame:
    """``vec_id`` and ``vector`` (array of double) of the rows that can be compared.

    Rows with a null id, a null or empty vector, a null or non-finite
    component or, without ``zero``, only zeros are left out; so are vectors of
    another length than most have (the shorter length, if as many have it).
    """
    x = F.col("vector")
    fine = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    rows = table.select(F.col(vector_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & F.forall(x, fine))
    if not zero:
        rows = rows.where(F.exists(x, lambda v: v != 0))
    most = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (most["n"] if most else 0))


def in_lists(rows: DataFrame, keys: list[str], number: Column, name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of equal ``keys`` packed into lists, dealt by a hash into as many as ``number`` says."""
    dealt = rows.withColumn("__list", F.pmod(F.xxhash64("vec_id"), number))
    return dealt.groupBy(*keys, "__list").agg(F.collect_list(F.struct("vec_id", "vector", *extra)).alias(name)).drop("__list")


def best_places(query: np.ndarray, badness: np.ndarray, row_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best rows of each query: least badness, then smallest id; of rows with the same id only the best."""
    order = np.lexsort((badness, row_id, query))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(query[order]) != 0) | (np.diff(row_id[order]) != 0)
    order = order[new]
    order = order[np.lexsort((row_id[order], badness[order], query[order]))]
    first = np.flatnonzero(np.diff(query[order], prepend=-1))
    return order[np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order)))) < k]


def most_repeated(row_id: np.ndarray) -> int:
    """How often the most frequent id occurs."""
    return int(np.unique(row_id, return_counts=True)[1].max(initial=1))


def unpacked(cell: pa.Scalar) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Ids and matrix of one list, and its rows."""
    rows = cell.values
    vectors = rows.field("vector").flatten().to_numpy(zero_copy_only=False)
    return rows.field("vec_id").to_numpy(zero_copy_only=False), vectors.reshape(len(rows), -1), rows
