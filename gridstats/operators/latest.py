"""Latest version per key, and upserts into a partitioned table.

:func:`latest_per_key` keeps, for every key, the row that is greatest by an
ordering (for readings: latest ``ingested_at``, then greatest
``source_file``, then ``line_no``).  It is one aggregation of ``max`` over a
struct whose leading fields are the ordering.  Spark sorts rows by key for it,
so they are dealt out by key first: a task then sorts its share of the keys
and not also all rows that it has read, of which few are copies.

:func:`upsert` merges new rows into a table stored on shared storage so that
each key keeps its greatest row.  Only the table partitions touched by the
new rows are read, merged and rewritten (dynamic partition overwrite).  The
merged rows are written beside the table first, in ``<table>.merges``.  A run
that stops while it replaces partitions may leave some of them missing; the
next merge finds the complete merged rows there and replaces the partitions
again before it does anything else, so no row is lost.  Because "greatest row
wins" is idempotent, re-running a merge with the same rows leaves the table
unchanged.  A table has one writer at a time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: str = "last") -> DataFrame:
    """One row per ``keys``: the greatest (``keep='last'``) or least (``'first'``) by ``order``.

    Remaining columns break exact ties, so the choice is deterministic. The
    output has the input's columns in the input's order.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others]).alias("__row")
    agg = F.max(packed) if keep == "last" else F.min(packed)
    picked = df.repartition(*keys).groupBy(*keys).agg(agg.alias("__row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns])


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def _located(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system of ``path`` and the path as that file system takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _exists(spark: SparkSession, path: str) -> bool:
    files, place = _located(spark, path)
    return files.exists(place)


def _mark(spark: SparkSession, path: str) -> None:
    files, place = _located(spark, path)
    files.create(place, True).close()


def _replace_partitions(rows: DataFrame, table_path: str, partition_cols: Sequence[str]) -> None:
    """Put ``rows`` in place of the table partitions they belong to."""
    # Rows of a partition are brought together first, so that it gets few files however many tasks there are.
    (
        rows.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(table_path)
    )


def _finish_stopped_merges(spark: SparkSession, table_path: str, merges: str, partition_cols: Sequence[str]) -> None:
    """Replace partitions again where an earlier run stopped after it had written all merged rows."""
    if not _exists(spark, merges):
        return
    files, place = _located(spark, merges)
    for merge in sorted(status.getPath().toString() for status in files.listStatus(place)):
        if _exists(spark, f"{merge}/_complete") and not _exists(spark, f"{merge}/_applied"):
            _replace_partitions(spark.read.parquet(f"{merge}/rows"), table_path, partition_cols)
            _mark(spark, f"{merge}/_applied")


def upsert(
    spark: SparkSession,
    table_path: str,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    partition_cols: Sequence[str],
    keep: str = "last",
) -> None:
    """Merge ``updates`` into the Parquet table at ``table_path`` by ``keys``.

    ``partition_cols`` must be columns of ``updates`` that are functions of
    the key (so one key never spans two partitions).  The table is created on
    first use.
    """
    merges = f"{table_path.rstrip('/')}.merges"
    _finish_stopped_merges(spark, table_path, merges, partition_cols)
    if not _table_exists(spark, table_path):
        _replace_partitions(latest_per_key(updates, keys, order, keep), table_path, partition_cols)
        return
    # The partitions the new rows fall in; the semi-join lets Spark prune
    # the scan of the table to them (dynamic partition pruning).
    touched = updates.select(*partition_cols).distinct()
    current = spark.read.parquet(table_path).select(*updates.columns).join(touched, [*partition_cols], "left_semi")
    merge = f"{merges}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    latest_per_key(current.unionByName(updates), keys, order, keep).write.parquet(f"{merge}/rows")
    _mark(spark, f"{merge}/_complete")
    _replace_partitions(spark.read.schema(updates.schema).parquet(f"{merge}/rows"), table_path, partition_cols)
    files, place = _located(spark, merge)
    files.delete(place, True)
