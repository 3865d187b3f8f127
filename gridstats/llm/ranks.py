"""Gapless positions in random order within groups of any size.

A plain ``row_number`` over a group sorts the whole group in one task.  Here
every group is first dealt into buckets by a hash, each bucket is numbered on
its own, and the bucket sizes, summed up, give the position at which each
bucket starts.  Numbers depend only on the rows and the seed, never on how
rows are spread over tasks, so a recomputed task gives the same numbers
(identical rows are interchangeable).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def random_rank(df: DataFrame, group: str, identity: Sequence[str], rows: int, seed: int, name: str, bucket_rows: int = 250_000) -> DataFrame:
    """Adds ``name``: 0-based gapless position within ``group``, in an order drawn by ``seed``.

    ``identity`` are the columns that tell rows apart; ``rows`` is the number
    of rows of ``df`` and sets the number of buckets.  ``group`` must not be null.
    """
    buckets = max(1, -(-rows // bucket_rows))
    drawn = df.withColumn("__draw", F.xxhash64(*identity, F.lit(seed)))
    drawn = drawn.withColumn("__bucket", F.pmod(F.shiftright("__draw", 20), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = drawn.groupBy(group, "__bucket").count().select(
        F.col(group), F.col("__bucket"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")
    )
    inside = Window.partitionBy(group, "__bucket").orderBy("__draw", *identity)
    numbered = drawn.join(starts, [group, "__bucket"]).withColumn(name, F.col("__start") + F.row_number().over(inside) - 1)
    return numbered.select(*df.columns, name)
