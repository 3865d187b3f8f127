"""Connected components of a graph given as a table of links, by contraction.

In every round each node points to its smallest neighbour in an order drawn
anew for that round; links are rewritten to the nodes pointed to and those
that became loops fall away.  A drawn order keeps chains from surviving: the
number of nodes shrinks by a constant factor per round on average.  Every
round is written to the shared work folder, so lost executors cost one round.
The last ``FEW`` links, for which a round costs far more in planning than in
work, are joined by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.tables import written

FEW = 1 << 15  # links that one task joins, at most


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every node of a few links the smallest one reachable."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    yield pa.RecordBatch.from_arrays([pa.array(list(parent), pa.int64()), pa.array([root(node) for node in parent], pa.int64())], ["id", "to"])


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable, itself included) of every node of ``links`` (columns a and b, bigint)."""
    left, maps, round_ = written(links.where("a <> b").select("a", "b").distinct(), "links"), [], 0
    while (held := left.count()) > FEW:
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        draw = lambda c: F.struct(F.xxhash64(c, F.lit(round_)).alias("h"), F.col(c).alias("id"))
        # Grouping by a node that many link to is done within tasks before the exchange.
        point = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min(draw("b")), F.min(draw("a")))["id"].alias("to"))
        point = written(point, "components")
        maps.append(point)
        for end in ("a", "b"):
            named = point.select(F.col("id").alias(end), F.col("to").alias("__to"))
            left = left.join(named, end).withColumn(end, F.col("__to")).drop("__to")
        left = written(left.where("a <> b").distinct(), "links")
        round_ += 1
    if held:
        maps.append(written(left.coalesce(1).mapInArrow(_joined, "id bigint, to bigint"), "components"))
    if not maps:
        return links.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)

    def followed(first: DataFrame, then: DataFrame) -> DataFrame:
        named = then.select(F.col("id").alias("to"), F.col("to").alias("__next"))
        return first.join(named, "to", "left").select("id", F.coalesce("__next", "to").alias("to"))

    # From the last round back, as each has far fewer nodes than the one before; stored, since it is read twice.
    ends = maps.pop()
    if maps:
        for earlier in reversed(maps):
            ends = followed(earlier, ends)
        ends = written(ends, "components")
    least = ends.groupBy("to").agg(F.min(F.least("id", "to")).alias("component"))
    return ends.join(least, "to").select("id", "component")
