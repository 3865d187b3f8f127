"""Uniform shuffle of documents into shards of exact size.

A uniformly random assignment sends a random number of rows from each input
partition to each shard; given the partition sizes and the shard sizes, these
numbers follow a multivariate hypergeometric law.  Drawing that matrix first
fixes every shard's size exactly.  Each partition is then permuted on its own
and cut by its row of the matrix, the rows are exchanged, and each shard is
permuted once more.  Only the matrix, a few numbers per input partition, is
made on Spark's driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.ranks import random_rank
from gridstats.llm.tables import written


def shard_counts(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard: random, with shard sizes at most one apart."""
    rng = np.random.default_rng(seed)
    total = sum(partition_rows)
    room = np.full(shards, total // shards, dtype=np.int64)
    room[rng.permutation(shards)[: total % shards]] += 1
    out = np.zeros((len(partition_rows), shards), dtype=np.int64)
    for p, rows in enumerate(partition_rows):
        left = rows
        for s in range(shards):
            # numpy draws one colour at a time only for urns below 10**9 rows; split the urn shard by shard.
            rest = int(room[s + 1 :].sum())
            out[p, s] = _draw(rng, int(room[s]), rest, left)
            left -= out[p, s]
        room -= out[p]
    return out


def _draw(rng: np.random.Generator, good: int, bad: int, picks: int) -> int:
    """A hypergeometric number; above numpy's limit its normal approximation, held to the possible range."""
    if picks == 0 or good == 0:
        return 0
    if good < 10**9 and bad < 10**9:
        return int(rng.hypergeometric(good, bad, picks))
    n = good + bad
    mean = picks * good / n
    spread = (mean * (bad / n) * ((n - picks) / max(1, n - 1))) ** 0.5
    return int(min(max(round(rng.normal(mean, spread)), picks - bad, 0), good, picks))


def shuffle_into_shards(rows: DataFrame, shards: int, identity: list[str], seed: int = 11) -> DataFrame:
    """Every row of ``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    Shard sizes are at most one apart, whatever the keys or texts are: null
    and repeated ids and texts are rows like any other, and an empty table
    gives an empty result.  ``identity`` names the columns that tell rows
    apart.  Pass narrow rows (ids and sizes, not texts): they are written once
    with their place in their partition, so that the cuts stay valid when a
    task is repeated.
    """
    drawn = rows.withColumn("__draw", F.xxhash64(*identity, F.lit(seed))).sortWithinPartitions("__draw")
    place = drawn.drop("__draw").withColumn("__at", F.monotonically_increasing_id())
    local = written(place, "shards").withColumn("__part", F.shiftright("__at", 33)).withColumn("__at", F.col("__at").bitwiseAND((1 << 33) - 1))
    sizes = sorted((r["__part"], r["count"]) for r in local.groupBy("__part").count().collect())
    counts = shard_counts([n for _, n in sizes], shards, seed)
    cuts = [{"__part": p, "__cuts": row} for (p, _), row in zip(sizes, np.cumsum(counts, axis=1).tolist())]
    matrix = rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(cuts)), "array<struct<__part: bigint, __cuts: array<bigint>>>")))
    # One number per partition and shard; beyond 16 MB the matrix is joined instead of sent to every task.
    matrix = F.broadcast(matrix) if counts.nbytes <= 16e6 else matrix.hint("merge")
    sent = local.join(matrix, "__part").withColumn("shard", F.size(F.filter("__cuts", lambda cut: cut <= F.col("__at"))))
    return random_rank(sent.select(*rows.columns, "shard"), "shard", identity, sum(n for _, n in sizes), seed + 1, "slot")


def document_shards(documents: DataFrame, shards: int = 24, seed: int = 11) -> DataFrame:
    """Shard and slot of every document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 8 (a null text has none and the
    checksum of an empty one).  The law is ``rows``: shard sizes are at most
    one row apart, and ``grown_shard`` is null because adding a shard draws anew.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shuffle_into_shards(rows, shards, ["doc_id", "text_crc32", "size"], seed)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
