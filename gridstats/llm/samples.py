"""Bounded samples of labelled documents for fitting the text models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fold of a document: crc32 of its id as text, modulo FOLDS; the fold HELD_OUT is never learned from.
FOLDS, HELD_OUT = 4, 2
FEW = 5  # texts of a label that are drawn however long they are


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether the document is kept out of fitting (a null id is not)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, per_label: int, max_bytes: int, seed: int = 5) -> pd.DataFrame:
    """About ``per_label`` rows of every label, as (text, label), drawn by a hash of the id.

    Texts are whole and of any length.  A label gets no more of them once they
    hold ``max_bytes`` bytes together, but always a few; this bounds what comes
    to the driver.
    """
    usable = rows.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    counts = {r[0]: r[1] for r in usable.groupBy(label).count().collect()}
    if not counts:
        return pd.DataFrame({"text": [], label: []})
    scale = 1 << 30
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(scale))

    def below(limits: dict) -> Column:
        limit = F.lit(0)
        for value, most in limits.items():
            limit = F.when(F.col(label) == F.lit(value), F.lit(most)).otherwise(limit)
        return drawn < limit

    limits = {value: min(scale, scale * per_label // n) for value, n in counts.items()}
    sizes = usable.where(below(limits)).select(F.col(label).alias("label"), drawn.alias("draw"), F.octet_length("text").alias("size"))
    taken = {value: [0, 0] for value in counts}  # texts and bytes
    full = set()
    for value, draw, size in sorted(sizes.collect(), key=lambda r: r.draw):
        if value in full:
            continue
        if taken[value][0] >= FEW and taken[value][1] + size > max_bytes:
            limits[value] = draw
            full.add(value)
        taken[value][0] += 1
        taken[value][1] += size
    return usable.where(below(limits)).select("doc_id", "text", label).toPandas().sort_values("doc_id").drop(columns="doc_id").reset_index(drop=True)
