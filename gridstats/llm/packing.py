"""Best-fit packing of token sequences under several capacities.

Every piece of a document asks for tokens, for one document place and for
attention cost (its length squared); a sequence has a capacity for each.
Pieces are placed from the longest down, each into the open sequence that it
fits best: the one with the least room left after it (``norm``), or whose room
is most like what the piece asks for (``dot``).  Pieces are dealt into blocks
that are packed independently, at random or in the order of their rows; a
block leaves about one sequence partly filled, a share that a block's size
keeps small.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from sys import byteorder

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.tables import written
from gridstats.llm.tokens import Encoder, Vocabulary


def best_fit(
    lengths: np.ndarray,
    capacities: tuple[int, int, int],
    weights: tuple[float, float, float] = (1, 1, 1),
    rule: str = "norm",
    same: np.ndarray | None = None,
) -> np.ndarray:
    """Sequence number of each piece, under (tokens, documents, attention cost).

    All three kinds of room, each as a share of its capacity, take part in the
    choice by their ``weights``.  Pieces with equal numbers in ``same`` never
    meet in one sequence.
    """
    full = np.array(capacities, np.float64)
    needs = np.stack([lengths, np.ones(len(lengths)), np.square(lengths, dtype=np.float64)], axis=1)
    if (needs > full).any():
        raise ValueError(f"a piece of {lengths.max()} tokens fits into no sequence")
    weight = np.array(weights, np.float64) / full**2
    copies = np.bincount(same)[same] > 1 if same is not None and len(same) else np.zeros(len(lengths), bool)
    homes: dict[int, list[int]] = {}
    out = np.empty(len(lengths), np.int64)
    room, names = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64)  # of the open sequences
    is_open = opened = 0
    for piece in np.argsort(-lengths, kind="stable"):
        need = needs[piece]
        left = room[:is_open] - need
        fits = left.min(axis=1, initial=np.inf) >= 0
        if copies[piece]:
            fits &= ~np.isin(names[:is_open], homes.setdefault(same[piece], []))
        if fits.any():
            cost = np.square(left) @ weight if rule == "norm" else -(room[:is_open] @ (need * weight))
            at = np.where(fits, cost, np.inf).argmin()
        else:
            at, is_open, opened = is_open, is_open + 1, opened + 1
            room[at], names[at] = full, opened - 1
        room[at] -= need
        out[piece] = names[at]
        if copies[piece]:
            homes[same[piece]].append(names[at])
        if room[at].min() == 0:  # full: the last open one takes its row
            is_open -= 1
            room[at], names[at] = room[is_open], names[is_open]
    return out


def token_pieces(documents: DataFrame, vocabulary: Vocabulary, longest: int = 2048, end: int = 0) -> DataFrame:
    """Token ids of every whole text, each closed by ``end``, in pieces of at most ``longest`` ids.

    Returns doc_id, piece, start, length and ids_crc32 (checksum of the ids as
    unsigned little-endian 32-bit numbers).  Longer documents are cut so that
    all pieces but the first are full.  A null or empty text is just ``end``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = array("I", encoder.encode(text.as_py() or ""))
                ids.append(end)
                if byteorder == "big":
                    ids.byteswap()
                raw, count = memoryview(ids).cast("B"), len(ids)
                edges = [0, *range(count % longest or longest, count + 1, longest)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(raw[4 * a : 4 * b]))
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            numbers = [pa.array(pieces, pa.int32()), *(pa.array(c, pa.int64()) for c in (starts, lengths, sums))]
            yield pa.RecordBatch.from_arrays([ids, *numbers], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_pieces(
    pieces: DataFrame,
    capacities: tuple[int, int, int] = (2048, 2048, 2048**2),
    weights: tuple[float, float, float] = (1, 1, 1),
    rule: str = "norm",
    block_rows: int = 16_384,
    in_order: bool = False,
    apart: tuple[str, ...] = (),
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a packed sequence.

    ``pieces`` has a column ``length``, 1 or more, and is read twice: pass a
    written table.  Sequences obey every capacity and have no gaps.  Every row
    is placed, repeated ones included; an empty table stays empty.  With
    ``in_order`` a block holds pieces that follow one another in the files, so
    that it keeps the mix of an ordered table.  Pieces that are equal in the
    columns ``apart`` never share a sequence.
    """

    # Numbers left to a block: those in order have the numbers of its rows, others may hold some more rows than meant.
    spread = block_rows if in_order else 1 << 32

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        same = rows.groupby(list(apart), dropna=False).ngroup().to_numpy() if apart else None
        bins = best_fit(lengths, capacities, weights, rule, same)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        base = np.repeat(ends[first] - lengths[order][first], np.diff([*first, len(order)]))
        offset = np.empty(len(rows), np.int64)
        offset[order] = ends - lengths[order] - base
        return rows.drop(columns="__block").assign(sequence_id=key[0] * spread + bins, offset=offset)

    own = pieces.drop("sequence_id", "offset")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema), "sequence_id bigint, offset bigint"])
    if in_order:
        block = F.floor(F.monotonically_increasing_id() / block_rows)
    else:
        block = F.pmod(F.xxhash64(*own.columns), F.lit(max(1, -(-pieces.count() // block_rows))))
    return own.withColumn("__block", block).groupBy("__block").applyInPandas(place, schema)


def packed_documents(documents: DataFrame, vocabulary: Vocabulary, longest: int = 2048, mixed: bool = False) -> DataFrame:
    """Every document's token pieces packed into as few sequences of ``longest`` tokens as best fit finds.

    A null or empty text is one piece with the closing id alone; repeated rows
    are packed like any other, and an empty table gives an empty result.  With
    ``mixed`` the order of ``documents`` is a mix that packing keeps, block by
    block, and a text that the mix repeats comes once in a sequence at most.
    """
    pieces = written(token_pieces(documents, vocabulary, longest), "pieces")
    apart = ("doc_id", "piece", "length", "ids_crc32") if mixed else ()
    return pack_pieces(pieces, (longest, longest, longest**2), in_order=mixed, apart=apart)
