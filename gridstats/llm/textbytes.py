"""UTF-8 bytes of Arrow text columns as numpy arrays, and hashes of any ranges of them, without a Python string per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and the n + 1 places where texts begin and end (null: empty)."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_groups(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes together; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def sliced(batches: Iterator[pa.RecordBatch], text: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of at most ``limit`` bytes of text; a longer text stands alone.

    What a task makes of a part can go before the next one, however much text a batch holds.
    """
    for batch in batches:
        offsets = text_bytes(batch.column(text))[1]
        for lo, hi in row_groups(offsets, limit):
            yield batch.slice(lo, hi - lo)


# A drawn odd number for every byte value.
BYTE_NUMBERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a finalizer of a common hash function)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def range_hashes(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of ``numbers``, equal for equal ranges wherever they stand.

    Running sums of the numbers times powers of an odd base give any range as
    a difference; multiplying by the inverse power takes its place out.
    """
    sums = np.zeros(len(numbers) + 1, np.uint64)
    np.cumsum(numbers * _powers(BASE, len(numbers)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(numbers) + 1)[starts] + (ends - starts).astype(np.uint64))
