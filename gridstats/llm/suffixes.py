"""Removing passages that an earlier document has too, byte by byte.

A passage is repeated when a string of ``length`` bytes also starts in a
document with a smaller id.  To find all of them without comparing documents:

1. *Owners.*  Every string of that length is owned by one of the short strings
   inside it, the one with the smallest hash; equal strings have equal owners.
   Neighbouring strings mostly share their owner and form a span.
2. *Equal spans.*  Spans with the same owner meet in one place.  A span that a
   smaller document has as a whole is repeated as a whole.
3. *Suffix arrays.*  Where spans of one owner differ, some of their strings may
   still be equal: at the edges of a passage.  These spans, a small part of the
   text, go into suffix arrays, where equal strings are neighbours.  An owner
   with more spans than one array should hold is split by the bytes next to
   it, which equal strings share too.

Suffix arrays are built in two stages: suffixes smaller than their successors
are sorted directly, the others follow from a scan over the buckets of first
bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstats.llm.tables import written
from gridstats.llm.textbytes import BYTE_NUMBERS, mixed, range_hashes, row_groups, text_bytes

OWNER = 16  # bytes of the short strings
SEGMENT = 1 << 20  # bytes looked at together
ARRAY_BYTES = 1 << 21  # of one suffix array, about


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number, first byte highest; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = padded[: len(text)].copy()
    for k in range(1, 8):
        out = (out << np.uint64(8)) | padded[k : k + len(text)]
    return out


def _sorted(suffixes: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """``suffixes`` by their first ``depth`` bytes, eight at a time; only those still tied are sorted again."""
    suffixes = suffixes[np.argsort(words[suffixes], kind="stable")]
    tied = np.arange(len(suffixes))
    group = np.cumsum(np.diff(words[suffixes], prepend=words[suffixes[:1]] + np.uint64(1)) != 0)
    for k in range(8, depth, 8):
        several = np.bincount(group)[group] > 1
        tied, group = tied[several], group[several]
        if not len(tied):
            break
        now = words[suffixes[tied] + k]
        order = np.lexsort((now, group))
        suffixes[tied] = suffixes[tied][order]
        now = now[order]
        group = np.cumsum((np.diff(group, prepend=-1) != 0) | (np.diff(now, prepend=now[:1]) != 0))
    return suffixes


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order of their first ``depth`` bytes."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    # A suffix compares with its successor as its first byte does with the next different one.
    change = np.flatnonzero(text[:-1] != text[1:])
    upcoming = np.searchsorted(change, np.arange(n))
    place = change[np.minimum(upcoming, len(change) - 1)] if len(change) else np.zeros(n, np.int64)
    smaller = (upcoming < len(change)) & (text[place] < text[np.minimum(place + 1, n - 1)])

    words = np.concatenate([_words(text), np.zeros(depth + 8, np.uint64)])
    direct = _sorted(np.flatnonzero(smaller), words, depth)
    by_first = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))  # nothing follows it, so it comes first in its bucket
    out = []

    def scan(suffixes: np.ndarray) -> None:
        """Put the larger suffixes that stand just before these into their buckets, in this order."""
        before = suffixes[suffixes > 0] - 1
        before = before[~smaller[before]]
        first = text[before].astype(np.int64)
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        edges = np.flatnonzero(np.diff(first, prepend=-1, append=256))
        for lo, hi in zip(edges, edges[1:]):
            induced[first[lo]].append(before[lo:hi])

    for byte in range(256):
        while induced[byte]:  # runs of one byte put more into the bucket being read
            part = np.concatenate(induced[byte])
            induced[byte] = []
            out.append(part)
            scan(part)
        part = direct[by_first[byte] : by_first[byte + 1]]
        out.append(part)
        scan(part)
    return np.concatenate(out)


def common_prefix_reaches(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """For each of the sorted suffixes, whether it shares ``length`` bytes with the one before it."""
    words = np.concatenate([_words(text), np.zeros(length + 8, np.uint64)])
    same = np.ones(len(suffixes), bool)
    same[:1] = False
    for k in range(0, length, 8):
        spare = np.uint64(8 * max(0, k + 8 - length))
        own = words[suffixes + k] >> spare
        same[1:] &= own[1:] == own[:-1]
    return same


def owned_spans(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, start, size, owner hash and content hash of every span of ``length``-byte strings with one owner."""
    n = len(data) - length + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    numbers = BYTE_NUMBERS[data]
    every = np.arange(len(data) - OWNER + 1)
    short = range_hashes(numbers, every, every + OWNER)
    # Smallest hash first, then the leftmost: the choice depends on the string's content alone.
    least = (short & np.uint64(0xFFFFFFFF00000000)) | every.astype(np.uint64)
    width, reach = length - OWNER + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[width - reach : width - reach + n])
    owner = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + length <= offsets[row + 1]
    first = np.flatnonzero(inside & ((np.diff(owner, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)))
    end = np.flatnonzero(inside & np.append((np.diff(owner) != 0) | (np.diff(row) != 0) | ~inside[1:], True)) + length
    # Forty bits name an owner well enough: two that fall together are told apart in a suffix array.
    return row[first], first, end - first, short[owner[first]] >> np.uint64(24), range_hashes(numbers, first, end)


def _united(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching ranges of each row as one."""
    if not len(row):
        return row, start, end
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    far = row * (1 << 40)
    reach = np.maximum.accumulate(far + end)
    new = np.append(True, (far + start)[1:] > reach[:-1])
    first = np.flatnonzero(new)
    return row[first], start[first], reach[np.append(first[1:], len(row)) - 1] - far[first]


_SPANS = "id bigint, text_key bigint, start bigint, size bigint, owner bigint, span bigint"


def _spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """All spans of all texts; what a smaller document of the batch has as well comes as known (span null), in ranges of any size.

    This way a passage found in very many documents leaves a task about once per batch.
    """
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
        data, offsets = text_bytes(batch.column("text"))
        found = []
        for lo, hi in row_groups(offsets, SEGMENT):
            # A long text is looked at in segments that overlap by all but one byte of a string.
            for at in range(offsets[lo], max(offsets[lo] + 1, offsets[hi] - length + 1), SEGMENT if hi == lo + 1 else SEGMENT + length):
                to = min(offsets[hi], at + SEGMENT + length - 1)
                places = np.clip(offsets[lo : hi + 1], at, to) - at
                row, start, size, owner, span = owned_spans(data[at:to], places, length)
                found.append((row + lo, start + at - offsets[row + lo], size, owner, span))
        row, start, size, owner, span = (np.concatenate(x) for x in zip(*found)) if found else owned_spans(data, offsets, length)
        order = np.lexsort((ids[row], span, owner))
        row, start, size, owner, span = (x[order] for x in (row, start, size, owner, span))
        new = np.ones(len(row), bool)
        new[1:] = (span[1:] != span[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(row) else row
        known = ids[row[first]] < ids[row]
        k_row, k_start, k_end = _united(row[known], start[known], (start + size)[known])
        rows = np.concatenate([row[~known], k_row])
        spread = mixed(mixed(k_row.astype(np.uint64)) + ids[k_row].astype(np.uint64) + k_start.astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids[rows]),
                batch.column("text_key").take(pa.array(rows)),
                pa.array(np.concatenate([start[~known], k_start])),
                pa.array(np.concatenate([size[~known], k_end - k_start])),
                pa.array(np.concatenate([owner[~known], spread >> np.uint64(24)]).view(np.int64)),
                pa.array(np.concatenate([span[~known].view(np.int64), np.zeros(len(k_row), np.int64)]), mask=np.arange(len(rows)) >= int((~known).sum())),
            ],
            ["id", "text_key", "start", "size", "owner", "span"],
        )


def split_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Each span in two parts by where the owner stands in its strings: span, start, end and a narrower owner hash.

    Strings with the owner in their first half all hold the bytes that follow
    it, the others those before it.  Both are the same for equal strings, so
    these meet under the narrower hash, and every string is in one part.
    """
    numbers, half = BYTE_NUMBERS[data], (length - OWNER) // 2
    sizes = end - begin - OWNER + 1
    of = np.repeat(np.arange(len(begin)), sizes)
    places = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[of]
    held = np.flatnonzero(range_hashes(numbers, places, places + OWNER) >> np.uint64(24) == owner[of].astype(np.uint64))
    place = places[held[np.searchsorted(of[held], np.arange(len(begin)))]]  # the leftmost is the owner
    early, late = np.maximum(begin, place - half), np.minimum(end, place - half - 1 + length)
    first, second = np.flatnonzero(early + length <= end), np.flatnonzero(begin + length <= late)
    after = range_hashes(numbers, place[first], place[first] + length - half)
    before = range_hashes(numbers, place[second] - half - 1, place[second] + OWNER)
    narrower = np.concatenate([after, before]) >> np.uint64(24)
    return np.concatenate([first, second]), np.concatenate([early[first], begin[second]]), np.concatenate([end[first], late[second]]), narrower.astype(np.int64)


def _contents(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the spans asked for, those of crowded owners in two parts."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        asked = batch.column("asked")
        row = np.repeat(np.arange(batch.num_rows), asked.value_lengths().to_numpy(zero_copy_only=False))
        spans = asked.flatten()
        start = spans.field("start").to_numpy(zero_copy_only=False)
        begin = offsets[row] + start
        end = begin + spans.field("size").to_numpy(zero_copy_only=False)
        owner = spans.field("owner").to_numpy(zero_copy_only=False)
        crowded = spans.field("crowded").to_numpy(zero_copy_only=False).astype(bool)
        if crowded.any():
            some = np.flatnonzero(crowded)
            span, first, last, narrower = split_spans(data, begin[some], end[some], owner[some], length)
            row = np.concatenate([row[~crowded], row[some][span]])
            begin, end, owner = np.concatenate([begin[~crowded], first]), np.concatenate([end[~crowded], last]), np.concatenate([owner[~crowded], narrower])
            start = begin - offsets[row]
        content = pa.array([data[a:b].tobytes() for a, b in zip(begin, end)], pa.binary())
        take = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(take), batch.column("text_key").take(take), pa.array(start), pa.array(owner), content], ["id", "text_key", "start", "owner", "content"]
        )


def repeated_in_spans(contents: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges (span, start, end) of strings of ``length`` bytes that a span of a smaller id has as well."""
    sizes = np.array([len(c) for c in contents])
    text = np.frombuffer(b"".join(contents), np.uint8)
    begin = np.concatenate([[0], np.cumsum(sizes)])
    of = np.repeat(np.arange(len(sizes)), sizes)
    order = suffix_array(text, length)
    order = order[order + length <= begin[of[order] + 1]]  # strings inside one span
    groups = np.flatnonzero(~common_prefix_reaches(text, order, length))
    least = np.repeat(np.minimum.reduceat(ids[of[order]], groups), np.diff(np.append(groups, len(order)))) if len(order) else order
    again = order[least < ids[of[order]]]
    start = again - begin[of[again]]
    return _united(of[again], start, start + length)


def _removed_ranges(documents: DataFrame, length: int, array_bytes: int) -> DataFrame:
    """Ranges to remove, overlapping ones included: id, text_key, start, end."""
    spans = documents.where("id is not null").mapInArrow(lambda b: _spans(b, length), _SPANS)
    owner, same = Window.partitionBy("owner"), Window.partitionBy("owner", "span")
    seen = spans.withColumn("first", F.min("id").over(same)).withColumn("differ", F.min("span").over(owner) != F.max("span").over(owner))
    known = F.col("span").isNull() | (F.col("first") < F.col("id"))
    crowded = (F.sum(F.when(~known, F.col("size"))).over(owner) > array_bytes).alias("crowded")
    seen = seen.where(known | F.col("differ")).select("id", "text_key", "start", "size", "owner", known.alias("known"), crowded)
    # Larger batches: a passage that many texts of a batch share leaves its task once.
    seen = written(seen, "spans", batch_bytes=1 << 24)
    whole = seen.where("known").select("id", "text_key", "start", (F.col("start") + F.col("size")).alias("end"))

    open_ = seen.where("not known")
    arrays = max(1, -(-(open_.agg(F.sum("size")).first()[0] or 0) // array_bytes))
    asked = open_.groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "size", "owner", "crowded")).alias("asked"))
    contents = documents.join(asked, ["id", "text_key"]).mapInArrow(lambda b: _contents(b, length), "id bigint, text_key bigint, start bigint, owner bigint, content binary")

    def resolve(rows: pd.DataFrame) -> pd.DataFrame:
        span, start, end = repeated_in_spans(rows["content"].tolist(), rows["id"].to_numpy(), length)
        own = rows.iloc[span]
        return pd.DataFrame({"id": own["id"], "text_key": own["text_key"], "start": own["start"] + start, "end": own["start"] + end})

    parts = contents.withColumn("array", F.pmod("owner", F.lit(arrays))).groupBy("array")
    return whole.unionByName(parts.applyInPandas(resolve, "id bigint, text_key bigint, start bigint, end bigint"))


def _cut(batches: Iterator[pa.RecordBatch], keep_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        ranges = batch.column("ranges")
        row = np.repeat(np.arange(batch.num_rows), ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        flat = ranges.flatten()
        row, start, end = _united(row, flat.field("start").to_numpy(zero_copy_only=False), flat.field("end").to_numpy(zero_copy_only=False))
        at = np.searchsorted(row, np.arange(batch.num_rows + 1))
        removed, kept = [], []
        for i, (lo, hi) in enumerate(zip(at, at[1:])):
            text = data[offsets[i] : offsets[i + 1]]
            edges = [0, *np.stack([start[lo:hi], end[lo:hi]], axis=1).ravel(), len(text)]
            kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            removed.append(int((end[lo:hi] - start[lo:hi]).sum()))
        columns = {c: batch.column(c) for c in batch.schema.names if c not in ("id", "text_key", "ranges")}
        columns |= {"n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(np.diff(at).astype(np.int64))}
        if keep_text:
            # A cut may fall inside a character whose bytes begin alike: what is left of it goes too.
            columns["kept_text"] = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string())
        else:
            columns["kept_sha256"] = pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())
        yield pa.RecordBatch.from_pydict(columns)


def without_repeats(documents: DataFrame, length: int = 50, keep_text: bool = True, array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """``documents`` with what is left of each text when repeated passages are cut out.

    Adds n_bytes (UTF-8 bytes of the text), n_removed (bytes), n_spans (runs
    cut out) and ``kept_text``, or ``kept_sha256``, the checksum of the bytes
    left, without ``keep_text``.  A byte goes when it is part of a string of
    ``length`` bytes that also starts in a document with a smaller doc_id;
    the document with the smallest id keeps its passages, and repeats within a
    document stay.  Null and short texts stay as they are (null: 0 bytes).
    Rows that repeat a doc_id do not cut one another; rows without a doc_id
    neither lose nor cause anything.
    """
    own = documents.drop("n_bytes", "n_removed", "n_spans", "kept_text", "kept_sha256", "id", "text_key", "ranges")
    marked = own.withColumn("id", F.col("doc_id").cast("bigint")).withColumn("text_key", F.hash("text").cast("bigint"))
    found = written(_removed_ranges(marked.select("id", "text_key", "text"), length, array_bytes), "ranges")
    ranges = found.groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    schema = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema), "n_bytes bigint, n_removed bigint, n_spans bigint", "kept_text string" if keep_text else "kept_sha256 string"]
    return marked.join(ranges, ["id", "text_key"], "left").mapInArrow(lambda b: _cut(b, keep_text), ", ".join(schema))


def repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """What of each document is repeated: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    return without_repeats(documents.select("doc_id", "text"), length, keep_text=False).drop("text")
