"""Documents that share most of their word n-grams, exactly.

Two texts link when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  Comparing all pairs is out of the question, so:

1. *Candidates.*  Sets of similar size fall into a band.  Within a band the
   n-grams are dealt into p parts by hash, p being larger than the number of
   n-grams in which two linked sets of that band can differ.  Linked sets then
   agree in whole parts.  The hashes of a set's fullest parts, one more than
   can differ, are its keys: the fullest part in which two sets agree is among
   them for both.  Sets
   just below a band take part in it too, so pairs across a border meet.  No
   link is missed, and a passage that many texts share makes no candidates by
   itself.
2. *Groups.*  Keys held by several texts join them into groups of possible
   links.  A small group is compared in one go.  In a larger one most texts are
   linked to its first one; the rest are compared with the group in tiles of
   texts of similar size.
3. *Tiles.*  In a tile every set has a bitmap of hashed n-grams.  The bits that
   two bitmaps do not share bound the overlap from above; only pairs that pass
   have their sorted n-grams intersected.

Only links that connect something are reported, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstats.llm.components import components
from gridstats.llm.tables import written
from gridstats.llm.textbytes import BASE, BYTE_NUMBERS, mixed, range_hashes, row_groups, sliced, text_bytes

TILE = 1 << 18  # n-grams on either side of a tile, about
TOGETHER = 16  # lists of about TILE n-grams that a task holds at once while it joins them
BITS = 1 << 29  # of all bitmaps on one side of a tile, at most

# Words are compared with ASCII letters in lower case.
_LETTERS = BYTE_NUMBERS.copy()
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of every text, and the text it is from."""
    space = _SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    word = ~space
    starts = np.flatnonzero(word & (border[:-1] | np.concatenate([[True], space[:-1]])[: len(data)]))
    ends = np.flatnonzero(word & (border[1:] | np.concatenate([space[1:], [True]])[: len(data)])) + 1
    hashes = range_hashes(_LETTERS[data], starts, ends)
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def ngram_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of all texts one after another, and where each text's begin.

    A text of fewer words has its whole sequence as its only n-gram; one without words has none.
    """
    hashes, row = word_hashes(data, offsets)
    rows = len(offsets) - 1
    count = np.bincount(row, minlength=rows)
    first = np.concatenate([[0], np.cumsum(count)])
    size = np.minimum(count, words)
    grams = np.where(count > 0, count - size + 1, 0)
    start = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(grams)[:-1]]), grams) + np.arange(grams.sum())
    of = np.repeat(np.arange(rows), grams)
    out = size[of].astype(np.uint64)
    for k in range(words):
        at = np.minimum(start + k, max(0, len(hashes) - 1))
        out = np.where(k < size[of], mixed(out * np.uint64(BASE) + hashes[at]) if len(hashes) else out, out)
    order = np.lexsort((out, of))
    out, of = out[order], of[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (of[1:] != of[:-1])
    return out[new], np.concatenate([[0], np.cumsum(np.bincount(of[new], minlength=rows))])


def band_keys(grams: np.ndarray, places: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidate keys of every set, and the set each is from; linked sets have one in common.

    Band j holds sizes from r**j to below r**(j+1) with r = 100 / percent.  Its
    keys serve sets of band j and of band j - 1, hence linked sizes that sum up
    to at most (1 + r) times the largest size of band j - 1, or twice that of
    band j.  Linked sets a and b differ in at most
    (|a| + |b|) * (100 - percent) / (100 + percent) n-grams.
    """
    sizes = np.diff(places)
    row = np.repeat(np.arange(len(sizes)), sizes)
    ratio = 100 / percent
    edges = [1]  # first size of each band
    while edges[-1] <= sizes.max(initial=0) * ratio + 1:
        edges.append(max(edges[-1] + 1, int(edges[-1] * ratio)))
    edge = np.array(edges)
    band = np.searchsorted(edge, sizes, side="right") - 1
    keys, owners = [], []
    for up in (0, 1):
        scheme = band + up
        largest = np.append(edge[1:], edge[-1] * 2)[np.clip(scheme, 0, len(edge) - 1)] - 1
        differ = 2 * largest * (100 - percent) // (100 + percent)
        parts = np.where(sizes > 0, np.where(differ > 0, differ + 2 + differ // 2, 1), 0)
        base = np.concatenate([[0], np.cumsum(parts)])
        part = base[row] + ((grams >> np.uint64(32)) * parts[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        # n-grams are in order of their hash, so a part is a run of them; its key sums up what it holds.
        total = np.zeros(base[-1], np.uint64)
        if len(part):
            runs = np.flatnonzero(np.diff(part, prepend=-1))
            total[part[runs]] = np.add.reduceat(mixed(grams ^ np.uint64(0x5851F42D4C957F2D)), runs)
        owner = np.repeat(np.arange(len(sizes)), parts)
        number = (np.arange(base[-1]) - base[owner]).astype(np.uint64)
        key = mixed(total + mixed(number * np.uint64(4096) + scheme[owner].astype(np.uint64)))
        held = np.bincount(part, minlength=base[-1])
        fullest = np.lexsort((number, -held, owner))
        use = fullest[np.arange(base[-1]) - base[owner] <= differ[owner]]
        keys.append(key[use])
        owners.append(owner[use])
    return np.concatenate(keys), np.concatenate(owners)


def _sized(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The number of different n-grams of every text."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        sizes = [np.zeros(0, np.int64)]
        for lo, hi in row_groups(offsets, 1 << 20):
            sizes.append(np.diff(ngram_sets(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], words)[1]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate(sizes))], ["id", "size"])


def _keyed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Candidate keys of every text.

    Texts of a part with a key in common are joined here: only the first
    keeps the key, and shares a key of their own with each of the others.  A
    key that very many texts have so leaves a task about once per part.
    Texts without an id have no links, so they get no keys and take none from others.
    """
    for batch in sliced(batches, "text"):
        named = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
        ids = batch.column(0).fill_null(0).to_numpy()
        data, offsets = text_bytes(batch.column(1))
        keys, owners = [], []
        for lo, hi in row_groups(offsets, 1 << 20):
            grams, places = ngram_sets(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], words)
            key, owner = band_keys(grams, places, percent)
            keys.append(key)
            owners.append(owner + lo)
        key, owner = np.concatenate([*keys, np.zeros(0, np.uint64)]), np.concatenate([*owners, np.zeros(0, np.int64)])
        key, owner = key[named[owner]], owner[named[owner]]
        order = np.lexsort((ids[owner], key))
        key, owner = key[order], owner[order]
        new = np.diff(key, prepend=~key[:1]) != 0
        first = owner[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(key) else owner
        pairs = np.unique(np.stack([first[~new], owner[~new]], axis=1), axis=0)
        own = mixed(mixed(ids[pairs[:, 0]].astype(np.uint64)) + ids[pairs[:, 1]].astype(np.uint64))
        key = np.concatenate([key[new], own, own])
        owner = np.concatenate([owner[new], pairs[:, 0], pairs[:, 1]])
        order = np.argsort(owner, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(ids)))]).astype(np.int32)
        held = pa.ListArray.from_arrays(pa.array(starts), pa.array(key[order].view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column(0), held], ["id", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The sorted n-grams of every text, as bytes."""
    for batch in sliced(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        for lo, hi in row_groups(offsets, 1 << 20):
            grams, places = ngram_sets(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], words)
            rows = pa.array([grams[a:b].tobytes() for a, b in zip(places, places[1:])], pa.binary())
            part = batch.slice(lo, hi - lo)
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("group"), pa.array(np.diff(places)), rows], ["id", "group", "size", "grams"])


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the threshold."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if not len(small):
        return False
    at = np.searchsorted(large, small)
    common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def _against_first(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Whether each text links to the first of its group."""
    for batch in batches:
        pairs = zip(batch.column("grams"), batch.column("first"))
        found = [_linked(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent) for a, b in pairs]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("group"), pa.array(found, pa.bool_())], ["id", "group", "linked"])


def _bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """For every set a bitmap in which each n-gram turns one bit over."""
    out, step = [], max(1, (1 << 22) // bits)  # counts take 64 times the room of bits, so only some sets are counted at a time
    for lo in range(0, len(sets), step):
        some = sets[lo : lo + step]
        row = np.repeat(np.arange(len(some)), [len(s) for s in some])
        turned = np.bincount(row * bits + (np.concatenate(some) % np.uint64(bits)).astype(np.int64), minlength=len(some) * bits) & 1
        out.append(np.packbits(turned.astype(np.uint8).reshape(len(some), bits), axis=1).view(np.uint64))
    return np.concatenate(out)


def _first_equal(sets: list[np.ndarray]) -> np.ndarray:
    """For every set the place of the first one equal to it."""
    first: dict[bytes, int] = {}
    return np.array([first.setdefault(s.tobytes(), i) for i, s in enumerate(sets)])


def tile_links(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between two lists of sets that join everything that links between them join, without those that join nothing new.

    Of equal sets one is compared; the others link to what it links to.
    """
    firsts = _first_equal(left), _first_equal(right)
    places = [np.unique(first) for first in firsts]
    found = _different_links([left[i] for i in places[0]], [right[j] for j in places[1]], percent)
    links = [(int(places[0][i]), int(places[1][j])) for i, j in found]
    partner = dict(links), {j: i for i, j in links}
    copies = [[(i, int(first)) for i, first in enumerate(side) if i != first and first in known] for side, known in zip(firsts, partner)]
    return links + [(i, partner[0][first]) for i, first in copies[0]] + [(partner[1][first], j) for j, first in copies[1]]


def _different_links(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """:func:`tile_links` of lists that hold no set twice."""
    a, b = np.array([len(s) for s in left]), np.array([len(s) for s in right])
    # Fewer bits let more pairs pass to the exact comparison, never fewer.
    room = 1 << (BITS // max(len(left), len(right))).bit_length() - 1
    bits = max(256, min(room, 1 << int(max(a.max(), b.max()) - 1).bit_length()))
    of_left, of_right = _bitmaps(left, bits), _bitmaps(right, bits)
    part = np.arange(len(left) + len(right))  # what is joined so far
    links = []
    for i, own in enumerate(of_left):
        # Each bit in which two bitmaps differ is an n-gram that only one of them has.
        differ = np.bitwise_count(of_right ^ own).sum(axis=1, dtype=np.int64)
        both = a[i] + b
        apart = part[len(left) :] != part[i]
        for j in np.flatnonzero(apart & ((both - differ) * (100 + percent) >= 2 * percent * both)):
            if part[i] != part[len(left) + j] and _linked(left[i], right[j], percent):
                links.append((i, int(j)))
                part[part == part[len(left) + j]] = part[i]
    return links


def _in_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each group, given whole."""
    for batch in batches:
        a, b = [], []
        for group in batch.column("members"):
            ids = group.values.field("id").to_numpy(zero_copy_only=False)
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.values.field("grams")]
            if len(ids) > 1:
                links = np.array(tile_links(sets, sets, percent), np.int64).reshape(-1, 2)
                a.append(ids[links[:, 0]])
                b.append(ids[links[:, 1]])
        found = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (a, b)]
        yield pa.RecordBatch.from_arrays(found, ["a", "b"])


def _in_tiles(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = [], []
        for row in range(batch.num_rows):
            ids, sets = [], []
            for side in ("loose", "all"):
                rows = batch.column(side)[row].values
                ids.append(rows.field("id").to_numpy(zero_copy_only=False))
                sets.append([np.frombuffer(x.as_buffer(), np.uint64) for x in rows.field("grams")])
            for i, j in tile_links(*sets, percent):
                a.append(ids[0][i])
                b.append(ids[1][j])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _banded(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Sets with their size band, and how many lists of about TILE n-grams each band of a group makes."""
    banded = sets.withColumn("band", F.floor(F.log("size") / float(np.log(100 / percent))))
    return banded, banded.groupBy("group", "band").agg(F.ceil(F.sum("size") / TILE).alias("lists"))


def _tiles(sets: DataFrame, percent: int, name: str) -> DataFrame:
    """Sets of a group and a size band in lists of about TILE n-grams, TOGETHER lists to a bundle."""
    banded, lists = _banded(sets, percent)
    dealt = banded.join(lists, ["group", "band"]).withColumn("list", F.pmod(F.xxhash64("id", "grams"), F.col("lists")))
    packed = dealt.groupBy("group", "band", "list").agg(F.collect_list(F.struct("id", "grams")).alias(name))
    return packed.withColumn("bundle", F.floor(F.col("list") / TOGETHER)).drop("list")


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows whose ``id`` is among those of ``ids``, and at most about an eighth of the others.

    Each id sets one of eight bits per id, chosen by hash.  These go to every
    task, however many ids there are, so rows are told apart where they are.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(8 * ids.count() + 1))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    set_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    marks = ids.groupBy(word.alias("__word")).agg(F.bit_or(set_bit).alias("__bits"))
    return rows.withColumn("__word", word).join(F.broadcast(marks), "__word").where(F.getbit("__bits", bit) == 1).select(*rows.columns)


def similar_documents(documents: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """For every document: doc_id, n_shingles and component_id.

    ``n_shingles`` is the number of distinct n-grams of ``words`` words (ASCII
    letters in lower case, words separated by ASCII white space); a text of
    fewer words counts as one n-gram.  Documents link when
    ``100 * intersection >= percent * union``; ``component_id`` is the smallest
    doc_id reachable by links, itself included.  Null, empty and blank texts
    have no n-grams and no links.  Rows that repeat a doc_id count as one
    document with several texts; a null doc_id has no links and a null
    component.  An empty table gives an empty result.
    """
    named = documents.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    # Two passes over the texts: keys are many, and go straight to where they meet instead of being stored first.
    sized = written(named.mapInArrow(lambda b: _sized(b, words), "id bigint, size bigint"), "sizes")
    keyed = named.mapInArrow(lambda b: _keyed(b, words, percent), "id bigint, keys array<bigint>")
    by_key = Window.partitionBy("key").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    holders = keyed.where("id is not null").select("id", F.explode("keys").alias("key"))
    possible = holders.select(F.min("id").over(by_key).alias("a"), F.col("id").alias("b"))
    groups = written(components(possible).withColumnRenamed("component", "group"), "candidates")

    # Most texts have no candidates; they are left out before the join deals texts out.
    sets = likely_among(named, groups).join(groups, "id").mapInArrow(lambda b: _sets(b, words), "id bigint, group bigint, size bigint, grams binary")
    sets = written(sets.where("size > 0"), "sets")
    held = written(sets.groupBy("group").agg(F.sum("size").alias("held")), "groups")
    # Dealt by group once, for the join and for the lists.
    whole = sets.select("id", "group", "grams").join(held.where(F.col("held") <= TILE), "group").groupBy("group")
    within = written(whole.agg(F.collect_list(F.struct("id", "grams")).alias("members")).select("members").mapInArrow(lambda b: _in_groups(b, percent), "a bigint, b bigint"), "links")
    sets = sets.join(held.where(F.col("held") > TILE).select("group"), "group", "left_semi")
    first = sets.where(F.col("id") == F.col("group")).groupBy("group").agg(F.min("grams").alias("first"))
    # Written, so that no aggregation stands between shuffle and join: Spark splits a crowded group only then.
    first = written(first, "first")
    compared = sets.join(first, "group").mapInArrow(lambda b: _against_first(b, percent), "id bigint, group bigint, linked boolean")
    compared = written(compared, "compared")
    loose = compared.where("not linked").select("id", "group").distinct()
    # Whole groups that hang together by their first text need no more.
    unsettled = sets.join(loose.select("group").distinct(), "group", "left_semi")
    everything = _tiles(unsettled, percent, "all")
    open_ = _tiles(sets.join(loose, ["id", "group"], "left_semi"), percent, "loose").drop("bundle")
    open_ = open_.withColumn("band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)))
    # A join holds all rows of a key that one side has, so a crowded band is met bundle by bundle.
    crowded = _banded(unsettled, percent)[1].where(F.col("lists") > TOGETHER).select("group", "band", F.ceil(F.col("lists") / TOGETHER).alias("bundles"))
    last = F.coalesce("bundles", F.lit(1)).cast("bigint") - 1
    open_ = open_.join(F.broadcast(crowded), ["group", "band"], "left").withColumn("bundle", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    found = open_.join(everything.hint("merge"), ["group", "band", "bundle"]).select("loose", "all").mapInArrow(lambda b: _in_tiles(b, percent), "a bigint, b bigint")
    links = within.unionByName(found).unionByName(compared.where("linked").select(F.col("group").alias("a"), F.col("id").alias("b")))
    joined = sized.join(components(links), "id", "left")
    return joined.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
