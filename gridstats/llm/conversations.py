"""Repair of conversations: the cheapest edits that make turns alternate, and a record of them.

A well-formed conversation is empty, or a system turn that may be missing
followed by pairs of a user and an assistant turn.  Every turn is kept (K),
given the other role (R) or deleted (D), and empty turns can be inserted (I).
Going through the turns, the search keeps the cheapest record of edits for
each state that the conversation can be in.  Records share their beginnings:
an edit is a node that points back to the edits before it, with jumps of 1, 2,
4, ... edits and a running hash.  Of equally cheap records the first in
alphabetical order wins; jumps over equal hashes find where two of them part.

Conversations may be of any length.  Turns are sorted over the whole table and
cut into segments; a segment knows its cheapest records from every state to
every other, and segments joined in order give those of the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.tables import written

TURNS, CHARACTERS = 2000, 4_000_000  # in a segment, about
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1  # costs; the last for every turn left that breaks off

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)  # what has to come next, and the state after it
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}  # first letters of neighbouring roles
BLANK, REPEATED = "-", "="  # signs of turns that have to go; others have the first letter of their role, a capital if they break off
MODULUS = (1 << 61) - 1


class EditRecords:
    """Records of edits that share their beginnings; record 0 is empty."""

    def __init__(self) -> None:
        self.edit, self.length, self.hash, self.back = [""], [0], [0], [[]]

    def longer(self, record: int, edit: str) -> int:
        """``record`` with one more edit."""
        back = [record]
        while len(self.back[back[-1]]) >= len(back):
            back.append(self.back[back[-1]][len(back) - 1])
        self.edit.append(edit)
        self.length.append(self.length[record] + 1)
        self.hash.append((self.hash[record] * 1_000_003 + ord(edit)) % MODULUS)
        self.back.append(back)
        return len(self.edit) - 1

    def _cut(self, record: int, length: int) -> int:
        """The first ``length`` edits of a record."""
        while self.length[record] > length:
            record = self.back[record][(self.length[record] - length).bit_length() - 1]
        return record

    def before(self, a: int, b: int) -> bool:
        """Whether record ``a`` comes before ``b`` in alphabetical order."""
        shared = min(self.length[a], self.length[b])
        x, y = self._cut(a, shared), self._cut(b, shared)
        parted = None
        if self.hash[x] != self.hash[y]:
            for jump in range(len(self.back[x]) - 1, -1, -1):
                if jump < len(self.back[x]) and self.hash[self.back[x][jump]] != self.hash[self.back[y][jump]]:
                    x, y = self.back[x][jump], self.back[y][jump]
            parted = (x, y)
            x, y = self.back[x][0], self.back[y][0]
        while x != y:  # equal hashes: make sure that the edits are, too
            if self.edit[x] != self.edit[y]:
                parted = (x, y)
            x, y = self.back[x][0], self.back[y][0]
        return self.edit[parted[0]] < self.edit[parted[1]] if parted else self.length[a] < self.length[b]

    def text(self, record: int) -> str:
        edits = []
        while record:
            edits.append(self.edit[record])
            record = self.back[record][0]
        return "".join(reversed(edits))


def cheapest_edits(signs: str, start: int = START) -> dict[int, tuple[int, str]]:
    """For every state that turns with these signs can lead to from ``start``: the cost, and the record of edits."""
    records = EditRecords()
    best = {start: (0, 0)}

    def offer(to: dict, state: int, cost: int, record: int, edit: str) -> None:
        if state in to and to[state][0] < cost:
            return
        longer = records.longer(record, edit)
        if state not in to or cost < to[state][0] or records.before(longer, to[state][1]):
            to[state] = (cost, longer)

    def with_inserts() -> None:
        for _ in range(2):  # more than a pair of new turns in a row never pays
            for state, (cost, record) in list(best.items()):
                offer(best, FOLLOWS[state], cost + INSERT, record, "I")

    with_inserts()
    for sign in signs:
        found: dict[int, tuple[int, int]] = {}
        for state, (cost, record) in best.items():
            offer(found, state, cost + DELETE, record, "D")
            if sign in (BLANK, REPEATED):
                continue
            follows, role, left = FOLLOWS[state], sign.lower(), cost + (CUT_OFF if sign.isupper() else 0)
            if role == ROLES[follows][0]:
                offer(found, follows, left + KEEP, record, "K")
            elif role == "s" and state == START:
                offer(found, SYSTEM, left + KEEP, record, "K")
            offer(found, follows, left + REROLE, record, "R")
        best = found
        with_inserts()
    return {state: (cost, records.text(record)) for state, (cost, record) in best.items()}


@lru_cache(1 << 16)
def _common(signs: str, start: int) -> dict[int, tuple[int, str]]:
    """Short conversations come in few forms."""
    return cheapest_edits(signs, start)


def _signed(turns: DataFrame) -> DataFrame:
    """Turns with their sign, repeats within one turn number aside: conv_id, turn, role, text, initial, sign."""
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("said", F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    rows = rows.withColumn("time", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn"))
    again = rows.groupBy("conv_id", "said").agg(F.min("time").alias("first"), F.max("time").alias("last")).where("last > first")
    again = again.select(F.col("conv_id").alias("__conv"), F.col("said").alias("__said"), "first")
    rows = rows.join(again, F.col("conv_id").eqNullSafe(F.col("__conv")) & (F.col("said") == F.col("__said")), "left")
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    sign = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("time") > F.col("first"), REPEATED)
        .when(F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), letter)
        .otherwise(F.upper(letter))
    )
    return rows.select("conv_id", "turn", "role", "text", initial.alias("initial"), sign.alias("sign"))


def _segments(batches: Iterator[pa.RecordBatch], turns: int = TURNS, characters: int = CHARACTERS) -> Iterator[pa.RecordBatch]:
    """Turns in order as segments, each with its cheapest records of edits and what it adds to the counts."""
    part, number = TaskContext.get().partitionId(), 0
    held: list[tuple] = []
    size, known, last = 0, False, None  # known: the conversation is known to begin with the turns held

    def segment() -> pa.RecordBatch:
        conv, turn, role, text, initial, sign = zip(*held)
        signs = "".join(sign)
        starts = (START,) if known else range(4)
        search = _common if len(signs) <= 16 else cheapest_edits
        paths = [{"start": s, "end": end, "cost": cost, "edits": edits} for s in starts for end, (cost, edits) in search(signs, s).items()]
        numbered = [t for t in turn if t is not None]
        row = {
            "conv_id": conv[0],
            "part": part,
            "number": number,
            "paths": paths,
            "blank": signs.count(BLANK),
            "duplicate": signs.count(REPEATED),
            "truncated": sum(s.isupper() for s in sign),
            "illegal": sum(a + b not in LEGAL for a, b in zip(initial, initial[1:])),
            "initials": [initial[0], initial[-1]],
            "first_turn": numbered[0] if numbered else None,
            "last_turn": numbered[-1] if numbered else None,
            "turn_numbers": len(set(numbered)),
            "turns": [{"role": r, "text": t} for r, t in zip(role, text)],
        }
        return pa.RecordBatch.from_pylist([row], schema=_segment_schema(kind))

    for batch in batches:
        kind = batch.schema.field(0).type
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            new = last is None or row[0] != last[0]
            if held and (new or len(held) >= turns or size >= characters):
                yield segment()
                number, held, size, known = number + 1, [], 0, new
            same = not new and row[1:4] == last[1:4]
            last = row
            held.append((*row[:5], REPEATED if same and row[5] != BLANK else row[5]))
            size += len(row[3])
    if held:
        yield segment()


def _segment_schema(kind: pa.DataType) -> pa.Schema:
    path = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
    counts = [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal")]
    ends = [("initials", pa.list_(pa.string())), ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("turn_numbers", pa.int64())]
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.schema([("conv_id", kind), ("part", pa.int32()), ("number", pa.int32()), ("paths", pa.list_(path)), *counts, *ends, ("turns", pa.list_(turn))])


SEGMENT = (
    "part int, number int, paths array<struct<start: int, end: int, cost: bigint, edits: string>>, blank bigint, duplicate bigint, truncated bigint, "
    "illegal bigint, initials array<string>, first_turn bigint, last_turn bigint, turn_numbers bigint, turns array<struct<role: string, text: string>>"
)


class _Path:
    """A way through the segments so far: its last one, and the way to there."""

    def __init__(self, before: _Path | None, start: int, edits: str):
        self.before, self.start, self.edits = before, start, edits

    def earlier(self, other: _Path) -> bool:
        """Whether the edits come first in alphabetical order; only the part that two ways don't share is compared."""
        a, b, own, others = self, other, [], []
        while a is not b:
            own.append(a.edits)
            others.append(b.edits)
            a, b = a.before, b.before
        return "".join(reversed(own)) < "".join(reversed(others))


def _decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each segment the edits to make; with a conversation's last segment go its counts."""
    where = [*((c, pa.int32()) for c in ("part", "number", "start")), ("edits", pa.string()), ("place", pa.int64()), ("whole", pa.bool_())]
    held: list[dict] = []
    ways: dict[int, tuple[int, _Path | None]] = {}

    def conversation() -> pa.RecordBatch:
        cost, way = None, None
        for state in COMPLETE:
            if state in ways and (cost is None or ways[state][0] < cost or (ways[state][0] == cost and ways[state][1].earlier(way))):
                cost, way = ways[state]
        edits = []
        while way is not None:
            edits.append((way.start, way.edits))
            way = way.before
        edits.reverse()
        joins = list(zip(held, held[1:]))
        first = [s["first_turn"] for s in held if s["first_turn"] is not None]
        last = [s["last_turn"] for s in held if s["last_turn"] is not None]
        distinct = sum(s["turn_numbers"] for s in held) - sum(a["last_turn"] is not None and a["last_turn"] == b["first_turn"] for a, b in joins)
        counts = {c: sum(s[c] for s in held) for c in ("blank", "duplicate", "truncated", "illegal")}
        counts["illegal"] += sum(a["initials"][1] + b["initials"][0] not in LEGAL for a, b in joins)
        counts |= {"gaps": last[-1] - first[0] + 1 - distinct if first else 0, "cost": cost, "audit": "".join(e for _, e in edits)}
        rows, place = [], 0
        for s, (start, own) in zip(held, edits):
            rows.append({"conv_id": s["conv_id"], "part": s["part"], "number": s["number"], "start": start, "edits": own, "place": place, "whole": False})
            place += len(own) - own.count("D")
        rows[-1] |= {"whole": True, **counts}
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema([("conv_id", kind), *where, *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())]))

    for batch in batches:
        kind = batch.schema.field(0).type
        for row in batch.to_pylist():
            if held and held[-1]["conv_id"] != row["conv_id"]:
                yield conversation()
                held = []
            if not held:
                ways = {START: (0, None)}
            found: dict[int, tuple[int, _Path]] = {}
            for path in row.pop("paths"):
                if path["start"] in ways:
                    cost, way = ways[path["start"]]
                    cost, way = cost + path["cost"], _Path(way, path["start"], path["edits"])
                    end = path["end"]
                    if end not in found or cost < found[end][0] or (cost == found[end][0] and way.earlier(found[end][1])):
                        found[end] = (cost, way)
            ways = found
            held.append(row)
    if held:
        yield conversation()


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of every segment after its edits."""
    for batch in batches:
        schema = pa.schema([batch.schema.field(0), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        for conv, state, edits, place, turns in zip(*(column.to_pylist() for column in batch.columns)):
            rows, left = [], iter(turns)
            for edit in edits:
                turn = {"role": "", "text": ""} if edit == "I" else next(left)
                if edit == "D":
                    continue
                if edit == "K" and state == START and turn["role"].startswith("s"):
                    state = SYSTEM
                else:
                    state = FOLLOWS[state]
                    if edit != "K":
                        turn["role"] = ROLES[state]
                rows.append({"conv_id": conv, "place": place, **turn})
                place += 1
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def repaired_conversations(turns: DataFrame, segment_turns: int = TURNS) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation of ``turns``, and its turns after the cheapest repair.

    ``turns`` has conv_id, turn, role and text; rows are taken in the order of
    turn (nulls first), role and text.  A null role or text counts as a space,
    a null conv_id is a conversation like any other, and other columns are not
    read.  A turn has one fault at most: it is blank, repeats role and text of
    an earlier turn, or breaks off (its last sign that is not white space is
    none of ``.!?``).  Blank and repeated turns have to go.

    The report has conv_id; gaps, the turn numbers missing between the lowest
    and the highest; blank, duplicate and truncated turns; illegal, pairs of
    neighbours whose roles cannot follow one another; the cost of the edits;
    and audit, the first letters of the edits in order.  The repaired turns
    have conv_id, place (from 0), role and text.  An empty table gives two
    empty ones.  Conversations longer than ``segment_turns`` are worked on in
    segments, with the same result.
    """
    conv = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    # Rows are dealt by where they belong in the order of the whole table; long texts need not travel for that.
    ordered = _signed(turns).repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(100)))
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")
    segments = written(ordered.mapInArrow(lambda b: _segments(b, segment_turns), f"{conv}, {SEGMENT}"), "segments")
    chain = segments.drop("turns").repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    place = "part int, number int, start int, edits string, place bigint, whole boolean"
    decided = written(chain.mapInArrow(_decided, f"{conv}, {place}, {counts}, audit string"), "edits")
    report = decided.where("whole").select("conv_id", *COUNTS, "audit")
    edits = decided.select("part", "number", "start", "edits", "place")
    edited = segments.select("conv_id", "part", "number", "turns").join(edits, ["part", "number"]).select("conv_id", "start", "edits", "place", "turns")
    return report, edited.mapInArrow(_edited, f"{conv}, place bigint, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines; rows come in order, so no conversation is held in memory."""
    conv, digest, first = None, None, True
    row = lambda: pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], ["conv_id", "digest"])
    for batch in batches:
        kind = batch.schema.field(0).type
        for id_, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is None or id_ != conv:
                if digest is not None:
                    yield row()
                conv, digest, first = id_, hashlib.sha256(), True
            digest.update((line if first else "\n" + line).encode())
            first = False
    if digest is not None:
        yield row()


def conversation_audit(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of :func:`repaired_conversations` for every id in ``conversations``, with repaired_sha256.

    That is the digest of the repaired turns as lines ``role:text``.  An id
    without any turn has zeros, an empty audit and the digest of an empty text.
    """
    report, repaired = repaired_conversations(turns)
    lines = repaired.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"), "place")
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
    digests = lines.mapInArrow(_digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, digest string")
    found = conversations.select("conv_id").distinct()
    for table in (report, digests):
        own = table.withColumnRenamed("conv_id", "__conv")
        found = found.join(own, F.col("conv_id").eqNullSafe(F.col("__conv")), "left").drop("__conv")
    nothing = hashlib.sha256().hexdigest()
    return found.select(
        "conv_id",
        *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", F.lit(nothing)).alias("repaired_sha256"),
    )
