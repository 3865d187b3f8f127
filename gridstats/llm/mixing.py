"""Mixing sources to target weights with deadlines.

Every source gets a share of the output in proportion to its weight.  Its
j-th block may not come before slot ``(j-1)/w`` (its release) and must have
come by slot ``j/w`` (its deadline); filling each slot with the released block
of the earliest deadline keeps every source less than one block away from its
target at every point of the output, however long it is.  The weights enter
exactly: rounded ones would lead away from the target the longer the output.

The output is as long as it takes for every row to appear; a source that runs
out before that starts again from its first row (another epoch).
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Hashable, Iterator
from fractions import Fraction
from functools import reduce
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.llm.ranks import random_rank
from gridstats.llm.tables import written

HELD = 1 << 20  # slots on the driver before they are written
SMALL = 1 << 22  # slots up to which every task gets the whole schedule


def tempered(counts: dict[Hashable, int], exponent: float = 0.7) -> dict[Hashable, float]:
    """Weights in proportion to ``count ** exponent``: large sources stay largest, small ones gain."""
    raw = {s: n**exponent for s, n in counts.items()}
    total = sum(raw.values())
    return {s: w / total for s, w in raw.items()}


def whole_weights(weights: dict[Hashable, float]) -> dict[Hashable, int]:
    """Whole numbers in exactly the proportions of ``weights``, which are taken as the decimals they print as."""
    exact = {s: Fraction(str(float(w))) for s, w in weights.items()}
    if any(w <= 0 for w in exact.values()):
        raise ValueError("a source with rows needs a weight above zero")
    common = lcm(*(w.denominator for w in exact.values()))
    return {s: int(w * common) for s, w in exact.items()}


def deadline_schedule(weights: dict[Hashable, int]) -> Iterator[Hashable]:
    """The source of every slot, without end."""
    total = sum(weights.values())
    shown = dict.fromkeys(weights, 0)
    waiting = [(0, i, s) for i, s in enumerate(weights)]  # by release
    ready: list[tuple[int, int, Hashable]] = []  # by deadline
    slot = 0
    while True:
        while waiting and waiting[0][0] <= slot:
            _, i, s = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(shown[s] + 1) * total // weights[s]), i, s))
        _, i, s = heapq.heappop(ready)
        yield s
        shown[s] += 1
        heapq.heappush(waiting, (shown[s] * total // weights[s], i, s))
        slot += 1


def _written_schedule(spark: SparkSession, weights: dict[int, int], needed: dict[int, int], period: int) -> tuple[DataFrame, dict[int, int]]:
    """Slots of the blocks of every source until each has shown the blocks it needs, and how many each has shown.

    A row holds the slots of ``period`` blocks in a row: __source, __turn, __slots.
    """
    shown, slots, tables = dict.fromkeys(weights, 0), {s: [] for s in weights}, []
    open_, held = len(needed), 0

    def write(full: int) -> None:
        """Write the turns of at least ``full`` blocks."""
        rows = []
        for s, own in slots.items():
            first = (shown[s] - len(own)) // period
            cuts = [own[at : at + period] for at in range(0, len(own), period)]
            rows += [(s, first + i, cut) for i, cut in enumerate(cuts) if len(cut) >= full]
            slots[s] = cuts[-1] if cuts and len(cuts[-1]) < full else []
        names = {"__source": pa.int32(), "__turn": pa.int64(), "__slots": pa.list_(pa.int64())}
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(names.values())]
        tables.append(written(spark.createDataFrame(pa.table(columns, names=list(names))), "schedule"))

    for slot, s in enumerate(deadline_schedule(weights) if open_ else ()):
        slots[s].append(slot)
        shown[s] += 1
        held += 1
        open_ -= shown[s] == needed[s]
        if not open_:
            break
        if held >= HELD + period * len(weights):
            write(period)
            held = sum(map(len, slots.values()))
    write(1)
    return reduce(DataFrame.unionByName, tables), shown


def mix_sources(
    rows: DataFrame,
    identity: list[str],
    source: str = "source",
    weights: Callable[[dict], dict] | dict = tempered,
    block_rows: int = 8,
    period: int = 10_000,
    seed: int = 17,
) -> DataFrame:
    """``rows`` as the mix shows them: their columns, ``mix_position`` (gapless from 0), ``mix_epoch`` and ``mix_length``.

    ``weights`` maps each source to its target weight, or is a function of the
    row counts that returns such a mapping.  Every row appears at least once;
    at every block boundary each source is less than one block of
    ``block_rows`` rows away from its share.  Weights must be above zero.  The
    schedule is kept in pieces of ``period`` blocks of a source.  Rows of a null source form a source of their own;
    a source missing from ``weights`` is an error.  ``identity`` names columns
    that tell rows apart; repeated rows are rows like any other, and an empty
    table gives an empty result.  Columns of ``rows`` named like the three added
    ones are replaced.  The list of sources is held on the driver, which also
    works out the schedule, one block after the other.
    """
    spark, rows = rows.sparkSession, rows.drop("mix_position", "mix_epoch", "mix_length")
    counts = {r[0]: r[1] for r in rows.groupBy(source).count().collect()}
    wanted = weights(counts) if callable(weights) else weights
    numbers = {s: i for i, s in enumerate(counts)}
    exact = {numbers[s]: w for s, w in whole_weights({s: wanted[s] for s in counts}).items()}
    # The output ends with the slot in which the last source shows its last row for the first time.
    schedule, blocks = _written_schedule(spark, exact, {numbers[s]: -(-n // block_rows) for s, n in counts.items()}, period)
    length = sum(blocks.values())
    sources = spark.createDataFrame(
        [(s, numbers[s], counts[s], blocks[numbers[s]] * block_rows) for s in counts],
        f"__name {rows.schema[source].dataType.simpleString()}, __source int, __rows bigint, __room bigint",
    )
    joined = rows.join(F.broadcast(sources), rows[source].eqNullSafe(sources["__name"]))
    ranked = random_rank(joined, "__source", identity, sum(counts.values()), seed, "__rank")
    # A source is a stream that begins again after its last row; of each, as much as the output has room for.
    shown = ranked.withColumn("mix_epoch", F.explode(F.expr("sequence(0L, (__room - 1 - __rank) div __rows)")))
    shown = shown.withColumn("__at", F.col("mix_epoch") * F.col("__rows") + F.col("__rank"))
    shown = shown.withColumn("__block", F.expr(f"__at div {block_rows}")).withColumn("__turn", F.expr(f"__block div {period}"))
    placed = shown.join(F.broadcast(schedule) if length <= SMALL else schedule, ["__source", "__turn"])
    position = F.expr(f"__slots[cast(__block % {period} as int)] * {block_rows} + __at % {block_rows}")
    return placed.select(*rows.columns, position.alias("mix_position"), "mix_epoch", F.lit(length * block_rows).cast("bigint").alias("mix_length"))


def in_mixed_order(rows: DataFrame, identity: list[str], source: str = "source", **settings) -> DataFrame:
    """``rows`` (their columns only) sorted by their place in the mix, rows of later epochs included.

    Partitions follow one another in the mix, so files written from them do too.
    """
    mixed = mix_sources(rows, identity, source, **settings)
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turn = F.expr(f"mix_position * {partitions} div mix_length").cast("int")
    return mixed.repartitionById(partitions, turn).sortWithinPartitions("mix_position").select(*rows.columns)
