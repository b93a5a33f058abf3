"""Interleave sources so that every stretch of the mixture keeps to target weights.

Each source is cut into blocks of equal size. Block j of a source with weight w is released at
turn floor(j / w) and due before turn ceil((j + 1) / w). Of the released blocks, the one that is due first
gets the next turn. Weights add up to one, so no turn is idle and no block is late. Hence at any
position a source is less than one block ahead of its weight or behind it.

The mixture has at most ``BLOCKS`` turns, about, however many rows there are, so the schedule is
made on the driver and then joined to the rows. Small mixtures have blocks of one row. Sources whose
whole share is less than a block take turns as one. They can't be off by a block in any order, but their last
block may be shorter, which moves the others by less than a block more.

No row is left out. The mixture ends when every source has been used up once;
by then sources with a higher weight than their size have begun again, so
their rows come more than once, each time with the next ``epoch``.
"""

from __future__ import annotations

import heapq
from math import ceil, isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: All weights together, in whole numbers. A source's weight is off by less than a row in 10**18.
WHOLE = 1 << 60

#: Without targets, a source weighs its number of rows to this power: less than 1 lifts small sources.
EXPONENT = 0.8

#: Turns of a mixture, about.
BLOCKS = 200_000

#: Rows that are numbered together.
BUCKET_ROWS = 1000

#: Buckets of a source that are added up together.
STRETCH_BUCKETS = 10_000

#: Up to so many times, a row is repeated by one task.
WHOLE_REPEATS = 1000

#: Up to so many sources, what is known of each is broadcast: one row each.
BROADCAST_SOURCES = 10_000


def whole_weights(weights: list[float]) -> list[int]:
    """Weights in whole numbers that add up to ``WHOLE``."""
    if not all(w > 0 for w in weights):
        raise ValueError("weights must be positive")
    total = sum(weights)
    whole = [max(1, round(w / total * WHOLE)) for w in weights]
    if whole:
        whole[whole.index(max(whole))] += WHOLE - sum(whole)
    return whole


def schedule(weights: list[int], blocks: list[int]) -> list[list[int]]:
    """The turns of each source, until each has had as many as it has ``blocks``. ``weights`` add up to ``WHOLE``."""
    turns: list[list[int]] = [[] for _ in weights]
    waiting, due, left, turn = [(0, i) for i in range(len(weights))], [], len(weights), 0
    while left:
        while waiting and waiting[0][0] <= turn:
            _, i = heapq.heappop(waiting)
            heapq.heappush(due, (-(-(len(turns[i]) + 1) * WHOLE // weights[i]), i))
        _, i = heapq.heappop(due)
        turns[i].append(turn)
        heapq.heappush(waiting, (len(turns[i]) * WHOLE // weights[i], i))
        left -= len(turns[i]) == blocks[i]
        turn += 1
    return turns


def plan_mixture(counts: list[int], weights: list[int], blocks: int = BLOCKS) -> tuple[int, list[tuple[int, int, int]], list[list[int]]]:
    """The rows of a block; for each source its stream, the row of that stream at which it begins and its share of rows; and where
    the blocks of each stream begin in the mixture.
    """
    total = max((-(-n * WHOLE // w) for n, w in zip(counts, weights)), default=0)
    size = -(-total // blocks) or 1
    share = [max(n, w * total // WHOLE) for n, w in zip(counts, weights)]
    small = [i for i, rows in enumerate(share) if rows < size]
    streams = [i for i in range(len(counts)) if share[i] >= size]
    places, at = [(0, 0, 0)] * len(counts), 0
    for i in small:
        places[i] = (len(streams), at, share[i])
        at += share[i]
    needed, heavy = [-(-counts[i] // size) for i in streams], [weights[i] for i in streams]
    if small and at < size:
        # Together less than a block: they end the mixture, and the others take all turns before.
        heavy = whole_weights(heavy)
    elif small:
        needed.append(-(-at // size))
        heavy.append(sum(weights[i] for i in small))
    turns = schedule(heavy, needed)
    if small and at < size:
        turns.append([sum(map(len, turns))])
    for stream, i in enumerate(streams):
        places[i] = (stream, 0, len(turns[stream]) * size)
    if small:
        # The last block of the small sources may be shorter, and what comes after it moves up. Further ones aren't needed.
        turns[-1] = turns[-1][:-(-at // size)]
    begin, lengths = {}, {t: size for of in turns for t in of}
    if small and at % size:
        lengths[turns[-1][-1]] = at % size
    position = 0
    for t in sorted(lengths):
        begin[t] = position
        position += lengths[t]
    return size, places, [[begin[t] for t in of] for of in turns]


def _numbered(rows: DataFrame, sources: DataFrame, buckets: int) -> DataFrame:
    """``rows`` with what ``sources`` know of theirs, a number ``_n`` within its source from 0, and ``_part`` for each part of its repeats.

    Rows are numbered within buckets of their hash, and buckets are added up within
    stretches and then those, so that no source is ordered in one task.
    """
    docs = rows.withColumn("_row", F.xxhash64("_all"))
    docs = docs.withColumns({"_known": F.col("_source").isNotNull(), "_name": F.coalesce("_source", F.lit("")), "_bucket": F.pmod("_row", F.lit(buckets))})
    key = ["_known", "_name", "_bucket"]
    sizes = docs.groupBy(*key).agg(F.count(F.lit(1)).alias("_size"))
    before = lambda size, by, *within: F.coalesce(F.sum(size).over(
        Window.partitionBy("_known", "_name", *within).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretch = ["_known", "_name", "_stretch"]
    sizes = sizes.withColumn("_stretch", F.floor(F.col("_bucket") / STRETCH_BUCKETS))
    stretches = sizes.groupBy(*stretch).agg(F.sum("_size").alias("_all_sizes")).select(*stretch, before("_all_sizes", "_stretch").alias("_ahead"))
    starts = (sizes.withColumn("_start", before("_size", "_bucket", "_stretch")).join(stretches, stretch)
              .select(*key, (F.col("_start") + F.col("_ahead")).alias("_start")))
    # A row that comes very often does so in several tasks.
    docs = docs.join(sources, ["_known", "_name"]).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    within = docs.withColumn("_at", F.row_number().over(Window.partitionBy(*key, "_part").orderBy("_row")))
    return within.join(starts, key).withColumn("_n", F.col("_start") + F.col("_at") - 1)


def _mixed(docs: DataFrame, weights: dict[str, float] | None = None, source_col: str = "source",
           exponent: float = EXPONENT, blocks: int = BLOCKS) -> DataFrame:
    """``_all, epoch, position``: the rows of ``docs`` as structs, apart from any column added here."""
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("_all"), F.col(f"`{source_col}`").cast("string").alias("_source"))
    counts = {r[0]: r[1] for r in rows.groupBy("_source").count().collect()}
    names, total = sorted(counts, key=lambda s: (s is not None, s)), sum(counts.values())
    free = [s for s in names if s not in (weights or {})]
    part, scale = sum(counts[s] for s in free) / max(total, 1), sum(counts[s] ** exponent for s in free)
    targets = sum(w for s, w in (weights or {}).items() if s in counts)
    weigh = lambda s: part * counts[s] ** exponent / scale if s in free else (1 - part) * weights[s] / targets
    size, places, begins = plan_mixture([counts[s] for s in names], whole_weights([weigh(s) for s in names]), blocks)

    # Many repeats are made in parts, so that no row holds an array of all of them.
    parts = [isqrt(share // counts[s]) if share > WHOLE_REPEATS * counts[s] else 1 for s, (_, _, share) in zip(names, places)]
    sources = spark.createDataFrame([(s is not None, s or "", counts[s], *place, p) for s, place, p in zip(names, places, parts)],
                                    "_known boolean, _name string, _rows bigint, _stream int, _first bigint, _share bigint, _parts bigint")
    if len(names) <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    # A row for each turn, see BLOCKS.
    turns = spark.createDataFrame(list(enumerate(begins)), "_stream int, _begins array<bigint>").select("_stream", F.posexplode("_begins").alias("_block", "_begin"))
    epochs = F.ceil(F.col("_share") / F.col("_rows"))
    within = F.ceil(epochs / F.col("_parts"))
    epoch = F.explode(F.sequence(F.col("_part") * within, F.least((F.col("_part") + 1) * within, epochs) - 1))
    placed = (_numbered(rows, sources, ceil(total / BUCKET_ROWS) or 1).where(F.col("_part") * within < epochs)
              .select("_all", "_stream", "_first", "_share", "_n", "_rows", epoch.alias("epoch"))
              .withColumn("_n", F.col("epoch") * F.col("_rows") + F.col("_n")).where("_n < _share").withColumn("_n", F.col("_first") + F.col("_n"))
              .withColumn("_block", F.expr(f"cast(_n div {size} as int)")))
    return placed.join(F.broadcast(turns), ["_stream", "_block"]).select("_all", F.col("epoch").cast("int").alias("epoch"), (F.col("_begin") + F.col("_n") % size).alias("position"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, source_col: str = "source",
                exponent: float = EXPONENT, blocks: int = BLOCKS) -> DataFrame:
    """``docs`` with ``epoch`` and ``position`` (both from 0), the place of each row in the mixture.

    ``weights`` maps sources to positive targets. Where it is missing, or has
    no entry for a source, the source's number of rows to the power
    ``exponent`` sets its weight within the sources that have no target; all
    of those together keep their share of the rows. The mixture has about as many turns as ``blocks``. Null is a source of its own.
    Equal rows are rows of their own. Nested maps can't be hashed and aren't
    supported. Columns named ``epoch`` or ``position`` are replaced. An empty
    table gives an empty mixture.
    """
    kept = [F.col("_all").getField(c).alias(c) for c in docs.columns if c.lower() not in ("epoch", "position")]
    return _mixed(docs, weights, source_col, exponent, blocks).select(*kept, "epoch", "position")


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: the rows of ``docs``, repeated by epoch, written in the order of their positions."""
    return _mixed(docs, **options).repartitionByRange("position").sortWithinPartitions("position").select("_all.*")


def mixture_order(spark: SparkSession, root: str) -> DataFrame:
    """Each document's places in a mixture that lifts small sources: its source, epoch and position."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source"))
