"""Cut a corpus into contiguous shards of equal bytes.

Rows are sorted, each partition's bytes are summed, and running totals of those
sums give every row its place among all bytes. The corpus is cut where that
place passes equal targets. Only the partitions that hold a cut are looked at
row by row, and only sums of partitions reach the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpress.workspace import checkpoint_root

#: A group with over this part of a shard's bytes is placed before all others, so that cuts fall between small groups.
LARGE_GROUP = 1 / 64


def text_bytes(text_col: str = "text") -> Column:
    """UTF-8 bytes of a text and its line end; a null text has none of its own."""
    return (F.coalesce(F.octet_length(F.col(f"`{text_col}`")), F.lit(0)) + 1).cast("bigint")


def _large_groups(rows: DataFrame, shards: int) -> list[int]:
    """Groups of over ``LARGE_GROUP`` of a shard, largest first: at most ``shards / LARGE_GROUP`` by their size."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    sums = rows.groupBy("_group").agg(F.sum("size").alias("bytes"))
    return [r[0] for r in sums.where(F.col("bytes") > total / shards * LARGE_GROUP).orderBy(F.desc("bytes"), "_group").collect()]


def _cuts(placed: DataFrame, shards: int, grouped: bool) -> tuple[dict[int, int], list[int]]:
    """Rows before each partition, and the numbers of the rows that begin shards 1, 2, ..."""
    sums = sorted(placed.groupBy("_part").agg(F.count(F.lit(1)), F.sum("size")).collect())
    parts = [r[0] for r in sums]
    rows_before = dict(zip(parts, accumulate((r[1] for r in sums), initial=0)))
    bytes_before = list(accumulate((r[2] for r in sums), initial=0))
    total, rows = bytes_before[-1], sum(r[1] for r in sums)
    if not rows:
        return rows_before, [0] * (shards - 1)
    targets = [total * i / shards for i in range(1, shards)]
    at = [min(bisect_right(bytes_before, t) - 1, len(parts) - 1) for t in targets]
    inside = placed.where(F.col("_part").isin(sorted({parts[k] for k in at})))
    upto = F.sum("size").over(Window.partitionBy("_part").orderBy("_id"))
    inside = inside.withColumn("_middle", upto - F.col("size") / 2).persist()
    found = []
    for k, target in zip(at, targets):
        # The first row whose middle lies behind the target; if there is none, the next partition's first.
        row = inside.where((F.col("_part") == parts[k]) & (F.col("_middle") >= target - bytes_before[k])).agg(F.min_by(F.struct("_row", "_group"), "_id")).first()[0]
        found.append((rows_before[parts[k]] + row[0], row[1]) if row else (rows_before[parts[k]] + sums[k][1], None))
    inside.unpersist()
    if grouped:
        number = F.col("_row") + _lookup(F.col("_part"), rows_before)
        of = {r[0]: r[1:] for r in placed.where(F.col("_group").isin([g for _, g in found if g is not None])).groupBy("_group")
              .agg(F.min(number), F.max(number) + 1, F.sum("size")).collect()}
        # A cut inside a group moves to its nearer end, unless the group is larger than a shard.
        found = [(min(of[g][:2], key=lambda end: abs(end - n)) if g in of and of[g][2] <= total / shards else n, g) for n, g in found]
    return rows_before, list(accumulate((n for n, _ in found), max))


def _lookup(key: Column, values: dict[int, int]) -> Column:
    """The value of a small dictionary with keys from 0."""
    return F.get(F.lit([values.get(i, 0) for i in range(max(values, default=0) + 1)]).cast("array<bigint>"), key.cast("int"))


def balanced_shards(docs: DataFrame, shards: int = 8, text_col: str = "text", order: list[str] | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``size``, ``shard`` and ``slot`` (the row's place in its shard, from 0).

    With ``order``, shards are stretches of that order. Without it, rows are
    ordered by text, and equal texts stay in one shard unless together they
    are larger than a shard. ``keep`` should be narrow, since those columns are
    sorted and checkpointed. Null and empty texts have size 1. Fewer rows than
    shards leave some shards empty. Columns named ``size``, ``shard`` or ``slot`` are replaced.
    """
    checkpoint_root(docs.sparkSession)
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("size", "shard", "slot")]
    group = F.xxhash64(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    # The kept columns travel as one, apart from those added here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_kept"), *[F.col(f"`{c}`").alias(f"_by{i}") for i, c in enumerate(order or [])],
                       text_bytes(text_col).alias("size"), (F.lit(0).cast("bigint") if order else group).alias("_group"))
    if order:
        by = [f"_by{i}" for i in range(len(order))]
    else:
        large = _large_groups(rows, shards)
        place = F.array_position(F.lit(large).cast("array<bigint>"), F.col("_group")) if large else F.lit(0)
        rows = rows.withColumns({"_place": F.when(place == 0, len(large) + 1).otherwise(place), "_spread": F.xxhash64("_kept")})
        by = ["_place", "_group", "_spread"]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).drop(*[c for c in by if c != "_group"]).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    # monotonically_increasing_id has the partition in its upper bits and the row in the lower 33.
    placed = placed.withColumns({"_part": F.shiftright("_id", 33), "_row": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))})
    before, cuts = _cuts(placed, shards, not order)
    number = F.col("_row") + _lookup(F.col("_part"), before)
    starts = F.lit([0, *cuts]).cast("array<bigint>")
    shard = sum((F.when(F.col("_number") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    return (placed.withColumn("_number", number).withColumn("shard", shard.cast("int"))
            .select(*[F.col("_kept").getField(c).alias(c) for c in keep], "size", "shard", (F.col("_number") - F.get(starts, F.col("shard"))).alias("slot")))


def shards_of_files(docs: DataFrame, shards: int = 8, text_col: str = "text") -> DataFrame:
    """``docs``, as read from files, with ``shard`` and ``slot``, cut in the order in which the files hold them.

    Files are taken in the order of their names. No row moves: bytes are summed for
    each file, and only files with a cut are looked at row by row. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    found = docs.select(F.struct(*columns).alias("_all"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
                        text_bytes(text_col).alias("size"))
    names = sorted(r[0] for r in found.select("_file").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(names)), "_part int, _file string")
    # One row for each file.
    found = found.join(F.broadcast(files), "_file")
    before, cuts = _cuts(found.select("_part", "_row", F.col("_row").alias("_id"), "size", F.lit(0).cast("bigint").alias("_group")), shards, False)
    found = found.withColumn("_number", F.col("_row") + _lookup(F.col("_part"), before))
    shard = sum((F.when(F.col("_number") >= c, 1).otherwise(0) for c in cuts), F.lit(0)).cast("int")
    start = F.get(F.lit([0, *cuts]).cast("array<bigint>"), F.col("shard"))
    return found.withColumn("shard", shard).select("_all.*", "shard", (F.col("_number") - start).alias("slot"))


def shard_listing(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard among eight of equal bytes, and its slot there."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    docs = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return balanced_shards(docs, keep=["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
