"""Global positions of sorted rows, computed without funnelling rows through one task.

``rank_sorted`` range-partitions and sorts, cuts the lineage with a reliable
checkpoint (so the counted partitions are exactly the ranked ones), counts
rows per partition -- one small row per partition -- and adds each row's
offset inside its partition to the running total of the partitions before
it.  ``file_positions`` does the same for files already written in order,
using each file's row index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpress.functions.text import column
from cellpress.workspace import checkpoint_root

# monotonically_increasing_id keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def _offsets(df: DataFrame, part: str, counts: list[tuple]) -> DataFrame:
    running, rows = 0, []
    for key, n in sorted(counts):
        rows.append((key, running))
        running += n
    schema = f"{part} {'bigint' if isinstance(counts[0][0], int) else 'string'}, _offset bigint"
    return df.sparkSession.createDataFrame(rows, schema)


def rank_sorted(df: DataFrame, order: list[str], num_partitions: int | None = None, name: str = "pos") -> DataFrame:
    """``df`` with ``name``: the 0-based position of each row in ascending ``order``.

    Ties keep an arbitrary but fixed order.  Requires the session's
    checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    by = [column(c) for c in order]
    ranged = df.repartitionByRange(num_partitions, *by) if num_partitions else df.repartitionByRange(*by)
    ordered = ranged.sortWithinPartitions(*by).withColumn("_mid", F.monotonically_increasing_id())
    fixed = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    counts = [(int(r[0]), int(r[1])) for r in
              fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1))).collect()]
    if not counts:
        return fixed.drop("_mid").withColumn(name, F.lit(None).cast("bigint"))
    offsets = _offsets(fixed, "_part", counts)
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    # One row per partition: its size is bounded by the partition count.
    joined = fixed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.select(*[column(c) for c in df.columns], (F.col("_offset") + local).alias(name))


def file_positions(df: DataFrame, file_col: str = "file_name", index_col: str = "row_index",
                   name: str = "pos") -> DataFrame:
    """Positions of rows across files taken in name order and rows in file order."""
    counts = [(r[0], int(r[1])) for r in df.groupBy(column(file_col)).agg(F.count(F.lit(1))).collect()]
    if not counts:
        return df.withColumn(name, F.lit(None).cast("bigint"))
    offsets = _offsets(df, file_col, counts)
    # One row per file: bounded by the files a load may bring.
    joined = df.join(F.broadcast(offsets), file_col)
    return joined.withColumn(name, F.col("_offset") + column(index_col)).drop("_offset")


def file_summary(df: DataFrame, file_col: str = "file_name", index_col: str = "row_index") -> DataFrame:
    """Per file in name order: ``file_pos, cells, first_rowkey, last_rowkey``."""
    per_file = df.groupBy(column(file_col)).agg(
        F.count(F.lit(1)).alias("cells"),
        F.min_by("rowkey", column(index_col)).alias("first_rowkey"),
        F.max_by("rowkey", column(index_col)).alias("last_rowkey"),
    )
    names = sorted(r[0] for r in per_file.select(file_col).collect())
    order = df.sparkSession.createDataFrame(list(enumerate(names)), f"file_pos int, {file_col} string")
    return (per_file.join(F.broadcast(order), file_col)
            .select("file_pos", F.col("cells").cast("bigint").alias("cells"), "first_rowkey", "last_rowkey"))
