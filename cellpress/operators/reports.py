"""Reports that size, check and plan loads.

Each report is one or two aggregations per source table.  Where a report
ranks or accumulates (top identifiers, split points), the heavy work is
pre-aggregated before any shuffle and only bounded per-group or
per-partition rows ever meet in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpress.datasets import PARTITION_COLUMN, DatasetSpec
from cellpress.functions import keys
from cellpress.functions.text import cell_text, column
from cellpress.operators.cells import ROWKEY, dedup_by_key, project_keyed
from cellpress.sources.tables import TableSource, dataset_rows

# Epoch seconds accepted as an event time (ten-digit seconds).
EVENT_TIME_MIN, EVENT_TIME_MAX = 1_000_000_000, 9_999_999_999

# Seconds between UTC and the local day that names partitions (UTC+8).
LOCAL_OFFSET_SECONDS = 8 * 3600

# White space that counts as padding: every character Unicode treats as space.
WHITE_SPACE = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def load_metrics(spark: SparkSession, source: TableSource, specs: list[DatasetSpec], as_of: int) -> DataFrame:
    """Per (dataset, cp): input rows, distinct keys, cells, empty cells and fallback keys.

    One aggregation per dataset deduplicates and counts input rows at once;
    a second, over one row per key, sums the rest.
    """
    fallback = str(keys.fallback_time(as_of))
    frames = []
    for spec in specs:
        keyed = project_keyed(dataset_rows(spark, source, spec), spec, as_of)
        rows = dedup_by_key(keyed, (PARTITION_COLUMN, ROWKEY), spec.order_by, count_as="_n")
        payload = spec.cell_columns([c for c in keyed.columns if c != ROWKEY])
        types = {f.name: f.dataType for f in rows.schema.fields}
        empties = reduce(lambda a, b: a + b,
                         [(cell_text(column(c), types[c]) == F.lit("")).cast("bigint") for c in payload])
        is_fallback = (F.col(ROWKEY).endswith("_" + fallback) if spec.is_interval else F.lit(False)).cast("bigint")
        frames.append(rows.groupBy(PARTITION_COLUMN).agg(
            F.sum("_n").alias("input_rows"),
            F.count(F.lit(1)).alias("keys"),
            (F.count(F.lit(1)) * F.lit(len(payload))).alias("cells"),
            F.sum(empties).alias("empty_cells"),
            F.sum(is_fallback).alias("fallback_keys"),
        ).select(F.lit(spec.name).alias("dataset"), PARTITION_COLUMN, "input_rows", "keys", "cells",
                 "empty_cells", "fallback_keys"))
    return _union(frames)


def approx_distinct_keys(spark: SparkSession, source: TableSource, specs: list[DatasetSpec], as_of: int,
                         rsd: float = 0.01) -> DataFrame:
    """Per (dataset, cp): an HyperLogLog++ estimate of the distinct row keys, from mergeable sketches."""
    frames = []
    for spec in specs:
        keyed = project_keyed(dataset_rows(spark, source, spec), spec, as_of)
        frames.append(keyed.groupBy(PARTITION_COLUMN)
                      .agg(F.approx_count_distinct(ROWKEY, rsd).cast("double").alias("keys_approx"))
                      .select(F.lit(spec.name).alias("dataset"), PARTITION_COLUMN, "keys_approx"))
    return _union(frames)


def key_collision_report(spark: SparkSession, source: TableSource, specs: list[DatasetSpec],
                         as_of: int) -> DataFrame:
    """Row keys of one (dataset, cp) shared by at least two differing rows.

    Rows differ when any cell column differs (null equals null).  Exact
    repeats collapse in a first aggregation, so each key's second-stage
    group holds one row per distinct variant.
    """
    frames = []
    for spec in specs:
        keyed = project_keyed(dataset_rows(spark, source, spec), spec, as_of)
        payload = spec.cell_columns([c for c in keyed.columns if c != ROWKEY])
        variants = keyed.groupBy(PARTITION_COLUMN, ROWKEY, *[column(c) for c in payload]).agg(
            F.count(F.lit(1)).alias("_n"))
        per_key = variants.groupBy(PARTITION_COLUMN, ROWKEY).agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        frames.append(per_key.where(F.col("distinct_rows") >= 2)
                      .select(F.lit(spec.name).alias("dataset"), PARTITION_COLUMN, ROWKEY, "rows", "distinct_rows"))
    return _union(frames)


def fallback_time_report(spark: SparkSession, source: TableSource, specs: list[DatasetSpec],
                         as_of: int) -> DataFrame:
    """Per interval (dataset, cp): rows, rows whose key time is null, rows that fell back to the far future."""
    fallback = str(keys.fallback_time(as_of))
    frames = []
    for spec in specs:
        if not spec.is_interval:
            continue
        t = spec.recipe.period(as_of)
        df = dataset_rows(spark, source, spec)
        frames.append(df.groupBy(PARTITION_COLUMN).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(t.isNull().cast("bigint")).alias("null_time_rows"),
            F.sum((F.coalesce(t, F.lit("")) == F.lit(fallback)).cast("bigint")).alias("fallback_rows"),
        ).select(F.lit(spec.name).alias("dataset"), PARTITION_COLUMN, "rows", "null_time_rows", "fallback_rows"))
    return _union(frames)


def identifier_columns(specs: list[DatasetSpec]) -> dict[str, list[str]]:
    """Identifier columns of each source table, in recipe order."""
    out: dict[str, list[str]] = {}
    for spec in specs:
        cols = out.setdefault(spec.table, [])
        cols.extend(c for c in spec.recipe.identifiers if c not in cols)
    return out


def identifier_quality_report(spark: SparkSession, source: TableSource, specs: list[DatasetSpec]) -> DataFrame:
    """Per (table, identifier column): rows, nulls, empty, padded and lower-case identifiers.

    One scan and one aggregation per table; nothing is corrected.
    """
    frames = []
    for table, cols in identifier_columns(specs).items():
        df = source.read(spark, table)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(cols):
            v = column(c)
            aggs += [
                F.sum(v.isNull().cast("bigint")).alias(f"n{i}"),
                F.sum((v == F.lit("")).cast("bigint")).alias(f"e{i}"),
                F.sum(((v != F.lit("")) & v.rlike(f"\\A{WHITE_SPACE}|{WHITE_SPACE}\\z")).cast("bigint")).alias(f"p{i}"),
                F.sum((v != F.upper(v)).cast("bigint")).alias(f"l{i}"),
            ]
        wide = df.agg(*aggs)
        for i, c in enumerate(cols):
            frames.append(wide.select(F.lit(table).alias("table"), F.lit(c).alias("column"), "rows",
                                      F.coalesce(F.col(f"n{i}"), F.lit(0)).alias("nulls"),
                                      F.coalesce(F.col(f"e{i}"), F.lit(0)).alias("empty"),
                                      F.coalesce(F.col(f"p{i}"), F.lit(0)).alias("padded"),
                                      F.coalesce(F.col(f"l{i}"), F.lit(0)).alias("lower_case")))
    return _union(frames)


def top_identifiers(spark: SparkSession, source: TableSource, specs: list[DatasetSpec], k: int = 10) -> DataFrame:
    """The ``k`` most frequent exact values of each identifier column, ties by value ascending.

    Counting is a map-side combined aggregation; the ranking filter lets
    Spark keep only the top ``k`` per group on each map task before the
    shuffle, so a column with many values never lands whole in one task.
    """
    frames = []
    for table, cols in identifier_columns(specs).items():
        df = source.read(spark, table).select(*[column(c) for c in cols])
        if len(cols) == 1:
            long = df.select(F.lit(cols[0]).alias("column"), column(cols[0]).alias("identifier"))
        else:
            long = df.unpivot([], [column(c) for c in cols], "column", "identifier")
        frames.append(long.where(F.col("identifier").isNotNull())
                      .groupBy("column", "identifier").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(table).alias("table"), "column", "identifier", "rows"))
    counts = _union(frames)
    w = Window.partitionBy("table", "column").orderBy(F.col("rows").desc(), F.col("identifier").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("table", "column", F.col("rank").cast("int").alias("rank"), "identifier", "rows")


def late_rows_report(spark: SparkSession, source: TableSource, specs: list[DatasetSpec]) -> DataFrame:
    """Rows per (dataset, cp, lag_days): how many days a partition lies after the local day of its events.

    The event time is the start time if it is a ten-digit epoch second, else
    the end time if it is; rows with neither are left out.
    """
    frames = []
    for spec in specs:
        if not spec.is_interval:
            continue
        start, end = (column(c) for c in spec.recipe.columns[2:4])

        def ok(c):
            return c.between(F.lit(EVENT_TIME_MIN), F.lit(EVENT_TIME_MAX))

        event = F.when(ok(start), start).when(ok(end), end)
        event_day = F.floor((event + F.lit(LOCAL_OFFSET_SECONDS)) / F.lit(86400)).cast("int")
        cp_day = F.unix_date(F.to_date(F.substring(PARTITION_COLUMN, 1, 8), "yyyyMMdd"))
        df = dataset_rows(spark, source, spec).where(event.isNotNull())
        frames.append(df.groupBy(PARTITION_COLUMN, (cp_day - event_day).cast("int").alias("lag_days"))
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(spec.name).alias("dataset"), PARTITION_COLUMN, "lag_days", "rows"))
    return _union(frames)


def new_partitions_since(spark: SparkSession, source: TableSource, tables: list[str], watermark: str) -> DataFrame:
    """Per (table, cp) with rows loaded after ``watermark``: their count and first arrival.

    ``watermark`` is ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone.
    """
    instant = dt.datetime.fromisoformat(watermark).replace(tzinfo=dt.timezone.utc).timestamp()
    w = F.timestamp_micros(F.lit(int(round(instant * 1_000_000))))
    frames = []
    for table in tables:
        df = source.read(spark, table).where(F.col("load_time") > w)
        frames.append(df.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"),
                                                      F.min("load_time").alias("first_arrival"))
                      .select(F.lit(table).alias("dataset"), PARTITION_COLUMN, "rows", "first_arrival"))
    return _union(frames)


def label_partitions_ready(spark: SparkSession, source: TableSource, specs: list[DatasetSpec]) -> DataFrame:
    """Per cp of any label source: rows in each source and whether all have the partition."""
    counts = []
    for spec in specs:
        df = dataset_rows(spark, source, spec)
        counts.append(df.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n"))
                      .select(PARTITION_COLUMN, F.lit(spec.recipe.type_word).alias("source"), "n"))
    words = [s.recipe.type_word for s in specs]
    wide = _union(counts).groupBy(PARTITION_COLUMN).pivot("source", words).agg(F.sum("n"))
    filled = [F.coalesce(F.col(w), F.lit(0)).cast("bigint").alias(f"{w}_rows") for w in words]
    out = wide.select(PARTITION_COLUMN, *filled)
    ready = reduce(lambda a, b: a & b, [F.col(f"{w}_rows") > 0 for w in words])
    return out.withColumn("ready", ready)


def approx_split_points(cells: DataFrame, n: int) -> DataFrame:
    """``n - 1`` row keys that start ranges holding about equal numbers of cells.

    Cells are counted per row key, keys range-partitioned and sorted, and a
    prefix sum of cells is formed from per-partition totals (one row per
    partition) plus a running sum inside each partition.  Key ``j`` starts
    range ``r`` when the ``floor(r * total / n)``-th cell belongs to it, so
    each range holds about ``total / n`` cells; a key's cells never split.
    Requires the session's checkpoint folder.
    """
    from cellpress.operators.positions import rank_sorted

    per_key = cells.groupBy(ROWKEY).agg(F.count(F.lit(1)).alias("w"))
    ranked = rank_sorted(per_key, [ROWKEY], name="_i")
    # Positions in key order, then a running sum of cells inside each range
    # of positions handled by one task.
    part = F.floor(F.col("_i") / F.lit(1 << 20))
    w_in = Window.partitionBy(part).orderBy("_i").rowsBetween(Window.unboundedPreceding, -1)
    local = ranked.withColumn("_blk", part).withColumn("_before", F.coalesce(F.sum("w").over(w_in), F.lit(0)))
    totals = [(int(r[0]), int(r[1])) for r in local.groupBy("_blk").agg(F.sum("w")).collect()]
    total = sum(t for _, t in totals)
    if total == 0:
        return cells.sparkSession.createDataFrame([], "range_no int, lower_bound string")
    running, offsets = 0, []
    for blk, t in sorted(totals):
        offsets.append((blk, running))
        running += t
    off = cells.sparkSession.createDataFrame(offsets, "_blk bigint, _off bigint")
    c = local.join(F.broadcast(off), "_blk").withColumn("_c", F.col("_off") + F.col("_before"))
    e = F.col("_c") + F.col("w")
    lo = F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("_c") * F.lit(n) / F.lit(total)).cast("bigint"))
    hi = F.least(F.lit(n - 1).cast("bigint"), (F.ceil(e * F.lit(n) / F.lit(total)) - F.lit(1)).cast("bigint"))
    starts = c.where((lo <= hi) & (F.col("_c") > 0)).select(ROWKEY, lo.alias("lo"))
    return starts.select(F.col("lo").cast("int").alias("range_no"), F.col(ROWKEY).alias("lower_bound"))
