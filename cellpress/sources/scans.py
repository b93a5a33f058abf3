"""Multi-partition scans: verbatim partition lists, skip-and-report reads and pre-load schema checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpress.datasets import DELIVERY_COLUMNS, PARTITION_COLUMN, DatasetSpec, SchemaError
from cellpress.sources.tables import TableSource, dataset_rows

LOADED = "loaded"
SKIPPED = "skipped"


class NullIdentifierError(ValueError):
    """A row of a partition about to load has a null identifier."""


def scan_partition_list(spark: SparkSession, source: TableSource, table: str, items: list[str]) -> DataFrame:
    """Rows whose ``cp`` equals a listed item, with ``list_pos``, the item's 0-based position.

    An item listed twice yields its rows twice.  The list is a small
    broadcast side (one row per item); the scan itself is pruned to the
    listed partitions.
    """
    positions = spark.createDataFrame(list(enumerate(items)), f"list_pos int, {PARTITION_COLUMN} string")
    rows = source.read_partitions(spark, table, items)
    joined = rows.join(F.broadcast(positions), PARTITION_COLUMN)
    return joined.select(*rows.columns, "list_pos")


def _requests(spark: SparkSession, specs: list[DatasetSpec], cps: list[str]) -> DataFrame:
    asked = [(s.name, cp) for s in specs for cp in dict.fromkeys(cps)]
    return spark.createDataFrame(asked, f"dataset string, {PARTITION_COLUMN} string")


def partition_counts(spark: SparkSession, source: TableSource, specs: list[DatasetSpec],
                     cps: list[str] | None) -> DataFrame:
    """``dataset, cp, rows`` for every partition with rows: one aggregation per dataset."""
    frames = []
    for spec in specs:
        df = dataset_rows(spark, source, spec, cps)
        frames.append(df.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(spec.name).alias("dataset"), PARTITION_COLUMN, "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scan_skip_missing(spark: SparkSession, source: TableSource, specs: list[DatasetSpec],
                      cps: list[str]) -> DataFrame:
    """Per (dataset, cp) asked for: ``loaded`` with its rows, or ``skipped`` with 0 rows.

    Unknown tables and missing key columns fail the whole job while the
    plan is built, before any partition is read.
    """
    counts = partition_counts(spark, source, specs, list(dict.fromkeys(cps)))
    joined = _requests(spark, specs, cps).join(counts, ["dataset", PARTITION_COLUMN], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    status = F.when(rows > 0, F.lit(LOADED)).otherwise(F.lit(SKIPPED))
    return joined.select("dataset", PARTITION_COLUMN, status.alias("status"), rows.alias("rows"))


def rows_per_partition(spark: SparkSession, source: TableSource, specs: list[DatasetSpec]) -> DataFrame:
    """``dataset, root, cp, rows`` of each dataset, read from the root its spec routes it to."""
    frames = []
    for spec in specs:
        src = source.for_spec(spec)
        df = dataset_rows(spark, source, spec)
        frames.append(df.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(spec.name).alias("dataset"), F.lit(src.root).alias("root"),
                              PARTITION_COLUMN, "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def validate_dataset_schema(spark: SparkSession, source: TableSource, specs: list[DatasetSpec],
                            cp: str) -> DataFrame:
    """Check every table before a load, failing with the table and column named.

    A key column missing from a table (exact name and case) or a null
    identifier in any row of partition ``cp`` is an error.  On success,
    returns ``table, column, type, is_key`` for every column but ``cp`` and
    ``load_time``.
    """
    by_table: dict[str, list[DatasetSpec]] = {}
    for spec in specs:
        by_table.setdefault(spec.table, []).append(spec)
    described = []
    for table, group in by_table.items():
        df = source.for_spec(group[0]).read(spark, table)
        for spec in group:
            missing = [c for c in spec.recipe.source_columns() if c not in df.columns]
            if missing:
                raise SchemaError(f"table {table}: key column {missing[0]!r} of dataset {spec.name} is missing")
        ids = list(dict.fromkeys(c for s in group for c in s.recipe.identifiers))
        nulls = (df.where(F.col(PARTITION_COLUMN) == F.lit(cp))
                 .agg(*[F.sum(F.col(f"`{c}`").isNull().cast("bigint")).alias(c) for c in ids]).first())
        for c in ids:
            if nulls[c]:
                raise NullIdentifierError(f"table {table}: {nulls[c]} rows of partition {cp} have a null {c}")
        key_cols = {c for s in group for c in s.recipe.key_columns}
        for f in df.schema.fields:
            if f.name in DELIVERY_COLUMNS:
                continue
            described.append((table, f.name, f.dataType.simpleString().lower(), f.name in key_cols))
    return spark.createDataFrame(described, "table string, column string, type string, is_key boolean")
