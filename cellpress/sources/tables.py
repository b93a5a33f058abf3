"""Source tables and partition scans.

A ``TableSource`` locates the source tables under one root directory.  Two
layouts are supported:

* ``column`` -- each table is one Parquet or ORC dataset at
  ``<root>/<table><suffix>`` whose ``cp`` column names the delivery partition.
  A partition scan is a filter on ``cp`` that Spark pushes into the file scan.
* ``directory`` -- each partition is a leaf directory
  ``<root>/<table>/cp=<cp>`` whose files may lack ``cp``; the scan reads only
  the leaves asked for and adds ``cp`` as the exact partition text.

Missing partitions are told apart from every other failure by
``PartitionMissingError``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpress import fs
from cellpress.datasets import PARTITION_COLUMN, DatasetSpec


class PartitionMissingError(LookupError):
    """A requested partition has no rows (or no directory)."""

    def __init__(self, table: str, cp: str):
        super().__init__(f"table {table} has no partition {cp}")
        self.table = table
        self.cp = cp


class TableMissingError(LookupError):
    """A source table that does not exist under the root."""


@dataclass(frozen=True)
class TableSource:
    root: str
    file_format: str = "parquet"
    layout: str = "column"
    suffix: str = ".parquet"

    def __post_init__(self) -> None:
        if self.layout not in ("column", "directory"):
            raise ValueError(f"unknown layout {self.layout!r}")

    def path(self, table: str) -> str:
        base = self.root.rstrip("/")
        return f"{base}/{table}{self.suffix}" if self.layout == "column" else f"{base}/{table}"

    def leaf(self, table: str, cp: str) -> str:
        return f"{self.path(table)}/{PARTITION_COLUMN}={cp}"

    def for_spec(self, spec: DatasetSpec) -> "TableSource":
        """The source a dataset reads: its own root when its spec names one."""
        if spec.root is None:
            return self
        return TableSource(spec.root, self.file_format, self.layout, self.suffix)

    # -- reading ---------------------------------------------------------

    def _reader(self, spark: SparkSession):
        return spark.read.format(self.file_format)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """All partitions of a table, with ``cp`` as text."""
        if self.layout == "column":
            if not fs.exists(spark, self.path(table)):
                raise TableMissingError(f"no table {table} under {self.root}")
            return self._reader(spark).load(self.path(table))
        return self.read_partitions(spark, table, self.partitions(spark, table))

    def partitions(self, spark: SparkSession, table: str) -> list[str]:
        """The partition names of a table, ascending."""
        if self.layout == "column":
            rows = self.read(spark, table).select(PARTITION_COLUMN).distinct().collect()
            return sorted(r[0] for r in rows if r[0] is not None)
        prefix = f"{PARTITION_COLUMN}="
        names = [n for n in fs.list_dirs(spark, self.path(table)) if n.startswith(prefix)]
        return sorted(fs.unescape(n[len(prefix):]) for n in names)

    def read_partitions(self, spark: SparkSession, table: str, cps: list[str]) -> DataFrame:
        """The rows of the listed partitions, ``cp`` included.

        Missing partitions contribute no rows.
        """
        wanted = list(dict.fromkeys(cps))
        if self.layout == "column":
            return self.read(spark, table).where(F.col(PARTITION_COLUMN).isin(wanted))
        leaves = [(cp, self.leaf(table, cp)) for cp in wanted]
        present = [(cp, p) for cp, p in leaves if fs.exists(spark, p)]
        if not present:
            raise PartitionMissingError(table, ",".join(wanted))
        scans = [self._leaf_scan(spark, p, cp) for cp, p in present]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)

    def _leaf_scan(self, spark: SparkSession, path: str, cp: str) -> DataFrame:
        df = self._reader(spark).load(path)
        if PARTITION_COLUMN in df.columns:
            df = df.drop(PARTITION_COLUMN)
        return df.withColumn(PARTITION_COLUMN, F.lit(cp))

    def read_partition(self, spark: SparkSession, table: str, cp: str) -> DataFrame:
        """The rows of one partition, ``cp`` included; missing partitions are not checked."""
        if self.layout == "column":
            return self.read(spark, table).where(F.col(PARTITION_COLUMN) == F.lit(cp))
        path = self.leaf(table, cp)
        if not fs.exists(spark, path):
            raise PartitionMissingError(table, cp)
        return self._leaf_scan(spark, path, cp)

    def row_counts(self, spark: SparkSession, table: str, cps: list[str]) -> DataFrame:
        """``(cp, rows)`` for each listed partition that has rows, in one aggregate."""
        try:
            df = self.read_partitions(spark, table, cps)
        except PartitionMissingError:
            schema = "cp string, rows bigint"
            return spark.createDataFrame([], schema)
        return df.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def dataset_rows(spark: SparkSession, source: TableSource, spec: DatasetSpec, cps: list[str] | None = None,
                 check: bool = True) -> DataFrame:
    """The rows of a dataset: its table's rows of the listed (default: all) partitions, narrowed by its predicate."""
    src = source.for_spec(spec)
    df = src.read(spark, spec.table) if cps is None else src.read_partitions(spark, spec.table, cps)
    if check:
        spec.check_schema(df)
    if spec.where:
        df = df.where(spec.where)
    return df


def scan_dataset_partition(spark: SparkSession, source: TableSource, spec: DatasetSpec, cp: str,
                           keep_partition_column: bool = False) -> DataFrame:
    """One partition of a dataset with the files' own columns and types.

    A partition without rows raises ``PartitionMissingError``; the check is a
    one-row probe that the partition filter prunes to the matching files.
    """
    df = source.for_spec(spec).read_partition(spark, spec.table, cp)
    spec.check_schema(df)
    if spec.where:
        df = df.where(spec.where)
    if df.isEmpty():
        raise PartitionMissingError(spec.table, cp)
    return df if keep_partition_column else df.drop(PARTITION_COLUMN)
