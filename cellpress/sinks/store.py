"""The cell store: staged loads, published loads and the current state of a target.

A target is a catalog table of cells ``rowkey, family, qualifier, value``
partitioned by ``load_seq`` (the load's number, growing with each publish)
and ``origin`` (the delivery partition or run step that produced it).

* **Stage** writes one delivery partition's cells, totally sorted, into a
  staging folder of its own per (target, partition).  Re-staging a partition
  replaces only that folder (dynamic partition overwrite).
* **Publish** moves a staged folder to a new load folder and registers it as
  the next ``load_seq``.  New cells replace cells with the same key, family
  and qualifier; all others survive; nothing is deleted.
* **Current state** is, per cell, the value of the load with the largest
  number: one aggregation over the loads, never a per-row lookup.

Targets are named in lower case, as the catalog stores them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpress import fs
from cellpress.datasets import PARTITION_COLUMN
from cellpress.operators.cells import CELL_COLUMNS, CELL_KEY, sort_cells

# The origin recorded for a load that replaced all earlier loads of a target.
COMPACTED = "compacted"


class NothingStagedError(LookupError):
    """Publishing a (target, partition) that has no staged files."""


class TooManyFilesError(RuntimeError):
    """A staged load that needs more files than a load may bring."""


@dataclass(frozen=True)
class Load:
    seq: int
    origin: str


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CellStore:
    """Cell tables of one database, with their staging area, under one root directory."""

    def __init__(self, spark: SparkSession, root: str, database: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = fs.qualify(spark, root.rstrip("/"))
        self.database = database.lower()
        self.file_format = file_format
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_sql_text(self.root + '/catalog')}")

    # -- names and places -------------------------------------------------

    def table(self, target: str) -> str:
        return f"`{self.database}`.`{target.lower()}`"

    def table_dir(self, target: str) -> str:
        return f"{self.root}/tables/{target.lower()}"

    def stage_dir(self, target: str) -> str:
        return f"{self.root}/staging/{target.lower()}"

    def staged_paths(self, target: str) -> dict[str, str]:
        """Staging folders of a target by partition."""
        prefix = f"{PARTITION_COLUMN}="
        return {fs.unescape(name[len(prefix):]): f"{self.stage_dir(target)}/{name}"
                for name in fs.list_dirs(self.spark, self.stage_dir(target)) if name.startswith(prefix)}

    def staged_path(self, target: str, cp: str) -> str | None:
        """The staging folder of a (target, partition), if it exists."""
        return self.staged_paths(target).get(cp)

    def staged_files(self, target: str, cp: str) -> list[str]:
        path = self.staged_path(target, cp)
        return fs.list_data_files(self.spark, path) if path else []

    # -- tables ------------------------------------------------------------

    def stored_name(self, target: str) -> str:
        """The target's name as the catalog stores it."""
        return self.spark.catalog.getTable(f"{self.database}.{target.lower()}").name

    def exists(self, target: str) -> bool:
        return bool(self.spark.catalog.tableExists(f"{self.database}.{target.lower()}"))

    def create(self, target: str) -> bool:
        """Create the target if absent; an existing target and its cells are kept.

        Returns whether the table was created.  Failures are raised.
        """
        if self.exists(target):
            return False
        fs.mkdirs(self.spark, self.table_dir(target))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table(target)} "
            "(rowkey STRING, family STRING, qualifier STRING, value STRING, load_seq BIGINT, origin STRING) "
            f"USING {self.file_format} PARTITIONED BY (load_seq, origin) "
            f"LOCATION {_sql_text(self.table_dir(target))}")
        return True

    def loads(self, target: str) -> list[Load]:
        """The published loads of a target, by load number."""
        found = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.table(target)}").collect():
            parts = dict(p.split("=", 1) for p in row[0].split("/"))
            found.append(Load(int(parts["load_seq"]), fs.unescape(parts["origin"])))
        return sorted(found, key=lambda x: x.seq)

    def last_seq(self, target: str) -> int:
        loads = self.loads(target)
        return loads[-1].seq if loads else 0

    # -- staging -----------------------------------------------------------

    def stage(self, target: str, cells: DataFrame, max_cells_per_file: int | None = None,
              num_partitions: int | None = None) -> None:
        """Write cells (with a ``cp`` column) sorted into one staging folder per partition.

        A range exchange on ``(cp, rowkey)`` and a sort within each range make
        every folder's files, taken in name order, one ascending run of
        ``rowkey, family, qualifier``.  Only the partitions present in
        ``cells`` are replaced.
        """
        ordered = sort_cells(cells.select(PARTITION_COLUMN, *CELL_COLUMNS), (PARTITION_COLUMN,), num_partitions)
        writer = (ordered.write.format(self.file_format).mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COLUMN))
        if max_cells_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_cells_per_file))
        writer.save(self.stage_dir(target))

    def read_staged(self, target: str, cp: str) -> DataFrame:
        """The staged cells of a (target, partition), with file name and row position in the file."""
        path = self.staged_path(target, cp)
        if path is None:
            raise NothingStagedError(f"nothing staged for {target} partition {cp}")
        return (self.spark.read.format(self.file_format).load(path)
                .select(*CELL_COLUMNS, F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.row_index").alias("row_index")))

    def read_staging(self, target: str) -> DataFrame:
        """Every staged, not yet published cell of a target, with its partition ``cp`` as text."""
        schema = f"rowkey string, family string, qualifier string, value string, {PARTITION_COLUMN} string"
        if not self.staged_paths(target):
            return self.spark.createDataFrame([], schema).select(PARTITION_COLUMN, *CELL_COLUMNS)
        return (self.spark.read.format(self.file_format).schema(schema).load(self.stage_dir(target))
                .select(PARTITION_COLUMN, *CELL_COLUMNS))

    def read_load(self, target: str, seq: int) -> DataFrame:
        """The files of one published load, with file name and row position in the file."""
        path = f"{self.table_dir(target)}/load_seq={int(seq)}"
        return (self.spark.read.format(self.file_format).load(path)
                .select(*CELL_COLUMNS, F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.row_index").alias("row_index")))

    # -- publishing --------------------------------------------------------

    def publish(self, target: str, cp: str, max_files: int | None = None, origin: str | None = None) -> int:
        """Publish the staged folder of a (target, partition) as the next load; returns its number."""
        return self.publish_many(target, [cp], max_files, [origin or cp])[0]

    def publish_many(self, target: str, cps: list[str], max_files: int | None = None,
                     origins: list[str] | None = None) -> list[int]:
        """Publish staged partitions in the given order, numbering loads upwards.

        Every file-count limit is checked before anything is published.
        """
        if not cps:
            return []
        origins = origins or list(cps)
        staged = self.staged_paths(target)
        paths = []
        for cp in cps:
            path = staged.get(cp)
            files = fs.list_data_files(self.spark, path) if path else []
            if not files:
                raise NothingStagedError(f"nothing staged for {target} partition {cp}")
            if max_files is not None and len(files) > max_files:
                raise TooManyFilesError(
                    f"load of {target} partition {cp} needs {len(files)} files, more than {max_files} allowed")
            paths.append(path)
        if len(set(paths)) != len(paths):
            raise ValueError("a staged partition can be published once; stage it again to publish it again")
        start = self.last_seq(target) + 1
        seqs = list(range(start, start + len(cps)))
        specs = []
        for seq, path, origin in zip(seqs, paths, origins):
            dst = f"{self.table_dir(target)}/load_seq={seq}"
            fs.rename(self.spark, path, dst)
            specs.append(f"PARTITION (load_seq={seq}, origin={_sql_text(origin)}) LOCATION {_sql_text(dst)}")
        self.spark.sql(f"ALTER TABLE {self.table(target)} ADD " + " ".join(specs))
        self.spark.catalog.refreshTable(f"{self.database}.{target.lower()}")
        return seqs

    def publish_cells(self, target: str, cells: DataFrame, origin: str, max_cells_per_file: int | None = None,
                      max_files: int | None = None) -> int:
        """Stage cells under a one-off partition name and publish them as one load."""
        cp = f"{origin}-{uuid.uuid4().hex[:12]}"
        self.stage(target, cells.withColumn(PARTITION_COLUMN, F.lit(cp)), max_cells_per_file)
        return self.publish_many(target, [cp], max_files, [origin])[0]

    # -- reading -----------------------------------------------------------

    def history(self, target: str) -> DataFrame:
        """Every stored version of every cell, with the load that wrote it."""
        return self.spark.table(self.table(target)).select(*CELL_KEY, "load_seq", "value")

    def state_as_of(self, target: str, seq: int | None = None) -> DataFrame:
        """Per cell, the value of the highest load numbered at most ``seq`` (default: all)."""
        versions = self.spark.table(self.table(target))
        if seq is not None:
            versions = versions.where(F.col("load_seq") <= F.lit(int(seq)))
        return versions.groupBy(*CELL_KEY).agg(F.max_by("value", "load_seq").alias("value"))

    def current_state(self, target: str) -> DataFrame:
        return self.state_as_of(target, None)

    def current_state_of(self, targets: list[str]) -> DataFrame:
        """The current state of several targets, as ``target, rowkey, family, qualifier, value``."""
        frames = [self.current_state(t).select(F.lit(t.lower()).alias("target"), *CELL_COLUMNS)
                  for t in dict.fromkeys(targets)]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def changes(self, target: str, seq: int) -> DataFrame:
        """Cells load ``seq`` created or changed: ``rowkey, family, qualifier, old_value, new_value``.

        Only the earlier versions of the cells that load touched are merged,
        so the cost follows the load, not the whole table.
        """
        versions = self.spark.table(self.table(target))
        new = versions.where(F.col("load_seq") == F.lit(int(seq))).select(*CELL_KEY, F.col("value").alias("new_value"))
        before = (versions.where(F.col("load_seq") < F.lit(int(seq)))
                  .join(new.select(*CELL_KEY), list(CELL_KEY), "left_semi")
                  .groupBy(*CELL_KEY).agg(F.max_by("value", "load_seq").alias("old_value")))
        joined = new.join(before, list(CELL_KEY), "left")
        return (joined.where(F.col("old_value").isNull() | (F.col("old_value") != F.col("new_value")))
                .select(*CELL_KEY, "old_value", "new_value"))

    # -- maintenance -------------------------------------------------------

    def compact(self, target: str) -> int:
        """Replace all loads of a target with one load holding exactly its current state.

        The compacted load keeps the highest load number, so later publishes
        still win over it.  Old load folders stay on storage, unregistered.
        """
        loads = self.loads(target)
        if not loads:
            return 0
        seq = loads[-1].seq
        dst = f"{self.root}/compacted/{target.lower()}/load_seq={seq}-{uuid.uuid4().hex[:12]}"
        state = self.current_state(target)
        (sort_cells(state).select(*CELL_COLUMNS).write.format(self.file_format).mode("errorifexists").save(dst))
        drops = ", ".join(f"PARTITION (load_seq={x.seq}, origin={_sql_text(x.origin)})" for x in loads)
        self.spark.sql(f"ALTER TABLE {self.table(target)} DROP IF EXISTS {drops}")
        self.spark.sql(f"ALTER TABLE {self.table(target)} ADD PARTITION (load_seq={seq}, origin={_sql_text(COMPACTED)}) "
                       f"LOCATION {_sql_text(dst)}")
        self.spark.catalog.refreshTable(f"{self.database}.{target.lower()}")
        return seq
