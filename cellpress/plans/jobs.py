"""Load jobs: delivery partitions of source tables into cell targets.

Every job follows one chain per dataset:

    rows of the asked partitions -> key -> one row per (cp, rowkey)
      -> cells -> stage, sorted, one folder per partition -> publish in order

Staging is one Spark job per dataset for all of its partitions: a hash
aggregation deduplicates (partial aggregation first, so a hot key collapses
on the map side), then one range exchange on ``(cp, rowkey)`` sorts rows and
the writer splits them into per-partition folders.  Publishing is metadata
only: each folder moves to a new load folder and is registered as the next
load number, in the order the job asks for.

Jobs return a status per (dataset, partition): ``loaded`` or ``skipped``
when the partition has no rows.  Unknown datasets and missing key columns
are errors that stop the job before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpress.datasets import LABEL_DATASETS, LABEL_TARGET, PARTITION_COLUMN, DatasetSpec, lookup
from cellpress.operators.cells import ROWKEY, cells_of_rows, dedup_by_key, project_keyed, unpivot_cells
from cellpress.functions.text import stringify
from cellpress.sinks.store import CellStore
from cellpress.sources.partitions import day_range_partitions, partition_list, previous_day_partition
from cellpress.sources.tables import TableSource, dataset_rows

LOADED = "loaded"
SKIPPED = "skipped"


@dataclass(frozen=True)
class LoadStatus:
    dataset: str
    cp: str
    status: str
    target: str
    load_seq: int | None = None
    rows: int = 0


def status_frame(spark: SparkSession, statuses: list[LoadStatus]) -> DataFrame:
    """Statuses as ``dataset, cp, status`` (one row per dataset and partition asked for)."""
    seen = {}
    for s in statuses:
        key = (s.dataset, s.cp)
        if key not in seen or s.status == LOADED:
            seen[key] = s.status
    rows = [(d, cp, st) for (d, cp), st in seen.items()]
    return spark.createDataFrame(rows, "dataset string, cp string, status string")


# -- building blocks ----------------------------------------------------------


def keyed_rows(spark: SparkSession, source: TableSource, spec: DatasetSpec, cps: list[str] | None,
               as_of: int, dedup: bool = True) -> DataFrame:
    """Keyed rows of a dataset's partitions: ``rowkey`` first, one row per (cp, rowkey) when ``dedup``."""
    keyed = project_keyed(dataset_rows(spark, source, spec, cps), spec, as_of)
    return dedup_by_key(keyed, (PARTITION_COLUMN, ROWKEY), spec.order_by) if dedup else keyed


def dataset_cells(spark: SparkSession, source: TableSource, spec: DatasetSpec, cps: list[str] | None,
                  as_of: int) -> DataFrame:
    """Cells of a dataset's partitions: ``cp, rowkey, family, qualifier, value``.

    Every column except ``cp``, ``load_time`` and ``tablename`` becomes a cell.
    """
    rows = keyed_rows(spark, source, spec, cps, as_of)
    return cells_of_rows(rows, spec, ids=(PARTITION_COLUMN, ROWKEY))


def cells_of_source_rows(rows: DataFrame, spec: DatasetSpec, as_of: int) -> DataFrame:
    """Cells of rows a caller already holds (with ``cp``): keyed, one row per (cp, rowkey), unpivoted.

    The same chain as ``dataset_cells`` for rows that do not come straight
    from a source table, such as corrected or re-derived deliveries.
    """
    keyed = dedup_by_key(project_keyed(rows, spec, as_of), (PARTITION_COLUMN, ROWKEY), spec.order_by)
    return cells_of_rows(keyed, spec, ids=(PARTITION_COLUMN, ROWKEY))


def partition_rows(spark: SparkSession, source: TableSource, spec: DatasetSpec,
                   cps: list[str] | None) -> dict[str, int]:
    """Rows per partition that has any, for the listed (default: all) partitions: one aggregate."""
    df = dataset_rows(spark, source, spec, cps)
    counts = df.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n")).collect()
    return {r[0]: int(r[1]) for r in counts if r[0] is not None}


def _stage_and_publish(store: CellStore, target: str, cells_for, order: list[str],
                       max_cells_per_file: int | None, max_files: int | None) -> dict[int, int]:
    """Stage the cells of every partition in ``order`` at once, then publish them in that order.

    ``cells_for(cps)`` builds the cells of a list of partitions.  A partition
    listed again after it was published is staged again.  Returns load
    numbers by position in ``order``.
    """
    seqs: dict[int, int] = {}
    if not order:
        return seqs
    store.stage(target, cells_for(list(dict.fromkeys(order))), max_cells_per_file)
    batch: list[tuple[int, str]] = []
    for pos, cp in enumerate(order):
        if any(cp == c for _, c in batch):
            for (p, _), seq in zip(batch, store.publish_many(target, [c for _, c in batch], max_files)):
                seqs[p] = seq
            batch = []
            store.stage(target, cells_for([cp]), max_cells_per_file)
        batch.append((pos, cp))
    for (p, _), seq in zip(batch, store.publish_many(target, [c for _, c in batch], max_files)):
        seqs[p] = seq
    return seqs


def load_dataset(spark: SparkSession, source: TableSource, store: CellStore, spec: DatasetSpec,
                 as_of: int, cps: list[str] | None = None, max_cells_per_file: int | None = None,
                 max_files: int | None = None) -> list[LoadStatus]:
    """Load a dataset's partitions into its target, one load per partition.

    ``cps`` is taken in order (repeats load again); by default every
    partition loads, ascending.  Partitions without rows are skipped.
    """
    target = spec.target_table
    store.create(target)
    present = partition_rows(spark, source, spec, cps)
    order = sorted(present) if cps is None else list(cps)
    to_load = [cp for cp in order if cp in present]
    every = cps is None

    def cells_for(wanted: list[str]) -> DataFrame:
        return dataset_cells(spark, source, spec, None if every and len(wanted) == len(present) else wanted, as_of)

    seqs = _stage_and_publish(store, target, cells_for, to_load, max_cells_per_file, max_files)
    out, k = [], 0
    for cp in order:
        if cp in present:
            out.append(LoadStatus(spec.name, cp, LOADED, target, seqs[k], present[cp]))
            k += 1
        else:
            out.append(LoadStatus(spec.name, cp, SKIPPED, target))
    return out


def load_datasets(spark: SparkSession, source: TableSource, store: CellStore, specs: list[DatasetSpec],
                  as_of: int, cps: list[str] | None = None) -> list[LoadStatus]:
    """``load_dataset`` for each spec in turn."""
    for spec in specs:
        # Resolve every source first: a missing table or key column fails before any write.
        dataset_rows(spark, source, spec, cps)
    out: list[LoadStatus] = []
    for spec in specs:
        out.extend(load_dataset(spark, source, store, spec, as_of, cps))
    return out


# -- the standard jobs ----------------------------------------------------------

# Datasets of the daily job.
DAILY_DATASETS = ("edge_groupcall_detail", "edge_groupmsg_detail", "edge_person_stay_hotel_detail",
                  "edge_person_surfing_internetbar_detail")


def specs_of(names: list[str] | tuple[str, ...]) -> list[DatasetSpec]:
    """Specs of dataset names; any unknown name fails before work starts."""
    return [lookup(n) for n in names]


def load_daily(spark: SparkSession, source: TableSource, store: CellStore, as_of: int,
               datasets: tuple[str, ...] = DAILY_DATASETS) -> list[LoadStatus]:
    """Load yesterday's partition (UTC+8 day before ``as_of``) of each daily dataset."""
    cp = previous_day_partition(as_of)
    return load_datasets(spark, source, store, specs_of(datasets), as_of, [cp])


def load_backfill(spark: SparkSession, source: TableSource, store: CellStore, datasets: list[str],
                  start: str, end: str, as_of: int, resume: bool = False) -> list[LoadStatus]:
    """Load datasets over days ``[start, end)`` (``[start]`` if ``start >= end``), oldest day first.

    With ``resume``, loads a previous run already published are not
    published again; everything after them is staged afresh.
    """
    days = day_range_partitions(start, end)
    specs = specs_of(datasets)
    if not resume:
        return load_datasets(spark, source, store, specs, as_of, days)
    return resume_loads(spark, source, store, specs, days, as_of)


def load_partitions(spark: SparkSession, source: TableSource, store: CellStore, datasets: list[str],
                    partitions: str, as_of: int) -> list[LoadStatus]:
    """Load a verbatim comma-separated partition list, in list order; the last listed wins."""
    return load_datasets(spark, source, store, specs_of(datasets), as_of, partition_list(partitions))


def resume_loads(spark: SparkSession, source: TableSource, store: CellStore, specs: list[DatasetSpec],
                 cps: list[str], as_of: int) -> list[LoadStatus]:
    """Finish a stopped run of ``load_datasets(specs, cps)``.

    Per target, the loads already published are matched against the run's
    plan in order; the rest of the plan is staged from scratch (replacing any
    partial staged files) and published in the original order.
    """
    out: list[LoadStatus] = []
    for spec in specs:
        target = spec.target_table
        store.create(target)
        done = [x.origin for x in store.loads(target)]
        present = partition_rows(spark, source, spec, cps)
        plan = [cp for cp in cps if cp in present]
        k = 0
        while k < len(plan) and k < len(done) and done[k] == plan[k]:
            k += 1
        remaining = plan[k:]
        seqs = _stage_and_publish(store, target,
                                  lambda wanted, spec=spec: dataset_cells(spark, source, spec, wanted, as_of),
                                  remaining, None, None)
        pos = 0
        for cp in cps:
            if cp not in present:
                out.append(LoadStatus(spec.name, cp, SKIPPED, target))
            else:
                idx = plan.index(cp, pos)
                pos = idx + 1
                seq = seqs.get(idx - k) if idx >= k else None
                out.append(LoadStatus(spec.name, cp, LOADED, target, seq, present[cp]))
    return out


def label_rows(spark: SparkSession, source: TableSource, specs: list[DatasetSpec], cps: list[str] | None,
               as_of: int) -> DataFrame:
    """Keyed, per-source deduplicated label rows of all sources, rendered as text and stacked by position."""
    frames = []
    for spec in specs:
        rows = keyed_rows(spark, source, spec, cps, as_of)
        frames.append(stringify(rows, [c for c in rows.columns if c not in (ROWKEY, PARTITION_COLUMN)]))
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def ready_label_partitions(spark: SparkSession, source: TableSource, specs: list[DatasetSpec],
                           cps: list[str] | None) -> tuple[list[str], dict[str, dict[str, int]]]:
    """Partitions present in every label source, ascending, and the row counts per source."""
    counts = {spec.name: partition_rows(spark, source, spec, cps) for spec in specs}
    every = set.intersection(*[set(c) for c in counts.values()]) if counts else set()
    return sorted(every), counts


def load_labels(spark: SparkSession, source: TableSource, store: CellStore, as_of: int,
                cps: list[str] | None, datasets: tuple[str, ...] = LABEL_DATASETS,
                target: str = LABEL_TARGET) -> list[LoadStatus]:
    """Load label partitions of several sources into one tag table, one load per partition.

    A partition loads only when every source has it; otherwise no source
    loads it.  By default every ready partition loads, ascending.
    """
    specs = specs_of(datasets)
    store.create(target)
    ready, counts = ready_label_partitions(spark, source, specs, cps)
    order = ready if cps is None else [cp for cp in dict.fromkeys(cps) if cp in ready]
    seqs: dict[int, int] = {}
    def cells_for(wanted: list[str]) -> DataFrame:
        rows = label_rows(spark, source, specs, wanted, as_of)
        payload = [c for c in rows.columns if c not in (ROWKEY, PARTITION_COLUMN, "load_time")]
        return unpivot_cells(rows, payload, ids=(PARTITION_COLUMN, ROWKEY))

    seqs = _stage_and_publish(store, target.lower(), cells_for, order, None, None)
    asked = sorted(set().union(*[set(c) for c in counts.values()])) if cps is None else list(dict.fromkeys(cps))
    out = []
    for spec in specs:
        for cp in asked:
            if cp in order:
                out.append(LoadStatus(spec.name, cp, LOADED, target.lower(), seqs[order.index(cp)],
                                      counts[spec.name].get(cp, 0)))
            else:
                out.append(LoadStatus(spec.name, cp, SKIPPED, target.lower()))
    return out


def load_full_history(spark: SparkSession, source: TableSource, store: CellStore, as_of: int,
                      datasets: list[str] | None = None) -> list[LoadStatus]:
    """Initial load: every non-label dataset over all its partitions, then all ready label partitions."""
    from cellpress.datasets import STANDARD_DATASETS

    names = datasets or [n for n in STANDARD_DATASETS if n not in LABEL_DATASETS]
    out = load_datasets(spark, source, store, specs_of(names), as_of, None)
    out.extend(load_labels(spark, source, store, as_of, None))
    return out


def rerun_partition(spark: SparkSession, source: TableSource, store: CellStore, spec: DatasetSpec,
                    cp: str, as_of: int) -> list[LoadStatus]:
    """Re-stage one partition (only its staging folder is replaced) and publish it as the newest load."""
    return load_dataset(spark, source, store, spec, as_of, [cp])


def targets_of(statuses: list[LoadStatus]) -> list[str]:
    return list(dict.fromkeys(s.target for s in statuses))
