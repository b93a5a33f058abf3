"""Runs of the cell-store operations: staging, publishing, reading back, history and maintenance.

Each function takes ``(spark, root)`` with ``root`` holding the source tables,
builds the target it needs in a fresh store and returns what the operation
gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellpress.datasets import LABEL_TARGET, lookup
from cellpress.functions.keys import key_prefix
from cellpress.operators.positions import file_positions, file_summary
from cellpress.plans import jobs
from cellpress.plans.runs import RUN_AS_OF
from cellpress.sinks import reads
from cellpress.sinks.store import CellStore
from cellpress.sources.partitions import day_range_partitions
from cellpress.sources.tables import TableSource
from cellpress.workspace import new_store

RUN_PARTITION = "2024040100"

# The seven internet bar partitions of the multi-load target: 1 to 7 March 2024.
WEEK_START, WEEK_END = "20240301", "20240308"

NETBAR = "edge_person_surfing_internetbar_detail"


def _week_of_netbar_loads(spark: SparkSession, root: str) -> CellStore:
    store = new_store(spark, "netbar")
    jobs.load_dataset(spark, TableSource(root), store, lookup(NETBAR), RUN_AS_OF,
                      day_range_partitions(WEEK_START, WEEK_END))
    return store


def table_current_state(spark: SparkSession, root: str) -> DataFrame:
    """The current state of a target holding seven daily loads."""
    return _week_of_netbar_loads(spark, root).current_state_of([NETBAR])


def table_state_as_of_load(spark: SparkSession, root: str) -> DataFrame:
    """The same target as it stood after its third load."""
    return _week_of_netbar_loads(spark, root).state_as_of(NETBAR, 3).select("rowkey", "family", "qualifier", "value")


def cell_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stored version of every cell of the seven-load target, with its load number."""
    return _week_of_netbar_loads(spark, root).history(NETBAR)


def compact_target(spark: SparkSession, root: str) -> DataFrame:
    """The seven-load target rewritten as one load of its current state, read back."""
    store = _week_of_netbar_loads(spark, root)
    store.compact(NETBAR)
    return store.current_state_of([NETBAR])


PHOTOS = "vertex_person_photo"
PHOTO_MONTH = ("20240301", "20240401")


def load_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cells the 1 April photo load created or changed after the March loads: old and new values."""
    store = new_store(spark, "photos")
    source = TableSource(root)
    jobs.load_dataset(spark, source, store, lookup(PHOTOS), RUN_AS_OF, day_range_partitions(*PHOTO_MONTH))
    statuses = jobs.load_dataset(spark, source, store, lookup(PHOTOS), RUN_AS_OF, [RUN_PARTITION])
    seq = statuses[0].load_seq
    if seq is None:
        return spark.createDataFrame([], "rowkey string, family string, qualifier string, old_value string, "
                                         "new_value string")
    return store.changes(PHOTOS, seq)


HOTEL = "edge_person_stay_hotel_detail"


def pivot_current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The loaded hotel stays read back as wide rows: one text column per qualifier."""
    store = new_store(spark, "hotel")
    source = TableSource(root)
    spec = lookup(HOTEL)
    jobs.load_dataset(spark, source, store, spec, RUN_AS_OF)
    columns = spec.cell_columns(source.read(spark, spec.table).columns)
    return reads.pivot_rows(store.current_state(HOTEL), columns)


CALLS = "edge_groupcall_detail"


def prefix_scan_identifier(spark: SparkSession, root: str) -> DataFrame:
    """All current call cells whose key starts with the most frequent caller."""
    store = new_store(spark, "calls")
    source = TableSource(root)
    jobs.load_dataset(spark, source, store, lookup(CALLS), RUN_AS_OF)
    caller = reads.most_frequent(source.read(spark, "call_record"), "start_phone")
    return reads.prefix_scan(store.current_state_of([CALLS]), key_prefix(caller))


def node_tag_lookup(spark: SparkSession, root: str) -> DataFrame:
    """All current tag cells of the most frequent phone label node, across entity types."""
    store = new_store(spark, "tags")
    source = TableSource(root)
    jobs.load_labels(spark, source, store, RUN_AS_OF, None)
    node = reads.most_frequent(source.read(spark, "phone_labels"), "nodenum")
    return reads.prefix_scan(store.current_state(LABEL_TARGET), key_prefix(node))


def sink_sorted_stage(spark: SparkSession, root: str) -> DataFrame:
    """One call partition's cells staged sorted, read back with their position across files."""
    store = new_store(spark, "stage")
    cells = jobs.dataset_cells(spark, TableSource(root), lookup(CALLS), [RUN_PARTITION], RUN_AS_OF)
    store.create(CALLS)
    store.stage(CALLS, cells)
    staged = store.read_staged(CALLS, RUN_PARTITION)
    return file_positions(staged).select("pos", "rowkey", "family", "qualifier", "value")


# Cells per file and files per load of the bounded write.
CELLS_PER_FILE, FILES_PER_LOAD = 1000, 3200


def sink_bounded_files(spark: SparkSession, root: str) -> DataFrame:
    """One call partition staged with at most 1000 cells per file, then published if within 3200 files."""
    store = new_store(spark, "bounded")
    cells = jobs.dataset_cells(spark, TableSource(root), lookup(CALLS), [RUN_PARTITION], RUN_AS_OF)
    store.create(CALLS)
    store.stage(CALLS, cells, max_cells_per_file=CELLS_PER_FILE)
    seq = store.publish(CALLS, RUN_PARTITION, max_files=FILES_PER_LOAD)
    return file_summary(store.read_load(CALLS, seq))


def sink_create_table(spark: SparkSession, root: str) -> DataFrame:
    """Create a target, publish one call partition, then create it again under two spellings."""
    store = new_store(spark, "create")
    source = TableSource(root)
    out = []
    created = store.create(CALLS)
    out.append((1, store.stored_name(CALLS), created, store.current_state(CALLS).count()))
    jobs.load_dataset(spark, source, store, lookup(CALLS), RUN_AS_OF, [RUN_PARTITION])
    created = store.create(CALLS)
    out.append((2, store.stored_name(CALLS), created, store.current_state(CALLS).count()))
    created = store.create(CALLS.upper())
    out.append((3, store.stored_name(CALLS.upper()), created, store.current_state(CALLS.upper()).count()))
    return spark.createDataFrame(out, "call int, target string, created boolean, cells bigint")


RERUN_PARTITION = "2024032000"


def rerun_partition(spark: SparkSession, root: str) -> DataFrame:
    """Hotel stays loaded ascending, then partition 2024032000 re-staged and published as the newest load."""
    store = new_store(spark, "rerun")
    source = TableSource(root)
    spec = lookup(HOTEL)
    jobs.load_dataset(spark, source, store, spec, RUN_AS_OF)
    jobs.rerun_partition(spark, source, store, spec, RERUN_PARTITION, RUN_AS_OF)
    return store.current_state_of([HOTEL])
