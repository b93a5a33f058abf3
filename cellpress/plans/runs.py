"""Reproducible runs of the standard jobs over a root of source tables.

Each function takes ``(spark, root)``, where ``root`` holds the source tables
(``<root>/<table>.parquet``), runs one job with pinned parameters into a
fresh store under the session's checkpoint folder, and returns its result as
a DataFrame.  They are what an operator runs to check a deployment and what
the benchmarks time.  The parameters are those of a fixed run day, so the
results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellpress.datasets import LABEL_TARGET, STANDARD_DATASETS, lookup
from cellpress.plans import jobs
from cellpress.sources.tables import TableSource
from cellpress.workspace import new_store

# The pinned run instant: 2024-04-02 04:00:00 UTC (12:00 on 2 April, UTC+8).
RUN_AS_OF = 1712030400


def _load_one(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    store = new_store(spark, dataset)
    statuses = jobs.load_dataset(spark, TableSource(root), store, lookup(dataset), RUN_AS_OF)
    return store.current_state_of(jobs.targets_of(statuses))


def load_call_records(spark: SparkSession, root: str) -> DataFrame:
    """Every partition of the call records into ``edge_groupcall_detail``, ascending."""
    return _load_one(spark, root, "edge_groupcall_detail")


def load_message_records(spark: SparkSession, root: str) -> DataFrame:
    """Every partition of the message records into ``edge_groupmsg_detail``, ascending."""
    return _load_one(spark, root, "edge_groupmsg_detail")


def load_hotel_stays(spark: SparkSession, root: str) -> DataFrame:
    """Every partition of hotel stays into ``edge_person_stay_hotel_detail``, ascending."""
    return _load_one(spark, root, "edge_person_stay_hotel_detail")


def load_netbar_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every partition of internet bar sessions into ``edge_person_surfing_internetbar_detail``."""
    return _load_one(spark, root, "edge_person_surfing_internetbar_detail")


def load_cohotel_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every partition of same-room pairs into ``edge_same_hotel_house_detail``."""
    return _load_one(spark, root, "edge_same_hotel_house_detail")


def load_train_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every partition of shared-train pairs into ``edge_person_train_detail``."""
    return _load_one(spark, root, "edge_person_train_detail")


def load_flight_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every partition of shared-flight pairs into ``edge_person_airline_detail``."""
    return _load_one(spark, root, "edge_person_airline_detail")


def load_cosurf_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every partition of co-surfing pairs (``<root>/cosurf_pair``) into ``edge_person_internetbar_detail``."""
    return _load_one(spark, root, "edge_person_internetbar_detail")


def load_person_photos(spark: SparkSession, root: str) -> DataFrame:
    """Every partition of person photos into ``vertex_person_photo``."""
    return _load_one(spark, root, "vertex_person_photo")


MONTHLY_DATASETS = ("relation_withtrain_month", "relation_withair_month", "relation_withinter_month")


def load_monthly_relations(spark: SparkSession, root: str) -> DataFrame:
    """Both monthly partitions of pair relations into the three monthly targets."""
    store = new_store(spark, "monthly")
    statuses = jobs.load_datasets(spark, TableSource(root), store, jobs.specs_of(MONTHLY_DATASETS), RUN_AS_OF)
    return store.current_state_of(jobs.targets_of(statuses))


def load_full_history(spark: SparkSession, root: str) -> DataFrame:
    """Initial load of every dataset over all partitions, and all ready label partitions."""
    store = new_store(spark, "history")
    statuses = jobs.load_full_history(spark, TableSource(root), store, RUN_AS_OF)
    return store.current_state_of(jobs.targets_of(statuses))


def load_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily job for the pinned run instant: yesterday's partition of four datasets."""
    store = new_store(spark, "daily")
    statuses = jobs.load_daily(spark, TableSource(root), store, RUN_AS_OF)
    return store.current_state_of(jobs.targets_of(statuses))


BACKFILL_DATASETS = ("edge_groupcall_detail", "edge_groupmsg_detail", "edge_person_stay_hotel_detail",
                     "edge_person_surfing_internetbar_detail", "edge_same_hotel_house_detail")
BACKFILL_START, BACKFILL_END = "20240301", "20240506"


def load_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of the five interval datasets from 1 March to 5 May 2024, oldest day first."""
    store = new_store(spark, "backfill")
    statuses = jobs.load_backfill(spark, TableSource(root), store, list(BACKFILL_DATASETS),
                                  BACKFILL_START, BACKFILL_END, RUN_AS_OF)
    return store.current_state_of(jobs.targets_of(statuses))


REFRESH_DATASETS = ("relation_withtrain_month", "relation_withair_month", "relation_withinter_month",
                    "edge_person_train_detail", "edge_person_airline_detail")
REFRESH_PARTITIONS = "2024040100,2024030100,2024031500"


def load_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Refresh of the rarely updated datasets from a named partition list, in list order."""
    store = new_store(spark, "refresh")
    statuses = jobs.load_partitions(spark, TableSource(root), store, list(REFRESH_DATASETS),
                                    REFRESH_PARTITIONS, RUN_AS_OF)
    return store.current_state_of(jobs.targets_of(statuses))


LABEL_PARTITION = "2024041500"


def load_labels(spark: SparkSession, root: str) -> DataFrame:
    """One label partition of the three label sources into ``nodes_tags``."""
    store = new_store(spark, "labels")
    jobs.load_labels(spark, TableSource(root), store, RUN_AS_OF, [LABEL_PARTITION])
    return store.current_state_of([LABEL_TARGET])


def job_status_of_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Status per dataset and day of the backfill run: loaded or skipped."""
    store = new_store(spark, "backfill")
    statuses = jobs.load_backfill(spark, TableSource(root), store, list(BACKFILL_DATASETS),
                                  BACKFILL_START, BACKFILL_END, RUN_AS_OF)
    return jobs.status_frame(spark, statuses)


def all_targets() -> list[str]:
    return sorted({s.target_table for s in STANDARD_DATASETS.values()})
