"""Runs of the partition scans, schema checks and partition reports over source tables.

Each function takes ``(spark, root)`` with ``root`` holding the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellpress.datasets import LABEL_DATASETS, STANDARD_DATASETS, DatasetSpec, lookup
from cellpress.operators import reports
from cellpress.plans.runs import RUN_AS_OF
from cellpress.sources import scans
from cellpress.sources.partitions import day_range_partitions, partition_list, previous_day_partition
from cellpress.sources.tables import TableSource, scan_dataset_partition as scan_one

RUN_PARTITION = "2024040100"


def scan_dataset_partition(spark: SparkSession, root: str) -> DataFrame:
    """The call rows of one partition, every column but ``cp``, types unchanged."""
    return scan_one(spark, TableSource(root), lookup("edge_groupcall_detail"), RUN_PARTITION)


def scan_previous_day(spark: SparkSession, root: str) -> DataFrame:
    """The call rows of the UTC+8 day before the pinned run instant."""
    return scan_one(spark, TableSource(root), lookup("edge_groupcall_detail"), previous_day_partition(RUN_AS_OF))


DAY_RANGE = ("20240328", "20240402")


def scan_day_range(spark: SparkSession, root: str) -> DataFrame:
    """Hotel stay rows of the days from 28 March inclusive to 2 April exclusive, ``cp`` included."""
    cps = day_range_partitions(*DAY_RANGE)
    return TableSource(root).read_partitions(spark, "hotel_stay", cps)


PARTITION_LIST = "2024040100,2024030500,2024040100,20240401"


def scan_partition_list(spark: SparkSession, root: str) -> DataFrame:
    """Shared-train rows of a verbatim partition list, with each item's 0-based ``list_pos``."""
    return scans.scan_partition_list(spark, TableSource(root), "train_pair", partition_list(PARTITION_LIST))


def scan_routed_root(spark: SparkSession, root: str) -> DataFrame:
    """Hotel datasets read from the root their specs name, while the job's default root lies elsewhere.

    Returns ``dataset, root, cp, rows`` per partition read.
    """
    default = TableSource(f"{root.rstrip('/')}/incremental")
    routed = [DatasetSpec(s.name, s.table, s.recipe, root=root)
              for s in (lookup("edge_person_stay_hotel_detail"), lookup("edge_same_hotel_house_detail"))]
    return scans.rows_per_partition(spark, default, routed)


SKIP_TABLES = ("edge_groupcall_detail", "edge_groupmsg_detail", "vertex_person_photo", "imei_labels")
SKIP_PARTITIONS = ("2024022900", "2024030100", "2024043000", "2024050500", "2024050600")


def scan_skip_missing(spark: SparkSession, root: str) -> DataFrame:
    """Status and rows read per (dataset, cp) asked for; partitions without rows are skipped."""
    specs = [lookup(n) for n in SKIP_TABLES]
    return scans.scan_skip_missing(spark, TableSource(root), specs, list(SKIP_PARTITIONS))


STATUS_DATASETS = ("edge_groupcall_detail", "edge_person_train_detail", "vertex_person_photo")
STATUS_DAYS = ("20240228", "20240508")


def job_status(spark: SparkSession, root: str) -> DataFrame:
    """``loaded`` or ``skipped`` per (dataset, day) asked for, from 28 February to 7 May 2024."""
    specs = [lookup(n) for n in STATUS_DATASETS]
    status = scans.scan_skip_missing(spark, TableSource(root), specs, day_range_partitions(*STATUS_DAYS))
    return status.select("dataset", "cp", "status")


VALIDATE_PARTITION = "2024031000"


def validate_dataset_schema(spark: SparkSession, root: str) -> DataFrame:
    """Schema and null-identifier check of all twelve tables at one partition."""
    return scans.validate_dataset_schema(spark, TableSource(root), list(STANDARD_DATASETS.values()),
                                         VALIDATE_PARTITION)


WATERMARK = "2024-04-15 00:00:00"


def new_partitions_since(spark: SparkSession, root: str) -> DataFrame:
    """Per table and partition, rows loaded after 15 April 2024 00:00 UTC and their first arrival."""
    tables = list(dict.fromkeys(s.table for s in STANDARD_DATASETS.values()))
    return reports.new_partitions_since(spark, TableSource(root), tables, WATERMARK)


def label_partitions_ready(spark: SparkSession, root: str) -> DataFrame:
    """Per label partition: rows in each source and whether all three have it."""
    return reports.label_partitions_ready(spark, TableSource(root), [lookup(n) for n in LABEL_DATASETS])


# -- result SQL: DuckDB over the tables as views under their names -----------

SCAN_DATASET_PARTITION_SQL = """
SELECT * EXCLUDE (cp) FROM call_record WHERE cp = '2024040100'
"""

# The UTC+8 day before the run instant 2024-04-02 12:00 (UTC+8) is 1 April.
SCAN_PREVIOUS_DAY_SQL = """
SELECT * EXCLUDE (cp) FROM call_record WHERE cp = '2024040100'
"""

SCAN_DAY_RANGE_SQL = """
SELECT * FROM hotel_stay
WHERE cp IN ('2024032800', '2024032900', '2024033000', '2024033100', '2024040100')
"""

SCAN_PARTITION_LIST_SQL = """
SELECT t.*, l.list_pos
FROM train_pair t
JOIN (VALUES ('2024040100', 0), ('2024030500', 1), ('2024040100', 2), ('20240401', 3)) AS l(item, list_pos)
  ON t.cp = l.item
"""

# Every day from 28 February to 7 May 2024 for three datasets: loaded when the table has a row there.
JOB_STATUS_SQL = """
WITH days AS (
  SELECT strftime(d, '%Y%m%d') || '00' AS cp
  FROM generate_series(TIMESTAMP '2024-02-28', TIMESTAMP '2024-05-07', INTERVAL 1 DAY) AS t(d)),
asked AS (
  SELECT 'edge_groupcall_detail' AS dataset, 'call_record' AS source_table, cp FROM days
  UNION ALL SELECT 'edge_person_train_detail', 'train_pair', cp FROM days
  UNION ALL SELECT 'vertex_person_photo', 'person_photo', cp FROM days),
present AS (
  SELECT DISTINCT 'call_record' AS source_table, cp FROM call_record
  UNION ALL SELECT DISTINCT 'train_pair', cp FROM train_pair
  UNION ALL SELECT DISTINCT 'person_photo', cp FROM person_photo)
SELECT a.dataset, a.cp, CASE WHEN p.cp IS NULL THEN 'skipped' ELSE 'loaded' END AS status
FROM asked a LEFT JOIN present p ON a.source_table = p.source_table AND a.cp = p.cp
"""

SCAN_SKIP_MISSING_SQL = """
WITH cps AS (
  SELECT cp FROM (VALUES ('2024022900'), ('2024030100'), ('2024043000'), ('2024050500'), ('2024050600')) AS c(cp)),
asked AS (
  SELECT 'edge_groupcall_detail' AS dataset, cp FROM cps
  UNION ALL SELECT 'edge_groupmsg_detail', cp FROM cps
  UNION ALL SELECT 'vertex_person_photo', cp FROM cps
  UNION ALL SELECT 'imei_labels', cp FROM cps),
counts AS (
  SELECT 'edge_groupcall_detail' AS dataset, cp, count(*) AS n FROM call_record GROUP BY cp
  UNION ALL SELECT 'edge_groupmsg_detail', cp, count(*) FROM message_record GROUP BY cp
  UNION ALL SELECT 'vertex_person_photo', cp, count(*) FROM person_photo GROUP BY cp
  UNION ALL SELECT 'imei_labels', cp, count(*) FROM imei_labels GROUP BY cp)
SELECT a.dataset, a.cp, CASE WHEN coalesce(c.n, 0) > 0 THEN 'loaded' ELSE 'skipped' END AS status,
       coalesce(c.n, 0) AS rows
FROM asked a LEFT JOIN counts c ON a.dataset = c.dataset AND a.cp = c.cp
"""

# Rows loaded after the watermark 2024-04-15 00:00:00 UTC, per table and partition.
NEW_PARTITIONS_SINCE_SQL = """
WITH t AS (
  SELECT 'call_record' AS dataset, cp, load_time FROM call_record
  UNION ALL SELECT 'message_record', cp, load_time FROM message_record
  UNION ALL SELECT 'hotel_stay', cp, load_time FROM hotel_stay
  UNION ALL SELECT 'netbar_session', cp, load_time FROM netbar_session
  UNION ALL SELECT 'cohotel_pair', cp, load_time FROM cohotel_pair
  UNION ALL SELECT 'train_pair', cp, load_time FROM train_pair
  UNION ALL SELECT 'flight_pair', cp, load_time FROM flight_pair
  UNION ALL SELECT 'monthly_relation', cp, load_time FROM monthly_relation
  UNION ALL SELECT 'person_photo', cp, load_time FROM person_photo
  UNION ALL SELECT 'person_labels', cp, load_time FROM person_labels
  UNION ALL SELECT 'phone_labels', cp, load_time FROM phone_labels
  UNION ALL SELECT 'imei_labels', cp, load_time FROM imei_labels)
SELECT dataset, cp, count(*) AS rows, min(load_time) AS first_arrival
FROM t WHERE load_time > TIMESTAMPTZ '2024-04-15 00:00:00+00'
GROUP BY dataset, cp
"""

LABEL_PARTITIONS_READY_SQL = """
WITH c AS (
  SELECT cp,
         count(*) FILTER (WHERE src = 'person') AS person_rows,
         count(*) FILTER (WHERE src = 'phone') AS phone_rows,
         count(*) FILTER (WHERE src = 'imei') AS imei_rows
  FROM (SELECT cp, 'person' AS src FROM person_labels
        UNION ALL SELECT cp, 'phone' FROM phone_labels
        UNION ALL SELECT cp, 'imei' FROM imei_labels)
  GROUP BY cp)
SELECT cp, person_rows, phone_rows, imei_rows, (person_rows > 0 AND phone_rows > 0 AND imei_rows > 0) AS ready
FROM c
"""
