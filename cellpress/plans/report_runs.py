"""Runs of the load-planning reports over source tables.

Each function takes ``(spark, root)`` with ``root`` holding the source tables
and reports over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellpress.datasets import STANDARD_DATASETS
from cellpress.operators import reports
from cellpress.plans.runs import RUN_AS_OF, load_call_records
from cellpress.sources.tables import TableSource

# Split a target into this many ranges.
SPLIT_RANGES = 32


def _all():
    return list(STANDARD_DATASETS.values())


def load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset partition: input rows, distinct keys, cells, empty cells and fallback keys."""
    return reports.load_metrics(spark, TableSource(root), _all(), RUN_AS_OF)


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset partition: an estimate of the distinct row keys."""
    return reports.approx_distinct_keys(spark, TableSource(root), _all(), RUN_AS_OF)


def key_collision_report(spark: SparkSession, root: str) -> DataFrame:
    """Row keys that several differing rows of one dataset partition share."""
    return reports.key_collision_report(spark, TableSource(root), _all(), RUN_AS_OF)


def fallback_time_report(spark: SparkSession, root: str) -> DataFrame:
    """Per interval dataset partition: rows, rows with a null key time, rows with the fallback time."""
    return reports.fallback_time_report(spark, TableSource(root), _all(), RUN_AS_OF)


def identifier_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table and identifier column: empty, padded and lower-case identifier counts."""
    return reports.identifier_quality_report(spark, TableSource(root), _all())


def top_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent values of each identifier column."""
    return reports.top_identifiers(spark, TableSource(root), _all(), 10)


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows by how many days their partition lies after the local day of their event."""
    return reports.late_rows_report(spark, TableSource(root), _all())


def approx_split_points(spark: SparkSession, root: str) -> DataFrame:
    """32 - 1 row-key boundaries splitting the loaded call cells into ranges of about equal size."""
    state = load_call_records(spark, root)
    return reports.approx_split_points(state, SPLIT_RANGES)


# -- result SQL: DuckDB over the tables as views under their names -----------

# The key time of the interval datasets is the first usable of start and end time; the
# fallback for as_of 1712030400 is 2334110400.
FALLBACK_TIME_REPORT_SQL = """
WITH t AS (
  SELECT 'edge_groupcall_detail' AS dataset, cp, start_time, end_time FROM call_record
  UNION ALL SELECT 'edge_groupmsg_detail', cp, start_time, end_time FROM message_record
  UNION ALL SELECT 'edge_person_stay_hotel_detail', cp, start_time, end_time FROM hotel_stay
  UNION ALL SELECT 'edge_person_surfing_internetbar_detail', cp, start_time, end_time FROM netbar_session
  UNION ALL SELECT 'edge_same_hotel_house_detail', cp, start_time, end_time FROM cohotel_pair),
v AS (
  SELECT dataset, cp,
         CASE WHEN start_time IS NULL THEN NULL
              WHEN start_time <> 0 THEN CAST(start_time AS VARCHAR)
              WHEN end_time IS NULL THEN NULL
              WHEN end_time <> 0 THEN CAST(end_time AS VARCHAR)
              ELSE '2334110400' END AS first_valid
  FROM t)
SELECT dataset, cp, count(*) AS rows,
       count(*) FILTER (WHERE first_valid IS NULL) AS null_time_rows,
       count(*) FILTER (WHERE first_valid = '2334110400') AS fallback_rows
FROM v GROUP BY dataset, cp
"""

# Event time: the first of start and end time that is a ten-digit epoch second; days in UTC+8.
LATE_ROWS_REPORT_SQL = """
WITH t AS (
  SELECT 'edge_groupcall_detail' AS dataset, cp, start_time, end_time FROM call_record
  UNION ALL SELECT 'edge_groupmsg_detail', cp, start_time, end_time FROM message_record
  UNION ALL SELECT 'edge_person_stay_hotel_detail', cp, start_time, end_time FROM hotel_stay
  UNION ALL SELECT 'edge_person_surfing_internetbar_detail', cp, start_time, end_time FROM netbar_session
  UNION ALL SELECT 'edge_same_hotel_house_detail', cp, start_time, end_time FROM cohotel_pair),
e AS (
  SELECT dataset, cp,
         CASE WHEN start_time BETWEEN 1000000000 AND 9999999999 THEN start_time
              WHEN end_time BETWEEN 1000000000 AND 9999999999 THEN end_time END AS event
  FROM t)
SELECT dataset, cp,
       CAST((CAST(strptime(substr(cp, 1, 8), '%Y%m%d') AS DATE) - DATE '1970-01-01')
            - floor((event + 28800) / 86400) AS INTEGER) AS lag_days,
       count(*) AS rows
FROM e WHERE event IS NOT NULL
GROUP BY ALL
"""

# The identifier columns of every table; per (table, column) the ten most frequent values,
# ties by value ascending.
TOP_IDENTIFIERS_SQL = """
WITH ids AS (
  SELECT 'call_record' AS "table", 'start_phone' AS "column", start_phone AS identifier FROM call_record
  UNION ALL SELECT 'call_record', 'end_phone', end_phone FROM call_record
  UNION ALL SELECT 'message_record', 'start_phone', start_phone FROM message_record
  UNION ALL SELECT 'message_record', 'end_phone', end_phone FROM message_record
  UNION ALL SELECT 'hotel_stay', 'sfzh', sfzh FROM hotel_stay
  UNION ALL SELECT 'hotel_stay', 'lgdm', lgdm FROM hotel_stay
  UNION ALL SELECT 'netbar_session', 'sfzh', sfzh FROM netbar_session
  UNION ALL SELECT 'netbar_session', 'siteid', siteid FROM netbar_session
  UNION ALL SELECT 'cohotel_pair', 'sfzh1', sfzh1 FROM cohotel_pair
  UNION ALL SELECT 'cohotel_pair', 'sfzh2', sfzh2 FROM cohotel_pair
  UNION ALL SELECT 'train_pair', 'sfzh1', sfzh1 FROM train_pair
  UNION ALL SELECT 'train_pair', 'sfzh2', sfzh2 FROM train_pair
  UNION ALL SELECT 'flight_pair', 'sfzh1', sfzh1 FROM flight_pair
  UNION ALL SELECT 'flight_pair', 'sfzh2', sfzh2 FROM flight_pair
  UNION ALL SELECT 'monthly_relation', 'sfzh1', sfzh1 FROM monthly_relation
  UNION ALL SELECT 'monthly_relation', 'sfzh2', sfzh2 FROM monthly_relation
  UNION ALL SELECT 'person_photo', 'zjhm', zjhm FROM person_photo
  UNION ALL SELECT 'person_labels', 'nodenum', nodenum FROM person_labels
  UNION ALL SELECT 'phone_labels', 'nodenum', nodenum FROM phone_labels
  UNION ALL SELECT 'imei_labels', 'nodenum', nodenum FROM imei_labels),
counts AS (
  SELECT "table", "column", identifier, count(*) AS rows
  FROM ids WHERE identifier IS NOT NULL GROUP BY "table", "column", identifier),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "table", "column" ORDER BY rows DESC, identifier ASC) AS pos
  FROM counts)
SELECT "table", "column", CAST(pos AS INTEGER) AS rank, identifier, rows FROM ranked WHERE pos <= 10
"""

# Keys shared by differing rows, per dataset as in the load jobs: exact repeats collapse first,
# then keys with two or more distinct rows remain.
KEY_COLLISION_REPORT_SQL = """
  SELECT 'edge_groupcall_detail' AS dataset, cp, rowkey, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT cp, array_to_string(list_reverse(string_split(start_phone, '')), '') || '_' || array_to_string(list_reverse(string_split(end_phone, '')), '') || '_' || coalesce(CASE WHEN start_time IS NULL THEN NULL WHEN start_time <> 0 THEN CAST(start_time AS VARCHAR) WHEN end_time IS NULL THEN NULL WHEN end_time <> 0 THEN CAST(end_time AS VARCHAR) ELSE '2334110400' END, 'null') AS rowkey, * EXCLUDE (cp, load_time, tablename), count(*) AS n
        FROM call_record GROUP BY ALL)
  GROUP BY cp, rowkey HAVING count(*) >= 2
  UNION ALL
  SELECT 'edge_groupmsg_detail' AS dataset, cp, rowkey, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT cp, array_to_string(list_reverse(string_split(start_phone, '')), '') || '_' || array_to_string(list_reverse(string_split(end_phone, '')), '') || '_' || coalesce(CASE WHEN start_time IS NULL THEN NULL WHEN start_time <> 0 THEN CAST(start_time AS VARCHAR) WHEN end_time IS NULL THEN NULL WHEN end_time <> 0 THEN CAST(end_time AS VARCHAR) ELSE '2334110400' END, 'null') AS rowkey, * EXCLUDE (cp, load_time, tablename), count(*) AS n
        FROM message_record GROUP BY ALL)
  GROUP BY cp, rowkey HAVING count(*) >= 2
  UNION ALL
  SELECT 'edge_person_stay_hotel_detail' AS dataset, cp, rowkey, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT cp, array_to_string(list_reverse(string_split(sfzh, '')), '') || '_' || array_to_string(list_reverse(string_split(lgdm, '')), '') || '_' || coalesce(CASE WHEN start_time IS NULL THEN NULL WHEN start_time <> 0 THEN CAST(start_time AS VARCHAR) WHEN end_time IS NULL THEN NULL WHEN end_time <> 0 THEN CAST(end_time AS VARCHAR) ELSE '2334110400' END, 'null') AS rowkey, * EXCLUDE (cp, load_time, tablename), count(*) AS n
        FROM hotel_stay GROUP BY ALL)
  GROUP BY cp, rowkey HAVING count(*) >= 2
  UNION ALL
  SELECT 'edge_person_surfing_internetbar_detail' AS dataset, cp, rowkey, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT cp, array_to_string(list_reverse(string_split(sfzh, '')), '') || '_' || array_to_string(list_reverse(string_split(siteid, '')), '') || '_' || coalesce(CASE WHEN start_time IS NULL THEN NULL WHEN start_time <> 0 THEN CAST(start_time AS VARCHAR) WHEN end_time IS NULL THEN NULL WHEN end_time <> 0 THEN CAST(end_time AS VARCHAR) ELSE '2334110400' END, 'null') AS rowkey, * EXCLUDE (cp, load_time, tablename), count(*) AS n
        FROM netbar_session GROUP BY ALL)
  GROUP BY cp, rowkey HAVING count(*) >= 2
  UNION ALL
  SELECT 'edge_same_hotel_house_detail' AS dataset, cp, rowkey, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT cp, array_to_string(list_reverse(string_split(sfzh1, '')), '') || '_' || array_to_string(list_reverse(string_split(sfzh2, '')), '') || '_' || coalesce(CASE WHEN start_time IS NULL THEN NULL WHEN start_time <> 0 THEN CAST(start_time AS VARCHAR) WHEN end_time IS NULL THEN NULL WHEN end_time <> 0 THEN CAST(end_time AS VARCHAR) ELSE '2334110400' END, 'null') AS rowkey, * EXCLUDE (cp, load_time), count(*) AS n
        FROM cohotel_pair GROUP BY ALL)
  GROUP BY cp, rowkey HAVING count(*) >= 2
  UNION ALL
  SELECT 'edge_person_train_detail' AS dataset, cp, rowkey, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT cp, array_to_string(list_reverse(string_split(sfzh1, '')), '') || '_' || array_to_string(list_reverse(string_split(sfzh2, '')), '') || '_' || coalesce(fcrq, 'null') AS rowkey, * EXCLUDE (cp, load_time), count(*) AS n
        FROM train_pair GROUP BY ALL)
  GROUP BY cp, rowkey HAVING count(*) >= 2
  UNION ALL
  SELECT 'edge_person_airline_detail' AS dataset, cp, rowkey, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT cp, array_to_string(list_reverse(string_split(sfzh1, '')), '') || '_' || array_to_string(list_reverse(string_split(sfzh2, '')), '') || '_' || coalesce(hbrq, 'null') AS rowkey, * EXCLUDE (cp, load_time), count(*) AS n
        FROM flight_pair GROUP BY ALL)
  GROUP BY cp, rowkey HAVING count(*) >= 2
  UNION ALL
  SELECT 'relation_withtrain_month' AS dataset, cp, rowkey, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT cp, array_to_string(list_reverse(string_split(sfzh1, '')), '') || '_' || array_to_string(list_reverse(string_split(sfzh2, '')), '') || '_' || cp AS rowkey, * EXCLUDE (cp, load_time), count(*) AS n
        FROM monthly_relation WHERE relation = 'withtrain' GROUP BY ALL)
  GROUP BY cp, rowkey HAVING count(*) >= 2
  UNION ALL
  SELECT 'relation_withair_month' AS dataset, cp, rowkey, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT cp, array_to_string(list_reverse(string_split(sfzh1, '')), '') || '_' || array_to_string(list_reverse(string_split(sfzh2, '')), '') || '_' || cp AS rowkey, * EXCLUDE (cp, load_time), count(*) AS n
        FROM monthly_relation WHERE relation = 'withair' GROUP BY ALL)
  GROUP BY cp, rowkey HAVING count(*) >= 2
  UNION ALL
  SELECT 'relation_withinter_month' AS dataset, cp, rowkey, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT cp, array_to_string(list_reverse(string_split(sfzh1, '')), '') || '_' || array_to_string(list_reverse(string_split(sfzh2, '')), '') || '_' || cp AS rowkey, * EXCLUDE (cp, load_time), count(*) AS n
        FROM monthly_relation WHERE relation = 'withinter' GROUP BY ALL)
  GROUP BY cp, rowkey HAVING count(*) >= 2
  UNION ALL
  SELECT 'vertex_person_photo' AS dataset, cp, rowkey, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT cp, array_to_string(list_reverse(string_split(zjhm, '')), '') AS rowkey, * EXCLUDE (cp, load_time), count(*) AS n
        FROM person_photo GROUP BY ALL)
  GROUP BY cp, rowkey HAVING count(*) >= 2
  UNION ALL
  SELECT 'person_labels' AS dataset, cp, rowkey, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT cp, array_to_string(list_reverse(string_split(nodenum, '')), '') || '_1536465911_' || coalesce(date, 'null') AS rowkey, * EXCLUDE (cp, load_time), count(*) AS n
        FROM person_labels GROUP BY ALL)
  GROUP BY cp, rowkey HAVING count(*) >= 2
  UNION ALL
  SELECT 'phone_labels' AS dataset, cp, rowkey, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT cp, array_to_string(list_reverse(string_split(nodenum, '')), '') || '_42815498_' || coalesce(date, 'null') AS rowkey, * EXCLUDE (cp, load_time), count(*) AS n
        FROM phone_labels GROUP BY ALL)
  GROUP BY cp, rowkey HAVING count(*) >= 2
  UNION ALL
  SELECT 'imei_labels' AS dataset, cp, rowkey, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT cp, array_to_string(list_reverse(string_split(nodenum, '')), '') || '_868842_' || coalesce(date, 'null') AS rowkey, * EXCLUDE (cp, load_time), count(*) AS n
        FROM imei_labels GROUP BY ALL)
  GROUP BY cp, rowkey HAVING count(*) >= 2
"""

# Per (table, identifier column): rows, nulls, empty, padded with Unicode white space at either end
# (the class lists the white-space code points), and containing a character upper-casing changes.
IDENTIFIER_QUALITY_REPORT_SQL = r"""
WITH ids AS (
  SELECT 'call_record' AS "table", 'start_phone' AS "column", start_phone AS v FROM call_record
  UNION ALL SELECT 'call_record', 'end_phone', end_phone FROM call_record
  UNION ALL SELECT 'message_record', 'start_phone', start_phone FROM message_record
  UNION ALL SELECT 'message_record', 'end_phone', end_phone FROM message_record
  UNION ALL SELECT 'hotel_stay', 'sfzh', sfzh FROM hotel_stay
  UNION ALL SELECT 'hotel_stay', 'lgdm', lgdm FROM hotel_stay
  UNION ALL SELECT 'netbar_session', 'sfzh', sfzh FROM netbar_session
  UNION ALL SELECT 'netbar_session', 'siteid', siteid FROM netbar_session
  UNION ALL SELECT 'cohotel_pair', 'sfzh1', sfzh1 FROM cohotel_pair
  UNION ALL SELECT 'cohotel_pair', 'sfzh2', sfzh2 FROM cohotel_pair
  UNION ALL SELECT 'train_pair', 'sfzh1', sfzh1 FROM train_pair
  UNION ALL SELECT 'train_pair', 'sfzh2', sfzh2 FROM train_pair
  UNION ALL SELECT 'flight_pair', 'sfzh1', sfzh1 FROM flight_pair
  UNION ALL SELECT 'flight_pair', 'sfzh2', sfzh2 FROM flight_pair
  UNION ALL SELECT 'monthly_relation', 'sfzh1', sfzh1 FROM monthly_relation
  UNION ALL SELECT 'monthly_relation', 'sfzh2', sfzh2 FROM monthly_relation
  UNION ALL SELECT 'person_photo', 'zjhm', zjhm FROM person_photo
  UNION ALL SELECT 'person_labels', 'nodenum', nodenum FROM person_labels
  UNION ALL SELECT 'phone_labels', 'nodenum', nodenum FROM phone_labels
  UNION ALL SELECT 'imei_labels', 'nodenum', nodenum FROM imei_labels)
SELECT "table", "column", count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v = '') AS empty,
       count(*) FILTER (WHERE v <> '' AND regexp_matches(v,
         '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]$'))
         AS padded,
       count(*) FILTER (WHERE v <> upper(v)) AS lower_case
FROM ids GROUP BY "table", "column"
"""
