"""Runs of the keying, recoding, projection, dedup, cell and union operators over source tables.

Each function takes ``(spark, root)`` with ``root`` holding the source tables
and returns the operator's output over whole tables (or one pinned delivery
partition where the operator works per partition).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpress.datasets import LABEL_DATASETS, PARTITION_COLUMN, STANDARD_DATASETS, lookup
from cellpress.functions import keys
from cellpress.functions.recode import id_to_token, token_to_id
from cellpress.functions.sql import register_key_functions
from cellpress.functions.text import stringify
from cellpress.operators import cells
from cellpress.operators.cells import ROWKEY
from cellpress.operators.positions import rank_sorted
from cellpress.plans import jobs
from cellpress.plans.runs import RUN_AS_OF
from cellpress.sources.tables import TableSource

# The delivery partition the per-partition runs read.
RUN_PARTITION = "2024040100"


def _table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return TableSource(root).read(spark, table)


def key_single(spark: SparkSession, root: str) -> DataFrame:
    """``zjhm, rowkey`` for every person photo row: the reversed identifier."""
    df = _table(spark, root, "person_photo")
    return df.select("zjhm", keys.key_single("zjhm").alias("rowkey"))


def key_pair_period(spark: SparkSession, root: str) -> DataFrame:
    """``sfzh1, sfzh2, fcrq, rowkey`` for every shared-train row."""
    df = _table(spark, root, "train_pair")
    return df.select("sfzh1", "sfzh2", "fcrq", keys.key_pair_period("sfzh1", "sfzh2", "fcrq").alias("rowkey"))


def time_first_valid(spark: SparkSession, root: str) -> DataFrame:
    """``start_time, end_time, first_valid`` for every call row."""
    df = _table(spark, root, "call_record")
    return df.select("start_time", "end_time",
                     keys.time_first_valid("start_time", "end_time", RUN_AS_OF).alias("first_valid"))


def key_pair_interval(spark: SparkSession, root: str) -> DataFrame:
    """``sfzh, lgdm, start_time, end_time, rowkey`` for every hotel stay row."""
    df = _table(spark, root, "hotel_stay")
    return df.select("sfzh", "lgdm", "start_time", "end_time",
                     keys.key_pair_interval("sfzh", "lgdm", "start_time", "end_time", RUN_AS_OF).alias("rowkey"))


def key_label(spark: SparkSession, root: str) -> DataFrame:
    """``node_type, nodenum, date, rowkey`` for every row of the three label tables."""
    frames = []
    for name in LABEL_DATASETS:
        spec = lookup(name)
        df = _table(spark, root, spec.table)
        frames.append(df.select(F.lit(spec.recipe.type_word).alias("node_type"), "nodenum", "date",
                                keys.key_label("nodenum", spec.recipe.type_word, "date").alias("rowkey")))
    return cells.union_sources(frames)


# Entity type words recoded into label keys.
TYPE_WORDS = ("person", "phone", "imei")


def recode_token_to_id(spark: SparkSession, root: str) -> DataFrame:
    """``token, id`` for each distinct label source value and each entity type word."""
    frames = [_table(spark, root, lookup(n).table).select(F.col("source").alias("token")) for n in LABEL_DATASETS]
    words = spark.createDataFrame([(w,) for w in TYPE_WORDS], "token string")
    tokens = cells.union_sources(frames + [words]).distinct()
    return tokens.select("token", token_to_id("token").alias("id"))


def recode_id_to_token(spark: SparkSession, root: str) -> DataFrame:
    """``duration_s, token`` for every call row."""
    df = _table(spark, root, "call_record")
    return df.select("duration_s", id_to_token("duration_s").alias("token"))


def sql_key_functions(spark: SparkSession, root: str) -> DataFrame:
    """The four key functions called by name from SQL over the internet bar sessions."""
    register_key_functions(spark, RUN_AS_OF)
    view = f"netbar_session_{uuid.uuid4().hex[:8]}"
    _table(spark, root, "netbar_session").createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT sfzh, siteid, start_time, end_time,
               reverse_string(sfzh) AS k_single,
               valid_timestamp(CAST(start_time AS STRING), CAST(end_time AS STRING)) AS first_valid,
               format_rowkey(sfzh, siteid,
                             valid_timestamp(CAST(start_time AS STRING), CAST(end_time AS STRING))) AS k_pair,
               format_label_rowkey(sfzh, 'person', cp) AS k_label
        FROM {view}""")


def decode_rowkey(spark: SparkSession, root: str) -> DataFrame:
    """``rowkey, id1, id2, period`` for each distinct same-room pair key."""
    spec = lookup("edge_same_hotel_house_detail")
    df = _table(spark, root, spec.table)
    rowkeys = df.select(spec.recipe.key(RUN_AS_OF).alias("rowkey")).distinct()
    id1, id2, period = keys.split_pair_key("rowkey")
    return rowkeys.select("rowkey", id1.alias("id1"), id2.alias("id2"), period.alias("period"))


def project_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Shared-flight rows with their row key in front, the recipe looked up by dataset name."""
    spec = lookup("edge_person_airline_detail")
    return cells.project_keyed(_table(spark, root, spec.table), spec, RUN_AS_OF)


def project_drop_column(spark: SparkSession, root: str) -> DataFrame:
    """Call rows without their constant ``tablename`` column (exact name only)."""
    return cells.drop_exact(_table(spark, root, "call_record"))


def project_stringify(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the person photo rows as cell text."""
    return stringify(_table(spark, root, "person_photo"))


def unpivot_cells(spark: SparkSession, root: str) -> DataFrame:
    """Keyed hotel stay rows (no dedup) as one cell per column: rows x 8 cells."""
    spec = lookup("edge_person_stay_hotel_detail")
    keyed = cells.project_keyed(_table(spark, root, spec.table), spec, RUN_AS_OF)
    payload = spec.cell_columns([c for c in keyed.columns if c != ROWKEY])
    return cells.unpivot_cells(keyed, payload)


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One message row per (cp, rowkey), the whole row of one survivor."""
    spec = lookup("edge_groupmsg_detail")
    keyed = cells.project_keyed(_table(spark, root, spec.table), spec, RUN_AS_OF)
    rows = cells.dedup_by_key(keyed, (PARTITION_COLUMN, ROWKEY))
    return rows.select(PARTITION_COLUMN, ROWKEY, *[c for c in keyed.columns if c not in (PARTITION_COLUMN, ROWKEY)])


def dedup_by_key_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Per (cp, rowkey) of the call rows, the smallest row by load_time, then every other column."""
    spec = lookup("edge_groupcall_detail")
    keyed = cells.project_keyed(_table(spark, root, spec.table), spec, RUN_AS_OF)
    rows = cells.dedup_by_key(keyed, (PARTITION_COLUMN, ROWKEY), order_by=("load_time",))
    rest = [c for c in keyed.columns if c not in (PARTITION_COLUMN, ROWKEY, "load_time", "tablename")]
    return rows.select(PARTITION_COLUMN, ROWKEY, *rest, "load_time", "tablename")


# Label sources of the union run; one is listed twice on purpose.
UNION_SOURCES = ("person_labels", "phone_labels", "imei_labels", "phone_labels")
UNION_PARTITION = "2024041500"


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Label sources keyed and deduplicated separately, rendered as text, stacked by position."""
    source = TableSource(root)
    frames = []
    for name in UNION_SOURCES:
        rows = jobs.keyed_rows(spark, source, lookup(name), [UNION_PARTITION], RUN_AS_OF)
        rows = rows.drop(PARTITION_COLUMN, "load_time")
        frames.append(stringify(rows, [c for c in rows.columns if c != ROWKEY]))
    return cells.union_sources(frames)


def union_sources_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Call and message rows of one partition, keyed and deduplicated, combined by column name."""
    source = TableSource(root)
    frames = []
    for name in ("edge_groupcall_detail", "edge_groupmsg_detail"):
        rows = jobs.keyed_rows(spark, source, lookup(name), [RUN_PARTITION], RUN_AS_OF)
        frames.append(stringify(rows, [c for c in rows.columns if c != ROWKEY]))
    combined = cells.union_sources(frames, by_name=True)
    trailing = [c for c in ("tablename", PARTITION_COLUMN, "load_time") if c in combined.columns]
    return combined.select(*[c for c in combined.columns if c not in trailing], *trailing)


def dataset_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cells every dataset stages for one delivery partition, with its dataset as ``target``."""
    source = TableSource(root)
    frames = []
    for spec in STANDARD_DATASETS.values():
        part = jobs.dataset_cells(spark, source, spec, [RUN_PARTITION], RUN_AS_OF)
        frames.append(part.select(F.lit(spec.name).alias("target"), "rowkey", "family", "qualifier", "value"))
    return cells.union_sources(frames)


def sort_cells(spark: SparkSession, root: str) -> DataFrame:
    """The message cells of one partition with ``pos``, their rank by rowkey, family, qualifier."""
    part = jobs.dataset_cells(spark, TableSource(root), lookup("edge_groupmsg_detail"), [RUN_PARTITION], RUN_AS_OF)
    ranked = rank_sorted(part.select("rowkey", "family", "qualifier", "value"), ["rowkey", "family", "qualifier"])
    return ranked.select("pos", "rowkey", "family", "qualifier", "value")


# -- result SQL: DuckDB over the tables as views under their names -----------
# Each states the exact result of the run of the same name.  Strings are reversed by code
# points: split into characters, reverse the list, join.

KEY_SINGLE_SQL = """
SELECT zjhm, array_to_string(list_reverse(string_split(zjhm, '')), '') AS rowkey
FROM person_photo
"""

KEY_PAIR_PERIOD_SQL = """
SELECT sfzh1, sfzh2, fcrq,
       array_to_string(list_reverse(string_split(sfzh1, '')), '') || '_'
       || array_to_string(list_reverse(string_split(sfzh2, '')), '') || '_'
       || coalesce(fcrq, 'null') AS rowkey
FROM train_pair
"""

# The far-future fallback is as_of 1712030400 + 622080000 = 2334110400.
TIME_FIRST_VALID_SQL = """
SELECT start_time, end_time,
       CASE WHEN start_time IS NULL THEN NULL
            WHEN CAST(start_time AS VARCHAR) NOT IN ('0', '') THEN CAST(start_time AS VARCHAR)
            WHEN end_time IS NULL THEN NULL
            WHEN CAST(end_time AS VARCHAR) NOT IN ('0', '') THEN CAST(end_time AS VARCHAR)
            ELSE '2334110400' END AS first_valid
FROM call_record
"""

KEY_PAIR_INTERVAL_SQL = """
SELECT sfzh, lgdm, start_time, end_time,
       array_to_string(list_reverse(string_split(sfzh, '')), '') || '_'
       || array_to_string(list_reverse(string_split(lgdm, '')), '') || '_'
       || coalesce(CASE WHEN start_time IS NULL THEN NULL
                        WHEN start_time <> 0 THEN CAST(start_time AS VARCHAR)
                        WHEN end_time IS NULL THEN NULL
                        WHEN end_time <> 0 THEN CAST(end_time AS VARCHAR)
                        ELSE '2334110400' END, 'null') AS rowkey
FROM hotel_stay
"""

# Type codes: the type words read as base-36 numbers.
KEY_LABEL_SQL = """
SELECT node_type, nodenum, date,
       array_to_string(list_reverse(string_split(nodenum, '')), '') || '_' || code || '_'
       || coalesce(date, 'null') AS rowkey
FROM (SELECT 'person' AS node_type, '1536465911' AS code, nodenum, date FROM person_labels
      UNION ALL SELECT 'phone', '42815498', nodenum, date FROM phone_labels
      UNION ALL SELECT 'imei', '868842', nodenum, date FROM imei_labels)
"""

DECODE_ROWKEY_SQL = """
WITH keyed AS (
  SELECT DISTINCT
         array_to_string(list_reverse(string_split(sfzh1, '')), '') || '_'
         || array_to_string(list_reverse(string_split(sfzh2, '')), '') || '_'
         || coalesce(CASE WHEN start_time IS NULL THEN NULL
                          WHEN start_time <> 0 THEN CAST(start_time AS VARCHAR)
                          WHEN end_time IS NULL THEN NULL
                          WHEN end_time <> 0 THEN CAST(end_time AS VARCHAR)
                          ELSE '2334110400' END, 'null') AS rowkey
  FROM cohotel_pair)
SELECT rowkey,
       array_to_string(list_reverse(string_split(split_part(rowkey, '_', 1), '')), '') AS id1,
       array_to_string(list_reverse(string_split(split_part(rowkey, '_', 2), '')), '') AS id2,
       regexp_extract(rowkey, '^[^_]*_[^_]*_(.*)$', 1) AS period
FROM keyed
"""

PROJECT_DROP_COLUMN_SQL = """
SELECT * EXCLUDE (tablename) FROM call_record
"""

# Per (cp, rowkey) the first row by load_time, then every other column in table order, nulls first.
DEDUP_BY_KEY_ORDERED_SQL = """
WITH keyed AS (
  SELECT cp,
         array_to_string(list_reverse(string_split(start_phone, '')), '') || '_'
         || array_to_string(list_reverse(string_split(end_phone, '')), '') || '_'
         || coalesce(CASE WHEN start_time IS NULL THEN NULL
                          WHEN start_time <> 0 THEN CAST(start_time AS VARCHAR)
                          WHEN end_time IS NULL THEN NULL
                          WHEN end_time <> 0 THEN CAST(end_time AS VARCHAR)
                          ELSE '2334110400' END, 'null') AS rowkey,
         start_phone, end_phone, start_time, end_time, call_type, duration_s, cell_id, imei, roaming,
         load_time, tablename
  FROM call_record),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY cp, rowkey
           ORDER BY load_time NULLS FIRST, start_phone NULLS FIRST, end_phone NULLS FIRST,
                    start_time NULLS FIRST, end_time NULLS FIRST, call_type NULLS FIRST,
                    duration_s NULLS FIRST, cell_id NULLS FIRST, imei NULLS FIRST, roaming NULLS FIRST,
                    tablename NULLS FIRST) AS pos
  FROM keyed)
SELECT * EXCLUDE (pos) FROM ranked WHERE pos = 1
"""

PROJECT_KEYED_SQL = """
SELECT array_to_string(list_reverse(string_split(sfzh1, '')), '') || '_'
       || array_to_string(list_reverse(string_split(sfzh2, '')), '') || '_'
       || coalesce(hbrq, 'null') AS rowkey,
       *
FROM flight_pair
"""

# The key functions called from SQL over the sessions; the label key uses the person code.
SQL_KEY_FUNCTIONS_SQL = """
WITH k AS (
  SELECT sfzh, siteid, start_time, end_time, cp,
         array_to_string(list_reverse(string_split(sfzh, '')), '') AS k_single,
         CASE WHEN start_time IS NULL THEN NULL
              WHEN start_time <> 0 THEN CAST(start_time AS VARCHAR)
              WHEN end_time IS NULL THEN NULL
              WHEN end_time <> 0 THEN CAST(end_time AS VARCHAR)
              ELSE '2334110400' END AS first_valid
  FROM netbar_session)
SELECT sfzh, siteid, start_time, end_time, k_single, first_valid,
       k_single || '_' || array_to_string(list_reverse(string_split(siteid, '')), '') || '_'
       || coalesce(first_valid, 'null') AS k_pair,
       k_single || '_1536465911_' || coalesce(cp, 'null') AS k_label
FROM k
"""

# One cell per column of every hotel stay row (repeats kept), values as cell text, null as ''.
UNPIVOT_CELLS_SQL = """
WITH keyed AS (
  SELECT array_to_string(list_reverse(string_split(sfzh, '')), '') || '_'
         || array_to_string(list_reverse(string_split(lgdm, '')), '') || '_'
         || coalesce(CASE WHEN start_time IS NULL THEN NULL
                          WHEN start_time <> 0 THEN CAST(start_time AS VARCHAR)
                          WHEN end_time IS NULL THEN NULL
                          WHEN end_time <> 0 THEN CAST(end_time AS VARCHAR)
                          ELSE '2334110400' END, 'null') AS rowkey,
         sfzh, lgdm, CAST(start_time AS VARCHAR) AS start_time, CAST(end_time AS VARCHAR) AS end_time,
         room_no, guest_name, hotel_name, address
  FROM hotel_stay)
SELECT rowkey, 'f' AS family, qualifier, coalesce(value, '') AS value
FROM keyed
UNPIVOT INCLUDE NULLS (value FOR qualifier IN
  (sfzh, lgdm, start_time, end_time, room_no, guest_name, hotel_name, address))
"""

# Base-36 digits of the call durations, lower case, most significant first; 0 gives ''.
RECODE_ID_TO_TOKEN_SQL = """
SELECT duration_s,
       CASE WHEN duration_s IS NULL THEN NULL WHEN duration_s = 0 THEN ''
            ELSE lower(to_base(duration_s, 36)) END AS token
FROM call_record
"""

# The distinct label source values and the three type words, read as base-36 numbers.
RECODE_TOKEN_TO_ID_SQL = """
WITH tokens AS (
  SELECT source AS token FROM person_labels
  UNION SELECT source FROM phone_labels
  UNION SELECT source FROM imei_labels
  UNION SELECT 'person' UNION SELECT 'phone' UNION SELECT 'imei')
SELECT token,
       CASE WHEN token = '' THEN CAST(0 AS BIGINT)
            ELSE list_reduce(list_transform(string_split(token, ''),
                                            lambda c: CAST(instr('0123456789abcdefghijklmnopqrstuvwxyz', c) - 1 AS BIGINT)),
                             lambda acc, d: acc * 36 + d) END AS id
FROM tokens
"""

# Every person photo value as cell text: binary as upper-case hex, timestamps in UTC with a
# fraction of at least one digit, null as ''.
PROJECT_STRINGIFY_SQL = """
SELECT coalesce(zjhm, '') AS zjhm,
       coalesce(hex(photo), '') AS photo,
       coalesce(photo_fmt, '') AS photo_fmt,
       coalesce(CAST(capture_time AS VARCHAR), '') AS capture_time,
       coalesce(source, '') AS source,
       coalesce(cp, '') AS cp,
       CASE WHEN load_time IS NULL THEN ''
            ELSE strftime(timezone('UTC', load_time), '%Y-%m-%d %H:%M:%S') || '.'
                 || coalesce(nullif(rtrim(lpad(CAST((epoch_us(load_time) % 1000000 + 1000000) % 1000000 AS VARCHAR),
                                               6, '0'), '0'), ''), '0') END AS load_time
FROM person_photo
"""
