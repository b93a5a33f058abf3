"""Runs with one exact result, compared row for row with DuckDB SQL over the same tables."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from cellpress.plans import key_runs, report_runs, scan_runs

CASES = {
    "key_single": (key_runs.key_single, key_runs.KEY_SINGLE_SQL),
    "key_pair_period": (key_runs.key_pair_period, key_runs.KEY_PAIR_PERIOD_SQL),
    "time_first_valid": (key_runs.time_first_valid, key_runs.TIME_FIRST_VALID_SQL),
    "key_pair_interval": (key_runs.key_pair_interval, key_runs.KEY_PAIR_INTERVAL_SQL),
    "key_label": (key_runs.key_label, key_runs.KEY_LABEL_SQL),
    "decode_rowkey": (key_runs.decode_rowkey, key_runs.DECODE_ROWKEY_SQL),
    "project_drop_column": (key_runs.project_drop_column, key_runs.PROJECT_DROP_COLUMN_SQL),
    "dedup_by_key_ordered": (key_runs.dedup_by_key_ordered, key_runs.DEDUP_BY_KEY_ORDERED_SQL),
    "scan_dataset_partition": (scan_runs.scan_dataset_partition, scan_runs.SCAN_DATASET_PARTITION_SQL),
    "scan_previous_day": (scan_runs.scan_previous_day, scan_runs.SCAN_PREVIOUS_DAY_SQL),
    "scan_day_range": (scan_runs.scan_day_range, scan_runs.SCAN_DAY_RANGE_SQL),
    "scan_partition_list": (scan_runs.scan_partition_list, scan_runs.SCAN_PARTITION_LIST_SQL),
    "fallback_time_report": (report_runs.fallback_time_report, report_runs.FALLBACK_TIME_REPORT_SQL),
    "late_rows_report": (report_runs.late_rows_report, report_runs.LATE_ROWS_REPORT_SQL),
    "project_keyed": (key_runs.project_keyed, key_runs.PROJECT_KEYED_SQL),
    "sql_key_functions": (key_runs.sql_key_functions, key_runs.SQL_KEY_FUNCTIONS_SQL),
    "unpivot_cells": (key_runs.unpivot_cells, key_runs.UNPIVOT_CELLS_SQL),
    "recode_id_to_token": (key_runs.recode_id_to_token, key_runs.RECODE_ID_TO_TOKEN_SQL),
    "recode_token_to_id": (key_runs.recode_token_to_id, key_runs.RECODE_TOKEN_TO_ID_SQL),
    "project_stringify": (key_runs.project_stringify, key_runs.PROJECT_STRINGIFY_SQL),
    "identifier_quality_report": (report_runs.identifier_quality_report,
                                  report_runs.IDENTIFIER_QUALITY_REPORT_SQL),
    "top_identifiers": (report_runs.top_identifiers, report_runs.TOP_IDENTIFIERS_SQL),
    "key_collision_report": (report_runs.key_collision_report, report_runs.KEY_COLLISION_REPORT_SQL),
    "job_status": (scan_runs.job_status, scan_runs.JOB_STATUS_SQL),
    "scan_skip_missing": (scan_runs.scan_skip_missing, scan_runs.SCAN_SKIP_MISSING_SQL),
    "new_partitions_since": (scan_runs.new_partitions_since, scan_runs.NEW_PARTITIONS_SINCE_SQL),
    "label_partitions_ready": (scan_runs.label_partitions_ready, scan_runs.LABEL_PARTITIONS_READY_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield root, con
    con.close()


def _spark_rows(df):
    cols = [F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name)
            if isinstance(f.dataType, (TimestampType, TimestampNTZType)) else F.col(f.name)
            for f in df.schema.fields]
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def _duck_rows(con, sql):
    table = con.sql(sql).to_arrow_table()
    arrays = [a.cast(pa.int64()) if pa.types.is_timestamp(a.type) else a for a in table.columns]
    table = pa.table(arrays, names=table.column_names)
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


@pytest.mark.parametrize("name", sorted(CASES))
def test_run_matches_sql(spark, tables, name):
    root, con = tables
    run, sql = CASES[name]
    spark_cols, spark_rows = _spark_rows(run(spark, root))
    duck_cols, duck_rows = _duck_rows(con, sql)
    assert spark_cols == duck_cols
    assert len(spark_rows) > 0
    assert Counter(spark_rows) == Counter(duck_rows)
