"""The key functions as SQL functions.

``register_key_functions`` defines four session-scoped SQL functions whose
bodies are plain SQL expressions, so Catalyst inlines them into the calling
query and they run in generated code like any built-in:

* ``reverse_string(id)``                          -- the single key
* ``format_rowkey(id1, id2, period)``             -- the pair-period key
* ``valid_timestamp(start, end)``                 -- the first valid time
* ``format_label_rowkey(node, type_word, date)``  -- the label key

``valid_timestamp`` uses the run's ``as_of`` for its fallback.  A null
identifier fails the query, naming the function argument.  ``type_word`` is
recoded over the base-36 alphabet ``0-9a-z``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cellpress.functions.keys import fallback_time
from cellpress.functions.recode import MAX_ID


def _required(arg: str) -> str:
    return (f"CASE WHEN CAST({arg} AS STRING) IS NULL "
            f"THEN raise_error('null identifier in argument {arg}') "
            f"ELSE CAST({arg} AS STRING) END")


def _label_code(arg: str) -> str:
    # Base-36 reading of the type word; a symbol outside 0-9a-z or a value
    # above the 64-bit range fails the query.
    stripped = f"regexp_replace({arg}, '^0+', '')"
    return (
        f"CASE WHEN {arg} IS NULL THEN NULL "
        f"WHEN length({arg}) <> length(regexp_replace({arg}, '[^0-9a-z]', '')) "
        f"THEN raise_error(concat('symbol outside the alphabet in token ', {arg})) "
        f"WHEN length({stripped}) > 13 OR "
        f"aggregate(split({stripped}, ''), CAST(0 AS DECIMAL(38,0)), "
        f"(acc, s) -> CASE WHEN s = '' THEN acc ELSE CAST(acc * 36 + (instr('0123456789abcdefghijklmnopqrstuvwxyz', s) - 1) AS DECIMAL(38,0)) END) "
        f"> CAST({MAX_ID} AS DECIMAL(38,0)) "
        f"THEN raise_error(concat('token exceeds {MAX_ID}: ', {arg})) "
        f"ELSE CAST(aggregate(split({stripped}, ''), CAST(0 AS DECIMAL(38,0)), "
        f"(acc, s) -> CASE WHEN s = '' THEN acc ELSE CAST(acc * 36 + (instr('0123456789abcdefghijklmnopqrstuvwxyz', s) - 1) AS DECIMAL(38,0)) END) "
        f"AS BIGINT) END"
    )


def register_key_functions(spark: SparkSession, as_of: int) -> list[str]:
    """Define the four key functions as temporary SQL functions; return their names."""
    fallback = fallback_time(as_of)
    statements = {
        "reverse_string": (
            "CREATE OR REPLACE TEMPORARY FUNCTION reverse_string(id STRING) RETURNS STRING "
            f"RETURN reverse({_required('id')})"
        ),
        "format_rowkey": (
            "CREATE OR REPLACE TEMPORARY FUNCTION format_rowkey(id1 STRING, id2 STRING, period STRING) "
            "RETURNS STRING RETURN concat_ws('_', "
            f"reverse({_required('id1')}), reverse({_required('id2')}), coalesce(period, 'null'))"
        ),
        "valid_timestamp": (
            "CREATE OR REPLACE TEMPORARY FUNCTION valid_timestamp(start_time STRING, end_time STRING) "
            "RETURNS STRING RETURN CASE "
            "WHEN start_time IS NULL OR start_time NOT IN ('0', '') THEN start_time "
            "WHEN end_time IS NULL OR end_time NOT IN ('0', '') THEN end_time "
            f"ELSE '{fallback}' END"
        ),
        "format_label_rowkey": (
            "CREATE OR REPLACE TEMPORARY FUNCTION format_label_rowkey(node STRING, type_word STRING, date STRING) "
            "RETURNS STRING RETURN concat_ws('_', "
            f"reverse({_required('node')}), CAST({_label_code('type_word')} AS STRING), coalesce(date, 'null'))"
        ),
    }
    for sql in statements.values():
        spark.sql(sql)
    return list(statements)
