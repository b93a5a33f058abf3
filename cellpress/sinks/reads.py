"""Reading cell tables back: wide rows, key-prefix lookups and hot identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpress.functions.text import column


def pivot_rows(state: DataFrame, qualifiers: list[str]) -> DataFrame:
    """One row per row key and one text column per qualifier (null where the key has no such cell).

    The qualifiers are given, so the pivot needs no extra pass to find them.
    """
    wide = state.groupBy("rowkey").pivot("qualifier", list(qualifiers)).agg(F.first("value"))
    return wide.select("rowkey", *[column(q) for q in qualifiers])


def prefix_scan(state: DataFrame, prefix: str) -> DataFrame:
    """Cells whose row key starts with ``prefix``: a predicate Spark pushes into the file scan."""
    return state.where(F.col("rowkey").startswith(prefix))


def most_frequent(df: DataFrame, col: str) -> str:
    """The most frequent non-null exact value of a column (ties: smallest value)."""
    top = (df.where(column(col).isNotNull()).groupBy(column(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("v").asc()).limit(1).collect())
    if not top:
        raise LookupError(f"column {col} has no values")
    return top[0]["v"]
