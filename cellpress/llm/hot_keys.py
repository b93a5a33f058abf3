"""Joins whose keys may be very frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if over one in so many rows have it, so there are never more hot keys than this.
HOT_KEYS = 1000


def look_up(rows: DataFrame, found: DataFrame, key: str, spread_by: list[str]) -> DataFrame:
    """``rows`` with the other columns of ``found``, which has one row for each ``key``; null where it has none.

    What hot keys lead to is broadcast. Their rows, and those without a key, are spread by
    the columns ``spread_by``, so that no task gets all rows of one key. Other columns of the two don't share names.
    """
    # Both sides may come from the same table; new columns tell them apart.
    others = [c for c in found.columns if c != key]
    found = found.select(F.col(key).alias("_key"), F.struct(*others).alias("_found")).toDF("_key", "_found")
    sizes = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_size"))
    hot = sizes.where(F.col("_size") > rows.count() // HOT_KEYS).select("_hot")
    hot = hot.join(found, F.col("_hot") == F.col("_key"), "left").select("_hot", F.col("_found").alias("_hot_found"))
    alone = F.when(F.col(key).isNull() | F.col("_hot").isNotNull(), F.shiftrightunsigned(F.xxhash64(*spread_by), 1)).otherwise(-1)
    rows = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot"), "left").withColumn("_alone", alone)
    joined = rows.join(found.withColumn("_none", F.lit(-1).cast("bigint")), (F.col(key) == F.col("_key")) & (F.col("_alone") == F.col("_none")), "left")
    value = F.coalesce("_hot_found", "_found")
    return joined.withColumn("_value", value).select(*[c for c in rows.columns if not c.startswith(("_hot", "_alone"))], *[F.col(f"_value.{c}").alias(c) for c in others])
