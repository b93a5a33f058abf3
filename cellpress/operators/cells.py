"""Row and cell operators: key, drop, deduplicate, unpivot, sort and combine.

All of them are DataFrame-to-DataFrame functions made of built-in
expressions.  Keyed rows carry ``rowkey`` first; cells are rows of
``rowkey, family, qualifier, value``, all non-null strings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellpress.datasets import FAMILY, PARTITION_COLUMN, TABLENAME_COLUMN, DatasetSpec
from cellpress.functions.text import cell_text, column, stringify

ROWKEY = "rowkey"
CELL_COLUMNS = ("rowkey", "family", "qualifier", "value")
CELL_KEY = ("rowkey", "family", "qualifier")


class ColumnClashError(ValueError):
    """A source that already has a column the keyed rows need."""


def project_keyed(df: DataFrame, spec: DatasetSpec, as_of: int) -> DataFrame:
    """Put the dataset's row key in front of every source column."""
    if ROWKEY in df.columns:
        raise ColumnClashError(f"dataset {spec.name}: source already has a column named {ROWKEY}")
    spec.check_schema(df)
    return df.select(spec.recipe.key(as_of).alias(ROWKEY), *[column(c) for c in df.columns])


def drop_exact(df: DataFrame, name: str = TABLENAME_COLUMN) -> DataFrame:
    """Drop a column only when one of exactly that name (case included) exists."""
    if name not in df.columns:
        return df
    return df.select([column(c) for c in df.columns if c != name])


def _orderable(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.MapType):
        return False
    if isinstance(data_type, T.StructType):
        return all(_orderable(f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return _orderable(data_type.elementType)
    return True


def dedup_by_key(df: DataFrame, keys: tuple[str, ...] = (PARTITION_COLUMN, ROWKEY),
                 order_by: tuple[str, ...] | None = None, count_as: str | None = None) -> DataFrame:
    """Keep one whole row per key.

    The survivor is the smallest row under ``order_by`` followed by every
    other column in table order: ascending, nulls first, text by UTF-8 bytes,
    false before true.  Without ``order_by`` the columns in table order decide,
    so the choice is reproducible across reruns whatever the task order.
    ``count_as`` adds the number of input rows of each key under that name.

    It is a single aggregation with map-side partial aggregation, so a hot
    key is collapsed before the shuffle and never lands whole in one task.
    """
    keys = tuple(keys)
    rest = [c for c in df.columns if c not in keys]
    first = [c for c in (order_by or ()) if c in rest]
    ordered = first + [c for c in rest if c not in first]
    types = {f.name: f.dataType for f in df.schema.fields}
    # Maps have no order; their JSON text stands in for them in the ordering.
    order = F.struct(*[(column(c) if _orderable(types[c]) else F.to_json(column(c))).alias(f"_o{i}")
                       for i, c in enumerate(ordered)])
    row = F.struct(*[column(c).alias(f"_c{i}") for i, c in enumerate(rest)])
    aggs = [F.min_by(row, order).alias("_row")] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(*[column(k) for k in keys]).agg(*aggs)
    payload = {c: F.col("_row").getField(f"_c{i}") for i, c in enumerate(rest)}
    extra = [F.col(count_as)] if count_as else []
    return out.select(*[column(c) if c in keys else payload[c].alias(c) for c in df.columns], *extra)


def unpivot_cells(df: DataFrame, value_columns: list[str] | None = None, ids: tuple[str, ...] = (ROWKEY,),
                  family: str = FAMILY) -> DataFrame:
    """One cell per value column of every row: ``ids..., family, qualifier, value``.

    Values are rendered as cell text first, so a table with mixed types
    unpivots into one string column and nulls become ``''``.  The output has
    exactly rows x columns cells.
    """
    ids = tuple(ids)
    cols = [c for c in df.columns if c not in ids] if value_columns is None else list(value_columns)
    if not cols:
        raise ValueError("no payload column to store as cells")
    types = {f.name: f.dataType for f in df.schema.fields}
    rendered = df.select(*[column(i) for i in ids],
                         *[cell_text(column(c), types[c]).alias(c) for c in cols])
    if len(cols) == 1:
        long = rendered.select(*[column(i) for i in ids], F.lit(cols[0]).alias("qualifier"),
                               column(cols[0]).alias("value"))
    else:
        long = rendered.unpivot(list(ids), [column(c) for c in cols], "qualifier", "value")
    return long.select(*[column(i) for i in ids], F.lit(family).alias("family"), "qualifier", "value")


def sort_cells(cells: DataFrame, partition_by: tuple[str, ...] = (), num_partitions: int | None = None) -> DataFrame:
    """Sort cells ascending by row key bytes, then family, then qualifier, across partitions.

    A range exchange on ``(partition_by..., rowkey)`` followed by a sort
    within each range gives a total order: range ``i`` holds only keys
    below those of range ``i + 1``.
    """
    by = [column(c) for c in partition_by] + [F.col(ROWKEY)]
    ranged = cells.repartitionByRange(num_partitions, *by) if num_partitions else cells.repartitionByRange(*by)
    return ranged.sortWithinPartitions(*[column(c) for c in partition_by], *CELL_KEY)


def union_sources(frames: list[DataFrame], by_name: bool = False, fill: str = "") -> DataFrame:
    """Stack sources without a second dedup.

    By position (the default) names come from the first source and a source
    listed twice contributes twice.  By name, a column a source lacks is
    filled with ``fill``.  Sources should already be rendered as text, so
    no numeric widening can change a value.
    """
    if not frames:
        raise ValueError("nothing to combine")
    if not by_name:
        return reduce(DataFrame.union, frames)
    order: list[str] = []
    for f in frames:
        order.extend(c for c in f.columns if c not in order)
    filled = [f.select(*[column(c) if c in f.columns else F.lit(fill).alias(c) for c in order]) for f in frames]
    return reduce(DataFrame.union, filled)


def cells_of_rows(keyed: DataFrame, spec: DatasetSpec, ids: tuple[str, ...] = (ROWKEY,),
                  drop_tablename: bool = True) -> DataFrame:
    """Cells of keyed rows: every column but the ids, delivery columns and (optionally) ``tablename``."""
    payload = spec.cell_columns([c for c in keyed.columns if c not in ids and c != ROWKEY], drop_tablename)
    return unpivot_cells(keyed, payload, ids)


def text_rows(df: DataFrame, keep: tuple[str, ...] = (ROWKEY,)) -> DataFrame:
    """Every column but ``keep`` rendered as cell text."""
    return stringify(df, [c for c in df.columns if c not in keep])
