"""Cell text: how every value of a table is rendered as the string stored in a cell.

The rendering is chosen once per column from the schema, and each choice is a
native expression:

* text unchanged (not trimmed or recased);
* integers in decimal, booleans ``true``/``false``;
* floats and doubles in the shortest text that reads back exactly, with E
  notation below 0.001 and from 10^7 (``0.25``, ``1.0``, ``1.0E-4``);
* decimals as plain digits;
* dates as ``yyyy-MM-dd``;
* timestamps as ``yyyy-MM-dd HH:mm:ss`` plus a fraction that always has at
  least one digit (``.0`` for whole seconds) in the session time zone;
* binary as upper-case hex of all bytes;
* arrays, maps and structs as JSON;
* null of any type as ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Quote a column name so dots and other characters are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quote(name))


def cell_text(c: Column, data_type: T.DataType) -> Column:
    """Render one column of the given type as cell text; null becomes ``''``."""
    if isinstance(data_type, T.StringType):
        text = c
    elif isinstance(data_type, T.BinaryType):
        text = F.hex(c)
    elif isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        text = F.to_json(c)
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        plain = c.cast("string")
        text = F.when(F.date_format(c, "SSSSSS") == F.lit("000000"), F.concat(plain, F.lit(".0"))).otherwise(plain)
    elif isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def stringify(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Render the given columns (default: all) of ``df`` as cell text, keeping the others."""
    wanted = set(df.columns if columns is None else columns)
    return df.select([
        cell_text(column(f.name), f.dataType).alias(f.name) if f.name in wanted else column(f.name)
        for f in df.schema.fields
    ])
