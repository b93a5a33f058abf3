"""Row-key expressions.

Every key is a native Spark expression, so key derivation stays inside
whole-stage generated code and can be pushed, folded and pruned by Catalyst.

Key shapes:

* single:        ``rev(id)``
* pair-period:   ``rev(id1)_rev(id2)_period``
* pair-interval: ``rev(id1)_rev(id2)_first_valid(start, end)``
* label:         ``rev(node)_code(type)_date``

``rev`` reverses by code points and keeps case and white space.  Reversing an
identifier moves its fast-changing trailing digits to the front, which spreads
sequential identifiers over the whole key space.  ``_`` is not escaped, so keys
built from identifiers that contain ``_`` may collide; times are not padded and
so sort as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellpress.functions.recode import token_to_id_literal

# The far-future fallback time is the run's as_of instant plus this many
# seconds (7,200 days).
FALLBACK_OFFSET_SECONDS = 622_080_000

# Text of a missing period or time inside a key.
NULL_PART = "null"

# Time texts that do not count as a usable time.
UNUSABLE_TIMES = ("0", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _name(c: Column | str) -> str:
    return c if isinstance(c, str) else str(c)


def _text(c: Column | str) -> Column:
    return _col(c).cast("string")


def required_id(c: Column | str, name: str | None = None) -> Column:
    """The identifier as text; a null identifier fails the job, naming the column."""
    label = name or _name(c)
    text = _text(c)
    return F.when(text.isNull(), F.raise_error(F.lit(f"null identifier in column {label}"))).otherwise(text)


def rev(c: Column | str, name: str | None = None) -> Column:
    """Reverse an identifier by code points; null fails the job."""
    return F.reverse(required_id(c, name))


def key_single(id_col: Column | str, name: str | None = None) -> Column:
    """Key by one reversed identifier."""
    return rev(id_col, name)


def period_part(period: Column | str) -> Column:
    """A period as used in a key: its text unchanged, or ``null`` when missing."""
    return F.coalesce(_text(period), F.lit(NULL_PART))


def key_pair_period(id1: Column | str, id2: Column | str, period: Column | str,
                    names: tuple[str, str] | None = None) -> Column:
    """Key by an ordered pair of reversed identifiers and an unreversed period."""
    n1, n2 = names or (None, None)
    return F.concat_ws("_", rev(id1, n1), rev(id2, n2), period_part(period))


def fallback_time(as_of: int) -> int:
    """The far-future time used when neither of two times is usable."""
    return int(as_of) + FALLBACK_OFFSET_SECONDS


def _usable(text: Column) -> Column:
    # A null time counts as usable, so it is returned as null.
    return text.isNull() | ~text.isin(*UNUSABLE_TIMES)


def time_first_valid(start: Column | str, end: Column | str, as_of: int) -> Column:
    """The first usable of two times, as text.

    Times are compared as decimal text; only ``'0'`` and ``''`` are unusable.
    A null start gives null, as does an unusable start with a null end.  When
    both are unusable the result is ``as_of + 622080000``.
    """
    s, e = _text(start), _text(end)
    return (F.when(_usable(s), s)
            .when(_usable(e), e)
            .otherwise(F.lit(str(fallback_time(as_of)))))


def key_pair_interval(id1: Column | str, id2: Column | str, start: Column | str, end: Column | str,
                      as_of: int, names: tuple[str, str] | None = None) -> Column:
    """Key an interval row by its ordered pair and the first valid of its two times."""
    return key_pair_period(id1, id2, time_first_valid(start, end, as_of), names)


def label_code(type_word: str) -> Column:
    """The decimal code of an entity type word, read as a base-36 number."""
    return F.lit(str(token_to_id_literal(type_word)))


def key_label(node: Column | str, type_word: str | Column, date: Column | str,
              name: str | None = None) -> Column:
    """Key a label row by reversed node, type code and date.

    ``type_word`` is a literal word such as ``person``; a column of words is
    recoded row by row.
    """
    if isinstance(type_word, str):
        code = label_code(type_word)
    else:
        from cellpress.functions.recode import token_to_id
        code = token_to_id(type_word).cast("string")
    return F.concat_ws("_", rev(node, name), code, period_part(date))


def split_pair_key(rowkey: Column | str) -> tuple[Column, Column, Column]:
    """Split a pair key into its two identifiers and its period.

    The first identifier is the text before the first ``_`` reversed, the
    second the text between the first and second ``_`` reversed, the period
    the rest.  Identifiers that contain ``_`` do not split back correctly.
    """
    k = _col(rowkey)
    parts = F.split(k, "_", 3)
    return (F.reverse(F.get(parts, 0)),
            F.reverse(F.get(parts, 1)),
            F.get(parts, 2))


def key_prefix(identifier: str) -> str:
    """The row-key prefix of all keys whose first identifier is ``identifier``."""
    return identifier[::-1] + "_"
