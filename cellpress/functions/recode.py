"""Recoding between text tokens and 64-bit numbers over an alphabet.

A token is read most significant symbol first; symbol ``i`` of the alphabet has
value ``i``.  With the default alphabet ``0-9a-z`` a token is a base-36 number,
which is how entity type words become the numeric codes inside label keys.

Both directions are native Spark expressions (higher-order ``aggregate`` over
the token's symbols or the number's digits), so they run inside generated code
on every executor; no Python runs per row.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default alphabet: digits, then lower-case Latin letters (base 36).
DEFAULT_ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyz"

# The largest value a token may have (a signed 64-bit integer).
MAX_ID = 9_223_372_036_854_775_807


def check_alphabet(alphabet: str) -> str:
    """Reject alphabets with fewer than two symbols or a repeated symbol."""
    if len(alphabet) < 2:
        raise ValueError(f"an alphabet needs at least two symbols, got {alphabet!r}")
    if len(set(alphabet)) != len(alphabet):
        raise ValueError(f"alphabet {alphabet!r} repeats a symbol")
    return alphabet


def _max_digits(base: int) -> int:
    # The most significant digits a value up to MAX_ID can need in this base.
    return int(math.floor(math.log(MAX_ID, base))) + 2


def token_to_id_literal(token: str, alphabet: str = DEFAULT_ALPHABET) -> int:
    """Recode one literal token on the driver, for constants such as type words."""
    check_alphabet(alphabet)
    base = len(alphabet)
    value = 0
    for symbol in token:
        digit = alphabet.find(symbol)
        if digit < 0:
            raise ValueError(f"symbol {symbol!r} of token {token!r} is not in the alphabet")
        value = value * base + digit
        if value > MAX_ID:
            raise ValueError(f"token {token!r} exceeds {MAX_ID}")
    return value


def token_to_id(token: Column | str, alphabet: str = DEFAULT_ALPHABET) -> Column:
    """Recode a token column to ``bigint``.

    ``''`` gives 0 and leading zero symbols add nothing.  A symbol outside the
    alphabet, or a value above ``9223372036854775807``, fails the job.  Null
    gives null.
    """
    check_alphabet(alphabet)
    base = len(alphabet)
    t = F.col(token) if isinstance(token, str) else token
    zero = re.escape(alphabet[0])
    # Leading zero symbols carry no value; dropping them bounds the length.
    digits_text = F.regexp_replace(t, rf"\A(?:{zero})+", "")
    symbols = F.split(digits_text, "")
    alpha = F.lit(alphabet)
    bad_symbol = F.exists(symbols, lambda s: (s != F.lit("")) & (F.instr(alpha, s) == 0))
    too_long = F.length(digits_text) > F.lit(_max_digits(base) - 1)
    value = F.aggregate(
        symbols,
        F.lit(0).cast("decimal(38,0)"),
        lambda acc, s: F.when(s == F.lit(""), acc).otherwise(
            (acc * F.lit(base) + (F.instr(alpha, s) - F.lit(1))).cast("decimal(38,0)")),
    )
    return (F.when(t.isNull(), F.lit(None).cast("bigint"))
            .when(bad_symbol, F.raise_error(F.concat(F.lit("symbol outside the alphabet in token "), t)))
            .when(too_long | (value > F.lit(MAX_ID).cast("decimal(38,0)")),
                  F.raise_error(F.concat(F.lit(f"token exceeds {MAX_ID}: "), t)))
            .otherwise(value.cast("bigint")))


def id_to_token(number: Column | str, alphabet: str = DEFAULT_ALPHABET) -> Column:
    """Recode a non-negative integer column to its token, the inverse of ``token_to_id``.

    Digits run most significant first, without leading zero symbols; 0 gives
    ``''``; null gives null; a negative number fails the job.
    """
    check_alphabet(alphabet)
    base = len(alphabet)
    n = (F.col(number) if isinstance(number, str) else number).cast("bigint")
    alpha = F.lit(alphabet)
    dec = "decimal(20,0)"
    b = F.lit(base).cast(dec)

    def step(acc: Column, _: Column) -> Column:
        digit = acc["rest"] % b
        return F.struct(
            ((acc["rest"] - digit) / b).cast(dec).alias("rest"),
            F.concat(F.substr(alpha, digit.cast("int") + F.lit(1), F.lit(1)), acc["text"]).alias("text"),
        )

    digits = F.aggregate(
        F.sequence(F.lit(1), F.lit(_max_digits(base))),
        F.struct(n.cast(dec).alias("rest"), F.lit("").alias("text")),
        step,
        lambda acc: acc["text"],
    )
    zero = re.escape(alphabet[0])
    token = F.regexp_replace(digits, rf"\A(?:{zero})+", "")
    return (F.when(n.isNull(), F.lit(None).cast("string"))
            .when(n < 0, F.raise_error(F.concat(F.lit("negative number has no token: "), n.cast("string"))))
            .otherwise(token))
