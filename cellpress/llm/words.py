"""Words of whole texts as NumPy arrays: boundaries, hashes and hashes of word windows.

Everything works on the UTF-8 bytes of many texts at once, so that a task
spends its time in vectorised code. Both word definitions used in this
package separate words by ASCII bytes only, which makes splitting bytes the
same as splitting characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: Texts are processed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Word bytes: everything but space and the control characters 9 to 13.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False

#: Word bytes: ASCII digits, ASCII letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BYTE_VALUES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WINDOW_BASE = 0xD6E8FEB86659FD93


class _Powers:
    """Powers of a 64-bit odd number, extended on demand."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, SLICE_BYTES + 1), self.base, dtype=np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


@dataclass
class Texts:
    """Concatenated UTF-8 bytes of some texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of some texts; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, length: int) -> np.ndarray:
        """Indices of the words at which ``length`` words of one text start."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))
        return np.flatnonzero(left >= length)


def as_texts(column: pa.Array) -> Texts:
    """The bytes of a string column; a null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def split(texts: Texts, word_bytes: np.ndarray) -> Words:
    """Maximal runs of word bytes inside each text."""
    inside = word_bytes[texts.data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = texts.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans that depend on the bytes of each span alone."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _UP.upto(len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of each ``length`` consecutive word hashes, at every start that has so many after it."""
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    power = lambda n: np.uint64(pow(_WINDOW_BASE, n, 2**64))
    total, width, part, step = None, 0, hashes, 1
    while True:
        if length & step:
            if total is None:
                total, width = part, step
            else:
                n = len(hashes) - width - step + 1
                total, width = total[:n] * power(step) + part[width:width + n], width + step
        if step * 2 > length:
            return mix(total)
        part = part[:-step] * power(step) + part[step:]
        step *= 2


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` bytes of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(column):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + size, "right")))
        yield low, high
        low = high


def add_columns(df: DataFrame, text_col: str, schema: str, make: Callable[[], Callable], keep: list[str] | None = None) -> DataFrame:
    """``df`` with columns computed from its whole texts, slice by slice.

    ``make()`` runs once in each task and returns a function from a string
    array to the arrays of ``schema``. ``keep`` names the columns to carry
    along (all by default); one that has the name of a new column, in any case,
    gives way to it.
    """
    added = _parse_datatype_string(schema)
    kept = [f for f in df.schema.fields if (keep is None or f.name in keep) and f.name.lower() not in added.names]
    # Numbered names inside, since names with dots can't be passed to mapInArrow.
    names = [f"c{i}" for i in range(len(kept) + len(added))]
    out = StructType([StructField(n, f.dataType) for n, f in zip(names, kept + added.fields)])
    source = df.select(*[df[f"`{f.name}`"].alias(n) for n, f in zip(names, kept)], df[f"`{text_col}`"].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            texts = batch.column(len(kept))
            for low, high in slices(texts):
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + list(compute(texts.slice(low, high - low))), names)

    return source.mapInArrow(run, out).toDF(*[f.name for f in kept + added.fields])
