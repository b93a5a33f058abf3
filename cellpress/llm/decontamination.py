"""Find passages of benchmark items in a corpus by Wu-Manber multi-pattern search.

The patterns are the windows of ten words of every benchmark item. The search
moves over a text in blocks of two words. A shift table says how far the end
of the nearest possible occurrence lies behind a block, so that most positions
are never looked at. Where the shift is zero, a bucket lists the patterns that
end in this block, and comparing their words one by one confirms an occurrence.
Each different window is one pattern with a list of its items, so repeated words and
passages that many items share cost no more than others.

The patterns are sent to every task in groups of a fixed size. A larger
benchmark takes further passes over the corpus, never a larger broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpress.llm.words import ALPHANUMERIC, LOWER, Words, add_columns, as_texts, mix, span_hashes, split, window_hashes

#: Bytes of benchmark text whose patterns are searched for in one pass.
PASS_BYTES = 16 << 20

_SHIFT_BITS = 20
_FOUND = "struct<passages:array<struct<start:int,words:int>>,items:array<string>>"


def _hashed_words(texts) -> tuple[Words, np.ndarray]:
    texts = as_texts(texts)
    data = LOWER[texts.data]
    words = split(texts, ALPHANUMERIC)
    return words, span_hashes(data, words.starts, words.ends)


class PatternTable:
    """Shift table and buckets of the patterns that have one length in words. Equal patterns are one, however many items have them."""

    def __init__(self, length: int, words: np.ndarray, starts: np.ndarray, items: np.ndarray):
        """``words``: the word hashes of all items; ``starts``: where patterns begin among them; ``items``: the item each comes from."""
        self.length, self.block, self.words = length, min(2, length), words
        self.longest_shift = length - self.block + 1
        whole = window_hashes(words, length)[starts]
        order = np.lexsort((items, whole))
        whole, starts, items = whole[order], starts[order], items[order]
        new = np.append(True, whole[1:] != whole[:-1])
        pairs = np.flatnonzero(new | np.append(True, items[1:] != items[:-1]))
        items, first = items[pairs], np.flatnonzero(new[pairs])
        whole, starts = whole[new], starts[new]
        # Patterns of the same items, such as those of a long common passage, share one list of them.
        _, at, of = np.unique(np.add.reduceat(mix(items.astype(np.uint64) + np.uint64(1)), first), return_index=True, return_inverse=True)
        ends = np.append(first[1:], len(items))
        self.item_lists = [items[first[i]:ends[i]] for i in at]

        blocks = window_hashes(words, self.block)
        self.shift = np.full(1 << _SHIFT_BITS, self.longest_shift, dtype=np.uint8)
        for end in range(self.block, length + 1):
            np.minimum.at(self.shift, self._slot(blocks[starts + end - self.block]), length - end)
        # A bucket for each last block, in which patterns are ordered by their hashes.
        self.suffixes, bucket = np.unique(blocks[starts + length - self.block], return_inverse=True)
        keys = self._key(bucket, whole)
        order = np.argsort(keys)
        self.keys, self.starts, self.lists = keys[order], starts[order], of.ravel()[order]

    @staticmethod
    def _key(bucket: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return bucket.astype(np.uint64) << np.uint64(40) | whole >> np.uint64(24)

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64)

    def search(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences, and the numbers of their lists of items."""
        starts = words.windows(self.length)
        if not len(starts):
            return starts, starts
        blocks = window_hashes(hashes, self.block)
        # One block in each stretch of ``longest_shift`` ends is looked at; its shift rules out the ends before it.
        ends = np.arange(self.length - self.block, len(blocks), self.longest_shift)
        shifts = self.shift[self._slot(blocks[ends])]
        ends, shifts = ends[shifts < self.longest_shift], shifts[shifts < self.longest_shift]
        steps = np.arange(self.longest_shift)
        near = (ends[:, None] + steps)[steps >= shifts[:, None]]
        near = near[near < len(blocks)]
        near = near[self.shift[self._slot(blocks[near])] == 0]
        bucket = np.minimum(np.searchsorted(self.suffixes, blocks[near]), len(self.suffixes) - 1)
        found = self.suffixes[bucket] == blocks[near]
        first, bucket = near[found] + self.block - self.length, bucket[found]
        if not len(first):
            return first, first
        keys = self._key(bucket, window_hashes(hashes, self.length)[first])
        low, high = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        # Mostly one pattern at most; more if their hashes begin alike.
        pattern = np.arange((high - low).sum()) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)
        first = np.repeat(first, high - low)
        for k in range(self.length):
            same = hashes[first + k] == self.words[self.starts[pattern] + k]
            first, pattern = first[same], pattern[same]
        inside = np.isin(first, starts)
        return first[inside], self.lists[pattern[inside]]


def pattern_tables(texts: pa.Array, window: int) -> list[PatternTable]:
    """Tables of the windows of all items; an item of fewer words, but not none, is one pattern."""
    words, hashes = _hashed_words(texts)
    item, counts = words.text_of(), words.counts
    tables = []
    for length in sorted({min(int(n), window) for n in np.unique(counts) if n}):
        starts = words.windows(length)
        if length < window:
            starts = starts[counts[item[starts]] == length]
        tables.append(PatternTable(length, hashes, starts, item[starts]))
    return tables


def _covered_runs(words: Words, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last words of the runs of covered words inside each text."""
    heads, tails = covered.copy(), covered.copy()
    heads[1:] &= ~covered[:-1]
    tails[:-1] &= ~covered[1:]
    edges = words.first[1:-1]
    edges = edges[(edges > 0) & (edges < len(covered))]
    heads[edges], tails[edges - 1] = covered[edges], covered[edges - 1]
    return np.flatnonzero(heads), np.flatnonzero(tails)


def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_text_col: str = "text",
                  item_id_col: str = "item_id", window: int = 10, keep: list[str] | None = None,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``passages``, the places where windows of benchmark items occur, and their ``items``.

    A word is a run of ASCII letters, digits and non-ASCII characters, in
    lower case. A passage has its first word's position from 0 and its number of
    words. ``items`` has the ids of all items with a window in the text, each once; those without an id count for
    passages alone. A benchmark that takes several passes can give passages that overlap. Null and empty texts have no words
    and no passages; items without words match nothing; repeated rows are searched alike.
    Existing columns named ``n_words``, ``passages`` or ``items`` are replaced.
    """
    spark = docs.sparkSession
    items = items.select(F.col(f"`{item_id_col}`").cast("string").alias("item_id"),
                         F.col(f"`{item_text_col}`").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // pass_bytes) or 1
    carried = [c for c in docs.columns if c.lower() not in ("n_words", "passages", "items")] if keep is None else keep
    out, found, prefix = docs, [], "_passages"
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix = f"_{prefix}"
    for k in range(passes):
        group = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        ids = group["item_id"].to_pylist()
        texts = group["text"].combine_chunks() if len(ids) else pa.array([], pa.string())
        tables = spark.sparkContext.broadcast((ids, pattern_tables(texts, window)))
        last = k == passes - 1
        found.append(f"{prefix}_{k}")
        out = add_columns(out, text_col, f"n_words bigint, {found[-1]} {_FOUND}", _searcher(tables),
                          [*carried, *([] if last else [text_col]), *found[:-1]])
    every = lambda part: F.concat(*[F.col(f)[part] for f in found])
    return out.select(*[F.col(f"`{c}`") for c in carried], "n_words", every("passages").alias("passages"), F.array_distinct(every("items")).alias("items"))


def _searcher(tables):
    place, kind = pa.struct([("start", pa.int32()), ("words", pa.int32())]), pa.list_(pa.string())

    def make():
        ids, by_length = tables.value

        def search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
            words, hashes = _hashed_words(texts)
            text_of, edges, items = words.text_of(), np.zeros(len(hashes) + 1, np.int64), [None] * len(texts)
            for table in by_length:
                first, lists = table.search(words, hashes)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + table.length, -1)
                n = len(table.item_lists)
                for pair in np.unique(text_of[first] * n + lists).tolist():
                    items[pair // n] = (items[pair // n] or set()).union(table.item_lists[pair % n].tolist())
            heads, tails = _covered_runs(words, np.cumsum(edges[:-1]) > 0)
            text = text_of[heads]
            rows = pa.StructArray.from_arrays([pa.array((heads - words.first[text]).astype(np.int32)), pa.array((tails - heads + 1).astype(np.int32))], fields=list(place))
            offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
            named = pa.array([[ids[i] for i in sorted(found or ()) if ids[i] is not None] for found in items], kind)
            return pa.array(words.counts), pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, rows), named], ["passages", "items"])

        return search

    return make


def hit_words(passages: str = "passages") -> F.Column:
    """The number of words of a text that lie in any of its passages."""
    # Passages in order of their starts: each adds the words behind the furthest end so far.
    step = lambda a, p: F.struct(
        (a["n"] + F.greatest(F.lit(0), p["start"] + p["words"] - F.greatest(a["end"], p["start"]))).alias("n"),
        F.greatest(a["end"], p["start"] + p["words"]).alias("end"))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(passages), start, step, lambda a: a["n"].cast("bigint"))


def remove_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no window of any benchmark item, with their own columns."""
    marked = find_passages(docs.withColumn("_all", F.struct("*")), items, text_col, keep=["_all"])
    return marked.where(F.size("passages") == 0).select("_all.*")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items with an id that they come from."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"), keep=["doc_id"])
    items = F.array_sort("items")
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"))
