"""Remove passages that a corpus has had before, word by word exactly.

A passage repeats if a window of twenty words does. Not all windows are compared:
anchors of eight words are hashed only at the places that a difference cover
names, 0, 1, 3 and 9 modulo 13 from a text's start. Any two places have a common
distance below 13 to such places, so two equal windows always share an anchor. Only
windows that hold an anchor known to several blocks of documents are then compared
themselves, which extends each match to its full length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellpress.llm.blocks import LATER, OTHERS, SENT, block_count, contains, exchange, in_blocks, parts, received, send
from cellpress.llm.words import SPACED, Words, as_texts, slices, span_hashes, split, window_hashes

WINDOW = 20

#: Every difference modulo the period is one of two places of the cover.
PERIOD, COVER = 13, (0, 1, 3, 9)

_ANCHOR = WINDOW - PERIOD + 1
_LAST = np.iinfo(np.int64).max


def _ordered(table: pa.Table) -> pa.Table:
    """Documents by id, those without one last; equal ids by text."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def _hashed(table: pa.Table):
    """For each slice of a block's documents: its row range, texts, words and word hashes."""
    column = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    for low, high in slices(column):
        texts = as_texts(column.slice(low, high - low))
        words = split(texts, SPACED)
        yield low, high, texts, words, span_hashes(texts.data, words.starts, words.ends)


def _anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of some texts."""
    starts = words.windows(_ANCHOR)
    place = (starts - np.repeat(words.first[:-1], words.counts)[starts]) % PERIOD
    starts = starts[np.isin(place, COVER)]
    return starts, window_hashes(hashes, _ANCHOR)[starts] if len(starts) else np.zeros(0, np.uint64)


def _windows(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = words.windows(WINDOW)
    return starts, window_hashes(hashes, WINDOW)[starts] if len(starts) else np.zeros(0, np.uint64)


def _near_anchors(words: Words, starts: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Which windows hold one of some anchors."""
    reach = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(reach, np.maximum(anchors - (WINDOW - _ANCHOR), 0), 1)
    np.add.at(reach, anchors + 1, -1)
    return np.cumsum(reach)[starts] > 0


def _removed(words: Words, repeated: np.ndarray) -> np.ndarray:
    """Which words lie in the windows that start at ``repeated``."""
    cover = np.zeros(len(words.starts) + 1, dtype=np.int64)
    cover[repeated] += 1
    np.add.at(cover, repeated + WINDOW, -1)
    return np.cumsum(cover)[:-1] > 0


def kept_texts(texts, words: Words, removed: np.ndarray) -> list[bytes]:
    """The words that are left of each text, one space apart."""
    text = words.text_of()[~removed]
    starts, ends = words.starts[~removed], words.ends[~removed]
    edges = np.zeros(len(texts.data) + 1, dtype=np.int32)
    edges[starts] += 1
    np.add.at(edges, ends, -1)
    inside = np.cumsum(edges[:-1]) > 0
    # A kept word that isn't its text's last takes the byte behind it along, as its space.
    spaces = ends[:-1][text[1:] == text[:-1]]
    data = texts.data.copy()
    data[spaces] = 32
    inside[spaces] = True
    ends = np.concatenate([[0], np.cumsum(inside)])[texts.offsets]
    data = data[inside].tobytes()
    return [data[a:b] for a, b in zip(ends[:-1], ends[1:])]


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", blocks: int | None = None) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text without the words of passages that occur earlier.

    Earlier means in a document with a smaller id, or before in the same one. All
    windows are judged on the texts as they came. Words are separated by white
    space; ``kept`` has one space between them. Documents without an id come
    last. Of equal ids, and of no ids, every row is a document of its own. Null
    and empty texts have no words.
    """
    blocks = blocks or block_count(docs, text_col)
    placed, to = in_blocks(docs, blocks, id_col, text_col), parts(blocks)

    def list_anchors(key, table):
        found = [_anchors(words, hashes)[1] for *_, words, hashes in _hashed(table)]
        keys = np.unique(np.concatenate(found))
        return send(key[0].as_py(), keys, to, np.ones(len(keys), np.int64))

    def list_windows(key, table, shared):
        table, anchors = _ordered(table), np.sort(received(shared)[1])
        ids = table["doc_id"].fill_null(_LAST).to_numpy()
        keys, first = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for low, _, _, words, hashes in _hashed(table) if len(anchors) else ():
            places, held = _anchors(words, hashes)
            starts, windows = _windows(words, hashes)
            near = _near_anchors(words, starts, places[contains(anchors, held)])
            keys.append(windows[near])
            first.append(ids[low + words.text_of()[starts[near]]])
        keys, at = np.unique(np.concatenate(keys), return_index=True)
        return send(key[0].as_py(), keys, to, np.concatenate(first)[at])

    def drop(key, table, later):
        table, elsewhere = _ordered(table), np.sort(received(later)[1])
        parts = [(low, high, texts, words, *_windows(words, hashes)) for low, high, texts, words, hashes in _hashed(table)]
        windows = np.concatenate([np.zeros(0, np.uint64), *[p[5] for p in parts]])
        repeated = np.ones(len(windows), dtype=bool)
        repeated[np.unique(windows, return_index=True)[1]] = False
        repeated |= contains(elsewhere, windows)
        counts, gone, kept, at = [], [], [], 0
        for low, high, texts, words, starts, _ in parts:
            removed = _removed(words, starts[repeated[at:at + len(starts)]])
            at += len(starts)
            counts += words.counts.tolist()
            gone += np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first]).tolist()
            kept += kept_texts(texts, words, removed)
        return pa.Table.from_arrays([table["doc_id"], pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary())],
                                    ["doc_id", "n_words", "n_removed", "kept"])

    shared = exchange(placed.groupBy("block").applyInArrow(list_anchors, SENT), blocks, OTHERS, keys_only=True)
    windows = placed.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(list_windows, SENT)
    later = exchange(windows, blocks, LATER, keys_only=True)
    return placed.groupBy("block").cogroup(later.groupBy("block")).applyInArrow(
        drop, "doc_id bigint, n_words bigint, n_removed bigint, kept binary").selectExpr("doc_id", "n_words", "n_removed", "cast(kept as string) as kept")


def repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words, how many of them repeat earlier passages, and a digest of the rest."""
    return drop_repeats(spark.read.parquet(f"{root}/documents.parquet")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) as kept_sha256")
