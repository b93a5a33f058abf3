"""Word boundaries and hashes against regular expressions, on texts made up for the test."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from cellpress.llm import words as w

TEXTS = ["Ab c\td", "", None, "é x\n", "a b c d a b c", "  ", "word", "x" * 300, "c\x0bd\x00e  f"]


def test_words_and_hashes_follow_the_text_alone():
    texts = w.as_texts(pa.array(["left out", *TEXTS])[1:])
    found = w.split(texts, w.SPACED)
    hashes = w.span_hashes(texts.data, found.starts, found.ends)
    expected = [x for t in TEXTS for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert [texts.data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends)] == expected
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(expected, hashes)))


def test_window_hashes_are_equal_where_the_words_are():
    h = np.array([1, 2, 3, 4, 5, 6, 7, 1, 2, 3, 4, 5, 6, 9], dtype=np.uint64)
    for length in range(1, 15):
        got = w.window_hashes(h, length)
        windows = [tuple(h[i:i + length]) for i in range(len(h) - length + 1)]
        assert len(got) == len(windows)
        assert len(set(got)) == len(set(windows)) == len(set(zip(windows, got)))
    assert len(w.window_hashes(h, 15)) == 0


def test_slices_cover_all_rows():
    column = pa.array(["a" * n for n in (5, 1, 0, 900, 2, 3)] + [None])
    assert [x for low, high in w.slices(column, 10) for x in range(low, high)] == list(range(7))
