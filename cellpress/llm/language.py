"""Tell the language of texts with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector is the product
of its letters' vectors, each rotated by its place, so that "abc" and "bca" have
nothing in common. A text's vector is the sum of its trigrams' vectors, and a
language's prototype is the sum of the vectors of its labelled texts, each
scaled to length one. The prototype with the largest cosine names the language.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpress.llm.words import add_columns

DIMENSIONS = 1024

#: What a text without letters is said to be.
UNDETERMINED = "und"

#: A text is in a learned language if it scores at least half of what all but this share of the labelled texts of its variety do.
OUTLIERS = 0.01

#: Symbols: 0 for anything between words, 1 to 26 for a to z; other letters share the rest by code point.
_SYMBOLS = 128

#: Powers of two up to the number of possible trigrams.
_VARIETIES = 22

#: Texts whose trigram counts are held at once, and trigrams whose vectors are.
_TEXTS, _TRIGRAMS = 128, 4096

#: Prototypes are summed in whole numbers, so that the sum doesn't depend on its order.
_UNIT = 1 << 20


class Profiler:
    """Turns texts into their vectors."""

    def __init__(self, dimensions: int = DIMENSIONS):
        letters = np.random.default_rng(1009).integers(0, 2, (_SYMBOLS, dimensions), dtype=np.int8) * 2 - 1
        self.places = [np.roll(letters, 2 - place, axis=1) for place in range(3)]
        self.rank = np.zeros(_SYMBOLS**3, dtype=np.int32)
        points = range(0x110000)
        lowered = np.fromiter((ord(x) if len(x := chr(i).lower()) == 1 else i for i in points), np.int32, len(points))
        alphabetic = np.fromiter((chr(i).isalpha() for i in points), bool, len(points))
        self.symbol = np.where(alphabetic, np.where((lowered > 96) & (lowered < 123), lowered - 96, 27 + lowered % (_SYMBOLS - 27)), 0).astype(np.int32)

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        """One row for each text; a text without letters has zeros."""
        return self.profiles(texts)[0]

    def profiles(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The vectors, and the variety of each text: about how many different trigrams it has, as a power of two.

        A long text that repeats a few words has as little variety as a short one, and scores like one.
        """
        total = np.zeros(len(texts))
        out = np.zeros((len(texts), self.places[0].shape[1]), dtype=np.float32)
        for at in range(0, len(texts), _TEXTS):
            part = texts[at:at + _TEXTS]
            # Two blanks between texts keep trigrams from reaching over.
            points = np.frombuffer("".join(f" {t or ''} " for t in part).encode("utf-32-le", "replace"), dtype=np.uint32)
            text = np.repeat(np.arange(len(part), dtype=np.int32), [len(t or "") + 2 for t in part])
            symbols = self.symbol[points]
            kept = np.ones(len(symbols), dtype=bool)
            kept[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0) | (text[1:] != text[:-1])
            symbols, text = symbols[kept], text[kept]
            codes = (symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:]
            inside = (text[:-2] == text[2:]) & (symbols[1:-1] + symbols[2:] > 0)
            codes, text = codes[inside], text[:-2][inside]
            total[at:at + len(part)] = np.bincount(text, minlength=len(part))
            seen = np.zeros(_SYMBOLS**3, dtype=bool)
            seen[codes] = True
            trigrams = np.flatnonzero(seen)
            self.rank[trigrams] = np.arange(len(trigrams))
            which = self.rank[codes]
            for low in range(0, len(trigrams), _TRIGRAMS):
                block = trigrams[low:low + _TRIGRAMS]
                here = (which >= low) & (which < low + len(block))
                counts = np.bincount(text[here] * len(block) + which[here] - low, minlength=len(part) * len(block))
                bound = self.places[0][block // _SYMBOLS**2] * self.places[1][block // _SYMBOLS % _SYMBOLS] * self.places[2][block % _SYMBOLS]
                out[at:at + len(part)] += counts.reshape(len(part), -1).astype(np.float32) @ bound.astype(np.float32)
        lengths = np.linalg.norm(out, axis=1, keepdims=True)
        # The vectors of different trigrams are nearly orthogonal, so that the squares of their counts add up.
        different = total**2 * out.shape[1] / np.maximum(lengths[:, 0].astype(np.float64)**2, 1)
        return np.divide(out, lengths, out=out, where=lengths > 0), np.log2(np.maximum(different, 1)).astype(np.int32)


@cache
def profiler_of(dimensions: int) -> Profiler:
    """One profiler for all tasks of a worker process."""
    return Profiler(dimensions)


def learn_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A vector of length one for each language in ``labelled``; rows without text or language teach nothing.

    Each task adds up its own texts, so that one vector for each language leaves it.
    """
    def bundle(batches):
        profiler, sums = profiler_of(dimensions), {}
        # A batch has thousands of texts; the vectors of all at once would take hundreds of megabytes.
        for batch in (b.slice(at, _TEXTS) for b in batches for at in range(0, b.num_rows, _TEXTS)):
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            vectors = np.rint(profiler.vectors(batch.column(0).to_pylist()) * _UNIT).astype(np.int64)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "total": [total.tolist()]}, pa.schema([("lang", pa.string()), ("total", pa.list_(pa.int64()))]))

    rows = labelled.select(F.col(f"`{text_col}`").cast("string").alias("text"), F.col(f"`{lang_col}`").cast("string").alias("lang"))
    sums = (rows.where("text is not null and lang is not null").mapInArrow(bundle, "lang string, total array<bigint>")
            .select("lang", F.posexplode("total").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("i", "x"))).alias("v")).collect())
    vectors = {r.lang: np.array([x.x for x in r.v], dtype=np.float64) for r in sorted(sums)}
    return {lang: v / np.linalg.norm(v) for lang, v in vectors.items() if v.any()}


def _scorer(prototypes: dict[str, np.ndarray]):
    """Makes a function from texts to their languages, scores and varieties."""
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32)

    def make():
        profiler = profiler_of(matrix.shape[1]) if names else None

        def score(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
            if not names:
                return pa.array([UNDETERMINED] * len(texts)), pa.array([0.0] * len(texts)), pa.array([0] * len(texts), pa.int32())
            vectors, variety = profiler.profiles(texts.to_pylist())
            cosines = vectors @ matrix.T
            best = cosines.argmax(axis=1)
            known = vectors.any(axis=1)
            langs = [names[b] if k else UNDETERMINED for b, k in zip(best, known)]
            return pa.array(langs, pa.string()), pa.array(np.clip(np.where(known, cosines.max(axis=1), 0), 0, 1).astype(np.float64)), pa.array(variety)

        return score

    return make


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's prototype (0 to 1).

    Null and empty texts and texts without letters are ``und`` with score 0.
    Of equal cosines the first language in alphabetical order wins. Columns
    named ``lang_pred`` or ``score`` are replaced.
    """
    def make():
        score = _scorer(prototypes)()
        return lambda texts: score(texts)[:2]

    return add_columns(docs, text_col, "lang_pred string, score double", make, keep)


def held_out(folds: int, id_col: str = "doc_id") -> Column:
    """True for the rows that a model must not learn from: those whose id falls in the second of ``folds`` folds."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 1, F.lit(False))


def _with_variety(docs: DataFrame, prototypes: dict[str, np.ndarray], keep: list[str]) -> DataFrame:
    named = add_columns(docs, "text", "lang_pred string, score double, variety int", _scorer(prototypes), keep)
    return named.where(F.col("lang_pred") != UNDETERMINED)


def least_scores(labelled: DataFrame, prototypes: dict[str, np.ndarray]) -> list[float]:
    """For each variety from 0, the score that a text in one of the languages has at least.

    A variety that no labelled text has takes the score of the next smaller one.
    """
    known = _with_variety(labelled.where("text is not null and lang is not null").select("text"), prototypes, [])
    found = dict(known.groupBy("variety").agg(F.percentile_approx("score", OUTLIERS) / 2).collect())
    least = [0.0]
    for variety in range(_VARIETIES):
        least.append(found.get(variety, least[-1]))
    return least[1:]


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that its ``lang`` column teaches.

    Short texts and texts of few words resemble their language less than others, so
    a text is measured against the labelled texts of its own variety.
    """
    prototypes = learn_prototypes(docs)
    least = F.array(*map(F.lit, least_scores(docs, prototypes)))
    named = _with_variety(docs.select(F.struct("*").alias("_all"), "text"), prototypes, ["_all"])
    return named.where((F.col("score") > 0) & (F.col("score") >= F.get(least, F.col("variety")))).select("_all.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("held_out", held_out(3))
    return identify(docs, learn_prototypes(docs.where("not held_out")), keep=["doc_id", "held_out"])
