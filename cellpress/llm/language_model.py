"""Score texts with an n-gram model that is a weighted automaton with failure arcs.

The states are histories: the last two words, the last one or none. One is a state if the
training texts have it more than once. From a state h, an arc leads on for every word w that has
followed h there, and weighs (c(hw) + K p(w)) / (c(h) + K). Where there is no such arc, the failure arc,
K / (c(h) + K), leads to the state that forgets the first word of h, which is tried next; p is what that state
gives. The state without a history knows all words: p(w) = (c(w) + 0.5) / (N + 0.5 (V + 1)). N is the number of training
tokens and V that of distinct ones, and one more stands for all words not seen.
The weights that leave a state add up to one. A text is read once from left to
right. After each word it is in the longest history that is a state, and the logarithms of its arcs are added up.

No task holds the whole automaton. Each block of documents gets the counts of just
the states and arcs that its texts can take: first those of words and pairs, then those of
triples behind a pair that is a state.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellpress.llm.blocks import OTHERS, SENT, answered, block_count, exchange, in_blocks, parts, received, relayed, send
from cellpress.llm.language import held_out
from cellpress.llm.steps import written
from cellpress.llm.words import LOWER, SPACED, as_texts, mix, slices, span_hashes, split
from cellpress.workspace import run_root

#: K after one word and after two: how often a history must have been seen before what followed it counts more than the shorter one.
PRIORS = (500.0, 50.0)

#: How often a history must have been seen to be a state.
LEAST_SEEN = 2

#: Hashes of the tokens around a text, and the factor that tells (v, w) from (w, v).
_START, _END = np.uint64(0x51A7), np.uint64(0xE2D)
_PAIR = np.uint64(0xA24BAED4963EE407)

#: Distinct words that a task lists at once.
_LISTED = 1 << 20


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of some texts one after another, the token before each, and where each text begins."""
    parts, counts = [], []
    for low, high in slices(column):
        texts = as_texts(column.slice(low, high - low))
        data = LOWER[texts.data]
        words = split(texts, SPACED)
        tokens = np.full(len(words.starts) + len(texts), _END)
        tokens[np.arange(len(words.starts)) + words.text_of()] = span_hashes(data, words.starts, words.ends)
        parts.append(tokens)
        counts.append(words.counts + 1)
    tokens = np.concatenate([np.zeros(0, np.uint64), *parts])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))]).astype(np.int64)
    before = np.concatenate([[_START], tokens[:-1]]).astype(np.uint64)[:len(tokens)]
    before[first[:-1]] = _START
    return tokens, before, first


def _arcs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * _PAIR + tokens)


def _counted(keys: np.ndarray, taught: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, how often each was taught, and the place of each given key among them."""
    keys, which = np.unique(keys, return_inverse=True)
    return keys, np.bincount(which, weights=taught, minlength=len(keys)).astype(np.int64), which


def training_size(texts: DataFrame, blocks: int) -> tuple[int, int]:
    """N and V: the tokens of ``texts.text``, one end for each text among them, and the distinct ones."""
    to = parts(blocks)

    def list_words(batches):
        # Many texts together, so that a task lists each word a few times at most.
        found, size, part = [], 0, TaskContext.get().partitionId() % blocks
        for batch in batches:
            found.append(np.unique(_read(batch.column(0))[0], return_counts=True))
            size += len(found[-1][0])
            if size >= _LISTED:
                yield from listed(part, found)
                found, size = [], 0
        if found:
            yield from listed(part, found)

    def listed(part, found):
        keys, which = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        return send(part, keys, to, OTHERS.join(which, np.concatenate([n for _, n in found]))).to_batches()

    def count(key, table):
        _, keys, numbers = received(table)
        return pa.table({"tokens": [int(numbers.sum())], "words": [len(np.unique(keys))]})

    total = (relayed(texts.select("text").mapInArrow(list_words, SENT), blocks, OTHERS).groupBy("bucket").applyInArrow(count, "tokens bigint, words bigint")
             .agg(F.sum("tokens"), F.sum("words")).first())
    return total[0] or 0, total[1] or 0


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", priors: tuple[float, float] = PRIORS,
                blocks: int | None = None) -> DataFrame:
    """``doc_id, trained, n_tokens, n_known, train_tokens, base_score, score`` of every text.

    The model learns from the rows where ``training`` is true. Tokens are words
    between white space, with A to Z in lower case, and one end. ``n_known``
    counts those seen in training. ``base_score`` is the log10 probability by words
    alone, and ``score`` that of the automaton. A null or empty text is one end.
    Rows are scored one by one, equal ones alike. Without training texts all
    tokens are unseen and equally likely.
    """
    blocks = blocks or block_count(docs, text_col)
    placed, to = in_blocks(docs, blocks, id_col, text_col, trained=F.coalesce(training, F.lit(False))), parts(blocks)
    size, distinct = training_size(placed.where("trained"), blocks)
    scale = size + 0.5 * (distinct + 1)

    def counts_of(table):
        """Hashes and own counts of words and pairs, and the places of each token, the word before it and the pair that they make."""
        tokens, before, first = _read(table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string()))
        taught = np.repeat(table["trained"].to_numpy().astype(bool), np.diff(first))
        pairs = _arcs(before, tokens)
        starts = first[:-1]
        keys, own, which = _counted(np.concatenate([tokens, before[starts], pairs]), np.concatenate([taught, taught[starts], taught]))
        word, begin, pair = np.split(which, [len(tokens), len(tokens) + len(starts)])
        history = np.concatenate([word[:0], begin[:1], word[:-1]])
        history[starts] = begin
        return tokens, pairs, taught, first, keys, own, (word, history, pair)

    def triples_of(tokens, pairs, taught, first, pair_counts):
        """Tokens that the text reaches in the state of a pair, and their triples as in ``_counted``."""
        behind = np.ones(len(tokens), dtype=bool)
        behind[first[:-1]] = False
        behind = np.flatnonzero(behind)
        behind = behind[pair_counts[behind - 1] >= LEAST_SEEN]
        return behind, *_counted(_arcs(pairs[behind - 1], tokens[behind]), taught[behind])

    def list_counts(key, table):
        *_, keys, own, _ = counts_of(table)
        return send(key[0].as_py(), keys, to, own)

    def list_triples(key, table, answers):
        *read, _, own, (_, _, pair) = counts_of(table)
        _, keys, own, _ = triples_of(*read, (own + answered(answers))[pair])
        return send(key[0].as_py(), keys, to, own)

    def score(key, table, answers):
        of_triples = answers["triples"].combine_chunks()
        *read, _, own, places = counts_of(table)
        first = read[3]
        word, history, pair = ((own + answered(answers.filter(pc.invert(of_triples))))[p] for p in places)
        behind, _, own, triple = triples_of(*read, pair)
        triple = (own + answered(answers.filter(of_triples)))[triple]
        base = (word + 0.5) / scale
        likely = np.where(history >= LEAST_SEEN, (pair + priors[0] * base) / (history + priors[0]), base)
        likely[behind] = (triple + priors[1] * likely[behind]) / (pair[behind - 1] + priors[1])
        add = lambda x: np.add.reduceat(x, first[:-1]) if len(x) else x
        out = [table["doc_id"], table["trained"], np.diff(first), add((word > 0).astype(np.int64)), np.full(table.num_rows, size, np.int64),
               add(np.log10(base)), add(np.log10(likely))]
        return pa.Table.from_arrays([x if isinstance(x, pa.ChunkedArray) else pa.array(x) for x in out], schema.names)

    schema = StructType.fromDDL("doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    # Written, so that the pairs' shuffle files are gone before the triples need theirs.
    counts = written(exchange(placed.groupBy("block").applyInArrow(list_counts, SENT), blocks, OTHERS), f"{run_root(docs.sparkSession, 'text-scores')[0]}/counts")
    triples = exchange(placed.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(list_triples, SENT), blocks, OTHERS)
    answers = counts.withColumn("triples", F.lit(False)).union(triples.withColumn("triples", F.lit(True)))
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log10 probability, learned from four fifths of the documents."""
    scored = score_texts(spark.read.parquet(f"{root}/documents.parquet"), ~held_out(5))
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
