"""Let blocks of documents exchange what they have in common, without comparing them pairwise.

Documents are dealt into blocks of bounded size. Each block lists the hashes that
it holds (of words, windows or shingles), every hash once, and sends them to the
bucket that its value names. A bucket sees each hash as often as there are
blocks that hold it, however often the text repeats, and sends its findings back
to the blocks. Hashes travel packed, as binary arrays with one row for each block and
bucket.

With many blocks these rows would hold next to nothing. Then relays stand between
them: a relay joins what a group of blocks sends to a group of buckets and deals
with the buckets like a single block. So a row has at least as many hashes as a block's
hashes divided by the square root of the number of blocks.

The texts of a block are shuffled once: plans that use ``in_blocks`` several times
share that exchange.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, about; a longer text is a block with others of its hash.
BLOCK_BYTES = 4 << 20

#: Up to so many blocks deal with as many buckets directly; more have relays between them.
DIRECT_BLOCKS = 20_000

#: Rows from blocks to buckets and back: hashes, and where needed a number for each of them.
SENT = "block int, bucket int, keys binary, numbers binary"
_SENT = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("numbers", pa.binary())])


def block_count(docs: DataFrame, text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks the texts make."""
    return ceil((docs.agg(F.sum(F.octet_length(F.col(f"`{text_col}`")))).first()[0] or 0) / block_bytes) or 1


def in_blocks(docs: DataFrame, blocks: int, id_col: str = "doc_id", text_col: str = "text", **more: Column) -> DataFrame:
    """``block, doc_id, text`` and further columns. Equal ids share a block; rows without an id are dealt by text and partition."""
    doc_id, text = F.col(f"`{id_col}`").cast("bigint"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    block = F.pmod(F.when(doc_id.isNull(), F.xxhash64(text, F.spark_partition_id())).otherwise(F.xxhash64(doc_id)), F.lit(blocks)).cast("int")
    return docs.select(block.alias("block"), doc_id.alias("doc_id"), text.alias("text"), *[c.alias(n) for n, c in more.items()])


def send(block: int, keys: np.ndarray, buckets: int, numbers: np.ndarray | None = None) -> pa.Table:
    """Rows for the buckets of distinct ``keys`` in ascending order."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    return _packed(np.full(len(keys), block, dtype=np.int32), bucket, keys, numbers, bucket)


def reply(bucket: int, blocks: np.ndarray, keys: np.ndarray, numbers: np.ndarray | None = None) -> pa.Table:
    """Rows for the blocks that ``keys`` belong to; those of each block are distinct and in ascending order."""
    order = np.argsort(blocks, kind="stable")
    blocks = blocks[order]
    return _packed(blocks, np.full(len(keys), bucket, dtype=np.int32), keys[order], None if numbers is None else numbers[order], blocks)


def answer(bucket: int, question: pa.Table, numbers: np.ndarray) -> pa.Table:
    """Rows with a number for every key of the rows in ``question``, in the order in which ``received`` gives them.

    The keys stay out: a block finds the numbers in the order of its own keys.
    """
    ends = np.cumsum([_key_count(k) for k in question["keys"].to_pylist()]).tolist()
    cut = pa.array([_pack(numbers[i:j]) for i, j in zip([0, *ends], ends)], pa.binary())
    n = question.num_rows
    return pa.Table.from_arrays([question["block"], pa.array(np.full(n, bucket, np.int32)), pa.array([b""] * n, pa.binary()), cut], schema=_SENT)


def answered(table: pa.Table) -> np.ndarray:
    """The numbers that all buckets gave a block, in the ascending order of its keys."""
    return np.concatenate([np.zeros(0, np.int64), *map(_unpack, table.sort_by("bucket")["numbers"].to_pylist())])


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending distinct keys as the first one and the steps between them, byte by byte: first all lowest bytes, and so on."""
    steps = np.diff(keys)
    width = (int(steps.max()).bit_length() + 7) // 8 if len(steps) else 0
    return keys[:1].tobytes() + bytes([width]) + steps.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _key_count(data: bytes) -> int:
    return 1 + (len(data) - 9) // data[8] if data[8] else 1


def unpack_keys(data: bytes) -> np.ndarray:
    keys = np.zeros((_key_count(data), 8), dtype=np.uint8)
    keys[0] = np.frombuffer(data, np.uint8, 8)
    if width := data[8]:
        keys[1:, :width] = np.frombuffer(data, np.uint8, -1, 9).reshape(width, -1).T
    return np.cumsum(keys.view(np.uint64).ravel())


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as their count, a byte for each, and those outside 0 to 254 at the end."""
    small = np.where((numbers >= 0) & (numbers < 255), numbers, 255).astype(np.uint8)
    return np.int64(len(numbers)).tobytes() + small.tobytes() + numbers[small == 255].astype(np.int64).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    n = int(np.frombuffer(data, np.int64, 1)[0])
    numbers = np.frombuffer(data, np.uint8, n, 8).astype(np.int64)
    numbers[numbers == 255] = np.frombuffer(data[8 + n:], np.int64)
    return numbers


def _packed(block, bucket, keys, numbers, by) -> pa.Table:
    heads = np.flatnonzero(np.diff(by, prepend=-1))
    ends = np.append(heads[1:], len(by))
    packed = pa.array([pack_keys(keys[i:j]) for i, j in zip(heads, ends)], pa.binary())
    numbers = pa.array([b"" if numbers is None else _pack(numbers[i:j]) for i, j in zip(heads, ends)], pa.binary())
    return pa.Table.from_arrays([pa.array(block[heads]), pa.array(bucket[heads]), packed, numbers], schema=_SENT)


def received(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``block, key, number`` of all keys in the rows of a group, row by row."""
    keys = [unpack_keys(k) for k in table["keys"].to_pylist()]
    numbers = np.concatenate([np.zeros(0, np.int64), *[_unpack(n) for n in table["numbers"].to_pylist() if n]])
    blocks = np.repeat(table["block"].to_numpy(), np.array([len(k) for k in keys], dtype=np.int64))
    return blocks, np.concatenate([np.zeros(0, np.uint64), *keys]), numbers


def contains(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` are in the sorted array ``found``."""
    if not len(found):
        return np.zeros(len(keys), dtype=bool)
    at = np.searchsorted(found, keys)
    return found[np.minimum(at, len(found) - 1)] == keys


class Rule(NamedTuple):
    """What buckets find out about a hash from the numbers that blocks send with it.

    ``tell`` gives each block's answer, from the place of its hash among the distinct ones, its number and the block. ``join``
    makes one number for each distinct hash. Answers of a relay and of its bucket add up.
    """

    tell: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    join: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _sums(which: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    totals = np.zeros(which.max(initial=-1) + 1, np.int64)
    np.add.at(totals, which, numbers)
    return totals


def _leasts(which: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    leasts = np.full(which.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(leasts, which, numbers)
    return leasts


def _not_first(which: np.ndarray, numbers: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    order = np.lexsort((blocks, numbers, which))
    later = np.zeros(len(which), np.int64)
    later[order[1:]] = which[order][1:] == which[order][:-1]
    return later


#: The sum of all other blocks' numbers.
OTHERS = Rule(lambda which, numbers, blocks: _sums(which, numbers)[which] - numbers, _sums)

#: Not 0 if another block has a smaller number, or the same one and comes first.
LATER = Rule(_not_first, _leasts)


def parts(blocks: int) -> int:
    """In how many parts a block sends its hashes: to the buckets, or to relays."""
    return blocks if blocks <= DIRECT_BLOCKS else isqrt(blocks - 1) + 1


def relayed(lists: DataFrame, blocks: int, rule: Rule) -> DataFrame:
    """What reaches the buckets when each of ``blocks`` sends ``lists`` in ``parts``: joined by relays if there are any."""
    side = parts(blocks)
    if side == blocks:
        return lists

    def join(key, table):
        _, keys, numbers = received(table)
        keys, which = np.unique(keys, return_inverse=True)
        return send(key[0].as_py(), keys, side * side, rule.join(which, numbers))

    return _at_relays(lists, side).groupBy("relay").applyInArrow(join, SENT)


def _at_relays(lists: DataFrame, side: int) -> DataFrame:
    return lists.withColumn("relay", F.expr(f"cast(block div {side} * {side} + bucket as int)"))


def exchange(lists: DataFrame, blocks: int, rule: Rule, keys_only: bool = False) -> DataFrame:
    """The answers to ``lists`` for every block: a number for each of its hashes, or with ``keys_only`` the hashes whose answer isn't 0."""
    side = parts(blocks)
    direct = side == blocks

    def respond(number, table, found, last):
        if last and keys_only:
            block, keys, _ = received(table)
            return reply(number, block[found > 0], keys[found > 0])
        return answer(number, table, found)

    def tell(key, table):
        block, keys, numbers = received(table)
        return respond(key[0].as_py(), table, rule.tell(np.unique(keys, return_inverse=True)[1], numbers, block), direct)

    def pass_on(key, table, answers):
        block, keys, numbers = received(table)
        which = np.unique(keys, return_inverse=True)[1]
        return respond(table["bucket"][0].as_py(), table.drop_columns("relay"), rule.tell(which, numbers, block) + answered(answers)[which], True)

    answers = relayed(lists, blocks, rule).groupBy("bucket").applyInArrow(tell, SENT)
    return answers if direct else _at_relays(lists, side).groupBy("relay").cogroup(answers.groupBy("block")).applyInArrow(pass_on, SENT)
