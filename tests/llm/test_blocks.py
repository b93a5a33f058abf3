"""What blocks send each other, for corpora of any size, without such a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
import pytest

from cellpress.llm import blocks as exchange


@pytest.mark.parametrize("blocks", [7_500, 250_000, 2_500_000])
def test_hashes_travel_in_full_rows_however_many_blocks_there_are(blocks):
    # The hashes of one block of 4 MB, as in corpora of 30 GB, 1 TB and 10 TB.
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 600_000, dtype=np.uint64))
    hops = [exchange.send(0, keys, exchange.parts(blocks))]
    if exchange.parts(blocks) < blocks:
        # A relay has as many hashes, all from its part of the range, and sends them to its own buckets.
        side = exchange.parts(blocks)
        hops.append(exchange.send(0, np.sort(keys // np.uint64(side)), side * side))
    for rows in hops:
        assert sum(map(len, rows["keys"].to_pylist())) / len(keys) < 7 and len(keys) / rows.num_rows > 75
        assert np.array_equal(np.sort(exchange.received(rows)[1]), np.unique(exchange.received(rows)[1]))


@pytest.mark.parametrize("direct", [20_000, 2])
def test_answers_are_the_same_with_relays(spark, monkeypatch, direct):
    monkeypatch.setattr(exchange, "DIRECT_BLOCKS", direct)
    rng, blocks, to = np.random.default_rng(2), 11, exchange.parts(11)
    held = {b: {int(k) << 60 | int(k): int(n) for k, n in zip(rng.choice(16, 9, replace=False), rng.integers(0, 3, 9))} for b in range(blocks)}

    def sent(key, _):
        own = held[key[0].as_py()]
        keys = np.array(sorted(own), np.uint64)
        return exchange.send(key[0].as_py(), keys, to, np.array([own[int(k)] for k in keys], np.int64))

    lists = spark.range(blocks).selectExpr("cast(id as int) as block").groupBy("block").applyInArrow(sent, exchange.SENT)
    for rule, expected in ((exchange.OTHERS, lambda b, k: sum(h.get(k, 0) for c, h in held.items() if c != b)),
                           (exchange.LATER, lambda b, k: min((h[k], c) for c, h in held.items() if k in h)[1] != b)):
        numbers, keys = (exchange.exchange(lists, blocks, rule, only).toArrow() for only in (False, True))
        for b in range(blocks):
            want = [int(expected(b, k)) for k in sorted(held[b])]
            got = exchange.answered(numbers.filter(pc.equal(numbers["block"], b)))
            assert (got if rule is exchange.OTHERS else (got > 0).astype(int)).tolist() == want
            got = exchange.received(keys.filter(pc.equal(keys["block"], b)))[1]
            assert sorted(got.tolist()) == [k for k, n in zip(sorted(held[b]), want) if n]
