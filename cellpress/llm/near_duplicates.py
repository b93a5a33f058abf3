"""Join texts whose word n-grams overlap, with an R-tree over count vectors.

A text is its set of distinct five-word shingles, and two texts link when their
Jaccard similarity is 0.8 or more.

1. Blocks of texts learn in how many texts each shingle occurs. At least 0.8 of
   a text's shingles must occur elsewhere too, or it links with nothing. That
   leaves few texts, and of equal sets one.
2. Shared shingles are hashed into 64 groups. The group counts are a point, and
   no two texts have more shingles in common than the sum of the smaller counts.
3. Points are packed into the leaves of an R-tree, near copies side by side. Within
   a leaf, boxes of points and then points are bounded, and pairs that might
   link are verified with their sets, unless they are connected already.
4. Texts in different leaves can link only if they share one of their rarest
   shingles, and have few enough rarer ones besides. Texts outside the component that most holders of such a shingle belong
   to are looked up in the leaves of the others, again after bounding each leaf's box.

A component is known by a chain of links, not by all of them, so that a large group
of near copies costs no comparison of all its pairs. No leaf, however common
a text, holds more than a fixed number of sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpress.llm.blocks import OTHERS, SENT, answered, block_count, exchange, in_blocks, pack_keys, parts, send, unpack_keys
from cellpress.llm.components import connected
from cellpress.llm.hot_keys import look_up
from cellpress.llm.steps import discard, written
from cellpress.llm.words import LOWER, SPACED, as_texts, mix, slices, span_hashes, split, window_hashes
from cellpress.workspace import run_root

SHINGLE = 5

#: Similarity in hundredths.
THRESHOLD = 80

GROUPS = 64  # a power of two

#: Sets are compared by the upper 48 bits of their hashes; the lower ones would only take room.
_SPARED = np.uint64(16)

#: Sets in a leaf, and points in a box inside it. Lookups in a leaf come in groups of as many sets.
LEAF, BOX = 512, 16

_POINT = "leaf bigint, node bigint, component bigint, n int, counts array<int>, shared binary, rare array<bigint>"


def shingle_sets(column: pa.Array, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and hashes of the distinct shingles of some texts, both in ascending order.

    A text of fewer words, but not none, is one shingle.
    """
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for low, high in slices(column):
        texts = as_texts(column.slice(low, high - low))
        data = LOWER[texts.data]
        words = split(texts, SPACED)
        word = span_hashes(data, words.starts, words.ends)
        text = words.text_of()
        for n in range(1, length + 1):
            starts = words.windows(length) if n == length else words.first[:-1][words.counts == n]
            if len(starts):
                rows.append(low + text[starts])
                hashes.append(mix(window_hashes(word, n)[starts] + np.uint64(n)))
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))[:len(rows)]
    return rows[new], hashes[new]


def _texts(table: pa.Table) -> pa.Array:
    return table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())


def _least_common(size_sum, threshold: int):
    """The fewest common shingles that two sets with so many altogether need to link (before rounding up)."""
    return size_sum * threshold / (100 + threshold)


def shared_sets(docs: DataFrame, id_col: str, text_col: str, threshold: int, blocks: int) -> DataFrame:
    """``doc_id, text_hash, n, node`` of every row, where equal sets have equal nodes and empty ones none.

    ``shared`` and ``rare`` are set where the text may link: its shingles that other texts have too, and the rarest
    of these, of which any linked text has one. Of equal sets in a block only one has them.
    """
    text_hash = F.xxhash64(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")))
    placed, to = in_blocks(docs, blocks, id_col, text_col, text_hash=text_hash), parts(blocks)
    # Enough bits that few shingles seem to be shared by chance; the rest packs to nothing.
    kept_bits = min(64, -(-((blocks << 22).bit_length() + 10) // 8) * 8)
    cut = lambda hashes: hashes >> np.uint64(64 - kept_bits) << np.uint64(64 - kept_bits)

    def list_shingles(key, table):
        keys, own = np.unique(cut(shingle_sets(_texts(table))[1]), return_counts=True)
        return send(key[0].as_py(), keys, to, own)

    def choose(key, table, answers):
        rows, hashes = shingle_sets(_texts(table))
        _, which, own = np.unique(cut(hashes), return_inverse=True, return_counts=True)
        texts = (own + answered(answers))[which]
        first = np.searchsorted(rows, np.arange(table.num_rows + 1))
        sizes = np.diff(first)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
        nodes = mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64)).view(np.int64)
        common = np.diff(np.concatenate([[0], np.cumsum(texts > 1)])[first])
        seen, shared, rare = set(), [], []
        for i, n in enumerate(sizes.tolist()):
            if not n or 100 * common[i] < threshold * n or nodes[i] in seen:
                shared.append(None)
                rare.append(None)
                continue
            seen.add(nodes[i])
            own_hashes, own_texts = hashes[first[i]:first[i + 1]], texts[first[i]:first[i + 1]]
            own_hashes, own_texts = own_hashes[own_texts > 1], own_texts[own_texts > 1]
            # Rarest first, the unshared ones before all others: so many that the rest can't reach the threshold.
            prefix = n + threshold * n // -100 + 1 - (n - len(own_hashes))
            order = np.lexsort((own_hashes, cut(own_hashes), own_texts))[:prefix]
            shared.append(pack_keys(own_hashes >> _SPARED << _SPARED))
            rare.append(own_hashes[order].view(np.int64))
        return pa.Table.from_arrays([table["doc_id"], table["text_hash"], pa.array(sizes.astype(np.int32)), pa.array(nodes, mask=sizes == 0),
                                     pa.array(shared, pa.binary()), pa.array(rare, pa.list_(pa.int64()))], ["doc_id", "text_hash", "n", "node", "shared", "rare"])

    answers = exchange(placed.groupBy("block").applyInArrow(list_shingles, SENT), blocks, OTHERS)
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        choose, "doc_id bigint, text_hash bigint, n int, node bigint, shared binary, rare array<bigint>")


class Points:
    """Some sets as points: their sizes, group counts, shingles and the components known so far."""

    def __init__(self, table: pa.Table):
        self.node, self.component = table["node"].to_numpy(), table["component"].to_numpy()
        self.n = table["n"].to_numpy().astype(np.int64)
        self.sets = [unpack_keys(s) for s in table["shared"].to_pylist()]
        self.counts = group_counts(self.sets)


def group_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles of each set fall in each group."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    group = (np.concatenate([np.zeros(0, np.uint64), *sets]) >> np.uint64(32) & np.uint64(GROUPS - 1)).astype(np.int64)
    return np.bincount(row * GROUPS + group, minlength=len(sets) * GROUPS).reshape(-1, GROUPS)


def _find(parent: dict[int, int], x: int) -> int:
    while parent.setdefault(x, x) != x:
        parent[x] = x = parent[parent[x]]
    return x


def tree_join(points: Points, queries: Points, threshold: int) -> dict[int, int]:
    """The components of ``points`` and ``queries`` that links join, as a forest."""
    parent: dict[int, int] = {}
    boxes = np.arange(0, len(points.n), BOX)
    most, least_n = np.maximum.reduceat(points.counts, boxes), np.minimum.reduceat(points.n, boxes)
    for i in range(len(queries.n)):
        in_box = np.minimum(most, queries.counts[i]).sum(axis=1) >= _least_common(least_n + queries.n[i], threshold)
        near = (boxes[in_box][:, None] + np.arange(BOX)).ravel()
        near = near[near < len(points.n)]
        bound = np.minimum(points.counts[near], queries.counts[i]).sum(axis=1)
        fits = bound >= _least_common(points.n[near] + queries.n[i], threshold)
        near = near[fits][np.argsort(-bound[fits], kind="stable")]
        own = int(queries.component[i])
        for j in near.tolist():
            a, b = _find(parent, own), _find(parent, int(points.component[j]))
            if a == b:
                continue
            common = len(np.intersect1d(queries.sets[i], points.sets[j], assume_unique=True))
            if 100 * common >= threshold * (int(queries.n[i] + points.n[j]) - common):
                parent[max(a, b)] = min(a, b)
    return parent


def _leaves(sets: DataFrame, threshold: int, leaf_size: int) -> DataFrame:
    """Pack distinct sets into leaves in the order of their least shingle, which near copies mostly share, and join each leaf."""
    def pack(batches):
        leaf, waiting, last = TaskContext.get().partitionId() << 33, [], None

        def close():
            table = pa.Table.from_pylist(waiting, pa.schema([("node", pa.int64()), ("n", pa.int32()), ("shared", pa.binary()), ("rare", pa.list_(pa.int64()))]))
            points = Points(table.append_column("component", table["node"]))
            parent = tree_join(points, points, threshold)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(waiting), leaf)), table["node"].combine_chunks(), pa.array([_find(parent, int(x)) for x in points.node]), table["n"].combine_chunks(),
                pa.array(list(points.counts.astype(np.int32)), pa.list_(pa.int32())), table["shared"].combine_chunks(), table["rare"].combine_chunks()],
                ["leaf", "node", "component", "n", "counts", "shared", "rare"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["node"] == last:
                    continue  # the same set from another block
                last = row["node"]
                waiting.append(row)
                if len(waiting) == leaf_size:
                    yield from close()
                    leaf, waiting = leaf + 1, []
        if waiting:
            yield from close()

    return sets.select("node", "n", "shared", "rare", F.substring("shared", 1, 8).alias("_first")).repartitionByRange("_first", "node").sortWithinPartitions(
        "_first", "node").drop("_first").mapInArrow(pack, _POINT)


def _look_up(points: DataFrame, lookups: DataFrame, threshold: int, leaf_size: int) -> DataFrame:
    """Links ``a, b`` between components, from looking up the sets ``node`` in the leaves ``leaf``."""
    # A leaf that many sets are looked up in goes to as many tasks as they need. Lookups are dealt into these parts
    # while they are ids alone, so that their sets never meet in one task.
    parts = lookups.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / leaf_size).cast("bigint").alias("parts"))
    lookups = lookups.join(parts, "leaf").select("leaf", F.pmod(F.xxhash64("node"), "parts").alias("part"), "node")
    in_parts = lambda rows: rows.join(parts, "leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    boxes = points.groupBy("leaf").agg(F.min("n").alias("least_n"), *[F.max(F.get("counts", F.lit(g))).alias(f"g{g}") for g in range(GROUPS)])
    boxes = in_parts(boxes.select("leaf", "least_n", F.array(*[f"g{g}" for g in range(GROUPS)]).alias("most")))
    queries = lookups.join(points.select("node", "n", "counts", "component", "shared"), "node").join(boxes, ["leaf", "part"])
    bound = F.aggregate(F.zip_with("counts", "most", lambda a, b: F.least(a, b)), F.lit(0), lambda a, x: a + x)
    queries = queries.where(bound * (100 + threshold) >= (F.col("n") + F.col("least_n")) * threshold).select("leaf", "part", "node", "component", "n", "shared")
    held = in_parts(points.select("leaf", "node", "component", "n", "shared"))

    def join(key, held, queries):
        parent = tree_join(Points(held), Points(queries), threshold) if held.num_rows and queries.num_rows else {}
        links = [(x, _find(parent, x)) for x in list(parent)]
        return pa.table({"a": pa.array([a for a, b in links if a != b], pa.int64()), "b": pa.array([b for a, b in links if a != b], pa.int64())})

    # Both sides come from the same points; new columns tell them apart.
    held, queries = held.toDF(*held.columns), queries.toDF(*queries.columns)
    return held.groupBy("leaf", "part").cogroup(queries.groupBy("leaf", "part")).applyInArrow(join, "a bigint, b bigint")


def _relabelled(points: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component`` after joining components along the links."""
    merged = connected(links).select(F.col("node").alias("component"), F.col("component").alias("_to"))
    return points.select("node", "component").join(merged, "component", "left").select("node", F.coalesce("_to", "component").alias("component"))


def _steps(number: Column) -> Column:
    """Whole numbers from 0 in classes that double in size."""
    return F.when(number > 0, F.length(F.bin(number))).otherwise(0)


def _holders(points: DataFrame, labels: DataFrame, threshold: int) -> DataFrame:
    """Who holds each rare shingle that several components have, and which of these is its ``main`` one, at ``home`` in a leaf.

    Two linked sets have a first shingle in common, in the order from the rarest to the most frequent. Neither has what
    comes ``before`` it in the other. So one set links only with holders that have few enough shingles
    before this one, at most ``reach``. What no other holder can link with is left out.
    """
    held = points.select("node", "leaf", "n", F.size("rare").alias("listed"), F.posexplode("rare").alias("at", "rare"))
    # Shingles that no other text has come first of all; they aren't listed.
    held = held.withColumn("before", F.col("n") - F.ceil(F.col("n") * threshold / 100) + 1 - F.col("listed") + F.col("at"))
    held = held.withColumn("reach", F.floor((100 * (F.col("n") - F.col("before")) - threshold * F.col("n")) / threshold)).join(labels, "node")
    main = (held.groupBy("rare", "component").agg(F.count(F.lit(1)).alias("times"), F.min("leaf").alias("home"), F.min("before").alias("least"), F.max("reach").alias("most"))
            .groupBy("rare").agg(F.max(F.struct("times", "component", "home")).alias("main"), F.count(F.lit(1)).alias("components"), F.min("least").alias("least"),
                                 F.max("most").alias("most")).where("components > 1"))
    return (held.join(main.select("rare", F.col("main.component").alias("main"), F.col("main.home").alias("home"), "least", "most"), "rare")
            .where("before <= most and reach >= least").select("rare", "node", "leaf", "component", "before", "reach", "main", "home"))


def lookups(points: DataFrame, labels: DataFrame, threshold: int, everywhere: bool) -> DataFrame:
    """``node, leaf``: which sets to look up in which leaves.

    First one set of each component that isn't a shingle's main one is looked up where the main one is at home,
    which joins most of what belongs together. Then all sets that still are outside are looked up ``everywhere``.
    """
    held = _holders(points, labels, threshold)
    outside = held.where("component <> main")
    if not everywhere:
        return outside.groupBy("component", "home").agg(F.min("node").alias("node")).select("node", F.col("home").alias("leaf")).distinct()
    leaves = held.groupBy("rare", F.col("leaf").alias("_to"), _steps(F.col("before")).alias("step")).agg(F.min("before").alias("least"), F.max("reach").alias("most"))
    outside = outside.select("rare", "node", "leaf", "before", "reach", F.explode(F.sequence(F.lit(0), _steps(F.col("reach")))).alias("step"))
    return outside.join(leaves, ["rare", "step"]).where("leaf <> _to and least <= reach and before <= most").select("node", F.col("_to").alias("leaf")).distinct()


def _placed(docs: DataFrame, id_col: str, text_col: str, threshold: int, blocks: int | None, leaf_size: int) -> DataFrame:
    """``doc_id, text_hash, n, component`` of every row; ``component`` is null for a text that links with nothing."""
    spark, folder = docs.sparkSession, run_root(docs.sparkSession, "near-duplicates")[0]
    sets = written(shared_sets(docs, id_col, text_col, threshold, blocks or block_count(docs, text_col)), f"{folder}/sets")
    points = written(_leaves(sets.where("shared is not null"), threshold, leaf_size), f"{folder}/points")
    labels = points.select("node", "component")
    for step in ("home", "everywhere"):
        wanted = lookups(points, labels, threshold, step == "everywhere")
        links = written(_look_up(points.drop("component").join(labels, "node"), wanted, threshold, leaf_size), f"{folder}/links-{step}")
        labels = written(_relabelled(labels, links), f"{folder}/labels-{step}")
    rows = look_up(sets.select("doc_id", "text_hash", "n", "node"), labels, "node", ["doc_id", "text_hash"])
    placed = written(rows.select("doc_id", "text_hash", "n", F.when(F.col("n") > 0, F.col("component")).alias("component")), f"{folder}/placed")
    discard(spark, *[f"{folder}/{step}" for step in ("sets", "points", "links-home", "labels-home", "links-everywhere", "labels-everywhere")])
    return placed


def find_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = THRESHOLD, blocks: int | None = None,
                    leaf_size: int = LEAF) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id`` of every row.

    ``component_id`` is the least id that links lead to, the row's own included.
    Null and empty texts have no shingles and link with nothing. Rows with equal ids are
    linked as texts of their own, and a component takes the least id among its
    rows, null if none has one.
    """
    placed = _placed(docs, id_col, text_col, threshold, blocks, leaf_size)
    least = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return look_up(placed, least, "component", ["doc_id", "text_hash"]).select(
        "doc_id", "text_hash", F.col("n").cast("bigint").alias("n_shingles"), F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component: that with the least id, or one without an id if none has any.

    Of rows with equal ids and texts one stays. Texts without words link with nothing, so
    all of them that have no id stay.
    """
    placed = _placed(docs, id_col, text_col, THRESHOLD, None, LEAF)
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("least")
    linked = placed.where("component is not null").groupBy("component").agg(least).select("least.doc_id", "least.text_hash", F.lit(True).alias("_linked"))
    alone = placed.where("component is null").select("doc_id", "text_hash", F.lit(False).alias("_linked")).distinct()
    found = linked.union(alone).toDF("_id", "_hash", "_linked")
    rows = docs.select(F.struct("*").alias("_all"), F.col(f"`{id_col}`").cast("bigint").alias("doc_id"),
                       F.xxhash64(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))).alias("text_hash"))
    kept = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
    own = F.when(F.col("doc_id").isNull() & ~F.col("_linked"), F.monotonically_increasing_id())
    first = F.row_number().over(Window.partitionBy("doc_id", "text_hash", "_own").orderBy(F.xxhash64("_all")))
    return kept.withColumn("_own", own).withColumn("_first", first).where("_first = 1").select("_all.*")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of shingles and the least id among its near duplicates and theirs."""
    return find_components(spark.read.parquet(f"{root}/documents.parquet")).drop("text_hash")
