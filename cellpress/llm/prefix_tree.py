"""Build the prefix tree of conversations: which of them begin alike, and how many words are stored again and again.

A conversation is its sequence of turns, each known by a digest of role and text. Distinct
sequences are sorted, and the tasks take them in shards of a bounded number of turns.

1. A shard numbers its turns in a dictionary and inserts its sequences into a ternary search
   tree, the middle one first, then the middle ones of both halves, and so on, which balances it.
2. One pass over that tree from the last node to the first adds up members, leaves and savings.
3. Only nodes on the paths of a shard's first and last sequence can go on in other shards. These
   boundary nodes are merged in the order of the shards, with one path open at a time.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cellpress.llm.digests import joined_digests
from cellpress.llm.steps import discard, written
from cellpress.workspace import run_root

#: Turns in a shard, about; a longer sequence is a shard of its own.
SHARD_TURNS = 200_000

#: Ids are listed in runs of so many numbers before their digest is taken.
ID_RUN = 1 << 16

_WIDTH = 16
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_WORD = r"[^\x20\x09-\x0D]+"

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_INT = [(c, pa.int64()) for c in ("conv_id", *_COUNTS)]
_NODE = pa.schema([*_INT, ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("ends_sha256", pa.string()), ("shard", pa.int64()), ("side", pa.int64()),
                   ("path", pa.binary()), ("words", pa.list_(pa.int64())), ("open", pa.list_(pa.struct([*_INT, ("ends_sha256", pa.string())])))])
_BOUNDARY = pa.schema([*_INT, ("depth", pa.int64()), ("ends_sha256", pa.string()), ("shard", pa.int64()), ("side", pa.int64()), ("own", pa.bool_()),
                       ("parent_shard", pa.int64()), ("parent_side", pa.int64())])


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def common_length(a, b) -> int:
    """How many elements two sequences have in common from their start."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class SearchTree:
    """A ternary search tree over sequences of whole numbers.

    Node 0 is the tree's root, before any element. Every other node has an element, smaller and larger
    siblings, and the first of its children; it always comes after the nodes that lead to it.
    """

    def __init__(self):
        self.element, self.smaller, self.larger, self.child, self.parent = [-1], [0], [0], [0], [0]

    def insert(self, sequence: list[int]) -> list[int]:
        """The nodes of a sequence, root first; missing ones are added."""
        at, path = 0, [0]
        for element in sequence:
            link, of = self.child, at
            while (to := link[of]) and (found := self.element[to]) != element:
                link, of = (self.smaller if element < found else self.larger), to
            if not to:
                to = link[of] = len(self.element)
                self.element.append(element)
                for links in (self.smaller, self.larger, self.child):
                    links.append(0)
                self.parent.append(at)
            at = to
            path.append(at)
        return path


def middle_first(n: int):
    """0 to n - 1: the middle one, then the middle ones of both halves, and so on."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def shard_nodes(shard: int, sequences: list[dict]) -> list[dict]:
    """Nodes of the sorted distinct ``sequences`` of a shard: finished ones, and two rows for the boundary paths.

    A sequence has ``path`` (digests of its turns, one after another), ``words`` (of each turn), ``n``, ``conv_id`` and
    ``ends_sha256`` of its conversations. Counts of a boundary node leave out the boundary nodes below it.
    """
    turns = np.frombuffer(bytearray().join(s["path"] for s in sequences), dtype=">u8").astype(np.uint64).reshape(-1, 2)
    _, numbers = np.unique(turns, axis=0, return_inverse=True)
    numbers, ends = numbers.ravel().tolist(), np.cumsum([len(s["path"]) // _WIDTH for s in sequences]).tolist()
    tree, paths = SearchTree(), {}
    own: dict[int, dict] = {}
    words = {0: 0}
    for i in middle_first(len(sequences)):
        path = tree.insert(numbers[ends[i - 1] if i else 0:ends[i]])
        own[path[-1]] = sequences[i]
        words.update(zip(path[1:], sequences[i]["words"]))
        if i in (0, len(sequences) - 1):
            paths[i] = path
    boundary = {node for path in paths.values() for node in path}

    # From the last node to the first: what a node's children have, then what its siblings' tree has.
    size = len(tree.element)
    members, least, children, leaves, saved = ([0] * size, [None] * size, [0] * size, [0] * size, [0] * size)
    counts: list = [None] * size
    for node in range(size - 1, -1, -1):
        below, end = tree.child[node], own.get(node)
        n, conv, kids, tips, spared = (members[below], least[below], children[below], leaves[below], saved[below]) if below else (0, None, 0, 0, 0)
        if end:
            n, conv = n + end["n"], _least(conv, end["conv_id"])
        open_node = node in boundary
        if not open_node:
            tips, spared = tips or 1, spared + (n - 1) * words[node]
        counts[node] = (conv, n, kids, tips, spared)
        if open_node:
            n, conv, kids, tips, spared = 0, None, 0, 0, 0
        else:
            kids = 1
        for sibling in (tree.smaller[node], tree.larger[node]):
            if sibling:
                n, conv, kids = n + members[sibling], _least(conv, least[sibling]), kids + children[sibling]
                tips, spared = tips + leaves[sibling], spared + saved[sibling]
        members[node], least[node], children[node], leaves[node], saved[node] = n, conv, kids, tips, spared

    named = lambda node: dict(zip(("conv_id", *_COUNTS), counts[node]), ends_sha256=own[node]["ends_sha256"] if node in own else _NO_ENDS)
    depth = [0] * size
    out = []
    first = set(paths[0])
    for node in range(1, size):
        parent = tree.parent[node]
        depth[node] = depth[parent] + 1
        if node not in boundary:
            row = named(node) | {"depth": depth[node]}
            # The first member of a boundary node is known after merging; until then its shard and path stand for it.
            out.append(row | ({"shard": shard, "side": int(parent not in first)} if parent in boundary else {"parent_conv_id": counts[parent][0]}))
    seen = 0
    for side, i in enumerate(sorted(paths)):
        out.append({"shard": shard, "side": side, "path": sequences[i]["path"], "words": sequences[i]["words"], "depth": seen,
                    "open": [named(node) for node in paths[i][seen:]]})
        seen = common_length(paths[0], paths[max(paths)])
    return out


def _finished(node: dict) -> dict:
    if not node["n_children"]:
        node["n_leaves"] = 1
    node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
    return node


def merged_boundaries(paths):
    """Boundary nodes from the boundary paths of all shards in order, with a row for each path that a node is on.

    The first of these rows is the node's ``own``; the others only let the nodes below find it. Its parent is
    named by a shard and side that it has a row for.
    """
    stack: list[dict] = []
    digests: list[bytes] = []

    def close(depth):
        while len(stack) > depth:
            node = _finished(stack.pop())
            if stack:
                above = stack[-1]
                above["conv_id"] = _least(above["conv_id"], node["conv_id"])
                above["n_children"] += 1
                for c in ("n_convs", "n_leaves", "saved_tokens"):
                    above[c] += node[c]
            for i, (shard, side) in enumerate(node.pop("places")):
                yield node | {"depth": len(stack), "shard": shard, "side": side, "own": i == 0}

    for row in paths:
        turns = [row["path"][i:i + _WIDTH] for i in range(0, len(row["path"]), _WIDTH)]
        same = common_length(turns, digests)
        yield from close(same + 1)
        digests = turns
        for depth in range(row["depth"], len(turns) + 1):
            new = row["open"][depth - row["depth"]]
            if depth == len(stack):
                parent = stack[-1]["places"][-1] if stack else (None, None)
                stack.append(new | {"words": row["words"][depth - 1] if depth else 0, "places": [], "parent_shard": parent[0], "parent_side": parent[1]})
            else:
                node = stack[depth]
                node["conv_id"] = _least(node["conv_id"], new["conv_id"])
                node["ends_sha256"] = new["ends_sha256"] if node["ends_sha256"] == _NO_ENDS else node["ends_sha256"]
                for c in _COUNTS:
                    node[c] += new[c]
            stack[depth]["places"].append((row["shard"], row["side"]))
    yield from close(0)


def _in_shards(shard_turns: int):
    """Turns batches of sorted sequences into the nodes of their shards."""
    def build(batches):
        shard, waiting, turns = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if waiting and turns + len(row["words"]) > shard_turns:
                    yield from pa.Table.from_pylist(shard_nodes(shard, waiting), _NODE).to_batches(10_000)
                    shard, waiting, turns = shard + 1, [], 0
                waiting.append(row)
                turns += len(row["words"]) + 1
        if waiting:
            yield from pa.Table.from_pylist(shard_nodes(shard, waiting), _NODE).to_batches(10_000)

    return build


def _merge(batches):
    done = []
    for node in merged_boundaries(row for batch in batches for row in batch.to_pylist()):
        done.append(node)
        if len(done) == 10_000:
            yield pa.RecordBatch.from_pylist(done, _BOUNDARY)
            done = []
    yield pa.RecordBatch.from_pylist(done, _BOUNDARY)


def _sequences(turns: DataFrame, conversations: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv_id, path, words`` of each conversation."""
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_col, text_col))
    said = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    key = F.struct(F.col(f"`{id_col}`").cast("bigint").alias("id")).alias("conv")
    rows = turns.select(key, F.struct(F.col(f"`{turn_col}`").alias("turn"), said.alias("said"), F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(key, F.lit(None).cast(rows.schema["turn"].dataType)))
    return rows.groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        F.col("conv.id").alias("conv_id"), F.unhex(F.array_join("turns.said", "")).alias("path"), F.col("turns.words").alias("words"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the prefix tree of conversations, each with counts of the conversations that begin with its turns.

    ``conv_id`` is the least id among them, ``depth`` the number of turns, ``parent_conv_id`` the parent's ``conv_id``
    (null for the root), ``n_convs`` their number, ``n_children`` and ``n_leaves`` the children and the childless nodes
    below (or the node itself), ``saved_tokens`` the words that storing each turn of this subtree once would save, and ``ends_sha256``
    the digest of the ids that have no further turns, in ascending order with commas between them.

    Turns are ordered by ``turn_col`` (any type that sorts; nulls first), ties by digest. A null role or text is empty.
    ``conversations`` may add ids without turns. Null is an id of its own, which counts but is never listed.
    No conversations have no tree. A conversation's digests, 16 bytes for each turn, have to fit in a task's memory.
    """
    spark, folder = turns.sparkSession, run_root(turns.sparkSession, "prefix-tree")[0]
    each = written(_sequences(turns, conversations, id_col, turn_col, role_col, text_col), f"{folder}/sequences").withColumn("key", F.md5("path"))
    run = F.floor(F.col("conv_id") / ID_RUN).alias("run")
    runs = each.where("conv_id is not null").groupBy("key", run).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = joined_digests(runs, "key", "run", "ids", ",").toDF("key", "ends_sha256")
    distinct = each.groupBy("key").agg(F.first("path").alias("path"), F.first("words").alias("words"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    distinct = distinct.join(ends, "key", "left").select("path", "words", "n", "conv_id", F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))
    sorted_ = distinct.repartitionByRange("path").sortWithinPartitions("path")
    nodes = written(sorted_.mapInArrow(_in_shards(shard_turns), from_arrow_schema(_NODE)), f"{folder}/nodes")
    discard(spark, f"{folder}/sequences")

    # Two rows for each shard, so one task can take them in order.
    paths = nodes.where("path is not null").select("shard", "side", "depth", "path", "words", "open").repartition(1).sortWithinPartitions("shard", "side")
    boundary = written(paths.mapInArrow(_merge, from_arrow_schema(_BOUNDARY)), f"{folder}/boundary")
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    root = boundary.where("own and depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    inside = nodes.where("path is null and shard is null")
    place = ["shard", "side", "depth"]
    below = nodes.where("path is null and shard is not null").drop("parent_conv_id").select(*[c for c in columns if c != "parent_conv_id"], "shard", "side").union(
        boundary.where("own and depth > 0").select(*[c for c in columns if c != "parent_conv_id"], "parent_shard", "parent_side"))
    above = boundary.select("shard", "side", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return root.select(columns).union(inside.select(columns)).union(below.join(above, place).select(columns))
