"""Prefix trie over conversations: which of them begin with the same turns.

Conversations are sorted by their turns and cut into shards, each of which builds a
ternary search tree of its own. Only the first and the last path of a shard can
go on in another one; their nodes are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.sources.scratch import Scratch

SHARD_TURNS = 100_000
DIGEST = 16
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends_conv_id long"
COLUMNS = [part.split()[0] for part in NODE.split(", ")]
OPEN = "array<struct<turn:binary,size:long,first:long,members:long,children:long,leaves:long,saved:long,ends:long>>"
OPEN_FIELDS = ["turn", "size", "first", "members", "children", "leaves", "saved", "ends"]


class ShardTree:
    """Ternary search tree over numbered turns.

    A node has three links: to smaller and to larger turns at the same depth, and
    to the turns that follow it. Node 0 is the empty beginning.
    """

    def __init__(self):
        self.turn, self.smaller, self.larger, self.below = [-1], [0], [0], [0]
        self.parent, self.depth, self.size = [0], [0], [0]
        self.members, self.first, self.ends = [0], [None], [None]

    def add(self, turns: list[int], sizes: list[int], members: int, first: int) -> list[int]:
        """Add members conversations with these turns, first being the smallest id; returns the path."""
        path, node = [0], 0
        self._count(0, members, first)
        for turn, size in zip(turns, sizes):
            links, at = self.below, node
            other = links[at]
            while other and self.turn[other] != turn:
                links, at = (self.smaller if turn < self.turn[other] else self.larger), other
                other = links[at]
            if not other:
                other = links[at] = len(self.turn)
                for column, value in (
                    (self.turn, turn), (self.smaller, 0), (self.larger, 0), (self.below, 0), (self.parent, node),
                    (self.depth, len(path)), (self.size, size), (self.members, 0), (self.first, None), (self.ends, None),
                ):
                    column.append(value)
            node = other
            self._count(node, members, first)
            path.append(node)
        self.ends[node] = first
        return path

    def _count(self, node: int, members: int, first: int) -> None:
        self.members[node] += members
        if self.first[node] is None or first < self.first[node]:
            self.first[node] = first

    def sums(self, open_nodes: set[int]) -> tuple[list[int], list[int], list[int]]:
        """Children, leaves and saved sizes below every node, itself included.

        Nodes come after their parents, so one pass from the last to the first
        collects everything. Open nodes hold only what closed ones below them give.
        """
        children, leaves, saved = ([0] * len(self.turn) for _ in range(3))
        for node in range(len(self.turn) - 1, 0, -1):
            if node not in open_nodes:
                parent = self.parent[node]
                leaves[node] = leaves[node] or 1
                saved[node] += (self.members[node] - 1) * self.size[node]
                children[parent] += 1
                leaves[parent] += leaves[node]
                saved[parent] += saved[node]
        return children, leaves, saved


def medians(size: int) -> Iterator[int]:
    """0 to size - 1, the middle first, then the middles of both halves, and so on."""
    spans = [(0, size)]
    for start, stop in spans:
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            spans += [(start, middle), (middle + 1, stop)]


def turn_sequences(
    turns: DataFrame, conversations: DataFrame | None = None, order: tuple[str, ...] = ("turn", "role", "text"),
    id_col: str = "conv_id", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """(conv_id, path, sizes) of every conversation: a digest and the code points of each turn.

    Turns are ordered by the given columns, nulls first. Null roles and texts count
    as empty. conversations may list further ids, of conversations without turns;
    rows without a conversation id are left out.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    places = [F.struct(F.col(name).isNotNull(), F.coalesce(F.col(name), _zero(turns, name))) for name in order]
    turn = F.struct(*[x.alias(f"o{i}") for i, x in enumerate(places)], digest.alias("digest"), F.length(text).cast("long").alias("size"))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        ids = conversations.select(F.col(id_col).cast("long").alias("conv_id"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda x: F.hex(x["digest"])), ""))
    return ordered.select("conv_id", path.alias("path"), F.col("turns.size").alias("sizes"))


def _zero(turns: DataFrame, name: str) -> Column:
    return F.lit("" if turns.schema[name].dataType.typeName() == "string" else 0).cast(turns.schema[name].dataType)


def prefix_trie(sequences: DataFrame, scratch: Scratch, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations in turn_sequences, one row each.

    conv_id is the smallest conversation that begins so, depth its number of turns;
    the two name the node. parent_conv_id is that of the node one turn shorter, null
    at the root. n_convs, n_children and n_leaves count the conversations, the next
    turns and the childless nodes from here on; saved adds up, from here on, the
    code points of last turns that need not be kept again. ends_conv_id is the
    smallest conversation that ends here, null if none does. Conversations that
    are alike count each; without any there are no nodes.
    """
    alike = sequences.groupBy("path", "sizes").agg(F.count("*").alias("members"), F.min("conv_id").alias("first"))
    alike = scratch.save(alike, "sequences")
    ordered = alike.repartitionByRange("path").sortWithinPartitions("path")
    edge = f"edge struct<part:long,shard:long,side:long,shared:long,nodes:{OPEN}>"
    shards = scratch.save(ordered.mapInArrow(lambda batches: _shards(batches, shard_turns), f"{NODE}, unsettled boolean, {edge}"), "shards")

    edges = shards.where("edge is not null").select("edge.*").repartition(1).sortWithinPartitions("part", "shard", "side")
    merged = scratch.save(edges.mapInArrow(_merge, f"{NODE}, known_as long"), "merged")
    names = merged.where("known_as is not null").select(
        F.col("known_as").alias("_known_as"), F.col("depth").alias("_depth"), F.col("conv_id").alias("_conv_id")
    )
    settled = shards.where("edge is null and not unsettled").select(*COLUMNS)
    # A shard knows the parent by the smallest conversation it has seen of it.
    waiting = shards.where("edge is null and unsettled").select(*COLUMNS).unionByName(
        merged.where("known_as is null").select(*COLUMNS)
    )
    same = (F.col("parent_conv_id") == F.col("_known_as")) & (F.col("depth") - 1 == F.col("_depth"))
    found = waiting.join(names, same, "left").withColumn("parent_conv_id", F.col("_conv_id"))
    return settled.unionByName(found.select(*COLUMNS))


def _shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    part, held, size = TaskContext.get().partitionId(), [], 0
    numbers = count()
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("path", "sizes", "members", "first")]
        for row in zip(*columns):
            held.append(row)
            size += len(row[1]) + 1
            if size >= shard_turns:
                yield _shard(held, part, next(numbers))
                held, size = [], 0
    if held:
        yield _shard(held, part, next(numbers))


def _shard(rows: list[tuple], part: int, number: int) -> pa.RecordBatch:
    """Closed nodes of some neighbouring sequences, and both paths along their edges."""
    digests = np.frombuffer(b"".join(row[0] for row in rows), f"S{DIGEST}")
    names, turns = np.unique(digests, return_inverse=True)
    turns = np.split(turns, np.cumsum([len(row[1]) for row in rows])[:-1])
    tree = ShardTree()
    paths = {}
    for i in medians(len(rows)):
        path = tree.add(turns[i].tolist(), *rows[i][1:])
        if i in (0, len(rows) - 1):
            paths[i] = path
    lead, last = paths[0], paths[len(rows) - 1]
    shared = next((d for d, (a, b) in enumerate(zip(lead, last)) if a != b), min(len(lead), len(last)))
    opened = set(lead) | set(last)
    children, leaves, saved = tree.sums(opened)

    def node(i: int) -> dict:
        turn = names[tree.turn[i]].ljust(DIGEST, b"\0") if i else b""
        values = turn, tree.size[i], tree.first[i], tree.members[i], children[i], leaves[i], saved[i], tree.ends[i]
        return dict(zip(OPEN_FIELDS, values))

    edges = [
        {"part": part, "shard": number, "side": side, "shared": cut, "nodes": [node(i) for i in path[cut:]]}
        for side, path, cut in ((0, lead, 0), (1, last, shared))
    ]
    closed = [i for i in range(len(tree.turn)) if i not in opened]
    take = lambda column: [column[i] for i in closed] + [None, None]
    parents = [tree.parent[i] for i in closed]
    columns = [
        pa.array(take(tree.first), pa.int64()),
        pa.array(take(tree.depth), pa.int64()),
        pa.array([tree.first[i] for i in parents] + [None, None], pa.int64()),
        *[pa.array(take(column), pa.int64()) for column in (tree.members, children, leaves, saved, tree.ends)],
        pa.array([i in opened for i in parents] + [None, None], pa.bool_()),
        pa.array([None] * len(closed) + edges, EDGE_TYPE),
    ]
    return pa.RecordBatch.from_arrays(columns, [*COLUMNS, "unsettled", "edge"])


NODES_TYPE = pa.list_(pa.struct([(name, pa.binary() if name == "turn" else pa.int64()) for name in OPEN_FIELDS]))
EDGE_TYPE = pa.struct([*[(name, pa.int64()) for name in ("part", "shard", "side", "shared")], ("nodes", NODES_TYPE)])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes on the edges of shards, each made of all its shares.

    The paths come in sorted order, so a node is complete once a path leaves it;
    only the current path is held. Rows with known_as say by which conversation a
    shard or a child knows the node.
    """
    path: list[dict] = []
    rows: list[tuple] = []

    def close() -> None:
        node = path.pop()
        depth = len(path)
        leaves = node["leaves"] or 1
        saved = node["saved"] + (node["members"] - 1) * node["size"]
        parent = node["first"] if path else None
        rows.append((node["first"], depth, parent, node["members"], node["children"], leaves, saved, node["ends"], None))
        rows.extend((node["first"], depth, *[None] * 6, name) for name in node["names"])
        if path:
            above = path[-1]
            above["children"] += 1
            above["leaves"] += leaves
            above["saved"] += saved
            above["names"].add(node["first"])

    for batch in batches:
        for row in batch.to_pylist():
            depth = row["shared"]
            for node in row["nodes"]:
                if depth < len(path) and path[depth]["turn"] != node["turn"]:
                    while len(path) > depth:
                        close()
                if depth == len(path):
                    path.append(node | {"names": {node["first"]}})
                else:
                    known = path[depth]
                    known["names"].add(node["first"])
                    known["first"] = min(known["first"], node["first"])
                    for name in ("members", "children", "leaves", "saved"):
                        known[name] += node[name]
                    known["ends"] = node["ends"] if known["ends"] is None else known["ends"]
                depth += 1
            if len(rows) > SHARD_TURNS:
                yield _merged(rows)
                rows = []
    while path:
        close()
    yield _merged(rows)


def _merged(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(len(COLUMNS) + 1)]
    return pa.RecordBatch.from_arrays(columns, [*COLUMNS, "known_as"])


def ending_conversations(sequences: DataFrame) -> DataFrame:
    """(ends_conv_id, conv_id) of every conversation: itself and the smallest one with the same turns.

    Rows with one ends_conv_id lie in one partition, next to each other and in
    ascending order of conv_id, so a reader can stream any number of them.
    """
    order = F.xxhash64("path"), F.xxhash64(F.lit(1), "path")
    rows = sequences.select(F.struct(*order).alias("key"), "conv_id")
    rows = rows.repartition("key").sortWithinPartitions("key", "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, first = None, None
        for batch in batches:
            names = []
            for key, conv in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
                if key != before:
                    before, first = key, conv
                names.append(first)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), batch.column("conv_id")], ["ends_conv_id", "conv_id"])

    return rows.mapInArrow(run, "ends_conv_id long, conv_id long")
