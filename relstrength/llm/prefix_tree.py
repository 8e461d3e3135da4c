"""The tree of shared conversation beginnings, built in sorted shards.

A conversation is a path: one fixed-size entry for each turn. Paths are sorted
over the whole cluster, so a beginning that many share is a run of neighbours.
Nearly every such run lies within one shard, which finishes its node alone. The
rest are beginnings on both sides of a border between shards. These few form a
skeleton that every task knows; each adds up its part of them, and the parts are
then combined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relstrength.functions.lineage import Workspace, materialize

#: Bytes of a path for each turn: a digest of role and text, then the text's length.
ENTRY = 20
_CHUNK = 4_000
_BATCH = 20_000
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_FOUND = f"{_NODE}, below long, skeleton long, shard long, place long, ends binary"
_COLUMNS = [c.split()[0] for c in _FOUND.split(", ")]
_KINDS = [pa.int64()] * 7 + [pa.string()] + [pa.int64()] * 4 + [pa.binary()]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of each conversation. Texts are digested where they are read and never shuffled."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    role, said = text("role"), text("text")
    entry = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, said)), F.lpad(F.hex(F.length(said)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", entry.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list(F.struct("turn", "entry"))).getField("entry")
    return rows.filter("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common from the start on."""
    most = min(len(a), len(b)) // ENTRY
    if a[: most * ENTRY] == b[: most * ENTRY]:
        return most
    low = 0
    while most - low > 1:
        middle = (low + most) // 2
        low, most = (middle, most) if a[: middle * ENTRY] == b[: middle * ENTRY] else (low, middle)
    return low


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last path of a shard."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            paths = batch.column("path")
            first, last = paths[0].as_py() if first is None else first, paths[-1].as_py()
    if first is not None:
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([first], pa.binary()), pa.array([last], pa.binary())], names=["shard", "first", "last"])


class _Node:
    """A beginning whose conversations are being read."""

    __slots__ = ("length", "skeleton", "least", "members", "children", "leaves", "saved", "ends", "waiting", "buffer", "place")

    def __init__(self, length: int, skeleton: int | None):
        self.length, self.skeleton, self.least = length, skeleton, None
        self.members = self.children = self.leaves = self.saved = self.place = 0
        self.ends, self.waiting, self.buffer = None, [], []


class _Shard:
    """Reads sorted conversations and puts out nodes as soon as they and their parent's id are known."""

    def __init__(self, skeleton: dict[bytes, int], number: int):
        self.skeleton, self.number = skeleton, number
        self.path, self.stack, self.out = b"", [_Node(0, skeleton[b""])], []

    def read(self, conv_id: int, path: bytes) -> None:
        shared = shared_turns(self.path, path)
        while len(self.stack) > shared + 1:
            self.close()
        for depth in range(shared + 1, len(path) // ENTRY + 1):
            # What lies below a node outside the skeleton is outside it too.
            inside = None if self.stack[-1].skeleton is None else self.skeleton.get(path[: depth * ENTRY])
            self.stack.append(_Node(int.from_bytes(path[depth * ENTRY - 4 : depth * ENTRY], "big"), inside))
        self.path, node = path, self.stack[-1]
        node.members += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)
        if node.skeleton is None:
            if node.ends is None:
                node.ends = hashlib.sha256(b"%d" % conv_id)
            else:
                node.ends.update(b",%d" % conv_id)
        else:
            node.buffer.append(b",%d" % conv_id)
            if len(node.buffer) * 8 >= _CHUNK:
                self.put_part(node)

    def put_part(self, node: _Node) -> None:
        """Puts out what a skeleton node gained since the last time."""
        ends = b"".join(node.buffer)
        self.out.append((node.least, None, None, node.members, node.children, node.leaves, node.saved, None, None, node.skeleton, self.number, node.place, ends))
        node.members = node.children = node.leaves = node.saved = 0
        node.buffer, node.place = [], node.place + 1

    def close(self) -> None:
        """Ends the deepest open node."""
        depth, node = len(self.stack) - 1, self.stack.pop()
        if node.skeleton is not None:
            self.put_part(node)
            return
        parent = self.stack[-1]
        leaves = node.leaves or 1
        saved = node.saved + (node.members - 1) * node.length
        ends = (node.ends or hashlib.sha256()).hexdigest()
        for child in node.waiting:
            child[2] = node.least
        self.out.extend(node.waiting)
        row = [node.least, depth, None, node.members, node.children, leaves, saved, ends, parent.skeleton, None, None, None, None]
        (self.out if parent.skeleton is not None else parent.waiting).append(row)
        parent.least = node.least if parent.least is None else min(parent.least, node.least)
        parent.members += node.members
        parent.children += 1
        parent.leaves += leaves
        parent.saved += saved

    def batch(self) -> pa.RecordBatch:
        columns, self.out = list(zip(*self.out)) or [[]] * len(_COLUMNS), []
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, _KINDS)], names=_COLUMNS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each skeleton node, over its pieces as they come, in order."""
    done, now, running = [], None, None
    for batch in batches:
        for number, piece in zip(batch.column("skeleton").to_pylist(), batch.column("ends").to_pylist()):
            if number != now:
                if running is not None:
                    done.append((now, running.hexdigest()))
                now, running, begun = number, hashlib.sha256(), False
            running.update(piece if begun else piece[1:])
            begun = begun or bool(piece)
    if running is not None:
        done.append((now, running.hexdigest()))
    columns = list(zip(*done)) or [[], []]
    yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string())], names=["skeleton", "ends_sha256"])


def _combined(skeleton: list[bytes], parts: dict[int, list], digests: dict[int, str]) -> list[tuple]:
    """Finished skeleton nodes, as rows of ``_NODE``; each adds its sums to its parent, the deepest first."""
    number = {path: i for i, path in enumerate(skeleton)}
    above = {i: number[path[:-ENTRY]] for path, i in number.items() if path}
    totals = {i: list(parts.get(i, [None, 0, 0, 0, 0])) for i in number.values()}
    for path in sorted(skeleton, key=len, reverse=True):
        least, members, children, leaves, saved = totals[number[path]]
        leaves = leaves or 1
        saved += (members - 1) * int.from_bytes(path[-4:], "big")
        totals[number[path]] = [least, members, children, leaves, saved]
        if path:
            up = totals[above[number[path]]]
            up[0] = least if up[0] is None else min(up[0], least)
            up[1:] = [up[1] + members, up[2] + 1, up[3] + leaves, up[4] + saved]
    rows = []
    for path, i in number.items():
        least, members, children, leaves, saved = totals[i]
        parent = totals[above[i]][0] if path else None
        rows.append((least, len(path) // ENTRY, parent, members, children, leaves, saved, digests[i]))
    return rows


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node stands for all conversations that begin with the same turns, equal in
    role and text; the root, at depth 0, for all of them. ``conv_id`` is its
    smallest conversation, ``parent_conv_id`` that of the node one turn shorter,
    ``n_convs`` its conversations, ``n_children`` the nodes one turn longer,
    ``n_leaves`` the nodes below it (or itself) that nothing continues.
    ``saved_tokens`` is what storing shared turns once saves, in characters, in
    the node and all below it. ``ends_sha256`` is a digest of the ids, in order
    and comma-joined, of the conversations that end here.

    Turns follow ``turn``, null first; turns of equal number follow their
    digests. A null role or text is empty. Turns without a conv_id are left out.
    ``conversations`` may name further ones (conv_id), without turns. Other
    columns play no part. An empty table gives no nodes. A conversation is one
    row of 20 bytes a turn. The driver holds two paths for each shard, and every
    task the beginnings that neighbouring shards share.
    """
    spark, work = turns.sparkSession, Workspace(turns.sparkSession)
    ordered = conversation_paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    shards = materialize(ordered)  # keeps the rows of each shard together and in order
    borders = sorted(shards.select("path").mapInArrow(_borders, "shard long, first binary, last binary").collect())
    if not borders:
        return spark.createDataFrame([], _NODE)
    paths = {b""}
    for before, after in zip(borders, borders[1:]):
        first, last = bytes(after["first"]), bytes(before["last"])
        paths.update(first[: d * ENTRY] for d in range(1, shared_turns(first, last) + 1))
    skeleton = sorted(paths)
    known = spark.sparkContext.broadcast({path: i for i, path in enumerate(skeleton)})

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(known.value, TaskContext.get().partitionId())
        for batch in batches:
            for conv_id, path in zip(batch.column("conv_id").to_pylist(), batch.column("path").to_pylist()):
                shard.read(conv_id, path)
                if len(shard.out) >= _BATCH:
                    yield shard.batch()
        while shard.stack[1:]:
            shard.close()
        shard.put_part(shard.stack[0])
        yield shard.batch()

    found = work.save(shards.mapInArrow(nodes, _FOUND), "nodes")
    parts = found.filter("skeleton is not null")
    sums = parts.groupBy("skeleton").agg(F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).collect()
    pieces = parts.select("skeleton", "shard", "place", "ends").repartition("skeleton").sortWithinPartitions("skeleton", "shard", "place")
    digests = dict(map(tuple, pieces.mapInArrow(_digests, "skeleton long, ends_sha256 string").collect()))
    rows = _combined(skeleton, {r[0]: list(r[1:]) for r in sums}, digests)
    upper = spark.createDataFrame(rows, _NODE)
    tops = spark.createDataFrame([(i, row[0]) for i, row in enumerate(rows)], "below long, top long")
    lower = found.filter("skeleton is null").join(F.broadcast(tops), "below", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top"))
    return upper.union(lower.select(*upper.columns))
