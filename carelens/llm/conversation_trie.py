"""Shared openings of conversations, counted with z-fast tries."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.tables import map_batches, written

#: Turns of a conversation that are handled as one row; longer ones take several rows.
STRETCH = 1024
#: Turns that a trie holds before its nodes are handed over and the next one is begun.
TURNS_PER_TRIE = 200_000
NODE_BYTES = 16


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """An edge with the node at its end: depths ``low`` (excluded) to ``high`` of ``path``."""

    __slots__ = ("low", "high", "path", "parent", "least", "sums")

    def __init__(self, low: int, high: int, path: Path, parent: Node | None):
        self.low, self.high, self.path, self.parent = low, high, path, parent
        self.least: int | None = None
        self.sums = [0, 0]

    def add(self, least: int | None, sums: list[int]) -> None:
        self.least = least if self.least is None else self.least if least is None else min(self.least, least)
        self.sums = [a + b for a, b in zip(self.sums, sums)]


@dataclass(frozen=True, slots=True)
class Path:
    """A stretch of a conversation: hashes of all its beginnings from depth ``start`` on."""

    start: int
    keys: list[bytes]
    sizes: list[int]

    @property
    def end(self) -> int:
        return self.start + len(self.keys) - 1

    def at(self, depth: int) -> bytes:
        return self.keys[depth - self.start]


class FastTrie:
    """A compacted trie whose nodes are found by hash, without walking down to them.

    A node is stored under the hash of its edge's beginning that ends at the
    edge's two-fattest depth.  So a binary search over depths that tries the
    two-fattest one first finds the deepest node on a path, in as many steps
    as the path's length has binary digits.
    """

    def __init__(self) -> None:
        self.roots: dict[bytes, Node] = {}
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}
        self.nodes: list[Node] = []

    def insert(self, path: Path, least: int | None, sums: list[int]) -> None:
        """Add ``sums`` to all beginnings of ``path`` and take ``least`` as one of their members."""
        node, edge = self._exit(path)
        if edge is not None:
            node = self._split(edge, path)
        if node.high < path.end:
            node = self._store(Node(node.high, path.end, path, node))
        node.add(least, sums)

    def _exit(self, path: Path) -> tuple[Node, Node | None]:
        """The deepest node on ``path`` and the edge below it that ``path`` leaves, if any."""
        node = self.roots.get(path.keys[0])
        if node is None:
            node = self.roots[path.keys[0]] = Node(path.start, path.start, path, None)
        low, high = path.start, path.end
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(path.at(depth))
            if found is None:
                high = depth - 1
            elif found.high <= path.end and found.path.at(found.high) == path.at(found.high):
                node, low = found, found.high
            else:
                return found.parent, found
        return node, self.edges.get(path.at(low + 1)) if low < path.end else None

    def _split(self, edge: Node, path: Path) -> Node:
        """Make a node where ``path`` leaves ``edge``."""
        low, high = edge.low + 1, min(edge.high, path.end)
        while low < high:
            middle = (low + high + 1) // 2
            if edge.path.at(middle) == path.at(middle):
                low = middle
            else:
                high = middle - 1
        upper = Node(edge.low, low, edge.path, edge.parent)
        edge.low, edge.parent = low, upper
        self._store(upper)
        self._index(edge)
        return upper

    def _store(self, node: Node) -> Node:
        self.nodes.append(node)
        self._index(node)
        return node

    def _index(self, node: Node) -> None:
        self.handles[node.path.at(fattest(node.low, node.high))] = node
        self.edges[node.path.at(node.low + 1)] = node

    def expand(self) -> Iterator[tuple[int, bytes, bytes, int, int | None, int, int]]:
        """Every beginning in the trie: depth, hash, parent's hash, size of its last turn, least member, sums."""
        for node in sorted(self.nodes, key=lambda n: -n.high):
            path = node.path
            for depth in range(node.low + 1, node.high + 1):
                yield depth, path.at(depth), path.at(depth - 1), path.sizes[depth - path.start - 1], node.least, *node.sums
            node.parent.add(node.least, node.sums)


def _running_keys(start: tuple[int, int], first: np.ndarray, second: np.ndarray) -> list[bytes]:
    """Hashes of all beginnings of a stretch, from the one before it on."""
    pairs = np.empty((len(first) + 1, 2), np.int64)
    pairs[0] = start
    pairs[1:, 0], pairs[1:, 1] = first, second
    raw = np.bitwise_xor.accumulate(pairs, axis=0).astype(">i8").tobytes()
    return [raw[i : i + NODE_BYTES] for i in range(0, len(raw), NODE_BYTES)]


def _key(first: Column, second: Column) -> Column:
    return F.unhex(F.concat(F.lpad(F.hex(first), 16, "0"), F.lpad(F.hex(second), 16, "0")))


def number_turns(turns: DataFrame, **columns: Column) -> DataFrame:
    """``conv_id``, ``depth`` (from 1) and the given columns of every turn, in order.

    Turns are ordered by ``turn``, null first, then by role and text.  Ranges
    of turns are numbered at once and only the ranges' sizes summed up, so a
    conversation may be spread over any number of tasks.  Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    plain = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.monotonically_increasing_id()
    ordered = plain.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", place)
    ordered = written(ordered.select("conv_id", "place", F.shiftright("place", 33).alias("part"), *(c.alias(n) for n, c in columns.items())), "ordered-turns")
    parts = ordered.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return ordered.join(parts, ["conv_id", "part"]).select("conv_id", (F.col("place") + F.col("shift")).alias("depth"), *columns)


def _stretches(turns: DataFrame) -> DataFrame:
    """Conversations as rows of up to ``STRETCH`` turns, each with the hash of all turns before it."""
    hashed = number_turns(turns, h1=F.xxhash64("role", "text"), h2=F.xxhash64("text", "role", F.lit("second")), size=F.octet_length("text"))
    turn = F.struct("depth", F.xxhash64("h1", "depth").alias("a"), F.xxhash64("depth", "h2").alias("b"), "size")
    number = F.floor((F.col("depth") - 1) / STRETCH).cast("long").alias("stretch")
    grouped = hashed.select("conv_id", number, turn.alias("turn")).groupBy("conv_id", "stretch")
    rows = written(grouped.agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.bit_xor("turn.a").alias("a"), F.bit_xor("turn.b").alias("b")), "conversation-stretches")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.filter("stretch > 0").select("conv_id").distinct().join(rows.select("conv_id", "stretch", "a", "b"), "conv_id")
    before = before.select("conv_id", "stretch", *(F.bit_xor(c).over(earlier).alias(f"{c}0") for c in "ab"))
    return rows.join(before, ["conv_id", "stretch"], "left").fillna(0, ["a0", "b0"])


def _count_beginnings(stretches: DataFrame) -> DataFrame:
    """Sum ``sum_1`` and ``sum_2`` over all rows that share a beginning, for each distinct one.

    Only the first ``upto`` turns of a row count.  Every task keeps its rows in
    tries of bounded size, so a beginning that many conversations share leaves
    a task as one row.
    """
    names = ["depth", "node", "parent", "size", "conv_id", "sum_1", "sum_2"]
    types = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def emit(trie: FastTrie) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in trie.expand():
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = FastTrie(), 0
        for batch in batches:
            lists = [batch.column(i) for i in range(3)]
            bounds = lists[0].offsets.to_numpy()
            first, second, sizes = (c.values.to_numpy(zero_copy_only=False) for c in lists)
            others = [batch.column(i).to_pylist() for i in range(3, 8)]
            starts = zip(batch.column(8).to_pylist(), batch.column(9).to_pylist())
            for low, start, (conv, stretch, upto, one, two) in zip(bounds, starts, zip(*others)):
                high = low + upto
                path = Path(stretch * STRETCH, _running_keys(start, first[low:high], second[low:high]), sizes[low:high].tolist())
                trie.insert(path, conv, [one, two])
                held += upto
                if held >= TURNS_PER_TRIE:
                    yield from emit(trie)
                    trie, held = FastTrie(), 0
        yield from emit(trie)

    rows = stretches.select("turns.a", "turns.b", "turns.size", "conv_id", "stretch", F.col("upto").cast("long"), F.col("sum_1").cast("long"), F.col("sum_2").cast("long"), "a0", "b0")
    partial = rows.transform(map_batches, run, "depth long, node binary, parent binary, size long, conv_id long, sum_1 long, sum_2 long")
    return partial.groupBy("node").agg(
        F.min("depth").alias("depth"),
        F.min("parent").alias("parent"),
        F.min("size").alias("size"),
        F.min("conv_id").alias("conv_id"),
        F.sum("sum_1").alias("sum_1"),
        F.sum("sum_2").alias("sum_2"),
    )


@dataclass(frozen=True)
class ConversationTrie:
    """``nodes``: one row per distinct beginning; ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTrie:
    """The trie of all conversations: which openings they share, and what sharing saves.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` may name further ids (``conv_id``) that have no turns.
    Two turns are equal if role and text are; null ones count as empty.
    Order, ties and rows without an id are as in ``number_turns``.  Repeated
    rows are further turns.  Other columns are ignored.

    ``nodes`` has a row for each distinct sequence of first turns, the empty
    one included: ``node`` (its hash), ``depth`` (turns), ``conv_id`` (the
    smallest conversation that begins so), ``parent_conv_id`` (the same of the
    node above), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in
    its subtree, itself included) and ``saved_tokens`` (bytes of the subtree's
    turns that repeat an earlier conversation's).  Without any conversation
    there are no nodes.  ``ends`` has ``conv_id`` and ``node``.

    A node's smallest member owns it, so each conversation owns one stretch of
    nodes, from where it leaves all smaller conversations to its end.  The
    leaves and savings of that stretch count for all nodes above; a second
    pass through the tries adds them up there.
    """
    stretches = written(_stretches(turns).withColumn("length", F.size("turns")), "conversation-starts")
    counted = _count_beginnings(stretches.withColumns({"upto": F.col("length"), "sum_1": F.lit(1), "sum_2": F.lit(0)}))
    nodes = written(counted.withColumnRenamed("sum_1", "n_convs").drop("sum_2"), "conversation-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    leaves, saved = F.when(F.col("n_children") == 0, 1).otherwise(0), (F.col("n_convs") - 1) * F.col("size")
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumns({"leaves": leaves, "saved": saved})
    nodes = written(nodes.withColumn("stretch", F.floor((F.col("depth") - 1) / STRETCH)), "conversation-nodes")

    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("from_depth"), F.sum("leaves").alias("sum_1"), F.sum("saved").alias("sum_2"))
    upto = F.least("length", F.col("from_depth") - 1 - F.col("stretch") * STRETCH)
    above = _count_beginnings(stretches.join(owned, "conv_id").withColumn("upto", upto).filter("upto > 0")).select("node", "sum_1", "sum_2")

    # What each owner's nodes hold from a depth on: within its row of turns, and in all later rows.
    below = Window.partitionBy("conv_id", "stretch").orderBy(F.desc("depth"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    totals = nodes.groupBy("conv_id", "stretch").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    totals = totals.select("conv_id", "stretch", *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"later_{c}") for c in ("leaves", "saved")))
    nodes = nodes.withColumns({c: F.sum(c).over(below) for c in ("leaves", "saved")}).join(totals, ["conv_id", "stretch"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    ends = stretches.groupBy("conv_id").agg(_key(F.bit_xor("a"), F.bit_xor("b")).alias("node"))
    root = F.lit(bytes(NODE_BYTES))
    if conversations is not None:
        without_turns = conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(without_turns.withColumn("node", root))
    ends = written(ends, "conversation-ends")
    least, members = ends.agg(F.min("conv_id"), F.count("*")).first()
    inner = (
        nodes.join(above, "node", "left")
        .join(parents, "parent", "left")
        .select(
            "node",
            "depth",
            "conv_id",
            F.coalesce("parent_conv_id", F.lit(least)).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            *(reduce(Column.__add__, [F.col(c), F.col(f"later_{c}"), F.coalesce(s, F.lit(0))]).alias(n) for c, s, n in (("leaves", "sum_1", "n_leaves"), ("saved", "sum_2", "saved_tokens"))),
        )
    )
    top = owned.agg(F.sum("sum_1").alias("leaves"), F.coalesce(F.sum("sum_2"), F.lit(0)).alias("saved"))
    top = top.join(nodes.filter("depth = 1").agg(F.count("*").alias("n_children"))).filter(F.lit(members > 0)).select(
        root.alias("node"),
        F.lit(0).cast("long").alias("depth"),
        F.lit(least).cast("long").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(members).cast("long").alias("n_convs"),
        "n_children",
        F.coalesce("leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
    )
    return ConversationTrie(inner.unionByName(top), ends)


def ending_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each ``node``, joined by commas.

    Ids stream through the digest in order, so any number of them takes no
    more memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for batch in batches:
            for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node == current:
                    digest.update(b",%d" % conv)
                    continue
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(b"%d" % conv)
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
                done = []
        if digest is not None:
            yield pa.record_batch([pa.array([current]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.transform(map_batches, run, "node binary, ends_sha256 string")
