"""Which openings conversations share: a prefix trie of their turns.

A turn is its role and text, hashed to an id of 16 bytes, and a conversation is the
concatenation of its turns' ids. Spark sorts the conversations by these keys, and each
task fills adaptive radix trees with its range: inner nodes grow with the number of their
children and hold the bytes that all keys below them share. Only byte depths at which a
turn ends are nodes of the result. A tree is dropped once it holds enough keys. All its
numbers are sums, so the parts of a node are added up afterwards; where two trees meet,
what both counted is taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm.text import saved

WIDTH = 16
ROOT = b"\0" * WIDTH
#: A tree is emptied at about this many bytes of keys.
TREE_BYTES = 1 << 22
#: Longer lists of conversation ids are passed on in parts.
LIST_CHARS = 1 << 20
#: Turns with the same number are ordered by role, this much of their text and their id.
ORDER_CHARS = 64

Key = tuple[bytes, np.ndarray]


class Node:
    """The bytes that its keys share after the parent's, and the children by their next byte.

    Up to 4 and 16 children are found in a list of their bytes, up to 48 through a table
    of places, and more through a table of the children themselves.
    """

    __slots__ = ("shared", "sample", "count", "least", "bytes", "places", "children")

    def __init__(self, shared: bytes, sample: Key):
        self.shared, self.sample, self.count, self.least = shared, sample, 0, None
        self.bytes, self.places, self.children = bytearray(), None, []

    def find(self, byte: int) -> int:
        if self.places is None:
            return self.bytes.find(byte)
        return self.places[byte] if len(self.children) <= 48 else byte if self.children[byte] else -1

    def add(self, byte: int, child: Node) -> None:
        n = len(self.children)
        if n < 16:
            self.bytes.append(byte)
            self.children.append(child)
        elif n < 48:
            if self.places is None:
                self.places = [-1] * 256
                for place, b in enumerate(self.bytes):
                    self.places[b] = place
            self.places[byte] = n
            self.children.append(child)
        else:
            if n == 48:
                self.children = [self.children[p] if p >= 0 else None for p in self.places]
            self.children[byte] = child


def insert(root: Node, key: Key, count: int, least: int) -> None:
    """Add ``count`` conversations with this key, the smallest of which is ``least``."""
    data, node, at = key[0], root, 0
    while True:
        shared = node.shared
        if data[at : at + len(shared)] != shared:
            same = next(k for k, byte in enumerate(shared) if data[at + k : at + k + 1] != bytes([byte]))
            rest = Node(shared[same + 1 :], node.sample)
            rest.count, rest.least, rest.bytes, rest.places, rest.children = (
                node.count, node.least, node.bytes, node.places, node.children)
            node.shared, node.count, node.least = shared[:same], 0, None
            node.bytes, node.places, node.children = bytearray(), None, []
            node.add(shared[same], rest)
            shared = node.shared
        at += len(shared)
        if at == len(data):
            node.count += count
            node.least = least if node.least is None else min(node.least, least)
            return
        place = node.find(data[at])
        if place < 0:
            child = Node(data[at + 1 :], key)
            child.count, child.least = count, least
            node.add(data[at], child)
            return
        node, at = node.children[place], at + 1


def chain(key: bytes, turns: int, known: list[bytes]) -> list[bytes]:
    """The ids of the key's nodes down to depth ``turns``, of which the first are known."""
    for k in range(len(known) - 1, turns):
        known.append(hashlib.md5(known[k] + key[WIDTH * k : WIDTH * (k + 1)]).digest())
    return known


def nodes(root: Node) -> Iterator[tuple]:
    """Each turn-aligned node: id, parent, depth, members, smallest member, children, leaves, saved characters."""
    # A frame: node, the key's length before and after it, and what its children add up to.
    path, stack = [ROOT], [[root, -1, len(root.shared), None, 0, 0, 0, 0, 0, None]]
    while stack:
        frame = stack[-1]
        node, before, end, left, tops, leaves, saving, count, _, least = frame
        if left is None:
            del path[max(before, 0) // WIDTH + 1 :]
            chain(node.sample[0], end // WIDTH, path)
            frame[3] = left = [c for c in node.children if c is not None]
            if node.count:
                count, least = node.count, node.least
                frame[7], frame[9] = count, least
        if left:
            child = left.pop()
            stack.append([child, end, end + 1 + len(child.shared), None, 0, 0, 0, 0, 0, None])
            continue
        stack.pop()
        del path[end // WIDTH + 1 :]
        leaves = leaves or 1
        for depth in range(end // WIDTH, before // WIDTH, -1):
            if depth:
                saving += (count - 1) * int(node.sample[1][depth - 1])
            yield (path[depth], path[depth - 1] if depth else None, depth, count, least, tops, leaves, saving)
            tops = 1
        if stack:
            above = stack[-1]
            above[4] += tops
            above[5] += leaves
            above[6] += saving
            above[7] += count
            above[9] = least if above[9] is None else min(above[9], least)


def overlap(last: Key, first: Key) -> Iterator[tuple]:
    """What to add to the nodes that the last key of one tree and the first key of the next share."""
    a, b = (np.frombuffer(k[0], "V16") for k in (last, first))
    n = min(len(a), len(b))
    different = np.flatnonzero(a[:n] != b[:n])
    n = int(different[0]) if len(different) else n
    ids = chain(last[0], n, [ROOT])
    goes_on, saving = n == len(a), 0
    for depth in range(n, -1, -1):
        if depth:
            saving += int(last[1][depth - 1])
        yield ids[depth], ids[depth - 1] if depth else None, depth, 0, None, -int(depth < n), -int(goes_on), saving


COLUMNS = ("node binary, parent binary, depth bigint, n_convs bigint, conv_id bigint, n_children bigint, n_leaves bigint, "
           "saved_tokens bigint")
NODE_TYPES = [pa.binary(), pa.binary(), *[pa.int64()] * 6]
PARTS = f"{COLUMNS}, ends_sha256 string, ends string, task int, key binary, chars array<bigint>"
PART_TYPES = [*NODE_TYPES, pa.string(), pa.string(), pa.int32(), pa.binary(), pa.list_(pa.int64())]


def _batch(rows: list[tuple], schema: str, types: list[pa.DataType]) -> pa.RecordBatch:
    names = [part.split()[0] for part in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)


def _trees(batches: Iterator[pa.RecordBatch], tree_bytes: int, list_chars: int) -> Iterator[pa.RecordBatch]:
    """Parts of the nodes from conversations (ids, chars, conv_id) in order.

    Further rows hold lists of conversation ids that may go on in the next task, and the
    first and last key of the task.
    """
    task = TaskContext.get().partitionId()
    root, held, out = None, 0, []
    key, count, members, listed, outer = None, 0, [], 0, True
    previous = None

    def part(node: bytes, ends_sha256=None, ends=None, first=None) -> tuple:
        return (node, None, None, 0, first, 0, 0, 0, ends_sha256, ends, None, None, None)

    def edge(k: Key) -> tuple:
        return (*[None] * 10, task, k[0], k[1].tolist())

    def close(last: bool) -> None:
        """Put the current key with its members into the tree."""
        nonlocal root, held, previous, outer
        first = members[0] if members else None
        insert(root, key, count, least)
        held += len(key[0]) + 64
        node = chain(key[0], len(key[0]) // WIDTH, [ROOT])[-1]
        text = ",".join(map(str, members))
        if outer or last or listed:
            if text:
                out.append(part(node, ends=text, first=first))
        else:
            out.append(part(node, hashlib.sha256(text.encode()).hexdigest()))
        previous, outer = key, False

    def flush() -> None:
        nonlocal root, held
        out.extend((*row, *[None] * 5) for row in nodes(root))
        root, held = None, 0

    for batch in batches:
        ids, chars, convs = batch.column(0), batch.column(1), batch.column(2).to_pylist()
        for k, conv in enumerate(convs):
            data = b"".join(ids[k].as_py())
            if key is None or data != key[0]:
                if key is not None:
                    close(False)
                    if held > tree_bytes:
                        flush()
                key = (data, np.array(chars[k].as_py(), np.int64))
                if root is None:
                    root = Node(key[0], key)
                    if previous is None:
                        out.append(edge(key))
                    else:
                        out.extend((*row, *[None] * 5) for row in overlap(previous, key))
                count, least, members, listed = 0, conv, [], 0
            count += 1
            members.append(conv)
            if len(members) * 20 > list_chars:
                node = chain(key[0], len(key[0]) // WIDTH, [ROOT])[-1]
                out.append(part(node, ends=",".join(map(str, members)), first=members[0]))
                members, listed = [], 1
        if len(out) > 10_000:
            yield _batch(out, PARTS, PART_TYPES)
            out.clear()
    if key is not None:
        close(True)
        flush()
        out.append(edge(key))
    yield _batch(out, PARTS, PART_TYPES)


def _meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections where the ranges of two tasks meet, from the tasks' first and last keys in order."""
    previous, turn = None, 0
    for batch in batches:
        rows = []
        for data, chars in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            key = data, np.array(chars, np.int64)
            if previous is not None and turn % 2 == 0:
                rows += overlap(previous, key)
            previous, turn = key, turn + 1
        yield _batch(rows, COLUMNS, NODE_TYPES)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversation ids, which come in parts and in order."""
    node, digest = None, None
    for batch in batches:
        rows = []
        for own, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own == node:
                digest.update(b",")
            else:
                if node is not None:
                    rows.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256()
            digest.update(ends.encode())
        yield _batch(rows, "node, ends_sha256", [pa.binary(), pa.string()])
    if node is not None:
        yield _batch([(node, digest.hexdigest())], "node, ends_sha256", [pa.binary(), pa.string()])


def prefix_trie(conversations: DataFrame, tree_bytes: int = TREE_BYTES, list_chars: int = LIST_CHARS) -> DataFrame:
    """The trie of ``conversations`` (conv_id, ids, chars), one row per node.

    ``ids`` are the turns' 16-byte ids in order and ``chars`` the turns' lengths. Each conv_id
    stands once. Columns: conv_id, the smallest member; depth; parent_conv_id; n_convs;
    n_children; n_leaves, the subtree's nodes without children; saved_tokens, the characters
    that the subtree's nodes save by standing once instead of once per member; and
    ends_sha256, the hash of the members that end there. Without conversations there is no row.
    """
    order = ["ids", "conv_id"]
    parts = saved(conversations.select("ids", "chars", "conv_id").repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(lambda rows: _trees(rows, tree_bytes, list_chars), PARTS), "conversation-trie")
    edges = parts.where("task is not null")
    # One row for a task's first key and one for its last; the smaller key is the first.
    edges = edges.select("key", "chars", "task").repartition(1).sortWithinPartitions("task", "key")
    lists = parts.where("ends is not null").select("node", "ends", "conv_id")
    digests = (lists.repartition("node").sortWithinPartitions("node", "conv_id").select("node", "ends")
               .mapInArrow(_digests, "node binary, ends_sha256 string"))
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = saved(
        parts.where("node is not null and ends is null").select(*[c.split()[0] for c in COLUMNS.split(", ")], "ends_sha256")
        .unionByName(edges.select("key", "chars").mapInArrow(_meeting, COLUMNS), allowMissingColumns=True)
        .unionByName(digests, allowMissingColumns=True)
        .groupBy("node").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                             *(F.sum(c).alias(c) for c in counts), F.max("ends_sha256").alias("ends_sha256")),
        "conversation-trie")
    parents = whole.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def turn_lists(turns: DataFrame) -> DataFrame:
    """conv_id with its turns' ids and lengths, from ``turns`` (conv_id, turn, role, text).

    Turns stand by number, those without one first; equal numbers by role and text. A null
    role or text is an empty one. Rows without conv_id are left out, other columns ignored,
    and repeated rows are repeated turns.
    """
    role, value = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, value).cast("binary")))
    row = F.struct("turn", role.alias("role"), F.substring(value, 1, ORDER_CHARS).alias("start"), turn_id.alias("id"),
                   F.length(value).cast("bigint").alias("chars"))
    return (turns.where("conv_id is not null").select("conv_id", row.alias("row")).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("row")).alias("rows"))
            .select("conv_id", F.col("rows.id").alias("ids"), F.col("rows.chars").alias("chars")))


#: Conversations are rebuilt on the first turns of one in so many, and on fewer turns than FORKED.
FAMILY, FORKED = 100, 6


def forked(conversations: DataFrame) -> DataFrame:
    """Each conversation with its first turns replaced by those of its family's first one.

    How many turns that is, 0 to 5, follows from a checksum of the conv_id.
    """
    turns = F.crc32(F.col("conv_id").cast("string").cast("binary")) % FORKED
    base = F.col("conv_id") - F.col("conv_id") % FAMILY
    starts = conversations.where(F.col("conv_id") % FAMILY == 0).select(
        F.col("conv_id").alias("base"), *(F.slice(c, 1, FORKED - 1).alias(f"start_{c}") for c in ("ids", "chars")))

    def rebuilt(c: str):
        own = F.slice(F.col(c), F.col("turns") + 1, F.greatest(F.size(c), F.lit(1)))
        start = F.slice(F.col(f"start_{c}"), F.lit(1), F.col("turns"))
        return F.when(F.col(f"start_{c}").isNull(), own).otherwise(F.concat(start, own)).alias(c)

    return (conversations.withColumn("turns", turns.cast("int")).withColumn("base", base).join(starts, "base", "left")
            .select("conv_id", rebuilt("ids"), rebuilt("chars")))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each forked from the first one of its family."""
    turns = saved(turn_lists(spark.read.parquet(f"{data_dir}/conversations.parquet")), "conversation-trie")
    return prefix_trie(forked(turns))
