"""The trie of all conversation openings: what conversations share from their first turn on.

Conversations are sorted by their turns and cut into shards of consecutive rows, so a branch of
the trie lies in one shard unless it reaches over a cut. The openings that the rows on both sides
of a cut share form the skeleton. It has at most as many branches as there are shards and is
broadcast; every shard then finishes all other nodes alone, in one pass over its sorted rows, and
hands in partial figures for the skeleton, which are added up.

A conversation is a path of turn keys: a turn's key is the 128-bit hash of its role and text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packledger.llm.sharing import Shared
from packledger.llm.words import bounded_batches
from packledger.session import shared_dir

KEY = 32  # characters of a turn key
#: Conversation ids that end at a skeleton node leave their shard in pieces of this many characters.
ID_PIECE = 1 << 16

NODE = (
    "bone int, above int, shard int, piece int, ids string, conv_id bigint, depth bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)
PARENT = 7  # place of parent_conv_id in a row


def turn_key(role: Column, text: Column) -> Column:
    """``key`` and ``size`` (code points of the text) of a turn; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.struct(F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("key"), F.length(text).cast("long").alias("size"))


def conversation_paths(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id`` and ``path``, the keys of its turns in order of ``turn``, null first.

    Turns with the same number follow each other by key; repeated rows are turns of their own. Rows
    without a conversation are left out. Texts are hashed where they are read, so a turn takes
    about 50 bytes from there on, and one conversation's path is held in one row.
    """
    keyed = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv_id"), F.struct(F.col(turn).alias("at"), turn_key(F.col(role), F.col(text)).alias("turn")).alias("step")
    )
    steps = F.sort_array(F.collect_list("step"))
    return keyed.groupBy("conv_id").agg(F.transform(steps, lambda step: step["turn"]).alias("path"))


class _Node:
    """Figures of an open node; those of its subtree arrive when its children are closed."""

    __slots__ = ("size", "first", "convs", "children", "leaves", "saved", "bone", "digest", "ids", "held", "pieces")

    def __init__(self, size: int, bone: int | None):
        self.size, self.bone, self.first = size, bone, None
        self.convs = self.children = self.leaves = self.saved = self.held = self.pieces = 0
        self.digest, self.ids = None, []


class ShardTrie:
    """One pass over a shard's rows in path order; ``skeleton`` numbers the nodes that other shards share."""

    def __init__(self, shard: int, skeleton: dict[str, int]):
        self.shard, self.skeleton, self.rows = shard, skeleton, []
        self.path, self.open = "", [_Node(0, skeleton[""])]
        #: Rows of finished children that still need their parent's smallest member. Those of the
        #: skeleton's nodes get it after the partial figures are added up.
        self.waiting: list[list] = [[]]

    def add(self, conversation: int, path: str, sizes: list[int]) -> None:
        shared = len(commonprefix([self.path, path])) // KEY
        self.close(shared)
        for depth in range(shared, len(sizes)):
            self.open.append(_Node(sizes[depth], self.skeleton.get(path[: (depth + 1) * KEY])))
            self.waiting.append([])
        self.path = path
        node = self.open[-1]
        node.convs += 1
        node.first = conversation if node.first is None else min(node.first, conversation)
        if node.bone is None:
            if node.digest is None:
                node.digest = sha256(str(conversation).encode())
            else:
                node.digest.update(f",{conversation}".encode())
        else:
            node.ids.append(str(conversation))
            node.held += len(node.ids[-1]) + 1
            if node.held > ID_PIECE:
                self._hand_in_ids(node)

    def _hand_in_ids(self, node: _Node) -> None:
        if node.ids:
            self.rows.append((node.bone, None, self.shard, node.pieces, ",".join(node.ids), *[None] * 8))
            node.ids, node.held, node.pieces = [], 0, node.pieces + 1

    def close(self, depth: int) -> None:
        """Finish all open nodes below ``depth``."""
        while len(self.open) > depth + 1:
            node, below = self.open.pop(), self.waiting.pop()
            above = self.open[-1]
            level = len(self.open)
            above.convs += node.convs
            above.first = node.first if above.first is None else min(above.first, node.first)
            if node.bone is None:
                node.saved += (node.convs - 1) * node.size
                node.leaves += not node.children
                above.children += 1
                digest = (node.digest or sha256()).hexdigest()
                row = [None, above.bone, None, None, None, node.first, level, None, node.convs, node.children, node.leaves, node.saved, digest]
                (self.rows if above.bone is not None else self.waiting[-1]).append(row)
                for row in below:
                    row[PARENT] = node.first
                self.rows += below
            else:
                self._finish_bone(node, level)
            above.leaves += node.leaves
            above.saved += node.saved

    def _finish_bone(self, node: _Node, level: int) -> None:
        self._hand_in_ids(node)
        self.rows.append((node.bone, None, self.shard, None, None, node.first, level, None, node.convs, node.children, node.leaves, node.saved, None))

    def end(self) -> None:
        self.close(0)
        if self.open[0].convs:
            self._finish_bone(self.open[0], 0)


def _skeleton(shards: DataFrame) -> tuple[dict[str, int], list[int | None], list[int]]:
    """Numbers of the openings shared across cuts, their parents and the sizes of their last turns."""
    edges = shards.groupBy(F.spark_partition_id().alias("shard")).agg(F.min("path").alias("low"), F.max(F.struct("path", "sizes")).alias("high")).orderBy("shard").collect()
    numbers, parents, sizes = {"": 0}, [None], [0]
    for before, after in zip(edges, edges[1:]):
        shared = commonprefix([before["high"]["path"], after["low"]])
        above = 0
        for depth in range(len(shared) // KEY):
            opening = shared[: (depth + 1) * KEY]
            if opening not in numbers:
                numbers[opening] = len(parents)
                parents.append(above)
                sizes.append(before["high"]["sizes"][depth])
            above = numbers[opening]
    return numbers, parents, sizes


def _digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each skeleton node's ids, read piece by piece in the order of the shards."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bone, running, done = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bone"] != bone:
                    if running:
                        done.append((bone, running.hexdigest()))
                    bone, running = row["bone"], sha256()
                else:
                    running.update(b",")
                running.update(row["ids"].encode())
        if running:
            done.append((bone, running.hexdigest()))
        bones, found = zip(*done) if done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(bones, pa.int32()), pa.array(found, pa.string())], ["bone", "ends_sha256"])

    return pieces.repartition("bone").sortWithinPartitions("bone", "shard", "piece").mapInArrow(digest, "bone int, ends_sha256 string")


def prefix_trie(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations in ``conv_id``, ``path``.

    Members of a node are the conversations that start with its turns; the root, at depth 0, has all.
    Returned are ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (that of the
    parent; null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in
    the subtree), ``saved_tokens`` (code points that need not be worked through again if every node
    of the subtree is worked through once) and ``ends_sha256`` (SHA-256 of the ids of the
    conversations that end here, ascending, joined by commas). A null path has no turns; without
    conversations there is no row.
    """
    shared_dir(spark)
    bounded_batches(spark)
    shards = (
        conversations.select(
            "conv_id", F.coalesce(F.array_join("path.key", ""), F.lit("")).alias("path"), F.coalesce("path.size", F.array().cast("array<bigint>")).alias("sizes")
        ).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    )
    numbers, parents, sizes = _skeleton(shards)
    skeleton = Shared(spark, numbers)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            for shard, conversation, path, own in zip(*(batch[name].to_pylist() for name in ("shard", "conv_id", "path", "sizes"))):
                trie = trie or ShardTrie(shard, skeleton.value)
                trie.add(conversation, path, own)
            if trie and len(trie.rows) > 10_000:
                yield packed(trie.rows)
                trie.rows = []
        if trie:
            trie.end()
            yield packed(trie.rows)

    kinds = [pa.string() if name in ("ids", "ends_sha256") else pa.int32() if kind == "int" else pa.int64() for name, kind in map(str.split, NODE.split(", "))]
    names = [part.split()[0] for part in NODE.split(", ")]

    def packed(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    found = shards.select(F.spark_partition_id().alias("shard"), "conv_id", "path", "sizes").mapInArrow(finish, NODE).checkpoint()
    local = found.where("bone IS NULL")
    totals = (
        found.where("bone IS NOT NULL AND ids IS NULL").groupBy("bone")
        .agg(F.min("conv_id"), F.min("depth"), *[F.sum(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).collect()
    )
    bones = _joined_bones({row[0]: list(row[1:]) for row in totals}, parents, sizes)
    known = spark.createDataFrame(
        bones, "bone int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
    )
    digests = _digests(found.where("ids IS NOT NULL").select("bone", "shard", "piece", "ids"))
    columns = names[5:]
    top = known.join(digests, "bone", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(columns)
    parent = F.broadcast(known.select(F.col("bone").alias("above"), F.col("conv_id").alias("first")))
    return local.join(parent, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "first")).select(columns).unionByName(top)


def _joined_bones(totals: dict[int, list], parents: list[int | None], sizes: list[int]) -> list[tuple]:
    """Whole figures of the skeleton's nodes, children before parents, from the sums over the shards.

    A shard's sums for a node already hold those of the branches below that it finished alone.
    """
    rows = []
    own = {bone: [0, 0, 0] for bone in totals}  # children, leaves and savings that the skeleton itself adds
    for bone in sorted(totals, reverse=True):
        first, depth, convs, children, leaves, saved = totals[bone]
        added = own[bone]
        children += added[0]
        added[1] += not children
        added[2] += (convs - 1) * sizes[bone]
        above = parents[bone]
        if above is not None:
            own[above] = [own[above][0] + 1, own[above][1] + added[1], own[above][2] + added[2]]
        rows.append((bone, first, depth, None if above is None else totals[above][0], convs, children, leaves + added[1], saved + added[2]))
    return rows
