"""The trie of conversations that share their first turns.

A node is a distinct sequence of first turns; its members are the
conversations that start with it.  Conversations are sorted by their turns
across the cluster, so the members of a node stand next to each other:

1. Each conversation becomes a path of turn digests.  The sorted paths are
   split into shards of about equal size and kept in the shared folder.  Copies
   of one conversation may fill several shards.
2. Only nodes on the path that the last conversation of a shard shares with the
   first one of the next can have members in several shards.  These splitter paths
   are the skeleton of the trie, and every task gets them.
3. Each shard finishes all its other nodes by itself in one pass over its
   conversations.  For skeleton nodes it gives partial counts.
4. The partial counts are reduced by node and then summed along the skeleton.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopcast.llm.storage import stored
from shopcast.session import shared_root

SHARD_ROWS = 50_000
DIGEST = 16
_OUT_ROWS = 10_000
_ENDS_BYTES = 1 << 14
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
# What a shard tells about nodes.  Finished nodes have no ``node``; their ``parent`` is set if it is a skeleton node.
# Parts of a skeleton node have its key in ``node``, and either counts or, in ``ends``, the next members that end there.
_SHARD = pa.schema([*[(c, pa.int64()) for c in _NODE[:7]], ("ends_sha256", pa.string()), ("node", pa.binary()),
                    ("parent", pa.binary()), ("size", pa.int64()), ("shard", pa.int32()), ("part", pa.int64()),
                    ("ends", pa.string())])
_ENDS = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
_EDGES = pa.schema([("shard", pa.int32()), ("first", pa.binary()), ("last", pa.binary())])


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, ``path``, ``sizes``): the joined digests of the turns in order, and their code points."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    step = F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).alias("size"))
    steps = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    steps = steps.where(F.col("conv_id").isNotNull()) \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return steps.select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"),
                        F.col("steps.size").alias("sizes"))


def shared_start(a: bytes, b: bytes) -> bytes:
    """The digests that two paths have in common at their start."""
    common = os.path.commonprefix([a, b])
    return common[:len(common) // DIGEST * DIGEST]


def _key(path: bytes) -> bytes:
    return hashlib.md5(path).digest()


@dataclass
class _Node:
    path: bytes
    size: int
    skeleton: bool
    low: int
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    finished: list[tuple] = field(default_factory=list)
    ends: list[str] = field(default_factory=list)
    parts: int = 0
    sha: object = None


class ShardTrie:
    """One pass over the sorted conversations of a shard.

    ``before`` and ``after`` are the splitter paths at its two ends.  ``rows``
    fills with what is final; only the open path and the children of its
    nodes stay in memory.
    """

    def __init__(self, shard: int, before: bytes, after: bytes):
        self.shard, self.splitters, self.open, self.rows = shard, (before, after), [], []

    def add(self, conv_id: int, path: bytes, sizes: list[int]) -> None:
        if self.open:
            shared = len(shared_start(self.open[-1].path, path))
            while len(self.open[-1].path) > shared:
                self._close()
        for at in range(len(self.open), len(path) // DIGEST + 1):
            start = path[:at * DIGEST]
            self.open.append(_Node(start, sizes[at - 1] if at else 0, any(s.startswith(start) for s in self.splitters),
                                   conv_id))
        node = self.open[-1]
        node.convs += 1
        node.low = min(node.low, conv_id)
        node.ends.append(str(conv_id))
        if len(node.ends) * 8 > _ENDS_BYTES:
            self._flush_ends(node)

    def _flush_ends(self, node: _Node) -> None:
        """Members that end at a node come in order of their ids, so their hash can go on from part to part."""
        text = ",".join(node.ends)
        if node.skeleton:
            self.rows.append((None,) * 8 + (_key(node.path), None, None, self.shard, node.parts, text))
        else:
            node.sha = node.sha or hashlib.sha256()
            node.sha.update((("," if node.parts else "") + text).encode())
        node.ends, node.parts = [], node.parts + 1

    def _close(self) -> None:
        node = self.open.pop()
        if node.ends:
            self._flush_ends(node)
        above = self.open[-1] if self.open else None
        if above:
            above.convs += node.convs
            above.low = min(above.low, node.low)
        depth = len(node.path) // DIGEST
        if node.skeleton:
            self.rows.append((node.low, depth, None, node.convs, node.children, node.leaves, node.saved, None,
                              _key(node.path), _key(above.path) if above else None, node.size, None, None, None))
            return
        leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * node.size
        self.rows += [(*child[:2], node.low, *child[3:]) for child in node.finished]
        above.children += 1
        above.leaves += leaves
        above.saved += saved
        sha = (node.sha or hashlib.sha256()).hexdigest()
        row = (node.low, depth, None, node.convs, node.children, leaves, saved, sha, None)
        if above.skeleton:
            self.rows.append((*row, _key(above.path), None, None, None, None))
        else:
            above.finished.append((*row, None, None, None, None, None))

    def close(self) -> None:
        while self.open:
            self._close()


def _batches(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _splitters(shards: DataFrame) -> dict[int, tuple[bytes, bytes]]:
    """The path shared with the shard before and with the shard after, for each shard that has rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = batch[0][0].as_py() if first is None else first
                last = batch[0][batch.num_rows - 1].as_py()
        if first is not None:
            yield from _batches([(TaskContext.get().partitionId(), first, last)], _EDGES)

    ends = sorted(shards.select("path").mapInArrow(run, from_arrow_schema(_EDGES)).collect())
    shared = [b"", *[shared_start(bytes(a.last), bytes(b.first)) for a, b in pairwise(ends)], b""]
    return {r.shard: (shared[i], shared[i + 1]) for i, r in enumerate(ends)}


def _shard_nodes(shards: DataFrame) -> DataFrame:
    splitters = shards.sparkSession.sparkContext.broadcast(_splitters(shards))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        trie = ShardTrie(shard, *splitters.value.get(shard, (b"", b"")))
        for batch in batches:
            for ids, path, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                trie.add(ids, path, sizes)
                if len(trie.rows) >= _OUT_ROWS:
                    yield from _batches(trie.rows, _SHARD)
                    trie.rows = []
        trie.close()
        yield from _batches(trie.rows, _SHARD)

    return shards.select("conv_id", "path", "sizes").mapInArrow(run, from_arrow_schema(_SHARD))


def _joined_ends(parts: DataFrame) -> DataFrame:
    """SHA-256 of all members that end at a skeleton node, from their parts in order.

    A node's parts pass through one task one after the other, as the hash needs them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = sha = None
        for batch in batches:
            for key, text in zip(batch["node"].to_pylist(), batch["ends"]):
                if key == node:
                    sha.update(b"," + text.as_buffer().to_pybytes())
                    continue
                if sha:
                    yield from _batches([(node, sha.hexdigest())], _ENDS)
                node, sha = key, hashlib.sha256(text.as_buffer().to_pybytes())
        if sha:
            yield from _batches([(node, sha.hexdigest())], _ENDS)

    return parts.repartition("node").sortWithinPartitions("node", "shard", "part") \
        .select("node", "ends").mapInArrow(run, from_arrow_schema(_ENDS))


def _skeleton(found: DataFrame) -> DataFrame:
    """The skeleton nodes with their final values, and their key in ``node``.

    There are at most as many as turns in the splitter paths that every task
    has already got, so their sums are finished on the Spark driver.
    """
    parts = found.where(F.col("node").isNotNull())
    rows = parts.where(F.col("depth").isNotNull()).groupBy("node", "parent", "depth", "size") \
        .agg(F.min("conv_id").alias("low"), *[F.sum(c).alias(c) for c in _NODE[3:7]]).collect()
    nodes = {bytes(r.node): [r.low, r.depth, None, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens] for r in rows}
    for r in sorted(rows, key=lambda r: -r.depth):
        node = nodes[bytes(r.node)]
        node[5] = node[5] or 1
        node[6] += (node[3] - 1) * r.size
        if r.parent is not None:
            above = nodes[bytes(r.parent)]
            node[2] = above[0]
            above[4] += 1
            above[5] += node[5]
            above[6] += node[6]
    table = found.sparkSession.createDataFrame([(*node, key) for key, node in nodes.items()],
                                               ", ".join(f"{c} long" for c in _NODE[:7]) + ", node binary")
    ends = _joined_ends(parts.where(F.col("ends").isNotNull()))
    return table.join(ends, "node", "left") \
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per distinct sequence of first turns of the ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, then by role and digest; null
    roles and texts count as empty.  The ids in ``conversations`` take part even if
    they have no turns.  Rows with a null conv_id are ignored, and so are other
    columns.  A table without conversations has no nodes, not even a root.

    Columns: ``conv_id`` (smallest member), ``depth`` (turns), ``parent_conv_id``
    (smallest member of the parent, null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the subtree, the node
    included), ``saved_tokens`` (code points that sharing each turn saves in the
    subtree) and ``ends_sha256`` (of the members without further turns, as
    ascending decimal ids with commas).

    A path takes 16 bytes a turn.  A task holds one path of each end of its
    shard, the open path, and finished children of open nodes.
    """
    context = turns.sparkSession.sparkContext
    shared_root(turns.sparkSession)
    paths = stored(turn_paths(turns, conversations), "paths")
    count = max(context.defaultParallelism, paths.count() // shard_rows)
    shards = paths.repartitionByRange(count, "path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    found = stored(_shard_nodes(shards), "trie-parts")
    skeleton = stored(_skeleton(found), "skeleton")
    parents = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return found.where(F.col("node").isNull()).join(F.broadcast(parents), "parent", "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(_NODE) \
        .union(skeleton.select(_NODE))
