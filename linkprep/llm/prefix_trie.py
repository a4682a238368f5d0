"""A trie of conversations: what prefixes they share and what sharing them saves.

Each distinct sequence of first turns, compared by role and text, is a node.
Its digest joins the hashes of its turns, each hashed with its place.  Nodes
are counted over all conversations in one aggregation; what is left are sums
over subtrees, which need the links from nodes to their parents:

1. A node belongs to its smallest conversation, and only there its own values
   count.  Conversations are dealt into shards with the whole path from each of
   their nodes to the root.
2. A shard lists its distinct digests and gives each a slot by a minimal perfect
   hash.  The slot holds the whole digest, so a wrong match is noticed.
3. Values are scattered into flat arrays by slot and added up along an array of
   parents' slots, the deepest nodes first.
4. The shards' sums are added up by digest.

No group grows with the data: a prefix that a third of all conversations share is
counted before rows are shuffled, conversations of more than ``STRETCH`` turns
are dealt out in stretches, and the conversations that end in a node are joined
in runs before one task hashes them, a run at a time.

Turns come in order of their number, null first, and then of their content.  A
null role or text is an empty one.  Turns without a ``conv_id`` take no part.
Repeated rows are turns of their own.  Without conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkprep.llm.common import pick
from linkprep.llm.perfect_hash import PerfectHash, hash_levels, mixed
from linkprep.operators.grouping import positions_within_groups
from linkprep.session import materialize

STRETCH = 1000  # turns of a conversation that stay in one shard
SHARD_ROWS = 500_000
NODE = ["x", "y"]  # the halves of a node's digest
PARENT = ["up_x", "up_y"]
SUMS = pa.schema([("x", pa.int64()), ("y", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())])
RUN = pa.schema([("x", pa.int64()), ("y", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])
ENDS = pa.schema([("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())])


class NodeTable:
    """A slot for each distinct digest, found by a minimal perfect hash of both its halves."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        digests = np.unique(np.stack([x, y], axis=1), axis=0)
        self.seed = 0
        while len(np.unique(keys := self._keys(*digests.T))) < len(digests):
            self.seed += 1  # two digests share a key
        self.hash = PerfectHash(hash_levels(keys))
        self.digests = np.empty_like(digests)
        self.digests[self.hash.slots(keys)] = digests

    def _keys(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return mixed(x, self.seed) ^ y.astype(np.uint64)

    def slots(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The slot of each digest; all of them must be in the table."""
        found = self.hash.slots(self._keys(x, y))
        if (found < 0).any() or (self.digests[found] != np.stack([x, y], axis=1)).any():
            raise ValueError("a digest is not in this table")
        return found


def subtree_sums(shard: pa.Table) -> pa.Table:
    """Add up the values of a shard's nodes over the subtrees below each of them."""
    x, y, depth, leaves, saved = (shard.column(name).to_numpy() for name in ("x", "y", "depth", "n_leaves", "saved_tokens"))
    linked = np.flatnonzero(shard.column("up_x").is_valid().to_numpy())
    up_x, up_y = (shard.column(name).fill_null(0).to_numpy()[linked] for name in PARENT)
    table = NodeTable(np.concatenate([x, up_x]), np.concatenate([y, up_y]))
    slot, size = table.slots(x, y), len(table.digests)
    parent, level, totals = np.full(size, -1), np.zeros(size, np.int64), np.zeros((size, 2), np.int64)
    level[slot] = depth
    parent[slot[linked]] = table.slots(up_x, up_y)
    np.add.at(totals, slot, np.stack([leaves, saved], axis=1))
    order = np.argsort(-level, kind="stable")
    order = order[parent[order] >= 0]
    for nodes in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        np.add.at(totals, parent[nodes], totals[nodes])
    return pa.table([*table.digests.T, *totals.T], schema=SUMS)


def _joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted conversations that end in one node, as text, in runs of a batch at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        x, y, ids = (batch.column(name).to_numpy() for name in ("x", "y", "conv_id"))
        edges = [0, *(np.flatnonzero((x[1:] != x[:-1]) | (y[1:] != y[:-1])) + 1).tolist(), len(ids)]
        names, starts = ids.tolist(), edges[:-1]
        runs = [",".join(map(str, names[low:high])) for low, high in zip(edges, edges[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(x[starts]), pa.array(y[starts]), pa.array(ids[starts]), pa.array(runs)], schema=RUN)


def _hashed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash over all runs of a node, which follow each other."""
    node, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for x, y, ids in zip(*(batch.column(name).to_pylist() for name in ("x", "y", "ids"))):
            if (x, y) == node:
                state.update(b",")
            else:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (x, y), hashlib.sha256()
            state.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], schema=ENDS)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*node, state.hexdigest())], schema=ENDS)


def ended_conversations(paths: DataFrame) -> DataFrame:
    """The SHA-256 of the ids, ascending and comma-joined, of the conversations that end in each node."""
    ends = paths.filter("is_last").select(*NODE, "conv_id")
    in_order = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    runs = in_order.mapInArrow(_joined_runs, "x long, y long, first long, ids string")
    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_hashed_runs, "x long, y long, ends_sha256 string")


def _stretch(depth: str, stretch: int) -> Column:
    return F.expr(f"greatest({depth} - 1, 0) div {stretch}")


def prefix_paths(turns: DataFrame, conversations: DataFrame | None, stretch: int) -> DataFrame:
    """A row for each conversation and node that it starts with: the digests of node and parent."""
    rows = pick(turns, conv_id="conv_id", turn="turn", role="role", text="text").filter("conv_id IS NOT NULL")
    content = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    hashed = rows.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *[F.xxhash64(F.lit(half), *content).alias(half) for half in NODE],
        F.octet_length(content[1]).cast("long").alias("bytes"),
    )
    placed = materialize(positions_within_groups(hashed, ["conv_id"], ["turn", *NODE], "depth", "is_last"), "placed-turns")
    own = [F.xxhash64("depth", half) for half in NODE]
    to_here = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    within = placed.withColumn("stretch", _stretch("depth", stretch)).select(
        "conv_id", "stretch", "depth", "is_last", "bytes",
        *[F.bit_xor(each).over(to_here).alias(half) for each, half in zip(own, NODE)],
        *[each.alias(f"own_{half}") for each, half in zip(own, NODE)],
    )
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    full = within.filter(F.col("depth") % stretch == 0)
    before = full.select("conv_id", (F.col("stretch") + 1).alias("stretch"), *[F.bit_xor(half).over(earlier).alias(f"before_{half}") for half in NODE])
    joined = within.join(before, ["conv_id", "stretch"], "left")
    digest = {half: F.col(half).bitwiseXOR(F.coalesce(f"before_{half}", F.lit(0))) for half in NODE}
    nodes = joined.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "is_last", "bytes",
        *[each.alias(half) for half, each in digest.items()],
        *[each.bitwiseXOR(F.col(f"own_{half}")).alias(up) for up, (half, each) in zip(PARENT, digest.items())],
    )
    root = "0L AS depth, {} AS is_last, 0L AS bytes, 0L AS x, 0L AS y, CAST(NULL AS long) AS up_x, CAST(NULL AS long) AS up_y"
    paths = nodes.unionByName(placed.filter("depth = 1").selectExpr("conv_id", *root.format("false").split(", ")))
    if conversations is not None:
        ids = pick(conversations, conv_id="conv_id").select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
        silent = ids.join(placed.filter("depth = 1").select("conv_id"), "conv_id", "left_anti")
        paths = paths.unionByName(silent.selectExpr("conv_id", *root.format("true").split(", ")))
    return materialize(paths, "prefix-paths")


def _rows_to_sum(nodes: DataFrame, paths: DataFrame, stretch: int) -> DataFrame:
    """Each node's own values, and without values the nodes above it that belong to other conversations."""
    columns = ["conv_id", "depth", *NODE, *PARENT, "n_leaves", "saved_tokens"]
    leaf = (F.col("n_ends") == F.col("n_convs")).cast("long")
    own = nodes.withColumns({"n_leaves": leaf, "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}).select(columns)
    tops = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"))
    nothing = {"n_leaves": F.lit(0).cast("long"), "saved_tokens": F.lit(0).cast("long")}
    above = paths.join(tops, "conv_id").filter("depth < top").withColumns(nothing).select(columns)

    # A stretch passes its sums on to the last node of the stretch before it.
    rows = own.unionByName(above)
    late = rows.filter(F.col("depth") > stretch).groupBy("conv_id", _stretch("depth", stretch).alias("stretch"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, 0)
    passed_on = late.agg(*[F.sum(name).alias(name) for name in nothing]).select(
        "conv_id", (F.col("stretch") * stretch).alias("depth"), *[F.sum(name).over(later).alias(name) for name in nothing])
    passed_on = paths.join(passed_on, ["conv_id", "depth"]).select(columns)

    is_top = (F.col("depth") > 1) & ((F.col("depth") - 1) % stretch == 0)
    return rows.unionByName(passed_on).withColumns({up: F.when(~is_top, F.col(up)) for up in PARENT})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch: int = STRETCH) -> DataFrame:
    """One row per node of the trie, named by its smallest conversation and its depth.

    ``conversations`` may list further ids, for conversations without turns.
    ``n_convs`` counts the conversations that start with the node, ``n_children``
    the nodes one turn longer, ``n_leaves`` the childless nodes below it, itself
    included.  ``saved_tokens`` are the bytes of text that need not be processed
    again below it if each node is processed once.  ``ends_sha256`` is the hash of
    the ids of the conversations that end there.
    """
    paths = prefix_paths(turns, conversations, stretch)
    first = [F.min(name).alias(name) for name in ("conv_id", "depth", "bytes", *PARENT)]
    counted = paths.groupBy(*NODE).agg(*first, F.count("*").alias("n_convs"), F.count_if("is_last").alias("n_ends"))
    nodes = materialize(counted, "trie-nodes")

    rows = _rows_to_sum(nodes, paths, stretch)
    shards = paths.count() // SHARD_ROWS + 1
    shard = F.pmod(F.xxhash64("conv_id", _stretch("depth", stretch)), F.lit(shards)).alias("shard")
    parts = rows.select(shard, "depth", *NODE, *PARENT, "n_leaves", "saved_tokens").groupBy("shard").applyInArrow(subtree_sums, "x long, y long, n_leaves long, saved_tokens long")
    children = nodes.filter("up_x IS NOT NULL").selectExpr("up_x AS x", "up_y AS y", "0L AS n_leaves", "0L AS saved_tokens", "1L AS n_children")
    sums = parts.selectExpr("*", "0L AS n_children").unionByName(children).groupBy(*NODE).agg(*[F.sum(name).alias(name) for name in ("n_leaves", "saved_tokens", "n_children")])

    parents = nodes.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(parents, PARENT, "left").join(sums, NODE).join(ended_conversations(paths), NODE, "left")
    none = hashlib.sha256(b"").hexdigest()
    return named.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
