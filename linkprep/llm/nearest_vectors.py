"""Nearest vectors by largest inner product, from forests of hash prefixes.

Each vector gets a long bit string per tree, one bit for the side of a random
plane that it lies on.  A tree is the sorted array of its strings.  A query
descends to the longest prefix that it shares with any string, then ascends in
all trees at once, a bit at a time, until enough vectors share its prefixes;
those are compared exactly.

The planes see vectors stretched to equal length by one more component, so
that the angle between them orders them as the inner product does.

Vectors are dealt into shards of about ``SHARD`` and every shard has a forest
of its own, so no task holds more; a query asks all shards and keeps the best.
Queries go round in blocks of bounded size.  Equal vectors are one entry of
the forest that lists the smallest ids, as many as a result can need.

Vectors that are null, empty, zero or hold null or non-finite components take
no part; neither do those of another length than most.  Null ids take no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkprep.llm.common import pick
from linkprep.session import materialize

TREES = 12
BITS = 48
SHARD = 20_000
CANDIDATES = 0.35  # share of a shard's vectors to compare with a query
QUERY_BLOCK = 50_000
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


class Forest:
    """Sorted bit strings of some vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray) -> None:
        squares = (vectors**2).sum(axis=1)
        self.planes = np.random.default_rng(0).standard_normal((TREES, vectors.shape[1] + 1, BITS))
        even = np.hstack([vectors, np.sqrt(np.maximum(0, squares.max() - squares))[:, None]])
        self.trees = []
        for planes in self.planes:
            strings = self.strings(even, planes)
            order = np.argsort(strings, kind="stable")
            self.trees.append((strings[order], order))

    @staticmethod
    def strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return ((vectors @ planes > 0) * (np.int64(1) << np.arange(BITS - 1, -1, -1))).sum(axis=1)

    def candidates(self, queries: np.ndarray, wanted: int, least: int) -> Iterator[np.ndarray]:
        """For each query the vectors under its longest prefixes.

        They are ``wanted`` or more, one in several trees counted again, and ``least``
        different ones or all that there are.
        """
        even = np.hstack([queries, np.zeros((len(queries), 1))])
        own = [self.strings(even, planes) for planes in self.planes]
        low, high = np.zeros((2, TREES, len(queries)), np.int64)
        open_, reached = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        for free in range(BITS + 1):  # bits below the prefix
            for tree, (strings, _) in enumerate(self.trees):
                start = own[tree][open_] >> free << free
                low[tree, open_] = np.searchsorted(strings, start)
                high[tree, open_] = np.searchsorted(strings, start + (1 << free))
            reached[open_] = free
            open_ = open_[(high - low)[:, open_].sum(axis=0) < wanted]
            if not len(open_):
                break
        for i in range(len(queries)):
            mark = np.zeros(len(self.trees[0][0]), bool)
            for tree, (_, order) in enumerate(self.trees):
                mark[order[low[tree, i] : high[tree, i]]] = True
            for free in range(reached[i] + 1, BITS + 1):
                if np.count_nonzero(mark) >= least:
                    break
                for tree, (strings, order) in enumerate(self.trees):
                    start = own[tree][i] >> free << free
                    mark[order[slice(*np.searchsorted(strings, [start, start + (1 << free)]))]] = True
            yield np.flatnonzero(mark)


def _usable(vector: Column) -> Column:
    """Whether all components are finite numbers and not all are zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _searcher(shipped: Broadcast, share: float, count: int) -> Callable[[pa.Table], pa.Table]:
    """Finds the nearest vectors of the shipped queries in one shard."""

    def search(shard: pa.Table) -> pa.Table:
        names, points = shipped.value
        if not len(names):
            return FOUND.empty_table()
        ids = shard.column("ids").to_pylist()
        held = np.array(shard.column("vector").combine_chunks().flatten()).reshape(len(ids), -1)
        many = np.array([len(each) for each in ids])
        out = []
        for name, point, near in zip(names, points, Forest(held).candidates(points, int(share * len(ids) * TREES / 4) + count, count + 1)):
            scores = (held[near] * point).sum(axis=1)
            if len(near) > count + 1:  # the query's own entry may hold no other id
                least = np.partition(scores, -count - 1)[-count - 1]
                near, scores = near[scores >= least], scores[scores >= least]
            best = sorted((-score, each) for score, i in zip(scores.tolist(), near.tolist()) for each in ids[i][: many[i]] if each != name)[:count]
            out += [(name, each, -score) for score, each in best]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*out), FOUND.types)], schema=FOUND) if out else FOUND.empty_table()

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20, share: float = CANDIDATES) -> DataFrame:
    """The ``count`` nearest other vectors of each row that ``is_query`` picks by ``vec_id``.

    Returns query_id, rank, vec_id and score; equal scores go to smaller ids.
    ``share`` trades time for recall.
    """
    rows = pick(vectors, vec_id="vec_id", vector="embedding").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.filter(_usable(F.col("vector")) & F.col("vec_id").isNotNull())
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    rows = materialize(rows.filter(F.size("vector") == size), "usable-vectors")

    # The smallest ids of equal vectors: first within pieces, so that no task gets all copies.
    piece = F.pmod(F.xxhash64("vec_id"), F.lit(256)).alias("piece")
    smallest = lambda ids: F.slice(F.array_sort(ids), 1, count + 1)
    pieces = rows.groupBy(F.xxhash64("vector").alias("hash"), "vector", piece).agg(smallest(F.collect_list("vec_id")).alias("ids"))
    entries = materialize(pieces.groupBy("hash", "vector").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids")), "distinct-vectors")
    shards = entries.count() // SHARD + 1

    queries = rows.filter(is_query)
    blocks = queries.count() // QUERY_BLOCK + 1
    found = None
    for block in range(blocks):
        asked = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        names = asked.column("vec_id").to_numpy()
        points = asked.column("vector").combine_chunks().flatten().to_numpy().reshape(len(names), -1) if len(names) else np.zeros((0, size))
        shipped = vectors.sparkSession.sparkContext.broadcast((names, points))

        dealt = entries.withColumn("shard", F.pmod(F.col("hash"), F.lit(shards)))
        part = dealt.groupBy("shard").applyInArrow(_searcher(shipped, share, count), "query_id long, vec_id long, score double")
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
