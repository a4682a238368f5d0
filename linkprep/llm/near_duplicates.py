"""Join texts whose sets of five-word runs overlap by a Jaccard similarity.

Texts with equal sets are one node.  MinHash values in bands find candidates:
nodes that share a band are in one candidate group.  Within a group every pair
is verified on the full sets, so a pair that no band caught itself is still
found through its neighbours.  A group is dealt out in blocks and every task
compares two blocks, which bounds what a task holds however large a group is;
tasks return links of trees and counts, not pairs.

Bands are chosen for the wanted recall of pairs at the threshold.

Every row gets a class, the least ``doc_id`` of its connected texts, and the
number of other rows that it is linked to itself.  Null texts and texts without
words link to nothing and are classes of their own.  Rows with a null id are
linked like others, but a class has a null id only if all its rows do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.common import frugal, pick
from linkprep.llm.words import shingle_sets, stirred, word_codes
from linkprep.operators.components import connected_components
from linkprep.session import materialize

MOST_HASHES = 220
BLOCK = 256  # texts of a block
COLUMNS = 4096  # runs compared at once
SIGNED = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("bands", pa.list_(pa.int64()))])
LINKED = pa.schema([("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])


def choose_bands(similarity: float, recall: float) -> tuple[int, int]:
    """Bands and rows that catch pairs at ``similarity`` with this chance.

    Takes the most rows, which let the fewest other pairs pass, that the
    number of hashes allows.
    """
    for rows in range(32, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= MOST_HASHES:
            return bands, rows
    raise ValueError("this recall needs too many hashes")


def node_of(shingles: np.ndarray) -> int:
    """A set's name: a 64-bit hash, so ten billion sets share one by chance in about three pairs."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


def band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """A hash for each set and band, equal where all MinHash values of the band are."""
    seeds = stirred(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32)
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((bands, len(sets)), np.uint64)
    for band in range(bands):
        found = np.full(len(sets), band + 1, np.uint64)
        for i in range(band * rows, band * rows + rows):
            least = np.minimum.reduceat((flat ^ seeds[2 * i]) * (seeds[2 * i + 1] | np.uint32(1)), starts)
            found = stirred(found * np.uint64(0x9E3779B97F4A7C15) + least)
        out[band] = found
    return out.T.view(np.int64)


def linked(sets: list[np.ndarray], first: np.ndarray, within: bool, copies: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each set a root that it is linked with, and the rows it links to.

    ``first`` marks the sets of the first block; unless ``within`` one block,
    only pairs across the two are looked at.
    """
    sizes = np.array([len(each) for each in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    rank = np.cumsum(times > 1) - 1
    column, owner = rank[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        common += has @ has.T
    near = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(near, False)
    if not within:
        near &= first[:, None] != first
    root = np.arange(len(sets))
    while True:
        lower = np.minimum(root, np.where(near, root, len(sets)).min(axis=1))
        if (lower == root).all():
            return root, near @ copies
        root = lower


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``."""
    bands, rows = choose_bands(similarity, recall)
    texts = pick(docs, doc_id="doc_id", text="text").withColumn("doc_id", F.col("doc_id").cast("long"))

    @frugal
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                sets = shingle_sets(*word_codes(some.column("text").to_pylist()))
                full = [i for i, each in enumerate(sets) if len(each)]
                nodes, hashes = [None] * len(sets), [None] * len(sets)
                for i, found in zip(full, band_hashes([sets[i] for i in full], bands, rows) if full else []):
                    nodes[i], hashes[i] = node_of(sets[i]), found
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(hashes, SIGNED.field("bands").type)], schema=SIGNED)

    signed = materialize(texts.mapInArrow(sign, "doc_id long, node long, bands array<long>"), "text-signatures")
    banded = signed.select("node", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last")).filter("head != last")
    edges = banded.join(heads, "band").filter("node != head").select(F.col("node").alias("a"), F.col("head").alias("b"))
    groups = connected_components(edges)

    nodes = signed.filter("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(nodes, "node").join(sizes, "component")
    found = texts.withColumnRenamed("doc_id", "id").join(members, F.col("id").eqNullSafe(F.col("first_id")))
    block = F.pmod(F.col("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = found.select("component", "node", "copies", "text", block.alias("block"), other.alias("other"))
    dealt = dealt.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "text")

    def verify(group: pa.Table) -> pa.Table:
        sets: dict[int, tuple[np.ndarray, int, int]] = {}
        for at in range(0, group.num_rows, 256):
            some = group.slice(at, 256).to_pydict()
            for node, copies, block, each in zip(some["node"], some["copies"], some["block"], shingle_sets(*word_codes(some["text"]))):
                if len(each) and node_of(each) == node:  # ids may repeat
                    sets[node] = (each, copies, block)
        if len(sets) < 2:
            return LINKED.empty_table()
        names, (runs, copies, blocks) = np.array(list(sets), np.int64), zip(*sets.values())
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        root, links = linked(list(runs), np.array(blocks) == low, low == high, np.array(copies, np.int64), similarity)
        has = links > 0
        return pa.table([names[has], names[root[has]], links[has].astype(np.int64)], schema=LINKED)

    pairs = dealt.groupBy("component", "low", "high").applyInArrow(verify, "node long, root long, links long")
    pairs = materialize(pairs, "verified-links")
    classes = connected_components(pairs.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = pairs.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(classes, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    result = named.join(ids, "component").select("node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    with_words = signed.filter("node IS NOT NULL").join(result, "node").select("doc_id", "class_id", "n_links")
    return with_words.unionByName(signed.filter("node IS NULL").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))
