"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end at the
same byte, the text falls into groups that say the same, such as ``a1,a2|b1``.
Within a group every pair of overlapping tokens is a link.

The ends are two sorted lists.  The shorter one drives a galloping search into
the longer: from its neighbour's place, each end searches ahead in doubling
steps and halves the last one.  Ends that are found exactly are where groups end,
and the ranks of a token's own two ends give the range of tokens it overlaps.

A pair of ids counts the documents that link it anywhere in the corpus.  Tasks
add pairs up before they are shuffled, and the counts go back to the documents in
blocks of at most ``BLOCK_PAIRS``, so no broadcast grows with the data.

A text whose tokens don't join up to the text itself has none, like a null or an
empty text.  Rows that share an id are kept apart.  Ids must be below 65,536.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.common import pick
from linkprep.session import materialize

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BATCH_ROWS = 256
COUNTED_AT_ONCE = 4_000_000  # pairs that a task adds up before it passes them on
BLOCK_PAIRS = 4_000_000
MARKS = ",|;"  # after an id: one of the same side follows, the other side, the next group
PAIRS = pa.schema([("pair", pa.int64()), ("docs", pa.int64())])
SHARES = pa.schema([("row", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64())])
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_of_character() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for.

    Printable Latin-1 characters stand for themselves, and characters from 256 on
    for the other bytes in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TwoTokenizers:
    """A byte-level tokenizer (a) and a sentence-piece one (b), with the bytes of their tokens."""

    def __init__(self, byte_json: str, piece_model: bytes) -> None:
        import sentencepiece
        import tiktoken

        definition, byte_of = json.loads(byte_json), byte_of_character()
        special = {token["content"] for token in definition["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in definition["model"]["vocab"].items() if token not in special}
        self.encode_a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.encode_b = lambda texts: pieces.encode(texts, num_threads=1)
        a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a[i] = token
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        b = [bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.tokens = a, b
        self.sizes = tuple(np.array([len(token) for token in tokens]) for tokens in self.tokens)

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """The ids of a blank and each text in both, none where they don't join up to it."""
        out = []
        for text, b in zip(texts, self.encode_b(texts)):
            spaced = " " + text
            whole, both = spaced.encode(), (self.encode_a(spaced), b)
            fits = text and all(b"".join(map(tokens.__getitem__, ids)) == whole for tokens, ids in zip(self.tokens, both))
            out.append(both if fits else ([], []))
        return out


@lru_cache(1)
def shared_tokenizers(byte_json: str, piece_model: bytes) -> TwoTokenizers:
    """One pair for all tasks of a worker."""
    return TwoTokenizers(byte_json, piece_model)


def galloping_places(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short`` the place of the first value in ``long`` that is not less.

    Both are sorted, and ``long`` ends with the greatest value of all.  Values in
    the middle of ever smaller gaps are searched together, each from the place of
    its left neighbour on.
    """
    places = np.zeros(len(short) + 1, np.int64)  # one more, before the first
    for gap in (1 << i for i in reversed(range(len(short).bit_length()))):
        at = np.arange(gap, len(short) + 1, 2 * gap)
        value, low = short[at - 1], places[at - gap]
        step, ahead = np.ones(len(at), np.int64), np.flatnonzero(long[low] < value)
        high = low.copy()
        while len(ahead):  # long[low] is less than the value
            high[ahead] = np.minimum(low[ahead] + step[ahead], len(long) - 1)
            ahead = ahead[long[high[ahead]] < value[ahead]]
            low[ahead] = high[ahead]
            step[ahead] *= 2
        open_ = np.flatnonzero(high - low > 1)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            less = long[middle] < value[open_]
            low[open_[less]], high[open_[~less]] = middle[less], middle[~less]
            open_ = open_[high[open_] - low[open_] > 1]
        places[at] = high
    return places[1:]


@dataclass
class Alignment:
    """Groups and links of two lists of tokens over the same bytes."""

    group_a: np.ndarray  # the number of each token's group
    group_b: np.ndarray
    link_a: np.ndarray  # the tokens of each link
    link_b: np.ndarray

    @classmethod
    def of(cls, ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
        """Align tokens by the places where they end."""
        if len(ends_a) > len(ends_b):
            other = cls.of(ends_b, ends_a)
            return cls(other.group_b, other.group_a, other.link_b, other.link_a)
        places = galloping_places(ends_a, ends_b)
        common = ends_b[places] == ends_a
        closes = np.zeros(len(ends_b), np.int64)
        closes[places[common]] = 1
        first = np.concatenate([[0], (places + common)[:-1]])
        overlaps = places - first + 1
        link_a = np.repeat(np.arange(len(ends_a)), overlaps)
        link_b = np.arange(len(link_a)) + np.repeat(first - np.cumsum(overlaps) + overlaps, overlaps)
        return cls(np.cumsum(common) - common, np.cumsum(closes) - closes, link_a, link_b)


@lru_cache(1)
def _marked_ids() -> list[str]:
    return [f"{i}{mark}" for mark in MARKS for i in range(1 << 16)]


def group_texts(ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment, starts: np.ndarray) -> Iterator[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``; ``starts`` has the first token of each text, counted over both lists."""
    groups = int(found.group_a[-1]) + 1 if len(ids_a) else 0
    count_a, count_b = np.bincount(found.group_a, minlength=groups), np.bincount(found.group_b, minlength=groups)
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    codes[np.arange(len(ids_a)) + (np.cumsum(count_b) - count_b)[found.group_a]] = ids_a
    codes[np.arange(len(ids_b)) + np.cumsum(count_a)[found.group_b]] = ids_b
    ends = np.cumsum(count_a + count_b)
    codes[ends - 1] += MARKS.index(";") << 16
    codes[ends - count_b - 1] += MARKS.index("|") << 16
    marked = _marked_ids()
    for low, high in zip(starts[:-1].tolist(), starts[1:].tolist()):
        yield "".join(map(marked.__getitem__, codes[low:high].tolist()))[:-1]


def aligned_rows(tokenizers: TwoTokenizers, texts: list[str]) -> dict[str, list]:
    """For each text its numbers, the hash of its groups, its distinct pairs of linked ids and how often each is linked."""
    encoded = tokenizers.encode(texts)
    ids = [np.concatenate([np.array(each[side], np.int64) for each in encoded]) for side in (0, 1)]
    edges = [np.cumsum([0, *(len(each[side]) for each in encoded)]) for side in (0, 1)]
    found = Alignment.of(*(np.cumsum(sizes[each]) for sizes, each in zip(tokenizers.sizes, ids)))
    text_of = np.repeat(np.arange(len(texts)), np.diff(edges[0]))
    links = np.sort(text_of[found.link_a] << 32 | ids[0][found.link_a] << 16 | ids[1][found.link_b])
    new = np.flatnonzero(np.concatenate([[True], links[1:] != links[:-1]])) if len(links) else np.zeros(0, np.int64)
    times, distinct = np.diff(np.append(new, len(links))).astype("<u4"), links[new]
    cuts = np.searchsorted(distinct, np.arange(len(texts) + 1) << 32)
    pairs = (distinct & 0xFFFFFFFF).astype("<u4")
    closing = np.concatenate([[0], np.cumsum(np.diff(found.group_a, append=-1) != 0)])
    parts = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
    return {
        "n_a": np.diff(edges[0]),
        "n_b": np.diff(edges[1]),
        "n_groups": np.diff(closing[edges[0]]),
        "n_links": np.bincount(text_of[found.link_a], minlength=len(texts)),
        "groups_sha256": [hashlib.sha256(each.encode()).hexdigest() if each else "" for each in group_texts(*ids, found, edges[0] + edges[1])],
        "pairs": [pairs[low:high].tobytes() for low, high in parts],
        "times": [times[low:high].tobytes() for low, high in parts],
    }


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of many documents, each with the number of documents that link it."""
    held, size = [], 0

    def summed() -> pa.RecordBatch:
        pairs, docs = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(docs)], schema=PAIRS)

    for batch in batches:
        for pairs in batch.column("pairs"):
            held.append(np.frombuffer(pairs.as_buffer(), "<u4"))
            size += len(held[-1])
            if size > COUNTED_AT_ONCE:
                yield summed()
                held, size = [], 0
    if held:
        yield summed()


def _shares(shipped: Broadcast, low: int, high: int) -> object:
    """What a block of pairs, from ``low`` to below ``high``, adds to each document."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = shipped.value
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(at, BATCH_ROWS)
                pairs, times = (np.frombuffer(b"".join(some.column(name).to_pylist()), "<u4").astype(np.int64) for name in ("pairs", "times"))
                owner = np.repeat(np.arange(some.num_rows), [len(each.as_buffer()) // 4 for each in some.column("pairs")])
                inside = (pairs >= low) & (pairs < high)
                pairs, times, owner = pairs[inside], times[inside], owner[inside]
                count = np.ones(len(pairs), np.int64)  # of pairs that no other document links
                if len(known):
                    place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                    count = np.where(known[place] == pairs, docs[place], 1)
                sums = np.zeros((2, some.num_rows), np.int64)
                np.add.at(sums[0], owner, times * (count == best[pairs >> 16]))
                np.add.at(sums[1], owner, times * count)
                yield pa.RecordBatch.from_arrays([some.column("row"), *map(pa.array, sums)], schema=SHARES)

    return share


def aligned_documents(docs: DataFrame, byte_json: str, piece_model: bytes, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """One row per document: its tokens in both tokenizers, groups, links, and how common these are.

    ``n_best`` counts the links to the most common partner of their first id, and
    ``count_sum`` adds up the documents that hold each link's pair.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast((byte_json, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = shared_tokenizers(*shipped.value)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(at, BATCH_ROWS)
                found = aligned_rows(tokenizers, [text or "" for text in some.column("text").to_pylist()])
                yield pa.RecordBatch.from_pydict({"row": some.column("row"), "doc_id": some.column("doc_id")} | found)

    texts = pick(docs, doc_id="doc_id", text="text").select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    kinds = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
    rows = materialize(texts.mapInArrow(align, kinds), "aligned-texts")

    counts = rows.select("pairs").mapInArrow(_added_up, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    shared = materialize(counts.filter("docs > 1"), "shared-pairs")
    most = shared.groupBy(F.shiftright("pair", 16).alias("a")).agg(F.max("docs").alias("docs")).toArrow()  # at most a row for each id
    best = np.ones(1 << 16, np.int64)
    best[most.column("a").to_numpy()] = most.column("docs").to_numpy()

    blocks = shared.count() // block_pairs + 1
    inner = [i / blocks for i in range(1, blocks)]
    edges = [0, *(shared.approxQuantile("pair", inner, 0.1 / blocks) if inner else []), 1 << 32]
    parts = []
    for low, high in zip(map(int, edges), map(int, edges[1:])):
        block = shared.filter(F.col("pair").between(low, high - 1)).orderBy("pair").toArrow()
        sent = spark.sparkContext.broadcast((block.column("pair").to_numpy(), block.column("docs").to_numpy(), best))
        parts.append(rows.select("row", "pairs", "times").mapInArrow(_shares(sent, low, high), "row long, n_best long, count_sum long"))
    sums = parts[0]
    for part in parts[1:]:
        sums = sums.unionByName(part)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "row").select("doc_id", *NUMBERS, "n_best", "count_sum", "groups_sha256")
