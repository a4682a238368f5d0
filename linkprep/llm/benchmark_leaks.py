"""Find benchmark items in documents, also with some words changed.

A random walk turns a run of words into a row of symbols: in each step it
writes down the word it stands on, and a random bit of step and word decides
whether it moves on.  After an inserted, lost or changed word two such walks
soon fall into step again, so a small edit distance becomes a small Hamming
distance.  Some of the steps, drawn at random, are hashed; runs whose hashes
agree are candidates.  Walks with draws of their own are added until they find
the share ``recall`` of made-up items of the same length with the most edits.

Every word of a document starts a window of an item's size, and so does every
word of an item that leaves room for a walk, hence any part that was copied
unchanged gives the item away.  Items of fewer than ``WALKED_WORDS`` words are
too short to rely on walks.  They are cut into one piece more than edits are
allowed, so one piece at least is unchanged, and no copy is missed.  A candidate counts if the item's edit distance
to the best place in that window, in words, is at most ``edits`` of its length.

Benchmark items go to the tasks in blocks of at most ``BLOCK_WORDS`` words, and
each block passes over all documents; the documents are never shuffled.  Items
and documents that are null or have no words match nothing; items too short for
an edit are found where all their words occur unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.common import frugal, pick
from linkprep.llm.words import BASE, stirred, word_codes
from linkprep.session import materialize

STEPS = 14
DRAWN = 7
EDITS = 0.2
RECALL = 0.99
WALKED_WORDS = 20
LEAST_WALKS = 4
TRIALS = 2000
TRIED_WORDS = 60  # stand for all longer items
BLOCK_WORDS = 2_000_000
FILTER_BITS = 22
LEAKS = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int64()), ("item_words", pa.int64())])


def drawn_steps(walk: int) -> np.ndarray:
    """The steps of a walk that are hashed; the first is always one of them."""
    return np.sort(np.append(np.random.default_rng(walk).permutation(np.arange(1, STEPS))[: DRAWN - 1], 0))


def walk_hashes(codes: np.ndarray, walk: int) -> np.ndarray:
    """The hash of the walk from each word on.

    Walks that meet at a word in the same step share the rest, so one pass for
    each step, from the last to the first, serves the walks of all words.
    """
    drawn = set(drawn_steps(walk).tolist())
    bits = (stirred(codes + np.uint64(walk * 0x5851F42D4C957F2D % (1 << 64))) >> np.uint64(24)).astype(np.uint32)
    symbols = codes.astype(np.uint32)
    found = np.zeros(len(codes) + 1, np.uint32)
    for step in range(STEPS - 1, -1, -1):
        moves = -(bits >> np.uint32(step) & np.uint32(1))  # all bits set, or none
        found[:-1] ^= (found[:-1] ^ found[1:]) & moves
        if step in drawn:
            found[:-1] = (found[:-1] ^ symbols) * np.uint32(0x9E3779B1)
            found[:-1] ^= found[:-1] >> np.uint32(15)
    return found[:-1]


@cache
def walks_needed(words: int, edits: float, recall: float) -> int:
    """How many walks find the share ``recall`` of items of so many words with the most edits."""
    if not 0 <= recall < 1:
        raise ValueError("recall must be at least 0 and less than 1")
    chosen = np.random.default_rng(words)
    items = chosen.integers(0, 1 << 63, (TRIALS, words + STEPS), np.uint64)
    copies = chosen.integers(0, 1 << 63, items.shape, np.uint64)  # other words, also behind the copy
    kept = chosen.random((TRIALS, words)).argsort(axis=1)[:, int(edits * words) :]
    np.put_along_axis(copies, kept, np.take_along_axis(items, kept, axis=1), axis=1)
    missed, walks = np.ones(TRIALS, bool), 0
    while not walks or missed.mean() > 1 - recall:
        same = walk_hashes(items.ravel(), walks) == walk_hashes(copies.ravel(), walks)
        missed &= ~same.reshape(items.shape)[:, : words - STEPS * 3 // 4 + 1].any(axis=1)
        walks += 1
    return walks


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words."""
    runs = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for i in range(size):
        runs = runs * np.uint64(BASE) + codes[i : i + len(runs)]
    return (stirred(runs) >> np.uint64(32)).astype(np.uint32)


def least_edits(item: list[int], words: list[int]) -> int:
    """The edit distance of an item to the nearest part of ``words``.

    The columns of the table of distances are kept as bits of whole numbers.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, now = full, 0, len(item)
    least = now
    for word in words:
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(across | up) & full, up & across
        now += bool(rise & top) - bool(fall & top)
        least = min(least, now)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~((same | down) | rise) & full, rise & (same | down)
    return least


class HashTable:
    """Hashes of parts of items, with each part's item and place there."""

    def __init__(self, hashes: np.ndarray, owner: np.ndarray, offset: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner, self.offset = hashes[order], owner[order], offset[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[hashes >> np.uint32(32 - FILTER_BITS)] = True

    def matches(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pair of equal hashes the place in ``own``, the item and the place there."""
        at = np.flatnonzero(self.maybe[own >> np.uint32(32 - FILTER_BITS)])
        low, high = np.searchsorted(self.hashes, own[at], "left"), np.searchsorted(self.hashes, own[at], "right")
        times = high - low
        pick_from = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(at, times), self.owner[pick_from], self.offset[pick_from]


class ItemIndex:
    """The walks and pieces of some benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[int | None, str | None]], edits: float = EDITS, recall: float = RECALL) -> None:
        codes, ends = word_codes([text for _, text in items])
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        self.ids, self.edits = [name for name, _ in items], edits
        self.words = [codes[start:end].tolist() for start, end in zip(starts, ends)]
        owner = np.repeat(np.arange(len(items)), ends - starts)
        offset, size = np.arange(len(codes)) - starts[owner], (ends - starts)[owner]
        roomy = (size >= WALKED_WORDS) & (offset + STEPS * 3 // 4 <= size)
        walked = np.unique(size[roomy])
        hardest = walked[edits * walked <= edits * walked[:1] + 1]  # with the same share of edits, longer items are found more often
        walks = max([LEAST_WALKS, *(walks_needed(words, edits, recall) for words in set(np.minimum(hardest, TRIED_WORDS).tolist()))])
        self.walks = [HashTable(walk_hashes(codes, walk)[roomy], owner[roomy], offset[roomy]) for walk in range(walks if len(walked) else 0)]
        pieces = (edits * size).astype(np.int64) + 1
        length = np.where(size < WALKED_WORDS, size // pieces, 0)
        self.pieces = {}
        for each in np.unique(length[length > 0]).tolist():
            chosen = np.flatnonzero((length == each) & (offset % each == 0) & (offset < each * pieces))
            self.pieces[each] = HashTable(run_hashes(codes, each)[chosen], owner[chosen], offset[chosen])

    def candidates(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Distinct rows of item, text that holds the matched word, and the word where the item would start.

        The start may lie before that text, if the text lacks the item's first words.
        """
        found = [table.matches(walk_hashes(codes, walk)) for walk, table in enumerate(self.walks)]
        found += [table.matches(run_hashes(codes, size)) for size, table in self.pieces.items()]
        if not found:
            return np.zeros((0, 3), np.int64)
        at, owner, offset = (np.concatenate(each) for each in zip(*found))
        return np.unique(np.stack([owner, np.searchsorted(ends, at, "right"), at - offset], axis=1), axis=0)

    def leaks(self, texts: list[str | None]) -> Iterator[tuple[int, int, int]]:
        """Place of the text, place of the item and number of edits of each leak."""
        codes, ends = word_codes(texts)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        best: dict[tuple[int, int], int] = {}
        tried: set[tuple[int, int, int]] = set()
        for i, text, place in self.candidates(codes, ends).tolist():
            words = self.words[i]
            allowed = int(self.edits * len(words))
            if best.get((text, i)) == 0 or (text, i, place // (allowed + 1)) in tried:
                continue
            tried.add((text, i, place // (allowed + 1)))
            low, high = max(int(starts[text]), place - 2 * allowed - 1), min(int(ends[text]), place + len(words) + 2 * allowed + 1)
            distance = least_edits(words, codes[low:high].tolist())
            if distance <= min(allowed, best.get((text, i), allowed)):
                best[text, i] = distance
        for (text, i), distance in best.items():
            yield text, i, distance


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, recall: float = RECALL) -> DataFrame:
    """A row for each document and benchmark item that it holds.

    ``edits`` is the share of an item's words that may differ, and ``recall`` the
    share of the copies with so many edits that is to be found.
    """
    items = materialize(pick(benchmark, item_id="item_id", text="text").withColumn("item_id", F.col("item_id").cast("long")), "benchmark-items")
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = words // BLOCK_WORDS + 1
    texts = pick(docs, doc_id="doc_id", text="text").withColumn("doc_id", F.col("doc_id").cast("long"))
    spark, found = docs.sparkSession, []
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shipped = spark.sparkContext.broadcast([tuple(row) for row in chosen])

        @frugal
        def search(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shipped.value, edits, recall)
            for batch in batches:
                for at in range(0, batch.num_rows, 128):
                    some = batch.slice(at, 128)
                    names = some.column("doc_id").to_pylist()
                    rows = [(names[text], index.ids[i], distance, len(index.words[i])) for text, i, distance in index.leaks(some.column("text").to_pylist())]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], schema=LEAKS)

        found.append(texts.mapInArrow(search, "doc_id long, item_id long, edits long, item_words long"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
