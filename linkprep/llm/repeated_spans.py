"""Remove passages that already stand in an earlier document, to the byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id.  These strings are the leading parts of all
suffixes of all documents, and equal ones are found as in a suffix array, by
sorting them; but only those that may have an equal are sorted at all.

1. Every string is named by its anchor, the token of ``TOKEN`` bytes in it whose
   hash is least.  Neighbouring strings mostly share it, so there are far fewer
   anchors than bytes.  Anchors that two documents hold set a bit in a filter.
2. Strings whose anchor passes go on, neighbours in one piece.  Splitters,
   sampled from the repeated anchors, cut them into ranges.  Equal strings have
   equal anchors and no splitter parts equal anchors, so no comparison across
   the ends of a range is left to do.
3. Each range is sorted by its strings, eight bytes at a time and only as far as
   strings are tied.  In a run of equal strings, all but the ones of the least
   document are repeats.
4. The documents are cut, each by its own list of repeats.

Pieces that several documents of a batch share are sent once, so a passage that
a third of all documents hold is no hot spot.  The filter is broadcast; it has at
most ``MOST_FILTER_BITS`` (128 MB).  A fuller filter lets more strings pass and
changes no result.

A null text is an empty one.  Rows with a null id are returned whole and make no
others go.  Rows that share an id are each cut by smaller ids only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.common import pick
from linkprep.llm.words import powers_of_base, stirred

LENGTH = 50
TOKEN = 20
SEGMENT = 1 << 19  # bytes hashed at once
BATCH_BYTES = 1 << 23  # bytes of text whose pieces are compared before they are sent
RANGE_BYTES = 1 << 23  # bytes of text for each range
MOST_FILTER_BITS = 1 << 30
SORTED_AT_ONCE = 1 << 17
SAMPLED = 64  # anchors sampled from each part of their hashes
PIECE = np.dtype([("anchor", "<u8"), ("doc_id", "<i8"), ("text", "<i4"), ("start", "<i4"), ("count", "<i4")])  # a repeat known already has a negative count
REPEATS = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int64()), ("count", pa.int64())])


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in one array, and where each value starts and the last ends."""
    wide = column.cast(pa.large_binary())
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset : wide.offset + len(wide) + 1]
    data = np.frombuffer(wide.buffers()[2], np.uint8) if wide.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of text."""
    for batch in batches:
        _, offsets = flat_bytes(batch.column("text"))
        edges = np.unique(np.searchsorted(offsets, np.arange(0, offsets[-1] + BATCH_BYTES, BATCH_BYTES)))
        for low, high in zip(edges, [*edges[1:], batch.num_rows]):
            if high > low:
                yield batch.slice(int(low), int(high - low))


def anchored_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring strings with one anchor: anchor, first start, count, content hash."""
    found = []
    for low in range(0, len(data) - LENGTH + 1, SEGMENT):
        part = data[low : low + SEGMENT + LENGTH - 1]
        powers, inverses = powers_of_base(2 * SEGMENT)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[: len(part)], out=sums[1:])
        least = stirred((sums[TOKEN:] - sums[:-TOKEN]) * inverses[: len(part) - TOKEN + 1])
        width, left = 1, LENGTH - TOKEN + 1
        while width < left:  # the least of ever wider stretches
            step = min(width, left - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        inside = np.ones(len(least) + 1, bool)
        near = offsets[(offsets > low) & (offsets < low + len(part) + LENGTH)] - low
        tails = (near[:, None] - np.arange(1, LENGTH)).ravel()  # strings there would cross into the next text
        inside[tails[(tails >= 0) & (tails < len(least))]] = False
        inside[-1] = False
        new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:-1] != inside[:-2]), [True]]))
        starts, counts = new[:-1], np.diff(new)
        starts, counts = starts[inside[starts]], counts[inside[starts]]
        content = stirred((sums[starts + counts + LENGTH - 1] - sums[starts]) * inverses[starts])
        anchor = stirred(least[starts])  # the least of many hashes is small; stirred again, anchors fill all ranges alike
        found.append((anchor, starts + low, counts, content + counts.astype(np.uint64)))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(each) for each in zip(*found))


def _anchor_parts(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Anchors of each batch, dealt by the first bits of their hashes; those of several documents twice.

    The next 32 bits are enough for the filter.
    """
    edges = np.array([i * (1 << 64) // parts for i in range(1, parts)], np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = flat_bytes(batch.column("text"))
            anchor, start, _, _ = anchored_pieces(data, offsets)
            if not len(anchor):
                continue
            row = np.searchsorted(offsets, start, "right")
            order = np.argsort(anchor)
            anchor, row = anchor[order], row[order]
            first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            several = np.minimum.reduceat(row, first) != np.maximum.reduceat(row, first)
            sent = np.repeat(anchor[first], 1 + several)
            cuts = np.searchsorted(sent, edges)
            short = (sent << np.uint64(parts.bit_length() - 1) >> np.uint64(32)).astype(np.uint32)
            blobs = [(part, each.tobytes()) for part, each in enumerate(np.split(short, cuts)) if len(each)]
            yield pa.RecordBatch.from_arrays([pa.array(each) for each in zip(*blobs)], ["part", "anchors"])

    return deal


def _repeated_anchors(parts: int, bits: int) -> Callable[[pa.Table], pa.Table]:
    """A part's own stretch of the filter, and a sample of its repeated anchors."""

    def count(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        anchors = np.concatenate([np.frombuffer(each.as_buffer(), np.uint32) for each in table.column("anchors")])
        anchors.sort()
        again = anchors[1:][anchors[1:] == anchors[:-1]]
        marks = np.zeros(bits // parts, bool)
        marks[again >> np.uint32(33 - len(marks).bit_length())] = True
        own = parts.bit_length() - 1
        sample = (again[:: len(again) // SAMPLED + 1].astype(np.uint64) << np.uint64(32 - own)) + np.uint64(part << (64 - own))
        return pa.table({"part": [part], "marks": [np.packbits(marks).tobytes()], "sample": [sample.tobytes()]}, pa.schema([("part", pa.int32()), ("marks", pa.binary()), ("sample", pa.binary())]))

    return count


def _sent_pieces(shipped: Broadcast, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pieces whose anchors pass the filter, by range; equal ones of a batch once."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, splitters = shipped.value
        for batch in small_batches(batches):
            data, offsets = flat_bytes(batch.column("text"))
            anchor, start, count, content = anchored_pieces(data, offsets)
            place = (anchor >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)
            passed = (marks[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
            anchor, start, count, content = anchor[passed], start[passed], count[passed], content[passed]
            if not len(anchor):
                continue
            row = np.searchsorted(offsets, start, "right") - 1
            pieces = np.zeros(len(anchor), PIECE)
            pieces["anchor"], pieces["start"], pieces["count"] = anchor, start - offsets[row], count
            pieces["doc_id"] = batch.column("doc_id").to_numpy()[row]
            pieces["text"] = batch.column("text_hash").to_numpy()[row]
            order = np.lexsort([pieces["doc_id"], content, anchor])
            pieces, content, start, count = pieces[order], content[order], start[order], count[order]
            first = np.concatenate([[True], (content[1:] != content[:-1]) | (pieces["anchor"][1:] != pieces["anchor"][:-1])])
            known = pieces["doc_id"] > pieces["doc_id"][first][np.cumsum(first) - 1]  # equal to a piece that is sent anyway
            pieces["count"][known] *= -1
            whole = data.tobytes()
            strings = [b"" if skip else whole[low:high] for skip, low, high in zip(known.tolist(), start.tolist(), (start + count + LENGTH - 1).tolist())]
            cuts = np.searchsorted(pieces["anchor"], splitters)
            edges = np.concatenate([[0], cuts, [len(pieces)]])
            pack = zstandard.ZstdCompressor(3).compress
            blobs = [(part, pieces[low:high].tobytes(), pack(b"".join(strings[low:high]))) for part, (low, high) in enumerate(zip(edges, edges[1:])) if high > low]
            yield pa.RecordBatch.from_arrays([pa.array(each) for each in zip(*blobs)], ["part", "pieces", "strings"])

    return send


def sorted_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows of ``keys`` that puts equal ones together, and where runs start.

    Sorts by one column after the other, each time only rows that are still
    tied with others; rows without an equal may end up anywhere.
    """
    order, run = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    done = []
    for column in range(keys.shape[1]):
        key = keys[order, column]
        by = np.argsort(key, kind="stable") if column == 0 else np.lexsort([key, run])
        order, key, run = order[by], key[by], run[by]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (run[1:] != run[:-1])])
        alone = new & np.append(new[1:], True)
        done.append(order[alone])
        order, run = order[~alone], np.cumsum(new)[~alone]
        if not len(order):
            break
    starts = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]])) if len(order) else np.zeros(0, np.int64)
    return np.concatenate([order, *done]), np.concatenate([starts, np.arange(len(order), len(keys))])


def least_documents(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row the least document with an equal key; one row of each key, and its least document."""
    by, runs = sorted_runs(keys)
    least = np.minimum.reduceat(docs[by], runs)
    out = np.empty(len(keys), np.int64)
    out[by] = np.repeat(least, np.diff(np.append(runs, len(by))))
    return out, keys[by[runs]], least


def repeats_in_range(table: pa.Table) -> pa.Table:
    """The strings of one range that a smaller document has too, as starts and counts.

    Goes through the anchors in order, as many at once as ``SORTED_AT_ONCE``
    strings allow.  An anchor with more is read twice: first to collect its
    distinct strings with their least documents, then to compare with them.
    """
    pieces = np.concatenate([np.frombuffer(each.as_buffer(), PIECE) for each in table.column("pieces")])
    strings = np.frombuffer(b"".join([zstandard.ZstdDecompressor().decompress(each.as_buffer()) for each in table.column("strings")] + [bytes(LENGTH)]), np.uint8)
    known = pieces["count"] < 0
    out = [pieces[known]]
    out[0]["count"] *= -1
    sizes = np.where(known, 0, pieces["count"] + LENGTH - 1).astype(np.int64)
    at = (np.cumsum(sizes) - sizes)[~known]
    pieces = pieces[~known]
    order = np.argsort(pieces["anchor"], kind="stable")
    pieces, at = pieces[order], at[order]
    views = np.lib.stride_tricks.sliding_window_view(strings, LENGTH)

    def windows(low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The strings of some pieces, each string's piece and its place there."""
        counts = pieces["count"][low:high].astype(np.int64)
        piece = np.repeat(np.arange(low, high), counts)
        inner = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = np.zeros((len(piece), -(-LENGTH // 8) * 8), np.uint8)
        keys[:, :LENGTH] = views[at[piece] + inner]
        return keys.view(">u8").astype(np.uint64), piece, inner

    def add(repeated: np.ndarray, piece: np.ndarray, inner: np.ndarray) -> None:
        starts = np.flatnonzero(repeated & ~np.concatenate([[False], repeated[:-1] & (piece[1:] == piece[:-1])]))
        if len(starts):
            spans = pieces[piece[starts]]
            spans["start"] += inner[starts].astype(np.int32)
            spans["count"] = np.add.reduceat(repeated.astype(np.int32), starts)
            out.append(spans)

    fresh = np.flatnonzero(np.concatenate([[True], pieces["anchor"][1:] != pieces["anchor"][:-1]])) if len(pieces) else np.zeros(0, np.int64)
    total = np.concatenate([[0], np.cumsum(pieces["count"], dtype=np.int64)])

    def stretches(edges: np.ndarray) -> list[tuple[int, int]]:
        """Neighbours among these places joined while they have few strings."""
        group = total[edges[:-1]] // SORTED_AT_ONCE
        cuts = edges[:-1][np.concatenate([[True], group[1:] != group[:-1]])].tolist()
        return list(zip(cuts, [*cuts[1:], int(edges[-1])]))

    for low, high in stretches(np.append(fresh, len(pieces))) if len(pieces) else []:
        parts = stretches(np.arange(low, high + 1))
        if len(parts) < 3:
            parts = [(low, high)]
        seen, least = np.zeros((0, -(-LENGTH // 8)), np.uint64), np.zeros(0, np.int64)
        for part in parts if len(parts) > 1 else []:
            keys, piece, _ = windows(*part)
            _, seen, least = least_documents(np.concatenate([seen, keys]), np.concatenate([least, pieces["doc_id"][piece]]))
        for part in parts:
            keys, piece, inner = windows(*part)
            docs = pieces["doc_id"][piece]
            found, _, _ = least_documents(np.concatenate([seen, keys]), np.concatenate([least, docs]))
            add(docs > found[len(seen) :], piece, inner)
    spans = np.concatenate(out)
    return pa.table([np.ascontiguousarray(spans[name]).astype(np.int64) for name in ("doc_id", "text", "start", "count")], schema=REPEATS)


def cut_text(text: bytes, repeats: list[tuple[int, int]]) -> tuple[list[bytes], list[tuple[int, int]]]:
    """What is left of a text without the bytes of its repeated strings, and the removed runs."""
    removed: list[tuple[int, int]] = []
    for start, count in sorted(repeats):
        end = start + count + LENGTH - 1
        if removed and start <= removed[-1][1]:
            removed[-1] = (removed[-1][0], max(end, removed[-1][1]))
        else:
            removed.append((start, end))
    edges = [0, *(edge for run in removed for edge in run), len(text)]
    return [text[low:high] for low, high in zip(edges[::2], edges[1::2])], removed


def repeated_spans(docs: DataFrame) -> DataFrame:
    """One row per document: its bytes, the bytes and runs removed, and the hash of the rest."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = pick(docs, doc_id="doc_id", text="text").select(F.col("doc_id").cast("long").alias("doc_id"), text, F.hash("text").cast("long").alias("text_hash"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 << max(4, (size // RANGE_BYTES).bit_length())
    bits = min(MOST_FILTER_BITS, max(1 << 20, 1 << (size // 8).bit_length()))
    searched = texts.filter("doc_id IS NOT NULL")

    anchors = searched.select("text").mapInArrow(_anchor_parts(parts), "part long, anchors binary")
    counted = anchors.groupBy("part").applyInArrow(_repeated_anchors(parts, bits), "part int, marks binary, sample binary").toArrow().to_pydict()
    marks = np.zeros((parts, bits // parts // 8), np.uint8)
    for part, own in zip(counted["part"], counted["marks"]):
        marks[part] = np.frombuffer(own, np.uint8)
    sample = np.sort(np.frombuffer(b"".join(counted["sample"]), np.uint64))
    splitters = np.unique(sample[:: max(1, len(sample) // parts)])
    shipped = spark.sparkContext.broadcast((marks.ravel(), splitters))

    pieces = searched.mapInArrow(_sent_pieces(shipped, bits), "part long, pieces binary, strings binary")
    repeats = pieces.groupBy("part").applyInArrow(repeats_in_range, "doc_id long, text_hash long, start long, count long")
    listed = repeats.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "count")).alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                text, repeats = batch.column("text")[i].as_py(), batch.column("repeats")[i].as_py() or []
                kept, removed = cut_text(text, [(each["start"], each["count"]) for each in repeats])
                gone = sum(end - start for start, end in removed)
                rows.append((batch.column("doc_id")[i].as_py(), len(text), gone, len(removed), hashlib.sha256(b"".join(kept)).hexdigest()))
            if rows:
                ids, lengths, gone, runs, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays([*(pa.array(each, pa.int64()) for each in (ids, lengths, gone, runs)), pa.array(kept)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = texts.join(listed, ["doc_id", "text_hash"], "left").select("doc_id", "text", "repeats")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
