"""Token-id files with constant-time access by document key.

Documents are sorted by key, encoded and written to shard files of bounded
size.  A shard holds the raw ids of its documents one after another, its keys
in order, and an index: a minimal perfect hash gives every key a slot of its
own, and the slot stores a fingerprint of the key with the place of its ids.
A lookup therefore reads a few fixed places of the file, however large it is.

The perfect hash works in levels.  Each level is a row of bits; a key whose
bit no other key shares is settled there and the rest move on to the next
level.  A key's slot is the number of set bits before its own.

A shard is built by one task from start to end under a name of its own, and
only shards named in the returned manifest count, so a lost executor or a
repeated task never leaves half a shard in the result.

Null and repeated keys keep their documents in the files, nulls first; a
lookup finds the first document of a repeated key, and null keys are reached
by reading the shard in order.  A null text is encoded like an empty one.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.common import create_file, frugal, open_file, pick
from linkprep.llm.perfect_hash import PerfectHash, hash_levels, mixed
from linkprep.session import materialize, scratch_path

MAGIC = b"TOKSHARD"
SHARD_BYTES = 64 << 20  # ids of one shard; bounds what a reading task holds
GROUP_BYTES = 8 << 20  # texts encoded at once, so that a word they share is looked up once
CACHED_PIECES = 300_000
NOTHING = pa.scalar(b"", pa.large_binary())
#: Letters that leave a mark when normalized, which would join the closing marks, are no letters here.
LETTERS_AND_MARKS = r"^(?P<letters>[^\P{L}\x{130}\x{900}-\x{FFF}\x{FB1D}-\x{FB4F}]+)(?P<marks>[.,;:!?|$%&*#]*)$"
MANIFEST = "part int, number int, path string, documents long, tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that split at blanks and drop them, ignore case, split
    letters from marks, and end each piece with a token that carries an
    end-of-word mark.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.plain = Tokenizer.from_str(tokenizer_json)  # for small ASCII letters, which need no normalizing
        self.plain.normalizer, self.plain.pre_tokenizer = None, CharDelimiterSplit(" ")
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        size = max(*vocabulary.values(), end_id) + 1
        self.kind = "<u2" if size <= 1 << 16 else "<u4"
        self.closes = np.zeros(size, bool)
        self.closes[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.end = np.array([end_id], self.kind).tobytes()
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text with the end id, as little-endian bytes."""
        filled = pa.array([text or "" for text in texts], pa.large_string())
        split = pc.split_pattern(pc.replace_substring(filled, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        joined = pc.binary_join(type(split).from_arrays(split.offsets, ids), NOTHING)
        return [each + self.end for each in joined.to_pylist()]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of words, cut into letters and closing marks if they have no others."""
        cut = pc.extract_regex(words, LETTERS_AND_MARKS)
        letters, marks = pc.struct_field(cut, "letters"), pc.struct_field(cut, "marks")
        ids = self._piece_ids(pa.concat_arrays([pc.coalesce(pc.ascii_lower(letters), words), pc.fill_null(marks, "")]))
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], NOTHING)

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        distinct = pieces.dictionary_encode()
        names = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = [self.pieces.get(name) for name in names]
        if None in ids:
            self._learn([name for name, known in zip(names, ids) if known is None])
            ids = [self.pieces[name] if known is None else known for name, known in zip(names, ids)]
        if len(self.pieces) > CACHED_PIECES:  # the latest texts hold the frequent ones
            self.pieces = dict(zip(names, ids))
        return pa.array(ids, pa.large_binary()).take(distinct.indices)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: words of letters in long rows, others each for itself."""
        small = [piece for piece in pieces if piece.isascii() and piece.isalpha() and piece.islower()]
        letters = [piece for piece in pieces if piece.isalpha() and not (piece.isascii() and piece.islower())]
        others = [piece for piece in pieces if not piece.isalpha()]
        for tokenizer, words in (self.plain, small), (self.tokenizer, letters):
            for at in range(0, len(words), 2000):
                row = words[at : at + 2000]
                ids = np.array(tokenizer.encode_batch_fast([" ".join(row)], add_special_tokens=False)[0].ids, self.kind)
                ends = np.flatnonzero(self.closes[ids]) + 1
                if len(ends) != len(row):
                    others += row
                    continue
                edges, data = [0, *(ends * ids.itemsize).tolist()], ids.tobytes()
                self.pieces.update(zip(row, [data[low:high] for low, high in pairwise(edges)]))
        for at in range(0, len(others), 2000):
            row = others[at : at + 2000]
            for piece, found in zip(row, self.tokenizer.encode_batch_fast(row, add_special_tokens=False)):
                self.pieces[piece] = np.array(found.ids, self.kind).tobytes()


@lru_cache(1)
def shared_encoder(tokenizer_json: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks of a worker, so that they share its words."""
    return WordEncoder(tokenizer_json, end_id)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class ShardWriter:
    """Writes one shard: ids as they come, keys and index at the end."""

    def __init__(self, path: str, kind: str) -> None:
        self.path, self.kind, self.file = path, kind, create_file(path)
        self.file.write(MAGIC)
        self.keys: list[int | None] = []
        self.sizes: list[int] = []
        self.written = 0

    def add(self, key: int | None, ids: bytes) -> None:
        self.file.write(ids)
        self.keys.append(key)
        self.sizes.append(len(ids))
        self.written += len(ids)

    def close(self) -> tuple[int, int]:
        """Number of documents and of ids."""
        nulls = sum(key is None for key in self.keys)
        ends = np.cumsum(self.sizes, dtype=np.int64)
        keys = np.array([key for key in self.keys if key is not None], np.int64)
        distinct, first = np.unique(keys, return_index=True)
        levels = hash_levels(distinct)
        slots = PerfectHash(levels).slots(distinct)
        marks, order = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<i8")
        marks[slots], order[slots] = fingerprints(distinct), first + nulls
        parts = {"keys": keys.astype("<i8"), "ends": ends.astype("<i8"), "marks": marks, "order": order}
        parts |= {f"level{i}": np.packbits(bits) for i, bits in enumerate(levels)}
        foot: dict[str, Any] = {"ids": self.kind, "nulls": nulls, "levels": [len(bits) for bits in levels], "at": {}}
        at = len(MAGIC) + self.written
        for name, part in parts.items():
            foot["at"][name] = [at, part.nbytes]
            self.file.write(part.tobytes())
            at += part.nbytes
        said = json.dumps(foot).encode()
        self.file.write(said + len(said).to_bytes(8, "little"))
        self.file.close()
        return len(self.keys), self.written // np.dtype(self.kind).itemsize


class Shard:
    """A shard opened for reading."""

    def __init__(self, path: str) -> None:
        self.file = open_file(path)
        size = self.file.size()
        length = int.from_bytes(self._read(size - 8, 8), "little")
        self.foot = json.loads(self._read(size - 8 - length, length))
        self.keys, self.ends = self._part("keys", "<i8"), self._part("ends", "<i8")
        self.marks, self.order = self._part("marks", "<u4"), self._part("order", "<i8")
        bits = [np.unpackbits(self._part(f"level{i}", "u1"), count=n).astype(bool) for i, n in enumerate(self.foot["levels"])]
        self.hash = PerfectHash(bits)

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _part(self, name: str, kind: str) -> np.ndarray:
        return np.frombuffer(self._read(*self.foot["at"][name]), kind)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Which document of the shard each key names, -1 for unknown keys."""
        slots = self.hash.slots(keys)
        known = slots >= 0
        known[known] = self.marks[slots[known]] == fingerprints(keys[known])
        return np.where(known, self.order[np.where(known, slots, 0)] if len(self.order) else -1, -1)

    def ids(self, place: int) -> np.ndarray:
        """The ids of one document, by its place in the shard."""
        start = int(self.ends[place - 1]) if place else 0
        return np.frombuffer(self._read(len(MAGIC) + start, int(self.ends[place]) - start), self.foot["ids"])

    def all_ids(self) -> np.ndarray:
        """The ids of the whole shard, at most ``SHARD_BYTES`` and a document."""
        return np.frombuffer(self._read(len(MAGIC), int(self.ends[-1])), self.foot["ids"])

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the document with this key, None if there is none."""
        place = int(self.places(np.array([key], np.int64))[0])
        return None if place < 0 else self.ids(place)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every document into shards under ``folder``; returns the manifest.

    The manifest has one row per shard; ordered by part and number, the
    shards hold the documents in ascending order of their keys.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(tokenizer_json)

    @frugal
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, shard = shared_encoder(shipped.value, end_id), TaskContext.get().partitionId(), 0, None

        def closed() -> pa.RecordBatch:
            documents, tokens = shard.close()
            row = {"part": part, "number": number, "path": shard.path, "documents": documents, "tokens": tokens}
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

        for batch in batches:
            groups = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0), dtype=np.int64) // GROUP_BYTES
            for low, high in pairwise([0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]):
                some = batch.slice(low, high - low)
                for name, ids in zip(some.column("key").to_pylist(), encoder.encode(some.column("text").to_pylist())):
                    shard = shard or ShardWriter(f"{folder}/{part:06d}-{number:04d}-{uuid.uuid4().hex}.tok", encoder.kind)
                    shard.add(name, ids)
                    if shard.written >= SHARD_BYTES:
                        yield closed()
                        number, shard = number + 1, None
        if shard:
            yield closed()

    rows = pick(docs, key=key, text=text).withColumn("key", F.col("key").cast("long"))
    tie = F.xxhash64("text")  # spreads rows that share a key
    in_order = rows.repartitionByRange("key", tie).sortWithinPartitions("key", tie)
    return materialize(in_order.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the shards, found through their indexes.

    ``start`` counts the ids of all documents before it, over all shards.
    """
    shards = manifest.count()
    before = "coalesce(sum(tokens) OVER (ORDER BY part, number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"

    @frugal
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["path"])
                nulls, width = shard.foot["nulls"], np.dtype(shard.foot["ids"]).itemsize
                places = np.arange(len(shard.ends))
                again = np.zeros(len(shard.keys), bool)  # the index names the first of equal keys
                again[1:] = shard.keys[1:] == shard.keys[:-1]
                places[nulls:][~again] = shard.places(shard.keys[~again])
                edges, payload, out = np.concatenate([[0], shard.ends]) // width, shard.all_ids(), []
                for i, place in enumerate(places.tolist()):
                    ids = payload[edges[place] : edges[place + 1]]
                    out.append((None if i < nulls else int(shard.keys[i - nulls]), int(edges[place]) + row["before"], len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                columns = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = manifest.selectExpr("path", f"{before} AS before")
    return rows.repartition(max(1, shards)).mapInArrow(read, DOCUMENTS)


def encoded_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back."""
    folder = scratch_path(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer_json, end_id))
