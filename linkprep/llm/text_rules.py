"""Rules that tell worthless texts by their words: too few, or too many repeated.

Repetition is found in a suffix array over a text's words.  Suffixes are sorted
by their first word, then by two, four and so on, each time only those that are
still tied.  Neighbours in the finished array share the longest prefixes, and
whatever two suffixes share is a repeated substring.  One that an earlier word
doesn't extend is maximal; the spans of all maximal repeats of ``LEAST_REPEAT``
words and more are united.  A text fails if they cover too much of it or if the
longest one is too long.

Texts are judged each for itself, whole, ``BATCH_ROWS`` at a time; nothing is shuffled.  Words are runs of anything but ASCII blanks.
A null text has no words and fails like an empty one.  Repeated rows are judged
alike, each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.common import pick
from linkprep.llm.repeated_spans import flat_bytes
from linkprep.llm.words import powers_of_base, stirred

LEAST_WORDS = 50
LEAST_REPEAT = 5  # words; shorter repeats are common in any prose
MOST_REPEATED = 0.3  # share of a text's words in repeats
LONGEST_REPEAT = 100
BATCH_ROWS = 256
SYMBOLS = b"#*$%&|<>"
BLANK, SYMBOL = (np.isin(np.arange(256), list(chosen)) for chosen in (b" \t\n\x0b\x0c\r", SYMBOLS))
RULES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, n_repeats long, repeated_words long, longest_repeat long"


def span_codes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each span of bytes."""
    powers, inverses = powers_of_base(1 << max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return stirred((sums[stops] - sums[starts]) * inverses[starts])


def suffix_ranks(codes: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Ranks of the suffixes of several texts by their first 1, 2, 4 and so on words.

    Equal ranks mean equal words; the last ranks are all distinct, the places in
    the suffix array.  Each array has one more rank, of no suffix.
    """
    order = np.lexsort([codes, text])
    key = np.stack([text[order], codes[order].view(np.int64)])
    new = np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)])
    rank = np.full(len(codes) + 1, -1, np.int64)
    first = np.flatnonzero(new)
    rank[order] = first[np.cumsum(new) - 1]
    tied = order[~(new & np.append(new[1:], True))]
    levels, length = [rank], 1
    while len(tied):
        ahead = np.minimum(tied + length, len(codes))
        inside = text[np.minimum(ahead, len(codes) - 1)] == text[tied]
        then = np.where(inside, rank[ahead], -1)
        by = np.lexsort([then, rank[tied]])
        tied, then = tied[by], then[by]
        group = rank[tied]
        start = np.concatenate([[True], group[1:] != group[:-1]])
        new = start | np.concatenate([[True], then[1:] != then[:-1]])
        place = np.arange(len(tied))
        rank = rank.copy()
        rank[tied] = group + place[new][np.cumsum(new) - 1] - place[start][np.cumsum(start) - 1]
        tied = tied[~(new & np.append(new[1:], True))]
        levels.append(rank)
        length *= 2
    return levels


def longest_repeats(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How many words from each word on occur elsewhere in the same text."""
    longest = np.zeros(len(codes), np.int64)
    if not len(codes):
        return longest
    levels = suffix_ranks(codes, text)
    array = np.empty(len(codes), np.int64)
    array[levels[-1][:-1]] = np.arange(len(codes))
    near = np.flatnonzero(levels[0][array[1:]] == levels[0][array[:-1]])
    a, b = array[near], array[near + 1]
    shared = np.zeros(len(near), np.int64)
    for level in reversed(range(len(levels))):
        at_a, at_b = np.minimum(a + shared, len(codes)), np.minimum(b + shared, len(codes))
        same = (levels[level][at_a] == levels[level][at_b]) & (at_a != at_b)
        shared[same] += 1 << level
    np.maximum.at(longest, a, shared)
    np.maximum.at(longest, b, shared)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of ``least`` words or more."""
    place = np.arange(len(longest))
    return np.maximum.accumulate(np.where(longest >= least, place + longest, 0)) > place if len(longest) else np.zeros(0, bool)


def text_figures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for each of several texts, given as bytes one after another."""
    count = len(offsets) - 1

    def per_text(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[edges])

    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    in_word = ~BLANK[data]
    starts = np.flatnonzero(in_word & (edge[:-1] | ~np.concatenate([[False], in_word[:-1]])))
    stops = np.flatnonzero(in_word & (edge[1:] | ~np.append(in_word[1:], False))) + 1
    words = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(count), np.diff(words))
    longest = longest_repeats(span_codes(data, starts, stops), text)
    inside = np.where(longest >= LEAST_REPEAT, longest, 0)
    before = np.concatenate([[0], inside[:-1]])

    is_end = np.append(data == 10, False) | edge  # a line ends before its line break or at the end of the text
    line_stops = np.flatnonzero(is_end[1:]) + 1 if len(data) else np.zeros(0, np.int64)
    line_starts = np.concatenate([[0], line_stops[:-1]])[: len(line_stops)]
    broken = data[np.minimum(line_starts, len(data) - 1)] == 10 if len(data) else np.zeros(0, bool)
    line_starts = line_starts + broken
    full = np.searchsorted(starts, line_stops) > np.searchsorted(starts, line_starts)
    line_starts, line_stops = line_starts[full], line_stops[full]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    lines = np.stack([line_text, span_codes(data, line_starts, line_stops).view(np.int64)], axis=1)
    distinct = np.unique(lines, axis=0)[:, 0] if len(lines) else line_text

    peaks = np.zeros(count, np.int64)
    np.maximum.at(peaks, text, longest)
    return {
        "n_words": np.diff(words),
        "word_chars": per_text(in_word & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_text(SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_text, minlength=count) - np.bincount(distinct, minlength=count),
        "n_repeat_words": per_text(covered(longest, 3), words),
        "n_repeats": per_text((inside > 0) & (inside >= before), words),
        "repeated_words": per_text(covered(longest, LEAST_REPEAT), words),
        "longest_repeat": peaks,
    }


def judged_texts(docs: DataFrame, most_repeated: float = MOST_REPEATED, longest_repeat: int = LONGEST_REPEAT) -> DataFrame:
    """One row per document: its figures, whether it fails the simple rules, and whether it is kept.

    The simple rules want ``LEAST_WORDS`` words, at most half of them in three-word
    runs that occur again.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (batch.slice(at, BATCH_ROWS) for batch in batches for at in range(0, batch.num_rows, BATCH_ROWS)):
            found = text_figures(*flat_bytes(some.column("text")))
            words = found["n_words"]
            failed = (words < LEAST_WORDS) | (100 * found["n_repeat_words"] > 50 * words)
            found |= {"doc_id": some.column("doc_id"), "base_failed": failed}
            found["kept"] = ~failed & (found["repeated_words"] <= most_repeated * words) & (found["longest_repeat"] <= longest_repeat)
            yield pa.RecordBatch.from_pydict({name.split()[0]: found[name.split()[0]] for name in RULES.split(", ")})

    texts = pick(docs, doc_id="doc_id", text="text").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(judge, RULES)
