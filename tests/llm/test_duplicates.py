"""Near duplicates, repeated passages and benchmark leaks against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest

from linkprep.llm import repeated_spans as spans
from linkprep.llm.benchmark_leaks import ItemIndex, benchmark_leaks, least_edits, walks_needed
from linkprep.llm.common import frugal, pick
from linkprep.llm.near_duplicates import choose_bands, near_duplicates
from linkprep.llm.repeated_spans import repeated_spans


def runs_of_words(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {i: runs_of_words(text) for i, text in texts}
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    found = {row.doc_id: row for row in near_duplicates(docs).collect()}
    assert {i: row.n_links for i, row in found.items()} == {i: len(near) for i, near in links.items()}
    assert {i: row.class_id for i, row in found.items()} == {i: min([i, *near]) for i, near in links.items()}


def test_freed_memory_goes_back_after_the_last_batch():
    def held():
        return int(re.search(r"\nAnonymous:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) // 1024

    def work(batches):
        for _ in batches:
            texts = [f"{i:06}" * 400 for i in range(80_000)]  # made up, 190 MB
            yield texts[-1]  # lies behind the others, so the heap can't shrink from its end

    before = held()
    kept = list(frugal(work)(iter([0])))
    assert kept and held() - before < 60


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.99)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99


def plain_cut(texts):
    """Removes strings that an earlier document has, one start after the other."""
    seen, out = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        strings = [data[at : at + 50] for at in range(len(data) - 49)]
        gone = {at + k for at, each in enumerate(strings) if each in seen for k in range(50)}
        seen.update(strings)
        kept = bytes(byte for at, byte in enumerate(data) if at not in gone)
        out[i] = (len(data), len(gone), sum(at - 1 not in gone for at in gone), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_equal_plain_removal(docs, texts):
    found = {row.doc_id: tuple(row)[1:] for row in repeated_spans(docs).collect()}
    assert found == plain_cut(texts)


def test_many_equal_anchors_are_compared_in_two_passes(monkeypatch, texts):
    sent = [text or "" for _, text in texts]
    batch = pa.RecordBatch.from_arrays([pa.array([i for i, _ in texts]), pa.array([text.encode() for text in sent]), pa.array([0] * len(texts))], ["doc_id", "text", "text_hash"])

    class Shipped:
        value = (spans.np.full(1 << 17, 255, spans.np.uint8), spans.np.zeros(0, spans.np.uint64))

    pieces = pa.Table.from_batches(list(spans._sent_pieces(Shipped, 1 << 20)(iter([batch]))))
    at_once = sorted(spans.repeats_in_range(pieces).to_pylist(), key=str)
    monkeypatch.setattr(spans, "SORTED_AT_ONCE", 20)
    covered = lambda rows: {(row["doc_id"], row["start"] + k) for row in rows for k in range(row["count"])}
    assert covered(spans.repeats_in_range(pieces).to_pylist()) == covered(at_once) != set()


def test_least_edits_equals_the_full_table():
    chosen = random.Random(7)
    for _ in range(300):
        item, words = ([chosen.randrange(3) for _ in range(chosen.randrange(1, 9))] for _ in range(2))
        row = [0] * (len(words) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(words, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert least_edits(item, words) == min(row)


def test_leaks_are_found_with_changed_words(spark, docs, texts):
    items = [(1, " ".join(texts[3][1].split()[100:140])), (2, " ".join(texts[5][1].split()[20:60]).replace("ta", "zz", 1)), (3, "never seen words"), (4, None), (5, "one two")]
    found = {(row.doc_id, row.item_id) for row in benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(4, 1), (5, 1), (6, 2), (7, 2), (3, 5), (12, 5)}


def test_a_text_that_lacks_both_ends_of_an_item_is_found_in_any_place(texts):
    words = texts[3][1].split()
    item, others = words[100:140], [" ".join(words[at : at + 100]) for at in (1000, 2000)]
    inner = " ".join(item[2:-2])
    for place in range(3):
        found = list(ItemIndex([(1, " ".join(item))], 0.2).leaks([*others[:place], inner, *others[place:]]))
        assert found == [(place, 0, 4)]


def test_leak_recall_at_the_most_edits(texts):
    chosen, words = random.Random(3), texts[3][1].split()
    items = [(i, " ".join(words[50 * i : 50 * i + 40])) for i in range(50)]
    changed = []
    for _, item in items:
        each = item.split()
        for place in chosen.sample(range(40), 8):
            each[place] = "other"
        changed.append(" ".join(["before"] * 5 + each + ["after"] * 5))
    found = {(text, item) for text, item, _ in ItemIndex(items, 0.2).leaks(changed)}
    assert sum((i, i) in found for i in range(50)) >= 45


@pytest.mark.parametrize("size", [1, 4, *range(5, 16), 19, 20, 25])
def test_short_items_are_found_at_the_most_edits(size):
    chosen = random.Random(size)
    items = [(i, " ".join(f"word{chosen.randrange(500)}" for _ in range(size))) for i in range(200)]
    changed = []
    for _, item in items:
        each = item.split()
        for place in sorted(chosen.sample(range(size), size // 5), reverse=True):
            each[place : place + 1] = chosen.choice([["other"], [], [each[place], "more"]])
        changed.append(" ".join(["before"] * 5 + each + ["after"] * 5))
    found = {(text, item) for text, item, _ in ItemIndex(items, 0.2, recall=0.99).leaks(changed)}
    assert sum((i, i) in found for i in range(200)) >= (200 if size < 20 else 194)


def test_walks_are_added_for_a_higher_recall():
    assert walks_needed(20, 0.2, 0.9) < walks_needed(20, 0.2, 0.99) < walks_needed(20, 0.2, 0.999)
    assert walks_needed(40, 0.2, 0.99) < walks_needed(20, 0.2, 0.99)


def test_empty_tables(spark, no_docs):
    assert near_duplicates(no_docs).count() == repeated_spans(no_docs).count() == 0
    assert benchmark_leaks(no_docs, pick(no_docs, item_id="doc_id", text="text")).count() == 0
