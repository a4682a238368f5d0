"""Text rules, token alignment and prefix tries against plain versions on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkprep.llm.prefix_trie import NodeTable, prefix_trie
from linkprep.llm.queries import BYTE_TOKENIZER_FILE, PIECE_TOKENIZER_FILE, tokenizer_file
from linkprep.llm.text_rules import LEAST_REPEAT, judged_texts
from linkprep.llm.token_alignment import aligned_documents, byte_of_character, galloping_places

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_figures(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    longest = [0] * len(words)
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            shared = next((k for k in range(len(words) - j) if words[i + k] != words[j + k]), len(words) - j)
            longest[i], longest[j] = max(longest[i], shared), max(longest[j], shared)
    repeated = {i + k for i, size in enumerate(longest) if size >= LEAST_REPEAT for k in range(size)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    marks = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), marks, len(lines) - len(set(lines)), len(again), len(repeated), max(longest, default=0)


def test_text_figures_equal_a_plain_count(spark):
    chosen = random.Random(5)
    texts = ["".join(chosen.choice("aab \n\té#|　\x00") for _ in range(chosen.randrange(90))) for _ in range(400)]
    texts += ["", " ", "\n\na\n\na", "a b c d e f " * 30, "x" * 100_000]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeated_words", "longest_repeat"]
    found = judged_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: tuple(row[name] for name in names) for row in found} == {i: plain_figures(text) for i, text in enumerate(texts)}


def test_repeated_texts_are_not_kept(spark):
    words = [f"w{i}" for i in range(400)]
    texts = {
        "fine": " ".join(words),
        "short": " ".join(words[:49]),
        "some": " ".join(words[:100] + words[:15]),
        "more": " ".join(words[:100] + words[:20]),
        "much": " ".join(words[:100] + words[:49]),
        "most": " ".join(words[:60] * 2),
        "long": " ".join(words + words[:101] + [f"v{i}" for i in range(300)]),
    }
    docs = spark.createDataFrame([(i, text, name) for i, (name, text) in enumerate(texts.items())] + [(None, None, "null")], "doc_id long, text string, TEXT string")
    found = {row.doc_id: (row.base_failed, row.kept) for row in judged_texts(docs).collect()}
    assert found == {0: (False, True), 1: (True, False), 2: (False, True), 3: (False, False), 4: (True, False), 5: (True, False), 6: (False, False), None: (True, False)}
    assert judged_texts(docs.limit(0)).count() == 0


def plain_alignment(texts: dict[int, str | None]) -> set[tuple]:
    """Every group and link found token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    byte_level, byte_of = Tokenizer.from_str(tokenizer_file(BYTE_TOKENIZER_FILE).decode()), byte_of_character()
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file(PIECE_TOKENIZER_FILE))
    rows, count = [], Counter()
    for i, text in texts.items():
        found = byte_level.encode(" " + (text or ""), add_special_tokens=False)
        ids = found.ids, pieces.encode(text or "")
        names = [pieces.id_to_piece(x) for x in ids[1]]
        tokens = [bytes(byte_of[c] for c in token) for token in found.tokens], [bytes([int(n[3:-1], 16)]) if pieces.is_byte(x) else n.replace("▁", " ").encode() for x, n in zip(ids[1], names)]
        if not text or {b"".join(each) for each in tokens} != {(" " + text).encode()}:
            rows.append((i, 0, 0, [], []))
            continue
        owner = [[(x, k) for k, (x, token) in enumerate(zip(*side)) for _ in token] for side in zip(ids, tokens)]
        links = [(a[0], b[0]) for a, b in dict.fromkeys(zip(*owner))]
        groups, start = [], 0
        for at in range(1, len(owner[0]) + 1):
            if all(at == len(side) or side[at] != side[at - 1] for side in owner):
                groups.append("|".join(",".join(str(x) for x, _ in dict.fromkeys(side[start:at])) for side in owner))
                start = at
        rows.append((i, len(ids[0]), len(ids[1]), groups, links))
        count.update(set(links))
    best = defaultdict(int)
    for (a, _), docs in count.items():
        best[a] = max(best[a], docs)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return {(i, a, b, len(groups), len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links), digest(groups)) for i, a, b, groups, links in rows}


@pytest.mark.parametrize("block_pairs", [1_000_000, 40])
def test_alignment_equals_one_made_token_by_token(spark, texts, block_pairs):
    odd = ["<s> it's <|endoftext|>", "▁ no", "a  b\r\n c ", "\x00é é 👍　x", " "]
    rows = dict(texts) | dict(enumerate(odd, 100))
    table = spark.createDataFrame([(i, text, "x") for i, text in rows.items()], "doc_id long, text string, TEXT string")
    files = tokenizer_file(BYTE_TOKENIZER_FILE).decode(), tokenizer_file(PIECE_TOKENIZER_FILE)
    assert set(map(tuple, aligned_documents(table, *files, block_pairs).collect())) == plain_alignment(rows)


def test_nothing_to_align(spark, no_docs):
    files = tokenizer_file(BYTE_TOKENIZER_FILE).decode(), tokenizer_file(PIECE_TOKENIZER_FILE)
    assert aligned_documents(no_docs, *files).count() == 0
    blank = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert sorted(row.n_links for row in aligned_documents(blank, *files).collect()) == [0, 0, 0]


def test_galloping_search_finds_every_place():
    chosen = np.random.default_rng(0)
    for size in (1, 2, 3, 50, 1000):
        long = np.unique(chosen.integers(0, 3000, size))
        short = np.unique(np.append(chosen.integers(0, long[-1] + 1, size // 3), long[-1]))
        assert galloping_places(short, long).tolist() == np.searchsorted(long, short).tolist()


def plain_trie(turns: list[tuple], silent: list[int]) -> set[tuple]:
    talks = defaultdict(list) | {i: [] for i in silent}
    for i, turn, role, text in turns:
        if i is not None:
            talks[i].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {i: tuple(turn[2:] for turn in sorted(talks[i])) for i in sorted(talks)}
    nodes = defaultdict(list)
    for i, path in paths.items():
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(i)
    children = Counter(node[:-1] for node in nodes if node)
    leaves, saved = Counter(), Counter()
    for node, members in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {node: ",".join(str(i) for i in members if paths[i] == node) for node, members in nodes.items()}
    return {(m[0], len(n), nodes[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in nodes.items()}


def test_trie_equals_one_built_turn_by_turn(spark):
    chosen = random.Random(2)  # the turns are made up for the test
    turns = [(i, turn, chosen.choice(["user", "user", "bot", None]), chosen.choice(["hi", "hi", "é", "", None])) for i in range(-20, 60) for turn in range(chosen.randrange(1, 8))]
    turns += [(7, None, "user", "first"), (None, 1, "user", "lost")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumns({"x": F.lit(1), "Depth": F.lit(2)})
    silent = spark.createDataFrame([(99,), (100,), (3,), (None,)], "conv_id long")
    want = plain_trie(turns, [99, 100])
    assert set(map(tuple, prefix_trie(rows, silent).collect())) == want
    assert set(map(tuple, prefix_trie(rows, silent, stretch=2).collect())) == want
    assert prefix_trie(rows.limit(0)).count() == 0


def test_node_table_keeps_digests_apart():
    x, y = np.array([1, 1, 2, 2, 1]), np.array([1, 2, 1, 2, 1])
    table = NodeTable(x, y)
    assert sorted(set(table.slots(x, y).tolist())) == [0, 1, 2, 3]
    with pytest.raises(ValueError):
        table.slots(np.array([3]), np.array([3]))
