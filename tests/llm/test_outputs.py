"""Token files, archives, URL verdicts, secrets, mixes, scores and neighbours."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkprep.llm.common import pick
from linkprep.llm.mixing import mixed_documents
from linkprep.llm.nearest_vectors import nearest_vectors
from linkprep.llm.quality import fit_quality, quality_score
from linkprep.llm.queries import URL_RULES, tokenizer_json, url_verdicts
from linkprep.llm.secrets import find_secrets
from linkprep.llm.token_files import Shard, WordEncoder, encoded_documents, write_token_files
from linkprep.llm.url_filter import judge_urls, junk_pages
from linkprep.llm.warc import archived_pages, read_records, record


def test_token_files_hold_the_ids_of_whole_texts(docs, texts, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json())
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for i, text in texts}
    starts = dict(zip(ids, np.cumsum([0, *map(len, ids.values())]).tolist()))
    found = {row.doc_id: tuple(row)[1:] for row in encoded_documents(docs, tokenizer_json()).collect()}
    assert found == {i: (starts[i], len(each), zlib.crc32(np.array(each, "<u4").tobytes())) for i, each in ids.items()}
    shards = [Shard(row.path) for row in write_token_files(docs, scratch, tokenizer_json(), 1).collect()]
    for i, each in ids.items():
        assert [got.tolist() for shard in shards if (got := shard.get(i)) is not None] == [each]
    assert all(shard.get(99) is None for shard in shards)


def test_words_are_encoded_like_whole_texts():
    from tokenizers import Tokenizer

    texts = ["It is. Is it?", "DIYARBAKI\u0130? \u0130, \u0130\u0130x", "e\u0301! \u00c9!?", "it's 12,5 $x% a\u00a0b", "\n\t x\r\ny", "stra\u00dfe. STRA\u1e9eE."]
    tokenizer, encoder = Tokenizer.from_str(tokenizer_json()), WordEncoder(tokenizer_json(), 1)
    found = [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.encode(texts)]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts]


def test_marks_of_normalized_letters_join_closing_marks():
    from tokenizers import Tokenizer

    texts = ["\u0958! a\u0958.", "\ufb2a? \ufb4b,", None, "\u05d0. \u0915!", ""]
    tokenizer, encoder = Tokenizer.from_str(tokenizer_json()), WordEncoder(tokenizer_json(), 1)
    found = [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.encode(texts)]
    assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for text in texts]


def test_frequent_words_stay_known_when_the_cache_is_full(monkeypatch):
    monkeypatch.setattr("linkprep.llm.token_files.CACHED_PIECES", 4)
    encoder, learned = WordEncoder(tokenizer_json(), 1), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: (learned.append(sorted(pieces)), learn(pieces)))
    first, second, third = (encoder.encode([text])[0] for text in ("the sun rose", "The moon rose", "the moon, rose"))
    assert learned == [["", "rose", "sun", "the"], ["moon"], [","]]
    assert first != second != third
    assert second == WordEncoder(tokenizer_json(), 1).encode(["the moon rose"])[0]


def test_archives_round_trip(spark):
    pages = [(1, "http://a/é", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://b", None), (4, "http://c", ""), (-5, "http://d", "y" * 2_000_000)]
    rows = {row.page_id: row for row in archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: (row.record_type, row.refers_to, row.payload_bytes) for i, row in rows.items()} == {
        1: ("revisit", 2, 8), 2: ("response", None, 8), 3: ("revisit", 4, 0), 4: ("response", None, 0), -5: ("response", None, 2_000_000)}


def test_damaged_archives_are_refused():
    whole = record(1, "http://a", b"payload", None, "2024-01-01T00:00:00Z")
    assert [payload for _, _, payload in read_records(io.BytesIO(whole * 2))] == [b"payload"] * 2
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(whole[:-20])))


def test_url_rules_and_list(spark):
    urls = ["http://www.Example.com/en/1", "http://b.example.com/en/1", "http://x.net/de/1?utm_source=a#t", "https://x.net/de/2", "ftp//none", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://www.x.net/de/1/",), (None,)], "url string")
    found = {row.page_id: (row.host, row.rule, row.verdict) for row in judge_urls(pages, listed, URL_RULES).collect()}
    assert found == {
        0: ("www.example.com", "www.example.com/en/", "allow"),
        1: ("b.example.com", "example.com/en/", "block"),
        2: ("x.net", None, "block"),
        3: ("x.net", None, "allow"),
        4: ("", None, "allow"),
        5: ("", None, "allow"),
    }


def test_junk_pages_are_listed(spark):
    # All pages are made up for the test.
    prose = "<p>The river was high, and no boat (they say) crossed it; 12,000 people waited.</p>"
    pages = {
        "fine": f"<html><script>$$$ = '%%%'; </script><!-- ### --><body>{prose}</body></html>",
        "letters by name": "<p>" + "&eacute;t&eacute; " * 3 + "</p>" + prose,
        "pictures": "<img src='a.png'>",
        "marks": "<p>The%%% river*** was### high,&amp;&amp;&amp; and$$$ no%%% boat</p>",
        "one word": "<p>" + "Öl " * 5000 + "</p>",
        "blank": " ",
        "none": None,
    }
    found = junk_pages(spark.createDataFrame(list(pages.items()), "url string, html string")).collect()
    assert {row.url for row in found} == {"marks", "one word", "blank", "none"}


def test_the_list_blocks_pages_without_a_rule(spark, data_root):
    by_list = url_verdicts(spark, os.path.join(data_root, "sf0.01")).filter("rule IS NULL")
    assert 0 < by_list.filter("verdict = 'block'").count() < 0.2 * by_list.count()


def test_secrets_and_their_owners(spark):
    # All credentials are made up for the test.
    copied, own = "AKIA" + "EXAMPLE" * 3, "q7Wz" * 6
    rows = [(i, f"é key {copied}", "en", f"s{i}") for i in range(4)] + [(9, f"secret=token:abcdefg {own}", "en", "s9"), (10, 'API_KEY: "abc123xyz"', None, None), (11, None, "en", "s1")]
    found = {row.doc_id: row for row in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert found[0].base_spans == f"access:6:{6 + len(copied)}" and (found[0].n_copied, found[0].n_live) == (1, 0)
    assert found[9].base_spans == "" and found[9].spans == f"mixed:21:{21 + len(own)}"
    assert found[10].base_spans == "assign:0:19" and found[11].spans == ""


def test_an_example_in_many_repositories_of_one_owner_is_copied(spark):
    # All credentials are made up for the test.
    example, own = "AKIA" + "EXAMPLE" * 3, "AKIA" + "PRIVATE" * 3
    rows = [(i, f"{example} {own}" if i < 2 else example, f"r{i}", "s1") for i in range(5)]
    found = {row.doc_id: row for row in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert (found[0].n_copied, found[0].n_live, found[0].owners, found[0].repositories) == (1, 1, "1,1", "5,2")
    assert (found[4].n_copied, found[4].n_live) == (1, 0)


def test_shortages_go_to_siblings_first(spark):
    rows = [(i, "x" * 396, lang, source) for i, (lang, source) in enumerate([("en", "a")] * 10 + [("en", "b")] * 90 + [("de", "c")] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mix = mixed_documents(docs, part=0.5, epochs=1, weights={})
    taken = {row.source: row.tokens for row in mix.groupBy("source").agg(F.sum("tokens_taken").alias("tokens")).collect()}
    assert taken == {"a": 1000, "b": 4000, "c": 5000}  # a is short, so b and not c makes up for it
    assert mix.filter("times != 1").count() == 0
    twice = mixed_documents(docs, part=1.5, epochs=2, weights={})
    assert twice.agg(F.sum("tokens_taken")).first()[0] == 30_000


def test_quality_separates_held_out_texts(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, labels.filter(~held))
    scored = docs.select("doc_id", quality_score(docs, model).alias("score")).join(labels.filter(held).dropna(), "doc_id")
    assert scored.filter((F.col("score") >= 0.3).cast("int") != F.col("quality")).count() <= 0.05 * scored.count()


def test_nearest_vectors_reach_the_recall(spark):
    points = np.random.default_rng(1).standard_normal((400, 16))
    points[100:130] = points[0]
    rows = [(i, each.tolist()) for i, each in enumerate(points)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, count=10).collect()
    hits = 0
    for i in range(0, 400, 20):
        products = points @ points[i]
        best = sorted((j for j in range(400) if j != i), key=lambda j: (-round(products[j], 9), j))[:10]
        own = sorted((row for row in found if row.query_id == i), key=lambda row: row["rank"])
        assert [row["rank"] for row in own] == list(range(1, 11))
        hits += len({row.vec_id for row in own} & set(best))
    assert hits >= 0.9 * 200


def test_empty_tables(spark, no_docs):
    assert encoded_documents(no_docs, tokenizer_json()).count() == mixed_documents(no_docs).count() == find_secrets(no_docs).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archived_pages(pages).count() == judge_urls(pages, pages, {}).count() == 0
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.col("vec_id") > 0).count() == 0


def test_columns_are_found_by_exact_name(docs):
    assert pick(docs, a="text", b="TEXT").filter("a = 'one two'").first().b == "y"
