"""The columns that the corpus queries derive, against plain Python on small tables made up here."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest
import tokenizers

from tallybook.llm import queries

TEXTS = [None, "", "Ash birch cedar", "ash  BIRCH\ncedar 7", "Ünï ço de — 中文", "x" * 300, "ash birch cedar elm fir " * 40, "Ash birch cedar"]
ITEMS = [("10", "ash birch cedar elm fir ash birch cedar elm fir ash birch cedar elm"), ("9", "BIRCH cedar"), ("7", None), ("8", "unseen words")]
URLS = [None, "", "no scheme", "https://A.example.ORG/es/x?q=1", "http://example.org/en/12", "https://b.com/fr/1#top",
        "http://b.com/de", "ftp://notexample.org/es/", "https://b.net/page/3", "http://com/fr/"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = {"documents": ([(i, t, "en", "web", 0) for i, t in enumerate(TEXTS)],
                          "doc_id long, text string, lang string, source string, n_chars long"),
            "benchmark": (ITEMS, "item_id string, text string"),
            "pages": ([(i, u, None) for i, u in enumerate(URLS)], "page_id long, url string, html string")}
    for name, (values, schema) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{folder}/empty/{name}.parquet")
    return folder


def test_token_digests(spark, tables):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    found = {r.doc_id: tuple(r)[1:] for r in queries.token_round_trip(spark, tables).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids, skip_special_tokens=False)))


def test_benchmark_digests(spark, tables):
    found = {r.doc_id: r for r in queries.benchmark_overlap(spark, tables).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        items = sorted(item for item, t in ITEMS if t and f" {t.lower()} " in f" {' '.join(words)} ")
        assert found[i].n_items == len(items) and found[i].items_sha256 == sha256(",".join(items))
        assert found[i].contaminated == (found[i].n_hit > 0 and 20 * found[i].n_hit >= len(words))


def test_shard_sizes_and_checksums(spark, tables):
    for r in queries.balanced_shards(spark, tables).collect():
        data = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.law) == (len(data) + 1, "bytes") and 0 <= r.shard < 8
        assert r.text_crc32 == (None if TEXTS[r.doc_id] is None else zlib.crc32(data)) or (
            TEXTS[r.doc_id] is None and r.text_crc32 == 0)


def test_url_parts_and_rules(spark, tables):
    for r in queries.judged_urls(spark, tables).collect():
        after = (URLS[r.page_id] or "").partition("://")
        host = re.split("[/?#]", after[2])[0] if after[1] else ""
        path = re.split("[?#]", after[2][len(host):])[0] if after[1] else ""
        host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
        fits = [rule for rule in queries.URL_RULES
                if (host == rule.host or host.endswith("." + rule.host)) and path.startswith(rule.path)]
        best = max(fits, key=lambda rule: len(rule.host + rule.path), default=None)
        assert (r.host, r.path, r.rule) == (host, path, best and best.host + best.path)
        assert r.verdict == best.verdict if best else r.verdict in ("allow", "block")


@pytest.mark.parametrize("query", [queries.token_round_trip, queries.benchmark_overlap, queries.balanced_shards, queries.judged_urls,
                                   queries.near_duplicates, queries.aligned_tokens, queries.stored_tokens])
def test_queries_on_empty_tables(spark, tables, query):
    assert query(spark, f"{tables}/empty").count() == 0
