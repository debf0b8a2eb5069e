"""The corpus operators against brute-force versions, round trips and held-out labels, on
small rows made up here: with nulls, empty texts, repeated rows and clashing column names."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallybook.llm import (bpe, decontaminate, fingerprints, ngram_join, passage_dedup, quality, queries,
                           secret_scan, sharding, toxicity, url_filter)
from tallybook.llm.components import connected_components

VOCABULARY = ["ash", "birch", "cedar", "elm", "fir", "hazel", "ivy", "lime", "maple", "oak", "pine", "rowan",
              "Sorrel", "thyme,", "willow.", "yew"]


def sentence(seed: int, n: int) -> str:
    picks = random.Random(seed)
    return " ".join(f"{picks.choice(VOCABULARY)}{picks.randrange(50)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: odd ones, exact and near copies, and a shared passage."""
    base, passage = sentence(1, 120).split(), sentence(2, 60)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (0, 40, 119)]
    rows = [None, "", "  \n ", "one", "ONE", "two words", *near, near[0], " ".join(base),
            f"{sentence(3, 90)} {passage} {sentence(4, 80)}", f"{sentence(5, 70)} {passage} {sentence(6, 75)}",
            "a " * 3000, "é" * 500, *[sentence(s, 30 + s) for s in range(7, 30)]]
    return list(enumerate(rows, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # "score", "items" and "component" clash with columns that the operators add.
    return spark.createDataFrame([(i, t, "x", None, 7) for i, t in texts],
                                 "doc_id long, text string, score string, items string, component int")


def test_tokens_match_the_tokenizer_library(spark, docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    library, file = Tokenizer.from_file(path), bpe.read_tokenizer(path)
    odd = [(100, "It's <|endoftext|>a\x1cb\u3000ΑΣ Ǆ e\u0301!!!?"), (101, "aaaaa ababab <|startoftext|><|endoftext|>")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    coded = {r.doc_id: r for r in bpe.decode(bpe.encode(rows, file), file).collect()}
    for i, text in [*texts, *odd]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert coded[i].token_ids == ids
        assert coded[i].decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize(("least", "size", "letters"), [
    (3, 40, "abcdeéaaalst"), (512, 300_000, "abcdefghijklmnopqrstuvwxyz"), (512, 300_000, "acgt"), (512, 300_000, "a")])
def test_long_words_match_the_tokenizer_library(monkeypatch, least, size, letters):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    library, own = Tokenizer.from_file(path), bpe.load_tokenizer(bpe.read_tokenizer(path))
    monkeypatch.setattr(bpe, "LONG_WORD", least)
    picks = random.Random(size)
    texts = ["".join(picks.choices(letters, k=size)) for _ in range(300 if size < 1000 else 1)]
    begun = time.process_time()
    ids, count = own.encode_chunks(pa.array(texts))
    assert time.process_time() - begun < 30
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.tolist() == [i for found in expected for i in found] and count.tolist() == list(map(len, expected))


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_similar_groups_match_all_pairs(docs, texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts}
    lowest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = {r.doc_id: (r.n_ngrams, r.component) for r in ngram_join.similar_groups(docs, size, percent).collect()}
    assert found == {i: (len(sets[i]), lowest[i]) for i in sets}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 160)] + [(5, 5), (None, 3), (10, 11)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 10 for k in range(11, 41)} | {k: 100 for k in range(101, 160)}


@pytest.mark.parametrize("at_once", [decontaminate.PHRASES_AT_ONCE, 7])
def test_benchmark_text_matches_a_plain_search(spark, docs, texts, monkeypatch, at_once):
    monkeypatch.setattr(decontaminate, "PHRASES_AT_ONCE", at_once)

    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    whole = dict(texts)
    items = [(1, sentence(2, 60)), (2, "TWO words"), (3, None), (4, ""), (5, whole[12][200:420]), (None, "one")]
    phrases = {tuple(words(t)[k:k + 13]): str(i) for i, t in items if i and words(t)
               for k in range(max(1, len(words(t)) - 12))}
    found = decontaminate.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        own, hit, ids = words(whole[row.doc_id]), set(), set()
        for phrase, item in phrases.items():
            for k in range(len(own) - len(phrase) + 1):
                if tuple(own[k:k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
        ids = {str(i) for i, t in items if i and words(t) and any(
            tuple(words(t)[k:k + 13]) == tuple(own[j:j + len(words(t)[k:k + 13])])
            for k in range(max(1, len(words(t)) - 12)) for j in range(len(own)))}
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(ids))
        inside = [w for s in row.spans for w in words(whole[row.doc_id].encode()[s.begin:s.end].decode())]
        assert len(inside) == len(hit)


def test_repeated_passage_is_removed_once(docs, texts):
    whole, passage = dict(texts), sentence(2, 60)
    kept = {r.doc_id: r for r in passage_dedup.remove_repeats(docs).collect()}
    assert kept[12].n_removed == 0 and kept[12].text == whole[12] and passage in kept[12].text
    assert 30 <= kept[13].n_removed <= 60
    assert sentence(5, 70) in kept[13].text and sentence(6, 75) in kept[13].text
    assert kept[10].n_removed > 100  # a copy of document 7
    untouched = [1, 2, 3, 4, 5, 6, *range(16, 39)]
    assert all(kept[i].n_removed == 0 and kept[i].text == whole[i] for i in untouched)


def test_repeated_passage_is_removed_to_its_end(spark):
    passage = " ".join(f"{sentence(60 + n, n_words)}." for n, n_words in enumerate((8, 8, 8, 6, 2)))
    rows = [(i, f"{sentence(70 + i, 9)}. {passage} {sentence(80 + i, 9)}.") for i in range(3)]
    kept = passage_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in kept} == {0: 0, 1: 32, 2: 32}


def test_fingerprints_locate_edits():
    text = "\n".join(sentence(s, 20) for s in range(40))
    lines = text.split("\n")
    lines[17] = "something else"
    a, b = fingerprints.merkle_tree(text), fingerprints.merkle_tree("\n".join(lines))
    assert a == fingerprints.merkle_tree(text) and a[:32] != b[:32]
    assert fingerprints.changed_paragraphs(b, a) == [17]
    assert 0.9 < fingerprints.tree_likeness(a, b) < 1 == fingerprints.tree_likeness(a, a)
    assert fingerprints.merkle_tree(None) == fingerprints.merkle_tree("")
    assert fingerprints.tree_likeness(a, fingerprints.merkle_tree("")) == 0


def test_shards_are_minimal_and_complete(docs, texts):
    picks = random.Random(3)
    for _ in range(30):
        sizes = [picks.randrange(1, 40) for _ in range(picks.randrange(1, 9))]
        n = picks.randrange(1, 5)
        ends = [0, *sharding.contiguous_cuts(sizes, n), len(sizes)]
        largest = max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:]))
        best = [0] + [10**9] * len(sizes)
        for _ in range(n):
            best = [min(max(best[a], sum(sizes[a:b])) for a in range(b + 1)) for b in range(len(sizes) + 1)]
        assert ends == sorted(ends) and largest == best[-1]
    rows = sharding.assign_shards(docs, 3).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.doc_id for r in rows} == {i for i, _ in texts}
    shard_of = {r.doc_id: r.shard for r in rows}
    assert shard_of[7] == shard_of[10]


def test_url_rules_and_model(spark):
    urls = ([(i, f"https://a.good.org/news/{i}") for i in range(200)]
            + [(i, f"http://b.bad.com/win-cash/{i}") for i in range(200, 400)]
            + [(400, None), (401, ""), (402, "no scheme"), (403, "HTTP://Good.ORG?x=/news/"),
               (404, "https://other.net/news/7"), (405, "https://other.net/win-cash/7"), (406, "x://notgood.org/a")])
    pages = spark.createDataFrame(urls, "page_id long, url string")
    rules = [url_filter.Rule("good.org", "/", "allow"), url_filter.Rule("good.org", "/news/1", "block"),
             url_filter.Rule("bad.com", "/", "block")]
    labelled = url_filter.apply_rules(pages, rules[::2]).filter("rule is not null")
    model = url_filter.fit_url_model(labelled.withColumn("accept", F.col("verdict") == "allow"))
    found = {r.page_id: r for r in url_filter.filter_urls(pages, rules, model).collect()}
    assert (found[1].rule, found[1].verdict) == ("good.org/news/1", "block")
    assert (found[2].rule, found[2].verdict) == ("good.org/", "allow")
    assert (found[403].host, found[403].path, found[403].rule) == ("good.org", "", None)
    assert (found[400].host, found[402].path, found[406].rule) == ("", "", None)
    assert (found[404].verdict, found[405].verdict) == ("allow", "block")


def test_secrets_are_told_from_addresses(spark):
    # Keys and addresses made up for the test.
    hexes = ["".join(random.Random(s).choices("0123456789abcdef", k=40)) for s in range(60)]
    rows = [(i, f'see token = "{h}" here') for i, h in enumerate(hexes[:50])]
    rows += [(i, f"write to anna.{i}@mail{i}.example-company.com today") for i in range(50, 100)]
    rows += [(100, f"plain {hexes[55]} text"), (101, None), (102, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = secret_scan.fit_secret_filter(secret_scan.label_by_form(secret_scan.find_candidates(docs)))
    found = {r.doc_id: r for r in secret_scan.scan_secrets(docs, model).collect()}
    assert all(found[i].redacted == 'see token = "<secret>" here' for i in range(50))
    assert all(found[i].redacted == found[i].text and found[i].n_candidates for i in range(50, 100))
    assert found[100].redacted == "plain <secret> text"
    assert found[101].redacted is None and found[102].secrets == []


def redacted(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = secret_scan.fit_secret_filter(secret_scan.label_by_form(secret_scan.find_candidates(docs)))
    return [r.redacted for r in secret_scan.scan_secrets(docs, model).orderBy("doc_id").collect()]


def test_secrets_are_found_without_clear_cases(spark):
    # Texts and the key made up for the test.
    clean = ["in /usr/share/fonts/truetype2/dejavu/sans.ttf", "the file ubuntu-22.04.3-desktop-amd64.iso"]
    addresses = [f"write to anna.{i}@mail{i}.example-company.com today" for i in range(20)]
    key = "API_KEY=9f86d081884c7d659a2feaa0c55ad015"
    assert redacted(spark, clean) == clean
    assert redacted(spark, [*addresses, key]) == [*addresses, "API_KEY=<secret>"]
    assert redacted(spark, [*clean, key]) == [*clean, "API_KEY=<secret>"]


def test_assigned_secrets_of_any_form_are_found(spark):
    # Passwords and keys made up for the test.
    secrets = ['password = "{}"', "hunter2-Blue"], ["PASSWORD={}", "Tr0ub4dor&3!x"], ['"pwd": "{}"', "p@ss!w0rd#1"], [
        "api_key = '{}'", "AbCdEfGhIjKlMnOpQrStUvWx"], ["https://a.org/?token={}&page=5", "a8f7c6d5e4b3"]
    harmless = ["password = None", "token = get_token(user)", "password: required", 'author = "John Smith"',
                "The secret: be patient and kind", "password = ${DB_PASSWORD}", "token =", 'secret: "']
    assert redacted(spark, [form.format(value) for form, value in secrets] + harmless) == [
        form.format("<secret>") for form, _ in secrets] + harmless


@pytest.mark.parametrize(("query", "label", "least"), [
    (queries.toxicity_scores, "toxic", 0.95), (queries.quality_scores, "quality", 0.95)])
def test_classifiers_on_held_out_labels(spark, data_root, query, label, least):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = query(spark, tables).filter("held_out").join(labels, "doc_id").select("predicted", label).toPandas()
    assert len(rows) > 500 and np.mean(rows["predicted"] == rows[label]) >= least


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    file = queries.tokenizer_text()
    results = [
        bpe.decode(bpe.encode(none, file), file), ngram_join.similar_groups(none), passage_dedup.remove_repeats(none),
        sharding.assign_shards(none), decontaminate.find_benchmark_text(none, items),
        quality.score_quality(none, quality.fit_quality(none, labels)),
        toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)),
        secret_scan.scan_secrets(none, secret_scan.fit_secret_filter(
            secret_scan.label_by_form(secret_scan.find_candidates(none))))]
    assert [df.count() for df in results] == [0] * len(results)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).select("score").distinct().collect()
    assert len(scored) == 1
