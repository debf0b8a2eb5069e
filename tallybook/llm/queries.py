"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)``, reads whole tables and returns a row per
document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import (bpe, decontaminate, ngram_join, passage_dedup, quality, secret_scan, sharding,
                           token_alignment, token_files, toxicity, url_filter)
from tallybook.session import job_dir
from tallybook.tables import load_table

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Sites and sections that are always taken or never.
URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]

# The id that ends each document in token files.
END_ID = 2

# The score from which on a text counts as being of the kind that a classifier looks for.
LIKELY = 0.3


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file at ``path``, or else the one in the folder ``TOKENIZER_DIR``."""
    return bpe.read_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def alignment_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level tokenizer and the piece model in ``folder``, or else in ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, PIECE_MODEL_FILE), "rb") as file:
        return bpe.read_tokenizer(os.path.join(folder, BYTE_TOKENIZER_FILE)), file.read()


def fold(id_col: str, folds: int) -> Column:
    """A fold from 0 to ``folds`` - 1 that depends on nothing but the id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again: ``(doc_id, n_tokens, ids_sha256,
    decoded_sha256)``, with digests of the ids, joined by spaces, and of the decoded text."""
    file = tokenizer_text(tokenizer)
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, file).drop("text"), file)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 on four-word shingles:
    ``(doc_id, n_shingles, component_id)``."""
    groups = ngram_join.similar_groups(load_table(spark, tables_dir, "documents"), size=4, percent=85)
    return groups.select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("component").alias("component_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four folds of the labels:
    ``(doc_id, held_out, score, predicted)``."""
    docs, labels = (load_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = fold("doc_id", 5) == 0
    model = quality.fit_quality(docs, labels.filter(~held_out))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page's URL, by the rules above or, where none fits, by a language
    model of the URLs that they allow and block: ``(page_id, host, path, rule, verdict,
    difference)``."""
    pages = load_table(spark, tables_dir, "pages").select("page_id", "url")
    ruled = url_filter.apply_rules(pages, URL_RULES).filter("rule is not null")
    model = url_filter.fit_url_model(ruled.withColumn("accept", F.col("verdict") == "allow"))
    return url_filter.filter_urls(pages, URL_RULES, model).select(
        "page_id", "host", "path", "rule", "verdict", "difference")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document shares with the benchmark items, in runs of 13 words: ``(doc_id,
    n_words, n_hit, n_items, items_sha256, contaminated, spans)``."""
    docs, items = (load_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontaminate.find_benchmark_text(docs.select("doc_id", "text"), items, size=13)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"), "spans")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that occurred before: ``(doc_id, n_removed,
    removed, text)``."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return passage_dedup.remove_repeats(docs).select("doc_id", "n_removed", "removed", "text")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, told from look-alikes by a forest that learns from the
    corpus's clear cases: ``(doc_id, n_candidates, n_secrets, secrets, redacted)``."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = secret_scan.fit_secret_filter(secret_scan.label_by_form(secret_scan.find_candidates(docs)))
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id", "n_candidates", F.size("secrets").cast("long").alias("n_secrets"), "secrets", "redacted")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three folds of the labels: ``(doc_id,
    held_out, score, predicted)``."""
    docs, labels = (load_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = fold("doc_id", 4) == 2
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes: ``(doc_id, size, text_crc32, law,
    shard, slot, grown_shard)``.  Another shard would move documents between all shards, so
    ``grown_shard`` is null."""
    shards = sharding.assign_shards(load_table(spark, tables_dir, "documents"), n_shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document: ``(doc_id, n_a, n_b,
    n_groups, n_links, n_best, count_sum, groups_sha256)``."""
    docs = load_table(spark, tables_dir, "documents")
    return token_alignment.align_tokens(docs, *alignment_tokenizers(tokenizers))


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compressed files in the new folder ``out_dir``
    and read them back: ``(doc_id, start, n_tokens, ids_crc32)``."""
    out_dir = out_dir or job_dir(spark, "token_files")
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = tokenizer_text(tokenizer)
    packed = token_files.packed_type(text, END_ID)
    token_files.write_token_files(token_files.token_ids(docs, text, END_ID, packed=packed), out_dir, packed=packed)
    return token_files.read_token_files(spark, out_dir, summary=True)
