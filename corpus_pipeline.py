"""From raw documents to token ids: the corpus operators one after the other.

Each stage takes the documents that its predecessor kept and returns those that go on, with
the columns of the documents table; the last returns their tokens.  ``run`` writes every
stage's result as Parquet to the shared folder and reads it again, so a lost executor costs
no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import bpe, decontaminate, ngram_join, queries, secret_scan, toxicity
from tallybook.session import job_dir
from tallybook.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones among them, finds not toxic."""
    model = toxicity.fit_toxicity(docs, load_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, out_col="toxic_score")
    return scored.filter(F.col("toxic_score") < queries.LIKELY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    groups = ngram_join.similar_groups(docs, size=5, percent=80)
    others = groups.filter("component <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    found = decontaminate.find_benchmark_text(docs, load_table(spark, sf_dir, "benchmark"))
    return found.filter(~decontaminate.is_contaminated()).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    labelled = secret_scan.label_by_form(secret_scan.find_candidates(docs))
    found = secret_scan.scan_secrets(docs, secret_scan.fit_secret_filter(labelled))
    return found.withColumns({"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}).select(
        docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: ``(doc_id, lang, source, n_tokens, token_ids)``."""
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), queries.tokenizer_text())
    return coded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = load_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
