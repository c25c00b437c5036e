"""The corpus operators as jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.llm import (
    exact_dedup, importance, lexical_search, licenses, mixing, packing, page_text, pseudo_likelihood, simhash,
    token_archive, toxicity, vector_dedup, warc,
)
from carecost.session import new_work_path

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity and verdict for every document, by a model fitted on the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.grade_documents(docs, toxicity.fit_severity(docs, _table(spark, data_dir, "labels")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"), licenses.notices(spark))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.find_copies(_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding, its links at cosine 0.9 or more and its component."""
    return vector_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages")
    return page_text.extract_text(pages, page_text.fit_weights(pages))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page and lists the captures found in the archives."""
    path = new_work_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    captures = warc.read_captures(spark, path, with_payload=False)
    page_of = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+):", 1).try_cast("long")
    return captures.select(
        F.col("metadata.page").try_cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), page_of("response.refers_to").alias("refers_to"),
    )


def corpus_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    docs = _table(spark, data_dir, "documents")
    return pseudo_likelihood.score_documents(docs, *pseudo_likelihood.fit(docs))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mixture of all sources takes from every document."""
    return mixing.mixture(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in packed training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path())


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the rank of those drawn by it."""
    return importance.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def archived_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to an archive and lists the documents found in it."""
    path = new_work_path(spark, "tokens")
    token_archive.write_archive(_table(spark, data_dir, "documents"), tokenizer_path(), path)
    return token_archive.read_documents(spark, path, with_tokens=False).drop("tokens")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return lexical_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
