"""The operators applied to a folder of tables.

Each job reads ``<folder>/<table>.parquet``, runs one operator over the whole
table and returns a digest of its result for every row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import (bpe, decontamination, language, license_scan, near_duplicates, page_text, permutation_index, quality,
                        repeated_passages, token_links, toxicity, warc)
from murmur.plans.store import persist
from murmur.session import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """One document in five, by its id, stays out of training; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def _labels(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """One label for each document that may be trained on; of several the smallest counts."""
    return (_table(spark, folder, "labels").where(F.col("doc_id").isNotNull() & F.col(kind).isNotNull() & ~_held_out())
            .groupBy("doc_id").agg(F.min(kind).cast("int").alias("label")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read the archives back, and tell how each page is kept."""
    pages = warc.choose_revisits(_table(spark, folder, "pages").select("page_id", "url", "html"))
    index = warc.write_archives(pages, new_folder(spark, "warc"))
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return warc.read_archives(spark, index, payloads=False).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"), F.col("target_uri").alias("url"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector, among the vectors of its length."""
    found = []
    for vectors in permutation_index.by_length(permutation_index.valid_vectors(_table(spark, folder, "embeddings"))):
        pivots = permutation_index.choose_pivots(vectors)
        index = permutation_index.build_index(vectors, pivots)
        found.append(permutation_index.nearest(index, index.where("vec_id % 100 = 0"), len(pivots)))
    return reduce(DataFrame.union, found)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the encoded and the decoded text of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, bpe.read_tokenizer(), keep_ids=False).drop("text")


def _quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> tuple[DataFrame, quality.QuadraticDiscriminant]:
    """The written statistics of all documents and the classifier that the folder's labels give."""
    stats = persist(spark, quality.text_statistics(docs.select("doc_id", "text")).drop("text"), "text-statistics")
    return stats, quality.fit_quality(stats.join(_labels(spark, folder, "quality"), "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    stats, model = _quality_model(spark, _table(spark, folder, "documents"), folder)
    return quality.score_quality(stats, model).select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.summarize_licenses(license_scan.scan_licenses(_table(spark, folder, "documents")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    # At most MAX_LABELS rows of two numbers, which every executor can hold.
    labels = _labels(spark, folder, "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.MAX_LABELS)
    grammar = toxicity.learn_grammar(persist(spark, docs.join(F.broadcast(labels), "doc_id"), "labelled-texts"))
    return toxicity.score_toxicity(docs, grammar).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the languages that other documents are said to have."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language.learn_profiles(language.choose_texts(docs.where(~_held_out())))
    return language.identify_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def linked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its pairs are in all documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return token_links.align_tokenizers(docs, *token_links.read_tokenizers(), keep_groups=False)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on sets of four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"), size=4)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str, least: float = 0.3) -> DataFrame:
    """``docs`` without those whose quality score is below ``least``."""
    _, model = _quality_model(spark, docs, folder)
    scored = quality.score_quality(quality.text_statistics(docs, "_stats"), model, "_score", "_stats")
    return scored.where(F.col("_score") >= least).select(docs.columns)
