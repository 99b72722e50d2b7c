"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before kept. All but the last return
the columns of ``documents``; the last returns the token ids of every text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.llm import bpe, decontamination, jobs, near_duplicates, repeated_passages
from murmur.plans.store import persist


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return jobs.keep_good_quality(spark, docs, sf_dir)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    return near_duplicates.remove_duplicates(docs, near_duplicates.near_duplicates(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds too."""
    return repeated_passages.remove_repeats(docs, repeated_passages.repeated_passages(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return decontamination.remove_leaks(docs, leaks)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with digests that prove the round trip."""
    return bpe.encode_texts(docs, bpe.read_tokenizer()).drop("text")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = persist(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
