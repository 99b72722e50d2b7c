"""Pipeline steps one at a time give the same rows as the fused jobs."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows_of
from murmur.functions.text import DELIMITER_PATTERN, tokenize
from murmur.operators import archive as A
from murmur.operators import payloads as PL
from murmur.operators import replies as RP
from murmur.operators import steps as S
from murmur.plans import captures, comments, regions
from murmur.session import new_folder
from murmur.sources.csv import scan_comments_csv, write_comments_csv
from murmur.sources.tables import read_table, scan_captures, table_path


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_distribution_cleaning_steps(spark, odd):
    archive = read_table(spark, odd, "scored_archive")
    stepped = (archive
               .transform(S.drop_missing, ["content", "sentiment", "sentiment_score", "create_time"])
               .transform(S.cast_score).transform(S.filter_numeric_scores)
               .transform(S.filter_score_range).transform(S.filter_valid_labels)
               .transform(S.comment_length).transform(S.comment_date))
    fused = A.clean_archive(archive)
    assert rows_of(stepped.select(*fused.columns)) == rows_of(fused)


def test_regional_cleaning_steps(spark, odd):
    archive = read_table(spark, odd, "scored_archive")
    stepped = (archive
               .transform(S.drop_missing, ["content", "sentiment", "sentiment_score", "ip_location"])
               .transform(S.cast_score).transform(S.filter_score_range)
               .transform(S.filter_valid_labels).transform(S.filter_known_regions)
               .transform(S.join_eligible_regions))
    fused = regions.eligible_region_rows(spark, odd)
    assert rows_of(stepped.select(*fused.columns)) == rows_of(fused)


def test_capture_steps(spark, odd):
    pages = PL.decode_pages(scan_captures(spark, table_path(odd, "captures"))).dropDuplicates(PL.PAGE_KEYS)
    replies = (pages.transform(S.filter_ok_payloads).transform(S.explode_replies)
               .transform(S.project_replies).transform(S.filter_valid_ids))
    numbered = S.number_comments(RP.first_occurrences(replies.withColumn("pos", F.col("pos").cast("int"))))
    assert (rows_of(numbered.select("thread_id", "num", "rpid", "content"))
            == rows_of(captures.ingest_comments(spark, odd)))


def test_counts_timeline_and_tokens(spark, odd):
    raw = read_table(spark, odd, "raw_comments")
    by_thread = S.count_records(raw, ["thread_id"])
    total = S.count_records(raw).select(F.lit(None).cast("string").alias("thread_id"), "n")
    assert rows_of(by_thread.unionByName(total)) == rows_of(comments.count_comments(spark, odd))

    for n in (0, 5, 6, 40):
        got = S.position_timeline(spark.range(n)).orderBy("segment").collect()
        assert [(r.segment, r.n) for r in got] == [(i + 1, max(1, n // 6)) for i in range(min(6, n))]

    scored = read_table(spark, odd, "scored_comments")
    split = scored.select(F.split(F.coalesce("content", F.lit("")), DELIMITER_PATTERN).alias("tokens"))
    assert (rows_of(split.transform(S.filter_short_tokens))
            == rows_of(scored.select(tokenize(F.col("content")).alias("tokens"))))


def test_map_fields_and_csv_round_trip(spark, odd):
    raw = read_table(spark, odd, "raw_comments")
    renamed = S.map_fields(raw.withColumnRenamed("content", "text"), {"content": "text", "num": "num"})
    assert renamed.columns == raw.columns
    path = new_folder(spark, "comments_csv")
    write_comments_csv(raw, path)
    assert rows_of(scan_comments_csv(spark, path)) == rows_of(raw)
