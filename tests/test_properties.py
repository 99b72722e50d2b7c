"""Properties: results do not depend on how the input is split, dedup is
idempotent, funnels never rise, and the regional report equals its steps
run one after another."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows_of
from murmur.operators import archive as A
from murmur.operators import payloads as PL
from murmur.operators import regions as R
from murmur.operators import replies as RP
from murmur.operators import steps as S
from murmur.operators.keywords import top_keywords
from murmur.sources.tables import read_table


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.mark.parametrize("split", ["one", "many", "by_thread_reversed"])
def test_results_survive_repartitioning(spark, odd, split):
    captures = read_table(spark, odd, "captures")
    archive = read_table(spark, odd, "scored_archive")
    scored = read_table(spark, odd, "scored_comments")

    def resplit(df):
        if split == "one":
            return df.coalesce(1)
        if split == "many":
            return df.repartition(13)
        return df.repartition(5, "thread_id").sortWithinPartitions(F.col("thread_id").desc())

    assert rows_of(RP.ingest_comments(resplit(captures))) == rows_of(RP.ingest_comments(captures))
    assert rows_of(R.region_report(resplit(archive))) == rows_of(R.region_report(archive))
    assert rows_of(top_keywords(resplit(scored), 12)) == rows_of(top_keywords(scored, 12))


def test_dedup_is_idempotent(spark, odd):
    replies = PL.valid_replies(PL.distinct_pages(read_table(spark, odd, "captures")))
    once = RP.first_occurrences(replies)
    twice = RP.first_occurrences(once)
    assert rows_of(twice.select(*once.columns)) == rows_of(once)
    assert once.count() == once.select("thread_id", "rpid").distinct().count()


def test_funnels_never_rise(spark, odd):
    archive = read_table(spark, odd, "scored_archive")
    for funnel in (A.cleaning_funnel(archive), A.region_cleaning_funnel(archive, "未知")):
        counts = [r.n for r in funnel.orderBy("step").collect()]
        assert counts == sorted(counts, reverse=True) and counts[0] == archive.count()


def test_region_report_equals_its_steps(spark, odd):
    archive = read_table(spark, odd, "scored_archive")
    clean = R.region_clean_rows(archive)
    eligible = S.join_eligible_regions(clean, 50)
    assert rows_of(R.eligible_regions(clean, 50)) == rows_of(
        eligible.select("ip_location", "comment_total").distinct())
    stepped = R.top_regions(R.region_sentiment_pivot(eligible), 50, 15)
    assert rows_of(stepped) == rows_of(R.region_report(archive))
