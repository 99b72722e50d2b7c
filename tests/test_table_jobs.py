"""Table jobs compared with their DuckDB statements on generated tables,
including the odd tables with nulls, repeated rows and repeated keys."""

import pytest

from conftest import data_dir
from helpers import assert_same
from murmur.plans import archive, comments, exports, regions

CASES = [
    (archive.missing_profile, archive.MISSING_PROFILE_SQL),
    (archive.cleaning_funnel, archive.CLEANING_FUNNEL_SQL),
    (archive.clean_archive, archive.CLEAN_ARCHIVE_SQL),
    (archive.sentiment_report, archive.SENTIMENT_REPORT_SQL),
    (archive.thread_sentiment_report, archive.THREAD_SENTIMENT_REPORT_SQL),
    (archive.daily_sentiment_counts, archive.DAILY_SENTIMENT_COUNTS_SQL),
    (archive.archive_label_counts, archive.ARCHIVE_LABEL_COUNTS_SQL),
    (archive.thread_daily_sentiment, archive.THREAD_DAILY_SENTIMENT_SQL),
    (regions.region_daily_sentiment, regions.REGION_DAILY_SENTIMENT_SQL),
    (archive.comment_length_by_label, archive.COMMENT_LENGTH_BY_LABEL_SQL),
    (regions.region_report, regions.REGION_REPORT_SQL),
    (regions.region_cleaning_funnel, regions.REGION_CLEANING_FUNNEL_SQL),
    (regions.eligible_regions, regions.ELIGIBLE_REGIONS_SQL),
    (regions.region_coverage, regions.REGION_COVERAGE_SQL),
    (regions.eligible_region_rows, regions.ELIGIBLE_REGION_ROWS_SQL),
    (regions.region_sentiment_counts, regions.REGION_SENTIMENT_COUNTS_SQL),
    (regions.region_sentiment_pivot, regions.REGION_SENTIMENT_PIVOT_SQL),
    (regions.region_stack_offsets, regions.REGION_STACK_OFFSETS_SQL),
    (regions.thread_region_report, regions.THREAD_REGION_REPORT_SQL),
    (archive.thread_turning_points, archive.THREAD_TURNING_POINTS_SQL),
    (comments.thread_label_timeline, comments.THREAD_LABEL_TIMELINE_SQL),
    (comments.count_comments, comments.COUNT_COMMENTS_SQL),
    (comments.thread_overview, comments.THREAD_OVERVIEW_SQL),
    (comments.clean_comment_text, comments.CLEAN_COMMENT_TEXT_SQL),
    (comments.neutralize_labels, comments.NEUTRALIZE_LABELS_SQL),
    (comments.label_threshold_violations, comments.LABEL_THRESHOLD_VIOLATIONS_SQL),
    (comments.label_counts, comments.LABEL_COUNTS_SQL),
    (comments.repeated_comment_texts, comments.REPEATED_COMMENT_TEXTS_SQL),
    (comments.token_counts, comments.TOKEN_COUNTS_SQL),
    (comments.comment_tokens, comments.COMMENT_TOKENS_SQL),
    (comments.top_keywords, comments.TOP_KEYWORDS_SQL),
    (comments.thread_top_keywords, comments.THREAD_TOP_KEYWORDS_SQL),
    (comments.label_top_keywords, comments.LABEL_TOP_KEYWORDS_SQL),
    (comments.comment_summary, comments.COMMENT_SUMMARY_SQL),
    (exports.export_raw_comments_csv, exports.RAW_COMMENTS_ROWS_SQL),
    (exports.export_scored_comments_csv, exports.SCORED_COMMENTS_ROWS_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    base = data_dir(tables)
    assert_same(job(spark, base), base, sql)
