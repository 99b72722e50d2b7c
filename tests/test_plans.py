"""Physical plans: pruned scans, pushed filters, no Python outside scoring,
and no window over a whole thread of comment rows."""

from conftest import data_dir
from murmur.plans import archive, captures, comments, regions


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_report_plan(spark):
    plan = plan_of(regions.region_report(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<content:string,sentiment:string,sentiment_score:string,ip_location:string>" in plan
    assert "PushedFilters: [IsNotNull(content), IsNotNull(sentiment), IsNotNull(sentiment_score)" in plan
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "limit=15" in plan.replace(" ", "")
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_no_python_in_table_jobs(spark):
    base = data_dir("sf0.001")
    for job in (archive.sentiment_report, comments.comment_summary, comments.thread_top_keywords,
                captures.ingest_comments, captures.capture_stall):
        plan = plan_of(job(spark, base))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_capture_windows_are_blocked(spark):
    plan = plan_of(captures.capture_stall(spark, data_dir("sf0.001")))
    # Windows over pages are keyed by thread and block; only the block table
    # is ordered per thread.
    assert "_blk" in plan
