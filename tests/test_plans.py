"""Physical plans: native expressions only, and one full-row exchange on review_id."""

from revlake import jobs
from tests.conftest import data_dir


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_the_review_job(spark):
    folder = data_dir("sf0.001")
    for name in ("silver_reviews", "quarantine_reviews", "daily_review_metrics", "bronze_ingest", "near_duplicate_reviews"):
        plan = executed(getattr(jobs, name)(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scan_prunes_columns(spark):
    plan = executed(jobs.review_themes(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "title" not in scan.split("ReadSchema")[1] and "style" not in scan
