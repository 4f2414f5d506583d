import pytest

from orderlake import jobs
from orderlake.operators import versions
from tests.oracle import assert_matches_sql

NAMES = [
    "dedupe_exact_rows",
    "latest_order_version",
    "merge_order_updates",
    "current_monthly_sales",
    "current_customer_metrics",
    "order_status_history",
    "order_status_transitions",
    "fulfillment_funnel_by_month",
    "orphan_updates",
    "order_amount_revisions",
    "update_feed_quality",
    "rejected_order_changes",
]


@pytest.mark.parametrize("name", NAMES)
def test_version_jobs_match_expected_sql(spark, sf_small, name):
    df = getattr(jobs, f"run_{name}")(spark, sf_small)
    assert_matches_sql(df, sf_small, getattr(versions, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_version_jobs_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    df = getattr(jobs, f"run_{name}")(spark, folder)
    assert_matches_sql(df, folder, getattr(versions, f"{name.upper()}_SQL"))
