import pytest

from orderlake import jobs
from orderlake.operators import profiling, quality, timeseries
from tests.oracle import assert_matches_sql

CASES = [
    (timeseries, "month_over_month_growth"),
    (timeseries, "running_revenue_by_day"),
    (timeseries, "rolling_7day_revenue"),
    (timeseries, "daily_revenue_anomalies"),
    (quality, "check_negative_amounts"),
    (quality, "check_status_domain"),
    (quality, "check_totals_match"),
    (quality, "quality_report"),
    (quality, "silver_drop_reasons"),
    (quality, "gold_reconciliation_by_group"),
    (quality, "gold_month_changes"),
    (profiling, "bronze_column_profile"),
    (profiling, "status_value_audit"),
    (profiling, "duplicate_order_report"),
    (profiling, "timestamp_anomalies"),
    (profiling, "load_volume_by_batch"),
    (profiling, "processing_lag_by_status"),
    (profiling, "late_arriving_orders"),
    (profiling, "late_data_impact_by_month"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_report_matches_expected_sql(spark, sf_small, module, name):
    df = getattr(jobs, f"run_{name}")(spark, sf_small)
    assert_matches_sql(df, sf_small, getattr(module, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_report_on_odd_rows(spark, data_root, module, name):
    folder = f"{data_root}/odd"
    df = getattr(jobs, f"run_{name}")(spark, folder)
    assert_matches_sql(df, folder, getattr(module, f"{name.upper()}_SQL"))
