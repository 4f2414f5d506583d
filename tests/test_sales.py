import pytest

from orderlake import jobs
from orderlake.operators import sales
from tests.oracle import assert_matches_sql

CASES = [
    ("monthly_sales", sales.MONTHLY_SALES_SQL),
    ("gold_orders", sales.GOLD_ORDERS_SQL),
    ("daily_sales_by_status", sales.DAILY_SALES_BY_STATUS_SQL),
    ("quarterly_sales", sales.QUARTERLY_SALES_SQL),
    ("sales_rollup", sales.SALES_ROLLUP_SQL),
    ("status_month_pivot", sales.STATUS_MONTH_PIVOT_SQL),
    ("status_mix_by_month", sales.STATUS_MIX_BY_MONTH_SQL),
    ("cancellation_rate_by_month", sales.CANCELLATION_RATE_BY_MONTH_SQL),
    ("high_value_share_by_month", sales.HIGH_VALUE_SHARE_BY_MONTH_SQL),
    ("order_amount_histogram", sales.ORDER_AMOUNT_HISTOGRAM_SQL),
    ("weekday_hour_profile", sales.WEEKDAY_HOUR_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_sales_matches_expected_sql(spark, sf_small, name, sql):
    df = getattr(jobs, f"run_{name}")(spark, sf_small)
    assert_matches_sql(df, sf_small, sql)


@pytest.mark.parametrize("name,sql", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_sales_on_odd_rows(spark, data_root, name, sql):
    folder = f"{data_root}/odd"
    assert_matches_sql(getattr(jobs, f"run_{name}")(spark, folder), folder, sql)
