"""The physical plans keep the shapes the jobs are designed for."""

import re

import pytest

from orderlake import jobs
from orderlake.model import NIGHTLY_RUN
from orderlake.operators import curate, versions
from orderlake.sources.tables import read_orders, read_updates


@pytest.fixture(scope="module")
def static_plans(spark):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", previous)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan):
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobin)", plan))


def test_curation_is_narrow_and_pushes_filters(spark, sf_tiny, static_plans):
    plan = _plan(curate.curate_orders(read_orders(spark, sf_tiny), NIGHTLY_RUN))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,0.00), IsNotNull(status)]" in plan


def test_monthly_sales_has_one_shuffle_after_a_partial_aggregate(spark, sf_tiny, static_plans):
    df = jobs.run_monthly_sales(spark, sf_tiny)
    plan = _plan(df)
    assert _shuffles(plan) == 1
    assert "partial_sum" in plan
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReadSchema: struct<order_id:bigint,order_date:date,amount:decimal\(10,2\),status:string>", scan)


def test_customer_metrics_has_one_shuffle(spark, sf_tiny, static_plans):
    assert _shuffles(_plan(jobs.run_customer_metrics(spark, sf_tiny))) == 1


def test_top_customers_per_month_limits_before_the_shuffle(spark, sf_tiny, static_plans):
    plan = _plan(jobs.run_top_customers_per_month(spark, sf_tiny))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_merge_shuffles_bronze_and_feed_once_each(spark, sf_tiny, static_plans):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = versions.merge_order_updates(read_orders(spark, sf_tiny), read_updates(spark, sf_tiny))
        assert _shuffles(_plan(merged)) == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name",
    [
        "gold_orders",
        "quality_report",
        "customer_revenue_concentration",
        "order_status_history",
        "ingest_landing_json",
        "fulfillment_funnel_by_month",
        "bronze_column_profile",
        "duplicate_order_report",
    ],
)
def test_no_python_in_plans(spark, sf_tiny, name, static_plans):
    plan = _plan(getattr(jobs, f"run_{name}")(spark, sf_tiny))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def test_duplicate_report_and_latest_version_shuffle_once(spark, sf_tiny, static_plans):
    assert _shuffles(_plan(jobs.run_duplicate_order_report(spark, sf_tiny))) == 1
    assert _shuffles(_plan(jobs.run_latest_order_version(spark, sf_tiny))) == 1


def test_duplicate_report_keeps_no_whole_rows_in_its_aggregates(spark, sf_tiny, static_plans):
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", _plan(jobs.run_duplicate_order_report(spark, sf_tiny)))
    assert keys and all(re.fullmatch(r"order_id#\d+L", k) for k in keys)
