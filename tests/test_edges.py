"""Curation, aggregates and checks on a small hand-built table of edge cases.

The rows are made up for this test: both thresholds, a leap day, a future
date, zero, negative and null amounts, a null and a wrongly cased status, a
null date, a null order id and a repeated order id with a null customer.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.model import BRONZE_SCHEMA, RunContext
from orderlake.operators import quality, sales
from orderlake.operators.curate import curate_orders

CTX = RunContext.at("2024-03-31 02:00:00")
T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)

EDGE_ROWS = [
    (1, 1, "2024-03-31", "100.00", "completed"),
    (2, 1, "2024-03-01", "500.00", "completed"),
    (3, 1, "2024-02-29", "500.01", "completed"),
    (4, 2, "2023-12-31", "0.01", "cancelled"),
    (5, 2, "2024-04-01", "20.00", "pending"),
    (6, 3, "2024-03-15", "0.00", "pending"),
    (7, 3, "2024-03-15", "-5.00", "pending"),
    (8, 3, "2024-03-15", None, "pending"),
    (9, 3, "2024-03-15", "50.00", None),
    (10, 4, "2024-03-10", "30.00", "Completed"),
    (11, 4, None, "40.00", "processing"),
    (None, 5, "2024-03-20", "60.00", "completed"),
    (1, None, "2024-01-15", "70.00", "processing"),
]


@pytest.fixture(scope="module")
def bronze(spark):
    rows = [
        (oid, cid, dt.date.fromisoformat(d) if d else None, Decimal(a) if a else None, s, T0, T0, T0, 1)
        for oid, cid, d, a, s in EDGE_ROWS
    ]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_silver_keeps_nine_rows_with_flags(bronze):
    silver = {(r.order_id, r.customer_id): r for r in curate_orders(bronze, CTX).collect()}
    assert len(silver) == 9
    assert sum(r.amount for r in silver.values()) == Decimal("1320.02")
    assert (silver[(2, 1)].days_since_order, silver[(2, 1)].is_recent_order, silver[(2, 1)].is_high_value) == (30, True, False)
    assert (silver[(3, 1)].days_since_order, silver[(3, 1)].is_recent_order, silver[(3, 1)].is_high_value) == (31, False, True)
    assert (silver[(5, 2)].days_since_order, silver[(5, 2)].is_recent_order, silver[(5, 2)].order_quarter) == (-1, True, 2)
    no_date = silver[(11, 4)]
    assert (no_date.order_year, no_date.days_since_order, no_date.is_recent_order) == (None, None, False)


def test_monthly_sales_groups(bronze):
    got = {
        (r.order_year, r.order_month, r.status): (r.order_count, r.total_amount, r.avg_amount, r.max_amount, r.min_amount)
        for r in sales.monthly_sales(curate_orders(bronze, CTX), CTX).collect()
    }
    assert got == {
        (None, None, "processing"): (1, Decimal("40.00"), 40.0, Decimal("40.00"), Decimal("40.00")),
        (2023, 12, "cancelled"): (1, Decimal("0.01"), 0.01, Decimal("0.01"), Decimal("0.01")),
        (2024, 1, "processing"): (1, Decimal("70.00"), 70.0, Decimal("70.00"), Decimal("70.00")),
        (2024, 2, "completed"): (1, Decimal("500.01"), 500.01, Decimal("500.01"), Decimal("500.01")),
        (2024, 3, "Completed"): (1, Decimal("30.00"), 30.0, Decimal("30.00"), Decimal("30.00")),
        (2024, 3, "completed"): (2, Decimal("660.00"), 220.0, Decimal("500.00"), Decimal("60.00")),
        (2024, 4, "pending"): (1, Decimal("20.00"), 20.0, Decimal("20.00"), Decimal("20.00")),
    }


def test_quality_report_and_failing_checks(spark, bronze):
    silver = curate_orders(bronze, CTX)
    gold = sales.gold_orders(silver, CTX)
    report = {r.check: (r.result, r.details) for r in quality.quality_report(silver, gold).collect()}
    assert report == {
        "No negative amounts": ("PASS", "Found 0 negative amounts"),
        "Valid order status": ("FAIL", "Found 1 invalid statuses"),
        "Aggregation totals match": ("PASS", "Source: 1320.02, Aggregated: 1320.02"),
    }
    negative = quality.check_negative_amounts(bronze).first()
    assert (negative.result, negative.details) == ("FAIL", "Found 1 negative amounts")
    shifted = gold.withColumn(
        "total_amount", F.when(F.col("order_month") == 4, F.col("total_amount") + F.lit(Decimal("0.01"))).otherwise(F.col("total_amount"))
    )
    totals = quality.check_totals_match(silver, shifted).first()
    assert (totals.result, totals.details) == ("FAIL", "Source: 1320.02, Aggregated: 1320.03")


def test_empty_input_passes_with_zero_totals(spark, bronze):
    silver = curate_orders(bronze.where(F.lit(False)), CTX)
    gold = sales.gold_orders(silver, CTX)
    assert gold.count() == 0
    report = {r.check: (r.result, r.details) for r in quality.quality_report(silver, gold).collect()}
    assert report["Aggregation totals match"] == ("PASS", "Source: 0.00, Aggregated: 0.00")
    assert {v[0] for v in report.values()} == {"PASS"}
    empty_gold = quality.check_totals_match(curate_orders(bronze, CTX), gold).first()
    assert (empty_gold.result, empty_gold.details) == ("FAIL", "Source: 1320.02, Aggregated: 0.00")


def test_empty_status_is_kept_and_counted(spark, bronze):
    blank = bronze.limit(1).withColumn("status", F.lit(""))
    silver = curate_orders(blank, CTX)
    assert silver.count() == 1
    assert quality.check_status_domain(silver).first().details == "Found 1 invalid statuses"


def test_drop_reasons_account_for_every_bronze_row(spark, sf_small):
    from orderlake.sources.tables import read_orders

    bronze = read_orders(spark, sf_small)
    reasons = {r.outcome: (r.rows, r.amount) for r in quality.silver_drop_reasons(bronze).collect()}
    assert sum(n for n, _ in reasons.values()) == bronze.count()
    silver = curate_orders(bronze, CTX)
    assert reasons["kept"][0] == silver.count()
    assert reasons["kept"][1] == silver.agg(F.sum("amount")).first()[0]
    assert reasons["null_amount"][1] == Decimal("0.00")
