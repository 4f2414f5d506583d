import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.model import NIGHTLY_RUN
from orderlake.operators.skew import salted_join
from orderlake.plans import incremental
from tests.oracle import duck

STRATUM = (
    "CASE WHEN lower(regexp_replace(status, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))"
    " IN ('pending','completed','cancelled','processing')"
    " THEN lower(regexp_replace(status, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) ELSE 'other' END"
)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW orders_raw AS SELECT * FROM '{folder}/orders_raw.parquet'")
    return con.sql(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_distinct_within_five_percent(spark, folder):
    exact = {
        (y, m): n
        for y, m, n in _duck(
            folder,
            "SELECT year(order_date), month(order_date), count(DISTINCT customer_id) FROM orders_raw "
            "WHERE amount > 0 AND status IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL",
        )
    }
    got = {(r.order_year, r.order_month): r.customers for r in jobs.run_approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_approx_quantiles_have_ranks_within_one_percent(spark, folder):
    amounts = defaultdict(list)
    for s, a in _duck(folder, f"SELECT {STRATUM}, amount FROM orders_raw WHERE amount > 0 AND status IS NOT NULL"):
        amounts[s].append(float(a))
    rows = jobs.run_approx_amount_quantiles(spark, folder).collect()
    assert {r.status for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r.status])
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            lo = np.searchsorted(values, got, side="left") + 1
            hi = np.searchsorted(values, got, side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.status, q, got)


def test_heavy_customers_are_exact(spark, folder):
    counts = dict(_duck(folder, "SELECT customer_id, count(*) FROM orders_raw WHERE customer_id IS NOT NULL GROUP BY 1"))
    total = sum(counts.values())
    got = {r.customer_id: r.est_orders for r in jobs.run_heavy_customers(spark, folder).collect()}
    assert set(got) == {c for c, n in counts.items() if n >= 0.01 * total}
    assert all(got[c] == counts[c] for c in got)


def test_sample_size_per_stratum_and_repeatability(spark, folder):
    sizes = dict(_duck(folder, f"SELECT {STRATUM}, count(*) FROM orders_raw WHERE amount > 0 AND status IS NOT NULL GROUP BY 1"))
    first = jobs.run_sample_orders_by_status(spark, folder, seed=11)
    rows = first.collect()
    per = defaultdict(int)
    for r in rows:
        per[r.stratum] += 1
    for s, n in sizes.items():
        expected = 0.01 * n
        assert abs(per[s] - expected) <= 4 * math.sqrt(expected) + 1, (s, per[s], n)
    again = jobs.run_sample_orders_by_status(spark, folder, seed=11).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    other = jobs.run_sample_orders_by_status(spark, folder, seed=12).collect()
    assert sorted(map(tuple, rows), key=str) != sorted(map(tuple, other), key=str)


def _monthly_orders(spark, revenue):
    """Made-up silver: twenty equal orders in each month, for a status of the given monthly revenue."""
    months = spark.range(24).select(F.expr("add_months(date'2025-01-01', cast(id as int))").alias("order_date"), "id")
    return months.select(
        "order_date",
        F.lit("completed").alias("status"),
        (revenue / 20).cast("decimal(10,2)").alias("amount"),
        F.explode(F.sequence(F.lit(1), F.lit(20))).alias("n"),
    ).drop("n")


def test_forecast_starts_every_status_in_the_run_month(spark, sf_small):
    rows = jobs.run_monthly_revenue_forecast(spark, sf_small).collect()
    assert {r.forecast_month.isoformat() for r in rows if r.months_ahead == 1} == {"2027-02-01"}
    assert all(r.forecast_amount >= 0 for r in rows)


def test_salted_join_matches_plain_join(spark):
    big = spark.range(0, 5000).select((F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50)).alias("k"), "id")
    small = spark.range(0, 40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    a = sorted(tuple(r) for r in salted_join(big, small, "k", salts=8).collect())
    b = sorted(tuple(r) for r in big.join(small, "k", "left").collect())
    assert a == b


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_distinct_customers_of_every_span(spark, data_root, name):
    folder = f"{data_root}/{name}"
    exact = {(a, b): n for a, b, n in duck(folder).sql(incremental.DISTINCT_CUSTOMERS_BY_SPAN_SQL).fetchall()}
    found = {(r.from_month, r.to_month): r.customers for r in jobs.run_distinct_customers_by_span(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[span] - n) <= 0.05 * n for span, n in exact.items())


def test_a_month_that_lost_its_orders_leaves_the_spans(spark, sf_tiny):
    silver = jobs._silver(spark, sf_tiny, jobs.NIGHTLY_RUN)
    customers = incremental.MonthlyCustomers(spark, jobs.fresh_dir(spark, "test-customers"))
    customers.refresh(silver)
    before = customers.spans().where("from_month = to_month").count()
    march = silver.where("order_year = 2025 and order_month = 3")
    customers.refresh(silver.exceptAll(march), months=incremental.touched_months(march))
    assert customers.spans().where("from_month = to_month").count() == before - 1
