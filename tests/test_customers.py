import pytest
from pyspark.sql import functions as F

NAMES = [
    "customer_metrics",
    "customer_rfm",
    "customer_value_tiers",
    "top_customers_by_value",
    "top_customers_per_month",
    "customer_cohort_retention",
    "new_vs_returning_by_month",
    "customer_order_gaps",
    "customer_tenure_distribution",
    "recent_orders_by_customer",
    "customer_revenue_concentration",
    "customer_cohort_revenue",
]


def test_global_rank_is_dense_and_ordered(spark):
    from pyspark.sql import functions as F

    from orderlake.operators.ranking import global_rank

    df = spark.range(0, 1000).select((F.col("id") % 37).alias("v"), F.col("id"))
    ranked = global_rank(df, [F.col("v").desc(), F.col("id").asc()], partitions=5).collect()
    expected = sorted(((r.v, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 1001))
    assert [(r.v, r.id) for r in got] == expected
    assert {r["rank_total"] for r in got} == {1000}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_global_rank_holds_for_columns_outside_the_order(spark, reuse):
    from orderlake.operators.ranking import global_rank

    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(1_000_000).select((F.col("id") % 1000).alias("v"), "id", F.hash("id").alias("extra"))
        ranked = global_rank(df, [F.col("v").asc(), F.col("id").asc()], partitions=7)
        expected = F.col("v") * 1000 + F.floor(F.col("id") / 1000) + 1
        assert ranked.where(F.col("rank") != expected).count() == 0
        assert ranked.count() == 1_000_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
