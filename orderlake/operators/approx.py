"""Cheap-at-scale summaries: sketches, hot keys and a reproducible sample.

Distinct counts use HyperLogLog++ and quantiles Spark's Greenwald-Khanna
summaries, both merged partially before the shuffle, so their cost per key
is a small fixed-size buffer however many rows the key holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import status_stratum


def approx_distinct_customers_by_month(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per order month (relative standard deviation ``rsd``)."""
    known = silver.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return known.groupBy("order_year", "order_month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )


def approx_amount_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate median, 90th and 99th percentile of amount per normalized status.

    Each reported value is an amount of the group whose rank is within
    ``1 / accuracy`` of the group's rows from the exact rank.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy(status_stratum().alias("status"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "status",
            "orders",
            *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
        )
    )


def customer_order_counts(bronze: DataFrame) -> DataFrame:
    return bronze.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("est_orders"))


def heavy_customers(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all rows with a customer: the keys that skew per-customer work.

    Counts are exact (a partial aggregate per task, then one row per
    customer); the only value brought to the driver is the total row count.
    """
    known = bronze.where(F.col("customer_id").isNotNull())
    total = known.count()
    return customer_order_counts(bronze).where(F.col("est_orders") >= F.lit(share * total))


def _uniform(seed: int, columns: list[str]) -> F.Column:
    """A number in [0, 1) drawn from the row's content and the seed; the same for the same row and seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(float(2**63))


def sample_orders_by_status(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each curated row independently with probability ``fraction``, labelled with its normalized status.

    The draw hashes the row's bronze columns with the seed instead of using a
    partition-dependent random stream, so the same seed and input give the
    same sample on any cluster layout.
    """
    bronze_cols = ["order_id", "customer_id", "order_date", "amount", "status", "created_at", "updated_at", "ingested_at", "load_id"]
    picked = silver.where(_uniform(seed, bronze_cols) < fraction)
    return picked.select(
        status_stratum().alias("stratum"), "order_id", "customer_id", "order_date", "amount", "status"
    )


# Expected-result SQL (DuckDB dialect): the counts here are exact, so the heavy keys can be stated.
HEAVY_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id, count(*) AS est_orders FROM orders_raw WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE est_orders >= 0.01 * (SELECT sum(est_orders) FROM c)
"""
