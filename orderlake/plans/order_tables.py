"""Stored tables of one row per order that join on the order id without a shuffle.

All tables of a set are cut into the same buckets of order ids.  The shuffle is
paid once, when a table is written, and not again by each report that joins it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.model import MONEY_SUM
from orderlake.operators.versions import LATEST_ORDER_VERSION_SQL, MERGE_ORDER_UPDATES_SQL


@dataclass
class OrderTables:
    """Tables of ``schema``, stored below ``root``; choose ``buckets`` so that one bucket of a table fits a task."""

    spark: SparkSession
    schema: str
    root: str
    buckets: int

    def store(self, name: str, orders: DataFrame) -> DataFrame:
        """Store a new table, one file per bucket, and return it as stored."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION '{self.root}'")
        placed = orders.repartition(self.buckets, "order_id")
        placed.write.bucketBy(self.buckets, "order_id").sortBy("order_id").saveAsTable(f"{self.schema}.{name}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.schema}.{name}")


def change_feed_effect(received: DataFrame, current: DataFrame) -> DataFrame:
    """Orders and amounts by status as received and status now; orders deleted since have no status or amount now."""
    now = current.select("order_id", F.col("status").alias("status_now"), F.col("amount").alias("now"), F.lit(True).alias("kept"))
    return (
        received.join(now, "order_id", "left")
        .groupBy("status", "status_now", F.col("kept").isNull().alias("deleted"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("amount").cast(MONEY_SUM).alias("amount_received"),
            F.sum("now").cast(MONEY_SUM).alias("amount_now"),
        )
    )


# Expected-result SQL (DuckDB dialect) over orders_raw and order_updates.
CHANGE_FEED_EFFECT_SQL = f"""
WITH received AS ({LATEST_ORDER_VERSION_SQL}), present AS ({MERGE_ORDER_UPDATES_SQL})
SELECT r.status, p.status AS status_now, p.order_id IS NULL AS deleted, count(*) AS orders,
       sum(r.amount) AS amount_received, sum(p.amount) AS amount_now
FROM received r LEFT JOIN present p ON r.order_id = p.order_id GROUP BY ALL
"""
