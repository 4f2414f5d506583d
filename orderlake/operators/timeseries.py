"""Daily and monthly revenue series over curated orders.

Rows are first reduced to one row per day or month (partial aggregation, one
shuffle).  The windows that follow run over that calendar-sized series, whose
length grows with the covered time span and never with the order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import ratio


def _dated(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("order_date").isNotNull())


def month_over_month_growth(silver: DataFrame) -> DataFrame:
    """Monthly revenue, the previous calendar month's revenue and the relative change."""
    months = (
        _dated(silver)
        .groupBy("order_year", "order_month")
        .agg(F.sum("amount").alias("total_amount"))
        .withColumn("_idx", F.col("order_year") * 12 + F.col("order_month") - 1)
    )
    previous = months.select((F.col("_idx") + 1).alias("_idx"), F.col("total_amount").alias("prev_amount"))
    joined = months.join(previous, "_idx", "left")
    return joined.select(
        "order_year",
        "order_month",
        "total_amount",
        "prev_amount",
        ratio(F.col("total_amount") - F.col("prev_amount"), F.col("prev_amount")).alias("growth"),
    )


def _daily(silver: DataFrame) -> DataFrame:
    return _dated(silver).groupBy("order_date").agg(
        F.sum("amount").alias("day_amount"), F.count(F.lit(1)).alias("day_orders")
    )


def running_revenue_by_day(silver: DataFrame) -> DataFrame:
    running = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _daily(silver).select(
        "order_date", "day_amount", F.sum("day_amount").over(running).cast("decimal(20,2)").alias("running_amount")
    )


def rolling_7day_revenue(silver: DataFrame) -> DataFrame:
    """Trailing seven calendar days (this day and six before); missing days add nothing."""
    span = Window.orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return _daily(silver).select(
        "order_date",
        F.sum("day_amount").over(span).cast("decimal(20,2)").alias("amount_7d"),
        F.sum("day_orders").over(span).alias("orders_7d"),
    )


def daily_revenue_anomalies(silver: DataFrame, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue lies more than ``threshold`` population deviations from the trailing mean.

    Days without orders inside the covered range count as zero revenue; a day
    is scored only when all ``lookback`` preceding days lie inside the range.
    """
    daily = _daily(silver)
    bounds = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"), "lo")
    filled = calendar.join(daily, "order_date", "left").select(
        "order_date", "lo", F.coalesce(F.col("day_amount").cast("double"), F.lit(0.0)).alias("day_amount")
    )
    trailing = Window.orderBy("order_date").rowsBetween(-lookback, -1)
    scored = filled.select(
        "order_date",
        "day_amount",
        F.avg("day_amount").over(trailing).alias("mean_28d"),
        F.stddev_pop("day_amount").over(trailing).alias("std_28d"),
        (F.datediff("order_date", "lo") >= lookback).alias("_full"),
    )
    z = (F.col("day_amount") - F.col("mean_28d")) / F.col("std_28d")
    return scored.where(F.col("_full") & (F.col("std_28d") > 0)).select(
        "order_date", "day_amount", "mean_28d", "std_28d", z.alias("z")
    ).where(F.abs(F.col("z")) > threshold)


_CURATED_DATED = (
    "WITH curated AS (SELECT * FROM orders_raw WHERE amount > 0 AND status IS NOT NULL AND order_date IS NOT NULL)"
)

MONTH_OVER_MONTH_GROWTH_SQL = _CURATED_DATED + """
, m AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
               sum(amount) AS total_amount FROM curated GROUP BY ALL)
SELECT a.order_year, a.order_month, a.total_amount, b.total_amount AS prev_amount,
       CAST(a.total_amount - b.total_amount AS DOUBLE) / CAST(b.total_amount AS DOUBLE) AS growth
FROM m a LEFT JOIN m b ON a.order_year * 12 + a.order_month - 1 = b.order_year * 12 + b.order_month
"""

RUNNING_REVENUE_BY_DAY_SQL = _CURATED_DATED + """
, d AS (SELECT order_date, sum(amount) AS day_amount FROM curated GROUP BY order_date)
SELECT order_date, day_amount, CAST(sum(day_amount) OVER (ORDER BY order_date) AS DECIMAL(20,2)) AS running_amount FROM d
"""

ROLLING_7DAY_REVENUE_SQL = _CURATED_DATED + """
, d AS (SELECT order_date, sum(amount) AS a, count(*) AS n FROM curated GROUP BY order_date)
SELECT x.order_date, CAST(sum(y.a) AS DECIMAL(20,2)) AS amount_7d, sum(y.n) AS orders_7d
FROM d x JOIN d y ON y.order_date BETWEEN x.order_date - INTERVAL 6 DAY AND x.order_date
GROUP BY x.order_date
"""

DAILY_REVENUE_ANOMALIES_SQL = _CURATED_DATED + """
, d AS (SELECT order_date, CAST(sum(amount) AS DOUBLE) AS a FROM curated GROUP BY order_date)
, cal AS (SELECT CAST(g AS DATE) AS order_date
          FROM generate_series(CAST((SELECT min(order_date) FROM d) AS TIMESTAMP),
                               CAST((SELECT max(order_date) FROM d) AS TIMESTAMP), INTERVAL 1 DAY) t(g))
, f AS (SELECT c.order_date, coalesce(d.a, 0.0) AS day_amount FROM cal c LEFT JOIN d USING (order_date))
, s AS (SELECT order_date, day_amount,
               avg(day_amount) OVER w AS mean_28d, stddev_pop(day_amount) OVER w AS std_28d,
               order_date - (SELECT min(order_date) FROM d) >= 28 AS full_window
        FROM f WINDOW w AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT order_date, day_amount, mean_28d, std_28d, (day_amount - mean_28d) / std_28d AS z
FROM s WHERE full_window AND std_28d > 0 AND abs((day_amount - mean_28d) / std_28d) > 3
"""
