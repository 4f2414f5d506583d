"""Sales aggregates over curated (silver) orders.

Every aggregate here groups on a handful of low-cardinality keys (month,
day, status), so Spark plans a partial hash aggregate before the exchange and
only one small row per key and task crosses the shuffle.  A hot customer or a
huge month therefore costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    as_of_date,
    count_when,
    fold_status,
    money_sum,
    ratio,
    run_timestamp,
    status_stratum,
    sum_when,
    utc_wallclock,
)
from orderlake.model import ALLOWED_STATUSES, GOLD_SCHEMA, HIGH_VALUE_THRESHOLD, RunContext


def _average(total: Column, rows: Column) -> Column:
    """Average as a double: the exact decimal total divided by the row count."""
    return total.cast("double") / rows


def monthly_sales(silver: DataFrame, ctx: RunContext) -> DataFrame:
    """Order count, total, average, maximum and minimum per year, month and exact status."""
    return (
        silver.groupBy("order_year", "order_month", "status")
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("amount").alias("total_amount"),
            _average(F.sum("amount"), F.count(F.lit(1))).alias("avg_amount"),
            F.max("amount").alias("max_amount"),
            F.min("amount").alias("min_amount"),
        )
        .transform(with_report_stamps, ctx)
    )


def with_report_stamps(df: DataFrame, ctx: RunContext) -> DataFrame:
    """report_date and report_timestamp: the run's day and instant on every report row."""
    return df.withColumns({"report_date": as_of_date(ctx), "report_timestamp": run_timestamp(ctx)})


def gold_orders(silver: DataFrame, ctx: RunContext) -> DataFrame:
    """The stored gold layer: monthly sales without extremes and report date."""
    return monthly_sales(silver, ctx).select(*GOLD_SCHEMA.fieldNames())


def daily_sales_by_status(silver: DataFrame) -> DataFrame:
    return silver.groupBy("order_date", "status").agg(
        F.count("order_id").alias("order_count"),
        F.sum("amount").alias("total_amount"),
        _average(F.sum("amount"), F.count(F.lit(1))).alias("avg_amount"),
    )


def quarterly_sales(silver: DataFrame) -> DataFrame:
    return silver.groupBy("order_year", "order_quarter").agg(
        F.count("order_id").alias("order_count"),
        F.sum("amount").alias("total_amount"),
        count_when(F.col("amount") > HIGH_VALUE_THRESHOLD).alias("high_value_orders"),
    )


def sales_rollup(silver: DataFrame) -> DataFrame:
    """Totals at status, month, year and grand-total level in one pass.

    ``grouping_id`` tells a subtotal row from a group whose key is null, so a
    missing order date keeps its own group at every level.
    """
    level = F.grouping_id("order_year", "order_month", "status")
    return (
        silver.rollup("order_year", "order_month", "status")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total_amount"), level.alias("_gid"))
        .select(
            F.when(F.col("_gid") == 0, "status")
            .when(F.col("_gid") == 1, "month")
            .when(F.col("_gid") == 3, "year")
            .otherwise("total")
            .alias("level"),
            "order_year",
            "order_month",
            "status",
            "order_count",
            "total_amount",
        )
    )


def status_month_pivot(silver: DataFrame) -> DataFrame:
    """Monthly revenue with one column per allowed status and one for all other spellings."""
    per_status = [sum_when(F.col("status") == s).alias(s) for s in ALLOWED_STATUSES]
    other = sum_when(~F.col("status").isin(*ALLOWED_STATUSES)).alias("other")
    return silver.groupBy("order_year", "order_month").agg(*per_status, other)


def status_mix_by_month(silver: DataFrame) -> DataFrame:
    """Share of rows and of revenue per normalized status within each month."""
    per_group = silver.groupBy("order_year", "order_month", status_stratum().alias("status")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")
    )
    month = Window.partitionBy("order_year", "order_month")
    return per_group.select(
        "order_year",
        "order_month",
        "status",
        ratio(F.col("rows"), F.sum("rows").over(month)).alias("order_share"),
        ratio(F.col("amount"), F.sum("amount").over(month)).alias("revenue_share"),
    )


def cancellation_rate_by_month(silver: DataFrame) -> DataFrame:
    cancelled = fold_status() == "cancelled"
    return (
        silver.where(F.col("order_date").isNotNull())
        .groupBy("order_year", "order_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            count_when(cancelled).alias("cancelled_orders"),
            sum_when(cancelled).alias("cancelled_amount"),
        )
        .select(
            "order_year",
            "order_month",
            "orders",
            "cancelled_orders",
            ratio(F.col("cancelled_orders"), F.col("orders")).alias("cancel_rate"),
            "cancelled_amount",
        )
    )


def high_value_share_by_month(silver: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD) -> DataFrame:
    high = F.col("amount") > threshold
    return (
        silver.where(F.col("order_date").isNotNull())
        .groupBy("order_year", "order_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            count_when(high).alias("high_value_orders"),
            sum_when(high).alias("high_value_amount"),
            money_sum().alias("_total"),
        )
        .select(
            "order_year",
            "order_month",
            "orders",
            "high_value_orders",
            "high_value_amount",
            ratio(F.col("high_value_amount"), F.col("_total")).alias("high_value_revenue_share"),
        )
    )


# Amount bands of the order histogram: (label, inclusive upper bound); the last is open.
AMOUNT_BANDS = (("0-50", 50), ("50-100", 100), ("100-250", 250), ("250-500", 500), ("500-1000", 1000))


def amount_band(c: str = "amount") -> Column:
    band = F.lit("1000+")
    for label, upper in reversed(AMOUNT_BANDS):
        band = F.when(F.col(c) <= upper, label).otherwise(band)
    return band


def order_amount_histogram(silver: DataFrame) -> DataFrame:
    return silver.groupBy(status_stratum().alias("status"), amount_band().alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount")
    )


def weekday_hour_profile(silver: DataFrame) -> DataFrame:
    """Orders and revenue by ISO weekday (1 Monday) and hour of creation, in UTC."""
    wall = utc_wallclock("created_at")
    return (
        silver.where(F.col("created_at").isNotNull())
        .groupBy((F.weekday(wall) + 1).alias("weekday"), F.hour(wall).alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount"))
    )


# Expected-result SQL (DuckDB dialect) over the input table orders_raw, with the run
# clock of the packaged jobs (run 2027-02-01 02:00:00 UTC, as_of 2027-02-01).
CURATED_CTE = """
WITH curated AS (
  SELECT *, CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(month(order_date) AS INTEGER) AS order_month,
         CAST(quarter(order_date) AS INTEGER) AS order_quarter
  FROM orders_raw WHERE amount > 0 AND status IS NOT NULL)
"""

STRATUM_SQL = (
    "CASE WHEN lower(regexp_replace(status, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))"
    " IN ('pending','completed','cancelled','processing')"
    " THEN lower(regexp_replace(status, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))"
    " ELSE 'other' END"
)

MONTHLY_SALES_SQL = CURATED_CTE + """
SELECT order_year, order_month, status, count(order_id) AS order_count,
       sum(amount) AS total_amount, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
       max(amount) AS max_amount, min(amount) AS min_amount,
       DATE '2027-02-01' AS report_date, TIMESTAMPTZ '2027-02-01 02:00:00+00' AS report_timestamp
FROM curated GROUP BY ALL
"""

GOLD_ORDERS_SQL = CURATED_CTE + """
SELECT order_year, order_month, status, count(order_id) AS order_count,
       sum(amount) AS total_amount, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
       TIMESTAMPTZ '2027-02-01 02:00:00+00' AS report_timestamp
FROM curated GROUP BY order_year, order_month, status
"""

DAILY_SALES_BY_STATUS_SQL = CURATED_CTE + """
SELECT order_date, status, count(order_id) AS order_count, sum(amount) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM curated GROUP BY order_date, status
"""

QUARTERLY_SALES_SQL = CURATED_CTE + """
SELECT order_year, order_quarter, count(order_id) AS order_count, sum(amount) AS total_amount,
       count(*) FILTER (WHERE amount > 500) AS high_value_orders
FROM curated GROUP BY order_year, order_quarter
"""

SALES_ROLLUP_SQL = CURATED_CTE + """
SELECT CASE grouping(order_year, order_month, status) WHEN 0 THEN 'status' WHEN 1 THEN 'month'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       order_year, order_month, status, count(*) AS order_count, sum(amount) AS total_amount
FROM curated GROUP BY ROLLUP (order_year, order_month, status)
"""

STATUS_MONTH_PIVOT_SQL = CURATED_CTE + """
SELECT order_year, order_month,
  coalesce(sum(amount) FILTER (WHERE status = 'pending'), 0)::DECIMAL(20,2) AS pending,
  coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0)::DECIMAL(20,2) AS completed,
  coalesce(sum(amount) FILTER (WHERE status = 'cancelled'), 0)::DECIMAL(20,2) AS cancelled,
  coalesce(sum(amount) FILTER (WHERE status = 'processing'), 0)::DECIMAL(20,2) AS processing,
  coalesce(sum(amount) FILTER (WHERE status NOT IN ('pending','completed','cancelled','processing')), 0)::DECIMAL(20,2) AS other
FROM curated GROUP BY order_year, order_month
"""

STATUS_MIX_BY_MONTH_SQL = CURATED_CTE + f"""
, g AS (SELECT order_year, order_month, {STRATUM_SQL} AS status, count(*) AS n, sum(amount) AS a
        FROM curated GROUP BY ALL)
SELECT order_year, order_month, status,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY order_year, order_month) AS DOUBLE) AS order_share,
       CAST(a AS DOUBLE) / CAST(sum(a) OVER (PARTITION BY order_year, order_month) AS DOUBLE) AS revenue_share
FROM g
"""

CANCELLATION_RATE_BY_MONTH_SQL = CURATED_CTE + """
, c AS (SELECT *, lower(regexp_replace(status, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) = 'cancelled' AS is_c
        FROM curated WHERE order_date IS NOT NULL)
SELECT order_year, order_month, count(*) AS orders, count(*) FILTER (WHERE is_c) AS cancelled_orders,
       CAST(count(*) FILTER (WHERE is_c) AS DOUBLE) / count(*) AS cancel_rate,
       coalesce(sum(amount) FILTER (WHERE is_c), 0)::DECIMAL(20,2) AS cancelled_amount
FROM c GROUP BY order_year, order_month
"""

HIGH_VALUE_SHARE_BY_MONTH_SQL = CURATED_CTE + """
SELECT order_year, order_month, count(*) AS orders,
       count(*) FILTER (WHERE amount > 500) AS high_value_orders,
       coalesce(sum(amount) FILTER (WHERE amount > 500), 0)::DECIMAL(20,2) AS high_value_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 500), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE)
         AS high_value_revenue_share
FROM curated WHERE order_date IS NOT NULL GROUP BY order_year, order_month
"""

ORDER_AMOUNT_HISTOGRAM_SQL = CURATED_CTE + f"""
SELECT {STRATUM_SQL} AS status,
       CASE WHEN amount <= 50 THEN '0-50' WHEN amount <= 100 THEN '50-100' WHEN amount <= 250 THEN '100-250'
            WHEN amount <= 500 THEN '250-500' WHEN amount <= 1000 THEN '500-1000' ELSE '1000+' END AS band,
       count(*) AS orders, sum(amount) AS total_amount
FROM curated GROUP BY ALL
"""

WEEKDAY_HOUR_PROFILE_SQL = CURATED_CTE + """
SELECT CAST(isodow(created_at AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS orders, sum(amount) AS total_amount
FROM curated WHERE created_at IS NOT NULL GROUP BY ALL
"""
