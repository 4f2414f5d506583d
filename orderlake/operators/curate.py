"""Bronze to silver: filters and derived columns.

Curation is narrow (no shuffle): two filters that Parquet can push down, then
seven derived columns in a single projection.  Nothing is deduplicated,
trimmed or imputed; oddly spelled statuses stay for the quality checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import as_of_date, is_curated, run_timestamp
from orderlake.model import HIGH_VALUE_THRESHOLD, RECENT_DAYS, SILVER_SCHEMA, RunContext


def keep_positive_amounts(df: DataFrame) -> DataFrame:
    """Keep rows whose amount is above zero; zero, negative and null amounts go."""
    return df.where(F.col("amount") > 0)


def drop_null_status(df: DataFrame) -> DataFrame:
    """Drop rows without a status; empty and unknown spellings stay."""
    return df.where(F.col("status").isNotNull())


def curated_rows(df: DataFrame) -> DataFrame:
    """The silver filter on its own: positive amount and a status."""
    return df.where(is_curated())


def with_calendar_parts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "order_quarter": F.quarter("order_date"),
        }
    )


def with_order_age(df: DataFrame, as_of) -> DataFrame:
    """days_since_order = as_of - order_date in days; negative for future dates."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    return df.withColumn("days_since_order", F.datediff(as_of_col, F.col("order_date")))


def with_recent_flag(df: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """is_recent_order: age at most ``days``; false (not null) for a missing date."""
    return df.withColumn("is_recent_order", F.coalesce(F.col("days_since_order") <= days, F.lit(False)))


def with_high_value_flag(df: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """is_high_value: amount strictly above the threshold; never null."""
    return df.withColumn("is_high_value", F.coalesce(F.col("amount") > threshold, F.lit(False)))


def with_processing_stamp(df: DataFrame, ctx: RunContext) -> DataFrame:
    return df.withColumn("processing_timestamp", run_timestamp(ctx))


def curate_orders(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver rows from bronze rows, with the silver layer's sixteen columns in order."""
    silver = (
        bronze.transform(keep_positive_amounts)
        .transform(drop_null_status)
        .transform(with_calendar_parts)
        .transform(with_order_age, as_of_date(ctx))
        .transform(with_recent_flag)
        .transform(with_high_value_flag)
        .transform(with_processing_stamp, ctx)
    )
    return silver.select(*SILVER_SCHEMA.fieldNames())


# Expected-result SQL (DuckDB dialect) over orders_raw, run 2027-02-01 02:00:00 UTC, as_of 2027-02-01.
CURATE_ORDERS_SQL = """
SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter,
       CAST(date_diff('day', order_date, DATE '2027-02-01') AS INTEGER) AS days_since_order,
       coalesce(date_diff('day', order_date, DATE '2027-02-01') <= 30, false) AS is_recent_order,
       coalesce(amount > 500, false) AS is_high_value,
       TIMESTAMPTZ '2027-02-01 02:00:00+00' AS processing_timestamp
FROM orders_raw WHERE amount > 0 AND status IS NOT NULL
"""
