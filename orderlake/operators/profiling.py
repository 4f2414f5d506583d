"""Raw-data profiling and audits of bronze orders.

These jobs watch the input for drift and defects: column profiles, status
spellings, repeated order ids, contradictory timestamps, load volumes and
late arrivals.  All are aggregates or narrow filters over bronze.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from orderlake.functions.columns import (
    count_when,
    decimal_text,
    instant_text,
    is_allowed_status,
    money_sum,
    normalized_status,
    status_stratum,
    sum_when,
    utc_date,
)
from orderlake.model import BRONZE_SCHEMA


def _as_text(field: T.StructField, c: Column) -> Column:
    """A value as profile text: plain integers, two-place decimals, ISO dates, UTC instants."""
    kind = field.dataType
    if isinstance(kind, T.DecimalType):
        return decimal_text(c)
    if isinstance(kind, T.TimestampType):
        return instant_text(c)
    if isinstance(kind, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def bronze_column_profile(bronze: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values, minimum and maximum of every bronze column.

    Two global aggregates: one for counts and typed extremes, one for the
    exact distinct counts (which Spark plans together, de-duplicating each
    column's values before the shuffle).  Each yields one row per column; a
    union grouped by column name puts the halves together without a join.
    """
    fields = [f for f in BRONZE_SCHEMA.fields if f.name in bronze.columns]
    typed = bronze.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_n{i}") for i, f in enumerate(fields)],
        *[F.min(F.col(f.name)).alias(f"_lo{i}") for i, f in enumerate(fields)],
        *[F.max(F.col(f.name)).alias(f"_hi{i}") for i, f in enumerate(fields)],
    )
    typed_rows = typed.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col("_rows").alias("rows"),
                        (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                        F.lit(None).cast("long").alias("distinct_values"),
                        _as_text(f, F.col(f"_lo{i}")).alias("min_value"),
                        _as_text(f, F.col(f"_hi{i}")).alias("max_value"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )
    distinct = bronze.agg(*[F.count_distinct(F.col(f.name)).alias(f"_d{i}") for i, f in enumerate(fields)])
    distinct_rows = distinct.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(None).cast("long").alias("rows"),
                        F.lit(None).cast("long").alias("nulls"),
                        F.col(f"_d{i}").alias("distinct_values"),
                        F.lit(None).cast("string").alias("min_value"),
                        F.lit(None).cast("string").alias("max_value"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )
    return typed_rows.unionByName(distinct_rows).groupBy("column_name").agg(
        *[F.max(c).alias(c) for c in ("rows", "nulls", "distinct_values", "min_value", "max_value")]
    )


def status_value_audit(bronze: DataFrame) -> DataFrame:
    """Every raw status spelling with its count and the allowed status it folds to."""
    return bronze.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).select(
        "status",
        "rows",
        normalized_status("status").alias("normalized"),
        F.coalesce(is_allowed_status("status"), F.lit(False)).alias("is_exact"),
    )


def duplicate_order_report(bronze: DataFrame) -> DataFrame:
    """Order ids seen in more than one bronze row: exact copies versus conflicting versions.

    Rows are partitioned and sorted once by order id and content, so that equal rows and equal
    statuses stand together.  Sorting can spill, and only repeated orders reach the aggregate.
    """
    others = ["status", *(c for c in bronze.columns if c not in ("order_id", "status"))]
    row, sorted_rows = F.struct(*others), Window.partitionBy("order_id").orderBy(*others)
    repeated = (
        bronze.where(F.col("order_id").isNotNull())
        .withColumns({"_before": F.lag(row).over(sorted_rows), "_more": F.lead(F.lit(True)).over(sorted_rows)})
        .where(F.col("_before").isNotNull() | F.col("_more"))
    )
    per_order = repeated.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count_when(~row.eqNullSafe(F.col("_before"))).alias("distinct_rows"),
        count_when(F.col("status").isNotNull() & ~F.col("status").eqNullSafe(F.col("_before.status"))).alias("statuses"),
    )
    return per_order.withColumn("conflicting", F.col("distinct_rows") > 1)


def timestamp_anomalies(bronze: DataFrame, as_of) -> DataFrame:
    """Rows whose timestamps contradict each other or the run date, with one flag per rule."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    flags = {
        "updated_before_created": F.coalesce(F.col("updated_at") < F.col("created_at"), F.lit(False)),
        "date_mismatch": F.coalesce(F.col("order_date") != utc_date("created_at"), F.lit(False)),
        "future_order": F.coalesce(F.col("order_date") > as_of_col, F.lit(False)),
        "missing_time": F.col("created_at").isNull() | F.col("order_date").isNull(),
    }
    any_flag = flags["updated_before_created"] | flags["date_mismatch"] | flags["future_order"] | flags["missing_time"]
    return bronze.where(any_flag).select("order_id", "load_id", *[v.alias(k) for k, v in flags.items()])


def _lag_days() -> Column:
    return F.datediff(utc_date("ingested_at"), utc_date("created_at"))


def load_volume_by_batch(bronze: DataFrame) -> DataFrame:
    """Rows, ingestion span, late rows, negative amounts and amount per nightly load."""
    return bronze.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        count_when(_lag_days() > 1).alias("late_rows"),
        count_when(F.col("amount") < 0).alias("negative_amounts"),
        money_sum().alias("amount"),
    )


def processing_lag_by_status(bronze: DataFrame) -> DataFrame:
    """Hours from creation to last update per normalized status."""
    valid = (
        F.col("status").isNotNull()
        & F.col("created_at").isNotNull()
        & F.col("updated_at").isNotNull()
        & (F.col("updated_at") >= F.col("created_at"))
    )
    hours = (F.unix_micros("updated_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    return (
        bronze.where(valid)
        .groupBy(status_stratum().alias("status"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(hours).alias("avg_lag_hours"),
            F.min(hours).alias("min_lag_hours"),
            F.max(hours).alias("max_lag_hours"),
        )
    )


def late_arriving_orders(bronze: DataFrame, grace_days: int = 1) -> DataFrame:
    """Rows loaded more than ``grace_days`` UTC days after the day they were created."""
    return bronze.where(_lag_days() > grace_days).select(
        "order_id", "created_at", "ingested_at", "load_id", _lag_days().alias("lag_days")
    )


def late_data_impact_by_month(silver: DataFrame) -> DataFrame:
    """Per order month, the curated revenue loaded after the month was first reported.

    A month is first reported at 02:00 UTC on the second day of the next month.
    """
    next_month = F.add_months(F.trunc("order_date", "month"), 1)
    cutoff = F.concat(F.date_format(F.date_add(next_month, 1), "yyyy-MM-dd"), F.lit(" 02:00:00+00:00")).cast(
        "timestamp"
    )
    late = F.col("ingested_at") > cutoff
    return (
        silver.where(F.col("order_date").isNotNull())
        .groupBy("order_year", "order_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("amount").alias("amount"),
            count_when(late).alias("late_rows"),
            sum_when(late).alias("late_amount"),
        )
        .withColumn("late_share", F.col("late_amount").cast("double") / F.col("amount").cast("double"))
    )


_ASCII_TRIM_SQL = "regexp_replace(status, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"

BRONZE_COLUMN_PROFILE_SQL = """
WITH t AS (SELECT * FROM orders_raw)
SELECT 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values,
       CAST(min(order_id) AS VARCHAR) AS min_value, CAST(max(order_id) AS VARCHAR) AS max_value FROM t
UNION ALL SELECT 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id),
       CAST(min(customer_id) AS VARCHAR), CAST(max(customer_id) AS VARCHAR) FROM t
UNION ALL SELECT 'order_date', count(*), count(*) - count(order_date), count(DISTINCT order_date),
       strftime(min(order_date), '%Y-%m-%d'), strftime(max(order_date), '%Y-%m-%d') FROM t
UNION ALL SELECT 'amount', count(*), count(*) - count(amount), count(DISTINCT amount),
       printf('%.2f', min(amount)), printf('%.2f', max(amount)) FROM t
UNION ALL SELECT 'status', count(*), count(*) - count(status), count(DISTINCT status), min(status), max(status) FROM t
UNION ALL SELECT 'created_at', count(*), count(*) - count(created_at), count(DISTINCT created_at),
       strftime(min(created_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), strftime(max(created_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM t
UNION ALL SELECT 'updated_at', count(*), count(*) - count(updated_at), count(DISTINCT updated_at),
       strftime(min(updated_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), strftime(max(updated_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM t
UNION ALL SELECT 'ingested_at', count(*), count(*) - count(ingested_at), count(DISTINCT ingested_at),
       strftime(min(ingested_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), strftime(max(ingested_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM t
UNION ALL SELECT 'load_id', count(*), count(*) - count(load_id), count(DISTINCT load_id),
       CAST(min(load_id) AS VARCHAR), CAST(max(load_id) AS VARCHAR) FROM t
"""

STATUS_VALUE_AUDIT_SQL = f"""
SELECT status, count(*) AS rows,
       CASE WHEN lower({_ASCII_TRIM_SQL}) IN ('pending','completed','cancelled','processing') THEN lower({_ASCII_TRIM_SQL}) END AS normalized,
       coalesce(status IN ('pending','completed','cancelled','processing'), false) AS is_exact
FROM orders_raw GROUP BY status
"""

DUPLICATE_ORDER_REPORT_SQL = """
WITH v AS (SELECT order_id, status, count(*) AS copies FROM orders_raw WHERE order_id IS NOT NULL
           GROUP BY order_id, customer_id, order_date, amount, status, created_at, updated_at, ingested_at, load_id)
SELECT order_id, sum(copies) AS rows, count(*) AS distinct_rows, count(DISTINCT status) AS statuses, count(*) > 1 AS conflicting
FROM v GROUP BY order_id HAVING sum(copies) > 1
"""

TIMESTAMP_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT order_id, load_id,
         coalesce(updated_at < created_at, false) AS updated_before_created,
         coalesce(order_date <> CAST(created_at AT TIME ZONE 'UTC' AS DATE), false) AS date_mismatch,
         coalesce(order_date > DATE '2027-02-01', false) AS future_order,
         created_at IS NULL OR order_date IS NULL AS missing_time
  FROM orders_raw)
WHERE updated_before_created OR date_mismatch OR future_order OR missing_time
"""

_LAG = "date_diff('day', CAST(created_at AT TIME ZONE 'UTC' AS DATE), CAST(ingested_at AT TIME ZONE 'UTC' AS DATE))"

LOAD_VOLUME_BY_BATCH_SQL = f"""
SELECT load_id, count(*) AS rows, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(*) FILTER (WHERE {_LAG} > 1) AS late_rows, count(*) FILTER (WHERE amount < 0) AS negative_amounts,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS amount
FROM orders_raw GROUP BY load_id
"""

PROCESSING_LAG_BY_STATUS_SQL = f"""
WITH r AS (SELECT CASE WHEN lower({_ASCII_TRIM_SQL}) IN ('pending','completed','cancelled','processing') THEN lower({_ASCII_TRIM_SQL}) ELSE 'other' END AS status,
                  (epoch_us(updated_at) - epoch_us(created_at)) / 3600000000.0 AS h
           FROM orders_raw WHERE status IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL AND updated_at >= created_at)
SELECT status, count(*) AS rows, avg(h) AS avg_lag_hours, min(h) AS min_lag_hours, max(h) AS max_lag_hours FROM r GROUP BY status
"""

LATE_ARRIVING_ORDERS_SQL = f"""
SELECT order_id, created_at, ingested_at, load_id, CAST({_LAG} AS INTEGER) AS lag_days
FROM orders_raw WHERE {_LAG} > 1
"""

LATE_DATA_IMPACT_BY_MONTH_SQL = """
WITH c AS (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
                  ingested_at > CAST(date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 1 DAY + INTERVAL 2 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC' AS late
           FROM orders_raw WHERE amount > 0 AND status IS NOT NULL AND order_date IS NOT NULL)
SELECT order_year, order_month, count(*) AS rows, sum(amount) AS amount, count(*) FILTER (WHERE late) AS late_rows,
       coalesce(sum(amount) FILTER (WHERE late), 0)::DECIMAL(20,2) AS late_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) AS late_share
FROM c GROUP BY ALL
"""
