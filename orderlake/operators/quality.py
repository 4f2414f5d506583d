"""Data-quality checks and layer reconciliation.

A check is one lazy row (check, result, details).  Checks are advisory: a
FAIL is reported, never raised.  Each check is a single global aggregate; the
report combines silver and gold in one pass by tagging the rows of both and
aggregating the union, so no join is needed to compare them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import count_when, decimal_text, is_allowed_status, money_sum
from orderlake.model import MONEY_SUM

NEGATIVE_LABEL = "No negative amounts"
STATUS_LABEL = "Valid order status"
TOTALS_LABEL = "Aggregation totals match"
TOLERANCE = 0.01


def _verdict(passed: Column) -> Column:
    return F.when(passed, F.lit("PASS")).otherwise(F.lit("FAIL"))


def _count_row(label: str, n: Column, noun: str) -> Column:
    return F.struct(
        F.lit(label).alias("check"),
        _verdict(n == 0).alias("result"),
        F.concat(F.lit("Found "), n.cast("string"), F.lit(f" {noun}")).alias("details"),
    )


def _totals_row(x: Column, y: Column) -> Column:
    return F.struct(
        F.lit(TOTALS_LABEL).alias("check"),
        _verdict(F.abs(x - y) < TOLERANCE).alias("result"),
        F.concat(F.lit("Source: "), decimal_text(x), F.lit(", Aggregated: "), decimal_text(y)).alias("details"),
    )


def _negative(c: str = "amount") -> Column:
    return count_when(F.col(c) < 0)


def _invalid_status() -> Column:
    return count_when(F.col("status").isNotNull() & ~is_allowed_status("status"))


def check_negative_amounts(df: DataFrame) -> DataFrame:
    """PASS when no row has a negative amount; zero and null are fine."""
    return df.agg(_negative().alias("n")).select(F.inline(F.array(_count_row(NEGATIVE_LABEL, F.col("n"), "negative amounts"))))


def check_status_domain(df: DataFrame) -> DataFrame:
    """PASS when every non-null status is exactly one of the allowed four."""
    return df.agg(_invalid_status().alias("n")).select(
        F.inline(F.array(_count_row(STATUS_LABEL, F.col("n"), "invalid statuses")))
    )


def _tagged_union(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Silver amounts and gold totals side by side in one relation, for one aggregate over both."""
    s = silver.select(
        F.col("amount").cast(MONEY_SUM).alias("x"),
        F.lit(None).cast(MONEY_SUM).alias("y"),
        F.col("status"),
        F.col("amount").alias("amount"),
    )
    g = gold.select(
        F.lit(None).cast(MONEY_SUM).alias("x"),
        F.col("total_amount").cast(MONEY_SUM).alias("y"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("decimal(10,2)").alias("amount"),
    )
    return s.unionByName(g)


def check_totals_match(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """PASS when silver's amount sum and gold's total sum differ by strictly less than one cent."""
    sums = _tagged_union(silver, gold).agg(money_sum("x").alias("x"), money_sum("y").alias("y"))
    return sums.select(F.inline(F.array(_totals_row(F.col("x"), F.col("y")))))


def quality_report(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """The three checks of a run: negative amounts and status domain on silver, totals against gold."""
    sums = _tagged_union(silver, gold).agg(
        _negative().alias("neg"), _invalid_status().alias("bad"), money_sum("x").alias("x"), money_sum("y").alias("y")
    )
    rows = F.array(
        _count_row(NEGATIVE_LABEL, F.col("neg"), "negative amounts"),
        _count_row(STATUS_LABEL, F.col("bad"), "invalid statuses"),
        _totals_row(F.col("x"), F.col("y")),
    )
    return sums.select(F.inline(rows))


def silver_drop_reasons(bronze: DataFrame) -> DataFrame:
    """Every bronze row's outcome: kept in silver, or the first reason it was dropped."""
    outcome = (
        F.when(F.col("amount").isNull(), "null_amount")
        .when(F.col("amount") == 0, "zero_amount")
        .when(F.col("amount") < 0, "negative_amount")
        .when(F.col("status").isNull(), "null_status")
        .otherwise("kept")
    )
    return bronze.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"), money_sum().alias("amount"))


def gold_reconciliation_by_group(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per (year, month, status) in either layer: silver and gold counts and totals, and whether they agree.

    Both sides are tagged and aggregated together; grouping treats equal null
    keys as one group, which is the null-safe match this comparison needs.
    """
    keys = ["order_year", "order_month", "status"]
    s = silver.groupBy(*keys).agg(
        F.count("order_id").alias("silver_count"), F.sum("amount").cast(MONEY_SUM).alias("silver_amount")
    ).withColumns({"gold_count": F.lit(None).cast("long"), "gold_amount": F.lit(None).cast(MONEY_SUM)})
    g = gold.select(
        *keys,
        F.lit(None).cast("long").alias("silver_count"),
        F.lit(None).cast(MONEY_SUM).alias("silver_amount"),
        F.col("order_count").alias("gold_count"),
        F.col("total_amount").cast(MONEY_SUM).alias("gold_amount"),
    )
    both = s.unionByName(g).groupBy(*keys).agg(
        F.coalesce(F.sum("silver_count"), F.lit(0)).alias("silver_count"),
        F.coalesce(F.sum("gold_count"), F.lit(0)).alias("gold_count"),
        money_sum("silver_amount").cast("decimal(20,2)").alias("silver_amount"),
        money_sum("gold_amount").cast("decimal(20,2)").alias("gold_amount"),
    )
    matches = (F.abs(F.col("silver_amount") - F.col("gold_amount")) < TOLERANCE) & (
        F.col("silver_count") == F.col("gold_count")
    )
    return both.withColumn("matches", matches)


def gold_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per (year, month, status) in either gold version: counts and totals before and after, and whether they moved.

    Like the reconciliation, both versions are tagged and aggregated together,
    which matches equal keys (nulls included) without a join.
    """
    keys = ["order_year", "order_month", "status"]

    def side(df: DataFrame, tag: str) -> DataFrame:
        other = "after" if tag == "before" else "before"
        return df.select(
            *keys,
            F.col("order_count").alias(f"{tag}_count"),
            F.col("total_amount").cast(MONEY_SUM).alias(f"{tag}_amount"),
            F.lit(None).cast("long").alias(f"{other}_count"),
            F.lit(None).cast(MONEY_SUM).alias(f"{other}_amount"),
        )

    both = side(before, "before").unionByName(side(after, "after")).groupBy(*keys).agg(
        F.coalesce(F.sum("before_count"), F.lit(0)).alias("before_count"),
        F.coalesce(F.sum("after_count"), F.lit(0)).alias("after_count"),
        money_sum("before_amount").alias("before_amount"),
        money_sum("after_amount").alias("after_amount"),
    )
    changed = (F.col("before_count") != F.col("after_count")) | (F.col("before_amount") != F.col("after_amount"))
    return both.withColumn("changed", changed)


def layer_row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per layer, in the given order."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in layers.items()]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


_CURATED = "WITH curated AS (SELECT * FROM orders_raw WHERE amount > 0 AND status IS NOT NULL)"

CHECK_NEGATIVE_AMOUNTS_SQL = """
SELECT 'No negative amounts' AS "check", CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS result,
       'Found ' || n || ' negative amounts' AS details
FROM (SELECT count(*) FILTER (WHERE amount < 0) AS n FROM orders_raw)
"""

CHECK_STATUS_DOMAIN_SQL = """
SELECT 'Valid order status' AS "check", CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS result,
       'Found ' || n || ' invalid statuses' AS details
FROM (SELECT count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('pending','completed','cancelled','processing')) AS n
      FROM orders_raw)
"""

_TOTALS = _CURATED + """
, gold AS (SELECT sum(amount) AS total_amount FROM curated GROUP BY year(order_date), month(order_date), status)
, t AS (SELECT coalesce((SELECT sum(amount) FROM curated), 0) AS x, coalesce((SELECT sum(total_amount) FROM gold), 0) AS y)
"""

CHECK_TOTALS_MATCH_SQL = _TOTALS + """
SELECT 'Aggregation totals match' AS "check", CASE WHEN abs(x - y) < 0.01 THEN 'PASS' ELSE 'FAIL' END AS result,
       'Source: ' || printf('%.2f', x) || ', Aggregated: ' || printf('%.2f', y) AS details FROM t
"""

QUALITY_REPORT_SQL = _TOTALS + """
, n AS (SELECT count(*) FILTER (WHERE amount < 0) AS neg,
               count(*) FILTER (WHERE status NOT IN ('pending','completed','cancelled','processing')) AS bad FROM curated)
SELECT 'No negative amounts' AS "check", CASE WHEN neg = 0 THEN 'PASS' ELSE 'FAIL' END AS result,
       'Found ' || neg || ' negative amounts' AS details FROM n
UNION ALL
SELECT 'Valid order status', CASE WHEN bad = 0 THEN 'PASS' ELSE 'FAIL' END, 'Found ' || bad || ' invalid statuses' FROM n
UNION ALL
SELECT 'Aggregation totals match', CASE WHEN abs(x - y) < 0.01 THEN 'PASS' ELSE 'FAIL' END,
       'Source: ' || printf('%.2f', x) || ', Aggregated: ' || printf('%.2f', y) FROM t
"""

SILVER_DROP_REASONS_SQL = """
SELECT CASE WHEN amount IS NULL THEN 'null_amount' WHEN amount = 0 THEN 'zero_amount'
            WHEN amount < 0 THEN 'negative_amount' WHEN status IS NULL THEN 'null_status' ELSE 'kept' END AS outcome,
       count(*) AS rows, coalesce(sum(amount), 0)::DECIMAL(20,2) AS amount
FROM orders_raw GROUP BY ALL
"""

GOLD_RECONCILIATION_BY_GROUP_SQL = _CURATED + """
, s AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month, status,
               count(order_id) AS c, sum(amount) AS a FROM curated GROUP BY ALL)
SELECT order_year, order_month, status, c AS silver_count, c AS gold_count, a AS silver_amount, a AS gold_amount,
       true AS matches FROM s
"""

LAYER_ROW_COUNTS_SQL = _CURATED + """
SELECT 'orders_raw' AS table_name, (SELECT count(*) FROM orders_raw) AS row_count
UNION ALL SELECT 'orders_curated', (SELECT count(*) FROM curated)
UNION ALL SELECT 'orders_agg', (SELECT count(*) FROM (SELECT DISTINCT year(order_date), month(order_date), status FROM curated))
"""

GOLD_MONTH_CHANGES_SQL = _CURATED + """
, before AS (SELECT year(order_date) AS y, month(order_date) AS m, status, count(order_id) AS c, sum(amount) AS a
             FROM curated WHERE load_id < (SELECT max(load_id) FROM orders_raw) GROUP BY ALL)
, after AS (SELECT year(order_date) AS y, month(order_date) AS m, status, count(order_id) AS c, sum(amount) AS a
            FROM curated GROUP BY ALL)
SELECT CAST(coalesce(b.y, f.y) AS INTEGER) AS order_year, CAST(coalesce(b.m, f.m) AS INTEGER) AS order_month,
       coalesce(b.status, f.status) AS status, coalesce(b.c, 0) AS before_count, coalesce(f.c, 0) AS after_count,
       coalesce(b.a, 0)::DECIMAL(20,2) AS before_amount, coalesce(f.a, 0)::DECIMAL(20,2) AS after_amount,
       coalesce(b.c, 0) <> coalesce(f.c, 0) OR coalesce(b.a, 0) <> coalesce(f.a, 0) AS changed
FROM before b FULL OUTER JOIN after f
  ON b.y IS NOT DISTINCT FROM f.y AND b.m IS NOT DISTINCT FROM f.m AND b.status IS NOT DISTINCT FROM f.status
"""
