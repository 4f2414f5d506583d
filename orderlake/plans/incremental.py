"""Incremental and partial refreshes: new loads into bronze, touched months into gold.

Bronze is stored partitioned by ``load_id`` and gold and the silver export by
``(order_year, order_month)``.  Every write uses dynamic partition overwrite,
so it replaces exactly the partitions it produces: rerunning a load or a
month after a stop rewrites the same partitions and never duplicates rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.model import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA, RunContext
from orderlake.operators.sales import gold_orders

MONTH_KEYS = ["order_year", "order_month"]


def _overwrite_partitions(df: DataFrame, path: str, keys: list[str]) -> None:
    # Rebalancing gathers each partition's rows into few files and splits the large ones.
    placed = df.hint("rebalance", *[F.col(k) for k in keys])
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class IncrementalBronzeLoad:
    """Copies each new range of loads from a source into a bronze table, once.

    Progress is a small append-only log of committed ranges next to the data.
    A range is committed only after its partitions are written, and a rerun
    overwrites the same ``load_id`` partitions, so a restart resumes after the
    last committed load without losing or repeating rows.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.target = target.rstrip("/")
        self.progress = f"{self.target}/_progress"
        self.data = f"{self.target}/data"

    def last_committed(self) -> int | None:
        try:
            log = self.spark.read.schema("after_load_id long, up_to_load_id long, committed_at string").json(self.progress)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        row = log.agg(F.max("up_to_load_id").alias("last")).first()
        return None if row is None else row["last"]

    def load(self, source: DataFrame, up_to_load_id: int | None = None, after_load_id: int | None = None) -> DataFrame:
        """Write source rows with after < load_id <= up_to; return exactly those rows."""
        after = self.last_committed() if after_load_id is None else after_load_id
        rows = source.where(F.col("load_id") > after) if after is not None else source
        if up_to_load_id is None:
            up_to_load_id = rows.agg(F.max("load_id")).first()[0]
            if up_to_load_id is None:
                return self._range(after, after)
        rows = rows.where(F.col("load_id") <= up_to_load_id)
        _overwrite_partitions(rows.select(*BRONZE_SCHEMA.fieldNames()), self.data, ["load_id"])
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        self.spark.createDataFrame(
            [(after, up_to_load_id, stamp)], "after_load_id long, up_to_load_id long, committed_at string"
        ).coalesce(1).write.mode("append").json(self.progress)
        return self._range(after, up_to_load_id)

    def _range(self, after: int | None, up_to: int | None) -> DataFrame:
        rows = self.read()
        if after is not None:
            rows = rows.where(F.col("load_id") > after)
        if up_to is not None:
            rows = rows.where(F.col("load_id") <= up_to)
        return rows

    def read(self) -> DataFrame:
        return _read_partitioned(self.spark, self.data, BRONZE_SCHEMA)


class MonthlySilver:
    """Silver stored by order month, so that a refresh of a few months reads only their files.

    Within a month each load has a folder of its own.  A load that is taken in
    again after a stop replaces its own rows and repeats none.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(T.StructType(SILVER_SCHEMA.fields + [T.StructField("load", T.LongType())])).parquet(self.path)

    def add(self, silver: DataFrame, load: int) -> DataFrame:
        """Store the curated rows of one load; return the months that they fall into."""
        rows = silver.select(*SILVER_SCHEMA.fieldNames(), F.lit(load).cast("long").alias("load"))
        _overwrite_partitions(rows, self.path, [*MONTH_KEYS, "load"])
        return touched_months(self._stored().where(F.col("load") == load))

    def read(self, months: DataFrame | None = None) -> DataFrame:
        """All rows, or those of ``months`` (rows of order_year, order_month; null is the month of undated orders)."""
        stored = self._stored()
        if months is not None:
            # One number per calendar month: known before the scan, they keep it out of all other folders.
            month = F.coalesce(F.col("order_year") * 12 + F.col("order_month"), F.lit(-1))
            stored = stored.where(month.isin([row[0] for row in months.select(month).distinct().collect()]))
        return stored.select(*SILVER_SCHEMA.fieldNames())


class MonthlyGold:
    """Gold stored by order month, so single months can be recomputed in place.

    A write replaces the months it has rows for.  So that a month without
    silver rows loses its old figures too, each month asked for also gets one
    marker row without a report time, which readers leave out.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def refresh(self, silver: DataFrame, ctx: RunContext, months: DataFrame | None = None) -> None:
        """Recompute gold for ``months`` (rows of order_year, order_month), or all months, from silver.

        ``months`` holds one row per calendar month touched, so the semi join
        against it is small whatever the order volume.
        """
        if months is not None:
            keys = months.select(*MONTH_KEYS).distinct()
            cond = [silver[k].eqNullSafe(keys[k]) for k in MONTH_KEYS]
            silver = silver.join(keys, cond, "left_semi")
        rows = gold_orders(silver, ctx)
        if months is not None:
            rows = rows.unionByName(keys, allowMissingColumns=True)
        _overwrite_partitions(rows, self.path, MONTH_KEYS)

    def read(self) -> DataFrame:
        return _read_partitioned(self.spark, self.path, GOLD_SCHEMA).where(F.col("report_timestamp").isNotNull())


def touched_months(silver_rows: DataFrame) -> DataFrame:
    """The (order_year, order_month) pairs that some rows fall into."""
    return silver_rows.select(*MONTH_KEYS).distinct()


class MonthlyCustomers:
    """A small summary of the ordering customers of each month, from which any span of months is answered.

    Distinct counts of single months can't be added up, because a customer may
    order in several.  Their sketches can be merged, with a standard error of
    about one percent whatever the number of customers or months.
    """

    SKETCH_BITS = 14

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def refresh(self, silver: DataFrame, months: DataFrame | None = None) -> None:
        """Renew the summaries of ``months`` (rows of order_year, order_month), or of all months, from silver."""
        known = silver.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        if months is not None:
            known = known.join(months.select(*MONTH_KEYS).distinct(), MONTH_KEYS, "left_semi")
        sketches = known.groupBy(*MONTH_KEYS).agg(F.hll_sketch_agg("customer_id", self.SKETCH_BITS).alias("customers"))
        if months is not None:  # a month without orders keeps no old figures
            sketches = sketches.unionByName(months.where("order_year is not null").select(*MONTH_KEYS).distinct(), allowMissingColumns=True)
        _overwrite_partitions(sketches, self.path, MONTH_KEYS)

    def spans(self) -> DataFrame:
        """Estimated distinct customers from every month with orders to every same or later one."""
        stored = self.spark.read.schema("customers binary, order_year int, order_month int").parquet(self.path).where("customers is not null")
        # One row per month, so ordering them all in one task is cheap.
        so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        months = stored.select(F.make_date("order_year", "order_month", F.lit(1)).alias("month"), "customers")
        started = months.withColumn("starts", F.collect_list("month").over(so_far)).withColumn("from_month", F.explode("starts"))
        merged = F.hll_union_agg("customers").over(Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return started.select("from_month", F.col("month").alias("to_month"), F.hll_sketch_estimate(merged).alias("customers"))


def month_range_filter(from_month: dt.date, to_month: dt.date):
    """Rows whose order month lies between two month starts, inclusive; null dates are outside."""
    start = F.lit(from_month.replace(day=1).isoformat()).cast("date")
    end = F.add_months(F.lit(to_month.replace(day=1).isoformat()).cast("date"), 1)
    return (F.col("order_date") >= start) & (F.col("order_date") < end)


def backfill_gold_months(gold: MonthlyGold, silver: DataFrame, ctx: RunContext, from_month: dt.date, to_month: dt.date) -> DataFrame:
    """Recompute the gold months in range from silver, replace them, and return them as stored."""
    in_range = month_range_filter(from_month, to_month)
    lo = from_month.year * 12 + from_month.month
    hi = to_month.year * 12 + to_month.month
    months = gold.spark.range(lo - 1, hi).select(
        F.floor(F.col("id") / 12).cast("int").alias("order_year"), (F.col("id") % 12 + 1).cast("int").alias("order_month")
    )
    gold.refresh(silver.where(in_range), ctx, months)
    index = F.col("order_year") * 12 + F.col("order_month")
    return gold.read().where((index >= lo) & (index <= hi))


def export_partitioned_silver(silver: DataFrame, path: str) -> DataFrame:
    """Write silver one folder per (order_year, order_month) and report what each folder holds."""
    spark = silver.sparkSession
    _overwrite_partitions(silver.select(*SILVER_SCHEMA.fieldNames()), path, MONTH_KEYS)
    stored = _read_partitioned(spark, path, SILVER_SCHEMA)
    return stored.groupBy(*MONTH_KEYS).agg(F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("total_amount"))


# Expected-result SQL (DuckDB dialect) over orders_raw; the run instant is 2027-02-01 02:00:00 UTC.
INCREMENTAL_BRONZE_LOAD_SQL = "SELECT * FROM orders_raw"

_GOLD = """
WITH g AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month, status,
         count(order_id) AS order_count, sum(amount) AS total_amount, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
         TIMESTAMPTZ '2027-02-01 02:00:00+00' AS report_timestamp
  FROM orders_raw WHERE amount > 0 AND status IS NOT NULL GROUP BY ALL)
"""

INCREMENTAL_GOLD_REFRESH_SQL = _GOLD + "SELECT * FROM g"

BACKFILL_GOLD_MONTHS_SQL = _GOLD + "SELECT * FROM g WHERE order_year = 2025"

PARTITIONED_SILVER_EXPORT_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS row_count, sum(amount) AS total_amount
FROM orders_raw WHERE amount > 0 AND status IS NOT NULL GROUP BY ALL
"""

# Exact counts; the stored summaries stay within five percent of them.
DISTINCT_CUSTOMERS_BY_SPAN_SQL = """
WITH o AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS m, customer_id FROM orders_raw
           WHERE amount > 0 AND status IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL),
months AS (SELECT DISTINCT m FROM o)
SELECT a.m AS from_month, b.m AS to_month, count(DISTINCT o.customer_id) AS customers
FROM months a JOIN months b ON a.m <= b.m JOIN o ON o.m BETWEEN a.m AND b.m GROUP BY ALL
"""
