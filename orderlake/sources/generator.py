"""Synthetic bronze orders for demonstrations and load tests.

Rows come from ``spark.range``, so generation is spread over the cluster and
never passes through the driver.  Every field is drawn from a hash of the
seed, the field name and the order id, so the same seed gives the same rows
however the range is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import run_timestamp, utc_date
from orderlake.model import ALLOWED_STATUSES, BRONZE_SCHEMA, MONEY, RunContext

CUSTOMERS = 100
DAYS_BACK = 365
MAX_UPDATE_HOURS = 24
# Amounts in cents, from 10.00 to 1000.00 inclusive.
MIN_CENTS = 1_000
MAX_CENTS = 100_000


def _draw(seed: int, name: str) -> Column:
    """A non-negative integer: the first eight hex digits of md5('<seed>:<field>:<order_id>')."""
    key = F.concat(F.lit(f"{seed}:{name}:"), F.col("order_id").cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def generate_orders(spark: SparkSession, ctx: RunContext, n: int = 1000, seed: int = 42, load_id: int = 1) -> DataFrame:
    """``n`` bronze orders with ids 1..n, dated up to a year before the run, amounts 10.00 to 1000.00."""
    base = spark.range(1, n + 1).withColumnRenamed("id", "order_id")
    created = run_timestamp(ctx) - F.make_dt_interval(_draw(seed, "days") % (DAYS_BACK + 1))
    statuses = F.array(*[F.lit(s) for s in ALLOWED_STATUSES])
    rows = base.select(
        "order_id",
        (F.lit(1) + _draw(seed, "customer") % CUSTOMERS).alias("customer_id"),
        created.alias("created_at"),
        ((F.lit(MIN_CENTS) + _draw(seed, "amount") % (MAX_CENTS - MIN_CENTS + 1)) / 100).cast(MONEY).alias("amount"),
        F.element_at(statuses, (_draw(seed, "status") % len(ALLOWED_STATUSES) + 1).cast("int")).alias("status"),
        (created + F.make_dt_interval(F.lit(0), _draw(seed, "hours") % (MAX_UPDATE_HOURS + 1))).alias("updated_at"),
    )
    return rows.select(
        "order_id",
        "customer_id",
        utc_date("created_at").alias("order_date"),
        "amount",
        "status",
        "created_at",
        "updated_at",
        run_timestamp(ctx).alias("ingested_at"),
        F.lit(load_id).cast("long").alias("load_id"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in BRONZE_SCHEMA.fields])
