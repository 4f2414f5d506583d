import datetime as dt

from pyspark.sql import functions as F

from orderlake.model import ALLOWED_STATUSES, BRONZE_SCHEMA, RunContext
from orderlake.sources.generator import generate_orders

CTX = RunContext.at("2001-08-01 02:00:00")


def test_generated_rows_stay_in_range(spark):
    df = generate_orders(spark, CTX, n=1000, seed=42)
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in BRONZE_SCHEMA]
    rows = df.collect()
    assert [r.order_id for r in sorted(rows, key=lambda r: r.order_id)] == list(range(1, 1001))
    assert all(1 <= r.customer_id <= 100 for r in rows)
    assert all(10 <= float(r.amount) <= 1000 for r in rows)
    assert {r.status for r in rows} <= set(ALLOWED_STATUSES)
    assert all(dt.timedelta(0) <= r.updated_at - r.created_at <= dt.timedelta(hours=24) for r in rows)
    assert all(dt.date(2000, 8, 1) <= r.order_date <= dt.date(2001, 8, 1) for r in rows)


def test_generation_ignores_partitioning(spark):
    a = generate_orders(spark, CTX, n=500, seed=7).collect()
    b = generate_orders(spark, CTX, n=500, seed=7).repartition(13).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    c = generate_orders(spark, CTX, n=500, seed=8).collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_first_row_follows_the_recipe(spark):
    first = generate_orders(spark, CTX, n=1000, seed=42).where(F.col("order_id") == 1).first()
    assert (first.customer_id, str(first.order_date), str(first.amount), first.status) == (5, "2000-08-04", "840.21", "processing")


def test_scale_settings_grow_with_input():
    from orderlake.session import scale_settings

    small = scale_settings(10 << 30, 8)
    big = scale_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 40
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
