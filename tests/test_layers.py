import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.model import BRONZE, GOLD, NIGHTLY_RUN, SILVER, RunContext
from orderlake.operators import curate
from orderlake.operators.sales import gold_orders
from orderlake.plans import incremental, pipeline
from orderlake.plans.layers import LayerStore, UnknownEnvironment, resolve_namespace
from orderlake.session import fresh_dir
from orderlake.sources.tables import read_environments, read_orders
from tests.oracle import assert_matches_sql

CASES = [
    (pipeline, "nightly_elt_run"),
    (pipeline, "bootstrap_layers"),
    (pipeline, "write_layer"),
    (pipeline, "read_layer"),
    (pipeline, "restore_previous_layer"),
    (pipeline, "preview_layer"),
    (incremental, "incremental_bronze_load"),
    (incremental, "incremental_gold_refresh"),
    (incremental, "backfill_gold_months"),
    (incremental, "partitioned_silver_export"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_layer_jobs_match_expected_sql(spark, sf_tiny, module, name):
    df = getattr(jobs, f"run_{name}")(spark, sf_tiny)
    assert_matches_sql(df, sf_tiny, getattr(module, f"{name.upper()}_SQL"))


def _store(spark, folder, env="dev", root=None, prefix="t_"):
    ns = resolve_namespace(read_environments(spark, folder), env)
    return LayerStore(spark, root or fresh_dir(spark, "test-layers"), ns, prefix)


def test_rewrite_replaces_and_failed_write_keeps_last_good(spark, sf_tiny):
    store = _store(spark, sf_tiny)
    store.ensure()
    orders = read_orders(spark, sf_tiny)
    n = orders.count()
    assert store.write(BRONZE, orders) == n
    assert store.write(BRONZE, orders) == n
    assert store.read(BRONZE).count() == n
    broken = orders.withColumn("amount", F.when(F.col("load_id") > 0, F.raise_error(F.lit("load failed"))))
    with pytest.raises(Exception):
        store.write(BRONZE, broken)
    assert store.read(BRONZE).count() == n


def test_restore_returns_previous_version(spark, sf_tiny):
    store = _store(spark, sf_tiny)
    orders = read_orders(spark, sf_tiny)
    store.ensure()
    store.write(BRONZE, orders.limit(7))
    store.write(BRONZE, orders)
    store.restore_previous(BRONZE)
    assert store.read(BRONZE).count() == 7


def test_bootstrap_keeps_existing_rows_and_other_environments(spark, sf_tiny):
    root = fresh_dir(spark, "test-layers")
    dev = _store(spark, sf_tiny, "dev", root, "iso_")
    prod = _store(spark, sf_tiny, "prod", root, "iso_")
    orders = read_orders(spark, sf_tiny)
    dev.ensure()
    dev.write(BRONZE, orders)
    counts = {r.table_name: r.row_count for r in pipeline.bootstrap_layers(dev).collect()}
    assert counts == {BRONZE: orders.count(), SILVER: 0, GOLD: 0}
    assert not spark.catalog.tableExists(prod.view_name(BRONZE))
    prod.ensure()
    assert prod.read(BRONZE).count() == 0


def test_unknown_environment_raises(spark, sf_tiny):
    envs = read_environments(spark, sf_tiny)
    with pytest.raises(UnknownEnvironment):
        resolve_namespace(envs, "Dev")
    assert resolve_namespace(envs, None) == resolve_namespace(envs, "dev")


def test_nightly_run_is_repeatable_and_schemas_hold(spark, sf_tiny):
    store = _store(spark, sf_tiny, prefix="rerun_")
    orders = read_orders(spark, sf_tiny)
    ctx = RunContext.at("2027-02-01 02:00:00")
    first = {r.table_name: r.row_count for r in pipeline.nightly_elt_run(store, orders, ctx).counts.collect()}
    second = pipeline.nightly_elt_run(store, orders, ctx)
    assert {r.table_name: r.row_count for r in second.counts.collect()} == first
    checks = store.schema_check().collect()
    assert len(checks) == 32 and all(r.ok for r in checks)
    assert [r.result for r in second.report.collect()] == ["PASS", "FAIL", "PASS"]


def test_incremental_bronze_rerun_adds_nothing(spark, sf_tiny):
    orders = read_orders(spark, sf_tiny)
    loader = incremental.IncrementalBronzeLoad(spark, fresh_dir(spark, "test-incremental"))
    loads = sorted(r.load_id for r in orders.select("load_id").distinct().collect())
    mid = loads[len(loads) // 2]
    loader.load(orders, up_to_load_id=mid)
    assert loader.last_committed() == mid
    loader.load(orders, up_to_load_id=mid, after_load_id=loads[0] - 1)
    loader.load(orders)
    assert loader.read().count() == orders.count()
    assert loader.last_committed() == loads[-1]


def test_nightly_run_without_source_uses_generated_orders(spark, sf_tiny):
    store = _store(spark, sf_tiny, prefix="generated_")
    result = pipeline.nightly_elt_run(store, None, RunContext.at("2001-08-01 02:00:00"))
    counts = {r.table_name: r.row_count for r in result.counts.collect()}
    assert counts[BRONZE] == counts[SILVER] == 1000
    assert [r.result for r in result.report.collect()] == ["PASS", "PASS", "PASS"]


def test_incremental_gold_rewrites_only_touched_months(spark, sf_small):
    import os

    from orderlake.operators.curate import curate_orders

    ctx = RunContext.at("2027-02-01 02:00:00")
    orders = read_orders(spark, sf_small)
    last = orders.agg(F.max("load_id")).first()[0]
    gold = incremental.MonthlyGold(spark, fresh_dir(spark, "test-gold"))
    gold.refresh(curate_orders(orders.where(F.col("load_id") < last), ctx), ctx)

    def stamps():
        out = {}
        for root, _, files in os.walk(gold.path):
            for f in files:
                if f.endswith(".parquet"):
                    out.setdefault(os.path.relpath(root, gold.path), []).append(os.stat(os.path.join(root, f)).st_mtime_ns)
        return out

    before = stamps()
    silver = curate_orders(orders, ctx)
    new_rows = silver.where(F.col("load_id") == last)
    touched = {
        f"order_year={r.order_year}/order_month={r.order_month}"
        for r in incremental.touched_months(new_rows).collect()
    }
    gold.refresh(silver, ctx, months=incremental.touched_months(new_rows))
    after = stamps()
    assert touched and set(before) - touched
    assert all(after[m] == before[m] for m in set(before) - touched)
    assert all(after[m] != before.get(m) for m in touched)
    full = sorted(repr(tuple(r)) for r in gold_orders(silver, ctx).collect())
    assert sorted(repr(tuple(r)) for r in gold.read().collect()) == full


def test_nightly_run_stores_its_quality_report(spark, sf_small):
    store, result = jobs._nightly(spark, sf_small, NIGHTLY_RUN, "test")
    assert result.report.count() == 3
    assert store.reports().select("run_ts").distinct().count() == 1


def test_schema_check_reports_an_extra_stored_column(spark, sf_small):
    store = jobs.sandbox_store(spark, sf_small)
    store.ensure()
    spark.sql(f"CREATE OR REPLACE VIEW {store.view_name('orders_agg')} AS SELECT *, 1 AS surplus FROM {store._version_table('orders_agg', 1)}")
    assert [r.column_name for r in store.schema_check().where("NOT ok").collect()] == ["surplus"]


def test_months_without_silver_rows_leave_gold(spark, sf_small):
    gold = incremental.MonthlyGold(spark, tempfile.mkdtemp())
    silver = curate.curate_orders(read_orders(spark, sf_small), NIGHTLY_RUN)
    gold.refresh(silver, NIGHTLY_RUN)
    emptied = silver.where("NOT (order_year = 2025 AND order_month = 3)")
    year = incremental.backfill_gold_months(gold, emptied, NIGHTLY_RUN, dt.date(2025, 1, 1), dt.date(2025, 12, 1))
    assert sorted(r.order_month for r in year.select("order_month").distinct().collect()) == [m for m in range(1, 13) if m != 3]


def test_a_refresh_reads_only_the_files_of_its_months(spark, sf_small):
    orders = read_orders(spark, sf_small)
    last = orders.agg(F.max("load_id")).first()[0]
    silver = incremental.MonthlySilver(spark, tempfile.mkdtemp())
    silver.add(curate.curate_orders(orders.where(F.col("load_id") < last), NIGHTLY_RUN), 0)
    gold = incremental.MonthlyGold(spark, tempfile.mkdtemp())
    gold.refresh(silver.read(), NIGHTLY_RUN)
    for _ in range(2):  # taken in again, a load adds nothing
        months = silver.add(curate.curate_orders(orders.where(F.col("load_id") == last), NIGHTLY_RUN), last)
    rows = curate.curate_orders(orders, NIGHTLY_RUN)
    assert silver.read().count() == rows.count()

    touched = {f"order_year={r.order_year}/order_month={r.order_month}" for r in months.collect()}
    others = [f for f in Path(silver.path).rglob("*.parquet") if str(f.parent.parent.relative_to(silver.path)) not in touched]
    assert touched and others
    for file in others:  # made unreadable on purpose: reading any of them fails
        file.write_bytes(b"damaged")
    gold.refresh(silver.read(months), NIGHTLY_RUN, months)
    assert sorted(map(repr, gold.read().collect())) == sorted(map(repr, gold_orders(rows, NIGHTLY_RUN).select(gold.read().columns).collect()))
