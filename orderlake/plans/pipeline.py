"""The nightly full refresh of one environment: bronze, silver, gold, checks, counts.

Each stage reads the layer the previous stage *stored*, as the nightly job
does, so a stage can be rerun on its own after a failure.  Quality checks are
advisory: stored as the run's report, never raised; a schema mismatch of a stored layer,
however, fails the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderlake.model import BRONZE, GOLD, SILVER, RunContext
from orderlake.operators.curate import curate_orders
from orderlake.operators.quality import quality_report
from orderlake.operators.sales import gold_orders
from orderlake.operators.versions import merge_order_updates, rejected_order_changes
from orderlake.plans.layers import LayerStore
from orderlake.sources.generator import generate_orders
from orderlake.sources.landing import bad_rows, classify_lines, first_deliveries, good_rows

# Rows of each stored layer that a run returns for a first look.
PREVIEW_ROWS = {BRONZE: 5, SILVER: 5, GOLD: 10}
# Versions of each layer that a run leaves: its own and the last good one before it.
KEPT_VERSIONS = 2


class LayerSchemaMismatch(RuntimeError):
    """A stored layer's columns or types differ from its declaration."""


@dataclass(frozen=True)
class RunResult:
    bronze: DataFrame
    silver: DataFrame
    gold: DataFrame
    report: DataFrame
    counts: DataFrame
    written: dict[str, int]
    previews: dict[str, list[Row]]


def bootstrap_layers(store: LayerStore) -> DataFrame:
    """Create the namespace and missing layers; report each layer's row count afterwards."""
    store.ensure()
    return store.row_counts()


def assert_layer_schemas(store: LayerStore) -> None:
    bad = [r for r in store.schema_check().collect() if not r["ok"]]
    if bad:
        raise LayerSchemaMismatch(
            "; ".join(f"{r['table_name']}.{r['column_name']}: expected {r['expected_type']}, found {r['actual_type']}" for r in bad)
        )


def nightly_elt_run(store: LayerStore, bronze_source: DataFrame | None, ctx: RunContext, keep: int = KEPT_VERSIONS) -> RunResult:
    """Full refresh: store bronze, curate silver from it, aggregate gold from silver, then check.

    Without a source, bronze is a generated batch of sample orders for the run.
    Of each layer the newest ``keep`` versions stay stored.
    """
    if bronze_source is None:
        bronze_source = generate_orders(store.spark, ctx)
    store.ensure()
    written = {BRONZE: store.write(BRONZE, bronze_source, ctx.run_ts_text)}
    return _refresh_reports(store, store.read(BRONZE), written, ctx, keep)


def landing_to_gold_run(
    store: LayerStore, orders: DataFrame, landing: DataFrame, updates: DataFrame, ctx: RunContext, keep: int = KEPT_VERSIONS
) -> RunResult:
    """Refresh all layers from everything received, so that gold counts each order once with its latest values.

    Bronze takes the bronze orders and the good landing lines; silver holds
    current orders, with the change feed applied.  Bad lines and changes that
    cannot apply are kept beside the layers with their reason.
    """
    store.ensure()
    lines = classify_lines(first_deliveries(landing))
    store.set_aside("landing-quarantine", bad_rows(lines))
    received = good_rows(lines).drop("file_name", "line_no")
    written = {BRONZE: store.write(BRONZE, orders.unionByName(received, allowMissingColumns=True), ctx.run_ts_text)}
    bronze = store.read(BRONZE)
    store.set_aside("rejected-changes", rejected_order_changes(bronze, updates))
    current = merge_order_updates(bronze, updates).withColumns(
        {"ingested_at": F.lit(None).cast("timestamp"), "load_id": F.lit(None).cast("long")}
    )
    return _refresh_reports(store, current, written, ctx, keep)


def _refresh_reports(store: LayerStore, orders: DataFrame, written: dict[str, int], ctx: RunContext, keep: int) -> RunResult:
    """Store silver from ``orders`` and gold from silver, then check and report on what was stored."""
    written[SILVER] = store.write(SILVER, curate_orders(orders, ctx), ctx.run_ts_text)
    written[GOLD] = store.write(GOLD, gold_orders(store.read(SILVER), ctx), ctx.run_ts_text)
    assert_layer_schemas(store)
    store.retire(keep)
    silver, gold = store.read(SILVER), store.read(GOLD)
    store.save_report(quality_report(silver, gold), ctx.run_ts_text)
    return RunResult(
        bronze=store.read(BRONZE),
        silver=silver,
        gold=gold,
        report=store.reports().where(F.col("run_ts") == F.lit(ctx.run_ts)).drop("run_ts"),
        # Each count was taken from the committed version table right after its write.
        counts=store.spark.createDataFrame(list(written.items()), "table_name string, row_count long"),
        written=written,
        previews={layer: store.read(layer).take(n) for layer, n in PREVIEW_ROWS.items()},
    )


def nightly_quality_history(store: LayerStore, orders: DataFrame, runs: list[RunContext]) -> DataFrame:
    """Run the nightly refresh at each instant over the orders received by then; return all stored quality reports."""
    for ctx in sorted(runs, key=lambda run: run.run_ts):
        nightly_elt_run(store, orders.where(F.col("ingested_at") <= F.lit(ctx.run_ts)), ctx)
    return store.reports().select("run_ts", "check", "result", "details")


def nightly_runs_with_retention(store: LayerStore, orders: DataFrame, runs: list[RunContext], keep: int = KEPT_VERSIONS) -> DataFrame:
    """Run the nightly refresh at each instant over the orders received by then; return the layer versions still stored."""
    for ctx in sorted(runs, key=lambda run: run.run_ts):
        nightly_elt_run(store, orders.where(F.col("ingested_at") <= F.lit(ctx.run_ts)), ctx, keep)
    return store.stored_versions()


def preview(df: DataFrame, n: int = 5, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order (planned as a distributed top-n), or any ``n`` rows."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def bronze_preview_order(columns: list[str]) -> list:
    """Smallest order id first (null ids last), ties by updated_at, ingested_at, then table order."""
    first = ["order_id", "updated_at", "ingested_at"]
    rest = [c for c in columns if c not in first]
    return [F.col(c).asc_nulls_last() for c in first + rest]


# Expected-result SQL (DuckDB dialect) over orders_raw for the stored-layer jobs.
NIGHTLY_ELT_RUN_SQL = """
SELECT 'orders_raw' AS table_name, (SELECT count(*) FROM orders_raw) AS row_count
UNION ALL SELECT 'orders_curated', (SELECT count(*) FROM orders_raw WHERE amount > 0 AND status IS NOT NULL)
UNION ALL SELECT 'orders_agg', (SELECT count(*) FROM (SELECT DISTINCT year(order_date), month(order_date), status
                                                      FROM orders_raw WHERE amount > 0 AND status IS NOT NULL))
"""

BOOTSTRAP_LAYERS_SQL = """
SELECT * FROM (VALUES ('orders_raw', 0), ('orders_curated', 0), ('orders_agg', 0)) t(table_name, row_count)
"""

WRITE_LAYER_SQL = "SELECT 'orders_raw' AS table_name, count(*) AS row_count FROM orders_raw"

READ_LAYER_SQL = "SELECT * FROM orders_raw"

RESTORE_PREVIOUS_LAYER_SQL = "SELECT * FROM orders_raw WHERE load_id <= (SELECT max(load_id) - 1 FROM orders_raw)"

PREVIEW_LAYER_SQL = """
SELECT * FROM orders_raw
ORDER BY order_id NULLS LAST, updated_at NULLS LAST, ingested_at NULLS LAST, customer_id NULLS LAST,
         order_date NULLS LAST, amount NULLS LAST, status NULLS LAST, created_at NULLS LAST, load_id NULLS LAST
LIMIT 5
"""

RETIRE_LAYER_VERSIONS_SQL = """
WITH runs(versions_back, run_ts) AS (VALUES (0, TIMESTAMPTZ '2027-03-01 02:00:00+00'), (1, TIMESTAMPTZ '2026-07-01 02:00:00+00')),
bronze AS (SELECT r.*, o.* FROM runs r JOIN orders_raw o ON o.ingested_at AT TIME ZONE 'UTC' <= r.run_ts AT TIME ZONE 'UTC'),
silver AS (SELECT * FROM bronze WHERE amount > 0 AND status IS NOT NULL),
gold AS (SELECT versions_back, run_ts, sum(amount) AS amount FROM silver GROUP BY versions_back, run_ts, year(order_date), month(order_date), status)
SELECT 'orders_raw' AS table_name, versions_back, run_ts, count(*) AS row_count, sum(amount) AS amount FROM bronze GROUP BY ALL
UNION ALL SELECT 'orders_curated', versions_back, run_ts, count(*), sum(amount) FROM silver GROUP BY ALL
UNION ALL SELECT 'orders_agg', versions_back, run_ts, count(*), sum(amount) FROM gold GROUP BY ALL
"""

LAYER_SCHEMA_CHECK_SQL = """
SELECT table_name, column_name, CAST(position AS INTEGER) AS position, expected_type, expected_type AS actual_type, true AS ok
FROM (VALUES
  ('orders_raw', 'order_id', 1, 'bigint'), ('orders_raw', 'customer_id', 2, 'bigint'),
  ('orders_raw', 'order_date', 3, 'date'), ('orders_raw', 'amount', 4, 'decimal(10,2)'),
  ('orders_raw', 'status', 5, 'string'), ('orders_raw', 'created_at', 6, 'timestamp'),
  ('orders_raw', 'updated_at', 7, 'timestamp'), ('orders_raw', 'ingested_at', 8, 'timestamp'),
  ('orders_raw', 'load_id', 9, 'bigint'),
  ('orders_curated', 'order_id', 1, 'bigint'), ('orders_curated', 'customer_id', 2, 'bigint'),
  ('orders_curated', 'order_date', 3, 'date'), ('orders_curated', 'amount', 4, 'decimal(10,2)'),
  ('orders_curated', 'status', 5, 'string'), ('orders_curated', 'created_at', 6, 'timestamp'),
  ('orders_curated', 'updated_at', 7, 'timestamp'), ('orders_curated', 'ingested_at', 8, 'timestamp'),
  ('orders_curated', 'load_id', 9, 'bigint'), ('orders_curated', 'order_year', 10, 'int'),
  ('orders_curated', 'order_month', 11, 'int'), ('orders_curated', 'order_quarter', 12, 'int'),
  ('orders_curated', 'days_since_order', 13, 'int'), ('orders_curated', 'is_recent_order', 14, 'boolean'),
  ('orders_curated', 'is_high_value', 15, 'boolean'), ('orders_curated', 'processing_timestamp', 16, 'timestamp'),
  ('orders_agg', 'order_year', 1, 'int'), ('orders_agg', 'order_month', 2, 'int'),
  ('orders_agg', 'status', 3, 'string'), ('orders_agg', 'order_count', 4, 'bigint'),
  ('orders_agg', 'total_amount', 5, 'decimal(20,2)'), ('orders_agg', 'avg_amount', 6, 'double'),
  ('orders_agg', 'report_timestamp', 7, 'timestamp')
) t(table_name, column_name, position, expected_type)
"""
