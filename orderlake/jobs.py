"""Runnable jobs: each reads the input tables from a folder and returns its result.

Every job takes ``(spark, folder)`` where ``folder`` holds the input tables as
``<name>.parquet`` (orders_raw, order_updates, order_landing, environments),
and returns a lazy DataFrame.  Jobs that store layers or run streams keep
their state below the shared folder named by ``spark.checkpoint.dir``.

Clocked jobs use :data:`orderlake.model.NIGHTLY_RUN` unless a ``ctx`` is given.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import utc_date
from orderlake.model import BRONZE, GOLD, NIGHTLY_RUN, SILVER, RunContext
from orderlake.operators import approx, curate, customers, models, profiling, quality, sales, timeseries, versions
from orderlake.operators.differences import row_differences
from orderlake.plans import erasure, incremental, pipeline, seeding
from orderlake.plans.layers import LayerStore, resolve_namespace
from orderlake.plans.ledger import GoldLedger
from orderlake.plans.order_tables import OrderTables, change_feed_effect
from orderlake.session import fresh_dir
from orderlake.sources import landing
from orderlake.sources.tables import read_environments, read_landing, read_landing_files, read_orders, read_updates
from orderlake.streaming import aggregates, landing_to_bronze, order_upserts


def _silver(spark: SparkSession, folder: str, ctx: RunContext) -> DataFrame:
    return curate.curate_orders(read_orders(spark, folder), ctx)


# --- silver and gold -------------------------------------------------------


def run_curate_orders(spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN) -> DataFrame:
    """Silver from bronze (positive amount and a status, plus derived columns), stored and read back."""
    store = sandbox_store(spark, folder)
    store.write(SILVER, _silver(spark, folder, ctx))
    return store.read(SILVER)


def run_monthly_sales(spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN) -> DataFrame:
    """Monthly sales per year, month and status over silver."""
    return sales.monthly_sales(_silver(spark, folder, ctx), ctx)


def run_gold_orders(spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN) -> DataFrame:
    """The gold layer over silver, stored (replacing earlier contents) and read back."""
    store = sandbox_store(spark, folder)
    store.write(GOLD, sales.gold_orders(_silver(spark, folder, ctx), ctx))
    return store.read(GOLD)


# --- sales reports ---------------------------------------------------------


def run_daily_sales_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_sales_by_status(_silver(spark, folder, NIGHTLY_RUN))


def run_quarterly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.quarterly_sales(_silver(spark, folder, NIGHTLY_RUN))


def run_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_rollup(_silver(spark, folder, NIGHTLY_RUN))


def run_status_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return sales.status_month_pivot(_silver(spark, folder, NIGHTLY_RUN))


def run_status_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales.status_mix_by_month(_silver(spark, folder, NIGHTLY_RUN))


def run_cancellation_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales.cancellation_rate_by_month(_silver(spark, folder, NIGHTLY_RUN))


def run_high_value_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales.high_value_share_by_month(_silver(spark, folder, NIGHTLY_RUN))


def run_order_amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_amount_histogram(_silver(spark, folder, NIGHTLY_RUN))


def run_weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sales.weekday_hour_profile(_silver(spark, folder, NIGHTLY_RUN))


# --- customers -------------------------------------------------------------


def run_customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_metrics(_silver(spark, folder, NIGHTLY_RUN))


def run_customer_rfm(spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN) -> DataFrame:
    return customers.customer_rfm(_silver(spark, folder, ctx), ctx)


def run_customer_value_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_value_tiers(_silver(spark, folder, NIGHTLY_RUN))


def run_top_customers_by_value(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return customers.top_customers_by_value(_silver(spark, folder, NIGHTLY_RUN), k)


def run_top_customers_per_month(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return customers.top_customers_per_month(_silver(spark, folder, NIGHTLY_RUN), k)


def run_customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohort_retention(_silver(spark, folder, NIGHTLY_RUN))


def run_customer_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohort_revenue(_silver(spark, folder, NIGHTLY_RUN))


def run_new_vs_returning_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_vs_returning_by_month(_silver(spark, folder, NIGHTLY_RUN))


def run_customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_order_gaps(_silver(spark, folder, NIGHTLY_RUN))


def run_customer_tenure_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_tenure_distribution(_silver(spark, folder, NIGHTLY_RUN))


def run_recent_orders_by_customer(spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN) -> DataFrame:
    return customers.recent_orders_by_customer(_silver(spark, folder, ctx), ctx)


def run_customer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_revenue_concentration(_silver(spark, folder, NIGHTLY_RUN))


# --- revenue series --------------------------------------------------------


def run_month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.month_over_month_growth(_silver(spark, folder, NIGHTLY_RUN))


def run_running_revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.running_revenue_by_day(_silver(spark, folder, NIGHTLY_RUN))


def run_rolling_7day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.rolling_7day_revenue(_silver(spark, folder, NIGHTLY_RUN))


def run_daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.daily_revenue_anomalies(_silver(spark, folder, NIGHTLY_RUN))


# --- quality checks --------------------------------------------------------


def run_check_negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The negative-amount check on bronze, where refunds make it fail."""
    return quality.check_negative_amounts(read_orders(spark, folder))


def run_check_status_domain(spark: SparkSession, folder: str) -> DataFrame:
    """The status-domain check on bronze."""
    return quality.check_status_domain(read_orders(spark, folder))


def run_check_totals_match(spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN) -> DataFrame:
    silver = _silver(spark, folder, ctx)
    return quality.check_totals_match(silver, sales.gold_orders(silver, ctx))


def run_quality_report(spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN) -> DataFrame:
    silver = _silver(spark, folder, ctx)
    return quality.quality_report(silver, sales.gold_orders(silver, ctx))


def run_silver_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silver_drop_reasons(read_orders(spark, folder))


def run_gold_reconciliation_by_group(spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN) -> DataFrame:
    silver = _silver(spark, folder, ctx)
    return quality.gold_reconciliation_by_group(silver, sales.gold_orders(silver, ctx))


# --- bronze profiling ------------------------------------------------------


def run_bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.bronze_column_profile(read_orders(spark, folder))


def run_status_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.status_value_audit(read_orders(spark, folder))


def run_duplicate_order_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_order_report(read_orders(spark, folder))


def run_timestamp_anomalies(spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN) -> DataFrame:
    return profiling.timestamp_anomalies(read_orders(spark, folder), ctx.as_of)


def run_load_volume_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.load_volume_by_batch(read_orders(spark, folder))


def run_processing_lag_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.processing_lag_by_status(read_orders(spark, folder))


def run_late_arriving_orders(spark: SparkSession, folder: str, grace_days: int = 1) -> DataFrame:
    return profiling.late_arriving_orders(read_orders(spark, folder), grace_days)


def run_late_data_impact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.late_data_impact_by_month(_silver(spark, folder, NIGHTLY_RUN))


# --- stored layers ---------------------------------------------------------


def sandbox_store(spark: SparkSession, folder: str, environment: str | None = None) -> LayerStore:
    """A layer store for an environment, in a fresh folder and a namespace prefix of its own.

    The packaged jobs replay runs here so that they never touch an
    environment's real namespace; a scheduled run builds its LayerStore
    with the shared warehouse root and no prefix.
    """
    namespace = resolve_namespace(read_environments(spark, folder), environment)
    root = fresh_dir(spark, "layers")
    return LayerStore(spark, root, namespace, schema_prefix=f"sandbox_{uuid.uuid4().hex[:8]}_")


def run_bootstrap_layers(spark: SparkSession, folder: str, environment: str | None = None) -> DataFrame:
    """Create the environment's namespace and typed empty layers; report their row counts."""
    return pipeline.bootstrap_layers(sandbox_store(spark, folder, environment))


def run_write_layer(spark: SparkSession, folder: str, environment: str | None = None) -> DataFrame:
    """Replace bronze with all of orders_raw and report the rows written."""
    store = sandbox_store(spark, folder, environment)
    store.ensure()
    written = store.write(BRONZE, read_orders(spark, folder))
    return spark.createDataFrame([(BRONZE, written)], "table_name string, row_count long")


def run_read_layer(spark: SparkSession, folder: str, environment: str | None = None, layer: str = BRONZE) -> DataFrame:
    """A layer as read back from one environment after other rows went to another environment."""
    store = sandbox_store(spark, folder, environment)
    store.ensure()
    orders = read_orders(spark, folder)
    if layer == BRONZE:
        store.write(BRONZE, orders)
    else:
        pipeline.nightly_elt_run(store, orders, NIGHTLY_RUN)
    other_env = "dev" if environment == "test" else "test"
    other = LayerStore(spark, store.root, resolve_namespace(read_environments(spark, folder), other_env), store.schema_prefix)
    other.ensure()
    other.write(BRONZE, orders.where(F.col("amount") < 0))
    return store.read(layer)


def _nightly(spark: SparkSession, folder: str, ctx: RunContext, environment: str | None = None):
    store = sandbox_store(spark, folder, environment)
    return store, pipeline.nightly_elt_run(store, read_orders(spark, folder), ctx)


def run_nightly_elt_run(
    spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN, environment: str | None = None
) -> DataFrame:
    """Full nightly refresh of an environment, quality report included; returns each stored layer's row count."""
    return _nightly(spark, folder, ctx, environment)[1].counts


def run_landing_to_gold_run(
    spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN, environment: str | None = None
) -> DataFrame:
    """Gold after a refresh from landing files, bronze orders and the change feed together."""
    store = sandbox_store(spark, folder, environment)
    sources = read_orders(spark, folder), read_landing(spark, folder), read_updates(spark, folder)
    return pipeline.landing_to_gold_run(store, *sources, ctx).gold


def run_nightly_quality_history(
    spark: SparkSession,
    folder: str,
    environment: str | None = None,
    runs: tuple[str, ...] = ("2026-01-01 02:00:00", "2026-07-01 02:00:00", "2027-03-01 02:00:00"),
) -> DataFrame:
    """The quality reports of several nights' runs of one environment, three checks a night."""
    store = sandbox_store(spark, folder, environment)
    if environment is None:
        environment = read_environments(spark, folder).where("is_default").first()["environment"]
    history = pipeline.nightly_quality_history(store, read_orders(spark, folder), [RunContext.at(run) for run in runs])
    return history.select(F.lit(environment).alias("environment"), "*")


def run_retire_layer_versions(
    spark: SparkSession,
    folder: str,
    environment: str | None = None,
    keep: int = pipeline.KEPT_VERSIONS,
    runs: tuple[str, ...] = ("2026-01-01 02:00:00", "2026-07-01 02:00:00", "2027-03-01 02:00:00"),
) -> DataFrame:
    """The layer versions that are still stored after several nights' runs, each of which retired what it made needless."""
    store = sandbox_store(spark, folder, environment)
    return pipeline.nightly_runs_with_retention(store, read_orders(spark, folder), [RunContext.at(run) for run in runs], keep)


def run_erase_customers(
    spark: SparkSession, folder: str, environment: str | None = None, customer_ids: tuple[int, ...] = (1,)
) -> DataFrame:
    """Rows and amount of each layer after customers were erased from all its versions."""
    return erasure.erase_customers(_nightly(spark, folder, NIGHTLY_RUN, environment)[0], customer_ids)


def run_seed_test_environment(
    spark: SparkSession,
    folder: str,
    source: str = "prod",
    target: str = "test",
    secret: str = "sandbox replay",
    ctx: RunContext = NIGHTLY_RUN,
) -> DataFrame:
    """The target's bronze after it was filled with the source's orders under pseudonymous customer ids.

    The default secret only serves replays in a sandbox; it is no secret.
    """
    target_namespace = resolve_namespace(read_environments(spark, folder), target)
    if source == target:
        raise ValueError("source and target must be different environments")
    filled, _ = _nightly(spark, folder, ctx, source)
    store = LayerStore(spark, filled.root, target_namespace, filled.schema_prefix)
    return seeding.seed_environment(filled, store, secret, ctx).bronze


def run_compare_layer_versions(spark: SparkSession, folder: str, environment: str | None = None) -> DataFrame:
    """Orders in which silver of everything received differs from silver of the bronze orders alone."""
    store, _ = _nightly(spark, folder, NIGHTLY_RUN, environment)
    sources = read_orders(spark, folder), read_landing(spark, folder), read_updates(spark, folder)
    pipeline.landing_to_gold_run(store, *sources, NIGHTLY_RUN)
    old, new = (store.read(SILVER, version) for version in store.history(SILVER)[-2:])
    return row_differences(old, new, versions.ORDER_COLUMNS, "order_id")


def run_layer_row_counts(spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN) -> DataFrame:
    store, _ = _nightly(spark, folder, ctx)
    return store.row_counts()


def run_layer_schema_check(spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN) -> DataFrame:
    store, _ = _nightly(spark, folder, ctx)
    return store.schema_check()


def run_preview_layer(spark: SparkSession, folder: str, n: int | None = None, layer: str = BRONZE) -> DataFrame:
    """The first n bronze rows by order id (nulls last), ties by update and load time; of other layers, any n stored rows.

    Without ``n`` there are as many rows as a nightly run shows of the layer.
    """
    n = pipeline.PREVIEW_ROWS[layer] if n is None else n
    if layer != BRONZE:
        return pipeline.preview(_nightly(spark, folder, NIGHTLY_RUN)[0].read(layer), n)
    orders = read_orders(spark, folder)
    return pipeline.preview(orders, n, pipeline.bronze_preview_order(orders.columns))


def run_restore_previous_layer(spark: SparkSession, folder: str, cutoff: int | None = None) -> DataFrame:
    """Write bronze up to a load, replace it with everything, restore it; return bronze as restored.

    The default cutoff is the load before the latest one: the rollback after a bad nightly load.
    """
    orders = read_orders(spark, folder)
    if cutoff is None:
        cutoff = orders.agg(F.max("load_id")).first()[0] - 1
    store = sandbox_store(spark, folder)
    store.ensure()
    store.write(BRONZE, orders.where(F.col("load_id") <= cutoff))
    store.write(BRONZE, orders)
    store.restore_previous(BRONZE)
    return store.read(BRONZE)


def _load_bounds(orders: DataFrame) -> tuple[int, int]:
    row = orders.agg(F.min("load_id").alias("lo"), F.max("load_id").alias("hi")).first()
    return row["lo"], row["hi"]


def run_incremental_bronze_load(
    spark: SparkSession, folder: str, after_load_id: int | None = None, up_to_load_id: int | None = None
) -> DataFrame:
    """Load one range of loads into bronze and return its rows.

    Without a range, all loads come in two nightly increments, the second
    resuming after the last committed load.
    """
    orders = read_orders(spark, folder)
    lo, hi = _load_bounds(orders)
    loader = incremental.IncrementalBronzeLoad(spark, fresh_dir(spark, "bronze-incremental"))
    if after_load_id is not None or up_to_load_id is not None:
        return loader.load(orders, up_to_load_id, after_load_id)
    loader.load(orders, up_to_load_id=(lo + hi) // 2)
    loader.load(orders)
    return loader.read()


def run_incremental_gold_refresh(
    spark: SparkSession, folder: str, up_to_load_id: int | None = None, ctx: RunContext = NIGHTLY_RUN
) -> DataFrame:
    """Build gold from the older loads, then refresh only the months the newer loads touch."""
    orders = read_orders(spark, folder)
    lo, hi = _load_bounds(orders)
    up_to = hi if up_to_load_id is None else up_to_load_id
    first = min((lo + up_to) // 2, up_to)
    gold = incremental.MonthlyGold(spark, fresh_dir(spark, "gold-monthly"))
    silver = incremental.MonthlySilver(spark, fresh_dir(spark, "silver-monthly"))
    silver.add(curate.curate_orders(orders.where(F.col("load_id") <= first), ctx), first)
    gold.refresh(silver.read(), ctx)
    months = silver.add(curate.curate_orders(orders.where((F.col("load_id") > first) & (F.col("load_id") <= up_to)), ctx), up_to)
    gold.refresh(silver.read(months), ctx, months)
    return gold.read()


def run_backfill_gold_months(
    spark: SparkSession,
    folder: str,
    from_month: dt.date = dt.date(2025, 1, 1),
    to_month: dt.date = dt.date(2025, 12, 1),
    ctx: RunContext = NIGHTLY_RUN,
) -> DataFrame:
    """Rebuild the gold months of a range (by default the calendar year 2025)."""
    gold = incremental.MonthlyGold(spark, fresh_dir(spark, "gold-monthly"))
    return incremental.backfill_gold_months(gold, _silver(spark, folder, ctx), ctx, from_month, to_month)


def run_gold_month_changes(spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN) -> DataFrame:
    """What the latest load changed in gold: stored gold before it, refreshed after it, compared per group."""
    orders = read_orders(spark, folder)
    lo, hi = _load_bounds(orders)
    gold = incremental.MonthlyGold(spark, fresh_dir(spark, "gold-monthly"))
    silver = incremental.MonthlySilver(spark, fresh_dir(spark, "silver-monthly"))
    silver.add(curate.curate_orders(orders.where(F.col("load_id") < hi), ctx), lo)
    gold.refresh(silver.read(), ctx)
    snapshot = fresh_dir(spark, "gold-before")
    gold.read().write.parquet(snapshot)
    months = silver.add(curate.curate_orders(orders.where(F.col("load_id") == hi), ctx), hi)
    gold.refresh(silver.read(months), ctx, months)
    return quality.gold_changes(spark.read.parquet(snapshot), gold.read())


def run_gold_correction_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """What each day's arrivals changed in each month's sales, booked in two runs of which the second adds the latest day."""
    sources = read_orders(spark, folder), read_landing(spark, folder), read_updates(spark, folder)
    ledger = GoldLedger(spark, fresh_dir(spark, "gold-ledger"))
    latest = sources[0].agg(F.max(utc_date("ingested_at"))).first()[0]
    if latest is not None:
        ledger.book(*sources, through=latest - dt.timedelta(days=1))
    ledger.book(*sources)
    return ledger.read()


def run_partitioned_silver_export(spark: SparkSession, folder: str, ctx: RunContext = NIGHTLY_RUN) -> DataFrame:
    return incremental.export_partitioned_silver(_silver(spark, folder, ctx), fresh_dir(spark, "silver-export"))


# --- order versions and the change feed -------------------------------------


def run_dedupe_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return versions.dedupe_exact_rows(read_orders(spark, folder))


def run_latest_order_version(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_order_version(read_orders(spark, folder))


def run_change_feed_effect(spark: SparkSession, folder: str) -> DataFrame:
    """What the change feed did to the orders received, from two stored tables in the same buckets."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = OrderTables(spark, f"order_tables_{uuid.uuid4().hex[:12]}", fresh_dir(spark, "order-tables"), buckets)
    orders = read_orders(spark, folder)
    received = tables.store("received", versions.latest_order_version(orders))
    current = tables.store("present", versions.merge_order_updates(orders, read_updates(spark, folder)))
    return change_feed_effect(received, current)


def run_merge_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole change feed into a current-orders table in place; set rejected changes aside."""
    target = order_upserts.OrderUpserts(spark, fresh_dir(spark, "current-orders"))
    target.initialize(read_orders(spark, folder))
    return target.merge(read_updates(spark, folder))


def _current_orders(spark: SparkSession, folder: str) -> DataFrame:
    return versions.merge_order_updates(read_orders(spark, folder), read_updates(spark, folder))


def run_current_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return versions.current_monthly_sales(_current_orders(spark, folder))


def run_current_customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return versions.current_customer_metrics(_current_orders(spark, folder))


def run_export_order_changes(
    spark: SparkSession,
    folder: str,
    from_ts: dt.datetime = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc),
    to_ts: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Inserts, updates and deletes that bring a copy of the current orders from one instant to another."""
    return versions.order_changes_between(read_orders(spark, folder), read_updates(spark, folder), from_ts, to_ts)


def run_rejected_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    return versions.rejected_order_changes(read_orders(spark, folder), read_updates(spark, folder))


def run_order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return versions.order_status_history(read_orders(spark, folder), read_updates(spark, folder))


def run_order_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return versions.order_backlog_by_day(read_orders(spark, folder), read_updates(spark, folder))


def run_order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.order_status_transitions(read_orders(spark, folder), read_updates(spark, folder))


def run_fulfillment_funnel_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return versions.fulfillment_funnel_by_month(read_orders(spark, folder), read_updates(spark, folder))


def run_orphan_updates(spark: SparkSession, folder: str) -> DataFrame:
    return versions.orphan_updates(read_orders(spark, folder), read_updates(spark, folder))


def run_order_amount_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.order_amount_revisions(read_orders(spark, folder), read_updates(spark, folder))


def run_update_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    return versions.update_feed_quality(read_updates(spark, folder), read_orders(spark, folder))


# --- landing folder --------------------------------------------------------


def run_ingest_landing_json(spark: SparkSession, folder: str) -> DataFrame:
    """Append the good landing lines to a bronze folder (bad lines to quarantine); return what was appended."""
    job = landing_to_bronze.LandingToBronze(spark, fresh_dir(spark, "landing-bronze"))
    job.apply_batch(read_landing(spark, folder), 0)
    return job.bronze()


def run_landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_quarantine(read_landing(spark, folder))


def run_repair_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of the quarantined lines that could be repaired, after they were replayed into bronze."""
    job = landing_to_bronze.LandingToBronze(spark, fresh_dir(spark, "landing-bronze"))
    job.apply_batch(read_landing(spark, folder), 0)
    job.replay_quarantine()
    return job.repaired()


def run_landing_arrival_delay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_arrival_delay_by_day(read_landing(spark, folder))


def run_landing_source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_source_freshness(read_landing(spark, folder), read_landing_files(spark, folder))


def run_landing_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_redeliveries(read_landing(spark, folder))


def run_landing_field_census(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_field_census(read_landing(spark, folder))


def run_landing_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_file_reconciliation(read_landing(spark, folder))


# --- streams ---------------------------------------------------------------
# Each stream job runs its query over every file present (availableNow),
# then returns what the sink holds.  Run again with the same folders, a job
# resumes from its checkpoint and processes only files that arrived since.


def run_stream_landing_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    job = landing_to_bronze.LandingToBronze(spark, fresh_dir(spark, "landing-bronze"), fresh_dir(spark, "landing-checkpoint"))
    job.start(landing_to_bronze.landing_stream(spark, folder)).awaitTermination()
    return job.bronze()


def run_streaming_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    job = aggregates.daily_revenue(spark, fresh_dir(spark, "daily-revenue"), fresh_dir(spark, "daily-revenue-checkpoint"))
    job.start(aggregates.daily_revenue_updates(aggregates.bronze_stream(spark, folder))).awaitTermination()
    return job.read()


def run_closed_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The days of the streaming daily revenue that have closed, each emitted once."""
    job = aggregates.daily_revenue(spark, fresh_dir(spark, "daily-revenue"), fresh_dir(spark, "daily-revenue-checkpoint"))
    job.start(aggregates.daily_revenue_updates(aggregates.bronze_stream(spark, folder))).awaitTermination()
    return job.closed()


def run_streaming_quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    job = aggregates.quality_counters(spark, fresh_dir(spark, "load-counters"), fresh_dir(spark, "load-counters-checkpoint"))
    job.start(aggregates.quality_counter_updates(aggregates.bronze_stream(spark, folder))).awaitTermination()
    return job.read()


def run_streaming_order_upserts(spark: SparkSession, folder: str) -> DataFrame:
    job = order_upserts.OrderUpserts(spark, fresh_dir(spark, "order-upserts"), fresh_dir(spark, "order-upserts-checkpoint"))
    job.initialize(read_orders(spark, folder))
    job.start(order_upserts.updates_stream(spark, folder)).awaitTermination()
    return job.current()


# --- sketches, samples and models -------------------------------------------


def run_approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(_silver(spark, folder, NIGHTLY_RUN))


def run_distinct_customers_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ordering customers of every span of months, from monthly summaries that the latest load has renewed."""
    orders = read_orders(spark, folder)
    silver = curate.curate_orders(orders, NIGHTLY_RUN)
    _, hi = _load_bounds(orders)
    customers = incremental.MonthlyCustomers(spark, fresh_dir(spark, "monthly-customers"))
    customers.refresh(silver.where(F.col("load_id") < hi))
    customers.refresh(silver, months=incremental.touched_months(silver.where(F.col("load_id") == hi)))
    return customers.spans()


def run_approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_amount_quantiles(_silver(spark, folder, NIGHTLY_RUN))


def run_heavy_customers(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return approx.heavy_customers(read_orders(spark, folder), share)


def run_sample_orders_by_status(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approx.sample_orders_by_status(_silver(spark, folder, NIGHTLY_RUN), fraction, seed)


def run_customer_segments_kmeans(spark: SparkSession, folder: str, k: int = 4, ctx: RunContext = NIGHTLY_RUN) -> DataFrame:
    return models.customer_segments_kmeans(_silver(spark, folder, ctx), ctx, k)


def run_cancellation_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return models.cancellation_propensity(_current_orders(spark, folder))


def run_monthly_revenue_forecast(
    spark: SparkSession, folder: str, horizon: int = 3, ctx: RunContext = NIGHTLY_RUN
) -> DataFrame:
    return models.monthly_revenue_forecast(_silver(spark, folder, ctx), ctx, horizon)
