import datetime as dt
import tempfile
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from orderlake import jobs
from orderlake.operators import versions
from orderlake.streaming import aggregates, landing_to_bronze
from orderlake.sources.tables import read_orders
from tests.oracle import assert_matches_sql, assert_same_rows, rows_of_spark


def _split(table_path, out_dir, name, key, parts, reverse=False):
    """Write a table as several files ordered by ``key``, so a stream sees them arrive in turn."""
    table = pq.read_table(table_path)
    table = table.sort_by([(key, "descending" if reverse else "ascending")])
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        paths.append((f"{out_dir}/{name}-{i:03d}.parquet", chunk))
    return paths


def _stage(paths, upto):
    for path, chunk in paths[:upto]:
        pq.write_table(chunk, path)


@pytest.mark.parametrize("name,module", [("streaming_daily_revenue", aggregates), ("streaming_quality_counters", aggregates)])
def test_stream_aggregates_match_expected_sql(spark, sf_small, name, module):
    df = getattr(jobs, f"run_{name}")(spark, sf_small)
    assert_matches_sql(df, sf_small, getattr(module, f"{name.upper()}_SQL"))


def test_stream_order_upserts_equals_merge(spark, sf_small):
    df = jobs.run_streaming_order_upserts(spark, sf_small)
    assert_matches_sql(df, sf_small, versions.MERGE_ORDER_UPDATES_SQL)


def test_landing_stream_equals_batch_ingest(spark, sf_small):
    got = rows_of_spark(jobs.run_stream_landing_to_bronze(spark, sf_small))
    assert_same_rows(got, rows_of_spark(jobs.run_ingest_landing_json(spark, sf_small)))


def test_landing_stream_survives_restarts(spark, data_root):
    source = f"{data_root}/sf0.01/order_landing.parquet"
    inbox = tempfile.mkdtemp(prefix="inbox-")
    paths = _split(source, inbox, "order_landing", "received_at", 6)
    job = landing_to_bronze.LandingToBronze(spark, tempfile.mkdtemp(), tempfile.mkdtemp())
    for upto in (2, 2, 5, 6):
        _stage(paths, upto)
        job.start(landing_to_bronze.landing_stream(spark, inbox, max_files_per_trigger=1)).awaitTermination()
    expected = rows_of_spark(jobs.run_ingest_landing_json(spark, f"{data_root}/sf0.01"))
    assert_same_rows(rows_of_spark(job.bronze()), expected)


def test_quality_counters_survive_restarts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    inbox = tempfile.mkdtemp(prefix="loads-")
    paths = _split(f"{folder}/orders_raw.parquet", inbox, "orders_raw", "ingested_at", 4)
    job = aggregates.quality_counters(spark, tempfile.mkdtemp(), tempfile.mkdtemp())
    for upto in (1, 2, 4):
        _stage(paths, upto)
        job.start(aggregates.quality_counter_updates(aggregates.bronze_stream(spark, inbox, 1))).awaitTermination()
    assert_matches_sql(job.read(), folder, aggregates.STREAMING_QUALITY_COUNTERS_SQL)


def test_daily_revenue_emits_each_closed_day_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    inbox = tempfile.mkdtemp(prefix="loads-")
    paths = _split(f"{folder}/orders_raw.parquet", inbox, "orders_raw", "ingested_at", 4)
    job = aggregates.daily_revenue(spark, tempfile.mkdtemp(), tempfile.mkdtemp())
    for upto in (1, 3, 4):
        _stage(paths, upto)
        job.start(aggregates.daily_revenue_updates(aggregates.bronze_stream(spark, inbox, 1))).awaitTermination()
    assert_matches_sql(job.read(), folder, aggregates.STREAMING_DAILY_REVENUE_SQL)
    closed = job.closed().collect()
    keys = [(r.window_start, r.status) for r in closed]
    assert len(keys) == len(set(keys)) and len(keys) > 0
    final = {(r.window_start, r.status): (r.orders, r.total_amount) for r in job.read().collect()}
    # Rows arrive in load order here, so a closed day's figures are already final.
    assert all(final[(r.window_start, r.status)] == (r.orders, r.total_amount) for r in closed)


def test_closed_days_match_expected_sql(spark, sf_small):
    assert_matches_sql(jobs.run_closed_daily_revenue(spark, sf_small), sf_small, aggregates.CLOSED_DAILY_REVENUE_SQL)


def _order(order_id, status="pending", day=1):
    at = dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    return (order_id, 7, at.date(), Decimal("10.00"), status, at, at, at, day)


def _change(change_id, order_id, status, day):
    at = dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    return (change_id, order_id, "update", status, None, at, at)
