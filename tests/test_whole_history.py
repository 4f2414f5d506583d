"""Jobs over everything received: change exports, refreshes from all sources, nightly report history, source freshness."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.model import RunContext
from orderlake.operators.quality import quality_report
from orderlake.operators.curate import curate_orders
from orderlake.operators.sales import gold_orders
from orderlake.operators.versions import ORDER_COLUMNS, merge_order_updates
from orderlake.sources.tables import read_landing, read_landing_files, read_orders, read_updates


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


def _state(spark, folder, at):
    known = [df.where(F.col("ingested_at") <= F.lit(at)) for df in (read_orders(spark, folder), read_updates(spark, folder))]
    return {r["order_id"]: tuple(r) for r in merge_order_updates(*known).select(*ORDER_COLUMNS).collect()}


def test_exported_changes_lead_from_one_state_to_the_next(spark, folder):
    instants = [dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in (3, 6, 7)]
    copy = _state(spark, folder, instants[0])
    for start, end in zip(instants[:-1], instants[1:]):
        changes = jobs.run_export_order_changes(spark, folder, start, end).collect()
        assert len({r["order_id"] for r in changes}) == len(changes)
        for r in changes:
            assert (r["order_id"] in copy) == (r["change"] != "insert")
            assert copy.pop(r["order_id"], None) != tuple(r)[1:]
            if r["change"] != "delete":
                copy[r["order_id"]] = tuple(r)[1:]
        assert copy == _state(spark, folder, end)


def test_gold_counts_each_order_once(spark, folder):
    gold = jobs.run_landing_to_gold_run(spark, folder)
    landed = jobs.run_ingest_landing_json(spark, folder).drop("file_name", "line_no").withColumn("load_id", F.lit(None).cast("long"))
    current = merge_order_updates(read_orders(spark, folder).unionByName(landed), read_updates(spark, folder))
    kept = [r for r in current.collect() if r["amount"] is not None and r["amount"] > 0 and r["status"] is not None]
    groups = {}
    for r in kept:
        day = r["order_date"]
        key = (day and day.year, day and day.month, r["status"])
        count, total = groups.get(key, (0, 0))
        groups[key] = (count + 1, total + r["amount"])
    assert {tuple(r)[:3]: tuple(r)[3:5] for r in gold.collect()} == groups


def test_each_night_keeps_its_report(spark, sf_tiny):
    runs = ("2026-07-01 02:00:00", "2024-01-01 02:00:00")
    found = jobs.run_nightly_quality_history(spark, sf_tiny, "test", runs).collect()
    assert {r["environment"] for r in found} == {"test"}
    for run in runs:
        ctx = RunContext.at(run)
        silver = curate_orders(read_orders(spark, sf_tiny).where(F.col("ingested_at") <= F.lit(ctx.run_ts)), ctx)
        expected = {tuple(r) for r in quality_report(silver, gold_orders(silver, ctx)).collect()}
        seconds = ctx.run_ts.timestamp()
        assert {tuple(r)[2:] for r in found if r["run_ts"].timestamp() == seconds} == expected
    assert len(found) == 6


def test_silent_sources_fall_behind(spark, folder):
    found = jobs.run_landing_source_freshness(spark, folder).collect()
    source = {r["file_name"]: r["source"] and r["source"].strip(" \t\n\r\f\v").lower() for r in read_landing_files(spark, folder).collect()}
    day = F.date_format("received_at", "yyyy-MM-dd").cast("date")
    received = read_landing(spark, folder).select("file_name", day.alias("day")).distinct().collect()
    last, first = max(r["day"] for r in received), {}
    for r in received:
        name = source.get(r["file_name"])
        first[name] = min(first.get(name, r["day"]), r["day"])
    good = [(source.get(r["file_name"]), r["ingested_at"].date(), r["created_at"]) for r in jobs.run_ingest_landing_json(spark, folder).collect()]
    expected = set()
    for name, start in first.items():
        newest = None
        for at in (start + dt.timedelta(n) for n in range((last - start).days + 1)):
            today = [created for s, d, created in good if s == name and d == at]
            newest = max([c for c in [newest, *today] if c is not None], default=None)
            expected.add((name, at, len(today), newest, newest and (at - newest.date()).days))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
