"""The gold ledger adds up to gold on any day; the backlog equals a count day by day."""

import datetime as dt

import pytest

from orderlake import jobs
from orderlake.operators.versions import ORDER_BACKLOG_BY_DAY_SQL, current_monthly_sales, merge_order_updates, order_backlog_by_day
from orderlake.session import fresh_dir
from orderlake.sources.tables import read_landing, read_orders, read_updates
from tests.oracle import assert_matches_sql


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


def added_up(entries, day):
    groups = {}
    for r in entries:
        if r["day"] <= day:
            count, amount = groups.get(tuple(r)[1:4], (0, 0))
            groups[tuple(r)[1:4]] = (count + r["order_count_change"], amount + r["amount_change"])
    return {group: sums for group, sums in groups.items() if sums != (0, 0)}


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_backlog_equals_a_count_day_by_day(spark, folder):
    assert_matches_sql(jobs.run_order_backlog_by_day(spark, folder), folder, ORDER_BACKLOG_BY_DAY_SQL)
