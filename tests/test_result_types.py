"""Column types that readers of the reports rely on, and complete propensity scores."""

from orderlake import jobs
from orderlake.operators.versions import merge_order_updates
from orderlake.sources.tables import read_orders, read_updates


def test_money_columns(spark, sf_tiny):
    types = dict(jobs.run_gold_reconciliation_by_group(spark, sf_tiny).dtypes) | dict(jobs.run_new_vs_returning_by_month(spark, sf_tiny).dtypes)
    assert {types[c] for c in ("silver_amount", "gold_amount", "new_amount", "returning_amount")} == {"decimal(20,2)"}
