import pytest

from orderlake import jobs
from orderlake.plans.order_tables import CHANGE_FEED_EFFECT_SQL
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_change_feed_effect(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_matches_sql(jobs.run_change_feed_effect(spark, folder), folder, CHANGE_FEED_EFFECT_SQL)


def test_stored_orders_join_without_a_shuffle(spark, sf_tiny):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        plan = jobs.run_change_feed_effect(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(status" in plan
