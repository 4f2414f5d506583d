"""Jobs give UTC-based results whatever time zone the session runs in."""

import pytest

from orderlake import jobs
from orderlake.operators import profiling, sales
from orderlake.streaming import aggregates
from tests.oracle import assert_matches_sql


@pytest.fixture
def new_york(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("weekday_hour_profile", sales.WEEKDAY_HOUR_PROFILE_SQL),
        ("timestamp_anomalies", profiling.TIMESTAMP_ANOMALIES_SQL),
        ("load_volume_by_batch", profiling.LOAD_VOLUME_BY_BATCH_SQL),
        ("bronze_column_profile", profiling.BRONZE_COLUMN_PROFILE_SQL),
        ("late_data_impact_by_month", profiling.LATE_DATA_IMPACT_BY_MONTH_SQL),
        ("streaming_daily_revenue", aggregates.STREAMING_DAILY_REVENUE_SQL),
    ],
)
def test_results_do_not_depend_on_session_time_zone(spark, sf_small, new_york, name, sql):
    assert_matches_sql(getattr(jobs, f"run_{name}")(spark, sf_small), sf_small, sql)
