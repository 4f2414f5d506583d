"""Tables that grow with the corpus do not pass through the driver."""

import pytest
from pyspark.sql import functions as F

from orderlake.llm.scratch import Scratch


@pytest.fixture
def small_broadcasts(spark):
    """Joins may send 2 MB to all tasks; whatever takes 12 MB in memory fails."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "2m", "spark.sql.maxBroadcastTableSize": "12m"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield settings
    for key, value in before.items():
        spark.conf.set(key, value)


def test_rows_that_compress_well_are_not_broadcast(spark, small_broadcasts):
    scratch = Scratch(spark, "test-broadcast")
    wide = scratch.save(spark.range(150_000).withColumn("same", F.repeat(F.lit("x"), F.lit(100))), "wide")
    assert scratch.save(wide.join(wide.withColumnRenamed("same", "other"), "id"), "joined").count() == 150_000
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == small_broadcasts["spark.sql.autoBroadcastJoinThreshold"]
