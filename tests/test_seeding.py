"""Filling an environment with another's orders under pseudonymous customer ids."""

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans.layers import UnknownEnvironment
from orderlake.plans.seeding import pseudonym
from orderlake.sources.tables import read_orders


def test_pseudonyms_are_one_to_one_and_keyed(spark):
    ids = spark.range(-5000, 5000).union(spark.createDataFrame([(2**63 - 1,), (-(2**63),), (None,)], "id long"))
    rows = ids.select("id", pseudonym("id", "a").alias("a"), pseudonym("id", "b").alias("b")).collect()
    known = {r["id"]: r["a"] for r in rows if r["id"] is not None}
    assert len(set(known.values())) == len(known) == 10002
    assert all(a is not None and a != i for i, a in known.items())
    assert [tuple(r) for r in rows if r["id"] is None] == [(None, None, None)]
    assert not any(r["a"] == r["b"] for r in rows if r["id"] is not None)
    rising = sum(known[i] < known[i + 1] for i in range(-5000, 4999))
    assert 4700 < rising < 5300
    with pytest.raises(ValueError):
        pseudonym("id", "")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_rows_keep_everything_but_the_customer(spark, data_root, name):
    folder = f"{data_root}/{name}"
    seeded = jobs.run_seed_test_environment(spark, folder, secret="made up for this test")
    orders = read_orders(spark, folder)
    assert seeded.columns == orders.columns
    masked = orders.withColumn("customer_id", pseudonym("customer_id", "made up for this test"))
    assert seeded.exceptAll(masked).isEmpty() and masked.exceptAll(seeded).isEmpty()
    real = orders.select("customer_id").where(F.col("customer_id").isNotNull())
    assert seeded.join(real, "customer_id", "left_semi").isEmpty()


def test_environments_must_be_known_and_different(spark, sf_tiny):
    with pytest.raises(UnknownEnvironment):
        jobs.run_seed_test_environment(spark, sf_tiny, target="nowhere")
    with pytest.raises(ValueError):
        jobs.run_seed_test_environment(spark, sf_tiny, source="test")
