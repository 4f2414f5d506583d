"""Layer versions: retirement, readers, joint publication, erasure and comparison."""

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.model import BRONZE, GOLD, LAYERS, NIGHTLY_RUN, SILVER, RunContext
from orderlake.operators.curate import curate_orders
from orderlake.operators.differences import row_differences
from orderlake.operators.sales import gold_orders
from orderlake.plans import erasure, pipeline
from orderlake.plans.layers import LayerStore
from orderlake.sources.tables import read_orders
from tests.oracle import assert_matches_sql

NIGHTS = [RunContext.at(f"2026-0{month}-01 02:00:00") for month in (3, 6, 9)]


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("module,name", [(pipeline, "retire_layer_versions"), (erasure, "erase_customers")])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_expected_sql(spark, data_root, folder, module, name):
    result = getattr(jobs, f"run_{name}")(spark, f"{data_root}/{folder}")
    assert_matches_sql(result, f"{data_root}/{folder}", getattr(module, f"{name.upper()}_SQL"))


def test_readers_finish_and_their_version_goes_later(spark, sf_tiny):
    store, orders = jobs.sandbox_store(spark, sf_tiny), read_orders(spark, sf_tiny)
    pipeline.nightly_elt_run(store, orders.limit(7), NIGHTS[0])
    with store.reading(BRONZE) as first_night:
        for night in NIGHTS[1:]:
            pipeline.nightly_elt_run(store, orders, night)
        assert first_night.count() == 7
        assert {layer: len(store.history(layer)) for layer in LAYERS} == dict.fromkeys(LAYERS, 2)
        assert len(store._version_tables(BRONZE)) == 3
    assert store.purge() == []
    assert [len(store._version_tables(layer)) for layer in LAYERS] == [2, 2, 2]


def test_versions_of_earlier_runs_are_named_not_removed(spark, sf_tiny):
    store, orders = jobs.sandbox_store(spark, sf_tiny), read_orders(spark, sf_tiny)
    store.write(BRONZE, orders.limit(1))
    store.write(BRONZE, orders.limit(2))
    later = LayerStore(spark, store.root, store.namespace, store.schema_prefix)
    later.write(BRONZE, orders.limit(3))
    assert later.retire(keep=1) == [store._version_table(BRONZE, 1), store._version_table(BRONZE, 2)]
    assert later.history(BRONZE) == [3] and store.read(BRONZE, 1).count() == 1
    with pytest.raises(ValueError):
        later.retire(keep=0)


def test_a_publication_cut_short_is_finished_by_the_next_write(spark, sf_tiny, monkeypatch):
    store, orders = jobs.sandbox_store(spark, sf_tiny), read_orders(spark, sf_tiny)
    pipeline.nightly_elt_run(store, orders, NIGHTLY_RUN)
    before = {layer: rows(store.read(layer)) for layer in LAYERS}
    point = LayerStore._point

    def stop_at_silver(self, layer, history, stand_in=None):
        if layer == SILVER:
            raise RuntimeError("stopped")
        point(self, layer, history, stand_in)

    monkeypatch.setattr(LayerStore, "_point", stop_at_silver)
    with pytest.raises(RuntimeError):
        erasure.erase_customers(store, [1])
    assert rows(store.read(SILVER)) == before[SILVER] and rows(store.read(GOLD)) == before[GOLD]
    monkeypatch.setattr(LayerStore, "_point", point)
    store.ensure()
    assert all(store.read(layer).where("customer_id = 1").isEmpty() for layer in (BRONZE, SILVER))
    assert rows(store.read(GOLD)) == rows(gold_orders(store.read(SILVER), NIGHTLY_RUN))


def test_a_failed_erasure_changes_nothing(spark, sf_tiny, monkeypatch):
    store = jobs._nightly(spark, sf_tiny, NIGHTLY_RUN)[0]
    before = {layer: store.history(layer) for layer in LAYERS}

    def fail(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(erasure, "gold_orders", fail)
    with pytest.raises(RuntimeError):
        erasure.erase_customers(store, [1])
    assert {layer: store.history(layer) for layer in LAYERS} == before
    assert not store.read(BRONZE).where("customer_id = 1").isEmpty()


def test_no_earlier_version_brings_an_erased_customer_back(spark, sf_tiny):
    store, orders = jobs.sandbox_store(spark, sf_tiny), read_orders(spark, sf_tiny)
    known = [orders.where(F.col("ingested_at") <= F.lit(night.run_ts)) for night in NIGHTS]
    for night, received in zip(NIGHTS, known, strict=True):
        pipeline.nightly_elt_run(store, received, night)
    first = erasure.erase_customers(store, [1, 2, -5]).collect()
    again = erasure.erase_customers(store, [1, 2, -5]).collect()
    assert [row.rows_after for row in first] == [row.rows_before for row in again] == [row.rows_after for row in again]
    assert all(len(store._version_tables(layer)) == 2 for layer in LAYERS)
    for layer in LAYERS:
        store.restore_previous(layer)
    kept = known[1].where("customer_id is null or customer_id not in (1, 2)")
    assert rows(store.read(BRONZE)) == rows(kept)
    assert rows(store.read(SILVER)) == rows(curate_orders(kept, NIGHTS[1]))
    assert rows(store.read(GOLD)) == rows(gold_orders(curate_orders(kept, NIGHTS[1]), NIGHTS[1]))


def test_ids_that_do_not_occur_write_nothing(spark, sf_tiny):
    store = jobs._nightly(spark, sf_tiny, NIGHTLY_RUN)[0]
    before = {layer: store.history(layer) for layer in LAYERS}
    erasure.erase_customers(store, [-1])
    assert {layer: store.history(layer) for layer in LAYERS} == before


def test_row_differences(spark):
    schema = "id long, text string, amount decimal(10,2)"
    old = [(1, "a", None), (1, "a", None), (2, "b", None), (None, None, None), (3, "c", None), (4, "Same", None), *[(9, "hot", None)] * 50]
    new = [(1, "a", None), (2, "B", None), (None, None, None), (None, None, None), (5, "", None), (4, "Same", None), *[(9, "hot", None)] * 50]
    one, two = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    want = {(r, old.count(r), new.count(r)) for r in set(old) | set(new) if old.count(r) != new.count(r)}
    assert {(tuple(r)[:3], r.old_rows, r.new_rows) for r in row_differences(one, two, ["id", "text", "amount"], "id").collect()} == want
    assert row_differences(one, one, ["id", "text", "amount"], "id").isEmpty()


def test_compared_layer_versions(spark, sf_tiny):
    """The differences add up to the difference in rows, and each row is one that only one version holds more often."""
    found = jobs.run_compare_layer_versions(spark, sf_tiny).collect()
    old = jobs._nightly(spark, sf_tiny, NIGHTLY_RUN)[1].silver.count()
    store = jobs.sandbox_store(spark, sf_tiny)
    sources = jobs.read_orders(spark, sf_tiny), jobs.read_landing(spark, sf_tiny), jobs.read_updates(spark, sf_tiny)
    new = pipeline.landing_to_gold_run(store, *sources, NIGHTLY_RUN).silver.count()
    assert found and sum(r.new_rows - r.old_rows for r in found) == new - old
    assert all(r.new_rows != r.old_rows for r in found)


def test_open_clauses_of_layer_jobs(spark, sf_tiny):
    """Preview sizes follow the layer, any layer can be read, and a range of loads can be asked for."""
    assert jobs.run_preview_layer(spark, sf_tiny, layer=GOLD).count() == 10
    assert jobs.run_read_layer(spark, sf_tiny, layer=GOLD).columns[0] == "order_year"
    orders = read_orders(spark, sf_tiny)
    low = orders.agg(F.min("load_id")).first()[0]
    got = jobs.run_incremental_bronze_load(spark, sf_tiny, after_load_id=low, up_to_load_id=low + 30)
    assert rows(got) == rows(orders.where((F.col("load_id") > low) & (F.col("load_id") <= low + 30)))
