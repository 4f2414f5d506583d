"""Erase customers from everything an environment stores about their orders.

A deletion request must also reach the earlier versions that a layer can be
restored to.  Each version that holds one of the customers is written anew
without them; gold versions are summed again from the silver version that they
belong to.  Only when all of that is stored do readers move to it, all layers
together, so a failed or interrupted erasure leaves the old layers in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.model import BRONZE, GOLD, LAYERS, MONEY_SUM, SILVER, RunContext
from orderlake.operators.sales import gold_orders
from orderlake.plans.layers import LayerStore


def _without_customers(store: LayerStore, layer: str, customer_ids: list[int]) -> dict[int, int]:
    """For each version of a layer, the version without the customers: itself if it holds none of them."""
    erased = F.coalesce(F.col("customer_id").isin(customer_ids), F.lit(False))
    made = {}
    for version in store.history(layer):
        rows = store.read(layer, version)
        # The scan stops at the first hit, and skips files whose range of ids holds none.
        untouched = rows.where(F.col("customer_id").isin(customer_ids)).isEmpty()
        made[version] = version if untouched else store.add_version(layer, rows.where(~erased), store.run_of(layer, version))
    return made


def _stamp(store: LayerStore, gold_version: int) -> dt.datetime:
    """The report time of a gold version."""
    micros = store.read(GOLD, gold_version).agg(F.max(F.unix_micros("report_timestamp"))).first()[0]
    return dt.datetime.fromtimestamp((micros or 0) / 1e6, dt.timezone.utc)


def _gold_without_customers(store: LayerStore, silver: dict[int, int]) -> dict[int, int]:
    """For each gold version, the one of the remaining silver; earlier ones whose silver is gone are left out."""
    made, versions = {}, store.history(GOLD)
    for version in versions:
        source = store.silver_of(version)
        if source not in silver and silver and version == versions[-1]:
            source = max(silver)
        if source in silver:
            remaining = silver[source]
            if remaining != source:
                gold = gold_orders(store.read(SILVER, remaining), RunContext.at(_stamp(store, version)))
                made[version] = store.add_version(GOLD, gold, store.run_of(GOLD, version), remaining)
            else:
                made[version] = version
    return made


def _amounts(store: LayerStore) -> DataFrame:
    return store.stored_versions().where("versions_back = 0")


def erase_customers(store: LayerStore, customer_ids: Iterable[int]) -> DataFrame:
    """Remove the customers' orders from all versions of all layers; report each layer's rows and amount.

    Rows without a customer id and all rows of other customers stay as they
    are, repeats included.  Ids that don't occur change nothing, and a second
    erasure removes nothing more.  Stored versions that an earlier run made are
    replaced but not deleted; :meth:`LayerStore.purge` names them.  Rows that a
    run set aside beside the layers are not touched.
    """
    ids = sorted(set(customer_ids))
    store.ensure()
    before = {row["table_name"]: row["row_count"] for row in _amounts(store).collect()}
    silver = _without_customers(store, SILVER, ids)
    made = {BRONZE: _without_customers(store, BRONZE, ids), SILVER: silver, GOLD: _gold_without_customers(store, silver)}
    changed = {layer: list(versions.values()) for layer, versions in made.items() if versions and list(versions.values()) != store.history(layer)}
    if changed:
        store.publish(changed)
    store.purge()
    counted = F.create_map(*[F.lit(x) for layer in LAYERS for x in (layer, before.get(layer, 0))])
    return _amounts(store).select(
        "table_name",
        counted[F.col("table_name")].cast("long").alias("rows_before"),
        F.col("row_count").alias("rows_after"),
        F.col("amount").cast(MONEY_SUM).alias("amount_after"),
    )


# Expected result (DuckDB dialect) over orders_raw when customer 1 is erased after a nightly run.
ERASE_CUSTOMERS_SQL = """
WITH silver AS (SELECT *, year(order_date) AS y, month(order_date) AS m FROM orders_raw WHERE amount > 0 AND status IS NOT NULL),
kept AS (SELECT * FROM silver WHERE customer_id IS DISTINCT FROM 1)
SELECT 'orders_raw' AS table_name, count(*) AS rows_before, count(*) FILTER (customer_id IS DISTINCT FROM 1) AS rows_after,
       coalesce(sum(amount) FILTER (customer_id IS DISTINCT FROM 1), 0) AS amount_after FROM orders_raw
UNION ALL SELECT 'orders_curated', (SELECT count(*) FROM silver), count(*), coalesce(sum(amount), 0) FROM kept
UNION ALL SELECT 'orders_agg', (SELECT count(*) FROM (SELECT DISTINCT y, m, status FROM silver)),
       (SELECT count(*) FROM (SELECT DISTINCT y, m, status FROM kept)), coalesce(sum(amount), 0) FROM kept
"""
