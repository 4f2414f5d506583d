"""Join rows to a table of their keys when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_HOT = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, held: str) -> DataFrame:
    """``rows`` with the columns of ``per_key``, which has one row per key and the number of its ``rows`` in ``held``.

    A shuffle would send all rows of a key to one task.  Keys that hold more than one row in
    ``MOST_HOT`` are therefore broadcast: there are fewer than ``MOST_HOT`` of them, whatever
    the number of rows.  Only the rest is shuffled.  ``held`` is left out.
    """
    limit = (per_key.agg(F.sum(held)).first()[0] or 0) / MOST_HOT
    hot = F.broadcast(per_key.where(F.col(held) > limit).drop(held))
    rest = per_key.where(F.col(held) <= limit).drop(held)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(rest, key, "left"))
