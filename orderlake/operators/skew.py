"""Joins that stay balanced when a few keys hold a large share of the rows.

A shuffle join sends every row of a key to one task, so a customer with a
third of all orders would make one task do a third of the work.  Salting
spreads each key's rows over several partitions by a hash of the row, and
copies the key's single row from the per-key table to each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(big: DataFrame, per_key: DataFrame, key: str, salts: int = 16, how: str = "left") -> DataFrame:
    """Join ``big`` to ``per_key`` (one row per key) on ``key`` with each key split ``salts`` ways.

    The salt is a hash of the row's own columns, so a recomputed task puts
    every row in the same place again.  ``per_key`` grows ``salts`` times,
    which is cheap because it holds one row per key.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)))
    copies = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted_big.join(copies, [key, "_salt"], how).drop("_salt")
