"""Cut a wide table down to a set of ids without shuffling it.

The ids set bits in a table of fixed size, which is small enough to broadcast whatever the
number of ids.  Rows whose bit is unset are dropped in the scan; the few that pass by chance
fall to whatever exact step follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 22


def _bit(column: str | Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BITS))


def likely_ids(wide: DataFrame, ids: DataFrame, column: str | Column, named: str | None = None) -> DataFrame:
    """All rows of ``wide`` whose ``column`` is in ``ids``, and a few others; null matches nothing.

    ``named`` is the column of ``ids`` where it has another name.
    """
    masks = (
        ids.where(F.col(named or column).isNotNull())
        .select(_bit(named or column).alias("_bit"))
        .groupBy((F.col("_bit") / 64).cast("int").alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(_bit % 64 as int))")).alias("_mask"))
    )
    return (
        wide.withColumn("_bit", _bit(column))
        .withColumn("_word", (F.col("_bit") / 64).cast("int"))
        .join(F.broadcast(masks), "_word")
        .where(F.expr("shiftright(_mask, cast(_bit % 64 as int)) & 1L = 1L"))
        .drop("_bit", "_word", "_mask")
    )
