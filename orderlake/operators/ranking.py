"""Exact ranking at scale without funnelling rows through one task.

Spark's ``row_number`` over a window with no partition key moves every row to
one task.  ``global_rank`` instead range-partitions the rows by the sort key,
numbers them within each partition, and shifts each partition by the row
count of the partitions before it.  The numbered rows are written once, so
sizes and ranks come from the same partitions.  The only thing that travels to a single
task is one count per partition, which is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import materialized


def global_rank(df: DataFrame, order: list[Column], partitions: int | None = None, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` plus ``<name>_total`` = all rows.

    ``order`` must be a total order (end it with a unique key) so the ranks are
    deterministic and survive task retries.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ordered.withColumns(
        {"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row position within the partition in the lower 33.
    numbered = numbered.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    numbered = materialized(numbered)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias(f"{name}_total"),
    )
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, F.col("_offset") + F.col("_pos") + 1).drop("_part", "_mono", "_pos", "_offset")
