"""Find the rows in which two versions of a table differ, without shuffling the rows that agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks by hash of the row key; also the most rows that are ever broadcast.
BLOCKS = 1 << 14


def _block(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS))


def _checksums(rows: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Number of rows of each block, and the sums of both halves of a 64-bit hash of each row."""
    row = F.xxhash64(*columns)
    return rows.groupBy(_block(key).alias("block")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftrightunsigned(row, 32)).alias("high"),
        # Tells a null from the value that hashes like one.
        F.sum(F.xxhash64(*[F.col(c).isNull() for c in columns]).bitwiseAND(F.lit(0xFFFFFFFF))).alias("nulls"),
    )


def row_differences(old: DataFrame, new: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Each distinct combination of ``columns`` that occurs a different number of times in both tables.

    Null equals null and text is compared exactly.  Both tables are dealt into
    ``BLOCKS`` blocks by ``key`` and summed up to one checksum a block.  Only
    blocks whose checksums differ are read again and compared row by row; equal
    rows are counted together before the shuffle, so many copies cost nothing.
    """
    before, after = (_checksums(df, columns, key).withColumnRenamed("block", f"{name}_block") for df, name in ((old, "old"), (new, "new")))
    same = [before[c] == after[c] for c in ("rows", "low", "high", "nulls")]
    pairs = before.join(after, [before["old_block"] == after["new_block"], *same], "full")
    changed = F.broadcast(pairs.where("old_block is null or new_block is null").select(F.coalesce("old_block", "new_block").alias("_block")).distinct())

    def marked(df: DataFrame, is_new: int) -> DataFrame:
        suspects = df.select(*columns, _block(key).alias("_block")).join(changed, "_block", "left_semi")
        return suspects.select(*columns, F.lit(1 - is_new).alias("_old"), F.lit(is_new).alias("_new"))

    counted = marked(old, 0).unionByName(marked(new, 1)).groupBy(*columns)
    return counted.agg(F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows")).where("old_rows != new_rows")
