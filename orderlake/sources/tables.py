"""Readers for the order system's input tables.

Each table is read with its declared schema, so a drifting file fails loudly
instead of silently changing types, and Parquet column pruning and filter
pushdown apply to every query built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.model import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table (orders_raw, order_updates, order_landing, landing_files, environments)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "orders_raw")


def read_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_updates")


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_landing")


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")


def read_environments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "environments")
