"""Running aggregates over bronze rows as they stream in.

Both jobs use Structured Streaming's own stateful aggregation in update mode:
each micro-batch emits the new totals of the keys it touched, and a
``foreachBatch`` sink upserts them into a small result table versioned by
batch id.  State and results are bounded by the key space (order days times
statuses, nightly loads), never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.columns import is_allowed_status, utc_midnight
from orderlake.model import BRONZE_SCHEMA, MONEY_SUM
from orderlake.streaming.sinks import VersionedTable, read_batches, write_batch

DAILY_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("total_amount", MONEY_SUM),
    ]
)

QUALITY_COUNTERS_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("negative_amounts", T.LongType()),
        T.StructField("invalid_statuses", T.LongType()),
        T.StructField("null_amounts", T.LongType()),
        T.StructField("null_statuses", T.LongType()),
    ]
)


def bronze_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, files: str = "orders_raw*.parquet"
) -> DataFrame:
    """orders_raw files of a folder as a stream, oldest file first. ``files`` is the file-name pattern to pick up."""
    reader = spark.readStream.schema(BRONZE_SCHEMA).option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def daily_revenue_updates(rows: DataFrame, allowed_lateness_days: int = 2) -> DataFrame:
    """Per UTC creation day and exact status: orders and revenue of rows on time.

    A row counts when it has a positive amount, a status and a creation time,
    and arrived at most ``allowed_lateness_days`` after it was created.  The
    rule depends on the row alone, so the totals do not depend on how the
    stream is cut into batches.
    """
    on_time = F.col("ingested_at") <= F.col("created_at") + F.make_dt_interval(F.lit(allowed_lateness_days))
    counted = rows.where(
        (F.col("amount") > 0) & F.col("status").isNotNull() & F.col("created_at").isNotNull() & on_time
    )
    return counted.groupBy(utc_midnight("created_at").alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def quality_counter_updates(rows: DataFrame) -> DataFrame:
    """Per load: rows, negative amounts, invalid statuses, null amounts and null statuses."""
    return rows.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("amount") < 0).alias("negative_amounts"),
        _count_if(F.col("status").isNotNull() & ~is_allowed_status("status")).alias("invalid_statuses"),
        _count_if(F.col("amount").isNull()).alias("null_amounts"),
        _count_if(F.col("status").isNull()).alias("null_statuses"),
    )


class RunningAggregate:
    """A streaming aggregate kept current in a versioned result table."""

    def __init__(self, spark: SparkSession, target: str, checkpoint: str, schema: T.StructType, keys: list[str]) -> None:
        self.spark = spark
        self.table = VersionedTable(spark, target, schema, keys)
        self.checkpoint = checkpoint

    def start(self, aggregated: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (
            aggregated.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: self.table.upsert(batch, batch_id))
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def read(self) -> DataFrame:
        return self.table.read()


class DailyRevenue(RunningAggregate):
    """Daily revenue kept current, plus each day's final figures emitted once the day has closed.

    Arrival progress is the latest ``ingested_at`` seen so far, kept in a
    one-row-per-batch log.  A day closes when progress passes the day's end
    plus the allowed lateness; the batch that moves progress past that point
    appends the day's totals to the closed output, once.
    """

    def __init__(self, spark: SparkSession, target: str, checkpoint: str, allowed_lateness_days: int = 2) -> None:
        super().__init__(spark, f"{target}/totals", checkpoint, DAILY_REVENUE_SCHEMA, ["window_start", "status"])
        self.progress_path = f"{target}/progress"
        self.closed_path = f"{target}/closed"
        self.allowed_lateness_days = allowed_lateness_days

    def _progress_before(self, batch_id: int):
        log = read_batches(self.spark, self.progress_path, PROGRESS_SCHEMA, before=batch_id)
        return log.agg(F.max("progress")).first()[0]

    def apply_batch(self, updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()
        try:
            self.table.upsert(updates.select(*DAILY_REVENUE_SCHEMA.fieldNames()), batch_id)
            before = self._progress_before(batch_id)
            seen = updates.agg(F.max("last_ingested_at")).first()[0]
            now = max(v for v in (before, seen) if v is not None) if (before or seen) else None
            write_batch(self.spark.createDataFrame([(now,)], PROGRESS_SCHEMA), self.progress_path, batch_id)
            if now is None:
                return
            closes = F.col("window_start") + F.make_dt_interval(F.lit(self.allowed_lateness_days + 1))
            newly = closes <= F.lit(now)
            if before is not None:
                newly = newly & (closes > F.lit(before))
            write_batch(self.table.read().where(newly), self.closed_path, batch_id)
        finally:
            updates.unpersist()

    def start(self, aggregated: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (
            aggregated.writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def closed(self) -> DataFrame:
        """Days whose figures can no longer change, each emitted once."""
        return read_batches(self.spark, self.closed_path, DAILY_REVENUE_SCHEMA)


PROGRESS_SCHEMA = T.StructType([T.StructField("progress", T.TimestampType())])


def daily_revenue(spark: SparkSession, target: str, checkpoint: str) -> DailyRevenue:
    return DailyRevenue(spark, target, checkpoint)


def quality_counters(spark: SparkSession, target: str, checkpoint: str) -> RunningAggregate:
    return RunningAggregate(spark, target, checkpoint, QUALITY_COUNTERS_SCHEMA, ["load_id"])


# Expected-result SQL (DuckDB dialect): the final results once the whole table has streamed in.
STREAMING_DAILY_REVENUE_SQL = """
SELECT CAST(date_trunc('day', created_at AT TIME ZONE 'UTC') AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_start, status,
       count(*) AS orders, sum(amount) AS total_amount
FROM orders_raw
WHERE amount > 0 AND status IS NOT NULL AND created_at IS NOT NULL AND ingested_at <= created_at + INTERVAL 2 DAY
GROUP BY ALL
"""

STREAMING_QUALITY_COUNTERS_SQL = """
SELECT load_id, count(*) AS rows, count(*) FILTER (WHERE amount < 0) AS negative_amounts,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('pending','completed','cancelled','processing')) AS invalid_statuses,
       count(*) FILTER (WHERE amount IS NULL) AS null_amounts, count(*) FILTER (WHERE status IS NULL) AS null_statuses
FROM orders_raw GROUP BY load_id
"""

CLOSED_DAILY_REVENUE_SQL = """
WITH counted AS (
  SELECT * FROM orders_raw
  WHERE amount > 0 AND status IS NOT NULL AND created_at IS NOT NULL AND ingested_at <= created_at + INTERVAL 2 DAY)
, days AS (
  SELECT CAST(date_trunc('day', created_at AT TIME ZONE 'UTC') AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_start, status,
         count(*) AS orders, sum(amount) AS total_amount
  FROM counted GROUP BY 1, 2)
SELECT * FROM days WHERE window_start + INTERVAL 3 DAY <= (SELECT max(ingested_at) FROM counted)
"""
