"""Landing lines to bronze as a stream, exactly once across restarts.

Each micro-batch keeps the earliest delivery of every (file_name, line_no)
it holds, drops the lines of any later delivery of a file an earlier batch
already took in (a late re-delivery), parses the rest and writes good rows and quarantined
lines into folders named by the batch id.  The files an earlier batch took in
form a small log (one row per file), which is the only state the job reads.
Progress is Structured Streaming's checkpoint; a re-run batch rewrites its
own folders, so rows are neither lost nor duplicated.

Quarantined lines can be repaired and replayed.  Their rows go into bronze under
negative batch ids, and quarantine is what its batches hold without the lines
that bronze has in those.  A line so moves by one write: wherever a replay
stops, every line is in exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.model import LANDING_SCHEMA
from orderlake.sources.landing import GOOD_COLUMNS, QUARANTINE_COLUMNS, bad_rows, classify_lines, first_deliveries, good_rows
from orderlake.sources.repair import classify_repaired
from orderlake.streaming.sinks import BATCH_COLUMN, read_batches, write_batch

GOOD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)
FILES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("first_received_at", T.TimestampType())]
)


def landing_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, files: str = "order_landing*.parquet"
) -> DataFrame:
    """order_landing files of a folder as a stream, oldest file first. ``files`` is the file-name pattern to pick up."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class LandingToBronze:
    """Bronze, quarantine and the file log below ``target``; checkpoint below ``checkpoint``."""

    def __init__(self, spark: SparkSession, target: str, checkpoint: str | None = None) -> None:
        self.spark = spark
        self.target = target.rstrip("/")
        self.checkpoint = checkpoint

    @property
    def bronze_path(self) -> str:
        return f"{self.target}/bronze"

    @property
    def quarantine_path(self) -> str:
        return f"{self.target}/quarantine"

    @property
    def files_path(self) -> str:
        return f"{self.target}/files"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        seen = (
            read_batches(self.spark, self.files_path, FILES_SCHEMA, before=batch_id)
            .groupBy("file_name")
            .agg(F.min("first_received_at").alias("_seen_at"))
        )
        # Keep files not seen before, and the rest of a first delivery that an
        # earlier batch only partly held; drop every later delivery.
        fresh = (
            first_deliveries(batch)
            .join(seen, "file_name", "left")
            .where(F.col("_seen_at").isNull() | (F.col("received_at") == F.col("_seen_at")))
            .drop("_seen_at")
        )
        classified = classify_lines(fresh).persist()
        try:
            write_batch(good_rows(classified), self.bronze_path, batch_id)
            write_batch(bad_rows(classified), self.quarantine_path, batch_id)
            files = classified.groupBy("file_name").agg(F.min("received_at").alias("first_received_at"))
            write_batch(files, self.files_path, batch_id)
        finally:
            classified.unpersist()

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        if self.checkpoint is None:
            raise ValueError("a stream needs a checkpoint folder")
        writer = source.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def bronze(self) -> DataFrame:
        return read_batches(self.spark, self.bronze_path, GOOD_SCHEMA).select(*GOOD_COLUMNS)

    def _replays(self) -> DataFrame:
        """Bronze rows of repaired lines, with the id of their replay."""
        schema = T.StructType(GOOD_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        return read_batches(self.spark, self.bronze_path, schema, before=0)

    def repaired(self) -> DataFrame:
        """The bronze rows that came out of quarantine."""
        return self._replays().select(*GOOD_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Bad lines that no replay has moved into bronze."""
        lines = read_batches(self.spark, self.quarantine_path, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)
        return lines.join(self.repaired().select("file_name", "line_no"), ["file_name", "line_no"], "left_anti").select(*QUARANTINE_COLUMNS)

    def replay_quarantine(self) -> int:
        """Move the quarantined lines that can be repaired into bronze; return how many there were."""
        lines = good_rows(classify_repaired(self.quarantine()))
        last = self._replays().agg(F.min(BATCH_COLUMN)).first()[0] or 0
        if lines.isEmpty():
            return 0
        write_batch(lines, self.bronze_path, last - 1)
        return self._replays().where(F.col(BATCH_COLUMN) == last - 1).count()
