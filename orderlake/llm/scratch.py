"""Intermediate tables in the cluster's shared folder, so that lost executors lose no finished work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import fresh_dir

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
GUESSED_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"
MEASURED_BROADCAST = "spark.sql.adaptive.autoBroadcastJoinThreshold"


class Scratch:
    """A new folder below the shared one that holds the intermediate tables of one job."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = fresh_dir(spark, purpose)
        self._saved: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it as read back, with its lineage cut.

        Nothing needs the shuffle files behind it after that, so Spark removes them at once.
        A join sends one side through the driver only if its measured size allows that: the size
        guessed from compressed files may be a small part of what the rows take in memory.
        """
        path = f"{self.root}/{name}"
        conf = self.spark.conf
        measured = conf.get(MEASURED_BROADCAST, None) or conf.get(GUESSED_BROADCAST)
        settings = {RELEASE_SHUFFLES: "true", GUESSED_BROADCAST: "-1", MEASURED_BROADCAST: measured}
        before = {key: conf.get(key, None) for key in settings}
        for key, value in settings.items():
            conf.set(key, value)
        try:
            df.write.parquet(path)
        finally:
            for key, value in before.items():
                conf.unset(key) if value is None else conf.set(key, value)
        self._saved.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this object saved and that nothing reads any more."""
        for name in names:
            self._saved.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
