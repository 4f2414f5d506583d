"""Session helpers: where jobs keep durable intermediate state.

Stored layers, streaming checkpoints and lineage cuts live under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only in local mode, when
that setting is absent, is a fresh local folder taken instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set to a fresh local folder only in local mode."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="orderlake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, named for its purpose."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, with the lineage cut.

    For rows that several passes read: none of them computes the rows again,
    and all see the same partitions.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``total_cores`` executor cores.

    Shuffle partitions aim at about ``target_partition_bytes`` of shuffled data
    each (at least two waves of tasks), adaptive execution coalesces small
    partitions and splits skewed ones at run time, and file splits stay near
    one HDFS/object-store block so scan tasks fit executor memory.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, total_cores: int) -> None:
    """Set :func:`scale_settings` on a session (a scheduler calls this once per run)."""
    for key, value in scale_settings(input_bytes, total_cores).items():
        spark.conf.set(key, value)
