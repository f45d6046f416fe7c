"""Session settings this library relies on, and its shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans
# joins and partition counts from measured sizes and splits skewed joins;
# scan and shuffle partitions aim at a few hundred MB each; checkpoints are
# removed once nothing refers to them any more.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put checkpoints, staging tables and stream progress there. When a
    local-mode session has none (a test or a laptop run), a fresh folder is
    created and set; a cluster session without one is an error, since a
    machine-local folder would not be shared by the executors. A setting
    the session already has is never overridden.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="tickfold-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([checkpoint_dir(spark), *parts])


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder and
    return it with a fresh, short lineage. Used where a plan would otherwise
    repeat a large subplan many times; a lost executor recomputes nothing
    before the checkpoint."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal ``df`` by ``keys``, or evenly without any, to all ``spark.sql.shuffle.partitions`` tasks.

    Adaptive execution puts partitions together by their size in bytes. Used
    where that says little: rows that compress well but are sorted unpacked, or
    small rows that cost much work each.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
