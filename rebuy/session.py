"""Spark session settings and the shared work folder.

Everything here is configuration: the jobs themselves never depend on a
particular master.  ``build_session`` gives the settings the jobs are tuned
for (adaptive execution with skew-join splitting, session time zone UTC);
``work_dir`` resolves the shared folder used for checkpoints and state.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  AQE coalesces the many small shuffle partitions
# of narrow lookup tables, converts joins to broadcast only after measuring
# the materialised side, and splits skewed sort-merge join partitions (the
# busiest customer can hold a large share of all rows).
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


LOCAL_DRIVER_MEMORY = "16g"

# Of tables written under the checkpoint folder; a third smaller than Spark's default.
WRITTEN_COMPRESSION = "zstd"

# Compressed input per shuffle partition: some 200,000 order lines, which a task sorts
# in memory.
INPUT_BYTES_PER_PARTITION = 4 * 1024 * 1024
# Adaptive execution merges small partitions up to this size, and a task reads so much of
# a table: order lines are some ten times larger once they are sorted in memory.
MERGED_PARTITION_BYTES = 16 * 1024 * 1024


def build_session(app_name: str = "rebuy", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # In local mode the driver JVM runs every task; the default 1g
            # heap is too small for tree learning.
            builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def size_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Keep tasks small enough to sort in memory, for an input of ``input_bytes``.

    With a fixed number of partitions tasks grow with the input until their sorts spill.
    The same happens where small partitions are merged, or much of a file is read at once,
    up to Spark's own larger sizes.  Settings that already give smaller tasks stay.
    """
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    wanted = math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION)
    if wanted > shuffle_partitions(spark):
        spark.conf.set(name, str(wanted))
    for size in ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"):
        if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                spark.conf.get(size)) > MERGED_PARTITION_BYTES:
            spark.conf.set(size, f"{MERGED_PARTITION_BYTES}b")


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions that a shuffle starts with."""
    return int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
               or spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext's
    checkpoint directory).  Only a local-mode session without one gets a fresh
    folder of its own; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    root = conf_dir or sc_dir
    if root:
        if not sc_dir:
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ABFS, ...) before running stateful jobs")
    root = tempfile.mkdtemp(prefix="rebuy-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def path_join(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    if "://" in base or base.startswith("file:"):
        return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])
    return os.path.join(base, *parts)


def materialize(df, name: str = "stage"):
    """Write ``df`` as parquet under the shared checkpoint folder and read it back.

    Cuts the lineage of an intermediate that several later stages read, so
    it is computed once; the written table survives executor loss, and reads
    of it get column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path, compression=WRITTEN_COMPRESSION)
    return spark.read.parquet(path)
