"""Spark session and shared-storage helpers.

Jobs in this library never create their own session; they receive one. The
helpers here are for command-line runs and tests: a session configured for
local work, and the lookup of the shared checkpoint folder that long
lineages are cut against.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session used with this library should carry. Adaptive query
# execution re-plans joins and coalesces shuffle partitions at run time, and
# its skew-join handling splits a hot host's partitions.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(app: str = "gleaner", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.files.maxPartitionBytes", str(32 * 1024 * 1024))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, setting a scratch one only on a single machine.

    On a cluster ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``) names shared storage that
    survives the loss of an executor; it is never replaced. A cluster session without it is refused, since
    executors don't see each other's local folders. A local session without it gets a fresh folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="gleaner-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def delete_at_end(spark: SparkSession, path: str) -> None:
    """Have a folder that this run has made deleted when the application ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder that driver and executors share; nothing is there yet."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame, name: str = "stored") -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and return it read back.

    Used for intermediates that a plan reads several times: the plan then
    reads stored rows instead of repeating the work that made them, and a
    lost executor never re-runs that work. The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    delete_at_end(spark, path)
    return spark.read.schema(df.schema).parquet(path)
