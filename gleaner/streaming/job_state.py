"""The attempt-log fold as a restartable Structured Streaming job.

Attempt rows arrive as files. Each micro-batch, inside ``foreachBatch``:

1. stores the batch's distinct tries under ``tries/batch=<id>`` (bucketed by
   a hash of the job id, so a later batch reads only the buckets it touches);
2. re-folds every job the batch touched from all of that job's stored tries;
3. stores those jobs' new states under ``state/batch=<id>``.

Every write goes to the batch's own folder with mode overwrite, so a batch
that is replayed after a failure rewrites the same files: repeated delivery
changes nothing. The current state table is the latest stored state of each
job (``current_job_state``), a grouped ``max_by`` over the state deltas.
The stream's checkpoint records which files were consumed, so a restart
continues with the files that arrived since.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.operators.ledger import fold_attempts
from gleaner.sources.tables import ATTEMPTS_SCHEMA

# Hash buckets of job ids in the stored tries; a batch re-reads only the buckets it touches.
TRY_BUCKETS = 64
STATE_COLUMNS = ["job_id", "state", "n_attempts", "n_failures", "next_wait_s", "last_error"]


TRIES_SCHEMA = T.StructType(ATTEMPTS_SCHEMA.fields + [
    T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("n_attempts", T.LongType()), T.StructField("n_failures", T.LongType()),
    T.StructField("next_wait_s", T.DoubleType()), T.StructField("last_error", T.StringType()),
    T.StructField("batch", T.LongType()),
])


def _bucket(col):
    return F.pmod(F.xxhash64(col), F.lit(TRY_BUCKETS)).cast("int")


def _apply_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    tries = batch.dropDuplicates(["job_id", "attempt_id"]).withColumn("bucket", _bucket(F.col("job_id")))
    tries.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(out_dir, "tries", f"batch={batch_id}"))

    touched = tries.select("bucket", "job_id").distinct()
    stored = spark.read.schema(TRIES_SCHEMA).parquet(os.path.join(out_dir, "tries")).where(F.col("batch") <= batch_id)
    history = stored.join(touched, ["bucket", "job_id"], "left_semi").drop("bucket", "batch")
    states = fold_attempts(history).select(*STATE_COLUMNS)
    states.write.mode("overwrite").parquet(os.path.join(out_dir, "state", f"batch={batch_id}"))


def current_job_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest stored state of every job."""
    deltas = spark.read.schema(STATE_SCHEMA).parquet(os.path.join(out_dir, "state"))
    latest = deltas.groupBy("job_id").agg(F.max_by(F.struct(*STATE_COLUMNS[1:]), F.col("batch")).alias("s"))
    return latest.select("job_id", *[F.col("s")[c].alias(c) for c in STATE_COLUMNS[1:]])


def run_job_state_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Fold every attempt file that arrived since the last run, then stop (``availableNow``)."""
    reader = spark.readStream.schema(ATTEMPTS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: _apply_batch(df, batch_id, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
