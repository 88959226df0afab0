"""Runnable streaming jobs: each consumes what arrived since its last run and leaves a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gleaner.plans.common import output_path
from gleaner.streaming.job_state import current_job_state, run_job_state_stream


def stored_files(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """The folder to stream a stored table from, and the pattern of its files: one file or a folder of parts."""
    path = f"{data_dir}/{table}.parquet"
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(stored)
    return (path, "*.parquet") if status.isDirectory() else (data_dir, f"{table}.parquet")


def stream_job_state_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The job-state fold run as a stream over the stored attempt log; returns the state table.

    ``out`` holds the stream's checkpoint and its tables; running again with
    the same ``out`` resumes from the checkpoint and reads only new files.
    """
    target = out or output_path(spark, "job_state_stream")
    folder, files = stored_files(spark, data_dir, "attempts")
    run_job_state_stream(spark, folder, os.path.join(target, "tables"), os.path.join(target, "checkpoint"), glob=files)
    return current_job_state(spark, os.path.join(target, "tables")).select(
        "job_id", "state", "n_attempts", "n_failures", "next_wait_s"
    )


def incremental_staff_extract_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The flagship staff extraction run as a stream over the stored snapshots; returns the staff table.

    Only snapshots that arrived since the last run are read; the staff of a
    URL is replaced when a better fetch of it arrives.
    """
    from gleaner.operators.ledger import load_seeds
    from gleaner.sources.tables import read_table
    from gleaner.streaming.staff import current_staff, run_staff_stream

    target = out or output_path(spark, "staff_stream")
    seeds = load_seeds(read_table(spark, data_dir, "seeds"))
    folder, files = stored_files(spark, data_dir, "snapshots")
    run_staff_stream(spark, folder, seeds, os.path.join(target, "tables"), os.path.join(target, "checkpoint"), glob=files)
    return current_staff(spark, os.path.join(target, "tables"))
