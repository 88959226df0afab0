"""Streaming jobs: after any split into batches and a restart, the result equals the batch job."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from gleaner.plans import directory, ledger
from gleaner.operators.ledger import load_seeds
from gleaner.sources.tables import read_table
from gleaner.streaming.job_state import current_job_state, run_job_state_stream
from gleaner.streaming.staff import current_staff, run_staff_stream


def _split(spark, data_dir, table, folder, parts, extra_copies=False):
    """Write ``table`` as ``parts`` files named part-<k>.parquet-like folders under ``folder``."""
    df = read_table(spark, data_dir, table)
    chunks = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"chunk{k}")
        chunks.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(path)
        paths.append(path)
    if extra_copies:
        path = os.path.join(folder, "again")
        df.limit(50).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(paths, source):
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.rename(os.path.join(p, name), os.path.join(source, f"{os.path.basename(p)}-{name}"))


def test_job_state_stream_restarts_without_loss_or_double_counting(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-state-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    paths = _split(spark, data_dir, "attempts", os.path.join(work, "chunks"), 3, extra_copies=True)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _move_in(paths[:2], source)
    run_job_state_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    _move_in(paths[2:], source)
    run_job_state_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    cols = ["job_id", "state", "n_attempts", "n_failures", "next_wait_s", "last_error"]
    got = sorted(tuple(r) for r in current_job_state(spark, out).select(*cols).collect())
    want = sorted(tuple(r) for r in ledger.job_retry_state_job(spark, data_dir).select(*cols).collect())
    assert got == want


def test_staff_stream_equals_batch_extraction(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-staff-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    paths = _split(spark, data_dir, "snapshots", os.path.join(work, "chunks"), 3)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    seeds = load_seeds(read_table(spark, data_dir, "seeds"))
    _move_in(paths[:1], source)
    run_staff_stream(spark, source, seeds, out, ckpt, max_files_per_trigger=1)
    _move_in(paths[1:], source)
    run_staff_stream(spark, source, seeds, out, ckpt, max_files_per_trigger=1)
    got = sorted(tuple(map(str, r)) for r in current_staff(spark, out).collect())
    want = sorted(tuple(map(str, r)) for r in directory.extract_staff_job(spark, data_dir).collect())
    assert got == want
