"""The streaming jobs read a table stored as one file or as a folder of part files alike, and can be rerun."""

from __future__ import annotations

import os

import pytest

from gleaner.plans import ledger, streams


@pytest.mark.parametrize("parts", [0, 5])
def test_job_state_stream_equals_the_batch_job(spark, data_root, tmp_path, parts):
    data_dir = os.path.join(data_root, "sf0.001")
    if parts:
        attempts = spark.read.parquet(os.path.join(data_dir, "attempts.parquet"))
        data_dir = str(tmp_path / "data")
        attempts.repartition(parts).write.parquet(os.path.join(data_dir, "attempts.parquet"))
    expected = ledger.job_retry_state_job(spark, data_dir).select("job_id", "state", "n_attempts", "n_failures", "next_wait_s")
    for _ in range(2):
        found = streams.stream_job_state_job(spark, data_dir, out=str(tmp_path / "out"))
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
