"""Writing small stored tables for tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from gleaner.sources.tables import SCHEMAS


def write_tables(spark, **tables) -> str:
    """Write each ``name=[rows]`` with the table's fixed schema into a fresh folder; return the folder."""
    folder = tempfile.mkdtemp(prefix="gleaner-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def snapshot(page_id, url, body, status=200, renderer="browser", final_url=None, day=1):
    return (page_id, url, final_url, status, renderer, body, dt.datetime(2026, 3, day, 12, 0, 0))
