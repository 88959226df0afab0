"""Replacing staff rows by school: the two ends of the refresh equal a full extraction."""

from __future__ import annotations

import datetime as dt
import os

from gleaner.plans import directory


def _rows(df):
    return sorted(tuple(map(str, r)) for r in df.select(*directory.D.STAFF_COLUMNS, "school_id").collect())


def test_refresh_before_and_after_the_collection(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    full = _rows(directory.extract_staff_job(spark, data_dir))
    nothing_saved = directory.replace_staff_by_school_job(spark, data_dir, as_of=dt.datetime(2000, 1, 1))
    all_saved = directory.replace_staff_by_school_job(spark, data_dir, as_of=dt.datetime(2100, 1, 1))
    assert _rows(nothing_saved) == full
    assert _rows(all_saved) == full


def test_listed_school_rows_are_replaced(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    full = directory.extract_staff_job(spark, data_dir)
    some = [r.school_id for r in full.select("school_id").distinct().orderBy("school_id").limit(2).collect()]
    out = directory.replace_staff_by_school_job(spark, data_dir, as_of=dt.datetime(2000, 1, 1), school_ids=some)
    assert sorted({r.school_id for r in out.select("school_id").collect()}) == sorted(some)


def test_mark_visited_matches_staff_counts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    staff = directory.extract_staff_job(spark, data_dir).collect()
    counts = {}
    for r in staff:
        counts[r.school_id] = counts.get(r.school_id, 0) + 1
    for r in directory.mark_visited_job(spark, data_dir).collect():
        assert r.staff_rows == counts.get(r.school_id, 0)
        assert r.is_visited == (r.school_id in counts)
