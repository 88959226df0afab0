"""Medians, fields, benchmarks, feed gaps, daily progress and error causes on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics
from collections import defaultdict

import pytest

from gleaner.operators import comparisons as C
from gleaner.operators import ledger as L
from gleaner.operators.medians import exact_medians


def ts(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def test_medians_equal_sorting(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["a", "b", None]), 1, draw.choice([None, float(draw.randint(0, 9)), draw.gauss(0, 1e6)])) for _ in range(3000)]
    rows += [("ties", 1, 5.0)] * 500 + [("ties", 1, 6.0)] * 500 + [("one", 1, 2.0), ("none", 1, None)]
    rows += [("large", 2, draw.random()) for _ in range(60_001)]
    groups = defaultdict(list)
    for key, part, value in rows:
        if value is not None:
            groups[key, part].append(value)
    found = exact_medians(spark.createDataFrame(rows, "k string, part int, v double"), ["k", "part"], "v").collect()
    assert {(r.k, r.part): (r.n_values, r.median) for r in found} == {g: (len(v), statistics.median(v)) for g, v in groups.items()}


def test_earnings_by_field(spark):
    rows = [
        (1, "1101", 3.0, 100.0, 10.0), (1, "1102", 3.0, 300.0, None), (2, "1101", 3.0, 300.0, 30.0), (3, "1101", None, None, None),
        (3, "5201", 5.0, 50.0, 7.0), (3, "5201", 5.0, 50.0, 7.0), (4, None, 5.0, 900.0, 9.0),
    ]
    programs = spark.createDataFrame(rows, "unitid long, cipcode string, credlev double, earn_mdn_4yr double, debt_all_stgp_eval_mdn double")
    found = {tuple(r) for r in C.earnings_by_field(programs).collect()}
    assert found == {("11", 3.0, 3, 2, 300.0, 20.0, 1), ("11", None, 1, 1, None, None, None), ("52", 5.0, 2, 1, 50.0, 7.0, 3)}


def test_college_benchmarks(spark):
    tuition, admission = C.BENCHMARKS[0], C.BENCHMARKS[4]

    def college(i, owner, cost, rate=None):
        return json.dumps({"id": i, "school.ownership": owner, "school.degrees_awarded.predominant": None, tuition: cost, admission: rate})

    feed = [("institutions-a", 0, i, college(*c)) for i, c in enumerate([(1, 1, 10), (2, 1, 30), (3, 1, 30, 0.5), (4, 2, 10), (None, 1, 99), (2, 1, 7)])]
    results = spark.createDataFrame([*feed, ("programs-a", 0, 0, college(9, 1, 5))], "feed string, page int, pos int, result string")
    found = {tuple(r) for r in C.college_benchmarks(C.latest_institutions(results)).collect()}
    assert found == {(1, tuition, 10.0, 3, 2, 10.0), (2, tuition, 7.0, 3, 3, 10.0), (3, tuition, 30.0, 3, 1, 10.0), (4, tuition, 10.0, 1, 1, 10.0), (3, admission, 0.5, 1, 1, 0.5)}


def test_missing_feed_pages(spark):
    def page(total, results=("x",)):
        return json.dumps({"metadata": {"per_page": 50, "total": total}, "results": results})

    rows = [
        ("a", 0, 200, page(120), ts(1)), ("a", 1, 500, None, ts(1)), ("a", 1, 429, "{}", ts(2)), ("a", 4, 200, page(220, []), ts(3)),
        ("b", 0, 429, '{"errors": []}', ts(1)), ("b", 0, 500, None, ts(1)), ("b", 2, 200, '{"results": null}', ts(1)),
        ("c", 0, 200, page(0, []), ts(1)), ("d", 0, 200, page(50), ts(1)),
    ]
    responses = spark.createDataFrame(rows, "feed string, page int, status int, body string, fetched_at timestamp")
    found = {tuple(r) for r in C.missing_feed_pages(responses).collect()}
    assert found == {("a", 1, 2, 429, 50), ("a", 2, 0, None, 50), ("a", 3, 0, None, 50), ("b", 0, 2, 500, None), ("b", 2, 1, 200, None)}


@pytest.fixture
def log(spark):
    jobs = spark.createDataFrame([("a", "directory"), ("b", "directory"), ("c", "directory"), ("d", "profile"), ("e", "profile")], "uuid string, type string")
    closed = "Browser has been CLOSED at https://x.example.edu/a  now"
    tries = [
        ("a", 1, ts(1, 12), 0, ""), ("a", 2, ts(2, 12), 7, None), ("a", 3, ts(5), 9, None), ("b", 1, ts(4), None, closed), ("b", 1, ts(4), None, closed),
        ("d", 1, ts(1), None, "Timeout"), ("d", 2, ts(1, 1), None, "timeout http://y.example.edu"), ("x", 1, ts(9), 3, None),
    ]
    return jobs, spark.createDataFrame(tries, "job_id string, attempt_id long, ts timestamp, n_rows long, error string")


def test_progress_by_day(log):
    found = {(r.type, r.day.day): tuple(r)[2:] for r in L.progress_by_day(*log).collect()}
    day = 86400.0
    assert found == {
        ("directory", 1): (0, 0, 0, 0, 0.0, 0.0, 0.0),
        ("directory", 2): (1, 0, 7, 1, pytest.approx(100 / 3), pytest.approx(1 / (1.5 * day)), pytest.approx(2 * 1.5 * day)),
        ("directory", 3): (0, 0, 0, 1, pytest.approx(100 / 3), pytest.approx(1 / (2.5 * day)), pytest.approx(2 * 2.5 * day)),
        ("directory", 4): (0, 1, 0, 2, pytest.approx(200 / 3), pytest.approx(2 / (3.5 * day)), pytest.approx(1 * 3.5 * day / 2)),
        ("directory", 5): (0, 0, 0, 2, pytest.approx(200 / 3), pytest.approx(2 / (4.5 * day)), pytest.approx(1 * 4.5 * day / 2)),
        ("profile", 1): (0, 0, 0, 0, 0.0, 0.0, 0.0),
    }


def test_error_causes(log):
    found = {tuple(r) for r in L.error_causes(log[1]).collect()}
    assert found == {(L.NO_ERROR_TEXT, 1, 1, 0, 1, 1), ("browser has been closed at now", 1, 1, 1, 0, 0), ("timeout", 2, 1, 0, 1, 0)}
