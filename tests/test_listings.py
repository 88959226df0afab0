"""Staff history, rejects and school overviews on small made-up listings."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from gleaner.operators.cells import table_cells_full
from gleaner.plans import common, directory

HOST = "https://www.{}.example.edu"


def day(n):
    return dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)


def section(*people, headers=("Staff", "Position", "Tel")):
    cells = "".join(f"<tr><td>{name}</td><td>{title}</td><td>(555) 555-0101</td></tr>" for name, title in people)
    head = "".join(f"<th>{h}</th>" for h in headers)
    return f'<html><body><section class="staff-directory"><h2>Golf</h2><table><thead><tr>{head}</tr></thead><tbody>{cells}</tbody></table></section></body></html>'


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    """Made-up schools: 1 with pages, 2 with a people feed, 3 with failures, 4 never fetched, 5 without people, 6 disabled."""
    folder = str(tmp_path_factory.mktemp("collection"))
    seeds = [(i, f"School {i}", HOST.format(f"s{i}") + "/staff ", int(i != 6), None) for i in range(1, 7)]
    seeds.append(seeds[0])
    ann, bob, cy = ("Ann  Lee", "Coach"), ("Bob Ray", "Trainer"), ("Cy Poe", "Intern")
    feed = HOST.format("S2") + "/api/people?limit=9"

    def people(*names):
        return json.dumps({"data": [{"firstName": n.split()[0], "lastName": n.split()[1], "email": [], "positions": [], "departments": [], "workPhones": []} for n in names]})

    pages = [
        (1, 1, 200, section(ann, bob, ann), day(1)), (2, 1, 500, "<p>error</p>", day(2)), (3, 1, 200, section(bob, cy), day(3)), (4, 1, 200, section(), day(4)),
        (5, 1, 200, section(ann, headers=("Name", "Title", "Phone")), day(2)), (6, 3, 404, None, day(1)), (7, 3, 0, None, day(2)), (8, 5, 200, "<p>Nobody here</p>", day(1)), (9, 6, 200, section(ann), day(1)),
    ]
    snapshots = [(i, HOST.format(f"s{school}") + "/staff", None, status, "browser", body, at) for i, school, status, body, at in pages]
    snapshots += [(20, feed, None, 200, "http", people("Di Fox"), day(1)), (21, feed, None, 202, "http", people("Di Fox", "Ed Gil"), day(2)), (22, feed, None, 202, "http", "<p>wait</p>", day(3))]
    college = {"id": 2, "school.state": "OH", "latest.student.size": 100, "latest.cost.tuition.in_state": 9.5, "latest.earnings.4_yrs_after_completion.median": None}
    body = json.dumps({"metadata": {"per_page": 50, "total": 1}, "results": [college]})
    tables = {
        "seeds": (seeds, "school_id long, school_name string, url string, is_enabled int, table_type string"),
        "snapshots": (snapshots, "page_id long, url string, final_url string, status int, renderer string, body string, fetched_at timestamp"),
        "responses": ([("institutions-x", 0, 200, body, day(1))], "feed string, page int, status int, body string, fetched_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_tenure_reads_every_fetch(spark, collection):
    found = {(r.school_id, r.name): (r.first_seen.day, r.last_seen.day, r.n_seen, r.current) for r in directory.staff_tenure_job(spark, collection).collect()}
    assert found == {
        (1, "Ann Lee"): (1, 2, 2, False), (1, "Bob Ray"): (1, 3, 2, True), (1, "Cy Poe"): (3, 3, 1, True),
        (2, "Di Fox"): (1, 2, 2, True), (2, "Ed Gil"): (2, 2, 1, True),
    }


def test_each_school_has_staff_or_a_reason(spark, collection):
    rejects = {r.school_id: (r.reason, r.page_id) for r in directory.staff_rejects_job(spark, collection).collect()}
    assert rejects == {1: ("no staff", 4), 3: ("failed", 7), 4: ("not fetched", None), 5: ("no staff", 8)}


def test_school_statistics(spark, collection):
    found = {r.school_id: tuple(r)[1:] for r in directory.school_statistics_job(spark, collection).collect()}
    assert found.pop(2) == (True, "OH", 100, 9.5, None, 0, 2, 50.0)
    assert found == {i: (False, None, None, None, None, 0, 0, None) for i in (1, 3, 4, 5, 6)}


def test_cells_of_all_layouts_are_built_together(spark, collection, monkeypatch):
    built = []

    def build(nodes):
        built.append(nodes)
        return table_cells_full(nodes)

    for module in (common, directory):
        monkeypatch.setattr(module, "table_cells_full", build)
    # Nobody stands on the latest pages, only in the feed.
    assert {r.layout for r in directory.extract_staff_job(spark, collection).collect()} == {"staff feed"}
    assert len(built) == 1
