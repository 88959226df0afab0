"""Page jobs against plain-Python walks of the same pages (tests/brute.py)."""

from __future__ import annotations

import os

import pytest

from gleaner.plans import directory
from gleaner.sources.snapshots import usable_snapshots
from gleaner.sources.tables import read_table
from tests import brute

STAFF = ["url", "row_seq", "department", "name", "title", "email", "phone", "profile_link"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    rows = usable_snapshots(read_table(spark, data_dir, "snapshots")).select("url", "body").collect()
    pages = {r.url: brute.Page(r.url, r.body) for r in rows if r.body.lstrip().startswith("<")}
    return data_dir, pages


def _key(t):
    return tuple((x is None, "" if x is None else str(x)) for x in t)


def test_table_cells(spark, corpus):
    data_dir, pages = corpus
    got = sorted(
        (tuple(r) for r in directory.table_cells_job(spark, data_dir)
         .select("url", "table_pos", "row_pos", "col_pos", "tag", "section", "row_class", "text", "href").collect()),
        key=_key,
    )
    want = sorted(
        ((u, c["table_pos"], c["row_pos"], c["col_pos"], c["tag"], c["section"], c["row_class"], c["text"], c["href"])
         for u, p in pages.items() for c in brute.cells(p)),
        key=_key,
    )
    assert got == want


def test_classify_layout(spark, corpus):
    data_dir, pages = corpus
    got = {r.url: r.layout for r in directory.classify_layout_job(spark, data_dir).collect()}
    assert got == {u: brute.layout(p) for u, p in pages.items()}


@pytest.mark.parametrize("kind,job", [
    ("toggle", directory.extract_toggle_job),
    ("category", directory.extract_category_rows_job),
    ("sections", directory.extract_sections_job),
    ("roster", directory.extract_roster_job),
])
def test_extractors(spark, corpus, kind, job):
    data_dir, pages = corpus
    got = sorted((tuple(r) for r in job(spark, data_dir).select(*STAFF).collect()), key=_key)
    want = []
    for u, p in pages.items():
        if brute.layout(p) != kind:
            continue
        for seq, rec in enumerate(brute.EXTRACTORS[kind](p)):
            want.append((u, seq, rec["department"], rec["name"], rec["title"], rec["email"], rec["phone"],
                         rec["profile_link"]))
    want.sort(key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w


def test_validate_layout(spark, corpus):
    data_dir, pages = corpus
    want = {}
    for u, p in pages.items():
        kind = brute.layout(p)
        tables = [i for i in range(p.n) if p.tags[i] == "table"]
        if kind == "toggle":
            heads = sum(1 for i in range(p.n) if p.tags[i] == "tr" and "s-table-header__row--heading" in p.tokens(i))
            valid = len(tables) >= 2 and heads >= len(tables)
        elif kind == "category":
            cats = sum(1 for i in range(p.n) if p.tags[i] == "tr" and "sidearm-staff-category" in p.tokens(i))
            valid = sum(1 for i in range(p.n) if "sidearm-table" in p.tokens(i)) == 1 and cats >= 1
        elif kind == "sections":
            heading_in_section = any(
                p.tags[i] in ("h1", "h2", "h3", "h4", "h5", "h6") and p.parents[i] >= 0
                and p.tags[p.parents[i]] == "section" and p.cls(p.parents[i]) == "staff-directory"
                for i in range(p.n))
            valid = len(tables) >= 2 and heading_in_section
        elif kind == "roster":
            valid = sum(1 for i in tables if p.cls(i) == "roster") == 1
        else:
            valid = False
        want[u] = (kind, valid)
    got = {r.url: (r.layout, r.valid) for r in directory.validate_layout_job(spark, data_dir).collect()}
    assert got == want
    assert all((r.error is None) == r.valid for r in directory.validate_layout_job(spark, data_dir).collect())
