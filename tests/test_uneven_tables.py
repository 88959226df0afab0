"""Tables with missing headers, rows without cells and header cells in data rows."""

from __future__ import annotations

import pytest

from gleaner.operators.cells import table_cells_full
from gleaner.operators.dom import TEXT, parse_html, shred_pages
from gleaner.plans import cells as jobs
from tests.tables import snapshot, write_tables

# An invented staff page for the test: an empty table, one with a header row, one without.
PAGE = (
    "<html><body><table></table>"
    "<table><tr><th>Name</th><th>Title</th><th>Email</th></tr><tr></tr>"
    "<tr><th><a href='/ann'>Ann Lee</a></th><td>Head Coach</td><td>ann@vale.example.edu</td></tr>"
    "<tr><th>Name</th><th>Title</th><th>Email</th></tr></table>"
    "<table><tr><td>Assistant Coach</td><td>Bo Hart</td><td>555-010-7788</td><td>bo@vale.example.edu</td></tr></table>"
    "</body></html>"
)


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, snapshots=[snapshot(1, "https://vale.example.edu/staff", PAGE)])


def _rows(df):
    return sorted(tuple(r)[1:] for r in df.collect())


def test_a_row_without_cells_is_empty(spark, folder):
    assert _rows(jobs.classify_rows_job(spark, folder)) == [
        (1, 0, "header", ""), (1, 1, "empty", ""), (1, 2, "data", ""), (1, 3, "header", ""), (2, 0, "data", "")]


def test_a_table_without_rows_is_read_and_yields_nothing(spark, folder):
    assert _rows(jobs.first_productive_tables_job(spark, folder)) == [(0, 0), (1, 1), (2, 1)]


def test_records_take_names_from_header_cells_but_not_repeated_headers(spark, folder):
    assert _rows(jobs.cells_to_records_job(spark, folder)) == [
        (1, 2, "Ann Lee", "Head Coach", "ann@vale.example.edu", "", "/ann")]


def test_fields_of_a_table_without_headers_are_inferred(spark, folder):
    assert _rows(jobs.infer_fields_job(spark, folder)) == [
        (1, 2, "Ann Lee", "Head Coach", "ann@vale.example.edu", "", ""),
        (2, 0, "Bo Hart", "Assistant Coach", "bo@vale.example.edu", "555-010-7788", "")]


@pytest.mark.parametrize("broken", ["<![", "<![]]>", "<!['x'>", "<![<!x>"])
def test_pages_are_read_past_malformed_sections(broken):
    tree = parse_html(f"<p>before</p>{broken}><p>after</p>")
    assert [t for tag, t in zip(tree.tags, tree.texts, strict=True) if tag == TEXT and "r" in t][-1] == "after"


def test_cells_take_text_and_link_from_one_pass(spark):
    page = "<table><tr><td>a <a name=x>b</a><a href=/c>c</a><table><tr><th>in</th></tr></table></td><td></td></tr></table>"
    cells = table_cells_full(shred_pages(spark.createDataFrame([(1, page)], "page_id long, body string")))
    found = [(r.table_pos, r.col_pos, r.raw_text, r.href) for r in cells.orderBy("table_pos", "col_pos").collect()]
    assert found == [(0, 0, "a bcin", None), (0, 1, "", None), (1, 0, "in", None)]
    assert cells._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1
