"""Selection steps on invented pages: tags, classes, ids, attributes, negation, axes and nth."""

from __future__ import annotations

from gleaner.plans.cells import select_nodes_job
from tests.tables import snapshot, write_tables

# An invented page for the test.
PAGE = (
    "<html><body>"
    "<div class='card person' id='a'><b>Ann Lee</b><p>Coach</p><p class='x'>Phone: 1</p></div>"
    "<div class='card'><b>Bo Ray</b><p>Trainer</p></div>"
    "<ul><li data-k='v1'>one</li><li data-k='v2x'>two</li><li>three</li></ul>"
    "<section class='staff-directory'><h2>Golf</h2><table><tr><td>n</td></tr><tr><td>m</td></tr></table></section>"
    "</body></html>"
)


def _run(spark, steps):
    folder = write_tables(spark, snapshots=[snapshot(1, "https://a.example.edu/s", PAGE)])
    df = select_nodes_job(spark, folder, steps)
    return sorted((r.tag, r.text) for r in df.collect())


def test_class_descendant_and_negation(spark):
    assert _run(spark, [{"tag": "div", "classes": ["card"]}, {"tag": "p", "not_classes": ["x"]}]) == [
        ("p", "Coach"), ("p", "Trainer")]


def test_id_child_and_nth(spark):
    assert _run(spark, [{"id": "a"}, {"tag": "p", "axis": "child", "nth": 2, "nth_scope": "parent"}]) == [
        ("p", "Phone: 1")]


def test_attributes_and_sibling(spark):
    assert _run(spark, [{"tag": "li", "attrs_contain": {"data-k": "v2"}}]) == [("li", "two")]
    assert _run(spark, [{"tag": "li", "attrs_equal": {"data-k": "v1"}}, {"tag": "li", "axis": "next_sibling"}]) == [
        ("li", "two")]


def test_default_selection_reads_section_rows(spark):
    folder = write_tables(spark, snapshots=[snapshot(1, "https://a.example.edu/s", PAGE)])
    rows = sorted(r.text for r in select_nodes_job(spark, folder).collect())
    assert rows == ["m", "n"]
