"""Card recipes on made-up pages, one for each way to find a field, and the selectors behind them."""

from __future__ import annotations

import pytest

from gleaner.operators.cards import CARD_RECIPES, read_cards, record_selectors
from gleaner.operators.dom import shred_pages
from gleaner.operators.recipes import filter_people
from gleaner.operators.selectors import SelectorIndex, match_selectors

SITE = "https://vale.example.edu/staff"
PAGES = {
    "title before name": ('<div class="testimonial-grid"><p class="testimonial-grid-title">Coach --- Ann Lee</p></div>', [("Athletic Staff", "Ann Lee", "Coach", "", "", None)]),
    "later matches": ('<div class="contact-info"><div>Bo Hart</div><div><p>Trainer</p><p>bo@x.example.edu</p><p>555-0101</p></div></div>', [("Athletic Staff", "Bo Hart", "Trainer", "bo@x.example.edu", "555-0101", None)]),
    "lines and headings": (
        '<section class="staff-directory"><h2>Golf</h2><div class="row no-gutters w-100 x"><h5>Cy Poe</h5><div class="card-text small">Coach<br>cy@x.example.edu<br>555-0102</div></div></section>'
        '<section class="staff-directory"><h2>Polo</h2><div class="row no-gutters w-100"><h5>Di Fox</h5><div class="card-text small">Intern</div></div><div class="row no-gutters w-100"><h5>No Title</h5></div></section>',
        [("Golf", "Cy Poe", "Coach", "cy@x.example.edu", "555-0102", None), ("Polo", "Di Fox", "Intern", "", "", None)],
    ),
    "links": (
        '<ul class="lw_widget_results_profiles"><li><h4 class="lw_profiles_name"><a href="/p/1">Ed <b>Gil</b></a></h4><a class="lw_profiles_email" href="mailto:ed@x.example.edu?subject=x">mail</a></li></ul>',
        [("Athletic Staff", "Ed Gil", "", "ed@x.example.edu", "", "https://vale.example.edu/p/1")],
    ),
    "direct children": (
        '<div class="staff-directory"><div class="category">Rowing</div><div class="member"><div class="name"><a href="f">Flo Ray</a> Coach</div></div><p><div class="member"><div class="name"><a>Not Direct</a></div></div></div>',
        None,
    ),
    "attributes and short names": ('<div role="listitem"><h2>Gus Orr</h2><p>Coach</p></div><div role="listitem"><h2>Al</h2></div><div role="other"><h2>Not Listed</h2></div>', [("Athletic Staff", "Gus Orr", "Coach", "", "", None)]),
    "the record's own lines": ('<div class="staffGroup"><h4>Track</h4><p>Hal Ives<br>Coach</p><p>Ida Moe</p></div>', [("Track", "Hal Ives", "Coach", "", "", None), ("Track", "Ida Moe", "", "", "", None)]),
    "nothing": ("<p>Ann Lee, Coach</p>", []),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, f"{SITE}?{i}", f"<html><body>{html}</body></html>") for i, (html, _) in enumerate(PAGES.values())]
    pages = spark.createDataFrame(rows, "page_id long, url string, body string")
    people = {name: [] for name in PAGES}
    for r in filter_people(read_cards(pages, shred_pages(pages))).orderBy("url", "row_seq").collect():
        people[list(PAGES)[int(r.url.split("?")[1])]].append((r.department, r.name, r.title, r.email, r.phone, r.profile_link))
    return people


@pytest.mark.parametrize("kind", [kind for kind, (_, expected) in PAGES.items() if expected is not None])
def test_fields_are_found(found, kind):
    assert found[kind] == PAGES[kind][1]


def test_direct_children(found):
    assert found["direct children"][0] == ("Rowing", "Flo Ray", "Coach", "", "", "https://vale.example.edu/f")


def test_selectors():
    # div.a > (p.b > i, div > p.b)
    page = [(1, 0, "div", {"class": "a x"}), (2, 1, "p", {"class": "b"}), (3, 2, "i", {}), (4, 1, "div", {"id": "z"}), (5, 4, "p", {"class": "b"})]
    selectors = {"below": "div.a p.b", "direct": "div.a > p.b", "both": ".a.x i", "id": "div[id=z] > p", "none": "p div", "own": "div div", "tag": "i"}
    matched = {}
    for node, name in SelectorIndex(selectors).match(page):
        matched.setdefault(name, []).append(node)
    assert matched == {"below": [2, 5], "direct": [2], "both": [3], "id": [5], "own": [4], "tag": [3]}
    assert len({r.name for r in CARD_RECIPES}) == len(CARD_RECIPES) == 20
    with pytest.raises(ValueError, match="selector step"):
        SelectorIndex({"bad": "div:first"})


def test_pages_are_matched_in_one_stream(spark):
    """Batches of two rows end within a page, and rows arrive in any order."""
    page = [(1, 0, "div", {"class": "a"}), (2, 1, "p", {}), (3, 2, "i", {"id": "z"}), (4, 0, "p", None)]
    nodes = spark.createDataFrame([(k, *element) for element in reversed(page) for k in (7, 8, 9)], "page_id long, node_id int, parent_id int, tag string, attrs map<string,string>")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        found = match_selectors(nodes, {"deep": "div.a i[id=z]", "p": "div > p"})
        assert sorted(map(tuple, found.collect())) == [(k, *hit) for k in (7, 8, 9) for hit in ((2, "p"), (3, "deep"))]
        # A group of its own for every page costs more than matching it.
        assert "FlatMapGroups" not in found._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_only_pages_with_a_record_are_kept(spark):
    rows = [(i, f"<html><body>{html}</body></html>") for i, (html, _) in enumerate(PAGES.values())]
    rows.append((99, '<div class="big person"><p>Ann Lee</p></div>'))
    wanted = SelectorIndex(record_selectors()).matches_page
    kept = shred_pages(spark.createDataFrame(rows, "page_id long, body string"), wanted).select("page_id").distinct().collect()
    assert {r.page_id for r in kept} == {i for i, _ in rows} - {list(PAGES).index("nothing")}
