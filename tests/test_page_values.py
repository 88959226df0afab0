"""Social-link pivot, address parsing and URL ids on an invented page."""

from __future__ import annotations

from gleaner.plans.cells import parse_locations_job, pivot_social_links_job, url_keys_job
from tests.tables import snapshot, write_tables

# An invented member page for the test.
PAGE = (
    "<html><body>"
    "<a href='https://www.facebook.com/groups/skiclub'>Group</a>"
    "<a href='https://www.facebook.com/oldpage'>Facebook</a>"
    "<a href='https://www.facebook.com/newpage'>Facebook</a>"
    "<a href='https://twitter.com/club'>X</a>"
    "<a href='https://www.instagram.com/club/'>Instagram</a>"
    "<a href='https://www.youtube.com/@club'>YouTube</a>"
    "<a href='https://club.example.edu/' title='Team Website'>Home</a>"
    "<a href='/stats/player-stats/412/77?x=1'>stats</a>"
    "<a href='/player/9001/jo-lee'>Jo</a>"
    "<address><span>12 Lake Road</span><br><span>Suite 4</span><br><span>Ridgemont, VT 05401</span></address>"
    "</body></html>"
)


def _folder(spark):
    return write_tables(spark, snapshots=[snapshot(1, "https://assoc.example.edu/member/5", PAGE)])


def test_social_pivot_last_and_first(spark):
    folder = _folder(spark)
    last = pivot_social_links_job(spark, folder).collect()[0]
    assert last.facebook == "https://www.facebook.com/newpage"
    assert last.facebook_group == "https://www.facebook.com/groups/skiclub"
    assert last.x == "https://twitter.com/club"
    assert last.instagram == "https://www.instagram.com/club/"
    assert last.youtube == "https://www.youtube.com/@club"
    assert last.website == "https://club.example.edu/"
    first = pivot_social_links_job(spark, folder, first_wins=True).collect()[0]
    assert first.facebook == "https://www.facebook.com/oldpage"


def test_address_block(spark):
    row = parse_locations_job(spark, _folder(spark)).collect()[0]
    assert (row.street, row.city, row.state, row.zip) == ("12 Lake Road, Suite 4", "Ridgemont", "VT", "05401")


def test_url_ids(spark):
    rows = {r.url: r for r in url_keys_job(spark, _folder(spark)).collect()}
    stats = rows["https://assoc.example.edu/stats/player-stats/412/77?x=1"]
    assert (stats.team_id, stats.season_id) == ("412", "77")
    assert rows["https://assoc.example.edu/player/9001/jo-lee"].player_id == "9001"


def test_parser_decodes_entities_keeps_script_drops_comments():
    from gleaner.operators.dom import TEXT, parse_html

    tree = parse_html("<p>a &amp; b&nbsp;c<!-- hidden --><script>if (x<y) {}</script><br>d</p>")
    texts = [t for tag, t in zip(tree.tags, tree.texts) if tag == TEXT]
    assert texts == ["a & b\u00a0c", "if (x<y) {}", "d"]
    assert "hidden" not in "".join(texts)
