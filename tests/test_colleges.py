"""Junior-college member and sport tables from invented directory and member pages."""

from __future__ import annotations

from gleaner.plans import colleges
from tests.tables import snapshot, write_tables

ROOT = "https://members.example.org"

# Invented pages for the test: one directory page linking one member page.
LISTING = (
    "<html><body><div class='directory-container'><h5><a href='/listing/lake-cc/'>Lake CC</a></h5></div></body></html>"
)
MEMBER = (
    "<html><body><h1> Lake Community College </h1>"
    "<div class='row'><div class='col-md-2'><img src='https://cdn.example.org/lake.png'></div>"
    "<div class='col-12'>"
    "<div class='row'><div class='col-8'><a href='https://lake.example.edu'>site</a></div>"
    "<div class='col-8'><span>1968</span></div></div>"
    "<div class='row'><div class='col-md-8'><a href='https://athletics.lake.example.edu'>ath</a></div>"
    "<div class='col-md-8'><span>Region 9</span></div><div class='col-md-8'><span>3</span></div>"
    "<div class='col-md-8'><span>Lakers & Lady Lakers</span></div><div class='col-md-8'><span>Blue</span></div></div>"
    "<span>Men's Basketball, Women's Soccer, ,Men's Basketball</span><span>Baseball</span><span></span>"
    "<span>Women's Golf</span></div></div>"
    "<div class='social-container'><div class='mb-4'><div>12 Shore Rd</div><div></div><div>Ridgemont, VT</div></div></div>"
    "</body></html>"
)


def test_members_and_sports(spark):
    folder = write_tables(spark, snapshots=[snapshot(1, f"{ROOT}/njcaa-member-directory/?frm-page-15=1", LISTING),
                                            snapshot(2, f"{ROOT}/listing/lake-cc/", MEMBER)])
    m = colleges.njcaa_members_job(spark, folder).collect()
    assert len(m) == 1
    row = m[0]
    assert (row.member_val, row.member, row.institut_url, row.member_since) == (
        "lake-cc", "Lake Community College", "https://lake.example.edu", "1968")
    assert (row.athletics_url, row.conf, row.national_championships, row.member_colors) == (
        "https://athletics.lake.example.edu", "Region 9", "3", "Blue")
    assert (row.mascot, row.women_mascot) == ("Lakers", "Lady Lakers")
    assert (row.city, row.state, row.address) == ("Ridgemont", "VT", "12 Shore Rd Ridgemont, VT")
    assert row.team_avatar == "https://cdn.example.org/lake.png"
    sports = sorted((r.gender, r.sport, r.div) for r in colleges.njcaa_sports_job(spark, folder).collect())
    assert sports == [("", "Baseball", "division2"), ("men", "Basketball", "division1"),
                      ("women", "Golf", "non_divisional"), ("women", "Soccer", "division1")]


# An invented community-college list page for the test.
CCCAA = (
    "<html><body><table><tr><th>School</th><th>City</th></tr>"
    "<tr><td>Lake College </td><td>Ridgemont</td><td>Lakers</td><td>North</td></tr>"
    "<tr><td colspan='2'>Region 2</td><td>x</td></tr>"
    "<tr><td>Pine College</td><td> Vale</td><td>Owls</td><td>South</td><td>extra</td></tr>"
    "</table></body></html>"
)


def test_cccaa_members(spark):
    folder = write_tables(spark, snapshots=[snapshot(1, f"{ROOT}/about/List_of_3C2A_Schools", CCCAA)])
    rows = [tuple(r)[1:] for r in colleges.cccaa_members_job(spark, folder).collect()]
    assert sorted(rows) == [("Lake College ", "Ridgemont", "Lakers", "North"), ("Pine College", " Vale", "Owls", "South"),
                            ("Region 2", "x", "", "")]


# Invented Christian-college pages for the test: a member list and one member page.
NCCAA_LIST = "<html><body><table><tr><td><a href='/roster.aspx?id=77&'>Vale</a></td><td><a href='#top'>x</a></td></tr></table></body></html>"
NCCAA_MEMBER = (
    "<html><body><h1>Association</h1><h1>Vale Bible College</h1>"
    "<table><tr><td><img src='/logos/vale.png'></td></tr></table>"
    "<div class='article-content'>"
    "<span><span><strong>12 Hill St\nRidgemont, VT 05401\n555-0100</strong></span></span>"
    "<p><span><span><strong>Web</strong></span></span></p>"
    "<p><span><span><strong>Division</strong>: Division I</span></span></p>"
    "<p><span><span><strong>Conference</strong>: North</span></span></p>"
    "<p><span><span><strong>Mascot</strong>: Eagles</span></span></p>"
    "<p><span><span><strong>Affiliation</strong>: Baptist</span></span></p>"
    "<p><span><span><strong>Sports</strong></span></span></p>"
    "<p><span><span><strong>Men</strong>: Soccer, Golf^, Tennis*</span></span></p>"
    "<p><span><span><strong>Women</strong>: Volleyball</span></span></p>"
    "<p><span><span><strong>Coed</strong>: </span></span></p>"
    "<table><tr><td><a href='https://vale.example.edu'>site</a></td><td><a href='/athletics'>ath</a></td>"
    "<td><a href='https://facebook.com/vale'><img src='/i/facebook.png'></a></td></tr>"
    "<tr><td><span><span>* Division II</span></span></td></tr></table>"
    "</div></body></html>"
)


def test_nccaa_members_and_sports(spark):
    folder = write_tables(spark, snapshots=[snapshot(1, f"{ROOT}/sports/Member_Schools_17-18.aspx", NCCAA_LIST),
                                            snapshot(2, f"{ROOT}/roster.aspx?id=77&", NCCAA_MEMBER)])
    rows = colleges.nccaa_members_job(spark, folder).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.member_val, r.member, r.team_logo_url) == ("77", "Vale Bible College", f"{ROOT}/logos/vale.png")
    assert (r.address, r.city, r.state, r.zip, r.member_phone) == ("12 Hill St", "Ridgemont", "VT", "05401", "555-0100")
    assert (r.div, r.conf, r.mascot, r.affiliation) == ("Division I", "North", "Eagles", "Baptist")
    assert (r.mens_sports, r.womens_sports, r.coed_sports) == ("Soccer, Golf^, Tennis*", "Volleyball", "")
    assert (r.institut_url, r.athletics_url, r.athletics_facebook) == (
        "https://vale.example.edu", f"{ROOT}/athletics", "https://facebook.com/vale")
    assert r.asterix_val == "Division II"
    sports = sorted((s.gender, s.sport, s.div) for s in colleges.nccaa_sports_job(spark, folder).collect())
    assert sports == [("men", "Golf^", "Not sponsored by NCCAA"), ("men", "Soccer", "Division I"),
                      ("men", "Tennis*", "II"), ("women", "Volleyball", "Division I")]


# An invented member detail page of the largest association for the test.
NCAA_DETAIL = (
    "<html><body><h1><img src='/logo.png'><span> Vale </span><span>University</span></h1>"
    "<div class='institutionDetail'>"
    "<section><table class='coo-table'><tbody><tr><td>skip</td></tr><tr><td>x</td></tr></tbody></table>"
    "<table><tbody><tr><td>Title</td><td>Name</td></tr>"
    "<tr><td><span>Athletics </span><span>Director</span></td><td><span>Jo</span><span>  Lee</span></td></tr>"
    "<tr><td><span>Compliance</span></td><td><span> </span></td></tr></tbody></table></section>"
    "<section><div class='panel-heading'><span>2026-27</span><span>other</span></div>"
    "<table><tbody><tr><td>Sport</td></tr>"
    "<tr><td> Men's Golf </td><td><span>Sam</span><span> Hart</span></td><td> II </td>"
    "<td><a href='/directory/orgDetail?id=900'> North Conf </a></td></tr></tbody></table></section>"
    "</div></body></html>"
)


def test_ncaa_admins_and_sports(spark):
    folder = write_tables(spark, snapshots=[snapshot(1, f"{ROOT}/directory/orgDetail?id=42", NCAA_DETAIL)])
    admins = [tuple(r) for r in colleges.ncaa_admins_job(spark, folder).collect()]
    assert admins == [("Vale University", "42", "JoLee", "AthleticsDirector")]
    sports = [tuple(r) for r in colleges.ncaa_sports_job(spark, folder).collect()]
    assert sports == [("Vale University", "42", "SamHart", "Men's Golf", "II", "North Conf",
                       f"{ROOT}/directory/orgDetail?id=900", "2026-27")]


# An invented member detail page with its facts block and link groups, for the test.
NCAA_MEMBER = (
    "<html><body><h1><img src='/logos/vale.png'><span>Vale</span><span>University</span></h1><h4>Vale Eagles</h4>"
    "<div class='info'><address><span>1 Main St</span><span>Suite 2</span><span>Ridgemont</span><span>VT</span>"
    "<span>05401</span></address><span>Division II</span><span>Active</span>"
    "<a href='/directory/conf?id=55'>North Conference</a>"
    "<div>Member Since <span>1950</span></div><div>Public/Private <span>Private</span></div>"
    "<div>HBCU <span>No</span></div></div>"
    "<div class='institutionDetail'><div class='col-md-4'>"
    "<ul class='list-group'><a class='list-group-item' href='#'>Institution</a>"
    "<a class='list-group-item' href='https://vale.example.edu'>Website</a>"
    "<li class='list-group-item'><a title='Facebook' href='https://facebook.com/vale'>f</a></li></ul>"
    "<ul class='list-group'><a class='list-group-item' href='#'>Athletics</a>"
    "<a class='list-group-item' href='https://athletics.vale.example.edu'>Website</a>"
    "<li class='list-group-item'><a title='Twitter' href='https://twitter.com/valeath'>t</a></li></ul>"
    "</div></div></body></html>"
)


def test_ncaa_members(spark):
    folder = write_tables(spark, snapshots=[snapshot(1, f"{ROOT}/directory/orgDetail?id=42", NCAA_MEMBER)])
    r = colleges.ncaa_members_job(spark, folder).collect()[0]
    assert (r.member_val, r.member, r.name, r.logo) == ("42", "Vale University", "Vale Eagles", f"{ROOT}/logos/vale.png")
    assert (r.address, r.city, r.state, r.zip) == ("1 Main St Suite 2", "Ridgemont", "VT", "05401")
    assert (r.division, r.active, r.conf_name, r.conf_val) == ("Division II", "Active", "North Conference", "55")
    assert (r.since, r.private, r.hbcu, r.pronoun) == ("1950", "Private", "No", "")
    assert (r.inst_link, r.inst_facebook, r.athlete_link, r.athlete_x) == (
        "https://vale.example.edu", "https://facebook.com/vale", "https://athletics.vale.example.edu",
        "https://twitter.com/valeath")


# Invented water-ski pages for the test: a team list and two team pages (list and paragraph socials).
NCWSA_LIST = (
    "<html><body><ul class='wp-block-list'><li><a href='https://ski.example.org/teams/vale-ski/'>Vale Ski</a></li>"
    "<li><a href='https://ski.example.org/clubs/pine/'>Pine</a></li><li> Lone Team </li></ul></body></html>"
)
NCWSA_VALE = (
    "<html><body><div id='main'><img src='https://cdn.example.org/vale.png'><article><h1> Vale Water Ski </h1>"
    "<div class='entry-content'><ul><li>Vice President: Ann Lee</li><li>President: Bo Ray</li>"
    "<li>Team Email: ski@vale.example.edu</li><li>The team is located in Ridgemont, VT</li></ul>"
    "<h3>Social Media</h3><ul><li>Website: <a href='https://vale.example.edu'>site</a></li>"
    "<li>Instagram <a href='https://instagram.com/valeski'>i</a></li></ul></div></article></div></body></html>"
)
NCWSA_PINE = (
    "<html><body><div id='main'><article><h1>Pine Ski</h1><div class='entry-content'>"
    "<ul><li>About us</li></ul><ul><li>Treasurer: Cy Moss</li><li>We are based and is in Pine Bluff, AR</li></ul>"
    "<h3>Social Media</h3><p><a href='https://facebook.com/groups/pineski'>g</a>"
    "<a href='https://youtube.com/pineski'>y</a></p></div></article></div></body></html>"
)


def test_ncwsa_members(spark):
    folder = write_tables(spark, snapshots=[
        snapshot(1, "https://ski.example.org/teams/", NCWSA_LIST),
        snapshot(2, "https://ski.example.org/teams/vale-ski/", NCWSA_VALE),
        snapshot(3, "https://ski.example.org/clubs/pine/", NCWSA_PINE),
    ])
    rows = {r.member_val: r for r in colleges.ncwsa_members_job(spark, folder).collect()}
    vale = rows["vale-ski"]
    assert (vale.member, vale.team_logo_url, vale.president, vale.vice_president, vale.team_email) == (
        "Vale Water Ski", "https://cdn.example.org/vale.png", "Bo Ray", "Ann Lee", "ski@vale.example.edu")
    assert (vale.city, vale.state, vale.institut_url, vale.athletics_instagram) == (
        "Ridgemont", "VT", "https://vale.example.edu", "https://instagram.com/valeski")
    pine = rows["pine"]
    assert (pine.treasurer, pine.city, pine.state) == ("Cy Moss", "Pine Bluff", "AR")
    assert (pine.athletics_facebook_group, pine.athletics_youtube) == (
        "https://facebook.com/groups/pineski", "https://youtube.com/pineski")
    lone = rows[""]
    assert (lone.member, lone.member_url, lone.gender, lone.sport) == ("Lone Team", "", "coed", "waterski")
