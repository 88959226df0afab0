"""Hockey tables from invented standings, roster and player pages."""

from __future__ import annotations

from gleaner.plans import hockey
from tests.tables import snapshot, write_tables

ROOT = "https://hockey.example.org"

# Invented pages for the test: a standings page, one roster page and one player page.
STANDINGS = (
    "<html><body><div class='ht-content-area'>"
    "<div class='ht-col-left-select'><select><option value='1'>League</option></select></div>"
    "<div class='ht-col-left-select'><select><option value='44'>2025-26</option>"
    "<option value='45' selected='selected'>2026-27</option></select></div>"
    "<div class='ht-col-left-select'><select><option value='-1'>All Divisions</option>"
    "<option value='7'>Men's Division 1</option><option value='8'>Women's Division 2</option></select></div>"
    "<div class='ht-col-left-select'><select><option value='31'>MD1 North</option>"
    "<option value='32'>WD2 South</option><option value='33'>XX Other</option></select></div>"
    "<div class='ht-col-left-select ng-hide'><select><option value='9'>Hidden</option></select></div>"
    "</div>"
    "<table class='ht-table'><tbody><tr><th>Team</th></tr>"
    "<tr><td><a href='/stats/player-stats/101/45?league=1'>MD1 Lake Falcons</a></td><td>12</td></tr>"
    "<tr><td><a href='/stats/player-stats/102/45'>MD1 Pine Owls</a></td><td>9</td></tr>"
    "</tbody></table></body></html>"
)
ROSTER = (
    "<html><body><div class='ht-roster-team-logo'><img src='https://cdn.example.org/falcons.png'></div>"
    "<table class='ht-table'><tbody><tr><th>h1</th></tr><tr><th>h2</th></tr>"
    "<tr><td><span>17</span></td><td><a href='/stats/player/555/jo-lee'><img src='https://cdn.example.org/jo.png'>Jo Lee</a></td>"
    "<td><span>F</span></td><td><span></span></td><td><span>6-1</span></td><td><span>190</span></td>"
    "<td><span>L</span></td><td><span></span></td><td><span>Ridgemont, VT</span></td></tr>"
    "<tr><td></td><td><span>Sam Hart</span></td><td></td><td><span>Head Coach</span></td></tr>"
    "</tbody></table></body></html>"
)
PLAYER = (
    "<html><body><div id='ht-statview'><div class='ht-player-data'><table class='ht-table'>"
    "<tbody><tr><th>a</th></tr><tr><th>b</th></tr>"
    "<tr>" + "".join(f"<td><span>{v}</span></td>" for v in ["2026-27", "MD1", 10, 4, 5, 9, 1, 2, 0, 1, 0, 30, 0, 0, "0.0"]) + "</tr>"
    "<tr><td><span>Total</span></td></tr></tbody>"
    "<tbody><tr><th>a</th></tr><tr><th>b</th></tr>"
    "<tr>" + "".join(f"<td><span>{v}</span></td>" for v in ["2026-27", "MD1", 2, 1, 0, 1, 0, 0, 0, 0, 0, 5, 0, 0, "0.0"]) + "</tr>"
    "<tr><td><span>Total</span></td></tr></tbody>"
    "</table></div></div></body></html>"
)


def _folder(spark):
    return write_tables(spark, snapshots=[
        snapshot(1, f"{ROOT}/stats/standings", STANDINGS, day=20),
        snapshot(2, f"{ROOT}/stats/roster/101/45", ROSTER, day=20),
        snapshot(3, f"{ROOT}/stats/player/555/jo-lee", PLAYER, day=20),
    ])


def test_divisions_and_conferences(spark):
    folder = _folder(spark)
    divs = sorted(tuple(r) for r in hockey.acha_divisions_job(spark, folder, year=2026).collect())
    assert divs == [("7", "Men's Division 1", "MD1"), ("8", "Women's Division 2", "WD2")]
    confs = sorted(tuple(r) for r in hockey.acha_conferences_job(spark, folder, year=2026).collect())
    assert confs == [("7", "31", "MD1", "North"), ("8", "32", "WD2", "South")]
    assert hockey.acha_divisions_job(spark, folder, year=2031).count() == 0


def test_teams_rosters_and_stats(spark):
    folder = _folder(spark)
    teams = {r.member_val: r for r in hockey.acha_teams_job(spark, folder).collect()}
    assert teams["101"].member == "Lake Falcons" and teams["101"].div == "MD1"
    assert teams["101"].roster_url == f"{ROOT}/stats/roster/101/45"
    assert teams["101"].team_logo_url == "https://cdn.example.org/falcons.png"
    rosters = {r.player: r for r in hockey.acha_rosters_job(spark, folder).collect()}
    jo = rosters["Jo Lee"]
    assert (jo.position, jo.jersey_number, jo.pos, jo.height, jo.home_town_city, jo.home_town_state) == (
        "Forwards", "17", "F", "6-1", "Ridgemont", "VT")
    assert jo.player_profile_url == f"{ROOT}/stats/player/555/jo-lee"
    assert (rosters["Sam Hart"].position, rosters["Sam Hart"].title) == ("Coaches", "Head Coach")
    stats = sorted((r.season_part, r.gp, r.pts, r.sog) for r in hockey.acha_player_stats_job(spark, folder).collect())
    assert stats == [("playoffs", "2", "1", "5"), ("regular_season", "10", "9", "30")]


def test_a_player_on_two_rosters_has_statistics_under_both_teams(spark):
    folder = write_tables(spark, snapshots=[
        snapshot(1, f"{ROOT}/stats/standings", STANDINGS, day=20),
        snapshot(2, f"{ROOT}/stats/roster/101/45", ROSTER, day=20),
        snapshot(3, f"{ROOT}/stats/roster/102/45", ROSTER, day=20),
        snapshot(4, f"{ROOT}/stats/player/555/jo-lee", PLAYER, day=20),
    ])
    stats = sorted((r.member_val, r.season_part, r.gp) for r in hockey.acha_player_stats_job(spark, folder).collect())
    assert stats == [("101", "playoffs", "2"), ("101", "regular_season", "10"),
                     ("102", "playoffs", "2"), ("102", "regular_season", "10")]
