"""Hockey association tables: divisions, conferences, teams, rosters and player statistics.

The pages are stored standings ("team records") pages, team roster pages
and player pages. Everything is read from the ``nodes`` table:

* form options (``select`` elements of the standings filter bar) give the
  divisions of the current season and the conferences;
* rows of ``.ht-table`` bodies give teams, roster entries and statistics;
  a row's index within its ``tbody`` and the body's size come from windows
  partitioned by page, so "skip the first rows" and "drop the last row" are
  filters, not loops;
* a value "from the cell's first span" is a grouped ``min_by`` per cell.

Each level links to the next by URL: teams name their roster page, roster
entries their player page, and the next level joins its pages on that URL.
Links are built on the page's own site root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.text import collapse, strip
from gleaner.functions.urls import root_of, validate_url
from gleaner.operators.dom import attr, class_tokens, inner_text, nearest_ancestor
from gleaner.operators.select import Step, select_nodes

# Statistics columns of a player table, from the third cell on.
STAT_COLUMNS = ["gp", "g", "a", "pts", "gwg", "pim", "sh", "ppg", "shg", "sog", "soa", "sogw", "so_percent"]
# Roster position names by the position code of a player row.
POSITION_NAMES = {"F": "Forwards", "D": "Defencemen"}


def _texts(nodes: DataFrame, targets: DataFrame) -> DataFrame:
    return inner_text(nodes, targets.select("page_id", "node_id").distinct()).select(
        "page_id", "node_id", collapse(F.col("text")).alias("text")
    )


def _filter_selects(nodes: DataFrame) -> DataFrame:
    """``(page_id, sel_pos, option_id, label, value, selected)`` for every option of the filter bar's
    visible selects, ``sel_pos`` numbering the selects of a page from 0."""
    steps = [Step(classes=["ht-content-area"]),
             Step(classes=["ht-col-left-select"], not_classes=["ng-hide"]),
             Step(tag="select", axis="child")]
    selects = select_nodes(nodes, steps).select("page_id", F.col("node_id").alias("select_id"))
    selects = selects.withColumn(
        "sel_pos", F.row_number().over(Window.partitionBy("page_id").orderBy("select_id")) - 1
    )
    options = nodes.where(F.col("tag") == "option").select(
        "page_id", "node_id", F.col("parent_id").alias("select_id"), attr("value").alias("value"),
        (F.coalesce(attr("selected"), F.lit("")) == "selected").alias("selected"),
    ).join(selects, ["page_id", "select_id"])
    return options.join(_texts(nodes, options), ["page_id", "node_id"]).select(
        "page_id", "sel_pos", F.col("node_id").alias("option_id"), F.col("text").alias("label"), "value", "selected"
    )


def _season_pages(options: DataFrame, year: int) -> DataFrame:
    """Pages whose season select (the second) has a selected option naming ``year``."""
    season = options.where((F.col("sel_pos") == 1) & F.col("selected")).groupBy("page_id").agg(
        F.min_by("label", "option_id").alias("season")
    )
    return season.where(F.col("season").contains(str(year))).select("page_id")


def _acronym(label: Column) -> Column:
    words = F.filter(F.split(label, " "), lambda w: w != "")
    return F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), "")


def hockey_divisions(nodes: DataFrame, year: int) -> DataFrame:
    """``(div_val, acha_div_name, acronym)``: distinct division options (third select) of the pages of
    the current season, without the "All" option; the acronym is the initials of the name."""
    options = _filter_selects(nodes)
    pages = _season_pages(options, year)
    divs = options.where(F.col("sel_pos") == 2).join(pages, "page_id", "left_semi").where(~F.col("label").contains("All"))
    return divs.select(F.col("value").alias("div_val"), F.col("label").alias("acha_div_name"),
                       _acronym(F.col("label")).alias("acronym")).distinct()


def hockey_conferences(nodes: DataFrame, divisions: DataFrame, year: int) -> DataFrame:
    """``(div_val, conf_val, div, conf)``: conference options (fourth select) whose first word is a
    division acronym, joined to that division (the lowest id when several share it); the name is the
    second word."""
    options = _filter_selects(nodes)
    pages = _season_pages(options, year)
    confs = options.where(F.col("sel_pos") == 3).join(pages, "page_id", "left_semi").select(
        F.col("value").alias("conf_val"), "label"
    ).distinct()
    words = F.split(F.col("label"), " ")
    by_acronym = divisions.groupBy("acronym").agg(F.min("div_val").alias("div_val"))
    return confs.select("conf_val", F.get(words, 0).alias("div"), F.coalesce(F.get(words, 1), F.lit("")).alias("conf")) \
        .join(by_acronym, F.col("div") == F.col("acronym")).select("div_val", "conf_val", "div", "conf")


def _body_rows(nodes: DataFrame, table_class: str = "ht-table") -> DataFrame:
    """Rows of the bodies of tables with ``table_class``: page_id, row_id, table_id, tbody_pos (body
    index in its table), tr_index (row index in its body) and tr_count (rows in the body)."""
    tables = nodes.where((F.col("tag") == "table") & F.array_contains(class_tokens(), table_class)).select(
        "page_id", F.col("node_id").alias("table_id")
    )
    bodies = nodes.where(F.col("tag") == "tbody").select(
        "page_id", F.col("node_id").alias("tbody_id"), nearest_ancestor(["table"]).alias("table_id")
    ).join(tables, ["page_id", "table_id"])
    bodies = bodies.withColumn(
        "tbody_pos", F.row_number().over(Window.partitionBy("page_id", "table_id").orderBy("tbody_id")) - 1
    )
    rows = nodes.where(F.col("tag") == "tr").select(
        "page_id", F.col("node_id").alias("row_id"), nearest_ancestor(["tbody"]).alias("tbody_id")
    ).join(bodies, ["page_id", "tbody_id"])
    w = Window.partitionBy("page_id", "tbody_id")
    return rows.withColumn("tr_index", F.row_number().over(w.orderBy("row_id")) - 1).withColumn(
        "tr_count", F.count(F.lit(1)).over(w)
    )


def _row_cells(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """``(page_id, row_id, col_pos, cell_id)`` for the td cells of the given rows."""
    tds = nodes.where(F.col("tag") == "td").select(
        "page_id", F.col("node_id").alias("cell_id"), nearest_ancestor(["tr"]).alias("row_id")
    ).join(rows.select("page_id", "row_id"), ["page_id", "row_id"])
    return tds.withColumn("col_pos", F.row_number().over(Window.partitionBy("page_id", "row_id").orderBy("cell_id")) - 1)


def _first_inside(nodes: DataFrame, tag: str, holders: DataFrame, holder_col: str) -> DataFrame:
    """The first ``tag`` element inside each holder: ``(page_id, <holder_col>, node_id, attrs)``."""
    found = nodes.where(F.col("tag") == tag).select("page_id", "node_id", "attrs", F.explode("ancestors").alias(holder_col))
    found = found.join(holders.select("page_id", holder_col), ["page_id", holder_col])
    best = found.groupBy("page_id", holder_col).agg(F.min_by(F.struct("node_id", "attrs"), "node_id").alias("f"))
    return best.select("page_id", holder_col, F.col("f.node_id").alias("node_id"), F.col("f.attrs").alias("attrs"))


def _span_values(nodes: DataFrame, cells: DataFrame) -> DataFrame:
    """``(page_id, cell_id, span_text)``: text of each cell's first span ('' without one)."""
    spans = _first_inside(nodes, "span", cells, "cell_id")
    texts = _texts(nodes, spans)
    return cells.select("page_id", "cell_id").join(
        spans.join(texts, ["page_id", "node_id"]).select("page_id", "cell_id", F.col("text").alias("span_text")),
        ["page_id", "cell_id"], "left",
    ).select("page_id", "cell_id", F.coalesce("span_text", F.lit("")).alias("span_text"))


def hockey_teams(pages: DataFrame, nodes: DataFrame, roster_pages: DataFrame | None = None) -> DataFrame:
    """Teams of standings bodies (the first row of each body is a header).

    The first linked cell of a row names the team: its first word is the
    division, the other words the team. The link leads to the team's skater
    statistics ``player-stats/<team>/<season>``, which give the team id and
    the roster URL. With ``roster_pages(url, logo)`` the roster page's logo is
    set on the first row of each team.
    """
    rows = _body_rows(nodes).where(F.col("tr_index") > 0)
    tds = _row_cells(nodes, rows)
    first_a = _first_inside(nodes, "a", tds, "cell_id").join(tds, ["page_id", "cell_id"])
    first_a = first_a.groupBy("page_id", "row_id").agg(F.min_by(F.struct("node_id", "attrs"), "node_id").alias("a"))
    first_a = first_a.select("page_id", "row_id", F.col("a.node_id").alias("node_id"), F.col("a.attrs")["href"].alias("href"))
    named = first_a.join(_texts(nodes, first_a), ["page_id", "node_id"]).join(pages.select("page_id", "url"), "page_id")
    words = F.split(F.col("text"), " ")
    division = F.get(words, 0)
    root = root_of(F.col("url"))
    skater = validate_url(F.concat(root, F.col("href")))
    key = F.regexp_extract(skater, r"player-stats/([^/?#]+)/([^/?#]+)", 1)
    season = F.regexp_extract(skater, r"player-stats/([^/?#]+)/([^/?#]+)", 2)
    teams = named.select(
        "page_id", "row_id",
        key.alias("member_val"),
        F.array_join(F.filter(words, lambda w: w != division), " ").alias("member"),
        F.col("text").alias("team"),
        division.alias("div"),
        skater.alias("skater_url"),
        validate_url(F.concat(root, F.lit("/stats/roster/"), key, F.lit("/"), season)).alias("roster_url"),
    )
    first = F.row_number().over(Window.partitionBy("member_val").orderBy("page_id", "row_id")) == 1
    teams = teams.withColumn("first_row", first)
    if roster_pages is not None:
        teams = teams.join(roster_pages.select(F.col("url").alias("roster_url"), "logo"), "roster_url", "left")
    else:
        teams = teams.withColumn("logo", F.lit(None).cast("string"))
    return teams.select(
        "member_val", "member", "team", "div", "skater_url",
        F.when(F.col("first_row"), F.coalesce("logo", F.lit(""))).otherwise(F.lit("")).alias("team_logo_url"),
        "roster_url",
    )


def roster_logos(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(url, logo)``: the src of the first image in each page's team-logo block, validated."""
    holders = nodes.where(F.array_contains(class_tokens(), "ht-roster-team-logo")).select(
        "page_id", F.col("node_id").alias("holder_id"))
    imgs = _first_inside(nodes, "img", holders, "holder_id")
    best = imgs.groupBy("page_id").agg(F.min_by(F.col("attrs")["src"], "node_id").alias("src"))
    return best.join(pages.select("page_id", "url"), "page_id").select("url", validate_url(F.col("src")).alias("logo"))


def hockey_rosters(pages: DataFrame, nodes: DataFrame, teams: DataFrame) -> DataFrame:
    """Roster entries of the team roster pages (the first two rows of each body are headers).

    A row whose second cell holds a link is a player (jersey, name, picture,
    profile, position code, size, hand, hometown split at the first comma);
    any other row is a coach titled by its fourth cell. Values other than the
    player's name are the text of the cell's first span.
    """
    roster_pages = pages.join(teams.select(F.col("roster_url").alias("url"), "member_val", "team").dropDuplicates(["url"]),
                              "url")
    rows = _body_rows(nodes).join(roster_pages.select("page_id"), "page_id", "left_semi").where(F.col("tr_index") > 1)
    tds = _row_cells(nodes, rows)
    spans = _span_values(nodes, tds).join(tds, ["page_id", "cell_id"])
    per_row = spans.groupBy("page_id", "row_id").agg(
        *[F.max(F.when(F.col("col_pos") == k, F.col("span_text"))).alias(f"s{k}") for k in range(9)]
    )
    name_cells = tds.where(F.col("col_pos") == 1)
    anchors = _first_inside(nodes, "a", name_cells, "cell_id").join(name_cells, ["page_id", "cell_id"])
    anchors = anchors.join(_texts(nodes, anchors), ["page_id", "node_id"]).select(
        "page_id", "row_id", F.col("node_id").alias("a_id"), F.col("text").alias("player_name"),
        F.col("attrs")["href"].alias("href"),
    )
    images = _first_inside(nodes, "img", anchors.select("page_id", F.col("a_id")), "a_id").select(
        "page_id", "a_id", F.col("attrs")["src"].alias("img"))
    full = per_row.join(anchors, ["page_id", "row_id"], "left").join(images, ["page_id", "a_id"], "left") \
        .join(roster_pages.select("page_id", "url", "member_val", "team"), "page_id")
    is_player = F.col("a_id").isNotNull()
    code = F.coalesce(F.col("s2"), F.lit(""))
    position = F.when(~is_player, F.lit("Coaches")).when(code == "F", F.lit(POSITION_NAMES["F"])) \
        .when(code == "D", F.lit(POSITION_NAMES["D"])).otherwise(F.lit("Goalies"))
    hometown = F.coalesce(F.col("s8"), F.lit(""))
    comma = F.locate(",", hometown)

    def player_only(c):
        return F.when(is_player, F.coalesce(c, F.lit(""))).otherwise(F.lit(""))

    return full.select(
        "member_val", "team", position.alias("position"),
        player_only(F.col("s0")).alias("jersey_number"),
        F.when(is_player, F.col("player_name")).otherwise(F.coalesce(F.col("s1"), F.lit(""))).alias("player"),
        player_only(validate_url(F.col("img"))).alias("player_image_url"),
        player_only(validate_url(F.concat(root_of(F.col("url")), F.col("href")))).alias("player_profile_url"),
        F.when(is_player, F.lit("")).otherwise(F.coalesce(F.col("s3"), F.lit(""))).alias("title"),
        player_only(F.col("s2")).alias("pos"),
        player_only(F.col("s4")).alias("height"),
        player_only(F.col("s5")).alias("weight_lb"),
        player_only(F.col("s6")).alias("shoots"),
        player_only(F.col("s7")).alias("catches"),
        player_only(F.when(comma > 0, F.substring(hometown, F.lit(1), comma - 1)).otherwise(hometown)).alias(
            "home_town_city"),
        player_only(F.when(comma > 0, strip(F.substr(hometown, comma + 1))).otherwise(F.lit(""))).alias(
            "home_town_state"),
        F.col("row_id").alias("row_order"), "page_id",
    )


def hockey_player_stats(pages: DataFrame, nodes: DataFrame, rosters: DataFrame) -> DataFrame:
    """Per player and season part, the 13 statistics of each season row of the player's page.

    The statistics table is the first ``table.ht-table`` inside the player
    data block; its first body is the regular season, its second the playoffs;
    the first two rows of a body and its last row are not seasons. Players
    whose page has no such table give no rows; a player on several rosters
    has the statistics under each team.
    """
    players = rosters.where(F.col("player_profile_url") != "").select(
        F.col("player_profile_url").alias("url"), "member_val", "team", "player",
        F.regexp_extract(F.col("player_profile_url"), r"/player/([^/?#]+)", 1).alias("roster_id"),
    ).dropDuplicates(["url", "member_val", "team"])
    player_pages = pages.join(players, "url")
    steps = [Step(id="ht-statview"), Step(classes=["ht-player-data"]),
             Step(tag="table", classes=["ht-table"], nth=1)]
    stat_tables = select_nodes(nodes.join(player_pages.select("page_id"), "page_id", "left_semi"), steps).select(
        "page_id", F.col("node_id").alias("table_id"))
    rows = _body_rows(nodes.join(player_pages.select("page_id"), "page_id", "left_semi")).join(
        stat_tables, ["page_id", "table_id"]
    ).where((F.col("tbody_pos") <= 1) & (F.col("tr_index") > 1) & (F.col("tr_index") < F.col("tr_count") - 1))
    tds = _row_cells(nodes, rows)
    spans = _span_values(nodes, tds).join(tds, ["page_id", "cell_id"])
    per_row = spans.groupBy("page_id", "row_id").agg(
        F.max(F.when(F.col("col_pos") == 0, F.col("span_text"))).alias("season"),
        *[F.max(F.when(F.col("col_pos") == k + 2, F.col("span_text"))).alias(name)
          for k, name in enumerate(STAT_COLUMNS)],
    ).join(rows.select("page_id", "row_id", "tbody_pos"), ["page_id", "row_id"])
    return per_row.join(player_pages.select("page_id", "member_val", "team", "roster_id", "player"), "page_id").select(
        "member_val", "team", "roster_id", "player", *STAT_COLUMNS, "season",
        F.when(F.col("tbody_pos") == 0, F.lit("regular_season")).otherwise(F.lit("playoffs")).alias("season_part"),
    )
