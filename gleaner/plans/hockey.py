"""Runnable jobs for the hockey association tables, read from stored standings, roster and player pages.

The current season is the year of the collection's latest fetch, so a rerun over
the same tables gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators import hockey as H
from gleaner.plans.common import PageSet, materialize
from gleaner.sources.tables import read_table

ROSTER_COLUMNS = ["member_val", "team", "position", "jersey_number", "player", "player_image_url",
                  "player_profile_url", "title", "pos", "height", "weight_lb", "shoots", "catches",
                  "home_town_city", "home_town_state"]


def season_year(spark: SparkSession, data_dir: str) -> int:
    latest = read_table(spark, data_dir, "snapshots").agg(F.max("fetched_at")).first()[0]
    return latest.year if latest is not None else 1970


def acha_divisions_job(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Division options of the current season's standings pages, with their acronyms."""
    ps = PageSet.usable_html(spark, data_dir)
    return H.hockey_divisions(ps.nodes, year or season_year(spark, data_dir))


def acha_conferences_job(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Conference options joined to their division by acronym."""
    ps = PageSet.usable_html(spark, data_dir)
    y = year or season_year(spark, data_dir)
    divisions = materialize(H.hockey_divisions(ps.nodes, y), "divisions")
    return H.hockey_conferences(ps.nodes, divisions, y)


def _teams(ps: PageSet) -> DataFrame:
    return materialize(H.hockey_teams(ps.pages, ps.nodes, H.roster_logos(ps.pages, ps.nodes)), "teams")


def acha_teams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams of the standings pages with division, skater-statistics and roster URLs."""
    return _teams(PageSet.usable_html(spark, data_dir))


def acha_rosters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players and coaches of the stored roster page of every team."""
    ps = PageSet.usable_html(spark, data_dir)
    return H.hockey_rosters(ps.pages, ps.nodes, _teams(ps)).select(*ROSTER_COLUMNS)


def acha_player_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen statistics per player, season and season part from the stored player pages."""
    ps = PageSet.usable_html(spark, data_dir)
    rosters = materialize(H.hockey_rosters(ps.pages, ps.nodes, _teams(ps)), "rosters")
    return H.hockey_player_stats(ps.pages, ps.nodes, rosters)
