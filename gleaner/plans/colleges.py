"""Runnable jobs for the junior-college association tables, read from stored directory and member pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators import colleges as C
from gleaner.plans.common import PageSet, materialize


# Path fragment of the junior-college member directory's listing pages.
NJCAA_LIST_PATH = "member-directory"


def _members(spark: SparkSession, data_dir: str, list_path: str = NJCAA_LIST_PATH) -> DataFrame:
    """Listing pages are parsed first; only the member pages they link to are parsed after them."""
    from pyspark.sql import functions as F

    lists = PageSet.from_tables(spark, data_dir, url_filter=F.col("url").contains(list_path))
    targets = C.member_links(lists.pages, lists.nodes)
    members = PageSet.from_tables(spark, data_dir, urls=targets)
    return C.njcaa_members(members.pages, members.nodes)


def njcaa_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 22-column row per member page linked from the stored member directory."""
    return _members(spark, data_dir)


def njcaa_sports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member, gender, sport and division."""
    return C.njcaa_sports(materialize(_members(spark, data_dir), "members"))


# Path of the community-college association's member list page.
CCCAA_LIST_PATH = "List_of_3C2A_Schools"


def cccaa_members_job(spark: SparkSession, data_dir: str, list_path: str = CCCAA_LIST_PATH) -> DataFrame:
    """Member, city, nickname and conference from the stored member list page."""
    from pyspark.sql import functions as F

    ps = PageSet.from_tables(spark, data_dir, url_filter=F.col("url").contains(list_path))
    pages = ps.pages
    return C.cccaa_members(pages, ps.cells).join(ps.pages.select("page_id", "url"), "page_id").orderBy(
        "url", "row_id").select("url", "member", "city", "nickname", "conference")


# Path of the Christian-college association's member list page.
NCCAA_LIST_PATH = "Member_Schools"


def _nccaa_members(spark: SparkSession, data_dir: str, list_path: str) -> DataFrame:
    from pyspark.sql import functions as F

    from gleaner.functions.urls import resolve_url
    from gleaner.operators.select import Step, select_nodes

    ps = PageSet.from_tables(spark, data_dir, url_filter=F.col("url").contains(list_path))
    lists = ps.pages.select("page_id", F.col("url").alias("list_url"))
    anchors = select_nodes(ps.nodes, [Step(tag="table"), Step(tag="td"), Step(tag="a")])
    hrefs = anchors.join(ps.nodes.select("page_id", "node_id", F.col("attrs")["href"].alias("href")),
                         ["page_id", "node_id"]).join(lists, "page_id").where(
        F.col("href").isNotNull() & ~F.col("href").contains("#"))
    targets = materialize(hrefs.select(resolve_url(F.col("list_url"), F.col("href")).alias("url")).distinct(),
                          "member-urls")
    members = PageSet.from_tables(spark, data_dir, urls=targets)
    return C.nccaa_members(members.pages, members.nodes)


def nccaa_members_job(spark: SparkSession, data_dir: str, list_path: str = NCCAA_LIST_PATH) -> DataFrame:
    """One 21-column row per member page linked from the stored member list."""
    return _nccaa_members(spark, data_dir, list_path)


def nccaa_sports_job(spark: SparkSession, data_dir: str, list_path: str = NCCAA_LIST_PATH) -> DataFrame:
    """Men's, women's and coed sports of every member with their division."""
    return C.nccaa_sports(materialize(_nccaa_members(spark, data_dir, list_path), "members"))


# Path of a member detail page of the largest association.
NCAA_DETAIL_PATH = "orgDetail?id="


def _ncaa_pages(spark: SparkSession, data_dir: str, detail_path: str):
    from pyspark.sql import functions as F

    ps = PageSet.from_tables(spark, data_dir, url_filter=F.col("url").contains(detail_path))
    return ps.pages, ps.nodes


def ncaa_admins_job(spark: SparkSession, data_dir: str, detail_path: str = NCAA_DETAIL_PATH) -> DataFrame:
    """Administrator title and name per member detail page."""
    pages, nodes = _ncaa_pages(spark, data_dir, detail_path)
    return C.ncaa_admins(pages, nodes).drop("row_id")


def ncaa_sports_job(spark: SparkSession, data_dir: str, detail_path: str = NCAA_DETAIL_PATH) -> DataFrame:
    """Sport, head person, division, conference, its link and academic year per member detail page."""
    pages, nodes = _ncaa_pages(spark, data_dir, detail_path)
    return C.ncaa_sports(pages, nodes).drop("row_id")


def ncaa_members_job(spark: SparkSession, data_dir: str, detail_path: str = NCAA_DETAIL_PATH) -> DataFrame:
    """One 26-column row per member detail page of the largest association."""
    pages, nodes = _ncaa_pages(spark, data_dir, detail_path)
    return C.ncaa_members(pages, nodes)


# Path of the water-ski association's team list page.
NCWSA_LIST_PATH = "/teams/"


def ncwsa_members_job(spark: SparkSession, data_dir: str, list_path: str = NCWSA_LIST_PATH) -> DataFrame:
    """One 20-column row per team of the stored team list, with officers, location and social links."""
    from pyspark.sql import functions as F

    lists = PageSet.from_tables(spark, data_dir, url_filter=F.col("url").endswith(list_path))
    targets = materialize(C.ncwsa_team_links(lists.pages, lists.nodes), "team-urls")
    teams = PageSet.from_tables(spark, data_dir, urls=targets)
    pages = lists.pages.unionByName(teams.pages).dropDuplicates(["page_id"])
    nodes = lists.nodes.unionByName(teams.nodes).dropDuplicates(["page_id", "node_id"])
    return C.ncwsa_members(lists.pages, pages, nodes)
