"""Which stored fetches list a school's staff, and what their history says.

A school's listings are the fetches of its seed URL and of staff feeds (addresses with ``/api/``) on the same host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.text import collapse
from gleaner.functions.urls import host_of
from gleaner.operators.comparisons import json_value

SCHOOL_COLUMNS = ["school_id", "school_name", "table_type"]


def is_json(body: Column) -> Column:
    return F.regexp_like(body, F.lit(r"^\s*[{\[]"))


def is_usable(status: Column, body: Column) -> Column:
    """There is a body and it was delivered; feeds also deliver with status 202."""
    return F.coalesce(body.isNotNull() & ((status == 200) | (status == 202) & is_json(body)), F.lit(False))


def school_listings(seeds: DataFrame, urls: DataFrame) -> DataFrame:
    """The given ``urls`` that are listings, with the school they belong to; a URL may belong to several."""
    urls = urls.select("url").distinct()
    own = urls.join(seeds.select(*SCHOOL_COLUMNS, "url"), "url")
    hosts = seeds.select(*SCHOOL_COLUMNS, host_of(F.col("url")).alias("host")).where("host <> ''")
    feeds = urls.where(F.col("url").contains("/api/")).withColumn("host", host_of(F.col("url"))).join(hosts, "host")
    return own.select(*SCHOOL_COLUMNS, "url").union(feeds.select(*SCHOOL_COLUMNS, "url")).distinct()


def staff_rejects(seeds: DataFrame, snapshots: DataFrame, staff: DataFrame) -> DataFrame:
    """Schools without staff rows, with the first reason that holds and their latest listing.

    Reasons: ``not fetched`` (no listing), ``failed`` (no usable one), ``no staff`` (nobody on them).
    """
    fetches = snapshots.select("url", "page_id", "fetched_at", is_usable(F.col("status"), F.col("body")).alias("usable"))
    listings = school_listings(seeds, snapshots).select("school_id", "url")
    outcomes = fetches.join(listings, "url").groupBy("school_id").agg(
        F.max("usable").alias("usable"), F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    reason = F.when(F.col("usable").isNull(), "not fetched").when(~F.col("usable"), "failed").otherwise("no staff")
    silent = seeds.join(staff.select("school_id").distinct(), "school_id", "left_anti")
    return silent.join(outcomes, "school_id", "left").select("school_id", "url", reason.alias("reason"), "page_id")


def staff_tenure(staff: DataFrame, fetches: DataFrame) -> DataFrame:
    """When each person stood on their school's listing: one row per ``school_id`` and ``name``.

    ``staff`` holds the rows of every fetch, whose ``url`` names the fetch; ``fetches(url, page_id, fetched_at)``. A
    fetch without names ends nobody's stay. ``current`` tells who stands on the school's latest listing with names.
    """
    named = staff.select("school_id", "url", collapse(F.col("name")).alias("name")).where("name <> ''").distinct()
    seen = named.join(fetches, "url").select("school_id", "name", F.struct("fetched_at", "page_id").alias("seen"))
    stays = seen.groupBy("school_id", "name").agg(F.min("seen").alias("first"), F.max("seen").alias("last"), F.count("*").alias("n_seen"))
    latest = stays.groupBy("school_id").agg(F.max("last").alias("latest"))
    return stays.join(latest, "school_id").select(
        "school_id", "name", F.col("first.fetched_at").alias("first_seen"), F.col("last.fetched_at").alias("last_seen"), "n_seen", (F.col("last") == F.col("latest")).alias("current")
    )


def school_statistics(seeds: DataFrame, institutions: DataFrame, programs: DataFrame, staff: DataFrame) -> DataFrame:
    """One overview row per school: college statistics, number of programmes and of staff."""
    numbers = institutions.select(
        F.col("unitid").alias("school_id"),
        F.lit(True).alias("found"),
        json_value("school.state", "string").alias("state"),
        json_value("latest.student.size", "bigint").alias("students"),
        json_value("latest.cost.tuition.in_state", "double").alias("tuition"),
        json_value("latest.earnings.4_yrs_after_completion.median", "double").alias("earnings"),
    )
    n_programs = programs.groupBy(F.col("unitid").alias("school_id")).agg(F.count("*").alias("n_programs"))
    n_staff = staff.groupBy("school_id").agg(F.count("*").alias("n_staff"))
    rows = seeds.select("school_id").distinct()
    for part in (numbers, n_programs, n_staff):
        rows = rows.join(part, "school_id", "left")
    rows = rows.fillna(0, ["n_programs", "n_staff"])
    return rows.select(
        "school_id", F.coalesce("found", F.lit(False)).alias("matched"), "state", "students", "tuition", "earnings", "n_programs", "n_staff",
        F.try_divide(F.col("students").cast("double"), F.col("n_staff")).alias("students_per_staff"),
    )
