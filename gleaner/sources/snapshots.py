"""Choosing which stored fetch of a URL or API page to read.

A collection fetches the same URL several times: refetches, a plain-HTTP fallback
after the browser failed, error pages first. These jobs pick one usable body
per URL (or per API page) with a single hash aggregate keyed by URL, so the
choice is made map-side first and no page body is ever sorted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ["url", "page_id", "final_url", "status", "renderer", "body", "fetched_at"]


def usable_snapshot_keys(snapshots: DataFrame, ok_status: Iterable[int] = (200,), with_html: bool = True) -> DataFrame:
    """The chosen fetch of each URL without its body: url, page_id, final_url, status, renderer,
    fetched_at and ``is_html`` (the body's first non-blank character is '<').

    Candidates have a status in ``ok_status`` and a body. Among a URL's
    candidates the browser rendering beats any other renderer, then the latest
    ``fetched_at``, then the larger ``page_id``. Only small columns cross the
    shuffle; bodies stay where they were read.
    """
    ok = [int(s) for s in ok_status]
    candidates = snapshots.where(F.col("status").isin(ok) & F.col("body").isNotNull())
    rank = F.struct(
        (F.col("renderer") == F.lit("browser")).cast("int").alias("browser"),
        F.col("fetched_at"),
        F.col("page_id"),
    )
    keys = [c for c in SNAPSHOT_COLUMNS if c != "body"]
    fields = [F.col(c) for c in keys]
    if with_html:
        is_html = F.col("is_html") if "is_html" in snapshots.columns else F.regexp_like(F.col("body"), F.lit(r"(?U)^\s*<"))
        fields.append(is_html.alias("is_html"))
    picked = candidates.groupBy("url").agg(F.max_by(F.struct(*fields), rank).alias("s"))
    return picked.select(*[F.col("s")[c].alias(c) for c in keys + (["is_html"] if with_html else [])])


def usable_snapshots(snapshots: DataFrame, ok_status: Iterable[int] = (200,)) -> DataFrame:
    """One usable body per URL: rendered first, plain HTTP as fallback, latest fetch winning.

    All columns of the chosen row are kept. The choice is one hash aggregate
    keyed by URL whose partial (map-side) step already keeps a single fetch
    per URL and task, so bodies are read once and only the survivors of that
    step cross the shuffle.
    """
    ok = [int(s) for s in ok_status]
    candidates = snapshots.where(F.col("status").isin(ok) & F.col("body").isNotNull())
    rank = F.struct(
        (F.col("renderer") == F.lit("browser")).cast("int").alias("browser"),
        F.col("fetched_at"),
        F.col("page_id"),
    )
    row = F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS])
    picked = candidates.groupBy("url").agg(F.max_by(row, rank).alias("s"))
    return picked.select(*[F.col("s")[c].alias(c) for c in SNAPSHOT_COLUMNS])


def html_only(pages: DataFrame) -> DataFrame:
    """Keep bodies that are markup: the first non-blank character is '<'."""
    return pages.where(F.regexp_like(F.col("body"), F.lit(r"(?U)^\s*<")))


def paged_results(responses: DataFrame, start_page: int = 0) -> DataFrame:
    """Concatenate the ``results`` arrays of stored API pages per feed.

    Per feed, pages at or after ``start_page`` are considered. A page is read
    from its latest status-200 row; pages that never returned 200 are skipped.
    The feed stops at its first empty page: that page and every later one are
    dropped, including stray non-empty pages after the end. Each result comes
    out as JSON text with its page and position.
    """
    ok = responses.where((F.col("status") == 200) & (F.col("page") >= F.lit(start_page)))
    latest = ok.groupBy("feed", "page").agg(
        F.max_by(F.col("body"), F.struct(F.col("fetched_at"), F.col("body"))).alias("body")
    )
    parsed = latest.select(
        "feed",
        "page",
        F.from_json(F.col("body"), "struct<results: array<string>>")["results"].alias("results"),
    )
    cut = (
        parsed.where(F.size(F.col("results")) == 0)
        .groupBy("feed")
        .agg(F.min("page").alias("cut_page"))
    )
    kept = (
        parsed.join(cut, "feed", "left")
        .where(F.col("cut_page").isNull() | (F.col("page") < F.col("cut_page")))
    )
    return kept.select(
        "feed",
        "page",
        F.posexplode(F.col("results")).alias("pos", "result"),
    ).select("feed", "page", F.col("pos").cast("int").alias("pos"), "result")


def trimmed(col: Column) -> Column:
    """Strip leading and trailing white space, Unicode-aware like Python's ``str.strip``."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
