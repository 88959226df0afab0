"""Links between stored pages: profile links to fetch next and same-site reachability.

Link targets are resolved with JVM expressions. Reachability is a
breadth-first search run as repeated joins of a frontier with a stored edge
table; each level is written to the shared checkpoint folder so the plan of
the next level starts from files, not from the growing lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.urls import host_of, resolve_url, strip_fragment
from gleaner.operators.dom import attr


def profile_links(pages: DataFrame, cells: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Distinct ``(url, profile_link, fetched)`` from the links of table cells.

    Empty, fragment-only, ``mailto:`` and ``tel:`` links are skipped; the rest
    are resolved against the page's final URL (its URL when it has none).
    ``fetched`` tells whether some fetch of that link answered 200.
    """
    href = F.col("href")
    keep = href.isNotNull() & (href != "") & ~href.startswith("#") & ~F.lower(href).startswith("mailto:") & \
        ~F.lower(href).startswith("tel:")
    base = F.coalesce(F.col("final_url"), F.col("url"))
    links = (
        cells.where(keep)
        .select("page_id", "href")
        .distinct()
        .join(pages.select("page_id", "url", "final_url"), "page_id")
        .select("url", resolve_url(base, href).alias("profile_link"))
        .distinct()
    )
    answered = snapshots.where(F.col("status") == 200).select(F.col("url").alias("profile_link")).distinct()
    answered = answered.withColumn("fetched", F.lit(True))
    return links.join(answered, "profile_link", "left").select(
        "url", "profile_link", F.coalesce("fetched", F.lit(False)).alias("fetched")
    )


def link_edges(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(src, dst, dst_host)``: each page's ``a`` links resolved against its URL, fragment removed,
    kept only when the target is itself a stored page."""
    anchors = nodes.where((F.col("tag") == "a") & attr("href").isNotNull()).select("page_id", attr("href").alias("href"))
    edges = anchors.distinct().join(pages.select("page_id", F.col("url").alias("src")), "page_id").select(
        "src", strip_fragment(resolve_url(F.col("src"), F.col("href"))).alias("dst")
    )
    stored = pages.select(F.col("url").alias("dst"))
    return edges.join(stored, "dst", "left_semi").distinct().withColumn("dst_host", host_of(F.col("dst")))


def reachable_pages(seeds: DataFrame, pages: DataFrame, edges: DataFrame,
                    materialize: Callable[[DataFrame, str], DataFrame], max_depth: int | None = None) -> DataFrame:
    """``(school_id, url, depth)`` for every stored page reachable from a school's seed page through
    links on the seed's host; depth is the least number of link steps.

    The search runs level by level until a level adds no page (or ``max_depth``
    levels when given). ``materialize`` stores a DataFrame and returns it read
    back, cutting lineage between levels.
    """
    start = seeds.select("school_id", "url", F.lower(host_of(F.col("url"))).alias("seed_host")).join(
        pages.select("url"), "url", "left_semi"
    )
    frontier = materialize(start.withColumn("depth", F.lit(0)), "reach-0")
    reached = frontier
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        step = (
            frontier.select("school_id", F.col("url").alias("src"), "seed_host")
            .join(edges, "src")
            .where(F.col("dst_host") == F.col("seed_host"))
            .select("school_id", F.col("dst").alias("url"), "seed_host")
            .distinct()
        )
        new = step.join(reached.select("school_id", "url"), ["school_id", "url"], "left_anti")
        frontier = materialize(new.withColumn("depth", F.lit(depth)), f"reach-{depth}")
        if frontier.isEmpty():
            break
        reached = materialize(reached.unionByName(frontier), f"reached-{depth}")
    return reached.select("school_id", "url", F.col("depth").cast("int").alias("depth"))
