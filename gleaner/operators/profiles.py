"""Staff profile pages: image, bio block and the longest bio-like paragraph.

All three read the ``nodes`` table of profile pages. "Inside an element of
some class" is answered by exploding the candidate nodes' ``ancestors`` and
equi-joining on ``(page_id, ancestor)``, so the work is linear in the
candidates times their depth; "first" and "longest" are grouped ``min_by`` /
``max_by`` aggregates keyed by page, never a sort of a whole page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.text import collapse
from gleaner.functions.urls import resolve_url
from gleaner.operators.dom import TEXT, attr, class_tokens, inner_text

# Classes of the containers that hold a profile's own picture.
BIO_IMAGE_CLASSES = ["sidearm-staff-member-bio-image", "sidearm-common-bio-image"]
# Class of the container of a profile's full biography.
BIO_BLOCK_CLASS = "sidearm-common-bio-full"
# Class fragments that mark bio-like containers for the paragraph fallback.
BIO_LIKE_FRAGMENTS = ["bio", "info", "profile", "about"]
# Paragraphs read from the top of a page when no bio-like container has any.
TOP_PARAGRAPHS = 20
# Shortest paragraph that counts as a bio.
MIN_BIO_CHARS = 20


def _inside(nodes: DataFrame, targets: DataFrame, containers: DataFrame) -> DataFrame:
    """Targets ``(page_id, node_id, ...)`` that have an ancestor in ``containers(page_id, anc)``."""
    exploded = targets.select("*", F.explode("ancestors").alias("anc"))
    return exploded.join(containers, ["page_id", "anc"], "left_semi").drop("anc").dropDuplicates(["page_id", "node_id"])


def profile_images(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(url, image)``: the first bio-image ``img`` src resolved against the page URL, else the
    first ``og:image`` meta content as written, else null."""
    holders = nodes.where(
        (F.col("tag") == "div")
        & F.arrays_overlap(class_tokens(), F.array(*[F.lit(c) for c in BIO_IMAGE_CLASSES]))
    ).select("page_id", F.col("node_id").alias("anc"))
    imgs = nodes.where(F.col("tag") == "img").select("page_id", "node_id", "ancestors", attr("src").alias("src"))
    bio_img = _inside(nodes, imgs, holders).groupBy("page_id").agg(F.min_by("src", "node_id").alias("src"))
    og = nodes.where((F.col("tag") == "meta") & (attr("property") == "og:image")).groupBy("page_id").agg(
        F.min_by(attr("content"), "node_id").alias("og")
    )
    joined = pages.select("url", "page_id").join(bio_img, "page_id", "left").join(og, "page_id", "left")
    resolved = F.when(F.coalesce(F.col("src"), F.lit("")) != "", resolve_url(F.col("url"), F.col("src")))
    return joined.select(
        "url", "page_id",
        F.coalesce(resolved, F.when(F.coalesce(F.col("og"), F.lit("")) != "", F.col("og"))).alias("image"),
    )


def profile_bio_block(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(url, bio)``: text of the first bio-block div with ``br`` as newline, white space before a
    newline removed, trimmed; '' without such a div."""
    blocks = nodes.where((F.col("tag") == "div") & F.array_contains(class_tokens(), BIO_BLOCK_CLASS))
    first = blocks.groupBy("page_id").agg(F.min("node_id").alias("node_id"))
    text = inner_text(nodes, first, br_newline=True)
    bio = F.regexp_replace(F.regexp_replace(F.col("text"), r"(?U)\s+\n", "\n"), r"(?U)^\s+|\s+$", "")
    joined = pages.select("url", "page_id").join(text.select("page_id", bio.alias("bio")), "page_id", "left")
    return joined.select("url", "page_id", F.coalesce("bio", F.lit("")).alias("bio"))


def profile_bio_longest(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(url, bio)``: the longest paragraph over 20 characters among the page's candidates, ties going to
    the earlier one; '' when none. Candidates are the paragraphs inside a bio-like container; a page
    without any such paragraph uses its first 20 paragraphs instead."""
    cls = F.coalesce(attr("class"), F.lit(""))
    like = None
    for frag in BIO_LIKE_FRAGMENTS:
        t = cls.contains(frag)
        like = t if like is None else (like | t)
    containers = nodes.where((F.col("tag") != TEXT) & like).select("page_id", F.col("node_id").alias("anc"))
    paras = nodes.where(F.col("tag") == "p").select("page_id", "node_id", "ancestors")
    texts = inner_text(nodes, paras.select("page_id", "node_id")).select(
        "page_id", "node_id", collapse(F.col("text")).alias("text")
    )
    in_bio = _inside(nodes, paras, containers).select("page_id", "node_id", F.lit(True).alias("in_bio"))
    nth = F.row_number().over(Window.partitionBy("page_id").orderBy("node_id"))
    has_bio = F.max(F.coalesce(F.col("in_bio"), F.lit(False))).over(Window.partitionBy("page_id"))
    cands = (
        paras.select("page_id", "node_id", nth.alias("nth"))
        .join(in_bio, ["page_id", "node_id"], "left")
        .withColumn("has_bio", has_bio)
        .where(F.when(F.col("has_bio"), F.coalesce(F.col("in_bio"), F.lit(False))).otherwise(F.col("nth") <= TOP_PARAGRAPHS))
        .join(texts, ["page_id", "node_id"])
        .where(F.length("text") > MIN_BIO_CHARS)
    )
    best = cands.groupBy("page_id").agg(
        F.max_by("text", F.struct(F.length("text").alias("len"), (-F.col("node_id")).alias("early"))).alias("bio")
    )
    joined = pages.select("url", "page_id").join(best, "page_id", "left")
    return joined.select("url", "page_id", F.coalesce("bio", F.lit("")).alias("bio"))
