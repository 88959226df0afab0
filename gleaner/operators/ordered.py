"""Generic order-dependent operators over grouped rows, and URL expansion.

Each is a window partitioned by the caller's group keys (never a global
order) or an equi-join on a derived position, so a group is the unit of work
and groups spread over tasks by hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trim_rows(df: DataFrame, by: Sequence[str], order: Sequence[str], head: int = 0, tail: int = 0) -> DataFrame:
    """Drop the first ``head`` and the last ``tail`` rows of each group (header and total rows)."""
    w = Window.partitionBy(*by).orderBy(*order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*by))
    k = F.row_number().over(w)
    return df.withColumn("_k", k).withColumn("_n", n).where(
        (F.col("_k") > head) & (F.col("_k") <= F.col("_n") - tail)
    ).drop("_k", "_n")


def pair_by_position(left: DataFrame, right: DataFrame, by: Sequence[str], left_order: str, right_order: str,
                     how: str = "inner") -> DataFrame:
    """Pair the n-th row of ``left`` with the n-th row of ``right`` within each group (n from 0),
    e.g. the n-th heading with the n-th paragraph of a page."""
    lpos = F.row_number().over(Window.partitionBy(*by).orderBy(left_order)) - 1
    rpos = F.row_number().over(Window.partitionBy(*by).orderBy(right_order)) - 1
    return left.withColumn("pos", lpos).join(right.withColumn("pos", rpos), [*by, "pos"], how)


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None, keep: str = "first") -> DataFrame:
    """One row per key: the first (or last) by ``order``; with no order, any one (``dropDuplicates``)."""
    if not order:
        return df.dropDuplicates(list(keys))
    cols = list(order) if keep == "first" else [c.desc() for c in order]
    k = F.row_number().over(Window.partitionBy(*keys).orderBy(*cols))
    return df.withColumn("_k", k).where(F.col("_k") == 1).drop("_k")


def expand_urls(df: DataFrame, template: str, first: int = 1, last: int | None = None,
                count_col: str | None = None, args: Sequence[str] = ()) -> DataFrame:
    """One row per page number: ``format_string(template, *args, page)`` for pages ``first..last``
    (or ``first..count_col`` per row), e.g. listing pages 1-29 or API pages of 50."""
    stop = F.col(count_col) if count_col else F.lit(last)
    pages = F.explode(F.sequence(F.lit(first), stop)).alias("page")
    out = df.select("*", pages)
    return out.withColumn("page_url", F.format_string(template, *[F.col(a) for a in args], F.col("page")))


def mark_visited(seeds: DataFrame, staff: DataFrame) -> DataFrame:
    """Seeds with ``is_visited``: true when the school produced at least one staff row."""
    counts = staff.groupBy("school_id").agg(F.count(F.lit(1)).alias("staff_rows"))
    return seeds.join(counts, "school_id", "left").select(
        seeds["*"], F.coalesce(F.col("staff_rows"), F.lit(0)).alias("staff_rows"),
        (F.coalesce(F.col("staff_rows"), F.lit(0)) > 0).alias("is_visited"),
    )
