"""When sites were down or refused fetches, and which pages were lost to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.urls import host_of
from gleaner.operators.listings import is_usable
from gleaner.operators.medians import join_groups

REFUSED = (403, 429)


def host_outages(snapshots: DataFrame) -> DataFrame:
    """Unbroken runs of fetches that a host didn't answer, refused or failed, one row per run.

    ``recovered_at`` is the host's next answered fetch. ``lost_urls`` are the run's URLs that no fetch ever delivered.
    Fetches are ordered within an hour first, and then the hours of a host, so that no task sorts all fetches of a
    large host.
    """
    status = F.coalesce("status", F.lit(0))
    fetches = snapshots.select(
        host_of(F.col("url")).alias("host"),
        F.date_trunc("hour", "fetched_at").alias("hour"),
        "url",
        F.struct("fetched_at", "page_id").alias("at"),
        ((status == 0) | status.isin(*REFUSED) | (status >= 500)).alias("down"),
    )
    answered = F.when(~F.col("down"), F.col("at"))
    hours = fetches.groupBy("host", "hour").agg(F.min(answered).alias("first"), F.max(answered).alias("last"))
    by_hour = Window.partitionBy("host").orderBy("hour")
    around = hours.select(
        "host",
        "hour",
        F.max("last").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("hours_before"),
        F.min("first").over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("hours_after"),
    )
    within = Window.partitionBy("host", "hour").orderBy("at")
    marked = fetches.select(
        "*",
        F.max(answered).over(within.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min(answered).over(within.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
    ).where("down")
    delivered = snapshots.where(is_usable(F.col("status"), F.col("body"))).select("url", F.lit(True).alias("delivered")).distinct()
    failed = join_groups(marked, around, ["host", "hour"], "left").join(delivered, "url", "left")
    # All fetches of a run follow the same answered one.
    runs = failed.groupBy("host", F.coalesce("before", "hours_before").alias("since")).agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.min(F.coalesce("after", "hours_after")).alias("next"),
        F.count("*").alias("n_fetches"),
        F.sort_array(F.collect_set(F.when(F.col("delivered").isNull(), F.col("url")))).alias("lost_urls"),
    )
    return runs.select(
        "host",
        F.col("first.fetched_at").alias("started_at"),
        F.col("first.page_id").alias("first_page_id"),
        F.col("last.fetched_at").alias("last_down_at"),
        F.col("next.fetched_at").alias("recovered_at"),
        "n_fetches",
        "lost_urls",
    )
