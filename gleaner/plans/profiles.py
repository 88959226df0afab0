"""Runnable jobs over staff profile pages: the pages named by profile jobs, and their enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators import profiles as P
from gleaner.plans.common import PageSet, output_path
from gleaner.sources.sinks import write_table
from gleaner.sources.tables import read_table


def profile_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(uuid, profile_link)`` of every profile job."""
    jobs = read_table(spark, data_dir, "jobs").where(F.col("type") == "profile")
    return jobs.select("uuid", F.get_json_object("data", "$.profile_link").alias("profile_link"))


def profile_pages(spark: SparkSession, data_dir: str) -> PageSet:
    """The usable page (status 200) of every URL named by a profile job, parsed once."""
    links = profile_jobs(spark, data_dir).select(F.col("profile_link").alias("url")).where(F.col("url").isNotNull())
    return PageSet.from_tables(spark, data_dir, html=False, urls=links)


def profile_images_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile page's picture: bio image, else the og:image meta, else null."""
    ps = profile_pages(spark, data_dir)
    return P.profile_images(ps.pages, ps.nodes).select("url", "image")


def profile_bio_block_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile page's bio block text, line breaks kept."""
    ps = profile_pages(spark, data_dir)
    return P.profile_bio_block(ps.pages, ps.nodes).select("url", "bio")


def profile_bio_longest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile page's longest bio-like paragraph."""
    ps = profile_pages(spark, data_dir)
    return P.profile_bio_longest(ps.pages, ps.nodes).select("url", "bio")


def enrich_staff_profiles_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Image and bio of every profile job's page (the bio block, else the longest bio paragraph),
    written as a table and read back."""
    ps = profile_pages(spark, data_dir)
    images = P.profile_images(ps.pages, ps.nodes).select("url", "image")
    block = P.profile_bio_block(ps.pages, ps.nodes).select("url", F.col("bio").alias("block"))
    longest = P.profile_bio_longest(ps.pages, ps.nodes).select("url", F.col("bio").alias("longest"))
    found = (
        ps.pages.select("url")
        .join(images, "url", "left")
        .join(block, "url", "left")
        .join(longest, "url", "left")
        .select(
            F.col("url").alias("profile_link"),
            F.lit(True).alias("fetched"),
            "image",
            F.when(F.coalesce(F.col("block"), F.lit("")) != "", F.col("block"))
            .otherwise(F.coalesce(F.col("longest"), F.lit("")))
            .alias("bio"),
        )
    )
    enriched = profile_jobs(spark, data_dir).join(found, "profile_link", "left").select(
        "uuid",
        "profile_link",
        F.coalesce("fetched", F.lit(False)).alias("fetched"),
        "image",
        F.coalesce("bio", F.lit("")).alias("bio"),
    )
    target = out or output_path(spark, "enriched_profiles")
    write_table(enriched, target, mode="overwrite")
    return spark.read.schema(enriched.schema).parquet(target)
