"""Staff extraction as a restartable Structured Streaming job over arriving snapshots.

Each micro-batch, inside ``foreachBatch``:

1. stores the keys (no bodies) of the batch's fetches under ``keys/batch=<id>``;
2. picks, among all stored keys of the URLs the batch touched, the usable
   fetch of each URL; a URL whose choice is a fetch of this batch changed
   (adding fetches can only move the choice to a new one);
3. extracts the staff of exactly those pages from the batch's bodies and
   stores them under ``staff/batch=<id>``, with the changed URLs under
   ``changed/batch=<id>`` (so a page that now yields no rows still replaces
   the rows of the fetch before it).

Writes go to the batch's own folders with mode overwrite, so a replayed
batch changes nothing. The staff table is, per URL, the rows of the latest
batch that changed it (``current_staff``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.sources.snapshots import usable_snapshot_keys
from gleaner.sources.tables import SNAPSHOTS_SCHEMA

KEYS_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("final_url", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("renderer", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body_present", T.BooleanType()), T.StructField("is_html", T.BooleanType()),
    T.StructField("batch", T.LongType()),
])
STAFF_SCHEMA = T.StructType([
    T.StructField("school_id", T.LongType()), T.StructField("school_name", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("layout", T.StringType()),
    T.StructField("row_seq", T.IntegerType()), T.StructField("department", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("phone", T.StringType()),
    T.StructField("profile_link", T.StringType()), T.StructField("batch", T.LongType()),
])


def _apply_batch(batch: DataFrame, batch_id: int, seeds: DataFrame, out_dir: str, ok_status) -> None:
    from gleaner.operators.listings import school_listings
    from gleaner.plans.common import PageSet, materialize
    from gleaner.plans.directory import extract_staff

    spark = batch.sparkSession
    keys = batch.select(
        "url", "page_id", "final_url", "status", "renderer", "fetched_at",
        F.col("body").isNotNull().alias("body_present"),
        F.regexp_like(F.col("body"), F.lit(r"(?U)^\s*<")).alias("is_html"),
    )
    keys.write.mode("overwrite").parquet(os.path.join(out_dir, "keys", f"batch={batch_id}"))

    stored = spark.read.schema(KEYS_SCHEMA).parquet(os.path.join(out_dir, "keys")).where(F.col("batch") <= batch_id)
    touched = keys.select("url").distinct()
    history = stored.join(touched, "url", "left_semi").select(
        "url", "page_id", "final_url", "status", "renderer", "fetched_at", "is_html",
        F.when(F.col("body_present"), F.lit("")).alias("body"),
    )
    # Only feeds deliver with status 202.
    chosen = usable_snapshot_keys(history.where((F.col("status") != 202) | ~F.col("is_html")), ok_status)
    changed = materialize(chosen.join(keys.select("page_id"), "page_id", "left_semi"), "changed")
    changed.select("url").write.mode("overwrite").parquet(os.path.join(out_dir, "changed", f"batch={batch_id}"))

    html = changed.where(F.col("is_html") & (F.col("status") == 200)).drop("is_html")
    pages = PageSet(batch.select("page_id", "body"), html)
    listings = materialize(school_listings(seeds, changed), "listings")
    staff = extract_staff(listings, pages, batch.join(changed.select("page_id"), "page_id", "left_semi"))
    staff.write.mode("overwrite").parquet(os.path.join(out_dir, "staff", f"batch={batch_id}"))


def current_staff(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per URL, the staff rows stored by the latest batch that changed the URL's usable fetch."""
    changed = spark.read.schema(T.StructType([T.StructField("url", T.StringType()),
                                              T.StructField("batch", T.LongType())])).parquet(
        os.path.join(out_dir, "changed"))
    latest = changed.groupBy("url").agg(F.max("batch").alias("batch"))
    staff = spark.read.schema(STAFF_SCHEMA).parquet(os.path.join(out_dir, "staff"))
    columns = [f.name for f in STAFF_SCHEMA.fields if f.name != "batch"]
    return staff.join(latest, ["url", "batch"]).select(*columns)


def run_staff_stream(spark: SparkSession, source_dir: str, seeds: DataFrame, out_dir: str, checkpoint_dir: str,
                     glob: str | None = None, max_files_per_trigger: int | None = None, ok_status=(200, 202)) -> None:
    """Extract staff from every snapshot file that arrived since the last run, then stop."""
    reader = spark.readStream.schema(SNAPSHOTS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: _apply_batch(df, batch_id, seeds, out_dir, ok_status))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
