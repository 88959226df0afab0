"""Sharding by proportional stratified interleaving: every shard holds the sources in the corpus's own mixture.

Rows are shuffled by a seeded hash within their source and ranked; a row's rank divided by its source's size
says how far along the source it stands. Sorting all rows by that fraction interleaves the sources evenly, and
cutting the sorted rows into equal runs gives shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.ranks import bucket_count, hash_bucket, running_total, seeded_order, source_key
from gleaner.session import cut_lineage


def stratified_shards(rows: DataFrame, source: str, identity: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0 without gaps).

    ``identity`` are the columns that tell rows apart; rows equal in all of them may swap places, which changes
    no shard's content. Rows without a source form a source of their own. Pass narrow rows: they are stored once
    and shuffled twice. An empty table stays empty; with fewer rows than shards, some shards stay empty.
    """
    keyed = cut_lineage(
        rows.withColumns({"_source": source_key(source), "_order": seeded_order(seed, *identity)}), "shard-rows"
    )
    n = max(1, keyed.count())
    one = F.lit(1).cast("long")
    sliced = keyed.withColumn("_bucket", hash_bucket(F.col("_order"), bucket_count(n)))
    ranked = running_total(sliced, ["_source"], "_bucket", ["_order", *identity], one, "_rank")
    sizes = keyed.groupBy("_source").agg(F.count(one).alias("_size"))
    along = ranked.join(sizes, "_source").withColumn("_along", (F.col("_rank") + 0.5) / F.col("_size"))
    sliced = along.withColumn("_slice", F.floor(F.col("_along") * bucket_count(n)))
    placed = running_total(sliced, [], "_slice", ["_along", "_source"], one, "_place")
    cut = placed.withColumn("shard", F.expr(f"cast(_place * {shards} div {n} as int)"))
    return cut.withColumn("slot", F.expr(f"_place - (shard * {n}L + {shards - 1}) div {shards}")).select(*rows.columns, "shard", "slot")


def shard_documents(documents: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """Shard and slot of every document, with its size in bytes (16 more for its record) and its checksum.

    Only ids, sizes and checksums are shuffled, never texts. ``law`` says what holds for the shards: their row
    counts are at most one apart (``rows``). ``grown_shard``, which needs a law by key, is null.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = documents.select("doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = stratified_shards(narrow, "source", ["doc_id", "text_crc32", "size"], shards, seed)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
