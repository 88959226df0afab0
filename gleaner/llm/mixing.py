"""Mixing sources to target weights along a curriculum whose weights change during training.

Each source has a weight at the start and one at the end of training, and moves evenly from one to the other.
Its share of all words is the integral of that schedule. Its documents, in a seeded order, form a stream of
words that starts over when it is used up; inverting the source's cumulated demand tells at which point of
training (0 to 1) each document is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from gleaner.llm.ranks import bucket_count, hash_bucket, running_total, seeded_order, source_key
from gleaner.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (2.0, 4.0))
MAX_REPEATS = 3


def source_targets(sources: DataFrame, schedules: Sequence[tuple[float, float]], max_repeats: int) -> DataFrame:
    """Adds ``start`` and ``end`` (weights) and ``target`` (words) to one row per source with its ``source_size``.

    The schedules are dealt to the sources in the order of their keys, over and over. Targets share the size of
    all sources by weight. No target exceeds ``max_repeats`` times its source's size; what a source can't take
    is shared among the others by weight.
    """
    turn = (F.row_number().over(W.orderBy("_source")) - 1) % len(schedules)
    weighted = sources.withColumns(
        {name: F.get(F.array(*[F.lit(float(s[i])) for s in schedules]), turn) for i, name in enumerate(("start", "end"))}
    )
    weighted = weighted.withColumn("weight", (F.col("start") + F.col("end")) / 2).withColumn("most", F.col("source_size") * float(max_repeats))
    # Sources that reach their limit are those with the smallest limit for their weight. Going through them in
    # that order, the first one that its fair share doesn't fill up sets the words that a unit of weight gets.
    filling = W.orderBy(F.col("most") / F.col("weight"), "_source")
    earlier = F.coalesce(F.sum("most").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
    everything = W.partitionBy()
    shared = weighted.withColumn("level", (F.sum("source_size").over(everything) - earlier) / later)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "_source", "level"))
    level = F.min(fits).over(everything)["level"]
    target = F.least(F.coalesce(level * F.col("weight"), F.col("most")), F.col("most"))
    return shared.select("_source", "source_size", "start", "end", target.alias("target"))


def training_position(demand: Column) -> Column:
    """When a source has read the share ``demand`` of its target: the inverse of its schedule's integral."""
    mean = (F.col("start") + F.col("end")) / 2
    start, rise = F.col("start") / mean, (F.col("end") - F.col("start")) / mean
    return 2 * demand / (start + F.sqrt(F.greatest(start * start + 2 * rise * demand, F.lit(0.0))))


def plan_curriculum(
    documents: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """For every document: size, its source's size and target, and the ``positions`` at which training reads it.

    A document is read once for each round of its source's stream in which its middle word falls before the
    target, so a source misses its target by half a document at most, and reruns agree. Texts without words
    have size 0; a missing source is a source of its own, last in order. Documents are told apart by ``doc_id``
    and ``text_hash``; repeated rows count as often as they occur. Only ids and sizes are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), source_key("source").alias("_source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")
    )
    sized = cut_lineage(sized.withColumn("_order", seeded_order(seed, "doc_id", "text_hash")), "sizes")
    sources = source_targets(sized.groupBy("_source").agg(F.sum("size").alias("source_size")), schedules, max_repeats)
    bucketed = sized.withColumn("_bucket", hash_bucket(F.col("_order"), bucket_count(sized.count())))
    streams = running_total(bucketed, ["_source"], "_bucket", ["_order", "doc_id", "text_hash"], F.col("size"), "_before")
    middles = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda r: r * F.col("source_size") + F.col("_before") + F.col("size") / 2
    )
    read = F.when(F.col("target") > 0, F.filter(middles, lambda m: m < F.col("target"))).otherwise(F.array().cast("array<double>"))
    return streams.join(sources, "_source").select(
        "doc_id",
        "text_hash",
        "size",
        "source_size",
        "target",
        F.transform(read, lambda m: training_position(m / F.col("target"))).alias("positions"),
        "_order",
    )


def mixture_by_document(documents: DataFrame) -> DataFrame:
    """How often and when the mix reads each document, sorted by its first position; unread ones come last."""
    plan = plan_curriculum(documents)
    mixed = plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.get("positions", F.lit(0)).alias("first_position"),
        "positions",
        "_order",
    )
    return mixed.orderBy(F.col("first_position").asc_nulls_last(), "_order").drop("_order")


def mix_documents(documents: DataFrame) -> DataFrame:
    """The documents in training order, each as often as the mix reads it; columns stay as they are.

    Rows that repeat a document (same id and text) are read as often as the plan says for all of them together.
    """
    keys = [F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("_doc")]
    readings = plan_curriculum(documents).select(*keys, F.col("text_hash").alias("_text"), F.explode("positions").alias("_position"), "_order")
    once = F.row_number().over(W.partitionBy("_doc", "_text").orderBy("_doc")) == 1
    keyed = documents.select("*", *keys, F.xxhash64("text").alias("_text")).withColumn("_once", once).filter("_once")
    return keyed.join(readings, ["_doc", "_text"]).orderBy("_position", "_order").select(*documents.columns)
