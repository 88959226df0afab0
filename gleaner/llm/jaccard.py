"""Joins documents whose sets of word shingles are nearly equal, exactly and without comparing all pairs.

Two sets that link share shingles in the first part of any global order of all shingles. The join uses two
orders and keeps what passes both:

1. by hash: the head of a set is its fifth with the smallest hashes. Sets that link share at least a twentieth
   of their shingles within their heads;
2. rare first: of the shingles that a head shares with other heads, all but the most frequent few form a second
   prefix, in which sets that link still share one.

Documents with the same second-prefix shingle form a bucket. In each bucket all documents are first compared
with the one that has most in common with others, which joins most copies without looking at their pairs. Then
each document is compared with the closest one outside its group, twice, which at least halves the number of
groups that belong together each time. What may still link different groups is checked pair by pair. These
comparisons use bitmaps that bound the sets' difference from below, so no link is lost; pairs that the bitmaps
let through are checked on the full sets.

Equal sets are one class from the start. Classes and shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.llm.shingles import mix, shingle_sets
from gleaner.session import cut_lineage

HEAD_PERCENT = 5  # of a set, that heads hold beyond what two linked sets may differ in
BITMAP = 1024
BLOCK = 1000  # documents of a bucket that are compared with each other at once
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """``stored`` (a written table of a few numbers a row) as a broadcast side, unless it has too many rows."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def _longs(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)))


def _set_id(shingles: np.ndarray) -> np.ndarray:
    return mix(np.sum(mix(shingles + np.uint64(len(shingles))), keepdims=True))


def head_length(n: int, percent: int) -> int:
    """Shingles in the head of a set of ``n``: enough for linked sets to share ``shared_in_heads`` of them."""
    return max(n + (-percent * n // 100) + 1, -((percent - 100 - HEAD_PERCENT) * n // 100)) if n else 0


def describe_sets(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's set: ``n`` (size), ``set_id`` (null if empty), ``bitmap`` and ``head``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            parity = [np.packbits((np.bincount((s & np.uint64(BITMAP - 1)).view(np.int64), minlength=BITMAP) & 1).astype(np.uint8)).view(np.uint64) for s in sets]
            ids = np.concatenate([_set_id(s) for s in sets]).view(np.int64)
            heads = [s[: head_length(len(s), percent)] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes), pa.array(ids, mask=sizes == 0), _longs(parity), _longs(heads)],
                ["doc_id", "text_hash", "n", "set_id", "bitmap", "head"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return texts.mapInArrow(describe, "doc_id long, text_hash long, n long, set_id long, bitmap array<long>, head array<long>")


def full_sets(documents: DataFrame, width: int) -> DataFrame:
    """The whole set of each document: ``set_id``, ``shingles``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            ids = np.concatenate([np.zeros(0, np.uint64), *map(_set_id, sets)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids), _longs(sets)], ["set_id", "shingles"])

    return documents.select("text").mapInArrow(build, "set_id long, shingles array<long>")


def find_buckets(classes: DataFrame) -> DataFrame:
    """The second prefix of each set that may link: ``token``, ``set_id``, ``n``, ``common``.

    ``common`` is the mean logarithm of how many heads hold each shingle of the set's own head.
    """
    heads = classes.select("set_id", "n", F.size("head").alias("k"), F.explode("head").alias("token"))
    shared = cut_lineage(heads.groupBy("token").agg(F.count("*").alias("df")).filter("df > 1"), "shared-shingles")
    common = heads.join(shared, "token").groupBy("set_id", "n", "k").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("tokens"))
    needed = F.greatest(F.lit(1), F.floor(F.col("n") * HEAD_PERCENT / 100)).cast("int")
    prefix = F.slice("tokens", F.lit(1), F.size("tokens") - needed + 1)
    frequency = F.aggregate("tokens", F.lit(0.0), lambda s, t: s + F.log2(t["df"])) / F.col("k")
    common = common.filter(F.size("tokens") >= needed).select("set_id", "n", frequency.alias("common"), F.explode(prefix).alias("t"))
    buckets = cut_lineage(common.select("t.token", "set_id", "n", "common"), "buckets")
    # The shingles of one passage fill their buckets with the same documents; one bucket of each kind will do.
    kinds = buckets.groupBy("token").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("set_id")).alias("members")).filter("size > 1")
    kept = kinds.groupBy("size", "members").agg(F.min("token").alias("token"))
    return cut_lineage(buckets.join(kept.select("token", "size"), "token"), "distinct-buckets")


def pivot_pairs(buckets: DataFrame, percent: int) -> DataFrame:
    """Pairs of the document in each bucket that has most in common with others, and every other one: ``a``, ``b``.

    In a group of edited copies that is the original, to which the copies are closer than to each other.
    """
    pivots = buckets.groupBy("token").agg(F.max(F.struct("common", "set_id", "n")).alias("pivot"))
    pairs = buckets.join(pivots, "token").filter("set_id <> pivot.set_id")
    sizes = F.least("n", "pivot.n") * 100 >= F.greatest("n", "pivot.n") * percent
    return pairs.filter(sizes).select(F.least("set_id", "pivot.set_id").alias("a"), F.greatest("set_id", "pivot.set_id").alias("b")).distinct()


def may_link(difference: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets may link if they differ in at least ``difference`` shingles; exact for the true number."""
    return difference * (100 + percent) <= sizes * (100 - percent)


def filter_by_bitmap(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    one, other = (classes.select(F.col("set_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("bitmap").alias(f"bitmap_{k}")) for k in "ab")
    apart = F.aggregate(F.zip_with("bitmap_a", "bitmap_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return pairs.join(one, "a").join(other, "b").filter(may_link(apart, F.col("n_a") + F.col("n_b"), percent)).select("a", "b")


def pairs_between_groups(buckets: DataFrame, classes: DataFrame, groups: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs in a bucket that belong to different groups and may link by their bitmaps: ``a``, ``b``.

    With ``nearest``, each document only gets the one that is closest to it by bitmap. A bucket is cut into blocks of about ``BLOCK`` documents, and every two blocks meet in a task of their own.
    """
    placed = buckets.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    mixed = placed.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low <> high")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    meets = placed.join(mixed.select("token"), "token").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    meets = meets.select("token", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "set_id", "group", "n")
    rows = meets.join(classes.select("set_id", "bitmap"), "set_id").repartition("token", "x", "y").sortWithinPartitions("token", "x", "y")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["token", "x", "y"]):
            ids, group, n = (run[c].to_numpy() for c in ("set_id", "group", "n"))
            bitmaps = run["bitmap"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
            for i in range(len(ids)):
                apart = np.bitwise_count(bitmaps ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
                found = np.flatnonzero((group != group[i]) & (apart * (100 + percent) <= (n + n[i]) * (100 - percent)))
                found = found[[np.argmin(apart[found])]] if nearest and len(found) else found[found > i]
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[found], ids[i])), pa.array(np.maximum(ids[found], ids[i]))], ["a", "b"])

    return rows.mapInArrow(compare, "a long, b long").distinct()


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cuts sorted batches into one table for each run of equal keys that has two rows or more."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        values = np.stack([table[k].to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 1:
                yield table.slice(a, b - a)
        rest = table.slice(cuts[-1]).combine_chunks()
    if rest is not None and rest.num_rows > 1:
        yield rest


def verify_links(pairs: DataFrame, documents: DataFrame, firsts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets link. Only texts of sets that occur in a pair are read into sets again."""
    pairs = cut_lineage(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct().join(firsts, "set_id")
    wanted = cut_lineage(wanted.select("doc_id").distinct(), "pair-documents")
    sets = full_sets(documents.join(broadcast_if_small(wanted), "doc_id"), width)
    sets = cut_lineage(sets.join(firsts.select("set_id"), "set_id", "left_semi"), "pair-sets")
    both = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.filter(shared * 100 >= (F.size("x") + F.size("y") - shared) * percent).select("a", "b").distinct()


def connect(links: DataFrame) -> DataFrame:
    """Groups of sets that are connected by links: ``set_id``, ``group`` (the smallest set id in it).

    Every set takes the smallest group among its own and its neighbours', then the group of that group, until
    nothing changes; the distance to the smallest set halves each time.
    """
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    groups = cut_lineage(edges.groupBy(F.col("a").alias("set_id")).agg(F.least(F.min("b"), F.first("a")).alias("group")), "groups")
    while True:
        near = edges.join(groups, edges["b"] == groups["set_id"]).groupBy(F.col("a").alias("set_id")).agg(F.min("group").alias("near"))
        pointed = groups.join(near, "set_id").withColumn("nearest", F.least("group", "near"))
        above = groups.select(F.col("set_id").alias("nearest"), F.col("group").alias("above"))
        moved = pointed.join(above, "nearest").select("set_id", F.least("nearest", "above").alias("group"), (F.least("nearest", "above") != F.col("group")).alias("moved"))
        moved = cut_lineage(moved, "groups")
        groups = moved.select("set_id", "group")
        if moved.filter("moved").isEmpty():
            return groups


def find_components(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Each row's text and group: ``doc_id``, ``text_hash``, ``n``, ``group`` (null without words), ``component_id``."""
    # Texts without an id go by their hash until the end.
    stand_in = F.col("text_hash").bitwiseAND((1 << 62) - 1)
    documents = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseAND((1 << 62) - 1)).alias("doc_id"), "text")
    described = cut_lineage(describe_sets(documents, width, percent).withColumn("row", F.monotonically_increasing_id()), "sets")
    firsts = described.filter("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.min(F.nullif("doc_id", stand_in)).alias("known_id"))
    known = cut_lineage(firsts, "first-documents")
    firsts = known.drop("known_id")
    # One row for each set, also if rows repeat: buckets are told apart by their members, each counted once.
    classes = described.drop("doc_id").join(broadcast_if_small(firsts.select("set_id", "row")), ["set_id", "row"])
    buckets = find_buckets(classes)
    links = cut_lineage(verify_links(filter_by_bitmap(pivot_pairs(buckets, percent), classes, percent), documents, firsts, width, percent), "pivot-links")
    groups = connect(links)
    for nearest in (True, True, False):
        between = pairs_between_groups(buckets, classes, groups, percent, nearest)
        links = links.union(cut_lineage(verify_links(between, documents, firsts, width, percent), "group-links"))
        groups = connect(links)
    components = known.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    smallest = components.groupBy("group").agg(F.min("known_id").alias("component_id"))
    components = cut_lineage(components.join(smallest, "group").select("set_id", "group", "component_id"), "components")
    return described.select(F.nullif("doc_id", stand_in).alias("doc_id"), "text_hash", "n", "set_id").join(broadcast_if_small(components), "set_id", "left")


def link_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate groups: ``doc_id``, ``n_shingles``, ``component_id`` for every row of ``documents``.

    Two documents link when their sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or
    more; ``component_id`` is the smallest id reachable over links, the document's own included. Documents
    without words link with nothing. Repeated rows are linked with each other. Other columns are ignored.
    """
    found = find_components(documents, width, percent)
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the one with the smallest id.

    Different texts that share an id are documents of their own; among them the smallest hash comes first. Rows
    without an id come last. Documents without words all stay. Of rows that repeat id and text, the smallest stays.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    found = find_components(documents, width, percent).select(doc_id.alias("id"), "text_hash", "group")
    keepers = found.filter("group is not null").groupBy("group").agg(F.min(F.struct("id", "text_hash")).alias("keeper"))
    copy = F.coalesce(F.struct("id", "text_hash") != F.col("keeper"), F.lit(False))
    texts = found.join(keepers, "group", "left").groupBy("id", "text_hash").agg(F.max(copy).alias("copy"), F.count("*").alias("rows"))
    texts = cut_lineage(texts.filter("copy or rows > 1"), "changed-texts")
    same = (doc_id == F.col("id")) & (F.xxhash64(documents["text"]) == F.col("text_hash"))
    single = documents.join(broadcast_if_small(texts.select("id", "text_hash")), same, "left_anti")
    repeated = documents.join(broadcast_if_small(texts.filter("not copy").select("id", "text_hash")), same, "left_semi")
    smallest = repeated.groupBy(doc_id, F.xxhash64("text")).agg(F.min(F.struct(*documents.columns)).alias("row"))
    return single.union(smallest.select("row.*"))
