"""Approximate nearest neighbours by cosine with multiprobe p-stable hashing.

Vectors of length 1 are projected on random Gaussian directions; the cell of each projection, ``width`` wide,
makes up the bucket key of a table. A query visits its own bucket and those next to it in the order in which
they are likely to hold near vectors: the closer the query lies to the border that leads there, the sooner. What
the visited buckets hold is scored exactly on the original vectors.

The most promising buckets are visited first. The others then only report vectors that are at least as near as the
k-th one found so far, so that the number of reported vectors follows the number of queries, whatever the buckets hold.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window as W

from gleaner.llm.vectors import as_matrix, usable_vectors
from gleaner.session import cut_lineage

BLOCK = 4096  # vectors of a bucket that a query is compared with at once
QUERIES_AT_ONCE = 512
FIRST_PROBES = 8  # buckets of each table that are visited before the others


@dataclass(frozen=True)
class HashTables:
    """The random directions of all tables; a few kB, whatever the data."""

    dimensions: int
    tables: int = 6
    directions: int = 6
    width: float = 1.5
    probes: int = 160
    seed: int = 11

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Projections in cells, by vector, table and direction."""
        rng = np.random.default_rng(self.seed)
        lines = rng.standard_normal((self.dimensions, self.tables * self.directions))
        shifts = rng.uniform(0, 1, self.tables * self.directions)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (unit @ lines / self.width + shifts).reshape(len(vectors), self.tables, self.directions)

    def keys(self, cells: np.ndarray) -> np.ndarray:
        """One number per table and tuple of cells."""
        places = (cells.astype(np.int64) + 512) @ (1024 ** np.arange(self.directions, dtype=np.int64) % ((1 << 61) - 1))
        return places * self.tables + np.arange(self.tables).reshape(-1, *[1] * (places.ndim - 2))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        return self.keys(np.floor(self.project(vectors)))

    def visits(self, vectors: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
        """Keys of the buckets that each query visits, by query: of each table, those from ``first`` to ``last`` by promise."""
        steps = np.array(list(product((-1, 0, 1), repeat=self.directions)))
        places = self.project(vectors)
        cells = np.floor(places)
        down = places - cells
        # The squared distance to the borders that a step crosses, summed over the directions.
        costs = down**2 @ (steps == -1).T + (1 - down) ** 2 @ (steps == 1).T
        best = np.argsort(costs, axis=2, kind="stable")[:, :, first : self.probes if last is None else last]
        return self.keys(cells[:, :, None, :] + steps[best]).reshape(len(vectors), -1)


def _keys_of(method) -> object:
    @arrow_udf("array<long>")
    def keys(vectors: pa.Array) -> pa.Array:
        found = method(as_matrix(vectors))
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], pa.array(found.ravel()))

    return keys


def best_of(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best ids in these arrays, every id once, ties to the smaller id."""
    order = np.lexsort((ids, queries))
    again = (np.diff(queries[order], prepend=-1) == 0) & (np.diff(ids[order], prepend=-1) == 0)
    order = order[~again]
    order = order[np.lexsort((ids[order], -scores[order].round(12), queries[order]))]
    asked = queries[order]
    return order[np.arange(len(order)) - np.searchsorted(asked, asked) < k]


def score_visits(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest candidates at the places that each query visits, if they are at least as near as its ``least``.

    ``queries`` holds ``query_id``, ``embedding``, ``least`` and ``places``; ``candidates`` holds ``vec_id``,
    ``embedding`` and ``place``, a row for every place where a vector stands. It is reported once.
    """
    found = [np.zeros((2, 0), np.int64)]
    scores = [np.zeros(0)]
    ids, query_ids = candidates["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    vectors, asked = as_matrix(candidates["embedding"]), as_matrix(queries["embedding"])
    if len(ids) and len(query_ids):
        least = queries["least"].to_numpy()
        unit, asked_unit = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (vectors, asked))
        by_place = np.argsort(candidates["place"].to_numpy(), kind="stable")
        places, starts = np.unique(candidates["place"].to_numpy()[by_place], return_index=True)
        ends = np.append(starts[1:], len(by_place))
        sought = queries["places"].combine_chunks()
        asking = np.repeat(np.arange(len(query_ids)), sought.value_lengths().to_numpy())
        at = np.searchsorted(places, sought.flatten().to_numpy()).clip(max=len(places) - 1)
        held = places[at] == sought.flatten().to_numpy()
        at, asking = at[held], asking[held]
        order = np.argsort(at, kind="stable")
        for visitors in np.split(order, np.flatnonzero(np.diff(at[order])) + 1) if len(order) else []:
            here = by_place[starts[at[visitors[0]]] : ends[at[visitors[0]]]]
            for start in range(0, len(visitors), QUERIES_AT_ONCE):
                some = asking[visitors[start : start + QUERIES_AT_ONCE]]
                near = asked_unit[some] @ unit[here].T
                near[query_ids[some][:, None] == ids[here]] = -np.inf
                # The bound was rounded in another way.
                rows, columns = np.nonzero(near >= least[some][:, None] - 1e-9)
                pairs, values = np.stack([some[rows], here[columns]]), near[rows, columns]
                if len(here) > k:
                    best = best_of(pairs[0], ids[pairs[1]], values, k)
                    pairs, values = pairs[:, best], values[best]
                found.append(pairs)
                scores.append(values)
    (q, c), values = np.concatenate(found, axis=1), np.concatenate(scores)
    best = best_of(q, ids[c], values, k)
    q, c = q[best], c[best]
    one, other = (asked[q], vectors[c]) if len(best) else (np.zeros((0, 1)), np.zeros((0, 1)))
    exact = (other * one).sum(axis=1) / np.sqrt((other**2).sum(axis=1) * (one**2).sum(axis=1))
    return pa.table([query_ids[q].astype(np.int64), ids[c].astype(np.int64), exact], names=["query_id", "vec_id", "score"])


def nearest(queries: DataFrame, candidates: DataFrame, k: int, tables: HashTables) -> DataFrame:
    """The ``k`` nearest candidates found for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``embedding`` of the same length, never zero. Ties go to the smaller id; a
    query never finds its own id. Of equal vectors only the k + 1 with the smallest ids can be among the
    nearest, so only these are indexed. Large buckets are cut into blocks.
    """
    copies = F.row_number().over(W.partitionBy("embedding").orderBy("vec_id"))
    indexed = candidates.withColumn("copy", copies).filter(F.col("copy") <= k + 1).select("vec_id", "embedding", F.explode(_keys_of(tables.buckets)("embedding")).alias("bucket"))
    indexed = cut_lineage(indexed, "index")
    blocks = cut_lineage(indexed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "bucket-blocks")
    # Small buckets share a task: its groups are as large as a block on average.
    groups = -(-indexed.count() // BLOCK) or 1
    place = F.xxhash64("bucket", "block").alias("place")
    group = F.pmod("place", F.lit(groups)).alias("group")
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    placed = indexed.join(blocks, "bucket").withColumn("block", block).select("vec_id", "embedding", place).withColumn("group", group)

    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))

    def best(found: DataFrame) -> DataFrame:
        return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank).filter(F.col("rank") <= k)

    def visit(asking: DataFrame, first: int, last: int) -> DataFrame:
        """What the queries ``(query_id, embedding, least)`` find in some of their buckets that is at least as near as ``least``."""
        keys = _keys_of(lambda vectors: tables.visits(vectors, first, last))
        probes = asking.select("query_id", F.explode(keys("embedding")).alias("bucket")).join(blocks, "bucket")
        probes = probes.select("query_id", "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).select("query_id", place)
        # A query goes to each task once, with all places that it visits there.
        visits = probes.groupBy("query_id", group).agg(F.collect_list("place").alias("places")).join(asking, "query_id")
        return visits.groupBy("group").cogroup(placed.groupBy("group")).applyInArrow(lambda asking, held: score_visits(asking, held, k), "query_id long, vec_id long, score double")

    asking = queries.select(F.col("vec_id").alias("query_id"), "embedding")
    first = min(FIRST_PROBES, tables.probes)
    close = cut_lineage(best(visit(asking.withColumn("least", F.lit(-2.0)), 0, first)).select("query_id", "vec_id", "score", "rank"), "close")
    kth = close.filter(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    bounded = asking.join(kth, "query_id", "left").select("query_id", "embedding", F.coalesce("kth", F.lit(-2.0)).alias("least"))
    return best(close.drop("rank").union(visit(bounded, first, tables.probes))).select("query_id", "rank", "vec_id", "score")


def search_every_fiftieth(embeddings: DataFrame) -> DataFrame:
    """Finds the five nearest vectors of every fiftieth one by id among all others."""
    vectors = cut_lineage(usable_vectors(embeddings).filter(F.exists("embedding", lambda x: x != 0)), "vectors")
    dimensions = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    return nearest(vectors.filter("vec_id % 50 = 0"), vectors, 5, HashTables(dimensions))
