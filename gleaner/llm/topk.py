"""Exact top-k search: histograms of all scores narrow down each query's k-th best score.

Queries and candidates are cut into blocks, and every two blocks meet in a task of their own. Each pass scores
everything again instead of storing scores. A pass counts, per query, the scores in equal bins of the interval
that must hold the k-th best one, and the bin where the count from the top reaches k becomes the next interval.
Once the interval is a single score, one more pass fetches the candidates that reach it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from gleaner.llm.vectors import as_matrix, usable_vectors
from gleaner.session import cut_lineage

BLOCK = 4096  # vectors
BINS = 1024


def integer_scores(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Exact inner products of two blocks, with a candidate's own query at the lowest value."""
    q, c = as_matrix(queries["vector"]), as_matrix(candidates["vector"])
    width = max(q.shape[1], c.shape[1])
    q, c = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, c))
    if np.abs(q).max(initial=0) * np.abs(c).max(initial=0) * max(1, width) >= 2**53:
        q, c = q.astype(np.int64), c.astype(np.int64)  # doubles would round
    scores = (q @ c.T).astype(np.int64)
    scores[queries["query_id"].to_numpy()[:, None] == candidates["vec_id"].to_numpy()[None, :]] = np.iinfo(np.int64).min
    return scores


def _meet(queries: DataFrame, candidates: DataFrame, blocks: tuple[int, int], task, schema: str) -> DataFrame:
    """Runs ``task`` on every block of queries with every block of candidates."""
    def placed(rows: DataFrame, key: str, own: str, other: str, own_blocks: int, other_blocks: int) -> DataFrame:
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))
        return rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(own_blocks))).withColumn(other, others)

    left = placed(queries, "query_id", "x", "y", *blocks).groupBy("x", "y")
    right = placed(candidates, "vec_id", "y", "x", blocks[1], blocks[0]).groupBy("x", "y")
    return left.cogroup(right).applyInArrow(task, schema)


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of each query by integer inner product, ties to the smaller ``vec_id``.

    Both tables hold ``vec_id`` and ``vector`` (whole numbers), one row per id. Returns ``query_id``, ``rank``
    (from 1), ``vec_id``, ``score``; a query never finds its own id, and gets all others if there are fewer.
    """
    candidates = cut_lineage(candidates.select("vec_id", "vector"), "candidates")
    longest = candidates.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), F.count("*")).first()
    queries = queries.select(F.col("vec_id").alias("query_id"), "vector")
    reach = F.ceil(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x) * F.lit(longest[0] or 0.0))) + 1
    state = cut_lineage(queries.withColumns({"low": -reach, "span": 2 * reach + 1, "above": F.lit(0).cast("long")}), "queries")
    blocks = (-(-state.count() // BLOCK) or 1, -(-longest[1] // BLOCK) or 1)

    def count(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        if queries.num_rows and candidates.num_rows:
            scores = integer_scores(queries, candidates)
            columns = (queries[c].to_numpy() for c in ("query_id", "low", "span", "above"))
            for row, query, low, span, above in zip(scores, *columns, strict=True):
                inside = row[(row >= low) & (row - low < span)] - low
                bins, n = np.unique(inside // -(-span // BINS), return_counts=True)
                # Bins below this block's own k-th best score can't matter.
                first = len(n) - 1 - int(np.searchsorted(np.cumsum(n[::-1]), k - above)) if len(n) else 0
                bins, n = bins[max(0, first) :], n[max(0, first) :]
                found.append(np.stack([np.full(len(n), query), bins, n]))
        columns = np.concatenate([*found, np.zeros((3, 0), np.int64)], axis=1).astype(np.int64)
        return pa.table(list(columns), names=["query_id", "bin", "n"])

    while not state.filter("span > 1").isEmpty():
        counts = _meet(state, candidates, blocks, count, "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        reached = F.sum("n").over(W.partitionBy("query_id").orderBy(F.desc("bin")))
        counted = counts.withColumn("before", reached - F.col("n")).join(state.select("query_id", "above"), "query_id")
        kth = counted.filter(F.col("above") + F.col("before") < k).groupBy("query_id").agg(F.min(F.struct("bin", "before")).alias("kth"))
        step = F.ceil(F.col("span") / BINS)
        narrowed = state.join(kth, "query_id", "left").select(
            "query_id",
            "vector",
            (F.col("low") + F.coalesce("kth.bin", F.lit(0)) * step).alias("low"),
            step.alias("span"),
            (F.col("above") + F.coalesce("kth.before", F.lit(0))).alias("above"),
        )
        state = cut_lineage(narrowed, "queries")

    def fetch(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        if queries.num_rows and candidates.num_rows:
            scores, ids = integer_scores(queries, candidates), candidates["vec_id"].to_numpy()
            for row, query, low in zip(scores, queries["query_id"].to_numpy(), queries["low"].to_numpy(), strict=True):
                reaching = np.flatnonzero(row >= low)
                best = reaching[np.lexsort((ids[reaching], -row[reaching]))[:k]]
                found.append(np.stack([np.full(len(best), query), ids[best], row[best]]))
        columns = np.concatenate([*found, np.zeros((3, 0), np.int64)], axis=1).astype(np.int64)
        return pa.table(list(columns), names=["query_id", "vec_id", "score"])

    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = _meet(state, candidates, blocks, fetch, "query_id long, vec_id long, score long").withColumn("rank", rank)
    return best.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_every_twentieth(embeddings: DataFrame) -> DataFrame:
    """Searches all vectors, scaled to whole 64ths, for the 20 best partners of every twentieth one by id."""
    vectors = usable_vectors(embeddings).select("vec_id", F.transform("embedding", lambda x: F.floor(x * 64).cast("double")).alias("vector"))
    vectors = cut_lineage(vectors, "scaled-vectors")
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)
