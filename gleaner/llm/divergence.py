"""How the wording of each source differs from the other sources of its language.

Terms are runs of letters; A-Z count as a-z. Every group (a source within a language) and every language has a
smoothed share, in billionths, for each term; two shares p and q diverge by (p - q)² / (p + q), rounded down.

Which terms mark a group most is found without ranking all of them. A term that is more frequent in the group,
rarer in the language and earlier in the alphabet than another always ranks before it, whatever the totals. A
task therefore keeps only terms that fewer than k others beat in all three ways (the k-skyband). The bands of all
tasks are merged and ranked exactly.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from gleaner.session import cut_lineage

BILLION = 1_000_000_000
MIN_DOCUMENTS = 10
TOP_TERMS = 10
COUNTED_AT_ONCE = 400_000  # different terms that a task holds before it passes their counts on
BLOCK_TERMS = 20_000  # terms of a language whose shares a task compares at once
BAND_ROWS = 200_000  # rows that a task collects before it cuts them to their skybands
CELLS = 1 << 21  # of the table of terms by sources that is in memory at a time

# Letters of any alphabet stay, A-Z become a-z, and everything else becomes a blank.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with the term), one row each.

    Tasks count whole texts before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, docs) in counts.items():
                terms = pa.array(list(times), pa.binary()).cast(pa.string())
                numbers = [pa.array(list(times.values()), pa.int64()), pa.array(list(map(docs.__getitem__, times)), pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), terms, *numbers], ["lang", "source", "term", "n", "docs"])
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
                times, docs = counts.setdefault((lang, source), (Counter(), Counter()))
                terms = text.encode().translate(_LETTERS).split()
                times.update(terms)
                docs.update(set(terms))
            if sum(len(times) for times, _ in counts.values()) > COUNTED_AT_ONCE:
                yield from counted()
        yield from counted()

    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10⁹ · counts / totals), digit by digit so that 64 bits hold every step."""
    whole, rest = np.divmod(counts, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def skyband(group_counts: np.ndarray, lang_counts: np.ndarray, terms: list[str], k: int) -> list[int]:
    """Places of the terms that fewer than ``k`` others beat in group count, language count and alphabet."""
    encoded = [term.encode() for term in terms]
    order = sorted(range(len(terms)), key=lambda i: (-group_counts[i], lang_counts[i], encoded[i]))
    levels = np.unique(lang_counts).tolist()
    # For each language count: the k first kept terms among those that are no more frequent in the language.
    first: list[list[bytes]] = [[] for _ in levels]
    kept = []
    for i in order:
        level = bisect_left(levels, lang_counts[i])
        if len(first[level]) == k and first[level][-1] < encoded[i]:
            continue
        kept.append(i)
        for names in first[level:]:
            if len(names) < k or encoded[i] < names[-1]:
                insort(names, encoded[i])
                del names[k:]
            else:
                break  # still more frequent levels have k earlier terms as well
    return kept


def marking_candidates(vocabulary: DataFrame, k: int) -> DataFrame:
    """The skybands of all groups, one per task: ``lang``, ``source``, ``term``, ``n``, ``lang_n``."""
    schema = "lang string, source string, term string, n long, lang_n long"

    def cut(rows: pa.Table) -> pa.Table:
        groups: dict[tuple[str, str], list[int]] = {}
        for i, group in enumerate(zip(rows["lang"].to_pylist(), rows["source"].to_pylist(), strict=True)):
            groups.setdefault(group, []).append(i)
        terms, n, lang_n = rows["term"].to_pylist(), rows["n"].to_numpy(), rows["lang_n"].to_numpy()
        kept = []
        for places in groups.values():
            kept.extend(places[i] for i in skyband(n[places], lang_n[places], [terms[i] for i in places], k))
        return rows.take(pa.array(kept, pa.int64()))

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        limit = BAND_ROWS
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= limit:
                held = cut(pa.Table.from_batches(held)).to_batches()
                limit = BAND_ROWS + sum(b.num_rows for b in held)
        if held:
            yield from cut(pa.Table.from_batches(held)).to_batches()

    return vocabulary.select("lang", "term", "lang_n", F.inline("sources")).select("lang", "source", "term", "n", "lang_n").mapInArrow(band, schema)


def compare_sources(vocabulary: DataFrame, totals: DataFrame) -> DataFrame:
    """Divergence of each two sources of a language, summed over blocks of its terms: ``lang``, ``source``, ``other``, ``value``."""
    blocks = totals.select("lang", "lang_terms", F.ceil(F.greatest(F.col("lang_terms"), F.lit(1)) / BLOCK_TERMS).cast("int").alias("blocks")).distinct()
    placed = vocabulary.join(blocks, "lang").select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "sources")
    everywhere = totals.join(blocks.select("lang", "blocks"), "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "smoothed_total")

    def compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
        groups = groups.sort_by("source")
        names, smoothed = groups["source"].to_pylist(), groups["smoothed_total"].to_numpy()
        place = {name: i for i, name in enumerate(names)}
        found = np.zeros((len(names), len(names)), dtype=np.int64)
        size = max(1, CELLS // max(1, len(names)))
        for start in range(0, terms.num_rows, size):
            listed = terms["sources"].slice(start, size).combine_chunks()
            counts = np.full((len(listed), len(names)), 2, dtype=np.int64)
            rows = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy())
            said = listed.flatten()
            counts[rows, [place[name] for name in said.field("source").to_pylist()]] += said.field("n").to_numpy()
            p = shares(counts, smoothed)
            for i in range(len(names) - 1):
                one, others = p[:, i : i + 1], p[:, i + 1 :]
                found[i, i + 1 :] += ((one - others) ** 2 // (one + others)).sum(axis=0)
        found += found.T
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        lang = groups["lang"][0].as_py() if names else ""
        named = np.array(names, dtype=object)
        return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": pa.array(named[a], pa.string()), "other": pa.array(named[b], pa.string()), "value": found[a, b]})

    sums = placed.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(compare, "lang string, source string, other string, value long")
    return sums.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """What sets each source apart within its language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    ``pair`` rows hold every other source of the language with the divergence summed over all its terms; ``term``
    rows hold the ``top`` terms that the source uses more than the language does. Ranks start at 1 for each source
    and part; the greatest value comes first, ties go by UTF-8. A language's terms are those in at least
    ``min_documents`` of its documents. Null texts, languages and sources count as ''; repeated rows count as
    documents of their own; further columns are ignored; an empty table gives no rows.
    """
    counted = count_terms(documents)
    by_term = counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    vocabulary = cut_lineage(by_term.filter(F.col("docs") >= min_documents).drop("docs"), "vocabulary")

    groups = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    by_group = vocabulary.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_lang = vocabulary.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("lang_terms"))
    totals = groups.join(by_group, ["lang", "source"], "left").join(by_lang, "lang", "left").na.fill(0, ["total", "lang_total", "lang_terms"])
    smoothed = totals.select("lang", "source", "lang_terms", (F.col("total") + 2 * F.col("lang_terms")).alias("smoothed_total"), (F.col("lang_total") + 2 * F.col("lang_terms")).alias("lang_smoothed_total"))
    smoothed = cut_lineage(smoothed, "source-totals")

    def share(count: str, total: str) -> F.Column:
        return F.expr(f"1 + (cast({count} + 2 as decimal(20, 0)) * {BILLION}) div {total}")

    bands = marking_candidates(vocabulary, top).join(smoothed, ["lang", "source"]).withColumn("p", share("n", "smoothed_total")).withColumn("q", share("lang_n", "lang_smoothed_total"))
    terms = bands.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    pairs = compare_sources(vocabulary, smoothed).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")

    best_first = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = terms.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(best_first)).unionByName(terms)
