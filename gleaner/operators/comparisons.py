"""Colleges and subject fields compared by the numbers of the statistics feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.operators.medians import exact_medians, join_groups

BENCHMARKS = [
    "latest.cost.tuition.in_state",
    "latest.earnings.4_yrs_after_completion.median",
    "latest.completion.completion_rate_4yr_150nt",
    "latest.student.retention_rate.four_year.full_time",
    "latest.admissions.admission_rate.overall",
]
PEER_KEYS = {"ownership": "school.ownership", "degrees": "school.degrees_awarded.predominant"}


def earnings_by_field(programs: DataFrame) -> DataFrame:
    """What graduates of each subject family and credential level earn and owe.

    ``programs`` are flat programme rows; those without a subject code are left out. ``best_unitid`` is the school
    whose graduates earn most after four years, the smallest id among equals.
    """
    keys = ["field", "credlev"]
    rows = programs.where(F.col("cipcode").isNotNull()).select(
        F.left("cipcode", F.lit(2)).alias("field"), "credlev", "unitid", F.col("earn_mdn_4yr").alias("earnings"), F.col("debt_all_stgp_eval_mdn").alias("debt")
    )
    # One row per school first, so that a large field is counted by many tasks.
    schools = rows.groupBy(*keys, "unitid").agg(F.count("*").alias("n"), F.max("earnings").alias("earnings"))
    best = F.max_by("unitid", F.when(F.col("earnings").isNotNull(), F.struct("earnings", (-F.col("unitid")).alias("first"))))
    found = schools.groupBy(*keys).agg(F.sum("n").alias("n_programs"), F.count("unitid").alias("n_schools"), best.alias("best_unitid"))
    for measure in ("earnings", "debt"):
        medians = exact_medians(rows, keys, measure).select(*keys, F.col("median").alias(f"median_{measure}"))
        found = join_groups(found, medians, keys, "left")
    return found.select(*keys, "n_programs", "n_schools", "median_earnings", "median_debt", "best_unitid")


def latest_institutions(results: DataFrame) -> DataFrame:
    """One JSON result per institution id (``unitid``, ``result``): the last one by feed, page and position."""
    unitid = F.try_variant_get(F.parse_json("result"), "$['id']", "bigint")
    rows = results.where(F.col("feed").startswith("institutions")).withColumn("unitid", unitid).where("unitid is not null")
    return rows.groupBy("unitid").agg(F.max_by("result", F.struct("feed", "page", "pos")).alias("result"))


def json_value(key: str, kind: str) -> F.Column:
    """The value under a literal key of a flat JSON result; null if the key is missing, null or of another kind."""
    return F.try_variant_get(F.parse_json("result"), f"$['{key}']", kind)


def college_benchmarks(institutions: DataFrame) -> DataFrame:
    """Where each college stands among colleges of the same ownership and main degree, for each measure it reports.

    ``rank`` is 1 plus the number of peers with a greater value. Ranks come from the number of colleges at each
    distinct value, so that equal values are one row.
    """
    peers = [json_value(key, "string").alias(name) for name, key in PEER_KEYS.items()]
    measured = F.explode(F.array(*[F.struct(F.lit(key).alias("measure"), json_value(key, "double").alias("value")) for key in BENCHMARKS]))
    rows = institutions.select("unitid", *peers, measured.alias("m")).select("unitid", *PEER_KEYS, "m.*").where("value is not null")
    keys = [*PEER_KEYS, "measure"]
    at_value = rows.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    greater = F.sum("n").over(Window.partitionBy(*keys).orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    ranks = at_value.select(*keys, "value", (greater + 1).alias("rank"))
    medians = exact_medians(rows, keys, "value")
    joined = join_groups(join_groups(rows, ranks, [*keys, "value"]), medians, keys)
    return joined.select("unitid", "measure", "value", F.col("n_values").alias("n_peers"), "rank", F.col("median").alias("peer_median"))


def missing_feed_pages(responses: DataFrame) -> DataFrame:
    """Pages of paged feeds that never arrived: ``feed``, ``page``, ``tries``, ``last_status``, ``missing_results``.

    A page has arrived if one of its answers has status 200 and a list of results. How many pages a feed has, and
    how many results a page, is read from its latest page that arrived; without one, the pages that were asked for
    are missing and their number of results is unknown.
    """
    content = F.from_json("body", "struct<metadata: struct<per_page: bigint, total: bigint>, results: array<string>>")
    answers = responses.select("feed", "page", "status", "fetched_at", F.when(F.col("status") == 200, content).alias("content"))
    answers = answers.select("feed", "page", "status", "fetched_at", F.col("content.results").isNotNull().alias("arrived"), "content.metadata.*")
    by_page = answers.groupBy("feed", "page").agg(
        F.max("arrived").alias("arrived"), F.count("*").alias("tries"), F.max_by("status", F.struct("fetched_at", "status")).alias("last_status")
    )
    latest = F.max_by(F.struct("per_page", "total"), F.when(F.col("arrived"), F.struct("fetched_at", "page", "total")))
    feeds = answers.groupBy("feed").agg(latest.alias("size")).select("feed", "size.*")
    n_pages = F.ceil(F.try_divide(F.col("total"), F.col("per_page"))).cast("int")
    expected = feeds.where(n_pages > 0).select("feed", "per_page", "total", F.explode(F.sequence(F.lit(0), n_pages - 1)).alias("page"))
    known = expected.join(by_page, ["feed", "page"], "left").where(~F.coalesce("arrived", F.lit(False)))
    results = F.least(F.col("per_page"), F.col("total") - F.col("per_page") * F.col("page"))
    silent = by_page.join(feeds.where("total is null and per_page is null").select("feed"), "feed").where(~F.col("arrived"))
    return known.select("feed", "page", F.coalesce("tries", F.lit(0)).cast("bigint").alias("tries"), "last_status", results.alias("missing_results")).unionByName(
        silent.select("feed", "page", "tries", "last_status", F.lit(None).cast("bigint").alias("missing_results"))
    )
