"""The collection ledger as tables: seeds, the job frontier, the attempt-log fold and dead letters.

A fetcher's queue and retry bookkeeping become relational jobs here. The
attempt log is append-only; a job's state is a fold over its tries ordered by
``attempt_id``, computed with one window keyed by job (after the rows past a
job's first decisive try are cut with combinable aggregates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.urls import host_of, resolve_url
from gleaner.sources.snapshots import trimmed

MAX_FAILURES = 4          # the fourth failed try is final
BASE_DELAY_S = 3.0        # wait before retry n is 2^n × 3 s (6, 12, 24)
FATAL_ERROR_WORDS = ["closed", "target"]   # a browser that is gone: retrying cannot help


# ---------------------------------------------------------------------------
# Seeds
# ---------------------------------------------------------------------------

def load_seeds(seeds: DataFrame, enabled_only: bool = True, limit: int = 0) -> DataFrame:
    """Visitable schools: a non-blank URL (trimmed), enabled when asked, one row per school, optionally the
    ``limit`` smallest ids."""
    url = trimmed(F.col("url"))
    kept = seeds.where(F.col("url").isNotNull() & (url != ""))
    if enabled_only:
        kept = kept.where(F.col("is_enabled") == 1)
    kept = kept.select("school_id", "school_name", url.alias("url"), "is_enabled", "table_type")
    kept = kept.dropDuplicates(["school_id"])
    if limit and limit > 0:
        kept = kept.orderBy("school_id").limit(int(limit))
    return kept


def fill_seed_nulls(seeds: DataFrame) -> DataFrame:
    """The null-fill fallback used when saving: null text becomes '', null ids and flags become 0."""
    return seeds.select(
        F.coalesce("school_id", F.lit(0).cast("long")).alias("school_id"),
        F.coalesce("school_name", F.lit("")).alias("school_name"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("is_enabled", F.lit(0)).alias("is_enabled"),
        F.coalesce("table_type", F.lit("")).alias("table_type"),
    )


def job_id_of(*parts) -> F.Column:
    """A deterministic job id: SHA-256 of the natural key, stable across reruns and task retries."""
    return F.sha2(F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]), 256)


def build_directory_frontier(seeds: DataFrame) -> DataFrame:
    """One directory job per visitable seed: stable id, JSON payload, zero retries."""
    payload = F.to_json(
        F.struct(
            F.col("school_id").alias("id"),
            F.col("school_name").alias("name"),
            F.col("url").alias("url"),
            F.col("is_enabled").alias("is_enabled"),
        ),
        {"ignoreNullFields": "false"},
    )
    return seeds.select(
        job_id_of(F.col("school_id"), F.col("url")).alias("job_id"),
        F.lit("directory").alias("type"),
        payload.alias("data"),
        F.lit(0).cast("int").alias("retry_count"),
        F.lit(0.0).cast("double").alias("retry_delay"),
    )


def build_profile_frontier(staff: DataFrame) -> DataFrame:
    """One profile job per distinct profile link of the staff table: stable id from the link, JSON
    payload ``{profile_link, school_id, name}`` (the first staff row naming the link), zero retries."""
    linked = staff.where(F.col("profile_link").isNotNull() & (F.col("profile_link") != ""))
    first = linked.groupBy("profile_link").agg(
        F.min_by(F.struct("school_id", "name"), F.struct("school_id", "url", "row_seq")).alias("s")
    )
    payload = F.to_json(F.struct(F.col("profile_link"), F.col("s.school_id").alias("school_id"),
                                 F.col("s.name").alias("name")), {"ignoreNullFields": "false"})
    return first.select(
        job_id_of(F.col("profile_link")).alias("job_id"),
        F.lit("profile").alias("type"),
        payload.alias("data"),
        F.lit(0).cast("int").alias("retry_count"),
        F.lit(0.0).cast("double").alias("retry_delay"),
    )


# Relative address of the grouped staff API on a school's athletics site.
STAFF_API_PATH = "api/v2/staff?$pageIndex=1&$pageSize=500&groupedByCategories=true"


def staff_api_urls(seeds: DataFrame) -> DataFrame:
    """The grouped-staff API URL of each seed declared ``type_b_c``."""
    url = trimmed(F.col("url"))
    picked = seeds.where((F.col("table_type") == "type_b_c") & F.col("url").isNotNull() & (url != ""))
    api = F.replace(resolve_url(url, F.lit(STAFF_API_PATH)), F.lit("/staff-directory"), F.lit(""))
    return picked.select("school_id", api.alias("api_url")).dropDuplicates(["school_id"])


# Python's reserved words (the vocabulary school names are tagged with).
RESERVED_WORDS = [
    "False", "None", "True", "and", "as", "assert", "async", "await", "break", "class", "continue",
    "def", "del", "elif", "else", "except", "finally", "for", "from", "global", "if", "import", "in",
    "is", "lambda", "nonlocal", "not", "or", "pass", "raise", "return", "try", "while", "with", "yield",
]


def school_keyword_tags(seeds: DataFrame, vocabulary=None) -> DataFrame:
    """Whitespace tokens of each school name found in the vocabulary, in order, repeats kept."""
    words = RESERVED_WORDS if vocabulary is None else list(vocabulary)
    toks = F.filter(F.split(F.coalesce("school_name", F.lit("")), r"(?U)\s+"), lambda t: t != "")
    return seeds.dropDuplicates(["school_id"]).select(
        "school_id", "school_name", F.filter(toks, lambda t: t.isin(words)).alias("tags")
    )


# ---------------------------------------------------------------------------
# Fetch outcomes
# ---------------------------------------------------------------------------

def fetch_outcomes_by_url(snapshots: DataFrame) -> DataFrame:
    """Per URL: whether it was fetched (200 with a body), failed fetches, and the latest failure status."""
    ok = (F.col("status") == 200) & F.col("body").isNotNull()
    return snapshots.groupBy("url").agg(
        F.max(ok).alias("fetched"),
        F.count_if(~ok).alias("n_failed_fetches"),
        F.max_by(F.when(~ok, F.col("status")), F.when(~ok, F.struct("fetched_at", "page_id"))).alias("last_status"),
    )


def next_fetch_list(seeds: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Visitable seed URLs without a usable snapshot, with their failed-fetch count and latest status."""
    outcomes = fetch_outcomes_by_url(snapshots)
    joined = seeds.select("school_id", "url").join(outcomes, "url", "left")
    return joined.where(~F.coalesce("fetched", F.lit(False))).select(
        "school_id",
        "url",
        F.coalesce("n_failed_fetches", F.lit(0)).cast("long").alias("n_failed_fetches"),
        F.col("last_status").cast("int").alias("last_status"),
    )


def status_class(status: F.Column) -> F.Column:
    return (
        F.when((status >= 200) & (status < 300), F.lit("2xx"))
        .when((status >= 300) & (status < 400), F.lit("3xx"))
        .when((status >= 400) & (status < 500), F.lit("4xx"))
        .when((status >= 500) & (status < 600), F.lit("5xx"))
        .otherwise(F.lit("none"))
    )


def fetch_outcomes_by_host(snapshots: DataFrame) -> DataFrame:
    """Fetches, distinct URLs, body bytes and the latest fetch per host and status class.

    Rows are first reduced per (host, class, url) so a hot host's URLs are
    spread over many tasks before the per-host totals are combined.
    """
    base = snapshots.select(
        host_of(F.col("url")).alias("host"),
        status_class(F.col("status")).alias("status_class"),
        "url",
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("bytes"),
        "fetched_at",
    )
    per_url = base.groupBy("host", "status_class", "url").agg(
        F.count("*").alias("fetches"), F.sum("bytes").alias("bytes"), F.max("fetched_at").alias("last_fetched")
    )
    return per_url.groupBy("host", "status_class").agg(
        F.sum("fetches").cast("long").alias("fetches"),
        F.count("*").cast("long").alias("urls"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.max("last_fetched").alias("last_fetched"),
    )


# ---------------------------------------------------------------------------
# Attempt-log fold
# ---------------------------------------------------------------------------

def _classified_tries(attempts: DataFrame) -> DataFrame:
    tries = attempts.dropDuplicates(["job_id", "attempt_id"])
    success = (F.col("error").isNull() | (F.col("error") == "")) & F.coalesce(F.col("n_rows") > 0, F.lit(False))
    low = F.lower(F.coalesce(F.col("error"), F.lit("")))
    fatal = None
    for w in FATAL_ERROR_WORDS:
        t = low.contains(w)
        fatal = t if fatal is None else (fatal | t)
    return tries.select("job_id", "attempt_id", "ts", "n_rows", "error", success.alias("ok"), (~success & fatal).alias("fatal"))


def counted_tries(attempts: DataFrame) -> DataFrame:
    """The tries up to each job's decisive one, ``term_id`` (null while there is none), with ``ok`` telling successes."""
    tries = _classified_tries(attempts)
    # Cut each job's tries after its first success or fatal failure (combinable min aggregates),
    # so the ordered pass below only sees tries that can matter.
    cut = tries.groupBy("job_id").agg(
        F.min(F.when(F.col("ok") | F.col("fatal"), F.col("attempt_id"))).alias("cut_id")
    )
    live = tries.join(cut, "job_id").where(F.col("cut_id").isNull() | (F.col("attempt_id") <= F.col("cut_id")))
    w = Window.partitionBy("job_id").orderBy("attempt_id").rowsBetween(Window.unboundedPreceding, 0)
    live = live.withColumn("fail_no", F.sum(F.when(~F.col("ok"), 1).otherwise(0)).over(w))
    terminal = F.col("ok") | F.col("fatal") | (F.col("fail_no") >= MAX_FAILURES)
    live = live.withColumn("terminal", terminal)
    first_terminal = live.groupBy("job_id").agg(F.min(F.when(F.col("terminal"), F.col("attempt_id"))).alias("term_id"))
    return live.join(first_terminal, "job_id").where(
        F.col("term_id").isNull() | (F.col("attempt_id") <= F.col("term_id"))
    )


def fold_attempts(attempts: DataFrame) -> DataFrame:
    """One state per job from its tries in ``attempt_id`` order: done, retry or dead.

    The first decisive try wins: a success (no error and rows found) makes the
    job done; a failure whose error mentions a closed browser or target makes
    it dead at once; the fourth failure makes it dead. Later tries are ignored.
    Output: job_id, state, n_attempts, n_failures, next_wait_s, last_error,
    terminal_error, terminal_ts, terminal_rows.
    """
    counted = counted_tries(attempts)
    last_fail = F.max_by(F.nullif(F.col("error"), F.lit("")), F.when(~F.col("ok"), F.col("attempt_id")))
    term_row = F.max_by(F.struct("ok", "error", "ts", "n_rows"), F.when(F.col("attempt_id") == F.col("term_id"), F.col("attempt_id")))
    agg = counted.groupBy("job_id").agg(
        F.count("*").cast("long").alias("n_attempts"),
        F.count_if(~F.col("ok")).cast("long").alias("n_failures"),
        last_fail.alias("last_error"),
        F.first("term_id").alias("term_id"),
        term_row.alias("term"),
    )
    state = (
        F.when(F.col("term_id").isNull(), F.lit("retry"))
        .when(F.col("term.ok"), F.lit("done"))
        .otherwise(F.lit("dead"))
    )
    return agg.select(
        "job_id",
        state.alias("state"),
        "n_attempts",
        "n_failures",
        F.when(F.col("term_id").isNull(), F.pow(F.lit(2.0), F.col("n_failures")) * F.lit(BASE_DELAY_S)).alias(
            "next_wait_s"
        ),
        "last_error",
        F.when(F.col("term_id").isNotNull(), F.col("term.error")).alias("terminal_error"),
        F.when(F.col("term_id").isNotNull(), F.col("term.ts")).alias("terminal_ts"),
        F.when(F.col("term_id").isNotNull(), F.col("term.n_rows")).alias("terminal_rows"),
    )


def progress_by_day(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """How far each type of job had come at the end of each day (UTC), from its first try to its last.

    A job counts on the day of its decisive try. ``rate_per_s`` is the average since the first try; ``eta_s`` is how
    long the jobs that are left take at that rate, 0 if none has finished yet. Days without finished jobs are there, too.
    """
    def day(ts: F.Column) -> F.Column:
        return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))

    types = jobs.select(F.col("uuid").alias("job_id"), "type")
    totals = types.groupBy("type").agg(F.count("*").alias("n_jobs"))
    spans = attempts.join(types, "job_id").groupBy("type").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    days = spans.select("type", "first_ts", F.explode(F.sequence(day(F.col("first_ts")), day(F.col("last_ts")))).alias("day"))
    ended = fold_attempts(attempts).where("state <> 'retry'").join(types, "job_id")
    done = F.col("state") == "done"
    finishes = ended.groupBy("type", day(F.col("terminal_ts")).alias("day")).agg(
        F.count_if(done).alias("done"), F.count_if(~done).alias("dead"), F.sum(F.when(done, F.col("terminal_rows"))).alias("rows_extracted")
    )
    daily = days.join(finishes, ["type", "day"], "left").join(totals, "type").fillna(0, ["done", "dead", "rows_extracted"])
    so_far = Window.partitionBy("type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.withColumn("finished_total", F.sum(F.col("done") + F.col("dead")).over(so_far))
    end_of_day = (F.unix_date("day") + 1).cast("bigint") * 86_400_000_000
    rate = F.col("finished_total") * 1e6 / (end_of_day - F.unix_micros("first_ts"))
    return daily.select(
        "type", "day", "done", "dead", "rows_extracted", "finished_total",
        (100.0 * F.col("finished_total") / F.col("n_jobs")).alias("percent"),
        rate.alias("rate_per_s"),
        F.coalesce(F.try_divide(F.col("n_jobs") - F.col("finished_total"), rate), F.lit(0.0)).alias("eta_s"),
    )


NO_ERROR_TEXT = "no staff members extracted"


def error_causes(attempts: DataFrame) -> DataFrame:
    """Why tries fail, how many jobs each cause ends, and how often the next try helps.

    Addresses in an error are left out, so that the same error on different pages is one cause. Tries after a job's
    decisive one don't count.
    """
    by_job = Window.partitionBy("job_id").orderBy("attempt_id")
    tries = counted_tries(attempts).withColumn("next_ok", F.lead("ok").over(by_job))
    said = F.trim(F.regexp_replace(F.regexp_replace(F.lower("error"), r"(?U)https?://\S*", ""), r"(?U)\s+", " "))
    failures = tries.where(~F.col("ok")).withColumn("cause", F.coalesce(F.nullif(said, F.lit("")), F.lit(NO_ERROR_TEXT)))
    per_job = failures.groupBy("cause", "job_id").agg(
        F.count("*").alias("failures"),
        F.count_if(F.col("attempt_id") == F.col("term_id")).alias("ended"),
        F.count("next_ok").alias("retried"),
        F.count_if("next_ok").alias("helped"),
    )
    sums = [F.sum(c).alias(c) for c in ("failures", "ended", "retried", "helped")]
    return per_job.groupBy("cause").agg(F.count("*").alias("jobs"), *sums).select("cause", "failures", "jobs", "ended", "retried", "helped")


def pending_jobs(jobs: DataFrame, states: DataFrame, job_type: str) -> DataFrame:
    """Jobs of one type that are neither done nor dead; retried jobs come after fresh ones when run."""
    of_type = jobs.where(F.col("type") == F.lit(job_type)).select("uuid", "type", "data")
    joined = of_type.join(states.select(F.col("job_id").alias("uuid"), "state", "n_failures"), "uuid", "left")
    pending = joined.where(F.col("state").isNull() | (F.col("state") == "retry"))
    n_fail = F.coalesce(F.col("n_failures"), F.lit(0)).cast("long")
    return pending.select("uuid", "type", "data", n_fail.alias("n_failures"), (n_fail > 0).alias("is_retry"))


def new_dead_letters(jobs: DataFrame, states: DataFrame) -> DataFrame:
    """A dead-letter row for every dead job: its final error, class, time and JSON copy."""
    dead = states.where(F.col("state") == "dead").select(
        F.col("job_id").alias("job_uuid"), "terminal_error", "terminal_ts"
    )
    joined = dead.join(jobs.select(F.col("uuid").alias("job_uuid"), "type", "data", "retry_count", "retry_delay",
                                   "created_at"), "job_uuid", "left")
    job_json = F.to_json(
        F.struct(
            F.col("job_uuid").alias("uuid"), F.col("type"), F.col("data"), F.col("retry_count"),
            F.col("retry_delay"), F.col("created_at"),
        )
    )
    return joined.select(
        "job_uuid",
        F.coalesce("terminal_error", F.lit("")).alias("error_message"),
        F.when(F.col("type") == "directory", F.lit("DirectoryJob")).otherwise(F.lit("ProfileJob")).alias("job_class"),
        F.col("terminal_ts").alias("created_at"),
        job_json.alias("job"),
    )


def upsert_dead_letters(saved: DataFrame, new: DataFrame) -> DataFrame:
    """Saved dead letters plus new ones, one row per job: the latest wins; ties go to the new row,
    then to the greatest error message."""
    cols = ["job_uuid", "error_message", "job_class", "created_at", "job"]
    both = saved.select(*cols, F.lit(0).alias("is_new")).unionByName(new.select(*cols, F.lit(1).alias("is_new")))
    best = both.groupBy("job_uuid").agg(
        F.max_by(F.struct(*cols), F.struct("created_at", "is_new", "error_message")).alias("r")
    )
    return best.select(*[F.col("r")[c].alias(c) for c in cols])

