"""Runnable jobs over the collection's seeds, job queue, attempt log and fetch history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators import ledger as L
from gleaner.operators.outages import host_outages
from gleaner.plans.common import output_path
from gleaner.sources.sinks import write_table
from gleaner.sources.tables import read_table

load_seeds = L.load_seeds


def load_seeds_job(spark: SparkSession, data_dir: str, enabled_only: bool = True, limit: int = 0) -> DataFrame:
    """Visitable schools from the seed table: a URL, enabled, one row per school, optionally limited."""
    return L.load_seeds(read_table(spark, data_dir, "seeds"), enabled_only, limit)


def build_directory_frontier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directory job per visitable seed, with a stable id and JSON payload."""
    return L.build_directory_frontier(load_seeds_job(spark, data_dir))


def write_filled_seeds_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Save the seed table with the null-fill fallback, overwriting the target, and read it back."""
    target = out or output_path(spark, "filled_seeds")
    filled = L.fill_seed_nulls(read_table(spark, data_dir, "seeds"))
    write_table(filled, target, mode="overwrite")
    return spark.read.schema(filled.schema).parquet(target)


def staff_api_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped-staff API URL for every seed declared ``type_b_c``."""
    return L.staff_api_urls(read_table(spark, data_dir, "seeds"))


def school_keyword_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school name's tokens that are Python reserved words."""
    return L.school_keyword_tags(read_table(spark, data_dir, "seeds"))


def next_fetch_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitable seed URLs that still have no usable snapshot."""
    seeds = load_seeds_job(spark, data_dir)
    snaps = read_table(spark, data_dir, "snapshots").select("url", "status", "body", "fetched_at", "page_id")
    return L.next_fetch_list(seeds, snaps)


def fetch_outcomes_by_host_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch outcomes per host and status class."""
    return L.fetch_outcomes_by_host(read_table(spark, data_dir, "snapshots"))


def host_outages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each site was down or refused fetches, and the pages to fetch again because of it."""
    return host_outages(read_table(spark, data_dir, "snapshots"))


def job_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.fold_attempts(read_table(spark, data_dir, "attempts"))


def job_retry_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One state per job from the attempt log: done, retry with its next wait, or dead."""
    return job_states(spark, data_dir).select(
        "job_id", "state", "n_attempts", "n_failures", "next_wait_s", "last_error"
    )


def resume_pending_jobs_job(spark: SparkSession, data_dir: str, job_type: str = "directory") -> DataFrame:
    """The saved jobs of one type that still need running, fresh ones first."""
    jobs = read_table(spark, data_dir, "jobs")
    pending = L.pending_jobs(jobs, job_states(spark, data_dir), job_type)
    return pending.orderBy("is_retry", "uuid")


def upsert_dead_letters_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Saved dead letters plus the newly dead jobs, one latest row per job, written as a table."""
    jobs = read_table(spark, data_dir, "jobs")
    new = L.new_dead_letters(jobs, job_states(spark, data_dir))
    merged = L.upsert_dead_letters(read_table(spark, data_dir, "failed_jobs"), new)
    target = out or output_path(spark, "dead_letters")
    write_table(merged, target, mode="overwrite")
    return spark.read.schema(merged.schema).parquet(target)


def progress_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress per job type: jobs, done, dead, pending, percent done and failure rate."""
    jobs = read_table(spark, data_dir, "jobs").select("uuid", "type")
    states = job_states(spark, data_dir).select(F.col("job_id").alias("uuid"), "state")
    joined = jobs.join(states, "uuid", "left")
    types = spark.createDataFrame([("directory",), ("profile",)], "type string")
    per = joined.groupBy("type").agg(
        F.count("*").alias("jobs"),
        F.count_if(F.col("state") == "done").alias("done"),
        F.count_if(F.col("state") == "dead").alias("dead"),
        F.count_if(F.col("state").isNull() | (F.col("state") == "retry")).alias("pending"),
    )
    full = types.join(per, "type", "full").fillna(0, subset=["jobs", "done", "dead", "pending"])
    return full.select(
        "type", "jobs", "done", "dead", "pending",
        F.coalesce(F.try_divide(F.col("done") * 100.0, F.col("jobs")), F.lit(0.0)).alias("pct_done"),
        F.coalesce(F.try_divide(F.col("dead") * 1.0, F.col("done") + F.col("dead")), F.lit(0.0)).alias("fail_rate"),
    )


def progress_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress of each job type at the end of each day of the collection."""
    return L.progress_by_day(read_table(spark, data_dir, "jobs"), read_table(spark, data_dir, "attempts"))


def error_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Causes of failed tries, and how often trying again helped."""
    return L.error_causes(read_table(spark, data_dir, "attempts"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return; the tests compare each job with its statement.
# ---------------------------------------------------------------------------

LOAD_SEEDS_SQL = r"""
SELECT DISTINCT school_id, school_name, regexp_replace(url, '^\s+|\s+$', '', 'g') AS url, is_enabled, table_type
FROM seeds
WHERE url IS NOT NULL AND regexp_replace(url, '^\s+|\s+$', '', 'g') <> '' AND is_enabled = 1
"""

BUILD_DIRECTORY_FRONTIER_SQL = r"""
WITH s AS (
  SELECT DISTINCT school_id, school_name, regexp_replace(url, '^\s+|\s+$', '', 'g') AS url, is_enabled
  FROM seeds
  WHERE url IS NOT NULL AND regexp_replace(url, '^\s+|\s+$', '', 'g') <> '' AND is_enabled = 1
)
SELECT sha256(CAST(school_id AS VARCHAR) || chr(31) || url) AS job_id,
       'directory' AS type,
       CAST(json_object('id', school_id, 'name', school_name, 'url', url, 'is_enabled', is_enabled) AS VARCHAR) AS data,
       CAST(0 AS INTEGER) AS retry_count,
       CAST(0.0 AS DOUBLE) AS retry_delay
FROM s
"""

WRITE_FILLED_SEEDS_SQL = r"""
SELECT coalesce(school_id, 0) AS school_id, coalesce(school_name, '') AS school_name, coalesce(url, '') AS url,
       coalesce(is_enabled, 0) AS is_enabled, coalesce(table_type, '') AS table_type
FROM seeds
"""

STAFF_API_URLS_SQL = r"""
WITH s AS (
  SELECT DISTINCT school_id, regexp_replace(regexp_replace(url, '^\s+|\s+$', '', 'g'), '[?#].*$', '') AS p
  FROM seeds
  WHERE table_type = 'type_b_c' AND url IS NOT NULL AND regexp_replace(url, '^\s+|\s+$', '', 'g') <> ''
)
SELECT school_id,
       replace(CASE WHEN regexp_matches(p, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*$') THEN p || '/'
                    ELSE regexp_replace(p, '[^/]*$', '') END
               || 'api/v2/staff?$pageIndex=1&$pageSize=500&groupedByCategories=true', '/staff-directory', '') AS api_url
FROM s
"""

SCHOOL_KEYWORD_TAGS_SQL = r"""
SELECT DISTINCT school_id, school_name,
       list_filter(regexp_split_to_array(coalesce(school_name, ''), '\s+'), lambda x: x IN (
         'False', 'None', 'True', 'and', 'as', 'assert', 'async', 'await', 'break', 'class', 'continue',
         'def', 'del', 'elif', 'else', 'except', 'finally', 'for', 'from', 'global', 'if', 'import', 'in',
         'is', 'lambda', 'nonlocal', 'not', 'or', 'pass', 'raise', 'return', 'try', 'while', 'with', 'yield')) AS tags
FROM seeds
"""

NEXT_FETCH_LIST_SQL = r"""
WITH s AS (
  SELECT DISTINCT school_id, regexp_replace(url, '^\s+|\s+$', '', 'g') AS url
  FROM seeds
  WHERE url IS NOT NULL AND regexp_replace(url, '^\s+|\s+$', '', 'g') <> '' AND is_enabled = 1
),
o AS (
  SELECT url, status, (status = 200 AND body IS NOT NULL) AS ok,
         row_number() OVER (PARTITION BY url, (status = 200 AND body IS NOT NULL)
                            ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM snapshots
),
per_url AS (
  SELECT url, bool_or(ok) AS fetched, count(*) FILTER (WHERE NOT ok) AS n_failed,
         max(status) FILTER (WHERE NOT ok AND rn = 1) AS last_status
  FROM o GROUP BY url
)
SELECT s.school_id, s.url, coalesce(p.n_failed, 0) AS n_failed_fetches, CAST(p.last_status AS INTEGER) AS last_status
FROM s LEFT JOIN per_url p USING (url)
WHERE NOT coalesce(p.fetched, false)
"""

FETCH_OUTCOMES_BY_HOST_SQL = r"""
WITH b AS (
  SELECT lower(regexp_replace(regexp_replace(
           regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*:)?(//([^/?#]*))?', 3), '^.*@', ''), ':[^:]*$', '')) AS host,
         CASE WHEN status BETWEEN 200 AND 299 THEN '2xx' WHEN status BETWEEN 300 AND 399 THEN '3xx'
              WHEN status BETWEEN 400 AND 499 THEN '4xx' WHEN status BETWEEN 500 AND 599 THEN '5xx'
              ELSE 'none' END AS status_class,
         url, strlen(body) AS nbytes, fetched_at
  FROM snapshots
)
SELECT host, status_class, count(*) AS fetches, count(DISTINCT url) AS urls,
       coalesce(sum(nbytes), 0) AS bytes, max(fetched_at) AS last_fetched
FROM b GROUP BY host, status_class
"""

# The attempt-log fold shared by the three statements below.
_JOB_STATE_CTE = r"""
t AS (SELECT DISTINCT job_id, attempt_id, ts, n_rows, error FROM attempts),
c AS (
  SELECT *, ((error IS NULL OR error = '') AND coalesce(n_rows > 0, false)) AS ok FROM t
),
f AS (
  SELECT *, (NOT ok AND (lower(coalesce(error, '')) LIKE '%closed%' OR lower(coalesce(error, '')) LIKE '%target%')) AS fatal,
         sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (PARTITION BY job_id ORDER BY attempt_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fail_no
  FROM c
),
term AS (SELECT job_id, min(attempt_id) FILTER (WHERE ok OR fatal OR fail_no >= 4) AS term_id FROM f GROUP BY job_id),
k AS (SELECT f.*, term.term_id FROM f JOIN term USING (job_id) WHERE term.term_id IS NULL OR f.attempt_id <= term.term_id),
state AS (
  SELECT job_id,
         CASE WHEN max(term_id) IS NULL THEN 'retry' WHEN bool_or(ok AND attempt_id = term_id) THEN 'done' ELSE 'dead' END AS state,
         count(*) AS n_attempts,
         count(*) FILTER (WHERE NOT ok) AS n_failures,
         CASE WHEN max(term_id) IS NULL THEN pow(2, count(*) FILTER (WHERE NOT ok)) * 3.0 END AS next_wait_s,
         arg_max_null(nullif(error, ''), attempt_id) FILTER (WHERE NOT ok) AS last_error,
         arg_max_null(error, attempt_id) FILTER (WHERE attempt_id = term_id) AS terminal_error,
         arg_max_null(ts, attempt_id) FILTER (WHERE attempt_id = term_id) AS terminal_ts
  FROM k GROUP BY job_id
)
"""

JOB_RETRY_STATE_SQL = "WITH " + _JOB_STATE_CTE + r"""
SELECT job_id, state, n_attempts, n_failures, next_wait_s, last_error FROM state
"""

RESUME_PENDING_JOBS_SQL = "WITH " + _JOB_STATE_CTE + r"""
SELECT j.uuid, j.type, j.data, coalesce(s.n_failures, 0) AS n_failures, coalesce(s.n_failures, 0) > 0 AS is_retry
FROM jobs j LEFT JOIN state s ON s.job_id = j.uuid
WHERE j.type = 'directory' AND (s.state IS NULL OR s.state = 'retry')
"""

UPSERT_DEAD_LETTERS_SQL = "WITH " + _JOB_STATE_CTE + r""",
fresh AS (
  SELECT s.job_id AS job_uuid, coalesce(s.terminal_error, '') AS error_message,
         CASE WHEN j.type = 'directory' THEN 'DirectoryJob' ELSE 'ProfileJob' END AS job_class,
         s.terminal_ts AS created_at, CAST(NULL AS VARCHAR) AS job, 1 AS is_new
  FROM state s LEFT JOIN jobs j ON j.uuid = s.job_id
  WHERE s.state = 'dead'
),
both_ AS (
  SELECT job_uuid, error_message, job_class, created_at, job, 0 AS is_new FROM failed_jobs
  UNION ALL SELECT * FROM fresh
)
SELECT job_uuid, error_message, job_class, created_at, job FROM (
  SELECT *, row_number() OVER (PARTITION BY job_uuid ORDER BY created_at DESC, is_new DESC, error_message DESC) AS rn
  FROM both_
) WHERE rn = 1
"""

PROGRESS_REPORT_SQL = "WITH " + _JOB_STATE_CTE + r""",
j AS (SELECT j.uuid, j.type, s.state FROM jobs j LEFT JOIN state s ON s.job_id = j.uuid),
per AS (
  SELECT type, count(*) AS jobs, count(*) FILTER (WHERE state = 'done') AS done,
         count(*) FILTER (WHERE state = 'dead') AS dead,
         count(*) FILTER (WHERE state IS NULL OR state = 'retry') AS pending
  FROM j GROUP BY type
),
types AS (SELECT * FROM (VALUES ('directory'), ('profile')) AS t(type))
SELECT type, coalesce(jobs, 0) AS jobs, coalesce(done, 0) AS done, coalesce(dead, 0) AS dead,
       coalesce(pending, 0) AS pending,
       coalesce(done * 100.0 / nullif(jobs, 0), 0.0) AS pct_done,
       coalesce(dead * 1.0 / nullif(done + dead, 0), 0.0) AS fail_rate
FROM types FULL JOIN per USING (type)
"""
