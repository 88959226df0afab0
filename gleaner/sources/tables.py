"""Reading the collection's stored tables.

Every reader takes the folder that holds the tables as an argument and reads
Parquet with an explicit schema, so column pruning and filters reach the scan
and a drifted file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEEDS_SCHEMA = T.StructType([
    T.StructField("school_id", T.LongType()),
    T.StructField("school_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("is_enabled", T.IntegerType()),
    T.StructField("table_type", T.StringType()),
])

SNAPSHOTS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("renderer", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

JOBS_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("retry_count", T.IntegerType()),
    T.StructField("retry_delay", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

ATTEMPTS_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("attempt_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("error", T.StringType()),
])

FAILED_JOBS_SCHEMA = T.StructType([
    T.StructField("job_uuid", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("job_class", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

RESPONSES_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SCHEMAS = {
    "seeds": SEEDS_SCHEMA,
    "snapshots": SNAPSHOTS_SCHEMA,
    "jobs": JOBS_SCHEMA,
    "attempts": ATTEMPTS_SCHEMA,
    "failed_jobs": FAILED_JOBS_SCHEMA,
    "responses": RESPONSES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name, with its fixed schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_seed_file(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a seed sheet delivered as CSV (with a header) or Parquet, with the fixed seed schema."""
    if fmt == "csv":
        return spark.read.schema(SEEDS_SCHEMA).option("header", "true").csv(path)
    return spark.read.schema(SEEDS_SCHEMA).parquet(path)
