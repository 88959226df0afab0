"""Runnable jobs over the stored tables ``documents``, ``labels`` and ``embeddings`` of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gleaner.llm import bpe, divergence, jaccard, language, mixing, neighbours, secret_spans, shards, templates, topk, toxicity

VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def drop_recurring_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return templates.drop_recurring_lines(_table(spark, data_dir, "documents"))


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bpe.token_digests(_table(spark, data_dir, "documents"), vocabulary_path())


def top_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.search_every_twentieth(_table(spark, data_dir, "embeddings"))


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return language.predict_held_out(_table(spark, data_dir, "documents"))


def mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixing.mixture_by_document(_table(spark, data_dir, "documents"))


def score_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return toxicity.score_held_out(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def link_near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jaccard.link_near_duplicates(_table(spark, data_dir, "documents"), width=4, percent=85)


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shards.shard_documents(_table(spark, data_dir, "documents"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours.search_every_fiftieth(_table(spark, data_dir, "embeddings"))


def audit_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return divergence.audit_sources(_table(spark, data_dir, "documents"))


def find_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return secret_spans.secret_digests(_table(spark, data_dir, "documents"))
