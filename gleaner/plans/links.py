"""Runnable jobs over the links of stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators import links as K
from gleaner.operators.ledger import load_seeds
from gleaner.plans.common import PageSet, materialize
from gleaner.sources.tables import read_table


def discover_profile_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile pages to fetch next: resolved links of table cells, with whether each was fetched."""
    ps = PageSet.from_tables(spark, data_dir, html=False)
    return K.profile_links(ps.pages, ps.cells, read_table(spark, data_dir, "snapshots"))


def reachable_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages reachable from each seed page through same-site links, with their link depth."""
    ps = PageSet.from_tables(spark, data_dir, html=False)
    edges = materialize(K.link_edges(ps.pages, ps.nodes), "edges")
    seeds = load_seeds(read_table(spark, data_dir, "seeds"))
    return K.reachable_pages(seeds, ps.pages, edges, materialize)
