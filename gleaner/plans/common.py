"""Shared building blocks of the runnable jobs: reading inputs and materializing parsed pages.

A job is a function of ``(spark, data_dir)`` returning a DataFrame. Jobs
that read page structure parse the chosen pages once, write the ``nodes``
table to the shared checkpoint folder, and let every extractor read it, so
no page is parsed twice even though the plan references it many times.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators.cells import table_cells_full
from gleaner.operators.dom import shred_pages
from gleaner.session import cut_lineage, ensure_checkpoint_dir
from gleaner.sources.snapshots import usable_snapshot_keys
from gleaner.sources.tables import read_table


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    This cuts lineage (a lost executor never re-runs the upstream work) and
    lets several branches of a plan read one stored copy.
    """
    return cut_lineage(df, name)


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output table under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/out-{name}-{uuid.uuid4().hex}"


def parsed(pages: DataFrame, wanted: Callable | None = None) -> DataFrame:
    """The stored ``nodes`` table of the given pages ``(page_id, body)``, or of those that pass the test ``wanted``."""
    return materialize(shred_pages(pages, wanted), "nodes")


class PageSet:
    """Chosen pages with their nodes and cells, parsed once and shared by several extractors.

    ``pages`` holds the page keys (url, page_id, final_url, ...) without
    bodies; ``nodes`` is the stored parse of exactly those pages. With ``wanted``,
    a test of the parsed page, only the nodes of pages that pass are stored.
    """

    def __init__(self, snapshots: DataFrame, keys: DataFrame, wanted: Callable | None = None):
        pages = materialize(keys, "pages")
        bodies = snapshots.select("page_id", "body").join(pages.select("page_id"), "page_id", "left_semi")
        self.pages = pages
        self.nodes = parsed(bodies, wanted)
        self._cells = None
        self._layouts = None
        self._cells_by_layout = None
        self._known_only = True

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, ok_status=(200,), html: bool = True,
                    urls: DataFrame | None = None, url_filter=None, wanted: Callable | None = None) -> "PageSet":
        """The usable page of every URL (optionally only HTML bodies, only the given URLs, or only URLs
        passing ``url_filter``, a predicate on ``url`` that reaches the Parquet scan).

        Candidate fetches are narrowed to the given URLs first. The usable
        fetch of each URL is chosen from small columns; bodies are read by
        page id afterwards, so that only the chosen ones are moved, once.
        """
        snapshots = read_table(spark, data_dir, "snapshots")
        candidates = snapshots if url_filter is None else snapshots.where(url_filter)
        if urls is not None:
            candidates = candidates.join(urls.select("url").distinct(), "url", "left_semi")
        keys = usable_snapshot_keys(candidates, ok_status, with_html=html)
        if html:
            keys = keys.where("is_html").drop("is_html")
        return cls(snapshots if url_filter is None else snapshots.where(url_filter), keys, wanted)

    @classmethod
    def usable_html(cls, spark: SparkSession, data_dir: str, ok_status=(200,), wanted: Callable | None = None) -> "PageSet":
        return cls.from_tables(spark, data_dir, ok_status, html=True, wanted=wanted)

    @property
    def layouts(self) -> DataFrame:
        """``(url, page_id, layout)`` of every page, stored once."""
        if self._layouts is None:
            from gleaner.operators.layout import classify_layout

            self._layouts = materialize(classify_layout(self.pages, self.nodes), "layouts")
        return self._layouts

    def layout_pages(self, layout: str) -> DataFrame:
        """The pages of one layout."""
        return self.pages.join(self.layouts.where(F.col("layout") == layout).select("page_id"), "page_id", "left_semi")

    def read_unknown_layouts(self) -> None:
        """Have ``layout_cells`` hold the pages of layout 'unknown', too."""
        if self._known_only:
            self._known_only, self._cells_by_layout = False, None

    @property
    def cells_by_layout(self) -> DataFrame:
        """The cell table tagged with each page's layout, stored once and partitioned by layout,
        so an extractor reads only the files of its own layout."""
        if self._cells_by_layout is None:
            known = self.layouts.where((F.col("layout") != "unknown") | F.lit(not self._known_only)).select("page_id", "layout")
            if self._cells is not None:
                cells = self._cells
            else:
                # The extractors of a layout don't read the pages of unknown layout: their cells are only built on demand.
                nodes = self.nodes.join(known.select("page_id"), "page_id", "left_semi") if self._known_only else self.nodes
                cells = table_cells_full(nodes)
            tagged = cells.join(known, "page_id")
            spark = self.pages.sparkSession
            path = output_path(spark, "cells-by-layout")
            tagged.write.partitionBy("layout").parquet(path)
            self._cells_by_layout = spark.read.schema(tagged.schema).parquet(path)
        return self._cells_by_layout

    def layout_cells(self, layout: str) -> DataFrame:
        """The cells of the pages of one layout."""
        return self.cells_by_layout.where(F.col("layout") == layout).drop("layout")

    @property
    def cells(self) -> DataFrame:
        if self._cells is None:
            self._cells = materialize(table_cells_full(self.nodes), "cells")
        return self._cells
