"""Detecting and validating the layout of staff-directory pages.

Both operators are one hash aggregate per page over the element rows of the
``nodes`` table: counts of the markers that identify each layout. No page is
ever collected; the layout becomes a column that routes pages to extractors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.operators.dom import TEXT, attr, class_is, has_class, is_heading

LAYOUTS = ("toggle", "category", "sections", "roster", "unknown")


def layout_markers(nodes: DataFrame) -> DataFrame:
    """Per page: the marker counts that both classification and validation read."""
    els = nodes.where(F.col("tag") != TEXT)
    sd_section = (F.col("tag") == "section") & class_is("staff-directory")
    parent_tag = F.try_element_at(F.col("path"), F.lit(-1))
    heading_in_section = is_heading() & (parent_tag == "section")
    return els.groupBy("page_id").agg(
        F.count_if(F.coalesce(attr("id").contains("_viewType_table"), F.lit(False))).alias("n_toggle_ids"),
        F.count_if(has_class("sidearm-table")).alias("n_sidearm_tables"),
        F.count_if(sd_section).alias("n_sd_sections"),
        F.count_if((F.col("tag") == "table") & class_is("roster")).alias("n_roster_tables"),
        F.count_if(F.col("tag") == "table").alias("n_tables"),
        F.count_if((F.col("tag") == "tr") & has_class("s-table-header__row--heading")).alias("n_heading_rows"),
        F.count_if((F.col("tag") == "tr") & has_class("sidearm-staff-category")).alias("n_category_rows"),
        F.collect_set(F.when(sd_section, F.col("node_id"))).alias("sd_section_ids"),
        F.collect_set(F.when(heading_in_section, F.col("parent_id"))).alias("heading_parent_ids"),
    )


def _layout_expr():
    return (
        F.when(F.col("n_toggle_ids") > 0, F.lit("toggle"))
        .when(F.col("n_sidearm_tables") == 1, F.lit("category"))
        .when(F.col("n_sd_sections") > 0, F.lit("sections"))
        .when(F.col("n_roster_tables") == 1, F.lit("roster"))
        .otherwise(F.lit("unknown"))
    )


def classify_layout(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Layout per page: toggle, category, sections, roster or unknown; the first rule that holds wins."""
    markers = layout_markers(nodes)
    joined = pages.select("url", "page_id").join(markers, "page_id", "left").fillna(
        0, subset=["n_toggle_ids", "n_sidearm_tables", "n_sd_sections", "n_roster_tables"]
    )
    return joined.select("url", "page_id", _layout_expr().alias("layout"))


def validate_layout(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Layout per page with the reason its markup fails that layout's requirements (null when valid)."""
    markers = layout_markers(nodes)
    counts = ["n_toggle_ids", "n_sidearm_tables", "n_sd_sections", "n_roster_tables", "n_tables",
              "n_heading_rows", "n_category_rows"]
    m = pages.select("url", "page_id").join(markers, "page_id", "left").fillna(0, subset=counts)
    layout = _layout_expr()
    n_tables = F.col("n_tables")
    heading_ok = F.coalesce(F.arrays_overlap(F.col("sd_section_ids"), F.col("heading_parent_ids")), F.lit(False))
    error = (
        F.when(layout == "toggle",
               F.when(n_tables < 2, F.lit("toggle: fewer than 2 tables"))
               .when(F.col("n_heading_rows") < n_tables, F.lit("toggle: fewer heading rows than tables")))
        .when(layout == "category",
              F.when(F.col("n_sidearm_tables") != 1, F.lit("category: not exactly one sidearm-table"))
              .when(F.col("n_category_rows") < 1, F.lit("category: no sidearm-staff-category row")))
        .when(layout == "sections",
              F.when(n_tables < 2, F.lit("sections: fewer than 2 tables"))
              .when(~heading_ok, F.lit("sections: no heading directly in a staff-directory section")))
        .when(layout == "roster",
              F.when(F.col("n_roster_tables") != 1, F.lit("roster: not exactly one roster table")))
        .otherwise(F.lit("unknown layout"))
    )
    return m.select("url", layout.alias("layout"), error.isNull().alias("valid"), error.alias("error"))
