"""Staff from the two older table styles declared on the seed sheet.

* Headed tables (type B): every table is preceded by a heading that names
  its department; the first row names the columns. In combined mode the cell
  right of the name column holds "name - title".
* Inline departments (type A): tables whose department is a row with one
  non-empty cell; fields are found by what the cells look like, since the
  header row (when there is one) does not follow the cells.

Both work on ``table_cells_full`` rows: per-table header analysis is a
grouped aggregate, per-row fields a second one, and departments come from a
window over the rows of each table or from the as-of heading of each table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.text import flag_email, flag_name, flag_phone, flag_title, staff_value, strip
from gleaner.functions.urls import resolve_url
from gleaner.operators import cells as C
from gleaner.operators.dom import attr

def _content_tables(cells: DataFrame, nodes: DataFrame) -> DataFrame:
    """Cells of tables that are not marked ``role="presentation"``."""
    layout_tables = nodes.where((F.col("tag") == "table") & (F.coalesce(attr("role"), F.lit("")) == "presentation"))
    return cells.join(layout_tables.select("page_id", F.col("node_id").alias("table_id")), ["page_id", "table_id"],
                      "left_anti")


def _numbered(records: DataFrame, pages: DataFrame) -> DataFrame:
    seq = F.row_number().over(Window.partitionBy("page_id").orderBy("table_pos", "row_pos")) - 1
    return records.join(pages.select("page_id", "url"), "page_id").withColumn("row_seq", seq.cast("int"))


def extract_headed_tables(pages: DataFrame, nodes: DataFrame, cells: DataFrame, combined: DataFrame,
                          find_names: bool = False) -> DataFrame:
    """Type B staff rows.

    ``combined(page_id, combined boolean)`` says per page whether the name
    column's right neighbour holds "name - title". Columns are mapped from
    each table's first row; every later row whose name cell is non-empty is a
    person (repeated header rows included); the department is the nearest
    non-blank heading before the table. With ``find_names``, the leftmost
    column without a role holds names where no header says 'name'.
    """
    cells = _content_tables(cells, nodes)
    header_rows = cells.where(F.col("row_pos") == 0).select("page_id", "table_pos", "row_pos").distinct()
    roles = C.map_columns(cells, header_rows)
    if find_names:
        others = F.array("title_col", "mail_col", "phone_col", "twitter_col")
        leftmost = F.array_min(F.array_except(F.sequence(F.lit(0), F.lit(4)), others))
        roles = roles.withColumn("name_col", F.when(F.col("name_col") < 0, leftmost).otherwise(F.col("name_col")))
    heading = C.nearest_heading(nodes)
    body = cells.where(F.col("row_pos") > 0).join(roles, ["page_id", "table_pos"]).join(
        combined, "page_id", "left"
    )

    def at(col, value="text"):
        return F.max(F.when(F.col("col_pos") == col, F.col(value)))

    per_row = body.groupBy("page_id", "table_pos", "row_pos").agg(
        F.first("combined", ignorenulls=True).alias("combined"),
        at(F.col("name_col")).alias("name_text"),
        at(F.col("name_col"), "href").alias("name_href"),
        at(F.col("name_col") + 1).alias("pair_text"),
        at(F.col("title_col")).alias("title_text"),
        at(F.col("mail_col")).alias("email"),
        at(F.col("phone_col")).alias("phone"),
    ).where(F.coalesce(F.col("name_text"), F.lit("")) != "")
    cut = F.locate(" - ", F.coalesce(F.col("pair_text"), F.lit("")))
    pair = F.coalesce(F.col("pair_text"), F.lit(""))
    split_name = F.when(cut > 0, strip(F.substring(pair, F.lit(1), cut - 1))).otherwise(strip(pair))
    split_title = F.when(cut > 0, strip(F.substr(pair, cut + 3))).otherwise(F.lit(""))
    is_combined = F.coalesce(F.col("combined"), F.lit(False))
    records = per_row.select(
        "page_id", "table_pos", "row_pos",
        F.when(is_combined, split_name).otherwise(F.col("name_text")).alias("name"),
        F.coalesce(F.when(is_combined, split_title).otherwise(F.col("title_text")), F.lit("")).alias("title"),
        F.coalesce("email", F.lit("")).alias("email"),
        F.coalesce("phone", F.lit("")).alias("phone"),
        "name_href",
    ).join(heading, ["page_id", "table_pos"], "left")
    numbered = _numbered(records, pages)
    return numbered.select(
        "url", "row_seq", F.coalesce("heading", F.lit("")).alias("department"), "name", "title", "email", "phone",
        F.when(F.col("name_href").isNotNull(), resolve_url(F.col("url"), F.col("name_href"))).alias("profile_link"),
    )


def extract_inline_departments(pages: DataFrame, nodes: DataFrame, cells: DataFrame) -> DataFrame:
    """Type A staff rows.

    Rows are classified (``classify_rows``); each data row below the table's
    header row (``locate_header_row``, when there is one) takes the
    department of the nearest department row above it; rows before the first
    department, empty rows and repeated header rows are dropped. Header text
    on these pages does not follow the cells, so each field is the first cell
    that looks like it: an email address, a phone number, a title, a name
    (the profile link is the name cell's link). Tables are read in order
    until earlier tables gave more than one person.
    """
    cells = _content_tables(cells, nodes)
    header = C.locate_header_row(cells).select("page_id", "table_pos", F.col("row_pos").alias("hdr_row"))
    kinds = C.classify_rows(cells)
    marker = F.when(F.col("kind") == "department", F.col("department"))
    filled = C.fill_down(kinds, marker, ["page_id", "table_pos"], ["row_pos"], "carried")
    people_rows = (
        filled.where((F.col("kind") == "data") & (F.coalesce(F.col("carried"), F.lit("")) != ""))
        .join(header, ["page_id", "table_pos"], "left")
        .where(F.col("row_pos") > F.coalesce(F.col("hdr_row"), F.lit(-1)))
        .select("page_id", "table_pos", "row_pos", F.col("carried").alias("department"))
    )
    data = cells.join(people_rows, ["page_id", "table_pos", "row_pos"]).withColumn(
        "value", staff_value(F.col("raw_text"))
    )
    looks = {
        "name": flag_name(F.col("text")),
        "title": flag_title(F.col("text")),
        "email": flag_email(F.col("text")),
        "phone": flag_phone(F.col("text")),
    }
    aggs = [F.first("department").alias("department")]
    for role, test in looks.items():
        aggs.append(F.min_by(F.struct("value", "href"), F.when(test, F.col("col_pos"))).alias(role))
    per_row = data.groupBy("page_id", "table_pos", "row_pos").agg(*aggs)
    records = per_row.select(
        "page_id", "table_pos", "row_pos", "department",
        *[F.coalesce(F.col(role)["value"], F.lit("")).alias(role) for role in looks],
        F.col("name")["href"].alias("name_href"),
    )
    per_table = records.groupBy("page_id", "table_pos").agg(F.count("*").alias("n"))
    w = Window.partitionBy("page_id").orderBy("table_pos").rowsBetween(Window.unboundedPreceding, -1)
    kept = per_table.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0))).where(F.col("before") <= 1)
    records = records.join(kept.select("page_id", "table_pos"), ["page_id", "table_pos"], "left_semi")
    numbered = _numbered(records, pages)
    return numbered.select(
        "url", "row_seq", "department", "name", "title", "email", "phone",
        F.when(F.col("name_href").isNotNull(), resolve_url(F.col("url"), F.col("name_href"))).alias("profile_link"),
    )
