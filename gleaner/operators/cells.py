"""HTML tables as positioned cells, and the row and header analyses built on them.

``table_cells`` is the hub of the staff extractors: one row per ``td`` or
``th`` with its table, row and column positions, the row's section and
class, its text and its first link. Positions come from window functions
partitioned by page (never by table alone, so one huge table stays one
page's work), and every join is keyed by ``page_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.operators.dom import (
    CELL_TAGS,
    attr,
    cell_content,
    collapse_ws,
    inner_text,
)


def table_positions(nodes: DataFrame) -> DataFrame:
    """Every table of a page, with or without rows: page_id, table_id, table_pos (document order)."""
    return nodes.where(F.col("tag") == "table").select(
        "page_id",
        F.col("node_id").alias("table_id"),
        (F.row_number().over(Window.partitionBy("page_id").orderBy("node_id")) - 1).cast("int").alias("table_pos"),
    )


def table_rows(nodes: DataFrame) -> DataFrame:
    """Every row of every table, with or without cells: page_id, table_id, row_id, row_class, row_pos."""
    rows = (
        nodes.where(F.col("tag") == "tr")
        .select(
            "page_id",
            F.col("node_id").alias("row_id"),
            F.col("in_table").alias("table_id"),
            F.coalesce(attr("class"), F.lit("")).alias("row_class"),
        )
        .where(F.col("table_id").isNotNull())
    )
    position = F.row_number().over(Window.partitionBy("page_id", "table_id").orderBy("row_id")) - 1
    return rows.withColumn("row_pos", position.cast("int"))


def table_cells_full(nodes: DataFrame) -> DataFrame:
    """Every cell of every table with positions, raw and collapsed text, and first link.

    Columns: page_id, table_id, table_pos, row_id, row_pos, cell_id, col_pos,
    tag, section, row_class, raw_text, text, href. A cell belongs to its
    nearest table; nested tables are numbered separately.
    """
    tables = table_positions(nodes)
    rows = table_rows(nodes).drop("table_id")

    # The row must stand within the cell's table, not around it.
    cells = nodes.where(F.col("tag").isin(*CELL_TAGS) & (F.col("in_row") > F.col("in_table"))).select(
        "page_id",
        F.col("node_id").alias("cell_id"),
        "tag",
        F.col("in_table").alias("table_id"),
        F.col("in_row").alias("row_id"),
        F.coalesce("in_section", F.lit("")).alias("section"),
    )
    cells = cells.select(
        "page_id",
        "cell_id",
        "tag",
        "table_id",
        "row_id",
        "section",
        (F.row_number().over(Window.partitionBy("page_id", "row_id").orderBy("cell_id")) - 1)
        .cast("int")
        .alias("col_pos"),
    )

    content = cell_content(nodes).withColumnRenamed("text", "raw_text")
    out = (
        cells.join(rows, ["page_id", "row_id"])
        .join(tables, ["page_id", "table_id"])
        .join(content, ["page_id", "cell_id"], "left")
    )
    return out.select(
        "page_id",
        "table_id",
        "table_pos",
        "row_id",
        "row_pos",
        "cell_id",
        "col_pos",
        "tag",
        "section",
        "row_class",
        F.coalesce("raw_text", F.lit("")).alias("raw_text"),
        collapse_ws(F.coalesce("raw_text", F.lit(""))).alias("text"),
        "href",
    )


def table_cells(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """The public cell table: url, page_id, positions, tag, section, row class, text and href."""
    full = table_cells_full(nodes)
    return full.join(pages.select("page_id", "url"), "page_id").select(
        "url", "page_id", "table_pos", "row_pos", "col_pos", "tag", "section", "row_class", "text", "href"
    )


# ---------------------------------------------------------------------------
# Header rows and column roles
# ---------------------------------------------------------------------------

# Words whose presence in a row's text marks it as a header row (three are needed).
HEADER_ROW_WORDS = ["name", "title", "position", "mail", "phone", "twitter", "social", "department"]


def locate_header_row(cells: DataFrame) -> DataFrame:
    """Each table's header row: the first thead row of th cells, else the first row naming three staff fields.

    ``cells`` is ``table_cells_full``. Output: page_id, table_pos, row_pos, source.
    """
    per_row = cells.groupBy("page_id", "table_pos", "row_pos").agg(
        F.max((F.col("section") == "thead") & (F.col("tag") == "th")).alias("thead_th"),
        F.lower(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("col_pos", "text"))),
                                         lambda s: s["text"]), " ")).alias("row_text"),
    )
    hits = sum(F.when(F.col("row_text").contains(w), 1).otherwise(0) for w in HEADER_ROW_WORDS)
    per_row = per_row.withColumn("words_hit", hits >= 3)
    per_table = per_row.groupBy("page_id", "table_pos").agg(
        F.min(F.when(F.col("thead_th"), F.col("row_pos"))).alias("thead_row"),
        F.min(F.when(F.col("words_hit"), F.col("row_pos"))).alias("words_row"),
    )
    return per_table.where(F.col("thead_row").isNotNull() | F.col("words_row").isNotNull()).select(
        "page_id",
        "table_pos",
        F.coalesce("thead_row", "words_row").alias("row_pos"),
        F.when(F.col("thead_row").isNotNull(), F.lit("thead")).otherwise(F.lit("words")).alias("source"),
    )


# Roles a header row maps to columns, with the header words that name each role.
ROLE_WORDS = {
    "name": ["name"],
    "title": ["title", "position"],
    "mail": ["mail"],
    "phone": ["phone"],
    "twitter": ["twitter", "social"],
}


def map_columns(cells: DataFrame, header_rows: DataFrame) -> DataFrame:
    """Role → column position from each table's header row; the last matching column wins, else -1."""
    header_cells = cells.join(header_rows.select("page_id", "table_pos", "row_pos"),
                              ["page_id", "table_pos", "row_pos"])
    low = F.lower(F.col("text"))
    aggs = []
    for role, words in ROLE_WORDS.items():
        match = None
        for w in words:
            m = low.contains(w)
            match = m if match is None else (match | m)
        aggs.append(F.coalesce(F.max(F.when(match, F.col("col_pos"))), F.lit(-1)).cast("int").alias(f"{role}_col"))
    return header_cells.groupBy("page_id", "table_pos").agg(*aggs)


# ---------------------------------------------------------------------------
# Row kinds and department carry-down
# ---------------------------------------------------------------------------

# Cell texts that, three or more in a row, mark a repeated header row.
HEADER_CELL_WORDS = ["Name", "Title", "Position", "Email", "Phone", "Department", "Twitter"]


def classify_rows(cells: DataFrame) -> DataFrame:
    """Kind of each table row: empty, header, department or data, with the department text.

    A department row has exactly one non-empty cell; its department is the
    first '|'-separated piece of that text, trimmed.
    """
    per_row = cells.groupBy("page_id", "table_pos", "row_pos").agg(
        F.count_if(F.col("text") != "").alias("non_empty"),
        F.count_if(F.col("text").isin(HEADER_CELL_WORDS)).alias("header_words"),
        F.max(F.when(F.col("text") != "", F.col("text"))).alias("only_text"),
    )
    kind = (
        F.when(F.col("non_empty") == 0, F.lit("empty"))
        .when(F.col("header_words") >= 3, F.lit("header"))
        .when(F.col("non_empty") == 1, F.lit("department"))
        .otherwise(F.lit("data"))
    )
    first_piece = F.regexp_replace(F.split_part(F.col("only_text"), F.lit("|"), F.lit(1)), r"^ +| +$", "")
    return per_row.select(
        "page_id",
        "table_pos",
        "row_pos",
        kind.alias("kind"),
        F.when(kind == "department", first_piece).otherwise(F.lit("")).alias("department"),
    )


def rows_without_cells(nodes: DataFrame, classified: DataFrame) -> DataFrame:
    """The table rows that ``classify_rows`` can't know from cells, since they have none: all are empty."""
    rows = table_rows(nodes).join(table_positions(nodes), ["page_id", "table_id"])
    bare = rows.join(classified, ["page_id", "table_pos", "row_pos"], "left_anti")
    return bare.select("page_id", "table_pos", "row_pos", F.lit("empty").alias("kind"), F.lit("").alias("department"))


def fill_down(df: DataFrame, value: Column, partition_by, order_by, out: str) -> DataFrame:
    """Carry the latest non-null ``value`` forward over ``order_by`` within ``partition_by``."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.last(value, ignorenulls=True).over(w))


def fill_down_departments(rows: DataFrame) -> DataFrame:
    """Data rows with the department of the nearest earlier department row of the same table."""
    marker = F.when(F.col("kind") == "department", F.col("department"))
    filled = fill_down(rows, marker, ["page_id", "table_pos"], ["row_pos"], "carried")
    return filled.where(F.col("kind") == "data").select(
        "page_id", "table_pos", "row_pos", F.coalesce("carried", F.lit("")).alias("department")
    )


def first_productive_tables(tables: DataFrame, rows: DataFrame) -> DataFrame:
    """Tables read in order until earlier tables gave more than one data row.

    A table is kept while the summed data-row count of the tables before it
    is at most one: a running sum over the page's tables. ``tables`` is
    ``table_positions``, so tables without rows count too.
    """
    yields = rows.groupBy("page_id", "table_pos").agg(F.count_if(F.col("kind") == "data").alias("data_rows"))
    per_table = tables.join(yields, ["page_id", "table_pos"], "left").fillna(0, ["data_rows"])
    w = Window.partitionBy("page_id").orderBy("table_pos").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("data_rows").over(w), F.lit(0))
    return per_table.withColumn("before", before).where(F.col("before") <= 1).select(
        "page_id", "table_pos", F.col("data_rows").cast("long").alias("data_rows")
    )


def disambiguate_headers(header_cells: DataFrame, name_col: str = "name") -> DataFrame:
    """Repeated names within a table become name, name_1, name_2 in column order."""
    w = Window.partitionBy("page_id", "table_pos", name_col).orderBy("col_pos")
    k = F.row_number().over(w) - 1
    return header_cells.withColumn(
        name_col, F.when(k == 0, F.col(name_col)).otherwise(F.concat(F.col(name_col), F.lit("_"), k.cast("string")))
    )


# ---------------------------------------------------------------------------
# Records from header-paired cells, and content-based field inference
# ---------------------------------------------------------------------------

RECORD_FIELDS = ["name", "title", "email", "phone"]


def cells_to_records(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows below each table's header row paired with the header names by position.

    ``headers(page_id, table_pos, hdr_row, col_pos, name)``. Pairs are cut to
    the shorter of header and row; rows with no pair are dropped, and so are
    rows of ``th`` cells only, which repeat the header. Each staff field takes the value under the header named
    exactly after it ('' when absent); ``profile_link_raw`` is the name
    cell's link as written.
    """
    from gleaner.functions.text import staff_value

    data = cells.join(headers.select("page_id", "table_pos", "hdr_row").distinct(), ["page_id", "table_pos"]).where(
        F.col("row_pos") > F.col("hdr_row")
    )
    names = headers.select("page_id", "table_pos", "col_pos", "name")
    pairs = data.join(names, ["page_id", "table_pos", "col_pos"], "left")
    pairs = pairs.withColumn("value", staff_value(F.col("raw_text")))
    aggs = [
        F.coalesce(F.min_by("value", F.when(F.col("name") == f, F.col("col_pos"))), F.lit("")).alias(f)
        for f in RECORD_FIELDS
    ]
    aggs.append(F.min_by("href", F.when(F.col("name") == "name", F.col("col_pos"))).alias("profile_link_raw"))
    per_row = pairs.groupBy("page_id", "table_pos", "row_pos").agg(
        *aggs, F.bool_or(F.col("tag") == "td").alias("has_td"), F.count("name").alias("paired")
    )
    return per_row.where(F.col("has_td") & (F.col("paired") > 0)).drop("has_td", "paired")


def infer_fields(cells: DataFrame) -> DataFrame:
    """Data rows below each table's header row, each role from its mapped column or inferred from content.

    A role whose column is unmapped or beyond the row's last cell takes the
    first cell that looks like it: an email address, a phone number (5+
    digits), a title (role or sport word) or a name. Twitter has no
    fallback. In a table without a header row every row counts and every role
    is inferred.
    """
    from gleaner.functions.text import flag_email, flag_name, flag_phone, flag_title, staff_value

    header = locate_header_row(cells).select("page_id", "table_pos", F.col("row_pos").alias("hdr_row"))
    roles = map_columns(cells, locate_header_row(cells))
    kinds = classify_rows(cells).where(F.col("kind") == "data").select("page_id", "table_pos", "row_pos")
    data = (
        cells.join(header, ["page_id", "table_pos"], "left")
        .where(F.col("hdr_row").isNull() | (F.col("row_pos") > F.col("hdr_row")))
        .join(kinds, ["page_id", "table_pos", "row_pos"], "left_semi")
        .join(roles, ["page_id", "table_pos"], "left")
        .fillna(-1, [f"{role}_col" for role in ROLE_WORDS])
        .withColumn("value", staff_value(F.col("raw_text")))
    )
    looks = {
        "name": flag_name(F.col("text")),
        "title": flag_title(F.col("text")),
        "mail": flag_email(F.col("text")),
        "phone": flag_phone(F.col("text")),
    }
    aggs = [F.max("col_pos").alias("last_col")]
    for role in ["name", "title", "mail", "phone", "twitter"]:
        aggs.append(F.first(f"{role}_col").alias(f"{role}_col"))
        aggs.append(F.max(F.when(F.col("col_pos") == F.col(f"{role}_col"), F.col("value"))).alias(f"{role}_mapped"))
        if role in looks:
            aggs.append(F.min_by("value", F.when(looks[role], F.col("col_pos"))).alias(f"{role}_found"))
    per_row = data.groupBy("page_id", "table_pos", "row_pos").agg(*aggs)

    def pick(role: str, out: str):
        mapped_ok = (F.col(f"{role}_col") >= 0) & (F.col(f"{role}_col") <= F.col("last_col"))
        fallback = F.col(f"{role}_found") if role in looks else F.lit(None).cast("string")
        return F.coalesce(F.when(mapped_ok, F.col(f"{role}_mapped")).otherwise(fallback), F.lit("")).alias(out)

    return per_row.select(
        "page_id", "table_pos", "row_pos",
        pick("name", "name"), pick("title", "title"), pick("mail", "email"), pick("phone", "phone"),
        pick("twitter", "twitter"),
    )


# ---------------------------------------------------------------------------
# Headings before tables
# ---------------------------------------------------------------------------

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6", "center")


def nearest_heading(nodes: DataFrame) -> DataFrame:
    """Each table (table_pos in document order) with the last non-blank heading that starts before it.

    Tables and headings of a page are merged in document order and the last
    heading is carried forward with one window per page, an as-of join
    without any pairing of tables with headings.
    """
    heads = nodes.where(F.col("tag").isin(*HEADING_TAGS)).select("page_id", "node_id")
    texts = inner_text(nodes, heads, within_tags=HEADING_TAGS).select(
        "page_id", "node_id", collapse_ws(F.col("text")).alias("heading")
    ).where(F.col("heading") != "")
    tables = nodes.where(F.col("tag") == "table").select(
        "page_id", "node_id", F.lit(None).cast("string").alias("heading"), F.lit(True).alias("is_table")
    )
    merged = texts.withColumn("is_table", F.lit(False)).unionByName(tables)
    w = Window.partitionBy("page_id").orderBy("node_id").rowsBetween(Window.unboundedPreceding, 0)
    carried = merged.withColumn("carried", F.last("heading", ignorenulls=True).over(w)).where(F.col("is_table"))
    pos = F.row_number().over(Window.partitionBy("page_id").orderBy("node_id")) - 1
    return carried.select(
        "page_id", pos.cast("int").alias("table_pos"), F.coalesce("carried", F.lit("")).alias("heading")
    )
