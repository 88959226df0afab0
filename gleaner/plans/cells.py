"""Runnable jobs that read table cells and links: cleaning, header analysis, row kinds and link checks.

Every job parses the usable page of each URL (status 200) once, builds the
positioned cell table, and applies column expressions or a few grouped
aggregates keyed by page and table. The cell-level cleaners are pure
projections, so they stay inside one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.functions import text as TX
from gleaner.functions.headers import DEFAULT_FIELDS, normalized_header
from gleaner.functions.urls import concat_url, is_internal, resolve_url, root_url, validate_url
from gleaner.operators import cells as C
from gleaner.operators.dom import TEXT, attr
from gleaner.plans.common import PageSet

CELL_KEY = ["url", "table_pos", "row_pos", "col_pos"]


def _page_set(spark: SparkSession, data_dir: str) -> PageSet:
    return PageSet.from_tables(spark, data_dir, html=False)


def _cells(ps: PageSet) -> DataFrame:
    """Cells with their page URL."""
    return ps.cells.join(ps.pages.select("page_id", "url"), "page_id")


def _with_url(ps: PageSet, df: DataFrame) -> DataFrame:
    return df.join(ps.pages.select("page_id", "url"), "page_id")


# ---------------------------------------------------------------------------
# Cell cleaners
# ---------------------------------------------------------------------------

def tidy_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's raw text without line breaks, tabs and contact labels, trimmed."""
    cells = _cells(_page_set(spark, data_dir))
    return cells.select(*CELL_KEY, TX.tidy(F.col("raw_text")).alias("value"))


def clean_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's cleaned value: leading email or phone, a URL's root, a script-free line, or the text."""
    cells = _cells(_page_set(spark, data_dir))
    return cells.select(*CELL_KEY, TX.clean_cell(F.col("raw_text")).alias("value"))


def find_emails_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses of each cell, read from its line and '|' tokens."""
    cells = _cells(_page_set(spark, data_dir))
    return cells.select(
        *CELL_KEY, TX.find_emails(F.col("raw_text")).alias("email"), TX.has_email(F.col("raw_text")).alias("has_email")
    )


def find_phones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phone number of each cell, read from its line and '|' tokens."""
    cells = _cells(_page_set(spark, data_dir))
    return cells.select(*CELL_KEY, TX.find_phones(F.col("raw_text")).alias("phone"))


def person_name_recognition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each cell's text is a person's name, learned from the labelled examples, next to the word rule's answer."""
    from gleaner.operators.person_names import fit_name_recognizer, recognize_names
    from gleaner.sources.tables import read_table

    model = fit_name_recognizer(read_table(spark, data_dir, "name_examples"))
    cells = _cells(_page_set(spark, data_dir)).select(*CELL_KEY, "text", TX.flag_name(F.col("text")).alias("by_rule"))
    return recognize_names(cells, model)


def labelled_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the form 'label: value' as (label, value)."""
    cells = _cells(_page_set(spark, data_dir))
    pos = F.locate(":", F.col("raw_text"))
    label = F.lower(TX.strip(F.substring(F.col("raw_text"), F.lit(1), pos - 1)))
    value = TX.strip(F.substr(F.col("raw_text"), pos + 1))
    return (
        cells.where(pos > 0)
        .select(*CELL_KEY, label.alias("label"), value.alias("value"))
        .where(F.col("label") != "")
    )


def flag_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each cell's text holds a role or sport word, under the table and the card vocabularies."""
    cells = _cells(_page_set(spark, data_dir))
    return cells.select(
        *CELL_KEY,
        "text",
        TX.flag_title(F.col("text")).alias("is_title"),
    )


def flag_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each cell's text looks like a person's name, with the flags that rule it out."""
    cells = _cells(_page_set(spark, data_dir))
    t = F.col("text")
    return cells.select(
        *CELL_KEY,
        "text",
        TX.flag_email(t).alias("is_email"),
        TX.flag_phone(t).alias("is_phone"),
        TX.flag_title(t).alias("is_title"),
        TX.flag_name(t).alias("is_name"),
    )


def split_name_title_job(spark: SparkSession, data_dir: str, sep: str = " - ", title_first: bool = False) -> DataFrame:
    """Cells holding 'name<sep>title' split at the first separator (swapped when the title comes first)."""
    cells = _cells(_page_set(spark, data_dir))
    candidates = cells.where(
        F.col("text").contains(" - ") | F.col("text").contains("---") | F.col("text").contains(":")
    ).where(F.col("text").contains(sep))
    name, title = TX.split_pair(F.col("text"), sep, swap=(title_first and sep == ":"))
    return candidates.select(*CELL_KEY, name.alias("name"), title.alias("title"))


# ---------------------------------------------------------------------------
# Links
# ---------------------------------------------------------------------------

def _anchor_hrefs(ps: PageSet) -> DataFrame:
    """Distinct (url, href) over the href attributes of a elements."""
    anchors = ps.nodes.where((F.col("tag") == "a") & attr("href").isNotNull()).select(
        "page_id", attr("href").alias("href")
    )
    return _with_url(ps, anchors.distinct()).select("url", "href").distinct()


def validate_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct link target, repaired and validated ('' when not a usable http(s) URL)."""
    hrefs = _anchor_hrefs(_page_set(spark, data_dir)).select("href").distinct()
    return hrefs.select("href", validate_url(F.col("href")).alias("value"))


def flag_internal_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page link marked internal (same site as the page) or external."""
    links = _anchor_hrefs(_page_set(spark, data_dir))
    return links.select("url", "href", is_internal(F.col("href"), F.col("url")).alias("internal"))


def resolve_links_job(spark: SparkSession, data_dir: str, mode: str = "join") -> DataFrame:
    """Cell links resolved against their page URL: standard resolution, plain concatenation or site root."""
    cells = _cells(_page_set(spark, data_dir))
    links = cells.where(F.col("href").isNotNull()).select("url", "href").distinct()
    fn = {"join": resolve_url, "concat": concat_url, "root": root_url}[mode]
    return links.select("url", "href", fn(F.col("url"), F.col("href")).alias("resolved"))


# ---------------------------------------------------------------------------
# Headers, row kinds and table choice
# ---------------------------------------------------------------------------

def locate_header_row_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's header row and how it was found ('thead' or 'words')."""
    ps = _page_set(spark, data_dir)
    return _with_url(ps, C.locate_header_row(ps.cells)).select("url", "table_pos", "row_pos", "source")


def map_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column positions of the name, title, mail, phone and twitter roles per table (-1 when absent)."""
    ps = _page_set(spark, data_dir)
    mapped = C.map_columns(ps.cells, C.locate_header_row(ps.cells))
    return _with_url(ps, mapped).select(
        "url", "table_pos", "name_col", "title_col", "mail_col", "phone_col", "twitter_col"
    )


def classify_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table row as empty, header, department or data, with the department text."""
    ps = _page_set(spark, data_dir)
    kinds = C.classify_rows(ps.cells)
    kinds = kinds.unionByName(C.rows_without_cells(ps.nodes, kinds))
    return _with_url(ps, kinds).select("url", "table_pos", "row_pos", "kind", "department")


def fill_down_departments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows with the department of the nearest department row above them."""
    ps = _page_set(spark, data_dir)
    filled = C.fill_down_departments(C.classify_rows(ps.cells))
    return _with_url(ps, filled).select("url", "table_pos", "row_pos", "department")


def first_productive_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables of each page read before earlier ones yielded more than one data row."""
    ps = _page_set(spark, data_dir)
    kept = C.first_productive_tables(C.table_positions(ps.nodes), C.classify_rows(ps.cells))
    return _with_url(ps, kept).select("url", "table_pos", "data_rows")


def _first_th_row_headers(cells: DataFrame) -> DataFrame:
    """The th cells of each table's first row that holds th."""
    th = cells.where(F.col("tag") == "th")
    first = th.groupBy("page_id", "table_pos").agg(F.min("row_pos").alias("row_pos"))
    return th.join(first, ["page_id", "table_pos", "row_pos"])


def disambiguate_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names per table made unique: the k-th repeat of a name gets '_k'."""
    ps = _page_set(spark, data_dir)
    hdr = _first_th_row_headers(ps.cells).select(
        "page_id",
        "table_pos",
        "col_pos",
        F.when(F.col("text") == "", F.lit("empty_column"))
        .otherwise(F.regexp_replace(F.lower(F.col("text")), r"(?U)\s+", "_"))
        .alias("name"),
    )
    return _with_url(ps, C.disambiguate_headers(hdr)).select("url", "table_pos", "col_pos", "name")


def normalized_headers(cells: DataFrame) -> DataFrame:
    """Field names or slugs of each table's first th row, made unique per table; the usual fields if all are blank."""
    said = F.max(F.regexp_like("text", F.lit(r"[\p{L}\p{N}]"))).over(Window.partitionBy("page_id", "table_pos"))
    usual = F.get(F.array(*map(F.lit, DEFAULT_FIELDS)), F.when(~said, F.col("col_pos")))
    named = _first_th_row_headers(cells).select(
        "page_id", "table_pos", F.col("row_pos").alias("hdr_row"), "col_pos", "text",
        F.coalesce(usual, normalized_header(F.col("text"), F.col("col_pos"))).alias("name"),
    )
    return C.disambiguate_headers(named)


def normalize_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header cell's text scored as name, email, phone or title, else slugged."""
    ps = _page_set(spark, data_dir)
    return _with_url(ps, normalized_headers(ps.cells)).select("url", "table_pos", "col_pos", "text", "name")


def cells_to_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows below each table's header row as staff records, pairing cells with normalized headers by position."""
    ps = _page_set(spark, data_dir)
    return _with_url(ps, C.cells_to_records(ps.cells, normalized_headers(ps.cells))).select(
        "url", "table_pos", "row_pos", "name", "title", "email", "phone", "profile_link_raw"
    )


def infer_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows with each staff field from its mapped column, or else from the first cell that looks like it."""
    ps = _page_set(spark, data_dir)
    return _with_url(ps, C.infer_fields(ps.cells)).select(
        "url", "table_pos", "row_pos", "name", "title", "email", "phone", "twitter"
    )


def nearest_heading_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table with the text of the last non-blank heading before it."""
    ps = _page_set(spark, data_dir)
    return _with_url(ps, C.nearest_heading(ps.nodes)).select("url", "table_pos", "heading")


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable page's text: every text node in document order, script and style included."""
    ps = _page_set(spark, data_dir)
    texts = ps.nodes.where(F.col("tag") == TEXT).groupBy("page_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("node_id", "text"))), lambda s: s["text"]), ""
        ).alias("text")
    )
    return ps.pages.select("page_id", "url").join(texts, "page_id", "left").select(
        "url", "page_id", F.coalesce("text", F.lit("")).alias("text")
    )


# Default selection of the select_nodes job: the rows of tables inside staff-directory sections.
DEFAULT_SELECTION = [
    {"tag": "section", "classes": ["staff-directory"]},
    {"tag": "table", "axis": "descendant"},
    {"tag": "tr", "axis": "descendant"},
]


def select_nodes_job(spark: SparkSession, data_dir: str, steps=None) -> DataFrame:
    """The nodes of every usable page matched by a chain of selection steps, with their text."""
    from gleaner.operators.dom import collapse_ws, inner_text
    from gleaner.operators.select import Step, select_nodes

    ps = _page_set(spark, data_dir)
    chain = [Step(**s) for s in (steps or DEFAULT_SELECTION)]
    matched = select_nodes(ps.nodes, chain)
    texts = inner_text(ps.nodes, matched.select("page_id", "node_id"))
    tags = ps.nodes.select("page_id", "node_id", "tag")
    return _with_url(ps, matched.join(tags, ["page_id", "node_id"]).join(texts, ["page_id", "node_id"])).select(
        "url", "page_id", "node_id", "scope_id", "tag", collapse_ws(F.col("text")).alias("text")
    )


def url_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids carried by the URLs of stored fetches and of page links: team, season, player, conference,
    member listing, team slug and staff profile ids."""
    from gleaner.functions.urls import resolve_url, url_keys
    from gleaner.sources.tables import read_table

    ps = _page_set(spark, data_dir)
    fetched = read_table(spark, data_dir, "snapshots").select("url").distinct()
    anchors = ps.nodes.where((F.col("tag") == "a") & attr("href").isNotNull()).select("page_id", attr("href").alias("href"))
    linked = _with_url(ps, anchors.distinct()).select(resolve_url(F.col("url"), F.col("href")).alias("url"))
    urls = fetched.unionByName(linked).distinct()
    return urls.select("url", *url_keys(F.col("url")))


def pivot_social_links_job(spark: SparkSession, data_dir: str, first_wins: bool = False) -> DataFrame:
    """Per page, its website, Facebook, Facebook group, X, Instagram and YouTube links
    (the last link of each kind in document order, or the first with ``first_wins``)."""
    from gleaner.functions.urls import resolve_url, social_kind
    from gleaner.operators.dom import inner_text

    ps = _page_set(spark, data_dir)
    anchors = ps.nodes.where((F.col("tag") == "a") & attr("href").isNotNull()).select(
        "page_id", "node_id", attr("href").alias("href"), attr("title").alias("title")
    )
    labels = inner_text(ps.nodes, anchors.select("page_id", "node_id"), within_tags=["a"])
    links = anchors.join(labels, ["page_id", "node_id"]).withColumn(
        "kind", social_kind(F.col("href"), F.concat_ws(" ", F.col("title"), F.col("text")))
    ).where(F.col("kind").isNotNull())
    links = _with_url(ps, links).withColumn("link", resolve_url(F.col("url"), F.col("href")))
    order = -F.col("node_id") if first_wins else F.col("node_id")
    kinds = ["website", "facebook", "facebook_group", "x", "instagram", "youtube"]
    return links.groupBy("url").agg(
        *[F.max_by(F.when(F.col("kind") == k, F.col("link")), F.when(F.col("kind") == k, order)).alias(k)
          for k in kinds]
    )


def parse_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street, city, state and ZIP of every address block of every usable page (its lines are the
    block's text pieces)."""
    from gleaner.functions.text import parse_location, strip

    ps = _page_set(spark, data_dir)
    blocks = ps.nodes.where(F.col("tag") == "address").select("page_id", F.col("node_id").alias("block_id"))
    pieces = ps.nodes.where(F.col("tag") == TEXT).select(
        "page_id", "node_id", strip(F.col("text")).alias("piece"), F.explode("ancestors").alias("block_id")
    ).where(F.col("piece") != "")
    lines = pieces.join(blocks, ["page_id", "block_id"]).groupBy("page_id", "block_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("node_id", "piece"))), lambda s: s["piece"]).alias("lines")
    )
    return _with_url(ps, lines).select("url", "block_id", F.array_join("lines", " | ").alias("text"),
                                       *parse_location(F.col("lines")))
