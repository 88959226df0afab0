"""Junior-college association tables: member pages to a 22-column member table and its sport rows.

A member page is read by position: the n-th match of a few selection
chains (``select_nodes``), and from each match its text, its first span's
text or its first link. The n-th match is a window row number per page; the
fields are one grouped aggregate per page. Sport lists are unpivoted and
exploded into one row per gender, sport and division.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.text import strip
from gleaner.functions.urls import resolve_url, validate_url
from gleaner.operators.dom import class_tokens, inner_text
from gleaner.operators.select import Step, select_nodes
from gleaner.session import cut_lineage

MEMBER_COLUMNS = [
    "member_val", "member", "member_url", "team_avatar", "address", "city", "state", "member_since",
    "institut_url", "athletics_url", "conf", "national_championships", "mascot", "women_mascot", "member_colors",
    "division1_sport", "division2_sport", "division3_sport", "non_divisional", "institut_facebook", "institut_x",
    "institut_instagram",
]
# The four sport lists of a member and the division each stands for.
SPORT_LISTS = [("division1_sport", "division1"), ("division2_sport", "division2"),
               ("division3_sport", "division3"), ("non_divisional", "non_divisional")]

# Selection chains of a member page (classes as on the member directory's pages).
FIRST_INFO = [Step(classes=["row"]), Step(classes=["col-12"]), Step(classes=["row"]), Step(classes=["col-8"])]
SECOND_INFO = [Step(classes=["row"]), Step(classes=["col-12"]), Step(classes=["row"]), Step(classes=["col-md-8"])]
DIVISION_SPANS = [Step(classes=["row"]), Step(classes=["col-12"]), Step(tag="span", axis="child")]
AVATAR = [Step(classes=["row"]), Step(classes=["col-md-2"]), Step(tag="img")]
ADDRESS_BLOCKS = [Step(classes=["social-container"]), Step(classes=["mb-4"]), Step(tag="div")]
MEMBER_LINKS = [Step(classes=["directory-container"]), Step(tag="h5"), Step(tag="a")]


def _numbered(nodes: DataFrame, steps) -> DataFrame:
    """Matches of a chain with ``k``, their 0-based position in document order per page."""
    matched = select_nodes(nodes, steps).select("page_id", "node_id")
    return matched.withColumn("k", F.row_number().over(Window.partitionBy("page_id").orderBy("node_id")) - 1)


def _text_of(nodes: DataFrame, targets: DataFrame) -> DataFrame:
    return inner_text(nodes, targets.select("page_id", "node_id")).select("page_id", "node_id", "text")


def _first_below(nodes: DataFrame, tag: str, targets: DataFrame) -> DataFrame:
    """``(page_id, node_id, child_id, attrs)``: the first ``tag`` element below each target."""
    found = nodes.where(F.col("tag") == tag).select(
        F.col("page_id"), F.col("node_id").alias("child_id"), "attrs", F.explode("ancestors").alias("node_id")
    ).join(targets.select("page_id", "node_id"), ["page_id", "node_id"])
    best = found.groupBy("page_id", "node_id").agg(F.min_by(F.struct("child_id", "attrs"), "child_id").alias("f"))
    return best.select("page_id", "node_id", F.col("f.child_id").alias("child_id"), F.col("f.attrs").alias("attrs"))


def _span_text(nodes: DataFrame, targets: DataFrame) -> DataFrame:
    spans = _first_below(nodes, "span", targets)
    texts = _text_of(nodes, spans.select("page_id", F.col("child_id").alias("node_id")))
    return spans.join(texts.withColumnRenamed("node_id", "child_id"), ["page_id", "child_id"]).select(
        "page_id", "node_id", "text")


def _pick(value: str, k: int) -> Column:
    return F.max(F.when(F.col("k") == k, F.col(value)))


def member_links(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(url)``: member page URLs linked from directory listings (``h5`` links), resolved."""
    links = select_nodes(nodes, MEMBER_LINKS).join(
        nodes.select("page_id", "node_id", F.col("attrs")["href"].alias("href")), ["page_id", "node_id"]
    ).join(pages.select("page_id", F.col("url").alias("list_url")), "page_id")
    return links.select(resolve_url(F.col("list_url"), F.col("href")).alias("url")).where(F.col("url").isNotNull()) \
        .distinct()


def member_pages(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Member pages: stored pages linked from the directory listing (``h5`` links), by resolved URL."""
    return pages.join(member_links(pages, nodes), "url", "left_semi")


def njcaa_members(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """One 22-column row per member page. The mascot text is split once at '&': the part before is the
    mascot, the part after the women's mascot. City and state come from the last address block."""
    own = cut_lineage(nodes.join(pages.select("page_id"), "page_id", "left_semi"), "member-nodes")
    first = _numbered(own, FIRST_INFO)
    second = _numbered(own, SECOND_INFO)
    spans = _numbered(own, DIVISION_SPANS)
    blocks = _numbered(own, ADDRESS_BLOCKS)

    first_vals = first.join(_span_text(own, first).withColumnRenamed("text", "span"), ["page_id", "node_id"], "left") \
        .join(_first_below(own, "a", first).select("page_id", "node_id", F.col("attrs")["href"].alias("href")),
              ["page_id", "node_id"], "left") \
        .groupBy("page_id").agg(_pick("href", 0).alias("institut_url"), _pick("span", 1).alias("member_since"))
    second_vals = second.join(_span_text(own, second).withColumnRenamed("text", "span"), ["page_id", "node_id"], "left") \
        .join(_first_below(own, "a", second).select("page_id", "node_id", F.col("attrs")["href"].alias("href")),
              ["page_id", "node_id"], "left") \
        .groupBy("page_id").agg(
            _pick("href", 0).alias("athletics_url"), _pick("span", 1).alias("conf"),
            _pick("span", 2).alias("national_championships"), _pick("span", 3).alias("mascot_text"),
            _pick("span", 4).alias("member_colors"))
    division_vals = spans.join(_text_of(own, spans), ["page_id", "node_id"]).groupBy("page_id").agg(
        *[_pick("text", k).alias(name) for k, (name, _) in enumerate(SPORT_LISTS)])
    block_texts = blocks.join(_text_of(own, blocks), ["page_id", "node_id"]).where(F.col("text") != "")
    block_texts = block_texts.withColumn(
        "from_end", F.row_number().over(Window.partitionBy("page_id").orderBy(F.col("k").desc())))
    address = block_texts.groupBy("page_id").agg(
        F.max(F.when(F.col("from_end") == 1, F.col("text"))).alias("last_block"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("from_end") <= 2, F.struct("k", "text")))),
                                 lambda s: s["text"]), " ").alias("address"))
    avatar = _numbered(own, AVATAR).where(F.col("k") == 0).join(
        own.select("page_id", "node_id", F.col("attrs")["src"].alias("src")), ["page_id", "node_id"]
    ).select("page_id", "src")
    heads = own.where(F.col("tag") == "h1").groupBy("page_id").agg(F.min("node_id").alias("node_id"))
    names = _text_of(own, heads).select("page_id", strip(F.col("text")).alias("member"))

    m = pages.select("page_id", "url")
    for part in (names, avatar, first_vals, second_vals, division_vals, address):
        m = m.join(part, "page_id", "left")
    mascot = F.coalesce(F.col("mascot_text"), F.lit(""))
    amp = F.locate("&", mascot)
    last = F.coalesce(F.col("last_block"), F.lit(""))
    comma = F.locate(",", last)
    return m.select(
        F.regexp_replace(F.regexp_extract(F.col("url"), r"listing/(.*)$", 1), "/", "").alias("member_val"),
        F.coalesce("member", F.lit("")).alias("member"),
        F.col("url").alias("member_url"),
        validate_url(F.coalesce("src", F.lit(""))).alias("team_avatar"),
        F.coalesce("address", F.lit("")).alias("address"),
        F.when(comma > 0, F.substring(last, F.lit(1), comma - 1)).otherwise(last).alias("city"),
        F.when(comma > 0, strip(F.substr(last, comma + 1))).otherwise(F.lit("")).alias("state"),
        F.coalesce("member_since", F.lit("")).alias("member_since"),
        validate_url(F.coalesce("institut_url", F.lit(""))).alias("institut_url"),
        validate_url(F.coalesce("athletics_url", F.lit(""))).alias("athletics_url"),
        F.coalesce("conf", F.lit("")).alias("conf"),
        F.coalesce("national_championships", F.lit("")).alias("national_championships"),
        strip(F.when(amp > 0, F.substring(mascot, F.lit(1), amp - 1)).otherwise(mascot)).alias("mascot"),
        strip(F.when(amp > 0, F.substr(mascot, amp + 1)).otherwise(F.lit(""))).alias("women_mascot"),
        F.coalesce("member_colors", F.lit("")).alias("member_colors"),
        *[F.coalesce(name, F.lit("")).alias(name) for name, _ in SPORT_LISTS],
        F.lit("").alias("institut_facebook"), F.lit("").alias("institut_x"), F.lit("").alias("institut_instagram"),
    )


def njcaa_sports(members: DataFrame) -> DataFrame:
    """One row per member, gender, sport and division from the four comma-separated sport lists.

    "women" is tested before "men" (case-blind); when either occurs the first
    word is dropped from the sport. Blank entries and repeats are dropped.
    """
    stacked = members.select(
        F.col("member_val"), F.col("member"), F.col("conf"),
        F.explode(F.array(*[F.struct(F.col(c).alias("list"), F.lit(d).alias("div")) for c, d in SPORT_LISTS])).alias("s"),
    )
    entries = stacked.select("member", "member_val", "conf", F.col("s.div").alias("div"),
                             F.explode(F.split(F.coalesce(F.col("s.list"), F.lit("")), ",")).alias("entry"))
    entry = strip(F.col("entry"))
    low = F.lower(entry)
    gender = F.when(low.contains("women"), F.lit("women")).when(low.contains("men"), F.lit("men")).otherwise(F.lit(""))
    words = F.split(entry, " ")
    rest = F.array_join(F.transform(F.slice(words, F.lit(2), F.size(words)), lambda w: strip(w)), " ")
    sport = F.when(gender != "", rest).otherwise(entry)
    return entries.where(entry != "").select(
        "member", "member_val", "conf", gender.alias("gender"), sport.alias("sport"), "div"
    ).dropDuplicates(["member_val", "gender", "sport", "div"])


def cccaa_members(pages: DataFrame, cells: DataFrame) -> DataFrame:
    """Community-college members from the rows of the list page's tables.

    Rows are numbered over the whole page in document order; the first row is
    the header. A later row gives member, city, nickname and conference, each
    the cell's text as written (not trimmed) and '' where the row has no such
    cell. Rows of a single cell are captions and are left out.
    """
    tds = cells.join(pages.select("page_id"), "page_id", "left_semi").where(F.col("tag") == "td")
    rows = cells.join(pages.select("page_id"), "page_id", "left_semi").select("page_id", "row_id").distinct()
    rows = rows.withColumn("tr_index", F.row_number().over(Window.partitionBy("page_id").orderBy("row_id")) - 1)
    td_pos = F.row_number().over(Window.partitionBy("page_id", "row_id").orderBy("cell_id")) - 1
    per_row = tds.withColumn("k", td_pos).groupBy("page_id", "row_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.coalesce(F.max(F.when(F.col("k") == i, F.col("raw_text"))), F.lit("")).alias(name)
          for i, name in enumerate(["member", "city", "nickname", "conference"])],
    )
    return per_row.join(rows, ["page_id", "row_id"]).where((F.col("tr_index") > 0) & (F.col("n") > 1)).select(
        "page_id", "row_id", "member", "city", "nickname", "conference"
    )


# Selection chains of a Christian-college member page.
NCCAA_STRONGS = [Step(classes=["article-content"]), Step(tag="span"), Step(tag="span"), Step(tag="strong")]
NCCAA_BLUE_LINKS = [Step(classes=["article-content"]), Step(tag="span"), Step(tag="span"), Step(tag="b"),
                    Step(tag="a")]
NCCAA_CELL_LINKS = [Step(classes=["article-content"]), Step(tag="td"), Step(tag="a", axis="child")]
NCCAA_ICON_LINKS = [Step(classes=["article-content"]), Step(tag="td"), Step(tag="a")]
NCCAA_ROWS = [Step(classes=["article-content"]), Step(tag="table"), Step(tag="tr")]
NCCAA_LOGOS = [Step(tag="table"), Step(tag="td"), Step(tag="img")]
# Division given to sports marked '^' (not sponsored by the association).
NOT_SPONSORED = "Not sponsored by NCCAA"


def _parent_value(parent_text: Column, label: str | None = None) -> Column:
    """The piece after the first ':' of a label's parent text (only when ``label`` occurs), trimmed."""
    value = strip(F.coalesce(F.get(F.split(parent_text, ":"), 1), F.lit("")))
    return value if label is None else F.when(parent_text.contains(label), value).otherwise(F.lit(""))


def nccaa_members(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """One 21-column row per Christian-college member page.

    Labelled facts are read from the parents of the page's bold labels (the
    piece after the first colon); the address block is the first label's
    lines (street, "City, ST ZIP", phone); the footnote is the last table
    row's text without '*', kept only when it names a Division.
    """
    own = cut_lineage(nodes.join(pages.select("page_id"), "page_id", "left_semi"), "member-nodes")
    strongs = _numbered(own, NCCAA_STRONGS)
    parents = strongs.join(own.select("page_id", "node_id", "parent_id"), ["page_id", "node_id"])
    parent_texts = _text_of(own, parents.select("page_id", F.col("parent_id").alias("node_id"))) \
        .withColumnRenamed("node_id", "parent_id")
    labelled = parents.join(parent_texts, ["page_id", "parent_id"]).join(
        _text_of(own, strongs).withColumnRenamed("text", "own_text"), ["page_id", "node_id"])
    facts = labelled.groupBy("page_id").agg(
        _pick("own_text", 0).alias("address_text"),
        *[_pick("text", k).alias(f"p{k}") for k in (2, 3, 4, 5, 7, 8, 9)],
    )
    blue = _numbered(own, NCCAA_BLUE_LINKS).join(
        own.select("page_id", "node_id", F.col("attrs")["href"].alias("href")), ["page_id", "node_id"]
    ).groupBy("page_id").agg(_pick("href", 4).alias("blue4"), _pick("href", 5).alias("blue5"))
    cell_links = _numbered(own, NCCAA_CELL_LINKS).join(
        own.select("page_id", "node_id", F.col("attrs")["href"].alias("href")), ["page_id", "node_id"]
    ).groupBy("page_id").agg(_pick("href", 0).alias("cell0"), _pick("href", 1).alias("cell1"))
    icons = _first_below(own, "img", _numbered(own, NCCAA_ICON_LINKS)).join(
        own.select("page_id", "node_id", F.col("attrs")["href"].alias("href")), ["page_id", "node_id"]
    ).select("page_id", "node_id", "href", F.col("attrs")["src"].alias("src"))
    social = icons.groupBy("page_id").agg(
        F.max_by(F.when(F.col("src").contains("facebook"), F.col("href")),
                 F.when(F.col("src").contains("facebook"), F.col("node_id"))).alias("athletics_facebook"),
        F.max_by(F.when(F.col("src").contains("twitter"), F.col("href")),
                 F.when(F.col("src").contains("twitter"), F.col("node_id"))).alias("athletics_x"),
    )
    rows = _numbered(own, NCCAA_ROWS)
    last_rows = rows.withColumn("from_end", F.row_number().over(Window.partitionBy("page_id").orderBy(F.col("k").desc()))) \
        .where(F.col("from_end") == 1)
    footnote = _text_of(own, last_rows).select("page_id", strip(F.regexp_replace("text", r"\*", "")).alias("note"))
    logos = _numbered(own, NCCAA_LOGOS).where(F.col("k") == 0).join(
        own.select("page_id", "node_id", F.col("attrs")["src"].alias("logo_src")), ["page_id", "node_id"]
    ).select("page_id", "logo_src")
    h1s = own.where(F.col("tag") == "h1").select("page_id", "node_id")
    h1s = h1s.withColumn("k", F.row_number().over(Window.partitionBy("page_id").orderBy("node_id")) - 1).where(F.col("k") == 1)
    names = _text_of(own, h1s).select("page_id", F.col("text").alias("member"))

    m = pages.select("page_id", "url")
    for part in (names, logos, facts, blue, cell_links, social, footnote):
        m = m.join(part, "page_id", "left")
    root = F.regexp_extract(F.col("url"), r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)

    def rooted(c):
        return F.when(c.contains("http"), c).otherwise(F.concat(root, c))

    lines = F.split(F.coalesce(F.col("address_text"), F.lit("")), "\n")
    area = strip(F.coalesce(F.get(lines, 1), F.lit("")))
    has_comma = area.contains(",")
    after = F.split(strip(F.coalesce(F.get(F.split(area, ","), 1), F.lit(""))), " ")
    words = F.split(area, " ")
    coed = _parent_value(F.col("p9"), "Coed")
    note = F.coalesce(F.col("note"), F.lit(""))
    return m.select(
        F.regexp_replace(F.regexp_extract(F.col("url"), r"\?id=(.*)$", 1), "&", "").alias("member_val"),
        F.coalesce("member", F.lit("")).alias("member"),
        F.col("url").alias("member_url"),
        rooted(F.coalesce("logo_src", F.lit(""))).alias("team_logo_url"),
        F.coalesce(F.get(lines, 0), F.lit("")).alias("address"),
        F.when(has_comma, F.get(F.split(area, ","), 0)).otherwise(F.coalesce(F.get(words, 0), F.lit(""))).alias("city"),
        F.when(has_comma, F.coalesce(F.get(after, 0), F.lit(""))).otherwise(F.coalesce(F.get(words, 1), F.lit(""))).alias(
            "state"),
        F.when(has_comma, F.coalesce(F.get(after, 1), F.lit(""))).otherwise(
            F.array_join(F.slice(words, F.lit(3), F.size(words)), " ")).alias("zip"),
        F.coalesce(F.get(lines, 2), F.lit("")).alias("member_phone"),
        rooted(F.coalesce("blue4", "cell0", F.lit(""))).alias("institut_url"),
        rooted(F.coalesce("blue5", "cell1", F.lit(""))).alias("athletics_url"),
        F.coalesce("athletics_facebook", F.lit("")).alias("athletics_facebook"),
        F.coalesce("athletics_x", F.lit("")).alias("athletics_x"),
        _parent_value(F.col("p2")).alias("div"),
        _parent_value(F.col("p3")).alias("conf"),
        _parent_value(F.col("p4")).alias("mascot"),
        _parent_value(F.col("p5")).alias("affiliation"),
        _parent_value(F.col("p7"), "Men").alias("mens_sports"),
        _parent_value(F.col("p8"), "Women").alias("womens_sports"),
        F.coalesce(F.get(F.split(coed, "\n"), 0), F.lit("")).alias("coed_sports"),
        F.when(note.contains("Division"), note).otherwise(F.lit("")).alias("asterix_val"),
    )


def nccaa_sports(members: DataFrame) -> DataFrame:
    """One row per member, gender and sport of the men's, women's and coed lists.

    A '^' in the entry gives division "Not sponsored by NCCAA"; a '*' gives
    the footnote's second word; the markers stay in the sport name. Blank
    entries are dropped (an empty coed list gives no rows).
    """
    lists = F.array(
        F.struct(F.lit("men").alias("gender"), F.col("mens_sports").alias("list")),
        F.struct(F.lit("women").alias("gender"), F.col("womens_sports").alias("list")),
        F.struct(F.lit("coed").alias("gender"), F.col("coed_sports").alias("list")),
    )
    stacked = members.select("member_val", "member", "div", "conf", "asterix_val", F.explode(lists).alias("s"))
    items = stacked.select("member_val", "member", "div", "conf", "asterix_val", F.col("s.gender").alias("gender"),
                           F.explode(F.split(F.coalesce(F.col("s.list"), F.lit("")), ",")).alias("item"))
    star_div = F.coalesce(F.get(F.split(F.col("asterix_val"), " "), 1), F.lit(""))
    division = F.when(F.col("item").contains("*"), star_div).when(F.col("item").contains("^"), F.lit(NOT_SPONSORED)) \
        .otherwise(F.col("div"))
    return items.where(strip(F.col("item")) != "").select(
        "member_val", "member", division.alias("div"), "conf", "gender", strip(F.col("item")).alias("sport")
    )


# Tables of a member detail page of the largest association (the contact table is excluded).
NCAA_TABLE_BODIES = [Step(classes=["institutionDetail"]), Step(tag="section"),
                     Step(tag="table", not_classes=["coo-table"]), Step(tag="tbody")]
NCAA_YEAR = [Step(classes=["institutionDetail"]), Step(tag="section", nth=2), Step(classes=["panel-heading"]),
             Step(tag="span", nth=1)]


def _detail_rows(own: DataFrame) -> DataFrame:
    """``(page_id, body_k, row_id, cell_k, cell_id)``: td cells of the rows after the first of each
    detail table body; ``body_k`` numbers the bodies of a page and ``cell_k`` the cells of a row."""
    bodies = _numbered(own, NCAA_TABLE_BODIES).select("page_id", F.col("node_id").alias("tbody_id"),
                                                      F.col("k").alias("body_k"))
    trs = own.where(F.col("tag") == "tr").select("page_id", F.col("node_id").alias("row_id"), F.col("parent_id").alias("tbody_id"))
    rows = trs.join(bodies, ["page_id", "tbody_id"])
    rows = rows.withColumn("tr_k", F.row_number().over(Window.partitionBy("page_id", "tbody_id").orderBy("row_id")) - 1) \
        .where(F.col("tr_k") > 0)
    tds = own.where(F.col("tag") == "td").select("page_id", F.col("node_id").alias("cell_id"), F.col("parent_id").alias("row_id"))
    tds = tds.join(rows, ["page_id", "row_id"])
    return tds.withColumn("cell_k", F.row_number().over(Window.partitionBy("page_id", "row_id").orderBy("cell_id")) - 1)


def _span_join(own: DataFrame, cells: DataFrame) -> DataFrame:
    """``(page_id, cell_id, spans)``: the stripped texts of each cell's spans joined without a separator."""
    spans = own.where(F.col("tag") == "span").select("page_id", "node_id", F.explode("ancestors").alias("cell_id")) \
        .join(cells.select("page_id", "cell_id"), ["page_id", "cell_id"])
    texts = _text_of(own, spans.select("page_id", "node_id"))
    joined = spans.join(texts, ["page_id", "node_id"]).groupBy("page_id", "cell_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("node_id", strip(F.col("text")).alias("t")))),
                                 lambda s: s["t"]), "").alias("spans"))
    return cells.select("page_id", "cell_id").join(joined, ["page_id", "cell_id"], "left")


def _member_names(own: DataFrame) -> DataFrame:
    """``(page_id, member)``: the stripped texts of the first ``h1``'s spans joined with a space."""
    h1 = own.where(F.col("tag") == "h1").groupBy("page_id").agg(F.min("node_id").alias("h1_id"))
    spans = own.where(F.col("tag") == "span").select("page_id", "node_id", F.explode("ancestors").alias("h1_id")) \
        .join(h1, ["page_id", "h1_id"])
    texts = _text_of(own, spans.select("page_id", "node_id"))
    return spans.join(texts, ["page_id", "node_id"]).groupBy("page_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("node_id", strip(F.col("text")).alias("t")))),
                                 lambda s: s["t"]), " ").alias("member"))


def _org_id(url: Column) -> Column:
    return F.regexp_extract(url, r"[?&]id=([^&#]*)", 1)


def ncaa_admins(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Administrators of each member detail page: the first detail table without its first row; title
    and name are the joined span texts of the first two cells; rows with a blank name are dropped."""
    own = nodes.join(pages.select("page_id"), "page_id", "left_semi")
    cells = _detail_rows(own).where((F.col("body_k") == 0) & (F.col("cell_k") <= 1))
    values = _span_join(own, cells).join(cells, ["page_id", "cell_id"])
    per_row = values.groupBy("page_id", "row_id").agg(
        F.max(F.when(F.col("cell_k") == 0, F.col("spans"))).alias("title"),
        F.max(F.when(F.col("cell_k") == 1, F.col("spans"))).alias("raw_name"),
    )
    name = F.regexp_replace(strip(F.coalesce(F.col("raw_name"), F.lit(""))), r"(?U)\s+", " ")
    return per_row.join(_member_names(own), "page_id", "left").join(pages.select("page_id", "url"), "page_id") \
        .where(name != "").select(
            F.coalesce("member", F.lit("")).alias("member"), _org_id(F.col("url")).alias("member_val"),
            name.alias("name"), F.coalesce("title", F.lit("")).alias("title"), "row_id")


def ncaa_sports(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sports of each member detail page: the second detail table without its first row; sport, head
    person (joined span texts), division, conference and its link, and the section's academic year;
    rows with a blank name are dropped."""
    own = nodes.join(pages.select("page_id"), "page_id", "left_semi")
    cells = _detail_rows(own).where((F.col("body_k") == 1) & (F.col("cell_k") <= 3))
    texts = _text_of(own, cells.select("page_id", F.col("cell_id").alias("node_id"))).withColumnRenamed("node_id", "cell_id")
    spans = _span_join(own, cells)
    links = _first_below(own, "a", cells.select("page_id", F.col("cell_id").alias("node_id"))).withColumnRenamed(
        "node_id", "cell_id")
    link_texts = _text_of(own, links.select("page_id", F.col("child_id").alias("node_id"))).withColumnRenamed(
        "node_id", "child_id")
    links = links.join(link_texts, ["page_id", "child_id"]).select(
        "page_id", "cell_id", F.col("attrs")["href"].alias("href"), strip(F.col("text")).alias("link_text"))
    values = cells.join(texts, ["page_id", "cell_id"], "left").join(spans, ["page_id", "cell_id"], "left") \
        .join(links, ["page_id", "cell_id"], "left")
    per_row = values.groupBy("page_id", "row_id").agg(
        F.max(F.when(F.col("cell_k") == 0, strip(F.col("text")))).alias("gender_sport"),
        F.max(F.when(F.col("cell_k") == 1, F.col("spans"))).alias("raw_name"),
        F.max(F.when(F.col("cell_k") == 2, strip(F.col("text")))).alias("division"),
        F.max(F.when(F.col("cell_k") == 3, F.col("link_text"))).alias("conf"),
        F.max(F.when(F.col("cell_k") == 3, F.col("href"))).alias("conf_href"),
    )
    year = _numbered(own, NCAA_YEAR).join(_text_of(own, _numbered(own, NCAA_YEAR)), ["page_id", "node_id"]) \
        .groupBy("page_id").agg(F.min_by("text", "node_id").alias("academic_year"))
    name = F.regexp_replace(strip(F.coalesce(F.col("raw_name"), F.lit(""))), r"(?U)\s+", " ")
    root = F.regexp_extract(F.col("url"), r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    return per_row.join(_member_names(own), "page_id", "left").join(year, "page_id", "left") \
        .join(pages.select("page_id", "url"), "page_id").where(name != "").select(
            F.coalesce("member", F.lit("")).alias("member"), _org_id(F.col("url")).alias("member_val"),
            name.alias("name"), F.coalesce("gender_sport", F.lit("")).alias("gender_sport"),
            F.coalesce("division", F.lit("")).alias("division"), F.coalesce("conf", F.lit("")).alias("conf"),
            validate_url(F.concat(root, F.coalesce("conf_href", F.lit("")))).alias("conf_url"),
            F.coalesce("academic_year", F.lit("")).alias("academic_year"), "row_id")


NCAA_LINK_GROUPS = [Step(classes=["institutionDetail"]), Step(classes=["col-md-4"]), Step(classes=["list-group"])]
# Labels of the facts block of a member detail page, with their output columns (first label found wins).
NCAA_FACT_LABELS = [("Since", "since"), ("Public", "private"), ("HBCU", "hbcu"), ("Pronunciation", "pronoun")]
# Social link titles of a link group, with their column suffixes.
NCAA_SOCIAL_TITLES = [("Facebook", "facebook"), ("Twitter", "x"), ("Instagram", "inst")]


def ncaa_members(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """One 26-column row per member detail page of the largest association.

    The facts block is the parent of the page's first ``address``: the
    address spans give street (all but the last three), city, state and ZIP;
    the spans right after the address give division and active status; the
    block's first link is the conference; labelled ``div`` rows give since,
    public or private, HBCU and pronunciation. The first and second link
    groups give the institution's and the athletics site's links.
    """
    own = nodes.join(pages.select("page_id"), "page_id", "left_semi")
    el = own.where(F.col("tag") != "#text")
    address = el.where(F.col("tag") == "address").groupBy("page_id").agg(
        F.min_by(F.struct("node_id", "parent_id"), "node_id").alias("a"))
    address = address.select("page_id", F.col("a.node_id").alias("address_id"), F.col("a.parent_id").alias("info_id"))
    # Spans of the address, numbered from the end.
    addr_spans = el.where(F.col("tag") == "span").select("page_id", "node_id", F.explode("ancestors").alias("address_id")) \
        .join(address.select("page_id", "address_id"), ["page_id", "address_id"])
    addr_spans = addr_spans.join(_text_of(own, addr_spans), ["page_id", "node_id"]).withColumn(
        "from_end", F.row_number().over(Window.partitionBy("page_id").orderBy(F.col("node_id").desc())))
    addr = addr_spans.groupBy("page_id").agg(
        F.max(F.when(F.col("from_end") == 3, F.col("text"))).alias("city"),
        F.max(F.when(F.col("from_end") == 2, F.col("text"))).alias("state"),
        F.max(F.when(F.col("from_end") == 1, F.col("text"))).alias("zip"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("from_end") > 3, F.struct("node_id", "text")))),
                                 lambda s: strip(s["text"])), " ").alias("address"),
    )
    # Spans right after the address under the same parent: division, then active status.
    siblings = el.select("page_id", "node_id", "tag", F.col("parent_id").alias("info_id")).join(
        address.select("page_id", "info_id", "address_id"), ["page_id", "info_id"])
    siblings = siblings.withColumn("pos", F.row_number().over(Window.partitionBy("page_id").orderBy("node_id")))
    addr_pos = siblings.where(F.col("node_id") == F.col("address_id")).select("page_id", F.col("pos").alias("addr_pos"))
    after = siblings.join(addr_pos, "page_id").where(F.col("tag") == "span").select(
        "page_id", "node_id", (F.col("pos") - F.col("addr_pos")).alias("gap"))
    status = after.where(F.col("gap").isin(1, 2)).join(_text_of(own, after), ["page_id", "node_id"]).groupBy("page_id").agg(
        F.max(F.when(F.col("gap") == 1, F.col("text"))).alias("division"),
        F.max(F.when(F.col("gap") == 2, F.col("text"))).alias("active"))
    # Conference link and labelled facts of the facts block.
    info = address.select("page_id", F.col("info_id").alias("node_id"))
    conf = _first_below(own, "a", info).select("page_id", "child_id", F.col("attrs")["href"].alias("conf_href"))
    conf = conf.join(_text_of(own, conf.select("page_id", F.col("child_id").alias("node_id"))).withColumnRenamed(
        "node_id", "child_id"), ["page_id", "child_id"]).select("page_id", "conf_href", F.col("text").alias("conf_name"))
    divs = el.where(F.col("tag") == "div").select("page_id", "node_id", F.explode("ancestors").alias("info_id")) \
        .join(address.select("page_id", "info_id"), ["page_id", "info_id"])
    div_texts = _text_of(own, divs)
    label = None
    for word, name in NCAA_FACT_LABELS:
        label = F.when(F.col("text").contains(word), F.lit(name)) if label is None else \
            label.when(F.col("text").contains(word), F.lit(name))
    div_vals = divs.join(div_texts, ["page_id", "node_id"]).withColumn("label", label).where(F.col("label").isNotNull()) \
        .join(_span_text(own, divs).withColumnRenamed("text", "value"), ["page_id", "node_id"], "left")
    facts = div_vals.groupBy("page_id").agg(
        *[F.max_by(F.when(F.col("label") == name, F.col("value")), F.when(F.col("label") == name, F.col("node_id")))
          .alias(name) for _, name in NCAA_FACT_LABELS])
    # Link groups.
    groups = _numbered(own, NCAA_LINK_GROUPS).where(F.col("k") <= 1).select(
        "page_id", F.col("node_id").alias("group_id"), "k")
    items = el.where((F.col("tag") == "a") & F.array_contains(class_tokens(), "list-group-item")).select(
        "page_id", "node_id", F.col("attrs")["href"].alias("href"), F.explode("ancestors").alias("group_id")
    ).join(groups, ["page_id", "group_id"])
    items = items.withColumn("n", F.row_number().over(Window.partitionBy("page_id", "group_id").orderBy("node_id")))
    socials = el.where(F.col("tag") == "a").select(
        "page_id", "node_id", "parent_id", F.col("attrs")["href"].alias("href"), F.col("attrs")["title"].alias("title"),
        F.explode("ancestors").alias("group_id")).join(groups, ["page_id", "group_id"])
    li_items = el.where((F.col("tag") == "li") & F.array_contains(class_tokens(), "list-group-item")).select(
        "page_id", F.col("node_id").alias("li_id"))
    socials = socials.join(
        el.where(F.col("tag") == "a").select("page_id", "node_id", F.explode("ancestors").alias("li_id")).join(
            li_items, ["page_id", "li_id"]).select("page_id", "node_id").distinct(), ["page_id", "node_id"], "left_semi")
    prefix = {0: "inst", 1: "athlete"}
    link_cols = []
    for k, pre in prefix.items():
        link_cols.append(F.max(F.when((F.col("k") == k) & (F.col("n") == 2), F.col("href"))).alias(f"{pre}_link"))
    link_vals = items.groupBy("page_id").agg(*link_cols)
    social_cols = []
    for k, pre in prefix.items():
        for title, suffix in NCAA_SOCIAL_TITLES:
            hit = (F.col("k") == k) & (F.col("title") == title)
            social_cols.append(F.min_by(F.when(hit, F.col("href")), F.when(hit, F.col("node_id"))).alias(f"{pre}_{suffix}"))
    social_vals = socials.groupBy("page_id").agg(*social_cols)
    heads = el.where(F.col("tag") == "h4").groupBy("page_id").agg(F.min("node_id").alias("node_id"))
    teams = _text_of(own, heads).select("page_id", F.col("text").alias("team_name"))
    logos = _first_below(own, "img", el.where(F.col("tag") == "h1").groupBy("page_id").agg(F.min("node_id").alias("node_id"))) \
        .select("page_id", F.col("attrs")["src"].alias("logo_src"))

    m = pages.select("page_id", "url")
    for part in (_member_names(own), teams, logos, addr, status, conf, facts, link_vals, social_vals):
        m = m.join(part, "page_id", "left")
    root = F.regexp_extract(F.col("url"), r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    logo = F.coalesce(F.col("logo_src"), F.lit(""))
    conf_name = F.coalesce(F.col("conf_name"), F.lit(""))
    conf_url = F.when(conf_name != "", F.concat(root, F.coalesce(F.col("conf_href"), F.lit("")))).otherwise(F.lit(""))

    def text(c):
        return F.coalesce(F.col(c), F.lit(""))

    def link(c):
        return validate_url(F.coalesce(F.col(c), F.lit("")))

    return m.select(
        _org_id(F.col("url")).alias("member_val"), text("member").alias("member"), F.col("url").alias("member_url"),
        text("team_name").alias("name"),
        F.when(logo.contains("http"), logo).otherwise(F.concat(root, logo)).alias("logo"),
        text("address").alias("address"), text("city").alias("city"), text("state").alias("state"),
        text("zip").alias("zip"), text("division").alias("division"), text("active").alias("active"),
        conf_name.alias("conf_name"), conf_url.alias("conf_url"),
        F.coalesce(F.get(F.split(conf_url, "id="), 1), F.lit("")).alias("conf_val"),
        text("pronoun").alias("pronoun"), text("since").alias("since"), text("private").alias("private"),
        text("hbcu").alias("hbcu"),
        link("inst_link").alias("inst_link"), link("inst_facebook").alias("inst_facebook"),
        link("inst_x").alias("inst_x"), link("inst_inst").alias("inst_inst"),
        link("athlete_link").alias("athlete_link"), link("athlete_facebook").alias("athlete_facebook"),
        link("athlete_x").alias("athlete_x"), link("athlete_inst").alias("athlete_inst"),
    )



# Water-ski member pages: officer labels (tested in this order) and their columns.
NCWSA_OFFICERS = [("Vice President", "vice_president"), ("President", "president"), ("Treasurer", "treasurer"),
                  ("Secretary", "secretary"), ("Team Email", "team_email")]
# Social links of a list of labelled items: label in the item text and the column it fills.
NCWSA_ITEM_LABELS = [("Website", "institut_url"), ("Facebook", "athletics_facebook"),
                     ("Instagram", "athletics_instagram"), ("Twitter", "athletics_x")]
# Social links of a paragraph: href test and the column it fills (first test that holds).
NCWSA_HREF_RULES = [("facebook.*group|group.*facebook", "athletics_facebook_group"), ("facebook", "athletics_facebook"),
                    ("instagram", "athletics_instagram"), ("twitter", "athletics_x"), ("youtube", "athletics_youtube")]
NCWSA_SOCIAL = ["institut_url", "athletics_facebook", "athletics_x", "athletics_instagram", "athletics_facebook_group",
                "athletics_youtube"]
NCWSA_COLUMNS = ["member_val", "member", "member_url", "team_logo_url", "president", "city", "state", "vice_president",
                 "treasurer", "secretary", "team_email", *NCWSA_SOCIAL, "gender", "sport"]


def _first_text(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def ncwsa_team_links(list_pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(url)``: team page URLs linked from the items of the team lists."""
    items = select_nodes(nodes.join(list_pages.select("page_id"), "page_id", "left_semi"),
                         [Step(classes=["wp-block-list"]), Step(tag="li")])
    links = _first_below(nodes, "a", items).select(F.col("attrs")["href"].alias("url"))
    return links.where(F.col("url").isNotNull()).distinct()


def ncwsa_members(list_pages: DataFrame, pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """One 20-column row per team of the stored team list, with the facts of its stored team page.

    The list's items name the teams; a linked item is joined (left) to the
    page at its link. From the page: the article heading and logo; officers
    from the first info list whose first item has a colon (labels tested
    "Vice President" before "President"); city and state from the list's last
    item ("located in City, ST" or "is in City, ST"); social links from the
    element after the "Social Media" heading (a list, a paragraph, or a
    figure followed by a table). Gender and sport are constants.
    """
    el = nodes.where(F.col("tag") != "#text")
    items = select_nodes(el.join(list_pages.select("page_id"), "page_id", "left_semi"),
                         [Step(classes=["wp-block-list"]), Step(tag="li")])
    item_text = _text_of(nodes, items)
    item_link = _first_below(nodes, "a", items).select("page_id", "node_id", F.col("attrs")["href"].alias("href"))
    teams = items.join(item_text, ["page_id", "node_id"]).join(item_link, ["page_id", "node_id"], "left").select(
        "page_id", F.col("node_id").alias("item_id"), strip(F.col("text")).alias("list_name"), "href")
    url = F.col("href")
    parts = F.split(F.coalesce(url, F.lit("")), "/")
    member_val = F.when(url.isNull(), F.lit("")).when(url.contains("teams/"), F.regexp_replace(
        F.regexp_extract(url, r"teams/(.*)$", 1), "/", "")).otherwise(
        F.coalesce(F.try_element_at(parts, F.lit(-2)), F.lit("")))
    teams = cut_lineage(teams.select("page_id", "item_id", "list_name", F.coalesce(url, F.lit("")).alias("member_url"),
                                     member_val.alias("member_val")), "teams")

    detail = cut_lineage(pages.join(teams.select(F.col("member_url").alias("url")).distinct(), "url", "left_semi"),
                         "team-pages")
    own = cut_lineage(nodes.join(detail.select("page_id"), "page_id", "left_semi"), "team-nodes")
    oel = own.where(F.col("tag") != "#text")
    heads = select_nodes(oel, [Step(id="main"), Step(tag="article"), Step(tag="h1", nth=1)])
    head_text = _text_of(own, heads).select("page_id", strip(F.col("text")).alias("heading"))
    logo = select_nodes(oel, [Step(id="main"), Step(tag="img", axis="child", nth=1)]).join(
        oel.select("page_id", "node_id", F.col("attrs")["src"].alias("src")), ["page_id", "node_id"]
    ).select("page_id", validate_url(F.coalesce("src", F.lit(""))).alias("logo"))

    lists = _numbered(oel, [Step(id="main"), Step(classes=["entry-content"]), Step(tag="ul")]).where(F.col("k") <= 1)
    lis = oel.where(F.col("tag") == "li").select("page_id", "node_id", F.col("parent_id").alias("ul_id"))
    lis = lis.join(lists.select("page_id", F.col("node_id").alias("ul_id"), "k"), ["page_id", "ul_id"])
    lis = lis.join(_text_of(own, lis), ["page_id", "node_id"])
    first_li = lis.where(F.col("k") == 0).groupBy("page_id").agg(F.min_by("text", "node_id").alias("first_li"))
    chosen_k = first_li.select("page_id", F.when(F.col("first_li").contains(":"), 0).otherwise(1).alias("k"))
    info = cut_lineage(lis.join(chosen_k, ["page_id", "k"]), "info-items")
    officer = None
    for label, name in NCWSA_OFFICERS:
        officer = F.when(F.col("text").contains(label), F.lit(name)) if officer is None else \
            officer.when(F.col("text").contains(label), F.lit(name))
    value = strip(F.coalesce(F.get(F.split(F.col("text"), ":"), 1), F.lit("")))
    info = info.withColumn("officer", officer).withColumn("value", value)
    officers = info.groupBy("page_id").agg(
        *[F.max_by(F.when(F.col("officer") == n, F.col("value")), F.when(F.col("officer") == n, F.col("node_id")))
          .alias(n) for _, n in NCWSA_OFFICERS],
        F.max_by("text", "node_id").alias("last_li"))
    last = F.coalesce(F.col("last_li"), F.lit(""))
    location = strip(F.when(last.contains("located in"), F.get(F.split(last, "located in"), 1))
                     .when(last.contains("is in"), F.get(F.split(last, "is in"), 1)).otherwise(F.lit("")))
    officers = officers.withColumn("location", location)

    # The element right after each "Social Media" heading, and its kind.
    h3 = select_nodes(oel, [Step(id="main"), Step(classes=["entry-content"]), Step(tag="h3")])
    h3 = h3.join(_text_of(own, h3), ["page_id", "node_id"]).where(F.col("text").contains("Social Media")).join(
        oel.select("page_id", "node_id", "parent_id"), ["page_id", "node_id"]).select(
        "page_id", F.col("node_id").alias("h3_id"), "parent_id")
    sibs = oel.select("page_id", "node_id", "parent_id", "tag").join(h3, ["page_id", "parent_id"]).where(
        F.col("node_id") > F.col("h3_id"))
    nxt = sibs.groupBy("page_id", "h3_id", "parent_id").agg(F.min_by(F.struct("node_id", "tag"), "node_id").alias("n"))
    nxt = nxt.select("page_id", "parent_id", F.col("n.node_id").alias("box_id"), F.col("n.tag").alias("box_tag"))
    after_fig = sibs.join(nxt.where(F.col("box_tag") == "figure").select("page_id", "parent_id", F.col("box_id").alias("fig_id")),
                          ["page_id", "parent_id"]).where(F.col("node_id") > F.col("fig_id")).groupBy("page_id", "fig_id").agg(
        F.min("node_id").alias("box_id")).select("page_id", "box_id", F.lit("after_figure").alias("box_tag"))
    boxes = cut_lineage(nxt.select("page_id", "box_id", "box_tag").unionByName(after_fig), "social-boxes")
    anchors = oel.where(F.col("tag") == "a").select(
        "page_id", "node_id", F.col("attrs")["href"].alias("href"), F.explode("ancestors").alias("box_id")
    ).join(boxes, ["page_id", "box_id"])
    # Items of a list box: the first link of each item whose text carries a label.
    list_items = oel.where(F.col("tag") == "li").select("page_id", "node_id", F.col("parent_id").alias("box_id")) \
        .join(boxes.where(F.col("box_tag") == "ul"), ["page_id", "box_id"])
    list_items = list_items.join(_text_of(own, list_items), ["page_id", "node_id"]).join(
        _first_below(own, "a", list_items).select("page_id", "node_id", F.col("attrs")["href"].alias("href")),
        ["page_id", "node_id"], "left")
    by_label = None
    for label, name in NCWSA_ITEM_LABELS:
        by_label = F.when(F.col("text").contains(label), F.lit(name)) if by_label is None else \
            by_label.when(F.col("text").contains(label), F.lit(name))
    from_items = list_items.select("page_id", "node_id", by_label.alias("column"), "href")
    low = F.lower(F.coalesce(F.col("href"), F.lit("")))
    by_href = None
    for pattern, name in NCWSA_HREF_RULES:
        by_href = F.when(F.regexp_like(low, F.lit(pattern)), F.lit(name)) if by_href is None else \
            by_href.when(F.regexp_like(low, F.lit(pattern)), F.lit(name))
    from_para = anchors.where(F.col("box_tag") == "p").select("page_id", "node_id", by_href.alias("column"), "href")
    fig_cells = oel.where(F.col("tag") == "td").select("page_id", "node_id", F.explode("ancestors").alias("box_id")) \
        .join(boxes.where(F.col("box_tag") == "after_figure"), ["page_id", "box_id"])
    fig_links = _first_below(own, "a", fig_cells).select("page_id", "node_id", F.col("attrs")["href"].alias("href"))
    fig_kind = F.when(low.contains("insta"), F.lit("athletics_instagram")).when(
        low.contains("facebook"), F.lit("athletics_facebook")).otherwise(F.lit("institut_url"))
    from_fig = fig_links.select("page_id", "node_id", fig_kind.alias("column"), "href")
    social = from_items.unionByName(from_para).unionByName(from_fig).where(F.col("column").isNotNull())
    social = social.groupBy("page_id").agg(
        *[F.max_by(F.when(F.col("column") == c, validate_url(F.coalesce(F.col("href"), F.lit("")))),
                   F.when(F.col("column") == c, F.col("node_id"))).alias(c) for c in NCWSA_SOCIAL])

    facts = detail.select("page_id", F.col("url").alias("member_url"))
    for part in (head_text, logo, officers, social):
        facts = facts.join(part, "page_id", "left")
    facts = facts.drop("page_id").dropDuplicates(["member_url"])
    joined = teams.join(facts, "member_url", "left")
    loc = F.coalesce(F.col("location"), F.lit(""))
    has_comma = loc.contains(",")
    return joined.orderBy("page_id", "item_id").select(
        "member_val",
        F.coalesce("heading", "list_name").alias("member"),
        "member_url",
        F.when(F.col("heading").isNotNull(), F.coalesce("logo", F.lit(""))).otherwise(F.lit("")).alias("team_logo_url"),
        _first_text(F.col("president")).alias("president"),
        F.when(has_comma, strip(F.get(F.split(loc, ","), 0))).otherwise(F.lit("")).alias("city"),
        F.when(has_comma, strip(F.get(F.split(loc, ","), 1))).otherwise(F.lit("")).alias("state"),
        *[_first_text(F.col(c)).alias(c) for c in ["vice_president", "treasurer", "secretary", "team_email"]],
        *[_first_text(F.col(c)).alias(c) for c in NCWSA_SOCIAL],
        F.lit("coed").alias("gender"), F.lit("waterski").alias("sport"),
    )
