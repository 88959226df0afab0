"""Pages to the ``nodes`` table, and the node queries every extractor builds on.

``shred_pages`` is the one place where Python touches page bodies: an Arrow
batch of ``(page_id, body)`` goes through the standard library's
``html.parser`` and comes back as one row per element or text node. Every
other operator in the library works on those rows with Spark expressions,
joins and windows keyed by ``page_id``.

Node ids are in document order per page. ``end_id`` is the id of a node's
last descendant, so a node's subtree is the id range ``[node_id, end_id]``.
``ancestors`` lists the ids from the root down to the parent and ``path``
their tags, which turns "inside" questions into array lookups (the nearest
enclosing table of a cell) or equi-joins on ``(page_id, ancestor)`` instead of
range joins that would be quadratic within a page. ``in_table``, ``in_row`` and
``in_section`` say in which table, row and table section a node stands (the
nearest ones), ``in_cells`` in which cells (all, outermost first).
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT = "#text"
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
CELL_TAGS = ("td", "th")
SECTION_TAGS = ("thead", "tbody", "tfoot")

NODES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("end_id", T.IntegerType()),
    T.StructField("parent_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("sibling_pos", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("ancestors", T.ArrayType(T.IntegerType())),
    T.StructField("path", T.ArrayType(T.StringType())),
    T.StructField("in_table", T.IntegerType()),
    T.StructField("in_row", T.IntegerType()),
    T.StructField("in_section", T.StringType()),
    T.StructField("in_cells", T.ArrayType(T.IntegerType())),
])

_ARROW_SCHEMA = pa.schema([
    ("page_id", pa.int64()),
    ("node_id", pa.int32()),
    ("end_id", pa.int32()),
    ("parent_id", pa.int32()),
    ("depth", pa.int32()),
    ("sibling_pos", pa.int32()),
    ("tag", pa.string()),
    ("attrs", pa.map_(pa.string(), pa.string())),
    ("text", pa.string()),
    ("ancestors", pa.list_(pa.int32())),
    ("path", pa.list_(pa.string())),
    ("in_table", pa.int32()),
    ("in_row", pa.int32()),
    ("in_section", pa.string()),
    ("in_cells", pa.list_(pa.int32())),
])

# Elements that never have content (HTML void elements).
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Start tags that close an open <p> first, as browsers do.
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)

# Start tags that close open elements first: (kinds closed, boundaries the search stops at).
# The outermost open element of a closed kind below the nearest boundary is
# closed together with everything opened after it.
_IMPLIED_CLOSE = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
}

# Elements that stop the search for an open <p> (HTML's button scope).
_P_SCOPE = frozenset("applet button caption html marquee object table td template th".split())


# Tags written in the usual way need only this pattern; ``html.parser`` reads all others. Elements whose content isn't
# markup (script, style, title and so on) are always left to it.
PLAIN_TAGS = frozenset(
    "a article b br button div em footer form h1 h2 h3 h4 h5 h6 header hr i img input label li link main meta nav ol "
    "p section small span strong table tbody td tfoot th thead tr ul".split()
)
PLAIN_START = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z][a-z0-9_-]*="[^"&\0]*")*)>')
PLAIN_ATTRIBUTE = re.compile(r' ([a-z][a-z0-9_-]*)="([^"]*)"')


@lru_cache(maxsize=10_000)
def _plain_start(written: str):
    """Tag and attributes of a start tag written in the usual way, else None. Pages repeat most of their tags."""
    found = PLAIN_START.fullmatch(written)
    if found and found[1] in PLAIN_TAGS:
        return found[1], _unique_attrs(PLAIN_ATTRIBUTE.findall(found[2]))


def _place_below(place: tuple, nid: int, tag: str) -> tuple:
    """Table, row, section and cells around the children of an element that itself stands at ``place``."""
    table, row, section, cells = place
    if tag == "table":
        return nid, row, section, cells
    if tag == "tr":
        return table, nid, section, cells
    if tag in CELL_TAGS:
        return table, row, section, (*cells, nid)
    if tag in SECTION_TAGS:
        return table, row, tag, cells
    return place


class _TreeBuilder(HTMLParser):
    """Builds node rows from ``html.parser`` events with a stack of open elements.

    Entities in text and attribute values are decoded by the parser. Script
    and style bodies arrive as raw text. Comments, doctypes and processing
    instructions produce no node. End tags without a matching open element
    are ignored; a matching end tag closes every element opened after it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags: list[str] = []
        self.attrs: list[list[tuple[str, str]] | None] = []
        self.texts: list[str | None] = []
        self.parents: list[int] = []
        self.depths: list[int] = []
        self.sibling: list[int] = []
        self.ends: list[int] = []
        self.ancestors: list[list[int]] = []
        self.paths: list[list[str]] = []
        self.places: list[tuple] = []
        self.stack: list[int] = []
        self.stack_tags: list[str] = []
        self.stack_places: list[tuple] = [(None, None, None, ())]
        self.child_count: dict[int, int] = {}
        self.root_count = 0

    def _new_node(self, tag: str, attrs, text) -> int:
        nid = len(self.tags)
        parent = self.stack[-1] if self.stack else -1
        if parent >= 0:
            pos = self.child_count.get(parent, 0)
            self.child_count[parent] = pos + 1
        else:
            pos = self.root_count
            self.root_count += 1
        self.tags.append(tag)
        self.attrs.append(attrs)
        self.texts.append(text)
        self.parents.append(parent)
        self.depths.append(len(self.stack))
        self.sibling.append(pos)
        self.ends.append(nid)
        self.ancestors.append(list(self.stack))
        self.paths.append(list(self.stack_tags))
        self.places.append(self.stack_places[-1])
        return nid

    def _pop_to(self, index: int) -> None:
        """Close the open elements from the top of the stack down to ``index``."""
        last = len(self.tags) - 1
        while len(self.stack) > index:
            self.ends[self.stack.pop()] = last
            self.stack_tags.pop()
            self.stack_places.pop()

    def _find_open(self, names, boundaries) -> int:
        """Index in the stack of the outermost open element named in ``names`` above a boundary."""
        found = -1
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack_tags[i]
            if tag in names:
                found = i
            elif tag in boundaries:
                break
        return found

    def parse_starttag(self, i):
        end = self.rawdata.find(">", i) + 1
        plain = _plain_start(self.rawdata[i:end]) if end else None
        if plain is None:
            return super().parse_starttag(i)
        self._open(*plain)
        return end

    def parse_endtag(self, i):
        end = self.rawdata.find(">", i) + 1
        tag = self.rawdata[i + 2:end - 1]
        if self.cdata_elem is not None or tag not in PLAIN_TAGS:
            return super().parse_endtag(i)
        self.handle_endtag(tag)
        return end

    def handle_starttag(self, tag, attrs):
        self._open(tag, _unique_attrs(attrs))

    def _open(self, tag, attrs):
        if tag in CLOSES_P and "p" in self.stack_tags:
            i = self._find_open({"p"}, _P_SCOPE)
            if i >= 0:
                self._pop_to(i)
        implied = _IMPLIED_CLOSE.get(tag)
        if implied is not None:
            i = self._find_open(*implied)
            if i >= 0:
                self._pop_to(i)
        nid = self._new_node(tag, attrs, None)
        if tag not in VOID_TAGS:
            self.stack.append(nid)
            self.stack_tags.append(tag)
            self.stack_places.append(_place_below(self.stack_places[-1], nid, tag))

    def handle_startendtag(self, tag, attrs):
        self._new_node(tag, _unique_attrs(attrs), None)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack_tags[i] == tag:
                self._pop_to(i)
                return

    def handle_data(self, data):
        if data:
            self._new_node(TEXT, None, data)

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            # Browsers read a malformed section as a comment that ends at the next '>'.
            return self.rawdata.find(">", i) + 1 or -1

    def updatepos(self, i, j):
        # Nobody asks for line numbers.
        return j

    def finish(self) -> None:
        self.close()
        self._pop_to(0)


def _unique_attrs(attrs):
    """First value wins for a repeated attribute; a bare attribute has value ''."""
    seen = set()
    clean = []
    for name, value in attrs:
        if name not in seen:
            seen.add(name)
            clean.append((name, "" if value is None else value))
    return clean


def parse_html(body: str) -> _TreeBuilder:
    """Parse one page body into node columns (used by the shredder and in tests)."""
    builder = _TreeBuilder()
    builder.feed(body)
    builder.finish()
    return builder


def _shred_batches(batches, wanted=None):
    """mapInArrow body: (page_id, body) batches in, node batches out, bounded in size."""
    # Nodes hold no reference cycles, so that the collector would only walk them in vain.
    gc.disable()
    try:
        yield from _node_batches(batches, wanted)
    finally:
        gc.enable()


def _node_batches(batches, wanted=None):
    cols = {name: [] for name in _ARROW_SCHEMA.names}
    rows = 0
    for batch in batches:
        ids = batch.column("page_id").to_pylist()
        bodies = batch.column("body").to_pylist()
        for page_id, body in zip(ids, bodies):
            if body is None:
                continue
            tree = parse_html(body)
            if wanted is not None and not wanted(tree):
                continue
            n = len(tree.tags)
            cols["page_id"].extend([page_id] * n)
            cols["node_id"].extend(range(n))
            cols["end_id"].extend(tree.ends)
            cols["parent_id"].extend(tree.parents)
            cols["depth"].extend(tree.depths)
            cols["sibling_pos"].extend(tree.sibling)
            cols["tag"].extend(tree.tags)
            cols["attrs"].extend(tree.attrs)
            cols["text"].extend(tree.texts)
            cols["ancestors"].extend(tree.ancestors)
            cols["path"].extend(tree.paths)
            for name, values in zip(("in_table", "in_row", "in_section", "in_cells"), zip(*tree.places)):
                cols[name].extend(values)
            rows += n
            if rows >= 50_000:
                yield pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)
                cols = {name: [] for name in _ARROW_SCHEMA.names}
                rows = 0
    if rows:
        yield pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)


def shred_pages(pages: DataFrame, wanted: Callable[[_TreeBuilder], bool] | None = None) -> DataFrame:
    """A table of pages ``(page_id, body, ...)`` to the ``nodes`` table.

    Only ``page_id`` and ``body`` cross into Python. Callers filter pages
    before shredding: predicates do not pass through ``mapInArrow``. Pages
    are spread by ``page_id`` first so a file of few row groups still parses
    on every core. With ``wanted``, a test of the parsed page, other pages give no nodes.
    """
    src = pages.select("page_id", "body").where(F.col("body").isNotNull())
    n = src.sparkSession.conf.get("spark.sql.shuffle.partitions")
    src = src.repartition(int(n), "page_id")
    return src.mapInArrow(lambda batches: _shred_batches(batches, wanted), NODES_SCHEMA)


# ---------------------------------------------------------------------------
# Node predicates and queries
# ---------------------------------------------------------------------------

def elements(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("tag") != TEXT)


def attr(name: str) -> Column:
    return F.col("attrs")[name]


def class_tokens(col: Column | None = None) -> Column:
    """The class attribute as a list of tokens."""
    c = F.coalesce(attr("class") if col is None else col, F.lit(""))
    return F.filter(F.split(c, r"\s+"), lambda t: t != "")


def has_class(token: str) -> Column:
    """The element's class list contains ``token`` (case-sensitive)."""
    return F.array_contains(class_tokens(), token)


def class_is(value: str) -> Column:
    """The class attribute equals ``value`` exactly."""
    return F.coalesce(attr("class") == F.lit(value), F.lit(False))


def is_heading(tag_col: Column | None = None) -> Column:
    t = F.col("tag") if tag_col is None else tag_col
    return t.isin(*HEADINGS)


def descendants_of(nodes: DataFrame, anchors: DataFrame, anchor_col: str = "anchor_id") -> DataFrame:
    """Nodes inside the anchors: ``anchors(page_id, <anchor_col>)`` joined to every node below it.

    Each node is expanded once per ancestor and joined on ``(page_id,
    ancestor)``, so the cost is linear in nodes times depth and never
    quadratic within a page.
    """
    expanded = nodes.select("*", F.explode("ancestors").alias(anchor_col))
    return expanded.join(anchors, ["page_id", anchor_col])


def _steps_up(tags) -> Column:
    """How many steps up the nearest enclosing element with a tag in ``tags`` is, or null."""
    upwards = F.reverse("path")
    steps = [F.nullif(F.array_position(upwards, tag), F.lit(0)) for tag in tags]
    return F.least(*steps) if len(steps) > 1 else steps[0]


def nearest_ancestor(tags) -> Column:
    """Id of the nearest enclosing element whose tag is in ``tags``, or null."""
    return F.get("ancestors", (F.size("ancestors") - _steps_up(tags)).cast("int"))


def nearest_ancestor_index(tags) -> Column:
    """1-based position in ``ancestors`` of the nearest enclosing element with a tag in ``tags``, 0 if none."""
    return F.coalesce(F.size("ancestors") - _steps_up(tags) + 1, F.lit(0)).cast("int")


def _ancestor_keys(key: str, within_tags) -> Column:
    if within_tags is None:
        return F.explode("ancestors").alias(key)
    tags = list(within_tags)
    return F.explode(F.filter("ancestors", lambda _, i: F.get("path", i).isin(tags))).alias(key)


def inner_text(nodes: DataFrame, targets: DataFrame, key: str = "node_id", br_newline: bool = False,
               within_tags=None) -> DataFrame:
    """The text content of target elements: ``targets(page_id, <key>)`` → ``(page_id, <key>, text)``.

    Text nodes below each target are concatenated in document order. With
    ``br_newline`` a ``br`` element contributes a line break. When every
    target has a tag in ``within_tags``, each text node is expanded only to
    its ancestors of those tags, keeping the expansion near one row per text
    node. Targets without text get ``''``.
    """
    kinds = F.col("tag") == TEXT
    if br_newline:
        kinds = kinds | (F.col("tag") == "br")
    pieces = nodes.where(kinds).select(
        "page_id",
        F.col("node_id").alias("piece_id"),
        F.when(F.col("tag") == "br", F.lit("\n")).otherwise(F.col("text")).alias("piece"),
        _ancestor_keys(key, within_tags),
    )
    keys = targets.select("page_id", key).distinct()
    joined = pieces.join(keys, ["page_id", key])
    agg = joined.groupBy("page_id", key).agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("piece_id", "piece")))["piece"], "").alias("text")
    )
    return keys.join(agg, ["page_id", key], "left").select(
        "page_id", key, F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def collapse_ws(col: Column) -> Column:
    """White-space runs to one space, trimmed (Python's ``' '.join(s.split())``)."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def cell_content(nodes: DataFrame) -> DataFrame:
    """``(page_id, cell_id, text, href)`` of every table cell that holds text or a link.

    ``text`` is what ``inner_text`` gives, ``href`` that of the first ``a`` element below, as written (null if it has none).
    """
    inside = nodes.where(F.col("tag").isin(TEXT, "a") & (F.size("in_cells") > 0)).select(
        "page_id", "node_id", "tag", "text", attr("href").alias("href"), F.explode("in_cells").alias("cell_id")
    )
    pieces = F.sort_array(F.collect_list(F.when(F.col("tag") == TEXT, F.struct("node_id", "text"))))
    return inside.groupBy("page_id", "cell_id").agg(
        F.array_join(pieces["text"], "").alias("text"),
        F.min_by("href", F.when(F.col("tag") == "a", F.col("node_id"))).alias("href"),
    )
