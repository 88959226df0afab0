"""Line deduplication with a tree of line templates.

Lines are cut into sentences, and long sentences into halves, so that a passage is found inside a longer line
and text next to it stays. Every piece goes down a tree of fixed depth: first by its number of tokens, then by
its leading tokens, to a leaf of pieces that are built alike. Tokens with digits (dates, numbers, addresses,
ids) are variable fields everywhere. Inside a leaf, pieces share a template if their other tokens agree, too.
A line of a single sentence ("Posted by Anna Kent on 3 May") also gets templates in which one third of the tokens
after the leading ones is a variable field, so that lines which agree in most places meet.

A template found in several documents recurs; its pieces are dropped everywhere but in one document, so that
each passage stays in the corpus once. That is the document with the smallest id among those that keep at least
half of their pieces: others are mostly copies, which a later step may remove. Two documents are enough for equal
sentences. Short lines ("Thank you.") and lines with an open field are also written alike by chance, so that
their templates need more documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.session import cut_lineage

FIELD = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
# Five tokens or more, up to the first one that ends a sentence; what is left at the end of a line may be shorter.
SENTENCE = r"""(?s)\s*(?:\S+\s+){4}(?:\S+(?:(?<![.!?…"'”»)])|(?<=["'”»)])(?<![.!?…]["'”»)]))\s+)*+\S*\s*|.+"""
MIN_TOKENS = 5  # shorter pieces must stand in more documents to recur
MANY_DOCUMENTS = 5  # that a short line, or one with an open field, must stand in
HALVES_FROM = 16  # tokens; shorter sentences are compared whole: half of one says too little
LEADING = 2  # tokens that lead to a leaf, after the number of tokens
OPEN_FIELDS = 3  # parts of the other tokens, one of which may vary


def cut_lines(text: Column) -> Column:
    """The pieces of each line, with a line break as the last one; joined, they make the text and a line break."""

    def halve(sentence: Column) -> Column:
        def halves(words: Column) -> Column:
            half = F.shiftright(words, 1)
            first = F.concat(F.call_function("substring_index", sentence, F.lit(" "), half), F.lit(" "))
            return F.when(words >= HALVES_FROM, F.array(first, F.call_function("substring_index", sentence, F.lit(" "), half - words))).otherwise(F.array(sentence))

        words = F.octet_length(sentence) - F.octet_length(F.replace(sentence, F.lit(" "), F.lit(""))) + 1
        return F.get(F.transform(F.array(words), halves), F.lit(0))

    def cut(line: Column) -> Column:
        return F.concat(F.flatten(F.transform(F.regexp_extract_all(line, F.lit(SENTENCE), F.lit(0)), halve)), F.array(F.lit("\n")))

    return F.transform(F.split(text, "\n"), cut)


def leaf_templates(tokens: Column, whole_line: Column) -> Column:
    """The templates of a piece: the closed one first, then those with an open field.

    A template is a hash of the path to its leaf (number of tokens, leading tokens) and of the tokens that it fixes.
    """
    n = F.size(tokens)
    leaf = [n, F.slice(tokens, 1, LEADING)]
    rest = n - LEADING

    def without(part: int) -> Column:
        start, end = F.floor(rest * part / OPEN_FIELDS).cast("int"), F.floor(rest * (part + 1) / OPEN_FIELDS).cast("int")
        return F.xxhash64(*leaf, F.lit(part), F.slice(tokens, LEADING + 1, start), F.slice(tokens, end + LEADING + 1, n))

    closed = F.xxhash64(n, tokens)
    # The parts that stay fixed must say enough by themselves.
    generalises = whole_line & (n > MIN_TOKENS) & (n < HALVES_FROM)
    return F.when(generalises, F.array(closed, *[without(part) for part in range(OPEN_FIELDS)])).otherwise(F.array(closed))


def piece_templates(documents: DataFrame) -> DataFrame:
    """The templates of every piece but blank ones.

    ``doc_id``, ``text_hash``, ``piece`` (from 0 in the text), ``line``, ``of`` (pieces in the line),
    ``template``, ``weak`` (whether it takes many documents to recur).
    """

    def describe(pieces: Column, line: Column) -> Column:
        return F.transform(pieces, lambda piece: F.struct(line.alias("line"), (F.size(pieces) - 1).alias("of"), F.btrim(piece, F.lit(" \t\r\n")).alias("said")))

    def uneven(text: str) -> Column:
        return reduce(Column.__or__, [F.col(text).contains(space) for space in ("  ", "\t", "\r", "\f", "\v")])

    # What few texts hold is looked for in whole texts first.
    keys = [F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), F.xxhash64("text").alias("text_hash"), uneven("text").alias("uneven"), F.col("text").rlike("[0-9]").alias("digits")]
    # The keys stand in a step of their own, or else they are made again for every piece.
    texts = documents.select(*keys, "text")
    pieces = texts.select("doc_id", "text_hash", "uneven", "digits", F.posexplode(F.flatten(F.transform(cut_lines(F.col("text")), describe))).alias("piece", "found"))
    place = ["doc_id", "text_hash", "piece", "line", "of"]
    pieces = pieces.select(*place[:3], "uneven", "digits", "found.line", "found.of", "found.said").filter("said <> ''")
    said = F.when(F.col("uneven") & uneven("said"), F.regexp_replace("said", r"\s+", " ")).otherwise(F.col("said"))
    pieces = pieces.withColumn("said", said)
    plain = F.split("said", " ")
    tokens = F.split(F.regexp_replace("said", FIELD, "<*>"), " ")
    # Without enough words around its fields, as in a table of numbers, a piece is compared as it is.
    words = F.size(F.filter(tokens, lambda t: t != "<*>"))
    tokens = F.when(F.col("digits") & F.col("said").rlike("[0-9]"), F.when(words >= F.greatest(F.lit(MIN_TOKENS), F.size(tokens) / 2), tokens).otherwise(plain)).otherwise(plain)
    parsed = pieces.select(*place, tokens.alias("tokens"))
    found = parsed.select(*place, (F.size("tokens") < MIN_TOKENS).alias("short"), F.posexplode(leaf_templates(F.col("tokens"), F.col("of") == 1)).alias("open", "template"))
    return found.select(*place, "template", (F.col("short") | (F.col("open") > 0)).alias("weak"))


def recurring_templates(templates: DataFrame) -> DataFrame:
    """Templates that recur, with the smallest document that has them: ``template``, ``first_doc``."""
    strong = templates.filter("not weak").groupBy("template").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    weak = templates.filter("weak").select("template", "doc_id").distinct().groupBy("template").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))
    return strong.filter("first_doc <> last_doc").select("template", "first_doc").union(weak.filter(F.col("n") >= MANY_DOCUMENTS).select("template", "first_doc"))


def dropped_pieces(templates: DataFrame, recurring: DataFrame) -> DataFrame:
    """The pieces that go, once for each template that they are dropped by: ``doc_id``, ``text_hash``, ``piece``, ``line``, ``of``."""
    places = cut_lineage(templates.drop("weak").join(recurring, "template"), "recurring-pieces")
    lost = places.filter("doc_id <> first_doc").groupBy("doc_id", "text_hash").agg(F.count_distinct("piece").alias("lost"))
    # Every line has a line break, which counts as a piece of its own.
    sizes = templates.groupBy("doc_id", "text_hash").agg((F.max("piece") - F.max("line") + 1).alias("pieces"))
    copies = cut_lineage(lost.join(sizes, ["doc_id", "text_hash"]).filter(F.col("lost") > F.col("pieces") / 2).select("doc_id").distinct(), "copies")
    # Passages that such a copy would keep are kept by another document if there is one.
    unsafe = places.filter("doc_id = first_doc").join(copies, "doc_id", "left_semi").select("template").distinct()
    keepers = places.join(unsafe, "template", "left_semi").join(copies, "doc_id", "left_anti").groupBy("template").agg(F.min("doc_id").alias("keeper"))
    kept = places.join(keepers, "template", "left").filter(F.col("doc_id") != F.coalesce("keeper", "first_doc"))
    return kept.select("doc_id", "text_hash", "piece", "line", "of")


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with recurring lines, and recurring parts of lines, dropped from ``text``.

    ``dropped_lines`` tells how many lines lost text. Null and empty texts and blank lines stay as they are. Rows
    that repeat a document fare like it. Documents without an id count as one document, which comes last. Other
    columns are kept, but one named ``dropped_lines`` is replaced.
    """
    templates = cut_lineage(piece_templates(documents), "piece-templates")
    dropped = cut_lineage(dropped_pieces(templates, recurring_templates(templates)), "dropped-pieces")
    by_line = dropped.groupBy("doc_id", "text_hash", "line", "of").agg(F.collect_set("piece").alias("pieces"))
    # A line that loses all of its pieces loses its line break, too.
    pieces = F.when(F.size("pieces") == F.col("of"), F.array_append("pieces", F.array_max("pieces") + 1)).otherwise(F.col("pieces"))
    by_document = by_line.groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_text")).agg(F.flatten(F.collect_list(pieces)).alias("_dropped"), F.count("*").alias("_lines"))
    # The document's own columns stay in a struct, so that their names can't clash.
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    same = (F.coalesce("row.doc_id", F.lit((1 << 63) - 1)) == F.col("_doc")) & (F.xxhash64("row.text") == F.col("_text"))
    changed = F.col("_dropped").isNotNull()
    marked = rows.join(by_document.hint("merge"), same, "left").withColumn("_pieces", F.when(changed, F.flatten(cut_lines(F.col("row.text")))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_pieces") - 1), F.col("_dropped"))
    marked = marked.withColumn("_kept", F.when(changed, F.array_join(F.transform(kept, lambda i: F.get("_pieces", i)), "")))
    text = F.when(changed, F.left("_kept", F.length("_kept") - 1)).otherwise(F.col("row.text")).alias("text")
    return marked.select(
        *[text if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "dropped_lines"],
        F.coalesce(F.col("_lines").cast("int"), F.lit(0)).alias("dropped_lines"),
    )
