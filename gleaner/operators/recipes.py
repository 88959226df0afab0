"""Staff from card and list pages, driven by a table of per-site recipes.

A recipe names the element that holds one person (tag and class) and how to
read the fields from that element's text tokens: the non-blank text pieces
below it in document order (a token per text node, as "stripped strings").
Fields come from a token position or from a scan of the tokens (the email
and phone finders of ``gleaner.functions.text``); the department is a
constant of the recipe. ``filter_people`` then drops records that are not
people.

Recipes are data: a small configuration table, one row per site style. It is
broadcast to the element rows (its size is fixed by configuration, not by
the collection), so adding a site adds a row, never a branch to the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.functions.text import find_emails, find_phones, flag_title, strip
from gleaner.functions.urls import resolve_url
from gleaner.operators.dom import TEXT, class_tokens

RECIPE_SCHEMA = T.StructType([
    T.StructField("recipe", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("cls", T.StringType()),
    T.StructField("name_token", T.IntegerType()),
    T.StructField("title_token", T.IntegerType()),
    T.StructField("email_token", T.IntegerType()),
    T.StructField("scan_phone", T.BooleanType()),
    T.StructField("department", T.StringType()),
    T.StructField("link", T.BooleanType()),
    T.StructField("min_name_len", T.IntegerType()),
    T.StructField("need_title", T.BooleanType()),
    T.StructField("name_not_title", T.BooleanType()),
])

# Recipes of the card-page routines that read fields from text tokens:
# (recipe, tag, class, name token, title token, email token (-1 scans), scan phone, department, link,
#  shortest name, title required, name must not look like a title).
DEFAULT_RECIPES = [
    ("div.person", "div", "person", 0, 1, -1, True, "Athletic Staff", False, 3, False, True),
    ("div.staff", "div", "staff", 0, 1, 2, False, "Athletic Staff", True, 3, False, True),
]


def default_recipes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_RECIPES, RECIPE_SCHEMA)


def record_tokens(nodes: DataFrame, records: DataFrame) -> DataFrame:
    """``(page_id, record_id, tokens)``: each record's stripped, non-blank text pieces in order."""
    # Pages without a record are left out before their texts are repeated for every element around them.
    texts = nodes.where(F.col("tag") == TEXT).select("page_id", "node_id", strip(F.col("text")).alias("piece"), "ancestors").where("piece <> ''")
    texts = texts.join(records.select("page_id").distinct(), "page_id", "left_semi").select("page_id", "node_id", "piece", F.explode("ancestors").alias("record_id"))
    joined = texts.join(records.select("page_id", "record_id"), ["page_id", "record_id"])
    return joined.groupBy("page_id", "record_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("node_id", "piece"))), lambda s: s["piece"]).alias("tokens")
    )


def extract_with_recipes(pages: DataFrame, nodes: DataFrame, recipes: DataFrame) -> DataFrame:
    """Staff records of every element matched by a recipe, before ``filter_people``.

    Output: url, row_seq, department, name, title, email, phone,
    profile_link, recipe, plus the recipe's filter settings.
    """
    elements = nodes.where(F.col("tag") != TEXT).select(
        "page_id", F.col("node_id").alias("record_id"), "tag", F.col("attrs")["class"].alias("cls_attr"),
    ).where("cls_attr is not null")
    # Most elements with a recipe's tag don't even contain its class; only the others are split into classes.
    matched = elements.join(F.broadcast(recipes), "tag").where(F.col("cls_attr").contains(F.col("cls"))).where(
        F.when(F.col("cls").contains(" "), F.col("cls_attr") == F.col("cls")).otherwise(
            F.array_contains(class_tokens(F.col("cls_attr")), F.col("cls"))
        )
    )
    tokens = record_tokens(nodes, matched)
    links = nodes.where((F.col("tag") == "a") & F.col("attrs")["href"].isNotNull()).select(
        "page_id", "node_id", F.col("attrs")["href"].alias("href"), "ancestors"
    ).join(matched.select("page_id").distinct(), "page_id", "left_semi").select(
        "page_id", "node_id", "href", F.explode("ancestors").alias("record_id")
    ).join(matched.select("page_id", "record_id"), ["page_id", "record_id"]).groupBy("page_id", "record_id").agg(
        F.min_by("href", "node_id").alias("href")
    )
    rec = matched.join(tokens, ["page_id", "record_id"], "left").join(links, ["page_id", "record_id"], "left")
    toks = F.coalesce(F.col("tokens"), F.array().cast("array<string>"))
    joined_tokens = F.array_join(toks, "\n")

    def token(i):
        return F.when(i >= 0, F.get(toks, i))

    rec = rec.join(pages.select("page_id", "url"), "page_id").select(
        "url", "page_id", "record_id", "recipe", "department", "min_name_len", "need_title", "name_not_title",
        F.coalesce(token(F.col("name_token")), F.lit("")).alias("name"),
        F.coalesce(token(F.col("title_token")), F.lit("")).alias("title"),
        F.when(F.col("email_token") >= 0, F.coalesce(token(F.col("email_token")), F.lit("")))
        .otherwise(find_emails(joined_tokens)).alias("email"),
        F.when(F.col("scan_phone"), find_phones(joined_tokens)).otherwise(F.lit("")).alias("phone"),
        F.when(F.col("link") & F.col("href").isNotNull(), resolve_url(F.col("url"), F.col("href"))).alias(
            "profile_link"
        ),
    )
    seq = F.row_number().over(Window.partitionBy("page_id").orderBy("record_id")) - 1
    return rec.withColumn("row_seq", seq.cast("int"))


def filter_people(records: DataFrame) -> DataFrame:
    """Drop records that are not people: names shorter than the recipe's minimum, names that look like
    titles where the recipe says so, empty names, and empty titles where the recipe needs one."""
    keep = (
        (F.col("name") != "")
        & (F.length("name") >= F.col("min_name_len"))
        & ~(F.col("need_title") & (F.col("title") == ""))
        & ~(F.col("name_not_title") & flag_title(F.col("name")))
    )
    return records.where(keep)
