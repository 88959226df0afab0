"""Staff from pages that list people as cards, by recipes that say where each field stands.

A recipe is configuration: the element that holds one person, and below it the element of each field. Field rules
may pick a later match (``p#2``), a link's target (``a@href``) or one of several lines (``div.info|0``).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.text import strip
from gleaner.functions.urls import resolve_url
from gleaner.operators.dom import TEXT
from gleaner.operators.recipes import DEFAULT_RECIPES, record_tokens
from gleaner.operators.selectors import match_selectors
from gleaner.session import cut_lineage

RULE = re.compile(r"^(.*?)(?:#(\d+))?(@href)?(?:\|(\d+))?$")
FIELDS = ["name", "title", "email", "phone", "link"]


@dataclass(frozen=True)
class CardRecipe:
    name: str
    record: str
    fields: dict[str, str] = field(default_factory=dict)
    group: str = ""  # headings; the last one before a person is the department
    department: str = "Athletic Staff"
    split: str = ""  # what stands between title and name in the name field, the title first
    shortest_name: int = 1
    need_title: bool = False
    name_not_title: bool = False


# Card styles: record element, field elements.
CARD_RECIPES = [
    CardRecipe("testimonial grid", "div.testimonial-grid", {"name": "p.testimonial-grid-title"}, split="---"),
    CardRecipe("contact info", "div.contact-info", {"name": "div", "title": "p", "email": "p#2", "phone": "p#3"}),
    CardRecipe("card rows", "section.staff-directory div.row.no-gutters.w-100", {"name": "h5", "title": "div.card-text.small|0", "email": "div.card-text.small|1", "phone": "div.card-text.small|2"}, group="section.staff-directory h2", need_title=True),
    CardRecipe("narrow card rows", "section.staff-directory div.row.g-0.w-100", {"name": "h5", "title": "div.card-text.small|0", "email": "div.card-text.small|1", "phone": "div.card-text.small|2"}, group="section.staff-directory h2", need_title=True),
    CardRecipe("accordion", "div.accordion-tab-inner", {"name": "h3.accordion-tab-title", "email": "div.accordion-tab-content p a"}, department="", split=":"),
    CardRecipe("coach bios", "div.coach-bios-wrapper.clearfix div.span6", {"name": "div.info p", "link": "div.info p a@href", "title": "div.info p#2", "email": "div.info p#3", "phone": "div.info p#4"}, group="div.coach-bios-wrapper.clearfix h1"),
    CardRecipe("profile list", "ul.lw_widget_results_profiles li", {"name": "h4.lw_profiles_name", "link": "h4.lw_profiles_name a@href", "title": "div.lw_profiles_title", "phone": "a.lw_profiles_phone", "email": "a.lw_profiles_email@href"}),
    CardRecipe("contact rows", "li.views-row", {"name": "h3", "title": ".contact--left p|0", "email": "div.contact--email", "phone": "div.contact--phone"}),
    CardRecipe("directory members", "div.staff-directory > div.member", {"name": "div.name a", "link": "div.name a@href", "title": "div.name|1", "phone": "div.phone", "email": "div.email"}, group="div.staff-directory > div.category"),
    CardRecipe("employee blocks", "div.empBlock", {"name": "h3", "link": "h3 a@href", "title": "div.position", "phone": "div.phone", "email": "div.email"}, department="Athletic Coaches"),
    CardRecipe("directory items", "article.directory_item", {"name": "h3", "link": "h3 a@href", "title": "span.directory_item_position", "email": "a.contact_card_type_link_email", "phone": "a.contact_card_type_link_phone"}),
    CardRecipe("user positions", "div.gridFourth.ng-scope", {"name": "p strong", "title": "span[ng-if=user.positions.position1]", "email": "span[ng-if=user.email] a@href", "phone": "span[ng-if=user.phone]"}, name_not_title=True),
    CardRecipe("list items", "div[role=listitem]", {"name": "h2", "title": "p", "phone": "p#2", "email": "p#3"}, shortest_name=4),
    CardRecipe("staff groups", "div.staffGroup p", {"name": "|0", "title": "|1", "link": "a@href"}, group="div.staffGroup h4"),
    CardRecipe("employee details", "div.employee__details", {"name": "h2", "title": "h3", "phone": "div.employee__details-info a", "email": "div.employee__details-info a#2|0"}),
    CardRecipe("role articles", "article[role=article]", {"name": "div.views-field-title", "link": "div.views-field-title a@href", "title": "div.views-field-person-role", "email": "div.views-field-email", "phone": "div.views-field-phone-number"}),
    CardRecipe("profile rows", "div.views-row", {"name": "div.aProfile-name", "title": "div.aProfile-title", "email": "div.aProfile-email", "phone": "div.aProfile-phone"}),
    CardRecipe("coaching lists", "div.item-list li", {"name": "div.name", "title": "div.coaching-title"}, group="div.item-list h3"),
    CardRecipe("grid units", "div.flex-grid-unit", {"name": "div.rtedit.name", "title": "div.rtedit.title", "email": "div.email", "phone": "div.phone"}),
    CardRecipe("addresses", "address", {"name": "|0", "title": "|1", "email": "a@href", "phone": "p[id=phone-number]"}),
]


def _compile(recipes: list[CardRecipe]) -> tuple[dict[str, str], list[tuple]]:
    """Selectors by name, and for each field its selector's name and what to take from it."""
    selectors, rules = {}, []
    for recipe in recipes:
        selectors[f"{recipe.name}/record"] = recipe.record
        if recipe.group:
            selectors[f"{recipe.name}/group"] = recipe.group
        for name, written in recipe.fields.items():
            selector, nth, href, line = RULE.match(written).groups()
            selectors[f"{recipe.name}/{name}"] = f"{recipe.record} {selector}".strip()
            rules.append((f"{recipe.name}/{name}", int(nth or 1), bool(href), int(line) if line else None))
    return selectors, rules


def record_selectors() -> dict[str, str]:
    """The elements that hold one person each in any of the library's recipes."""
    by_class = {recipe: f"{tag}.{cls}" for recipe, tag, cls, *_ in DEFAULT_RECIPES}
    return by_class | {recipe.name: recipe.record for recipe in CARD_RECIPES}


def read_cards(pages: DataFrame, nodes: DataFrame, recipes: list[CardRecipe] | None = None) -> DataFrame:
    """People of all elements that a recipe matches, before ``filter_people``, whose settings are added as columns.

    ``url``, ``row_seq`` (from 0 per page, in document order), ``department``, ``name``, ``title``, ``email``,
    ``phone``, ``profile_link``, ``recipe``. Fields without an element are ''; records without a name are left out.
    """
    recipes = CARD_RECIPES if recipes is None else recipes
    spark = nodes.sparkSession
    selectors, rules = _compile(recipes)
    # The recipes are configuration of a few kB, whatever the pages.
    rules = F.broadcast(spark.createDataFrame(rules, "selector string, nth int, href_of boolean, line int"))
    settings = [(r.name, r.department, r.split, bool(r.group), r.shortest_name, r.need_title, r.name_not_title) for r in recipes]
    settings = F.broadcast(spark.createDataFrame(settings, "recipe string, constant string, split string, grouped boolean, min_name_len int, need_title boolean, name_not_title boolean"))

    marks = cut_lineage(match_selectors(nodes, selectors).select("page_id", "node_id", "selector", F.split_part("selector", F.lit("/"), F.lit(1)).alias("recipe"), F.split_part("selector", F.lit("/"), F.lit(2)).alias("role")), "marks")
    lines = record_tokens(nodes, marks.select("page_id", F.col("node_id").alias("record_id")).distinct()).withColumnRenamed("record_id", "node_id")
    said = marks.join(lines, ["page_id", "node_id"], "left")
    records = marks.where("role = 'record'").select("page_id", "recipe", F.col("node_id").alias("record_id"))

    # A field belongs to the innermost record around it.
    places = nodes.where(F.col("tag") != TEXT).select("page_id", "node_id", F.col("attrs")["href"].alias("href"), "ancestors")
    fields = said.where("role not in ('record', 'group')").join(rules, "selector").join(places, ["page_id", "node_id"])
    around = fields.select("*", F.explode(F.array_append("ancestors", F.col("node_id"))).alias("record_id")).drop("ancestors")
    fields = around.join(records, ["page_id", "recipe", "record_id"])
    fields = fields.groupBy("page_id", "recipe", "role", "node_id").agg(F.max("record_id").alias("record_id"), *[F.first(c).alias(c) for c in ("tokens", "nth", "href_of", "line", "href")])
    place = F.row_number().over(Window.partitionBy("page_id", "recipe", "role", "record_id").orderBy("node_id"))
    target = F.when(F.col("role") == "email", F.regexp_replace("href", r"^mailto:|\?.*$", "")).otherwise(F.col("href"))
    value = F.when(F.col("href_of"), target).when(F.col("line").isNotNull(), F.get("tokens", F.col("line"))).otherwise(F.array_join("tokens", " "))
    values = fields.withColumn("place", place).where("place = nth").withColumn("value", value)
    people = values.groupBy("page_id", "recipe", "record_id").agg(*[F.coalesce(F.max(F.when(F.col("role") == f, F.col("value"))), F.lit("")).alias(f) for f in FIELDS])

    headings = said.where("role = 'group'").select("page_id", "recipe", F.col("node_id").alias("record_id"), F.array_join("tokens", " ").alias("heading"))
    rows = people.unionByName(headings, allowMissingColumns=True)
    before = Window.partitionBy("page_id", "recipe").orderBy("record_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("heading", F.last("heading", ignorenulls=True).over(before)).where(F.col("name").isNotNull()).join(settings, "recipe")
    cut = (F.col("split") != "") & F.col("name").contains(F.col("split"))
    first, rest = F.split_part("name", F.col("split"), F.lit(1)), F.split_part("name", F.col("split"), F.lit(2))
    rows = rows.withColumn("title", F.when(cut, strip(first)).otherwise(F.col("title"))).withColumn("name", F.when(cut, strip(rest)).otherwise(F.col("name"))).where("name <> ''")
    seq = F.row_number().over(Window.partitionBy("page_id").orderBy("record_id", "recipe")) - 1
    return rows.join(pages.select("page_id", "url"), "page_id").select(
        "url", seq.alias("row_seq"), F.when(F.col("grouped"), F.coalesce("heading", F.lit(""))).otherwise(F.col("constant")).alias("department"), "name", "title", "email", "phone",
        F.when(F.col("link") != "", resolve_url(F.col("url"), F.col("link"))).alias("profile_link"), "recipe", "min_name_len", "need_title", "name_not_title",
    )
