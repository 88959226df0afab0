"""Runnable jobs over stored directory pages: cells, layouts, and staff rows per layout.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the collection's
tables, and returns a DataFrame. Pages are the usable snapshot of each URL
(status 200), parsed once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.operators import directory as D
from gleaner.operators.cells import table_cells_full
from gleaner.operators.layout import classify_layout, validate_layout
from gleaner.plans.common import PageSet, materialize
from gleaner.sources.tables import read_table


def shred_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nodes table of every usable page, with the page URL."""
    ps = PageSet.from_tables(spark, data_dir, html=False)
    return ps.nodes.join(ps.pages.select("page_id", "url"), "page_id").select(
        "url", "page_id", "node_id", "end_id", "parent_id", "depth", "sibling_pos", "tag", "attrs", "text"
    )


def table_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table cell of every usable page, positioned, with text and first link."""
    ps = PageSet.from_tables(spark, data_dir, html=False)
    return table_cells_full(ps.nodes).join(ps.pages.select("page_id", "url"), "page_id").select(
        "url", "page_id", "table_pos", "row_pos", "col_pos", "tag", "section", "row_class", "text", "href"
    )


def classify_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout of each usable HTML page: toggle, category, sections, roster or unknown."""
    ps = PageSet.usable_html(spark, data_dir)
    return classify_layout(ps.pages, ps.nodes)


def validate_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each HTML page's layout and the reason it fails that layout's requirements, if any."""
    ps = PageSet.usable_html(spark, data_dir)
    return validate_layout(ps.pages, ps.nodes)


def extract_layout(ps: PageSet, layout: str, find_names: bool = False) -> DataFrame:
    """Staff rows of the pages of one layout, by that layout's extractor."""
    pages = ps.layout_pages(layout)
    cells = ps.layout_cells(layout)
    if layout == "sections":
        return D.extract_sections(pages, ps.nodes, cells, find_names)
    if layout == "toggle":
        return D.extract_toggle(pages, cells, find_names)
    if layout == "category":
        return D.extract_category_rows(pages, ps.nodes, cells, find_names)
    return D.extract_roster(pages, cells, find_names)


def extract_sections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff of pages whose staff-directory sections each hold a heading and a table."""
    return extract_layout(PageSet.usable_html(spark, data_dir), "sections")


def extract_toggle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff of toggle-view pages: one table per department."""
    return extract_layout(PageSet.usable_html(spark, data_dir), "toggle")


def extract_category_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff of single-table pages where category rows open departments."""
    return extract_layout(PageSet.usable_html(spark, data_dir), "category")


def extract_roster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff of roster tables whose first cell holds name and title on separate lines."""
    return extract_layout(PageSet.usable_html(spark, data_dir), "roster")


TABLE_LAYOUTS = ("sections", "toggle", "category", "roster")


def extract_other_pages(seeds: DataFrame, ps: PageSet) -> DataFrame:
    """Staff of pages without a known layout: by the table type that their seed declares, else as cards."""
    from gleaner.operators.older_tables import extract_headed_tables, extract_inline_departments
    from gleaner.operators.recipes import default_recipes, extract_with_recipes, filter_people

    declared = seeds.groupBy("url").agg(F.max("table_type").alias("table_type"))
    pages = materialize(ps.layout_pages("unknown").join(declared, "url", "left"), "other-pages")
    ps.read_unknown_layouts()
    kind = F.coalesce("table_type", F.lit(""))

    def of(some: DataFrame, rows: DataFrame) -> DataFrame:
        return rows.join(some.select("page_id"), "page_id", "left_semi")

    headed, inline = pages.where(kind.isin("type_b", "type_b_b")), pages.where(kind == "type_a")
    cards = pages.where(~kind.isin("type_a", "type_b", "type_b_b"))
    combined = headed.select("page_id", (kind == "type_b_b").alias("combined"))
    cells = ps.layout_cells("unknown")
    people = filter_people(extract_with_recipes(cards, of(cards, ps.nodes), default_recipes(pages.sparkSession)))
    return (
        extract_headed_tables(headed, of(headed, ps.nodes), of(headed, cells), combined, find_names=True).withColumn("layout", F.lit("headed tables"))
        .unionByName(extract_inline_departments(inline, of(inline, ps.nodes), of(inline, cells)).withColumn("layout", F.lit("inline departments")))
        .unionByName(people.select(*D.STAFF_COLUMNS).withColumn("layout", F.lit("cards")))
    )


def extract_staff_feeds(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Staff of the listings whose usable body is a grouped staff feed or a people feed."""
    from gleaner.operators.feeds import extract_grouped_json, extract_people_json
    from gleaner.operators.listings import is_usable
    from gleaner.sources.snapshots import usable_snapshot_keys

    usable = snapshots.where(is_usable(F.col("status"), F.col("body"))).join(listings.select("url").distinct(), "url", "left_semi")
    feeds = usable_snapshot_keys(usable, (200, 202)).where(~F.col("is_html")).select("page_id")
    bodies = materialize(snapshots.select("url", "page_id", "body").join(feeds, "page_id", "left_semi"), "feeds")
    people = extract_people_json(bodies).withColumn("profile_link", F.lit(None).cast("string"))
    staff = extract_grouped_json(bodies).select(*D.STAFF_COLUMNS).unionByName(people.select(*D.STAFF_COLUMNS))
    return staff.withColumn("layout", F.lit("staff feed"))


def extract_staff(listings: DataFrame, ps: PageSet, snapshots: DataFrame) -> DataFrame:
    """Staff of all listings ``(url, school_id, school_name, table_type)``, stamped with the school: pages are read by
    their layout or else by the table type that the seed declares, feeds by their form."""
    staff = extract_other_pages(listings, ps).unionByName(extract_staff_feeds(listings, snapshots))
    for kind in TABLE_LAYOUTS:
        staff = staff.unionByName(extract_layout(ps, kind, find_names=True).withColumn("layout", F.lit(kind)))
    columns = ["school_id", "school_name", "url", "layout", *D.STAFF_COLUMNS[1:]]
    return staff.join(listings.select("url", "school_id", "school_name"), "url").select(*columns)


def extract_staff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who works in each department of each school: every seed's directory page, routed by layout, and staff feeds.

    Seeds with a usable page are joined on the trimmed URL; the page's layout
    picks the extractor, and each staff row is stamped with the school.
    """
    from gleaner.operators.listings import school_listings
    from gleaner.plans.ledger import load_seeds

    seeds = load_seeds(read_table(spark, data_dir, "seeds"))
    snapshots = read_table(spark, data_dir, "snapshots")
    listings = materialize(school_listings(seeds, snapshots), "listings")
    return extract_staff(listings, PageSet.from_tables(spark, data_dir, urls=listings), snapshots)


def staff_rejects_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every visitable school from which no staff could be read, with the reason, written as a table (overwrite)."""
    from gleaner.operators.listings import staff_rejects
    from gleaner.plans.common import output_path
    from gleaner.plans.ledger import load_seeds
    from gleaner.sources.sinks import write_table

    seeds = load_seeds(read_table(spark, data_dir, "seeds"))
    rejects = staff_rejects(seeds, read_table(spark, data_dir, "snapshots"), extract_staff_job(spark, data_dir))
    target = out or output_path(spark, "rejects")
    write_table(rejects, target, mode="overwrite")
    return spark.read.schema(rejects.schema).parquet(target)


def staff_tenure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each person was first and last seen on their school's listing, from every usable fetch of it."""
    from gleaner.operators.listings import is_usable, school_listings, staff_tenure
    from gleaner.plans.ledger import load_seeds

    seeds = load_seeds(read_table(spark, data_dir, "seeds"))
    snapshots = read_table(spark, data_dir, "snapshots")
    listings = school_listings(seeds, snapshots)
    # Each fetch is read as a page of its own: its id becomes part of its address.
    own_url = F.concat("url", F.lit("#"), F.col("page_id").cast("string")).alias("url")
    usable = snapshots.where(is_usable(F.col("status"), F.col("body"))).join(listings.select("url").distinct(), "url", "left_semi")
    keys = materialize(usable.select("url", "page_id", "final_url", "fetched_at", F.regexp_like("body", F.lit(r"(?U)^\s*<")).alias("is_html")), "fetches")
    by_fetch = materialize(keys.join(listings, "url").select("school_id", "school_name", "table_type", own_url), "listings")
    pages = keys.where("is_html").select(own_url, "page_id", "final_url", "fetched_at")
    fetches = snapshots.select(own_url, *[c for c in snapshots.columns if c != "url"])
    staff = extract_staff(by_fetch, PageSet(snapshots, pages), fetches)
    return staff_tenure(staff, keys.select(own_url, "page_id", "fetched_at"))


def school_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per school: its college statistics, programmes and staff."""
    from gleaner.operators.comparisons import latest_institutions
    from gleaner.operators.listings import school_statistics
    from gleaner.plans.feeds import export_programs_job
    from gleaner.sources.snapshots import paged_results

    institutions = latest_institutions(paged_results(read_table(spark, data_dir, "responses")))
    return school_statistics(read_table(spark, data_dir, "seeds"), institutions, export_programs_job(spark, data_dir), extract_staff_job(spark, data_dir))


def declared_seeds(spark: SparkSession, data_dir: str, types) -> DataFrame:
    """Seeds declared with one of the older table types: (school_id, url trimmed, table_type).

    The older sheet is read without the enabled filter: a declared type is
    itself the request to read the page.
    """
    from gleaner.sources.snapshots import trimmed

    seeds = read_table(spark, data_dir, "seeds")
    url = trimmed(F.col("url"))
    return (
        seeds.where(F.col("table_type").isin(*types) & F.col("url").isNotNull() & (url != ""))
        .select("school_id", url.alias("url"), "table_type")
        .dropDuplicates(["school_id"])
    )


def extract_headed_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff of type B pages: departments from the heading before each table; type_b_b splits name - title."""
    from gleaner.operators.older_tables import extract_headed_tables

    declared = declared_seeds(spark, data_dir, ["type_b", "type_b_b"])
    ps = PageSet.from_tables(spark, data_dir, urls=declared)
    combined = ps.pages.join(declared, "url").groupBy("page_id").agg(
        F.max(F.col("table_type") == "type_b_b").alias("combined")
    )
    staff = extract_headed_tables(ps.pages, ps.nodes, ps.cells, combined)
    schools = declared.groupBy("url").agg(F.min("school_id").alias("school_id"))
    return staff.join(schools, "url").select(*D.STAFF_COLUMNS, "school_id")


def extract_inline_departments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff of type A pages: headerless tables whose departments are one-cell rows."""
    from gleaner.operators.older_tables import extract_inline_departments

    declared = declared_seeds(spark, data_dir, ["type_a"])
    ps = PageSet.from_tables(spark, data_dir, urls=declared)
    staff = extract_inline_departments(ps.pages, ps.nodes, ps.cells)
    schools = declared.groupBy("url").agg(F.min("school_id").alias("school_id"))
    return staff.join(schools, "url").select(*D.STAFF_COLUMNS, "school_id")


RECIPE_OUTPUT = ["url", "row_seq", "department", "name", "title", "email", "phone", "profile_link", "recipe"]


def _card_records(spark: SparkSession, data_dir: str, recipes: DataFrame | None) -> DataFrame:
    """Records of the given recipes, or else of all that the library has."""
    from gleaner.operators.cards import read_cards, record_selectors
    from gleaner.operators.recipes import default_recipes, extract_with_recipes
    from gleaner.operators.selectors import SelectorIndex

    if recipes is not None:
        ps = PageSet.usable_html(spark, data_dir)
        return extract_with_recipes(ps.pages, ps.nodes, recipes)
    # All pages are parsed; those on which no recipe finds anybody need not be stored.
    ps = PageSet.usable_html(spark, data_dir, wanted=SelectorIndex(record_selectors()).matches_page)
    records = extract_with_recipes(ps.pages, ps.nodes, default_recipes(spark)).unionByName(read_cards(ps.pages, ps.nodes), allowMissingColumns=True)
    seq = F.row_number().over(Window.partitionBy("url").orderBy("recipe", "row_seq")) - 1
    return records.withColumn("row_seq", seq)


def extract_with_recipes_job(spark: SparkSession, data_dir: str, recipes: DataFrame | None = None) -> DataFrame:
    """Staff records of card and list pages read by recipes, before dropping non-people."""
    return _card_records(spark, data_dir, recipes).select(*RECIPE_OUTPUT)


def filter_people_job(spark: SparkSession, data_dir: str, recipes: DataFrame | None = None) -> DataFrame:
    """Card-page staff records with non-people dropped by each recipe's filters."""
    from gleaner.operators.recipes import filter_people

    return filter_people(_card_records(spark, data_dir, recipes)).select(*RECIPE_OUTPUT)


def _staff_from(seeds: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Staff of the seeds' listings among the given snapshots."""
    from gleaner.operators.listings import school_listings
    from gleaner.sources.snapshots import usable_snapshot_keys

    listings = materialize(school_listings(seeds, snapshots), "listings")
    keys = usable_snapshot_keys(snapshots).where(F.col("is_html")).drop("is_html")
    keys = keys.join(listings.select("url").distinct(), "url", "left_semi")
    return extract_staff(listings, PageSet(snapshots, keys), snapshots)


def replace_staff_by_school_job(spark: SparkSession, data_dir: str, as_of=None, school_ids=None,
                                out: str | None = None) -> DataFrame:
    """Refresh a saved staff table school by school.

    The saved table is the staff extracted from the fetches made before
    ``as_of`` (default: 30 days into the collection). The listed schools (default:
    every school whose usable page changed since) lose all their saved rows
    and get the rows extracted from their latest pages; other schools keep
    theirs. The result is written to a new table (overwrite) and read back.
    """
    import datetime as dt

    from gleaner.operators.listings import school_listings
    from gleaner.plans.common import output_path
    from gleaner.plans.ledger import load_seeds
    from gleaner.sources.sinks import replace_by_key, write_table
    from gleaner.sources.snapshots import usable_snapshot_keys

    seeds = load_seeds(read_table(spark, data_dir, "seeds"))
    snapshots = read_table(spark, data_dir, "snapshots")
    if as_of is None:
        first = snapshots.agg(F.min("fetched_at")).first()[0]
        as_of = (first or dt.datetime(1970, 1, 1)) + dt.timedelta(days=30)
    earlier = snapshots.where(F.col("fetched_at") < F.lit(as_of))
    saved = materialize(_staff_from(seeds, earlier), "staff-saved")
    if school_ids is None:
        then = usable_snapshot_keys(earlier, (200, 202)).select("url", F.col("page_id").alias("then_id"))
        now = usable_snapshot_keys(snapshots, (200, 202)).select("url", F.col("page_id").alias("now_id"))
        changed = now.join(then, "url", "left").where(
            F.col("then_id").isNull() | (F.col("then_id") != F.col("now_id"))
        )
        listed = school_listings(seeds, changed).select("school_id").distinct()
    else:
        listed = spark.createDataFrame([(int(s),) for s in school_ids], "school_id long")
    fresh = _staff_from(seeds.join(listed, "school_id", "left_semi"), snapshots)
    replaced = replace_by_key(saved, fresh, ["school_id"], drop_keys=listed)
    target = out or output_path(spark, "staff")
    write_table(replaced, target, mode="overwrite")
    return spark.read.schema(replaced.schema).parquet(target)


def mark_visited_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visitable seed with its staff row count and whether its collection produced anyone."""
    from gleaner.operators.ordered import mark_visited
    from gleaner.plans.ledger import load_seeds

    seeds = load_seeds(read_table(spark, data_dir, "seeds"))
    return mark_visited(seeds, extract_staff_job(spark, data_dir))


def build_profile_frontier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile job per profile link found in the extracted staff, ready for the profile fetch phase."""
    from gleaner.operators.ledger import build_profile_frontier

    return build_profile_frontier(extract_staff_job(spark, data_dir))
