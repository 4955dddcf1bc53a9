"""Product detail pages: the wide detail row, label/value maps, bullets, variants.

A detail page yields a row only when ``span#productTitle`` has text; the
product id comes from the page's original URL path.  Variant expansion walks
the product -> variant graph level by level from seed pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import py_strip
from shoplens.functions.urls import product_id
from shoplens.operators.select import BODIES, C, Field, Part, S
from shoplens.operators.trees import bound
from shoplens.sources.captures import NodeStore

SOURCE = "Amazon"
MAX_VARIANTS = 3    # variant links followed per product

TITLE = Field("title", (S("span", id="productTitle"),))

DETAIL_FIELDS = [
    TITLE,
    Field("price", (S("span", "a-price"), S("span", "a-offscreen"))),
    Field("brand", (S("a", id="bylineInfo"),)),
    Field("rating", (S("i", "a-icon a-icon-star"), S("span", "a-icon-alt"))),
    Field("image_urls", (S("ul", "regularAltImageViewLayout"), S("li"), S("img")), "attr:src", many=True),
    Field("variant_ids", (S("li", has="data-csa-c-item-id"),), "attr:data-csa-c-item-id", many=True),
    Field("ships_from", (S(id="fulfillerInfoFeature_feature_div"), S(cls="offer-display-feature-text-message"))),
    Field("sold_by", (S(id="merchantInfoFeature_feature_div"), S(cls="offer-display-feature-text-message"))),
]

BULLET_SPANS = (S(id="feature-bullets"), S("ul"), S("li"), S("span"))
DETAIL_BULLETS_SCOPE = S(id="detailBullets_feature_div")
OVERVIEW_ROWS = (S(id="productOverview_feature_div"), S("tr"))
FALLBACK_ROWS = (S(cls="prodDetTable"), S("tr"))
CELLS = (Field("label", (C("td", nth=1), S("span"))), Field("value", (C("td", nth=2), S("span"))))
BOLD = S(cls="a-text-bold")

PARTS = (
    *DETAIL_FIELDS, BODIES,
    Field("bullet_labels", (DETAIL_BULLETS_SCOPE, BOLD), many=True),
    Field("bullet_values", (DETAIL_BULLETS_SCOPE, BOLD, S("span", after=True)), many=True),
    Part("overview_rows", OVERVIEW_ROWS, CELLS),
    Part("fallback_rows", FALLBACK_ROWS, CELLS),
    Field("bullets", BULLET_SPANS, "own"),
    Field("description", (S(id="productDescription"), S()), "own"),
)


def _without(arr: F.Column, value: F.Column) -> F.Column:
    return F.filter(arr, lambda x: ~x.eqNullSafe(value))


def detail_pages(captures: DataFrame) -> DataFrame:
    """Usable detail pages with their metadata, product id and parts."""
    return NodeStore.parts(captures, "detail", PARTS).withColumn("product_id", product_id("original_url"))


def titled_pages(captures: DataFrame) -> DataFrame:
    return detail_pages(captures).filter(F.col("title").isNotNull())


def product_details(captures: DataFrame) -> DataFrame:
    """One wide row per titled product page."""
    variants = _without(F.col("variant_ids"), F.col("product_id"))
    return titled_pages(captures).select(
        "page_id", "product_id", py_strip("title").alias("product_name"),
        py_strip("price").alias("price"), py_strip("brand").alias("brand"), "rating",
        py_strip("rating").alias("review_count"),
        F.size("image_urls").cast("int").alias("num_of_images"), "image_urls",
        F.col("image_urls").alias("variant_image_urls"),
        variants.alias("variant_product_ids"), F.size(variants).cast("int").alias("variant_count"),
        py_strip("ships_from").alias("ships_from"), py_strip("sold_by").alias("sold_by"),
        F.col("is_variant").alias("is_variation"), "main_product_id",
        F.col("original_url").alias("product_url"), F.lit(SOURCE).alias("source"),
        F.date_format("fetched_at", "yyyy-MM-dd").alias("scrapeddate"),
        F.date_format("fetched_at", "HH:mm:ss").alias("scrapedtime"),
        "task_id", "run_id", "scraper_name", "fetched_at")


def _last_of_each_label(pairs: F.Column) -> F.Column:
    """``pairs`` (label, value) without those whose label comes again."""
    return bound(pairs, lambda all_pairs: F.filter(all_pairs, lambda pair, i: ~F.exists(
        F.slice(all_pairs, i + 2, F.size(all_pairs)), lambda later: later["label"] == pair["label"])))


def detail_bullet_pairs(captures: DataFrame) -> DataFrame:
    """Detail-bullet labels paired with values by position; last label wins."""
    labels, values = (F.transform(name, py_strip) for name in ("bullet_labels", "bullet_values"))
    pairs = F.slice(F.zip_with(labels, values, lambda label, value: F.struct(label.alias("label"), value.alias("value"))),
                    1, F.least(F.size("bullet_labels"), F.size("bullet_values")))
    return titled_pages(captures).select("page_id", F.inline(_last_of_each_label(pairs)))


def detail_info_rows(captures: DataFrame) -> DataFrame:
    """Overview-table label/value pairs, with the fallback table when absent."""
    def cell(row: F.Column, name: str) -> F.Column:
        return F.coalesce(py_strip(row[name]), F.lit("")).alias(name)

    rows = F.when(F.size("overview_rows") > 0, F.col("overview_rows")).otherwise(F.col("fallback_rows"))
    pairs = F.filter(F.transform(rows, lambda row: F.struct(cell(row, "label"), cell(row, "value"))), lambda p: (p["label"] != "") & (p["value"] != ""))
    return titled_pages(captures).select("page_id", F.inline(_last_of_each_label(pairs)))


def detail_bullets(captures: DataFrame) -> DataFrame:
    """Feature bullets in order (stripped, blanks dropped) and the description."""
    bullets = F.filter(F.transform("bullets", py_strip), lambda t: t != "")
    return (titled_pages(captures).select("page_id", bullets.alias("bullets"), py_strip(F.array_join("description", " ")).alias("product_description"))
            .select("page_id", "bullets", F.size("bullets").cast("int").alias("n_bullets"), "product_description"))


def untitled_detail_pages(captures: DataFrame) -> DataFrame:
    """Usable detail pages without a product title."""
    return (detail_pages(captures).filter(F.col("title").isNull())
            .select("page_id", "product_id", F.col("original_url").alias("request_url")))


def variant_links(captures: DataFrame, k: int = MAX_VARIANTS) -> DataFrame:
    """First ``k`` variant ids (own id removed, repeats kept) of titled pages."""
    links = F.posexplode(F.slice(_without(F.col("variant_ids"), F.col("product_id")), 1, k)).alias("at", "variant_id")
    return (titled_pages(captures).select("page_id", "product_id", links)
            .select("page_id", "product_id", (F.col("at") + 1).cast("int").alias("rank"), "variant_id"))


def expand_variants(captures: DataFrame, k: int = MAX_VARIANTS, max_levels: int | None = None) -> DataFrame:
    """Breadth-first variant expansion from seed product pages.

    Links of a product come from its lowest-page_id titled page.  Seeds are
    the products of titled non-variant pages (level 0, not marked visited).
    Each level follows the links of the previous one; visited ids are
    dropped and an id reached twice keeps its lowest (parent, rank).  The
    loop ends on an empty level; each level is checkpointed.
    """
    pages = titled_pages(captures).filter(F.col("product_id").isNotNull())
    first_page = (pages.groupBy("product_id").agg(F.min("page_id").alias("page_id")))
    links = (variant_links(captures, k).join(first_page, ["product_id", "page_id"], "left_semi")
             .select(F.col("product_id").alias("parent_id"), "rank", "variant_id"))
    links = links.checkpoint()
    frontier = pages.filter(~F.col("is_variant")).select("product_id").distinct()
    visited = None      # each level's ids are written once and added to it
    level = 0
    while max_levels is None or level < max_levels:
        level += 1
        reach = frontier.join(links, frontier["product_id"] == links["parent_id"]).select(
            F.col("variant_id").alias("product_id"), "parent_id", "rank")
        if visited is not None:
            reach = reach.join(visited.select("product_id"), "product_id", "left_anti")
        new = (reach.groupBy("product_id")
               .agg(F.min(F.struct("parent_id", "rank")).alias("_via"))
               .select("product_id", F.lit(level).alias("level"),
                       F.col("_via.parent_id").alias("parent_id"),
                       F.col("_via.rank").cast("int").alias("rank")))
        new = new.checkpoint()
        if new.isEmpty():
            break
        visited = new if visited is None else visited.unionByName(new)
        frontier = new.select("product_id")
    if visited is None:
        return captures.sparkSession.createDataFrame(
            [], "product_id string, level int, parent_id string, rank int")
    return visited.select("product_id", F.col("level").cast("int").alias("level"), "parent_id", "rank")


def url_product_ids(captures: DataFrame) -> DataFrame:
    """Product id of every distinct detail original_url."""
    return (captures.filter(F.col("kind") == "detail").select("original_url").distinct()
            .select("original_url", product_id("original_url").alias("product_id")))


# Reference SQL (DuckDB) over a ``captures`` view.
URL_PRODUCT_ID_SQL = """
WITH u AS (SELECT DISTINCT original_url FROM captures WHERE kind = 'detail'),
p AS (
  SELECT original_url,
         regexp_replace(regexp_replace(regexp_extract(original_url, '^([^?#]*)', 1),
                                       '^[A-Za-z][A-Za-z0-9+.-]*:', ''), '^//[^/]*', '') AS path
  FROM u
)
SELECT original_url,
       CASE WHEN starts_with(path, '/dp') THEN string_split(path, '/')[3]
            ELSE string_split(path, '/')[4] END AS product_id
FROM p
"""
