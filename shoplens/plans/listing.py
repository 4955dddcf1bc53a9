"""Search-listing pages: product cards, brand ads, video ads, templates, paging.

``PARTS`` declares what is read of a listing page when it is parsed.  All builders
start from the table of these, which has the pages' metadata beside them, so cards,
ads and their fields are found without a join or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import py_strip
from shoplens.functions.urls import product_id, query_param, url_join, url_origin
from shoplens.operators.asof import next_at_or_after
from shoplens.operators.parts import each
from shoplens.operators.select import CLOSED, C, Field, Part, S
from shoplens.sources.captures import NodeStore, page_meta

SOURCE = "Amazon"
MAX_ADS = 10          # brand-ad cards kept per page
MAX_PAGES = 5         # pages followed along a listing chain
PAGE_SIZE = 48        # organic positions per results page

# Product card (one div[data-asin]) fields.
CARD_FIELDS = [
    Field("href", (S("h2", "a-size-mini"), S("a", "a-link-normal")), "attr:href"),
    Field("sponsored", (S("div", "a-row a-spacing-micro"),), "exists"),
    Field("product_name", (S(cls="a-color-base a-text-normal"),)),
    Field("price", (S(cls="a-price-whole"),)),
    Field("ratings", (S("span", "a-icon-alt"),)),
    Field("reviewcount", (S(cls="a-size-base s-underline-text"),)),
    Field("product_image", (S(cls="s-image"),), "attr:src"),
    Field("badges", (S(cls="a-badge-region"), S(cls="a-badge-text"))),
    Field("deals", (S(cls="a-row"), S(cls="s-link-style"), S(cls="a-badge-text"))),
]

# Brand-ad card ([id*="CardInstance"]) fields.
AD_FIELDS = [
    Field("brand_name", (S("a"), S("img")), "attr:alt"),
    Field("logo_image", (S("a"), S("img")), "attr:src"),
    Field("brand_message", (S("a"), S("span", "a-truncate-full"))),
    Field("store_href", (S("a"),), "attr:href"),
    Field("n_products", (S(has="data-asin"),), "count"),
]

# Product inside a brand-ad card ([data-asin]) fields.
AD_PRODUCT_FIELDS = [
    Field("product_id", (), "attr:data-asin"),
    Field("raw_name", (), "inner"),
    Field("href", (S("a", "a-link-normal"),), "attr:href"),
    Field("product_image", (S("img"),), "attr:src"),
    Field("rating", (S("span", "a-icon-alt"),)),
    Field("reviews", (S(has="data-rt"),)),
]

# Video ad (span.sbv-video-single-product) fields.
VIDEO_FIELDS = [
    Field("title", (S("h2", "a-size-mini a-spacing-none a-color-base s-line-clamp-3"), S("a"), S("span"))),
    Field("reviews", (S("span", "a-size-base s-underline-text"),)),
    Field("ratings", (S("i", "a-icon-star-small"), S("span", "a-icon-alt"))),
    Field("price", (S("span", "a-price"), S("span", "a-offscreen"))),
    Field("image_url", (S("img", "s-image"),), "attr:src"),
    Field("href", (S("a", "a-link-normal"),), "attr:href"),
    Field("video_url", (S("video"),), "attr:src"),
]

# Page-level template counts.
TEMPLATE_FIELDS = [
    Field("c1", (S(cls="a-section a-spacing-small"), C(cls="puisg-row")), "count"),
    Field("c2", (S(cls="a-section"), C(cls="puisg-row")), "count"),
    Field("c3", (S(cls="puis-card-border"),), "count"),
]

NEXT_FIELDS = [
    Field("next_href", (S("a", "s-pagination-item s-pagination-button", nonempty="href"),), "attr:href"),
]

PARTS = (
    Part("cards", (S("div", has="data-asin"),), (CLOSED, *CARD_FIELDS)),
    Part("ads", (S(contains=("id", "CardInstance")),), (CLOSED, *AD_FIELDS, Part("products", (S(has="data-asin"),), tuple(AD_PRODUCT_FIELDS)))),
    Part("videos", (S("span", "sbv-video-single-product"),), (CLOSED, *VIDEO_FIELDS)),
    *TEMPLATE_FIELDS, *NEXT_FIELDS,
)

# Template labels, verbatim (the last one keeps its trailing space).
TEMPLATE_GENERAL = "Template 1 - General"
TEMPLATE_HORIZONTAL = "Template 2 - Horizontal"
TEMPLATE_VERTICAL = "Template 4 - Vertical "


def _base_url() -> F.Column:
    return F.coalesce(F.col("response_url"), F.col("original_url"))


def listing_pages(captures: DataFrame) -> DataFrame:
    """Usable listing pages with their metadata, their parts, their template and the number of product candidates."""
    c1, c2, c3 = F.col("c1"), F.col("c2"), F.col("c3")
    template = (F.when((c1 > 0) & (c1 < 5), F.lit(TEMPLATE_GENERAL))
                .when(c1 >= 5, F.lit(TEMPLATE_HORIZONTAL))
                .when(c2 > 0, F.lit(TEMPLATE_HORIZONTAL))
                .otherwise(F.lit(TEMPLATE_VERTICAL)))
    return (NodeStore.parts(captures, "listing", PARTS)
            .withColumns({"template": template, "n_candidates": F.when(c1 > 0, c1).when(c2 > 0, c2).otherwise(c3)}))


def product_card_rows(captures: DataFrame) -> DataFrame:
    """Kept product cards with page metadata (internal wide form)."""
    got = each(listing_pages(captures), "cards", "card_pos").filter(F.col("href").isNotNull() & (F.col("href") != ""))
    return got.select(
        "page_id", "card_pos",
        F.when(F.col("sponsored"), F.lit("sponsored_product")).otherwise(F.lit("organic_product")).alias("type"),
        F.col("sponsored"),
        F.col("original_url").alias("request_url"), "response_url", "product_name",
        F.concat(url_origin("original_url"), F.col("href")).alias("product_url"),
        F.lit(SOURCE).alias("source"), "price", F.col("page_count").alias("page_number"),
        "ratings", "reviewcount", "product_image", "badges", "deals",
        "task_id", "run_id", "scraper_name", "fetched_at", "original_url", "n_candidates")


def product_cards(captures: DataFrame) -> DataFrame:
    """One row per kept product card, labelled organic or sponsored."""
    return product_card_rows(captures).select(
        "page_id", "card_pos", "type", "sponsored", "request_url", "response_url", "product_name",
        "product_url", "source", "price", "page_number", "ratings", "reviewcount", "product_image",
        "badges", "deals")


RUN_COLUMNS = ["task_id", "run_id", "scraper_name"]


def _ad_cards(captures: DataFrame) -> DataFrame:
    ads = F.posexplode(F.slice("ads", 1, MAX_ADS)).alias("at", "ad")
    return (listing_pages(captures).select("page_id", *RUN_COLUMNS, _base_url().alias("base_url"), ads)
            .select("page_id", *RUN_COLUMNS, "base_url", (F.col("at") + 1).alias("ad_pos"), "ad.*"))


def brand_ad_rows(captures: DataFrame) -> DataFrame:
    """Brand ads with the run that they belong to (internal wide form)."""
    return _ad_cards(captures).select(
        "page_id", "ad_pos", F.lit("sponsored_brand").alias("type"),
        "brand_name", "logo_image", F.col("logo_image").alias("main_image_url"), "brand_message",
        url_join("base_url", "store_href").alias("brand_store_url"), "n_products", *RUN_COLUMNS)


def brand_ads(captures: DataFrame) -> DataFrame:
    """The first ten brand-ad cards of each listing page."""
    return brand_ad_rows(captures).drop(*RUN_COLUMNS)


def brand_ad_products(captures: DataFrame) -> DataFrame:
    """Products nested in the first ten brand-ad cards of each page."""
    products = each(_ad_cards(captures), "products", "prod_pos")
    return products.select("page_id", "ad_pos", "prod_pos",
                           py_strip("raw_name").alias("product_name"),
                           url_join("base_url", "href").alias("product_url"),
                           "product_image", "product_id", "rating", "reviews")


def video_ad_rows(captures: DataFrame) -> DataFrame:
    """Video ads with the run that they belong to (internal wide form)."""
    return each(listing_pages(captures), "videos", "video_pos").select(
        "page_id", "video_pos", F.lit("sponsored_video").alias("type"),
        py_strip("title").alias("title"), "reviews", "ratings", "price", "image_url",
        url_join(_base_url(), F.col("href")).alias("product_url"), "video_url", *RUN_COLUMNS)


def video_ads(captures: DataFrame) -> DataFrame:
    """One row per sponsored video ad."""
    return video_ad_rows(captures).drop(*RUN_COLUMNS)


def page_template(captures: DataFrame) -> DataFrame:
    """Card template label and product-candidate count of each listing page."""
    return listing_pages(captures).select("page_id", "template", "n_candidates")


def empty_listing_pages(captures: DataFrame) -> DataFrame:
    """Listing pages on which no product candidates were detected."""
    return (listing_pages(captures).filter(F.col("n_candidates") == 0)
            .select("page_id", "template", F.col("original_url").alias("request_url"), "response_url"))


def next_page_links(captures: DataFrame) -> DataFrame:
    """Next search-results page link of each listing page before the fifth."""
    return (listing_pages(captures).filter((F.col("page_count") < MAX_PAGES) & F.col("next_href").isNotNull())
            .select("page_id", "run_id", (F.col("page_count") + 1).cast("int").alias("next_page"),
                    F.concat(url_origin("original_url"), F.col("next_href")).alias("next_url")))


def walk_chain(starts: DataFrame, links: DataFrame, candidates: DataFrame, key_pairs: list[tuple],
               max_depth: int | None) -> DataFrame:
    """Follow successor links from ``starts``.

    ``starts``: start_page_id, page_id, status.  ``links``: per page the lookup keys
    of its successor (columns named by the left side of ``key_pairs``) plus
    ``fetched_at``; pages without a row end their chain.  ``candidates``: captures
    that may be reached (page_id, status, fetched_at and the right-side key columns).
    The successor is the earliest candidate at or after the page's fetch time (ties
    by lower page_id).  All successors are found in one skew-safe as-of lookup.
    Returns start_page_id, depth, page_id, status.
    """
    keys = [k for _, k in key_pairs]
    wanted = links.select("page_id", "fetched_at", *[F.col(src).alias(dst) for src, dst in key_pairs])
    reachable = candidates.select(F.col("page_id").alias("to_page"), "status", "fetched_at", *keys)
    successors = (next_at_or_after(wanted, reachable, "page_id", keys, "fetched_at", "to_page", ["to_page", "status"])
                  .filter(F.col("match").isNotNull())
                  .select("page_id", "match.to_page", F.col("match.status").alias("to_status")))
    return follow(starts, successors, max_depth)


def follow(starts: DataFrame, successors: DataFrame, max_depth: int | None = None) -> DataFrame:
    """start_page_id, depth, page_id and status of every page that ``starts`` lead to, themselves at depth 1.

    ``successors`` (page_id, to_page, to_status) has a row at most for each page.  Each
    round doubles the distance: what is known up to some depth is taken that many pages
    further, and steps of this length are put together to steps of twice the length.
    So a chain of a thousand pages takes ten rounds.  Links that lead in a circle raise
    an error, unless there is a ``max_depth``.
    """
    reached = starts.select("start_page_id", F.lit(1).alias("depth"), "page_id", "status")
    steps, length = successors.checkpoint(), 1
    n_steps = steps.count()
    while max_depth is None or length < max_depth:
        if max_depth is None and length > 2 * n_steps + 1:
            raise ValueError("the links lead in a circle")
        further = (reached.join(steps, "page_id")
                   .select("start_page_id", (F.col("depth") + length).alias("depth"), F.col("to_page").alias("page_id"), F.col("to_status").alias("status")))
        if max_depth is not None:
            further = further.filter(F.col("depth") <= max_depth)
        further = further.checkpoint()
        if further.isEmpty():
            break
        reached = reached.unionByName(further)
        length *= 2
        if max_depth is None or length < max_depth:
            second = steps.select(F.col("page_id").alias("to_page"), F.col("to_page").alias("then_page"), F.col("to_status").alias("then_status"))
            steps = (steps.join(second, "to_page").select("page_id", F.col("then_page").alias("to_page"), F.col("then_status").alias("to_status"))
                     .checkpoint())
    return reached


def listing_chain_walk(captures: DataFrame) -> DataFrame:
    """Every page reached from each listing seed page along next-page links."""
    pages = page_meta(captures, "listing")
    starts = (pages.filter(F.col("page_count") == 1)
              .select(F.col("page_id").alias("start_page_id"), "page_id", "status"))
    links = (next_page_links(captures).join(pages.select("page_id", "fetched_at"), "page_id")
             .select("page_id", "run_id", F.col("next_url").alias("next_url"),
                     F.col("next_page"), "fetched_at"))
    cands = page_meta(captures, usable=False).select(
        "page_id", "status", "fetched_at", "run_id", F.col("response_url"), "page_count")
    walked = walk_chain(starts, links, cands,
                        [("run_id", "run_id"), ("next_url", "response_url"), ("next_page", "page_count")],
                        MAX_PAGES)
    return walked.select("start_page_id", F.col("depth").cast("int").alias("depth"), "page_id",
                         F.col("status").cast("int").alias("status"))


def search_rank_positions(captures: DataFrame) -> DataFrame:
    """Best organic / sponsored position per keyword, day and product."""
    cards = product_card_rows(captures)
    w = Window.partitionBy("page_id").orderBy("card_pos")
    ranked_cards = cards.withColumn(
        "position", F.row_number().over(w) + PAGE_SIZE * (F.col("page_number") - 1))
    keyed = ranked_cards.select(
        F.lower(query_param("request_url", "k")).alias("keyword"),
        F.to_date("fetched_at").alias("day"),
        product_id("product_url").alias("product_id"), "type", "position")
    return (keyed.groupBy("keyword", "day", "product_id", "type")
            .agg(F.min("position").cast("int").alias("best_position"),
                 F.count(F.lit(1)).alias("times_seen")))


def rank_changes(positions: DataFrame) -> DataFrame:
    """How each product moved in a keyword's results since the day on which it was crawled before.

    ``positions`` are rows of ``search_rank_positions``.  A product that is missing on one of
    the two days has entered or left, unless it stood deeper than anyone looked on the day
    without it: then its move is unknown.
    """
    found = positions.filter("keyword IS NOT NULL AND product_id IS NOT NULL")
    in_order = Window.partitionBy("keyword").orderBy("day")
    days = (found.groupBy("keyword", "day").agg(F.max("best_position").alias("depth"))
            .withColumn("prev_day", F.lag("day").over(in_order)).withColumn("prev_depth", F.lag("depth").over(in_order))
            .withColumn("next_day", F.lead("day").over(in_order)))
    # Each row is seen twice: on its own day, and as what was before on the next one.
    seen = F.array(F.struct(F.col("day"), F.col("best_position").alias("position"), F.lit(None).cast("int").alias("prev_position")),
                   F.struct(F.col("next_day").alias("day"), F.lit(None).cast("int").alias("position"), F.col("best_position").alias("prev_position")))
    moves = (found.join(days.select("keyword", "day", "next_day"), ["keyword", "day"]).select("keyword", "type", "product_id", F.inline(seen))
             .groupBy("keyword", "day", "type", "product_id").agg(F.max("position").alias("position"), F.max("prev_position").alias("prev_position")))
    now, before = F.col("position"), F.col("prev_position")
    move = (F.when(before.isNull(), F.when(now > F.col("prev_depth"), "unknown").otherwise("entered"))
            .when(now.isNull(), F.when(before > F.col("depth"), "unknown").otherwise("left"))
            .when(now < before, "rose").when(now > before, "fell").otherwise("same"))
    return (moves.join(days.filter("prev_day IS NOT NULL").drop("next_day"), ["keyword", "day"])
            .select("keyword", "day", "type", "product_id", "prev_day", "prev_position", "position", move.alias("move")))


def next_page_requests(captures: DataFrame) -> DataFrame:
    """Each next link of a listing page, with the page that it should lead to."""
    return (next_page_links(captures).drop("run_id").join(page_meta(captures, "listing"), "page_id")
            .select("page_id", "fetched_at", "task_id", "scraper_name", "run_id", "kind", "original_url", F.col("next_page").alias("page_number"), "next_url"))


def listing_items(captures: DataFrame) -> DataFrame:
    """Cards, brand ads and video ads of listing pages in one typed table.

    ``item_pos`` is the position of the item's scope among scopes of the same
    item type on the page; pages without product candidates give no cards.
    """
    cards = product_card_rows(captures).filter("n_candidates > 0")
    w = Window.partitionBy("page_id", "type").orderBy("card_pos")
    card_items = cards.select("page_id", F.col("type").alias("item_type"),
                              F.row_number().over(w).alias("item_pos"),
                              F.col("product_url").alias("item_url"),
                              F.to_json(F.struct("product_name", "price", "ratings", "reviewcount",
                                                 "product_image", "badges", "deals")).alias("content"), *RUN_COLUMNS)
    ads = brand_ad_rows(captures).select("page_id", F.col("type").alias("item_type"),
                                     F.col("ad_pos").alias("item_pos"),
                                     F.col("brand_store_url").alias("item_url"),
                                     F.to_json(F.struct("brand_name", "logo_image", "main_image_url",
                                                        "brand_message", "n_products")).alias("content"), *RUN_COLUMNS)
    vids = video_ad_rows(captures).select("page_id", F.col("type").alias("item_type"),
                                      F.col("video_pos").alias("item_pos"),
                                      F.col("product_url").alias("item_url"),
                                      F.to_json(F.struct("title", "reviews", "ratings", "price",
                                                         "image_url", "video_url")).alias("content"), *RUN_COLUMNS)
    return card_items.unionByName(ads).unionByName(vids).select(
        "page_id", "item_type", F.col("item_pos").cast("int").alias("item_pos"), "item_url", *RUN_COLUMNS, "content")
