"""Customer review pages: review rows, next links, chains and v1 error rows.

Review pages are usable when fetched with status 200 and a body, and not
redirected to the sign-in page.  "inner" text is the concatenated text of an
element's subtree, stripped; missing parts take the per-field defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.errors import error_category, error_id
from shoplens.functions.text import py_strip
from shoplens.functions.urls import url_join
from shoplens.operators.parts import each
from shoplens.operators.select import CLOSED, Field, Part, S
from shoplens.plans.listing import walk_chain
from shoplens.sources.captures import SIGNIN_MARK, NodeStore, not_signin, page_meta

NA = "N/A"
NO_VOTES = "0"
IMAGE_SEP = ", "
REVIEW_ERROR = "URLProcessingError"

REVIEW_FIELDS = [
    Field("review_title", (S("a", "review-title"), S("span")), "inner"),
    Field("review_author_name", (S("span", "a-profile-name"),), "inner"),
    Field("review_date", (S("span", "review-date"),), "inner"),
    Field("review_description", (S("span", "review-text-content"), S("span")), "inner"),
    Field("author_href", (S("a", "a-profile"),), "attr:href"),
    Field("images", (S("img", "review-image-tile"),), "attr:src", many=True),
    Field("helpful_votes", (S("span", "cr-vote-text"),), "inner"),
]

PAGE_FIELDS = [
    Field("product_name", (S("span", "product-title"),), "inner"),
]

REVIEW = S("div", eq=("data-hook", "review"))
NEXT_LINK = (S("li", "a-last"), S("a"))

PARTS = (
    *PAGE_FIELDS,
    Part("reviews", (REVIEW,), (CLOSED, *REVIEW_FIELDS)),
    Part("next_links", NEXT_LINK, (Field("class", (), "attr:class"), Field("href", (), "attr:href"))),
)


def review_pages(captures: DataFrame) -> DataFrame:
    """Usable review pages (not sign-in redirects), one row per page."""
    return page_meta(captures, "reviews").filter(not_signin())


def parsed_review_pages(captures: DataFrame) -> DataFrame:
    """``review_pages`` with their parts and their enabled next ``link``, if there is one."""
    # An enabled link is one whose class attribute lacks 'a-disabled'.
    enabled = F.filter("next_links", lambda n: ~F.coalesce(n["class"], F.lit("")).contains("a-disabled"))
    return NodeStore.parts(captures, "reviews", PARTS).filter(not_signin()).withColumn("link", F.get(enabled, 0))


def review_rows(captures: DataFrame) -> DataFrame:
    """Every review block of usable review pages, with defaults."""
    out = each(parsed_review_pages(captures), "reviews", "review_pos")

    def inner(name):
        return F.coalesce(py_strip(name), F.lit(NA))

    return out.select(
        "page_id", F.col("review_pos").cast("int").alias("review_pos"),
        F.col("original_url").alias("request_url"), "response_url",
        inner("product_name").alias("product_name"),
        inner("review_title").alias("review_title"),
        inner("review_author_name").alias("review_author_name"),
        F.coalesce(F.col("author_href"), F.lit(NA)).alias("review_author_url"),
        inner("review_date").alias("review_date"),
        inner("review_description").alias("review_description"),
        F.array_join("images", IMAGE_SEP).alias("review_images"),
        F.lit(NA).alias("review_country"),
        F.coalesce(py_strip("helpful_votes"), F.lit(NO_VOTES)).alias("helpful_votes"),
        "task_id", "run_id", "scraper_name")


def review_next_page(captures: DataFrame) -> DataFrame:
    """Whether each usable review page has an enabled next link, and its href."""
    return parsed_review_pages(captures).select("page_id", F.col("link").isNotNull().alias("has_next"), F.col("link.href").alias("next_href"))


def review_chain_walk(captures: DataFrame) -> DataFrame:
    """Review chains from first pages along enabled next links."""
    pages = review_pages(captures)
    starts = (pages.filter(F.col("page_count") == 1)
              .select(F.col("page_id").alias("start_page_id"), "page_id", "status", "fetched_at"))
    nxt = review_next_page(captures).filter("has_next")
    links = (nxt.join(pages, "page_id")
             .select("page_id", "run_id", "original_url", (F.col("page_count") + 1).alias("next_page"),
                     "fetched_at"))
    cands = page_meta(captures, usable=False).select("page_id", "status", "fetched_at", "run_id",
                                               "original_url", "page_count")
    walked = walk_chain(starts, links, cands,
                        [("run_id", "run_id"), ("original_url", "original_url"), ("next_page", "page_count")],
                        None)
    counts = review_rows(captures).groupBy("page_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    usable = pages.select("page_id", "page_count")
    reached = (walked.join(usable, "page_id").join(counts, "page_id", "left"))
    return (reached.groupBy("start_page_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_pages"),
                 F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("long").alias("n_reviews"),
                 F.max_by("page_count", "depth").cast("int").alias("last_page_count")))


def signin_redirects(captures: DataFrame) -> DataFrame:
    """Review captures that landed on the sign-in page."""
    return (captures.filter((F.col("kind") == "reviews") & F.col("response_url").contains(SIGNIN_MARK))
            .select("page_id", "task_id", "original_url", "response_url")
            .dropDuplicates(["page_id"]))


def review_errors(captures: DataFrame) -> DataFrame:
    """v1 error rows for review captures that could not be processed."""
    caps = page_meta(captures, "reviews", usable=False)
    signin = F.coalesce(F.col("response_url").contains(SIGNIN_MARK), F.lit(False))
    bad = caps.filter((F.col("status") != 200) | ~F.col("has_body") | signin)
    description = (F.when(F.col("status") != 200, F.concat(F.lit("Response status "), F.col("status").cast("string")))
                   .when(~F.col("has_body"), F.lit("Empty response body"))
                   .otherwise(F.lit("Redirected to sign-in page")))
    return bad.select(
        "page_id", error_id(F.col("original_url"), F.lit(REVIEW_ERROR)).alias("error_id"), "task_id",
        F.col("original_url").alias("request_url"),
        error_category(F.lit(REVIEW_ERROR)).alias("error_category"),
        F.lit(REVIEW_ERROR).alias("error_name"), description.alias("error_description"),
        "scraper_name", F.date_format("fetched_at", "yyyy-MM-dd").alias("date"),
        F.date_format("fetched_at", "HH:mm:ss").alias("time"),
        F.concat(F.lit("Could not process "), F.col("original_url")).alias("exception"),
        "run_id")


WALK_ERRORS = {
    "ReviewProcessingError": "An error occurred while processing a review.",
    "NextPageNavigationError": "An error occurred while navigating to the next page.",
}


def review_walk_errors(captures: DataFrame) -> DataFrame:
    """v1 error rows for pages cut off inside a review, and for those whose next page never came with reviews."""
    known = parsed_review_pages(captures).withColumns({
        "has_reviews": F.size("reviews") > 0, "cut": F.exists("reviews", lambda r: ~r["closed"]), "has_next": F.col("link").isNotNull()})
    arrived = known.filter("has_reviews").select("run_id", "original_url", (F.col("page_count") - 1).alias("page_count"))
    failed = (known.filter("cut").withColumn("error_name", F.lit("ReviewProcessingError"))
              .unionByName(known.filter("has_next").join(arrived, ["run_id", "original_url", "page_count"], "left_anti")
                           .withColumn("error_name", F.lit("NextPageNavigationError"))))
    description = F.create_map(*(F.lit(x) for item in WALK_ERRORS.items() for x in item))[F.col("error_name")]
    return failed.select(
        "page_id", error_id(F.col("original_url"), F.col("error_name")).alias("error_id"), "task_id", F.col("original_url").alias("request_url"),
        error_category(F.col("error_name")).alias("error_category"), "error_name", description.alias("error_description"), "scraper_name",
        F.date_format("fetched_at", "yyyy-MM-dd").alias("date"), F.date_format("fetched_at", "HH:mm:ss").alias("time"),
        F.concat(F.col("error_name"), F.lit(" on page "), F.col("page_count"), F.lit(" of "), F.col("original_url")).alias("exception"))


def next_page_requests(captures: DataFrame) -> DataFrame:
    """Each enabled next link of a review page, with the page that it should lead to."""
    return (review_next_page(captures).filter("has_next").join(review_pages(captures), "page_id")
            .select("page_id", "fetched_at", "task_id", "scraper_name", "run_id", "kind", "original_url", (F.col("page_count") + 1).alias("page_number"),
                    url_join("original_url", "next_href").alias("next_url")))


# Reference SQL (DuckDB) over a ``captures`` view.
SIGNIN_REDIRECTS_SQL = """
SELECT DISTINCT ON (page_id) page_id, task_id, original_url, response_url FROM captures
WHERE kind = 'reviews' AND contains(response_url, '/ap/signin')
"""

REVIEW_ERRORS_SQL = """
SELECT DISTINCT ON (page_id) page_id, md5(original_url || 'URLProcessingError') AS error_id, task_id,
       original_url AS request_url, 'General' AS error_category, 'URLProcessingError' AS error_name,
       CASE WHEN status <> 200 THEN 'Response status ' || CAST(status AS VARCHAR)
            WHEN html IS NULL OR length(html) = 0 THEN 'Empty response body'
            ELSE 'Redirected to sign-in page' END AS error_description,
       scraper_name, strftime(fetched_at, '%Y-%m-%d') AS date, strftime(fetched_at, '%H:%M:%S') AS time,
       'Could not process ' || original_url AS exception
FROM captures
WHERE kind = 'reviews'
  AND (status <> 200 OR html IS NULL OR length(html) = 0 OR coalesce(contains(response_url, '/ap/signin'), false))
"""
