"""Data-quality error rows and the run error table.

Every error row has the v2 shape: a stable ``error_id`` (MD5 of request URL
and reason), code and reason from the error dimension, the type chosen by
the raising rule, task / run ids, URLs, status and UTC date and time.  The
dimension (a dozen fixed reasons) is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.errors import error_id, network_reason, response_reason
from shoplens.operators.parts import OPEN_TAGS
from shoplens.plans import detail, listing, offers, reviews
from shoplens.sources.captures import META_COLUMNS, page_meta

DIMENSION_BROADCAST_ROWS = 10_000

RESPONSE_ERROR = "Response Error"
NETWORK_ERROR = "Network Error"
PARSING_ERROR = "Parsing Error"
SCRAPER_ERROR = "Scraper Error"

V2_COLUMNS = ["error_id", "error_code", "error_type", "error_reason", "task_id", "celery_id",
              "request_url", "proxy_url", "scraper_name", "status_code", "response_url", "date",
              "time", "exception"]

ERROR_REASON_SCHEMA = T.StructType([
    T.StructField("error_code", T.IntegerType()),
    T.StructField("error_reason", T.StringType()),
    T.StructField("default_type", T.StringType()),
])


_SIZE_CHECKED: dict[tuple, bool] = {}


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only after checking the row count is bounded.

    The check (a bounded count) runs once per distinct input plan and
    session; larger inputs fall back to a shuffled join.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    small = _SIZE_CHECKED.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _SIZE_CHECKED[key] = small
    return F.broadcast(df) if small else df


def with_codes(rows: DataFrame, reasons: DataFrame) -> DataFrame:
    """Attach ``error_code`` by reason from the error dimension."""
    dim = broadcast_if_small(reasons.select("error_reason", F.col("error_code").cast("int").alias("error_code")))
    return rows.join(dim, "error_reason", "left")


def _v2(df: DataFrame, reasons: DataFrame, reason: Column, etype: Column, request_url: Column,
        proxy_url: Column, status_code: Column, response_url: Column, at: Column,
        exception: Column, keep: list[str]) -> DataFrame:
    rows = df.select(
        *[F.col(k) for k in keep],
        reason.alias("error_reason"), etype.alias("error_type"),
        F.col("task_id"), F.col("run_id").alias("celery_id"), request_url.alias("request_url"),
        proxy_url.alias("proxy_url"), F.col("scraper_name"), status_code.cast("int").alias("status_code"),
        response_url.alias("response_url"), F.date_format(at, "yyyy-MM-dd").alias("date"),
        F.date_format(at, "HH:mm:ss").alias("time"), exception.alias("exception"))
    rows = rows.withColumn("error_id", error_id(F.col("request_url"), F.col("error_reason")))
    return with_codes(rows, reasons).select(*V2_COLUMNS, *keep)


def _null_s() -> Column:
    return F.lit(None).cast("string")


def response_errors(captures: DataFrame, reasons: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per capture (of one page kind, if given) whose HTTP status is not 200."""
    caps = page_meta(captures, kind, usable=False).filter(F.col("status") != 200)
    return _v2(caps, reasons, response_reason(F.col("status")), F.lit(RESPONSE_ERROR),
               F.coalesce("response_url", "original_url"), F.col("proxy_url"), F.col("status"),
               F.col("response_url"), F.col("fetched_at"), _null_s(), ["page_id"])


FAILURE_SCHEMA = T.StructType([
    T.StructField("failure_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("scraper_name", T.StringType()),
    T.StructField("original_url", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("failure_kind", T.StringType()),
    T.StructField("exception", T.StringType()),
    T.StructField("failed_at", T.TimestampType()),
])


def network_errors(failures: DataFrame, reasons: DataFrame) -> DataFrame:
    """One row per network-level fetch failure."""
    return _v2(failures, reasons, network_reason(F.col("failure_kind")), F.lit(NETWORK_ERROR),
               F.coalesce("original_url", "request_url"), F.col("request_url"), F.lit(None),
               _null_s(), F.col("failed_at"), F.col("exception"), ["failure_id"])


CARD_REQUIRED = ["product_name", "price", "product_image"]
DETAIL_REQUIRED = [("price", "price_raw"), ("brand", "brand_raw"), ("total_rating", "rating")]


def _missing(col: str) -> Column:
    return F.col(col).isNull() | (F.col(col) == "")


_ERROR_SOURCE_COLUMNS = ["page_id", "item_pos", "field", "task_id", "run_id", "scraper_name",
                         "original_url", "response_url", "fetched_at"]


def _missing_rows(rows: DataFrame, reasons: DataFrame) -> DataFrame:
    return _v2(rows, reasons, F.lit("MISSING_ATTRIBUTE"), F.lit(PARSING_ERROR), F.col("original_url"),
               F.col("response_url"), F.lit(None), _null_s(), F.col("fetched_at"),
               F.concat(F.lit("Missing attribute: "), F.col("field")),
               ["page_id", "item_pos", "field"]).withColumn("item_pos", F.col("item_pos").cast("int"))


def _missing_fields(checks: list[tuple[str, str]]) -> Column:
    """Names of the checked fields whose value is NULL or empty, in order."""
    flagged = F.array(*[F.when(_missing(col), F.lit(name)) for name, col in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def card_missing_attribute_errors(cards: DataFrame, reasons: DataFrame) -> DataFrame:
    """Required card fields (name, price, image) that are NULL or empty.

    ``cards`` is ``listing.product_card_rows`` output, so a job that already
    built the cards reuses them; one pass flags every field of a card.
    """
    rows = cards.select(
        "page_id", F.col("card_pos").alias("item_pos"),
        F.explode(_missing_fields([(f, f) for f in CARD_REQUIRED])).alias("field"), *_ERROR_SOURCE_COLUMNS[3:])
    return _missing_rows(rows, reasons)


def detail_missing_attribute_errors(captures: DataFrame, reasons: DataFrame) -> DataFrame:
    """Untitled detail pages, and required detail fields that are NULL or empty."""
    raw = detail_raw_fields(captures)
    fields = F.when(F.col("title").isNull(), F.array(F.lit("product_name"))).otherwise(
        _missing_fields(DETAIL_REQUIRED))
    rows = raw.select("page_id", F.lit(0).alias("item_pos"), F.explode(fields).alias("field"),
                      *_ERROR_SOURCE_COLUMNS[3:])
    return _missing_rows(rows, reasons)


def missing_attribute_errors(captures: DataFrame, reasons: DataFrame) -> DataFrame:
    """Required fields missing from kept cards and detail pages."""
    return (card_missing_attribute_errors(listing.product_card_rows(captures), reasons)
            .unionByName(detail_missing_attribute_errors(captures, reasons)))


def detail_raw_fields(captures: DataFrame) -> DataFrame:
    """Usable detail pages with their raw (unstripped) required fields."""
    return detail.detail_pages(captures).select(*META_COLUMNS, "title", F.col("price").alias("price_raw"), F.col("brand").alias("brand_raw"), "rating")


def invalid_response_errors(captures: DataFrame, reasons: DataFrame) -> DataFrame:
    """One row per listing page without product candidates."""
    pages = listing.listing_pages(captures).filter("n_candidates = 0")
    return _v2(pages, reasons, F.lit("INVALID_RESPONSE"), F.lit(RESPONSE_ERROR),
               F.coalesce("response_url", "original_url"), _null_s(), F.lit(None), _null_s(),
               F.col("fetched_at"), F.lit("No products detected on the page."), ["page_id"])


def offer_short_panel_errors(captures: DataFrame, reasons: DataFrame) -> DataFrame:
    """Error rows for offer panels with fewer than four seller texts."""
    short = offers.short_panels(captures)
    return _v2(short, reasons, F.lit("UNKNOWN_ERROR"), F.lit(PARSING_ERROR), F.col("original_url"),
               F.col("proxy_url"), F.lit(None), _null_s(), F.col("fetched_at"),
               F.concat(F.lit("Seller panel has "), F.col("n_texts").cast("string"),
                        F.lit(" of 4 texts")), ["page_id"])


def review_errors_v2(captures: DataFrame) -> DataFrame:
    """v1 review errors mapped into the v2 shape (no error code)."""
    v1 = reviews.review_errors(captures)
    return v1.select(
        "error_id", F.lit(None).cast("int").alias("error_code"), F.col("error_category").alias("error_type"),
        F.col("error_name").alias("error_reason"), "task_id", F.col("run_id").alias("celery_id"),
        "request_url", _null_s().alias("proxy_url"), "scraper_name", F.lit(None).cast("int").alias("status_code"),
        _null_s().alias("response_url"), "date", "time", "exception")


def error_table(captures: DataFrame, failures: DataFrame, reasons: DataFrame) -> DataFrame:
    """All error rows of a run set in the v2 shape, with a ``source`` column."""
    parts = [
        ("response", response_errors(captures, reasons)),
        ("network", network_errors(failures, reasons)),
        ("missing_attribute", missing_attribute_errors(captures, reasons)),
        ("invalid_response", invalid_response_errors(captures, reasons)),
        ("offer_panel", offer_short_panel_errors(captures, reasons)),
        ("review", review_errors_v2(captures)),
    ]
    out = None
    for name, df in parts:
        df = df.select(*V2_COLUMNS).withColumn("source", F.lit(name))
        out = df if out is None else out.unionByName(df)
    return out


def worst_error_per_run(errors: DataFrame) -> DataFrame:
    """Lowest error code per run (named the run's maximum error code)."""
    return (errors.filter(F.col("error_code").isNotNull()).groupBy("celery_id")
            .agg(F.min("error_code").cast("int").alias("max_error_code"),
                 F.count(F.lit(1)).alias("n_errors")))


def error_counts_by_reason(errors: DataFrame, reasons: DataFrame) -> DataFrame:
    """Error rows per scraper, type and reason, with the scraper's share."""
    from pyspark.sql import Window
    counts = (errors.groupBy("scraper_name", "error_type", "error_reason")
              .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("request_url").alias("n_pages")))
    w = Window.partitionBy("scraper_name")
    counts = counts.withColumn("share", F.col("n") / F.sum("n").over(w))
    return with_codes(counts, reasons).select("scraper_name", "error_type", "error_reason", "error_code",
                                              "n", "n_pages", "share")


# Structure errors: scopes cut off by the end of a truncated body.
STRUCTURE_SCOPES = [
    ("product_card", listing.listing_pages, "cards", "UNEXPECTED_STRUCTURE"),
    ("brand_ad", listing.listing_pages, "ads", "MISSING_ATTRIBUTE"),
    ("video_ad", listing.listing_pages, "videos", "UNEXPECTED_STRUCTURE"),
    ("detail_page", detail.detail_pages, "bodies", "UNKNOWN_ERROR"),
    ("offer_page", offers.offer_pages, "bodies", "UNKNOWN_ERROR"),
]


# Elements whose end tag may be left out.
OPTIONAL_END = ("html head body li dt dd p rt rp optgroup option colgroup caption thead tbody tfoot tr td th").split()


def structure_errors(captures: DataFrame, reasons: DataFrame) -> DataFrame:
    """Rows for card, ad, video and page scopes left unterminated.

    A scope whose element is still open when a truncated body ends could not
    be read whole; it is reported while the rest of the page is kept.  Cards
    and videos give UNEXPECTED_STRUCTURE, brand-ad cards MISSING_ATTRIBUTE
    (the code the crawler gives a broken ad card), whole detail and offer pages
    UNKNOWN_ERROR; all are Parsing Errors.  A page that just leaves out end tags
    which are optional, such as </body>, was read whole and gives no row.
    """
    rows = None
    for scope, pages, part, reason in STRUCTURE_SCOPES:
        cut = F.exists(OPEN_TAGS, lambda tag: ~tag.isin(OPTIONAL_END))
        bad = (pages(captures).filter(cut).select(*META_COLUMNS, F.posexplode(F.transform(part, lambda p: p["closed"])).alias("at", "closed")).filter("NOT closed")
               .select(*META_COLUMNS, (F.col("at") + 1).alias("scope_pos"), F.lit(scope).alias("scope"), F.lit(reason).alias("reason")))
        rows = bad if rows is None else rows.unionByName(bad)
    return _v2(rows, reasons, F.col("reason"), F.lit(PARSING_ERROR), F.col("original_url"),
               F.col("proxy_url"), F.lit(None), F.col("response_url"), F.col("fetched_at"),
               F.concat(F.lit("Unterminated "), F.col("scope"), F.lit(" at end of body")),
               ["page_id", "scope", "scope_pos"]).withColumn("scope_pos", F.col("scope_pos").cast("int"))


def read_failures(spark, path: str) -> DataFrame:
    return spark.read.schema(FAILURE_SCHEMA).parquet(path)


def read_reasons(spark, path: str) -> DataFrame:
    return spark.read.schema(ERROR_REASON_SCHEMA).parquet(path)


DEFAULT_RELAY = "https://relay.example.net/v1/"


def request_errors(task_snapshot: DataFrame, reasons: DataFrame, relay_key: str | None = None,
                   relay_base: str = DEFAULT_RELAY) -> DataFrame:
    """Rows for seed requests that cannot be built.

    A seed whose URL is not an absolute http(s) URL gives UNKNOWN_ERROR; when
    a relay key is configured but blank, every seed gives INVALID_API_KEY.
    Both are Scraper Errors, dated when the check runs.
    """
    from shoplens.functions.urls import is_valid_url, relay_url
    from shoplens.plans.tasks import explode_seeds
    seeds = explode_seeds(task_snapshot).join(
        task_snapshot.select(F.col("id").alias("task_id"), "task_name",
                             F.col("celery_task_id").alias("run_id")), "task_id")
    blank_key = relay_key is not None and relay_key.strip() == ""
    if blank_key:
        reason = F.lit("INVALID_API_KEY")
        bad = seeds
    else:
        reason = F.lit("UNKNOWN_ERROR")
        bad = seeds.filter(~is_valid_url("url"))
    bad = bad.withColumn("scraper_name", F.col("task_name")).withColumn("checked_at", F.current_timestamp())
    proxy = relay_url(F.col("url"), relay_key or "", relay_base)
    exception = (F.lit("Relay API key is missing") if blank_key
                 else F.concat(F.lit("Invalid seed URL: "), F.col("url")))
    return _v2(bad, reasons, reason, F.lit(SCRAPER_ERROR), F.col("url"), proxy, F.lit(None), _null_s(),
               F.col("checked_at"), exception, ["pos"])


# Reference SQL (DuckDB) for error rows built from tables alone.
RESPONSE_ERRORS_SQL = """
WITH c AS (SELECT DISTINCT ON (page_id) * FROM captures WHERE status <> 200),
r AS (
  SELECT *, CASE WHEN status = 404 THEN 'NOT_FOUND' WHEN status >= 500 THEN 'SERVER_ERROR'
                 ELSE 'UNEXPECTED_STATUS' END AS reason,
         coalesce(response_url, original_url) AS req
  FROM c
)
SELECT md5(req || reason) AS error_id, e.error_code, 'Response Error' AS error_type, reason AS error_reason,
       task_id, run_id AS celery_id, req AS request_url, proxy_url, scraper_name, status AS status_code,
       response_url, strftime(fetched_at, '%Y-%m-%d') AS date, strftime(fetched_at, '%H:%M:%S') AS time,
       CAST(NULL AS VARCHAR) AS exception, page_id
FROM r LEFT JOIN error_reasons e ON e.error_reason = r.reason
"""

NETWORK_ERRORS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN failure_kind = 'DNSLookupError' THEN 'DNS_LOOKUP_FAILURE'
                 WHEN failure_kind IN ('TimeoutError', 'TCPTimedOutError') THEN 'TIMEOUT'
                 ELSE 'CONNECTION_ERROR' END AS reason,
         coalesce(original_url, request_url) AS req
  FROM fetch_failures
)
SELECT md5(req || reason) AS error_id, e.error_code, 'Network Error' AS error_type, reason AS error_reason,
       task_id, run_id AS celery_id, req AS request_url, request_url AS proxy_url, scraper_name,
       CAST(NULL AS INTEGER) AS status_code, CAST(NULL AS VARCHAR) AS response_url,
       strftime(failed_at, '%Y-%m-%d') AS date, strftime(failed_at, '%H:%M:%S') AS time, exception, failure_id
FROM r LEFT JOIN error_reasons e ON e.error_reason = r.reason
"""

ERROR_CATEGORY_SQL = """
SELECT failure_kind,
       CASE WHEN contains(failure_kind, 'Timeout') OR contains(failure_kind, 'Connection') THEN 'Network'
            WHEN contains(failure_kind, 'Response') OR contains(failure_kind, 'Status') THEN 'Response'
            WHEN contains(failure_kind, 'Parsing') THEN 'Parsing'
            WHEN contains(failure_kind, 'Scraper') THEN 'ScraperConfiguration'
            ELSE 'General' END AS category,
       count(*) AS n
FROM fetch_failures GROUP BY failure_kind
"""
