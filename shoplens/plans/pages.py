"""Capture-level views: fallback merge, relay URLs, body snippets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.urls import query_param
from shoplens.sources.captures import not_signin, usable_pages

FALLBACK_KEY = ["run_id", "original_url", "page_count"]
SNIPPET_CHARS = 500


def with_fallback(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Usable primary captures plus, per key without one, the lowest fallback page."""
    prim = usable_pages(primary).select("page_id", *FALLBACK_KEY).withColumn("source", F.lit("primary"))
    fb = usable_pages(fallback).select("page_id", *FALLBACK_KEY)
    missing = fb.join(prim.select(*FALLBACK_KEY), FALLBACK_KEY, "left_anti")
    first = (missing.groupBy(*FALLBACK_KEY).agg(F.min("page_id").alias("page_id"))
             .withColumn("source", F.lit("fallback")))
    return prim.unionByName(first.select("page_id", *FALLBACK_KEY, "source"))


def proxy_target_url(captures: DataFrame) -> DataFrame:
    """Target URL and country of each relay URL, and whether a capture got there."""
    rows = captures.select("proxy_url", "response_url").withColumn(
        "target_url", query_param("proxy_url", "url"))
    return rows.groupBy("proxy_url").agg(
        F.first("target_url").alias("target_url"),
        F.coalesce(F.max(F.coalesce(F.col("target_url") == F.col("response_url"), F.lit(False))),
                   F.lit(False)).alias("matches")
    ).withColumn("country_code", query_param("proxy_url", "country_code")).select(
        "proxy_url", "target_url", "country_code", "matches")


def relay_comparison(captures: DataFrame, fallbacks: DataFrame, failures: DataFrame) -> DataFrame:
    """How many requests each relay got per scraper and day, how many it served, and how many only it did."""
    host = F.regexp_extract(F.coalesce("request_url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    requests = ["run_id", "original_url", "page_count"]
    bodied = F.coalesce(F.length("html") > 0, F.lit(False))

    def fetched(table: DataFrame) -> DataFrame:
        # Flags first, so that no body is shuffled to drop repeated rows.
        return (table.select("page_id", "scraper_name", *requests, F.col("proxy_url").alias("request_url"), F.col("fetched_at").alias("at"),
                             ((F.col("status") == 200) & bodied & not_signin()).alias("usable")).dropDuplicates(["page_id"]).drop("page_id"))

    pages = fetched(captures).unionByName(fetched(fallbacks)).withColumn("relay", F.lower(host)).drop("request_url")
    served = Window.partitionBy(*requests)
    by = F.when(F.col("usable"), F.col("relay"))
    pages = pages.withColumn("only", F.col("usable") & (F.min(by).over(served) == F.max(by).over(served))).withColumn("failed", F.lit(False))
    failed = failures.dropDuplicates(["failure_id"]).select(
        F.lower(host).alias("relay"), "scraper_name", F.col("failed_at").alias("at"), F.lit(False).alias("usable"), F.lit(False).alias("only"), F.lit(True).alias("failed"))
    return (pages.select(*failed.columns).unionByName(failed).groupBy("relay", "scraper_name", F.to_date("at").alias("day"))
            .agg(F.count("*").alias("n_requests"), F.count_if("failed").alias("n_failed"), F.count_if("usable").alias("n_usable"), F.count_if("only").alias("n_only"))
            .withColumn("share", F.col("n_usable") / F.col("n_requests")))


def body_snippet(captures: DataFrame) -> DataFrame:
    """First 500 characters and length of every captured body."""
    return (captures.select("page_id", "status", F.substring("html", 1, SNIPPET_CHARS).alias("snippet"),
                            F.length("html").cast("long").alias("n_chars"))
            .dropDuplicates(["page_id"]))


# Reference SQL (DuckDB) over ``captures`` / ``fallback_captures`` views.
WITH_FALLBACK_SQL = """
WITH p AS (
  SELECT DISTINCT ON (page_id) page_id, run_id, original_url, page_count FROM captures
  WHERE status = 200 AND html IS NOT NULL AND length(html) > 0
), f AS (
  SELECT page_id, run_id, original_url, page_count FROM fallback_captures
  WHERE status = 200 AND html IS NOT NULL AND length(html) > 0
)
SELECT page_id, run_id, original_url, page_count, 'primary' AS source FROM p
UNION ALL
SELECT min(page_id), run_id, original_url, page_count, 'fallback' FROM f
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.run_id = f.run_id AND p.original_url = f.original_url
                  AND p.page_count = f.page_count)
GROUP BY run_id, original_url, page_count
"""

BODY_SNIPPET_SQL = """
SELECT DISTINCT ON (page_id) page_id, status, substring(html, 1, 500) AS snippet,
       CAST(length(html) AS BIGINT) AS n_chars
FROM captures
"""

PROXY_TARGET_URL_SQL = """
WITH t AS (
  SELECT proxy_url, response_url,
         CASE WHEN regexp_matches(proxy_url, '^[^?#]*\\?([^#]*&)?url=')
              THEN url_decode(replace(regexp_extract(proxy_url, '^[^?#]*\\?(?:[^#]*&)?url=([^&#]*)', 1), '+', ' '))
         END AS target_url,
         CASE WHEN regexp_matches(proxy_url, '^[^?#]*\\?([^#]*&)?country_code=')
              THEN url_decode(replace(regexp_extract(proxy_url,
                   '^[^?#]*\\?(?:[^#]*&)?country_code=([^&#]*)', 1), '+', ' '))
         END AS country_code
  FROM captures
)
SELECT proxy_url, any_value(target_url) AS target_url, any_value(country_code) AS country_code,
       coalesce(bool_or(coalesce(target_url = response_url, false)), false) AS matches
FROM t GROUP BY proxy_url
"""

RELAY_COMPARISON_SQL = """
WITH pages AS (
  SELECT DISTINCT ON (page_id) * FROM captures UNION ALL SELECT DISTINCT ON (page_id) * FROM fallback_captures
), served AS (
  SELECT lower(regexp_extract(coalesce(proxy_url, ''), '^[^:]+://([^/?#:]*)', 1)) AS relay, scraper_name, CAST(fetched_at AS DATE) AS day,
         coalesce(status = 200 AND length(html) > 0 AND NOT coalesce(contains(response_url, '/ap/signin'), false), false) AS usable,
         run_id, original_url, page_count
  FROM pages
), counted AS (
  SELECT s.*, usable AND NOT EXISTS (
           SELECT 1 FROM served o WHERE o.usable AND o.relay <> s.relay AND o.run_id = s.run_id AND o.original_url = s.original_url
                                    AND o.page_count = s.page_count) AS only_here, false AS failed
  FROM served s
), requests AS (
  SELECT relay, scraper_name, day, usable, only_here, failed FROM counted
  UNION ALL
  SELECT lower(regexp_extract(request_url, '^[^:]+://([^/?#:]*)', 1)), scraper_name, CAST(failed_at AS DATE), false, false, true FROM fetch_failures
)
SELECT relay, scraper_name, day, count(*) AS n_requests, count(*) FILTER (WHERE failed) AS n_failed, count(*) FILTER (WHERE usable) AS n_usable,
       count(*) FILTER (WHERE only_here) AS n_only, count(*) FILTER (WHERE usable) / count(*) AS share
FROM requests GROUP BY ALL
"""
