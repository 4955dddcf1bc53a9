"""Named jobs over a folder of capture-domain tables.

Each function takes a session and a folder holding the parquet tables
(``captures``, ``fallback_captures``, ``crawl_log``, ``fetch_failures``,
``tasks``, ``status_events``, ``error_reasons``) and returns the job's result
as a DataFrame.  Parameterised jobs use the module defaults below unless
called through the underlying plan functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import crawl, detail, export, fields, listing, market, offers, pages, products, quality, reviews, tasks
from shoplens.session import ensure_package_on_workers
from shoplens.sources.captures import read_captures

# Default scheduler instant (local time) and scraper for the due-task jobs.
DEFAULT_AS_OF = "2026-03-17 09:00:00"
DEFAULT_TASK_NAME = "amz_listing"
# The day on which URLs that are queued again are to be crawled.
DEFAULT_CRAWL_ON = "2026-04-01"


def _t(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def captures(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_package_on_workers(spark)
    return read_captures(spark, _t(base_dir, "captures"))


def fallback_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_captures(spark, _t(base_dir, "fallback_captures"))


def crawl_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.events(crawl.read_log(spark, _t(base_dir, "crawl_log")))


def failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.read_failures(spark, _t(base_dir, "fetch_failures"))


def reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.read_reasons(spark, _t(base_dir, "error_reasons"))


def task_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return tasks.read_tasks(spark, _t(base_dir, "tasks"))


def status_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return tasks.read_status_events(spark, _t(base_dir, "status_events"))


# -- crawl log ---------------------------------------------------------------

def run_summary(spark, base_dir):
    return crawl.run_summary(crawl_events(spark, base_dir))


def funnel_counts(spark, base_dir):
    return crawl.funnel_counts(crawl_events(spark, base_dir))


def items_per_url(spark, base_dir):
    return crawl.items_per_url(crawl_events(spark, base_dir))


def last_url_status(spark, base_dir):
    return crawl.last_url_status(crawl_events(spark, base_dir))


def response_class_at_event(spark, base_dir):
    return crawl.response_class_at_event(crawl_events(spark, base_dir))


def response_class_final(spark, base_dir):
    return crawl.response_class_final(crawl_events(spark, base_dir))


def no_item_urls(spark, base_dir):
    return crawl.no_item_urls(crawl_events(spark, base_dir))


def bytes_per_url(spark, base_dir):
    return crawl.bytes_per_url(crawl_events(spark, base_dir))


def reported_vs_computed_duration(spark, base_dir):
    return crawl.reported_vs_computed_duration(crawl_events(spark, base_dir))


def hourly_request_volume(spark, base_dir):
    return crawl.hourly_request_volume(crawl_events(spark, base_dir))


# -- listing pages -------------------------------------------------------------

def product_cards(spark, base_dir):
    return listing.product_cards(captures(spark, base_dir))


def brand_ads(spark, base_dir):
    return listing.brand_ads(captures(spark, base_dir))


def brand_ad_products(spark, base_dir):
    return listing.brand_ad_products(captures(spark, base_dir))


def video_ads(spark, base_dir):
    return listing.video_ads(captures(spark, base_dir))


def page_template(spark, base_dir):
    return listing.page_template(captures(spark, base_dir))


def empty_listing_pages(spark, base_dir):
    return listing.empty_listing_pages(captures(spark, base_dir))


def next_page_links(spark, base_dir):
    return listing.next_page_links(captures(spark, base_dir))


def listing_chain_walk(spark, base_dir):
    return listing.listing_chain_walk(captures(spark, base_dir))


def search_rank_positions(spark, base_dir):
    return listing.search_rank_positions(captures(spark, base_dir))


# -- detail pages --------------------------------------------------------------

def product_details(spark, base_dir):
    return detail.product_details(captures(spark, base_dir)).drop("task_id", "run_id", "scraper_name",
                                                                  "fetched_at")


def detail_bullet_pairs(spark, base_dir):
    return detail.detail_bullet_pairs(captures(spark, base_dir))


def detail_info_rows(spark, base_dir):
    return detail.detail_info_rows(captures(spark, base_dir))


def detail_bullets(spark, base_dir):
    return detail.detail_bullets(captures(spark, base_dir))


def untitled_detail_pages(spark, base_dir):
    return detail.untitled_detail_pages(captures(spark, base_dir))


def variant_links_top3(spark, base_dir):
    return detail.variant_links(captures(spark, base_dir))


def expand_variants(spark, base_dir):
    return detail.expand_variants(captures(spark, base_dir))


def url_product_id(spark, base_dir):
    return detail.url_product_ids(captures(spark, base_dir))


# -- offers and reviews --------------------------------------------------------

def seller_offers(spark, base_dir):
    return offers.seller_offers(captures(spark, base_dir)).select(
        "page_id", "product_id", "ships_from", "sold_by", "returns", "customer_service", "n_texts")


def offer_short_panels(spark, base_dir):
    return quality.offer_short_panel_errors(captures(spark, base_dir), reasons(spark, base_dir)).select(
        "page_id", "error_id", "error_code", "error_type", "error_reason", "request_url", "task_id",
        "celery_id", "exception")


def review_rows(spark, base_dir):
    return reviews.review_rows(captures(spark, base_dir)).drop("task_id", "run_id", "scraper_name")


def review_next_page(spark, base_dir):
    return reviews.review_next_page(captures(spark, base_dir))


def review_chain_walk(spark, base_dir):
    return reviews.review_chain_walk(captures(spark, base_dir))


def signin_redirects(spark, base_dir):
    return reviews.signin_redirects(captures(spark, base_dir))


def review_errors(spark, base_dir):
    return reviews.review_errors(captures(spark, base_dir)).drop("run_id")


# -- errors --------------------------------------------------------------------

def response_errors(spark, base_dir):
    return quality.response_errors(captures(spark, base_dir), reasons(spark, base_dir))


def network_errors(spark, base_dir):
    return quality.network_errors(failures(spark, base_dir), reasons(spark, base_dir))


def missing_attribute_errors(spark, base_dir):
    return quality.missing_attribute_errors(captures(spark, base_dir), reasons(spark, base_dir))


def invalid_response_errors(spark, base_dir):
    return quality.invalid_response_errors(captures(spark, base_dir), reasons(spark, base_dir))


def structure_errors(spark, base_dir):
    return quality.structure_errors(captures(spark, base_dir), reasons(spark, base_dir))


def error_rows(spark, base_dir):
    return quality.error_table(captures(spark, base_dir), failures(spark, base_dir), reasons(spark, base_dir))


def worst_error_per_run(spark, base_dir):
    return quality.worst_error_per_run(error_rows(spark, base_dir))


def error_counts_by_reason(spark, base_dir):
    return quality.error_counts_by_reason(error_rows(spark, base_dir), reasons(spark, base_dir))


def error_category(spark, base_dir):
    from pyspark.sql import functions as F
    from shoplens.functions.errors import error_category as category
    return (failures(spark, base_dir).groupBy("failure_kind").agg(F.count(F.lit(1)).alias("n"))
            .select("failure_kind", category(F.col("failure_kind")).alias("category"), "n"))


# -- captures ------------------------------------------------------------------

def with_fallback(spark, base_dir):
    return pages.with_fallback(captures(spark, base_dir), fallback_captures(spark, base_dir))


def proxy_target_url(spark, base_dir):
    return pages.proxy_target_url(captures(spark, base_dir))


def body_snippet(spark, base_dir):
    return pages.body_snippet(captures(spark, base_dir))


# -- tasks ---------------------------------------------------------------------

def due_tasks(spark, base_dir, as_of=DEFAULT_AS_OF, task_name=DEFAULT_TASK_NAME):
    return tasks.due_tasks(task_table(spark, base_dir), as_of, task_name)


def explode_seeds(spark, base_dir):
    return tasks.explode_seeds(task_table(spark, base_dir))


def route_queue(spark, base_dir):
    return tasks.route_queue(task_table(spark, base_dir))


def pending_counts(spark, base_dir, as_of=DEFAULT_AS_OF):
    return tasks.pending_counts(task_table(spark, base_dir), as_of)


def task_state_latest(spark, base_dir):
    return tasks.task_state_latest(status_events(spark, base_dir))


def illegal_transitions(spark, base_dir):
    return tasks.illegal_transitions(status_events(spark, base_dir))


def task_retries(spark, base_dir):
    return tasks.task_retries(status_events(spark, base_dir))


def run_capture_coverage(spark, base_dir):
    return tasks.run_capture_coverage(task_table(spark, base_dir), captures(spark, base_dir),
                                      failures(spark, base_dir))


# -- jobs writing tables -------------------------------------------------------

def _out(spark, name: str) -> str:
    from shoplens.session import scratch_path
    return scratch_path(spark, name)


def listing_items_job(spark, base_dir):
    from shoplens.plans import jobs
    out = jobs.listing_items_job(captures(spark, base_dir), reasons(spark, base_dir), _out(spark, "listing-job"))
    return out.select(*jobs.ITEM_COLUMNS)


def detail_items_job(spark, base_dir):
    from shoplens.plans import jobs
    out = jobs.detail_items_job(captures(spark, base_dir), reasons(spark, base_dir), _out(spark, "detail-job"))
    return out.select("page_id", "product_id", "product_name", "task_id", "run_id")


def seller_offer_job(spark, base_dir):
    from shoplens.plans import jobs
    out = jobs.seller_offer_job(captures(spark, base_dir), reasons(spark, base_dir), _out(spark, "offer-job"))
    return out.select("page_id", "product_id", "ships_from", "sold_by", "returns", "customer_service")


def review_items_job(spark, base_dir):
    from shoplens.plans import jobs
    out = jobs.review_items_job(captures(spark, base_dir), _out(spark, "review-job"))
    return out.select("page_id", "review_pos", "review_title", "review_author_name", "review_date",
                      "helpful_votes")


def error_table_job(spark, base_dir):
    from shoplens.plans import jobs
    out = jobs.error_table_job(captures(spark, base_dir), failures(spark, base_dir), reasons(spark, base_dir),
                               _out(spark, "error-job"))
    return out.select("error_id", "error_code", "error_type", "error_reason", "task_id", "request_url",
                      "exception")


def grouped_export(spark, base_dir):
    return export.run_documents_job(captures(spark, base_dir), _out(spark, "run-documents"))


def item_hooks_job(spark, base_dir):
    from shoplens.plans import jobs
    items = listing.listing_items(captures(spark, base_dir)).select(*jobs.ITEM_COLUMNS)
    out = export.item_hooks_job(items, _out(spark, "item-hooks"))
    return out.select(*export.ITEM_KEY, "category", "dropped_by")


def product_catalog_job(spark, base_dir):
    return market.product_catalog_job(captures(spark, base_dir), _out(spark, "product-catalog"))


def price_history_job(spark, base_dir):
    return market.price_history_job(captures(spark, base_dir), _out(spark, "price-history"))


def review_archive_job(spark, base_dir):
    return market.review_archive_job(captures(spark, base_dir), _out(spark, "review-archive"))


def review_opinions(spark, base_dir):
    return market.review_opinions(market.review_archive(market.review_observations(captures(spark, base_dir))))


def keyword_brand_share(spark, base_dir):
    return market.keyword_brand_share(captures(spark, base_dir))


def product_families_job(spark, base_dir):
    return products.product_families(captures(spark, base_dir))


def shop_price_match_job(spark, base_dir):
    return products.shop_price_matches(captures(spark, base_dir))


def product_kinds_job(spark, base_dir):
    return products.product_kinds(market.product_catalog(market.product_observations(captures(spark, base_dir))))


def selector_rules_job(spark, base_dir, rules=fields.RULES):
    return fields.selected_values(captures(spark, base_dir), rules)


def field_fill_rates(spark, base_dir):
    return fields.field_fill_job(captures(spark, base_dir), _out(spark, "declared-fields"))


def recrawl_plan_job(spark, base_dir, crawl_on=DEFAULT_CRAWL_ON):
    return tasks.recrawl_plan_job(task_table(spark, base_dir), captures(spark, base_dir), fallback_captures(spark, base_dir),
                                  failures(spark, base_dir), crawl_on, _out(spark, "recrawl-plan"))


def lost_pages_job(spark, base_dir, crawl_on=DEFAULT_CRAWL_ON):
    pages_seen = captures(spark, base_dir)
    links = listing.next_page_requests(pages_seen).unionByName(reviews.next_page_requests(pages_seen))
    return tasks.lost_pages_job(links, pages_seen, fallback_captures(spark, base_dir), failures(spark, base_dir), crawl_on, _out(spark, "lost-pages"))


def relay_comparison_job(spark, base_dir):
    return pages.relay_comparison(captures(spark, base_dir), fallback_captures(spark, base_dir), failures(spark, base_dir))


def rank_changes_job(spark, base_dir):
    return listing.rank_changes(listing.search_rank_positions(captures(spark, base_dir)))


def review_walk_errors(spark, base_dir):
    return reviews.review_walk_errors(captures(spark, base_dir))


def schedule_lateness(spark, base_dir):
    return tasks.schedule_lateness(task_table(spark, base_dir), captures(spark, base_dir), failures(spark, base_dir))


def crawl_log_ingest(spark, base_dir):
    from shoplens.plans import jobs
    log = crawl.read_log(spark, _t(base_dir, "crawl_log"))
    return jobs.crawl_log_ingest(log, _out(spark, "crawl-ingest"))


def task_dispatch_job(spark, base_dir, as_of=DEFAULT_AS_OF, task_name=DEFAULT_TASK_NAME):
    from shoplens.plans import jobs
    return jobs.task_dispatch_job(task_table(spark, base_dir), as_of, task_name, _out(spark, "dispatch"))


def task_snapshot_job(spark, base_dir):
    from shoplens.plans import jobs
    out = jobs.task_snapshot_job(task_table(spark, base_dir), status_events(spark, base_dir),
                                 _out(spark, "task-snapshot"))
    return out.select("id", "task_name", "status", "system_info", "celery_task_id", "start_date")


def request_errors(spark, base_dir):
    return quality.request_errors(task_table(spark, base_dir), reasons(spark, base_dir))


# -- streams -------------------------------------------------------------------

def stream_funnel(spark, base_dir):
    from shoplens.streaming.crawl import EventStream
    stream = EventStream(_out(spark, "event-stream"))
    stream.count_events(spark, _t(base_dir, "crawl_log"))
    return stream.funnel_counts(spark)


def stream_url_state(spark, base_dir):
    from shoplens.streaming.crawl import EventStream
    stream = EventStream(_out(spark, "event-stream"))
    stream.follow_urls(spark, _t(base_dir, "crawl_log"))
    return stream.url_state(spark)


def stream_dedup_products(spark, base_dir):
    from shoplens.streaming.captures import ProductDedupStream
    ensure_package_on_workers(spark)
    stream = ProductDedupStream(_out(spark, "product-stream"))
    stream.start(spark, _t(base_dir, "captures"))
    return stream.result(spark)


def capture_stream_items(spark, base_dir):
    from shoplens.streaming.captures import CaptureItemStream
    ensure_package_on_workers(spark)
    stream = CaptureItemStream(_out(spark, "capture-stream"), reasons(spark, base_dir))
    stream.start(spark, _t(base_dir, "captures"))
    return stream.counts(spark)


def poll_due_stream(spark, base_dir):
    from shoplens.streaming.tasks import DuePoller, poll_instants
    poller = DuePoller(_out(spark, "due-poller"), poll_instants(task_table(spark, base_dir)))
    poller.start(spark, _t(base_dir, "tasks"))
    return poller.result(spark)


def shred_nodes(spark, base_dir):
    from shoplens.sources.captures import page_nodes
    return page_nodes(captures(spark, base_dir))
