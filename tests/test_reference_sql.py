"""Named queries against their reference SQL on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from shoplens import catalog
from shoplens.plans import crawl, detail, pages, quality, reviews, tasks

CASES = {
    "run_summary": crawl.RUN_SUMMARY_SQL,
    "funnel_counts": crawl.FUNNEL_COUNTS_SQL,
    "items_per_url": crawl.ITEMS_PER_URL_SQL,
    "last_url_status": crawl.LAST_URL_STATUS_SQL,
    "response_class_at_event": crawl.RESPONSE_CLASS_AT_EVENT_SQL,
    "response_class_final": crawl.RESPONSE_CLASS_FINAL_SQL,
    "no_item_urls": crawl.NO_ITEM_URLS_SQL,
    "bytes_per_url": crawl.BYTES_PER_URL_SQL,
    "reported_vs_computed_duration": crawl.REPORTED_VS_COMPUTED_DURATION_SQL,
    "hourly_request_volume": crawl.HOURLY_REQUEST_VOLUME_SQL,
    "stream_funnel": crawl.STREAM_FUNNEL_SQL,
    "stream_url_state": crawl.STREAM_URL_STATE_SQL,
    "crawl_log_ingest": crawl.CRAWL_LOG_INGEST_SQL,
    "due_tasks": tasks.DUE_TASKS_SQL,
    "explode_seeds": tasks.EXPLODE_SEEDS_SQL,
    "route_queue": tasks.ROUTE_QUEUE_SQL,
    "pending_counts": tasks.PENDING_COUNTS_SQL,
    "task_state_latest": tasks.TASK_STATE_LATEST_SQL,
    "illegal_transitions": tasks.ILLEGAL_TRANSITIONS_SQL,
    "task_retries": tasks.TASK_RETRIES_SQL,
    "task_snapshot_job": tasks.TASK_SNAPSHOT_JOB_SQL,
    "task_dispatch_job": tasks.TASK_DISPATCH_JOB_SQL,
    "run_capture_coverage": tasks.RUN_CAPTURE_COVERAGE_SQL,
    "response_errors": quality.RESPONSE_ERRORS_SQL,
    "network_errors": quality.NETWORK_ERRORS_SQL,
    "error_category": quality.ERROR_CATEGORY_SQL,
    "with_fallback": pages.WITH_FALLBACK_SQL,
    "body_snippet": pages.BODY_SNIPPET_SQL,
    "relay_comparison_job": pages.RELAY_COMPARISON_SQL,
    "proxy_target_url": pages.PROXY_TARGET_URL_SQL,
    "signin_redirects": reviews.SIGNIN_REDIRECTS_SQL,
    "review_errors": reviews.REVIEW_ERRORS_SQL,
    "url_product_id": detail.URL_PRODUCT_ID_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, name):
    assert_same(getattr(catalog, name)(spark, sf01), sf01, CASES[name], name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    assert_same(getattr(catalog, name)(spark, odd), odd, CASES[name], name)
