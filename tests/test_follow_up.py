"""Lost pages, moves in the search results and errors of review walks, on small made-up tables and by plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.plans import listing, reviews, tasks
from shoplens.sources.captures import CAPTURE_SCHEMA

REVIEW = '<div data-hook="review"><span class="review-date">x</span></div>'
NEXT = '<ul><li class="a-last"><a href="/r?p={}">next</a></li></ul>'


def test_moves_in_the_search_results(spark):
    days = {1: {"A": 1, "B": 2, "C": 3, "D": 4}, 5: {"B": 1, "A": 2, "C": 3, "E": 60, "F": 2}, 6: {"A": 1}}
    table = [("lamp", f"2026-03-0{d}", p, "organic", n) for d, places in days.items() for p, n in places.items()]
    table += [("lamp", "2026-03-05", None, "organic", 1), (None, "2026-03-05", "A", "organic", 1), ("vase", "2026-03-05", "A", "organic", 1)]
    positions = spark.createDataFrame(table, "keyword string, day string, product_id string, type string, best_position int").withColumn("day", F.to_date("day"))
    found = {(r["day"].day, r["product_id"]): (r["prev_day"].day, r["prev_position"], r["position"], r["move"]) for r in listing.rank_changes(positions).collect()}
    assert found == {
        (5, "A"): (1, 1, 2, "fell"), (5, "B"): (1, 2, 1, "rose"), (5, "C"): (1, 3, 3, "same"), (5, "D"): (1, 4, None, "left"),
        (5, "E"): (1, None, 60, "unknown"), (5, "F"): (1, None, 2, "entered"),
        (6, "A"): (5, 2, 1, "rose"), (6, "B"): (5, 1, None, "left"), (6, "C"): (5, 3, None, "unknown"), (6, "E"): (5, 60, None, "unknown"),
        (6, "F"): (5, 2, None, "unknown")}


@pytest.fixture
def walk(spark):
    """Made-up review pages of three products."""
    page = lambda i, url, n, status, html, response=None: (i, "t1", "r1", "amz_reviews", "reviews", url, None, response, n, False, None, status, None, html)
    rows = [page(1, "http://a/1", 1, 200, f"<html><body>{REVIEW}{NEXT.format(2)}</body></html>"), page(2, "http://a/1", 2, 200, f"<html>{REVIEW}<div data-hook='review'><b>cut"),
            page(3, "http://a/2", 1, 200, f"<html>{REVIEW}{NEXT.format(2)}</html>"), page(4, "http://a/2", 2, 200, "<html>no reviews</html>"),
            page(5, "http://a/3", 1, 200, f"<html>{REVIEW}{NEXT.format(2)}</html>"), page(6, "http://a/3", 2, 503, None), page(6, "http://a/3", 2, 503, None),
            page(7, "http://a/4", 1, 200, f"<html>{REVIEW}{NEXT.format(2)}</html>"), page(8, "http://a/4", 2, 200, "<html>", "http://a/ap/signin"),
            page(9, "http://a/5", 1, 200, f"<html>{REVIEW}{NEXT.format(2)}</html>"), page(10, "http://a/6", 1, 200, f"<html>{REVIEW}{NEXT.format('2&amp;q=1')}</html>")]
    return spark.createDataFrame(rows, CAPTURE_SCHEMA).withColumn("fetched_at", F.expr("timestamp'2026-03-01 00:00:00'"))


def test_errors_of_review_walks(walk):
    found = {(r["page_id"], r["error_name"]) for r in reviews.review_walk_errors(walk).collect()}
    lost = "NextPageNavigationError"
    assert found == {(2, "ReviewProcessingError"), (3, lost), (5, lost), (7, lost), (9, lost), (10, lost)}
    assert {r["error_category"] for r in reviews.review_walk_errors(walk).collect()} == {"General"}


def test_lost_pages_are_queued(spark, walk, tmp_path):
    failures = spark.createDataFrame([("r1", "https://relay/?url=http%3A%2F%2Fa%2Fr%3Fp%3D2%26q%3D1&key=1"), ("r2", "https://relay/?url=http%3A%2F%2Fa%2Fr%3Fp%3D2")],
                                     "run_id string, request_url string")
    lost = tasks.lost_pages_job(reviews.next_page_requests(walk), walk, walk.limit(0), failures, "2026-05-01", str(tmp_path)).collect()
    assert {(r["original_url"], r["page_number"]): (r["next_url"], r["reason"]) for r in lost} == {
        ("http://a/3", 2): ("http://a/r?p=2", "status"), ("http://a/4", 2): ("http://a/r?p=2", "signin"), ("http://a/5", 2): ("http://a/r?p=2", "never_fetched"),
        ("http://a/6", 2): ("http://a/r?p=2&q=1", "network")}
    due = tasks.due_tasks(spark.read.parquet(f"{tmp_path}/tasks"), "2026-05-01 00:00:00", "amz_reviews").collect()
    assert [(r["id"], r["task_urls"]) for r in due] == [("t1-lost", ["http://a/r?p=2", "http://a/r?p=2&q=1"])]
