"""Odd rows and repeated runs: what must neither be lost nor end a job."""

from __future__ import annotations

from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens import catalog
from shoplens.functions.urls import query_param, url_join
from shoplens.operators.shred import parse_nodes
from shoplens.plans.quality import structure_errors
from shoplens.plans.tasks import STATUS_EVENT_SCHEMA, TASK_SCHEMA, illegal_transitions
from shoplens.sources.captures import CAPTURE_SCHEMA, page_meta, read_captures
from shoplens.sources.tables import read_table
from shoplens.streaming.tasks import DuePoller, poll_instants


def texts(html):
    return [n[10] for n in parse_nodes(html) if n[5] == "text"]


def test_a_bad_declaration_hides_nothing():
    assert texts("<div>a</div><![foo[x]]><div>b</div>") == ["a", "b"]
    assert texts("<p>a<!ELEMENT br EMPTY>b<![if IE]>c<![endif]>d</p>") == ["a", "b", "c", "d"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<", ">", "!", "[", "]", "-", "--", "<![", "<!--", "CDATA[", "</", "/", "?", "&", "&#", "x", "=", '"', "'", " ", "div",
                                 "<script>", "</script", "<p a=", "\x00", "é", ";"]), max_size=25).map("".join))
def test_the_parser_takes_any_text(html):
    parse_nodes(html)


def test_first_events_must_be_pending(spark):
    rows = [("a", 1, "PUBLISHED"), ("b", 1, "COMPLETED"), ("c", 1, "PENDING"), ("c", 2, "PUBLISHED"), ("d", 1, "PENDING"), ("d", 2, "COMPLETED")]
    events = spark.createDataFrame([(t, n, s, None, None) for t, n, s in rows], "task_id string, seq long, status string, system_info string, changed_at timestamp")
    assert set(events.columns) == set(STATUS_EVENT_SCHEMA.fieldNames())
    assert {tuple(r) for r in illegal_transitions(events).collect()} == {
        ("a", 1, None, "PUBLISHED"), ("b", 1, None, "COMPLETED"), ("d", 2, "PENDING", "COMPLETED")}


def test_links_resolve_by_the_standard_rules(spark):
    bases = ["https://shop.example.com/s/a?k=1#f", "http://shop.example.com", None, "mailto:x"]
    links = ["/dp/B01?x=1", "//cdn.example.com/a.png", "b/c", "../up", "./here", "?page=2", "#top", "", "https://other.example/x", "/a/../b", "/a//b",
             "/.hidden", "HTTPS://Other.example/X", "https://other.example/?", "javascript:void(0)", "/sp ace", None]
    rows = [(b, h) for b in bases for h in links]
    found = spark.createDataFrame(rows, "b string, h string").select("b", "h", url_join("b", "h").alias("url")).collect()
    assert [r["url"] for r in found] == [h if b is None or h is None else urljoin(b, h) for b, h in rows]


def test_a_link_that_cannot_be_resolved_is_null(spark):
    df = spark.createDataFrame([("https://shop.example.com/", "//[x"), ("https://shop.example.com/", "/ok")], "b string, h string")
    assert [r[0] for r in df.select(url_join("b", "h")).collect()] == [None, "https://shop.example.com/ok"]


def test_the_first_of_repeated_parameters_counts(spark):
    df = spark.createDataFrame([("https://x.example/?k=one&k=two&z=3",), ("https://x.example/?a=1&k=b%20c#k=no",), ("https://x.example/?ak=1",)], "u string")
    assert [r[0] for r in df.select(query_param("u", "k")).collect()] == ["one", "b c", None]


def test_a_replaced_file_is_read_again(spark, tmp_path):
    def rows(n):
        data = [(i, "t", "r", "s", "detail", "https://shop.example.com/", None, None, 1, False, None, 200, None, "<p>x</p>") for i in range(n)]
        return spark.createDataFrame(data, CAPTURE_SCHEMA)

    path = str(tmp_path / "captures.parquet")
    for n in (3, 5):
        rows(n).coalesce(1).write.mode("overwrite").parquet(path)
        assert page_meta(read_captures(spark, path)).count() == n


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert read_table(spark, str(tmp_path / "none"), "a long").isEmpty()
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not parquet at all")
    with pytest.raises(Exception, match="part-0"):
        read_table(spark, str(tmp_path / "broken"), "a long").collect()


def test_tasks_are_polled_from_the_latest_snapshot(spark, tmp_path):
    task = lambda status: [("a", "amz_listing", ["u"], None, '{"cron_time": "09:02"}', status, None, None)]
    names = "id string, task_name string, task_urls array<string>, start_date date, functionality string, status string, celery_task_id string, system_info string"
    day = F.to_date(F.lit("2026-03-02"))
    folder = tmp_path / "snapshots"
    poller = None
    for status, again in (("PENDING", "PUBLISHED"), ("PUBLISHED", "PENDING")):
        old, new = (spark.createDataFrame(task(s), names).withColumn("start_date", day).select(*TASK_SCHEMA.fieldNames())
                    .withColumn("snapshot_at", F.to_timestamp(F.lit(f"2026-03-0{n}"))) for n, s in ((1, status), (2, again)))
        poller = DuePoller(str(folder / status), poll_instants(old))
        for _ in range(2):      # the same batch, run again after a failure
            poller.process(new.unionByName(old), 0)
        found = [str(r["published_at"]) for r in poller.result(spark).collect()]
        assert found == (["2026-03-02 09:05:00"] if again == "PENDING" else [])


def test_only_pages_that_are_cut_off_have_structure_errors(spark, sf01):
    bodies = ["<html><body><p>whole<p>page", "<html><body><div><p>cut", "<html><body><div></div></body></html>"]
    pages = spark.createDataFrame([(i, "t", "r", "s", "detail", "https://shop.example.com/", "p", None, 1, False, None, 200, None, html)
                                   for i, html in enumerate(bodies)], CAPTURE_SCHEMA)
    found = structure_errors(pages, catalog.reasons(spark, sf01)).select("page_id", "scope").collect()
    assert [tuple(r) for r in found] == [(1, "detail_page")]
