"""Reruns, restarts and appends: jobs and streams neither lose nor repeat rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoplens import catalog
from shoplens.plans import crawl, tasks
from shoplens.sinks.buckets import BucketedTable
from shoplens.streaming.captures import ProductDedupStream
from shoplens.streaming.crawl import EventStream


def _split_log(spark, sf01, folder):
    """Write the crawl log as two files: event ids below the median, then the rest."""
    log = crawl.read_log(spark, f"{sf01}/crawl_log.parquet")
    mid = log.approxQuantile("event_id", [0.5], 0.0)[0]
    first, second = f"{folder}/part1", f"{folder}/part2"
    log.filter(F.col("event_id") < mid).coalesce(1).write.parquet(first)
    log.filter(F.col("event_id") >= mid).coalesce(1).write.parquet(second)
    return first, second


def test_a_changed_task_replaces_one_bucket(spark, tmp_path):
    schema = "id string, urls array<string>, status string"
    rows = {str(i): (str(i), ["u"] if i % 2 else None, "PENDING") for i in range(200)}
    table = BucketedTable(spark, str(tmp_path / "table"), spark.createDataFrame([], schema).schema, "id", buckets=8)
    assert table.read().isEmpty() and table.merge(spark.createDataFrame(list(rows.values()), schema)) == list(range(8))
    before = table.read()
    rows["7"] = ("7", None, "FAILED")
    change = spark.createDataFrame([rows["7"], rows["8"]], schema)
    assert len(table.merge(change)) == 1 and table.merge(change) == []
    assert {tuple(r) for r in before.filter("id = '7'").select("id", "status").collect()} == {("7", "PENDING")}      # still whole for its readers
    assert sorted(map(repr, map(tuple, table.read().collect()))) == sorted(map(repr, rows.values()))
    failing = change.withColumn("status", F.when(F.col("id") == "7", "x").otherwise(F.raise_error(F.lit("stop")).cast("string")))
    with pytest.raises(PySparkException):
        table.merge(failing)
    assert table.read().count() == 200 and table.read().filter("status = 'FAILED'").count() == 1


def test_event_stream_restart_gives_batch_answer(spark, sf01):
    work = tempfile.mkdtemp(prefix="events-")
    first, second = _split_log(spark, sf01, work)
    src = f"{work}/incoming"
    os.makedirs(src)
    for f in os.listdir(first):
        if f.endswith(".parquet"):
            os.link(os.path.join(first, f), os.path.join(src, "a-" + f))
    stream = EventStream(f"{work}/state")
    stream.start(spark, src)
    for f in os.listdir(second):
        if f.endswith(".parquet"):
            os.link(os.path.join(second, f), os.path.join(src, "b-" + f))
    # A new run over the same checkpoint picks up only the new file.
    stream.start(spark, src)
    ev = crawl.events(crawl.read_log(spark, f"{sf01}/crawl_log.parquet"))
    batch = ev.groupBy(F.to_date("ts").alias("day"), "log_type").agg(F.count(F.lit(1)).alias("n"))
    got = stream.funnel_counts(spark)
    assert sorted(got.collect()) == sorted(batch.collect())
    state = stream.url_state(spark)
    assert sorted(state.collect()) == sorted(crawl.url_state(ev).collect())


def test_first_capture_of_each_product_wins_over_restarts(spark):
    work = tempfile.mkdtemp(prefix="products-")

    def arrive(name, pages):
        # Made-up detail pages: page_id, product, minute of the fetch.
        rows = [(i, "t", "r", "s", "detail", f"https://shop.example/dp/{p}", None, None, 1, False, None, 200, minute, "<p>x") for i, p, minute in pages]
        df = spark.createDataFrame(rows, "page_id long, task_id string, run_id string, scraper_name string, kind string, original_url string, proxy_url string, "
                                   "response_url string, page_count int, is_variant boolean, main_product_id string, status int, minute int, html string")
        df.withColumn("fetched_at", F.expr("timestamp'2026-03-01 00:00:00' + make_dt_interval(0, 0, minute)")).drop("minute").coalesce(1).write.parquet(f"{work}/{name}")
        os.makedirs(f"{work}/in", exist_ok=True)
        for part in os.listdir(f"{work}/{name}"):
            if part.endswith(".parquet"):
                os.link(f"{work}/{name}/{part}", f"{work}/in/{name}-{part}")

    def products(stream):
        return sorted((r["product_id"], r["page_id"]) for r in stream.result(spark).collect())

    arrive("a", [(1, "A", 9), (2, "A", 5), (3, "B", 5), (4, "B", 5), (3, "B", 5)])
    ProductDedupStream(f"{work}/state").start(spark, f"{work}/in")
    assert products(ProductDedupStream(f"{work}/state")) == [("A", 2), ("B", 3)]
    # A page that was fetched earlier but arrives later doesn't replace the first one.
    arrive("b", [(5, "A", 1), (6, "C", 7), (7, "C", 8)])
    arrive("c", [(8, "C", 2), (9, "D", 3)])
    again = ProductDedupStream(f"{work}/state")
    again.start(spark, f"{work}/in", max_files=1)
    again.start(spark, f"{work}/in", max_files=1)
    found = products(again)
    assert found[:2] == [("A", 2), ("B", 3)] and found[3:] == [("D", 9)] and found[2] in (("C", 6), ("C", 8))


def test_streams_without_input_have_empty_results(spark):
    assert EventStream(tempfile.mkdtemp(prefix="events-")).funnel_counts(spark).isEmpty()


def test_task_snapshot_is_idempotent(spark, sf01):
    snap = catalog.task_table(spark, sf01)
    events = catalog.status_events(spark, sf01)
    once = tasks.apply_status_events(snap, events)
    twice = tasks.apply_status_events(once, events.unionByName(events))
    assert sorted(once.collect()) == sorted(twice.collect())
