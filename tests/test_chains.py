"""Following pages to their successors, on a few hand-made rows."""

from __future__ import annotations

import pytest

from shoplens.plans.listing import follow, walk_chain


def test_each_page_leads_to_the_next_fetch_of_its_link(spark):
    at = "timestamp'2026-03-01 00:00:00' + make_interval(0, 0, 0, 0, 0, {})"
    pages = [(1, "a", 0, 200), (2, "b", 5, 200), (3, "b", 9, 200), (4, "b", 12, 200), (5, "c", 9, 500), (6, "c", 9, 200), (7, "a", 10, 200), (8, "d", 2000, 200)]
    table = spark.createDataFrame(pages, "page_id long, url string, minute int, status int").selectExpr(
        "page_id", "url", "status", f"{at.format('minute')} AS fetched_at")
    # Page 1 links to b, 3 and 4 to c, 6 to d (fetched the next day), 7 to b, 2 nowhere.
    links = table.join(spark.createDataFrame([(1, "b"), (3, "c"), (4, "c"), (6, "d"), (7, "b"), (8, None)], "page_id long, next string"), "page_id")
    starts = table.filter("url = 'a'").selectExpr("page_id AS start_page_id", "page_id", "status")

    def walk(depth):
        return sorted(tuple(r) for r in walk_chain(starts, links.drop("url"), table, [("next", "url")], depth).collect())

    assert walk(None) == [(1, 1, 1, 200), (1, 2, 2, 200), (7, 1, 7, 200), (7, 2, 4, 200)]
    assert walk(1) == [(1, 1, 1, 200), (7, 1, 7, 200)]
    links = links.filter("page_id <> 1").unionByName(links.filter("page_id = 1").selectExpr("page_id", "url", "status", "fetched_at + INTERVAL 6 MINUTES AS fetched_at", "next"))
    # Of two captures fetched at the same time the lower page_id is next; it failed and has no link.
    assert walk(None) == [(1, 1, 1, 200), (1, 2, 3, 200), (1, 3, 5, 500), (7, 1, 7, 200), (7, 2, 4, 200)]


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds = []
    kind = type(spark.range(1))
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, *args: rounds.append(1) or checkpoint(df, *args))
    links = spark.createDataFrame([(i, i + 1, 200) for i in range(1, 1000)] + [(2000, 990, 200), (3000, 3001, 404)], "page_id long, to_page long, to_status int")
    starts = spark.createDataFrame([(1, 1, 200), (2000, 2000, 200), (3000, 3000, 200), (4000, 4000, 200)], "start_page_id long, page_id long, status int")
    found = {(r["start_page_id"], r["depth"]): (r["page_id"], r["status"]) for r in follow(starts, links).collect()}
    expected = {(1, i): (i, 200) for i in range(1, 1001)} | {(2000, 1): (2000, 200)} | {(2000, i - 988): (i, 200) for i in range(990, 1001)}
    assert found == expected | {(3000, 1): (3000, 200), (3000, 2): (3001, 404), (4000, 1): (4000, 200)}
    assert len(rounds) <= 2 * 11 + 1
    assert follow(starts, links, 7).filter("start_page_id = 1").count() == 7


def test_links_in_a_circle(spark):
    links = spark.createDataFrame([(1, 2, 200), (2, 1, 200)], "page_id long, to_page long, to_status int")
    starts = spark.createDataFrame([(1, 1, 200)], "start_page_id long, page_id long, status int")
    assert [r["page_id"] for r in follow(starts, links, 5).orderBy("depth").collect()] == [1, 2, 1, 2, 1]
    with pytest.raises(ValueError):
        follow(starts, links)
