"""Catalogue, price, review, share, export and planning jobs against plain Python over the same pages."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from urllib.parse import parse_qs, urlsplit

import pytest

from shoplens import catalog
from shoplens.plans import  tasks


def rows(df):
    return [r.asDict() for r in df.collect()]


def number(text):
    found = re.search(r"[0-9][0-9,]*(\.[0-9]+)?", text or "")
    return float(found[0].replace(",", "")) if found else None


@pytest.fixture(scope="module")
def base(spark, sf01):
    """Rows of the queries that the jobs build on."""
    names = ("product_cards", "product_details", "seller_offers", "brand_ads", "brand_ad_products", "video_ads", "review_rows", "empty_listing_pages")
    found = {name: rows(getattr(catalog, name)(spark, sf01)) for name in names}
    found["pages"] = {r["page_id"]: r for r in rows(catalog.captures(spark, sf01).drop("html"))}
    return found


def path_id(url):
    parts = urlsplit(url or "").path.split("/")
    n = 2 if urlsplit(url or "").path.startswith("/dp") else 3
    return parts[n] if len(parts) > n else None


def test_catalogue_has_the_latest_values(spark, sf01, base):
    seen = defaultdict(list)
    for kind, ids, fields in (("product_details", lambda r: r["product_id"], {"name": "product_name", "brand": "brand", "price": "price", "rating": "rating", "seller": "sold_by"}),
                              ("seller_offers", lambda r: r["product_id"], {"seller": "sold_by"}),
                              ("product_cards", lambda r: path_id(r["product_url"]), {"name": "product_name", "rating": "ratings"})):
        for r in base[kind]:
            if (ids(r) or "").strip():
                at = (base["pages"][r["page_id"]]["fetched_at"], r["page_id"], r.get("card_pos") or 0)
                seen[ids(r)].append((at, {k: number(r[c]) if k in ("price", "rating") else (r[c] or "").strip() or None for k, c in fields.items()}))
    got = {r["product_id"]: r for r in rows(catalog.product_catalog_job(spark, sf01))}
    assert set(got) == set(seen)
    for i, found in seen.items():
        found.sort(key=lambda x: x[0])
        for field in ("name", "brand", "price", "rating", "seller"):
            assert got[i][field] == next((v[field] for _, v in reversed(found) if v.get(field) is not None), None)
        assert (got[i]["first_seen"], got[i]["last_seen"], got[i]["n_pages"]) == (found[0][0][0], found[-1][0][0], len({at[1] for at, _ in found}))


def test_price_spells(spark, sf01, base):
    seen = defaultdict(list)
    for r in base["product_details"]:
        if r["product_id"] and number(r["price"]) is not None:
            seen[r["product_id"]].append((base["pages"][r["page_id"]]["fetched_at"], r["page_id"], number(r["price"])))
    expected = []
    for i, found in seen.items():
        spells = []
        for at, _, price in sorted(found):
            if spells and spells[-1][0] == price:
                spells[-1][2] += 1
            else:
                spells.append([price, at, 1])
        for n, (price, at, count) in enumerate(spells):
            expected.append((i, n + 1, price, at, spells[n + 1][1] if n + 1 < len(spells) else None, count, price - spells[n - 1][0] if n else None))
    got = rows(catalog.price_history_job(spark, sf01))
    assert sorted(tuple(r.values()) for r in got) == sorted(expected)


def test_brand_shares(spark, sf01, base):
    brands = {}
    for r in sorted(base["product_details"], key=lambda r: (base["pages"][r["page_id"]]["fetched_at"], r["page_id"])):
        if (r["brand"] or "").strip():
            brands[r["product_id"]] = r["brand"]
    counts = Counter()
    for r in base["product_cards"] + base["brand_ads"]:
        keyword = parse_qs(urlsplit(base["pages"][r["page_id"]]["original_url"]).query).get("k", [""])[0].lower()
        brand = r.get("brand_name") if r["type"] == "sponsored_brand" else re.sub(" Store$", "", re.sub("^Visit the ", "", brands.get(path_id(r["product_url"])) or ""))
        if keyword.strip():
            counts[keyword, r["type"], (brand or "").strip().lower() or "(unknown)"] += 1
    got = rows(catalog.keyword_brand_share(spark, sf01))
    assert {(r["keyword"], r["placement"], r["brand"]): r["n_places"] for r in got} == counts
    totals = Counter()
    for r in got:
        totals[r["keyword"], r["placement"]] += r["share"]
    assert all(abs(t - 1) < 1e-9 for t in totals.values())


def test_recrawl_plan_and_its_tasks(spark, sf01, tmp_path):
    args = [catalog.task_table(spark, sf01), catalog.captures(spark, sf01), catalog.fallback_captures(spark, sf01), catalog.failures(spark, sf01)]
    pages, failed = defaultdict(list), Counter()
    for table in args[1:3]:
        for r in {r["page_id"]: r for r in table.selectExpr("page_id", "task_id", "original_url", "status", "response_url", "coalesce(length(html), 0) AS n").collect()}.values():
            pages[r["task_id"], r["original_url"]].append((r["status"] == 200, "/ap/signin" in (r["response_url"] or ""), r["n"] > 0))
    for r in args[3].collect():
        failed[r["task_id"], r["original_url"] or parse_qs(urlsplit(r["request_url"]).query)["url"][0]] += 1
    expected = {}
    for t in args[0].filter("status <> 'PENDING'").collect():
        for url in {u.strip() for part in t["task_urls"] for u in part.split(",")} - {""} if "browsenodes" not in t["task_name"] else ():
            tried = pages[t["id"], url]
            if not any(ok and body and not signin for ok, signin, body in tried):
                reason = ("signin" if any(ok and signin for ok, signin, _ in tried) else "status" if any(not ok for ok, _, _ in tried)
                          else "empty" if tried else "network" if failed[t["id"], url] else "never_fetched")
                expected[t["id"], url] = (reason, len(tried) + failed[t["id"], url])
    got = {(r["task_id"], r["url"]): (r["reason"], r["attempts"]) for r in rows(tasks.recrawl_plan_job(*args, "2026-05-01", str(tmp_path)))}
    assert got == expected
    again = spark.read.parquet(str(tmp_path / "tasks")).collect()
    assert {(r["id"].removesuffix("-again"), u) for r in again for u in r["task_urls"]} == set(expected) and {r["status"] for r in again} == {"PENDING"}
    queued = spark.read.parquet(str(tmp_path / "tasks"))
    assert tasks.due_tasks(queued, "2026-05-01 23:59:00", None).count() == len(again) and tasks.due_tasks(queued, "2026-05-02 23:59:00", None).isEmpty()


def test_lateness_follows_the_time_zone(spark, sf01):
    args = [catalog.task_table(spark, sf01), catalog.captures(spark, sf01), catalog.failures(spark, sf01)]
    utc, local = ({r["id"]: r for r in rows(tasks.schedule_lateness(*args, zone=z))} for z in ("UTC", "Asia/Kolkata"))
    for t in args[0].collect():
        cron = (json.loads(t["functionality"] or "{}") or {}).get("cron_time")
        due = datetime.strptime(f"{t['start_date']} {cron}", "%Y-%m-%d %H:%M") if cron else None
        row = utc[t["id"]]
        assert row["due_at"] == due
        assert row["late_s"] == (pytest.approx((row["first_at"] - due).total_seconds()) if due and row["first_at"] else None)
        if due:
            assert local[t["id"]]["due_at"] == due - timedelta(hours=5.5)
