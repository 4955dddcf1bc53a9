"""Rules by CSS selector and fill rates, on small made-up pages and on the test captures."""

from __future__ import annotations

import pytest

from shoplens import catalog

PAGE = """<div id="a" class="x Y"><b>1</b> t <!-- c --><span>2<i>3</i>4</span><span>5</span></div>
<div class="x"><p>6<b data-k="v1">7</b></p><b DATA-K="">8</b></div><b>9</b>text<b"""


def test_fill_rates(spark, sf01):
    rates = {(r["scraper_name"], r["kind"], r["field"]): r for r in catalog.field_fill_rates(spark, sf01).collect()}
    details = catalog.product_details(spark, sf01).collect()
    own = [r for k, r in rates.items() if k[1:] == ("detail", "brand")]
    assert sum(r["n_items"] for r in own) == len(details)
    assert sum(r["n_filled"] for r in own) == sum(bool((r["brand"] or "").strip()) for r in details)
    assert all(r["n_filled"] == 0 for k, r in rates.items() if k[2] in ("a_plus_content", "review_country"))
    bullets = {r["page_id"] for r in catalog.detail_bullet_pairs(spark, sf01).collect()}
    assert sum(r["n_filled"] for k, r in rates.items() if k[2] == "product_details") == len(bullets)
