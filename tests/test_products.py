"""Product families, prices in other shops and kinds of products, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from shoplens import catalog


def test_families_are_the_connected_ids(spark, sf01):
    family, pages = {}, Counter()

    def top(i):
        while family.setdefault(i, i) != i:
            i = family[i]
        return i

    for r in catalog.product_details(spark, sf01).collect():
        pages[r["product_id"]] += 1
        ids = [i for i in (r["product_id"], r["main_product_id"], *r["variant_product_ids"]) if (i or "").strip()]
        for i in ids:
            low, high = sorted((top(i), top(ids[0])))
            family[high] = low
    sizes = Counter(map(top, family))
    got = catalog.product_families_job(spark, sf01).collect()
    assert sorted(map(tuple, got)) == sorted((i, top(i), sizes[top(i)], pages[i]) for i in family)
