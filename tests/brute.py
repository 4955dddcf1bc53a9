"""Plain-Python reading of the extraction rules, page by page.

An independent second implementation used only by tests: it walks each
page's parsed tree directly (no joins) and states every rule from scratch,
so the Spark plans can be checked row for row against it.
"""

from __future__ import annotations

from urllib.parse import urljoin, urlsplit

from shoplens.operators.shred import parse_nodes

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　"


def strip(s):
    return None if s is None else s.strip(WS)


class Page:
    def __init__(self, html):
        self.rows = parse_nodes(html)
        self.el = [r for r in self.rows if r[5] == "element"]
        self.texts = [r for r in self.rows if r[5] == "text"]

    ROOT = [-1, None, 10**9, 0, None, "element", None, None, [], {}, None, True]

    def inside(self, a, pool=None):
        pool = self.el if pool is None else pool
        return [x for x in pool if a[0] < x[0] <= a[2]]

    def children(self, a):
        return [x for x in self.el if x[1] == a[0]]

    @staticmethod
    def match(x, tag=None, cls=(), id=None, has=None, eq=None, contains=None, nth=None, nonempty=None):
        if tag and x[6] != tag:
            return False
        if any(c not in x[8] for c in cls):
            return False
        if id is not None and x[7] != id:
            return False
        a = x[9]
        if has and has not in a:
            return False
        if eq and a.get(eq[0]) != eq[1]:
            return False
        if contains and (contains[0] not in a or contains[1] not in a[contains[0]]):
            return False
        if nth is not None and x[4] != nth:
            return False
        if nonempty and a.get(nonempty, "") == "":
            return False
        return True

    def css(self, scope, *steps):
        """Descendant chain; a step given as ('>', {...}) is a child step."""
        cur = [scope]
        for st in steps:
            child = isinstance(st, tuple)
            cond = st[1] if child else st
            nxt = {}
            for a in cur:
                pool = self.children(a) if child else self.inside(a)
                for x in pool:
                    if self.match(x, **cond):
                        nxt[x[0]] = x
            cur = [nxt[k] for k in sorted(nxt)]
        return cur

    def first(self, scope, *steps):
        got = self.css(scope, *steps)
        return got[0] if got else None

    def text_of(self, scope, *steps):
        x = self.first(scope, *steps)
        return None if x is None else x[10]

    def attr_of(self, scope, name, *steps):
        x = self.first(scope, *steps)
        return None if x is None else x[9].get(name)

    def inner(self, x):
        return "".join(t[10] for t in self.texts if x[0] < t[0] <= x[2])

    def direct_texts(self, x):
        return [t[10] for t in self.texts if t[1] == x[0]]


def c(tag=None, cls="", **kw):
    return dict(tag=tag, cls=tuple(cls.split()), **kw)


def origin(url):
    p = urlsplit(url)
    return f"{p.scheme}://{p.netloc}"


def product_id(url):
    path = urlsplit(url).path
    parts = path.split("/")
    i = 2 if path.startswith("/dp") else 3
    return parts[i] if i < len(parts) else None


def product_cards(cap, pg: Page):
    out = []
    cards = pg.css(pg.ROOT, c("div", has="data-asin"))
    for pos, card in enumerate(cards, 1):
        a = pg.first(card, c("h2", "a-size-mini"), c("a", "a-link-normal"))
        href = None if a is None else a[9].get("href")
        if not href:
            continue
        sponsored = bool(pg.css(card, c("div", "a-row a-spacing-micro")))
        out.append({
            "page_id": cap["page_id"], "card_pos": pos,
            "type": "sponsored_product" if sponsored else "organic_product", "sponsored": sponsored,
            "request_url": cap["original_url"], "response_url": cap["response_url"],
            "product_name": pg.text_of(card, c(cls="a-color-base a-text-normal")),
            "product_url": origin(cap["original_url"]) + href, "source": "Amazon",
            "price": pg.text_of(card, c(cls="a-price-whole")), "page_number": cap["page_count"],
            "ratings": pg.text_of(card, c("span", "a-icon-alt")),
            "reviewcount": pg.text_of(card, c(cls="a-size-base s-underline-text")),
            "product_image": pg.attr_of(card, "src", c(cls="s-image")),
            "badges": pg.text_of(card, c(cls="a-badge-region"), c(cls="a-badge-text")),
            "deals": pg.text_of(card, c(cls="a-row"), c(cls="s-link-style"), c(cls="a-badge-text")),
        })
    return out


def _base(cap):
    return cap["response_url"] if cap["response_url"] is not None else cap["original_url"]


def brand_ads(cap, pg: Page):
    out = []
    for pos, ad in enumerate(pg.css(pg.ROOT, c(contains=("id", "CardInstance")))[:10], 1):
        img = pg.first(ad, c("a"), c("img"))
        href = pg.attr_of(ad, "href", c("a"))
        out.append({
            "page_id": cap["page_id"], "ad_pos": pos, "type": "sponsored_brand",
            "brand_name": None if img is None else img[9].get("alt"),
            "logo_image": None if img is None else img[9].get("src"),
            "main_image_url": None if img is None else img[9].get("src"),
            "brand_message": pg.text_of(ad, c("a"), c("span", "a-truncate-full")),
            "brand_store_url": None if href is None else urljoin(_base(cap), href),
            "n_products": len(pg.css(ad, c(has="data-asin"))),
        })
    return out


def video_ads(cap, pg: Page):
    out = []
    for pos, v in enumerate(pg.css(pg.ROOT, c("span", "sbv-video-single-product")), 1):
        href = pg.attr_of(v, "href", c("a", "a-link-normal"))
        out.append({
            "page_id": cap["page_id"], "video_pos": pos, "type": "sponsored_video",
            "title": strip(pg.text_of(v, c("h2", "a-size-mini a-spacing-none a-color-base s-line-clamp-3"),
                                      c("a"), c("span"))),
            "reviews": pg.text_of(v, c("span", "a-size-base s-underline-text")),
            "ratings": pg.text_of(v, c("i", "a-icon-star-small"), c("span", "a-icon-alt")),
            "price": pg.text_of(v, c("span", "a-price"), c("span", "a-offscreen")),
            "image_url": pg.attr_of(v, "src", c("img", "s-image")),
            "product_url": None if href is None else urljoin(_base(cap), href),
            "video_url": pg.attr_of(v, "src", c("video")),
        })
    return out


def page_template(cap, pg: Page):
    c1 = len(pg.css(pg.ROOT, c(cls="a-section a-spacing-small"), (">", c(cls="puisg-row"))))
    c2 = len(pg.css(pg.ROOT, c(cls="a-section"), (">", c(cls="puisg-row"))))
    c3 = len(pg.css(pg.ROOT, c(cls="puis-card-border")))
    if 0 < c1 < 5:
        t = "Template 1 - General"
    elif c1 >= 5 or c2 > 0:
        t = "Template 2 - Horizontal"
    else:
        t = "Template 4 - Vertical "
    n = c1 if c1 > 0 else (c2 if c2 > 0 else c3)
    return [{"page_id": cap["page_id"], "template": t, "n_candidates": n}]


def seller_offers(cap, pg: Page):
    panel = pg.first(pg.ROOT, c(id="offerDisplayFeatures_desktop"))
    if panel is None:
        return []
    texts = [strip(t) for m in pg.css(panel, c(cls="offer-display-feature-text-message"))
             for t in pg.direct_texts(m)]
    def get(i):
        return texts[i] if i < len(texts) else None

    return [{"page_id": cap["page_id"], "product_id": panel[9].get("data-csa-c-asin"),
             "ships_from": get(0), "sold_by": get(1), "returns": get(2), "customer_service": get(3),
             "n_texts": len(texts)}]


def review_rows(cap, pg: Page):
    if cap["response_url"] is not None and "/ap/signin" in cap["response_url"]:
        return []
    out = []
    title_el = pg.first(pg.ROOT, c("span", "product-title"))
    product = "N/A" if title_el is None else strip(pg.inner(title_el))

    def inner(scope, *steps, default="N/A"):
        x = pg.first(scope, *steps)
        return default if x is None else strip(pg.inner(x))

    for pos, r in enumerate(pg.css(pg.ROOT, c("div", eq=("data-hook", "review"))), 1):
        prof = pg.first(r, c("a", "a-profile"))
        imgs = [x[9]["src"] for x in pg.css(r, c("img", "review-image-tile")) if "src" in x[9]]
        out.append({
            "page_id": cap["page_id"], "review_pos": pos, "request_url": cap["original_url"],
            "response_url": cap["response_url"], "product_name": product,
            "review_title": inner(r, c("a", "review-title"), c("span")),
            "review_author_name": inner(r, c("span", "a-profile-name")),
            "review_author_url": "N/A" if prof is None or prof[9].get("href") is None else prof[9]["href"],
            "review_date": inner(r, c("span", "review-date")),
            "review_description": inner(r, c("span", "review-text-content"), c("span")),
            "review_images": ", ".join(imgs), "review_country": "N/A",
            "helpful_votes": inner(r, c("span", "cr-vote-text"), default="0"),
        })
    return out


def _title(pg):
    return pg.text_of(pg.ROOT, c("span", id="productTitle"))


def detail_bullets(cap, pg: Page):
    if _title(pg) is None:
        return []
    bullets = [strip(t) for s in pg.css(pg.ROOT, c(id="feature-bullets"), c("ul"), c("li"), c("span"))
               for t in pg.direct_texts(s)]
    bullets = [b for b in bullets if b != ""]
    desc_texts = []
    for d in pg.css(pg.ROOT, c(id="productDescription")):
        for t in pg.texts:
            if d[0] < t[1] <= d[2] and t not in desc_texts:
                desc_texts.append(t)
    desc_texts.sort(key=lambda t: t[0])
    return [{"page_id": cap["page_id"], "bullets": bullets, "n_bullets": len(bullets),
             "product_description": strip(" ".join(t[10] for t in desc_texts))}]


def detail_bullet_pairs(cap, pg: Page):
    if _title(pg) is None:
        return []
    bold = pg.css(pg.ROOT, c(id="detailBullets_feature_div"), c(cls="a-text-bold"))
    labels = [strip(b[10]) for b in bold if b[10] is not None]
    values = []
    for b in bold:
        sib = [x for x in pg.el if x[1] == b[1] and x[4] == b[4] + 1]
        if sib and sib[0][6] == "span" and sib[0][10] is not None:
            values.append(strip(sib[0][10]))
    pairs = {}
    for lab, val in zip(labels, values):
        pairs[lab] = val
    return [{"page_id": cap["page_id"], "label": k, "value": v} for k, v in pairs.items()]


def detail_info_rows(cap, pg: Page):
    if _title(pg) is None:
        return []
    rows = pg.css(pg.ROOT, c(id="productOverview_feature_div"), c("tr"))
    if not rows:
        rows = pg.css(pg.ROOT, c(cls="prodDetTable"), c("tr"))
    pairs = {}
    for r in rows:
        lab = pg.text_of(r, (">", c("td", nth=1)), c("span"))
        val = pg.text_of(r, (">", c("td", nth=2)), c("span"))
        lab = strip(lab or "")
        val = strip(val or "")
        if lab and val:
            pairs[lab] = val
    return [{"page_id": cap["page_id"], "label": k, "value": v} for k, v in pairs.items()]


def product_details(cap, pg: Page):
    title = _title(pg)
    if title is None:
        return []
    pid = product_id(cap["original_url"])
    rating = pg.text_of(pg.ROOT, c("i", "a-icon a-icon-star"), c("span", "a-icon-alt"))
    images = [x[9]["src"] for x in pg.css(pg.ROOT, c("ul", "regularAltImageViewLayout"), c("li"), c("img"))
              if "src" in x[9]]
    variants = [x[9]["data-csa-c-item-id"] for x in pg.css(pg.ROOT, c("li", has="data-csa-c-item-id"))]
    variants = [v for v in variants if v != pid]
    return [{
        "page_id": cap["page_id"], "product_id": pid, "product_name": strip(title),
        "price": strip(pg.text_of(pg.ROOT, c("span", "a-price"), c("span", "a-offscreen"))),
        "brand": strip(pg.text_of(pg.ROOT, c("a", id="bylineInfo"))),
        "rating": rating, "review_count": strip(rating), "num_of_images": len(images),
        "image_urls": images, "variant_image_urls": images, "variant_product_ids": variants,
        "variant_count": len(variants),
        "ships_from": strip(pg.text_of(pg.ROOT, c(id="fulfillerInfoFeature_feature_div"),
                                       c(cls="offer-display-feature-text-message"))),
        "sold_by": strip(pg.text_of(pg.ROOT, c(id="merchantInfoFeature_feature_div"),
                                    c(cls="offer-display-feature-text-message"))),
        "is_variation": cap["is_variant"], "main_product_id": cap["main_product_id"],
        "product_url": cap["original_url"], "source": "Amazon",
        "scrapeddate": cap["fetched_at"].strftime("%Y-%m-%d"),
        "scrapedtime": cap["fetched_at"].strftime("%H:%M:%S"),
    }]


def review_next_page(cap, pg: Page):
    if cap["response_url"] is not None and "/ap/signin" in cap["response_url"]:
        return []
    links = [a for a in pg.css(pg.ROOT, c("li", "a-last"), c("a"))
             if "a-disabled" not in (a[9].get("class") or "")]
    return [{"page_id": cap["page_id"], "has_next": bool(links),
             "next_href": links[0][9].get("href") if links else None}]


def next_page_links(cap, pg: Page):
    if cap["page_count"] >= 5:
        return []
    a = pg.first(pg.ROOT, c("a", "s-pagination-item s-pagination-button", nonempty="href"))
    if a is None:
        return []
    return [{"page_id": cap["page_id"], "run_id": cap["run_id"], "next_page": cap["page_count"] + 1,
             "next_url": origin(cap["original_url"]) + a[9]["href"]}]


BUILDERS = {
    "product_cards": ("listing", product_cards),
    "brand_ads": ("listing", brand_ads),
    "video_ads": ("listing", video_ads),
    "page_template": ("listing", page_template),
    "next_page_links": ("listing", next_page_links),
    "seller_offers": ("offers", seller_offers),
    "review_rows": ("reviews", review_rows),
    "review_next_page": ("reviews", review_next_page),
    "detail_bullets": ("detail", detail_bullets),
    "detail_bullet_pairs": ("detail", detail_bullet_pairs),
    "detail_info_rows": ("detail", detail_info_rows),
    "product_details": ("detail", product_details),
}


def usable_captures(tables_dir: str, kind: str):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    rel = con.sql(f"SELECT DISTINCT ON (page_id) * FROM read_parquet('{tables_dir}/captures.parquet') "
                  f"WHERE kind = '{kind}' AND status = 200 AND html IS NOT NULL AND length(html) > 0")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def expected(name: str, tables_dir: str):
    kind, fn = BUILDERS[name]
    out = []
    for cap in usable_captures(tables_dir, kind):
        out.extend(fn(cap, Page(cap["html"])))
    return out
