"""The HTML shredder on small hand-written pages, odd ones included."""

from __future__ import annotations

import pyarrow.parquet as pq

from shoplens.operators.shred import parse_nodes


def elements(html):
    return [r for r in parse_nodes(html) if r[5] == "element"]


def by_tag(html, tag):
    return [r for r in elements(html) if r[6] == tag]


def test_intervals_nest_and_texts_attach_to_parents():
    rows = parse_nodes("<div id='a'><p>one<b>two</b>three</p><ul><li>x</li></ul></div>")
    for r in rows:
        if r[1] is not None:
            parent = rows[r[1]]
            assert parent[0] < r[0] <= parent[2]
    div = by_tag("<div id='a'><p>one<b>two</b>three</p></div>", "div")[0]
    assert div[7] == "a" and div[11] is True


def test_first_direct_text_and_entities():
    p = by_tag("<p>&nbsp;Crème &amp; &quot;Größe&quot;<b>bold</b>tail</p>", "p")[0]
    assert p[10] == "\xa0Crème & \"Größe\""


def test_implied_end_tags():
    lis = by_tag("<ul><li>a<li>b<li>c</ul>", "li")
    assert [r[4] for r in lis] == [1, 2, 3]
    assert all(r[1] == lis[0][1] for r in lis)
    tds = by_tag("<table><tr><td>1<td>2<tr><td>3</table>", "td")
    trs = by_tag("<table><tr><td>1<td>2<tr><td>3</table>", "tr")
    assert [t[4] for t in tds] == [1, 2, 1]
    assert tds[2][1] == trs[1][0]
    ps = by_tag("<p>one<p>two<div>three</div>", "p")
    assert len(ps) == 2 and ps[1][1] == ps[0][1]


def test_end_tag_inside_script_is_text():
    rows = parse_nodes('<script>if(x){document.write("</p>")}</script><p>after</p>')
    script = [r for r in rows if r[6] == "script"][0]
    assert "</p>" in script[10]
    assert by_tag('<script>var a="</p>";</script><p>after</p>', "p")[0][10] == "after"


def test_truncated_body_never_raises_and_marks_open_scopes():
    html = '<div data-asin="B0"><span class="a-price-whole">12</span><span cla'
    rows = parse_nodes(html)
    div = [r for r in rows if r[6] == "div"][0]
    assert div[11] is False
    assert all(r[6] != "span" or r[9].get("class") != "cla" for r in rows)
    assert parse_nodes("") == []
    assert parse_nodes(None) == []


def test_unclosed_inline_and_stray_end_tags():
    rows = elements("<div><b>bold<i>it</div><p>x</p></span>")
    div = [r for r in rows if r[6] == "div"][0]
    b = [r for r in rows if r[6] == "b"][0]
    p = [r for r in rows if r[6] == "p"][0]
    assert div[0] < b[0] <= div[2]
    assert p[1] == div[1]


def test_attribute_without_value_and_repeated_attribute():
    div = by_tag('<div data-asin class="a  b" class="c"></div>', "div")[0]
    assert div[9]["data-asin"] == ""
    assert div[8] == ["a", "b"]


def test_comments_split_text_nodes():
    rows = parse_nodes("<p>a<!-- c -->b</p>")
    texts = [r[10] for r in rows if r[5] == "text"]
    assert texts == ["a", "b"]


def test_each_page_is_parsed_once(spark):
    from shoplens.sources.captures import CAPTURE_SCHEMA, page_nodes
    # Made-up pages; page 1 arrives three times (copies), page 2 once, page 3 is not usable.
    pages = [(1, "<div><p>a</p></div>", 200), (2, "<p>b</p>", 200), (1, "<div><p>a</p></div>", 200), (3, "<p>c</p>", 500),
             (1, "<div><p>a</p></div>", 200)]
    df = spark.createDataFrame([(i, "t", "r", "s", "detail", "u", None, None, 1, False, None, status, None, html)
                                for i, html, status in pages], CAPTURE_SCHEMA).repartition(3)
    rows = [(r.page_id, r.node_id) for r in page_nodes(df, "detail").collect()]
    assert sorted(rows) == [(i, n) for i, html in ((1, pages[0][1]), (2, pages[1][1])) for n in range(len(parse_nodes(html)))]


def test_only_pages_that_a_plan_reads_are_parsed_and_few_at_a_time(spark, tmp_path, monkeypatch):
    """The pages are made up."""
    from shoplens.plans import detail, quality
    from shoplens.sources import captures as store

    parsed = []
    parse_input = store.parse_input
    monkeypatch.setattr(store, "parse_input", lambda captures, kind=None: parsed.append(kind) or parse_input(captures, kind))
    page = "<span id='productTitle'>Mug</span>"
    (spark.range(6000).selectExpr("id AS page_id", "if(id % 2 = 0, 'detail', 'listing') AS kind", "'https://shop.example/dp/B1' AS original_url",
                                 "if(id < 2, 404, 200) AS status", f'"{page}" AS html').coalesce(1).write.parquet(str(tmp_path / "pages")))
    pages = store.read_captures(spark, str(tmp_path / "pages"))
    reasons = spark.createDataFrame([], quality.ERROR_REASON_SCHEMA)
    assert quality.response_errors(pages, reasons).count() == 2 and parsed == []
    assert detail.product_details(pages).count() == 2999 and parsed == ["detail"]
    trees = store.NodeStore.trees(pages, "detail")
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in trees.inputFiles()]
    assert max(g.row_group(i).num_rows for g in groups for i in range(g.num_row_groups)) <= 128
    assert store.page_nodes(pages).select("page_id").distinct().count() == 5998 and parsed == ["detail", None]
