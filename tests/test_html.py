"""Trees of small pages, against trees written down by the rules of the HTML standard."""

from __future__ import annotations

import time

import pytest

from shoplens.operators.html import Element, attributes, parse


def outline(element: Element) -> str:
    """An element as tag(children), a text as itself."""
    inside = " ".join(c if isinstance(c, str) else outline(c) for c in element.children if c is not None)
    return f"{element.tag}({inside})" if inside else element.tag


def body(html: str) -> str:
    root = parse(html)
    assert [c.tag for c in root.children if isinstance(c, Element)] == ["head", "body"]
    return " ".join(c if isinstance(c, str) else outline(c) for c in root.children[-1].children if c is not None)


@pytest.mark.parametrize("html, tree", [
    # Formatting that is closed in the wrong order, or not at all.
    ("<p>1<b>2<i>3</b>4</i>5</p>", "p(1 b(2 i(3)) i(4) 5)"),
    ("<b>1<p>2</b>3</p>", "b(1) p(b(2) 3)"),
    ("<a>1<a>2", "a(1) a(2)"),
    ("<a><div>1</a>2</div>", "a div(a(1) 2)"),
    ("<p><b>1<p>2</p>3", "p(b(1)) p(b(2)) b(3)"),
    ("<b><b><b><b>1<p>2", "b(b(b(b(1 p(2)))))"),
    ("<p><b><b><b><b>1<p>2", "p(b(b(b(b(1))))) p(b(b(b(2))))"),
    ("<div><b>1</div>2", "div(b(1)) b(2)"),
    ("<b><button>1</b>2</button>3", "b button(b(1) 2) 3"),
    # Tables.
    ("<table><tr><td>1<td>2<tr><th>3</table>4", "table(tbody(tr(td(1) td(2)) tr(th(3)))) 4"),
    ("<table><td>1</table>", "table(tbody(tr(td(1))))"),
    ("<table>1<tr>2<td>3</td>4</table>", "124 table(tbody(tr(td(3))))"),
    ("<table><b><tr><td>1</td></tr>2</table>3", "b b(2) table(tbody(tr(td(1)))) b(3)"),
    ("<table><tr><td><table><td>1</table>2<td>3</table>", "table(tbody(tr(td(table(tbody(tr(td(1)))) 2) td(3))))"),
    ("<table><tr><td>1<table><td>2</table></table>", "table(tbody(tr(td(1 table(tbody(tr(td(2))))))))"),
    ("<table><caption>1<tr><td>2</table>", "table(caption(1) tbody(tr(td(2))))"),
    ("<table><col><col><tr><td>1</table>", "table(colgroup(col col) tbody(tr(td(1))))"),
    ("<table><thead><tr><th>1<tbody><tr><td>2</table>", "table(thead(tr(th(1))) tbody(tr(td(2))))"),
    ("<table><form><tr><td><input></table>", "table(form tbody(tr(td(input))))"),
    ("<table><tr><td><b>1</td><td>2</table>3", "table(tbody(tr(td(b(1)) td(2)))) 3"),
    ("<table><div>1</div><tr><td>2</table>", "div(1) table(tbody(tr(td(2))))"),
    ("<tr><td>1</td></tr>2", "12"),
    ("<!DOCTYPE html><p>1<table><td>2</table>", "p(1) table(tbody(tr(td(2))))"),
    ("<p>1<table><td>2</table>", "p(1 table(tbody(tr(td(2)))))"),
    # End tags that may be left out, stand alone or are ignored.
    ("<ul><li>1<ul><li>2</ul><li>3</ul>", "ul(li(1 ul(li(2))) li(3))"),
    ("<dl><dt>1<dd>2<dt>3</dl>", "dl(dt(1) dd(2) dt(3))"),
    ("<p>1<div>2</div></p>3", "p(1) div(2) p 3"),
    ("<h1>1<h2>2</h1>3", "h1(1) h2(2) 3"),
    ("1</br>2</span>3", "1 br 23"),
    ("<div><span>1</div>2</span>3", "div(span(1)) 23"),
    ("<select><option>1<option>2<optgroup><option>3</select>4", "select(option(1) option(2) optgroup(option(3))) 4"),
    ("<ruby>1<rt>2<rt>3</ruby>", "ruby(1 rt(2) rt(3))"),
    ("<form>1<form>2</form>3", "form(12) 3"),
    # A slash at the end of a tag closes nothing, except in drawings.
    ('<div class="a"/><span>1', "div(span(1))"),
    ("<svg><path/><circle>1</circle></svg><i/>2", "svg(path circle(1)) i(2)"),
    ("<svg><g><p>1", "svg(g) p(1)"),
    # Markup that is text.
    ("<textarea>\n<b>1</b> &lt;</textarea>2", "textarea(<b>1</b> <) 2"),
    ("<script>a</b></script>1", "1"),
    ("<p><script>'</p>&amp;'</SCRIPT >1", "p(script('</p>&amp;') 1)"),
    ("<div><style>a{}</styles></style>1", "div(style(a{}</styles>) 1)"),
    ("1 < 2 <3 &lt;4</ 5>6", "1 < 2 <3 <4 6"),
    # Comments, also odd ones.
    ("<p>1<!-- <b> -->2<!-->3<!x>4<?y>5<![CDATA[6]]>", "p(1 2 3 4 5)"),
    ("1<!-- 2", "1"),
    # A last tag that was cut off.
    ('12<a href="x>y', "12"), ("12<a href='", "12"), ("12</di", "12"), ("12<", "12<"),
])
def test_trees(html, tree):
    assert body(html) == tree


def test_head_and_body_are_always_there():
    assert outline(parse("1")) == "html(head body(1))"
    assert outline(parse(" <title>1</title><p>2")) == "html(head(title(1)) body(p(2)))"
    assert outline(parse("<html><head><meta></head><link><body>1</body></html>2")) == "html(head(meta link) body(12))"
    root = parse("<html lang=a><body class=x>1<html lang=b dir=c><body id=y>")
    assert root.attrs == {"lang": "a", "dir": "c"} and root.children[1].attrs == {"class": "x", "id": "y"}


def test_attributes():
    assert attributes(""" A=1 b = '2"' a=3 c d="&lt;&copy=4&copy;&copyx&#65" e=/f/g/""") == {
        "a": "1", "b": '2"', "c": "", "d": "<&copy=4©&copyxA", "e": "/f/g/"}
    assert parse('<p title="a>b" x>1').children[1].children[0].attrs == {"title": "a>b", "x": ""}


def test_elements_left_open_by_a_cut_text():
    cut = parse("<div><p>1</p><span>2").children[1].children[0]
    assert (cut.closed, [c.closed for c in cut.children]) == (False, [True, False])
    assert parse("<div><span>1</body></html>").children[1].children[0].closed


@pytest.mark.parametrize("part", ["<div>", "<b>", "<p><b id={}>", "<a><p>", "<table><td>", "<table>1", "</p>", "<li><ul>", "<i><table>"])
def test_pages_that_never_close_anything_are_parsed_in_time(part):
    begin = time.time()
    parse("".join(part.format(i) for i in range(5_000)))
    assert time.time() - begin < 20
