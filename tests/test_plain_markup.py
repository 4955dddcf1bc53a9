"""Ordinary tags and texts take a short way through the parser, to the same tree.  All markup is made up."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.operators import html

TAGS = ["div", "p", "span", "a", "b", "i", "li", "ul", "table", "tr", "td", "svg", "h2", "img", "form", "select", "option", "button"]
MARKUP = st.lists(st.one_of(st.sampled_from(TAGS).map("<{}>".format), st.sampled_from(TAGS).map("</{}>".format), st.sampled_from(["x", " ", "&amp;", "<!-- c -->"])),
                  max_size=30).map("".join)


def outline(element):
    return [element.tag, element.attrs, element.closed, [c if c is None or isinstance(c, str) else outline(c) for c in element.children]]


@settings(max_examples=500, deadline=None)
@given(MARKUP)
def test_plain_tags_give_the_tree_that_all_rules_give(text):
    quick = outline(html.parse(text))
    names = ("plain_start", "plain_end", "plain_text")
    kept = {name: getattr(html.Tree, name) for name in names}
    try:
        for name in names:
            setattr(html.Tree, name, lambda *_: False)
        assert quick == outline(html.parse(text))
    finally:
        for name in names:
            setattr(html.Tree, name, kept[name])
