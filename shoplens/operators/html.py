"""HTML text to a tree of elements, by the rules of the HTML standard.

Captured pages are seldom clean: tags are left open or closed in the wrong order,
tables lack parts, and bodies are cut off anywhere.  The standard says which tree each
text has, and browsers build that one.  Selectors that work in a browser work here.

The rules are those for pages without scripting.  They leave out frames and templates,
whose content stays where it stands.  Where a text has no end of nesting, elements
beyond ``MAX_DEPTH`` become siblings, as in browsers.
"""

from __future__ import annotations

import gc
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from html import unescape
from html.entities import html5

SPACE = "\t\n\f\r "
# A whole tag.  Quotes hold ">" only after a "=".
TAG = re.compile(rf"""<(/?)([A-Za-z][^{SPACE}/>]*)((?:[^>=]++|=[{SPACE}]*(?:"[^"]*"|'[^']*')|=(?![{SPACE}]*["']))*+)>""")
ATTRIBUTE = re.compile(rf"""([^{SPACE}/][^{SPACE}/=]*)(?:[{SPACE}]*=[{SPACE}]*(?:"([^"]*)"|'([^']*)'|([^{SPACE}"'][^{SPACE}]*)))?""")
REFERENCE = re.compile(r"&(#[xX]?[0-9A-Fa-f]+;?|[A-Za-z][A-Za-z0-9]*;?)")
COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?=[^A-Za-z]))[^>]*(?:>|\Z)", re.S)

VOID = frozenset("area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split())
RAW = frozenset("script style xmp iframe noembed noframes".split())     # markup inside is text
RAW_WITH_REFERENCES = frozenset(("title", "textarea"))
HEAD = frozenset("base basefont bgsound link meta noframes script style template title".split())
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer header hgroup main "
                   "menu nav ol p search section summary ul".split())
MARKED = frozenset("applet marquee object td th caption".split())       # formatting doesn't reach into or out of these
SPECIAL = BLOCKS | HEADINGS | VOID | RAW | HEAD | MARKED | frozenset(
    "body button colgroup dd dt form frameset head html li listing plaintext pre select table tbody textarea tfoot thead tr".split()) - {"keygen"}
ENDS_IMPLIED = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
SCOPE = frozenset("applet caption html table td th marquee object template".split())
TABLE_LEVEL = {"table": 0, "caption": 1, "colgroup": 1, "tbody": 1, "thead": 1, "tfoot": 1, "col": 2, "tr": 2, "td": 3, "th": 3}
LEAVES_FOREIGN = BLOCKS | HEADINGS | FORMATTING - {"a", "font"} | frozenset(
    "body br code dd dt embed head hr img li listing meta pre ruby span sub sup table var".split())
FOREIGN_WITH_HTML = frozenset("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
# Tags without rules of their own: elements that begin where they stand, and end tags that end the innermost element if it is theirs.
NOT_PLAIN = SPECIAL | FORMATTING | RAW_WITH_REFERENCES | frozenset("image math optgroup option rb rp rt rtc svg".split())
ENDS_ALONE = frozenset(TABLE_LEVEL) | MARKED | frozenset("body br form head html".split())
MAX_DEPTH = 512
MAX_REOPENED = 64
KNOWN_ATTRIBUTES = 4096


@contextmanager
def trees_freed_at_once() -> Iterator[None]:
    """Spare Python the search for unused cycles, which takes a good part of the time of parsing pages.

    For code that unties each tree (sets ``parent`` to None) when it is done with it.
    Then nothing is left to find, and a tree's memory is free as soon as it is dropped.
    """
    searched = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if searched:
            gc.enable()


class Element:
    """An element; its children are elements, texts (str) and, for comments, None."""

    __slots__ = ("tag", "attrs", "children", "parent", "closed", "foreign", "begin", "end", "nth")

    def __init__(self, tag: str, attrs: dict[str, str], foreign: bool = False):
        self.tag, self.attrs, self.foreign = tag, attrs, foreign
        self.children: list[Element | str | None] = []
        self.parent: Element | None = None
        self.closed = True


def _reference(found: re.Match) -> str:
    name = found[1]
    if name[0] == "#":
        return unescape(found[0])
    # In an attribute, "&copy=" is a parameter of an address, not a sign.
    return found[0] if name[-1] != ";" and found.string[found.end():found.end() + 1] == "=" else html5.get(name, found[0])


@lru_cache(KNOWN_ATTRIBUTES)
def attributes(text: str) -> dict[str, str]:
    """Names in lower case with their values; of repeated names the first counts.

    Tags of a site repeat, so equal texts share one dictionary: it isn't to be changed.
    """
    found: dict[str, str] = {}
    for name, double, single, bare in ATTRIBUTE.findall(text):
        value = double or single or bare
        found.setdefault(name.lower(), REFERENCE.sub(_reference, value) if "&" in value else value)
    return found


class Tree:
    """Takes the tags and texts of a page in order, and puts them where the standard says."""

    def __init__(self) -> None:
        self.root, self.head, self.body = Element("html", {}), Element("head", {}), Element("body", {})
        self.stack = [self.root]
        self.open = defaultdict(int, html=1)        # how many elements of each tag are open
        self.formatting: list[Element | None] = []  # to be reopened where they weren't closed; None bounds them
        self.form: Element | None = None
        self.fostering = False                      # whether what tables can't hold goes before them
        self.quirks = True                          # the page has no doctype
        self.ended = False

    # Places.
    def append(self, parent: Element, child: Element | str | None) -> None:
        """Put ``child`` last into ``parent``, or before the table if it may not stand in it."""
        siblings = parent.children
        at = len(siblings)
        if self.fostering and parent.tag in ("table", "tbody", "thead", "tfoot", "tr"):
            table = next(e for e in reversed(self.stack) if e.tag in ("table", "html"))
            parent = table.parent or self.stack[max(0, self.stack.index(table) - 1)]
            siblings = parent.children
            at = next((i for i in range(len(siblings) - 1, -1, -1) if siblings[i] is table), len(siblings))
        if isinstance(child, str) and at and isinstance(siblings[at - 1], str):
            siblings[at - 1] += child
            return
        if isinstance(child, Element):
            child.parent = parent
        if at == len(siblings):
            siblings.append(child)
        else:
            siblings.insert(at, child)

    def insert(self, tag: str, attrs: dict[str, str], foreign: bool = False) -> Element:
        element = Element(tag, attrs, foreign)
        self.append(self.stack[-1], element)
        if tag not in VOID or foreign:
            if len(self.stack) > MAX_DEPTH:
                self.pop()
            self.stack.append(element)
            self.open[tag] += 1
        return element

    def pop(self) -> Element:
        element = self.stack.pop()
        self.open[element.tag] -= 1
        return element

    def remove(self, element: Element | None) -> None:
        if element in self.stack:
            self.stack.remove(element)
            self.open[element.tag] -= 1

    def pop_to(self, tags) -> None:
        """Close elements up to and with the nearest of ``tags``."""
        while len(self.stack) > 2 and self.pop().tag not in tags:
            pass

    def in_scope(self, tags, more=frozenset()) -> bool:
        """Whether one of ``tags`` is open, and no element that hides it from here."""
        if not any(self.open[tag] for tag in tags):
            return False
        for element in reversed(self.stack):
            if element.tag in tags:
                return True
            if element.tag in SCOPE or element.tag in more:
                return False
        return False

    def imply_ends(self, but: str = "") -> None:
        while self.stack[-1].tag in ENDS_IMPLIED and self.stack[-1].tag != but:
            self.pop()

    def close_p(self) -> None:
        if self.open["p"] and self.in_scope(("p",), ("button",)):
            self.pop_to(("p",))

    # Formatting.
    def reopen(self) -> None:
        """Open again what formatting elements were closed by others."""
        if not self.formatting or self.formatting[-1] is None or self.formatting[-1] in self.stack:
            return
        first = len(self.formatting) - 1
        while first and self.formatting[first - 1] is not None and self.formatting[first - 1] not in self.stack:
            first -= 1
        for i in range(first, len(self.formatting)):
            self.formatting[i] = self.insert(self.formatting[i].tag, self.formatting[i].attrs)

    def format(self, tag: str, attrs: dict[str, str]) -> None:
        element = self.insert(tag, attrs)
        since = self.formatting[self._bound():]
        alike = [e for e in since if e.tag == tag and e.attrs == attrs]
        if len(alike) == 3 or len(since) == MAX_REOPENED:
            self._forget(alike[0] if len(alike) == 3 else since[0])
        self.formatting.append(element)

    def _bound(self) -> int:
        return next((i + 1 for i in range(len(self.formatting) - 1, -1, -1) if self.formatting[i] is None), 0)

    def _forget(self, element: Element) -> None:
        self.formatting = [e for e in self.formatting if e is not element]

    def leave_marked(self) -> None:
        del self.formatting[max(0, self._bound() - 1):]

    def end_formatting(self, tag: str) -> None:
        """Close a formatting element; what it overlaps with is split, so that elements nest."""
        if self.stack[-1].tag == tag and self.stack[-1] not in self.formatting:
            self.pop()
            return
        for _ in range(8):
            element = next((e for e in reversed(self.formatting[self._bound():]) if e.tag == tag), None)
            if element is None:
                self.end_other(tag)
                return
            if element not in self.stack:
                self._forget(element)
                return
            if not self.in_scope((tag,)):
                return
            at = self.stack.index(element)
            block = next((e for e in self.stack[at + 1:] if e.tag in SPECIAL), None)
            if block is None:
                while self.pop() is not element:
                    pass
                self._forget(element)
                return
            # The block keeps its place, and the formatting is opened again inside it.
            above, before, last = self.stack[at - 1], element, block
            for i, node in enumerate(reversed(self.stack[at + 1:self.stack.index(block)]), 1):
                if i > 3:
                    self._forget(node)
                if node not in self.formatting:
                    self.remove(node)
                    continue
                copy = Element(node.tag, node.attrs)
                if last is block:
                    before = copy
                self.formatting[self.formatting.index(node)] = self.stack[self.stack.index(node)] = copy
                self._move(last, copy)
                last = copy
            self._detach(last)
            self.append(above, last)
            copy = Element(tag, element.attrs)
            copy.children, block.children = block.children, []
            for child in copy.children:
                if isinstance(child, Element):
                    child.parent = copy
            self._move(copy, block)
            self.formatting.insert(self.formatting.index(before) + 1, copy)
            self._forget(element)
            self.remove(element)
            self.stack.insert(self.stack.index(block) + 1, copy)
            self.open[tag] += 1

    @staticmethod
    def _detach(child: Element) -> None:
        if child.parent is not None:
            child.parent.children[:] = [c for c in child.parent.children if c is not child]

    def _move(self, child: Element, parent: Element) -> None:
        self._detach(child)
        child.parent = parent
        parent.children.append(child)

    # Most tags and texts, for which the rules come to very little.
    def nothing_to_reopen(self) -> bool:
        return not self.formatting or self.formatting[-1] is None or self.formatting[-1] in self.stack

    def plain_start(self, tag: str, attrs: str) -> bool:
        """Take a start tag if it only adds an element to the innermost one."""
        stack = self.stack
        top = stack[-1]
        if self.body.parent is None or self.open["table"] or top.foreign or len(stack) > MAX_DEPTH:
            return False
        if tag in BLOCKS:
            if self.open["p"]:
                return False
        elif (tag in NOT_PLAIN and tag != "img") or not self.nothing_to_reopen():
            return False
        element = Element(tag, attributes(attrs) if attrs else {})
        element.parent = top
        top.children.append(element)
        if tag != "img":
            stack.append(element)
            self.open[tag] += 1
        return True

    def plain_end(self, tag: str) -> bool:
        """Take an end tag if it only ends the innermost element."""
        top = self.stack[-1]
        if top.tag != tag or tag in ENDS_ALONE or self.body.parent is None or self.open["table"] or top.foreign:
            return False
        if tag in FORMATTING:
            if not self.formatting or self.formatting[-1] is not top:
                return False
            self.formatting.pop()
        self.stack.pop()
        self.open[tag] -= 1
        return True

    def plain_text(self, text: str) -> bool:
        """Take a text if it only goes into the innermost element."""
        top = self.stack[-1]
        if self.body.parent is None or self.open["table"] or top.foreign or top.tag in TABLE_LEVEL or not self.nothing_to_reopen():
            return False
        siblings = top.children
        if siblings and siblings[-1].__class__ is str:
            siblings[-1] += text
        else:
            siblings.append(text)
        return True

    # Tokens.
    def enter_body(self, attrs: dict[str, str] | None = None) -> None:
        """Leave the head, if that wasn't done yet."""
        if self.body.parent is None:
            self.enter_head()
            while len(self.stack) > 1:
                self.pop()
            self.append(self.root, self.body)
            self.stack.append(self.body)
            self.open["body"] += 1
        if attrs:
            self.body.attrs = attrs | self.body.attrs

    def enter_head(self) -> None:
        if self.head.parent is None:
            self.append(self.root, self.head)
            self.stack.append(self.head)
            self.open["head"] += 1

    def text(self, text: str) -> None:
        kept = text.lstrip(SPACE)
        if self.body.parent is None:
            if self.head.parent is not None and len(kept) < len(text):
                self.append(self.stack[-1], text[:len(text) - len(kept)])
            if not kept:
                return
            text = kept
            self.enter_body()
        place = self.stack[-1].tag
        if place in TABLE_LEVEL and TABLE_LEVEL[place] < 3 and place != "caption":
            if not kept:
                self.append(self.stack[-1], text)
                return
            if place == "colgroup":
                self.pop()
            self.fostering = True
        self.reopen()
        self.append(self.stack[-1], text)
        self.fostering = False

    def comment(self) -> None:
        if self.stack[-1].children:
            self.stack[-1].children.append(None)

    def table_part(self) -> str | None:
        """The innermost open part of a table, which decides what may follow."""
        if self.open["table"]:
            return next((e.tag for e in reversed(self.stack) if e.tag in TABLE_LEVEL), None)
        return None

    def start(self, tag: str, attrs: dict[str, str], closes_itself: bool = False) -> None:
        if tag == "html":
            self.root.attrs = attrs | self.root.attrs
            return
        if self.body.parent is None:
            if tag == "head":
                self.enter_head()
                self.head.attrs = attrs | self.head.attrs
                return
            if tag in HEAD or (tag == "noscript" and len(self.stack) > 1):
                self.enter_head()
                if len(self.stack) == 1:    # after its end tag, the head still takes such elements
                    self.stack.append(self.head)
                    self.open["head"] += 1
                self.insert(tag, attrs)
                return
        if tag == "head":
            return
        self.enter_body(attrs if tag == "body" else None)
        if tag == "body":
            return
        if self.stack[-1].foreign and self.stack[-1].tag not in FOREIGN_WITH_HTML:
            if tag not in LEAVES_FOREIGN:
                self.insert(tag, attrs, foreign=True)
                if closes_itself:
                    self.pop()
                return
            while self.stack[-1].foreign:
                self.pop()
        part = self.table_part()
        if part and self._start_in_table(part, tag, attrs):
            return
        self.fostering = bool(part) and TABLE_LEVEL[part] < 3 and part != "caption"
        if not (tag in TABLE_LEVEL and tag != "table"):
            self._start_in_body(tag, attrs, closes_itself)
        self.fostering = False

    def _start_in_table(self, part: str, tag: str, attrs: dict[str, str]) -> bool:
        """Whether the tag was one for a table that is open."""
        in_cell = part in ("td", "th", "caption")
        if tag == "table" and not in_cell:
            self.pop_to(("table",))
            return False
        if tag not in TABLE_LEVEL or tag == "table":
            if in_cell:
                return False
            if tag == "form":
                if self.form is None:
                    self.form = self.insert(tag, attrs)
                    self.pop()
                return True
            may_stand = tag in ("script", "style", "template") or tag == "input" and attrs.get("type", "").lower() == "hidden"
            if may_stand:
                self.insert(tag, attrs)
            return may_stand
        if in_cell:
            self.pop_to((part,))
            self.leave_marked()
        level = TABLE_LEVEL[tag]
        while TABLE_LEVEL.get(self.stack[-1].tag, 9) >= level or (self.stack[-1].tag == "colgroup" and tag != "col"):
            self.pop()
        for missing in {"col": ("colgroup",), "tr": ("tbody",), "td": ("tbody", "tr"), "th": ("tbody", "tr")}.get(tag, ()):
            if TABLE_LEVEL[self.stack[-1].tag] < TABLE_LEVEL[missing]:
                self.insert(missing, {})
        self.insert(tag, attrs)
        if tag in MARKED:
            self.formatting.append(None)
        return True

    def _start_in_body(self, tag: str, attrs: dict[str, str], closes_itself: bool) -> None:
        if tag in FORMATTING:
            if tag == "a" and any(e.tag == "a" for e in self.formatting[self._bound():]):
                self.end_formatting("a")
            elif tag == "nobr" and self.in_scope(("nobr",)):
                self.end_formatting("nobr")
            self.reopen()
            self.format(tag, attrs)
            return
        if tag in BLOCKS or tag in HEADINGS or tag in ("pre", "listing", "form", "plaintext", "hr", "xmp") or (tag == "table" and not self.quirks):
            if tag == "form" and self.form is not None:
                return
            self.close_p()
            if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
                self.pop()
            element = self.insert(tag, attrs)
            if tag == "form":
                self.form = element
            return
        if tag in ("li", "dd", "dt"):
            alike = ("li",) if tag == "li" else ("dd", "dt")
            for element in reversed(self.stack):
                if element.tag in alike:
                    self.imply_ends(element.tag)
                    self.pop_to((element.tag,))
                    break
                if element.tag in SPECIAL and element.tag not in ("address", "div", "p"):
                    break
            self.close_p()
            self.insert(tag, attrs)
            return
        if tag in ("option", "optgroup"):
            if self.in_scope(("select",)):
                self.imply_ends("optgroup" if tag == "option" else "")
            elif self.stack[-1].tag == "option":
                self.pop()
        elif tag in ("rb", "rtc", "rp", "rt") and self.in_scope(("ruby",)):
            self.imply_ends("rtc" if tag in ("rp", "rt") else "")
        elif tag == "button" and self.in_scope(("button",)):
            self.pop_to(("button",))
        elif tag == "image":
            tag = "img"
        if tag not in HEAD and tag not in ("param", "source", "track"):
            self.reopen()
        self.insert(tag, attrs, foreign=tag in ("svg", "math"))
        if tag in ("svg", "math") and closes_itself:
            self.pop()
        if tag in MARKED:
            self.formatting.append(None)

    def end(self, tag: str) -> None:
        if self.body.parent is None:
            if tag == "head" or len(self.stack) > 2:
                self.enter_head()
                if self.stack[-1].tag == tag:
                    self.pop()
                return
            if tag not in ("body", "html", "br"):
                return
            self.enter_body()
        part = self.table_part()
        in_cell = part in ("td", "th", "caption")
        if tag in ("body", "html"):
            self.ended = self.ended or tag == "html"
            return
        if tag in TABLE_LEVEL:
            if part and self.open[tag] and tag != "col":
                table = max(i for i, e in enumerate(self.stack) if e.tag == "table")
                if any(e.tag == tag for e in self.stack[table:]):
                    self.pop_to((tag,))
                    if in_cell:
                        self.leave_marked()
            return
        self.fostering = bool(part) and not in_cell
        if tag in FORMATTING:
            self.end_formatting(tag)
        elif tag == "br":
            self._start_in_body("br", {}, False)
        elif tag == "p":
            if not self.in_scope(("p",), ("button",)):
                self.insert("p", {})
            self.pop_to(("p",))
        elif tag in HEADINGS:
            if self.in_scope(HEADINGS):
                self.pop_to(HEADINGS)
        elif tag == "form":
            form, self.form = self.form, None
            if form in self.stack:
                self.imply_ends()
                self.remove(form)
        elif tag in BLOCKS or tag in MARKED or tag in ("button", "dd", "dt", "li", "listing", "pre", "select"):
            if self.in_scope((tag,), ("ol", "ul") if tag == "li" else ()):
                self.pop_to((tag,))
                if tag in MARKED:
                    self.leave_marked()
        else:
            self.end_other(tag)
        self.fostering = False

    def end_other(self, tag: str) -> None:
        """Close the nearest ``tag``, unless a structural element stands between."""
        if self.open[tag]:
            for element in reversed(self.stack):
                if element.tag == tag:
                    while self.pop() is not element:
                        pass
                    return
                if element.tag in SPECIAL:
                    return


def parse(html: str) -> Element:
    """The ``html`` element of a page.

    An element that is still open at the end of a text without </html> has ``closed`` False.  A
    last tag without its ">" is dropped.
    """
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    tree, at, size = Tree(), 0, len(html)
    find, match = html.find, TAG.match
    while at < size:
        begin = find("<", at)
        if begin < 0:
            begin = size
        if begin > at:
            text = html[at:begin]
            if "&" in text:
                text = unescape(text)
            if not tree.plain_text(text):
                tree.text(text)
        if begin == size:
            break
        found = match(html, begin)
        if not found:
            comment = COMMENT.match(html, begin)
            if comment:
                if comment[0][:9].lower() == "<!doctype":
                    tree.quirks = False
                else:
                    tree.comment()
                at = comment.end()
            elif html[begin + 1:begin + 2].isalpha() or html[begin + 1:begin + 2] == "/" and begin + 2 < size:
                break       # a tag that was cut off
            else:
                tree.text("<")
                at = begin + 1
            continue
        closes, tag, rest = found.groups()
        at, tag = found.end(), tag.lower()
        if closes:
            if not tree.plain_end(tag):
                tree.end(tag)
            continue
        if tree.plain_start(tag, rest):
            continue
        tree.start(tag, attributes(rest) if rest else {}, rest[-1:] == "/")
        raw = tag in RAW or tag in RAW_WITH_REFERENCES
        if (raw or tag in ("pre", "listing", "plaintext")) and tree.stack[-1].tag == tag and not tree.stack[-1].foreign:
            if tag in ("textarea", "pre", "listing") and html[at:at + 1] == "\n":
                at += 1
            if raw or tag == "plaintext":
                end = re.compile(rf"</{tag}(?=[{SPACE}/>])", re.I).search(html, at) if raw else None
                text, at = html[at:end.start() if end else size], end.start() if end else size
                if text:
                    tree.append(tree.stack[-1], unescape(text) if tag in RAW_WITH_REFERENCES else text)
    tree.enter_body()
    for element in tree.stack:
        element.closed = tree.ended
    return tree.root
