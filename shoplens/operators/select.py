"""What to select on a page: CSS-like steps and fields, as plain data.

A selector is a tuple of ``Step`` values (tag, classes, id, attribute tests,
``:nth-child``), each related to the previous one as a descendant, a child or
the next sibling.  So the rule tables of the item builders read like the
selectors they stand for.  ``parts`` reads them while a page is parsed, ``trees``
from its nodes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Step:
    """One simple selector: ``tag.cls1.cls2#id[attr…]:nth-child(n)``."""

    tag: str | None = None
    cls: tuple[str, ...] = ()
    id: str | None = None
    has: str | None = None                   # [attr]
    eq: tuple[str, str] | None = None        # [attr="v"]
    contains: tuple[str, str] | None = None  # [attr*="v"]
    nth: int | None = None                   # :nth-child(n)
    nonempty: str | None = None              # attribute present and not ''
    tests: tuple[tuple[str, str, str], ...] = ()    # (operator, attribute, value); '' tests that it is there
    child: bool = False                      # joined to the previous step by '>'
    after: bool = False                      # joined to it by '+' (within page trees)

    def cond(self) -> Column:
        """Whether a row of the node table matches."""
        return self._matches(F.col)

    def test(self, node: Column) -> Column:
        """Whether a node given as a struct matches."""
        return self._matches(lambda name: node[name])

    def _matches(self, get: Callable[[str], Column]) -> Column:
        c = get("kind") == "element"
        if self.tag:
            c = c & (get("tag") == self.tag)
        for name in self.cls:
            c = c & F.array_contains(get("classes"), name)
        if self.id is not None:
            c = c & (get("elem_id") == self.id)
        if self.has:
            c = c & get("attrs")[self.has].isNotNull()
        if self.eq:
            c = c & (get("attrs")[self.eq[0]] == self.eq[1])
        if self.contains:
            c = c & get("attrs")[self.contains[0]].contains(self.contains[1])
        if self.nth is not None:
            c = c & (get("sib_idx") == self.nth)
        for operator, name, value in self.tests:
            own = get("attrs")[name]
            c = c & {"": own.isNotNull(), "=": own == value, "*=": own.contains(value) & F.lit(value != ""),
                     "^=": own.startswith(value) & F.lit(value != ""), "$=": own.endswith(value) & F.lit(value != "")}[operator]
        if self.nonempty:
            c = c & (get("attrs")[self.nonempty] != "")
        return c

    def fits_class(self, tag: str, classes: list[str]) -> bool:
        """Whether an element's tag and classes match; the rest is up to ``fits``."""
        return (not self.tag or self.tag == tag) and all(name in classes for name in self.cls)

    def attribute(self) -> str | None:
        """An attribute without which no element matches, if there is one."""
        needed = ("id" if self.id is not None else None, self.has, self.eq and self.eq[0], self.contains and self.contains[0], self.nonempty,
                  *(name for _, name, _ in self.tests))
        return next((name for name in needed if name), None)

    def fits(self, attrs: dict[str, str], nth: int) -> bool:
        """Whether an element's attributes and its place among its siblings match."""
        return ((self.id is None or attrs.get("id") == self.id) and (not self.has or self.has in attrs)
                and (not self.eq or attrs.get(self.eq[0]) == self.eq[1])
                and (not self.contains or self.contains[1] in attrs.get(self.contains[0], ""))
                and (self.nth is None or nth == self.nth) and (not self.nonempty or attrs.get(self.nonempty, "") != "")
                and all(name in attrs and _holds(attrs[name], operator, value) for operator, name, value in self.tests))


def _holds(own: str, operator: str, value: str) -> bool:
    if operator in ("", "="):
        return not operator or own == value
    return value != "" and {"*=": own.__contains__, "^=": own.startswith, "$=": own.endswith}[operator](value)


def S(tag: str | None = None, cls: str | tuple[str, ...] = (), **kw) -> Step:
    """Shorthand: ``S("h2", "a-size-mini")``, ``S(cls="a-price a-offscreen")``."""
    classes = tuple(cls.split()) if isinstance(cls, str) else tuple(cls)
    return Step(tag=tag, cls=classes, **kw)


def C(tag: str | None = None, cls: str | tuple[str, ...] = (), **kw) -> Step:
    """A step joined to the previous one by the child combinator ``>``."""
    return S(tag, cls, child=True, **kw)


@dataclass(frozen=True)
class Field:
    """One output column of a scope.

    ``take`` is ``text`` (first direct text node of the match), ``attr:NAME``,
    ``inner`` (all text of the first match's subtree), ``exists`` or ``count``.
    ``many`` collects every match in document order instead of the first.

    While pages are parsed there are two more: ``closed`` (whether the match ended
    before the text did) and ``own`` (the texts directly inside any match, in document
    order).  There, an empty path is the scope itself.
    """

    name: str
    path: tuple[Step, ...]
    take: str = "text"
    many: bool = False


CLOSED = Field("closed", (), "closed")


@dataclass(frozen=True)
class Part:
    """A list column of a page or of another part: the fields of each element that matches ``path``."""

    name: str
    path: tuple[Step, ...]
    fields: tuple[Field | Part, ...]


BODIES = Part("bodies", (S("body"),), (CLOSED,))
