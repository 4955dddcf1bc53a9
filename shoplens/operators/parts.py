"""Parts of pages, such as cards and reviews, read while the pages are parsed.

What is wanted of a page is declared as fields and parts (``select``).  Each page is
parsed once, gives one row with just these, and its tree is dropped again.  So no task
holds more than one tree, and all that follows reads small columns.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.html import Element, parse, trees_freed_at_once
from shoplens.operators.select import Field, Part, Step

KNOWN_CLASSES = 10_000
OPEN_TAGS = "open_tags"


class Selection:
    """Finds the elements of a page that ``steps`` match."""

    def __init__(self, steps: list[Step]):
        self.steps = steps
        self.known: dict[tuple[str, str | None], list[tuple[int, str | None, bool]]] = {}

    def _candidates(self, tag: str, names: str | None) -> list[tuple[int, str | None, bool]]:
        """The steps whose tag and classes match, an attribute that each needs, and whether there is more to test.

        A site has few combinations of tags and classes, so they are remembered.
        """
        found = self.known.get((tag, names))
        if found is None:
            if len(self.known) >= KNOWN_CLASSES:
                self.known.clear()
            classes = names.split() if names else []
            found = self.known[tag, names] = [
                (i, step.attribute(), step.attribute() is not None or step.nth is not None)
                for i, step in enumerate(self.steps) if step.fits_class(tag, classes)]
        return found

    def read(self, root: Element) -> None:
        """Number the elements below ``root`` in document order and take down which step matches which."""
        self.found: list[list[Element]] = [[] for _ in self.steps]
        self.open_tags: list[str] = []
        root.parent, root.nth = None, 1
        order, todo, known = [], [root], self.known
        while todo:
            element = todo.pop()
            element.begin = element.end = len(order)
            order.append(element)
            attrs = element.attrs
            names = attrs.get("class")
            for i, needed, more in known.get((element.tag, names)) or self._candidates(element.tag, names):
                if not more or ((needed is None or needed in attrs) and self.steps[i].fits(attrs, element.nth)):
                    self.found[i].append(element)
            if not element.closed:
                self.open_tags.append(element.tag)
            inside = [child for child in element.children if child.__class__ is Element]
            if inside:
                for nth, child in enumerate(inside, 1):
                    child.parent, child.nth = element, nth
                inside.reverse()
                todo += inside
        for element in reversed(order):
            if element.parent is not None and element.end > element.parent.end:
                element.parent.end = element.end
        self.begins = [[element.begin for element in found] for found in self.found]
        self.order = order

    def drop(self) -> None:
        """Let go of the page that was read last."""
        for element in self.order:
            element.parent = None
        self.order, self.found = [], []

    def find(self, path: list[int], scope: Element | None) -> list[Element]:
        """The elements inside ``scope`` that match ``path``, in document order, each once."""
        above = [scope] if scope is not None else []
        for place, i in enumerate(path):
            found, step = self.found[i], self.steps[i]
            if found and scope is not None:
                begins = self.begins[i]
                found = found[bisect_right(begins, scope.begin):bisect_right(begins, scope.end)]
            if not found:
                return []
            if step.child and above:
                parents = set(above)
                found = [e for e in found if e.parent in parents]
            elif step.after:
                before = {(e.parent, e.nth + 1) for e in above}
                found = [e for e in found if (e.parent, e.nth) in before]
            elif place:
                found = _inside(found, above)
            above = found
        return above


def _inside(elements: list[Element], others: list[Element]) -> list[Element]:
    """Those of ``elements`` that lie inside one of ``others``; both are in document order."""
    found, end, at = [], -1, 0
    for element in elements:
        while at < len(others) and others[at].begin < element.begin:
            end = max(end, others[at].end)
            at += 1
        if element.begin <= end:
            found.append(element)
    return found


def _text(element: Element) -> str | None:
    return next((child for child in element.children if child.__class__ is str), None)


def _texts(root: Element, among: set[Element] | None = None) -> list[str]:
    """The texts below ``root`` in document order: all, or those directly inside elements of ``among``."""
    found, todo = [], [(root, iter(root.children))]
    while todo:
        element, children = todo[-1]
        for child in children:
            if child.__class__ is str:
                if among is None or element in among:
                    found.append(child)
            elif child is not None:
                todo.append((child, iter(child.children)))
                break
        else:
            todo.pop()
    return found


def _own_texts(elements: list[Element]) -> list[str]:
    among, found, end = set(elements), [], -1
    for element in elements:
        if element.begin > end:
            found += _texts(element, among)
            end = element.end
    return found


class Reader:
    """Reads ``fields`` from pages."""

    def __init__(self, fields: tuple[Field | Part, ...]):
        self.steps: list[Step] = []
        self.fields = self._numbered(fields)
        self.page = Selection(self.steps)

    def _numbered(self, fields: tuple[Field | Part, ...]) -> list[tuple]:
        numbered = []
        for f in fields:
            for step in f.path:
                if step not in self.steps:
                    self.steps.append(step)
            path = [self.steps.index(step) for step in f.path]
            numbered.append((f.name, path, self._numbered(f.fields), None, True) if isinstance(f, Part) else (f.name, path, None, f.take, f.many))
        return numbered

    def values(self, html: str) -> dict:
        """The fields of a page, and the tags of the elements that were open where its text ended."""
        self.page.read(parse(html))
        row = self._values(self.fields, None) | {OPEN_TAGS: self.page.open_tags}
        self.page.drop()
        return row

    def _values(self, fields: list[tuple], scope: Element | None) -> dict:
        row = {}
        for name, path, inside, take, many in fields:
            found = self.page.find(path, scope)
            if inside is not None:
                row[name] = [self._values(inside, element) for element in found]
            elif take == "exists":
                row[name] = bool(found)
            elif take == "count":
                row[name] = len(found)
            elif take == "own":
                row[name] = _own_texts(found)
            elif many:
                row[name] = [value for value in (self._value(take, element) for element in found) if value is not None]
            else:
                row[name] = self._value(take, found[0]) if found else None
        return row

    @staticmethod
    def _value(take: str, element: Element) -> str | bool | None:
        if take == "text":
            return _text(element)
        if take == "inner":
            return "".join(_texts(element))
        return element.closed if take == "closed" else element.attrs.get(take[5:])


def _types(f: Field | Part) -> tuple[T.DataType, pa.DataType]:
    """The type of a field's column, for Spark and for Arrow."""
    if isinstance(f, Part):
        inside = [(x.name, *_types(x)) for x in f.fields]
        return T.ArrayType(T.StructType([T.StructField(n, t) for n, t, _ in inside])), pa.list_(pa.struct([(n, a) for n, _, a in inside]))
    if f.take in ("exists", "closed"):
        return T.BooleanType(), pa.bool_()
    if f.take == "count":
        return T.IntegerType(), pa.int32()
    return (T.ArrayType(T.StringType()), pa.list_(pa.string())) if f.many or f.take == "own" else (T.StringType(), pa.string())


def with_parts(pages: DataFrame, fields: tuple[Field | Part, ...]) -> DataFrame:
    """``pages`` with a column for each of ``fields`` and ``open_tags`` in place of ``html``."""
    kept = [f for f in pages.schema if f.name != "html"]
    columns = [(f.name, *_types(f)) for f in (*fields, Field(OPEN_TAGS, (), many=True))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(fields)
        for batch in batches:
            with trees_freed_at_once():
                rows = [reader.values(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *(pa.array([row[n] for row in rows], a) for n, _, a in columns)],
                                             [*(f.name for f in kept), *(n for n, _, _ in columns)])

    return pages.mapInArrow(read, T.StructType([*kept, *(T.StructField(n, t) for n, t, _ in columns)]))


def each(pages: DataFrame, part: str, position: str) -> DataFrame:
    """A row for each element of ``part``: the page's other columns, ``position`` (from 1 in document order) and the part's fields."""
    others = [f.name for f in pages.schema if not isinstance(f.dataType, T.ArrayType)]
    return (pages.select(*others, F.posexplode(part).alias("at", "part"))
            .select(*others, (F.col("at") + 1).alias(position), "part.*"))
