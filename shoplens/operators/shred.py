"""HTML capture -> node table.

Every page becomes rows of element and text nodes numbered in document
order.  Each element carries the interval ``(node_id, end_id]`` that holds
exactly its descendants, so "X inside Y" is an equi-join on ``page_id`` with
a range condition, and "X child of Y" an equi-join on ``parent_id``.

The parse runs once per page inside ``mapInArrow`` and gives the tree of the
HTML standard (``html.py``); everything downstream is DataFrame work.
Entities are decoded, comments dropped, tags and attribute names lower-cased,
truncated bodies never raise.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.html import Element, parse, trees_freed_at_once

NODE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("node_id", T.IntegerType(), False),
    T.StructField("parent_id", T.IntegerType(), True),
    T.StructField("end_id", T.IntegerType(), False),
    T.StructField("depth", T.IntegerType(), False),
    T.StructField("sib_idx", T.IntegerType(), True),
    T.StructField("kind", T.StringType(), False),
    T.StructField("tag", T.StringType(), True),
    T.StructField("elem_id", T.StringType(), True),
    T.StructField("classes", T.ArrayType(T.StringType()), True),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType()), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("closed", T.BooleanType(), True),
])

_ARROW_SCHEMA = pa.schema([
    pa.field("page_id", pa.int64(), False),
    pa.field("node_id", pa.int32(), False),
    pa.field("parent_id", pa.int32()),
    pa.field("end_id", pa.int32(), False),
    pa.field("depth", pa.int32(), False),
    pa.field("sib_idx", pa.int32()),
    pa.field("kind", pa.string(), False),
    pa.field("tag", pa.string()),
    pa.field("elem_id", pa.string()),
    pa.field("classes", pa.list_(pa.string())),
    pa.field("attrs", pa.map_(pa.string(), pa.string())),
    pa.field("text", pa.string()),
    pa.field("closed", pa.bool_()),
])



def parse_nodes(html: str | None) -> list[list]:
    """Node rows of one page (without page_id), in document order.

    An element's ``text`` is the first text directly inside it.
    """
    if not html:
        return []
    rows: list[list] = []

    def element_row(element: Element, parent: int | None, depth: int, sibling: int) -> list:
        attrs = element.attrs
        rows.append([len(rows), parent, 0, depth, sibling, "element", element.tag, attrs.get("id"),
                     attrs["class"].split() if "class" in attrs else [], attrs, None, element.closed])
        return rows[-1]

    root = parse(html)
    # The open elements' rows, what is left of their children, and how many elements were among these.
    open_rows = [[element_row(root, None, 0, 1), iter(root.children), 0]]
    while open_rows:
        top = open_rows[-1]
        row, children, _ = top
        for child in children:
            if isinstance(child, str):
                if row[10] is None:
                    row[10] = child
                rows.append([len(rows), row[0], len(rows), row[3] + 1, None, "text", None, None, None, None, child, None])
            elif child is not None:
                child.parent = None
                top[2] += 1
                open_rows.append([element_row(child, row[0], row[3] + 1, top[2]), iter(child.children), 0])
                break
        else:
            row[2] = len(rows) - 1
            open_rows.pop()
    return rows


NODE_FIELDS = [f.name for f in NODE_SCHEMA.fields[1:]]
NODE_STRUCT = T.StructType(NODE_SCHEMA.fields[1:])
PAGE_SCHEMA = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("page_kind", T.StringType()),
                            T.StructField("nodes", T.ArrayType(NODE_STRUCT))])
BATCH_NODES = 10_000


def _grouped(groups: list) -> tuple[pa.Array, list]:
    """Where each of ``groups`` (lists, or None) begins among all of their members, and these."""
    offsets, members = [], []
    for group in groups:
        offsets.append(None if group is None else len(members))
        if group:
            members.extend(group)
    return pa.array([*offsets, len(members)], pa.int32()), members


def _page_batch(pages: list[tuple]) -> pa.RecordBatch:
    """(page_id, kind, node rows) of some pages as Arrow columns."""
    kinds = list(_ARROW_SCHEMA)[1:]
    columns = [list(c) for c in zip(*(row for _, _, rows in pages for row in rows))] or [[] for _ in kinds]
    arrays = [None if i in (8, 9) else pa.array(c, type=f.type) for i, (c, f) in enumerate(zip(columns, kinds))]
    offsets, classes = _grouped(columns[8])
    arrays[8] = pa.ListArray.from_arrays(offsets, pa.array(classes, pa.string()))
    offsets, names = _grouped(columns[9])
    values = [value for attrs in columns[9] if attrs for value in attrs.values()]
    arrays[9] = pa.MapArray.from_arrays(offsets, pa.array(names, pa.string()), pa.array(values, pa.string()))
    offsets = [0]
    for _, _, rows in pages:
        offsets.append(offsets[-1] + len(rows))
    nodes = pa.StructArray.from_arrays(arrays, fields=kinds)
    return pa.RecordBatch.from_arrays([pa.array([p for p, _, _ in pages], pa.int64()), pa.array([k for _, k, _ in pages], pa.string()),
                                       pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), nodes)], ["page_id", "page_kind", "nodes"])


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for page in zip(*batch.columns):
            page_id, kind, html = (value.as_py() for value in page)
            with trees_freed_at_once():
                held.append((page_id, kind, parse_nodes(html)))
            size += len(held[-1][2])
            if size >= BATCH_NODES:
                yield _page_batch(held)
                held, size = [], 0
    if held:
        yield _page_batch(held)


def shred_pages(pages: DataFrame) -> DataFrame:
    """page_id, page_kind and nodes (in document order) of ``pages`` (page_id, kind, html).

    Narrow: no shuffle, one Python pass per page.
    """
    return pages.select("page_id", "kind", "html").mapInArrow(_parsed, PAGE_SCHEMA)


def node_rows(pages: DataFrame) -> DataFrame:
    """The node table of shredded pages: a row for each node."""
    return pages.select("page_id", F.inline("nodes"), "page_kind")
