"""Small tables of made-up documents, with the odd rows that real ones have."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators might want for themselves.
CLASHING = ["size", "cut", "use", "bucket", "mark", "place", "order", "shard", "slot", "words", "hash", "spans", "window",
            "items", "point", "region", "grams", "other_id", "bad_id", "toxicity", "toxic", "gone", "repeated", "start", "n"]

LONG = " ".join(f"w{i % 997}x{i % 13}" for i in range(30_000))
ROWS = [
    (1, "one two three four five six seven eight nine ten", "en", "a"),
    (2, "one two three four five six seven eight nine ten", "en", "a"),
    (3, "One TWO three\tfour five\nsix seven eight nine ten eleven", "en", "b"),
    (4, "", "en", "a"), (5, None, "en", "b"), (6, "  \n ", None, "c"), (7, "word", "fr", None), (8, LONG, "en", "a"),
    (9, "Élan naïve œuvre ÉCOLE ß 漢字 😀 x", None, None), (10, "one two", "en", "b"), (10, "one two", "en", "b"),
    (None, "a row without an id", "en", "a"), (11, None, None, None),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in ROWS]
    df = spark.createDataFrame(rows, COLUMNS)
    for i, name in enumerate(CLASHING):
        df = df.selectExpr("*", f"'mine{i}' AS `{name}`")
    return df.cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture
def docs_of(spark):
    """A table of documents from their texts, with ids from 0."""
    return lambda texts, source="a": spark.createDataFrame(
        [(i, t, "en", source, None if t is None else len(t)) for i, t in enumerate(texts)], COLUMNS)
