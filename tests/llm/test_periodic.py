import random

import numpy as np
import pytest

from shoplens.llm.periodic import numbered, repeated_stretches, run_report, segment_runs


def by_hand(words):
    """All runs, by trying every start and period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts(seed, n):
    """Texts of few different words, in which some parts loop."""
    draw, texts = random.Random(seed), []
    for _ in range(n):
        words = []
        for _ in range(draw.randrange(1, 6)):
            part = [draw.choice("abcdefgh"[:draw.choice([2, 3, 8])]) for _ in range(draw.randrange(1, 9))]
            words += part * draw.choice([1, 1, 2, 4, 5, 9]) + part[:draw.randrange(0, len(part))]
        texts.append(words)
    return texts


@pytest.mark.parametrize("seed", range(4))
def test_all_runs_are_found(docs_of, seed):
    texts = made_up_texts(seed, 150)
    rows = repeated_stretches(docs_of([" ".join(t) for t in texts])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words, expected = texts[r["doc_id"]], by_hand(texts[r["doc_id"]])
        assert [tuple(run) for run in r["runs"]] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert r["n_words"] == len(words)


def test_long_texts_take_no_square_of_their_length():
    draw = np.random.default_rng(1)
    loop = draw.integers(0, 5000, 3000)
    assert segment_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    assert segment_runs(np.resize(loop, 200_000)) == [(0, 200_000, 3000)]


def test_longest_run_is_reported(docs_of):
    rows = {r["doc_id"]: r for r in run_report(docs_of(["x a b a b a b a b y z z z z z z z z", "a b c", None])).collect()}
    assert tuple(rows[0])[1:6] == (2, 1, 8, 2, 4000) and tuple(rows[1])[1:6] == tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[2]["runs_sha256"] == rows[2]["collapsed_sha256"] == rows[1]["runs_sha256"] != rows[1]["collapsed_sha256"]


def test_odd_rows(odd_docs, no_docs):
    rows = repeated_stretches(odd_docs).collect()
    assert len(rows) == odd_docs.count() and not any(r["runs"] for r in rows)
    assert {r["doc_id"]: r["collapsed"] for r in rows}[9] == "Élan naïve œuvre ÉCOLE ß 漢字 😀 x"
    assert repeated_stretches(no_docs).isEmpty() and run_report(no_docs).isEmpty()
    assert numbered([])[0].size == 0
