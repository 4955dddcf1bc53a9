import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm.toxicity import fit_toxicity, once_each, segments, training_rows, with_toxicity, without_toxic


def by_hand(scores):
    """Maximal scoring segments by their definition: the best one, then the same on both sides of it."""
    best = max(((sum(scores[a:b]), -(b - a), -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    a, b = -best[2], -best[2] - best[1]
    return by_hand(scores[:a]) + [(a, b - 1, best[0])] + [(x + b, y + b, s) for x, y, s in by_hand(scores[b:])]


def test_segments_are_the_maximal_ones():
    draw = random.Random(2)
    for _ in range(200):
        scores = [draw.choice([-1.0, -1.0, -1.0, draw.uniform(0.3, 4)]) for _ in range(draw.randrange(0, 18))]
        at = [i for i, s in enumerate(scores) if s > 0]
        found = segments(at, [scores[i] for i in at], 1.0)
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in by_hand(scores)]
        assert [s for _, _, s in found] == pytest.approx([s for _, _, s in by_hand(scores)])


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents; the toxic ones have words from a short list that others never have."""
    draw, rows = random.Random(4), []
    for i in range(900):
        toxic = i % 7 == 0
        words = [f"w{int(draw.paretovariate(0.8)) % 3000}" for _ in range(draw.randrange(5, 120))]
        for _ in range(draw.randrange(2, 6) * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(["Vile,", "nasty", "HORRID", "mean"]))
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_documents(labelled):
    docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic")
    model = fit_toxicity(training_rows(docs, labels, F.col("doc_id") % 3 > 0))
    rows = with_toxicity(docs, model).join(labels, "doc_id").filter("doc_id % 3 = 0").collect()
    right = [r for r in rows if (r["toxicity"]["score"] >= 0.7) == bool(r["toxic"])]
    assert len(right) >= 0.97 * len(rows)
    words = {w.strip(",").lower() for r in rows for p in r["toxicity"]["passages"] for w in (p["text"].split()[0], p["text"].split()[-1])}
    assert {"vile", "nasty", "horrid", "mean"} <= words


def test_a_passage_in_words_that_came_before(labelled, docs_of):
    """Made-up text: each word of the passage also stands alone, far before it."""
    model = fit_toxicity(labelled.select("text", (F.col("toxic") > 0).alias("toxic")))
    calm, passage = " calm" * 150 + " ", "vile nasty horrid mean"
    row = with_toxicity(docs_of([calm.join([*passage.split(), passage, "end"])]), model).first()["toxicity"]
    assert row["score"] >= 0.7 and passage in [p["text"] for p in row["passages"]]


def test_repeats_in_a_segment_count_once():
    draw = random.Random(3)
    for _ in range(200):
        at = sorted(draw.sample(range(30), draw.randrange(1, 9)))
        words = [draw.randrange(4) for _ in at]
        parts = [(at[j] - at[i] + 1, set(words[i:j + 1])) for i in range(len(at)) for j in range(i, len(at))]
        best = max(sum(w + 1.5 for w in own) - 0.5 * (n - len(own)) for n, own in parts)
        assert once_each(at, words, [w + 1.5 for w in words], 0.5) == pytest.approx(best)


def test_odd_rows(labelled, odd_docs, no_docs):
    labels = labelled.select("doc_id", "toxic")
    model = fit_toxicity(labelled.select("text", (F.col("toxic") > 0).alias("toxic")))
    scores = [r[0] for r in with_toxicity(odd_docs, model, "found").select("found.score").collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    kept = without_toxic(odd_docs, labels)
    assert kept.schema == odd_docs.schema and kept.count() == odd_docs.count()
    # Without labels of both kinds nothing is known to be toxic.
    assert without_toxic(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert without_toxic(no_docs, labels).isEmpty()
