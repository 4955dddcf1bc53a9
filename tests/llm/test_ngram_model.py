import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from shoplens.llm.ngram_model import ADDED, DISCOUNT, MonotoneList, from_byte, to_byte, train, with_scores


def test_monotone_lists():
    draw = np.random.default_rng(1)
    for n, top in [(1, 1), (5, 3), (1000, 10), (1000, 10 ** 6), (3000, 2 ** 33), (70, 70)]:
        values = np.sort(draw.integers(0, top, n))
        assert (MonotoneList.of(values)[np.arange(n)] == values).all()


def by_hand(texts, order):
    """The model's scores from plain dictionaries, with probabilities rounded to bytes as in the model."""
    tokens = [["</s>", *(t or "").lower().split(), "</s>"] for t in texts]
    words = Counter(w for t in tokens for w in t[1:])
    total, grams, after = sum(words.values()), Counter(), defaultdict(list)
    for t in tokens:
        for n in range(2, order + 1):
            grams.update(tuple(t[i - n:i]) for i in range(n, len(t) + 1))
    for g in grams:
        after[g[:-1]].append(g)

    def probability(context, word):
        if not context:
            return (words[word] + ADDED) / (total + ADDED * (len(words) + 1))
        size = words[context[0]] if len(context) == 1 else grams[context]
        own = {g[-1]: float(from_byte(to_byte(np.array((grams[g] - DISCOUNT) / size)))) for g in after[context]}
        return own.get(word, 0) + (1 - sum(own.values())) * probability(context[1:], word)

    def score(text):
        t = ["</s>", *(text or "").lower().split(), "</s>"]
        return sum(log10(probability(tuple(t[max(0, i - order + 1):i]), t[i])) for i in range(1, len(t)))

    return score, words


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_as_by_plain_dictionaries(docs_of, order):
    draw = random.Random(order)
    text = lambda: " ".join(draw.choice("a b c d e f g h I j K l".split()) for _ in range(draw.randrange(0, 40)))
    known, new = [text() for _ in range(120)] + [None, ""], [text() + " unseen" * (i % 3) for i in range(40)] + [None, "", "a", "unseen"]
    score, words = by_hand(known, order)
    model = train(docs_of(known), order)
    assert (model.tokens, model.words) == (sum(words.values()), len(words))
    for row in with_scores(docs_of(new), model).collect():
        # The weights of shorter contexts are rounded as well, by 0.028 of their logarithms at most.
        n = row["scores"]["n_tokens"]
        assert row["scores"]["score"] == pytest.approx(score(new[row["doc_id"]]), abs=1e-9 + 0.03 * n * (order > 1))
        assert n == len((new[row["doc_id"]] or "").split()) + 1


def test_odd_rows(odd_docs, no_docs):
    for model in (train(odd_docs), train(no_docs)):
        rows = with_scores(odd_docs, model).collect()
        assert len(rows) == odd_docs.count() and all(r["scores"]["score"] < 0 or model.tokens == 0 for r in rows)
        assert {r["scores"]["n_tokens"] for r in rows if not (r["text"] or "").strip()} == {1}
    assert with_scores(no_docs, model).isEmpty()
