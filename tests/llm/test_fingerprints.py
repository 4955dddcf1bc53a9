import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm.fingerprints import LONGEST, SHORTEST, containment, text_chunks, with_containment, with_fingerprint


def made_up_text(seed, n=4000):
    draw = random.Random(seed)
    return "".join(draw.choice("abcdefghij élanß漢\n") for _ in range(n))


def test_chunks_cover_the_text_and_survive_edits():
    text = made_up_text(1)
    edits = [text, "inserted " + text, text[:1500] + text[1510:], text[2000:] + text[:2000], made_up_text(2), text[:2000]]
    chunks = text_chunks(pa.array(edits))
    lengths = [[int(c) & 0xFFFF for c in x] for x in chunks]
    assert sum(lengths[0]) == len(text.encode()) and max(lengths[0]) <= LONGEST and sorted(lengths[0])[1] >= SHORTEST
    near = [containment(chunks[0], c) for c in chunks]
    assert near[0] == 1 and min(near[1:4]) > 0.85 and near[4] == 0 and near[5] == pytest.approx(0.5, abs=0.08)
    assert containment(chunks[5], chunks[0]) > 0.9


def test_a_text_has_the_same_chunks_wherever_it_stands():
    texts = [made_up_text(i, n) for i, n in enumerate([0, 1, 31, 32, 33, 500, 3000, 70_000])]
    together = text_chunks(pa.array(texts + texts[::-1]))
    for i, text in enumerate(texts):
        assert together[i].tolist() == together[-1 - i].tolist() == text_chunks(pa.array([text]))[0].tolist()


def test_odd_rows(odd_docs, no_docs):
    found = with_containment(with_fingerprint(odd_docs), "fingerprint", "fingerprint", "near").collect()
    assert len(found) == odd_docs.count() and {r["near"] for r in found} == {1.0}
    assert {r["fingerprint"] for r in found if not r["text"]} == {""}
    assert len({r["fingerprint"] for r in found if r["doc_id"] in (1, 2)}) == 1
    assert with_fingerprint(no_docs).filter(F.col("fingerprint").isNotNull()).isEmpty()
