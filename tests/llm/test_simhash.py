import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplens.llm import simhash
from shoplens.llm.simhash import fingerprint_groups, near_duplicates, reachable


def fingerprint_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_hand(numbers):
    low = {x: x for x in numbers}
    pairs = [(x, y) for x in numbers for y in numbers if x < y and (x ^ y).bit_count() <= 3]
    for _ in numbers:
        before = dict(low)
        for x, y in pairs:
            low[x] = low[y] = min(low[x], low[y])
        if low == before:
            break
    return low


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprints_and_groups_of_texts(docs_of):
    draw, texts = random.Random(12), []
    for _ in range(25):
        words = [f"w{draw.randrange(900)}" for _ in range(draw.choice([2, 3, 30, 300]))]
        texts += [" ".join(words), " ".join(words).upper(), "\t".join([*words[:-1], "end"])]
    texts += ["", None, "Ünï 漢字 x Y"]
    prints = [fingerprint_by_hand(t) for t in texts]
    low = groups_by_hand(set(prints))
    rows = {r["doc_id"]: r for r in near_duplicates(docs_of(texts)).collect()}
    for i, mine in enumerate(prints):
        assert rows[i]["fingerprint"] == signed(mine)
        assert rows[i]["component_id"] == min(j for j, other in enumerate(prints) if low[other] == low[mine])


@pytest.mark.parametrize("neighbours, pairwise", [(1, 4), (1, 8_192), (8, 8_192)])
def test_every_link_counts_even_in_crowds(spark, monkeypatch, neighbours, pairwise):
    monkeypatch.setattr(simhash, "NEIGHBOURS", neighbours)
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    draw, numbers = random.Random(3), {0, (1 << 64) - 1}
    for _ in range(6):      # crowds around a few numbers, and chains that leave them
        base = draw.getrandbits(64)
        bits = draw.sample(range(64), 14)
        numbers |= {base ^ sum(1 << b for b in draw.sample(bits, draw.randrange(0, 8))) for _ in range(40)}
        for _ in range(10):
            base ^= sum(1 << b for b in draw.sample(range(64), draw.choice([2, 3, 4])))
            numbers.add(base)
    rows = fingerprint_groups(spark.createDataFrame([(signed(x),) for x in numbers], "fingerprint long")).collect()
    found = {r["node"]: r["component"] for r in rows}
    low = groups_by_hand(numbers)
    same = lambda groups: sorted(map(sorted, groups.values()))
    expected, result = {}, {}
    for x in numbers:
        expected.setdefault(low[x], []).append(signed(x))
        result.setdefault(found.get(signed(x), signed(x)), []).append(signed(x))
    assert same(result) == same(expected)


@pytest.mark.parametrize("pairwise", [0, 512])
def test_reachable_numbers(monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    assert reachable(np.array([0, 7, 8 + 7, 1 << 40 | 0xFF0], np.uint64)).tolist() == [0, 0, 0, 1 << 40 | 0xFF0]


def test_hashes_are_those_of_spark(spark, docs_of):
    row = docs_of(["one two"]).select(F.xxhash64("text").alias("h")).first()
    assert [signed(h) for h in simhash.shingle_hashes(b"One\n two")] == [row["h"]]


def test_odd_rows(odd_docs, no_docs):
    rows = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in near_duplicates(odd_docs).collect()}
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    assert [rows[i, 0] for i in (4, 5, 6, 11)] == [4] * 4
    assert near_duplicates(no_docs).isEmpty()
