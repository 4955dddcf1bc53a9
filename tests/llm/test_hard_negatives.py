import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives as module
from shoplens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, score string"


def by_hand(rows, every):
    """Scores of all pairs of usable rows."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, label, x in (r for r in rows if r[0] % every == 0):
        scores = sorted((-sum(p * q for p, q in zip(x, y)), i, other == label) for i, other, y in rows if i != a)
        for positive, i, _ in [s for s in scores if s[2]][:5]:
            near = [s for s in scores if not s[2] and -50 * positive <= -100 * s[0] <= -95 * positive][:3]
            found |= {(a, i, rank, j, -positive, -negative) for rank, (negative, j, _) in enumerate(near, 1)}
    return found


def made_up_vectors(seed, n, noise):
    """Vectors around a few directions, with lengths that differ; some are equal."""
    draw = np.random.default_rng(seed)
    centers = draw.normal(size=(4, 12))
    rows = [(i, int(draw.integers(4)), (draw.uniform(0.2, 3) * (centers[draw.integers(4)] + noise * draw.normal(size=12))).tolist()) for i in range(n)]
    return rows + [(n + i, 1, rows[i][2]) for i in range(20)]


@pytest.mark.parametrize("noise, at_once", [(0.05, 16_384), (1.0, 4)])
def test_same_as_all_pairs(spark, monkeypatch, noise, at_once):
    monkeypatch.setattr(module, "BUCKET", 32)
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", at_once)
    rows = made_up_vectors(5, 400, noise)
    result = hard_negatives(spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA), F.col("vec_id") % 30 == 0).collect()
    assert result and len(result) == len(set(result)) and set(map(tuple, result)) == by_hand(rows, 30)


def test_ranges_leave_out_no_row_that_is_close_enough():
    draw = np.random.default_rng(2)
    vectors = np.repeat(draw.normal(size=(50, 8)), 10, 0) + 0.05 * draw.normal(size=(500, 8))
    ids = np.arange(10)
    anchors = module.Anchors(ids, ids, np.round(100 * vectors[:10]).astype(np.int64), np.zeros((10, 1)), np.zeros((10, 1)))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    few, found = module.candidates(anchors, ids, np.full(10, 0.98), unit)
    assert len(few)
    for i, near in zip(few, found):
        close = np.flatnonzero(unit @ anchors.numbers[i] / anchors.lengths[i] >= 0.98)
        assert set(close) <= set(near) and len(near) <= 50


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.0]), (2, 2, [0.7, 0.1]), (3, 2, None), (4, None, [0.7, 0.0]), (5, 2, [nan, 0.7]), (6, 2, [0.7, inf]),
            (7, 2, [0.7, None]), (8, 2, [1e30, 0.0]), (None, 2, [0.7, 0.0]), (9, 2, []), (10, 2, [0.6]), (2, 2, [0.7, 0.1]), (11, 3, [-5.0, 0.0])]
    df = spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA)
    found = {tuple(r) for r in hard_negatives(df, F.col("vec_id") == 0).collect()}
    assert found == {(0, 1, 1, 2, 256 * 230, 256 * 179), (0, 1, 2, 10, 256 * 230, 256 * 153)}
    assert hard_negatives(df.limit(0), F.col("vec_id") == 0).isEmpty()
    assert hard_negatives(df, F.lit(False)).isEmpty()
