"""HTML extraction plans against a plain per-page reading of the same rules."""

from __future__ import annotations

import pytest

from brute import BUILDERS, expected
from compare import _norm
from shoplens import catalog


def _rows(rows, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(BUILDERS))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_extraction_matches_plain_reading(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(catalog, name)(spark, tables_dir)
    want = expected(name, tables_dir)
    cols = df.columns
    if want:
        assert sorted(want[0].keys()) == sorted(cols), f"{name}: columns differ"
    got = _rows([r.asDict() for r in df.collect()], cols)
    exp = _rows(want, cols)
    if got != exp:
        missing = [r for r in exp if r not in got][:2]
        extra = [r for r in got if r not in exp][:2]
        raise AssertionError(f"{name}: {len(got)} vs {len(exp)} rows; missing {missing}; extra {extra}")
