"""Rows of many runs in a keyed table.  All rows are made up."""

from __future__ import annotations

import os

from shoplens.sinks.buckets import BucketedTable


def test_runs_share_folders_and_are_replaced_whole(spark, tmp_path):
    schema = "run string, n long"
    frame = lambda rows: spark.createDataFrame(rows, schema)
    runs = lambda names: spark.createDataFrame([(name,) for name in names], "run string")
    table = BucketedTable(spark, str(tmp_path / "t"), frame([]).schema, "run", buckets=4)
    first = [(f"r{i}", n) for i in range(50) for n in (1, 1, i)]
    table.replace(frame(first), runs({run for run, _ in first}))
    assert sum(name.startswith("bucket=") for _, folders, _ in os.walk(tmp_path) for name in folders) <= 4
    assert sorted(map(tuple, table.read().collect())) == sorted(first)
    table.replace(frame([("r1", 7)]), runs(["r1", "r2"]))       # r2 yields nothing now
    assert sorted(map(tuple, table.read().collect())) == sorted([row for row in first if row[0] not in ("r1", "r2")] + [("r1", 7)])
    table.replace(frame([]), runs([f"r{i}" for i in range(50)]))
    assert table.read().isEmpty()
