"""A keyed table of which a change replaces only the buckets that it touches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.sources.tables import read_table, saved

BUCKETS = 64
VERSIONS = "version long, folders array<string>"


class BucketedTable:
    """Rows by ``key``, dealt into buckets by its hash, as Parquet under ``path``.

    ``merge`` writes the touched buckets to a new folder and then adds one row, in one
    file, that names the folder of each bucket.  Readers follow the newest such row, so
    they see a change whole or not at all, and a run that fails leaves the table as it
    was.  Folders of earlier versions stay.  One job at a time may write.
    ``buckets`` counts for a new table; an old one keeps its own.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets

    def _newest(self) -> tuple[int, list[str | None]]:
        row = read_table(self.spark, f"{self.path}/versions", VERSIONS).orderBy(F.desc("version")).first()
        return (row["version"], row["folders"]) if row else (0, [None] * self.buckets)

    def _read(self, folders: list[str | None], buckets=None) -> DataFrame:
        paths = [f"{self.path}/rows/{folder}/bucket={i}" for i, folder in enumerate(folders) if folder and (buckets is None or i in buckets)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._read(self._newest()[1])

    def merge(self, rows: DataFrame) -> list[int]:
        """Put ``rows`` in place of those with the same keys, add new ones, and return the buckets that were written.

        Rows that the table has already don't count as a change.  Keys in ``rows`` are
        unique and not null.
        """
        version, folders = self._newest()
        columns = self.schema.fieldNames()
        bucket = F.pmod(F.xxhash64(self.key), F.lit(len(folders))).cast("int").alias("bucket")
        changed = saved(rows.select(*columns).subtract(self._read(folders).select(*columns)).select("*", bucket), "changed-rows")
        touched = sorted(r["bucket"] for r in changed.select("bucket").distinct().collect())
        if touched:
            kept = self._read(folders, set(touched)).join(changed.select(self.key), self.key, "left_anti").select(*columns, bucket)
            self._write(kept.unionByName(changed), touched, version, folders)
        return touched

    def replace(self, rows: DataFrame, keys: DataFrame) -> None:
        """Put ``rows`` in place of all those with one of ``keys``.

        ``keys`` has the key column alone, without nulls, and every key of ``rows``.  Many rows
        may share a key; one without rows has none afterwards.
        """
        version, folders = self._newest()
        bucket = F.pmod(F.xxhash64(self.key), F.lit(len(folders))).cast("int").alias("bucket")
        touched = sorted(r["bucket"] for r in keys.select(bucket).distinct().collect())
        if touched:
            kept = self._read(folders, set(touched)).join(keys, self.key, "left_anti")
            self._write(rows.unionByName(kept).select(*self.schema.fieldNames(), bucket), touched, version, folders)

    def _write(self, rows: DataFrame, touched: list[int], version: int, folders: list[str | None]) -> None:
        """Write ``rows``, all that the buckets ``touched`` hold from now on, and the next version."""
        folder = uuid.uuid4().hex
        path = f"{self.path}/rows/{folder}"
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        filled = {r["bucket"] for r in self.spark.read.schema("bucket int").parquet(path).distinct().collect()}
        folders = [(folder if i in filled else None) if i in touched else old for i, old in enumerate(folders)]
        self.spark.createDataFrame([(version + 1, folders)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
