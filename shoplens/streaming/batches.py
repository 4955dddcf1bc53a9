"""Exactly-once micro-batch tables for ``foreachBatch`` sinks.

Each micro-batch writes its rows into the ``batch_id`` partition of a
table with dynamic partition overwrite.  A batch replayed after a restart
(Structured Streaming re-runs the last uncommitted batch with the same id
and the same input) overwrites its own partition instead of adding to it,
and deduplication against earlier batches reads only partitions with a
lower id, so the replay sees exactly what the first attempt saw.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.tables import read_table

NO_BATCH_YET = ("STDS_COMMITTED_BATCH_UNAVAILABLE", "STDS_OFFSET_LOG_UNAVAILABLE")     # error conditions
MAX_FILES = 500     # of a stream's backlog that one batch takes


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_table(spark, path, f"{schema}, batch_id long")


def new_keys(batch: DataFrame, spark: SparkSession, path: str, batch_id: int, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose keys no earlier batch has written.

    Of the earlier batches only files are read whose range of the first key meets
    the batch's.  Keys that rise over time are thus compared with recent ones only.
    """
    low, high = batch.select(F.min(keys[0]), F.max(keys[0])).first()
    schema = T.StructType([batch.schema[k] for k in keys] + [T.StructField("batch_id", T.LongType())])
    seen = read_table(spark, path, schema).filter(
        (F.col("batch_id") < int(batch_id)) & F.col(keys[0]).between(F.lit(low), F.lit(high)))
    return batch.join(seen.select(*keys).distinct(), keys, "left_anti")


def kept_state(spark: SparkSession, checkpoint: str, keys: str, values: str) -> DataFrame:
    """The keys and aggregates that a stream has in its state, by the names that Spark gives them there.

    Empty if the stream hasn't finished a batch yet.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as e:
        if e.getCondition() not in NO_BATCH_YET:
            raise
        return spark.createDataFrame([], f"{keys}, {values}")
    return state.select("key.*", "value.*")


def run_available(stream_writer, checkpoint: str):
    """Process everything available now, then stop (restartable)."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def stream_source(path: str) -> str:
    """Path a file-source stream can watch.

    A directory is watched as is.  A single file is turned into a glob that
    matches just that file (the file source lists a glob's matches instead
    of treating the path as a directory).
    """
    import os
    local = path[5:] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local) and not path.endswith("]"):
        return f"{path[:-1]}[{path[-1]}]"
    return path
