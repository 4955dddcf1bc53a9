"""Polling task snapshots as they arrive; publishing each due task once.

Task snapshot files arrive on a file-source stream.  For every micro-batch
the latest snapshot rows are matched against the poll instants: a PENDING
task is due at the first instant on its start date whose ``HH:mm`` has
reached its ``cron_time``.  Tasks published by an earlier batch are never
published again (they also leave PENDING in the new snapshot written per
batch), and a replayed batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import tasks
from shoplens.streaming.batches import MAX_FILES, new_keys, read_all, run_available, stream_source, write_batch

POLL_EVERY_MINUTES = 5


def poll_instants(task_snapshot: DataFrame, every_minutes: int = POLL_EVERY_MINUTES) -> DataFrame:
    """Poll instants every few minutes over the days the tasks start on."""
    days = task_snapshot.select("start_date").distinct().filter(F.col("start_date").isNotNull())
    start = F.to_timestamp(F.col("start_date"))
    return days.select(F.explode(F.sequence(
        start, start + F.expr("INTERVAL 1 DAY") - F.make_interval(mins=F.lit(every_minutes)),
        F.make_interval(mins=F.lit(every_minutes)))).alias("instant"))


class DuePoller:
    """Folders of one poller: published tasks, snapshots and checkpoint."""

    def __init__(self, root: str, polls: DataFrame):
        self.root = root.rstrip("/")
        self.polls = polls
        self.published = f"{self.root}/published"
        self.snapshots = f"{self.root}/snapshots"
        self.checkpoint = f"{self.root}/_checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Several snapshots may arrive in one batch; each task's row comes from the latest.
        columns = tasks.TASK_SCHEMA.fieldNames()
        snap = (batch.groupBy("id").agg(F.max_by(F.struct(*columns), "snapshot_at").alias("latest"))
                .select("latest.*"))
        ct = tasks.cron_time()
        pending = (snap.filter((F.col("status") == tasks.PENDING) & ct.isNotNull())
                   .select("id", "task_name", "start_date", ct.alias("cron_time")))
        pending = new_keys(pending, spark, self.published, batch_id, ["id"])
        polls = (self.polls.groupBy(F.to_date("instant").alias("start_date"))
                 .agg(F.array_sort(F.collect_set("instant")).alias("instants")))
        reached = F.filter("instants", lambda t: F.date_format(t, "HH:mm") >= F.col("cron_time"))
        due = (pending.join(polls, "start_date").select("id", "task_name", F.get(reached, 0).alias("published_at"))
               .filter("published_at IS NOT NULL"))
        due = due.persist()
        write_batch(due, self.published, batch_id)
        marked = (snap.join(due.select("id", F.lit(True).alias("_pub")), "id", "left")
                  .withColumn("status", F.when(F.col("_pub"), F.lit(tasks.PUBLISHED)).otherwise(F.col("status")))
                  .select(*tasks.TASK_SCHEMA.fieldNames()))
        write_batch(marked, self.snapshots, batch_id)
        due.unpersist()

    def start(self, spark: SparkSession, snapshot_dir: str, max_files: int | None = MAX_FILES):
        reader = spark.readStream.schema(tasks.TASK_SCHEMA)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        snapshots = reader.parquet(stream_source(snapshot_dir)).select(
            "*", F.col("_metadata.file_modification_time").alias("snapshot_at"))
        return run_available(snapshots.writeStream.foreachBatch(self.process),
                             self.checkpoint)

    def result(self, spark: SparkSession) -> DataFrame:
        return read_all(spark, self.published, "id string, task_name string, published_at timestamp").select(
            "id", "task_name", "published_at")
