"""The crawl event log as a stream: events per day and kind, and the state of each URL.

Both are aggregations that Spark keeps in its state store, next to the ids of the
events that were counted.  A batch touches the keys of its own events only, and a
result is read from the state itself, whatever number of batches made it.  State and
progress are committed together, so a restart neither loses an event nor counts one
twice.  There is no watermark: late events count in their own day.

The state grows with the event ids.  With RocksDB as the state store, which
``build_session`` sets, it is kept on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import crawl
from shoplens.streaming.batches import MAX_FILES, kept_state, run_available, stream_source


class EventStream:
    """Folders of the checkpoints, which hold the state, for one event log."""

    def __init__(self, root: str):
        self.funnel = f"{root.rstrip('/')}/funnel"
        self.urls = f"{root.rstrip('/')}/urls"

    def _events(self, spark: SparkSession, log_dir: str, max_files: int) -> DataFrame:
        log = spark.readStream.schema(crawl.LOG_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(stream_source(log_dir))
        return crawl.typed(log).dropDuplicates(["event_id"])

    def count_events(self, spark: SparkSession, log_dir: str, max_files: int = MAX_FILES) -> None:
        """Take in what is new in ``log_dir``, for ``funnel_counts``."""
        counts = self._events(spark, log_dir, max_files).withColumn("day", F.to_date("ts")).groupBy("day", "log_type").agg(F.count("*").alias("n"))
        run_available(counts.writeStream.outputMode("update").format("noop"), self.funnel)

    def follow_urls(self, spark: SparkSession, log_dir: str, max_files: int = MAX_FILES) -> None:
        """Take in what is new in ``log_dir``, for ``url_state``."""
        kind = F.col("log_type")
        scheduling = F.when(kind.isin(crawl.SCHEDULED, crawl.DROPPED), F.struct("event_id", "status_code"))
        urls = (self._events(spark, log_dir, max_files)
                .filter(F.col("original_url").isNotNull() & kind.isin(crawl.SCHEDULED, crawl.DROPPED, crawl.ITEM_SCRAPED))
                .groupBy("run_id", "original_url").agg(F.max(scheduling).alias("last"), F.count(F.when(kind == crawl.ITEM_SCRAPED, 1)).alias("n_items")))
        run_available(urls.writeStream.outputMode("update").format("noop"), self.urls)

    def start(self, spark: SparkSession, log_dir: str, max_files: int = MAX_FILES) -> None:
        self.count_events(spark, log_dir, max_files)
        self.follow_urls(spark, log_dir, max_files)

    def funnel_counts(self, spark: SparkSession) -> DataFrame:
        """Events per day and kind, up to the last batch."""
        return kept_state(spark, self.funnel, "day date, log_type string", "count long").select("day", "log_type", F.col("count").alias("n"))

    def url_state(self, spark: SparkSession) -> DataFrame:
        """Last scheduling status and number of items of each scheduled URL, up to the last batch."""
        state = kept_state(spark, self.urls, "run_id string, original_url string", "max struct<event_id:long,status_code:string>, count long")
        return state.filter(F.col("max").isNotNull()).select("run_id", "original_url", F.col("max.status_code").alias("status"), F.col("count").alias("n_items"))
