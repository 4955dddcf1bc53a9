"""Crawl event log: typed events, run summaries, per-URL state and funnels.

The raw log holds one row per crawler signal, written with one-second
timestamps; ``event_id`` gives the write order and repeated rows are exact
copies.  ``events`` turns it into the typed event table every analysis here
reads: one row per event id, a UTC timestamp, the byte count of 'N bytes
received' messages and the numeric run duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.running import count_before
from shoplens.sources.tables import read_table

LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("log_type", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("original_url", T.StringType()),
    T.StructField("proxy_url", T.StringType()),
    T.StructField("status_code", T.StringType()),
    T.StructField("log_date", T.StringType()),
    T.StructField("log_time", T.StringType()),
    T.StructField("total_time_taken", T.StringType()),
])

# Event kinds the analyses test for (compared exactly).
SCHEDULED = "Request Scheduled"
DROPPED = "Request Dropped"
SPIDER_ERROR = "Spider Error"
ITEM_SCRAPED = "Item Scraped"
ITEM_DROPPED = "Item Dropped"
BYTES_RECEIVED = "Bytes Received"
FAILED_REQUEST = "Failed Request"
RESPONSE_KINDS = ["Response Received", "No Items Scraped", "Failed Request"]
CLOSED_SUFFIX = " closed"

_NUMBER = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"
_BYTES = r"^([0-9]+) bytes received$"


def read_log(spark, path: str) -> DataFrame:
    """The raw crawl log read with its declared schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def event_time(log_date: str = "log_date", log_time: str = "log_time") -> F.Column:
    return F.try_to_timestamp(F.concat_ws(" ", F.col(log_date), F.col(log_time)),
                              F.lit("yyyy-MM-dd HH:mm:ss"))


def as_number(col: F.Column) -> F.Column:
    """Numeric value of a text cell; NULL when it is not a plain number."""
    return F.when(col.rlike(_NUMBER), F.trim(col).try_cast("double"))


def typed(log: DataFrame) -> DataFrame:
    """Typed rows of the raw log (not deduplicated)."""
    n = F.regexp_extract("message", _BYTES, 1)
    return log.select(
        "event_id", "run_id", "task_id", "log_type", "message", "original_url", "proxy_url",
        "status_code", "log_date", "log_time", event_time().alias("ts"),
        F.when(F.col("message").rlike(_BYTES), n.try_cast("long")).alias("bytes"),
        as_number(F.col("total_time_taken")).alias("total_time_taken"),
        F.col("event_id").alias("seq"))


def events(log: DataFrame) -> DataFrame:
    """One typed row per event id (repeated rows are copies)."""
    return typed(log).dropDuplicates(["event_id"])


def _url() -> F.Column:
    return F.col("original_url").isNotNull()


def run_summary(ev: DataFrame) -> DataFrame:
    """Requests scheduled, failures, items, bytes and span of each run."""
    lt = F.col("log_type")
    return ev.groupBy("run_id").agg(
        F.count_if(lt == SCHEDULED).alias("scheduled"),
        F.count_if(lt.isin(DROPPED, SPIDER_ERROR)).alias("failed"),
        F.count_if(lt == ITEM_SCRAPED).alias("items"),
        F.count_if(lt == ITEM_DROPPED).alias("dropped_items"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1e6).alias("duration_s"),
        F.countDistinct("original_url").alias("n_urls"))


def funnel_counts(ev: DataFrame) -> DataFrame:
    """Events per run and kind."""
    return ev.groupBy("run_id", "log_type").agg(F.count(F.lit(1)).alias("n"))


def items_per_url(ev: DataFrame) -> DataFrame:
    """Scraped items per run and URL."""
    return (ev.filter((F.col("log_type") == ITEM_SCRAPED) & _url())
            .groupBy("run_id", "original_url").agg(F.count(F.lit(1)).alias("n_items")))


def last_url_status(ev: DataFrame) -> DataFrame:
    """Last scheduling status (Scheduled / Failed) of each run's URLs."""
    sched = ev.filter(F.col("log_type").isin(SCHEDULED, DROPPED) & _url())
    return sched.groupBy("run_id", "original_url").agg(
        F.max_by("status_code", "event_id").alias("status"),
        F.count_if(F.col("log_type") == SCHEDULED).alias("n_scheduled"))


def _class(status: F.Column, n: F.Column) -> F.Column:
    return (F.when(~F.coalesce(status == "200", F.lit(False)), F.lit("failed"))
            .when(n > 0, F.lit("with_items")).otherwise(F.lit("no_items")))


def response_class_at_event(ev: DataFrame) -> DataFrame:
    """Each response classified by the items seen for its URL before it.

    The running item count per (run, URL) is computed in event-id buckets
    plus per-bucket offsets, so a URL crawled all month never lands in one
    window partition.
    """
    rel = ev.filter(_url() & F.col("log_type").isin(ITEM_SCRAPED, *RESPONSE_KINDS)).select(
        "event_id", "run_id", "original_url", "log_type", "status_code")
    counted = count_before(rel, ["run_id", "original_url"], "event_id",
                           F.col("log_type") == ITEM_SCRAPED, "prior_items")
    resp = counted.filter(F.col("log_type").isin(*RESPONSE_KINDS))
    return resp.select("event_id", "run_id", "original_url", F.col("prior_items").cast("long"),
                       _class(F.col("status_code"), F.col("prior_items")).alias("class"))


def response_class_final(ev: DataFrame) -> DataFrame:
    """Each response classified by its URL's whole-run item count."""
    resp = ev.filter(_url() & F.col("log_type").isin(*RESPONSE_KINDS))
    items = items_per_url(ev)
    joined = resp.join(items, ["run_id", "original_url"], "left")
    n = F.coalesce(F.col("n_items"), F.lit(0)).cast("long")
    return joined.select("event_id", "run_id", "original_url", n.alias("run_items"),
                         _class(F.col("status_code"), n).alias("class"))


def no_item_urls(ev: DataFrame) -> DataFrame:
    """URLs answered 200 that produced no items in their run."""
    ok = (ev.filter(_url() & F.col("log_type").isin(*RESPONSE_KINDS) & (F.col("status_code") == "200"))
          .groupBy("run_id", "original_url").agg(F.count(F.lit(1)).alias("n_responses")))
    return ok.join(items_per_url(ev), ["run_id", "original_url"], "left_anti")


def bytes_per_url(ev: DataFrame) -> DataFrame:
    """Byte chunks received per run and URL."""
    b = ev.filter((F.col("log_type") == BYTES_RECEIVED) & _url())
    return b.groupBy("run_id", "original_url").agg(
        F.count(F.lit(1)).alias("chunks"), F.sum("bytes").cast("long").alias("bytes"),
        F.max("bytes").cast("long").alias("max_chunk"))


def reported_vs_computed_duration(ev: DataFrame) -> DataFrame:
    """Reported run duration on the close event against the logged span."""
    closes = (ev.filter(F.col("log_type").endswith(CLOSED_SUFFIX)).groupBy("run_id")
              .agg(F.max_by("total_time_taken", "event_id").alias("reported_s")))
    span = ev.groupBy("run_id").agg(
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1e6).alias("computed_s"))
    return (closes.join(span, "run_id")
            .select("run_id", "reported_s", "computed_s",
                    (F.col("reported_s") - F.col("computed_s")).alias("gap_s")))


def hourly_request_volume(ev: DataFrame) -> DataFrame:
    """Scheduled requests, failed responses, items and active runs per hour."""
    lt = F.col("log_type")
    return (ev.filter(F.col("ts").isNotNull()).groupBy(F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count_if(lt == SCHEDULED).alias("scheduled"),
                 F.count_if(lt == FAILED_REQUEST).alias("failed_responses"),
                 F.count_if(lt == ITEM_SCRAPED).alias("items"),
                 F.countDistinct("run_id").alias("runs")))


def url_state(ev: DataFrame) -> DataFrame:
    """Last scheduling status and scraped items of each scheduled URL."""
    return (last_url_status(ev).join(items_per_url(ev), ["run_id", "original_url"], "left")
            .select("run_id", "original_url", "status",
                    F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items")))


EVENT_TABLE_COLUMNS = ["event_id", "run_id", "task_id", "log_type", "original_url", "status_code",
                       "ts", "bytes", "total_time_taken", "seq"]
ID_BLOCK = 10_000_000   # event ids in a partition of the event table
MAX_BLOCKS = 1000       # that a load looks up one by one


def _id_blocks(log: DataFrame) -> list[int] | None:
    """The blocks of event ids that ``log`` has; None if it has more than ``MAX_BLOCKS``."""
    found = log.select(_id_block()).distinct().limit(MAX_BLOCKS + 1).collect()
    return [r["id_block"] for r in found] if len(found) <= MAX_BLOCKS else None


def _id_block() -> F.Column:
    return F.floor(F.col("event_id") / ID_BLOCK).alias("id_block")


def _not_loaded(rows: DataFrame, path: str, blocks: list[int] | None) -> DataFrame:
    loaded = read_table(rows.sparkSession, path, "event_id long, id_block long")
    if blocks is not None:
        loaded = loaded.filter(F.col("id_block").isin(blocks))
    return rows.join(loaded.select("event_id"), "event_id", "left_anti").withColumn("id_block", _id_block())


def ingest(log: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Append new events of ``log`` to the event table; idempotent on event_id.

    Rows whose date or time does not parse go to the quarantine table.  The
    anti-join against ids already loaded makes a rerun (or a run resumed
    after a failure) add only events not yet loaded.  Both tables are partitioned by
    blocks of event ids, which rise as events are written.  So a load is compared with
    the blocks that it has ids of, and opens no file of the others; one that has ids of
    very many blocks is compared with all.  Returns the event table.
    """
    spark = log.sparkSession
    blocks = _id_blocks(log)
    rows = events(log)
    good = _not_loaded(rows.filter(F.col("ts").isNotNull()).select(*EVENT_TABLE_COLUMNS), table_path, blocks)
    bad = _not_loaded(rows.filter(F.col("ts").isNull()).select(*LOG_SCHEMA.fieldNames()), quarantine_path, blocks)
    good = good.withColumn("day", F.to_date("ts"))
    schema = good.schema
    good.hint("rebalance", "id_block", "day").write.mode("append").partitionBy("id_block", "day").parquet(table_path)
    bad.hint("rebalance", "id_block").write.mode("append").partitionBy("id_block").parquet(quarantine_path)
    return spark.read.schema(schema).parquet(table_path).select(*EVENT_TABLE_COLUMNS)


# Reference SQL (DuckDB) for the crawl-log queries, over a ``crawl_log`` view.
_EVENTS_CTE = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) *,
         try_strptime(log_date || ' ' || log_time, '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN regexp_full_match(message, '[0-9]+ bytes received')
              THEN CAST(regexp_extract(message, '^([0-9]+)', 1) AS BIGINT) END AS nbytes
  FROM crawl_log
)
"""

RUN_SUMMARY_SQL = _EVENTS_CTE + """
SELECT run_id,
       count(*) FILTER (WHERE log_type = 'Request Scheduled') AS scheduled,
       count(*) FILTER (WHERE log_type IN ('Request Dropped', 'Spider Error')) AS failed,
       count(*) FILTER (WHERE log_type = 'Item Scraped') AS items,
       count(*) FILTER (WHERE log_type = 'Item Dropped') AS dropped_items,
       coalesce(sum(nbytes), 0) AS bytes,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s,
       count(DISTINCT original_url) AS n_urls
FROM ev GROUP BY run_id
"""

FUNNEL_COUNTS_SQL = _EVENTS_CTE + """
SELECT run_id, log_type, count(*) AS n FROM ev GROUP BY run_id, log_type
"""

ITEMS_PER_URL_SQL = _EVENTS_CTE + """
SELECT run_id, original_url, count(*) AS n_items FROM ev
WHERE log_type = 'Item Scraped' AND original_url IS NOT NULL GROUP BY run_id, original_url
"""

LAST_URL_STATUS_SQL = _EVENTS_CTE + """
SELECT run_id, original_url, arg_max_null(status_code, event_id) AS status,
       count(*) FILTER (WHERE log_type = 'Request Scheduled') AS n_scheduled
FROM ev WHERE log_type IN ('Request Scheduled', 'Request Dropped') AND original_url IS NOT NULL
GROUP BY run_id, original_url
"""

RESPONSE_CLASS_AT_EVENT_SQL = _EVENTS_CTE + """
, w AS (
  SELECT event_id, run_id, original_url, log_type, status_code,
         coalesce(sum(CASE WHEN log_type = 'Item Scraped' THEN 1 ELSE 0 END) OVER (
           PARTITION BY run_id, original_url ORDER BY event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_items
  FROM ev WHERE original_url IS NOT NULL
    AND log_type IN ('Item Scraped', 'Response Received', 'No Items Scraped', 'Failed Request')
)
SELECT event_id, run_id, original_url, CAST(prior_items AS BIGINT) AS prior_items,
       CASE WHEN status_code IS DISTINCT FROM '200' THEN 'failed'
            WHEN prior_items > 0 THEN 'with_items' ELSE 'no_items' END AS class
FROM w WHERE log_type IN ('Response Received', 'No Items Scraped', 'Failed Request')
"""

RESPONSE_CLASS_FINAL_SQL = _EVENTS_CTE + """
, items AS (
  SELECT run_id, original_url, count(*) AS n FROM ev WHERE log_type = 'Item Scraped'
  GROUP BY run_id, original_url
)
SELECT e.event_id, e.run_id, e.original_url, coalesce(i.n, 0) AS run_items,
       CASE WHEN e.status_code IS DISTINCT FROM '200' THEN 'failed'
            WHEN coalesce(i.n, 0) > 0 THEN 'with_items' ELSE 'no_items' END AS class
FROM ev e LEFT JOIN items i ON e.run_id = i.run_id AND e.original_url = i.original_url
WHERE e.original_url IS NOT NULL
  AND e.log_type IN ('Response Received', 'No Items Scraped', 'Failed Request')
"""

NO_ITEM_URLS_SQL = _EVENTS_CTE + """
SELECT run_id, original_url, count(*) AS n_responses FROM ev e
WHERE original_url IS NOT NULL AND status_code = '200'
  AND log_type IN ('Response Received', 'No Items Scraped', 'Failed Request')
  AND NOT EXISTS (SELECT 1 FROM ev i WHERE i.log_type = 'Item Scraped' AND i.run_id = e.run_id
                  AND i.original_url = e.original_url)
GROUP BY run_id, original_url
"""

BYTES_PER_URL_SQL = _EVENTS_CTE + """
SELECT run_id, original_url, count(*) AS chunks, sum(nbytes) AS bytes, max(nbytes) AS max_chunk
FROM ev WHERE log_type = 'Bytes Received' AND original_url IS NOT NULL
GROUP BY run_id, original_url
"""

REPORTED_VS_COMPUTED_DURATION_SQL = _EVENTS_CTE + """
, closes AS (
  SELECT run_id, arg_max_null(CASE WHEN regexp_full_match(total_time_taken,
                                 '\\s*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?\\s*')
                              THEN CAST(trim(total_time_taken) AS DOUBLE) END, event_id) AS reported_s
  FROM ev WHERE log_type LIKE '% closed' GROUP BY run_id
), span AS (
  SELECT run_id, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS computed_s FROM ev GROUP BY run_id
)
SELECT c.run_id, c.reported_s, s.computed_s, c.reported_s - s.computed_s AS gap_s
FROM closes c JOIN span s USING (run_id)
"""

HOURLY_REQUEST_VOLUME_SQL = _EVENTS_CTE + """
SELECT date_trunc('hour', ts) AS hour,
       count(*) FILTER (WHERE log_type = 'Request Scheduled') AS scheduled,
       count(*) FILTER (WHERE log_type = 'Failed Request') AS failed_responses,
       count(*) FILTER (WHERE log_type = 'Item Scraped') AS items,
       count(DISTINCT run_id) AS runs
FROM ev WHERE ts IS NOT NULL GROUP BY 1
"""

STREAM_FUNNEL_SQL = _EVENTS_CTE + """
SELECT CAST(ts AS DATE) AS day, log_type, count(*) AS n FROM ev GROUP BY 1, 2
"""

STREAM_URL_STATE_SQL = _EVENTS_CTE + """
, st AS (
  SELECT run_id, original_url, arg_max_null(status_code, event_id) AS status FROM ev
  WHERE log_type IN ('Request Scheduled', 'Request Dropped') AND original_url IS NOT NULL
  GROUP BY run_id, original_url
), it AS (
  SELECT run_id, original_url, count(*) AS n FROM ev WHERE log_type = 'Item Scraped'
  GROUP BY run_id, original_url
)
SELECT st.run_id, st.original_url, st.status, coalesce(it.n, 0) AS n_items
FROM st LEFT JOIN it USING (run_id, original_url)
"""

CRAWL_LOG_INGEST_SQL = _EVENTS_CTE + """
SELECT event_id, run_id, task_id, log_type, original_url, status_code, ts, nbytes AS bytes,
       CASE WHEN regexp_full_match(total_time_taken, '\\s*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?\\s*')
            THEN CAST(trim(total_time_taken) AS DOUBLE) END AS total_time_taken,
       event_id AS seq
FROM ev WHERE ts IS NOT NULL
"""
