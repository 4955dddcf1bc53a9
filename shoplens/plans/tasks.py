"""Crawl tasks: due selection, seed requests, routing and the status life cycle.

A task row is the current snapshot of a scheduled crawl; its status changes
are also kept as an event log.  Due selection compares the start date with
the instant's date and the JSON ``cron_time`` ("HH:MM") with the instant's
time as text, exactly as the scheduler does; past dates never run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.urls import query_param
from shoplens.sinks.writers import overwrite_table, read_back
from shoplens.sources.captures import SIGNIN_MARK

TASK_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("task_urls", T.ArrayType(T.StringType())),
    T.StructField("start_date", T.DateType()),
    T.StructField("functionality", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("celery_task_id", T.StringType()),
    T.StructField("system_info", T.StringType()),
])

STATUS_EVENT_SCHEMA = T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("system_info", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

PENDING, PUBLISHED, IN_PROGRESS, COMPLETED, FAILED = (
    "PENDING", "PUBLISHED", "IN_PROGRESS", "COMPLETED", "FAILED")

# Task types that crawl without start URLs.
NO_URL_TASKS = ["amz_browsenodes", "cvs_browsenodes"]

# Queue and settings family by scraper-name prefix (case-sensitive).
QUEUE_RULES = [("amz", "amazon", "amazon.settings"), ("cvs", "cvs", "cvs.settings")]
DEFAULT_QUEUE = "default"
DEFAULT_SETTINGS = "cvs.settings"

# Allowed status moves (previous -> next); a task starts PENDING.
ALLOWED_MOVES = [(PENDING, PUBLISHED), (PUBLISHED, IN_PROGRESS), (IN_PROGRESS, COMPLETED),
                 (IN_PROGRESS, FAILED), (FAILED, PENDING)]


def read_tasks(spark, path: str, status: str | None = None, task_name: str | None = None) -> DataFrame:
    """Task snapshot with optional predicates (pushed down to the scan)."""
    df = spark.read.schema(TASK_SCHEMA).parquet(path)
    if status is not None:
        df = df.filter(F.col("status") == status)
    if task_name is not None:
        df = df.filter(F.col("task_name") == task_name)
    return df


def read_status_events(spark, path: str) -> DataFrame:
    return spark.read.schema(STATUS_EVENT_SCHEMA).parquet(path)


def cron_time() -> F.Column:
    return F.get_json_object("functionality", "$.cron_time")


def _instant(as_of) -> F.Column:
    return F.to_timestamp(F.lit(str(as_of)))


def due_mask(as_of) -> F.Column:
    t = _instant(as_of)
    ct = cron_time()
    return ((F.col("status") == PENDING) & (F.col("start_date") == F.to_date(t))
            & ct.isNotNull() & (ct <= F.date_format(t, "HH:mm")))


def due_tasks(tasks: DataFrame, as_of, task_name: str | None) -> DataFrame:
    """PENDING tasks due at ``as_of`` (one scraper name, or all when None)."""
    df = tasks.filter(F.col("status") == PENDING)
    if task_name is not None:
        df = df.filter(F.col("task_name") == task_name)
    return df.filter(due_mask(as_of)).select("id", "task_name", "start_date",
                                             cron_time().alias("cron_time"), "task_urls")


def explode_seeds(tasks: DataFrame) -> DataFrame:
    """One seed request per URL piece of each task, as the crawler splits them."""
    joined = F.split(F.array_join("task_urls", ","), ",", -1)
    seeds = (tasks.filter(~F.col("task_name").isin(*NO_URL_TASKS))
             .select(F.col("id").alias("task_id"), F.posexplode(joined).alias("p", "piece")))
    return (seeds.select("task_id", (F.col("p") + 1).cast("int").alias("pos"), F.trim("piece").alias("url"))
            .filter(F.col("url") != ""))


def queue_of(name: F.Column) -> F.Column:
    expr = None
    for prefix, queue, _ in QUEUE_RULES:
        cond = name.startswith(prefix)
        expr = F.when(cond, F.lit(queue)) if expr is None else expr.when(cond, F.lit(queue))
    return expr.otherwise(F.lit(DEFAULT_QUEUE))


def settings_of(name: F.Column) -> F.Column:
    prefix, _, settings = QUEUE_RULES[0]
    return F.when(name.startswith(prefix), F.lit(settings)).otherwise(F.lit(DEFAULT_SETTINGS))


def route_queue(tasks: DataFrame) -> DataFrame:
    return tasks.select("id", "task_name", queue_of(F.col("task_name")).alias("queue"),
                        settings_of(F.col("task_name")).alias("settings"))


def pending_counts(tasks: DataFrame, as_of) -> DataFrame:
    """Pending tasks per scraper, with those due at ``as_of`` and without cron."""
    pend = tasks.filter(F.col("status") == PENDING)
    return pend.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_if(due_mask(as_of)).alias("due"),
        F.count_if(cron_time().isNull()).alias("no_cron"))


def dispatch(tasks: DataFrame, as_of, task_name: str | None) -> tuple[DataFrame, DataFrame]:
    """Seed requests of due tasks and the new snapshot with them PUBLISHED."""
    due = due_tasks(tasks, as_of, task_name)
    seeds = (explode_seeds(due.select("id", "task_name", "task_urls"))
             .join(due.select(F.col("id").alias("task_id"), "task_name"), "task_id")
             .select("task_id", "pos", "url", queue_of(F.col("task_name")).alias("queue")))
    flagged = due.select("id", F.lit(True).alias("_due"))
    snapshot = (tasks.join(flagged, "id", "left")
                .withColumn("status", F.when(F.col("_due"), F.lit(PUBLISHED)).otherwise(F.col("status")))
                .select(*TASK_SCHEMA.fieldNames()))
    return seeds, snapshot


def distinct_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["task_id", "seq"])


def task_state_latest(events: DataFrame) -> DataFrame:
    ev = distinct_events(events)
    last = F.max_by(F.struct("status", "changed_at"), "seq")
    return (ev.groupBy("task_id")
            .agg(last.alias("_l"), F.countDistinct("seq").alias("n_changes"),
                 F.min("changed_at").alias("first_at"))
            .select("task_id", F.col("_l.status").alias("status"), F.col("_l.changed_at").alias("changed_at"),
                    "n_changes", "first_at",
                    F.col("_l.status").isin(COMPLETED, FAILED).alias("finished")))


def illegal_transitions(events: DataFrame) -> DataFrame:
    """Status changes that break the life cycle (bad first events included)."""
    ev = distinct_events(events)
    w = Window.partitionBy("task_id").orderBy("seq")
    ev = ev.withColumn("prev_status", F.lag("status").over(w))
    ok = F.lit(False)
    for a, b in ALLOWED_MOVES:
        ok = ok | ((F.col("prev_status") == a) & (F.col("status") == b))
    first_ok = F.col("prev_status").isNull() & (F.col("status") == PENDING)
    # Comparing with no previous status gives NULL, which is not an allowed move either.
    return (ev.filter(~(F.coalesce(ok, F.lit(False)) | first_ok))
            .select("task_id", "seq", "prev_status", "status"))


def task_retries(events: DataFrame) -> DataFrame:
    ev = distinct_events(events)
    s = F.col("status")
    agg = ev.groupBy("task_id").agg(
        F.count_if(s == FAILED).alias("failures"),
        F.min(F.when(s == FAILED, F.col("seq"))).alias("_first_fail"),
        F.max(F.when(s == PENDING, F.col("seq"))).alias("_last_pending"),
        F.max_by("status", "seq").alias("_last"))
    return (agg.filter(F.col("failures") > 0)
            .select("task_id", "failures",
                    F.coalesce(F.col("_last_pending") > F.col("_first_fail"), F.lit(False)).alias("retried"),
                    (F.col("_last") == COMPLETED).alias("recovered")))


def apply_status_events(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """New task snapshot: latest status and finished-run system info per id.

    Deterministic and idempotent: applying the same events again (or twice)
    gives the same snapshot, since only the highest seq per task counts.
    """
    ev = distinct_events(events).join(tasks.select(F.col("id").alias("task_id")), "task_id", "left_semi")
    latest = ev.groupBy("task_id").agg(
        F.max_by("status", "seq").alias("_status"),
        F.max_by("system_info", F.when(F.col("system_info").isNotNull(), F.col("seq"))).alias("_info"))
    return (tasks.join(latest, tasks["id"] == latest["task_id"], "left")
            .select("id", "task_name", "task_urls", "start_date", "functionality",
                    F.coalesce("_status", "status").alias("status"), "celery_task_id",
                    F.coalesce("_info", "system_info").alias("system_info")))


def run_capture_coverage(tasks: DataFrame, captures: DataFrame, failures: DataFrame) -> DataFrame:
    """Seeds, captured pages, usable pages and failed fetches per task."""
    seeds = explode_seeds(tasks).groupBy("task_id").agg(F.count(F.lit(1)).alias("seeds"))
    caps = (captures.select("page_id", "task_id",
                            ((F.col("status") == 200) & (F.length("html") > 0)).alias("ok"))
            .dropDuplicates(["page_id"])
            .groupBy("task_id").agg(F.count(F.lit(1)).alias("pages"), F.count_if("ok").alias("usable")))
    fails = failures.groupBy("task_id").agg(F.count(F.lit(1)).alias("failures"))
    out = (tasks.select("id", "status")
           .join(seeds, F.col("id") == seeds["task_id"], "left").drop("task_id")
           .join(caps, F.col("id") == caps["task_id"], "left").drop("task_id")
           .join(fails, F.col("id") == fails["task_id"], "left").drop("task_id"))
    return out.select("id", "status", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                        for c in ("seeds", "pages", "usable", "failures")])


def schedule_lateness(tasks: DataFrame, captures: DataFrame, failures: DataFrame, zone: str = "UTC") -> DataFrame:
    """When each task was due in the scheduler's ``zone``, when its requests ended, and how late the first one was."""
    ended = (captures.select("task_id", F.col("fetched_at").alias("at")).unionByName(failures.select("task_id", F.col("failed_at").alias("at")))
             .groupBy("task_id").agg(F.min("at").alias("first_at"), F.max("at").alias("last_at")))
    cron = F.when(cron_time().rlike("^[0-9]{2}:[0-9]{2}$"), cron_time())
    due = F.to_utc_timestamp(F.try_to_timestamp(F.concat_ws(" ", F.col("start_date").cast("string"), cron), F.lit("yyyy-MM-dd HH:mm")), zone)
    late = (F.unix_micros("first_at") - F.unix_micros("due_at")) / 1e6
    return (tasks.withColumn("due_at", due).join(ended, F.col("id") == F.col("task_id"), "left")
            .select("id", "status", "due_at", "first_at", "last_at", late.alias("late_s")))


def fetch_results(captures: DataFrame, fallbacks: DataFrame, keys: list[str]) -> DataFrame:
    """What came of the captures that share ``keys``: how many pages, whether one is usable, and what was wrong with others."""
    signin = F.coalesce(F.col("response_url").contains(SIGNIN_MARK), F.lit(False))
    bodied = F.coalesce(F.length("html") > 0, F.lit(False))

    def fetched(table: DataFrame) -> DataFrame:
        # Flags first, so that no body is shuffled to drop repeated rows.
        return table.select("page_id", *keys, (F.col("status") == 200).alias("ok"), signin.alias("signin"), bodied.alias("bodied")).dropDuplicates(["page_id"])

    return fetched(captures).unionByName(fetched(fallbacks)).groupBy(*keys).agg(
        F.count("*").alias("pages"), F.max(F.col("ok") & F.col("bodied") & ~F.col("signin")).alias("usable"),
        F.max(F.col("ok") & F.col("signin")).alias("signin"), F.max(~F.col("ok")).alias("bad_status"))


def why_missing(failures: F.Column) -> F.Column:
    """Why nothing usable came, by ``fetch_results`` and the number of ``failures``: the first reason that holds."""
    return (F.when(F.col("signin"), "signin").when(F.col("bad_status"), "status").when(F.col("pages") > 0, "empty")
            .when(failures > 0, "network").otherwise("never_fetched"))


def tasks_for(urls: DataFrame, crawl_on: str, suffix: str) -> DataFrame:
    """A new PENDING task for each row of ``urls`` (task_id, task_name, urls, functionality), due on the day ``crawl_on``.

    Without a time of day in ``functionality``, it is due from the start of that day.
    """
    return urls.select(
        F.concat("task_id", F.lit(suffix)).alias("id"), "task_name", F.col("urls").alias("task_urls"), F.to_date(F.lit(crawl_on)).alias("start_date"),
        F.when(cron_time().isNotNull(), F.col("functionality")).otherwise('{"cron_time": "00:00"}').alias("functionality"),
        F.lit(PENDING).alias("status"), F.lit(None).cast("string").alias("celery_task_id"), F.lit(None).cast("string").alias("system_info"))


def recrawl_plan(tasks: DataFrame, captures: DataFrame, fallbacks: DataFrame, failures: DataFrame) -> DataFrame:
    """Seed URLs of started tasks without a usable page, why, and how often they were tried."""
    seeds = (explode_seeds(tasks.filter(F.col("status") != PENDING)).select("task_id", "url").distinct())
    pages = fetch_results(captures, fallbacks, ["task_id", "original_url"]).withColumnRenamed("original_url", "url")
    failed = failures.groupBy("task_id", F.coalesce("original_url", query_param("request_url", "url")).alias("url")).agg(F.count("*").alias("failures"))
    return (seeds.join(pages, ["task_id", "url"], "left").join(failed, ["task_id", "url"], "left")
            .filter(~F.coalesce("usable", F.lit(False)))
            .select("task_id", "url", why_missing(F.col("failures")).alias("reason"), (F.coalesce("pages", F.lit(0)) + F.coalesce("failures", F.lit(0))).alias("attempts")))


def recrawl_plan_job(tasks: DataFrame, captures: DataFrame, fallbacks: DataFrame, failures: DataFrame, crawl_on: str,
                     out_dir: str) -> DataFrame:
    """Write the plan, and beside it a new task, due on the day ``crawl_on``, for each task that has URLs to crawl again."""
    plan = recrawl_plan(tasks, captures, fallbacks, failures)
    overwrite_table(plan, f"{out_dir}/plan")
    plan = read_back(tasks.sparkSession, f"{out_dir}/plan", plan.schema)
    urls = plan.groupBy("task_id").agg(F.array_sort(F.collect_set("url")).alias("urls"))
    again = tasks_for(tasks.join(urls, F.col("id") == F.col("task_id")), crawl_on, "-again")
    overwrite_table(again, f"{out_dir}/tasks")
    return plan


def lost_pages(links: DataFrame, captures: DataFrame, fallbacks: DataFrame, failures: DataFrame) -> DataFrame:
    """The pages that ``links`` lead to and that never arrived in usable form, why, and from which task they are.

    ``links``: run_id, kind, original_url, page_number and next_url of each link, with the
    page_id, fetched_at, task_id and scraper_name of the page that holds it.  Of several links
    to a page, the one fetched last counts.
    """
    target = ["run_id", "kind", "original_url", "page_number"]
    latest = F.max_by(F.struct("next_url", "task_id", "scraper_name"), F.struct("fetched_at", "page_id")).alias("link")
    wanted = links.groupBy(*target).agg(latest).select(*target, "link.*")
    results = fetch_results(captures, fallbacks, ["run_id", "kind", "original_url", "page_count"]).withColumnRenamed("page_count", "page_number")
    failed = failures.select("run_id", query_param("request_url", "url").alias("next_url")).distinct().withColumn("failures", F.lit(1))
    return (wanted.join(results, target, "left").filter(~F.coalesce("usable", F.lit(False))).join(failed, ["run_id", "next_url"], "left")
            .select(*target, "next_url", why_missing(F.col("failures")).alias("reason"), "task_id", "scraper_name"))


def lost_pages_job(links: DataFrame, captures: DataFrame, fallbacks: DataFrame, failures: DataFrame, crawl_on: str, out_dir: str) -> DataFrame:
    """Write the lost pages, and beside them a new task for each one that lost some, due on the day ``crawl_on``."""
    lost = lost_pages(links, captures, fallbacks, failures)
    overwrite_table(lost, f"{out_dir}/pages")
    lost = read_back(captures.sparkSession, f"{out_dir}/pages", lost.schema)
    urls = lost.filter("next_url IS NOT NULL").groupBy("task_id").agg(
        F.min("scraper_name").alias("task_name"), F.array_sort(F.collect_set("next_url")).alias("urls"))
    overwrite_table(tasks_for(urls.withColumn("functionality", F.lit(None).cast("string")), crawl_on, "-lost"), f"{out_dir}/tasks")
    return lost.drop("task_id", "scraper_name")


# Reference SQL (DuckDB) over ``tasks`` / ``status_events`` views.  The
# instant and scraper name are the defaults the named queries use.
DUE_TASKS_SQL = """
SELECT id, task_name, start_date, json_extract_string(functionality, '$.cron_time') AS cron_time, task_urls
FROM tasks
WHERE status = 'PENDING' AND task_name = 'amz_listing'
  AND start_date = DATE '2026-03-17'
  AND json_extract_string(functionality, '$.cron_time') IS NOT NULL
  AND json_extract_string(functionality, '$.cron_time') <= '09:00'
"""

EXPLODE_SEEDS_SQL = """
WITH parts AS (
  SELECT id, string_split(array_to_string(task_urls, ','), ',') AS p FROM tasks
  WHERE task_name NOT IN ('amz_browsenodes', 'cvs_browsenodes') AND task_urls IS NOT NULL
), pieces AS (
  SELECT id AS task_id, CAST(generate_subscripts(p, 1) AS INTEGER) AS pos, unnest(p) AS piece FROM parts
)
SELECT task_id, pos, trim(piece, ' ') AS url FROM pieces WHERE trim(piece, ' ') <> ''
"""

ROUTE_QUEUE_SQL = """
SELECT id, task_name,
       CASE WHEN starts_with(task_name, 'amz') THEN 'amazon'
            WHEN starts_with(task_name, 'cvs') THEN 'cvs' ELSE 'default' END AS queue,
       CASE WHEN starts_with(task_name, 'amz') THEN 'amazon.settings' ELSE 'cvs.settings' END AS settings
FROM tasks
"""

PENDING_COUNTS_SQL = """
SELECT task_name, count(*) AS pending,
       count(*) FILTER (WHERE start_date = DATE '2026-03-17'
                        AND json_extract_string(functionality, '$.cron_time') <= '09:00') AS due,
       count(*) FILTER (WHERE json_extract_string(functionality, '$.cron_time') IS NULL) AS no_cron
FROM tasks WHERE status = 'PENDING' GROUP BY task_name
"""

_STATUS_EVENTS_CTE = """
WITH ev AS (SELECT DISTINCT ON (task_id, seq) * FROM status_events)
"""

TASK_STATE_LATEST_SQL = _STATUS_EVENTS_CTE + """
SELECT task_id, arg_max_null(status, seq) AS status, arg_max_null(changed_at, seq) AS changed_at,
       count(DISTINCT seq) AS n_changes, min(changed_at) AS first_at,
       arg_max_null(status, seq) IN ('COMPLETED', 'FAILED') AS finished
FROM ev GROUP BY task_id
"""

ILLEGAL_TRANSITIONS_SQL = _STATUS_EVENTS_CTE + """
, w AS (SELECT task_id, seq, lag(status) OVER (PARTITION BY task_id ORDER BY seq) AS prev_status, status FROM ev)
SELECT task_id, seq, prev_status, status FROM w
WHERE NOT coalesce((prev_status IS NULL AND status = 'PENDING')
   OR (prev_status = 'PENDING' AND status = 'PUBLISHED')
   OR (prev_status = 'PUBLISHED' AND status = 'IN_PROGRESS')
   OR (prev_status = 'IN_PROGRESS' AND status IN ('COMPLETED', 'FAILED'))
   OR (prev_status = 'FAILED' AND status = 'PENDING'), false)
"""

TASK_RETRIES_SQL = _STATUS_EVENTS_CTE + """
SELECT task_id, count(*) FILTER (WHERE status = 'FAILED') AS failures,
       coalesce(max(seq) FILTER (WHERE status = 'PENDING') > min(seq) FILTER (WHERE status = 'FAILED'), false)
         AS retried,
       arg_max_null(status, seq) = 'COMPLETED' AS recovered
FROM ev GROUP BY task_id HAVING count(*) FILTER (WHERE status = 'FAILED') > 0
"""

TASK_SNAPSHOT_JOB_SQL = _STATUS_EVENTS_CTE + """
, latest AS (
  SELECT task_id, arg_max_null(status, seq) AS status,
         arg_max(system_info, seq) FILTER (WHERE system_info IS NOT NULL) AS info
  FROM ev GROUP BY task_id
)
SELECT t.id, t.task_name, coalesce(l.status, t.status) AS status, coalesce(l.info, t.system_info) AS system_info,
       t.celery_task_id, t.start_date
FROM tasks t LEFT JOIN latest l ON l.task_id = t.id
"""

TASK_DISPATCH_JOB_SQL = """
WITH due AS (
  SELECT id, task_name, task_urls FROM tasks
  WHERE status = 'PENDING' AND task_name = 'amz_listing' AND start_date = DATE '2026-03-17'
    AND json_extract_string(functionality, '$.cron_time') <= '09:00'
), parts AS (
  SELECT id, task_name, string_split(array_to_string(task_urls, ','), ',') AS p FROM due
  WHERE task_urls IS NOT NULL
), pieces AS (
  SELECT id AS task_id, task_name, CAST(generate_subscripts(p, 1) AS INTEGER) AS pos, unnest(p) AS piece
  FROM parts
)
SELECT task_id, pos, trim(piece, ' ') AS url,
       CASE WHEN starts_with(task_name, 'amz') THEN 'amazon'
            WHEN starts_with(task_name, 'cvs') THEN 'cvs' ELSE 'default' END AS queue
FROM pieces WHERE trim(piece, ' ') <> ''
"""

RUN_CAPTURE_COVERAGE_SQL = """
WITH parts AS (
  SELECT id, string_split(array_to_string(task_urls, ','), ',') AS p FROM tasks
  WHERE task_name NOT IN ('amz_browsenodes', 'cvs_browsenodes') AND task_urls IS NOT NULL
), seeds AS (
  SELECT id, count(*) AS n FROM (SELECT id, unnest(p) AS piece FROM parts) WHERE trim(piece, ' ') <> ''
  GROUP BY id
), caps AS (
  SELECT task_id, count(*) AS pages, count(*) FILTER (WHERE status = 200 AND length(html) > 0) AS usable
  FROM (SELECT DISTINCT ON (page_id) * FROM captures) GROUP BY task_id
), fails AS (SELECT task_id, count(*) AS n FROM fetch_failures GROUP BY task_id)
SELECT t.id, t.status, coalesce(s.n, 0) AS seeds, coalesce(c.pages, 0) AS pages,
       coalesce(c.usable, 0) AS usable, coalesce(f.n, 0) AS failures
FROM tasks t LEFT JOIN seeds s ON s.id = t.id LEFT JOIN caps c ON c.task_id = t.id
LEFT JOIN fails f ON f.task_id = t.id
"""
