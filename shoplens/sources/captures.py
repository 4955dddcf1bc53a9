"""Captured pages: declared schemas, usable-page selection and the node store.

A capture row is one fetched page (status, URLs, carried request metadata
and the raw body).  Pages are deduplicated by ``page_id`` (repeated rows are
copies), filtered to usable ones (status 200, non-empty body) *before* the
HTML is parsed, and parsed once for each page kind, into a table of the parts
that the extraction plans read.
"""

from __future__ import annotations

import threading
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.parts import with_parts
from shoplens.operators.select import Field, Part
from shoplens.operators.shred import node_rows, shred_pages
from shoplens.session import few_rows_at_once, scratch_path
from shoplens.sources.tables import small

CAPTURE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("scraper_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("original_url", T.StringType()),
    T.StructField("proxy_url", T.StringType()),
    T.StructField("response_url", T.StringType()),
    T.StructField("page_count", T.IntegerType()),
    T.StructField("is_variant", T.BooleanType()),
    T.StructField("main_product_id", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

META_COLUMNS = [f.name for f in CAPTURE_SCHEMA.fields if f.name != "html"]

SIGNIN_MARK = "/ap/signin"
PARSE_TASKS_PER_CORE = 4
# Readers take a row group's pages at once, thousands of them if it holds as many, each with hundreds of nodes.
TREE_FILES = {"parquet.block.row.count.limit": "128"}
PART_FILES = {"parquet.block.size": str(16 << 20)}


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Capture table (parquet) read with the declared schema."""
    return spark.read.schema(CAPTURE_SCHEMA).parquet(path)


def read_capture_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Capture files as a stream, with the declared schema."""
    reader = spark.readStream.schema(CAPTURE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def is_usable() -> F.Column:
    """Status 200 with a non-empty body."""
    return (F.col("status") == 200) & F.col("html").isNotNull() & (F.col("html") != "")


def not_signin() -> F.Column:
    return ~F.coalesce(F.col("response_url").contains(SIGNIN_MARK), F.lit(False))


def usable_pages(captures: DataFrame, kind: str | None = None, with_html: bool = False) -> DataFrame:
    """Usable captures, one row per page_id.

    The status/body test runs before the deduplicating shuffle, and the body
    is dropped before it unless ``with_html`` is asked for, so only the small
    metadata columns cross the exchange.
    """
    df = captures
    if kind is not None:
        df = df.filter(F.col("kind") == kind)
    df = df.filter(is_usable())
    cols = META_COLUMNS + (["html"] if with_html else [])
    return df.select(*cols).dropDuplicates(["page_id"])


def distinct_captures(captures: DataFrame, kind: str | None = None) -> DataFrame:
    """All captures (usable or not) without the body, one row per page_id."""
    df = captures if kind is None else captures.filter(F.col("kind") == kind)
    return (df.withColumn("has_body", F.col("html").isNotNull() & (F.col("html") != ""))
              .select(*META_COLUMNS, "has_body")
              .dropDuplicates(["page_id"]))


class NodeStore:
    """Derived capture tables, materialised once per capture input.

    Each is written under the session's work folder when a plan first asks for it,
    and reused by every plan over the same input:

    * ``meta``: one row per page_id with the capture's metadata, whether it
      has a body and whether it is usable -- so plans never scan the HTML
      column again just to filter or join on page metadata, and those that need
      no more than this parse nothing;
    * ``parts``: the usable pages of one kind with their metadata and the fields
      that the plans declare for them, a row for each page;
    * ``trees``: the usable pages of one kind or of all with their nodes, a row for each page.

    Only pages of the kinds that a plan reads are parsed.

    Writing them cuts the lineage: a lost executor re-reads parquet instead
    of re-parsing HTML.
    """

    _lock = threading.Lock()
    _derived: dict[tuple, tuple[str, T.StructType]] = {}
    _inputs: dict[tuple, DataFrame] = {}
    _scope = threading.local()

    @classmethod
    @contextmanager
    def batch_scope(cls, folder: str):
        """Write this thread's derived tables to fixed paths under ``folder``.

        A stream's micro-batches each shred new pages; inside the scope their
        tables overwrite the previous batch's at the same paths instead of
        piling up new folders, and what was remembered for the batch is
        forgotten when the scope ends.
        """
        cls._scope.folder = folder.rstrip("/")
        cls._scope.owner = None
        made: list[tuple] = []
        cls._scope.made = made
        try:
            yield
        finally:
            cls._scope.folder = None
            with cls._lock:
                for key in made:
                    cls._derived.pop(key, None)
                    cls._inputs.pop(key, None)

    @classmethod
    def _path(cls, spark: SparkSession, name: str, key) -> str:
        # Fixed paths belong to the first input with an identity seen in the
        # scope; any other input gets fresh folders, so no table is replaced
        # while still in use.
        folder = getattr(cls._scope, "folder", None)
        if folder and key is not None:
            if cls._scope.owner is None:
                cls._scope.owner = key
            if cls._scope.owner == key:
                return f"{folder}/{name}"
        return scratch_path(spark, name)

    @classmethod
    def _remember(cls, key) -> None:
        if getattr(cls._scope, "folder", None):
            cls._scope.made.append(key)

    @classmethod
    def _key(cls, captures: DataFrame) -> tuple | None:
        plan = (captures.sparkSession.sparkContext.applicationId, captures.semanticHash())
        if getattr(cls._scope, "folder", None):
            return plan     # a micro-batch stays the same while its scope lasts
        # The files' sizes and times belong to it, for a table may be replaced at the same path.  They are
        # summed up by a job that reads no column, once for each DataFrame.
        if not hasattr(captures, "_files_now"):
            try:
                files = captures.select(F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file"))
            except AnalysisException:
                return None     # not read from files
            captures._files_now = tuple(files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first())
        return (*plan, *captures._files_now)

    @classmethod
    def trees(cls, captures: DataFrame, kind: str | None = None) -> DataFrame:
        """page_id, page_kind and nodes of the usable pages, of one kind or of all."""
        every = cls._known(captures, "nodes")
        if kind is None:
            return every if every is not None else cls.derived(captures, "nodes", lambda c: shred_pages(cls._to_parse(c)), TREE_FILES, ("page_kind",))
        if every is not None:
            return every.filter(F.col("page_kind") == kind)
        return cls.derived(captures, f"nodes-{kind}", lambda c: shred_pages(cls._to_parse(c, kind)), TREE_FILES)

    @classmethod
    def parts(cls, captures: DataFrame, kind: str, fields: tuple[Field | Part, ...]) -> DataFrame:
        """Metadata and ``fields`` of the usable pages of one kind; each kind has one set of fields."""
        return cls.derived(captures, f"parts-{kind}", lambda c: with_parts(cls._to_parse(c, kind).filter("page_id IS NOT NULL"), fields), PART_FILES)

    @classmethod
    def _to_parse(cls, captures: DataFrame, kind: str | None = None) -> DataFrame:
        """``parse_input``, which looks for repeated pages once per input and kind."""
        key = cls._key(captures)
        if key is None:
            return parse_input(captures, kind)
        key = (key, f"input-{kind}")
        if key not in cls._inputs:
            cls._inputs[key] = parse_input(captures, kind)
            cls._remember(key)
        return cls._inputs[key]

    @classmethod
    def meta(cls, captures: DataFrame) -> DataFrame:
        return cls.derived(captures, "pages", lambda c: distinct_captures(c).withColumn("usable", (F.col("status") == 200) & F.col("has_body")))

    @classmethod
    def _known(cls, captures: DataFrame, name: str) -> DataFrame | None:
        """The table ``name`` of ``captures``, if it was written before."""
        with cls._lock:
            hit = cls._derived.get((cls._key(captures), name))
        return hit and captures.sparkSession.read.schema(hit[1]).parquet(hit[0])

    @classmethod
    def derived(cls, captures: DataFrame, name: str, build, options: dict[str, str] | None = None, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """A table built from ``captures`` by ``build``, written once per input.

        Tables that several plans start from (page metadata, parts and trees) are written under the work folder the first time they are
        asked for and read back afterwards.  Inputs without a stable identity are
        read anew each time.
        """
        key = cls._key(captures)
        hit = None
        if key is not None:
            with cls._lock:
                hit = cls._derived.get((key, name))
        if hit is None:
            df = build(captures)
            path = cls._path(captures.sparkSession, name, key)
            with few_rows_at_once(captures.sparkSession):
                df.write.mode("overwrite").option("compression", "zstd").options(**(options or {})).partitionBy(*partition_by).parquet(path)
            hit = (path, df.schema)
            if key is not None:
                with cls._lock:
                    cls._derived[(key, name)] = hit
                cls._remember((key, name))
        return captures.sparkSession.read.schema(hit[1]).parquet(hit[0])


def parse_input(captures: DataFrame, kind: str | None = None) -> DataFrame:
    """Metadata and html of the usable pages (of one kind, if given), each once.

    Repeated rows are few, so only their bodies are shuffled to keep one of them; all
    others are parsed where they are read.  An input with most of its pages in few splits
    is dealt out first: parsing takes far longer than that.
    """
    spark = captures.sparkSession
    usable = captures.filter(is_usable())
    if kind is not None:
        captures, usable = (df.filter(F.col("kind") == kind) for df in (captures, usable))
    usable = usable.select(*META_COLUMNS, "html")
    repeated = small(captures.groupBy("page_id").count().filter("count > 1").select("page_id"))
    once = usable.join(repeated, "page_id", "left_anti")
    cores = spark.sparkContext.defaultParallelism
    # A split without the start of a row group is empty, so their number alone says little.
    most, total = captures.select(F.spark_partition_id().alias("split")).groupBy("split").count().agg(F.max("count"), F.sum("count")).first()
    if total and most * 2 * cores > total:
        once = once.repartition(PARSE_TASKS_PER_CORE * cores, "page_id")
    return once.unionByName(usable.join(repeated, "page_id", "left_semi").dropDuplicates(["page_id"]))


def page_nodes(captures: DataFrame, kind: str | None = None) -> DataFrame:
    """Node table of the usable pages of ``captures`` (optionally one kind)."""
    return node_rows(NodeStore.trees(captures, kind))


def page_meta(captures: DataFrame, kind: str | None = None, usable: bool = True) -> DataFrame:
    """Capture metadata, one row per page_id, from the materialised table.

    Same rows as ``usable_pages`` (or ``distinct_captures`` with
    ``usable=False``) without scanning the HTML column again.
    """
    meta = NodeStore.meta(captures)
    if kind is not None:
        meta = meta.filter(F.col("kind") == kind)
    if usable:
        return meta.filter(F.col("usable")).select(*META_COLUMNS)
    return meta.select(*META_COLUMNS, "has_body")
