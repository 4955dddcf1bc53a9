"""Captured pages as a stream: product dedup and item extraction per batch.

Pages seen by an earlier micro-batch (same ``page_id``) add nothing, even
after a restart; each batch's outputs go to its own ``batch_id`` partition,
so a replayed batch replaces its output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.urls import product_id
from shoplens.plans import detail, listing, offers, quality, reviews
from shoplens.sources.captures import CAPTURE_SCHEMA, NodeStore, is_usable
from shoplens.sources.tables import read_table, small
from shoplens.streaming.batches import MAX_FILES, new_keys, read_all, run_available, stream_source, write_batch


class ProductDedupStream:
    """First capture of every product id from the detail-page stream.

    For each product, Spark's state store keeps the capture that won: of the first batch
    that had any, the one fetched first.  A batch writes only the products that are new
    with it, and reads nothing that earlier ones wrote.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.products = f"{self.root}/products"
        self.checkpoint = f"{self.root}/_checkpoint"

    def start(self, spark: SparkSession, capture_dir: str, max_files: int = MAX_FILES):
        pages = (spark.readStream.schema(CAPTURE_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(stream_source(capture_dir))
                 .filter((F.col("kind") == "detail") & is_usable())
                 # In a stream, the current time is that at which the batch began, also when the batch is run again.
                 .select(product_id("original_url").alias("product_id"), "page_id", "fetched_at", F.current_timestamp().alias("batch"))
                 .filter("product_id IS NOT NULL"))
        first = (pages.groupBy("product_id").agg(F.min(F.struct("batch", "fetched_at", "page_id")).alias("first"), F.max("batch").alias("last_batch"))
                 .filter("first.batch = last_batch").select("product_id", "first.page_id", "first.fetched_at"))
        return run_available(first.writeStream.outputMode("update").foreachBatch(lambda df, n: write_batch(df, self.products, n)), self.checkpoint)

    def result(self, spark: SparkSession) -> DataFrame:
        return read_all(spark, self.products, "product_id string, page_id long, fetched_at timestamp").select(
            "product_id", "page_id", "fetched_at")


class CaptureItemStream:
    """Listing, detail, offer and review items and error rows per micro-batch."""

    TABLES = ("listing", "detail", "offers", "reviews", "errors")

    def __init__(self, root: str, reasons: DataFrame):
        self.root = root.rstrip("/")
        self.reasons = reasons
        self.pages = f"{self.root}/seen_pages"
        self.checkpoint = f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Each batch's node and scope tables replace the previous batch's.
        with NodeStore.batch_scope(f"{self.root}/_batch_tables"):
            self._process(batch, batch_id)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ids = batch.select("page_id").distinct()
        # The ids are kept, not the pages: these are large, and are read again more cheaply than held.
        fresh_ids = new_keys(ids, spark, self.pages, batch_id, ["page_id"]).filter("page_id IS NOT NULL").persist()
        caps = batch.join(small(fresh_ids), "page_id", "left_semi")
        write_batch(fresh_ids, self.pages, batch_id)
        items = listing.listing_items(caps).drop("content")
        write_batch(items, self.table("listing"), batch_id)
        write_batch(detail.product_details(caps), self.table("detail"), batch_id)
        write_batch(offers.seller_offers(caps).select(
            "page_id", "product_id", "ships_from", "sold_by", "returns", "customer_service", "n_texts",
            "task_id", "run_id", "scraper_name"), self.table("offers"), batch_id)
        write_batch(reviews.review_rows(caps), self.table("reviews"), batch_id)
        errors = capture_error_rows(caps, self.reasons)
        write_batch(errors, self.table("errors"), batch_id)
        fresh_ids.unpersist()

    def start(self, spark: SparkSession, capture_dir: str, max_files: int | None = MAX_FILES):
        reader = spark.readStream.schema(CAPTURE_SCHEMA)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return run_available(reader.parquet(stream_source(capture_dir)).writeStream.foreachBatch(self.process),
                             self.checkpoint)

    def counts(self, spark: SparkSession) -> DataFrame:
        parts = []
        for kind in self.TABLES[:4]:
            n = read_table(spark, self.table(kind), "page_id long, batch_id long").groupBy().count()
            parts.append(n.select(F.lit(kind).alias("kind"), F.col("count").alias("n_items")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def capture_error_rows(captures: DataFrame, reasons: DataFrame) -> DataFrame:
    """Capture-derived error rows (everything but network failures), v2 shape."""
    parts = [
        quality.response_errors(captures, reasons),
        quality.missing_attribute_errors(captures, reasons),
        quality.invalid_response_errors(captures, reasons),
        quality.offer_short_panel_errors(captures, reasons),
        quality.review_errors_v2(captures),
    ]
    out = None
    for p in parts:
        p = p.select(*quality.V2_COLUMNS)
        out = p if out is None else out.unionByName(p)
    return out
