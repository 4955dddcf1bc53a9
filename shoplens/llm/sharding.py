"""Shuffle a whole table and deal it to shards of equal length.

Two passes.  The first scatters the rows by a seeded hash into buckets that fit
into a task's memory.  The second puts each bucket into an order drawn by
Fisher-Yates, which is what Spark's ``shuffle`` function does.  The buckets one
after the other are then a random order of the whole table, which is cut into
shards whose row counts differ by one at most.

The drawn orders are written down before they are used, so a task that runs
again after a lost executor puts its rows where the first attempt did.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import free_name
from shoplens.sources.tables import saved

N_SHARDS = 16
BUCKET_ROWS = 8_192     # at 4 kB a document a bucket takes 32 MB
BUCKETS_PER_TASK = 64   # whose orders one task draws
SEED = 29


def shuffle_to_shards(df: DataFrame, n_shards: int = N_SHARDS, bucket_rows: int = BUCKET_ROWS,
                      seed: int = SEED) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, gapless).

    A row is known by all its columns (maps aside), so ids may repeat or be null;
    equal rows get places of their own.  The rows of each output partition come
    in their final order.  Columns named shard or slot are replaced.  An empty
    table gives an empty result.
    """
    df = df.drop("shard", "slot")
    rows = df.count()
    n_buckets = max(1, math.ceil(rows / bucket_rows))
    bucket, mark, order, place = (free_name(df, x) for x in ("bucket", "mark", "order", "place"))
    known = [F.col(f"`{f.name}`") for f in df.schema if f.dataType.typeName() not in ("map", "variant")]
    scattered = (df.withColumn(mark, F.xxhash64(F.lit(seed), *known))
                   .withColumn(bucket, F.pmod(F.col(mark), F.lit(n_buckets)).cast("int")))

    counts = scattered.groupBy(F.col(bucket).alias("of")).agg(F.count("*").cast("int").alias("n"))
    before = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    orders = saved(starts.repartition(math.ceil(n_buckets / BUCKETS_PER_TASK), "of").sortWithinPartitions("of")
                   .select("of", "start", F.shuffle(F.sequence(F.lit(0), F.col("n") - 1), seed).alias("drawn")),
                   "shard-orders")

    nth = F.row_number().over(Window.partitionBy(bucket).orderBy(mark))
    # As many tasks as buckets, so that their memory doesn't follow the size of the table.
    placed = (scattered.repartition(n_buckets, bucket).withColumn(order, nth).join(orders, F.col(bucket) == orders["of"])
              .withColumn(place, orders["start"] + F.get(orders["drawn"], F.col(order) - 1)))
    shard = F.expr(f"`{place}` * {n_shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {rows}L + {n_shards - 1}) div {n_shards}")
    return (placed.sortWithinPartitions(place).select(*(df[c] for c in df.columns), place, shard.cast("int").alias("shard"))
                  .withColumn("slot", F.col(place) - first).drop(place))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    shards = saved(shuffle_to_shards(docs), "shards")
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
