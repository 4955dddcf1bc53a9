"""Skew-safe running counts over ordered events.

``count_before`` gives every row the number of flagged rows with the same
keys and a lower order value.  A window over the whole key would put a hot
key (a URL crawled all month) into one task; instead the order value is cut
into fixed-width buckets, the running count is taken inside each
(keys, bucket) partition, and an offset (flagged rows of all earlier buckets
of the key) comes from a per-bucket summary, which holds one small row per
non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20


def count_before(df: DataFrame, keys: list[str], order: str, flag: Column, out: str,
                 width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``: flagged rows with the same keys and a smaller ``order``.

    ``order`` must be unique within a key (ties would count each other).
    """
    marked = df.withColumn("_flag", flag.cast("int")).withColumn(
        "_bucket", F.floor(F.col(order) / F.lit(width)))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    marked = marked.withColumn("_within", F.coalesce(F.sum("_flag").over(inside), F.lit(0)))
    per_bucket = marked.groupBy(*keys, "_bucket").agg(F.sum("_flag").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    joined = marked.join(offsets, keys + ["_bucket"], "left")
    return joined.withColumn(out, (F.col("_within") + F.coalesce(F.col("_offset"), F.lit(0))).cast("long")) \
                 .drop("_flag", "_bucket", "_within", "_offset")
