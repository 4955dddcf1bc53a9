"""Skew-safe as-of lookup: the first right row at or after each left row.

For every left row, find the right row with the same keys and the smallest
``(time, tiebreak)`` such that ``right.time >= left.time``.  A plain join on
the keys would pair every left row with every right row of a key, which
explodes on a hot key (one recurring crawl re-fetches the same URLs every
day).  Instead:

1. left and right rows are unioned and sorted per ``(keys, time bucket)``; a
   running ``last(ignorenulls)`` over the reversed order hands each left row
   its nearest following right row (an O(n) growing frame, no pairs);
2. left rows with nothing after them in their own bucket look up the first
   later non-empty bucket in a per-(keys, bucket) summary of the right side,
   which is small (one row per key and bucket).

Both steps are exact; no window partition holds more than one key's bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_at_or_after(left: DataFrame, right: DataFrame, left_id: str, keys: list[str],
                     time_col: str, tiebreak: str, payload: list[str], bucket: str = "day",
                     out: str = "match") -> DataFrame:
    """Left rows with a struct column ``out`` holding the matched right row.

    ``left`` and ``right`` both carry ``keys`` and ``time_col``; ``left_id``
    is a unique column of ``left``; ``right`` also carries ``tiebreak`` and
    the ``payload`` columns.  Left rows with a
    NULL key or time never match; ``out`` is NULL when no right row follows.
    """
    lcols = [c for c in left.columns]
    not_null = None
    for k in keys + [time_col]:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    r = right.filter(not_null)
    # Payload plus tiebreak and time, each once.
    seen: list[str] = []
    for c in payload + [tiebreak, time_col]:
        if c not in seen:
            seen.append(c)
    pstruct = F.struct(*[F.col(c) for c in seen]).alias("_p")
    r_rows = r.select(*keys, F.col(time_col).alias("_t"), F.lit(1).alias("_side"),
                      F.col(tiebreak).alias("_tb"), pstruct)
    ptype = r_rows.schema["_p"].dataType

    lk = left.filter(not_null).withColumn("_lid", F.col(left_id))
    l_rows = lk.select(*keys, F.col(time_col).alias("_t"), F.lit(0).alias("_side"),
                       F.lit(None).cast(r_rows.schema["_tb"].dataType).alias("_tb"),
                       F.lit(None).cast(ptype).alias("_p"), F.col("_lid"))
    r_rows = r_rows.withColumn("_lid", F.lit(None).cast(lk.schema["_lid"].dataType))

    def bucketed(df):
        return df.withColumn("_b", F.date_trunc(bucket, "_t"))

    u = bucketed(l_rows).unionByName(bucketed(r_rows))
    w = (Window.partitionBy(*keys, "_b")
         .orderBy(F.col("_t").desc(), F.col("_side").desc(), F.col("_tb").desc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = (u.withColumn("_m", F.last("_p", ignorenulls=True).over(w))
             .filter(F.col("_side") == 0)
             .select("_lid", *keys, "_b", "_m"))

    # Later buckets, for left rows unmatched inside their own bucket.
    summary = (bucketed(r_rows).groupBy(*keys, "_b")
               .agg(F.min_by("_p", F.struct("_t", "_tb")).alias("_p"))
               .withColumn("_side", F.lit(1)))
    pending = (near.filter(F.col("_m").isNull()).select(*keys, "_b").distinct()
               .withColumn("_p", F.lit(None).cast(ptype)).withColumn("_side", F.lit(0)))
    w2 = (Window.partitionBy(*keys).orderBy(F.col("_b").desc(), F.col("_side").asc())
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = (summary.unionByName(pending)
             .withColumn("_later", F.last("_p", ignorenulls=True).over(w2))
             .filter(F.col("_side") == 0)
             .select(*keys, "_b", "_later"))
    resolved = (near.join(later, keys + ["_b"], "left")
                .select("_lid", F.coalesce("_m", "_later").alias(out)))
    return (left.join(resolved, left[left_id] == resolved["_lid"], "left")
            .select(*[left[c] for c in lcols], resolved[out]))
