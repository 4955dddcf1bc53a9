"""Find hard negatives: vectors of other labels that come close to an anchor, but not as close as its positives.

All vectors are kept in buckets of one label and of about equal lengths, the longest
first.  A search keeps the best rows of each anchor that it has seen so far.  The
last of these sets a score that a further row has to reach.  That prunes in two ways.
If even a parallel vector of a bucket's greatest length stays below it, the anchor
skips the bucket.  Else the score fixes the angle to the anchor that a row may have at
most, and so a range of values for each coordinate.  The bucket's coordinates are
sorted, so the ranges of the anchor's largest coordinates are looked up and their rows
intersected.  Only what is left is scored.  Where the ranges hold most of a bucket, as
they do for low scores, all of its rows are scored in one matrix product.

Components are scaled and rounded down to whole numbers, so scores are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_package_on_workers, scratch_path
from shoplens.sources.tables import saved

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
PERCENT = (50, 95)          # of its positive's score that a negative has, at least and at most
BUCKET = 2_048              # vectors
ANCHORS_AT_ONCE = 16_384    # sent to all tasks together: 8 MB at 64 components
ROWS_AT_ONCE = 256          # anchors whose scores with a bucket are held at once
FOCUS = 4                   # coordinates of an anchor whose ranges are looked up
SELECTIVE = 0.1             # share of a bucket up to which the rows in range are taken one by one
MAX_SQUARE = 2.0 ** 55      # so that scores, and percentages of them, are long numbers
NONE = -(1 << 62)           # below every score


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label, vector (whole numbers) and length, once for each id, from (vec_id, label, vector).

    Left out are rows without an id or a label, those without a vector or with a
    component that is null or not finite, and vectors with a squared length of
    ``MAX_SQUARE`` or more.  If an id has several rows, the one of the lowest label and vector counts.
    """
    x = F.col("vector").cast("array<double>")
    squares = F.aggregate(x, F.lit(0.0), lambda sum_, v: sum_ + (scale * F.abs(v) + 1) * (scale * F.abs(v) + 1))
    fits = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & (squares < MAX_SQUARE)
    whole = F.transform("vector", lambda v: F.floor(scale * v.cast("double")).cast("int"))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull()).filter(fits)
            .groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"), F.sqrt(squares).alias("length"))).alias("row"))
            .select("vec_id", "row.*"))


def length_buckets(vectors: DataFrame) -> DataFrame:
    """label, ids, numbers and width: up to ``BUCKET`` vectors in a row, with their numbers one after the other.

    A vector with fewer components than others of its bucket is filled up with zeros.
    """
    rows = vectors.count()
    label = vectors.schema["label"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def bucket() -> pa.RecordBatch:
            held.sort()
            width = max(len(vector) for _, _, vector in held)
            numbers = np.zeros((len(held), width), np.int32)
            for row, (_, _, vector) in zip(numbers, held):
                row[:len(vector)] = vector
            return pa.RecordBatch.from_pylist([{"label": held[0][1], "ids": [i for i, _, _ in held], "numbers": numbers.ravel(), "width": width}],
                                              pa.schema([("label", label_kind), ("ids", pa.list_(pa.int64())), ("numbers", pa.list_(pa.int32())), ("width", pa.int32())]))

        for batch in batches:
            label_kind = batch.schema.field("label").type
            for row in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "vector"))):
                if held and (len(held) == BUCKET or held[0][1] != row[1]):
                    yield bucket()
                    held.clear()
                held.append(row)
        if held:
            yield bucket()

    order = [F.col("label"), F.desc("length"), F.xxhash64("vec_id")]
    return (vectors.repartitionByRange(max(1, math.ceil(rows / BUCKET)), *order).sortWithinPartitions(*order)
            .select("vec_id", "label", "vector").mapInArrow(packed, f"label {label}, ids array<long>, numbers array<int>, width int"))


@dataclass
class Anchors:
    """Some anchors and the scores that are wanted for each: ``low`` to ``high``, in one or more bands."""
    ids: np.ndarray
    labels: np.ndarray
    numbers: np.ndarray     # a row for each anchor
    low: np.ndarray         # a column for each band; low > high in those that aren't used
    high: np.ndarray

    def __post_init__(self):
        self.lengths = np.sqrt((self.numbers.astype(float) ** 2).sum(1))
        self.focus = np.argsort(-np.abs(self.numbers), axis=1, kind="stable")[:, :FOCUS]


class Best:
    """The best rows found so far for each band of each anchor."""

    def __init__(self, anchors: Anchors, k: int):
        self.anchors, self.k = anchors, k
        self.scores = np.full((*anchors.low.shape, k), NONE, np.int64)
        self.ids = np.zeros_like(self.scores)

    def needed(self) -> np.ndarray:
        """For each anchor, the lowest score with which a row may still be wanted."""
        unused = self.anchors.low > self.anchors.high
        return np.where(unused, -NONE, np.maximum(self.anchors.low, self.scores[:, :, -1])).min(1)

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the ``scores`` of the anchors ``rows`` with the vectors ``ids``, which must ascend."""
        scores = np.where(ids == self.anchors.ids[rows][:, None], NONE, scores)
        for band in range(self.scores.shape[1]):
            low = np.maximum(self.anchors.low[rows, band], self.scores[rows, band, -1])[:, None]
            fits = (scores >= low) & (scores <= self.anchors.high[rows, band][:, None]) & (scores > NONE)
            some = np.flatnonzero(fits.any(1))
            if not len(some):
                continue
            left = np.where(fits[some], scores[some], NONE)
            found = [self.scores[rows[some], band]]
            found_ids = [self.ids[rows[some], band]]
            for _ in range(min(self.k, left.shape[1])):
                at = left.argmax(1)     # of equal scores the first, which has the lowest id
                found.append(np.take_along_axis(left, at[:, None], 1).astype(np.int64))
                found_ids.append(ids[at][:, None])
                np.put_along_axis(left, at[:, None], NONE, 1)
            found, found_ids = np.concatenate(found, 1), np.concatenate(found_ids, 1)
            order = np.lexsort((found_ids, -found), axis=1)[:, :self.k]
            self.scores[rows[some], band] = np.take_along_axis(found, order, 1)
            self.ids[rows[some], band] = np.take_along_axis(found_ids, order, 1)


def candidates(anchors: Anchors, rows: np.ndarray, cosine: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which of the anchors ``rows`` have few vectors of the bucket in range, and these vectors.

    ``unit`` holds the bucket's vectors at length 1, and ``cosine`` how close each anchor needs them.
    """
    focus = anchors.focus[rows]
    own = np.take_along_axis(anchors.numbers[rows], focus, 1) / anchors.lengths[rows][:, None]
    spread = np.sqrt(np.maximum(0, (1 - own ** 2) * (1 - cosine[:, None] ** 2)))
    least = np.where(own <= -cosine[:, None], -1, own * cosine[:, None] - spread) - 1e-9
    most = np.where(own >= cosine[:, None], 1, own * cosine[:, None] + spread) + 1e-9
    first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
    order = {}
    for coordinate in np.unique(focus):
        order[coordinate] = np.argsort(unit[:, coordinate])
        ranked, mine = unit[order[coordinate], coordinate], focus == coordinate
        first[mine], last[mine] = np.searchsorted(ranked, least[mine]), np.searchsorted(ranked, most[mine], "right")
    shortest = (last - first).argmin(1)
    few = np.flatnonzero((last - first).min(1) <= SELECTIVE * len(unit))
    found = []
    for i in few:
        k = shortest[i]
        near = order[focus[i, k]][first[i, k]:last[i, k]]
        inside = (unit[near][:, focus[i]] >= least[i]) & (unit[near][:, focus[i]] <= most[i])
        found.append(np.sort(near[inside.all(1)]))
    return few, found


def visit(best: Best, ids: np.ndarray, numbers: np.ndarray, rows: np.ndarray) -> None:
    """Search one bucket for the anchors ``rows``."""
    anchors = best.anchors
    width = min(numbers.shape[1], anchors.numbers.shape[1])     # what only one side has counts as zero on the other
    lengths = np.sqrt((numbers.astype(float) ** 2).sum(1))
    exact = lengths.max() * anchors.lengths.max() < 2 ** 53     # or else doubles would round
    kind = np.float64 if exact else np.int64
    numbers = numbers[:, :width].astype(kind)
    needed = best.needed()[rows]
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(needed > 0, needed / (anchors.lengths[rows] * lengths.max()), 0)
    rows, cosine = rows[cosine <= 1 + 1e-9], np.minimum(cosine[cosine <= 1 + 1e-9], 1)
    narrow = np.flatnonzero(cosine > 0)
    if len(narrow) and width == anchors.numbers.shape[1]:
        few, found = candidates(anchors, rows[narrow], cosine[narrow], numbers / np.maximum(lengths, 1)[:, None])
        for row, near in zip(rows[narrow][few], found):
            if len(near):
                best.add(np.array([row]), ids[near], (numbers[near] @ anchors.numbers[row].astype(kind))[None])
        rows = np.delete(rows, narrow[few])
    for begin in range(0, len(rows), ROWS_AT_ONCE):
        some = rows[begin:begin + ROWS_AT_ONCE]
        best.add(some, ids, anchors.numbers[some, :width].astype(kind) @ numbers.T)


def best_scores(buckets: DataFrame, anchors: Anchors, k: int, same_label: bool) -> DataFrame:
    """anchor_id, band, vec_id, score: the ``k`` highest scores in each band, among rows of the same label or of others.

    Of equal scores, those of lower ids come first.
    """
    sent = buckets.sparkSession.sparkContext.broadcast(anchors)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(sent.value, k)
        for batch in batches:
            for label, ids, numbers, width in zip(*(batch.column(c) for c in ("label", "ids", "numbers", "width"))):
                rows = np.flatnonzero((sent.value.labels == label.as_py()) == same_label)
                if len(rows):
                    visit(best, ids.values.to_numpy(), numbers.values.to_numpy().reshape(len(ids), width.as_py()), rows)
        anchor, band, place = np.nonzero(best.scores > NONE)
        yield pa.record_batch([pa.array(sent.value.ids[anchor]), pa.array(band.astype(np.int32)), pa.array(best.ids[anchor, band, place]),
                               pa.array(best.scores[anchor, band, place])], ["anchor_id", "band", "vec_id", "score"])

    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return (buckets.mapInArrow(found, "anchor_id long, band int, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: tuple[int, int] = PERCENT, scale: int = SCALE) -> DataFrame:
    """Hard negatives for each positive of each row of ``vectors`` (vec_id, label, vector) that ``is_anchor`` holds for.

    The score of two rows is the inner product of their vectors, each component times
    ``scale`` and rounded down.  The positives of an anchor are the ``positives`` other
    rows of its label with the highest scores, its negatives for each of them the
    ``negatives`` rows of other labels that score highest from ``percent[0]`` to
    ``percent[1]`` percent of what the positive does.  Lower ids come first among equal
    scores.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  ``usable_vectors`` tells which rows count.
    Anchors are searched for in blocks of about ``ANCHORS_AT_ONCE``.
    """
    spark = vectors.sparkSession
    ensure_package_on_workers(spark)
    usable = saved(usable_vectors(vectors, scale), "vectors")
    buckets = saved(length_buckets(usable), "vector-buckets")
    chosen = saved(usable.filter(is_anchor).select("vec_id", "label", "vector"), "anchors")
    n_blocks = max(1, math.ceil(chosen.count() / ANCHORS_AT_ONCE))
    folder = scratch_path(spark, "hard-negatives")
    for block in range(n_blocks):
        rows = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block).toArrow()
        ids, vectors_of = rows.column("vec_id").to_numpy(), rows.column("vector").to_pylist()
        numbers = np.zeros((len(ids), max(map(len, vectors_of), default=0)), np.int64)
        for row, vector in zip(numbers, vectors_of):
            row[:len(vector)] = vector
        labels = np.array(rows.column("label").to_pylist())
        any_score = np.full((len(ids), 1), NONE + 1), np.full((len(ids), 1), -NONE)
        found = saved(best_scores(buckets, Anchors(ids, labels, numbers, *any_score), positives, True), "positives")
        near = found.toArrow()
        low, high = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
        order = np.argsort(ids)
        at = order[np.searchsorted(ids, near.column("anchor_id").to_numpy(), sorter=order)], near.column("rank").to_numpy() - 1
        scores = near.column("score").to_numpy()
        low[at], high[at] = -(-scores * percent[0] // 100), scores * percent[1] // 100
        far = best_scores(buckets, Anchors(ids, labels, numbers, low, high), negatives, False)
        positive = found.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        pairs = far.join(positive, ["anchor_id", "band"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        pairs.write.mode("append").parquet(folder)
    return spark.read.schema(pairs.schema).parquet(folder)
