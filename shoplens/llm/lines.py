"""Drop lines that other documents, or the same one, have in nearly the same words.

Each distinct line gets a MinHash signature of its character shingles.  Lines that
agree in a band of the signature are candidates; their exact Jaccard similarity
decides.  What is linked forms groups, and of each group the first line in the
corpus stays.

All lines of a band are compared with each other.  In a band of up to ``CROWDED`` lines
that is done pair by pair.  The lines of larger ones, such as those made from a common
template, are dealt to blocks, and a task compares the shingle sets of two blocks at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.ngram_join import compared, dealt_to_tasks
from shoplens.llm.tables import free_name, small
from shoplens.llm.words import mixed, row_slices
from shoplens.operators.components import components
from shoplens.session import ensure_package_on_workers
from shoplens.sources.tables import saved

SHINGLE = 8         # characters
BANDS, ROWS = 8, 4  # lines of similarity 0.8 share a band with a probability of 98.5 %
SIMILARITY = 0.8
CROWDED = 16        # lines of a band, above which they are compared in blocks
PAIR_BYTES = 1 << 19    # of lines that are compared with others at once
PRIME = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(8).integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``SHINGLE`` characters of each line, and where each line's begin.

    A shorter line has one, for all of it.
    """
    joined = ("\0" * SHINGLE).join(lines) + "\0" * SHINGLE
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    begins = np.cumsum(lengths + SHINGLE) - lengths - SHINGLE
    hashes, span = mixed(codes + np.uint64(1)), 1
    while span < SHINGLE:
        hashes[:-span] = hashes[:-span] * PRIME + hashes[span:] * np.uint64(span * 2 + 1)
        span *= 2
    counts = np.maximum(lengths - SHINGLE + 1, 1)
    firsts = np.cumsum(counts) - counts
    return mixed(hashes[np.arange(counts.sum()) + np.repeat(begins - firsts, counts)]), firsts


def band_hashes(lines: list[str]) -> np.ndarray:
    """``BANDS`` hashes for each line; similar lines have at least one of them in common, nearly always."""
    hashes, firsts = shingle_hashes(lines)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    low ^= low >> np.uint32(15)
    bands = np.zeros((len(lines), BANDS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        # The product's upper half orders the shingles anew for each factor.
        lowest = np.minimum.reduceat(low * factor, firsts)
        bands[:, k // ROWS] = mixed(bands[:, k // ROWS] * PRIME + lowest.astype(np.uint64) + np.uint64(k + 1))
    return bands


def similarity(a: str, b: str) -> float:
    """Jaccard similarity of the lines' shingle sets."""
    shingles = lambda line: {line[i:i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}
    x, y = shingles(a), shingles(b)
    return len(x & y) / len(x | y)


def similar_pairs(a: list[str], b: list[str], min_similarity: float) -> np.ndarray:
    """For each line of ``a`` and the one of ``b`` beside it, whether they are similar, by the hashes of their shingles."""
    places = {line: i for i, line in enumerate(dict.fromkeys(a + b))}
    hashes, firsts = shingle_hashes(list(places))
    sets = [np.unique(x) for x in np.split(hashes, firsts[1:])]
    found = np.zeros(len(a), bool)
    for i, (x, y) in enumerate(zip(a, b)):
        fewer, more = sorted((sets[places[x]], sets[places[y]]), key=len)
        if len(fewer) >= min_similarity * len(more):    # or else they can't be
            both = np.count_nonzero(more[np.minimum(np.searchsorted(more, fewer), len(more) - 1)] == fewer)
            found[i] = both / (len(fewer) + len(more) - both) >= min_similarity
    return found


def document_lines(docs: DataFrame) -> DataFrame:
    """doc_id, place and text of every line that isn't blank, and a number that equal lines share (``line``)."""
    text = F.btrim("text")
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "text"))
            .select("doc_id", "place", text.alias("text"), F.xxhash64(text).alias("line")).filter("text <> ''"))


def similar_lines(lines: DataFrame, min_similarity: float = SIMILARITY) -> DataFrame:
    """line, component for all lines that have similar ones: the lowest number that links lead to."""
    ensure_package_on_workers(lines.sparkSession)

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                ids, at = np.unique(part.column("line").to_numpy(), return_index=True)
                texts = part.column("text").take(pa.array(at)).to_pylist()
                # Short lines are similar to equal ones only, which share their number anyway.
                long = np.fromiter((len(t) > SHINGLE for t in texts), bool, len(texts))
                if long.any():
                    found = band_hashes([t for t, y in zip(texts, long) if y])
                    yield pa.record_batch([pa.array(found.ravel().view(np.int64)), pa.array(np.repeat(ids[long], BANDS))], ["band", "line"])

    @F.arrow_udf("boolean")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        parts = row_slices(pa.record_batch([a, b], ["a", "b"]), "a", PAIR_BYTES)
        return pa.concat_arrays([pa.array([], pa.bool_()), *(
            pa.array(similar_pairs(part.column("a").to_pylist(), part.column("b").to_pylist(), min_similarity)) for part in parts)])

    in_band = Window.partitionBy("band").orderBy("line")
    marks = lines.select("line", "text").mapInArrow(bands, "band long, line long")
    near = marks.withColumn("before", F.lag("line").over(in_band)).withColumn("after", F.lead("line").over(in_band))
    shared = saved(near.filter("line <> before OR line <> after").select("band", "line").distinct()
                   .withColumn("n", F.count("*").over(Window.partitionBy("band"))), "shared-bands")
    ids = saved(shared.select(F.col("line").alias("known")).distinct(), "paired-lines")
    texts = saved(lines.join(small(ids), F.col("line") == F.col("known")).groupBy("line").agg(F.first("text").alias("text")), "line-texts")
    # In these bands, the lines up to this many places before are all that come before.
    others = F.collect_list("line").over(in_band.rowsBetween(1 - CROWDED, -1))
    pairs = (shared.filter(F.col("n") <= CROWDED).withColumn("others", others)
             .select("line", F.explode("others").alias("other")).distinct())
    both = (pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("text_a")), F.col("line") == F.col("a"))
            .join(texts.select(F.col("line").alias("b"), F.col("text").alias("text_b")), F.col("other") == F.col("b")))
    links = both.filter(alike("text_a", "text_b")).select("a", "b")
    return components(links.unionAll(crowd_links(shared.filter(F.col("n") > CROWDED), texts, min_similarity))).withColumnRenamed("node", "line")


def crowd_links(crowds: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs (a, b) that connect all similar lines of each band in ``crowds`` (band, line)."""
    # Very similar lines share several bands; a band with the same lines as another one is left out.
    bands = (crowds.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("line")).alias("members"))
             .groupBy("n", "members").agg(F.min("band").alias("region")))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                hashes, firsts = shingle_hashes(part.column("text").to_pylist())
                sets = pa.array([np.unique(x).view(np.int64) for x in np.split(hashes, firsts[1:])], pa.list_(pa.int64()))
                yield pa.record_batch([part.column("region"), part.column("line"), pa.array(np.ones(len(sets), np.int64)), sets],
                                      ["region", "point", "copies", "grams"])

    sets = saved(crowds.join(bands.select("region"), F.col("band") == F.col("region")).join(texts, "line").select("region", "line", "text")
                 .mapInArrow(make, "region long, point long, copies long, grams array<long>"), "line-sets")
    percent = 100 * min_similarity
    return (dealt_to_tasks(sets, percent).groupBy("task").applyInArrow(lambda table: compared(table, percent), "point long, lowest long, links long")
            .select(F.col("point").alias("a"), F.col("lowest").alias("b")))


def repeated_lines(docs: DataFrame, min_similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, n_lines (not blank) and repeated: the places (from 0) of lines that have a similar one before them.

    The order is that of doc_id and place.  White space around a line doesn't count.
    Documents without lines, or with a null text, are left out.  Rows that share an
    id are taken as one document: the same places go in each.
    """
    places = saved(document_lines(docs).drop("text"), "line-places")
    groups = similar_lines(document_lines(docs), min_similarity)
    grouped = places.join(groups.withColumnRenamed("line", "known"), F.col("line") == F.col("known"), "left").select(
        "doc_id", "place", F.coalesce("component", "line").alias("group"))
    first = grouped.groupBy(F.col("group").alias("of")).agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
    return (grouped.join(first.filter("n > 1"), F.col("group") == F.col("of"), "left")
            .groupBy("doc_id").agg(F.count("*").alias("n_lines"), F.sort_array(F.collect_set(F.when(
                ~F.struct("doc_id", "place").eqNullSafe(F.col("first")) & F.col("of").isNotNull(), F.col("place")))).alias("repeated")))


def without_repeated_lines(docs: DataFrame, min_similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with each group of similar lines reduced to its first one.  Blank lines stay."""
    gone = free_name(docs, "gone")
    found = saved(repeated_lines(docs, min_similarity).filter(F.size("repeated") > 0).select(
        "doc_id", F.col("repeated").alias(gone)), "repeated-lines")
    kept = F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.array_contains(gone, i))
    text = F.when(F.col(gone).isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    # Merged at any size: a broadcast would do for few documents only, and then give way to this.
    return docs.join(found.hint("merge"), docs["doc_id"].eqNullSafe(found["doc_id"]), "left").select(
        *(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def documents_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that come in nearly the same words before."""
    return without_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "text")
