"""Find and remove passages of benchmark items in training documents.

Every run of ``WINDOW`` words of a benchmark item counts.  The runs go into a
hash set that is broadcast, the documents' windows are looked up in it, each hit
is verified word by word, and the hits tell which words, and so which spans or
whole documents, have to go.

Not every window of a document needs a lookup.  If a document is cut into blocks
of 7 words, any 13 words in a row contain a whole block.  So the hash set holds
the 7-word parts of each benchmark window, and a document looks up its blocks.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import free_name
from shoplens.sources.tables import saved

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_START = r"(?<![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?=[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])"
WINDOW = 13
MIN_SHARE = 0.05            # of a document's words, from which on it is contaminated
PART_BLOCKS = 150           # of a document that are looked up together
BROADCAST_PARTS = 500_000   # about 150 MB; more are looked up in several passes


def normalised_words(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case; null has none."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct word windows of all items: window, items.

    An item shorter than a window is one window; one without words has none.
    """
    n, length = F.size("words"), F.least(F.lit(window), F.size("words"))
    return (benchmark.select("item_id", normalised_words(F.col("text")).alias("words")).filter(n > 0)
            .select("item_id", F.explode(F.transform(F.sequence(F.lit(1), n - length + 1),
                                                     lambda i: F.slice("words", i, length))).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items")))


def block_hashes(length: int) -> Column:
    """A hash for each whole block of ``length`` words: the one that xxhash64 gives for an array of them."""
    starts = F.sequence(F.lit(0), F.size("words") - length, F.lit(length))
    # Single elements, since slice() copies the whole array each time when it runs inside transform().
    return (F.when(F.size("words") >= length,
                   F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(length)))))
             .otherwise(F.array().cast("array<bigint>")))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document shares with the benchmark.

    Returns doc_id, text_hash, n_words, n_hit (words inside any window that
    occurs), item_ids (whose windows occur) and spans, the occurring windows as
    (at, length) with the first word at 1.  Rows equal in id and text are one
    document; a document without words, or a null text, has no hits.  Items
    without an id count for hits but aren't listed.
    """
    windows = saved(benchmark_windows(benchmark, window), "benchmark-windows")
    n_windows, shortest = windows.select(F.count("*"), F.min(F.size("window"))).first()
    # The first block that begins in a window is whole if the window has 2 * block - 1 words.
    block = ((shortest or window) + 1) // 2
    parts = windows.withColumn("skipped", F.explode(F.sequence(F.lit(0), F.lit(block - 1)))).withColumn(
        "hash", F.xxhash64(F.slice("window", F.col("skipped") + 1, block)))
    passes = max(1, -(-n_windows * block // BROADCAST_PARTS))

    worded = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normalised_words(F.col("text")).alias("words"))
    # Each block comes with the words around it.  So that this takes time in proportion to the text, long ones are
    # cut into parts, which overlap by a block and a window.  The outer forms, because for the others Spark adds
    # a filter that computes the words again for every row.
    step = PART_BLOCKS * block
    skip = lambda i: F.greatest(i - block, F.lit(0))
    pieces = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(step)), lambda i: F.struct(
        skip(i).alias("skip"), F.slice("words", skip(i) + 1, F.lit(step + block + window)).alias("words")))
    worded = (worded.select("doc_id", "text_hash", F.size("words").alias("n_words"), F.explode_outer(pieces).alias("piece"))
              .select("doc_id", "text_hash", "n_words", "piece.skip", "piece.words"))
    # Place 0 holds no block; it keeps every document in the result.
    blocks = worded.select("doc_id", "text_hash", "n_words", "skip", "words", F.posexplode_outer(
        F.concat(F.array(F.lit(None).cast("bigint")), block_hashes(block))).alias("place", "of"))
    at = (F.col("place") - 1) * block + 1 - F.col("skipped")

    def hits(part: int) -> DataFrame:
        known = parts if passes == 1 else parts.filter(F.pmod("hash", F.lit(passes)) == part)
        same = (at > 0) & (F.slice("words", F.greatest(at, F.lit(1)), F.size("window")) == F.col("window"))
        return (blocks.join(F.broadcast(known), F.col("of") == F.col("hash"), "left")
                .filter((F.col("place") == 0) | same)
                .select("doc_id", "text_hash", "n_words", "items",
                        F.when(F.col("place") > 0, F.struct((F.col("skip") + at).alias("at"), F.size("window").alias("length"))).alias("span")))

    found = (reduce(DataFrame.unionAll, map(hits, range(passes))).groupBy("doc_id", "text_hash")
             .agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"),
                  F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda seen, s: F.struct(
            (seen["words"] + F.greatest(F.lit(0), s["at"] + s["length"] - F.greatest(seen["end"], s["at"]))).alias("words"),
            F.greatest(seen["end"], s["at"] + s["length"]).alias("end")),
        lambda seen: seen["words"])
    return found.select("doc_id", "text_hash", F.col("n_words").cast("long"), covered.cast("long").alias("n_hit"),
                        "item_ids", "spans")


def is_contaminated(min_share: float = MIN_SHARE) -> Column:
    """Of a row of ``contamination``: some words are hit, and at least that share of all."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(min_share))


def same_document(docs: DataFrame, found: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & F.xxhash64(docs["text"]).eqNullSafe(found["text_hash"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         min_share: float = MIN_SHARE) -> DataFrame:
    """``docs`` without the contaminated documents."""
    bad = saved(contamination(docs, benchmark, window).filter(is_contaminated(min_share)).select("doc_id", "text_hash"), "contaminated")
    return docs.join(bad, same_document(docs, bad), "left_anti")


def without_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every benchmark passage cut out of the texts, up to the word that follows it."""
    spans = free_name(docs, "spans")
    hit = saved(contamination(docs, benchmark, window).filter("n_hit > 0").select(
        "doc_id", "text_hash", F.col("spans").alias(spans)), "benchmark-spans")
    pieces = F.split(docs["text"], WORD_START)
    # The first piece starts with a word, or else holds what stands before the first one.
    lead = F.when(docs["text"].rlike(rf"^{WORD_START}"), 1).otherwise(0)
    kept = F.filter(F.transform(pieces, lambda piece, i: F.struct(piece.alias("piece"), (i + lead).alias("nth"))),
                    lambda p: ~F.exists(spans, lambda s: (p["nth"] >= s["at"]) & (p["nth"] < s["at"] + s["length"])))
    cut = F.when(F.col(spans).isNull(), docs["text"]).otherwise(F.array_join(F.transform(kept, lambda p: p["piece"]), ""))
    return docs.join(hit, same_document(docs, hit), "left").select(*(cut.alias(c) if c == "text" else docs[c] for c in docs.columns))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    found = contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
