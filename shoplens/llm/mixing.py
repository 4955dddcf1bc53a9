"""Mix the documents of several sources to target weights.

Every source gets a budget of words.  Its documents are put in a random but
repeatable order, and the mix takes them in that order until the budget is
spent, starting over (a new epoch) when a source runs out.

The order is a seeded hash.  A source is cut into key ranges of about
``RANGE_ROWS`` documents, each range is sorted on its own, and the ranges'
totals are added up to give every document the number of words before it.  So
no task ever holds a whole source, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import free_name
from shoplens.sources.tables import saved

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
WEIGHTS = (3.0, 1.0, 2.0)   # dealt to the sources in name order, again and again
SHARE = 1.5                 # words of the mix, as a multiple of all words there are
MAX_EPOCHS = 2              # how often a document may be used
RANGE_ROWS = 50_000
SEED = 17


def word_count(text: Column) -> Column:
    """Words of ``text``; null has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, BETWEEN_WORDS), "")), F.lit(0)).cast("long")


def mix_key(seed: int) -> Column:
    """The random order of the documents: a number from 0 to 2**63 - 1 for each id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def full_epochs() -> Column:
    """How often the mix uses the whole source of a row."""
    return F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sources`` (one row each) with ``weight``: the weights dealt in name order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def targets(sources: DataFrame, share: float = SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``target``: the words each source gives to the mix.

    ``sources`` has source, source_size and weight.  The mix's words are dealt
    by weight.  No source gives more than ``max_epochs`` times its size; what
    it can't give is dealt again to the others by weight.  That ends at one
    common number of words per unit of weight, which a running sum over the
    sources, the first to be full first, finds directly.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    full_at = limit / F.col("weight")
    by_full = Window.orderBy(full_at, F.col("source").asc_nulls_last())
    before = by_full.rowsBetween(Window.unboundedPreceding, -1)
    after = by_full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    found = sources.withColumn("full_at", full_at).withColumn("level", level)
    # The level holds from the first source on that it doesn't fill.
    common = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return (found.withColumn("target", F.least(limit, F.coalesce(common * F.col("weight"), limit)))
                 .drop("full_at", "level"))


def mix_positions(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                  max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per document: its place in its source's order and the words taken.

    ``docs`` has doc_id, text and source; other columns are ignored.  Returns
    doc_id, source, size, source_size, target, mix_key, words_before (of the
    source's order) and taken.  ``taken`` counts repeats; the document at the
    cut gives just the words that are missing.  A null text has no words.
    Rows that share an id share their place, and at the cut each gives the
    same part of its words.  An empty table gives an empty result.
    """
    sized = saved(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        mix_key(seed).alias("mix_key")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    plan = saved(targets(cyclic_weights(sources, weights), share, max_epochs), "mix-targets")
    # Equal ranges of the key: hashes spread evenly over them.
    ranges = F.ceil(F.col("rows") / F.lit(RANGE_ROWS))
    dealt = (sized.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                  .withColumn("range", F.floor(F.col("mix_key") / F.lit(2.0 ** 63) * ranges)).drop("of", "rows", "weight"))
    totals = dealt.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    up_to = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("of"), F.col("range").alias("at"),
                           F.coalesce(F.sum("range_size").over(up_to), F.lit(0)).alias("range_start"))
    inside = Window.partitionBy("source", "range").orderBy("mix_key", "doc_id")
    tied = Window.partitionBy("source", "range", "mix_key", "doc_id")
    placed = (dealt.withColumn("end", F.sum("size").over(inside))
                   .withColumn("here", F.sum("size").over(tied))
                   .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
                   .withColumn("words_before", F.col("range_start") + F.col("end") - F.col("here")))
    epochs = full_epochs()
    left = F.round(F.col("target")).cast("long") - epochs * F.col("source_size") - F.col("words_before")
    part = (F.when(left >= F.col("here"), F.col("size")).when(left <= 0, F.lit(0))
             .otherwise(F.floor(left * F.col("size") / F.col("here"))))
    return placed.select("doc_id", "source", "size", "source_size", "target", "mix_key", "words_before",
                         (epochs * F.col("size") + part).cast("long").alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The start of ``text`` up to the end of its ``n``-th word, white space included."""
    return F.array_join(F.slice(F.split(text, WORD_END), F.lit(1), n), "")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed documents, with the columns of ``docs``.

    A document used twice is there twice.  The one at a source's cut is
    shortened to the words that were missing, and n_chars, if there is such a
    column, follows.  The texts aren't shuffled: each is held against one small
    row that says where its source is cut.
    """
    extra = F.col("taken") - full_epochs() * F.col("size")
    cuts = saved(mix_positions(docs, weights, share, max_epochs, seed).groupBy("source").agg(
        F.max(full_epochs()).alias("epochs"),
        F.max(F.when(extra > 0, F.struct("mix_key", "doc_id", extra.alias("words")))).alias("last")), "mix-cuts")
    cut = free_name(docs, "cut")
    use = free_name(docs, "use")
    here, last = F.struct(mix_key(seed), F.col("doc_id")), F.struct(F.col(f"{cut}.last.mix_key"), F.col(f"{cut}.last.doc_id"))
    uses = F.col(f"{cut}.epochs") + F.when(F.col(f"{cut}.last").isNotNull() & (here <= last), 1).otherwise(0)
    side = cuts.select(F.struct("source", "epochs", "last").alias(cut))
    used = (docs.join(side, docs["source"].eqNullSafe(F.col(f"{cut}.source")))
                .filter(uses > 0).withColumn(use, F.explode(F.sequence(F.lit(1), uses.cast("int")))))
    shortened = ((F.col(use) > F.col(f"{cut}.epochs")) & (here == last)
                 & (word_count(F.col("text")) > F.col(f"{cut}.last.words")))
    start = first_words(F.col("text"), F.col(f"{cut}.last.words").cast("int"))
    changed = {"text": start, "n_chars": F.length(start)}
    return used.select(*(F.when(shortened, changed[f.name].cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
                         if f.name in changed else F.col(f"`{f.name}`") for f in docs.schema))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_positions(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "words_before")
