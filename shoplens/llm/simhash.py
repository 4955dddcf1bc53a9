"""Group documents whose SimHash fingerprints differ in a few bits.

If two fingerprints of 64 bits differ in ``MAX_BITS`` = 3 at most, then one of their
two halves differs in one bit at most.  So each half is put into an index 32 times,
each time with another bit left out.  Fingerprints that are to be linked are equal in
one of these variants.  They meet by an equality join and are verified bit by bit.

Equal fingerprints are one entry of the index, so copies cost nothing.  Entries that
share a variant are first compared with a few neighbours in order of their numbers.
That joins nearly every crowd of near copies into one group.  Only crowds that still
hold several groups are taken further.  Up to ``PAIRWISE`` entries are compared with
each other.  In larger crowds, the other half is cut in two and indexed in the same
way.  Entries then differ in 18 bits at most, so a group is bounded, and the numbers in
reach can be looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.words import row_slices
from shoplens.operators.components import components
from shoplens.session import ensure_package_on_workers
from shoplens.sources.tables import saved

SHINGLE = 3         # words
SEED = 42
MAX_BITS = 3        # in which linked fingerprints may differ; the index relies on it
NEIGHBOURS = 8      # entries before it with which each one is compared at once
PAIRWISE = 8_192    # entries of a variant up to which all pairs are compared in one task
ROWS_AT_ONCE = 256  # entries compared with all others at once


def shingle_hashes(text: bytes, n: int = SHINGLE) -> list[int]:
    """XXH64 of each run of ``n`` words, with single spaces between them and A-Z in lower case.

    Fewer words are one run; a text without words has none.
    """
    words = text.lower().split()
    if len(words) <= n:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    joined, begins, at = b" ".join(words), [], 0
    for word in words:
        begins.append(at)
        at += len(word) + 1
    ends = [*begins[n:], at]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b - 1], SEED) for a, b in zip(begins, ends)]


def fingerprints(texts: list[bytes | None]) -> np.ndarray:
    """64 bits for each text: those that are set in over half of its shingles' hashes."""
    hashes = [shingle_hashes(text or b"") for text in texts]
    counts = np.fromiter(map(len, hashes), np.int64, len(hashes))
    flat = np.fromiter((h for of_text in hashes for h in of_text), np.uint64, counts.sum())
    some, found = counts > 0, np.zeros(len(texts), np.uint64)
    if some.any():
        firsts = (np.cumsum(counts) - counts)[some]
        for bit in map(np.uint64, range(64)):
            ones = np.add.reduceat((flat >> bit & np.uint64(1)).astype(np.int64), firsts)
            found[some] |= (2 * ones > counts[some]).astype(np.uint64) << bit
    return found.view(np.int64)


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (a long) of every row of ``docs``; texts without words, or null ones, have 0."""
    ensure_package_on_workers(docs.sparkSession)
    ids = docs.schema["doc_id"].dataType.simpleString()

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                prints = fingerprints(part.column("text").cast(pa.binary()).to_pylist())
                yield pa.record_batch([part.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(made, f"doc_id {ids}, fingerprint long")


def half_variants(entries: DataFrame) -> DataFrame:
    """key and fingerprint: each half of every fingerprint with each of its bits left out."""
    half = "shiftrightunsigned(fingerprint, bit & 32) & 4294967295"
    return (entries.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
            .select(F.expr(f"({half} & ~shiftleft(1L, bit & 31)) | shiftleft(bigint(bit), 32)").alias("key"), "fingerprint"))


def quarter_variants(crowds: DataFrame) -> DataFrame:
    """The same for both parts of the half that ``key`` doesn't cover, each together with ``key``."""
    other_half = "shiftrightunsigned(fingerprint, 32 - int(shiftrightunsigned(key, 32) & 32)) & 4294967295"
    part = f"shiftrightunsigned({other_half}, bit & 16) & 65535"
    return (crowds.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(31))))
            .select(F.expr(f"shiftleft(key, 21) | shiftleft(bigint(bit), 16) | (({part}) & ~shiftleft(1L, bit & 15))").alias("key"),
                    "fingerprint", "component"))


def near(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS


def neighbour_links(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect the near entries that stand close to each other in a variant.

    A link is left out if there is a way around it by an entry that stands between its ends.
    """
    before = Window.partitionBy("key").orderBy("fingerprint").rowsBetween(-NEIGHBOURS, -1)
    linked = F.filter("before", lambda x: near(x, F.col("fingerprint")))
    needed = F.filter("linked", lambda x, i: ~F.exists(F.slice("linked", i + 2, NEIGHBOURS), lambda between: near(x, between)))
    return (shared.withColumn("before", F.collect_list("fingerprint").over(before)).withColumn("linked", linked)
            .select(F.col("fingerprint").alias("a"), F.explode(needed).alias("b")).distinct())


def reachable(numbers: np.ndarray) -> np.ndarray:
    """The lowest of the numbers that can be reached from each in steps of ``MAX_BITS`` bits.

    ``numbers`` are distinct, sorted and agree in most bits.  Up to ``PAIRWISE`` are
    compared with each other; with more, it is less work to try all steps.
    """
    lowest, before = np.arange(len(numbers)), None
    free = [1 << bit for bit in range(64) if len(numbers) > PAIRWISE and len(np.unique(numbers >> np.uint64(bit) & np.uint64(1))) > 1]
    steps = [np.uint64(sum(bits)) for n in range(1, MAX_BITS + 1) for bits in combinations(free, n)]
    while before is None or (lowest != before).any():
        before = lowest
        if len(numbers) <= PAIRWISE:
            rows = (numbers[i:i + ROWS_AT_ONCE, None] ^ numbers for i in range(0, len(numbers), ROWS_AT_ONCE))
            lowest = np.concatenate([np.where(np.bitwise_count(row) <= MAX_BITS, lowest, len(numbers)).min(1) for row in rows])
        for step in steps:
            at = np.minimum(np.searchsorted(numbers, numbers ^ step), len(numbers) - 1)
            lowest = np.where(numbers[at] == numbers ^ step, np.minimum(lowest, lowest[at]), lowest)
    return numbers[lowest]


def crowd_links(crowds: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all near entries of each variant in ``crowds`` (key, fingerprint, component, n)."""
    def linked(table: pa.Table) -> pa.Table:
        numbers = np.sort(table.column("fingerprint").to_numpy().view(np.uint64))
        lowest = reachable(numbers)
        some = lowest != numbers
        return pa.table({"a": numbers[some].view(np.int64), "b": lowest[some].view(np.int64)})

    def links(entries: DataFrame) -> DataFrame:
        return entries.select("key", "fingerprint").groupBy("key").applyInArrow(linked, "a long, b long")

    few, many = crowds.filter(F.col("n") <= PAIRWISE), crowds.filter(F.col("n") > PAIRWISE)
    return links(few).unionAll(links(several_groups(quarter_variants(many)))).distinct()


def several_groups(entries: DataFrame) -> DataFrame:
    """The entries whose ``key`` is shared by entries of another component."""
    with_key = Window.partitionBy("key")
    return (entries.withColumn("low", F.min("component").over(with_key)).withColumn("high", F.max("component").over(with_key))
            .filter("low <> high").drop("low", "high"))


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """node and component of every fingerprint that is near another one, from the ``fingerprint`` column."""
    sharing = F.count("*").over(Window.partitionBy("key"))
    shared = saved(half_variants(prints.select("fingerprint").distinct()).withColumn("n", sharing).filter("n > 1"), "shared-variants")
    links = saved(neighbour_links(shared), "fingerprint-links")
    groups = components(links)
    # A crowd needs more than that only if it isn't in one group yet.
    crowded = shared.filter(F.col("n") > NEIGHBOURS + 1).join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "key", "fingerprint", "n", F.coalesce("component", "fingerprint").alias("component"))
    more = saved(crowd_links(saved(several_groups(crowded), "crowds")), "crowd-links")
    return groups if more.isEmpty() else components(links.unionAll(more))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (a long) and component_id of every row of ``docs``.

    Two rows are linked if their fingerprints differ in ``MAX_BITS`` bits or fewer.
    component_id is the smallest doc_id that links lead to, the row's own included.
    Texts without words and null ones all have fingerprint 0 and are linked like others.
    A row without an id takes part; component_id is null only if no row of its group has one.
    """
    prints = saved(document_fingerprints(docs), "fingerprints")
    grouped = (prints.join(fingerprint_groups(prints), F.col("fingerprint") == F.col("node"), "left")
               .select("doc_id", "fingerprint", F.coalesce("component", "fingerprint").alias("group")))
    first = grouped.groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, F.col("group") == F.col("of")).select("doc_id", "fingerprint", "component_id")


def documents_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document in hexadecimal digits, and its group of near duplicates."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
