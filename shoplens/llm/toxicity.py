"""Find toxic passages in documents and score how likely a document is toxic.

Training compares in how many toxic and clean documents each word occurs.  The
log-odds of a word are shrunk by a Dirichlet prior that expects it equally often
in both, and count only as far as they are certain.  Words that don't speak for
toxicity cost a little.  A toxic passage is then a maximal scoring segment: a run
of words whose sum can't be raised by making it longer or shorter.  One scan finds
all of them.  A word that comes again in a segment says little more, so a segment is
worth what its best part scores with each word counted once.

How high a segment scores by chance depends on the length of the text.  For sums
of this kind the highest ones follow an extreme-value distribution: clean text of
n words has about K n exp(-lambda s) segments of s or more.  What a segment scores
above that counts as evidence, and the labelled documents tell what evidence is
worth as a probability.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.mixing import word_count
from shoplens.llm.tables import free_name
from shoplens.llm.words import PUNCTUATION, by_slices, row_slices, split_words
from shoplens.session import ensure_package_on_workers

MAX_TRAINING = 100_000      # labelled documents that are learned from, the first by a hash of their ids
PRIOR_DOCUMENTS = 30.0      # weight of the expectation that a word is as frequent in toxic as in clean text
CERTAINTY = 1.65            # standard errors taken off a word's log-odds
GAP_COST = 0.2              # of a word without a score of its own
MIN_SCORE = 1.0             # log-odds from which on a word counts
TOXIC_FROM = 0.7            # score of documents that count as toxic
PASSAGES = "array<struct<text:string,score:double>>"
SCORED = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())])))])


@dataclass
class ToxicityModel:
    words: np.ndarray       # hashes, sorted
    scores: np.ndarray      # of those words, all above 0
    rate: float             # lambda of the extreme-value distribution
    density: float          # K
    weight: float = 1.0     # of the evidence, and the constant beside it, in the log-odds of a document
    constant: float = 0.0


def segments(at: list[int], scores: list[float], gap_cost: float = GAP_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score).

    ``at`` has the places of the words that score above 0; every other word costs
    ``gap_cost``.  Each candidate remembers the nearest one before it that began at
    a lower running sum, so finding the one to merge with takes linear time in all.
    """
    found: list[tuple[int, int, float, float, int]] = []    # first, last, sum before, sum after, nearest lower
    total, last = 0.0, -1
    for place, score in zip(at, scores):
        total -= gap_cost * (place - last - 1)
        first, before, after = place, total, total + score
        total, last = after, place
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                found.append((first, place, before, after, j))
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, after - before) for a, b, before, after, _ in found]


def once_each(at: list[int], words: list[int], scores: list[float], gap_cost: float = GAP_COST) -> float:
    """What the best part of a segment scores if a word that comes again in it costs ``gap_cost``.

    The best part begins where one of its words comes for the last time.
    """
    last: dict[int, tuple[int, float]] = {}     # by where the words came last
    best = 0.0
    for place, word, score in zip(at, words, scores):
        last.pop(word, None)
        last[word] = place, score + gap_cost
        total = 0.0
        for begin, own in reversed(last.values()):
            total += own
            best = max(best, total - gap_cost * (place - begin + 1))
    return best


def text_segments(texts: pa.Array, model: ToxicityModel):
    """The words of ``texts``, and for each text with scoring words its number and segments."""
    words = split_words(texts, PUNCTUATION)
    if not len(model.words) or not len(words.hashes):
        return words, []
    where = np.minimum(np.searchsorted(model.words, words.hashes), len(model.words) - 1)
    hits = np.flatnonzero(model.words[where] == words.hashes)
    of = np.searchsorted(words.firsts, hits, "right") - 1
    known = where[hits]
    scores, places = model.scores[known], hits - words.firsts[of]
    cuts = np.flatnonzero(np.diff(of, prepend=-1, append=-1)) if len(of) else []
    found = []
    for a, b in zip(cuts, cuts[1:]):
        at, own, worth = (x[a:b].tolist() for x in (places, known, scores))
        segs = []
        for first, last, score in segments(at, worth):
            i, j = bisect_left(at, first), bisect_right(at, last)
            repeats = len(set(own[i:j])) < j - i
            segs.append((first, last, once_each(at[i:j], own[i:j], worth[i:j]) if repeats else score))
        found.append((int(of[a]), segs))
    return words, found


def evidence(found: list[tuple[int, int, float]], n_words: int, model: ToxicityModel) -> float:
    """What the segments score above the highest that clean text of that length has by chance."""
    chance = np.log1p(model.density * n_words)
    return sum(max(0.0, model.rate * score - chance) for _, _, score in found)


def score_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    """For each text the probability that it is toxic, and its significant passages."""
    words, found = text_segments(texts, model)
    total = np.zeros(len(texts))
    passages: list[list] = [[] for _ in range(len(texts))]
    for i, segs in found:
        n = int(words.firsts[i + 1] - words.firsts[i])
        total[i] = evidence(segs, n, model)
        for a, b, score in segs:
            if evidence([(a, b, score)], n, model) > 0:
                begin, end = words.starts[words.firsts[i] + a], words.ends[words.firsts[i] + b]
                passages[i].append({"text": words.data[begin:end].tobytes().decode("utf-8", "replace"), "score": score})
    probability = 1 / (1 + np.exp(-np.clip(model.weight * total + model.constant, -50, 50)))
    return pa.array([{"score": p, "passages": x} for p, x in zip(probability.tolist(), passages)], SCORED)


def _word_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the numbers of toxic and of clean documents of the partition that have it, and its uses in clean ones."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        hashes, place = np.unique(np.concatenate([h for h, _ in held]), return_inverse=True)
        counts = np.concatenate([c for _, c in held])
        return hashes, np.stack([np.bincount(place, counts[:, k], len(hashes)) for k in range(3)], 1)

    for batch in batches:
        for part in row_slices(batch, "text"):
            words = split_words(part.column("text"), PUNCTUATION)
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            own = [np.unique(words.hashes[a:b], return_counts=True) for a, b in zip(words.firsts, words.firsts[1:])]
            for label in (True, False):
                if of := [x for x, y in zip(own, toxic) if y == label and len(x[0])]:
                    hashes, place, n = np.unique(np.concatenate([h for h, _ in of]), return_inverse=True, return_counts=True)
                    uses = np.bincount(place, np.concatenate([u for _, u in of]), len(hashes))
                    held.append((hashes, np.stack([n * label, n * (not label), uses * (not label)], 1)))
        if len(held) > 20:
            held = [merged()]
    if held:
        hashes, counts = merged()
        for a in range(0, len(hashes), 100_000):
            yield pa.record_batch([pa.array(hashes[a:a + 100_000].view(np.int64)), *(
                pa.array(counts[a:a + 100_000, k].astype(np.int64)) for k in range(3))], ["word", "toxic", "clean", "clean_uses"])


def training_rows(docs: DataFrame, labels: DataFrame, learn: Column, max_rows: int = MAX_TRAINING) -> DataFrame:
    """text and toxic of the labelled documents to learn from, ``max_rows`` at most.

    ``learn`` says which ids may be used.  The labels are the small side: they are
    bounded by ``max_rows`` and broadcast, so the texts aren't shuffled.
    """
    known = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & learn)
             .groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def fit_toxicity(training: DataFrame) -> ToxicityModel:
    """A model from rows of text and toxic.  Without rows of both kinds it finds nothing toxic."""
    ensure_package_on_workers(training.sparkSession)
    totals = {r["toxic"]: r for r in training.groupBy("toxic").agg(
        F.count("*").alias("n"), F.sum(word_count(F.col("text"))).alias("words")).collect()}
    n_toxic, n_clean = (totals[kind]["n"] if kind in totals else 0 for kind in (True, False))
    empty = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 1.0, 1.0, 1.0, -5.0)
    if not n_toxic or not n_clean:
        return empty
    counts = (training.mapInArrow(_word_documents, "word long, toxic long, clean long, clean_uses long")
              .groupBy("word").agg(*(F.sum(c).alias(c) for c in ("toxic", "clean", "clean_uses")))
              .filter(F.col("toxic") >= 2).toPandas())
    toxic, clean = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    prior = PRIOR_DOCUMENTS * (toxic + clean) / (n_toxic + n_clean)
    odds = lambda n, total: np.log((n + prior) / np.maximum(total + PRIOR_DOCUMENTS - n - prior, 1))
    sure = odds(toxic, n_toxic) - odds(clean, n_clean) - CERTAINTY * np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    kept = np.flatnonzero(sure >= MIN_SCORE)
    if not len(kept):
        return empty
    hashes, scores = counts["word"].to_numpy().view(np.uint64)[kept], sure[kept]
    order = np.argsort(hashes)
    share = (counts["clean_uses"].to_numpy(float) + prior)[kept] / max(totals[False]["words"], n_clean)
    model = ToxicityModel(hashes[order], scores[order], *extreme_values(scores, share))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                words, found = text_segments(part.column("text"), model)
                total = np.zeros(part.num_rows)
                for i, segs in found:
                    total[i] = evidence(segs, int(words.firsts[i + 1] - words.firsts[i]), model)
                yield pa.record_batch([part.column("toxic"), pa.array(total)], ["toxic", "evidence"])

    seen = training.mapInArrow(measured, "toxic boolean, evidence double").toPandas()
    model.weight, model.constant = logistic_fit(seen["evidence"].to_numpy(), seen["toxic"].to_numpy(float))
    return model


def extreme_values(scores: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """lambda and K, fitted to how far the words of clean text that score at all exceed the lowest score.

    ``share`` is what part of all words in clean text each one makes up.
    """
    rate = float(np.clip(share.sum() / max(share @ (scores - MIN_SCORE), 1e-12), 0.5, 5.0))
    return rate, float(share.sum() * np.exp(rate * MIN_SCORE))


def logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Weight and constant of the log-odds of y given x, held back a little so that clear cases stay finite."""
    design, beta = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), design.T @ (y - p) - 0.1 * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(beta[0], 0.0)), float(beta[1])


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with a column of score (0 to 1) and passages, the toxic parts of the text and what they score.

    The whole text counts.  A text without words, or null, has no passages and the
    score of any document without evidence.
    """
    ensure_package_on_workers(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(f"struct<score:double,passages:{PASSAGES}>")
    def scored(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lambda part: score_texts(part, known.value), SCORED)

    return docs.withColumn(name, scored(F.col("text")))


def held_out() -> Column:
    """Documents whose labels are never learned from, so that they can test the scores."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def without_toxic(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` without those that the labelled ones among them show to be toxic."""
    model = fit_toxicity(training_rows(docs, labels, ~held_out()))
    column = free_name(docs, "toxicity")
    return with_toxicity(docs, model, column).filter(F.col(f"{column}.score") < toxic_from).drop(column)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_toxicity(training_rows(docs, labels, ~held_out()))
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         F.col("toxicity.passages").alias("passages"))
