"""Find stretches of a text that repeat the same words over and over, and cut the repeats.

A run is a stretch of words in which each word equals the one ``period`` words
before it, at least ``MIN_REPEATS`` times over.  So every word of a run occurs that
often in it.  A word that occurs less often in a text can't be part of a run and
splits the text.  In the pieces, more words are too rare, and so on until nothing
changes.  Of an ordinary text next to nothing is left by then.  What is left is
scanned for each possible period.

Many texts are split at once, as the segments of one long array of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import row_slices
from shoplens.session import ensure_package_on_workers

MIN_REPEATS = 4
MIN_WORDS = 6


def surviving_segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """(begin, end) of the stretches of ``words`` in which every word occurs ``MIN_REPEATS`` times or more."""
    at, segment = np.arange(len(words)), np.zeros(len(words), np.int64)
    while len(at):
        _, which, uses = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        often = uses[which] >= MIN_REPEATS
        stable = np.bincount(segment, ~often)[segment] == 0
        settled = at[stable]
        if len(settled):
            ends = np.flatnonzero(np.diff(settled, append=settled[-1] + 2) > 1)
            yield from zip(settled[np.concatenate([[0], ends[:-1] + 1])].tolist(), (settled[ends] + 1).tolist())
        at = at[often & ~stable]
        segment = np.cumsum(np.diff(at, prepend=at[:1]) > 1)
        long = np.bincount(segment)[segment] >= MIN_WORDS if len(at) else segment > 0
        at, segment = at[long], segment[long]


def stretches(same: np.ndarray, least: int) -> np.ndarray:
    """(begin, end) of each stretch of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(same.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= least]


def segment_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, each with its smallest period.

    For each period, words that many places apart are compared only at its multiples:
    a run covers ``MIN_REPEATS - 1`` of these in a row.  Only around such places all
    words are compared.  So the work grows with n log n, not with the square.
    """
    found: dict[tuple[int, int], int] = {}
    # For each place, the longest run found so far that covers it.
    inside, ends, periods = (np.zeros(len(words), np.int64) for _ in range(3))
    for period in range(1, len(words) // MIN_REPEATS + 1):
        marks = words[::period]
        for first, last in stretches(marks[:-1] == marks[1:], MIN_REPEATS - 1):
            place = first * period
            if periods[place] and period % periods[place] == 0 and last * period < ends[place]:
                continue    # the same run, seen with a multiple of its period
            begin, end = max(0, place - period + 1), min(len(words) - period, last * period)
            same = words[begin:end] == words[begin + period:end + period]
            for a, b in stretches(same, max(MIN_WORDS, MIN_REPEATS * period) - period) + begin:
                start, length = int(a), int(b - a) + period
                if found.setdefault((start, length), period) == period:
                    shorter = slice(start, start + length)
                    better = inside[shorter] < length
                    for values, new in ((inside, length), (ends, start + length), (periods, period)):
                        values[shorter][better] = new
    return sorted((start, length, period) for (start, length), period in found.items())


def numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct word, text after text, and where each text begins.

    After each text comes a number that occurs once, so that no run reaches into the next.
    """
    ids: dict[bytes, int] = {}
    begins = np.cumsum([0, *(len(words) + 1 for words in texts)])
    numbers = np.empty(begins[-1], np.int64)
    for begin, words in zip(begins, texts):
        numbers[begin:begin + len(words)] = [ids.setdefault(word, len(ids)) for word in words]
    numbers[begins[1:] - 1] = len(ids) + np.arange(len(texts))
    return numbers, begins


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that aren't repeats: of each run, its first ``period`` words stay."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def _slice_runs(part: pa.RecordBatch) -> pa.RecordBatch:
    # On bytes, split() knows just the six ASCII space characters.
    texts = [(text or b"").split() for text in part.column("text").cast(pa.binary()).to_pylist()]
    numbers, begins = numbered(texts)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for begin, end in surviving_segments(numbers):
        text = int(np.searchsorted(begins, begin, "right")) - 1
        runs[text] += [(start + begin - int(begins[text]), length, period) for start, length, period in segment_runs(numbers[begin:end])]
    rows = [[dict(zip(("start", "length", "period"), run)) for run in sorted(of_text)] for of_text in runs]
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    kept = pa.array(map(collapsed, texts, runs), pa.binary()).cast(pa.string())
    return pa.record_batch([part.column("doc_id"), pa.array([len(words) for words in texts], pa.int64()), pa.array(rows, kind), kept],
                           ["doc_id", "n_words", "runs", "collapsed"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and collapsed (the text without repeats) of every row of ``docs``.

    ``runs`` lists (start, length, period) by start and period, counted in words from 0.
    Words are what stands between ASCII white space; they are equal if all their bytes are.
    ``collapsed`` has the words that stay, with one space between them.  A text without
    words, or a null one, has no runs and an empty ``collapsed``.  Rows that share an id
    each get a row of their own.
    """
    ensure_package_on_workers(docs.sparkSession)
    ids = docs.schema["doc_id"].dataType.simpleString()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_slice_runs, row_slices(batch, "text"))

    return docs.select("doc_id", "text").mapInArrow(
        found, f"doc_id {ids}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """The longest run of every document, and checksums of all its runs and of the text without repeats."""
    found = repeated_stretches(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), "longest.length",
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
