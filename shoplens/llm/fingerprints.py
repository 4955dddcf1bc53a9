"""Fingerprints of texts that survive edits, by content-defined chunking.

A text is cut where a gear hash of the last 32 bytes has certain bits, so the cuts
depend on the content near them alone: after an insertion or a deletion they fall
in the same places again.  Below the normal chunk length a cut needs more such
bits than above it, which keeps the lengths near the normal one.  The fingerprint
is the set of the chunks' digests with their lengths, and what part of a text is
also in another is the length of the shared chunks.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import by_slices, mixed, text_bytes
from shoplens.session import ensure_package_on_workers

HASHED_BYTES = 32       # that a gear hash of 32 bits depends on
SHORTEST = 32           # bytes of a chunk: no less, so that its cut depends on the chunk alone
NORMAL = 80
LONGEST = 512
STRICT_BITS = 8         # that must be 0 at a cut below the normal length
LOOSE_BITS = 5          # and above it
PIECE_BYTES = 1 << 20   # hashed at once

_RANDOM = np.random.default_rng(5)
GEAR = _RANDOM.integers(0, 1 << 32, 256, dtype=np.uint32)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1, 1 << 63, LONGEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def cut_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a chunk may end below, and where above, the normal length."""
    strict, loose = [], []
    for begin in range(0, len(data), PIECE_BYTES):
        before = max(0, begin - HASHED_BYTES)
        gear = GEAR[data[before:begin + PIECE_BYTES]]
        # A gear hash is the sum of the last bytes' numbers, each shifted by its distance; this doubles the span.
        for span in (1, 2, 4, 8, 16):
            longer = gear.copy()
            longer[span:] += gear[:-span] << np.uint32(span)
            gear = longer
        ends = np.flatnonzero(gear[begin - before:] < np.uint32(1 << (32 - LOOSE_BITS))) + begin
        loose.append(ends + 1)
        strict.append(ends[gear[ends - before] < np.uint32(1 << (32 - STRICT_BITS))] + 1)
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return join(strict), join(loose)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of each chunk of all texts, and the first chunk of each text."""
    strict, loose = (x.tolist() for x in cut_places(data))
    starts, firsts = [], [0]
    for at, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        while at < end:
            starts.append(at)
            i = bisect_left(strict, at + SHORTEST)
            if i < len(strict) and strict[i] < at + NORMAL:
                at = min(strict[i], end)
            else:
                i = bisect_left(loose, at + NORMAL)
                at = min(loose[i] if i < len(loose) else end, at + LONGEST, end)
        firsts.append(len(starts))
    return np.array(starts, np.int64), np.array(firsts, np.int64)


def text_chunks(texts: pa.Array) -> list[np.ndarray]:
    """For each text its distinct chunks, sorted: a digest in the upper 48 bits, the length in the lower 16."""
    data, offsets = text_bytes(texts)
    starts, firsts = chunk_starts(data, offsets)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    # A text's last chunk ends with the text.
    lengths = np.diff(starts, append=len(data))
    digests = np.zeros(len(starts), np.uint64)
    for a in range(0, len(starts), PIECE_BYTES // NORMAL):
        b = min(a + PIECE_BYTES // NORMAL, len(starts))
        begin, end = starts[a], starts[b - 1] + lengths[b - 1]
        place = np.arange(begin, end) - np.repeat(starts[a:b], lengths[a:b])
        digests[a:b] = np.add.reduceat(_BYTES[data[begin:end]] * _PLACES[place], starts[a:b] - begin)
    chunks = (mixed(digests + lengths.astype(np.uint64)) << np.uint64(16)) | lengths.astype(np.uint64)
    return [np.unique(chunks[a:b]) for a, b in zip(firsts, firsts[1:])]


def as_text(chunks: np.ndarray) -> str:
    return base64.b64encode(chunks.astype("<u8").tobytes()).decode()


def as_chunks(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """What part of the text with chunks ``a`` is in the one with ``b``; an empty text is in an empty one only."""
    length = lambda chunks: int((chunks & np.uint64(0xFFFF)).sum())
    if not len(a):
        return float(not len(b))
    return length(np.intersect1d(a, b, assume_unique=True)) / length(a)


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of the column ``text`` as a string.

    Equal texts have equal fingerprints.  That of an empty or null text is empty.
    """
    ensure_package_on_workers(docs.sparkSession)

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lambda part: pa.array(map(as_text, text_chunks(part)), pa.string()), pa.string())

    return docs.withColumn(name, fingerprint(F.col(text)))


def with_containment(docs: DataFrame, fingerprint: str, other: str, name: str) -> DataFrame:
    """``docs`` with a column that says what part of one fingerprint's text is in the other's (0 to 1)."""
    ensure_package_on_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def contained(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([containment(as_chunks(x or ""), as_chunks(y or "")) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return docs.withColumn(name, contained(F.col(fingerprint), F.col(other)))
