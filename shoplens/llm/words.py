"""Words of whole Arrow columns of text, as flat NumPy arrays.

Separators and A-Z are single bytes in UTF-8, so words are found, lower-cased
and hashed on the bytes, without making a Python string of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20       # worked on at once; the temporary arrays take about 40 times that
SLICE_BYTES = 2 << 20       # of text that operators take at once
PRIME = np.uint64(0x9E3779B97F4A7C15)
# A random number for each byte, and one for each place in a word.
_RANDOM = np.random.default_rng(20)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_PLACES = _RANDOM.integers(1, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All of ASCII but letters and digits.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    hashes: np.ndarray      # uint64, of each word with A-Z in lower case
    starts: np.ndarray      # first byte of each word in ``data``
    ends: np.ndarray
    firsts: np.ndarray      # the first word of each text, and the number of all words
    data: np.ndarray        # the texts' bytes, one after the other
    offsets: np.ndarray     # the first byte of each text, and the number of all bytes


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over the whole of it."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; a null text is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray = SPACE) -> Words:
    """The words of ``texts``: the longest runs of bytes that aren't separators."""
    data, offsets = text_bytes(texts)
    parts, begin = [], 0
    while begin < len(data):
        end = _cut(data, offsets, begin, separators)
        inner = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        hashes, starts, ends = _chunk_words(data[begin:end], inner, separators)
        parts.append((hashes, starts + begin, ends + begin))
        begin = end
    hashes, starts, ends = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def _cut(data: np.ndarray, offsets: np.ndarray, begin: int, separators: np.ndarray) -> int:
    """Where a chunk from ``begin`` may end without splitting a word."""
    end = begin + CHUNK_BYTES
    while end < len(data):
        text = offsets[np.searchsorted(offsets, end, "right") - 1]
        if text > begin:
            return int(text)
        gaps = np.flatnonzero(separators[data[begin:end]])
        if len(gaps):
            return begin + int(gaps[-1]) + 1
        end += CHUNK_BYTES
    return len(data)


def _chunk_words(data: np.ndarray, text_starts: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, ...]:
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    text_starts = text_starts[text_starts < len(data)]
    first[text_starts] = inside[text_starts]
    ends_before = text_starts[text_starts > 0] - 1
    last[ends_before] = inside[ends_before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    # Bytes before the first word count to it; they are separators and so come to nothing.
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts[1:], prepend=0, append=len(data)))
    value = _BYTES[data] * (_PLACES[place & 4095] + (place >> 12).astype(np.uint64))
    value[~inside] = 0
    return mixed(np.add.reduceat(value, starts) + (ends - starts).astype(np.uint64) * PRIME), starts, ends


def row_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts have about ``max_bytes`` at most; one text stays whole."""
    begins = text_bytes(batch.column(column))[1][:-1]
    cuts = [0, *(np.flatnonzero(np.diff(begins // max_bytes)) + 1), len(begins)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def by_slices(texts: pa.Array, work: Callable[[pa.Array], pa.Array], kind: pa.DataType, max_bytes: int = SLICE_BYTES) -> pa.Array:
    """What ``work`` makes of ``texts``, a slice at a time, so that memory doesn't follow the size of the column."""
    return pa.concat_arrays([pa.array([], kind), *(
        work(part.column(0)) for part in row_slices(pa.record_batch([texts], ["text"]), "text", max_bytes))])
