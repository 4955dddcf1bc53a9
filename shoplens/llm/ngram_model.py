"""A smoothed n-gram language model in a compact trie, built and queried in parallel.

The nodes of level k are all k-grams of the training texts, sorted by their first
k - 1 words and then by the last.  Three things keep a level small:

- Where each node's successors begin in the next level only ever rises, so these
  pointers are kept in Elias-Fano form.
- A successor is stored as its place among the successors of the shorter context,
  which are fewer than all words: 'c' after 'a b' by its place among those after 'b'.
- Probabilities are kept as one byte on a logarithmic scale.

A level is cut into segments by context.  Each is built by a task of its own and
written as NumPy files to the shared work folder, and the tasks that score texts map
these files into memory.
"""

from __future__ import annotations

import io
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.words import by_slices, row_slices, split_words
from shoplens.session import ensure_package_on_workers, scratch_path

ORDER = 3
DISCOUNT = 0.75         # taken off each count, for n-grams that were never seen
ADDED = 0.1             # to each word's count
SEGMENT_KEYS = 2_000_000    # about as many n-grams are counted for a segment
SLICE_BYTES = 6 << 20   # of text that is looked up at once: the more, the more words come again
OFTEN = 48              # words after the same context in a slice, from which on they are looked up together
HELD_KEYS = 2_000_000   # a task merges its counts when it has this many
END = np.uint64(0xE4D)  # stands for the end of a text, and before its first word
BYTE_STEP = 7 / 255     # of the decimal logarithms that a byte can hold, from 0 to -7
SCORES = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


class MonotoneList:
    """Rising numbers in Elias-Fano form: low bits as they are, high bits as gaps in a bit string."""

    _NTH = np.array([[([i for i in range(8) if b >> i & 1] + [0] * 8)[r] for r in range(8)] for b in range(256)], np.uint8)

    def __init__(self, shift: int, low: np.ndarray, bits: np.ndarray, ranks: np.ndarray):
        self.shift, self.low, self.bits, self.ranks = shift, low, bits, ranks

    @classmethod
    def of(cls, values: np.ndarray) -> MonotoneList:
        n, top = len(values), int(values[-1]) + 1
        shift = max(0, (top // n).bit_length() - 1)
        kind = np.uint8 if shift <= 8 else np.uint16 if shift <= 16 else np.uint32
        places = (values >> shift) + np.arange(n)
        bits = np.zeros((int(places[-1]) // 64 + 1) * 64, bool)
        bits[places] = True
        packed = np.packbits(bits, bitorder="little")
        ones = np.bitwise_count(packed.view(np.uint64))
        return cls(shift, (values & ((1 << shift) - 1)).astype(kind), packed, np.concatenate([[0], np.cumsum(ones, dtype=np.int64)])[:-1].astype(np.uint32))

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ranks, i, "right") - 1
        eight = self.bits.reshape(-1, 8)[word]
        ones = np.cumsum(np.bitwise_count(eight), 1, dtype=np.int64)
        rest = i - self.ranks[word]
        byte = (ones <= rest[:, None]).sum(1)
        row = np.arange(len(i))
        rest = rest - np.where(byte > 0, ones[row, byte - 1], 0)
        place = word * 64 + byte * 8 + self._NTH[eight[row, byte], rest]
        return ((place - i) << self.shift) | self.low[i].astype(np.int64)


@dataclass(frozen=True)
class Segment:
    path: str
    first: int      # context, or the part of the hashes for single words
    size: int       # nodes
    base: int = 0   # nodes in the segments before


@dataclass(frozen=True)
class NgramModel:
    levels: tuple[tuple[Segment, ...], ...]
    widths: tuple[int, ...]     # contexts in each segment of a level
    tokens: int
    words: int


def to_byte(p: np.ndarray) -> np.ndarray:
    """Probabilities as bytes, rounded down; 0 becomes the lowest there is."""
    return np.clip(np.ceil(-np.log10(np.maximum(p, 1e-9)) / BYTE_STEP), 0, 255).astype(np.uint8)


def from_byte(b: np.ndarray) -> np.ndarray:
    return 10.0 ** (-BYTE_STEP * b.astype(float))


def write_arrays(path: str, **arrays: np.ndarray) -> None:
    files, name = pa.fs.FileSystem.from_uri(path)
    files.create_dir(name, recursive=True)
    for key, array in arrays.items():
        held = io.BytesIO()
        np.save(held, array)
        with files.open_output_stream(f"{name}/{key}.npy") as out:
            out.write(held.getbuffer())


@lru_cache(maxsize=4096)
def mapped(path: str, key: str) -> np.ndarray:
    """An array of a segment, mapped into memory; from a remote store it is first copied to this machine."""
    files, name = pa.fs.FileSystem.from_uri(path)
    if not isinstance(files, pa.fs.LocalFileSystem):
        copy = tempfile.mkdtemp(prefix="ngrams-")
        pa.fs.copy_files(f"{name}/{key}.npy", f"{copy}/{key}.npy", source_filesystem=files, destination_filesystem=pa.fs.LocalFileSystem())
        name = copy
    return np.load(f"{name}/{key}.npy", mmap_mode="r")


def by_segment(segments: tuple[Segment, ...], of: np.ndarray, order: np.ndarray | None = None) -> Iterator[tuple[Segment, np.ndarray]]:
    """Each segment with the places in ``of`` (segment numbers) that belong to it, by ``order`` if that sorts them."""
    order = np.argsort(of, kind="stable") if order is None else order
    cuts = np.searchsorted(of[order], np.arange(len(segments) + 1))
    for segment, a, b in zip(segments, cuts, cuts[1:]):
        if b > a and segment.size:
            yield segment, order[a:b]


def find_words(model: NgramModel, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number (-1: unknown) and training count of each word."""
    own, back = np.unique(hashes, return_inverse=True)
    number, count = np.full(len(own), -1), np.zeros(len(own), np.int64)
    for segment, at in by_segment(model.levels[0], (own // np.uint64(model.widths[0])).astype(np.int64)):
        known = mapped(segment.path, "hashes")
        place = np.minimum(np.searchsorted(known, own[at]), segment.size - 1)
        same = known[place] == own[at]
        number[at[same]] = place[same] + segment.base
        count[at[same]] = mapped(segment.path, "counts")[place[same]]
    return number[back], count[back]


def place_of(codes: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Where in ``codes[low:high]``, which is sorted, each wanted code is or would be.

    ``new`` marks where another range begins.  Ranges that are searched very often are
    searched at once, the others all together, halving every range in each step.
    """
    found = low.copy()
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(new))
    rest = np.ones(len(new), bool)
    for a, b in zip(*(x[ends - begins >= OFTEN].tolist() for x in (begins, ends))):
        found[a:b] += np.searchsorted(codes[low[a]:high[a]], wanted[a:b].astype(codes.dtype, copy=False))
        found[a:b][wanted[a:b] < 0] = high[a]
        rest[a:b] = False
    rest = np.flatnonzero(rest & (low < high))
    low, high, wanted = low[rest], high[rest], wanted[rest]
    while len(rest):
        middle = (low + high) // 2
        less = codes[middle] < wanted
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        found[rest] = low
        on = low < high
        rest, low, high, wanted = rest[on], low[on], high[on], wanted[on]
    return found


def find_nodes(model: NgramModel, level: int, context: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, ...]:
    """Node (-1: none), begin of the context's successors, probability and backoff weight of each pair.

    A context of -1 is unknown: it has no successors and leaves all to shorter ones.
    """
    node, begin = np.full(len(context), -1), np.zeros(len(context), np.int64)
    p, backoff = np.zeros(len(context)), np.ones(len(context))
    known = np.flatnonzero(context >= 0)
    # In the order of the contexts, neighbours are looked up in the same part of the files.
    order = np.argsort(context[known])
    for segment, at in by_segment(model.levels[level], context[known] // model.widths[level], order):
        at = known[at]
        pointers = MonotoneList(*(mapped(segment.path, k) if k != "shift" else int(mapped(segment.path, k)[0])
                                  for k in ("shift", "low", "bits", "ranks")))
        local = context[at] - segment.first
        inside = local < len(pointers.low) - 1
        at, local = at[inside], local[inside]
        # Contexts come again and again; each is looked up once.
        new = np.diff(local, prepend=-1) > 0
        own, back = local[new], np.cumsum(new) - 1
        ends = np.union1d(own, own + 1)
        found, place = pointers[ends], np.searchsorted(ends, own)
        low, high = found[place][back], found[place + 1][back]
        begin[at] = low + segment.base
        backoff[at] = from_byte(mapped(segment.path, "backoff")[own])[back]
        codes, wanted = np.asarray(mapped(segment.path, "codes")), code[at]
        low = place_of(codes, low, high, wanted, new)
        same = (low < high) & (codes[np.minimum(low, segment.size - 1)] == wanted)
        node[at[same]] = low[same] + segment.base
        p[at[same]] = from_byte(mapped(segment.path, "p")[low[same]])
    return node, begin, p, backoff


@dataclass
class Tokens:
    hashes: np.ndarray      # of all texts' words, each text ended by END, and an END before the first
    place: np.ndarray       # of each token in its text; -1 for the very first END
    text: np.ndarray        # which text a token belongs to


def text_tokens(texts: pa.Array) -> Tokens:
    words = split_words(texts)
    hashes = np.insert(words.hashes, words.firsts[1:], END)
    sizes = np.diff(words.firsts) + 1
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return Tokens(np.concatenate([[END], hashes]), np.concatenate([[-1], place]), np.concatenate([[-1], np.repeat(np.arange(len(texts)), sizes)]))


def climb(model: NgramModel, tokens: Tokens, numbers: np.ndarray, levels: int):
    """For each level from the second on, given the words' numbers: context and code of each token there, and what find_nodes says of them.

    The last one, level ``levels``, isn't looked up if the model doesn't have it yet.
    """
    before = lambda x: np.concatenate([[-1], x[:-1]])
    node, begin = numbers, np.zeros(len(numbers), np.int64)
    for level in range(1, levels):
        # The context of a text's first word is the END before it, and nothing more.
        context = np.where(tokens.place >= level - 1, before(node), -1)
        code = node - begin
        if level == len(model.levels):
            yield context, code, None
            return
        node, begin, p, backoff = find_nodes(model, level, context, code)
        yield context, code, (p, backoff)


def packed(keys: np.ndarray) -> bytes:
    """Sorted numbers or counts, byte by byte, compressed."""
    return zstandard.compress(np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpacked(data: bytes, kind) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """(context, code, count) arrays as one, each pair once."""
    context, code, count = (np.concatenate(x) for x in zip(*parts))
    # One number for both sorts several times faster, where they fit into it.
    small = len(code) and int(context.max()) < 1 << 31 and int(code.max()) < 1 << 32
    order = np.argsort(context << 32 | code) if small else np.lexsort((code, context)) if context.any() else np.argsort(code)
    context, code = context[order], code[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(context) != 0) | (np.diff(code) != 0)])) if len(order) else order
    return context[first], code[first], np.add.reduceat(count[order], first) if len(order) else count


def add_level(texts: DataFrame, model: NgramModel, n_segments: int) -> NgramModel:
    """``model`` with one more level, counted over all of ``texts``."""
    level = len(model.levels)
    contexts = sum(s.size for s in model.levels[-1]) if level else 1 << 64
    width = -(-max(contexts, 1) // n_segments)
    folder = scratch_path(texts.sparkSession, f"ngrams-{level + 1}")

    def pairs(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        tokens = text_tokens(part.column("text"))
        if not level:
            hashes, count = np.unique(tokens.hashes[1:], return_counts=True)
            return np.zeros(len(hashes), np.uint64), hashes, count
        *_, (context, code, _) = climb(model, tokens, find_words(model, tokens.hashes)[0], level + 1)
        some = (context >= 0) & (code >= 0)
        return context[some], code[some], np.ones(some.sum(), np.int64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def sent() -> Iterator[pa.RecordBatch]:
            context, code, count = merged(held)
            held.clear()
            of = ((context if level else code) // (np.uint64(width) if not level else width)).astype(np.int64)
            cuts = np.searchsorted(of, np.arange(n_segments + 1))
            rows = [(s, *(packed(x[a:b]) for x in (context, code, count))) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            if rows:
                yield pa.record_batch([pa.array(x) for x in zip(*rows)], ["segment", "context", "code", "n"])

        for batch in batches:
            for part in row_slices(batch, "text", SLICE_BYTES):
                held.append(pairs(part))
                if sum(len(x[0]) for x in held) > HELD_KEYS:
                    yield from sent()
        if held:
            yield from sent()

    def built(table: pa.Table) -> pa.Table:
        number = table.column("segment")[0].as_py()
        kind = np.int64 if level else np.uint64
        parts = [(unpacked(a, kind), unpacked(b, kind), unpacked(c, np.int64)) for a, b, c in zip(
            *(table.column(x).to_pylist() for x in ("context", "code", "n")))]
        context, code, count = merged(parts)
        path, first, total = f"{folder}/{uuid.uuid4().hex}", number * width, int(count.sum())
        if not level:
            write_arrays(path, hashes=code, counts=count)
        else:
            context = context - first
            n = min(width, contexts - first)
            # Every token but the last of a text has one after it, so a context's count is that of its node.
            p = (count - DISCOUNT) / node_counts(model, level - 1, context + first)
            pointers = MonotoneList.of(np.searchsorted(context, np.arange(n + 1)))
            stored = from_byte(to_byte(p))
            # 255 stands for the lowest probability, which no backoff weight needs.
            write_arrays(path, codes=code.astype(np.uint32) if level > 1 or contexts < 1 << 32 else code,
                         counts=count.astype(np.min_scalar_type(count.max())), p=to_byte(p),
                         backoff=to_byte(np.maximum(1 - np.bincount(context, stored, n), 1e-6)), shift=np.array([pointers.shift]),
                         low=pointers.low, bits=pointers.bits, ranks=pointers.ranks)
        return pa.table({"segment": [number], "path": [path], "size": [len(code)], "total": [total]})

    rows = (texts.select("text").mapInArrow(counted, "segment long, context binary, code binary, n binary")
            .groupBy("segment").applyInArrow(built, "segment long, path string, size long, total long").collect())
    found, segments, base = {r["segment"]: r for r in rows}, [], 0
    for s in range(n_segments):
        path, size = (found[s]["path"], found[s]["size"]) if s in found else ("", 0)
        segments.append(Segment(path, s * width, size, base))
        base += size
    first = not level
    return NgramModel((*model.levels, tuple(segments)), (*model.widths, width),
                      sum(r["total"] for r in rows) if first else model.tokens, base if first else model.words)


def node_counts(model: NgramModel, level: int, nodes: np.ndarray) -> np.ndarray:
    """How often each node's n-gram occurs in the training texts."""
    bases = np.array([s.base for s in model.levels[level]])
    counts = np.zeros(len(nodes), np.int64)
    for segment, at in by_segment(model.levels[level], np.searchsorted(bases, nodes, "right") - 1):
        counts[at] = mapped(segment.path, "counts")[nodes[at] - segment.base]
    return counts


def train(texts: DataFrame, order: int = ORDER) -> NgramModel:
    """A model of n-grams of up to ``order`` words of all ``texts``.  Without texts every word is unknown."""
    ensure_package_on_workers(texts.sparkSession)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_segments = max(4, -(-size // (6 * SEGMENT_KEYS)))
    model = NgramModel((), (), 0, 0)
    for _ in range(order):
        model = add_level(texts, model, n_segments)
    return model


def score_texts(texts: pa.Array, model: NgramModel) -> pa.Array:
    """n_tokens, n_known and the decimal log-probabilities of each text: by single words, and by the model."""
    tokens = text_tokens(texts)
    numbers, count = find_words(model, tokens.hashes)
    base = (count + ADDED) / (model.tokens + ADDED * (model.words + 1))
    p = base
    for _, _, (own, backoff) in climb(model, tokens, numbers, len(model.levels)):
        p = own + backoff * p
    of = tokens.text[1:]
    total = lambda x: np.bincount(of, x[1:], len(texts))
    return pa.StructArray.from_arrays([pa.array(np.bincount(of, minlength=len(texts))), pa.array(total(count > 0).astype(np.int64)),
                                       pa.array(total(np.log10(base))), pa.array(total(np.log10(p)))], fields=list(SCORES))


def with_scores(docs: DataFrame, model: NgramModel, name: str = "scores") -> DataFrame:
    """``docs`` with what the model says of each text.  An empty or null text is just its end."""
    ensure_package_on_workers(docs.sparkSession)

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>")
    def scored(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lambda part: score_texts(part, model), SCORES, SLICE_BYTES)

    return docs.withColumn(name, scored(F.col("text")))


def held_out() -> Column:
    """Documents that the model doesn't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 10 == 0


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is by a model of nine tenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs.filter(~held_out()))
    return with_scores(docs, model).select("doc_id", held_out().alias("held_out"), "scores.n_tokens", "scores.n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "scores.base_score", "scores.score")
