"""Write and read web archives compressed with Zstandard (.warc.zst).

An archive begins with a skippable frame that holds a dictionary, which makes
small pages compress well.  Every record is a frame of its own, so a reader needs
no more memory than one record.  Pages whose content was archived already are
written as revisits, without it.

The archives lie under the shared work folder.  Each task writes its own; only
those that a finished task has reported are read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import ensure_package_on_workers, scratch_path
from shoplens.sources.tables import saved

DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
ARCHIVE_BYTES = 256 << 20       # compressed size from which on a task begins another archive
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 500              # of which the dictionary is made
SAMPLE_CHARS = 20_000           # of each of them
READ_BYTES = 1 << 18
MIN_REVISIT_BYTES = 0           # shorter payloads are always written again
PAGE_ID = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("archive string, record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload binary, problem string")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a few pages; empty if they are too few or too small for one."""
    rows = (pages.filter(F.length("html") > 0).select(F.substring("html", 1, SAMPLE_CHARS).alias("html"))
            .limit(SAMPLE_PAGES).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r["html"].encode() for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record_bytes(page: dict, date: str) -> bytes:
    """One WARC record: a response with the page, or a revisit that refers to an earlier one."""
    payload = (page["html"] or "").encode()
    first = page["refers_to"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if first is not None else http + payload
    known = page["page_id"] is not None
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{page['page_id']}>" if known else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"]) if page["url"] else None,
        "WARC-Profile": REVISIT if first is not None else None,
        "WARC-Refers-To": f"<{PAGE_ID}{first}>" if first is not None else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, date: str = "2000-01-01T00:00:00Z", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record; returns archive and records, one row per file.

    Of pages with equal payloads of ``min_revisit_bytes`` or more the one with the
    smallest id is a response and the others revisit it.  A null html is an empty
    payload.  A page without an id is always a response.
    """
    spark = pages.sparkSession
    ensure_package_on_workers(spark)
    html = F.coalesce("html", F.lit(""))
    digests = saved(pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes")), "page-digests")
    firsts = (digests.filter(F.col("page_id").isNotNull() & (F.col("bytes") >= min_revisit_bytes))
              .groupBy(F.col("digest").alias("of"), F.col("bytes").alias("size")).agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
              .filter("n > 1"))
    revisits = saved(digests.join(firsts, (F.col("digest") == F.col("of")) & (F.col("bytes") == F.col("size")))
                     .filter("page_id <> refers_to").select(F.col("page_id").alias("id"), "refers_to").distinct(), "revisits")
    folder, dictionary = scratch_path(spark, "warc"), train_dictionary(pages)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        name, out, records = "", None, 0
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    if out is None:
                        # A name that no other attempt at the same task has.
                        name, records = f"{uuid.uuid4().hex}.warc.zst", 0
                        out = files.open_output_stream(f"{base}/{name}")
                        if dictionary:
                            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                    out.write(compressor.compress(record_bytes(row, date)))
                    records += 1
                    if out.tell() >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                        yield pa.record_batch([[f"{folder}/{name}"], [records]], ["archive", "records"])
        finally:
            if out is not None:
                out.close()
        if out is not None:
            yield pa.record_batch([[f"{folder}/{name}"], [records]], ["archive", "records"])

    found = (pages.select("page_id", "url", "html").join(revisits, F.col("page_id") == F.col("id"), "left")
             .select("page_id", "url", "html", "refers_to"))
    return saved(found.mapInArrow(write, "archive string, records long"), "archives")


def frames(source: BinaryIO) -> Iterator[bytes]:
    """The content of each frame of an archive, with the dictionary from its first one."""
    held = source.read(8)
    dictionary = None
    if len(held) == 8 and struct.unpack("<I", held[:4])[0] == DICTIONARY_MAGIC:
        content = source.read(struct.unpack("<I", held[4:])[0])
        if content.startswith(ZSTD_MAGIC):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, held = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while held := held or source.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(held))
            if frame.eof:
                break
            if not (held := source.read(READ_BYTES)):
                raise ValueError("the archive ends within a frame")
        held = frame.unused_data
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """The fields of a record; ``problem`` says what is wrong with its headers, lengths or digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    problems = [] if version in ("WARC/1.0", "WARC/1.1") else [f"version {version[:20]!r}"]
    problems += [f"no {k}" for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in headers]
    length = headers.get("content-length", "")
    n = int(length) if length.isascii() and length.isdigit() else -1
    if n < 0 or len(rest) != n + 4 or rest[n:] != b"\r\n\r\n":
        problems.append(f"content-length {length!r}, but the block has {len(rest) - 4} bytes")
    http, _, payload = rest[:max(n, 0)].partition(b"\r\n\r\n")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    kind = headers.get("warc-type")
    if kind == "response" and digest and digest != payload_digest(payload):
        problems.append("the payload has another digest")
    bare = lambda key: headers[key].strip("<>") if key in headers else None
    return {"record_id": bare("warc-record-id"), "record_type": kind, "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"), "refers_to": bare("warc-refers-to"), "payload_digest": digest,
            "payload": None if kind == "revisit" else payload, "problem": "; ".join(problems) or None}


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the files named in the column ``archive``.

    A record that breaks the format is returned with its ``problem``.  A file that
    can't be decompressed to its end stops the job.  A revisit's payload is null.
    """
    ensure_package_on_workers(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["archive", *(c.split()[0] for c in RECORD.split(", ")[1:])]
        kinds = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in names])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = pa.fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with files.open_input_stream(name) as source:
                    for frame in frames(source):
                        rows.append({"archive": path} | parse_record(frame))
                        size += len(frame)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    n = max(1, archives.count())
    return archives.select("archive").repartition(n).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives written from all pages hold: the size and digest of each page's payload, and what it revisits."""
    records = read_archives(write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet")))
    page = lambda column: F.regexp_extract(column, f"^{PAGE_ID}(-?[0-9]+)$", 1).try_cast("long")
    found = saved(records.select(page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("own_bytes"),
                                 "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"), "archived-pages")
    originals = found.filter("record_type = 'response'").select(F.col("page_id").alias("first"), F.col("own_bytes").alias("first_bytes"))
    used = originals.join(found.filter("refers_to IS NOT NULL").select("refers_to").distinct(), F.col("first") == F.col("refers_to"), "left_semi")
    return (found.join(used, F.col("refers_to") == F.col("first"), "left")
            .select("page_id", F.coalesce("own_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to", "problem"))
