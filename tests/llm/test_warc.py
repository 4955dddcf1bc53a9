import io
import struct

import pytest
import zstandard

from shoplens.llm.warc import DICTIONARY_MAGIC, frames, parse_record, payload_digest, read_archives, record_bytes, write_archives

PAGES = [(1, "https://shop.example/a?b=c d", "<p>Größe 😀</p>"), (2, None, None), (3, "https://shop.example/b", "<p>same</p>" * 50),
         (4, "u", ""), (5, "u\r\nEvil: header", "<p>same</p>" * 50), (None, "u", "<p>same</p>" * 50), (6, "u", "x\r\n\r\ny" * 200_000)]


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)
    for least in (0, 1):
        rows = {r["record_id"]: r for r in read_archives(write_archives(pages, min_revisit_bytes=least)).collect()}
        assert len(rows) == len(PAGES) and not any(r["problem"] for r in rows.values())
        for page_id, _, html in PAGES[:5] + PAGES[6:]:
            row, first = rows[f"urn:page:{page_id}"], {5: 3, 4: None if least else 2}.get(page_id)
            assert row["payload_digest"] == payload_digest((html or "").encode())
            assert (row["record_type"], row["refers_to"]) == (("revisit", f"urn:page:{first}") if first else ("response", None))
            assert row["payload"] == (None if first else (html or "").encode())
        assert rows["urn:page:5"]["target_uri"] == "u%0D%0AEvil:%20header"


def test_no_pages(spark):
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).isEmpty()


@pytest.mark.parametrize("packed", [False, True])
def test_dictionary_in_the_first_frame(packed):
    dictionary = zstandard.train_dictionary(2000, [b"common words %d and more of them" % i * 5 for i in range(500)])
    write = zstandard.ZstdCompressor(dict_data=dictionary)
    content = zstandard.compress(dictionary.as_bytes()) if packed else dictionary.as_bytes()
    records = [b"common words %d" % i * 1000 for i in range(30)]
    file = struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content + b"".join(map(write.compress, records))
    assert list(frames(io.BytesIO(file))) == records
    with pytest.raises(ValueError, match="ends within"):
        list(frames(io.BytesIO(file[:-3])))
    assert list(frames(io.BytesIO(b""))) == []


def test_problems_are_told():
    good = record_bytes({"page_id": 1, "url": "u", "html": "text", "refers_to": None}, "2026-01-01T00:00:00Z")
    assert parse_record(good)["problem"] is None
    assert "digest" in parse_record(good.replace(b"text\r\n", b"test\r\n"))["problem"]
    assert "content-length" in parse_record(good[:-6])["problem"]
    assert "no warc-date" in parse_record(good.replace(b"WARC-Date", b"X-Date"))["problem"]
    assert "version" in parse_record(b"junk")["problem"]
