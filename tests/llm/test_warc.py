"""Test WARC round trips through Spark and per-frame decompression with Zstandard alone. All pages are synthetic."""

import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from signalframe.llm.warc import (
    ArchiveSettings,
    read_archives,
    resolve_revisits,
    write_archives,
)
from signalframe.session import create_local_df
from tests.llm.corpus import generate_text
from tests.support import rows

WARC_LIKE_CONTENT = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (5, "http://a.test/", WARC_LIKE_CONTENT),
    (3, "http://b.test/ü x\r\nWARC-Type: revisit", WARC_LIKE_CONTENT),
    (None, "http://c.test/", WARC_LIKE_CONTENT),
    (8, None, None),
    (7, "", ""),
    *[(9, "http://d.test/", "repeated")] * 2,
    (10, "http://e.test/", generate_text(0, 200_000)),
]


def make_pages_df(spark, pages):
    records = [dict(zip(["page_id", "url", "html"], page)) for page in pages]
    return create_local_df(spark, records, "page_id bigint, url string, html string")


def test_round_trip_preserves_all_payloads(spark, tmp_path, as_if_large):
    hot_key_pages = [
        (page_id, "http://hot.test/", "the same") for page_id in range(100, 200)
    ]
    write_archives(
        make_pages_df(spark, PAGES + hot_key_pages), str(tmp_path / "my crawl")
    )
    records_df = resolve_revisits(
        read_archives(spark, str(tmp_path / "my crawl/archives")).checkpoint(),
        "payload",
    )
    assert rows(records_df, "page_id", "record_type", "refers_to", "payload") == [
        (3, "response", None, WARC_LIKE_CONTENT.encode()),
        (5, "revisit", 3, WARC_LIKE_CONTENT.encode()),
        (7, "response", None, b""),
        (8, "revisit", 7, b""),
        *[(9, "response", None, b"repeated")] * 2,
        (10, "response", None, PAGES[-1][2].encode()),
        (100, "response", None, b"the same"),
        *((page_id, "revisit", 100, b"the same") for page_id in range(101, 200)),
        (None, "revisit", 3, WARC_LIKE_CONTENT.encode()),
    ]
    urls = dict(rows(records_df, "page_id", "url"))
    assert (urls[3], urls[8]) == (
        "http://b.test/%C3%BC%20x%0D%0AWARC-Type:%20revisit",
        "about:blank",
    )


def test_each_record_decompresses_independently_with_embedded_dictionary(
    spark, tmp_path
):
    pages = [
        (
            page_id,
            f"http://a.test/{page_id}",
            generate_text(0, 300) + generate_text(page_id, 20),
        )
        for page_id in range(200)
    ]
    index_df = write_archives(
        make_pages_df(spark, pages).coalesce(1),
        str(tmp_path / "out"),
        ArchiveSettings(file_bytes=30_000),
    )
    entries = rows(index_df, "page_id", "file", "offset", "length")
    assert len(entries) == 200 and len({filename for _, filename, _, _ in entries}) > 1
    for page_id, filename, offset, length in entries:
        content = (tmp_path / "out/archives" / filename).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[offset : offset + length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            pages[page_id][2].encode() + b"\r\n\r\n"
        )
        assert length < len(zstandard.compress(record)) / 2


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    index_df = write_archives(
        make_pages_df(spark, PAGES[:5]),
        str(tmp_path / "out"),
        ArchiveSettings(min_revisit_bytes=1),
    )
    assert rows(index_df.filter("record_type = 'revisit'"), "page_id") == [
        (5,),
        (None,),
    ]
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), str(tmp_path / "out"))


@pytest.mark.parametrize(
    "end, complaint", [(b"\r\n\r\n", "does not match its digest"), (b"", "cut short")]
)
def test_corrupt_record_raises_error(spark, tmp_path, end, complaint):
    # A deliberately corrupted record, in an archive without a dictionary.
    header = "WARC/1.1\nWARC-Type: response\nWARC-Record-ID: <a>\nWARC-Payload-Digest: sha1:AAAA\nContent-Length: 1\n\n"
    (tmp_path / "a.warc.zst").write_bytes(
        zstandard.compress(header.replace("\n", "\r\n").encode() + b"x" + end)
    )
    with pytest.raises(PythonException, match=complaint):
        read_archives(spark, str(tmp_path)).collect()
