"""WARC 1.1 archives compressed with a Zstandard dictionary (`.warc.zst`).

A dictionary is trained on a sample of the records and embedded in a skippable frame at the start of every file.
Each record is compressed as a separate frame, which allows random access while the dictionary covers shared
boilerplate. Executors stream the files through Arrow file systems, so no file has to fit in memory.
"""

import base64
import hashlib
import io
import itertools
import string
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalframe.joins import join_lookup
from signalframe.llm.columns import bounded_sample, named
from signalframe.session import new_scratch_dir, configure_session
from signalframe.sources.filesystem import HadoopFolder, scratch_table, temporary_tables
from signalframe.sources.tree import FileSystemCache

# Constants defined by the WARC 1.1 standard and its Zstandard extension.
_WARC_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"

_INDEX_SCHEMA = "page_id bigint, record_id string, record_type string, file string, offset bigint, length bigint"
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, refers_to_record string, "
    "payload_digest string, payload binary"
)
_SAMPLE_BYTES_PER_RECORD = 1 << 14
_MIN_SAMPLES = 16
_BYTES_PER_BATCH = 1 << 22
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC archives.

    Payloads shorter than `min_revisit_bytes` are never deduplicated. The writer rolls over to a new file once the
    current one reaches `file_bytes`. The dictionary is trained on the first 16 KB of at most `sample_records` records.
    """

    capture_date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 0
    file_bytes: int = 1 << 30
    level: int = 3
    dictionary_bytes: int = 112_640
    sample_records: int = 2000


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(*key_parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode a URL to prevent header injection."""
    return quote(url or "about:blank", safe=string.punctuation)


def _serialize_record(headers: dict, block: bytes) -> bytes:
    headers = {**headers, "Content-Length": len(block)}
    lines = [
        _WARC_VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"\r\n\r\n".join(["\r\n".join(lines).encode(), block, b""])


def _build_page_record(page: dict, capture_date: str) -> tuple[dict, bytes]:
    """Return the headers and content block of a response record, or of a revisit if the page has an `original`."""
    payload = page["payload"]
    original = page.get("original")
    digest = _sha1_base32(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], digest),
        "WARC-Date": capture_date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return headers, http_header.encode() + payload
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = _make_record_id(
        original["page_id"], original["url"], digest
    )
    headers["WARC-Refers-To-Target-URI"] = _escape_target_uri(original["url"])
    headers["WARC-Refers-To-Date"] = capture_date
    return headers, http_header.encode()


def _train_dictionary(pages: DataFrame, settings: ArchiveSettings) -> bytes:
    truncated = pages.withColumn(
        "payload", substring("payload", 1, _SAMPLE_BYTES_PER_RECORD)
    )
    sample = (
        bounded_sample(truncated, settings.sample_records, col("page_id"), col("url"))
        .toArrow()
        .to_pylist()
    )
    records = sorted(
        _serialize_record(*_build_page_record(page, settings.capture_date))
        for page in sample
    )
    if not records:
        return b""
    # Dictionary training fails with too few samples, so repeat them to reach the minimum.
    records *= -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(
        settings.dictionary_bytes, records, k=512, d=8, level=settings.level
    ).as_bytes()


def _mark_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Set `original` on each duplicate to the first page with the same payload. Only duplicated payloads are joined."""
    page_key = F.struct(isnull("page_id").alias("lacks_id"), "page_id", "url")
    hashed = pages.withColumn("sha256", unhex(sha2("payload", 256)))
    groups = hashed.where(F.length("payload") >= min_bytes).groupBy("sha256")
    duplicates = (
        groups.agg(F.min(page_key).alias("first"), count("*").alias("n"))
        .where(col("n") > 1)
        .drop("n")
    )
    joined = join_lookup(
        hashed, scratch_table(duplicates), "sha256", "left", spread_by="page_id"
    )
    return joined.withColumn(
        "original", when(col("first") != page_key, col("first"))
    ).drop("first")


def _write_file(
    filesystem: FileSystem,
    file_name: str,
    pages: Iterator[dict],
    dictionary: bytes,
    settings: ArchiveSettings,
) -> Iterator[dict]:
    """Write pages to a temporary file up to the size limit, yielding index rows, then rename it to `file_name`."""
    compressor = zstandard.ZstdCompressor(
        settings.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    compressed_dict = zstandard.ZstdCompressor(
        settings.level, write_checksum=True
    ).compress(dictionary)
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, _sha1_base32(dictionary)),
        "WARC-Date": settings.capture_date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    temp_name = f"{file_name}.{uuid.uuid4().hex[:8]}.draft"
    with filesystem.open_output_stream(
        temp_name, compression=None, buffer_size=1 << 20
    ) as stream:
        stream.write(
            struct.pack(
                _FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(compressed_dict)
            )
            + compressed_dict
        )
        stream.write(
            compressor.compress(
                _serialize_record(
                    warcinfo,
                    b"software: signalframe\r\nformat: WARC File Format 1.1\r\n",
                )
            )
        )
        for page in pages:
            headers, block = _build_page_record(page, settings.capture_date)
            index_row = {
                "page_id": page["page_id"],
                "record_id": headers["WARC-Record-ID"],
                "offset": stream.tell(),
            }
            length = stream.write(
                compressor.compress(_serialize_record(headers, block))
            )
            yield {
                **index_row,
                "record_type": headers["WARC-Type"],
                "file": file_name,
                "length": length,
            }
            if stream.tell() >= settings.file_bytes:
                break
    filesystem.move(temp_name, file_name)


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row.get("payload") or b"")
        if n_bytes >= _BYTES_PER_BATCH or len(buffer) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def write_archives(
    pages: DataFrame,
    location: str,
    settings: ArchiveSettings = ArchiveSettings(),
    id_column: str = "page_id",
    url: str = "url",
    content: str = "html",
) -> DataFrame:
    """Write one WARC record per row to `LOCATION/archives` and return the index, stored at `LOCATION/index`.

    The index has `page_id`, `record_id`, `record_type`, and the `file`, `offset` and `length` of the frame.

    The payload comes from the `content` column (string or binary); null is written as empty. Identical payloads are
    deduplicated: the page with the smallest id (nulls last, ties broken by URL) becomes the response record and the
    others become revisit records. Exact duplicate rows produce identical records. A null or empty URL is written as
    `about:blank`; whitespace, control characters and non-ASCII characters in a URL are percent-encoded. Payloads are
    never truncated, other columns are ignored, and empty input produces no archives and an empty index.

    `location` must not exist. Task retries are idempotent: they write the same bytes to the same file names.
    """
    spark = pages.sparkSession
    folder = HadoopFolder(spark, location)
    if folder.exists():
        raise FileExistsError(f"{location} already exists")
    folder.make("archives")
    pages = pages.select(
        named(id_column).cast("long").alias("page_id"),
        make_valid_utf8(named(url)).alias("url"),
        coalesce(named(content).cast("binary"), lit(b"")).alias("payload"),
    )
    archives_uri = f"{folder.uri}/archives"
    dictionary = _train_dictionary(pages, settings)
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = FileSystemCache()[archives_uri]
        partition_id = TaskContext.get().partitionId()
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for file_index, first_page in enumerate(page_iter):
            file_name = f"part-{partition_id:05d}-{file_index:05d}.warc.zst"
            index_rows = _write_file(
                filesystem,
                file_name,
                itertools.chain([first_page], page_iter),
                dictionary,
                settings,
            )
            yield from _to_record_batches(index_rows, schema)

    with temporary_tables(spark):
        records = _mark_duplicate_payloads(
            pages, settings.min_revisit_bytes
        ).sortWithinPartitions("page_id", "url", "sha256")
        records.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            f"{folder.uri}/index"
        )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder.uri}/index")


def _open_decompressed(file: BinaryIO) -> BinaryIO:
    """Return a decompressed stream of a `.warc.zst` file, whose dictionary may be compressed, raw or absent."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    dictionary = None
    if magic == _DICTIONARY_FRAME_MAGIC:
        dict_data = file.read(size)
        is_compressed = dict_data.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(dict_data) if is_compressed else dict_data
        )
    else:
        file.seek(0)
    return io.BufferedReader(
        zstandard.ZstdDecompressor(dictionary).stream_reader(
            file, read_across_frames=True
        )
    )


def _parse_records(stream: BinaryIO, file_name: str) -> Iterator[dict]:
    while version := stream.readline():
        header_lines = (
            line.decode().partition(":")
            for line in itertools.takewhile(bytes.strip, stream)
        )
        headers = {name.lower(): value.strip() for name, _, value in header_lines}
        block = stream.read(int(headers.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"{file_name} holds a record that is cut short or malformed"
            )
        record_type = headers["warc-type"]
        if record_type not in ("response", "revisit"):
            continue
        payload = block.partition(b"\r\n\r\n")[2] if record_type == "response" else None
        algorithm, _, expected_digest = headers.get(
            "warc-payload-digest", ""
        ).partition(":")
        digest = expected_digest if payload is None else _sha1_base32(payload)
        if algorithm == "sha1" and digest != expected_digest:
            raise ValueError(
                f"{file_name}: the payload of {headers['warc-record-id']} does not match its digest"
            )
        yield {
            "page_id": (
                int(headers["warc-page-id"]) if "warc-page-id" in headers else None
            ),
            "url": headers.get("warc-target-uri"),
            "record_id": headers["warc-record-id"],
            "record_type": record_type,
            "refers_to_record": headers.get("warc-refers-to"),
            "payload_digest": digest,
            "payload": payload,
        }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from the `.warc.zst` files directly under `folder`.

    Columns: `page_id`, `url`, `record_id`, `record_type`, `refers_to_record`, `payload_digest` (base32 SHA-1)
    and `payload`, which is null for a revisit. A payload digest mismatch fails the job. Records are not
    deduplicated, and a folder without archives returns an empty DataFrame.
    """
    uri = HadoopFolder(spark, folder).uri
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = FileSystemCache()[uri]
        for file_name in (
            name for batch in batches for name in batch.column(0).to_pylist()
        ):
            with filesystem.open_input_file(file_name) as file:
                yield from _to_record_batches(
                    _parse_records(_open_decompressed(file), file_name), schema
                )

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(uri)
    )
    return files.select(substring_index("path", "/", -1).alias("name")).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill `columns` of each revisit from the response it references, and add that response's page id as `refers_to`.

    These columns are null if the response is missing from `records`. Responses are deduplicated for the lookup.
    Other columns pass through regardless of name, except that an existing `refers_to` is replaced. Empty input
    returns an empty DataFrame. `records` is scanned twice, so materialize it first.
    """
    responses = records.drop("refers_to").where(col("record_type") == "response")
    response_lookup = responses.dropDuplicates(["record_id"]).select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = records.where(col("record_type") == "revisit").drop(
        "refers_to", *columns
    )
    resolved = join_lookup(
        revisits, response_lookup, "refers_to_record", "left", spread_by="record_id"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    configure_session(spark)
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    location = new_scratch_dir(spark, "warc")
    write_archives(pages, location)
    records = read_archives(spark, f"{location}/archives")
    metadata = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    ).drop("payload", "url")
    resolved = resolve_revisits(
        scratch_table(metadata), "payload_bytes", "payload_digest"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


# DuckDB SQL equivalent of `archive_round_trip`.
ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            (('0x' || substr(sha1(payload), i // 8 * 10 + 1, 10))::BIGINT >> (35 - i % 8 * 5) & 31) + 1
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""
