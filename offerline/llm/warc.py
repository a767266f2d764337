"""Read and write WARC 1.1 archives in the International Internet Preservation Consortium's ``.warc.zst`` format.

Each record is a separate Zstandard frame, which allows random access by offset. Small frames compress
poorly on their own, so they share a dictionary trained on the records being archived. Each file embeds
the dictionary in a leading skippable frame and is self-contained.

Executors stream the files through ``pyarrow.fs``, so the folder must be on a supported file system
that all executors can access.
"""

from __future__ import annotations

import base64
import io
import math
import string
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.llm.batches import map_rows, materialize_low_resource
from offerline.llm.documents import sanitize_text
from offerline.operators.joins import lookup_join
from offerline.sources.files import Folder, escape_glob

ARCHIVE_SUFFIX = ".warc.zst"
# Constants defined by the .warc.zst and WARC 1.1 specifications.
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A skippable frame begins with its magic number and its size.
_FRAME_HEADER_FORMAT = "<II"
# Maximum payload bytes per record sampled for dictionary training. Archived records are never truncated.
_SAMPLE_BYTES = 2**15
_RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, page_id bigint, url string, "
    "declared_digest string, refers_to_record string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    sample_size: int = 1000,
    dictionary_bytes: int = 2**16,
    level: int = 3,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, one file per partition, and return an index.

    The index has ``page_id``, ``record_type``, ``archive`` and the frame's ``offset`` and ``length``. Payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response and the
    rest as revisits. The dictionary is trained on about ``sample_size`` records and omitted if there are too few.
    Files appear only once complete, and a retried task overwrites its own file. The folder must not already
    contain archives.

    Null html becomes an empty payload. A null or empty URL is written as ``about:blank``, and characters not
    allowed in a header are percent-encoded. Null ids sort first. Duplicate rows produce identical
    records, and rows that tie for the largest id are all responses. Other columns are ignored.
    """
    target = Folder(pages.sparkSession, folder)
    if target.find(f"*{ARCHIVE_SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives.")
    target.create()
    folder_uri = target.uri()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    captures = _prepare_captures(pages)
    dictionary = _train_dictionary(captures, date, sample_size, dictionary_bytes)

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        if (first := next(rows, None)) is not None:
            filename = f"pages-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
            yield from _write_archive(
                chain([first], rows), folder_uri, filename, date, dictionary, level
            )

    schema = "page_id bigint, record_type string, archive string, offset bigint, length bigint"
    return materialize_low_resource(
        map_rows(_with_originals(captures, min_revisit_bytes), write_partition, schema)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from the folder's archives. A corrupt archive fails the job.

    Each row has ``archive``, ``record_id``, ``record_type``, ``page_id``, ``url``, the ``declared_digest`` in hex and
    the ``payload``. A revisit has a null payload and references its response through ``refers_to_record``.
    """
    files = spark.read.load(
        escape_glob(folder), "binaryFile", pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    paths = files.select(F.col("_metadata.file_path").alias("address"))
    return map_rows(
        paths,
        lambda rows: chain.from_iterable(_read_archive(**row) for row in rows),
        _RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns``, such as the payload, from its response, and add that page id as ``refers_to``.

    These values are null if the response is missing from ``records``. The input is scanned multiple times.
    """
    referenced_ids = records.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    responses = (
        records.filter("record_type = 'response'")
        .join(referenced_ids, "record_id")
        .dropDuplicates(["record_id"])
    )
    originals = responses.select(
        F.col("record_id").alias("holder"),
        F.struct("page_id", *columns).alias("original"),
    )
    keyed_records = records.withColumn(
        "holder", F.coalesce("refers_to_record", "record_id")
    )
    is_revisit = F.col("record_type") == "revisit"
    resolved = {
        name: F.when(is_revisit, F.col("original")[name]).otherwise(F.col(name))
        for name in columns
    }
    resolved["refers_to"] = F.when(is_revisit, F.col("original.page_id"))
    return (
        lookup_join(
            keyed_records, materialize_low_resource(originals), ["holder"], "left"
        )
        .withColumns(resolved)
        .drop("holder", "original")
    )


def _prepare_captures(pages: DataFrame) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("bigint"), sanitize_text("url"), payload.alias("payload")
    )
    # SHA-1 collisions can be crafted, so payload deduplication also compares a second hash.
    return captures.withColumns(
        {"digest": F.sha1("payload"), "check": F.xxhash64("payload")}
    )


def _with_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` that each capture duplicates, if any. Finding them shuffles digests, not payloads."""
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest", "check")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    joined = lookup_join(
        captures, materialize_low_resource(originals), ["digest", "check"], "left"
    )
    is_different_page = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return joined.withColumn("original", F.when(is_different_page, F.col("original")))


def _train_dictionary(
    captures: DataFrame, date: str, sample_size: int, dictionary_bytes: int
) -> bytes | None:
    stride = max(math.ceil(captures.count() / sample_size), 1)
    sample = captures.filter(F.pmod(F.xxhash64("page_id", "url"), stride) == 0)
    sample = sample.withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_BYTES)
    ).limit(sample_size)
    records = [
        _build_page_record({**row.asDict(), "original": None}, date)
        for row in sample.collect()
    ]
    dictionary_bytes = min(dictionary_bytes, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, records, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few records, in which case a dictionary would not help anyway.
        return None


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts)))}>"


def _encode_target_uri(url: str) -> str:
    return quote(url, safe=string.punctuation) or "about:blank"


def _get_record_type(page: dict) -> str:
    return "response" if page["original"] is None else "revisit"


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": _get_record_type(page),
        "WARC-Record-ID": _make_record_id(
            date, page["digest"], page["page_id"], page["url"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original is None:
        return _serialize_record(headers, http_headers.encode() + payload)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            date, page["digest"], original["page_id"], original["url"]
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(headers, http_headers.encode())


def _build_warcinfo_record(folder_uri: str, filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, folder_uri, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: offerline\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_archive(
    pages: Iterator[dict],
    folder_uri: str,
    filename: str,
    date: str,
    dictionary: bytes | None,
    level: int,
) -> Iterator[dict]:
    """Stream the pages into one archive and yield their index entries."""
    fs, root = FileSystem.from_uri(folder_uri)
    temp_path = f"{root}/_{uuid.uuid4().hex}.open"
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        level, dict_data=zstd_dict, write_checksum=True
    ).compress
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as out:
        if dictionary:
            compressed_dict = zstandard.ZstdCompressor(
                level, write_checksum=True
            ).compress(dictionary)
            out.write(
                struct.pack(
                    _FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed_dict)
                )
                + compressed_dict
            )
        out.write(compress(_build_warcinfo_record(folder_uri, filename, date)))
        for page in pages:
            entry = {
                "page_id": page["page_id"],
                "record_type": _get_record_type(page),
                "archive": f"{folder_uri}/{filename}",
            }
            yield {
                **entry,
                "offset": out.tell(),
                "length": out.write(compress(_build_page_record(page, date))),
            }
    fs.move(temp_path, f"{root}/{filename}")


def _read_dictionary(source: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    """Read the file's leading dictionary, if any, and leave the stream positioned at the first record."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, source.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_MAGIC:
        source.seek(0)
        return None
    content = source.read(size)
    is_compressed = content.startswith(zstandard.FRAME_HEADER)
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(content) if is_compressed else content
    )


def _decompress_frames(source: BinaryIO) -> Iterator[bytes]:
    """Yield the decompressed content of each frame, verifying its checksum."""
    decompressor = zstandard.ZstdDecompressor(_read_dictionary(source))
    buffer = b""
    while buffer := buffer or source.read(io.DEFAULT_BUFFER_SIZE):
        frame = decompressor.decompressobj()
        chunks = [frame.decompress(buffer)]
        while not frame.eof:
            if not (buffer := source.read(io.DEFAULT_BUFFER_SIZE)):
                raise ValueError("The archive ends inside a record.")
            chunks.append(frame.decompress(buffer))
        buffer = frame.unused_data
        yield b"".join(chunks)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its headers, keyed by lowercase name, and its content block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or rest[int(headers["content-length"]) :] != b"\r\n\r\n"
    ):
        raise ValueError(
            "A frame of the archive does not hold exactly one WARC record."
        )
    return headers, rest[:-4]


def _read_archive(address: str) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(quote(address, safe=string.punctuation))
    with fs.open_input_file(path) as source:
        for headers, block in map(
            _parse_record, _decompress_frames(io.BufferedReader(source, 2**22))
        ):
            if headers["warc-type"] not in ("response", "revisit"):
                continue
            algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
            yield {
                "archive": address,
                "record_id": headers["warc-record-id"],
                "record_type": headers["warc-type"],
                "page_id": (
                    int(headers["warc-page-id"]) if "warc-page-id" in headers else None
                ),
                "url": headers["warc-target-uri"],
                "declared_digest": (
                    base64.b32decode(digest).hex() if algorithm == "sha1" else None
                ),
                "refers_to_record": headers.get("warc-refers-to"),
                "payload": (
                    block.partition(b"\r\n\r\n")[2]
                    if headers["warc-type"] == "response"
                    else None
                ),
            }
