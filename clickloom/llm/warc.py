"""Read and write Zstandard-compressed WARC archives (.warc.zst), following the IIPC specification.

A file may start with a skippable frame containing an optionally compressed dictionary. Each
record is stored in its own frame. Other skippable frames are extensions, which readers ignore.
"""

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.corpus import Batches, map_batches, deduplicate_by_id
from clickloom.llm.staging import read_binary_files, write_binary_files
from clickloom.operators.skew import join_lookup

EXTENSION = ".warc.zst"
FILE_BYTES = 16 << 20
MAX_RECORD_BYTES = 1 << 30

# Magic numbers for a Zstandard frame, a skippable frame (the low four bits may vary) and the
# dictionary frame.
_FRAME = 0xFD2FB528
_SKIPPABLE = 0x184D2A50
_DICTIONARY = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")
_EMPTY_SKIPPABLE_FRAME = _SKIPPABLE_HEADER.pack(_SKIPPABLE, 0).decode("ascii")
_RLE_BLOCK_TYPE = 1
_DICTIONARY_BYTES = 64 << 10
_MAX_DICTIONARY_BYTES = 8 << 20
_TRAINING_BYTES = 2 << 20

_BLANK_LINE = b"\r\n\r\n"
_SUPPORTED_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "warc-date", "warc-type", "content-length")
_HEADER_FIELD_PATTERN = re.compile(rb"([!#-'*+\-.0-9A-Z^-z|~]+):(.*)", re.DOTALL)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ROWS_PER_BATCH, _BYTES_PER_BATCH = 2000, 4 << 20

_RECORDS_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_RECORDS_DDL = """file string, offset long, record_id string, record_type string, target_uri string,
    refers_to string, payload_digest string, headers map<string, string>, payload binary,
    error string"""


class InvalidArchiveError(ValueError):
    pass


def _find_frame_end(content: memoryview, start: int) -> int:
    """Return the end offset of the frame at `start`, reading only its frame and block headers."""
    magic = int.from_bytes(content[start : start + 4], "little")
    if magic & ~0xF == _SKIPPABLE:
        end = start + 8 + int.from_bytes(content[start + 4 : start + 8], "little")
    elif magic == _FRAME:
        frame_header = bytes(content[start : start + 18])
        end = start + zstandard.frame_header_size(frame_header)
        is_last_block = False
        while not is_last_block and end <= len(content):
            block_header = int.from_bytes(content[end : end + 3], "little")
            is_last_block = block_header & 1
            end += 3 + (
                1 if block_header >> 1 & 3 == _RLE_BLOCK_TYPE else block_header >> 3
            )
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise InvalidArchiveError("no Zstandard frame starts here")
    if end > len(content):
        raise InvalidArchiveError("the file ends inside a frame")
    return end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: memoryview, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise InvalidArchiveError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _create_dictionary_decompressor(
    dict_data: memoryview,
) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dict_data[:4], "little") == _FRAME:
        dict_data = _decompress_frame(
            zstandard.ZstdDecompressor(), dict_data, _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(bytes(dict_data)))


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse WARC headers, lowercasing names and joining repeated headers' values with commas."""
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", raw_headers).split(b"\r\n")
    if version not in _SUPPORTED_VERSIONS:
        raise InvalidArchiveError("the record does not start with a WARC version")
    headers: dict[str, str] = {}
    for line in lines:
        if not (field := _HEADER_FIELD_PATTERN.fullmatch(line)):
            raise InvalidArchiveError(f"malformed header {line[:60]!r}")
        name, value = field[1].decode().lower(), field[2].strip().decode(
            errors="replace"
        )
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise InvalidArchiveError(f"missing header {missing[0]}")
    return headers


def _parse_digest(digest_header: str | None) -> tuple[str, bytes] | None:
    """Parse a base32 or hex digest into (algorithm, value); return None for unknown algorithms."""
    algorithm, _, value = (digest_header or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        raise InvalidArchiveError(f"malformed digest {digest_header[:80]}") from None


def _check_digest(digest_header: str | None, content: bytes, part_name: str) -> None:
    declared = _parse_digest(digest_header)
    if declared and hashlib.new(declared[0], content).digest() != declared[1]:
        raise InvalidArchiveError(f"the {part_name} does not match its digest")


def parse_record(record: bytes) -> dict:
    """Validate a record's headers, length, terminator and digests, and return its fields."""
    raw_headers, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    length = headers["content-length"]
    if not re.fullmatch(r"[0-9]{1,18}", length) or int(length) + len(
        _BLANK_LINE
    ) != len(body):
        raise InvalidArchiveError(
            f"Content-Length is {length[:20]}, but {len(body) - 4} bytes follow"
        )
    if not body.endswith(_BLANK_LINE):
        raise InvalidArchiveError("the record does not end with a blank line")
    block = body[: int(length)]
    _check_digest(headers.get("warc-block-digest"), block, "block")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if headers["warc-type"] == "revisit":
        declared = _parse_digest(headers.get("warc-payload-digest"))
        payload = None
        digest = declared[1].hex() if declared and declared[0] == "sha1" else None
    else:
        if "warc-truncated" not in headers:
            _check_digest(headers.get("warc-payload-digest"), payload, "payload")
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "headers": list(headers.items()),
        "payload": payload,
    }


def parse_archive(
    content: bytes, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[dict]:
    """Yield each record's frame `offset` with either its parsed fields or an `error`.

    Parsing continues after an invalid record unless the end of its frame cannot be determined.
    """
    content = memoryview(content)
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(content):
        end = len(content)
        try:
            end = _find_frame_end(content, start)
            magic = int.from_bytes(content[start : start + 4], "little")
            if magic == _FRAME:
                record = _decompress_frame(
                    decompressor, content[start:end], max_record_bytes
                )
                yield {"offset": start, **parse_record(record)}
            elif magic == _DICTIONARY and start == 0:
                decompressor = _create_dictionary_decompressor(
                    content[_SKIPPABLE_HEADER.size : end]
                )
        except (InvalidArchiveError, zstandard.ZstdError) as error:
            yield {"offset": start, "error": str(error)}
        start = end


def _parse_archive_batches(
    strict: bool, max_record_bytes: int, batches: Batches
) -> Batches:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in parse_archive(content.as_buffer(), max_record_bytes):
                if strict and "error" in row:
                    raise InvalidArchiveError(
                        f"{path} at byte {row['offset']}: {row['error']}"
                    )
                rows.append({"file": path, **row})
                buffered_bytes += len(row.get("payload") or b"")
                if len(rows) >= _ROWS_PER_BATCH or buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_ARROW_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_ARROW_SCHEMA)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the .warc.zst files at `path`, one row per record. Empty files produce no rows.

    `payload` is the record block without its HTTP headers, or null for a revisit record.
    `payload_digest` is the hex SHA-1 of the full payload, and `headers` has lowercase keys. An
    invalid record fails the job if `strict` is set; otherwise it produces a row with only `file`,
    `offset` and `error` populated.
    """
    files = read_binary_files(spark, path, EXTENSION)
    return map_batches(
        files, partial(_parse_archive_batches, strict, max_record_bytes), _RECORDS_DDL
    )


def _make_record_id(page_id: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{date}').urn}>"


def _format_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _format_record(
    page_id: int, url: str | None, payload: bytes, original_id: int | None, date: str
) -> bytes:
    is_revisit = original_id is not None and original_id != page_id
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d%b%b" % (
        len(payload),
        _BLANK_LINE,
        b"" if is_revisit else payload,
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            url or f"urn:page:{page_id}", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": _format_digest(payload),
        "WARC-Block-Digest": _format_digest(block),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original_id, date),
        }
    header_text = "".join(f"\r\n{name}: {value}" for name, value in headers.items())
    return b"".join(
        (_SUPPORTED_VERSIONS[-1], header_text.encode(), _BLANK_LINE, block, _BLANK_LINE)
    )


def compress_records(records: list[bytes]) -> bytes:
    """Compress records into an archive, training a dictionary on them if there are enough."""
    samples = [record[:_DICTIONARY_BYTES] for record in records]
    samples = samples[:: sum(map(len, samples)) // _TRAINING_BYTES + 1]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, steps=1
        )
    except zstandard.ZstdError:
        dictionary, frames = None, []
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        frames = [
            _SKIPPABLE_HEADER.pack(_DICTIONARY, len(compressed_dict)),
            compressed_dict,
        ]
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join((*frames, *map(compressor.compress, records)))


def _encode_archive_batches(date: str, file_bytes: int, batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "payload", file_bytes):
        columns = (
            batch[name].to_pylist()
            for name in ("page_id", "url", "payload", "original")
        )
        records = [_format_record(*page, date) for page in zip(*columns)]
        yield pa.record_batch({"chunk": [compress_records(records)]})


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write `page_id`, `url` and `html` to a new folder, one record per page with a Page-ID header.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the largest id
    is written as a response record and the others as revisit records that refer to it. A null
    `html` becomes an empty payload, a null or empty `url` becomes `urn:page:<id>`, and characters
    not allowed in a URI are percent-encoded. Each file holds about `file_bytes` of payloads or a
    single larger page. See `corpus` for how null ids, duplicate ids and extra columns are handled.
    Empty input produces a folder that reads back as zero records.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    originals = (
        hashed_pages.filter(F.octet_length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    pages_with_original = join_lookup(
        hashed_pages, originals, ["content"], "left"
    ).drop("content")
    files = map_batches(
        pages_with_original,
        partial(_encode_archive_batches, date, file_bytes),
        "chunk binary",
    )
    write_binary_files(files, folder, EXTENSION, _EMPTY_SKIPPABLE_FRAME, 1)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the referenced record's `columns`, or null if there is none."""
    referenced_ids = (
        records.select(F.col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals = records.join(referenced_ids, "record_id").select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    revisits = join_lookup(
        records.filter("refers_to IS NOT NULL"), originals, ["refers_to"], "left"
    )
    return revisits.unionByName(
        records.filter("refers_to IS NULL"), allowMissingColumns=True
    )
