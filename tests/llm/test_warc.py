import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from clickloom.llm import queries, warc
from tests.compare import create_df
from tests.llm.samples import LONG_TEXT, assert_matches_table_sql, generate_text

PAGE_SCHEMA = (
    "page_id long, url string, html string, payload long, original long, content long"
)


def _build_warc_record(
    block: bytes = b"made up", **header_overrides: str | None
) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2024-01-01T00:00:00Z",
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in header_overrides.items()}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def _outcomes(archive: bytes, **parse_options: int) -> list:
    return [
        row.get("error") or row["payload"]
        for row in warc.parse_archive(archive, **parse_options)
    ]


@pytest.mark.parametrize("stored", [bytes, zstandard.compress])
def test_loads_zstd_dictionary_from_leading_frame(stored):
    blocks = [generate_text(n, 50).encode() for n in range(200)] + [
        b"\0" * 400_000,
        b"",
    ]
    dictionary = zstandard.train_dictionary(
        4096, [_build_warc_record(block) for block in blocks[:200]]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = _build_skippable_frame(0x184D2A53, b"extension").join(
        compressor.compress(_build_warc_record(b)) for b in blocks
    )
    assert (
        _outcomes(
            _build_skippable_frame(0x184D2A5D, stored(dictionary.as_bytes())) + frames
        )
        == blocks
    )
    assert all("ictionary" in error for error in _outcomes(frames))


# Deliberately invalid records.
@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (_build_warc_record(Content_Length="6"), "Content-Length"),
        (_build_warc_record(Content_Length="-7"), "Content-Length"),
        (_build_warc_record(WARC_Date=None), "missing header warc-date"),
        (
            _build_warc_record(WARC_Block_Digest="sha1:" + "A" * 32),
            "block does not match",
        ),
        (_build_warc_record(WARC_Payload_Digest="sha1:?"), "malformed digest"),
        (_build_warc_record().replace(b"WARC/1.0", b"HTTP/1.0"), "version"),
        (_build_warc_record().replace(b"WARC-Type:", b"WARC Type"), "malformed header"),
        (_build_warc_record()[:-2] + b"..", "blank line"),
        (_build_warc_record() * 2, "Content-Length"),
        (_build_warc_record(b"x" * 2000), "more than 1000"),
    ],
    ids=range(10),
)
def test_reports_invalid_record_and_continues_parsing(record, complaint):
    error, payload = _outcomes(
        zstandard.compress(record) + zstandard.compress(_build_warc_record()),
        max_record_bytes=1000,
    )
    assert complaint in error and payload == b"made up"


def test_accepts_folded_headers_and_hex_digests():
    digest = "SHA256:" + hashlib.sha256(b"made up").hexdigest()
    fields = warc.parse_record(
        _build_warc_record(WARC_Block_Digest=digest, Note="one\r\n\ttwo")
    )
    assert dict(fields["headers"])["note"] == "one two"


def test_corrupt_file_fails_job_only_in_strict_mode(spark, tmp_path):
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(
        _build_warc_record()
    )
    (tmp_path / "a.warc.zst").write_bytes(
        valid_frame[:-1] + b"?" + valid_frame + valid_frame[:-5]
    )
    rows = (
        warc.read_archives(spark, str(tmp_path), strict=False)
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in rows] == [None, b"made up", None]
    assert "checksum" in rows[0].error and "ends inside" in rows[2].error
    with pytest.raises(PythonException, match="a.warc.zst at byte 0"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_pages_round_trip_with_revisit_records(spark, tmp_path):
    html_at_threshold = "é" * 500
    html_below_threshold = "x" * 999
    pages = {
        1: None,
        2: "",
        3: html_at_threshold,
        4: html_at_threshold,
        5: html_at_threshold,
        6: html_below_threshold,
        7: html_below_threshold,
        8: LONG_TEXT,
        9: "\r\n\r\nWARC/1.1",
    }
    pages |= {n: generate_text(n, 300) for n in range(10, 150)}
    urls = {1: None, 2: "http://example.com/a b\r\nInjected: é"}
    rows = [
        (n, urls.get(n, "http://example.com/"), html, 0, 0, 0)
        for n, html in pages.items()
    ]
    rows += [rows[3], (None, "", "no id", 0, 0, 0)]
    create_df(spark, rows, PAGE_SCHEMA).repartition(2).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert sorted(
        map(tuple, queries.archived_pages(spark, str(tmp_path)).collect())
    ) == [
        (
            n,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *(("revisit", 5) if n in (3, 4) else ("response", None)),
        )
        for n, payload in ((n, (html or "").encode()) for n, html in pages.items())
    ]

    warc.write_archives(
        create_df(spark, rows, PAGE_SCHEMA).coalesce(1), str(tmp_path / "out")
    )
    records = warc.read_archives(spark, str(tmp_path / "out")).collect()
    uris = {int(record.headers["page-id"]): record.target_uri for record in records}
    assert (uris[1], uris[2]) == (
        "urn:page:1",
        "http://example.com/a%20b%0D%0AInjected:%20%C3%A9",
    )
    content = max(
        (path.read_bytes() for path in (tmp_path / "out").glob("*.warc.zst")), key=len
    )
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        io.BytesIO(content), read_across_frames=True
    )
    assert magic == 0x184D2A5D and reader.readall().count(b"WARC-Record-ID") > 100


def test_empty_table_returns_no_records(spark, tmp_path):
    create_df(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0


def test_archived_pages_match_sql_on_sample_data(spark, sample_dir):
    assert_matches_table_sql(
        queries.archived_pages(spark, sample_dir),
        queries.ARCHIVED_PAGES_SQL,
        sample_dir,
        "pages",
    )
