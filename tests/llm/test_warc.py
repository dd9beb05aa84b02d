"""Tests for WARC round trips and for parsing hand-built archives. Some archives are intentionally corrupted."""

import hashlib
import io
import os
import struct
from pathlib import Path
from random import Random

import pytest
import zstandard
from pyspark import TaskContext

from studyfacts.functions import sql
from studyfacts.llm import warc
from studyfacts.llm.warc_format import read_records
from studyfacts.operators.rows import create_small_dataframe
from tests.llm.support import sort_by_repr, generate_text, with_conflicting_columns
from tests.support import rows, collect_sorted_tuples

WARC_HEADER = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
VALID_RECORD = WARC_HEADER + b"Content-Length: 5\r\n\r\nhello\r\n\r\n"


def make_pages_df(spark, pages):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, pages, "page_id bigint, url string, html string"
        ).repartition(2)
    )


def compress_zstd_frame(record: bytes, **compressor_options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **compressor_options).compress(
        record
    )


def read(archive: bytes, max_record_bytes: int = 2**20):
    return list(read_records(io.BytesIO(archive), max_record_bytes))


@pytest.mark.parametrize("broadcast_rows", [1000, -1], ids=["broadcast", "salted"])
def test_round_trip_deduplicates_large_payloads_as_revisits_of_last_page(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(sql, "BROADCAST_ROWS", broadcast_rows)
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    long_html = generate_text(Random(0), 200_000)
    header_injection = "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit"
    pages = [
        (1, "http://a/1", large_html),
        (9, "http://a/ü 9", large_html),
        (-5, None, large_html),
        (-5, None, large_html),
    ]
    pages += [
        (None, "", large_html),
        (2, "u", small_html),
        (3, "u", small_html),
        (4, header_injection, header_injection),
        (6, "u", None),
        (7, "u", long_html),
    ]
    output_dir = str(tmp_path / "an odd %20 name")
    warc.write_archives(make_pages_df(spark, pages), output_dir)
    records_df = warc.read_archives(spark, output_dir).selectExpr(
        warc.extract_page_id("headers['warc-record-id']") + " AS page_id",
        "headers['warc-type']",
        warc.extract_page_id("headers['warc-refers-to']") + " AS refers_to",
        "headers['warc-refers-to-target-uri']",
        "payload",
        "payload_digest",
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 9, "http://a/%C3%BC%209", b"")
            if page_id in (1, -5)
            else ("response", None, None, payload)
        )
        expected.append((page_id, *record_fields, hashlib.sha1(payload).hexdigest()))
    assert collect_sorted_tuples(records_df) == sort_by_repr(expected)


def test_writes_one_dictionary_per_archive_and_one_frame_per_record(spark, tmp_path):
    rng, output_dir = Random(1), str(tmp_path / "out")
    pages = [
        (n, f"http://a/{n}", f"<html><body>{generate_text(rng, 150)}</body></html>")
        for n in range(600)
    ]
    archives = rows(
        warc.write_archives(
            make_pages_df(spark, pages), output_dir, archive_bytes=100_000
        )
    )
    assert len(archives) > 2 and sum(archive["records"] for archive in archives) == 600

    last_record = max(
        rows(warc.read_archives(spark, output_dir)), key=lambda record: record["offset"]
    )
    data = Path(last_record["path"].removeprefix("file:")).read_bytes()
    magic, size = struct.unpack("<II", data[:8])
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    frame = data[
        last_record["offset"] : last_record["offset"] + last_record["frame_bytes"]
    ]
    assert magic == 0x184D2A5D
    assert (
        zstandard.ZstdDecompressor(dictionary)
        .decompress(frame)
        .endswith(last_record["payload"] + b"\r\n\r\n")
    )
    assert read(frame)[0].error


def test_task_retry_writes_each_record_exactly_once(spark, tmp_path, monkeypatch):
    page_record = warc._page_record

    def crash_on_first_attempt(page, captured_at):
        if page["page_id"] == 150 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return page_record(page, captured_at)

    monkeypatch.setattr(warc, "_page_record", crash_on_first_attempt)
    monkeypatch.setattr(warc, "_EXAMPLE_BYTES", 1000)
    pages_df = spark.range(0, 200, 1, 2).selectExpr(
        "id AS page_id", "'u' AS url", "sha2(string(id), 512) AS html"
    )
    warc.write_archives(pages_df, str(tmp_path / "out"), archive_bytes=10_000)
    page_ids_df = warc.read_archives(spark, str(tmp_path / "out")).selectExpr(
        warc.extract_page_id("headers['warc-record-id']")
    )
    assert sorted(collect_sorted_tuples(page_ids_df)) == [
        (n,) for n in range(200)
    ] and list(tmp_path.glob("out/.*.unfinished"))


def test_accepts_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        collect_sorted_tuples(warc.write_archives(make_pages_df(spark, []), output_dir))
        == collect_sorted_tuples(warc.read_archives(spark, output_dir))
        == []
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, []), output_dir)


def test_reads_uncompressed_dictionaries_skippable_frames_and_unsized_frames():
    samples = [VALID_RECORD + generate_text(Random(n), 30).encode() for n in range(200)]
    dictionary = zstandard.train_dictionary(2048, samples)
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    skippable_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    zero_filled_record = (
        WARC_HEADER
        + b"X: a\r\n b\r\nX: c\r\nContent-Length: 400000\r\n\r\n"
        + bytes(400_000)
        + b"\r\n\r\n"
    )
    first, second = read(
        dictionary_frame
        + compress_zstd_frame(VALID_RECORD, dict_data=dictionary)
        + skippable_frame
        + compress_zstd_frame(zero_filled_record, write_content_size=False)
    )
    assert (first.offset, first.payload) == (len(dictionary_frame), b"hello")
    assert (second.headers["x"], second.payload) == ("a b, c", bytes(400_000))


@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (compress_zstd_frame(VALID_RECORD.replace(b"1.0", b"9.9")), "version"),
        (
            compress_zstd_frame(VALID_RECORD.replace(b"WARC-Date", b"Other")),
            "lacks warc-date",
        ),
        (
            compress_zstd_frame(VALID_RECORD.replace(b"Length: 5", b"Length: 6")),
            "content-length",
        ),
        (
            compress_zstd_frame(VALID_RECORD.replace(b"Length: 5", b"Length: five")),
            "content-length",
        ),
        (compress_zstd_frame(VALID_RECORD[:-2]), "content-length"),
        (compress_zstd_frame(VALID_RECORD + VALID_RECORD), "content-length"),
        (
            compress_zstd_frame(
                VALID_RECORD.replace(b"Content-", b"stray\r\nContent-")
            ),
            "no colon",
        ),
        (
            compress_zstd_frame(
                VALID_RECORD.replace(
                    b"Content-",
                    b"WARC-Block-Digest: sha1:" + b"A" * 32 + b"\r\nContent-",
                )
            ),
            "block-digest",
        ),
        (
            compress_zstd_frame(
                VALID_RECORD.replace(
                    b"Content-", b"WARC-Payload-Digest: md5:?\r\nContent-"
                )
            ),
            "payload-digest",
        ),
        (compress_zstd_frame(VALID_RECORD)[:-4] + b"oops", "checksum"),
        (compress_zstd_frame(bytes(2**21)), "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, complaint):
    before, corrupt_record, after = read(
        compress_zstd_frame(VALID_RECORD) + damaged + compress_zstd_frame(VALID_RECORD)
    )
    assert complaint in corrupt_record.error and corrupt_record.payload is None
    assert before.payload == after.payload == b"hello"


@pytest.mark.parametrize(
    "tail",
    [
        compress_zstd_frame(VALID_RECORD)[:-9],
        compress_zstd_frame(VALID_RECORD)[:2],
        b"not a frame",
    ],
    ids=["cut", "stub", "junk"],
)
def test_framing_error_stops_reading_archive(tail):
    valid_record, corrupt_record = read(compress_zstd_frame(VALID_RECORD) + tail)
    assert valid_record.payload == b"hello" and "unreadable" in corrupt_record.error


def test_corrupt_record_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(
        compress_zstd_frame(VALID_RECORD) + compress_zstd_frame(VALID_RECORD[:-2])
    )
    with pytest.raises(Exception, match=r"a\.warc\.zst, byte \d+: content-length"):
        warc.read_archives(spark, str(tmp_path)).count()
    permissive_df = warc.read_archives(spark, str(tmp_path), strict=False)
    assert collect_sorted_tuples(
        permissive_df.selectExpr("error IS NULL", "payload")
    ) == [(False, None), (True, b"hello")]
