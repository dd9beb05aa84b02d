"""Read and write web pages as Zstandard-compressed WARC archives (``.warc.zst``)."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studyfacts.functions.sql import to_columns
from studyfacts.llm.buffers import Batches, split_batches
from studyfacts.llm.files import create_file, list_files, new_output, open_file
from studyfacts.llm.warc_format import (
    CorruptArchiveError,
    compute_digest,
    read_records,
    serialize_record,
    start_archive,
)
from studyfacts.operators.rows import join_evenly, materialize_for_join
from studyfacts.scratch import checkpoint

RECORD_COLUMNS = (
    "path string, offset bigint, frame_bytes bigint, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, payload_digest string, error string"
)

_PAGE_URN = "urn:x-page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 2**15
_EXAMPLE_BYTES = 2**20
_BATCH_BYTES = 2**22


def extract_page_id(record_id: str) -> str:
    """Return SQL that extracts the page id from a record id generated by ``write_archives``, or null for other ids."""
    return (
        f"try_cast(regexp_extract({record_id}, '^<{_PAGE_URN}(-?[0-9]+):') AS bigint)"
    )


def read_archives(
    spark: SparkSession, folder: str, strict: bool = True, largest_record: int = 2**30
) -> DataFrame:
    """Read the ``*.warc.zst`` files in ``folder`` into one row per record, with schema ``RECORD_COLUMNS``.

    Each task streams its archives: it loads the dictionary from the leading skippable frame, decompresses one
    frame per record, and validates the frame checksum, WARC version, required headers, content length and
    digests. ``payload`` is the HTTP body, or the whole content block for non-HTTP records. ``payload_digest``
    is the record's declared digest in hex; for a revisit record it is the digest of the referenced payload.

    If ``strict``, a record that is corrupt or declares more than ``largest_record`` bytes fails the job.
    Otherwise it becomes a row with only its location and an ``error``. A folder with no archives, or only
    empty ones, produces no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_COLUMNS))

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as stream:
                for record in read_records(stream, largest_record):
                    if record.error and strict:
                        raise CorruptArchiveError(
                            f"{path}, byte {record.offset}: {record.error}"
                        )
                    rows.append({"path": path, **record._asdict()})
                    buffered_bytes += record.frame_bytes + len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return list_files(spark, folder, "*.warc.zst").mapInArrow(
        read_partition, RECORD_COLUMNS
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per ``page_id``, ``url``, ``html`` row to a new ``folder`` and return one row per archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as a response, and the others as revisit records that reference it and store no payload. Duplicates are found
    by digest, without shuffling payloads. Each task writes its own archives and rolls over to a new file after
    ``archive_bytes``.

    Null html becomes an empty payload, and a missing url becomes ``about:blank``. Characters not allowed in a URI
    are percent-encoded. A page with a null id is always a response. Duplicate rows each produce a record of the
    same type. Other columns are ignored, and empty input produces a folder with no archives.
    """
    pages = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "coalesce(nullif(make_valid_utf8(url), ''), 'about:blank') AS url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS digest")
    joined_df = pages.join(
        materialize_for_join(_find_revisits(pages, min_revisit_bytes)),
        ["page_id", "digest"],
        "left",
    )

    with new_output(pages.sparkSession, folder) as output_path:

        def write_partition(batches: Batches) -> Batches:
            rows = chain.from_iterable(
                batch.to_pylist()
                for batch in split_batches(batches, "payload", _BATCH_BYTES)
            )
            prefix = f"{output_path}/pages-{TaskContext.get().partitionId():06d}"
            for archive in _write_rolling_archives(
                (_page_record(row, captured_at) for row in rows), prefix, archive_bytes
            ):
                yield pa.RecordBatch.from_pylist([archive])

        return checkpoint(
            joined_df.mapInArrow(
                write_partition, "path string, records bigint, bytes bigint"
            )
        )


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the ``page_id`` and ``digest`` of each revisit, with the id and url of its ``original`` page."""
    candidates_df = checkpoint(
        pages.where(f"length(payload) >= {min_revisit_bytes:d}").select(
            "page_id", "url", "digest"
        )
    )
    originals_df = candidates_df.groupBy("digest").agg(
        *to_columns("max(struct(page_id, url)) AS original", "count(*) AS copies")
    )
    duplicates_df = join_evenly(
        candidates_df.drop("url"),
        checkpoint(originals_df.where("copies > 1")),
        ["digest"],
        spread_by="page_id",
    )
    return (
        duplicates_df.where("page_id != original.page_id")
        .select("page_id", "digest", "original")
        .distinct()
    )


def _page_record(page: Mapping, captured_at: str) -> bytes:
    def format_record_id(row: Mapping) -> str:
        return f"<{_PAGE_URN}{'' if row['page_id'] is None else row['page_id']}:{page['digest'][:8].hex()}>"

    def encode_uri(row: Mapping) -> str:
        return quote(row["url"], safe=string.punctuation)

    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": format_record_id(page),
        "WARC-Date": captured_at,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": compute_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = format_record_id(original)
        headers["WARC-Refers-To-Target-URI"] = encode_uri(original)
        headers["WARC-Refers-To-Date"] = captured_at
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return serialize_record(
        headers, http_head.encode() + (b"" if original else payload)
    )


def _take_up_to_bytes(records: Iterable[bytes], byte_budget: int) -> Iterator[bytes]:
    """Yield records until their total size reaches or exceeds ``byte_budget``."""
    for record in records:
        yield record
        byte_budget -= len(record)
        if byte_budget <= 0:
            return


def _write_rolling_archives(
    records: Iterator[bytes], prefix: str, archive_bytes: int
) -> Iterator[dict]:
    """Write all records to size-based rolling archives, each with a dictionary trained on its first records."""
    for archive_index in count():
        samples = list(_take_up_to_bytes(records, min(_EXAMPLE_BYTES, archive_bytes)))
        if not samples:
            return
        path = f"{prefix}-{archive_index:04d}.warc.zst"
        with create_file(path) as stream:
            compressor = start_archive(stream, samples, _DICTIONARY_BYTES)
            for num_written, record in enumerate(chain(samples, records), 1):
                stream.write(compressor.compress(record))
                if num_written >= len(samples) and stream.tell() >= archive_bytes:
                    break
            size = stream.tell()
        yield {"path": path, "records": num_written, "bytes": size}
