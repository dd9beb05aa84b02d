"""Serialization and parsing of WARC 1.1 records and Zstandard-compressed WARC archives.

An archive may start with a skippable frame containing a compression dictionary, followed by one frame per
record. Each record can therefore be decompressed from its offset, and a corrupt record does not affect the others.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Zstandard magic numbers: regular frame, dictionary, skippable frames, and the skippable frame for a dictionary.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)
_SKIPPABLE_FRAME_MAGICS = {
    struct.pack("<I", magic) for magic in range(0x184D2A50, 0x184D2A60)
}
_DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_DIGEST_BYTES = {"md5": 16, "sha1": 20, "sha256": 32, "sha512": 64}
_BLANK_LINE = b"\r\n\r\n"
_RLE_BLOCK_TYPE = 1


class CorruptArchiveError(ValueError):
    """Raised when the data is not valid Zstandard or WARC."""


class Record(NamedTuple):
    """One archive frame: a parsed record with lowercase header names, or an ``error`` if it is corrupt."""

    offset: int
    frame_bytes: int
    headers: dict[str, str] | None = None
    http_headers: dict[str, str] | None = None
    payload: bytes | None = None
    payload_digest: str | None = None
    error: str | None = None


def compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        _SUPPORTED_VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def start_archive(
    stream: BinaryIO, samples: Sequence[bytes], dictionary_bytes: int
) -> zstandard.ZstdCompressor:
    """Write a dictionary trained on ``samples``, if there are enough, and return the compressor for the records."""
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, list(samples), k=256, d=8
        )
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(write_checksum=True)
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(
        _DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Decode an archive frame by frame, stopping if corruption makes the next frame boundary impossible to find."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            frame = _read_frame(stream, magic, max_record_bytes)
            if magic == _DICTIONARY_FRAME_MAGIC and offset == 0:
                decompressor = _create_decompressor(frame[8:], max_record_bytes)
            elif magic == _FRAME_MAGIC:
                try:
                    yield Record(
                        offset,
                        len(frame),
                        *_parse_record(
                            _decompress_frame(decompressor, frame, max_record_bytes)
                        ),
                    )
                except (CorruptArchiveError, zstandard.ZstdError) as error:
                    yield Record(offset, len(frame), error=str(error))
            offset += len(frame)
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield Record(offset, 0, error=f"{error}; the rest of the archive is unreadable")


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise CorruptArchiveError("the file ends inside a frame")
    return data


def _check_size(size: int, max_bytes: int) -> None:
    if size > max_bytes:
        raise CorruptArchiveError(f"a frame holds more than {max_bytes} bytes")


def _read_frame(stream: BinaryIO, magic: bytes, max_bytes: int) -> bytes:
    """Read the frame that starts with ``magic``, finding its end from the block headers without decompressing."""
    frame = bytearray(magic)
    if magic in _SKIPPABLE_FRAME_MAGICS:
        frame += _read_exactly(stream, 4)
        size = int.from_bytes(frame[4:], "little")
        _check_size(size, max_bytes)
        return bytes(frame + _read_exactly(stream, size))
    if magic != _FRAME_MAGIC:
        raise CorruptArchiveError("no Zstandard frame begins here")
    frame += _read_exactly(stream, 1)
    frame += _read_exactly(
        stream, zstandard.frame_header_size(bytes(frame)) - len(frame)
    )
    has_checksum = zstandard.get_frame_parameters(bytes(frame)).has_checksum
    is_last = False
    while not is_last:
        frame += _read_exactly(stream, 3)
        block_header = int.from_bytes(frame[-3:], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        frame += _read_exactly(stream, 1 if block_type == _RLE_BLOCK_TYPE else size)
        _check_size(len(frame), max_bytes)
    return bytes(frame + _read_exactly(stream, 4 * has_checksum))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    _check_size(zstandard.frame_content_size(frame), max_bytes)
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _create_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = _decompress_frame(
            zstandard.ZstdDecompressor(), dictionary, max_bytes
        )
    if not dictionary.startswith(_DICTIONARY_MAGIC):
        raise CorruptArchiveError("the leading frame holds no dictionary")
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _parse_headers(raw_headers: bytes, strict: bool) -> tuple[str, dict[str, str]]:
    """Return the start line and header fields, unfolding continuation lines and joining repeated fields with commas."""
    start_line, *lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip()
        if colon:
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        elif strict:
            raise CorruptArchiveError("a header line has no colon")
    return start_line, fields


def _parse_digest_header(
    headers: Mapping[str, str], name: str, data: bytes | None
) -> str | None:
    """Return the digest in header ``name`` as hex, verifying it against ``data`` if given.

    Return None if the header is missing or its algorithm is unsupported.
    """
    algorithm, _, encoded = headers.get(name, "").lower().partition(":")
    if algorithm not in _DIGEST_BYTES:
        return None
    encoded = encoded.rstrip("=")
    try:
        is_hex = len(encoded) == 2 * _DIGEST_BYTES[algorithm]
        digest = (
            bytes.fromhex(encoded)
            if is_hex
            else base64.b32decode(encoded.upper() + "=" * (-len(encoded) % 8))
        )
    except ValueError as error:
        raise CorruptArchiveError(f"{name} is neither hex nor base 32") from error
    if data is not None and digest != hashlib.new(algorithm, data).digest():
        raise CorruptArchiveError(f"{name} doesn't match the content")
    return digest.hex()


def _parse_record(
    record: bytes,
) -> tuple[dict[str, str], dict[str, str], bytes, str | None]:
    raw_headers, _, rest = record.partition(_BLANK_LINE)
    version, headers = _parse_headers(raw_headers, strict=True)
    if version not in _SUPPORTED_VERSIONS:
        raise CorruptArchiveError("the frame doesn't begin with a WARC version")
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise CorruptArchiveError("content-length doesn't match the block")
    _parse_digest_header(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        _, http_headers = _parse_headers(raw_http_headers, strict=False)
    # Skip verification for revisit, truncated, segmented and transfer-encoded records: the digest doesn't describe the stored bytes.
    is_partial = (
        headers["warc-type"] == "revisit"
        or {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    payload_to_verify = (
        None if is_partial or "transfer-encoding" in http_headers else payload
    )
    return (
        headers,
        http_headers,
        payload,
        _parse_digest_header(headers, "warc-payload-digest", payload_to_verify),
    )
