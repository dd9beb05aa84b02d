"""Text matching that is case-insensitive for ASCII letters only.

Unicode case folding can change a string's length (``İ``) or map a non-ASCII letter to an ASCII
one (the Kelvin sign). Java's ``(?i)`` does neither, so the searches here use regular expressions.
"""

from __future__ import annotations

import re
import string

from studyfacts.functions.sql import literal


def _case_insensitive_pattern(*phrases: str) -> str:
    return "(?i)" + "|".join(re.escape(phrase) for phrase in phrases)


def contains_any(text: str, *phrases: str) -> str:
    """Check whether ``text`` contains any of the phrases."""
    return f"({text} RLIKE {literal(_case_insensitive_pattern(*phrases))})"


def byte_offset(text: str, phrase: str) -> str:
    """Return the zero-based UTF-8 byte offset of the first occurrence of ``phrase``, or null if not found."""
    matched_text = (
        f"regexp_substr({text}, {literal(_case_insensitive_pattern(phrase))})"
    )
    return f"octet_length(substring_index({text}, {matched_text}, 1))"


def slice_bytes(text: str, start: str, end: str) -> str:
    """Return the substring of ``text`` between two byte offsets."""
    return f"string(substr(binary({text}), {start} + 1, {end} - {start}))"


def find_all(text: str, pattern: str) -> str:
    """Return all non-overlapping matches of a regular expression, left to right."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def digest(text: str) -> str:
    """Return the 32-byte SHA-256 hash of ``text``, so that equality checks don't need to shuffle the full text."""
    return f"unhex(sha2({text}, 256))"


def lines(text: str) -> str:
    """Split ``text`` on line feeds, keeping empty lines."""
    return f"split({text}, '\\n')"


def ascii_lower(text: str) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def normalize_name(text: str) -> str:
    """Trim and lowercase a manually entered name so that its variants compare equal. Null if blank."""
    return f"if(trim({text}) = '', NULL, {ascii_lower(f'trim({text})')})"


def normalize_lines(text_lines: str) -> str:
    """Trim and lowercase an array of lines, stripping bullets or numbering and dropping empty lines."""
    trimmed = "btrim(line, ' \\t\\r')"
    content_pattern = literal(r"(?s)^(?:(?:[*\-•]|[0-9]+\.) +)?(.*)")
    stripped = f"transform({text_lines}, line -> regexp_extract({trimmed}, {content_pattern}, 1))"
    # Fast path: on pure ASCII, the built-in lower() is equivalent and several times faster.
    lowercased = (
        f"if(octet_length(rest) = length(rest), lower(rest), {ascii_lower('rest')})"
    )
    return f"array_remove(transform({stripped}, rest -> {lowercased}), '')"
