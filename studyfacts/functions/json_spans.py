r"""Extract object members and array elements from JSON text verbatim.

Spark's parsers can only return part of a document by reserializing it, which rounds numbers and unquotes strings.
These functions slice the source text at the parent's commas instead, preserving types, precision, escapes and
whitespace. They do not validate their input, so only pass text that ``json_text`` accepts.
"""

from __future__ import annotations

import re
from functools import reduce

from studyfacts.functions.sql import let, literal, struct

# A regex can't match arbitrarily nested brackets, so the pattern is unrolled to this depth. For deeper values,
# the outer brackets become standalone tokens, which ``_is_nested`` counts.
_MAX_REGEX_DEPTH = 10

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NESTED_PATTERN = reduce(
    lambda inner, _: rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_PATTERN}|{inner})*+[\]}}]',
    range(_MAX_REGEX_DEPTH),
    "(?!)",
)
_FRAGMENT_PATTERN = rf'(?:[^"\[\]{{}},\s]++|{_STRING_PATTERN}|{_NESTED_PATTERN})'
# Skip the opening bracket, then match whitespace, fragments up to the next delimiter (a comma or standalone
# bracket), or the delimiter itself.
_TOKEN_PATTERN = rf"(?:^\s*+[\[{{])?+(\s++|(?:\s*+{_FRAGMENT_PATTERN})++|.)"
_IS_CHILD_TERMINATOR = "token IN (',', ']', '}')"
_IS_SPACE = "token < '!'"
_OBJECT_BOUNDARY_PATTERN = r"\}\s*+\{"
# This control character can't appear unescaped in valid JSON, so it is safe to use as a delimiter.
_SPLIT_MARKER = "chr(1)"


def split_json_children(text: str) -> str:
    """Return the raw text of each element of a JSON array, or of each ``"name": value`` pair of an object.

    Runs in time linear in the text length, regardless of the number of children or their nesting depth.
    """
    is_bracket = "tokens[at] IN ('[', '{', ']', '}')"
    bracket_positions = (
        f"filter(transform(tokens, (token, at) -> at), at -> {is_bracket})"
    )
    # If the parent's closing bracket is the only standalone bracket, every child is a single token.
    shallow_children = (
        f"filter(tokens, token -> NOT ({_IS_CHILD_TERMINATOR} OR {_IS_SPACE}))"
    )
    token_or_marker = f"CASE WHEN is_nested THEN token WHEN {_IS_CHILD_TERMINATOR} THEN {_SPLIT_MARKER} WHEN NOT {_IS_SPACE} THEN token END"
    delimited_text = f"array_join(zip_with(tokens, {_is_nested()}, (token, is_nested) -> {token_or_marker}), '')"
    deep_children = f"array_remove(split({delimited_text}, {_SPLIT_MARKER}), '')"
    tokens = f"regexp_extract_all({text}, {literal(_TOKEN_PATTERN)}, 1)"
    return let(
        "tokens",
        tokens,
        let(
            "brackets",
            bracket_positions,
            f"if(size(brackets) > 1, {deep_children}, {shallow_children})",
        ),
    )


def _is_nested() -> str:
    """Return a mask over ``tokens`` marking those enclosed by the standalone brackets at positions ``brackets``.

    A bracket's depth is derived from the number of preceding brackets (``before``) and how many of those have the
    same direction, opening or closing (``alike``).
    """
    indexed_brackets = f"transform(brackets, (at, before) -> {struct('at', 'before')})"
    is_opening = "tokens[bracket.at] IN ('[', '{')"
    outer_opening = f"filter(filter({indexed_brackets}, bracket -> {is_opening}), (bracket, alike) -> bracket.before = 2 * alike)"
    outer_closing = f"filter(filter({indexed_brackets}, bracket -> NOT {is_opening}), (bracket, alike) -> bracket.before = 2 * alike + 1)"
    segment_ends = f"sort_array(concat({outer_opening}.at, transform({outer_closing}.at, at -> at + 1), array(size(tokens))))"
    segment_mask = (
        "array_repeat(number % 2 = 1, stop - coalesce(get(ends, number - 1), 0))"
    )
    return let(
        "ends",
        segment_ends,
        f"flatten(transform(ends, (stop, number) -> {segment_mask}))",
    )


def elements(text: str) -> str:
    """Return the raw text of each element of a JSON array, or null unless ``text`` starts with ``[``."""
    return split_json_children(
        f"get(filter(array({text}), list -> startswith(list, '[')), 0)"
    )


def extract_raw_member(text: str, name: str) -> str:
    """Return the raw value of an object's last member ``name``, or null if absent. Escaped keys also match."""
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(
            f"{name!r} must consist of ASCII letters, digits and underscores"
        )
    key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    raw_key = "substring_index(child, ':', 1)"
    key_matches = (
        f"""{raw_key} RLIKE {literal(rf'^"{key_pattern}"')} AND {raw_key} != child"""
    )
    raw_value = f"string(substr(binary(child), octet_length({raw_key}) + 2))"
    trimmed_value = f"""if(value < '!', trim(LEADING ' \\t\\r\\n' FROM value), value)"""
    matching_members = f"filter({split_json_children(text)}, child -> {key_matches})"
    return f"try_element_at(transform(transform({matching_members}, child -> {raw_value}), value -> {trimmed_value}), -1)"


def classify_json_error(text: str) -> str:
    """Classify malformed JSON by its brackets, ignoring those inside strings.

    Returns ``cut_off`` if more brackets open than close (e.g. a truncated transfer), otherwise ``glued`` if two
    objects are concatenated (e.g. a missing newline), and ``not_json`` for anything else.
    """
    # The closing quote is optional, so that a truncated string is masked too.
    masked_text = f"regexp_replace({text}, {literal(f'(?s){_STRING_PATTERN}?')}, '_')"
    reason = f"""CASE
        WHEN length(translate(bare, '[{{', '')) < length(translate(bare, ']}}', '')) THEN 'cut_off'
        WHEN bare RLIKE {literal(_OBJECT_BOUNDARY_PATTERN)} THEN 'glued'
        ELSE 'not_json'
    END"""
    return let("bare", masked_text, reason)
