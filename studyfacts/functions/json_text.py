"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content, so two records concatenated on
one line would parse as just the first. To detect this, the text is parsed as the first element of an
array and is valid only if the next and last element is a random sentinel, which the input can't predict.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from studyfacts.functions.sql import identifier, literal

# JSON nested deeper than this is treated as invalid. Strings and numbers may have any length.
MAX_NESTING_DEPTH = 1000

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
    "maxStringLen": 2**31 - 1,
    "maxNumLen": 2**31 - 1,
}
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def _from_json(text: str, schema: str, levels_added: int) -> str:
    options = _PARSER_OPTIONS | {"maxNestingDepth": MAX_NESTING_DEPTH + levels_added}
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    return f"from_json({text}, {literal(schema)}, map({options_sql}))"


def _parse_with_sentinel(text: str, element_type: str) -> str:
    """Parse ``text`` and the sentinel as an array of ``element_type``, with the corrupt-record field ``trouble``."""
    wrapped = f"""concat('{{"{_SENTINEL}":[', {text}, ',{{"{_SENTINEL}":true}}]}}')"""
    return _from_json(
        wrapped, f"{_SENTINEL} array<{element_type}>, trouble string", levels_added=2
    )


def is_json(text: str) -> str:
    """Check whether ``text`` is exactly one well-formed JSON value. False for null."""
    wrapped = f"""concat('[', {text}, ',"{_SENTINEL}"]')"""
    return f"(get({_from_json(wrapped, 'array<string>', levels_added=1)}, 1) <=> '{_SENTINEL}')"


def parse_as(text: str, struct_type: str) -> str:
    """Parse the fields of ``struct_type`` from ``text``, or return null unless the whole text is a JSON object.

    Other fields are skipped without being materialized. A field that doesn't match the schema is null
    and doesn't affect its siblings. Spark reports schema mismatches and malformed JSON the same way,
    so only those rare records are parsed a second time to tell the two apart.
    """
    parsed = _parse_with_sentinel(
        text, f"{struct_type.removesuffix('>')}, {_SENTINEL}: boolean>"
    )
    is_valid = f"if(parsed.trouble IS NULL, get(parsed.{_SENTINEL}, 1).{_SENTINEL}, {is_json(text)})"
    return f"transform(array({parsed}), parsed -> if({is_valid}, get(parsed.{_SENTINEL}, 0), NULL))[0]"


def parse_variant(text: str) -> str:
    """Parse ``text`` as a variant, or return null if it is malformed or any object has duplicate keys."""
    is_valid = f"parsed.trouble IS NULL AND try_variant_get(get(parsed.{_SENTINEL}, 1), '$.{_SENTINEL}', 'boolean')"
    return f"transform(array({_parse_with_sentinel(text, 'variant')}), parsed -> if({is_valid}, parsed.{_SENTINEL}[0], NULL))[0]"


def build_struct_type(types_by_path: Mapping[str, str]) -> str:
    """Build the minimal nested struct type that has the given type at each dotted path."""
    fields: dict[str, dict[str, str]] = {}
    for path, leaf_type in types_by_path.items():
        head, _, rest = path.partition(".")
        fields.setdefault(head, {})[rest] = leaf_type
    field_definitions = []
    for name, subfields in fields.items():
        if "" in subfields and len(subfields) > 1:
            raise ValueError(f"member {name!r} cannot be read both whole and in parts")
        field_definitions.append(
            f"{identifier(name)}: {subfields.get('') or build_struct_type(subfields)}"
        )
    return f"struct<{', '.join(field_definitions)}>"


def member(parsed: str, path: str) -> str:
    """Return the field at a dotted ``path`` of a parsed struct."""
    return ".".join([parsed, *map(identifier, path.split("."))])
