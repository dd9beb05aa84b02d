"""SQL expressions for reading JSON parsed as Spark variants. Values are not coerced unless documented."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    StructType,
    VariantType,
)

from studyfacts.functions.json_text import MAX_NESTING_DEPTH
from studyfacts.functions.sql import identifier, let, literal, struct

# Length of the hash prefix of each entry returned by ``leaves``.
LEAF_HASH_CHARS = 16

_PATH_PATTERN = re.compile(r"\$(?:\.[^.\[]*|\[\])*")


def members(variant: str) -> str:
    """Return a JSON object as a map of field name to value, or null for any other type."""
    return f"try_cast({variant} AS map<string, variant>)"


def elements(variant: str) -> str:
    """Return the elements of a JSON array, or null for any other type."""
    return f"try_cast({variant} AS array<variant>)"


def _is_object(variant: str) -> str:
    return f"try_cast({variant} AS struct<_: variant>) IS NOT NULL"


def _type_name(variant: str) -> str:
    """Return Spark's top-level type name. Nested schemas are skipped because deep nesting can overflow the stack."""
    return f"""CASE WHEN {_is_object(variant)} THEN 'OBJECT' WHEN {elements(variant)} IS NOT NULL THEN 'ARRAY'
        ELSE schema_of_variant({variant}) END"""


def _json_type(type_name: str) -> str:
    type_mapping = "'OBJECT', 'object', 'ARRAY', 'array', 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null'"
    return f"coalesce(map({type_mapping})[{type_name}], 'number')"


def json_type(variant: str) -> str:
    """Return the JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    return _json_type(_type_name(variant))


def as_non_empty_string(variant: str) -> str:
    """Return the value if it is a non-empty JSON string, otherwise null."""
    return f"if({_type_name(variant)} = 'STRING', nullif(try_cast({variant} AS string), ''), NULL)"


def as_integer(variant: str) -> str:
    """Return the value if it is a JSON integer, otherwise null (e.g. for ``"7"`` or ``7.5``)."""
    return f"if({_type_name(variant)} = 'BIGINT', try_cast({variant} AS bigint), NULL)"


def get_nested_field(variant: str, field_names: Sequence[str]) -> str:
    """Return the nested field at ``field_names``. Spark reads only that path from a stored document."""
    simple_prefix = list(takewhile(re.compile(r"[\w -]+").fullmatch, field_names))
    if simple_prefix:
        variant = (
            f"try_variant_get({variant}, {literal('.'.join(['$', *simple_prefix]))})"
        )
    # Spark's path syntax can't express every field name, so use map lookups for the rest.
    for name in field_names[len(simple_prefix) :]:
        variant = f"{members(variant)}[{literal(name)}]"
    return variant


def values_at_path(variant: str, path: str) -> str:
    """The array of the values at a path such as ``$.sites[].city``, in document order.

    A dot enters a member, and ``[]`` every element of a list. JSON null is a value; an absent member is none.
    """
    if not _PATH_PATTERN.fullmatch(path):
        raise ValueError(
            f"{path!r} must be '$' followed by steps of the forms '.name' and '[]'"
        )
    first_segment, *remaining_segments = (
        segment.split(".")[1:] for segment in path.split("[]")
    )
    values = f"array({get_nested_field(variant, first_segment)})"
    for field_names in remaining_segments:
        flattened = f"flatten(transform({values}, list -> coalesce({elements('list')}, array())))"
        values = f"transform({flattened}, element -> {get_nested_field('element', field_names)})"
    return f"filter({values}, reached -> reached IS NOT NULL)"


def list_typed_paths(variant: str) -> str:
    """Return an array with a ``"<JSON type> <path>"`` entry for every value at any depth, including the root."""
    return _flatten_nodes(variant, f"concat({_node_type()}, ' ', node.path)")


def leaves(variant: str) -> str:
    """Return an array with a ``"<hash><path>"`` entry for every leaf value, or an empty array for a null document.

    The hash covers the value, its JSON type and its index in each enclosing array. Numbers are hashed as doubles.
    """
    value_expr = "CASE kind WHEN 'number' THEN string(double(node.value)) ELSE string(node.value) END"
    hashed = let(
        "kind",
        _node_type(),
        f"lpad(hex(xxhash64(node.place, kind, {value_expr})), {LEAF_HASH_CHARS}, '0')",
    )
    leaf = f"if(size(node.named) > 0 OR size(node.listed) > 0, NULL, concat({hashed}, node.path))"
    return f"if({variant} IS NULL, array(), array_compact({_flatten_nodes(variant, leaf)}))"


def _node_type() -> str:
    return f"""CASE WHEN node.named IS NOT NULL THEN 'object' WHEN node.listed IS NOT NULL THEN 'array'
        ELSE {_json_type("schema_of_variant(node.value)")} END"""


def _flatten_nodes(variant: str, node_expr: str) -> str:
    """Evaluate the string expression ``node_expr`` for every ``node`` at any depth and return the results as an array.

    A node has a ``value``, a ``path``, the array indices along that path (``place``), and its object fields
    (``named``) or array elements (``listed``). Traversal is breadth-first within each row, so it needs no shuffle.
    """
    parsed = struct(
        "node.path",
        "node.place",
        "node.value",
        named=members("node.value"),
        listed=elements("node.value"),
    )
    field_node = struct(
        path="concat(node.path, '.', entry.key)",
        place="node.place",
        value="entry.value",
    )
    element_node = struct(
        path="concat(node.path, '[]')",
        place="concat(node.place, ' ', at)",
        value="element",
    )
    children = (
        f"coalesce(transform(map_entries(node.named), entry -> {field_node}), "
        f"transform(node.listed, (element, at) -> {element_node}), array())"
    )
    next_state = struct(
        level=f"flatten(transform(nodes, node -> {children}))",
        seen=f"concat(walk.seen, transform(nodes, node -> {node_expr}))",
    )
    step = let("nodes", f"transform(walk.level, node -> {parsed})", next_state)
    # Two nested loops cover the maximum nesting depth with only a few no-op iterations on shallow documents.
    steps = f"sequence(0, {int(MAX_NESTING_DEPTH**0.5)})"
    inner_loop = f"aggregate({steps}, so_far, (walk, turn) -> if(size(walk.level) = 0, walk, {step}))"
    root = struct(path=literal("$"), place=literal(""), value=variant)
    initial = struct(level=f"array({root})", seen="CAST(array() AS array<string>)")
    return f"aggregate({steps}, {initial}, (so_far, lap) -> if(size(so_far.level) = 0, so_far, {inner_loop})).seen"


def cast_variant(variant: str, dtype: DataType) -> str:
    """Cast a variant to ``dtype``, or return null. In arrays and structs, only the invalid parts become null.

    Arrays and objects don't cast to strings, only whole numbers cast to integers, and only true and false cast to
    booleans. Quoted numbers and booleans are accepted.
    """
    if isinstance(dtype, VariantType):
        return variant
    if isinstance(dtype, ArrayType):
        return f"transform({elements(variant)}, element -> {cast_variant('element', dtype.elementType)})"
    if isinstance(dtype, MapType):
        return f"transform_values({members(variant)}, (name, member) -> {cast_variant('member', dtype.valueType)})"
    if isinstance(dtype, StructType):
        fields = {
            identifier(f.name): cast_variant(f"named[{literal(f.name)}]", f.dataType)
            for f in dtype
        }
        return f"transform(array({members(variant)}), named -> if(named IS NULL, NULL, {struct(**fields)}))[0]"
    value = f"if({_is_object(variant)} OR {elements(variant)} IS NOT NULL, NULL, try_cast({variant} AS string))"
    if isinstance(dtype, IntegralType):
        value = f"get(filter(array(try_cast({value} AS decimal(38, 19))), number -> number % 1 = 0), 0)"
    if isinstance(dtype, BooleanType):
        value = f"get(filter(array({value}), word -> word IN ('true', 'false')), 0)"
    return f"try_cast({value} AS {dtype.simpleString()})"
