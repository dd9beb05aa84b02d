"""Validate model answers against a fact spec, without type coercion.

Answers are validated and parsed in *canonical* form, the JSON that Spark serializes a variant to: sorted
keys and no whitespace. A single regex then catches missing, extra and mistyped keys, and extracting the
facts from that string is much cheaper than casting each one out of the variant.
"""

from __future__ import annotations

from studyfacts.functions.sql import literal, names_where
from studyfacts.spec import Fact, FactSpec


def _value_pattern(fact: Fact) -> str:
    if fact.options:
        return f'(?:null|"(?:{"|".join(fact.options)})")'
    return "(?:null|[-0-9][-+0-9.E]*)" if fact.is_number else "(?:true|false)"


def _full_match(text: str, pattern: str) -> str:
    return f"coalesce({text} RLIKE {literal(f'^{pattern}$')}, false)"


def is_valid(canonical_json: str, spec: FactSpec) -> str:
    """Check that the answer is an object with exactly the spec's facts, correctly typed. Never null."""
    sorted_facts = sorted(spec.facts, key=lambda fact: fact.name)
    fields_pattern = ",".join(
        f'"{fact.name}":{_value_pattern(fact)}' for fact in sorted_facts
    )
    return _full_match(canonical_json, "[{]" + fields_pattern + "[}]")


def extract_fact_value(canonical_json: str, fact: Fact) -> str:
    """Extract the typed value of a fact from a valid answer."""
    key = f'"{fact.name}":'
    if fact.options:
        return f"get_json_object({canonical_json}, '$.{fact.name}')"
    if not fact.is_number:
        return f"contains({canonical_json}, '{key}true')"
    raw_value = (
        f"substring_index(substring_index({canonical_json}, '{key}', -1), ',', 1)"
    )
    return f"if(contains({canonical_json}, '{key}null'), NULL, double(btrim({raw_value}, '}}')))"


def keys(answer: str) -> str:
    """Return the keys of the variant ``answer``, or null if it is not an object."""
    return f"map_keys(try_cast({answer} AS map<string, variant>))"


def find_mistyped_facts(answer: str, spec: FactSpec) -> str:
    """Return the names of the facts that are missing or have the wrong type in the variant ``answer``."""

    def is_mistyped(fact: Fact) -> str:
        value = f"to_json(try_variant_get({answer}, '$.{fact.name}'))"
        return f"NOT {_full_match(value, _value_pattern(fact))}"

    return names_where({fact.name: is_mistyped(fact) for fact in spec.facts})
