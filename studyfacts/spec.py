"""Specs for the fields to parse from a document and the facts to extract from it with a model."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Literal

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def _require_identifier(name: str) -> None:
    if not _IDENTIFIER.fullmatch(name):
        raise ValueError(
            f"{name!r} must consist of ASCII letters, digits and underscores"
        )


@dataclass(frozen=True)
class Field:
    """A column of Spark type ``type``, extracted from the dotted ``path`` of a JSON document."""

    name: str
    path: str
    type: str = "string"

    def __post_init__(self) -> None:
        _require_identifier(self.name)


@dataclass(frozen=True)
class SectionHeaders:
    """The headers that start the inclusion and exclusion sections of an eligibility text."""

    inclusion: str
    exclusion: str


@dataclass(frozen=True)
class Fact:
    """A value for the model to extract: a boolean flag, a nullable number or a nullable choice from ``options``."""

    name: str
    kind: Literal["number", "flag", "choice"]
    description: str
    options: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for identifier in (self.name, *self.options):
            _require_identifier(identifier)
        if self.kind not in ("number", "flag", "choice") or (
            self.kind == "choice"
        ) != bool(self.options):
            raise ValueError(
                f"fact {self.name!r} must be a 'number', a 'flag', or a 'choice' with options"
            )

    @property
    def is_number(self) -> bool:
        return self.kind == "number"

    def json_schema(self) -> dict:
        json_types = {
            "number": ["number", "null"],
            "flag": "boolean",
            "choice": ["string", "null"],
        }
        enum_constraint = {"enum": [*self.options, None]} if self.options else {}
        return {
            "type": json_types[self.kind],
            **enum_constraint,
            "description": self.description,
        }


@dataclass(frozen=True)
class FactSpec:
    """The instruction and facts used for prompts, validation, label sheets and scoring.

    Pilot, evaluation and production runs share one spec, so the measured accuracy reflects the
    extraction that runs in production.
    """

    instruction: str
    facts: tuple[Fact, ...]

    def __post_init__(self) -> None:
        if not self.facts or len(set(self.names)) != len(self.facts):
            raise ValueError("a spec needs at least one fact, and no name twice")

    @property
    def names(self) -> list[str]:
        return [fact.name for fact in self.facts]

    @property
    def numbers(self) -> list[str]:
        return [fact.name for fact in self.facts if fact.is_number]

    @property
    def flags(self) -> list[str]:
        return [fact.name for fact in self.facts if fact.kind == "flag"]

    def json_schema(self) -> dict:
        """Return the JSON Schema for a model reply: all facts are required and no other properties are allowed."""
        return {
            "type": "object",
            "properties": {fact.name: fact.json_schema() for fact in self.facts},
            "required": self.names,
            "additionalProperties": False,
        }
