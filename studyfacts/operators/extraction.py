"""Extract facts from split criteria with an LLM.

Every action on a DataFrame from ``try_extract`` or ``extract`` calls the model again. Write it to a
table or checkpoint it immediately, and continue from the materialized result. A retried task repeats
its model calls but never produces duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from studyfacts import calling
from studyfacts.clients import ModelConfig
from studyfacts.functions import answers
from studyfacts.functions.json_text import parse_variant
from studyfacts.functions.sql import all_of, to_columns, literal, names_where
from studyfacts.functions.text import digest
from studyfacts.operators.rows import with_columns_evaluated_once, join_aggregate
from studyfacts.preset import FACTS, KEY
from studyfacts.scratch import checkpoint
from studyfacts.spec import FactSpec

# Section headers for a study's text in the prompt.
INCLUSION_LABEL = "INCLUSION SECTION:\n"
EXCLUSION_LABEL = "\n\nEXCLUSION SECTION:\n"
FULL_TEXT_LABEL = "FULL ELIGIBILITY CRITERIA (structure is irregular; identify inclusion vs exclusion yourself):\n"

EXTRACTION_PATH = "if(needs_llm_split, 'FULL_TEXT_FALLBACK', 'SPLIT_SECTIONS')"
UTC_NOW = "convert_timezone('UTC', localtimestamp())"


def build_prompt(criteria: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Add ``extraction_path``, ``criteria_block`` and ``prompt`` to strictly split criteria."""
    sections_block = (
        f"concat({literal(INCLUSION_LABEL)}, inclusion_text, "
        f"{literal(EXCLUSION_LABEL)}, exclusion_text)"
    )
    full_text_block = f"concat({literal(FULL_TEXT_LABEL)}, criteria_text)"
    return criteria.selectExpr(
        "*",
        f"{EXTRACTION_PATH} AS extraction_path",
        f"if(needs_llm_split, {full_text_block}, {sections_block}) AS criteria_block",
    ).selectExpr("*", f"concat({literal(spec.instruction)}, criteria_block) AS prompt")


def try_extract(
    prompts: DataFrame, model: ModelConfig, spec: FactSpec = FACTS
) -> DataFrame:
    """Call the model once per row and replace ``criteria_block`` with its raw ``answer``, or null on failure.

    If the service itself is down, the action fails with ``OutageError`` and writes nothing.
    """
    passthrough_fields = [
        field for field in prompts.schema if field.name != "criteria_block"
    ]
    if model.calls_per_second and not model.tasks:
        model = model._replace(
            tasks=prompts.sparkSession.sparkContext.defaultParallelism
        )
    if model.tasks:
        prompts = prompts.repartition(model.tasks)
    call_model = partial(
        calling.answer_batches,
        model=model,
        instruction=spec.instruction,
        schema=spec.json_schema(),
    )
    return prompts.mapInArrow(
        call_model, StructType(passthrough_fields).add("answer", "string")
    )


def with_typed_facts(
    df: DataFrame, answer_column: str, spec: FactSpec = FACTS
) -> DataFrame:
    """Add ``valid`` and one column per fact from the variant ``answer_column``. Invalid answers yield null facts."""
    serialized = with_columns_evaluated_once(df, canonical=f"to_json({answer_column})")
    return with_columns_evaluated_once(
        serialized, valid=answers.is_valid("canonical", spec)
    ).selectExpr(
        "* EXCEPT (canonical)",
        *(
            f"if(valid, {answers.extract_fact_value('canonical', fact)}, NULL) AS {fact.name}"
            for fact in spec.facts
        ),
    )


def flatten_facts(predictions: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Parse the JSON text in ``answer`` into fact columns. Answers that violate the spec are set to null."""
    parsed = with_columns_evaluated_once(predictions, parsed=parse_variant("answer"))
    with_facts = with_typed_facts(parsed, "parsed", spec)
    return with_facts.withColumn("answer", *to_columns("if(valid, answer, NULL)")).drop(
        "parsed", "valid"
    )


def extract(
    criteria: DataFrame,
    model: ModelConfig,
    spec: FactSpec = FACTS,
    keep: Sequence[str] = (KEY,),
) -> DataFrame:
    """Extract each row's facts and return them with the ``keep`` columns, ``extraction_path`` and ``extracted_at``."""
    prompts = build_prompt(criteria, spec).selectExpr(
        *keep, "extraction_path", "criteria_block"
    )
    return flatten_facts(try_extract(prompts, model, spec), spec).selectExpr(
        *keep, *spec.names, "extraction_path", f"{UTC_NOW} AS extracted_at"
    )


def has_failed(spec: FactSpec = FACTS) -> str:
    """Build a SQL predicate for failed calls: all facts are null, whereas a valid answer has no null flags."""
    return all_of(f"{name} IS NULL" for name in spec.names)


def with_block_digest(criteria: DataFrame) -> DataFrame:
    """Return each study's key, ``criteria_block`` and a ``digest`` hash that uniquely identifies the block."""
    return build_prompt(criteria).selectExpr(
        KEY, "criteria_block", f"{digest('criteria_block')} AS digest"
    )


def join_answers_by_digest(blocks: DataFrame, digest_answers: DataFrame) -> DataFrame:
    """Join each study to the answer for its ``digest``, adding that digest's minimum key and study count."""
    studies = checkpoint(blocks.selectExpr(KEY, "digest"))
    per_digest = studies.groupBy("digest").agg(
        *to_columns(f"min({KEY}) AS asked_as", "count(*) AS sharing_studies")
    )
    return join_aggregate(
        studies, per_digest.join(digest_answers, "digest"), ["digest"]
    ).drop("digest")


def changed_fields(
    new_facts: DataFrame, old_facts: DataFrame, spec: FactSpec = FACTS
) -> DataFrame:
    """Add to ``new_facts`` the sorted names of the facts that differ from the study's row in ``old_facts``."""
    previous = old_facts.selectExpr(
        KEY, *(f"{name} AS old_{name}" for name in spec.names)
    )
    changed_names = names_where(
        {name: f"NOT {name} <=> old_{name}" for name in sorted(spec.names)}
    )
    return new_facts.join(previous, KEY).selectExpr(
        *new_facts.columns, f"{changed_names} AS changed_fields"
    )


def extraction_health(facts: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Count studies and failed calls per ``extraction_path``."""
    return facts.groupBy("extraction_path").agg(
        *to_columns(
            "count(*) AS studies", f"count_if({has_failed(spec)}) AS all_null_rows"
        )
    )
