"""Build few-shot prompts from similar hand-labelled studies and their answers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyfacts.clients import ANSWER_LABEL, EXAMPLE_LABEL, QUESTION_LABEL
from studyfacts.functions import sql
from studyfacts.functions.sql import to_columns, literal
from studyfacts.operators.extraction import build_prompt
from studyfacts.operators.labels import get_first_labels
from studyfacts.operators.rows import join_salted
from studyfacts.operators.similarity import EXAMPLE, find_nearest_examples
from studyfacts.preset import FACTS, KEY
from studyfacts.scratch import checkpoint
from studyfacts.spec import FactSpec


def build_example_answers(labels: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Serialize each study's first label row with no null flags as JSON in ``worked_answer``."""
    complete_labels = get_first_labels(
        labels.filter(sql.all_of(f"{flag} IS NOT NULL" for flag in spec.flags))
    )
    answer_json = (
        f"to_json({sql.struct(*spec.names)}, map('ignoreNullFields', 'false'))"
    )
    return complete_labels.selectExpr(KEY, f"{answer_json} AS worked_answer")


def with_few_shot_examples(criteria: DataFrame, k: int) -> DataFrame:
    """Return the key, ``extraction_path``, ``example_nct_ids`` and ``criteria_block`` of ``needs_examples`` rows.

    The examples are up to ``k`` other rows with a ``worked_answer``, most similar first. The output block contains
    each example's block and answer, followed by the study's own block. Nothing is truncated or escaped: examples are
    length-prefixed, so their text can't be mistaken for an answer.
    """
    prompts = build_prompt(
        criteria.filter("needs_examples OR worked_answer IS NOT NULL")
    )
    columns = "needs_examples", "worked_answer", "extraction_path", "criteria_block"
    blocks = checkpoint(prompts.selectExpr(KEY, *columns, "criteria_text AS text"))
    neighbors = checkpoint(
        find_nearest_examples(
            blocks.selectExpr("*", "worked_answer IS NOT NULL AS is_example"), k
        )
    )

    header = f"format_string({literal(EXAMPLE_LABEL)}, length(criteria_block))"
    example_text = f"concat({header}, criteria_block, {literal(ANSWER_LABEL)}, worked_answer, '\\n\\n') AS shown"
    examples = blocks.filter("worked_answer IS NOT NULL").selectExpr(
        f"{KEY} AS {EXAMPLE}", example_text
    )
    # Salt the join to handle skew: a generic text is the nearest example for many studies.
    per_study = (
        join_salted(neighbors, examples, [EXAMPLE], spread_by=KEY, how="inner")
        .groupBy(KEY)
        .agg(
            *to_columns(
                f"sort_array(collect_list(struct(place, {EXAMPLE}, shown))) AS examples"
            )
        )
    )
    preamble = f"coalesce(concat(array_join(examples.shown, ''), {literal(QUESTION_LABEL)}), '')"
    with_examples = blocks.filter("needs_examples").join(per_study, KEY, "left")
    return with_examples.selectExpr(
        KEY,
        "extraction_path",
        f"coalesce(examples.{EXAMPLE}, array()) AS {EXAMPLE}s",
        f"concat({preamble}, criteria_block) AS criteria_block",
    )
