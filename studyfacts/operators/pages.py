"""Convert saved registry responses into keyed study records.

Elements are selected using only their keys. Payloads are joined back by page at the end, so they are
shuffled once, never by study key, and no single task has to process a whole fetch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from studyfacts.functions import json_spans
from studyfacts.functions.json_text import is_json, member, parse_as, build_struct_type
from studyfacts.functions.sql import to_columns, literal
from studyfacts.functions.variants import as_integer, as_non_empty_string
from studyfacts.operators.chunks import with_exclusive_running_sum
from studyfacts.operators.rows import (
    with_columns_evaluated_once,
    first_per_key,
    get_shuffle_partitions,
    union_by_name,
    with_group_minimum,
)
from studyfacts.preset import KEY, KEY_PATH
from studyfacts.scratch import checkpoint

_PAGE_KEYS = ["source_batch", "page_no"]
_ELEMENT_KEYS = [*_PAGE_KEYS, "position"]


def _parse_bodies(pages: DataFrame, extra_fields: str) -> DataFrame:
    """Add a ``page`` struct with the next token and ``extra_fields``; null unless an HTTP 200 with a JSON object."""
    parsed_body = parse_as("body", f"struct<nextPageToken: variant{extra_fields}>")
    return with_columns_evaluated_once(
        pages, page=f"if(http_status = 200, {parsed_body}, NULL)"
    )


def parse_pages(pages: DataFrame, key_path: str = KEY_PATH) -> DataFrame:
    """Parse each page, adding its ``fault``, if any, and an ``is_last`` flag for the final page of a fetch.

    The arrays ``payloads``, ``keys`` and ``are_objects`` hold each element's raw text, key and whether it is an object.
    """
    studies = json_spans.elements(json_spans.extract_raw_member("body", "studies"))
    raw_key = member(
        parse_as("study", build_struct_type({key_path: "variant"})), key_path
    )
    return with_columns_evaluated_once(
        _parse_bodies(pages, ""), payloads=f"if(page IS NULL, NULL, {studies})"
    ).selectExpr(
        *_PAGE_KEYS,
        f"transform(transform(payloads, study -> {raw_key}), key -> {as_non_empty_string('key')}) AS keys",
        "transform(payloads, study -> startswith(study, '{')) AS are_objects",
        "payloads",
        f"""CASE
            WHEN size(payloads) > 0 THEN NULL
            WHEN NOT http_status <=> 200 THEN 'http_error'
            WHEN NOT {is_json("body")} THEN 'not_json'
            ELSE 'no_studies'
        END AS fault""",
        f"{as_non_empty_string('page.nextPageToken')} IS NULL AS is_last",
    )


def _validate_pages(parsed_pages: DataFrame) -> DataFrame:
    """Drop payloads, deduplicate pages, and set ``fault`` to ``after_stop`` for pages past the end of their fetch.

    A fetch ends at its first page that has a fault or no next page token.
    """
    stop_page_no = "if(fault IS NOT NULL OR is_last, page_no, NULL)"
    pages_with_stop = with_group_minimum(
        parsed_pages.drop("payloads").distinct(),
        ["source_batch"],
        "stop",
        stop_page_no,
        "page_no",
    )
    return pages_with_stop.selectExpr(
        *_PAGE_KEYS,
        "keys",
        "are_objects",
        "if(page_no > stop, 'after_stop', fault) AS fault",
    )


def _explode_fetched_elements(parsed_pages: DataFrame) -> DataFrame:
    """Return the position and key of each element on a valid page."""
    return (
        _validate_pages(parsed_pages)
        .filter("fault IS NULL")
        .selectExpr(*_PAGE_KEYS, f"posexplode(keys) AS (position, {KEY})")
    )


def _deduplicate_elements(elements: DataFrame) -> DataFrame:
    return first_per_key(
        elements.filter(f"{KEY} IS NOT NULL"),
        ["source_batch", KEY],
        ["page_no", "position"],
    )


def list_elements(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per element on a valid page, with its position, key and an ``is_new`` flag.

    An element is new if it is the first occurrence of a non-null key in its fetch. ``parsed_pages`` is read
    more than once, so it should be checkpointed.
    """
    elements = _explode_fetched_elements(parsed_pages)
    first_occurrences = _deduplicate_elements(elements).selectExpr(
        *_ELEMENT_KEYS, "true AS first"
    )
    return elements.join(first_occurrences, _ELEMENT_KEYS, "left").selectExpr(
        *_ELEMENT_KEYS, KEY, "first IS NOT NULL AS is_new"
    )


def select_new_records(parsed_pages: DataFrame, cap: int | None = None) -> DataFrame:
    """Return the positions of up to ``cap`` new elements per fetch, plus one row with the count of elements ``seen``."""
    if cap is None:
        elements = _explode_fetched_elements(parsed_pages)
        new_elements = _deduplicate_elements(elements)
    else:
        elements = cap_records(list_elements(parsed_pages), cap)
        new_elements = elements.filter("is_new")
    return union_by_name(
        new_elements.select(*_ELEMENT_KEYS), elements.selectExpr("count(*) AS seen")
    )


def _with_running_written_count(elements: DataFrame) -> DataFrame:
    return with_exclusive_running_sum(
        elements,
        "written_before",
        "int(is_new)",
        ["page_no", "position"],
        ["source_batch"],
    )


def cap_records(elements: DataFrame, cap: int) -> DataFrame:
    """Keep the elements of each fetch up to and including its ``cap``-th new element."""
    return (
        _with_running_written_count(elements)
        .filter(f"written_before < {cap:d}")
        .drop("written_before")
    )


def build_keyed_records(parsed_pages: DataFrame, selected: DataFrame) -> DataFrame:
    """Build a record with the key, ``payload`` and ``source_batch`` for each ``selected`` element.

    Pages are range-partitioned, so a small fetch stays in one partition and a large one spans many. Partitions
    aren't coalesced by size, since writing compressed files costs more than their byte size suggests.
    """
    positions = selected.filter("position IS NOT NULL").select(*_ELEMENT_KEYS)
    combined = union_by_name(
        parsed_pages.select(*_PAGE_KEYS, "keys", "payloads"), positions
    )
    by_page = combined.repartitionByRange(
        get_shuffle_partitions(parsed_pages), *_PAGE_KEYS
    ).groupBy(*_PAGE_KEYS)
    pages = by_page.agg(
        *to_columns(
            "first(keys, true) AS keys",
            "first(payloads, true) AS payloads",
            "collect_list(position) AS wanted",
        )
    )
    records = (
        f"transform(wanted, at -> struct(keys[at] AS {KEY}, payloads[at] AS payload))"
    )
    return pages.selectExpr(f"inline({records})", "source_batch")


def audit_element_outcomes(
    parsed_pages: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Return each element's ``outcome`` if ``parsed_pages`` were merged into a table containing ``existing_keys``.

    The outcome is the first that applies of ``not_object``, ``keyless``, ``repeated`` within its fetch, ``superseded``
    by a later fetch, ``updated`` and ``inserted``. Positions are 1-based. A rejected page gets one row with
    ``position`` 0 and its fault as the outcome.
    """
    pages = checkpoint(_validate_pages(parsed_pages))
    elements = pages.filter("fault IS NULL").selectExpr(
        *_PAGE_KEYS, "are_objects", f"posexplode(keys) AS (position, {KEY})"
    )
    is_latest_batch = f"source_batch = max(source_batch) OVER (PARTITION BY {KEY})"
    merge_actions = (
        _deduplicate_elements(elements.drop("are_objects"))
        .join(existing_keys.selectExpr(KEY, "'updated' AS change"), KEY, "left")
        .selectExpr(
            *_ELEMENT_KEYS,
            f"if({is_latest_batch}, coalesce(change, 'inserted'), 'superseded') AS fate",
        )
    )
    outcome = f"""CASE WHEN NOT is_object THEN 'not_object' WHEN {KEY} IS NULL THEN 'keyless'
        ELSE coalesce(fate, 'repeated') END AS outcome"""
    joined = elements.selectExpr(
        *_ELEMENT_KEYS, KEY, "are_objects[position] AS is_object"
    ).join(merge_actions, _ELEMENT_KEYS, "left")
    rejected_pages = pages.filter("fault IS NOT NULL").selectExpr(
        *_PAGE_KEYS, "0 AS position", "fault AS outcome"
    )
    return union_by_name(
        joined.selectExpr(*_PAGE_KEYS, "position + 1 AS position", KEY, outcome),
        rejected_pages,
    )


def ingest_report(
    pages: DataFrame, caps: Sequence[int], key_path: str = KEY_PATH
) -> DataFrame:
    """Report, per fetch and cap, the elements ``written`` and ``skipped`` up to the cap and the last key written."""
    explode_caps = f"explode({literal(list(caps))}) AS cap"
    counts = (
        _with_running_written_count(
            list_elements(checkpoint(parse_pages(pages, key_path).drop("payloads")))
        )
        .selectExpr("*", explode_caps)
        .filter("written_before < cap")
        .groupBy("source_batch", "cap")
        .agg(
            *to_columns(
                "count_if(is_new) AS written",
                "count_if(NOT is_new) AS skipped",
                f"max_by({KEY}, written_before) FILTER (WHERE is_new) AS last_{KEY}",
            )
        )
    )
    fetches = pages.selectExpr("source_batch").distinct().selectExpr("*", explode_caps)
    return fetches.join(counts, ["source_batch", "cap"], "left").fillna(0)


def audit_pagination(pages: DataFrame) -> DataFrame:
    """Report how far each fetch's page token chain extends from page 1, and whether the fetch is complete."""
    summaries = _parse_bodies(
        pages, ", studies: array<string>, totalCount: variant"
    ).selectExpr(
        *_PAGE_KEYS,
        "page_token",
        "page IS NOT NULL AS good",
        "greatest(size(page.studies), 0) AS studies",
        f"{as_non_empty_string('page.nextPageToken')} AS next_token",
        f"if(page_no = 1, {as_integer('page.totalCount')}, NULL) AS announced",
    )
    summaries = checkpoint(summaries.distinct())
    next_pages = summaries.filter("good").selectExpr(
        "source_batch", "page_no - 1 AS page_no", "page_token AS token_used"
    )
    chain_end = (
        "if(page_no >= 1 AND (next_token = token_used) IS NOT TRUE, page_no, NULL)"
    )
    linked_pages = with_group_minimum(
        summaries.join(next_pages, _PAGE_KEYS, "left"),
        ["source_batch"],
        "last",
        chain_end,
        "page_no",
    )
    fetches = linked_pages.groupBy("source_batch").agg(
        *to_columns(
            "count(*) AS pages",
            "bool_or(page_no = 1 AND good) AS started",
            "max(last) AS last",
            "sum(studies) FILTER (WHERE page_no BETWEEN 1 AND last) AS studies",
            "bool_or(page_no = last AND next_token IS NULL) AS ended",
            "max(announced) AS announced",
        )
    )
    return fetches.selectExpr(
        "source_batch",
        "pages",
        "if(started, last, 0) AS chain_pages",
        "if(started, studies, 0) AS chain_studies",
        "announced",
        "started AND ended AND (studies < announced) IS NOT TRUE AS complete",
    )
