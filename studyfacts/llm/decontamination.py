"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Texts are normalized to templates: punctuation is stripped, case is folded, and numbers, names and units become
typed placeholders (slots). Token windows of the templates are hashed into join keys. Matching windows between a
document and an item are aligned, and count only if the slots are substituted consistently: a name or number that
repeats in the item must map to a single value in the copy. All rows of numbers share the same template, so a copy
with changed slots must also share some words with the item. Only built-in Spark functions are used.

A join key must not map to many windows of one item, or a numeric table would match at every possible alignment.
A template is therefore used as a key only if it contains a word, and only at its first occurrence in the item
(an anchor). Windows between anchors are matched by extending from an anchor, and are also keyed by their values.

The corpus is scanned once and never shuffled. A fixed-size Bloom filter passes only candidate windows to the
join, regardless of the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyfacts.functions.sql import to_columns, choose_join_hint, literal
from studyfacts.llm.frames import ROW_KEY, TEXT, exclude_rows
from studyfacts.operators.rows import materialize_for_join
from studyfacts.scratch import checkpoint

# English number words, units, and common sentence openers that are capitalized without being names.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million "
    "billion dozen"
)
UNITS = (
    "mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres "
    "inch inches ft foot feet yard yards mile miles mph kph "
    "mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds "
    "ml l liter liters litre litres cup cups gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros yen percent degree degrees celsius fahrenheit kelvin"
)
SENTENCE_OPENERS = (
    "after an and as at before but by each every find for he her his how if in it its of on she so that the "
    "their then there these they this to we what when where which who why with you"
)

# Slot placeholders. Word hashes are non-negative, so they cannot collide with these.
_NUMBER, _UNIT, _NAME = -1, -2, -3
# Scripts written without spaces are tokenized per character: Thai and Lao, Burmese, Khmer, kana, and Chinese.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[0-9](?:[0-9.,]*[0-9])?|[\p{{L}}\p{{M}}]"
_SENTENCE_END_PATTERN = r'[\n\r.!?:;"“”…。！？：；]'
_ITEM_COLUMNS = ["item_id", "item_hash", "item_tokens", "words_needed", "tokens_needed"]


class _WindowKind(NamedTuple):
    """A window type: its ``size`` in tokens, whether it must be a full sentence, and whether it is keyed by value."""

    size: int
    is_sentence: bool
    by_values: bool


@dataclass(frozen=True)
class MatchRules:
    """Criteria for treating text as a copy of a benchmark item.

    window            Window size in tokens. A shorter item forms a single window.
    min_tokens        Minimum item tokens that matching windows must cover. A shorter item must be fully covered.
    min_consistency   Minimum ratio of distinct slot values to distinct (item value, copy value) pairs in an aligned
                      passage. A one-to-one substitution scores 1; lower values tolerate coincidentally equal numbers.
    min_words         Minimum non-slot tokens in the copy overall. Below this, only verbatim windows count.
                      For an item shorter than a window, two are enough if the copy is a full sentence.
    min_item_tokens   Shorter items would match by chance, so their copies must be full sentences or lines.
    filter_cells      Number of 64-bit Bloom filter cells. Bounds the broadcast size and never affects the result.
    """

    window: int = 8
    min_tokens: int = 13
    min_consistency: float = 0.75
    filter_cells: int = 2**20
    number_words: str = NUMBER_WORDS
    units: str = UNITS
    sentence_openers: str = SENTENCE_OPENERS
    min_words: int = 4
    min_item_tokens: int = 4


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per distinct document (by ``row_key``) and ``benchmark`` item that it copies.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``matched_tokens`` and ``item_tokens`` measure how much
    of the item was matched, and ``changed_slots`` counts the numbers, names and units that were replaced.
    """
    items = benchmark.selectExpr("item_id", TEXT).distinct()
    items = checkpoint(
        _build_templates(
            items.selectExpr("*", "xxhash64(text) AS item_hash", _trim_line("text")),
            rules,
        )
    )
    index = checkpoint(_build_item_index(items.filter("size(words) > 0"), rules))
    counts_by_kind = {
        _WindowKind(*row[:-1]): row[-1]
        for row in index.groupBy(*_WindowKind._fields).count().collect()
    }
    kinds = sorted(counts_by_kind)
    texts = docs.selectExpr(ROW_KEY, TEXT)
    windows = _explode_windows(
        _build_templates(texts, rules, any(kind.is_sentence for kind in kinds)), kinds
    )
    # Verbatim windows need no alignment, so null out their position to deduplicate them within each document.
    candidates = _apply_bloom_filter(windows, index, rules).selectExpr(
        "row_key",
        "key",
        "if(by_values, NULL, place) AS place",
        "slice(words, place + 1, span) AS words",
        "slice(shape, place + 1, span) AS shape",
    )
    leaks = _leaks(
        candidates.distinct().join(
            index.hint(choose_join_hint(sum(counts_by_kind.values()))), "key"
        ),
        rules,
    )
    symbol_only_items = items.filter("size(words) = 0 AND bare != ''")
    return (
        leaks
        if symbol_only_items.isEmpty()
        else leaks.unionByName(_find_exact_line_matches(texts, symbol_only_items))
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` (items copied) and longest-match statistics for each row.

    The statistics are ``matched_tokens``, item ``coverage`` and ``changed_slots`` (all 0 for a clean row), plus
    ``item_id``, with ties broken by the smallest id. Null and blank texts never match, on either side. In a
    symbol-only item, each line is one token that matches an identical line. Very long texts are not split; each is
    searched in the task that reads it. Rows with null or duplicate ids are evaluated on their own text, and duplicate
    items count once. Other columns are ignored. Empty input gives empty output, and an empty benchmark leaves every
    row clean.
    """
    longest_match_expr = "min(struct(-matched_tokens AS rank, item_id, matched_tokens, item_tokens, changed_slots)) AS longest"
    leak_stats = (
        find_leaks(docs, benchmark, rules)
        .groupBy("row_key")
        .agg(*to_columns("count(*) AS n_items", longest_match_expr))
    )
    joined = docs.selectExpr(ROW_KEY).join(
        materialize_for_join(leak_stats), "row_key", "left"
    )
    return joined.selectExpr(
        "row_key.doc_id AS doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(longest.matched_tokens, 0) AS matched_tokens",
        "coalesce(longest.matched_tokens / longest.item_tokens, 0) AS coverage",
        "coalesce(longest.changed_slots, 0) AS changed_slots",
        "longest.item_id AS item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag, preserving all columns."""
    return exclude_rows(docs, find_leaks(docs, benchmark, rules))


def _leaks(matches: DataFrame, rules: MatchRules) -> DataFrame:
    """Align matching windows, check slot consistency, and keep the items with enough matched tokens."""
    match_flags_expr = "transform(item_words, (word, at) -> word <=> get(words, at) OR item_shape[at] <=> get(shape, at))"
    tokens_expr = (
        f"transform(slice(item_words, 1, int(array_position(array_append({match_flags_expr}, false), false)) - 1), (word, at) -> "
        "struct(item_place + at AS place, item_shape[at] < 0 AS is_slot, word AS was, words[at] AS now))"
    )
    prefixes_expr = f"transform(windows, window -> slice(window, 1, {rules.window:d}))"
    verbatim_expr = f"flatten(filter({prefixes_expr}, window -> window.was = window.now)) AS verbatim"
    passages = (
        matches.groupBy("row_key", *_ITEM_COLUMNS, F.expr("place - item_place"))
        .agg(*to_columns(f"collect_set({tokens_expr}) AS windows"))
        .selectExpr(
            "row_key", *_ITEM_COLUMNS, "flatten(windows) AS tokens", verbatim_expr
        )
        .selectExpr("*", "filter(tokens, token -> token.is_slot) AS slots")
    )
    n_distinct_values = (
        "least(size(array_distinct(slots.was)), size(array_distinct(slots.now)))"
    )
    n_distinct_pairs = (
        "size(array_distinct(transform(slots, slot -> xxhash64(slot.was, slot.now))))"
    )
    is_consistent = f"{n_distinct_values} >= {literal(float(rules.min_consistency))} * {n_distinct_pairs}"
    valid_tokens_expr = f"if(size(slots) < size(tokens) AND {is_consistent}, tokens, verbatim) AS tokens"
    valid_passages = passages.selectExpr(
        "row_key", *_ITEM_COLUMNS, "verbatim", valid_tokens_expr
    ).filter("size(tokens) > 0")

    def count_positions(array_expr: str) -> str:
        return f"bigint(size(array_distinct(flatten(collect_set(array_distinct({array_expr}.place))))))"

    has_enough_words = f"{count_positions('filter(tokens, token -> NOT token.is_slot)')} >= words_needed"
    n_changed_slots = count_positions("filter(tokens, token -> token.was != token.now)")
    match_stats = valid_passages.groupBy("row_key", *_ITEM_COLUMNS).agg(
        *to_columns(
            f"if({has_enough_words}, {count_positions('tokens')}, {count_positions('verbatim')}) AS matched_tokens",
            f"if({has_enough_words}, {n_changed_slots}, 0) AS changed_slots",
            f"least(if({has_enough_words}, tokens_needed, item_tokens), {rules.min_tokens:d}) AS needed",
        )
    )
    leaks = match_stats.filter("matched_tokens >= needed")
    return leaks.select(
        "row_key", "item_id", "item_tokens", "matched_tokens", "changed_slots"
    )


def _trim_line(line: str) -> str:
    return f"btrim({line}, ' \\t\\r\\n') AS bare"


def _find_exact_line_matches(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Find leaks of symbol-only items (no words or numbers) by exact line match. Each line counts as one token."""

    def extract_symbol_lines(df: DataFrame, text_col: str, *key_cols: str) -> DataFrame:
        lines = df.selectExpr(
            *key_cols, f"explode(split({text_col}, '\\n')) AS line"
        ).selectExpr(*key_cols, _trim_line("line"))
        return lines.filter(
            f"bare != '' AND bare NOT RLIKE {literal(_TOKEN_PATTERN)}"
        ).distinct()

    line_count_expr = "count(*) OVER (PARTITION BY item_id, item_hash) AS item_tokens"
    item_lines = materialize_for_join(
        extract_symbol_lines(items, "bare", "item_id", "item_hash").selectExpr(
            "*", line_count_expr
        )
    )
    match_counts = (
        extract_symbol_lines(texts, "text", "row_key")
        .join(item_lines, "bare")
        .groupBy("row_key", *_ITEM_COLUMNS[:3])
        .count()
    )
    full_matches = match_counts.filter("count = item_tokens")
    return full_matches.selectExpr(
        "row_key",
        "item_id",
        "item_tokens",
        "count AS matched_tokens",
        "0L AS changed_slots",
    )


def _build_templates(
    texts: DataFrame, rules: MatchRules, with_breaks: bool = False
) -> DataFrame:
    """Replace ``text`` with ``words`` (token hashes) and ``shape`` (the same hashes with placeholders in the slots).

    The optional ``breaks`` column flags whether there is a sentence boundary before each token and after the last.
    """

    def is_in_word_list(words: str) -> str:
        return f"word IN ({', '.join(map(literal, ['', *words.split()]))})"

    if with_breaks:
        separators_expr = (
            f"split(concat('\\n', text, '\\n'), {literal(_TOKEN_PATTERN)})"
        )
        texts = texts.selectExpr(
            "*",
            f"transform({separators_expr}, gap -> gap RLIKE {literal(_SENTENCE_END_PATTERN)}) AS breaks",
        )
    passthrough_cols = texts.drop("text").columns
    hash_expr = "shiftrightunsigned(xxhash64(word), 1)"
    is_name = f"token != word AND token != upper(token) AND NOT {is_in_word_list(rules.sentence_openers)}"
    # Only tokens that start with a digit sort before 'A'.
    shape_expr = (
        f"CASE WHEN word < 'A' OR {is_in_word_list(rules.number_words)} THEN {_NUMBER} "
        f"WHEN {is_in_word_list(rules.units)} THEN {_UNIT} WHEN {is_name} THEN {_NAME} ELSE {hash_expr} END"
    )
    return (
        texts.selectExpr(
            *passthrough_cols,
            f"regexp_extract_all(text, {literal(_TOKEN_PATTERN)}, 0) AS tokens",
        )
        .selectExpr("*", "transform(tokens, token -> lower(token)) AS folded")
        .selectExpr(
            *passthrough_cols,
            f"transform(folded, word -> {hash_expr}) AS words",
            f"zip_with(tokens, folded, (token, word) -> {shape_expr}) AS shape",
        )
    )


def _window_key(is_sentence: object, by_values: object, *tokens: str) -> str:
    """Build a window's join key. ``tokens`` may be an array or its elements, since Spark hashes both identically."""
    return f"xxhash64({is_sentence}, {by_values}, {', '.join(tokens)})"


def _explode_windows(templates: DataFrame, kinds: Sequence[_WindowKind]) -> DataFrame:
    """Return a row with ``place``, ``key`` and ``by_values`` for each key variant of each window of the given kinds.

    Name detection is case-sensitive, so a template containing names gets a second key that treats them as plain words.
    This key matches copies with different capitalization.
    """
    key_exprs: dict[bool, list[str]] = {False: ["bigint(NULL)"] * (not kinds), True: []}
    for size, is_sentence, by_values in kinds:
        shapes, words = (
            [f"{column}[place + {offset}]" for offset in range(size)]
            for column in ("shape", "words")
        )
        caseless = [
            f"if({shape} = {_NAME}, {word}, {shape})"
            for shape, word in zip(shapes, words)
        ]
        is_valid_window = (
            f"place + {size} <= size(shape)"
            + f" AND breaks[place] AND breaks[place + {size}]" * is_sentence
        )
        has_name = f"{is_valid_window} AND {_NAME} IN ({', '.join(shapes)})"
        for condition, tokens in (
            [(is_valid_window, words)]
            if by_values
            else [(is_valid_window, shapes), (has_name, caseless)]
        ):
            key_exprs[by_values].append(
                f"if({condition}, {_window_key(is_sentence, by_values, *tokens)}, NULL)"
            )
    min_size = min((kind.size for kind in kinds), default=1)
    positions_expr = (
        f"if(size(shape) < {min_size}, array(), sequence(0, size(shape) - {min_size}))"
    )
    return (
        templates.selectExpr("*", f"explode({positions_expr}) AS place")
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(key_exprs[False] + key_exprs[True])})) AS (reading, key)",
        )
        .filter("key IS NOT NULL")
        .selectExpr("*", f"reading >= {len(key_exprs[False])} AS by_values")
    )


def _build_item_index(items: DataFrame, rules: MatchRules) -> DataFrame:
    """Return one row per item and join key, with its ``_WindowKind`` and the item tokens up to the next keyed window."""
    windows = (
        items.dropDuplicates(["item_hash"])
        .selectExpr("*", f"least(size(words), {rules.window:d}) AS size")
        .selectExpr("*", "explode(sequence(0, size(words) - size)) AS place")
        .selectExpr(
            "item_hash",
            "place",
            "size",
            f"size < {rules.window:d} AS is_short",
            f"size < {min(rules.min_item_tokens, rules.window)} AS is_tiny",
            "size(words) - size AS last_place",
            "slice(words, place + 1, size) AS words",
            "slice(shape, place + 1, size) AS shape",
        )
    )
    anchors = _first_window_per_template(windows, rules)
    value_windows = windows.join(
        anchors.filter("NOT is_short"), ["item_hash", "place"], "left_anti"
    ).selectExpr(
        "item_hash",
        "place",
        "size",
        "is_short",
        "is_tiny AS is_sentence",
        f"{_window_key('is_tiny', True, 'words')} AS key",
    )
    keyed_windows = anchors.unionByName(
        value_windows, allowMissingColumns=True
    ).selectExpr(
        "*",
        "min(if(span IS NULL, NULL, place)) OVER (PARTITION BY item_hash) AS first_anchor",
    )
    word_count_expr = f"least(size(filter(shape, token -> token >= 0)), {rules.min_words:d}) AS n_words"
    return keyed_windows.join(
        items.selectExpr("*", word_count_expr).hint("merge"), "item_hash"
    ).selectExpr(
        "key",
        "size",
        "is_sentence",
        "span IS NULL AS by_values",
        "item_id",
        "item_hash",
        "bigint(size(words)) AS item_tokens",
        f"if(is_short, n_words, {rules.min_words:d}) AS words_needed",
        # Leading slots before an item's first anchor can only be matched by value.
        "size(words) - coalesce(first_anchor, 0) AS tokens_needed",
        "place AS item_place",
        "slice(words, place + 1, coalesce(span, size)) AS item_words",
        "slice(shape, place + 1, coalesce(span, size)) AS item_shape",
    )


def _first_window_per_template(windows: DataFrame, rules: MatchRules) -> DataFrame:
    """Return each item's anchors: the first window of each template that contains words.

    ``span`` is the number of tokens covered by the anchor and the windows between it and the next anchor.
    """
    caseless_expr = (
        f"zip_with(shape, words, (token, word) -> if(token = {_NAME}, word, token))"
    )
    over_later_positions = "OVER (PARTITION BY item_hash ORDER BY place DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        windows.selectExpr("*", f"explode(array(shape, {caseless_expr})) AS tokens")
        .selectExpr("*", "size(filter(tokens, token -> token >= 0)) AS n_words")
        .filter("n_words >= if(is_short, 2, 1)")
        .selectExpr(
            "*", f"is_tiny OR is_short AND n_words < {rules.min_words:d} AS is_sentence"
        )
        .selectExpr("*", f"{_window_key('is_sentence', False, 'tokens')} AS key")
        .groupBy("item_hash", "size", "is_short", "is_sentence", "last_place", "key")
        .agg(*to_columns("min(place) AS place"))
        .selectExpr(
            "*",
            f"coalesce(min(place) {over_later_positions} - 1, last_place) - place + size AS span",
        )
        .drop("last_place")
    )


def _apply_bloom_filter(
    windows: DataFrame, index: DataFrame, rules: MatchRules
) -> DataFrame:
    """Keep windows whose key may be in the index, adding the ``span`` to compare. Each key sets three bits in one cell."""
    cell_expr = f"pmod(shiftright(key, 18), {rules.filter_cells:d}) AS cell"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = index.groupBy(F.expr(cell_expr)).agg(
        *to_columns(
            f"bit_or({bitmask_expr}) AS set_bits", "max(size(item_words)) AS span"
        )
    )
    return (
        windows.selectExpr("*", cell_expr)
        .join(F.broadcast(bloom_filter), "cell")
        .filter(f"(({bitmask_expr}) & ~set_bits) = 0")
    )
