"""Deduplicate lines that repeat across many documents, such as menus, footers and licence notices.

Only a 128-bit hash of each line is shuffled, with its document and position. The hashes are range-partitioned and
sorted by document and position, so the occurrences of a line are contiguous and the ones to keep come first. The
result is one compressed bitmap per document, which can be stored and applied to the texts later. Only built-in
Spark functions are used.

To avoid skew, a line frequent enough to fill a partition by itself is salted across many partitions. Each of them
resolves all but its first few documents, and only those are compared in a small second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyfacts.functions.sql import to_columns, choose_join_hint
from studyfacts.functions.text import ascii_lower
from studyfacts.llm.exact_dedup import SKETCH_COUNTERS, find_heavy_hitter_candidates
from studyfacts.llm.frames import DOC_ID, ROW_KEY, TEXT, stage_to_parquet
from studyfacts.operators.rows import (
    with_columns_evaluated_once,
    get_shuffle_partitions,
)
from studyfacts.scratch import checkpoint

# Space, tab, line feed, vertical tab, form feed and carriage return.
_WHITESPACE_SQL = "string(X'20090A0B0C0D')"
_LINES_EXPR = "split(text, '\\n')"
_HASH_COLUMNS = ["high", "low"]
_WORD_BITS = 64


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    counters: int = SKETCH_COUNTERS,
) -> DataFrame:
    """Return ``row_key`` and ``bitmap`` for each distinct row with lines to drop. Other rows keep every line.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A line of at least ``min_chars`` code
    points that appears in ``min_documents`` or more documents is kept only in the one with the largest ``doc_id``,
    including any repeats there. ``counters`` bounds the size of the heavy-hitter sketch and never affects the result.

    A bitmap has a set bit for each kept line, packed into 64-bit words. Words with no dropped line are run-length
    encoded: each entry holds the number of ``full`` words skipped before it and its own ``bits``. All words after
    the last entry are full.
    """
    occurrences = stage_to_parquet(_line_occurrences(docs, min_chars))
    hot_keys = checkpoint(
        find_heavy_hitter_candidates(occurrences, "high", counters)
    ).selectExpr("high", "true AS is_frequent")
    salt = f"if(is_frequent, pmod(xxhash64(doc_id), {get_shuffle_partitions(docs)}), NULL) AS salt"
    salted = occurrences.join(F.broadcast(hot_keys), "high", "left").selectExpr(
        *occurrences.columns, salt
    )

    is_duplicate = f"holder > 1 AND holders >= {min_documents:d}"
    is_unresolved = f"salt IS NOT NULL AND holder <= {max(1, min_documents)}"
    first_pass = stage_to_parquet(
        _with_holders(salted, [*_HASH_COLUMNS, "salt"]).filter(
            f"{is_duplicate} OR {is_unresolved}"
        )
    )
    second_pass = _with_holders(
        first_pass.filter(is_unresolved).select(*occurrences.columns), _HASH_COLUMNS
    ).filter(is_duplicate)
    return _aggregate_bitmaps(
        first_pass.filter(f"NOT ({is_unresolved})")
        .drop("salt")
        .unionByName(second_pass)
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, filtered ``text``, original line count ``n_lines``, and ``n_dropped``.

    ``bitmaps`` should be materialized, because its words are counted to decide whether it is small enough to
    broadcast. If it isn't, only the bitmaps are shuffled when the texts are bucketed by ``doc_id``; otherwise the
    texts are also shuffled, once. A text that has changed since its bitmap was built keeps every line.
    """
    joined = _join_bitmaps(docs.selectExpr(DOC_ID, TEXT), bitmaps)
    decoded_words = "flatten(transform(bitmap, word -> array_append(array_repeat(-1L, word.full), word.bits)))"
    should_keep = f"bit_get(coalesce(get(words, int(at DIV {_WORD_BITS})), -1L), at % {_WORD_BITS}) = 1"
    with_lines = with_columns_evaluated_once(
        joined, lines=_LINES_EXPR, words=decoded_words
    )
    return with_lines.selectExpr(
        "*", f"filter(lines, (line, at) -> {should_keep}) AS kept"
    ).selectExpr(
        "doc_id",
        "if(bitmap IS NULL, text, array_join(kept, '\\n')) AS text",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(kept)) AS n_dropped",
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    counters: int = SKETCH_COUNTERS,
) -> DataFrame:
    """Deduplicate lines by running ``build_keep_bitmaps`` and then ``apply_bitmaps`` on the same rows.

    A null or empty text counts as one empty line, and a text with every line dropped becomes empty. A very long text
    is split whole, in the task that reads it. Rows with the same ``doc_id``, including duplicate rows, count as one
    document, so they never tie, and each produces its own output row. A null id sorts lowest. Other columns are
    ignored, and empty input gives an empty result.
    """
    return apply_bitmaps(
        docs,
        stage_to_parquet(build_keep_bitmaps(docs, min_chars, min_documents, counters)),
    )


def _join_bitmaps(texts: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Left-join each row's ``bitmap``. Spark only uses bucketing when the bucket column is the sole join key."""
    (n_words,) = bitmaps.selectExpr("coalesce(sum(size(bitmap)), 0)").first()
    strategy = choose_join_hint(n_words)
    if (
        strategy == "broadcast"
        or bitmaps.selectExpr("count(DISTINCT row_key.doc_id) < count(*)").first()[0]
    ):
        return (
            texts.selectExpr("*", ROW_KEY)
            .join(bitmaps.hint(strategy), "row_key", "left")
            .drop("row_key")
        )
    joined = texts.join(
        bitmaps.select("row_key.*", "bitmap").hint(strategy), "doc_id", "left"
    )
    return joined.selectExpr(
        *texts.columns, "if(text_hash = xxhash64(text), bitmap, NULL) AS bitmap"
    )


def _line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.selectExpr(ROW_KEY, TEXT).selectExpr(
        "row_key.*",
        f"posexplode(transform({_LINES_EXPR}, line -> btrim(line, {_WHITESPACE_SQL}))) AS (position, bare)",
    )
    # Fast path: on pure ASCII, the built-in lower() is equivalent and several times faster.
    key = f"if(octet_length(bare) = length(bare), lower(bare), {ascii_lower('bare')}) AS key"
    keyed = lines.filter(f"length(bare) >= {min_chars:d}").selectExpr("*", key)
    return keyed.selectExpr(
        "xxhash64(key) AS high",
        "xxhash64(1, key) AS low",
        "doc_id",
        "position",
        "text_hash",
    )


def _with_holders(occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``holder``, the dense rank by descending ``doc_id`` per key, and ``holders``, the key's document count."""
    sorted_df = occurrences.repartitionByRange(*keys).sortWithinPartitions(
        *keys, F.desc("doc_id"), "position"
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    ranked = sorted_df.selectExpr(
        "*", f"dense_rank() OVER ({partition_clause} ORDER BY doc_id DESC) AS holder"
    )
    return ranked.selectExpr("*", f"max(holder) OVER ({partition_clause}) AS holders")


def _aggregate_bitmaps(lost: DataFrame) -> DataFrame:
    bitmap_words = (
        lost.selectExpr("struct(doc_id, text_hash) AS row_key", "position")
        .repartition("row_key")
        .groupBy("row_key", *to_columns(f"int(position DIV {_WORD_BITS}) AS place"))
        .agg(*to_columns(f"~bit_or(shiftleft(1L, position % {_WORD_BITS})) AS bits"))
        .groupBy("row_key")
        .agg(*to_columns("sort_array(collect_list(struct(place, bits))) AS words"))
    )
    run_length = "word.place - if(at = 0, 0, words[at - 1].place + 1)"
    entries = f"transform(words, (word, at) -> struct({run_length} AS full, word.bits AS bits))"
    return bitmap_words.selectExpr("row_key", f"{entries} AS bitmap")
