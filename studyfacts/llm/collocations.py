"""Mine collocations, such as names and technical terms, for each language.

A phrase's score is the minimum Dice coefficient over all of its two-way splits. Scoring needs only the frequent
phrases found by ``phrase_counts``, because every subphrase of a frequent phrase is also frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyfacts.functions.sql import to_columns
from studyfacts.llm.frames import stage_to_parquet
from studyfacts.llm.phrase_counts import PartitioningConfig, count_frequent_phrases
from studyfacts.operators.chunks import with_exclusive_running_sum
from studyfacts.operators.rows import join_salted, materialize_for_join

# Scores are Dice coefficients in millionths. A phrase whose parts never occur separately gets the maximum.
MAX_SCORE = 1_000_000

_PHRASE_KEYS = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumption_pct: int = 80,
    top: int = 2000,
    partitioning: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Return the ``top`` phrases per ``lang``: 1-based ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Text is lowercased (ASCII only), split into segments on line breaks and ``. , ; : ! ?``, then tokenized on spaces
    and tabs. A phrase is 2 to ``max_words`` consecutive words in one segment. ``a`` is its count, including overlaps,
    and must be at least ``min_count``; ``n`` is the language's total word count. ``l`` and ``r`` are the counts of
    the left and right parts at the lowest-scoring split (the first on ties). A phrase is dropped if a longer frequent
    phrase contains it and has at least ``subsumption_pct`` percent of its count. Score ties are broken by count, then
    by UTF-8 byte order.

    Null text is treated as empty and a null language as ``und``. Very long texts are tokenized in one pass, but their
    suffixes are generated in bounded chunks. Duplicate rows are all counted. IDs and other columns are ignored, and
    empty input gives empty output.
    """
    if not 2 <= max_words <= 255 or min_count < 1:
        raise ValueError(
            "phrases need a longest length of 2 to 255 words, and a least count of 1 or more"
        )
    counts, totals = count_frequent_phrases(docs, max_words, min_count, partitioning)
    scored = _score_weakest_split(
        stage_to_parquet(_drop_subsumed_phrases(counts, subsumption_pct)), counts
    )
    # Rank in chunks to handle skew: one language may contain nearly all phrases.
    with_sort_keys = scored.selectExpr("*", "-score AS looseness", "-a AS rarity")
    ranked = with_exclusive_running_sum(
        with_sort_keys, "ahead", "1L", ["looseness", "rarity", "phrase"], ["lang"]
    )
    top_phrases = ranked.filter(f"ahead < {top:d}").join(
        materialize_for_join(totals), "lang"
    )
    return top_phrases.selectExpr(
        "lang", "ahead + 1 AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _join_word_slice(start: str, length: str) -> str:
    return f"array_join(slice(words, {start}, {length}), ' ')"


def _drop_subsumed_phrases(counts: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the multi-word phrases that are not subsumed by a longer phrase, with their count as ``a``."""
    phrases = counts.filter("contains(phrase, ' ')").withColumnRenamed("count", "a")
    ngrams = f"transform(sequence(1, size(words) - length + 1), first -> {_join_word_slice('first', 'length')})"
    subphrases = f"explode(flatten(transform(sequence(2, size(words) - 1), length -> {ngrams}))) AS phrase"
    superphrase_counts = (
        phrases.selectExpr("lang", "a", "split(phrase, ' ') AS words")
        .filter("size(words) > 2")
        .selectExpr("lang", "a", subphrases)
        .groupBy(*_PHRASE_KEYS)
        .agg(*to_columns("max(a) AS longer"))
    )
    not_subsumed = f"longer IS NULL OR 100 * CAST(longer AS decimal(20)) < {threshold_pct:d} * CAST(a AS decimal(20))"
    return (
        phrases.join(superphrase_counts, _PHRASE_KEYS, "left")
        .filter(not_subsumed)
        .drop("longer")
    )


def _score_weakest_split(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score``. The join is salted because common words are hot keys."""
    split_parts = f"array({_join_word_slice('1', 'cut')}, {_join_word_slice('cut + 1', 'size(words)')})"
    parts = (
        phrases.selectExpr("*", "split(phrase, ' ') AS words")
        .selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
        .selectExpr(
            *phrases.columns, "cut", f"posexplode({split_parts}) AS (side, part)"
        )
    )
    part_counts = join_salted(
        parts,
        counts.withColumnRenamed("phrase", "part"),
        ["lang", "part"],
        "phrase",
        "inner",
    )
    splits = (
        part_counts.repartition(*_PHRASE_KEYS)
        .groupBy(*phrases.columns, "cut")
        .agg(
            *to_columns(
                "max(count) FILTER (WHERE side = 0) AS l",
                "max(count) FILTER (WHERE side = 1) AS r",
            )
        )
    )
    score = f"{2 * MAX_SCORE} * CAST(a AS decimal(20)) DIV (CAST(l AS decimal(20)) + r) AS score"
    weakest = splits.groupBy(*phrases.columns).agg(
        *to_columns(f"min(struct({score}, cut, l, r)) AS weakest")
    )
    return weakest.select(*phrases.columns, "weakest.l", "weakest.r", "weakest.score")
