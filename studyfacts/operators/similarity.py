"""Approximate nearest-neighbour text search that scales with the number of texts rather than pairs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from studyfacts import kernels
from studyfacts.functions.sql import literal
from studyfacts.operators.chunks import repartition_by_chunk, assign_range_chunks
from studyfacts.operators.rows import join_salted, top_k_per_key
from studyfacts.preset import KEY
from studyfacts.scratch import checkpoint

EXAMPLE = f"example_{KEY}"


def find_nearest_examples(
    texts_df: DataFrame, k: int, orderings: int = 20
) -> DataFrame:
    """For each ``text`` flagged ``needs_examples``, find ``k`` other similar texts flagged ``is_example``.

    Similarity is the Jaccard index of the two word sets, and is exact for every returned pair. Candidate
    generation is approximate: texts are sorted by MinHash signature, which places similar texts close
    together, and each is compared with the nearest example on either side. This is repeated for
    ``orderings`` independent signatures; more orderings improve recall. There are no hash buckets to
    become skewed, so duplicate texts cost no more than the same number of distinct ones.
    """
    input_df = texts_df.filter("needs_examples OR is_example").selectExpr(
        KEY, "needs_examples", "is_example", "text"
    )
    sketches_df = checkpoint(
        input_df.mapInArrow(
            partial(kernels.word_sketches, orderings=orderings),
            f"{KEY} string, needs_examples boolean, is_example boolean, "
            "words array<bigint>, signatures array<bigint>",
        )
    )
    examples_df = sketches_df.filter("is_example").selectExpr(
        f"{KEY} AS {EXAMPLE}", "words AS example_words"
    )
    queries_df = sketches_df.filter("needs_examples").selectExpr(KEY, "words")

    # Add k + 1 fallback examples so every text has k candidates besides itself, regardless of sort position.
    fallback_keys = [
        key
        for (key,) in examples_df.selectExpr(EXAMPLE)
        .orderBy(EXAMPLE)
        .limit(k + 1)
        .collect()
    ]
    fallback_expr = (
        f"explode(CAST({literal(fallback_keys)} AS array<string>)) AS {EXAMPLE}"
    )
    candidates_df = (
        _find_sorted_neighbours(sketches_df)
        .unionByName(queries_df.selectExpr(KEY, fallback_expr))
        .filter(f"{EXAMPLE} <> {KEY}")
        .distinct()
    )
    intersection_size = "size(array_intersect(words, example_words))"
    scored_df = (
        join_salted(
            checkpoint(candidates_df),
            examples_df,
            [EXAMPLE],
            spread_by=KEY,
            how="inner",
        )
        .join(queries_df, KEY)
        .selectExpr(
            KEY,
            EXAMPLE,
            f"{intersection_size} AS shared",
            "size(words) + size(example_words) AS listed",
        )
        .selectExpr(KEY, EXAMPLE, "shared / (listed - shared) AS similarity")
    )
    return top_k_per_key(scored_df, [KEY], ["similarity DESC", EXAMPLE], k).selectExpr(
        KEY, "place", EXAMPLE, "similarity"
    )


def _find_sorted_neighbours(sketches_df: DataFrame) -> DataFrame:
    signatures_df = sketches_df.selectExpr(
        KEY,
        "needs_examples",
        "is_example",
        "posexplode(signatures) AS (ordering, signature)",
    ).selectExpr("*", f"xxhash64({KEY}, ordering) AS shuffled")
    example_key = f"if(is_example, {KEY}, NULL)"
    window = (
        "IGNORE NULLS OVER (PARTITION BY ordering, chunk ORDER BY signature, shuffled)"
    )
    return (
        repartition_by_chunk(
            assign_range_chunks(signatures_df, ["ordering", "signature", "shuffled"])
        )
        .selectExpr(
            "*",
            f"array(lag({example_key}) {window}, lead({example_key}) {window}) AS neighbours",
        )
        .filter("needs_examples")
        .selectExpr(KEY, f"explode(neighbours) AS {EXAMPLE}")
    )
