"""Near-duplicate detection based on the Hamming distance between 64-bit SimHash fingerprints.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 bytes. An inverted index
from (position, byte) to fingerprints is used to count each pair's matching bytes; candidate pairs that
reach this threshold are verified against the exact distance.

A global index would have only 2048 posting lists, each growing with the corpus, so the index is sharded.
Flipping ``d`` bits leaves at least ``4 - d`` of a fingerprint's four 16-bit blocks unchanged, and there is a
shard for each combination of blocks and their values. A similar pair therefore shares at least one shard,
where its remaining bytes are compared.

Identical fingerprints are indexed once, and oversized posting lists are never expanded into pairs: see
``find_similar_pairs``.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from studyfacts.functions import sql
from studyfacts.functions.sql import to_columns, choose_join_hint
from studyfacts.llm.components import connected_components
from studyfacts.llm.frames import ROW_KEY, TEXT_BYTES, WHOLE_ROW, map_texts
from studyfacts.operators.rows import (
    first_per_key,
    join_evenly,
    filter_by_keys,
    get_shuffle_partitions,
    materialize_for_join,
    top_k_per_key,
)
from studyfacts.scratch import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_CHUNK = 2**15
_POSTING_LIST_KEYS = ["shard", "position", "shared_bits"]


def compute_fingerprints(
    documents_df: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``row_key`` and SimHash ``fingerprint`` of each row.

    A bit is set if it is set in the XXH64 hash of more than half of the text's word shingles, counting duplicates.
    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than ``shingle_words`` words
    forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    fingerprint_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    return map_texts(
        documents_df.selectExpr(ROW_KEY, TEXT_BYTES),
        lambda: fingerprint_fn,
        "fingerprint bigint",
    )


def find_similar_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = 16,
) -> DataFrame:
    """Return enough edges ``a``, ``b`` within ``max_distance`` to connect every such pair of fingerprints.

    Only posting lists of up to ``max_list_size`` entries are expanded into pairs. A pair's matching byte count is
    complete unless both fingerprints are in oversized lists, as happens in large near-duplicate clusters. Those
    fingerprints are linked through their Hamming neighbourhoods instead, which is also exact and scales linearly.
    The limit therefore never affects the resulting clusters.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    # Repartition before exploding the rows: based on their current size, Spark would use too few tasks.
    distinct_df = checkpoint(
        fingerprints_df.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(fingerprints_df))
    )
    if max_distance == 0:
        return distinct_df.selectExpr("fingerprint AS a", "fingerprint AS b").limit(0)
    postings_df = _build_postings(distinct_df, max_distance)
    truncated_df = top_k_per_key(
        postings_df, _POSTING_LIST_KEYS, ["fingerprint"], max_list_size + 1
    )
    posting_lists_df = truncated_df.groupBy(*_POSTING_LIST_KEYS).agg(
        *to_columns("sort_array(collect_list(fingerprint)) AS members")
    )
    posting_lists_df = checkpoint(posting_lists_df.filter("size(members) > 1"))

    is_oversized = f"size(members) > {max_list_size:d}"
    skewed_df = postings_df.join(
        materialize_for_join(
            posting_lists_df.filter(is_oversized).select(*_POSTING_LIST_KEYS)
        ),
        _POSTING_LIST_KEYS,
        "left_semi",
    )
    return _pairs_from_postings(
        posting_lists_df.filter(f"NOT {is_oversized}"), max_distance
    ).unionByName(
        _pairs_from_neighbourhoods(
            checkpoint(skewed_df.select("fingerprint").distinct()), max_distance
        )
    )


def mark_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts without words are clustered like any other. Very long texts are hashed in full, in bounded chunks of shingles.
    Rows with a null id are clustered too, but ``component_id`` is null only if every id in the component is null.
    Duplicate input rows each produce an output row. Other columns are ignored, and empty input gives empty output.
    """
    clustered_df = _with_representative(documents_df, shingle_words, max_distance)
    return clustered_df.selectExpr(
        "row_key.doc_id AS doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns. Identical rows are reduced to one.

    Identical rows are detected from the fingerprint results, so only their texts are shuffled for deduplication.
    """
    flagged_df = _with_representative(
        documents_df, shingle_words, max_distance
    ).selectExpr("row_key", "row_key = leader AS leads")
    duplicate_keys_df = checkpoint(
        flagged_df.groupBy(*flagged_df.columns).count().filter("count > 1 OR NOT leads")
    )
    rows_df = documents_df.selectExpr(WHOLE_ROW, ROW_KEY)
    repeated_representatives_df = duplicate_keys_df.filter("leads").select("row_key")
    deduplicated_df = rows_df.join(
        duplicate_keys_df.hint(choose_join_hint(duplicate_keys_df.count())),
        "row_key",
        "left_anti",
    )
    if not repeated_representatives_df.isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            first_per_key(
                filter_by_keys(rows_df, repeated_representatives_df),
                ["row_key"],
                ["whole_row.text IS NULL"],
            )
        )
    return deduplicated_df.select("whole_row.*")


def _with_representative(
    documents_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints_df = checkpoint(
        compute_fingerprints(documents_df, shingle_words).selectExpr(
            "*", "monotonically_increasing_id() AS row_no"
        )
    )
    components_df = connected_components(
        find_similar_pairs(fingerprints_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_root_df = join_evenly(
        fingerprints_df, components_df, ["fingerprint"], spread_by="row_no"
    )
    clustered_df = with_root_df.selectExpr(
        "row_key", "row_no", "fingerprint", "coalesce(root, fingerprint) AS root"
    )
    representative_expr = (
        "min(struct(row_key.doc_id IS NULL, row_key)).row_key AS first"
    )
    clusters_df = checkpoint(
        clustered_df.groupBy("root")
        .agg(*to_columns(representative_expr, "count(*) AS members"))
        .filter("members > 1")
    )
    with_representative_df = join_evenly(
        clustered_df, clusters_df, ["root"], spread_by="row_no"
    )
    return with_representative_df.selectExpr(
        "row_key", "fingerprint", "coalesce(first, row_key) AS leader"
    )


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
    )
    return [np.frombuffer(packed, ">i8").astype(np.int64)]


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _bigint_literal(bits: int) -> str:
    """Return a SQL literal for the signed integer with this 64-bit pattern."""
    return f"bigint('{bits - (bits >> 63 << 64)}')"


def _build_postings(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return one posting per fingerprint, shard and byte position outside the shard's 16-bit blocks."""
    entries = []
    for shard, blocks in enumerate(combinations(range(4), 4 - max_distance)):
        shard_mask = sum(0xFFFF << 16 * block for block in blocks)
        entries += [
            sql.struct(
                shard=f"{shard}Y",
                position=f"{position}Y",
                mask=_bigint_literal(shard_mask | 0xFF << 8 * position),
            )
            for position in range(8)
            if position // 2 not in blocks
        ]
    exploded_df = fingerprints_df.selectExpr("fingerprint", sql.rows(entries))
    return exploded_df.selectExpr(
        "shard", "position", "fingerprint & mask AS shared_bits", "fingerprint"
    )


def _pairs_from_postings(posting_lists_df: DataFrame, max_distance: int) -> DataFrame:
    exploded_df = posting_lists_df.selectExpr(
        "shard", "members", "posexplode(members) AS (place, a)"
    )
    pairs_df = exploded_df.selectExpr(
        "shard", "a", "explode(slice(members, place + 2, size(members))) AS b"
    )
    shard_bytes = 2 * (4 - max_distance)
    match_counts_df = pairs_df.groupBy("shard", "a", "b").agg(
        *to_columns(f"{shard_bytes} + count(*) AS shared_bytes")
    )
    candidates_df = match_counts_df.filter(f"shared_bytes >= {8 - max_distance}")
    return candidates_df.filter(f"bit_count(a ^ b) <= {max_distance}").select("a", "b")


def _pairs_from_neighbourhoods(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Join similar fingerprints on a shared Hamming midpoint, linking each to that midpoint's representative."""

    def explode_neighbours(radius: int) -> DataFrame:
        bit_flips = (
            bits
            for num_bits in range(radius + 1)
            for bits in combinations(range(64), num_bits)
        )
        masks = sql.array(
            _bigint_literal(sum(1 << bit for bit in bits)) for bits in bit_flips
        )
        exploded_df = fingerprints_df.selectExpr(
            "fingerprint", f"explode({masks}) AS mask"
        )
        return exploded_df.selectExpr("fingerprint", "fingerprint ^ mask AS halfway")

    representatives_df = (
        explode_neighbours(max_distance // 2)
        .groupBy("halfway")
        .agg(*to_columns("min(fingerprint) AS a"))
    )
    return (
        explode_neighbours(max_distance - max_distance // 2)
        .join(representatives_df, "halfway")
        .selectExpr("a", "fingerprint AS b")
    )
