"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

from random import Random

import pytest
import xxhash

from studyfacts.functions import sql
from studyfacts.llm import simhash
from studyfacts.llm.components import connected_components
from studyfacts.operators.rows import create_small_dataframe
from tests.llm.support import corpus, sort_by_repr, generate_text
from tests.support import collect_sorted_tuples


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_component_roots(fingerprints, max_distance: int) -> dict:
    roots = {}
    for root in sorted(fingerprints):
        frontier = [] if root in roots else [root]
        while frontier:
            roots.update(dict.fromkeys(frontier, root))
            frontier = [
                b
                for b in fingerprints
                if b not in roots
                and any(hamming_distance(a, b) <= max_distance for a in frontier)
            ]
    return roots


@pytest.fixture(scope="module")
def documents(odd):
    rng = Random(2)
    base_words = generate_text(rng, 1500).split()
    near_duplicates = [
        (
            5000 + n,
            " ".join([*base_words[: 9 * n], "EDIT", *base_words[9 * n + 1 :]]).title(),
        )
        for n in range(12)
    ]
    return odd + near_duplicates


@pytest.fixture(scope="module")
def expected(documents):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    roots = find_component_roots({fp for _, fp in doc_fingerprints}, 2)
    assert any(fp != root for fp, root in roots.items())

    def get_canonical_id(fp):
        return min(
            (
                other_id
                for other_id, other_fp in doc_fingerprints
                if roots[other_fp] == roots[fp] and other_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, fp, get_canonical_id(fp), roots[fp]) for doc_id, fp in doc_fingerprints
    ]


def test_fingerprints_and_groups_match_reference(spark, documents, expected):
    assert collect_sorted_tuples(
        simhash.mark_near_duplicates(corpus(spark, documents))
    ) == sort_by_repr(row[:3] for row in expected)


def test_keeps_one_full_row_per_duplicate_group(spark, documents, expected):
    docs_df = corpus(spark, documents)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df.select("doc_id")) == sort_by_repr(
        (canonical_id,) for canonical_id, _ in {row[2:] for row in expected}
    )


@pytest.mark.parametrize(
    "max_distance, longest_list", [(0, 16), (1, 3), (2, 1), (2, 4), (2, 900), (3, 16)]
)
def test_index_preserves_connected_components_under_skew(
    spark, max_distance, longest_list
):
    rng, fingerprints = Random(longest_list), set()
    for cluster_size, bits in [
        (120, range(12)),
        (60, range(64)),
        *[(4, range(64))] * 25,
    ]:
        members = [rng.getrandbits(64)]
        while len(members) < cluster_size:
            members.append(
                rng.choice(members)
                ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 4)))
            )
        fingerprints.update(map(signed, members))
    fingerprints_df = create_small_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges_df = simhash.find_similar_pairs(
        fingerprints_df, max_distance, longest_list
    ).checkpoint()
    assert all(
        hamming_distance(a, b) <= max_distance
        for a, b in collect_sorted_tuples(edges_df)
    )
    expected = [
        (fp, root)
        for fp, root in find_component_roots(fingerprints, max_distance).items()
        if fp != root
    ]
    assert collect_sorted_tuples(connected_components(edges_df)) == sort_by_repr(
        expected
    )


def test_connected_components_on_chain_and_star_graphs_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(sql, "BROADCAST_ROWS", -1)
    edges_df = spark.range(1, 400).selectExpr(
        "id AS a", "if(id < 100, id - 1, 1000) AS b"
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 100) for node in [*range(101, 400), 1000]
    ]
    assert collect_sorted_tuples(connected_components(edges_df)) == sort_by_repr(
        expected
    )


def test_empty_corpus_and_invalid_max_distance(spark):
    assert collect_sorted_tuples(simhash.mark_near_duplicates(corpus(spark, []))) == []
    with pytest.raises(ValueError):
        simhash.find_similar_pairs(spark.range(1).toDF("fingerprint"), max_distance=4)
