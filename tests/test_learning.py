"""Tests for model quality on held-out studies, text similarity search and failure mode discovery."""

import hashlib
import re
from collections import Counter
from random import Random
from statistics import mean

import numpy as np
import pytest

from studyfacts.operators import classifier
from studyfacts.operators.rows import create_small_dataframe
from studyfacts.plans import learning
from studyfacts.plans.accuracy import discover_failure_modes
from studyfacts.preset import FACTS
from studyfacts.sources.store import Store
from tests import awkward
from tests.support import (
    answer,
    make_call,
    reply,
    query_reference_rows,
    rows,
    study,
    text,
    collect_sorted_tuples,
    write_tables,
)

LEARNERS = [
    learning.learn_fact_flags,
    learning.learn_bmi_floor,
    learning.learn_review_priority,
    learning.learn_section_tagger,
]


def is_held_out(nct_id: str) -> bool:
    return hashlib.md5(nct_id.encode()).hexdigest()[-1] in "0123"


def get_reference_rows_by_key(query_name: str, data_dir: str) -> dict[str, dict]:
    return {row["nct_id"]: row for row in query_reference_rows(query_name, data_dir)}


def get_first_labels(data_dir: str) -> dict[str, dict]:
    sorted_labels = sorted(
        query_reference_rows("load_labels", data_dir),
        key=lambda row: (row["sheet_name"], row["row_no"]),
    )
    return {row["nct_id"]: row for row in reversed(sorted_labels)}


def test_fit_matches_ridge_regression_on_unigrams_and_bigrams(spark):
    rng = Random(0)
    sentences = [
        " ".join(rng.choices(["a", "B", "7.5", "≥", "é"], k=rng.randrange(5)))
        for _ in range(300)
    ]
    examples = [
        (sentence, rng.choice([True, False, None]), rng.randint(1, 3))
        for sentence in sentences
    ]
    df = create_small_dataframe(
        spark, examples, "text string, y boolean, w int"
    ).repartition(5)
    model = classifier.fit(df, ["y"], weight="w", penalty=2, steps=40)

    def extract_terms(sentence):
        words = sentence.replace("≥", ">").replace("é", "").lower().split()
        return {*words, *map(" ".join, zip(words, words[1:])), None}

    vocabulary = [
        None,
        *set().union(*(extract_terms(sentence) for sentence, _, _ in examples))
        - {None},
    ]
    assert model.count() == len(vocabulary)
    x = np.array(
        [
            [term in extract_terms(sentence) for term in vocabulary]
            for sentence, _, _ in examples
        ],
        float,
    )
    weighted_xt = x.T * [0 if y is None else w for _, y, w in examples]
    term_counts = weighted_xt.sum(axis=1)
    positive_counts = weighted_xt @ [bool(y) for _, y, _ in examples]
    base_rate = positive_counts[0] / term_counts[0]
    penalties = classifier.compute_feature_penalties(
        positive_counts - term_counts * base_rate,
        term_counts * (1 - term_counts / term_counts[0]),
        base_rate,
        2,
    )
    expected = x @ np.linalg.solve(
        weighted_xt @ x + np.diag([0, *penalties[1:]]), positive_counts
    )
    scores = dict(
        collect_sorted_tuples(
            classifier.score(df.selectExpr("text AS sentence", "text"), model)
        )
    )
    assert [scores[sentence] for sentence, _, _ in examples] == pytest.approx(expected)


def test_fits_large_vocabulary_of_rare_words(spark):
    words_df = spark.range(3000).selectExpr("'word' || id AS text", "id % 2 = 0 AS y")
    scored_df = classifier.score(words_df, classifier.fit(words_df, ["y"]))
    assert scored_df.filter("y = (score_y > 0.5)").count() > 2980


@pytest.mark.parametrize("learn", LEARNERS)
def test_predictions_are_independent_of_partitioning(
    spark, awkward_dir, empty_dir, request, learn
):
    assert collect_sorted_tuples(learn(spark, empty_dir)) == []
    coalesced_df = learn(spark, awkward_dir)
    request.getfixturevalue("as_on_a_cluster")
    assert (
        collect_sorted_tuples(learn(spark, awkward_dir))
        == collect_sorted_tuples(coalesced_df)
        != []
    )
    assert all(
        row["held_out"] == is_held_out(row["nct_id"]) for row in rows(coalesced_df)
    )


@pytest.mark.parametrize(
    "learn", [learning.learn_fact_flags, learning.learn_review_priority]
)
def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir, tmp_path, learn):
    tables = awkward.tables(seed=1)
    for row in tables["hand_labels"]:
        if is_held_out(row["nct_id"] or ""):
            row.update(dict.fromkeys(FACTS.flags, "TRUE"))
    relabeled_df = learn(spark, write_tables(tmp_path, **tables))
    assert collect_sorted_tuples(
        relabeled_df.drop("known_wrong")
    ) == collect_sorted_tuples(learn(spark, awkward_dir).drop("known_wrong"))


def test_predicts_defaults_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, studies_raw=[study("A", criteria_text=""), study("B")]
    )
    assert collect_sorted_tuples(learning.learn_fact_flags(spark, data_dir)) == [
        ("A", is_held_out("A"), *[False] * 4)
    ]
    assert collect_sorted_tuples(learning.learn_bmi_floor(spark, data_dir)) == [
        ("A", is_held_out("A"), None, "none")
    ]


def test_flag_predictions_beat_majority_class_baseline(
    spark, large_sample_dir, store_dir
):
    predictions = rows(learning.learn_fact_flags(spark, large_sample_dir, store_dir))
    assert sorted(row["nct_id"] for row in predictions) == sorted(
        get_reference_rows_by_key("texts", large_sample_dir)
    )
    labels = get_first_labels(large_sample_dir)
    report = {
        row["flag"]: row
        for row in rows(
            Store(spark, store_dir).table("models.fact_flags_quality").read()
        )
    }
    for flag in FACTS.flags:
        held_out = [
            (labels.get(row["nct_id"], {}).get(flag), row[flag])
            for row in predictions
            if row["held_out"]
        ]
        label_counts = Counter(label for label, _ in held_out if label is not None)
        correct_count = sum(label == predicted for label, predicted in held_out)
        assert correct_count > max(0.95 * label_counts.total(), *label_counts.values())
        assert (report[flag]["compared"], report[flag]["correct"]) == (
            label_counts.total(),
            correct_count,
        )


def test_predicts_bmi_floor_classes(spark, sample_dir):
    predictions = rows(learning.learn_bmi_floor(spark, sample_dir))
    facts = get_reference_rows_by_key("production_facts", sample_dir)
    class_names = {None: "none", 25: "25", 27: "27", 30: "30", 35: "35"}
    known_classes = {
        nct_id: class_names.get(row["min_bmi"], "other")
        for nct_id, row in facts.items()
        if row["valid"]
    }
    assert all(
        row["known_class"] == known_classes.get(row["nct_id"]) for row in predictions
    )
    held_out = [row for row in predictions if row["held_out"] and row["known_class"]]
    assert mean(row["known_class"] == row["predicted_class"] for row in held_out) > 0.85


def test_incorrect_extractions_get_higher_risk_scores(
    spark, large_sample_dir, store_dir
):
    predictions = rows(
        learning.learn_review_priority(spark, large_sample_dir, store_dir)
    )
    first_label_keys = {
        (row["sheet_name"], row["row_no"])
        for row in get_first_labels(large_sample_dir).values()
    }
    error_counts = Counter()
    for cell in query_reference_rows("paired_cells", large_sample_dir):
        if (
            cell["stands"]
            and cell["run_name"] == "production"
            and (cell["sheet_name"], cell["row_no"]) in first_label_keys
        ):
            error_counts[cell["nct_id"]] += not cell["matches"] and (
                cell["is_number"] or cell["labeled"] is not None
            )
    for row in predictions:
        assert row["known_wrong"] == (
            error_counts[row["nct_id"]] > 0 if row["nct_id"] in error_counts else None
        )
        assert 0 <= row["risk"] <= 1

    incorrect_scores, correct_scores = (
        np.array(
            [
                row["risk"]
                for row in predictions
                if row["held_out"] and row["known_wrong"] is is_wrong
            ]
        )
        for is_wrong in (True, False)
    )
    auc = (np.sign(incorrect_scores[:, None] - correct_scores).mean() + 1) / 2
    (report,) = rows(
        Store(spark, store_dir).table("models.review_priority_quality").read()
    )
    assert auc > 0.75
    assert report["auc"] == pytest.approx(auc)


def test_section_tagger_classifies_criteria_lines(spark, sample_dir):
    tags = rows(learning.learn_section_tagger(spark, sample_dir))
    expected = set()
    for nct_id, row in get_reference_rows_by_key(
        "split_criteria_strict", sample_dir
    ).items():
        sections = {
            origin: row[f"{origin}_text"]
            for origin in ("inclusion", "exclusion")
            if is_held_out(nct_id)
        }
        for origin, section_text in (
            {"irregular": row["criteria_text"]} if row["needs_llm_split"] else sections
        ).items():
            numbered_lines = enumerate(section_text.split("\n"), 1)
            expected |= {
                (nct_id, origin, line_no, line)
                for line_no, line in numbered_lines
                if re.search("[A-Za-z]", line)
            }
    assert sorted(
        (row["nct_id"], row["origin"], row["line_no"], row["line"]) for row in tags
    ) == sorted(expected)
    assert len({(row["line"], row["predicted"]) for row in tags}) == len(
        {row["line"] for row in tags}
    )
    for origin in ("inclusion", "exclusion"):
        assert (
            mean(row["predicted"] == origin for row in tags if row["origin"] == origin)
            > 0.95
        )


def test_few_shot_examples_approximate_nearest_neighbors(
    spark, any_dir, as_on_a_cluster
):
    tokens_by_id = {
        nct_id: tokens
        for nct_id, row in get_reference_rows_by_key("texts", any_dir).items()
        if (tokens := set(re.findall("[a-z0-9]+", row["folded"])))
    }
    example_ids = tokens_by_id.keys() & get_first_labels(any_dir).keys()
    pending_ids = (
        tokens_by_id.keys()
        - get_reference_rows_by_key("production_facts", any_dir).keys()
    )
    results = collect_sorted_tuples(learning.few_shot_examples(spark, any_dir))
    assert {row[0] for row in results} == pending_ids

    optimal_total = 0
    for nct_id in pending_ids:
        query_tokens = tokens_by_id[nct_id]
        similarity = {
            other: len(query_tokens & tokens_by_id[other])
            / len(query_tokens | tokens_by_id[other])
            for other in example_ids - {nct_id}
        }
        optimal_total += sum(sorted(similarity.values())[-3:])
        neighbors = [row for row in results if row[0] == nct_id]
        ranked_ids = sorted(
            {row[2] for row in neighbors}, key=lambda other: (-similarity[other], other)
        )
        assert neighbors == [
            (nct_id, rank, ranked_ids[rank - 1], similarity[ranked_ids[rank - 1]])
            for rank in (1, 2, 3)
        ]
    assert sum(row[3] for row in results) >= 0.9 * optimal_total


def test_discovers_injected_failure_mode(spark, tmp_path, empty_dir):
    studies, calls, labels = [], [], []
    for n in range(80):
        nct_id, has_trigger_phrase = f"K{n:02d}", n < 10
        studies.append(
            study(
                nct_id,
                criteria_text=text(
                    f"age {n}",
                    f"On insulin for {n}.5 years" if has_trigger_phrase else "x",
                ),
            )
        )
        calls.append(
            make_call(n, nct_id, 0, reply(answer(min_bmi=30 if n == 79 else None)))
        )
        flags = dict.fromkeys(FACTS.flags, "FALSE") | {
            "excludes_diabetes": str(has_trigger_phrase),
            "excludes_pregnancy": "?",
        }
        labels.append({"sheet_name": "s", "row_no": n, "nct_id": nct_id, **flags})
    data_dir = write_tables(
        tmp_path, studies_raw=studies, model_replies=calls, hand_labels=labels
    )
    assert collect_sorted_tuples(discover_failure_modes(spark, data_dir)) == [
        (
            "excludes_diabetes",
            "on insulin for # years",
            10,
            10,
            0,
            0,
            10,
            1.0,
            0.125,
            "K00",
        ),
        ("min_bmi", None, 1, 0, 1, 0, None, None, None, "K79"),
    ]
    assert collect_sorted_tuples(discover_failure_modes(spark, empty_dir)) == []
