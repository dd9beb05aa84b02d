"""Classify text as toxic or non-toxic by comparing its likelihood under a language model of each class.

The log-likelihood ratio is averaged per piece (see ``kneser_ney``), so it doesn't depend on text length. A logistic
regression fitted on the labeled texts converts it to a probability. Scores depend only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from studyfacts.functions.sql import to_columns, literal
from studyfacts.llm.frames import (
    DOC_ID,
    ROW_KEY,
    VALID_TEXT,
    map_texts,
    stage_to_parquet,
    exclude_rows,
)
from studyfacts.llm.kneser_ney import Likelihoods, fit_tables
from studyfacts.operators.chunks import with_exclusive_running_sum
from studyfacts.operators.rows import (
    first_per_key,
    join_aggregate,
    get_shuffle_partitions,
    materialize_for_join,
)
from studyfacts.scratch import checkpoint

THRESHOLD = 0.3
SAMPLE_BYTES = 2**24

# Per-row overhead counted against the sample budget, which also bounds the number of sampled texts.
_ROW_BYTES = 100
# Standard deviations of the priors on the slope and intercept, which keep both finite when the classes are separable.
_PRIOR_SPREAD = np.array([200.0, 20.0])


@dataclass(frozen=True)
class ToxicityModel:
    """The broadcast count ``tables`` and logistic regression coefficients. Until these are fitted, every score is 0."""

    tables: Broadcast
    slope: float = 0.0
    intercept: float = -np.inf


def train(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> ToxicityModel:
    """Train a model on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    Whole texts are sampled from each class in a deterministic random order until it reaches ``sample_bytes``; any
    single text larger than that is skipped. This bounds the size of the model and its broadcast. Null labels and ids
    are ignored, duplicate rows count once, and a document with conflicting labels is treated as toxic. If either
    class is missing, nothing is classified as toxic.
    """
    sample_df, class_weights = _sample_training_texts(docs, labels, sample_bytes)
    model = ToxicityModel(
        docs.sparkSession.sparkContext.broadcast(fit_tables(sample_df))
    )
    if len(class_weights) < 2:
        return model
    margin_table = (
        _with_score(sample_df, model)
        .selectExpr("toxic_likelihood - ordinary_likelihood", "is_toxic")
        .toArrow()
    )
    margins, is_toxic = (
        column.to_numpy()
        for column in margin_table.sort_by(margin_table.column_names[0]).columns
    )
    slope, intercept = _fit_logistic_regression(
        margins, is_toxic, np.where(is_toxic, class_weights[True], class_weights[False])
    )
    return replace(model, slope=float(slope), intercept=float(intercept))


def classify(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` label (1 if ``score >= threshold``).

    The output also includes ``n_pieces`` and the mean log-likelihoods ``ordinary_likelihood`` and ``toxic_likelihood``.
    Whole texts are scored without a shuffle. A null text or one without words scores 0. Rows with a null or
    duplicate id are all scored. Other columns are ignored, and empty input produces empty output.
    """
    return _with_score(docs.selectExpr(DOC_ID, VALID_TEXT), model).selectExpr(
        "doc_id",
        "score",
        f"int(score >= {literal(float(threshold))}) AS predicted",
        "n_pieces",
        "ordinary_likelihood",
        "toxic_likelihood",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    scored_df = _with_score(docs.selectExpr(ROW_KEY, VALID_TEXT), model)
    return exclude_rows(docs, scored_df.filter(f"score >= {literal(float(threshold))}"))


def _with_score(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    schema = "n_pieces bigint, ordinary_likelihood double, toxic_likelihood double"
    likelihoods_df = map_texts(
        texts, lambda: Likelihoods(model.tables.value).per_piece, schema, 2**18
    )
    log_odds = f"{literal(model.slope)} * (toxic_likelihood - ordinary_likelihood) + {literal(model.intercept)}"
    return likelihoods_df.selectExpr(
        "*", f"if(n_pieces = 0, 0, 1 / (1 + exp(-({log_odds})))) AS score"
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, sample_bytes: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Return the sampled ``text`` and ``is_toxic`` rows, and each class's weight (the inverse of its sampling rate)."""
    valid_labels_df = labels.selectExpr(DOC_ID, "int(toxic) = 1 AS is_toxic").filter(
        "is_toxic IS NOT NULL"
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        *to_columns("max(is_toxic) AS is_toxic")
    )
    sizes_df = docs.selectExpr(
        DOC_ID, ROW_KEY, f"octet_length(text) + {_ROW_BYTES}L AS size"
    )
    eligible_df = sizes_df.filter(f"size > {_ROW_BYTES} AND size <= {sample_bytes:d}")
    labeled_df = checkpoint(
        join_aggregate(eligible_df, doc_labels_df, ["doc_id"], "inner").distinct()
    )

    hashed_df = labeled_df.selectExpr("*", "xxhash64(row_key) AS draw")
    cumulative_df = with_exclusive_running_sum(
        hashed_df, "taken", "size", ["draw"], keys=["is_toxic"]
    )
    sample_keys_df = materialize_for_join(
        cumulative_df.filter(f"taken < {sample_bytes:d}").select("row_key", "is_toxic")
    )
    texts_df = first_per_key(
        docs.selectExpr(ROW_KEY, VALID_TEXT).join(sample_keys_df, "row_key"),
        ["row_key"],
        ["is_toxic"],
    )
    sample_df = stage_to_parquet(
        texts_df.repartition(get_shuffle_partitions(docs), "row_key").drop("row_key")
    )
    total_counts, sample_counts = (
        dict(df.groupBy("is_toxic").count().collect()) for df in (labeled_df, sample_df)
    )
    return sample_df, {
        label: total_counts[label] / count for label, count in sample_counts.items()
    }


def _fit_logistic_regression(
    margins: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression by Newton's method with step halving, and return the slope and intercept."""
    features = np.column_stack([margins, np.ones(len(margins))])
    precision = _PRIOR_SPREAD**-2

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        return (
            weights @ (np.logaddexp(0, log_odds) - is_toxic * log_odds)
            + precision @ coefficients**2 / 2
        )

    coefficients = np.zeros(2)
    for _ in range(40):
        probabilities = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = (
            features.T @ (weights * (probabilities - is_toxic))
            + precision * coefficients
        )
        hessian = features.T * (
            weights * probabilities * (1 - probabilities)
        ) @ features + np.diag(precision)
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(coefficients)
        while loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return coefficients
