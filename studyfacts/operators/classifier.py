"""Linear binary text classifiers over unigrams and bigrams, hashed to ``kernels.NUM_FEATURES`` features.

Each model is a ridge regression with per-feature penalties: the weaker a feature's univariate association with
the target, the more it is regularized. Training takes one pass to count features, then one pass per conjugate
gradient iteration, shared by all targets. Tasks sum integer values, so the model does not depend on how the data
is partitioned. The model is a table with one row per observed ``feature`` and one weight column per target;
feature 0 is the intercept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from studyfacts import kernels
from studyfacts.functions import sql
from studyfacts.functions.sql import to_columns
from studyfacts.operators.chunks import with_exclusive_running_sum
from studyfacts.scratch import checkpoint

# The feature-target chi-squared statistic at which a feature's penalty is about twice the minimum.
_FEATURE_SIGNAL_THRESHOLD = 100.0


def fit(
    train_df: DataFrame,
    targets: Sequence[str],
    weight: str = "1",
    penalty: float = 5.0,
    steps: int = 15,
) -> DataFrame:
    """Train on rows with a ``text`` column and one boolean column per target, where null means unlabeled.

    Each row counts as ``weight`` examples. A target with no labels gets all-zero weights.
    """
    labeled_df = train_df.filter(sql.any_of(f"{name} IS NOT NULL" for name in targets))
    texts_df = labeled_df.selectExpr("text", f"bigint({weight}) AS weight", *targets)
    schema = texts_df.drop("text").schema.toDDL() + ", features array<int>"
    features_df = checkpoint(texts_df.mapInArrow(kernels.with_features, schema))

    features, sums = _aggregate_by_feature(
        features_df, partial(kernels.feature_counts, targets=targets), 2 * len(targets)
    )
    counts, positive_counts = np.hsplit(sums, 2)
    num_examples = np.maximum(counts[:1], 1)
    positive_rate = positive_counts[:1] / num_examples
    # Center the features and targets to eliminate the intercept from the normal equations.
    covariance = positive_counts - counts * positive_rate
    variance = counts * (1 - counts / num_examples)
    penalties = compute_feature_penalties(covariance, variance, positive_rate, penalty)

    def multiply_by_covariance(vectors: np.ndarray) -> np.ndarray:
        # Quantize to integers small enough that every sum is exactly representable as a double.
        scale = 2.0**51 / np.maximum((counts * np.abs(vectors)).sum(axis=0), 1e-200)
        gram_kernel = partial(
            kernels.gram_products,
            targets=targets,
            features=features,
            vectors=np.rint(vectors * scale),
        )
        products = (
            _aggregate_by_feature(features_df, gram_kernel, len(targets))[1] / scale
        )
        return products - counts * products[:1] / num_examples + penalties * vectors

    weights = _solve_conjugate_gradient(
        multiply_by_covariance, covariance, variance + penalties, steps
    )
    weights[:1] += positive_rate - (counts * weights).sum(axis=0) / num_examples
    return train_df.sparkSession.createDataFrame(
        pa.table([features, *weights.T], ["feature", *targets])
    ).coalesce(1)


def compute_feature_penalties(
    covariance: np.ndarray,
    variance: np.ndarray,
    positive_rate: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Compute each feature's ridge penalty from its chi-squared statistic with the target.

    ``covariance`` (with the target) and ``variance`` are summed over examples rather than averaged.
    """
    chi_squared = covariance**2 / (
        (variance + penalty) * np.maximum(positive_rate * (1 - positive_rate), 1e-9)
    )
    return penalty * (1 + _FEATURE_SIGNAL_THRESHOLD / (chi_squared + 1))


def _aggregate_by_feature(
    df: DataFrame, kernel: Callable, num_values: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted observed features and the per-feature sums of the ``num_values`` columns ``kernel`` emits."""
    value_cols = [f"amount_{index}" for index in range(num_values)]
    partial_sums_df = df.mapInArrow(
        kernel, ", ".join(["feature int", *(f"{name} double" for name in value_cols)])
    )
    features, *sums = (
        partial_sums_df.groupBy("feature")
        .sum(*value_cols)
        .toArrow()
        .sort_by("feature")
        .columns
    )
    return features.to_numpy(), np.column_stack([column.to_numpy() for column in sums])


def _solve_conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, diagonal: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` for each column, using ``diagonal`` as a Jacobi preconditioner."""

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
        )

    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    initial_norm_sq = norm_sq = (residual * direction).sum(axis=0)
    for _ in range(max_iterations):
        if np.all(norm_sq <= 1e-16 * initial_norm_sq):
            break
        product = matvec(direction)
        step_size = safe_divide(norm_sq, (direction * product).sum(axis=0))
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_norm_sq = norm_sq
        norm_sq = (residual**2 / diagonal).sum(axis=0)
        direction = residual / diagonal + safe_divide(norm_sq, prev_norm_sq) * direction
    return solution


def score(df: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``score_<target>`` column per target: near 1 for positive and near 0 for negative."""
    model_table = model.toArrow()
    weights = {
        f"score_{name}": model_table[name].to_numpy()
        for name in model.columns
        if name != "feature"
    }
    output_schema = StructType([field for field in df.schema if field.name != "text"])
    for name in weights:
        output_schema.add(name, "double")
    return df.mapInArrow(
        partial(
            kernels.linear_scores,
            features=model_table["feature"].to_numpy(),
            weights=weights,
        ),
        output_schema,
    )


def sigmoid_expr(score_column: str) -> str:
    """Return SQL that maps a score into (0, 1) with a sigmoid that is approximately the identity near 0.5."""
    return f"(1 + tanh(2 * {score_column} - 1)) / 2"


def compute_auc(df: DataFrame, score_column: str, label: str) -> DataFrame:
    """Return one row with the exact ROC ``auc``: the probability that a positive outscores a negative (ties count half)."""
    count_cols = to_columns(
        f"count_if({label}) AS positives", f"count_if(NOT {label}) AS negatives"
    )
    score_counts_df = (
        df.filter(f"{label} IS NOT NULL").groupBy(score_column).agg(*count_cols)
    )
    return with_exclusive_running_sum(
        score_counts_df, "beaten", "negatives", [score_column]
    ).selectExpr(
        "coalesce(sum(positives), 0) AS positives",
        "coalesce(sum(negatives), 0) AS negatives",
        "try_divide(sum(positives * (beaten + negatives / 2)), double(sum(positives)) * sum(negatives)) AS auc",
    )
