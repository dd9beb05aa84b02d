"""Samples of an exact size that don't depend on the order or partitioning of their input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from studyfacts.functions.sql import to_columns, struct
from studyfacts.operators.rows import top_k_per_key
from studyfacts.preset import KEY
from studyfacts.scratch import checkpoint


def preview(df: DataFrame, n: int, key: str = KEY) -> DataFrame:
    """The ``n`` rows with the smallest keys."""
    return df.orderBy(key).limit(n)


def random_sample(df: DataFrame, n: int, seed: int, key: str = KEY) -> DataFrame:
    """``n`` rows, each equally likely. A seed draws the same rows again, also in a retried task."""
    return df.orderBy(*to_columns(f"xxhash64({seed:d}L, {key})", key)).limit(n)


def hash_sample(df: DataFrame, n: int, key: str = KEY) -> DataFrame:
    """The ``n`` rows whose keys have the smallest MD5 digests, which any system can reproduce."""
    return df.orderBy(*to_columns(f"md5({key})", key)).limit(n)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], n: int, key: str = KEY
) -> DataFrame:
    """A ``hash_sample`` of each stratum, with the number of rows each one stands for as ``weight``."""
    frame = checkpoint(df).selectExpr("*", f"{struct(*strata)} AS stratum")
    sizes = frame.groupBy("stratum").agg(*to_columns("count(*) AS size"))
    chosen = top_k_per_key(frame, ["stratum"], [f"md5({key})", key], n)
    return chosen.join(sizes, "stratum").selectExpr(
        *df.columns, f"size / least(size, {n:d}) AS weight"
    )
