"""Skew-tolerant helpers for joining, deduplicating and aggregating keyed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from studyfacts.functions import sql
from studyfacts.functions.numbers import percent
from studyfacts.functions.sql import to_columns, choose_join_hint, literal
from studyfacts.preset import KEY
from studyfacts.scratch import checkpoint


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_columns_evaluated_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown inlines a projected expression into every filter pushed below it, which would
    re-parse a document for each condition. Generator output is not inlined.
    """
    return df.selectExpr("*", sql.rows([sql.struct(**columns)]))


def observe_metrics(df: DataFrame, *aggregates: str) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an ``Observation`` that collects the named ``aggregates`` during the next action.

    Write or checkpoint the result directly. If a shuffle follows, Spark drops the observation for empty input.
    """
    observation = Observation()
    return df.observe(observation, *to_columns(*aggregates)), observation


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based rank in ``place``.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so a hot key emits ``k`` rows per map task.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS place").filter(
        f"place <= {k:d}"
    )


def top_k(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows in ascending ``order_by`` order, with a 1-based rank in ``place``."""
    top_df = df.orderBy(*to_columns(*order_by)).limit(k)
    return top_df.selectExpr(
        "*", f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS place"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``."""
    return top_k_per_key(df, keys, order_by, 1).drop("place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``."""
    return first_per_key(df, keys, [f"{column} DESC" for column in version_cols])


def get_pending_rows(
    source_df: DataFrame, processed_df: DataFrame, keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Return the rows of ``source_df`` whose key is not in ``processed_df``."""
    return source_df.join(processed_df.selectExpr(*keys), list(keys), "left_anti")


def materialize_for_join(narrow_df: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow DataFrame, then hint it so it is broadcast if and only if it is small enough."""
    narrow_df = checkpoint(narrow_df)
    return narrow_df.hint(choose_join_hint(narrow_df.count()))


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``, which must contain only key columns.

    The keys are counted first so that a small daily increment is broadcast instead of shuffling the whole corpus.
    """
    return df.join(materialize_for_join(keys_df), keys_df.columns, "left_semi")


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, replacing rows with matching keys and inserting the rest."""
    unchanged_df = target_df.join(
        materialize_for_join(source_df.selectExpr(*keys)), list(keys), "left_anti"
    )
    return unchanged_df.unionByName(source_df.selectExpr(*target_df.columns))


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, allowing AQE to split skewed partitions of ``df``.

    AQE applies its skew join optimization only if both sides come directly from a shuffle. An aggregate on the
    join keys would reuse its partitioning and skip that shuffle; ``coalesce`` discards the known partitioning.
    """
    return df.join(agg_df.coalesce(get_shuffle_partitions(df)), list(keys), how)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a table with few rows per key, salting each key of ``df`` across all tasks.

    The salt is a hash of ``spread_by``. Rows of ``lookup_df`` are replicated only for the salts that occur with
    their key. ``df`` is scanned twice.
    """
    salted_df = _with_salt(df, spread_by)
    replicated_df = (
        salted_df.select(*keys, "salt")
        .distinct()
        .join(lookup_df.hint("merge"), list(keys))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def join_evenly(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    rows: int | None = None,
) -> DataFrame:
    """Broadcast join a narrow, materialized ``lookup_df`` if it is small enough, otherwise use ``join_salted``.

    Pass its row count as ``rows``, if known, to avoid counting it.
    """
    if choose_join_hint(lookup_df.count() if rows is None else rows) == "broadcast":
        return df.join(lookup_df.hint("broadcast"), list(keys), how)
    return join_salted(df, lookup_df, keys, spread_by, how)


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {8 * get_shuffle_partitions(df)}) AS salt"
    )


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], output_col: str, value_expr: str, spread_by: str
) -> DataFrame:
    """Add the group minimum of ``value_expr`` to each row, without shuffling a whole group to one task.

    Groups are salted by ``spread_by``, so the final window sees only one partial minimum per salt.
    The keys must not be null. ``df`` is scanned twice.
    """
    salted_df = _with_salt(df, spread_by)
    partial_min_df = salted_df.groupBy(*keys, "salt").agg(
        *to_columns(f"min({value_expr}) AS {output_col}")
    )
    group_min = (
        f"min({output_col}) OVER (PARTITION BY {', '.join(keys)}) AS {output_col}"
    )
    return salted_df.join(
        partial_min_df.selectExpr(*keys, "salt", group_min).hint("merge"),
        [*keys, "salt"],
    ).drop("salt")


def with_pct_of_total(counts_df: DataFrame, column: str, digits: int = 2) -> DataFrame:
    """Add ``pct``, each row's percentage of the total. Uses an unpartitioned window, so for small aggregates only."""
    return counts_df.selectExpr(
        "*", f"{percent(column, f'sum({column}) OVER ()', digits)} AS pct"
    )


def aggregate_by_field(
    df: DataFrame, field_aggs: Mapping[str, Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each field's named aggregates in ``field_aggs``, returning one row per group and ``field``.

    All fields are aggregated in a single pass and then unpivoted. Without ``by``, every field
    gets a row even if ``df`` is empty.
    """
    fields = sql.array(
        sql.struct(field=literal(name), **aggs) for name, aggs in field_aggs.items()
    )
    return (
        df.groupBy(*by)
        .agg(*to_columns(f"{fields} AS fields"))
        .selectExpr(*by, "inline(fields)")
    )


def create_small_dataframe(
    spark: SparkSession, records: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local records. Uses Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.table(
        {name: [row[i] for row in records] for i, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(table, schema)
