"""Order-dependent operations computed over range-partitioned chunks to avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from studyfacts.functions.sql import to_columns
from studyfacts.operators.rows import get_shuffle_partitions, union_by_name
from studyfacts.preset import KEY
from studyfacts.scratch import checkpoint


def assign_range_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows by ``order_by`` into similarly sized chunks and add the partition id as ``chunk``.

    The range boundaries are sampled, so checkpoint the result before reading it more than once.
    """
    return df.repartitionByRange(*order_by).selectExpr(
        "*", "spark_partition_id() AS chunk"
    )


def repartition_by_chunk(chunked_df: DataFrame) -> DataFrame:
    """Put each chunk in its own partition for per-chunk windows. Hash partitioning would distribute them unevenly."""
    return chunked_df.repartitionById(get_shuffle_partitions(chunked_df), "chunk")


def with_exclusive_running_sum(
    df: DataFrame,
    output_col: str,
    value_expr: str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_expr`` over the preceding rows with the same keys (0 for the first row).

    A plain window would sort a whole group in one task. Instead, each chunk is summed independently and
    then offset by the totals of the preceding chunks.
    """

    def exclusive_sum_expr(
        column: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> str:
        partition_clause = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum({column}) OVER ({partition_clause} ORDER BY {', '.join(order_cols)} {frame}), 0)"

    chunk_keys = [*keys, "chunk"]
    chunked_df = checkpoint(assign_range_chunks(df, [*keys, *order_by]))
    offsets_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(*to_columns(f"sum({value_expr}) AS total"))
        .selectExpr(
            *chunk_keys, f"{exclusive_sum_expr('total', keys, ['chunk'])} AS shift"
        )
    )
    # Union each offset into its chunk as an extra first row to avoid a join.
    combined_df = union_by_name(
        chunked_df.selectExpr("*", f"{value_expr} AS amount"), offsets_df
    )
    running_sum = exclusive_sum_expr(
        "coalesce(shift, amount)", chunk_keys, ["shift IS NULL", *order_by]
    )
    return (
        repartition_by_chunk(combined_df)
        .selectExpr("*", f"{running_sum} AS {output_col}")
        .filter("shift IS NULL")
        .select(*df.columns, output_col)
    )


def compute_key_ranges(df: DataFrame, batch_size: int, key: str = KEY) -> list[tuple]:
    """Return the first and last key of each batch of ``batch_size`` rows in key order. The last batch may be smaller."""
    indexed_df = with_exclusive_running_sum(df.selectExpr(key), "place", "1", [key])
    ranges_df = indexed_df.groupBy(*to_columns(f"place DIV {batch_size:d}")).agg(
        *to_columns(f"min({key})", f"max({key})")
    )
    return [(first, last) for _, first, last in sorted(ranges_df.collect())]
