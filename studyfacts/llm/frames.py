"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studyfacts.llm.buffers import Batches, split_batches
from studyfacts.operators.rows import materialize_for_join
from studyfacts.scratch import new_folder

DOC_ID = "CAST(doc_id AS bigint) AS doc_id"
TEXT = "coalesce(text, '') AS text"
VALID_TEXT = "make_valid_utf8(coalesce(text, '')) AS text"
TEXT_BYTES = "CAST(coalesce(text, '') AS binary) AS text"
# Join key that distinguishes rows even when ids are null or duplicated. Struct equality is null-safe for its fields.
ROW_KEY = f"struct({DOC_ID}, xxhash64(coalesce(text, '')) AS text_hash) AS row_key"
# Packs all input columns into one struct so their names cannot collide with intermediate columns.
WHOLE_ROW = "struct(*) AS whole_row"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TextFunction = Callable[[pa.Array], Sequence]
"""Maps an array of texts to output columns, each with one value per text."""


def map_texts(
    df: DataFrame,
    make_transform: Callable[[], TextFunction],
    output_ddl: str,
    slice_bytes: int = 2**21,
) -> DataFrame:
    """Replace the non-null ``text`` column with the ``output_ddl`` columns, processing ``slice_bytes`` at a time.

    ``make_transform`` is called once per non-empty partition and returns the function to apply.
    """
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(batches: Batches) -> Batches:
        transform = None
        for batch in split_batches(batches, "text", slice_bytes):
            transform = transform or make_transform()
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *transform(batch["text"])],
                schema=arrow_schema,
            )

    return df.mapInArrow(transform_batches, schema)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage_to_parquet(
    df: DataFrame,
    folder: str | None = None,
    partition_by: Sequence[str] = (),
    rows_per_file: int = 0,
) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back.

    This is smaller than a checkpoint and supports column pruning. Shuffle files are deleted immediately instead of
    at a later garbage collection.
    """
    spark = df.sparkSession
    folder = folder or new_folder(df.sparkSession)
    with _shuffle_cleanup_enabled(spark):
        writer = df.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(
            folder, partitionBy=list(partition_by) or None, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(folder)


def exclude_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``row_key``, preserving all columns of ``docs``."""
    rejected_keys = materialize_for_join(rejected.select("row_key").distinct())
    return (
        docs.selectExpr(WHOLE_ROW, ROW_KEY)
        .join(rejected_keys, "row_key", "left_anti")
        .select("whole_row.*")
    )
