"""Stream an input table and process each micro-batch exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from studyfacts.sources import folders
from studyfacts.sources.buckets import Bucketing
from studyfacts.sources.inputs import (
    PRIMARY_KEYS,
    SCHEMAS,
    input_path,
    create_empty_input,
    read_input,
)
from studyfacts.sources.store import Store

# The arrival timestamp column of each streamed table.
ARRIVAL_TIME_COLUMNS = {
    "batch_lines": "load_at",
    "model_replies": "logged_at",
    "patients": "asked_at",
}

# A backlog is split into at least this many micro-batches, provided it has enough files.
NUM_INCREMENTS = 3
MAX_FILES_PER_TRIGGER = 4000
# Approximate size of each file staged for a replay.
TARGET_FILE_BYTES = 2**26

BatchHandler = Callable[[DataFrame, str], None]
"""Callback that receives a micro-batch and its tag. After a restart the last micro-batch is redelivered
with the same tag, so the handler must pass that tag to every table write to stay idempotent."""


def consume(
    store: Store,
    stream_name: str,
    data_dir: str,
    table: str,
    handler: BatchHandler,
    replay: bool,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Pass the rows of ``table`` not yet processed by ``stream_name`` to ``handler`` in micro-batches, then return.

    With ``replay``, the table is treated as static: it is staged once into files partitioned by arrival time, and
    those are streamed. Otherwise it must be a directory, whose files are streamed in place as they are added.
    ``prepare`` is applied to the streaming DataFrame, so it may be stateful; its state is saved in the checkpoint.
    """
    spark = store.spark
    source_path = (
        _stage_source_files(store, data_dir, table)
        if replay
        else input_path(data_dir, table)
    )
    if not folders.is_folder(spark, source_path):
        raise ValueError(
            f"{source_path} can only be replayed; a table to follow must be a folder of files"
        )
    num_files = folders.count_files(spark, source_path)
    if not num_files:
        # Spark runs no micro-batch for an empty directory, but the output tables must still be created.
        handler(prepare(create_empty_input(spark, table)), f"{stream_name}-start")
    query = (
        spark.readStream.schema(SCHEMAS[table])
        .option(
            "maxFilesPerTrigger",
            min(max(num_files // NUM_INCREMENTS, 1), MAX_FILES_PER_TRIGGER),
        )
        # By default, Spark ignores files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(source_path)
        .transform(prepare)
        .writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, f"{stream_name}-{batch_id}")
        )
        .option("checkpointLocation", store.path(f"progress.{stream_name}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _stage_source_files(store: Store, data_dir: str, table: str) -> str:
    """Stage the table as files range-partitioned by arrival time, once per store, and return their directory."""
    spark = store.spark
    source_path = input_path(data_dir, table)
    staging_table = store.table(f"inbox.{table}")
    snapshot_tag = f"as-of-{folders.get_modification_time(spark, source_path)}"
    if not staging_table.exists():
        num_files = max(
            NUM_INCREMENTS,
            math.ceil(folders.get_size_bytes(spark, source_path) / TARGET_FILE_BYTES),
        )
        source_df = read_input(spark, data_dir, table)
        staging_table.replace(
            source_df.repartitionByRange(
                num_files, ARRIVAL_TIME_COLUMNS[table], *PRIMARY_KEYS[table]
            ),
            tag=snapshot_tag,
        )
    if staging_table.tags() != [snapshot_tag]:
        raise ValueError(
            f"{source_path} changed after its replay; a growing table must be a folder of files, and followed"
        )
    return Bucketing.folders(spark, staging_table.path)[staging_table.version()]
