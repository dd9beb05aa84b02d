"""Intermediate data, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_FILES_PER_BATCH = 30


def get_shared_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="studyfacts-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_shared_scratch_root(spark)}/studyfacts-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that its rows survive executor loss."""
    get_shared_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_in_batches(
    df: DataFrame, max_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Write ``df`` to Parquet. Return the full DataFrame and one or more batches that each scan only their own files."""
    folder = new_folder(df.sparkSession)
    files_per_batch = min(max_rows, _FILES_PER_BATCH)
    df.write.option("maxRecordsPerFile", max_rows // files_per_batch).parquet(folder)
    read_parquet = df.sparkSession.read.schema(df.schema).parquet
    full_df = read_parquet(folder)
    files = sorted(map(unquote, full_df.inputFiles()))
    return full_df, [
        read_parquet(*files[start : start + files_per_batch])
        for start in range(0, len(files), files_per_batch)
    ] or [full_df]
