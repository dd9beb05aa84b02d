"""Streaming binary file I/O on a shared file system. Spark lists the files and distributes them across tasks."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from studyfacts.sources import folders

_BUFFER_BYTES = 2**20


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path`` of each file matching ``pattern``, partitioned by Spark according to file size."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path")
    )


@contextmanager
def new_output(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the qualified path of an output folder that must not exist yet, and write ``_SUCCESS`` on completion."""
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    yield folders.qualify_path(spark, folder)
    folders.create_marker(spark, f"{folder}/_SUCCESS")


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", address), safe=":/@")
    )


def open_file(address: str) -> BinaryIO:
    file_system, path = _resolve_filesystem(address)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def create_file(address: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it on success.

    A failed task never leaves a partial file visible, and a retry overwrites any files the failed attempt completed.
    """
    file_system, path = _resolve_filesystem(address)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
