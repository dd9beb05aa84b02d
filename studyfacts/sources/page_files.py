"""Read and write registry responses as one file per page: ``<folder>/<batch id>/<name><page number>.json``.

Files for non-200 responses end in ``.http_<status>.json`` instead. A batch folder may also be named
``source_batch=<batch id>``, with the ID percent-encoded.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from studyfacts import kernels
from studyfacts.functions.sql import literal
from studyfacts.operators.rows import create_small_dataframe
from studyfacts.sources import folders

_FILE_NAME_PATTERN = literal(r"((?:(?<=_)-)?[0-9]+)(?:\.http_(-?[0-9]+))?\.json$")
_PARTITION_PREFIX = "source_batch="


def write_pages(pages: DataFrame, folder: str) -> None:
    """Write each page's ``body`` to its own file byte for byte. A null body produces an empty file.

    There is no shuffle. Writes are idempotent: duplicate rows and retried tasks rewrite the same file.
    """
    spark = pages.sparkSession
    status_suffix = "if(http_status = 200, '', concat('.http_', http_status))"
    files = pages.selectExpr(
        f"concat('{_PARTITION_PREFIX}', url_encode(source_batch), '/page_', page_no, {status_suffix}, '.json') AS name",
        "binary(coalesce(body, '')) AS content",
    )
    save_files = partial(kernels.save_files, folder_uri=folders.uri(spark, folder))
    files.mapInArrow(save_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    folders.write_text(spark, f"{folder}/_SUCCESS", "")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file, with ``source_batch``, ``page_no``, ``http_status`` and the full ``body``."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*[0-9].json"}
    non_empty_files = spark.read.options(**options).text(folder, wholetext=True)
    # Spark lists empty files but doesn't scan them. Add them back, because an empty response must stop its fetch.
    listed_pages = _parse_page_paths(
        create_small_dataframe(
            spark, [(path,) for path in non_empty_files.inputFiles()], "path string"
        ),
        "path",
    )
    scanned_pages = _parse_page_paths(
        spark.read.options(**options).format("binaryFile").load(folder),
        "_metadata.file_path",
    )
    empty_pages = listed_pages.join(
        scanned_pages.hint("merge"), listed_pages.columns, "left_anti"
    ).selectExpr("*", "'' AS body")
    return _parse_page_paths(
        non_empty_files, "_metadata.file_path", "value AS body"
    ).unionByName(empty_pages)


def _parse_page_paths(files: DataFrame, uri_col: str, *extra_exprs: str) -> DataFrame:
    parent_folder = f"url_decode(replace(regexp_extract({uri_col}, '([^/]+)/[^/]+$', 1), '+', '%2B'))"
    partition_value = (
        f"url_decode(substr({parent_folder}, {len(_PARTITION_PREFIX) + 1}))"
    )
    return files.selectExpr(
        f"if(startswith({parent_folder}, '{_PARTITION_PREFIX}'), {partition_value}, {parent_folder}) AS source_batch",
        f"bigint(regexp_extract({uri_col}, {_FILE_NAME_PATTERN}, 1)) AS page_no",
        f"coalesce(try_cast(regexp_extract({uri_col}, {_FILE_NAME_PATTERN}, 2) AS int), 200) AS http_status",
        *extra_exprs,
    )
