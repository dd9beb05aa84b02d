"""Read the corpus tables from ``<data_dir>/<name>.parquet``, which may be a file or a directory.

``documents``       doc_id, text, and any other columns
``labels``          doc_id, toxic (0 or 1), for a subset of the documents
``benchmark``       item_id, text
``pages``           page_id, url, html
``conversations``   conv_id, turn, role, text
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyfacts.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table_name))
