"""Read and write the partitions of a stored table.

Spark gets bucketing metadata only from its catalog, so keyed tables are registered there as external tables.
The catalog entry can be rebuilt from the table folder, and each session registers it on first use.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from studyfacts.functions.sql import identifier, choose_join_hint, literal
from studyfacts.operators.rows import observe_metrics
from studyfacts.scratch import checkpoint
from studyfacts.sources import folders
from studyfacts.sources.inputs import get_document_bytes

# Target input size per bucket, since each bucket is written and joined by a single task.
BUCKET_BYTES = 2**27

# Maps (application ID, table name) to the latest write whose partitions are registered in the catalog.
_registered_tables: dict[tuple[str, str], str] = {}


def get_bucket_count(spark: SparkSession, data_dir: str | None) -> int:
    """``spark.studyfacts.buckets``, or else enough for the documents in ``data_dir`` and for each shuffle partition."""
    if configured := spark.conf.get("spark.studyfacts.buckets", None):
        return int(configured)
    min_buckets = int(
        spark.conf.get(
            "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism)
        )
    )
    required_buckets = (
        math.ceil(get_document_bytes(spark, data_dir) / BUCKET_BYTES) if data_dir else 0
    )
    return min(
        max(min_buckets, required_buckets),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


class Bucketing(NamedTuple):
    """Bucketing spec that hashes rows by ``key`` into ``buckets`` buckets. Without a key, all rows go to bucket 0."""

    key: str = ""
    buckets: int = 1

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to one bucket per task. Spark skips the shuffle if the source has the same bucketing."""
        return df.repartition(self.buckets, self.key) if self.key else df

    def locate(self, df: DataFrame) -> tuple[DataFrame, int, list[int]]:
        """Checkpoint ``df`` and return it with its row count and the IDs of the buckets its rows hash to."""
        if not self.key:
            raise ValueError("only a table with a key can be searched or merged into")
        df, metrics = observe_metrics(
            df, "count(*) AS size", f"collect_set({self._bucket()}) AS buckets"
        )
        return checkpoint(df), metrics.get["size"], metrics.get["buckets"]

    def for_join(self, keys: DataFrame, size: int) -> DataFrame:
        """Repartition and deduplicate ``keys``, which has ``size`` rows, for a join with the stored table.

        Hints a shuffle hash join if one bucket's keys safely fit in memory, to avoid sorting the much wider stored rows.
        """
        rows_per_bucket = size // self.buckets if keys.columns == [self.key] else size
        fits_in_memory = choose_join_hint(rows_per_bucket) == "broadcast"
        return (
            self.arrange(keys)
            .distinct()
            .hint("shuffle_hash" if fits_in_memory else "merge")
        )

    def write(
        self, rows: DataFrame, path: str, columns: str, write_id: str, after: str
    ) -> None:
        if not self.key:
            rows.write.parquet(f"{path}/key_bucket=0/write_id={write_id}")
            return
        registry_key = self._declare(rows.sparkSession, path, columns, after)
        rows.selectExpr("*", self._bucket(), literal(write_id)).write.insertInto(
            registry_key[1]
        )
        _registered_tables[registry_key] = write_id

    def read(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        writes: Sequence[str],
        buckets: Collection[int] | None,
        condition: str,
    ) -> DataFrame:
        """Read the partitions for ``writes`` (ordered oldest to newest) and ``buckets`` that match ``condition``."""
        if not self.key:
            return spark.read.schema(columns).parquet(
                *(f"{path}/key_bucket=0/write_id={write_id}" for write_id in writes)
            )
        rows = spark.table(self._declare(spark, path, columns, writes[-1])[1])
        if buckets is not None:
            rows = rows.filter(
                f"key_bucket IN ({', '.join(map(str, buckets))})"
                if buckets
                else "false"
            )
        partition_filter = (
            f"write_id IN ({', '.join(map(literal, writes))}) AND {condition}"
        )
        return rows.filter(partition_filter).drop("key_bucket", "write_id")

    @staticmethod
    def folders(spark: SparkSession, path: str, bucket: int = 0) -> dict[str, str]:
        """Map each write ID in ``bucket`` to its partition folder, including unpublished writes."""
        names = folders.list_names(spark, f"{path}/key_bucket={bucket}")
        return {
            name.removeprefix("write_id="): f"{path}/key_bucket={bucket}/{name}"
            for name in names
        }

    def _bucket(self) -> str:
        return f"pmod(hash({identifier(self.key)}), {self.buckets:d})"

    def _declare(
        self, spark: SparkSession, path: str, columns: str, up_to: str
    ) -> tuple[str, str]:
        location = folders.qualify_path(spark, path)
        table_name = (
            "studyfacts_"
            + hashlib.sha256(repr((location, columns, *self)).encode()).hexdigest()[:24]
        )
        registry_key = (
            spark.sparkContext.applicationId,
            f"spark_catalog.default.{table_name}",
        )
        if _registered_tables.get(registry_key) != up_to:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {registry_key[1]} ({columns}, key_bucket int, write_id string) USING parquet "
                f"PARTITIONED BY (key_bucket, write_id) CLUSTERED BY ({identifier(self.key)}) "
                f"INTO {self.buckets:d} BUCKETS LOCATION {literal(location)}"
            )
            if up_to:
                spark.catalog.recoverPartitions(registry_key[1])
            _registered_tables[registry_key] = up_to
        return registry_key
