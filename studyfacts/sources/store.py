"""Parquet tables with atomic writes.

Plain Parquet has no ``MERGE``, and an overwrite deletes the old rows before the new ones exist. Tables are therefore
partitioned as ``key_bucket=<n>/write_id=<id>``, and an empty marker file publishes a write once it is complete.
Reads use a partition filter: each bucket consists of its latest rewrite plus any later appends.
Files are never overwritten or deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from studyfacts import scratch
from studyfacts.functions.sql import literal
from studyfacts.operators.checks import require_zero_counts
from studyfacts.operators.rows import observe_metrics, union_by_name
from studyfacts.preset import KEY
from studyfacts.sources import folders
from studyfacts.sources.buckets import Bucketing, get_bucket_count

AuditFn = Callable[[DataFrame], None]
"""Validates the post-write rows before publishing and raises to abort. Upserts pass only the affected buckets."""

DeriveFn = Callable[[DataFrame], DataFrame]


class _TableSnapshot(NamedTuple):
    """Table metadata as of ``version``. ``since`` holds the sequence number of each bucket's latest rewrite."""

    version: str = ""
    columns: str = ""
    key: str = ""
    since: Sequence[int] = (0,)
    basis: str = ""

    @property
    def bucketing(self) -> Bucketing:
        return Bucketing(self.key, len(self.since))


class Table:
    """A versioned table stored in a folder. Without ``bucketing`` it has no key, so lookup and upsert are unavailable.

    ``derive`` adds columns to new rows after they are repartitioned, so that those columns are never shuffled.
    All write methods accept these options:

    tag      Idempotency key. Repeating a write with the same tag, as a stream does after a restart, is a no-op.
    basis    Version of the source table the rows were derived from, so that readers can detect stale data.
    faults   Aggregates over the written rows that must be zero. Observed during the write, without an extra job.
    audit    An ``AuditFn``, for checks that have to read the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucketing: Bucketing = Bucketing(),
        derive: DeriveFn | None = None,
    ):
        self.spark = spark
        self.path = path
        self._derive = derive or (lambda rows: rows)
        self._unwritten = _TableSnapshot(
            key=bucketing.key, since=[0] * bucketing.buckets
        )

    def exists(self) -> bool:
        return bool(self._published())

    def version(self) -> str:
        """Return the globally unique ID of the latest published write, or an empty string if there is none."""
        return max(self._published(), default="")

    def tags(self) -> list[str]:
        """Return the tag of each published write, oldest first."""
        return list(self._published().values())

    def is_based_on(self, source: Table) -> bool:
        """Return whether the latest write was derived from the current version of ``source``."""
        return self._last().basis == source.version() != ""

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._scan(self._last())

    def read_or_empty(self, like: DataFrame) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame with the schema of ``like`` if there is none."""
        return self.read() if self.exists() else like.limit(0)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys`` on all columns of ``keys``, reading only the relevant buckets."""
        snapshot = self._last()
        keys, key_count, bucket_ids = snapshot.bucketing.locate(keys)
        return self._scan(snapshot, bucket_ids).join(
            snapshot.bucketing.for_join(keys, key_count), keys.columns, "left_semi"
        )

    def replace(self, df: DataFrame, **options) -> DataFrame:
        """Replace the table contents with ``df`` and return the updated table."""
        bucketing = self._last().bucketing
        self._write(
            self._derive(bucketing.arrange(df)), range(bucketing.buckets), **options
        )
        return self.read()

    def append(self, df: DataFrame, **options) -> DataFrame:
        """Append ``df`` and return the table. No files are rewritten; columns missing on either side are null."""
        new_rows = self._derive(self._last().bucketing.arrange(df))
        self._write(
            union_by_name(self.read_or_empty(like=new_rows).limit(0), new_rows),
            None,
            **options,
        )
        return self.read()

    def upsert(
        self, df: DataFrame, instead_of: DataFrame | None = None, **options
    ) -> tuple[int, int]:
        """Insert ``df``, replacing the stored rows with the same keys, or those matching ``instead_of`` if given.

        Only the affected buckets are read and rewritten, and their stored rows aren't shuffled. Returns the net
        change in row count and the number of replaced rows.
        """
        bucketing = (snapshot := self._last()).bucketing
        df, insert_count, affected_buckets = bucketing.locate(df)
        delete_keys, key_count, delete_buckets = (
            (df.select(snapshot.key), insert_count, ())
            if instead_of is None
            else bucketing.locate(instead_of)
        )
        affected_buckets = {*affected_buckets, *delete_buckets}
        existing_rows = (
            self._scan(snapshot, affected_buckets) if snapshot.version else df.limit(0)
        )
        delete_flags = bucketing.for_join(delete_keys, key_count).selectExpr(
            "*", "true AS _is_replaced"
        )
        flagged_rows = existing_rows.join(
            delete_flags, delete_keys.columns, "left"
        ).select(*existing_rows.columns, "_is_replaced")
        new_rows = self._derive(bucketing.arrange(df))
        combined, metrics = observe_metrics(
            union_by_name(flagged_rows, new_rows), "count(_is_replaced) AS replaced"
        )
        if not self._write(
            combined.filter("_is_replaced IS NULL").drop("_is_replaced"),
            affected_buckets,
            **options,
        ):
            return 0, 0
        return insert_count - metrics.get["replaced"], metrics.get["replaced"]

    def superseded_folders(self) -> list[str]:
        """List the partition folders with no current rows. They can be deleted once no running job reads them."""
        snapshot = self._last()
        published = self._published()
        return [
            folder
            for bucket, last_rewrite in enumerate(snapshot.since)
            for write_id, folder in snapshot.bucketing.folders(
                self.spark, self.path, bucket
            ).items()
            if int(write_id[:10]) < last_rewrite
            or (write_id < snapshot.version and write_id not in published)
        ]

    def _write(
        self,
        rows: DataFrame,
        rewritten_buckets: Collection[int] | None,
        tag: str = "",
        basis: str = "",
        faults: Sequence[str] = (),
        audit: AuditFn | None = None,
    ) -> bool:
        if not re.fullmatch(r"[\w-]*", tag):
            raise ValueError(
                f"tag {tag!r} must consist of letters, digits, '_' and '-'"
            )
        previous, tags = self._last(), self.tags()
        if tag and tag in tags:
            return False
        version = f"{len(tags):010d}-{uuid.uuid4().hex}"
        last_rewrites = [
            len(tags) if bucket in (rewritten_buckets or ()) else seq_no
            for bucket, seq_no in enumerate(previous.since)
        ]
        snapshot = _TableSnapshot(
            version,
            rows.schema.toNullable().toDDL(),
            previous.key,
            last_rewrites,
            basis,
        )

        rows, fault_metrics = observe_metrics(rows, *faults) if faults else (rows, None)
        snapshot.bucketing.write(
            rows, self.path, snapshot.columns, version, after=previous.version
        )
        if fault_metrics:
            require_zero_counts(
                fault_metrics.get, f"the rows for {self.path} are unsound"
            )
        if audit:
            audit(self._scan(snapshot, rewritten_buckets))
        folders.write_text(
            self.spark,
            f"{self.path}/_writes/{version}.json",
            json.dumps(snapshot._asdict()),
        )
        folders.create_marker(self.spark, f"{self.path}/_published/{version}.{tag}")
        return True

    def _published(self) -> dict[str, str]:
        return dict(
            name.split(".")
            for name in folders.list_names(self.spark, f"{self.path}/_published")
        )

    def _last(self) -> _TableSnapshot:
        if not (version := self.version()):
            return self._unwritten
        return _TableSnapshot(
            **json.loads(
                folders.read_text(self.spark, f"{self.path}/_writes/{version}.json")
            )
        )

    def _scan(
        self, snapshot: _TableSnapshot, buckets: Collection[int] | None = None
    ) -> DataFrame:
        if not snapshot.version:
            raise FileNotFoundError(f"no table at {self.path}")
        min_version = f"{min(snapshot.since):010d}"
        write_ids = [
            write_id
            for write_id in self._published()
            if min_version <= write_id < snapshot.version
        ]
        is_current = f"int(left(write_id, 10)) >= {literal(snapshot.since)}[key_bucket]"
        return snapshot.bucketing.read(
            self.spark,
            self.path,
            snapshot.columns,
            [*write_ids, snapshot.version],
            buckets,
            is_current,
        )


class Store:
    """The tables and files of the ``raw``, ``core``, ``eval`` and other layers under one root folder.

    If ``root`` is omitted, the store uses a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, data_dir: str | None = None
    ):
        self.spark, self._data_dir = spark, data_dir
        self.root = str(root).rstrip("/") if root else scratch.new_folder(spark)

    def table(self, name: str) -> Table:
        """Return the table named ``layer.table``. Its folders are created on the first write."""
        return Table(self.spark, self.path(name))

    def keyed(self, name: str, key: str = KEY, derive: DeriveFn | None = None) -> Table:
        """Return a table bucketed by ``key``. A store's keyed tables share a bucket count, so joins need no shuffle.

        The count is persisted on the first call, using ``get_bucket_count`` for the store's ``data_dir``.
        """
        if not (
            bucket_markers := folders.list_names(self.spark, f"{self.root}/_buckets")
        ):
            bucket_markers = [get_bucket_count(self.spark, self._data_dir)]
            folders.create_marker(
                self.spark, f"{self.root}/_buckets/{bucket_markers[0]}"
            )
        return Table(
            self.spark, self.path(name), Bucketing(key, int(bucket_markers[0])), derive
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def new_folder(self, name: str) -> str:
        """Return a unique folder path under ``layer.name`` for the output files of one run."""
        return f"{self.path(name)}/{uuid.uuid4().hex}"
