"""SparkSession setup for standalone job runs, and model resolution from the session config."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from studyfacts.clients import KEYWORD_STUB_MODEL, ModelConfig, create_hosted_model

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Speculative execution of an extraction task would duplicate its paid model calls.
    "spark.speculation": "false",
    # The jobs chain many small plans that share most of their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With per-session class loaders, every micro-batch would recompile that code.
    "spark.sql.artifact.isolation.enabled": "false",
    # The call streams retain every call ID, so keep their state on disk and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every AQE plan update renders a plan description for the listeners; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("studyfacts").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to 4 MB; large rows would otherwise fill 64 MB batches."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_KEY)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_limit)


def get_configured_model(spark: SparkSession) -> ModelConfig | None:
    """The hosted model that the ``spark.studyfacts.model.*`` settings name, if they name one."""

    def get_setting(name: str) -> str | None:
        return spark.conf.get(f"spark.studyfacts.model.{name}", None)

    if not get_setting("url"):
        return None
    if not get_setting("name"):
        raise ValueError("spark.studyfacts.model.url needs spark.studyfacts.model.name")
    limits = {
        name: int(get_setting(name))
        for name in ("threads", "tasks")
        if get_setting(name)
    }
    if get_setting("callsPerSecond"):
        limits["calls_per_second"] = float(get_setting("callsPerSecond"))
    return create_hosted_model(
        get_setting("url"), get_setting("name"), get_setting("keyVariable"), **limits
    )


def resolve_model(spark: SparkSession, model: ModelConfig | None) -> ModelConfig:
    """Return ``model`` if provided, falling back to the configured model and then the keyword stub."""
    return model or get_configured_model(spark) or KEYWORD_STUB_MODEL
