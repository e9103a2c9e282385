"""Spark settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Duplicate keys are valid in a JSON object; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming queries retain state for every key, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A landing directory may have a subdirectory per file; cap the listing tasks to limit scheduling overhead.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Rows can be large, and a Python worker holds several copies of each Arrow batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_NEW_SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs run many short queries. These three settings reduce per-query planning overhead.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` to a session without overriding explicitly set values."""
    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        # Streaming queries do not coalesce small partitions, and 200 state stores are too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # Let local Python workers import the package from the driver's path, even if it is not installed.
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).resolve().parents[1])
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_or_create_session() -> SparkSession:
    """Return the active session with its configuration unchanged, or create one if there is none."""
    return SparkSession.getActiveSession() or build_session()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for the jobs. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("leadflow").config(
        map={**_NEW_SESSION_CONFIG, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())
