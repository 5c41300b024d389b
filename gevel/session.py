"""Spark session setup for the CLI, and default settings that jobs apply to any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Continuous jobs checkpoint in every batch; let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # With isolation enabled, each stream would recompile its generated code and start its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # A batch of the chained stages generates more classes than the default cache size of 100; reuse them across batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BATCH_BYTES = 1 << 20


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Results don't depend on these settings, so any other session works too."""
    builder = SparkSession.builder.appName("gevel").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_settings(spark: SparkSession, settings: dict[str, str | int]) -> None:
    """Apply each setting unless it is already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, since each batch is held twice in off-heap memory."""
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}
    )
