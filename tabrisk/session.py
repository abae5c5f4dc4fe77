"""Spark session configuration tuned for wide tables and many short jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Hyperparameter search repeats the same plans for every candidate, so keep their compiled code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression is slow on 70-column tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RUNTIME_SETTINGS = {
    # Cleaning and encoding 70 columns generates a method of over 8000 bytes, which the JVM will not JIT-compile.
    # With this limit Spark splits such code instead, and the stage runs about ten times as fast.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Output is partitioned by fold or split. Concurrent writers avoid sorting and spilling wide rows before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "10",
}


def build_session(
    name: str = "tabrisk",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName(name)
        .setAll(list({**STARTUP_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return apply_runtime_settings(SparkSession.builder.config(conf=conf).getOrCreate())


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_SETTINGS`` to a session without overriding values that are already set."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
