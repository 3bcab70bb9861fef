"""A Spark session configured for the library's jobs. Any other session works too."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh cycle generates more classes than the default codegen cache holds, and every cycle reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every expression triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Settings for jobs where each input row contains a multi-megabyte JSON document.
DOCUMENT_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    # JSON compresses 20x, so a default-sized split would take a single task many minutes to parse.
    "spark.sql.files.maxPartitionBytes": "32m",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("desklake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
