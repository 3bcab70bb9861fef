"""Limit task size so that a larger micro-batch produces more tasks rather than larger ones.

By default, Spark splits input files evenly across cores, up to 128 MB per split, and shuffles into a fixed number of
partitions. These splits are too large because tickets expand to about ten times their Parquet size during a sort.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES_KEY = "spark.desklake.taskBytes"
DEFAULT_TASK_BYTES = 32 << 20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def limit_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap task input size at about ``spark.desklake.taskBytes``, preserving any lower configured limits."""
    max_bytes = _parse_byte_size(
        spark.conf.get(TASK_BYTES_KEY, str(DEFAULT_TASK_BYTES))
    )
    limits = {
        "spark.sql.files.maxPartitionBytes": max_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": max_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": max_bytes // 32,
        # A row group cannot be split across tasks, so write small row groups to keep the output splittable.
        "parquet.block.size": max_bytes // 2,
    }

    def needs_override(key: str, limit: int) -> bool:
        size = spark.conf.get(key, None)
        return size is None or _parse_byte_size(size) > limit

    return _override_conf(
        spark,
        {key: limit for key, limit in limits.items() if needs_override(key, limit)},
    )


def scale_shuffle_partitions(batch_df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count to at least the partition count of a materialized batch."""
    spark = batch_df.sparkSession
    num_partitions = batch_df.rdd.getNumPartitions()
    return _override_conf(
        spark,
        (
            {_SHUFFLE_PARTITIONS_KEY: num_partitions}
            if num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
            else {}
        ),
    )


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``16m`` or ``1024b``, into bytes."""
    match = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower())
    if not match:
        raise ValueError(f"expected a size such as 32m, got {size!r}")
    return int(match[1]) * 1024 ** ["", *"kmgtp"].index(match[2])


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, int]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
