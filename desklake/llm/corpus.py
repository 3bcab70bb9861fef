"""Shared helpers for corpus operators, including document keys and word tokenization.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators select the columns they need
before adding their own, so extra input columns never cause name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from desklake.sources.lookup import broadcast_if_small
from desklake.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def words() -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def text_key() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return xxhash64(text_or_empty()).alias("text_key")


def id_sort_key() -> Column:
    """Return ``doc_id`` as a sort key that orders nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def assign_fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold: the CRC-32 of its ID as a string, modulo ``num_folds``."""
    return crc32(id_sort_key().cast("string").cast("binary")) % num_folds


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MiB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, which leaves less memory for a task's own arrays.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 8 << 20)


def join_document_attributes(
    docs: DataFrame, attributes: DataFrame, how: str
) -> DataFrame:
    """Wrap each row in a ``doc`` struct and join it to ``attributes`` on ``doc_id`` and ``text_key``.

    The attributes are counted first and broadcast if small enough, which avoids shuffling the document text.
    """
    keyed_docs = docs.select(
        struct("*").alias("doc"), id_sort_key().alias("doc_id"), text_key()
    )
    attributes = materialize(attributes.withColumn("doc_id", id_sort_key()))
    return keyed_docs.join(broadcast_if_small(attributes), ["doc_id", "text_key"], how)
