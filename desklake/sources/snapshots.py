"""JSON snapshots: records stored as UTF-8 text files, in JSON Lines or as JSON arrays."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    count,
    expr,
    from_json,
    instr,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from desklake.functions.json import record_to_json
from desklake.sources.scratch import materialize, work_scope
from desklake.sources.warehouse import Layout, Warehouse

BYTES_PER_FILE = 32 << 20
FILES_PER_FOLDER = 1000
JSON_LINES_LAYOUT = Layout(format="text")
_RECORD_KEY = ',"record":'


def json_array_layout(partition_column: str) -> Layout:
    """Return the layout for :func:`to_json_arrays`: one array per file, so each file is a valid JSON document."""
    return Layout(
        format="text", options={"maxRecordsPerFile": "1"}, range_by=partition_column
    )


def to_json_arrays(
    records: DataFrame, shard_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Aggregate each shard's non-null ``json`` strings into a JSON array in ``value``, sorted by ``order``.

    Each shard is built in a single task, so ``shard_columns`` must bound its size, e.g. to a range of page numbers.
    """
    # Opening a file has a fixed cost, so set the partition count explicitly to prevent coalescing by data size.
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_records = sort_array(collect_list(struct(*order, "json")))
    json_array = concat(lit("["), array_join(sorted_records["json"], ","), lit("]"))
    return (
        records.repartition(num_partitions, *shard_columns)
        .groupBy(*shard_columns)
        .agg(json_array.alias("value"))
    )


def write_snapshot(
    warehouse: Warehouse,
    name: str,
    records: DataFrame,
    key: str = "id",
    records_per_file: int = 5_000,
) -> DataFrame:
    """Overwrite a snapshot with typed, uniquely keyed records, as JSON arrays that a full refresh can load.

    Keys are sorted and nulls are preserved. Each file holds about ``records_per_file`` records, or fewer if they
    would exceed 32 MiB. Returns one row per stored file, with its contents in ``text``.
    """
    with work_scope():
        json_df = materialize(
            records.select(key, record_to_json(records.schema).alias("json"))
        )
        num_records, total_bytes = json_df.agg(
            count("*"), zeroifnull(F.sum(octet_length("json")))
        ).first()
        num_files = max(
            math.ceil(num_records / records_per_file),
            math.ceil(total_bytes / BYTES_PER_FILE),
            1,
        )
        json_df = json_df.withColumn("file", pmod(xxhash64(key), num_files))
        # An unpartitioned write may emit a zero-byte file, which would make a full refresh reject the snapshot.
        documents = to_json_arrays(json_df, ["file"], [key]).selectExpr(
            f"file DIV {FILES_PER_FOLDER} AS part", "value"
        )
        published_df = warehouse.publish(name, documents, json_array_layout("part"))
    return published_df.selectExpr("value AS text")


def to_json_lines(records: DataFrame) -> DataFrame:
    """One line per row: an object of its other columns, with the ``json`` text embedded as ``record``."""
    metadata = struct(*[column for column in records.columns if column != "json"])
    json_prefix = regexp_replace(
        to_json(metadata, {"ignoreNullFields": "false"}), r"\}\z", ""
    )
    return records.select(
        concat(json_prefix, lit(_RECORD_KEY), "json", lit("}")).alias("value")
    )


def from_json_lines(lines: DataFrame, metadata_schema: str) -> DataFrame:
    """Invert :func:`to_json_lines`. The ``json`` string is extracted without parsing, so it round-trips unchanged."""
    lines_with_offset = lines.withColumn("cut", instr("value", _RECORD_KEY))
    return lines_with_offset.select(
        from_json(expr("concat(left(value, cut - 1), '}')"), metadata_schema).alias(
            "origin"
        ),
        expr(
            f"substring(left(value, length(value) - 1), cut + {len(_RECORD_KEY)})"
        ).alias("json"),
    ).select("origin.*", "json")
