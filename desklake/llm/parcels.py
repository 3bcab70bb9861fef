"""Shuffle large numbers of small records as compressed blocks (parcels) instead of one row per record.

With millions of destinations, a task would have only one or two records for each. Instead, it packs a bounded
number of blocks, one per destination range, and intermediate stages merge and repartition each range's blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import spark_partition_id

from desklake.llm import batches

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FAN_OUT_CONF = "spark.desklake.parcelFanOut"
DEFAULT_FAN_OUT = 4096


def hash_keys(*keys: np.ndarray) -> np.ndarray:
    """Compute a well-mixed 64-bit hash of the given integer columns."""
    hashes = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        hashes = (hashes + key.astype(np.uint64) + np.uint64(1)) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes * HASH_MULTIPLIER


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to a bucket in ``[0, n_buckets)`` using its upper 32 bits."""
    return (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)


def group_by_destination(
    destinations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort records by destination, the distinct destinations, and their group offsets."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    offsets = batches.run_offsets(destinations[order])
    return order, destinations[order[offsets[:-1]]].astype(np.int64), offsets


def compress_parts(parts: Iterator[bytes]) -> pa.Array:
    """Compress each part with Zstandard and return a binary column."""
    return pa.array(map(zstandard.ZstdCompressor(level=1).compress, parts), pa.binary())


def decompress_parts(column: pa.ChunkedArray) -> list[bytes]:
    """Decompress a column produced by :func:`compress_parts`."""
    return list(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()))


def pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack slices of fixed-width records into blocks, transposing bytes so low-entropy positions compress well."""
    byte_planes = records.view(np.uint8).reshape(-1, records.itemsize).T
    return compress_parts(
        byte_planes[:, start:end].tobytes() for start, end in zip(offsets, offsets[1:])
    )


def unpack_records(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack a column of compressed blocks into a single record array, preserving order."""
    byte_planes = np.hstack(
        [
            np.frombuffer(part, np.uint8).reshape(dtype.itemsize, -1)
            for part in decompress_parts(column)
        ]
    )
    return np.ascontiguousarray(byte_planes.T).view(dtype).ravel()


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-stage shuffle plan for fixed-width records. Each record's ``to`` field holds its destination."""

    record: np.dtype
    receivers: int
    fan_out: int

    SCHEMA = "address long, parcel binary"

    @classmethod
    def to(
        cls, spark: SparkSession, n_destinations: int, fields: Sequence[tuple[str, str]]
    ) -> ShuffleRoute:
        """Create a route for records with the given fields, using the session's per-stage fan-out limit."""
        fan_out = int(spark.conf.get(FAN_OUT_CONF, str(DEFAULT_FAN_OUT)))
        if fan_out < 2:
            raise ValueError(f"{FAN_OUT_CONF} must be at least 2")
        return cls(np.dtype([*fields, ("to", "<u4")]), n_destinations, fan_out)

    def widths(self) -> list[int]:
        """Return the number of destinations per address at each stage. The final stage has width 1."""
        widths = [1]
        while widths[0] * self.fan_out < self.receivers:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def post(self, records: np.ndarray, width: int | None = None) -> pa.RecordBatch:
        """Pack records into blocks for the stage with the given width, defaulting to the first stage."""
        order, addresses, offsets = group_by_destination(
            records["to"] // (width or self.widths()[0])
        )
        return pa.record_batch(
            {"address": addresses, "parcel": pack_records(records.take(order), offsets)}
        )

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle and group blocks by destination. Each range gets one salt value per destination to balance load."""
        for width in self.widths()[:-1]:
            salted_df = packed_df.withColumn(
                "lane", spark_partition_id() % width
            ).repartition("address", "lane")
            sorted_df = salted_df.sortWithinPartitions("address").select("parcel")
            packed_df = sorted_df.mapInArrow(
                partial(self._relay, width=width // self.fan_out), self.SCHEMA
            )
        return packed_df.groupBy("address")

    def opened(self, blocks: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Unpack the records from the given blocks."""
        return unpack_records(blocks["parcel"], self.record)

    def _relay(
        self, input_batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            yield self.post(self.opened(batch), width)


def find_marked_runs(
    groups: GroupedData,
    mark_fn: Callable[[pa.Table], np.ndarray],
    key_cols: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Mark document positions in each group, then merge each document's consecutive positions into runs.

    ``mark_fn`` returns records with ``key_cols`` (document id first) and a position ``at``. The result has the key
    columns and the inclusive run bounds ``firsts`` and ``lasts``. Documents are hashed into ``n_buckets`` buckets.
    """
    fields = [*key_cols, "at"]
    route = ShuffleRoute.to(
        groups.session,
        n_buckets,
        [*((name, "<i8") for name in key_cols), ("at", "<i4")],
    )

    def pack_marks(group: pa.Table) -> pa.Table:
        matches = mark_fn(group)
        marks = np.zeros(len(matches), route.record)
        marks[fields] = matches.take(np.argsort(matches[key_cols[0]], kind="stable"))[
            fields
        ]
        marks["to"] = hash_to_bucket(hash_keys(marks[key_cols[0]]), n_buckets)
        return pa.Table.from_batches([route.post(marks)])

    def merge_into_runs(blocks: pa.Table) -> pa.Table:
        marks = route.opened(blocks)
        marks = marks.take(np.lexsort([marks[name] for name in reversed(fields)]))
        doc_offsets = np.unique(
            np.concatenate([batches.run_offsets(marks[name]) for name in key_cols])
        )
        run_offsets = np.union1d(
            doc_offsets, np.flatnonzero(np.diff(marks["at"]) > 1) + 1
        )
        offsets = np.searchsorted(run_offsets, doc_offsets)
        bounds = {
            "firsts": marks["at"][run_offsets[:-1]],
            "lasts": marks["at"][run_offsets[1:] - 1],
        }
        doc_keys = {name: marks[name][doc_offsets[:-1]] for name in key_cols}
        return pa.table(
            doc_keys
            | {
                name: batches.to_list_array(offsets, values)
                for name, values in bounds.items()
            }
        )

    schema = ", ".join(
        [
            *(f"{name} long" for name in key_cols),
            "firsts array<int>",
            "lasts array<int>",
        ]
    )
    return route.deliver(groups.applyInArrow(pack_marks, route.SCHEMA)).applyInArrow(
        merge_into_runs, schema
    )
