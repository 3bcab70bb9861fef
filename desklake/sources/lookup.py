"""Lookup joins against large tables, broadcasting the small side only after checking its size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    shiftright,
    unix_date,
)

BROADCAST_SETTING = "spark.desklake.broadcastRows"
DEFAULT_BROADCAST_ROWS = 2_000_000
RANGE_SETTING = "spark.desklake.rangeBits"
DEFAULT_RANGE_BITS = 16


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows to broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is within the row limit. Otherwise Spark shuffles the join.

    Without ``size`` this triggers a count, so ``rows`` should be cheap to read. For rows that contain arrays,
    pass the total number of elements as ``size``.
    """
    size = rows.count() if size is None else size
    return (
        broadcast(rows) if size <= get_broadcast_row_limit(rows.sparkSession) else rows
    )


def range_partition_id(rows: DataFrame, column: str, bits: int) -> Column:
    """Return a column's range partition id. Each range spans ``2 ** bits`` integers, or days for a timestamp."""
    is_timestamp = rows.schema[column].dataType.typeName().startswith("timestamp")
    ordinal = unix_date(col(column).cast("date")) if is_timestamp else col(column)
    return shiftright(ordinal.cast("bigint"), bits)


class BatchKeys:
    """The join keys of a batch: narrow, non-null columns, the first of which determines the range partition.

    Key counts are cached for reuse across tables. Pass ``distinct=True`` if the keys are already deduplicated.
    """

    def __init__(self, rows: DataFrame, distinct: bool = False):
        self.columns = rows.columns
        self._rows = rows if distinct else rows.distinct()
        self._counts: dict[int, dict[int, int]] = {}
        self._fitting_bits: int | None = None

    def ranges(self, bits: int) -> list[int]:
        """Return the keys' range partition ids. Each maps to a table folder, so there are few enough to collect."""
        if bits not in self._counts:
            self._counts[bits] = dict(
                self._rows.groupBy(
                    range_partition_id(self._rows, self.columns[0], bits)
                )
                .count()
                .collect()
            )
        return list(self._counts[bits])

    def fitting_bits(self) -> int:
        """Return ``spark.desklake.rangeBits``, increased if sparse ids would leave the partitions nearly empty."""
        if self._fitting_bits is None:
            min_bits = int(
                self._rows.sparkSession.conf.get(RANGE_SETTING, str(DEFAULT_RANGE_BITS))
            )
            widths = [*range(min_bits, 63, 4), 63]
            count_exprs = [
                approx_count_distinct(
                    range_partition_id(self._rows, self.columns[0], bits), 0.2
                )
                for bits in widths
            ]
            num_keys, *range_counts = self._rows.agg(F.count("*"), *count_exprs).first()
            self._fitting_bits = next(
                bits
                for bits, count in zip(widths, range_counts)
                if count <= 16 + (16 * num_keys >> min_bits)
            )
        return self._fitting_bits

    def find_in(
        self, rows: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows that match a key on ``columns`` (semi join), which default to the key column names."""
        return self._join(rows, columns, "left_semi")

    def remove_from(
        self, rows: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows that match none of the keys (anti join)."""
        return self._join(rows, columns, "left_anti")

    def _join(
        self, rows: DataFrame, columns: Sequence[str] | None, how: str
    ) -> DataFrame:
        columns = list(columns or self.columns)
        num_keys = next(
            (sum(counts.values()) for counts in self._counts.values()), None
        )
        return rows.join(
            broadcast_if_small(self._rows.toDF(*columns), num_keys), columns, how
        ).select(*rows.columns)
