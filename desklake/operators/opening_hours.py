"""Business-hours arithmetic based on the help desk's calendar. All times are in microseconds."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, greatest, lit, zeroifnull

from desklake.functions.search import bisect_right, long_array
from desklake.functions.time import to_micros

# At one or two calendar rows per day, this limit covers more than a century.
MAX_RANGES = 100_000


class OpeningHours:
    """The union of a calendar's ``opens_at`` to ``closes_at`` intervals, ignoring null and reversed ones.

    The calendar is embedded in the query plan as literals, so lookups use binary search and need no shuffle.
    """

    def __init__(self, calendar: DataFrame):
        valid_ranges = calendar.filter("opens_at < closes_at").select(
            to_micros("opens_at"), to_micros("closes_at")
        )
        ranges = valid_ranges.take(MAX_RANGES + 1)
        if len(ranges) > MAX_RANGES:
            raise ValueError(f"a calendar may have at most {MAX_RANGES} ranges")
        self._opens: list[int] = []
        self._closes: list[int] = []
        for start, end in sorted(ranges):
            if self._closes and start <= self._closes[-1]:
                self._closes[-1] = max(self._closes[-1], end)
            else:
                self._opens.append(start)
                self._closes.append(end)
        self._at_closing = list(
            accumulate(end - start for start, end in zip(self._opens, self._closes))
        )

    def reading(self, timestamp: Column) -> Column:
        """Return the cumulative business time elapsed at ``timestamp``."""
        range_index = bisect_right(timestamp, self._opens) - 1
        time_to_close = greatest(
            get(long_array(self._closes), range_index) - timestamp, lit(0)
        )
        return zeroifnull(
            get(long_array(self._at_closing), range_index) - time_to_close
        )

    def moment_of(self, elapsed: Column) -> Column:
        """Return the earliest timestamp at which cumulative business time reaches ``elapsed``.

        ``elapsed`` must be positive. The result is null if the calendar ends first.
        """
        range_index = bisect_right(elapsed - 1, self._at_closing)
        return (
            get(long_array(self._closes), range_index)
            - get(long_array(self._at_closing), range_index)
            + elapsed
        )

    def next_open(self, timestamp: Column) -> Column:
        """Return the first instant within business hours at or after ``timestamp``, or null if there is none."""
        opens_at = get(long_array(self._opens), bisect_right(timestamp, self._closes))
        return opens_at + greatest(timestamp - opens_at, lit(0))
