"""Strict casts from the text of JSON scalars to warehouse types.

Spark's casts are lenient: they trim whitespace and accept ``yes`` or a date without a time. These functions
accept only the export format and return null otherwise, so a null result from non-null input indicates a
malformed value. All take a column name or a SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from desklake.functions.quoting import quote_literal

_INTEGER_PATTERN = r"^-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"^((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"
)


def parse_timestamp(text: str) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.ffffff][Z|+hh:mm|-hh:mm]`` as ``timestamp_ntz``, ignoring any zone offset."""
    return expr(
        f"try_cast(regexp_extract({text}, {quote_literal(_TIMESTAMP_PATTERN)}, 1) AS TIMESTAMP_NTZ)"
    )


def truncate_string(text: str, width: int | None) -> Column:
    """Truncate the text to ``width`` code points, or return it unchanged if ``width`` is None."""
    return expr(text if width is None else f"substring({text}, 1, {width})")


def cast_scalar(text: str, data_type: str, width: int | None = None) -> Column:
    """Cast the text to ``string``, ``int``, ``bigint``, ``boolean`` or ``timestamp``. Malformed values become null."""
    if data_type == "string":
        return truncate_string(text, width)
    if data_type in ("int", "bigint"):
        return expr(
            f"IF({text} RLIKE {quote_literal(_INTEGER_PATTERN)}, try_cast({text} AS {data_type}), NULL)"
        )
    if data_type == "boolean":
        return expr(
            f"IF({text} IN ('true', '1', 'false', '0'), CAST({text} AS BOOLEAN), NULL)"
        )
    if data_type == "timestamp":
        return parse_timestamp(text)
    raise ValueError(f"unknown type {data_type!r}")
