"""Default dates for the named queries, which never read the wall clock."""

from datetime import datetime

# As-of timestamp for reports.
REPORT_TIME = datetime(2020, 4, 1)

# Start time for an incremental export when no cursor is stored: 2019-01-01 00:00 UTC in epoch seconds.
EXPORT_START = 1546300800

# Records that arrived before this cutoff are bulk loaded as history; the rest are merged incrementally.
HISTORY_END = datetime(2020, 1, 1)
