"""Job metadata tables: the run log, the audit log and the export cursor."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from desklake.defaults import EXPORT_START
from desklake.operators.tables import row_counts
from desklake.quality.loads import cursor_history, run_audit
from desklake.sources.lookup import BatchKeys
from desklake.sources.scratch import materialize, work_scope
from desklake.sources.warehouse import Release, Warehouse, range_layout

CURSOR_TABLE = "export_cursor"
# Each log partition holds 1,024 runs, which is about a month of refresh cycles.
_RUN_RANGE_BITS = 10


def _write_run_log(release: Release, job: str, outcome: str, counts: DataFrame) -> None:
    run_columns = [
        lit(release.number).cast("bigint").alias("release"),
        lit(job).alias("job"),
    ]
    entries = counts.select(
        *run_columns, "table_name", "row_count", lit(outcome).alias("outcome")
    )
    release_key = BatchKeys(
        release.spark.range(release.number, release.number + 1, numPartitions=1),
        distinct=True,
    )
    release.upsert(
        "run_log",
        entries,
        ["release"],
        release_key,
        range_layout("release", _RUN_RANGE_BITS),
    )


def log_run(
    release: Release, job: str, outcome: str, tables: Mapping[str, DataFrame]
) -> None:
    """Add a job's row counts to ``run_log``. They are published with its tables, so retries add no duplicates."""
    _write_run_log(release, job, outcome, row_counts(tables))


@contextmanager
def job_run(warehouse: Warehouse, job: str) -> Iterator[Release]:
    """Yield a release with its own scratch space. If the job fails, only a ``failed`` log entry is published."""
    try:
        with work_scope(), warehouse.release() as release:
            yield release
    except Exception:
        null_counts = warehouse.spark.sql(
            "SELECT string(NULL) AS table_name, bigint(NULL) AS row_count"
        )
        with warehouse.release() as release:
            _write_run_log(release, job, "failed", null_counts)
        raise


def record_audit(
    warehouse: Warehouse,
    ticket_feed: DataFrame,
    user_feed: DataFrame,
    from_run: int | None = None,
) -> DataFrame:
    """Upsert audit rows for all refresh runs, or those from ``from_run`` onward, and return the full ``audit_log``.

    Each run is compared with all earlier runs, so pass the complete feeds. Only the history of the ids in the
    audited runs is shuffled. Existing rows for an audited run are replaced.
    """
    if from_run is None:
        audit = run_audit(ticket_feed, user_feed)
    else:
        run_filter = col("run_id") >= from_run
        histories = [
            BatchKeys(feed.filter(run_filter).select("id")).find_in(feed)
            for feed in (ticket_feed, user_feed)
        ]
        audit = run_audit(*histories).filter(run_filter)
    with work_scope(), warehouse.release() as release:
        release.upsert(
            "audit_log",
            materialize(audit),
            ["run_id"],
            layout=range_layout("run_id", _RUN_RANGE_BITS),
        )
    return release.read("audit_log")


def read_cursor(
    warehouse: Warehouse, start: int = EXPORT_START
) -> tuple[int | None, int]:
    """Return the last processed run id, if any, and the next export's start time in epoch seconds."""
    tables = warehouse.current()
    row = tables.read(CURSOR_TABLE).first() if CURSOR_TABLE in tables else None
    return (row.run_id, row.end_cursor) if row else (None, start)


def advance_cursor(
    warehouse: Warehouse, feed: DataFrame, start: int = EXPORT_START
) -> DataFrame:
    """Advance the stored cursor through the feed's new runs and return the full ``cursor_history``."""
    last_run, cursor = read_cursor(warehouse, start)
    if last_run is not None:
        feed = feed.filter(col("run_id") > last_run)
    with warehouse.release() as release:
        release.append("cursor_history", cursor_history(feed, cursor))
        history = release.read("cursor_history")
        latest_cursor = history.selectExpr(
            "max(run_id) AS run_id", "max(end_cursor) AS end_cursor"
        )
        release.replace(CURSOR_TABLE, latest_cursor.filter("run_id IS NOT NULL"))
    return history
