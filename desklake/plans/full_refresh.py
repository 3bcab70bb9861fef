"""Full refresh: validate a snapshot, then rebuild the five warehouse tables from it.

A snapshot consists of *pairs* of ticket and user files, and each pair is loaded or rejected as a unit.
Validation errors are written to the ``rejects`` table. If no pair is valid, the existing tables are preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    posexplode_outer,
    regexp_extract,
    substring_index,
    to_json,
    when,
    zeroifnull,
)

from desklake.functions.json import json_elements, with_checked_document
from desklake.operators.records import (
    is_well_formed,
    snapshot_documents,
    type_records,
    union_batches,
)
from desklake.operators.versions import latest_users, latest_version
from desklake.plans.load import (
    WAREHOUSE_TABLES,
    replace_groups,
    replace_tickets,
    replace_users,
)
from desklake.plans.logs import job_run, log_run
from desklake.quality.checks import primary_key_check
from desklake.sources.files import read_documents, split_documents
from desklake.sources.scratch import materialize
from desklake.sources.warehouse import Warehouse

JOB_NAME = "full_refresh"

# Reasons for rejecting a pair, most severe first. Unloadable JSON is valid but too large or deeply nested for Spark.
REJECTION_REASONS = ("invalid_json", "unloadable_json", "bad_value", "bad_key")


def _parse_files(files: DataFrame, entity: str) -> DataFrame:
    """Parse each file once into one typed row per record. A file without records yields a row with null ``pos``."""
    is_loaded = col("document").isNotNull()
    records = when(is_loaded, coalesce(json_elements("document"), array("document")))
    parsed = with_checked_document(files, "text").withColumns(
        {"loaded": is_loaded, "records": records}
    )
    rows = parsed.select(
        "pair_id",
        "file",
        "valid",
        "loaded",
        posexplode_outer("records").alias("pos", "record"),
    )
    return materialize(type_records(rows, entity).drop("record"))


def _find_validation_errors(
    rows: DataFrame, other_entity_rows: DataFrame, entity: str, unique_ids: bool
) -> DataFrame:
    """Return the validation errors in one entity's files, each with a ``reason`` and ``detail``."""
    reason = (
        when(~col("valid"), "invalid_json")
        .when(~col("loaded"), "unloadable_json")
        .when(~is_well_formed(), "bad_value")
        .when(expr("pos IS NOT NULL AND id IS NULL"), "bad_key")
    )
    detail = when(~is_well_formed(), to_json("malformed")).when(
        col("loaded"), "id is null"
    )
    checked_rows = rows.select(
        "pair_id", "file", "pos", reason.alias("reason"), detail.alias("detail")
    )
    unmatched = (
        other_entity_rows.select("pair_id")
        .distinct()
        .join(rows.select("pair_id").distinct(), "pair_id", "left_anti")
    )
    errors = [
        checked_rows.filter("reason IS NOT NULL"),
        unmatched.selectExpr(
            "pair_id", "'invalid_json' AS reason", "'the file is missing' AS detail"
        ),
    ]
    if unique_ids:
        duplicates = primary_key_check(
            rows.filter("id IS NOT NULL"), "id", within=["pair_id"]
        )
        errors.append(
            duplicates.selectExpr(
                "pair_id",
                "'bad_key' AS reason",
                "concat('id ', id, ' repeats') AS detail",
            )
        )
    return union_batches(*errors).withColumn("entity", lit(entity))


def _pair_outcomes(pairs: DataFrame, errors: DataFrame) -> DataFrame:
    """Return each pair's most severe rejection reason, or ``loaded`` if it has none."""
    matched_reasons = [
        when(bool_or(col("reason") == reason), reason) for reason in REJECTION_REASONS
    ]
    rows = union_batches(pairs, errors.select("pair_id", "reason"))
    return rows.groupBy("pair_id").agg(
        coalesce(*matched_reasons, lit("loaded")).alias("outcome")
    )


def _row_counts_by_pair(
    outcomes: DataFrame, tickets: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each pair's outcome and the number of rows its retained records contribute to each table."""
    ticket_rows = tickets.selectExpr(
        "pair_id",
        "1 AS ticket_rows",
        "1 AS metric_rows",
        "array_size(tags) AS tag_rows",
        "1 AS via_rows",
    )
    rows = union_batches(
        outcomes, ticket_rows, users.selectExpr("pair_id", "1 AS user_rows")
    )
    totals = [
        zeroifnull(F.sum(name)).alias(name)
        for name in rows.columns
        if name.endswith("_rows")
    ]
    return rows.groupBy("pair_id").agg(F.max("outcome").alias("outcome"), *totals)


def refresh_warehouse(
    warehouse: Warehouse,
    ticket_files: DataFrame,
    user_files: DataFrame,
    allow_versions: bool = True,
    truncate: bool = True,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the tables from files given as ``(pair_id, file, text)``, and load ``groups`` if provided.

    Keeps the latest version of each ticket and each user's record from the last pair. If ``allow_versions``
    is false, a pair with duplicate ticket ids is rejected instead. Returns each pair's outcome and row
    counts; per-table totals are written to ``run_log``.
    """
    with job_run(warehouse, JOB_NAME) as release:
        tickets, users = _parse_files(ticket_files, "tickets"), _parse_files(
            user_files, "users"
        )
        ticket_errors = _find_validation_errors(
            tickets, users, "tickets", unique_ids=not allow_versions
        )
        release.replace(
            "rejects",
            ticket_errors.unionByName(
                _find_validation_errors(users, tickets, "users", unique_ids=True)
            ),
        )
        pairs = tickets.select("pair_id").union(users.select("pair_id"))
        outcomes = materialize(_pair_outcomes(pairs, release.read("rejects")))

        rejected = outcomes.filter("outcome != 'loaded'")
        tickets, users = (
            rows.filter("pos IS NOT NULL").join(rejected, "pair_id", "left_anti")
            for rows in (tickets, users)
        )
        if outcomes.filter("outcome = 'loaded'").isEmpty():
            log_run(release, JOB_NAME, "rejected", {"rejects": release.read("rejects")})
        else:
            users = latest_users(users, arrival="pair_id")
            replace_users(release, users, truncate)
            if groups is not None:
                replace_groups(release, groups, truncate)
            tickets = replace_tickets(
                release,
                latest_version(tickets, arrival=["pair_id", "file", "pos"]),
                truncate,
            )
            tables = {
                name: release.read(name) for name in (*WAREHOUSE_TABLES, "rejects")
            }
            log_run(release, JOB_NAME, "loaded", tables)
        release.replace("snapshot_pairs", _row_counts_by_pair(outcomes, tickets, users))
    return release.read("snapshot_pairs")


def refresh_from_pairs(warehouse: Warehouse, pairs: DataFrame, **options) -> DataFrame:
    """Run :func:`refresh_warehouse` on a table with one row per pair, holding the text of both files."""
    tickets, users = (
        snapshot_documents(pairs, name).withColumn("file", lit(name))
        for name in ("tickets", "users")
    )
    return refresh_warehouse(warehouse, tickets, users, **options)


def refresh_from_files(
    warehouse: Warehouse,
    ticket_path: str,
    user_path: str,
    pair_pattern: str | None = None,
    split: bool = False,
    **options,
) -> DataFrame:
    """Run :func:`refresh_warehouse` on the JSON files at or under the two paths.

    By default all files form one pair, so one invalid file rejects the whole load. To validate smaller sets,
    pass a ``pair_pattern`` regex whose first group captures the pair id from the file path. Each file is read
    by one task unless ``split`` is enabled, which is intended for large files with two-space indentation.
    """
    reader = split_documents if split else read_documents
    pair_id = (
        regexp_extract(substring_index("file", "#", 1), pair_pattern, 1)
        if pair_pattern
        else lit(0)
    )
    tickets, users = (
        reader(warehouse.spark, path).withColumn("pair_id", pair_id.cast("bigint"))
        for path in (ticket_path, user_path)
    )
    return refresh_warehouse(warehouse, tickets, users, **options)


def refresh_from_export(warehouse: Warehouse, export_id: int, **options) -> DataFrame:
    """Run :func:`refresh_warehouse` on one export's extracted snapshots, treated as a single pair.

    A partial snapshot is treated as missing, since loading it would delete the users on its missing pages.
    """
    tables = warehouse.current()
    # Stored files have random names, so use a checksum as a deterministic file identifier.
    tickets, users = (
        tables.read(f"{entity}_snapshot")
        .join(
            tables.read(f"{entity}_exports").filter("complete"),
            "export_id",
            "left_semi",
        )
        .filter(col("export_id") == export_id)
        .selectExpr("export_id AS pair_id", "md5(value) AS file", "value AS text")
        for entity in ("tickets", "users")
    )
    return refresh_warehouse(warehouse, tickets, users, **options)
