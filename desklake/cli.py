"""Command-line interface. Run ``python -m desklake``, or pass this package's ``__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from desklake import schemas
from desklake.catalog import get_named_queries
from desklake.defaults import EXPORT_START
from desklake.operators.records import shred_entity
from desklake.plans.entities import load_entity
from desklake.plans.extract import extract_changes, run_extract
from desklake.plans.full_refresh import refresh_from_export, refresh_from_files
from desklake.plans.load import replace_groups
from desklake.plans.logs import read_cursor
from desklake.plans.new_columns import add_columns
from desklake.plans.reporting import rebuild_reports, write_reports
from desklake.plans.staging import with_entity
from desklake.plans.update import update_from_pages
from desklake.session import DOCUMENT_SETTINGS, get_session
from desklake.sources.files import json_array_scan, read_page_files
from desklake.sources.warehouse import Release, Warehouse
from desklake.streaming.cycles import (
    DEFAULT_BATCH_BYTES,
    DEFAULT_TRIGGER_INTERVAL,
    read_file_stream,
)
from desklake.streaming.pages import start_page_refresh
from desklake.streaming.refresh import start_refresh


def _list(_: argparse.Namespace) -> int:
    for name, query in get_named_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _parse_query_arguments(
    query: Callable, raw_args: Mapping[str, str]
) -> dict[str, object]:
    """Parse string arguments, inferring each type from the default value of the matching query parameter."""
    type_parsers = {
        type(None): str,
        str: str,
        int: int,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
    }
    parameters = inspect.signature(query).parameters.values()
    parsers = {
        p.name: type_parsers[type(p.default)]
        for p in parameters
        if type(p.default) in type_parsers
    }
    if unknown := raw_args.keys() - parsers.keys():
        raise SystemExit(
            f"{query.__name__} takes no {min(unknown)}; it takes: {', '.join(parsers) or 'nothing'}"
        )
    return {name: parsers[name](value) for name, value in raw_args.items()}


def _run(args: argparse.Namespace) -> int:
    query = get_named_queries()[args.name]
    raw_args = {"output": args.output, "as_of": args.as_of, **dict(args.set)}
    kwargs = _parse_query_arguments(
        query, {name: value for name, value in raw_args.items() if value is not None}
    )
    result_df = query(get_session(args.master), args.data, **kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=40)
    return 0


def _extract(args: argparse.Namespace) -> int:
    spark = get_session(args.master, DOCUMENT_SETTINGS)
    page_dfs = read_page_files(spark, args.tickets), read_page_files(spark, args.users)
    report_df = run_extract(Warehouse(spark, args.output), *page_dfs)
    report_df.orderBy(report_df.export_id.desc()).show(args.rows)
    return 0 if report_df.filter("outcome != 'complete'").isEmpty() else 1


def _changes(args: argparse.Namespace) -> int:
    warehouse = Warehouse(get_session(args.master, DOCUMENT_SETTINGS), args.output)
    extract_changes(
        warehouse, read_page_files(warehouse.spark, args.tickets), args.start_time
    )
    print(read_cursor(warehouse, args.start_time)[1])
    return 0


def _read_lookup_table(
    spark: SparkSession, path: str | None, fields: Sequence[schemas.Field]
) -> DataFrame | None:
    """Read a small lookup table, such as groups or SLA targets, from Parquet or a JSON array."""
    if path is None:
        return None
    df = (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else shred_entity(json_array_scan(spark, path), fields)
    )
    lookup_df = df.select(*[field.name for field in fields]).dropna(
        subset=fields[0].name
    )
    if lookup_df.isEmpty():
        raise SystemExit(f"{path} has no record with a {fields[0].name}")
    return lookup_df


def _report_time(args: argparse.Namespace) -> datetime:
    return args.as_of or datetime.now(timezone.utc).replace(tzinfo=None)


def _add_reports(args: argparse.Namespace, release: Release) -> None:
    """Write groups to the release if ``--groups`` is set, and reports if ``--targets`` is set."""
    if args.groups:
        replace_groups(
            release,
            _read_lookup_table(release.spark, args.groups, schemas.GROUP_FIELDS),
        )
    if args.targets:
        write_reports(
            release,
            _read_lookup_table(release.spark, args.targets, schemas.SLA_TARGET_FIELDS),
            _report_time(args),
        )


def _show_last_run(warehouse: Warehouse) -> None:
    tables = warehouse.current()
    tables.read("run_log").filter(f"release = {tables.number}").show(truncate=False)


def _refresh(args: argparse.Namespace) -> int:
    from_files = args.export is None
    if bool(args.tickets) != from_files or bool(args.users) != from_files:
        raise SystemExit("give either --export, or both --tickets and --users")
    warehouse = Warehouse(get_session(args.master, DOCUMENT_SETTINGS), args.output)
    options = {
        "truncate": not args.keep_text,
        "groups": _read_lookup_table(
            warehouse.spark, args.groups, schemas.GROUP_FIELDS
        ),
    }
    if from_files:
        report_df = refresh_from_files(
            warehouse,
            args.tickets,
            args.users,
            args.pair_pattern,
            args.split,
            **options,
        )
    else:
        report_df = refresh_from_export(warehouse, args.export, **options)

    _show_last_run(warehouse)
    if report_df.selectExpr("every(outcome = 'loaded')").first()[0]:
        return 0
    warehouse.read("rejects").show(args.rows, truncate=False)
    return 1


def _update(args: argparse.Namespace) -> int:
    spark = get_session(args.master, DOCUMENT_SETTINGS)
    warehouse = Warehouse(spark, args.output)
    page_dfs = read_page_files(spark, args.tickets), read_page_files(spark, args.users)
    update_from_pages(warehouse, *page_dfs, reports=partial(_add_reports, args))
    _show_last_run(warehouse)
    return 0


def _reports(args: argparse.Namespace) -> int:
    spark = get_session(args.master)
    sla_targets_df = _read_lookup_table(spark, args.targets, schemas.SLA_TARGET_FIELDS)
    rebuild_reports(
        Warehouse(spark, args.output), sla_targets_df, _report_time(args)
    ).show(args.rows, truncate=40)
    return 0


def _read_fields(args: argparse.Namespace) -> list[schemas.Field]:
    return [
        schemas.Field(**column)
        for column in json.loads(Path(args.columns).read_text("utf-8"))
    ]


def _entity(args: argparse.Namespace) -> int:
    spark = get_session(args.master, DOCUMENT_SETTINGS)
    df = load_entity(
        Warehouse(spark, args.output),
        args.name,
        json_array_scan(spark, args.files),
        _read_fields(args),
    )
    df.show(args.rows, truncate=40)
    return 0


def _widen(args: argparse.Namespace) -> int:
    warehouse = Warehouse(get_session(args.master, DOCUMENT_SETTINGS), args.output)
    add_columns(warehouse, _read_fields(args))
    _show_last_run(warehouse)
    return 0


def _follow(args: argparse.Namespace) -> int:
    if bool(args.inbox) == all((args.tickets, args.users, args.groups, args.targets)):
        raise SystemExit(
            "give either --inbox, or --tickets and --users with --groups and --targets"
        )
    spark = get_session(args.master, None if args.inbox else DOCUMENT_SETTINGS)
    warehouse = Warehouse(spark, args.output)
    stream_args = (
        warehouse,
        f"{warehouse.root}/checkpoint",
        None if args.once else args.cycle,
    )
    if args.inbox:
        changes_df = read_file_stream(
            spark, args.inbox, schemas.TICKET_FEED_SCHEMA, args.batch_bytes
        )
        query = start_refresh(
            changes_df, *stream_args, reports=partial(_add_reports, args)
        )
    else:
        input_dirs = {"tickets": args.tickets, "users": args.users}
        page_dfs = {
            name: read_file_stream(spark, path, schemas.PAGE_SCHEMA, args.batch_bytes)
            for name, path in input_dirs.items()
        }
        lookup_dfs = _read_lookup_table(
            spark, args.groups, schemas.GROUP_FIELDS
        ), _read_lookup_table(spark, args.targets, schemas.SLA_TARGET_FIELDS)
        query = start_page_refresh(
            with_entity(page_dfs),
            *lookup_dfs,
            partial(_report_time, args),
            *stream_args,
        )
    query.awaitTermination()
    return 0


def _sql(args: argparse.Namespace) -> int:
    spark = get_session(args.master)
    Warehouse(spark, args.warehouse).current().register_views()
    spark.sql(args.statement).show(args.rows, truncate=False)
    return 0


def _folders(args: argparse.Namespace) -> int:
    tables = Warehouse(get_session(args.master), args.warehouse).current()
    for name in args.tables or tables.names():
        for folder in tables.folders(name):
            print(folder)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="desklake", description="Help desk loads and reports on Spark."
    )
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=help_text, description=help_text
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("list", _list, "list the named queries")

    run = add_command("run", _run, "run a named query over a data folder")
    run.add_argument("name", choices=list(get_named_queries()), metavar="name")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--output", help="warehouse folder, for queries that write tables")
    run.add_argument("--as-of", help="report time in UTC, such as 2020-04-01")
    run.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="other parameter",
    )
    run.add_argument(
        "--save",
        help="new folder to write the result to as Parquet, instead of printing it",
    )

    extract = add_command(
        "extract",
        _extract,
        "turn page files into snapshots; exits with 1 if an export broke off",
    )
    update = add_command(
        "update",
        _update,
        "merge the page files that are new since the last update into the tables",
    )
    for page_parser in (extract, update):
        page_parser.add_argument(
            "--tickets",
            required=True,
            help="folder of <export>/page-<number>.json files",
        )
        page_parser.add_argument("--users", required=True, help="the same for users")
        page_parser.add_argument("--output", required=True, help="warehouse folder")

    refresh = add_command(
        "refresh",
        _refresh,
        "rebuild the tables from snapshot files; exits with 1 if any is rejected",
    )
    refresh.add_argument(
        "--export",
        type=int,
        help="id of an export that was extracted to the same warehouse",
    )
    refresh.add_argument(
        "--tickets", help="instead of that, a file or folder of JSON arrays of tickets"
    )
    refresh.add_argument("--users", help="the same for users")
    refresh.add_argument("--output", required=True, help="warehouse folder")
    refresh.add_argument(
        "--pair-pattern",
        help="regular expression that finds a pair number in a file's path",
    )
    refresh.add_argument(
        "--split",
        action="store_true",
        help="read large files, indented by 2, with many tasks",
    )
    refresh.add_argument(
        "--keep-text", action="store_true", help="do not cut text to the column widths"
    )

    changes = add_command(
        "changes",
        _changes,
        "extract what changed since the stored cursor, and print the next cursor",
    )
    changes.add_argument(
        "--tickets", required=True, help="folder of <export>/page-<number>.json files"
    )
    changes.add_argument(
        "--start-time",
        type=int,
        default=EXPORT_START,
        help="epoch second, if no cursor is stored",
    )
    changes.add_argument("--output", required=True, help="warehouse folder")

    entity = add_command("entity", _entity, "load a further table from snapshot files")
    entity.add_argument("name", help="name of the table")
    entity.add_argument("--files", required=True, help="file or folder of JSON arrays")
    widen = add_command(
        "widen",
        _widen,
        "add columns to the tickets table, and fill them from the staged pages",
    )
    for schema_parser in (entity, widen):
        schema_parser.add_argument(
            "--columns",
            required=True,
            help="JSON file with a list of {name, path, type, width}",
        )
        schema_parser.add_argument("--output", required=True, help="warehouse folder")

    follow = add_command("follow", _follow, "keep the tables and the reports current")
    follow.add_argument(
        "--inbox", help="folder in which Parquet files of the ticket feed land"
    )
    follow.add_argument(
        "--tickets",
        help="instead of that, a folder in which Parquet files of ticket responses land",
    )
    follow.add_argument("--users", help="the same for users")
    follow.add_argument(
        "--output",
        required=True,
        help="warehouse folder, which also holds the checkpoint",
    )
    follow.add_argument(
        "--cycle",
        default=DEFAULT_TRIGGER_INTERVAL,
        help="time between refreshes (default: %(default)s)",
    )
    follow.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="most input for one refresh",
    )
    follow.add_argument(
        "--once", action="store_true", help="catch up with what has landed and stop"
    )

    reports = add_command(
        "reports",
        _reports,
        "rebuild the star model and the five dashboards from the stored tables",
    )
    reports.add_argument("--output", required=True, help="warehouse folder")
    for load_parser in (refresh, update, follow):
        load_parser.add_argument(
            "--groups",
            help="JSON array or .parquet table of the teams' id and name, to load too",
        )
    for report_parser in (update, follow, reports):
        help_text = "JSON array or .parquet table of the service targets; with it, the reports are published too"
        report_parser.add_argument(
            "--targets", required=report_parser is reports, help=help_text
        )
        report_parser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="report time in UTC (default: now)",
        )

    sql = add_command(
        "sql", _sql, "run a Spark SQL statement over a warehouse's tables"
    )
    sql.add_argument("statement")
    sql.add_argument("--warehouse", required=True, help="warehouse folder")

    folders = add_command(
        "folders", _folders, "list the folders that make up a warehouse's tables now"
    )
    folders.add_argument("tables", nargs="*", help="by default, all")
    folders.add_argument("--warehouse", required=True, help="warehouse folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("desklake").setLevel(logging.INFO)
    return args.handler(args)
