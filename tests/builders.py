"""Helpers for building test input rows. Unspecified fields default to null."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from desklake import schemas


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, "utf-8")
    return str(path)


def make_arrow_table(records: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_dataframe(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(records, schema), StructType.fromDDL(schema)
    )


def ticket(
    seq: int, id: int, updated_at: str, channel: str | None = None, **fields
) -> dict:
    """Build a ticket feed row. Timestamps are ISO strings, and ``reply`` and ``resolution`` are in minutes."""
    row = {
        "seq": seq,
        "run_id": 0,
        "fetched_at": updated_at,
        "id": id,
        "updated_at": updated_at,
        **fields,
    }
    if channel:
        row["via"] = {"channel": channel}
    for name, key in (
        ("reply", "reply_time_in_minutes"),
        ("resolution", "full_resolution_time_in_minutes"),
    ):
        if name in row:
            row["metric_set"] = {
                **row.get("metric_set", {}),
                key: {"calendar": row.pop(name)},
            }
    return {
        key: at(value) if key.endswith("_at") and isinstance(value, str) else value
        for key, value in row.items()
    }


def ticket_feed(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, list(rows), schemas.TICKET_FEED_SCHEMA)


def user_feed(spark: SparkSession, *rows: dict) -> DataFrame:
    ingestion_defaults = {"run_id": 0, "fetched_at": at("2020-01-01")}
    return make_dataframe(
        spark, [{**ingestion_defaults, **row} for row in rows], schemas.USER_FEED_SCHEMA
    )


def policy(spark: SparkSession) -> DataFrame:
    return make_dataframe(
        spark,
        [{"priority": "urgent", "reply_target": 60, "resolution_target": 1440}],
        schemas.SLA_SCHEMA,
    )


def ticket_page(records: list, last: bool) -> str:
    return json.dumps({"tickets": records, "next_page": None, "end_of_stream": last})


def user_page(records: list, last: bool) -> str:
    return json.dumps(
        {"users": records, "meta": {"has_more": not last, "after_cursor": None}}
    )


def pages(spark: SparkSession, *responses: tuple, first_id: int = 0) -> DataFrame:
    """Build API response rows with sequential IDs from ``(export_id, page_no, http_status, body)`` tuples."""
    column_names = ("export_id", "page_no", "http_status", "body")
    rows = [
        {
            "response_id": response_id,
            "fetched_at": at("2020-01-01"),
            **dict(zip(column_names, response)),
        }
        for response_id, response in enumerate(responses, first_id)
    ]
    return make_dataframe(spark, rows, schemas.PAGE_SCHEMA)


def snapshot_pairs(spark: SparkSession, *pairs: tuple) -> DataFrame:
    """Build snapshot rows from ``(tickets, users)``, numbered from 1. JSON-encode everything but strings and nulls."""

    def serialize(content):
        return (
            content
            if content is None or isinstance(content, str)
            else json.dumps(content, indent=2)
        )

    rows = [
        {
            "pair_id": pair_id,
            "written_at": at("2020-01-01"),
            "tickets_json": serialize(tickets),
            "users_json": serialize(users),
        }
        for pair_id, (tickets, users) in enumerate(pairs, 1)
    ]
    return make_dataframe(spark, rows, schemas.SNAPSHOT_SCHEMA)
