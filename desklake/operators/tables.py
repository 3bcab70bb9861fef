"""Convert between typed records and flat warehouse tables. Splitting is a projection and needs no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from desklake import schemas
from desklake.functions.casts import truncate_string
from desklake.functions.quoting import identifier
from desklake.operators.records import build_nested_columns, union_batches
from desklake.schemas import Field

# The column that holds the ticket ID in each ticket table.
TICKET_KEYS = {
    "tickets": "id",
    "ticket_metrics": "owner_id",
    "via": "ticket_id",
    "tags": "ticket_id",
}

# Join key for metrics rows. Their ticket_id comes from the source's metric set and is null if that is missing.
_OWNER_ID_FIELD = Field("owner_id", "$.id", "bigint")


def project_fields(
    records: DataFrame, fields: Sequence[Field], truncate: bool = True
) -> DataFrame:
    """Project typed records to a flat table, truncating strings to field width unless ``truncate`` is false."""
    columns = [
        truncate_string(identifier(*f.dotted.split(".")), f.width if truncate else None)
        for f in fields
    ]
    return records.select(*columns).toDF(*[f.name for f in fields])


def explode_tags(records: DataFrame, truncate: bool = True) -> DataFrame:
    """Explode typed tickets into one row per tag, keeping duplicate and null tags. Untagged tickets are omitted."""
    tags = records.select(col("id").alias("ticket_id"), explode("tags").alias("tag"))
    return tags.withColumn(
        "tag", truncate_string("tag", schemas.TAG_WIDTH if truncate else None)
    )


def build_ticket_tables(
    records: DataFrame, truncate: bool = True
) -> dict[str, DataFrame]:
    """Split typed tickets into ``tickets``, ``ticket_metrics``, ``via`` and ``tags``."""
    return {
        "tickets": project_fields(records, schemas.TICKET_FIELDS, truncate),
        "ticket_metrics": project_fields(
            records, (*schemas.TICKET_METRIC_FIELDS, _OWNER_ID_FIELD), truncate
        ),
        "via": project_fields(records, schemas.VIA_FIELDS, truncate),
        "tags": explode_tags(records, truncate),
    }


def user_table(records: DataFrame, truncate: bool = True) -> DataFrame:
    """Build the ``users`` table from typed user records."""
    return project_fields(records, schemas.USER_FIELDS, truncate)


def build_group_table(groups: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return groups with ticket counts, adding a null-named placeholder for each group found only in tickets."""
    ticket_counts = (
        tickets.filter("group_id IS NOT NULL")
        .groupBy(col("group_id").alias("id"))
        .count()
    )
    listed_groups = project_fields(groups, schemas.GROUP_FIELDS).withColumn(
        "listed", lit(True)
    )
    return listed_groups.join(ticket_counts, "id", "full").selectExpr(
        "id",
        "name",
        "coalesce(listed, false) AS listed",
        "coalesce(count, 0) AS tickets",
    )


def ticket_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the four ticket tables back into typed records, with tags sorted."""
    tags = (
        tables["tags"]
        .groupBy("ticket_id")
        .agg(collect_list(struct("tag")).alias("rows"))
    )
    joined = (
        tables["tickets"]
        .alias("tickets")
        .join(
            tables["ticket_metrics"].alias("metrics"),
            expr("metrics.owner_id = tickets.id"),
            "left",
        )
        .join(
            tables["via"].alias("origin"), expr("origin.ticket_id = tickets.id"), "left"
        )
        .join(tags.alias("tagged"), expr("tagged.ticket_id = tickets.id"), "left")
    )
    fields_by_alias = {
        "origin": schemas.VIA_FIELDS,
        "metrics": schemas.TICKET_METRIC_FIELDS,
        "tickets": schemas.TICKET_FIELDS,
    }
    cols_by_path = {
        f.path: identifier(alias, f.name)
        for alias, fields in fields_by_alias.items()
        for f in fields
    }

    def has_values(path: str) -> Column:
        return expr(
            " OR ".join(
                f"{c} IS NOT NULL"
                for p, c in cols_by_path.items()
                if p.startswith(f"{path}.")
            )
        )

    columns = build_nested_columns(
        schemas.TICKET_RECORD_FIELDS, lambda f: expr(cols_by_path[f.path]), has_values
    )
    return joined.select(*columns, sort_array("tagged.rows.tag").alias("tags"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_batches(
        *[
            table.select(lit(name).alias("table_name"), count("*").alias("row_count"))
            for name, table in tables.items()
        ]
    )
