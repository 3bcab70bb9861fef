"""Data quality checks. Each returns a report, and the calling job decides whether to fail."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    inline,
    inline_outer,
    length,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from desklake import schemas
from desklake.functions.json import with_checked_document
from desklake.operators.fact import CLOCKS, DURATION_FIELDS
from desklake.operators.pages import summarize_pagination, parse_pages
from desklake.operators.records import shred_entity, union_batches
from desklake.schemas import Field
from desklake.sources.scratch import materialize

# User-entered text fields, which are the most likely to be truncated to their column width.
TICKET_FREE_TEXT_FIELDS = (
    "subject",
    "raw_subject",
    "tags",
    "via.source.from.subject",
    "via.source.from.name",
)
USER_FREE_TEXT_FIELDS = ("name", "email", "phone", "photo.content_url")

# Maps each ticket foreign key column to the table it references.
FOREIGN_KEYS = {
    "requester_id": "users",
    "submitter_id": "users",
    "assignee_id": "users",
    "group_id": "groups",
    "problem_id": "tickets",
    "source_ticket_id": "tickets",
}

# Missing or inconsistent values that load without error but distort the KPIs.
ANOMALY_RULES = {
    "no_creation_time": "created_at IS NULL",
    "no_status": "status IS NULL",
    "no_metrics": "NOT has_metrics",
    "updated_before_created": "updated_at < created_at",
    "resolved_before_created": "resolved_at < created_at",
    "resolved_without_duration": "is_resolved AND has_metrics AND resolution_calendar IS NULL",
    "first_resolution_after_full": "first_resolution_calendar > resolution_calendar",
    "negative_duration": " OR ".join(
        f"{name}_{clock} < 0" for name in DURATION_FIELDS for clock in CLOCKS
    ),
    "business_above_calendar": " OR ".join(
        f"{name}_business > {name}_calendar" for name in DURATION_FIELDS
    ),
}


def json_validity_gate(pairs: DataFrame) -> DataFrame:
    """Check that each snapshot file is a single strict JSON array or object. A pair may load only if both are."""
    for entity in ("tickets", "users"):
        pairs = with_checked_document(pairs, f"{entity}_json").withColumnRenamed(
            "valid", f"{entity}_valid"
        )
    return pairs.selectExpr(
        "pair_id",
        "tickets_valid",
        "users_valid",
        "tickets_valid AND users_valid AS load_allowed",
    )


def page_chain_check(pages: DataFrame, entity: str) -> DataFrame:
    """Report whether each ``tickets`` or ``users`` export has all its pages and, if not, where pagination breaks."""
    return summarize_pagination(parse_pages(pages, entity))


def primary_key_check(
    df: DataFrame, key: str, within: Sequence[str] = (), details: Sequence[Column] = ()
) -> DataFrame:
    """Return null or duplicate key values, with their ``records`` count and any aggregates in ``details``."""
    key_counts = df.groupBy(*within, key).agg(count("*").alias("records"), *details)
    violation = when(col(key).isNull(), "null_key").when(
        col("records") > 1, "repeated_key"
    )
    agg_cols = key_counts.columns[len(within) + 1 :]
    return key_counts.select(
        *within, key, violation.alias("violation"), *agg_cols
    ).filter("violation IS NOT NULL")


def conversion_check(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the ``path``, ``expected_type`` and ``raw_value`` of each value that fails type conversion."""
    typed_records = shred_entity(
        records, [field for field in fields if field.type != "string"]
    )
    # Use inline_outer: with inline, Spark would add a filter on the array and convert every value twice.
    return typed_records.select(
        *records.drop("record").columns, inline_outer("malformed")
    ).filter("path IS NOT NULL")


def _truncation_stats(records: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Compute truncation statistics for typed records: one row per field in ``widths``, even if it has no values."""
    length_structs = [
        struct(
            lit(path).alias("field"),
            (
                transform("tags", length) if path == "tags" else array(length(path))
            ).alias("lengths"),
        )
        for path in widths
    ]
    lengths = records.select(inline(array(*length_structs))).select(
        "field", explode("lengths").alias("length")
    )
    placeholders = records.sparkSession.range(1).select(
        explode(lit(list(widths))).alias("field")
    )
    width = create_map(*[lit(item) for entry in widths.items() for item in entry])[
        col("field")
    ]
    return (
        union_batches(lengths, placeholders)
        .withColumn("width", width)
        .groupBy("field", "width")
        .agg(
            count("length").alias("value_count"),
            expr("count_if(length > width)").alias("cut_count"),
            expr("sum(greatest(length - width, 0))").alias("lost_characters"),
            F.max("length").alias("longest"),
        )
    )


def truncation_report(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Count the truncated values and lost characters for each free-text field of typed tickets and users."""
    ticket_widths = {
        f.dotted: f.width for f in (*schemas.TICKET_FIELDS, *schemas.VIA_FIELDS)
    } | {"tags": schemas.TAG_WIDTH}
    user_widths = {f.dotted: f.width for f in schemas.USER_FIELDS}
    return union_batches(
        _truncation_stats(
            tickets, {path: ticket_widths[path] for path in TICKET_FREE_TEXT_FIELDS}
        ),
        _truncation_stats(
            users, {path: user_widths[path] for path in USER_FREE_TEXT_FIELDS}
        ),
    )


def orphan_references(states: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the foreign keys of ticket states with no match in the ``users``, ``groups`` or ``tickets`` target."""
    # Materialize so that adaptive query execution can split the join when a hot id skews it.
    target_ids = materialize(
        union_batches(
            *[
                df.select(lit(name).alias("target"), "id")
                for name, df in targets.items()
            ]
        ).distinct()
    )
    stack_args = ", ".join(
        f"'{field}', '{target}', {field}" for field, target in FOREIGN_KEYS.items()
    )
    references = states.selectExpr(
        "ticket_id", f"stack({len(FOREIGN_KEYS)}, {stack_args}) AS (field, target, id)"
    )
    orphans = references.filter("id IS NOT NULL").join(
        target_ids, ["target", "id"], "left_anti"
    )
    return orphans.selectExpr("ticket_id", "field", "id AS missing_id")


def plausibility_check(
    fact: DataFrame, rules: Mapping[str, str] = ANOMALY_RULES
) -> DataFrame:
    """Return the count, share and lowest id of the tickets that match each named SQL condition."""
    findings = [
        struct(
            lit(name).alias("finding"),
            count_if(expr(rule)).alias("tickets"),
            try_divide(count_if(expr(rule)), count("*")).alias("share"),
            F.min(when(expr(rule), col("ticket_id"))).alias("first_ticket_id"),
        )
        for name, rule in rules.items()
    ]
    return fact.agg(array(*findings).alias("findings")).select(inline("findings"))
