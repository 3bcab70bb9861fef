"""Warehouse column definitions, their source JSON paths, and the input schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

SPARK_TYPES = {
    "string": "string",
    "int": "int",
    "bigint": "bigint",
    "boolean": "boolean",
    "timestamp": "timestamp_ntz",
}


@dataclass(frozen=True)
class Field:
    """A warehouse column definition: name, source JSON path, type and, for strings, an optional maximum width."""

    name: str
    path: str
    type: str = "string"
    width: int | None = None

    def __post_init__(self) -> None:
        if not self.path.startswith("$"):
            raise ValueError(
                f"{self.name}: the path must start with '$', got {self.path!r}"
            )
        if self.type not in SPARK_TYPES:
            raise ValueError(
                f"{self.name}: the type must be one of {list(SPARK_TYPES)}, got {self.type!r}"
            )
        if self.width is not None and (self.type != "string" or self.width < 1):
            raise ValueError(
                f"{self.name}: only text has a width, and it must be positive"
            )

    @property
    def dotted(self) -> str:
        """The path as dot-joined keys, such as ``metric_set.reopens``."""
        return self.path.removeprefix("$.")


# Warehouse columns in table order. Paths and widths follow the export format.
TICKET_FIELDS = (
    Field("id", "$.id", "bigint"),
    Field("url", "$.url", width=255),
    Field("external_id", "$.external_id", width=255),
    Field("created_at", "$.created_at", "timestamp"),
    Field("updated_at", "$.updated_at", "timestamp"),
    Field("generated_timestamp", "$.generated_timestamp", "bigint"),
    Field("type", "$.type", width=50),
    Field("subject", "$.subject", width=255),
    Field("raw_subject", "$.raw_subject", width=255),
    Field("description", "$.description"),
    Field("priority", "$.priority", width=50),
    Field("status", "$.status", width=50),
    Field("recipient", "$.recipient", width=255),
    Field("requester_id", "$.requester_id", "bigint"),
    Field("submitter_id", "$.submitter_id", "bigint"),
    Field("assignee_id", "$.assignee_id", "bigint"),
    Field("organization_id", "$.organization_id", "bigint"),
    Field("group_id", "$.group_id", "bigint"),
    Field("forum_topic_id", "$.forum_topic_id", "bigint"),
    Field("problem_id", "$.problem_id", "bigint"),
    Field("has_incidents", "$.has_incidents", "boolean"),
    Field("is_public", "$.is_public", "boolean"),
    Field("due_at", "$.due_at", "timestamp"),
    Field("custom_status_id", "$.custom_status_id", "bigint"),
    Field("brand_id", "$.brand_id", "bigint"),
    Field("allow_channelback", "$.allow_channelback", "boolean"),
    Field("allow_attachments", "$.allow_attachments", "boolean"),
    Field("from_messaging_channel", "$.from_messaging_channel", "boolean"),
)

TICKET_METRIC_FIELDS = (
    Field(
        "agent_wait_time_in_minutes_business",
        "$.metric_set.agent_wait_time_in_minutes.business",
        "int",
    ),
    Field(
        "agent_wait_time_in_minutes_calendar",
        "$.metric_set.agent_wait_time_in_minutes.calendar",
        "int",
    ),
    Field("assigned_at", "$.metric_set.assigned_at", "timestamp"),
    Field("assignee_stations", "$.metric_set.assignee_stations", "int"),
    Field("assignee_updated_at", "$.metric_set.assignee_updated_at", "timestamp"),
    Field(
        "first_resolution_time_business",
        "$.metric_set.first_resolution_time_in_minutes.business",
        "int",
    ),
    Field(
        "first_resolution_time_calendar",
        "$.metric_set.first_resolution_time_in_minutes.calendar",
        "int",
    ),
    Field(
        "full_resolution_time_business",
        "$.metric_set.full_resolution_time_in_minutes.business",
        "int",
    ),
    Field(
        "full_resolution_time_calendar",
        "$.metric_set.full_resolution_time_in_minutes.calendar",
        "int",
    ),
    Field("group_stations", "$.metric_set.group_stations", "int"),
    Field("initially_assigned_at", "$.metric_set.initially_assigned_at", "timestamp"),
    Field(
        "latest_comment_added_at", "$.metric_set.latest_comment_added_at", "timestamp"
    ),
    Field(
        "on_hold_time_business", "$.metric_set.on_hold_time_in_minutes.business", "int"
    ),
    Field(
        "on_hold_time_calendar", "$.metric_set.on_hold_time_in_minutes.calendar", "int"
    ),
    Field("reopens", "$.metric_set.reopens", "int"),
    Field("replies", "$.metric_set.replies", "int"),
    Field(
        "reply_time_in_minutes_business",
        "$.metric_set.reply_time_in_minutes.business",
        "int",
    ),
    Field(
        "reply_time_in_minutes_calendar",
        "$.metric_set.reply_time_in_minutes.calendar",
        "int",
    ),
    Field("requester_updated_at", "$.metric_set.requester_updated_at", "timestamp"),
    Field(
        "requester_wait_time_business",
        "$.metric_set.requester_wait_time_in_minutes.business",
        "int",
    ),
    Field(
        "requester_wait_time_calendar",
        "$.metric_set.requester_wait_time_in_minutes.calendar",
        "int",
    ),
    Field("solved_at", "$.metric_set.solved_at", "timestamp"),
    Field("status_updated_at", "$.metric_set.status_updated_at", "timestamp"),
    Field("ticket_id", "$.metric_set.ticket_id", "bigint"),
    Field("created_at", "$.metric_set.created_at", "timestamp"),
    Field("updated_at", "$.metric_set.updated_at", "timestamp"),
    Field("url", "$.metric_set.url", width=255),
)

VIA_FIELDS = (
    Field("ticket_id", "$.id", "bigint"),
    Field("channel", "$.via.channel", width=50),
    Field("source_channel", "$.via.source.from.channel", width=50),
    Field("source_subject", "$.via.source.from.subject", width=255),
    Field("source_ticket_id", "$.via.source.from.ticket_id", "bigint"),
    Field("rel", "$.via.source.rel", width=50),
    Field("source_from_name", "$.via.source.from.name", width=255),
    Field("source_from_address", "$.via.source.from.address", width=255),
    Field("source_to_name", "$.via.source.to.name", width=255),
    Field("source_to_address", "$.via.source.to.address", width=255),
)

USER_FIELDS = (
    Field("id", "$.id", "bigint"),
    Field("email", "$.email", width=255),
    Field("name", "$.name", width=255),
    Field("phone", "$.phone", width=50),
    Field("photo_url", "$.photo.content_url", width=255),
    Field("role", "$.role", width=50),
    Field("active", "$.active", "boolean"),
    Field("last_login_at", "$.last_login_at", "timestamp"),
)

GROUP_FIELDS = (
    Field("id", "$.id", "bigint"),
    Field("name", "$.name", width=255),
)

SLA_TARGET_FIELDS = (
    Field("priority", "$.priority"),
    Field("reply_target", "$.reply_target", "int"),
    Field("resolution_target", "$.resolution_target", "int"),
)

RATING_FIELDS = (
    Field("ticket_id", "$.id", "bigint"),
    Field("rating_id", "$.satisfaction_rating.id", "bigint"),
    Field("score", "$.satisfaction_rating.score", width=50),
    Field("rating_comment", "$.satisfaction_rating.comment", width=255),
    Field("rated_at", "$.satisfaction_rating.rated_at", "timestamp"),
)

# Ticket fields omitted from the initial load and added by a backfill.
BACKFILL_TICKET_FIELDS = (
    Field("rating_score", "$.satisfaction_rating.score", width=50),
    Field("routing_queue", "$.routing.queue", width=50),
    Field("rated_at", "$.satisfaction_rating.rated_at", "timestamp"),
)

TAG_WIDTH = 255


def _record_fields(*tables: Iterable[Field]) -> tuple[Field, ...]:
    """Return the tables' fields deduplicated by path, named by their dotted path and without width limits."""
    return tuple(
        {
            f.path: Field(f.dotted, f.path, f.type) for table in tables for f in table
        }.values()
    )


TICKET_RECORD_FIELDS = _record_fields(TICKET_FIELDS, VIA_FIELDS, TICKET_METRIC_FIELDS)
USER_RECORD_FIELDS = _record_fields(USER_FIELDS)


def build_field_tree(fields: Iterable[Field]) -> dict:
    """Build a nested dict keyed by path segment, with a ``Field`` at each leaf."""
    tree: dict = {}
    for field in fields:
        *parents, leaf = field.dotted.split(".")
        node = tree
        for key in parents:
            node = node.setdefault(key, {})
        node[leaf] = field
    return tree


def _to_ddl(tree: dict) -> str:
    return ", ".join(
        (
            f"`{key}` struct<{_to_ddl(node)}>"
            if isinstance(node, dict)
            else f"`{key}` {SPARK_TYPES[node.type]}"
        )
        for key, node in tree.items()
    )


_ARRIVAL_SCHEMA = "seq bigint, run_id bigint, fetched_at timestamp_ntz"
TICKET_FEED_SCHEMA = f"{_ARRIVAL_SCHEMA}, {_to_ddl(build_field_tree(TICKET_RECORD_FIELDS))}, tags array<string>"
USER_FEED_SCHEMA = f"{_ARRIVAL_SCHEMA}, {_to_ddl(build_field_tree(USER_RECORD_FIELDS))}"
PAGE_SCHEMA = (
    "response_id bigint, export_id bigint, page_no int, fetched_at timestamp_ntz, "
    "http_status int, body string"
)
SNAPSHOT_SCHEMA = (
    "pair_id bigint, written_at timestamp_ntz, tickets_json string, users_json string"
)
GROUP_SCHEMA = "id bigint, name string, deleted boolean, created_at timestamp_ntz"
SLA_SCHEMA = "priority string, reply_target int, resolution_target int"
SHIFT_SCHEMA = "shift_id bigint, agent_id bigint, group_id bigint, starts_at timestamp_ntz, ends_at timestamp_ntz"
WORK_SCHEMA = "entry_id bigint, ticket_id bigint, agent_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz"
CALENDAR_SCHEMA = "day_id bigint, opens_at timestamp_ntz, closes_at timestamp_ntz"
