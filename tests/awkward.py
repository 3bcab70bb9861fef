"""A seeded edge-case dataset that satisfies only the input constraints: a few non-null columns and unique keys.

All data, including the corrupted JSON, is synthetic. Values are drawn from small pools so
that ties, boundary values and duplicates are common.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from desklake import schemas
from desklake.operators.fact import DURATION_FIELDS
from tests.builders import make_arrow_table, at, ticket_page, user_page

# Report and batch boundaries, plus a time in the hour skipped by a daylight saving transition.
BASE_TIMESTAMPS = (
    "2019-04-01",
    "2019-09-30",
    "2019-10-01",
    "2020-01-01",
    "2020-02-01",
    "2020-03-01",
    "2020-03-08T02:30",
)
OFFSET_SECONDS = (
    0,
    0,
    1e-6,
    0.5,
    59.999,
    60,
    1800,
    1800.000001,
    2700,
    3600,
    86400,
    3 * 86400,
    7 * 86400,
    30 * 86400,
)
STATUSES = (
    "new",
    "open",
    "Open",
    "pending",
    "solved",
    "SOLVED",
    "closed",
    " closed",
    "Deleted",
    "",
)
CHANNELS = ("email", "Email", "web", "chat", "api", "x" * 50 + "A", "x" * 50 + "B")
TAGS = (
    "vpn",
    "vpn",
    "VPN",
    "login",
    "vip",
    " vip",
    "",
    "é",
    "e\u0301",
    "\uffee",
    "😀",
    "t" * 300,
    None,
)
TEXTS = (
    "",
    " ",
    "Printer jam",
    "😀" * 256,
    "я" * 255,
    'say "hi"\n',
    '{"looks": "like JSON"}',
    "[ALERT]",
)
MINUTES = (-5, 0, 1, 60, 61, 120, 480, 481, 1440, 8640, 8641, 2**31 - 1)
TICKET_IDS = (*range(-2, 150), 2**40, 2**63 - 1)
USER_IDS = tuple(range(1, 9))

# Values injected into JSON records in place of valid ones.
TOLERATED_VALUES = (None, {}, [], {"a": 1}, [1])
MALFORMED_VALUES = (
    "soon",
    "",
    " 1",
    "1\n",
    "+1",
    12.5,
    12.0,
    "yes",
    "2020-02-30T00:00:00Z",
    "2020-01-01",
    2**63,
    "{}",
)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values, null: float = 0.1):
        return None if self.random.random() < null else self.random.choice(values)

    def time(self, null: float = 0.0) -> datetime | None:
        base_timestamp = self.pick((*BASE_TIMESTAMPS, "2020-04-01"), null)
        return base_timestamp and at(base_timestamp) + timedelta(
            seconds=self.pick(OFFSET_SECONDS, 0) * self.pick((1, -1), 0)
        )

    def ticket(self) -> dict:
        pick = self.pick
        source = {
            "rel": pick(("follow_up", "follow_up", "follow_up", "Follow_Up", "merge")),
            "from": {
                "ticket_id": pick((*TICKET_IDS, 999), 0.3),
                "name": pick(TEXTS),
                "subject": pick(TEXTS),
            },
        }
        metrics = {
            key: pick([{"business": pick(MINUTES), "calendar": pick(MINUTES, 0.3)}])
            for key in DURATION_FIELDS.values()
        }
        counters = ("reopens", "replies", "assignee_stations", "group_stations")
        metrics |= {name: pick((0, 0, 1, 2, -1)) for name in counters}
        return {
            "id": pick((7, pick(TICKET_IDS, 0), pick(TICKET_IDS, 0)), 0),
            "created_at": self.time(null=0.1),
            "updated_at": self.time(),
            "generated_timestamp": pick(range(1546300700, 1546300900)),
            "status": pick(STATUSES),
            "priority": pick(("urgent", "Urgent", "high", "normal", "low", "other")),
            "subject": pick(TEXTS),
            "description": pick(TEXTS),
            "is_public": pick((True, False)),
            "requester_id": pick((1, 1, 1, 2, 3, 99)),
            "submitter_id": pick(USER_IDS),
            "assignee_id": pick((4, 5, 6, 98)),
            "organization_id": pick((1, 2)),
            "group_id": pick((1, 2, 3, 97)),
            "problem_id": pick((7, 8, 9, 999), 0.8),
            "tags": pick([self.random.choices(TAGS, k=self.random.randrange(6))]),
            "via": pick([{"channel": pick(CHANNELS), "source": pick([source])}]),
            "metric_set": pick(
                [
                    {
                        **metrics,
                        "ticket_id": pick(TICKET_IDS),
                        "solved_at": self.time(null=0.3),
                    }
                ]
            ),
        }

    def user(self, ids=USER_IDS) -> dict:
        base_user = {
            "id": self.pick(ids, 0),
            "name": "Pat",
            "role": "agent",
            "active": True,
        }
        overrides = (
            {"name": self.pick(TEXTS)},
            {"name": "pat"},
            {"phone": "1" * 50 + self.pick("23", 0)},
            {"photo": {"content_url": self.pick(TEXTS)}},
            {"last_login_at": self.time()},
        )
        return base_user | (self.pick(overrides, 0.5) or {})

    def feed(self, records: list[dict]) -> list[dict]:
        rows = [
            {
                "seq": seq * 2 - 5,
                "run_id": self.pick(range(12), 0),
                "fetched_at": self.time(),
                **record,
            }
            for seq, record in enumerate(records)
        ]
        rows += self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def spelled(self, value, error_rate: float):
        """Return a random JSON-compatible representation of a value, injecting bad values based on ``error_rate``."""
        sample = self.random.random()
        if sample < error_rate:
            return self.pick(MALFORMED_VALUES, 0)
        if sample < 4 * error_rate:
            return self.pick(TOLERATED_VALUES, 0)
        if isinstance(value, dict):
            return {
                key: self.spelled(field_value, error_rate)
                for key, field_value in value.items()
            }
        if isinstance(value, list):
            return [
                self.pick((item, item, item, 5, True, {"a": 1}), 0) for item in value
            ]
        if isinstance(value, datetime):
            return value.isoformat() + self.pick(("", "Z", "Z", "+02:00"), 0)
        if isinstance(value, bool):
            return self.pick(
                (value, int(value), str(value).lower(), str(int(value))), 0
            )
        return (
            self.pick((value, value, str(value)), 0)
            if isinstance(value, int)
            else value
        )

    def records(self, entity: str) -> list:
        error_rate = self.pick((0, 0, 0.003, 0.03), 0)
        extra_fields = {
            "Id": "other",
            "a.b": 1,
            "a": {"b": None, "c": {}},
            "locale": "de",
            "organization_id": 3,
        }
        score = self.pick(("good", "bad", "offered"))
        rating = {
            "id": 5,
            "score": score,
            "comment": self.pick(TEXTS),
            "rated_at": self.time(),
        }
        base_records = [
            (
                self.ticket() | {"satisfaction_rating": rating}
                if entity == "tickets"
                else self.user(range(40)) | extra_fields
            )
            for _ in range(self.random.randrange(6))
        ]
        return [self.spelled(record, error_rate) for record in base_records]

    def damaged(self, text: str) -> str | None:
        corrupted_variants = (
            text[:-1],
            text + " x",
            text + text,
            text[:-1] + "," + text[-1],
        )
        invalid_payloads = (
            None,
            "",
            "7",
            "null",
            *corrupted_variants,
            "[NaN]",
            "{}",
            "[]",
        )
        return (
            self.pick(invalid_payloads, 0)
            if self.random.random() < 0.12
            else self.pick((text, f" \n{text}\t"), 0)
        )

    def pages(self, entity: str, export_ids: range) -> list[dict]:
        build_body = ticket_page if entity == "tickets" else user_page
        rows = []
        for export_id in export_ids:
            last_page_no = self.random.randrange(3)
            for page_no in (-1, *range(last_page_no + 2), 2**31 - 1):
                for _ in range(
                    self.pick(
                        (
                            (0, 1, 1, 1, 2, 2, 2, 3)
                            if 0 <= page_no <= last_page_no
                            else (0, 0, 1)
                        ),
                        0,
                    )
                ):
                    is_last = (page_no == last_page_no) != (self.random.random() < 0.1)
                    response = {
                        "export_id": export_id,
                        "page_no": page_no,
                        "fetched_at": self.time(),
                    }
                    response["http_status"] = self.pick((*[200] * 12, 429, 500), 0)
                    rows.append(
                        response
                        | {
                            "body": self.damaged(
                                build_body(self.records(entity), is_last)
                            )
                        }
                    )
        return [
            {"response_id": response_id, **row}
            for response_id, row in enumerate(self.random.sample(rows, len(rows)))
        ]

    def span(self, start_column: str, end_column: str) -> dict:
        """Generate a time interval in early 2020 that may be empty, reversed or several days long."""
        start_time = at("2020-02-26") + timedelta(
            minutes=30 * self.random.randrange(600),
            seconds=self.pick(OFFSET_SECONDS[:6], 0),
        )
        duration = timedelta(minutes=self.pick((-5, 0, 0.5, 30, 60, 240, 600, 5000), 0))
        return {
            start_column: self.pick([start_time], 0.05),
            end_column: self.pick([start_time + duration], 0.05),
        }

    def pair(self, pair_id: int) -> dict:
        files = {}
        for entity in ("tickets", "users"):
            records = self.records(entity)
            content = records[0] if records and self.random.random() < 0.1 else records
            files[f"{entity}_json"] = self.damaged(json.dumps(content, indent=2))
        return {"pair_id": pair_id, "written_at": self.time(), **files}


def write_tables(data_dir: Path, seed: int = 1, empty: bool = False) -> None:
    """Write all input tables to ``data_dir``. If ``empty`` is set, write only their schemas."""
    generator = _EdgeCaseGenerator(seed)
    groups = [
        {"id": 1, "name": "Desk"},
        {"id": 2, "name": "Desk"},
        {"id": 3, "name": "g" * 300},
        {"id": 4},
    ]
    targets = [
        {"priority": "urgent", "reply_target": 60, "resolution_target": 1440},
        {"priority": "high", "reply_target": 120, "resolution_target": 2880},
        {"priority": "LOW", "reply_target": 1, "resolution_target": 1},
    ]
    tables = {
        "ticket_feed": (
            generator.feed([generator.ticket() for _ in range(700)]),
            schemas.TICKET_FEED_SCHEMA,
        ),
        "user_feed": (
            generator.feed([generator.user(range(1, 30)) for _ in range(70)]),
            schemas.USER_FEED_SCHEMA,
        ),
        "ticket_pages": (generator.pages("tickets", range(30)), schemas.PAGE_SCHEMA),
        "user_pages": (generator.pages("users", range(3, 33)), schemas.PAGE_SCHEMA),
        "snapshot_files": (
            [generator.pair(pair_id) for pair_id in range(80)],
            schemas.SNAPSHOT_SCHEMA,
        ),
        "support_groups": (groups, schemas.GROUP_SCHEMA),
        "sla_targets": (targets, schemas.SLA_SCHEMA),
    }
    group_assignments = [
        {"agent_id": generator.pick((4, 5, 6)), "group_id": generator.pick((1, 2, 4))}
        for _ in range(60)
    ]
    shifts = [
        {"shift_id": n, **assignment, **generator.span("starts_at", "ends_at")}
        for n, assignment in enumerate(group_assignments)
    ]
    ticket_assignments = [
        {
            "agent_id": generator.pick((4, 5, 98)),
            "ticket_id": generator.pick(TICKET_IDS),
        }
        for _ in range(150)
    ]
    entries = [
        {"entry_id": n, **assignment, **generator.span("started_at", "ended_at")}
        for n, assignment in enumerate(ticket_assignments)
    ]
    days = [{"day_id": n, **generator.span("opens_at", "closes_at")} for n in range(25)]
    tables |= {
        "agent_shifts": (shifts, schemas.SHIFT_SCHEMA),
        "work_log": (entries + entries[:20], schemas.WORK_SCHEMA),
        "business_calendar": (days, schemas.CALENDAR_SCHEMA),
    }
    for name, (records, schema) in tables.items():
        pq.write_table(
            make_arrow_table([] if empty else records, schema),
            data_dir / f"{name}.parquet",
        )
