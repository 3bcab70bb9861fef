"""Test streaming restarts, late-arriving data and batch replays. The failed response is synthetic."""

from datetime import timedelta
from functools import partial

import pytest

from desklake import schemas
from desklake.plans.load import upsert_tickets
from desklake.plans.reporting import write_reports
from desklake.streaming import ingest, monitors, queries, refresh
from desklake.streaming.cycles import read_file_stream, scheduled
from tests.builders import at, pages, policy, ticket, ticket_feed, ticket_page
from tests.support import rows


class RestartingJob:
    """Test harness that restarts a streaming job from its checkpoint for each input batch."""

    def __init__(self, spark, folder, start, schema=schemas.TICKET_FEED_SCHEMA):
        self.spark = spark
        self.start = start
        self.schema = schema
        self.inbox = str(folder / "inbox")
        self.checkpoint = folder / "checkpoint"

    def catch_up(self):
        stream = read_file_stream(self.spark, self.inbox, self.schema)
        query = self.start(stream, checkpoint=str(self.checkpoint), cycle=None)
        query.awaitTermination()
        return query

    def land(self, table):
        table.coalesce(1).write.mode("append").parquet(self.inbox)
        return self.catch_up()

    def deliver(self, *changes):
        return self.land(ticket_feed(self.spark, *changes))

    def replay_last_batch(self):
        """Replay the last batch by simulating a crash between the sink write and the checkpoint commit."""
        commits_dir = self.checkpoint / "commits"
        batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (commits_dir / str(batch_id), commits_dir / f".{batch_id}.crc"):
            file.unlink(missing_ok=True)
        assert self.catch_up().recentProgress[0]["batchId"] == batch_id


@pytest.fixture
def job(spark, tmp_path, warehouse):
    return lambda start, **options: RestartingJob(
        spark, tmp_path, partial(start, warehouse=warehouse, **options)
    )


def test_ingest_reads_each_page_once_and_quarantines_unusable_responses(
    spark, tmp_path
):
    table = str(tmp_path / "records")
    job = RestartingJob(
        spark, tmp_path, partial(ingest.start_ingest, table=table), schemas.PAGE_SCHEMA
    )
    job.land(
        pages(
            spark,
            (1, 0, 200, ticket_page([{"id": 1}, {"id": "x"}], last=False)),
            (1, 1, 503, "<html>"),
        )
    )
    query = job.land(
        pages(spark, (1, 1, 200, ticket_page([{"id": 1}], last=True)), first_id=2)
    )
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 1
    job.replay_last_batch()
    records = rows(ingest.ingested_records(spark, table), "response_id", "pos", "id")
    assert records == [(0, 0, 1), (0, 1, None), (2, 0, 1)]
    assert rows(
        ingest.read_unusable_responses(spark, table), "response_id", "body"
    ) == [(1, "<html>")]


def test_backfill_is_idempotent(spark, awkward_data, tmp_path):
    first_run = rows(queries.stream_ingest(spark, awkward_data, str(tmp_path)))
    assert rows(queries.stream_ingest(spark, awkward_data, str(tmp_path))) == first_run


def test_dedup_drops_late_duplicates_and_keeps_late_versions(job, warehouse):
    dedup_job = job(ingest.start_dedup)
    dedup_job.deliver(
        ticket(5, 1, "2020-03-01", status="first"),
        ticket(6, 1, "2020-03-01", status="second"),
    )
    dedup_job.deliver(
        ticket(1, 1, "2020-03-01", status="late copy"),
        ticket(2, 1, "2015-01-01", status="very old"),
    )
    dedup_job.deliver(ticket(7, 1, "2015-01-01", status="copy"))
    assert rows(warehouse.read(ingest.VERSIONS_TABLE), "seq", "status") == [
        (2, "very old"),
        (5, "first"),
    ]


def test_drops_recent_duplicates_with_bounded_state(spark, tmp_path):
    table = str(tmp_path / "versions")

    def start(stream, checkpoint, cycle):
        return (
            scheduled(ingest.drop_recent_duplicates(stream, "1 day"), checkpoint, cycle)
            .format("parquet")
            .start(table)
        )

    job = RestartingJob(spark, tmp_path, start)
    job.deliver(ticket(1, 1, "2020-03-01"))
    job.deliver(ticket(2, 1, "2020-03-01"), ticket(3, 1, "2015-01-01"))
    assert rows(spark.read.parquet(table), "seq") == [(1,), (3,)]


def read_dashboard(warehouse):
    return rows(
        warehouse.read(refresh.DASHBOARD_TABLE),
        "group_id",
        "tickets",
        "resolved",
        "mean_reply",
    )


def test_refresh_moves_tickets_between_groups_and_skips_replayed_batch(job, warehouse):
    refresh_job = job(refresh.start_refresh)
    refresh_job.deliver(
        *[
            ticket(10 + n, n, "2020-01-02", group_id=n, reply=10 * n)
            for n in (1, 2, 3, 4)
        ]
    )
    assert read_dashboard(warehouse) == [(n, 1, 0, 10.0 * n) for n in (1, 2, 3, 4)]
    refresh_job.deliver(
        ticket(21, 1, "2020-01-03", group_id=3, status="Solved"),
        ticket(22, 2, "2020-01-03", group_id=2, status="deleted"),
        ticket(23, 3, "2020-01-01", group_id=9),
        ticket(1, 4, "2020-01-02", reply=7),
    )
    assert read_dashboard(warehouse) == [(3, 2, 1, 30.0), (None, 1, 0, 7.0)]
    run_log_df = warehouse.read("run_log").filter("release = 2")
    assert rows(run_log_df, "table_name", "row_count") == [
        ("arrived", 4),
        ("replaced", 3),
        ("written", 3),
    ]
    refresh_job.replay_last_batch()
    assert warehouse.current().number == 2


def test_refresh_does_not_cache_batch_on_executors(spark, job, warehouse):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_cached_rdd_ids()
    newly_cached = []
    refresh_job = job(
        refresh.start_refresh,
        reports=lambda _release: newly_cached.append(
            get_cached_rdd_ids() - initial_rdd_ids
        ),
    )
    refresh_job.deliver(
        *[ticket(n, n, "2020-01-01", description="long " * 1000) for n in range(20)]
    )
    assert newly_cached == [set()]
    assert read_dashboard(warehouse) == [(None, 20, 0, None)]


def test_replay_is_idempotent_downstream_of_stateful_operator(job, warehouse):
    refresh_job = job(
        lambda stream, **options: refresh.start_refresh(
            ingest.drop_recent_duplicates(stream, "1 day"), **options
        )
    )
    refresh_job.deliver(ticket(1, 1, "2020-01-01"))
    refresh_job.replay_last_batch()
    refresh_job.deliver(ticket(2, 1, "2020-01-01"), ticket(3, 2, "2020-01-01"))
    assert read_dashboard(warehouse) == [(None, 2, 0, None)]


def test_refresh_continues_from_batch_loaded_tables(spark, job, warehouse):
    upsert_tickets(
        warehouse,
        ticket_feed(spark, ticket(1, 1, "2020-03-01", created_at="2020-03-01")),
        batch=0,
    )
    write_dashboards = partial(
        write_reports, policy=policy(spark), as_of=at("2020-04-01")
    )
    job(refresh.start_refresh, reports=write_dashboards).deliver(
        ticket(2, 2, "2020-03-02", created_at="2020-03-02")
    )
    assert read_dashboard(warehouse) == [(None, 2, 0, None)]
    assert rows(warehouse.read("view_executive"), "created", "backlog") == [(2, 2)]


def test_refresh_keeps_running_with_processing_time_trigger(spark, tmp_path, warehouse):
    input_dir = str(tmp_path / "inbox")
    ticket_feed(spark, ticket(1, 1, "2020-01-01")).write.parquet(input_dir)
    stream = read_file_stream(spark, input_dir, schemas.TICKET_FEED_SCHEMA)
    query = refresh.start_refresh(
        stream, warehouse, str(tmp_path / "checkpoint"), cycle="1 second"
    )
    try:
        query.processAllAvailable()
        ticket_feed(spark, ticket(2, 2, "2020-01-01")).write.mode("append").parquet(
            input_dir
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_dashboard(warehouse) == [(None, 2, 0, None)]


def test_late_change_updates_window_aggregate(job, warehouse):
    volume_job = job(monitors.start_window_volume)
    volume_job.deliver(
        ticket(1, 1, "2019-01-01T00:10", "Web"),
        ticket(2, 2, "2019-01-01T00:20"),
        ticket(3, 1, "2020-01-01T00:45"),
    )
    volume_job.deliver(
        ticket(4, 1, "2019-01-01T00:10", "web"),
        ticket(5, 1, "2019-01-01T00:44:59", "web"),
    )
    volume_job.deliver(ticket(6, 2, "2019-01-01T00:20"))
    assert rows(warehouse.read(monitors.VOLUME_TABLE)) == [
        (at("2019-01-01"), "web", 2, 1),
        (at("2019-01-01"), None, 1, 1),
        (at("2020-01-01T00:45"), None, 1, 1),
    ]


def test_out_of_order_change_updates_alert_without_duplicating_it(
    spark, job, warehouse
):
    def make_change(seq, hour, **fields):
        return ticket(
            seq,
            1,
            f"2020-01-01T{hour:02d}:00",
            created_at="2020-01-01",
            priority="Urgent",
            **fields,
        )

    alerts_job = job(monitors.start_sla_alerts, policy=policy(spark))
    alerts_job.deliver(make_change(1, 1, reply=None), make_change(2, 3))
    assert rows(warehouse.read(monitors.ALERTS_TABLE)) == []
    alerts_job.deliver(make_change(3, 5, reply=200))
    alerts_job.replay_last_batch()
    assert rows(warehouse.read(monitors.ALERTS_TABLE)) == [
        (1, "reply", at("2020-01-01T05:00"), 200, 60, 3)
    ]
    alerts_job.deliver(make_change(4, 2, reply=None), make_change(5, 6, reply=1))
    assert rows(warehouse.read(monitors.ALERTS_TABLE)) == [
        (1, "reply", at("2020-01-01T02:00"), 120, 60, 4)
    ]


def test_late_ticket_merges_two_sessions(job, warehouse):
    start = at("2020-01-01")

    def make_tickets(*minutes):
        return [
            ticket(
                m,
                m,
                "2020-02-01",
                requester_id=7,
                created_at=start + timedelta(minutes=m),
            )
            for m in minutes
        ]

    def read_sessions():
        sessions = rows(
            warehouse.read(monitors.BURSTS_TABLE), "started_at", "ended_at", "openings"
        )
        return [
            ((first - start).seconds // 60, (last - start).seconds // 60, n)
            for first, last, n in sessions
        ]

    bursts_job = job(monitors.start_requester_bursts)
    bursts_job.deliver(*make_tickets(0, 10, 70, 80, 90, 121))
    assert read_sessions() == [(70, 90, 3)]
    bursts_job.deliver(*make_tickets(10, 40))
    assert read_sessions() == [(0, 90, 6)]
    bursts_job.deliver(*make_tickets(40))
    assert read_sessions() == [(0, 90, 6)]
