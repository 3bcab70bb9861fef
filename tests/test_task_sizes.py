"""Test that task size stays bounded as the feed grows. Descriptions are random so that they compress poorly."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from desklake.operators.versions import latest_version
from desklake.schemas import TICKET_FEED_SCHEMA
from desklake.streaming.cycles import apply_batch_once
from desklake.streaming.queries import stream_refresh
from desklake.streaming.sizing import DEFAULT_TASK_BYTES, TASK_BYTES_KEY
from tests.builders import make_arrow_table, ticket, ticket_feed
from tests.support import rows, settings

# Each task processes about 250 change records of 1 KB each.
SMALL_TASK_CONF = {TASK_BYTES_KEY: "256k", "spark.sql.shuffle.partitions": "2"}
MAX_ROWS_PER_TASK = 400


def changes(count):
    rng = random.Random(1)
    return [
        ticket(n, n, "2019-06-01", "web", description=rng.randbytes(512).hex(), reply=n)
        for n in range(count)
    ]


def get_max_partition_rows(table):
    # Select description too, or column pruning would drop it from the shuffle.
    return max(
        Counter(
            partition_id
            for partition_id, _ in rows(
                table.select(spark_partition_id(), "description")
            )
        ).values()
    )


@pytest.mark.parametrize("count", [1000, 4000])
def test_batch_scan_and_shuffle_task_sizes_are_bounded(spark, warehouse, count):
    max_partition_rows = []

    def process_batch(_release, batch_df, _batch_id):
        assert batch_df.count() == count
        max_partition_rows.extend(
            [
                get_max_partition_rows(batch_df),
                get_max_partition_rows(latest_version(batch_df)),
            ]
        )

    with settings(spark, SMALL_TASK_CONF):
        apply_batch_once(
            warehouse,
            "feed",
            process_batch,
            ticket_feed(spark, *changes(count)).coalesce(1),
            0,
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert max(max_partition_rows) <= MAX_ROWS_PER_TASK


def test_refresh_reads_archive_with_bounded_task_sizes(spark, tmp_path):
    pq.write_table(
        make_arrow_table(changes(2000), TICKET_FEED_SCHEMA),
        tmp_path / "ticket_feed.parquet",
        row_group_size=100,
    )
    with settings(spark, SMALL_TASK_CONF):
        dashboard_df = stream_refresh(spark, str(tmp_path), str(tmp_path / "warehouse"))
    assert rows(dashboard_df) == [(None, "web", 2000, 2000, 0, 0, 999.5, None)]
    # Each task writes its input to one file, so file row counts reflect task sizes.
    file_row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("warehouse/backfills/*/inbox/*/*.parquet")
    ]
    assert sum(file_row_counts) == 2000
    assert max(file_row_counts) <= MAX_ROWS_PER_TASK


def test_batch_keeps_smaller_size_settings_and_restores_conf_on_failure(
    spark, warehouse
):
    user_conf = {
        "spark.sql.files.maxPartitionBytes": "1MB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
    }

    def process_batch(_release, _batch_df, _batch_id):
        assert [spark.conf.get(key) for key in user_conf] == [
            "1MB",
            str(DEFAULT_TASK_BYTES),
        ]
        raise RuntimeError("stopped")

    with settings(spark, user_conf):
        original_conf = spark.conf.getAll
        with pytest.raises(RuntimeError, match="stopped"):
            apply_batch_once(warehouse, "feed", process_batch, spark.range(3), 0)
        assert spark.conf.getAll == original_conf
