"""Test atomic multi-table commits, range-partitioned upserts and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from desklake.sources.lookup import BROADCAST_SETTING, RANGE_SETTING, BatchKeys
from desklake.sources.scratch import materialize, get_checkpoint_dir, work_scope
from tests.support import assert_rows, rows, settings


def pairs(spark, *data):
    return spark.createDataFrame(data, "key int, value string").coalesce(1)


def test_failed_write_publishes_no_tables(spark, warehouse):
    warehouse.publish("a", pairs(spark, (1, "old")))
    with pytest.raises(
        Exception, match="DIVIDE_BY_ZERO"
    ), warehouse.release() as release:
        release.replace("a", pairs(spark, (1, "new")))
        release.replace("b", spark.range(1).selectExpr("1 / id AS broken"))
    assert warehouse.current().names() == ["a"]
    assert rows(warehouse.read("a")) == [(1, "old")]


def test_release_provides_snapshot_isolation(spark, warehouse):
    warehouse.publish("a", pairs(spark, (1, "old")))
    previous_snapshot = warehouse.current()
    with warehouse.release() as release:
        release.replace("a", pairs(spark, (2, "new")))
        assert rows(release.read("a")) == [(2, "new")]
        assert rows(warehouse.read("a")) == [(1, "old")]
    assert rows(warehouse.read("a")) == [(2, "new")]
    assert rows(previous_snapshot.read("a")) == [(1, "old")]


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.release() as stale_release:
        stale_release.replace("a", pairs(spark, (1, "slower")))
        warehouse.publish("a", pairs(spark, (1, "faster")))
    assert rows(warehouse.read("a")) == [(1, "faster")]


def test_tables_match_reference_after_repeated_upserts_and_appends(spark, warehouse):
    rng = random.Random(2)
    expected_keyed = {}
    expected_sets = {}
    expected_log = []
    for batch_id in range(6):
        keys = rng.sample(range(-4, 16), 4) if batch_id else range(12)
        unique_rows = [(key, f"{batch_id}-{rng.random()}") for key in keys]
        rows_by_key = {
            key: [(key, value)] * rng.randrange(3) for key, value in unique_rows
        }
        with settings(spark, {RANGE_SETTING: "1"}), warehouse.release() as release:
            changes_df = pairs(spark, *unique_rows)
            release.upsert("keyed", changes_df, ["key"])
            release.upsert(
                "sets",
                pairs(spark, *sum(rows_by_key.values(), [])),
                ["key"],
                BatchKeys(changes_df.select("key")),
            )
            release.append("log", changes_df)
        expected_keyed |= dict(unique_rows)
        expected_sets |= rows_by_key
        expected_log += unique_rows

    assert_rows(warehouse.read("keyed"), list(expected_keyed.items()))
    assert_rows(warehouse.read("sets"), sum(expected_sets.values(), []))
    assert_rows(warehouse.read("log"), expected_log)
    assert_rows(
        spark.read.parquet(*warehouse.current().folders("keyed")),
        list(expected_keyed.items()),
    )


def test_sparse_ids_use_wider_ranges_to_limit_partition_count(spark, warehouse):
    with warehouse.release() as release:
        release.upsert("dense", spark.range(200_000), ["id"])
        release.upsert(
            "sparse", spark.range(5_000).selectExpr("xxhash64(id) AS id"), ["id"]
        )
    assert len(release.folders("dense")) == 4
    assert len(release.folders("sparse")) <= 16


def test_upsert_rejects_schema_or_key_mismatch(spark, warehouse):
    with warehouse.release() as release:
        release.upsert("a", pairs(spark, (1, "x")), ["key"])
    with pytest.raises(
        ValueError, match="other columns"
    ), warehouse.release() as release:
        release.upsert("a", spark.range(1).toDF("key"), ["key"])
    with pytest.raises(
        ValueError, match="must begin with key"
    ), warehouse.release() as release:
        release.upsert("a", pairs(spark, (1, "x")), ["value"])


@pytest.mark.parametrize("limit", [491, 492])
def test_broadcasts_keys_only_when_distinct_count_is_within_limit(spark, limit):
    stored_df = spark.range(20_000).selectExpr(
        "id", "string(id % 2) AS kind", "-id AS value"
    )
    keys_df = spark.range(0, 30_000, 61).selectExpr("int(id) AS id", "'1' AS kind")
    with settings(
        spark,
        {BROADCAST_SETTING: str(limit), "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        matched_df = BatchKeys(keys_df.union(keys_df)).find_in(stored_df)
        assert (
            "Broadcast" in matched_df._jdf.queryExecution().executedPlan().toString()
        ) == (limit == keys_df.count())
        assert_rows(matched_df, [(n, "1", -n) for n in range(61, 20_000, 122)])


def test_intermediate_tables_remain_in_checkpoint_dir_until_scope_exit(spark):
    with work_scope() as retain:
        retained_df = retain(spark.range(2))
        scratch_dir = Path(
            urlparse(materialize(spark.range(3)).inputFiles()[0]).path
        ).parent
        assert scratch_dir.parent == Path(urlparse(get_checkpoint_dir(spark)).path)
        assert scratch_dir.exists()
    assert not scratch_dir.exists()
    assert retained_df.count() == 2


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
