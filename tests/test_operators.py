"""Tests for the core operators against Python reference implementations on small random inputs."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sort_array, spark_partition_id

from desklake import schemas
from desklake.operators import queries, sequences
from desklake.operators.graph import connected_components, find_roots
from desklake.operators.percentiles import summarize_distribution
from desklake.operators.records import (
    flatten_records,
    shred_entity,
    snapshot_records,
    union_batches,
)
from desklake.operators.tables import ticket_records, build_ticket_tables
from desklake.operators.versions import latest_version
from desklake.schemas import Field
from desklake.sources import inputs
from tests.builders import snapshot_pairs
from tests.support import assert_rows, get_data_dir, rows


@pytest.mark.parametrize("way", ["whole", "sliced", "by_size"])
def test_window_strategies_match_python_reference(spark, small_hot_keys, way):
    def add_window_columns(subset_df, apply_windows):
        return apply_windows(
            subset_df,
            ["key"],
            ["position"],
            before=sequences.previous_row("x"),
            after=sequences.next_row("x"),
            total=sequences.sum_before(col("x")),
            high=sequences.max_before(col("x")),
            low=sequences.min_after(col("x")),
        )

    rng = random.Random(3)
    data = [
        (rng.choice([1, 1, 1, 2, None, n]), n, rng.choice([None, *range(-9, 9)]))
        for n in range(3, 400)
    ]
    df = spark.createDataFrame(data, "key int, position int, x int")
    if way == "by_size":
        result = sequences.apply_per_key(df, "key", add_window_columns)
    else:
        result = add_window_columns(
            df, sequences.along_whole if way == "whole" else sequences.along_sliced
        )

    expected = []
    for key, position, x in data:
        preceding = [v for k, p, v in data if k == key and p < position]
        following = [v for k, p, v in data if k == key and p > position]
        non_null_preceding, non_null_following = (
            [v for v in side if v is not None] for side in (preceding, following)
        )
        neighbours = (
            {"x": preceding[-1]} if preceding else None,
            {"x": following[0]} if following else None,
        )
        aggs = (
            sum(non_null_preceding),
            max(non_null_preceding, default=None),
            min(non_null_following, default=None),
        )
        expected.append((key, position, x, *neighbours, *aggs))
    assert_rows(result, expected)


def test_hot_key_is_split_across_partitions(spark, small_hot_keys):
    def add_row_index(subset_df, apply_windows):
        return apply_windows(
            subset_df, ["key"], ["position"], earlier=sequences.sum_before(lit(1))
        )

    result = sequences.apply_per_key(
        spark.range(4000).selectExpr("1 AS key", "id AS position"), "key", add_row_index
    )
    partition_stats = (
        result.groupBy(spark_partition_id()).agg(count("*"), F.max("earlier")).collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 2400


def test_hot_key_filter_matches_all_rows_when_key_limit_is_exceeded(
    spark, small_hot_keys, monkeypatch
):
    monkeypatch.setattr(sequences, "MAX_LISTED_KEYS", 2)
    df = spark.range(100).selectExpr("IF(id < 90, id % 3, id) AS key")
    assert df.filter(sequences.build_hot_key_filter(df, "key")).count() == 100
    assert sequences.build_hot_key_filter(df.distinct(), "key") is None


def test_percentiles_are_exact(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(-5, 40) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 200)
    }
    data = [(group, x) for group, values in groups.items() for x in [*values, None]] + [
        (None, None)
    ]
    result = summarize_distribution(
        spark.createDataFrame(data, "g int, x int"),
        ["g"],
        "x",
        {"p0": 0, "p50": 0.5, "p90": 0.9},
    )
    expected = [
        (
            group,
            group,
            statistics.fmean(values),
            max(values),
            *map(float, np.quantile(values, [0, 0.5, 0.9])),
        )
        for group, values in groups.items()
    ]
    assert_rows(result, [*expected, (None, 0, None, None, None, None, None)])


def test_find_roots_handles_long_chains_and_cycles(spark):
    nodes = random.Random(7).sample(range(1000, 1300), 300)
    chain = list(zip(nodes[1:], nodes))
    cycles = [(1, 1), (2, 3), (3, 4), (4, 2), (5, 4), (6, 5)]
    expected = [(node, nodes[0], depth) for depth, node in enumerate(nodes) if depth]
    result = find_roots(
        spark.createDataFrame(chain + cycles, "node bigint, parent bigint")
    )
    assert_rows(result, expected + [(node, None, None) for node, _ in cycles])


def test_connected_components_match_depth_first_search(spark):
    rng = random.Random(11)
    path = rng.sample(range(1000, 1060), 60)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    edges += [
        *zip(path, path[1:]),
        *[(5000, leaf) for leaf in range(4000, 4100)],
        (7000, 7000),
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    result = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_rows(result, [(node, root) for node, root in roots.items() if node != root])


def test_shred_entity_requires_only_field_definitions(spark):
    records = [
        {"id": "7", "custom": [{"value": "abcdef"}], "it's": 1},
        {"id": "x"},
        "no object",
    ]
    fields = [
        Field("id", "$.id", "bigint"),
        Field("first", "$.custom[0].value", width=3),
        Field("odd", '$["it\'s"]', "boolean"),
    ]
    raw_df = snapshot_records(snapshot_pairs(spark, (records, [])), "tickets").drop(
        "pair_id"
    )
    assert rows(shred_entity(raw_df, fields)) == [
        (0, 7, "abc", True, []),
        (
            1,
            None,
            None,
            None,
            [{"path": "id", "expected_type": "bigint", "raw_value": "x"}],
        ),
        (2, None, None, None, []),
    ]
    assert rows(shred_entity(raw_df, fields[1:2], truncate=False))[0] == (
        0,
        "abcdef",
        [],
    )
    with pytest.raises(ValueError, match="unique"):
        shred_entity(raw_df, [Field("pos", "$.pos")])


@pytest.mark.parametrize(
    "spec",
    [
        ("a", "a"),
        ("a", "$.a", "float"),
        ("a", "$.a", "int", 5),
        ("a", "$.a", "string", 0),
    ],
)
def test_invalid_field_definitions_are_rejected(spec):
    with pytest.raises(ValueError):
        Field(*spec)


def test_normalized_tables_round_trip_to_source_records(spark):
    records = latest_version(
        inputs.ticket_feed(spark, get_data_dir("sf0.001"))
    ).withColumn("tags", sort_array("tags"))
    exprs = [f"`{field.dotted}`" for field in schemas.TICKET_RECORD_FIELDS] + [
        "nullif(tags, array())"
    ]
    rejoined_df = ticket_records(build_ticket_tables(records, truncate=False))
    assert rows(flatten_records(rejoined_df).selectExpr(*exprs)) == rows(
        flatten_records(records).selectExpr(*exprs)
    )


def test_flattening_preserves_all_rows_and_leaf_values(spark, awkward_data):
    def get_nested_value(row, path):
        for key in path.split("."):
            row = row and row[key]
        return row

    paths = ["seq", *[field.dotted for field in schemas.TICKET_RECORD_FIELDS]]
    feed = inputs.ticket_feed(spark, awkward_data).toArrow().to_pylist()
    flat_df = queries.flatten_records(spark, awkward_data).select(
        [path.replace(".", "_") for path in paths]
    )
    assert_rows(
        flat_df, [tuple(get_nested_value(row, path) for path in paths) for row in feed]
    )


def test_flattening_does_not_explode_arrays(spark):
    flat_df = flatten_records(
        spark.sql(
            "SELECT named_struct('b c', named_struct('d', 1), 'e', array(1, 2)) AS a"
        )
    )
    assert flat_df.first().asDict() == {"a.b c.d": 1, "a.e": [1, 2]}


def test_union_batches_matches_columns_by_name(spark):
    old_df = spark.sql("SELECT 1 AS id, 'a' AS name")
    new_df = spark.sql("SELECT 'de' AS locale, 1 AS id")
    assert_rows(
        union_batches(old_df, new_df, old_df),
        [(1, "a", None), (1, "a", None), (1, None, "de")],
    )
