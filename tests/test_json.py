"""Tests for strict JSON parsing, path lookups and canonical serialization. All malformed JSON is synthetic."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from desklake.functions.json import (
    SKIP_UNLOADABLE_CONF,
    canonical_json,
    json_path_value,
    with_document,
)
from desklake.operators import profile
from desklake.operators.queries import LOOKUP_PATHS, json_path_lookup
from desklake.plans import queries as jobs
from desklake.plans.full_refresh import refresh_from_pairs
from desklake.quality.checks import json_validity_gate
from tests import plain_json, support
from tests.builders import make_dataframe, snapshot_pairs
from tests.support import assert_rows, get_data_dir, rows

NUMBERS = (
    "0",
    "-0",
    "-0.0",
    "1.50",
    "12.0",
    "1e3",
    "1E+400",
    "-1.0e-7",
    "9223372036854775808",
    "1" * 45,
    "-17",
)
CHARACTERS = 'ab.`"\\/:, <>{[\n\x00\x1f\x7f0é\u2028\ud7ff\ue000\ufdd0\ufdd1\uffff😀'
texts = st.text(CHARACTERS, max_size=4)
values = st.recursive(
    st.none()
    | st.booleans()
    | texts
    | st.sampled_from(NUMBERS)
    | st.sampled_from(NUMBERS).map(plain_json.Number),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(texts, children, max_size=4),
    max_leaves=10,
)
batches = st.lists(st.dictionaries(texts, values, max_size=4), min_size=40, max_size=40)
hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def parse_documents(spark, documents):
    indexed_rows = [{"n": n, "text": text} for n, text in enumerate(documents)]
    return with_document(
        make_dataframe(spark, indexed_rows, "n int, text string"), "text"
    )


def evaluate(spark, documents, column):
    return [
        value
        for _, value in sorted(
            parse_documents(spark, documents).select("n", column).collect()
        )
    ]


def test_only_a_single_complete_array_or_object_is_valid(spark):
    valid = [
        "[]",
        "{}",
        " \t\r\n[null] \n",
        '{"a":1,"a":2}',
        '[{"a":{"b":1,"b":2}}]',
        "[1e400,-0,0.5]",
        '["1.5"]',
    ]
    invalid = [
        *(
            None,
            "",
            " ",
            "7",
            '"text"',
            "null",
            "[1",
            '["a',
            "[1] x",
            "[1]]",
            "[1],[2]",
            "[1][2]",
            "[1],0.0] x",
        ),
        *(
            "[1,]",
            '{"a":1,}',
            "['a']",
            "[1] // note",
            "/* note */ [1]",
            "[NaN]",
            "[Infinity]",
            "[01]",
            "[01.5]",
        ),
        *(
            "[1.]",
            "[.5]",
            "[+1.5]",
            "[1.5.5]",
            "[1.5 2.5]",
            "{1.5:2}",
            "{a:1}",
            '["a\nb"]',
            '["\\x"]',
            "\ufeff[]",
        ),
        *("\x0b[]", "[]\x0c", "[True]"),
    ]
    results = evaluate(spark, valid + invalid, col("document").isNotNull())
    assert dict(zip(valid + invalid, results)) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


@hypothesis_settings
@given(batches, st.randoms(use_true_random=False))
def test_validity_of_corrupted_json_matches_strict_parser(spark, records, rng):
    def corrupt(text):
        index = rng.randrange(len(text))
        return (
            text[:index]
            + rng.choice(["", "", *'"\\,:.e-0]}'])
            + text[index + rng.randrange(2) :]
        )

    documents = [corrupt(plain_json.canonical(record)) for record in records]
    expected = [plain_json.document(text) is not None for text in documents]
    assert evaluate(spark, documents, col("document").isNotNull()) == expected


@hypothesis_settings
@given(batches)
def test_canonical_json_round_trips(spark, records):
    documents = [plain_json.canonical(record) for record in records]
    assert evaluate(spark, documents, canonical_json("document")) == documents


def test_canonical_json_normalizes_whitespace_key_order_and_escapes(spark):
    documents = [
        '{"😀": 1, "\\uffff": [ {"b":1.50, "a":null} ], "\\u0061":"\\/\\u001f"}',
        '{"a":1,"a":{}}',
    ]
    assert evaluate(spark, documents, canonical_json("document")) == [
        '{"a":"/\\u001F","\uffff":[{"a":null,"b":1.50}],"😀":1}',
        '{"a":{}}',
    ]


def test_json_path_value_preserves_scalar_text(spark):
    cases = {number: number for number in NUMBERS} | {
        "true": "true",
        "null": None,
        "{}": None,
        "[1]": None,
    }
    cases |= {
        '"{}"': "{}",
        '"[ALERT]"': "[ALERT]",
        '"null"': "null",
        '""': "",
        '"\\u00e9"': "é",
    }
    documents = [f'{{"a": {literal}, "A": 0}}' for literal in cases]
    assert evaluate(spark, documents, json_path_value("document", "$.a")) == list(
        cases.values()
    )


def test_long_strings_and_arrays_are_parsed_without_truncation(spark):
    text = 'a "quoted" 1.5\n' * 200_000
    document = json.dumps({"a": text, "b": list(range(200_000)), "c": 0.5})
    assert evaluate(spark, [document], json_path_value("document", "$.a")) == [text]


def test_json_path_value_is_null_for_deeply_nested_object(spark):
    assert evaluate(
        spark, ['{"a":' * 990 + "1" + "}" * 990], json_path_value("document", "$.a")
    ) == [None]


def test_document_exceeding_parser_limits_raises_unless_skipping_is_enabled(spark):
    huge_df = spark.range(1).select(
        expr("""concat('["', repeat('a', 21000000 + int(id)), '"]')""").alias("text")
    )
    with pytest.raises(Exception, match="beyond what Spark can load"):
        with_document(huge_df, "text").select(col("document").isNull()).collect()
    with pytest.raises(Exception, match="beyond what Spark can load"):
        evaluate(spark, ["[" * 1100 + "]" * 1100], col("document").isNull())
    with support.settings(spark, {SKIP_UNLOADABLE_CONF: "true"}):
        assert evaluate(spark, ["[" * 1100 + "]" * 1100], col("document").isNull()) == [
            True
        ]


def test_extreme_documents_pass_validation_and_are_not_reported_as_invalid_json(
    spark, warehouse
):
    extreme_values = [
        "1" * 1100,
        "[" * 1100 + "]" * 1100,
        "[" * 50_000 + "]" * 50_000,
        '{"' + "k" * 60_000 + '": 1}',
    ]
    valid = [f'[{{"id": 1, "extra": {value}}}]' for value in extreme_values]
    pairs = snapshot_pairs(
        spark, *[(text, "[]") for text in valid + [text[:-2] + "]" for text in valid]]
    )
    assert rows(json_validity_gate(pairs), "pair_id", "load_allowed") == [
        (n, n <= 4) for n in range(1, 9)
    ]
    outcomes = ["loaded", *["unloadable_json"] * 3, *["invalid_json"] * 4]
    assert rows(refresh_from_pairs(warehouse, pairs), "pair_id", "outcome") == list(
        enumerate(outcomes, 1)
    )


def test_strings_resembling_number_markers_are_preserved(spark):
    strings = [
        "\ufdd0\ufdd112",
        "\ufdd0\ufdd1hello",
        "\ufdd0\ufdd0\ufdd1",
        "[\ufdd0",
        "\\ufdd0",
        '"\ufdd0\ufdd11',
    ]
    documents = [
        json.dumps({"a": text}, ensure_ascii=escaped)
        for escaped in (False, True)
        for text in strings
    ]
    assert evaluate(spark, documents, json_path_value("document", "$.a")) == strings * 2
    assert [
        json.loads(text)["a"]
        for text in evaluate(spark, documents, canonical_json("document"))
    ] == strings * 2


@hypothesis_settings
@given(batches)
def test_schema_profile_counts_paths_of_arbitrary_records(spark, records):
    records = [*records, [], {"a.b": None, "a": {"b": 1}}]
    raw_df = parse_documents(
        spark, [plain_json.canonical(record) for record in records]
    ).toDF("fetched_at", "record")

    record_leaves = [list(plain_json.leaves(record)) for record in records]
    present = Counter(
        path for leaves in record_leaves for path in {path for path, _ in leaves}
    )
    non_null = Counter(
        path
        for leaves in record_leaves
        for path in {path for path, v in leaves if v is not None}
    )
    first_seen = {
        path: n
        for n, leaves in reversed(list(enumerate(record_leaves)))
        for path, _ in leaves
    }
    expected = [
        (path, n, non_null[path], first_seen[path], len(records), len(present))
        for path, n in present.items()
    ]
    assert_rows(profile.schema_profile(raw_df, by=[]), expected)


def test_schema_profile_handles_deepest_loadable_path(spark):
    raw_df = parse_documents(spark, ['{"a":' * 990 + "1" + "}" * 990]).toDF(
        "fetched_at", "record"
    )
    assert rows(profile.schema_profile(raw_df, by=[]), "path") == [
        (".".join("a" * 990),)
    ]


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_data):
    return awkward_data if request.param == "awkward" else get_data_dir("sf0.01")


def test_canonical_snapshot_contains_every_landed_record(spark, data_dir):
    expected = [
        (page["response_id"], pos, plain_json.canonical(record))
        for page in pq.read_table(f"{data_dir}/ticket_pages.parquet").to_pylist()
        if page["http_status"] == 200
        for pos, record in enumerate(
            plain_json.follow(plain_json.document(page["body"]), "$.tickets") or []
        )
    ]
    assert_rows(jobs.canonical_json(spark, data_dir), expected)


def test_path_lookup_matches_python_reference(spark, data_dir):
    expected = []
    for pair in pq.read_table(f"{data_dir}/snapshot_files.parquet").to_pylist():
        records = plain_json.document(pair["tickets_json"])
        for pos, record in enumerate(records if isinstance(records, list) else []):
            for path in LOOKUP_PATHS:
                value = plain_json.follow(record, path)
                kind = {type(None): "absent", list: "array", dict: "object"}.get(
                    type(value), "scalar"
                )
                fragment = (
                    plain_json.canonical(value) if kind in ("array", "object") else None
                )
                expected.append(
                    (
                        pair["pair_id"],
                        pos,
                        path,
                        kind,
                        plain_json.scalar(value),
                        fragment,
                    )
                )
    assert_rows(json_path_lookup(spark, data_dir), expected)


def test_canonical_snapshot_is_overwritten_on_rerun(spark, awkward_data, warehouse):
    first_run_rows = rows(jobs.canonical_json(spark, awkward_data, warehouse.root))
    assert (
        rows(jobs.canonical_json(spark, awkward_data, warehouse.root)) == first_run_rows
    )
    lines = rows(warehouse.read("ticket_records"))
    assert all(
        json.loads(line).keys() == {"response_id", "pos", "record"} for (line,) in lines
    )
