import random
from collections import Counter

import pyarrow as pa
import pytest

from desklake.llm import suffix_trees
from desklake.llm.parcels import FAN_OUT_CONF
from desklake.llm.substring_dedup import remove_duplicate_substrings
from desklake.sources.lookup import BROADCAST_SETTING
from tests.llm.samples import make_edge_case_rows, prose, table, words
from tests.support import assert_rows, settings


def reference_substring_dedup(input_rows: list[tuple], window: int) -> list[tuple]:
    docs = [
        (row[0], float("inf") if row[0] is None else row[0], words(row[1]))
        for row in input_rows
    ]
    first_seen: dict = {}
    for _, order, tokens in sorted(docs, key=lambda doc: doc[1]):
        for i in range(len(tokens) - window + 1):
            first_seen.setdefault(tuple(tokens[i : i + window]), order)
    result = []
    for doc_id, order, tokens in docs:
        dup_starts = [
            i
            for i in range(len(tokens) - window + 1)
            if first_seen[tuple(tokens[i : i + window])] < order
        ]
        removed = {i + k for i in dup_starts for k in range(window)}
        result.append(
            (
                doc_id,
                len(tokens),
                len(removed),
                " ".join(word for i, word in enumerate(tokens) if i not in removed),
            )
        )
    return result


def test_edge_case_rows_and_shared_passages_match_brute_force(spark):
    rng = random.Random(6)
    passage = prose(rng, 60).split()
    spans = [(rng.randrange(40), rng.choice([12, 13, 14, 20])) for _ in range(150)]
    passage_rows = [
        (200 + k, f"{prose(rng, k % 9)}\n{'  '.join(passage[pos : pos + n])} {k}")
        for k, (pos, n) in enumerate(spans)
    ]
    input_rows = (
        make_edge_case_rows()
        + passage_rows
        + [
            (400, "ha " * 9000),
            (401, "ha " * 30 + "ho"),
            (402, f"{prose(rng, 20)} " * 3),
        ]
    )
    assert_rows(
        remove_duplicate_substrings(table(spark, input_rows), group_suffixes=500).drop(
            "repeats"
        ),
        reference_substring_dedup(input_rows, 13),
    )


@pytest.mark.parametrize("window", [1, 6])
def test_small_vocabulary_matches_brute_force_without_broadcast(spark, window):
    rng = random.Random(window)
    input_rows = [
        (k, " ".join(rng.choices("abc", k=rng.randrange(25)))) for k in range(150)
    ]
    with settings(
        spark, {BROADCAST_SETTING: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_rows(
            remove_duplicate_substrings(table(spark, input_rows), window).drop(
                "repeats"
            ),
            reference_substring_dedup(input_rows, window),
        )


def test_multi_stage_shuffle_with_duplicate_ids_matches_brute_force(spark):
    input_rows = make_edge_case_rows(long_words=3000)
    copied_text = max((row[1] for row in input_rows[:60]), key=len)
    input_rows += [
        (300, copied_text),
        (300, f"{copied_text} and more"),
        (301, f"yet again {copied_text}"),
    ]
    with settings(spark, {FAN_OUT_CONF: "3"}):
        assert_rows(
            remove_duplicate_substrings(table(spark, input_rows)).drop("repeats"),
            reference_substring_dedup(input_rows, 13),
        )


def test_spans_are_maximal_repeats(spark):
    input_rows = [
        (1, "a b c d e f"),
        (2, "x b c d e y a b c"),
        (None, "d e y"),
        (3, "a b c d e f"),
    ]
    spans = remove_duplicate_substrings(table(spark, input_rows), window=3).selectExpr(
        "doc_id", "inline(repeats)"
    )
    assert_rows(spans, [(2, 1, 4), (2, 6, 3), (None, 0, 3), (3, 0, 6)])


def test_extends_frequent_prefixes_to_limit_group_size(spark):
    rng = random.Random(8)
    texts = [
        " ".join(f"of the {word}" for word in prose(rng, 100).split())
        for _ in range(300)
    ]
    schema = "doc_id long, text_key long, at long, suffixes long, text string"
    plan = suffix_trees.plan_prefixes(
        table(spark, [(k, 0, 0, 288, text) for k, text in enumerate(texts)], schema),
        13,
        1000,
    )
    assert (
        max(
            Counter(
                plan.groups_of(suffix_trees.Suffixes.of(pa.array(texts), 13))
            ).values()
        )
        < 2000
    )


@pytest.mark.parametrize(
    "given", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_removes_nothing_when_texts_are_shorter_than_window(spark, given):
    assert_rows(
        remove_duplicate_substrings(table(spark, given)).drop("repeats"),
        reference_substring_dedup(given, 13),
    )
