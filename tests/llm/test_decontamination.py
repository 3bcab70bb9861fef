import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import split

from desklake.llm import decontamination
from desklake.llm.window_simhash import with_window_fingerprints
from desklake.sources.lookup import BROADCAST_SETTING
from tests.llm.samples import make_edge_case_rows, prose, table, uses_python
from tests.support import rows, settings

ITEM_SCHEMA = "item_id long, text string"


def count_shingles(text: str) -> Counter:
    tokens = re.findall(r"[^\W_]+", text.lower())
    return Counter(tuple(tokens[pos : pos + 5]) for pos in range(len(tokens) - 4))


def test_window_fingerprints_match_reference_simhash(spark):
    tokens = prose(random.Random(2), 503).split()
    sizes = [1, 2, 3, 4, 5, 9, 12, 18, 24]
    windows = with_window_fingerprints(
        table(spark, [(1, " ".join(tokens))]).select("text"), split("text", " "), sizes
    )
    actual = rows(windows, "shape", "at", "fingerprint")
    assert {size for size, _, _ in actual} == set(sizes)
    token_hashes = [xxhash.xxh64_intdigest(word, 42) for word in tokens]
    assert {row[:2] for row in actual} == {
        (size, pos) for size in sizes for pos in range(504 - size)
    }
    for size, pos, fingerprint in actual:
        hashes = token_hashes[pos : pos + size]
        majority_bits = [
            bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        ]
        assert fingerprint % 2**64 == sum(1 << bit for bit in majority_bits)


@pytest.fixture(params=["2000000", "0"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    with settings(
        spark,
        {
            BROADCAST_SETTING: request.param,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def test_finds_exact_copies_of_any_length_at_any_offset(spark, either_join):
    rng = random.Random(3)
    items = [
        (length, prose(rng, length, "bb"))
        for length in (3, 4, 5, 11, 12, 14, 15, 23, 24, 30, 48, 59, 60, 300)
    ]
    cases = [
        (item, n_before, n_after)
        for item in items
        for n_before in (*range(25), 9210)
        for n_after in (0, 7)
    ]
    input_rows = [
        (k, f"{prose(rng, n_before)} {item[1].title()}! {prose(rng, n_after)}")
        for k, (item, n_before, n_after) in enumerate(cases)
    ]
    leaks = decontamination.find_leaks(
        table(spark, input_rows), table(spark, items, ITEM_SCHEMA)
    )
    assert not uses_python(leaks)
    actual = set(rows(leaks, "doc_id", "item_id", "similarity"))
    assert actual == {(k, item[0], 1.0) for k, (item, _, _) in enumerate(cases)}


def test_edited_copies_have_exact_weighted_similarity(spark):
    rng = random.Random(4)
    shared_prefix = prose(rng, 12, "bb")
    items = [
        (k, f"{shared_prefix} {prose(rng, rng.randint(30, 70), 'bb')}")
        for k in range(40)
    ]
    input_rows = [(100, f"{shared_prefix} {prose(rng, 80)}")]
    for k, text in items:
        edited = text.split()
        pos = rng.randrange(len(edited))
        edited[pos : pos + k % 2] = ["changed"] * (k % 3 > 0)
        input_rows.append((k, f"{prose(rng, k)} {' '.join(edited)} {prose(rng, 20)}"))
    shingle_freq = Counter(
        shingle for _, text in items for shingle in count_shingles(text)
    )

    def total_weight(counts: Counter) -> float:
        return sum(
            count * math.log1p(len(items) / shingle_freq[shingle])
            for shingle, count in counts.items()
        )

    similarities = {
        (doc_id, k): total_weight(count_shingles(item) & count_shingles(text))
        / total_weight(count_shingles(item))
        for doc_id, text in input_rows
        for k, item in items
    }
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }
    leaks = decontamination.find_leaks(
        table(spark, input_rows), table(spark, items, ITEM_SCHEMA)
    ).collect()
    assert all(
        leak.similarity == pytest.approx(expected[leak.doc_id, leak.item_id])
        for leak in leaks
    )
    assert len(leaks) == len(expected) > 33


def make_edited_copies(rng: random.Random, tokens: list[str]) -> list[list[str]]:
    # The edits are synthetic test data.
    pos = rng.randrange(len(tokens))
    filler = prose(rng, len(tokens) // 3).split()
    prefix, suffix = tokens[:pos], tokens[pos:]
    return [
        [*prefix, "changed", *suffix[1:]],
        [*prefix, "added", *suffix],
        prefix + suffix[1:],
        prefix + filler + suffix,
        prefix + filler * 3 + suffix,
        suffix + prefix,
    ]


def test_edited_copy_detection_matches_brute_force(spark, either_join):
    rng = random.Random(5)
    items = list(
        enumerate(
            [
                *(prose(rng, n, "bb") for n in range(15, 75, 2)),
                f"{prose(rng, 7, 'bb')} " * 5,
            ]
        )
    )
    shingle_freq = Counter(
        shingle for _, text in items for shingle in count_shingles(text)
    )

    def total_weight(counts: Counter) -> float:
        return sum(
            count * math.log1p(len(items) / shingle_freq[shingle])
            for shingle, count in counts.items()
        )

    input_rows, expected = [], {}
    for k, text in items:
        tokens, shingles = text.split(), count_shingles(text)
        window = len(tokens) + 2 * math.ceil(len(tokens) / 5)
        for copy in make_edited_copies(rng, tokens):
            best = max(
                total_weight(shingles & count_shingles(" ".join(copy[i : i + window])))
                for i in range(len(copy))
            )
            if round(best / total_weight(shingles), 9) >= 0.8:
                expected[len(input_rows), k] = best / total_weight(shingles)
            prefix = prose(rng, 9190 if k == 12 else rng.randrange(30), "cc")
            input_rows.append(
                (
                    len(input_rows),
                    f"{prefix} {' '.join(copy)} {prose(rng, k % 9, 'cc')}",
                )
            )
    leaks = decontamination.find_leaks(
        table(spark, input_rows), table(spark, items, ITEM_SCHEMA)
    ).collect()
    assert len(leaks) == len(expected) > 100
    assert {
        (leak.doc_id, leak.item_id): leak.similarity for leak in leaks
    } == pytest.approx(expected)


def test_handles_edge_case_rows_and_items(spark, either_join):
    input_rows = make_edge_case_rows()
    excerpt = " ".join(input_rows[20][1].split()[3:25])
    items = [
        (1, excerpt),
        (1, excerpt),
        (2, excerpt.upper()),
        (3, None),
        (4, "?!"),
        (None, input_rows[30][1]),
    ]
    docs = table(spark, input_rows)
    leaks = decontamination.find_leaks(docs, table(spark, items, ITEM_SCHEMA)).cache()
    assert set(rows(leaks, "doc_id", "item_id")) == {
        (60, 1),
        (60, 2),
        (90, None),
        (None, None),
    }
    report = decontamination.contamination_report(docs, leaks).collect()
    assert Counter(row.doc_id for row in report) == Counter(
        row[0] for row in input_rows
    )
    assert Counter((row.doc_id, row.n_items) for row in report if row.contaminated) == {
        (60, 2): 2,
        (90, 1): 1,
        (None, 1): 1,
    }
    clean_df = decontamination.drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns and clean_df.count() == len(input_rows) - 4


@pytest.mark.parametrize("given, items", [([], [(1, "a b c")]), ([(1, "a b c")], [])])
def test_empty_input_has_no_leaks(spark, given, items):
    assert (
        decontamination.find_leaks(
            table(spark, given), table(spark, items, ITEM_SCHEMA)
        ).collect()
        == []
    )
