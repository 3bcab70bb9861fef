import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from desklake.llm import simhash
from tests.llm.samples import lower_ascii, make_edge_case_rows, prose, table, words
from tests.support import assert_rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    shingles = [
        " ".join(tokens[pos : pos + 3])
        for pos in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


@pytest.fixture(scope="module")
def given():
    """Return edge-case rows plus successive one-word edits of a text, which form chains of near-duplicates."""
    rng = random.Random(9)
    tokens, versions = prose(rng, 900).split(), []
    for doc_id in rng.sample(range(200, 300), 80):
        tokens[rng.randrange(len(tokens))] = "changed"
        versions.append((doc_id, " ".join(tokens)))
    return make_edge_case_rows() + versions


@pytest.fixture(scope="module")
def expected(given):
    fingerprints = [reference_fingerprint(row[1]) for row in given]
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if hamming_distance(left, right) <= 2:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    members = {
        value: [row[0] for row, other in zip(given, fingerprints) if other in group]
        for value, group in groups.items()
    }
    return [
        (row[0], value, min(set(members[value]) - {None}, default=None))
        for row, value in zip(given, fingerprints)
    ]


def test_groups_match_brute_force(spark, given, expected):
    groups = simhash.near_duplicate_groups(table(spark, given))
    assert_rows(groups.select("doc_id", "fingerprint", "component_id"), expected)
    assert (
        max(
            Counter(
                component for _, component in {row[1:] for row in expected}
            ).values()
        )
        > 5
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    input_rows = [
        (3, "a b c d"),
        (2, "A b  c d"),
        (2, "A b  c d"),
        (None, "a b c d"),
        (5, None),
        (4, ""),
        (6, "x"),
        (6, "y"),
    ]
    docs = table(spark, input_rows)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(2, "A b  c d"), (4, ""), (6, "x"), (6, "y")],
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_finds_all_hamming_pairs_in_skewed_buckets(spark, max_distance):
    rng = random.Random(max_distance)
    base_fingerprint = rng.getrandbits(64)
    masks = [rng.getrandbits(14) << shift for shift in (0, 50) for _ in range(700)]
    masks += [
        mask ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for mask in masks[::3]
    ]
    fingerprints = sorted({to_signed_int64(base_fingerprint ^ mask) for mask in masks})
    input_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    ).select("fingerprint")
    edges = sorted(
        tuple(sorted(edge))
        for edge in simhash.find_hamming_pairs(input_df, max_distance).collect()
    )
    assert edges == [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]


def test_empty_corpus_has_no_groups(spark):
    assert simhash.drop_near_duplicates(table(spark, [])).collect() == []
