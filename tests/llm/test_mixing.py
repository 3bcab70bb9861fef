import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from desklake.llm import mixing
from tests.llm.samples import make_edge_case_rows, prose, table, uses_python, words
from tests.support import rows


def compute_redistributed_targets(
    sizes: dict, weights: dict, max_epochs: int = 3
) -> dict:
    capped: set = set()
    while True:
        remaining = sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        scale = remaining / sum(weights[source] for source in sizes.keys() - capped)
        over_cap = {
            source
            for source in sizes.keys() - capped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return {
                source: (
                    max_epochs * sizes[source]
                    if source in capped
                    else scale * weights[source]
                )
                for source in sizes
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, make_edge_case_rows(long_words=9000))


@pytest.fixture(scope="module")
def mixture(docs):
    return mixing.mix_sources(
        docs,
        mixing.assign_round_robin_weights(docs, (1, 2, 3)),
        block_words=64,
        shard_blocks=50,
    )


def test_permutes_indexes_for_any_size(spark):
    indexes = spark.range(1, 40).select(
        col("id").alias("n"), explode(sequence(lit(0), col("id") - 1))
    )
    permuted = indexes.select(
        "n", "col", mixing.permute_index(col("col"), col("n"), lit(5))
    ).collect()
    assert sorted((n, dst) for n, _, dst in permuted) == sorted(
        (n, src) for n, src, _ in permuted
    )
    assert sum(src == dst for _, src, dst in permuted) < 0.1 * len(permuted)


def test_each_source_meets_its_redistributed_target(mixture):
    input_rows = make_edge_case_rows(long_words=9000)
    sizes = Counter()
    for _, text, _, source in input_rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, {source: 1 + k % 3 for k, source in enumerate(sorted_sources)}
    )
    assert not uses_python(mixture.usage())
    usage = mixture.usage().collect()
    sampled_words = Counter()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (row[0], len(words(row[1]))) for row in input_rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_blocks_fill_each_slot_once_and_contain_all_sampled_words(docs, mixture):
    blocks = mixture.blocks(docs).collect()
    assert sorted(block.shard * 50 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    partial_block_counts = Counter(
        block.source for block in blocks if len(block.words) != 64
    )
    assert (
        max(partial_block_counts.values()) <= 3
        and max(len(block.words) for block in blocks) == 64
    )
    sampled_df = mixture.taken_documents(docs)
    assert sampled_df.columns == docs.columns
    expected_counts = Counter(
        (row.source, word) for row in sampled_df.collect() for word in words(row.text)
    )
    assert (
        Counter((block.source, word) for block in blocks for word in block.words)
        == expected_counts
    )
    assert expected_counts.total() == mixture.spans.agg(F.sum("n_words")).first()[0]


def test_shard_proportions_vary_around_weights_and_are_deterministic(spark):
    rng = random.Random(1)
    input_rows = [(k, prose(rng, 100), "aa", "abc"[k % 3]) for k in range(120)]
    weights = table(
        spark,
        [("a", 3.0), ("b", 1.0), ("unknown", 5.0), (None, None)],
        "source string, weight double",
    )
    first_run, second_run = (
        rows(
            mixing.mix_sources(
                table(spark, input_rows, parts=n_partitions),
                weights,
                block_words=10,
                shard_blocks=100,
            ).spans
        )
        for n_partitions in (1, 5)
    )
    assert first_run == second_run
    counts = Counter((span[7], span[0]) for span in first_run)
    a_counts = [counts["a", shard] for shard in range(12)]
    assert (
        sum(a_counts) == 900
        and len(set(a_counts)) > 3
        and all(55 < count < 95 for count in a_counts)
    )
    assert {source for source, _ in counts} == {"a", "b"}


@pytest.mark.parametrize("given", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mixture(spark, given):
    docs = table(spark, given)
    usage = mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, (1,))
    ).usage()
    assert rows(usage) == [(row[0], 0, 0, 0.0, 0, None) for row in given]
