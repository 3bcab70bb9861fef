import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from desklake.llm import context_tree
from desklake.llm.lm_scoring import score_documents
from desklake.sources.lookup import BROADCAST_SETTING
from tests.llm.samples import lower_ascii, make_edge_case_rows, prose, table, words
from tests.support import assert_rows, rows, settings


class SequentialContextTree:
    """Reference context-tree weighting: the original bit-by-bit algorithm, storing block probabilities per node."""

    def __init__(self, depth: int):
        self.depth = depth
        self.nodes = defaultdict(
            lambda: {"counts": [0, 0], "own": 0.0, "children": 0.0, "weighted": 0.0}
        )

    def _bit(self, bit_prefix: str, context: bytes, bit: int, learn: bool) -> float:
        log_prob = 0.0
        for length in range(self.depth, -1, -1):
            node = self.nodes[bit_prefix, context[len(context) - length :]]
            log_kt = node["own"] + math.log(
                (node["counts"][bit] + 0.5) / (sum(node["counts"]) + 1)
            )
            log_children = node["children"] + log_prob
            log_mixture = max(log_kt, log_children) + math.log(
                (1 + math.exp(-abs(log_kt - log_children))) / 2
            )
            log_weighted = log_kt if length == self.depth else log_mixture
            log_prob = log_weighted - node["weighted"]
            if learn:
                node.update(own=log_kt, children=log_children, weighted=log_weighted)
                node["counts"][bit] += 1
        return log_prob

    def read(self, text: str | None, learn: bool) -> float:
        data = b"\n" * self.depth + " ".join(words(lower_ascii(text))).encode() + b"\n"
        total = 0.0
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            total += sum(
                self._bit(bits[:k], data[pos - self.depth : pos], int(bits[k]), learn)
                for k in range(8)
            )
        return total / math.log(10)


@pytest.mark.parametrize("depth, head", [(2, 0), (5, 100)])
def test_scores_match_sequential_reference(spark, depth, head):
    input_rows = [
        (doc_id, text and text[:90]) for doc_id, text, _, _ in make_edge_case_rows()
    ]
    train_mask = [doc_id is not None and doc_id % 4 != 0 for doc_id, _ in input_rows]
    tree = SequentialContextTree(depth)
    counts = Counter()
    for (_, text), is_train in zip(input_rows, train_mask):
        if is_train:
            tree.read(text, learn=True)
            counts.update([*words(lower_ascii(text)), None])
    expected = []
    for (doc_id, text), is_train in zip(input_rows, train_mask):
        freqs = [counts[token] for token in (*words(lower_ascii(text)), None)]
        base_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in freqs
        )
        expected.append(
            (
                doc_id,
                is_train,
                len(freqs),
                sum(map(bool, freqs)),
                counts.total(),
                base_score,
                tree.read(text, False),
            )
        )
    scores = score_documents(
        table(spark, input_rows),
        col("doc_id") % 4 != 0,
        depth,
        head_words=head,
        head_grams=head,
    )
    assert_rows(scores.drop("n_bytes", "bits_per_byte"), expected)


def test_splitting_skewed_context_preserves_scores(spark):
    rng = random.Random(6)
    suffixes = [b"", b"e ", b"he ", b"the ", b" the ", b"\xff\xfe"]
    ngram_counts = Counter(
        int.from_bytes(
            bytes(rng.choices(b"abc \xff", k=5 - len(suffix)))
            + suffix
            + rng.randbytes(1),
            "big",
        )
        for suffix in suffixes * 1500
    )
    input_rows = [
        (ngram, count - ngram % 2, count) for ngram, count in ngram_counts.items()
    ]
    ngrams = table(spark, input_rows, "gram long, trained long, seen long").select(
        "gram", "trained", "seen"
    )
    unsplit_scores = rows(context_tree.score_ngrams(ngrams, depth=5))
    with settings(spark, {BROADCAST_SETTING: "2"}):
        assert_rows(
            context_tree.score_ngrams(ngrams, depth=5, subtree_grams=256),
            unsplit_scores,
        )
    subtrees_df, _, levels = context_tree.with_subtrees(ngrams, depth=5, max_grams=256)
    sizes = [
        size
        for (size,) in rows(subtrees_df.groupBy("level", "context").count(), "count")
    ]
    assert (
        levels == 5
        and max(sizes) <= 256
        and sum(sizes) == len(unsplit_scores) == len(input_rows)
    )


def test_long_held_out_text_has_fewer_bits_per_byte_than_foreign_text(spark):
    rng = random.Random(5)
    input_rows = [(k, prose(rng, 300)) for k in range(100)] + [
        (100, prose(rng, 600_000)),
        (101, prose(rng, 300, "bb")),
    ]
    scores = {
        row.doc_id: row
        for row in score_documents(
            table(spark, input_rows), col("doc_id") < 100
        ).collect()
    }
    assert scores[100].n_bytes == len(input_rows[100][1]) + 1
    assert scores[100].bits_per_byte < 2.5 < 6 < scores[101].bits_per_byte


@pytest.mark.parametrize("given", [[], [(1, "a b"), (2, None)]])
def test_untrained_model_scores_eight_bits_per_byte(spark, given):
    scores = score_documents(table(spark, given), lit(False))
    assert_rows(
        scores.select("doc_id", "n_known", "base_score", "bits_per_byte"),
        [(k, 0, 0.0, 8.0) for k, _ in given],
    )
