"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens), trained on a table of n-gram counts.

Each byte is modeled as eight binary decisions, each conditioned on the preceding bits. Every decision has a
context tree over the preceding bytes, most recent first. A node uses the Krichevsky-Trofimov (KT) estimator,
and its weighted probability is the mean of its KT probability and the product of its children's weighted
probabilities. For prediction, each node on the path mixes its own estimate with its child's, weighted by their
likelihood on the training data.

A *gram* packs a byte and its context into one integer: the byte in the lowest bits, then the previous byte, and
so on. Subtrees are independent and are computed in parallel tasks. Each is rooted at the shortest context with
a bounded number of grams, so a skewed context is split further by its preceding bytes. The nodes above the
subtrees, the *upper tree*, are stored in a table, and each task receives only the ancestors of its own subtrees.

A node ID packs the decision followed by the context, with the most recent byte highest, so ``node_id >> 8``
is the parent's ID.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from desklake.sources.lookup import broadcast_if_small
from desklake.sources.scratch import materialize, work_scope

MIN_DEPTH, MAX_DEPTH = 2, 6

_SUM_COLUMNS = ("zeros", "ones", "below")
_UPPER_TREE_SCHEMA = "level long, node long, zeros double, ones double, below double"
_STIRLING_THRESHOLD = 64
_LOG_GAMMA_TABLE = np.array(
    [math.lgamma(max(halves, 1) / 2) for halves in range(2 * _STIRLING_THRESHOLD)]
)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5, by table lookup or, for large values, Stirling's series."""
    result = _LOG_GAMMA_TABLE[
        np.minimum(2 * values, 2 * _STIRLING_THRESHOLD - 1).astype(np.int64)
    ]
    large_idx = np.flatnonzero(values >= _STIRLING_THRESHOLD)
    x = values[large_idx]
    result[large_idx] = (
        (x - 0.5) * np.log(x)
        - x
        + 0.5 * math.log(2 * math.pi)
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return result


@dataclass
class _LevelNodes:
    """The nodes at one tree level, with their bit counts and their children's joint log probability (``below``)."""

    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None = None

    def __post_init__(self):
        total = self.zeros + self.ones
        kt_log_prob = (
            _log_gamma(self.zeros + 0.5)
            + _log_gamma(self.ones + 0.5)
            - _log_gamma(total + 1)
            - math.log(math.pi)
        )
        if self.below is None:
            self.weighted, self.trust = kt_log_prob, np.ones(len(kt_log_prob))
        else:
            log_sum = np.logaddexp(kt_log_prob, self.below)
            self.weighted, self.trust = log_sum - math.log(2), np.exp(
                kt_log_prob - log_sum
            )

    def parents(self, parent_idx: np.ndarray, count: int) -> _LevelNodes:
        """Aggregate the nodes into their parent level, given each node's parent index."""
        return _LevelNodes(
            *[
                np.bincount(parent_idx, values, count)
                for values in (self.zeros, self.ones, self.weighted)
            ]
        )

    def mix(
        self, node_idx: np.ndarray, bit: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of each bit by mixing its node's KT estimate with the child's prediction."""
        zeros = self.zeros[node_idx]
        ones = self.ones[node_idx]
        kt_weight = self.trust[node_idx]
        return (
            kt_weight * (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - kt_weight) * child_prob
        )


def _unique_with_inverse(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values of an ascending array and each element's index into them."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first], np.cumsum(is_first) - 1


def _weight_subtrees(
    grams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, _LevelNodes, np.ndarray, np.ndarray, np.ndarray]]:
    """Compute weighted probabilities for each bit position, from the leaves up to the subtree roots at ``level``.

    Yields the root IDs and root nodes, followed by each gram's root index, bit value and bit probability.
    """
    keys = grams["gram"].to_numpy()
    counts = grams["trained"].to_numpy().astype(np.float64)
    # Put the most recent byte highest so that a single sort orders the nodes at every depth.
    path = sum(
        ((keys >> 8 * lag) & 255) << 8 * (depth - lag) for lag in range(1, depth + 1)
    )
    for shift in reversed(range(8)):
        bit = (keys >> shift) & 1
        decision = (keys & 255 | 256) >> shift + 1
        node_ids, node_idx = np.unique(
            decision << 8 * depth | path, return_inverse=True
        )
        nodes = _LevelNodes(
            np.bincount(node_idx, counts * (1 - bit)),
            np.bincount(node_idx, counts * bit),
        )
        bit_prob = nodes.mix(node_idx, bit, 0.5)
        for _ in range(depth - grams["level"][0].as_py()):
            node_ids, parent_idx = _unique_with_inverse(node_ids >> 8)
            nodes = nodes.parents(parent_idx, len(node_ids))
            node_idx = parent_idx[node_idx]
            bit_prob = nodes.mix(node_idx, bit, bit_prob)
        yield node_ids, nodes, node_idx, bit, bit_prob


def _compute_parent_sums(
    level: int, node_ids: np.ndarray, nodes: _LevelNodes
) -> pa.RecordBatch:
    """Aggregate nodes from one level into partial sums for their parents in the upper tree."""
    node_ids, parent_idx = np.unique(node_ids >> 8, return_inverse=True)
    sums = [
        np.bincount(parent_idx, values)
        for values in (nodes.zeros, nodes.ones, nodes.weighted)
    ]
    return pa.record_batch(
        [np.full(len(node_ids), level - 1), node_ids, *sums],
        ["level", "node", *_SUM_COLUMNS],
    )


def _read_upper_tree_nodes(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, _LevelNodes]:
    return rows["node"].to_numpy(), _LevelNodes(
        *[rows[name].to_numpy() for name in _SUM_COLUMNS]
    )


def _compute_subtree_sums(grams: pa.Table, depth: int) -> pa.Table:
    level = grams["level"][0].as_py()
    return pa.Table.from_batches(
        [
            _compute_parent_sums(level, node_ids, nodes)
            for node_ids, nodes, *_ in _weight_subtrees(grams, depth)
        ]
    )


def _compute_upper_tree_sums(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        yield _compute_parent_sums(
            batch["level"][0].as_py(), *_read_upper_tree_nodes(batch)
        )


def _compute_log_probabilities(
    grams: pa.Table, ancestors: pa.Table, depth: int
) -> pa.Table:
    ancestors = ancestors.sort_by("node")
    levels = ancestors["level"].to_numpy()
    levels_bottom_up = [
        _read_upper_tree_nodes(ancestors.filter(levels == level))
        for level in range(levels.max(), -1, -1)
    ]
    byte_prob = np.ones(len(grams))
    for node_ids, _, node_idx, bit, bit_prob in _weight_subtrees(grams, depth):
        for ancestor_ids, nodes in levels_bottom_up:
            node_ids = node_ids >> 8
            bit_prob = nodes.mix(
                np.searchsorted(ancestor_ids, node_ids)[node_idx], bit, bit_prob
            )
        byte_prob *= bit_prob
    return grams.select(["gram", "seen"]).append_column(
        "score", pa.array(np.log10(byte_prob))
    )


def with_subtrees(
    grams: DataFrame, depth: int, max_grams: int
) -> tuple[DataFrame, DataFrame, int]:
    """Assign each gram to a subtree, adding the root's ``context`` and its length in bytes as ``level``.

    Also returns the subtrees with their gram ``count``, and the maximum level. A full-depth context cannot be
    split further, but has at most 256 grams.
    """
    subtree_keys = ["level", "context"]
    assigned_grams = grams.selectExpr(
        "*",
        f"{MIN_DEPTH}L AS level",
        "gram & 65280 | shiftright(gram, 16) & 255 AS context",
    )
    subtrees = assigned_grams.groupBy(*subtree_keys).count().limit(0)
    for level in range(MIN_DEPTH, depth + 1):
        sizes = materialize(
            assigned_grams.filter(col("level") == level).groupBy(*subtree_keys).count()
        )
        oversized = sizes.filter(col("count") > max_grams)
        num_oversized = oversized.count() if level < depth else 0
        if not num_oversized:
            break
        subtrees = subtrees.unionByName(sizes.filter(col("count") <= max_grams))
        extended_context = (
            f"shiftleft(context, 8) | shiftright(gram, {8 * (level + 1)}) & 255"
        )
        assigned_grams = assigned_grams.join(
            broadcast_if_small(oversized, num_oversized), subtree_keys, "left"
        ).selectExpr(
            *grams.columns,
            "IF(count IS NULL, level, level + 1) AS level",
            f"IF(count IS NULL, context, {extended_context}) AS context",
        )
    return assigned_grams, subtrees.unionByName(sizes), level


def _build_upper_tree(sums: DataFrame, max_level: int) -> DataFrame:
    """Build the upper tree from the subtrees' partial sums, aggregating bottom-up one level at a time."""
    sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    sums = materialize(sums.groupBy("level", "node").agg(*sum_exprs))
    for level in range(max_level - 1, 0, -1):
        level_totals = (
            sums.filter(col("level") == level).groupBy("level", "node").agg(*sum_exprs)
        )
        sums = sums.unionByName(
            materialize(
                level_totals.mapInArrow(_compute_upper_tree_sums, _UPPER_TREE_SCHEMA)
            )
        )
    return sums.groupBy("level", "node").agg(*sum_exprs)


def score_ngrams(
    grams: DataFrame, depth: int, subtree_grams: int = 100_000
) -> DataFrame:
    """Compute each gram's ``score``: the log10 probability of its byte given the preceding ``depth`` bytes.

    ``grams`` is a materialized table with one row per ``gram``, its training count (``trained``, which may be 0)
    and its total count (``seen``). The result is also materialized. ``subtree_grams`` caps the number of grams
    per subtree, and is roughly how many a task holds in memory at once. It does not affect the scores.
    """
    num_groups = max(
        grams.count() // subtree_grams,
        grams.sparkSession.sparkContext.defaultParallelism,
    )
    group_key = (
        col("level") * num_groups + pmod(xxhash64("context"), num_groups)
    ).alias("group")
    with work_scope() as persist_result:
        assigned_grams, subtrees, max_level = with_subtrees(grams, depth, subtree_grams)
        grouped = assigned_grams.select(*grams.columns, "level", group_key).groupBy(
            "group"
        )
        upper_tree = _build_upper_tree(
            grouped.applyInArrow(
                lambda table: _compute_subtree_sums(table, depth), _UPPER_TREE_SCHEMA
            ),
            max_level,
        )
        upper_tree = upper_tree.selectExpr(
            "*", "node & (shiftleft(1L, int(8 * level)) - 1) AS context"
        )
        ancestor_offsets = subtrees.select(
            "*", group_key, expr("explode(sequence(1, int(level))) AS up")
        )
        ancestor_keys = ancestor_offsets.selectExpr(
            "group", "level - up AS level", "shiftright(context, 8 * up) AS context"
        ).distinct()
        # Every group joins to the root, which skews that key. Materializing both sides lets AQE split it.
        upper_tree = broadcast_if_small(materialize(upper_tree))
        ancestors = (
            materialize(ancestor_keys)
            .join(upper_tree, ["level", "context"])
            .drop("context")
        )
        scores = grouped.cogroup(ancestors.groupBy("group")).applyInArrow(
            lambda table, nodes: _compute_log_probabilities(table, nodes, depth),
            "gram long, seen long, score double",
        )
        return persist_result(scores)
