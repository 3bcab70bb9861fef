"""A word-level generalized suffix tree, built as independent subtrees (based on ERA, Mansour et al.).

Suffixes are partitioned by prefix. A frequent prefix is extended until it matches few suffixes, and prefixes
are assigned to groups that fit in a task's memory. Each task builds its subtrees top-down.
An internal node at least ``depth`` words deep represents a repeated sequence, and its leaves are the
occurrences. Deeper levels do not change that set of leaves, so only ``depth`` words per suffix are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from desklake.llm import batches, corpus, parcels
from desklake.llm.parcels import hash_to_bucket, hash_keys
from desklake.sources.lookup import get_broadcast_row_limit
from desklake.sources.scratch import materialize

# Leaf states: shuffled with its words, shares the previous leaf's words, or is already a known duplicate.
_SPELLED, _SAME, _SETTLED = 0, 1, 2
_LEAF_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_key", "<i8"), ("at", "<i4"), ("state", "u1")]
)
_CHUNK_BYTES = 1 << 20
_PREFIXES_PER_GROUP = 8
_SAMPLES_PER_FREQUENT_PREFIX = 32


@dataclass(frozen=True)
class Suffixes:
    """All suffixes with at least ``depth`` words in a batch of texts.

    Suffix ``i`` starts at word ``at[i]`` of text ``row[i]``, which is index ``starts[i]`` in the flattened ``words``.
    """

    words: pa.DictionaryArray
    starts: np.ndarray
    row: np.ndarray
    at: np.ndarray
    depth: int

    @classmethod
    def of(cls, texts: pa.Array, depth: int) -> Suffixes:
        """Split non-null texts into words and enumerate their suffixes."""
        words, offsets = batches.split_words(texts)
        counts = np.maximum(np.diff(offsets) - depth + 1, 0)
        row_indices = np.repeat(np.arange(len(counts)), counts)
        positions = batches.positions_in_runs(counts)
        return cls(
            words.dictionary_encode(),
            offsets[row_indices] + positions,
            row_indices,
            positions,
            depth,
        )

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """Yield the n-gram hashes at every position, for n from 1 to ``depth``. Index each array by ``starts``."""
        vocabulary = self.words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
            self.words.indices.to_numpy()
        ]
        hashes = np.zeros(len(word_hashes) + 1, np.uint64)
        for length in range(self.depth):
            hashes = hashes[:-1]
            hashes += word_hashes[length:]
            hashes *= parcels.HASH_MULTIPLIER
            yield hashes


def find_nodes_at_depth(
    word_ids: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix tree down to ``depth`` for the suffixes of ``word_ids`` that begin at ``starts``.

    Each level splits the active nodes by the next word and prunes branches that contain a single suffix.
    Returns the indices of the suffixes still under an internal node, and the node id for each.
    """
    suffix_indices = np.arange(len(starts))
    node_ids = np.zeros(len(starts), np.int64)
    for level in range(depth):
        node_ids, _ = pd.factorize(
            node_ids * len(word_ids) + word_ids[starts[suffix_indices] + level]
        )
        is_internal = np.bincount(node_ids)[node_ids] > 1
        suffix_indices = suffix_indices[is_internal]
        node_ids = node_ids[is_internal]
    return suffix_indices, node_ids


def _duplicate_leaf_mask(node_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the leaves that share a node with a leaf from a document with a smaller id."""
    min_doc_ids = np.full(node_ids.max(initial=0) + 1, corpus.MAX_DOC_ID)
    np.minimum.at(min_doc_ids, node_ids, doc_ids)
    return doc_ids > min_doc_ids[node_ids]


def _build_leaves(passages: pa.RecordBatch, suffixes: Suffixes) -> np.ndarray:
    leaves = np.zeros(len(suffixes.row), _LEAF_DTYPE)
    for name in ("doc_id", "text_key", "at"):
        leaves[name] = passages[name].to_numpy()[suffixes.row]
    leaves["at"] += suffixes.at
    return leaves


def _sample_prefixes(
    rows: Iterator[pa.RecordBatch], depth: int, one_in: int
) -> Iterator[pa.RecordBatch]:
    for chunk in batches.chunk_by_text_bytes(rows, _CHUNK_BYTES):
        suffixes = Suffixes.of(chunk["text"], depth)
        leaves = _build_leaves(chunk, suffixes)
        sampled = suffixes.starts[
            hash_to_bucket(hash_keys(leaves["doc_id"], leaves["at"]), one_in) == 0
        ]
        for length, hashes in zip(range(1, depth), suffixes.prefix_hashes()):
            yield pa.record_batch(
                {
                    "length": np.full(len(sampled), length),
                    "prefix": hashes[sampled].view(np.int64),
                }
            )


@dataclass(frozen=True)
class PrefixPlan:
    """Partitions each suffix by its shortest prefix that has at least ``shortest`` words and is not in ``frequent``."""

    frequent: np.ndarray
    shortest: int
    groups: int

    def groups_of(self, suffixes: Suffixes) -> np.ndarray:
        """Return the group id of each suffix, which depends only on its prefix."""
        frequent_index = pd.Index(self.frequent)
        prefixes = np.zeros(len(suffixes.starts), np.uint64)
        pending = np.arange(len(suffixes.starts))
        for length, hashes in enumerate(suffixes.prefix_hashes(), 1):
            if length >= self.shortest:
                prefixes[pending] = hashes[suffixes.starts[pending]]
                pending = pending[frequent_index.get_indexer(prefixes[pending]) >= 0]
        return hash_to_bucket(prefixes, self.groups)


def plan_prefixes(
    passages: DataFrame, depth: int, suffixes_per_group: int
) -> PrefixPlan:
    """Choose partitioning prefixes so that each group has about ``suffixes_per_group`` suffixes.

    Frequencies are estimated from a sample, which can affect skew but never the result. If there are too many
    frequent prefixes to broadcast, the minimum prefix length is raised so that the shorter ones can be dropped.
    """
    spark = passages.sparkSession
    total_suffixes = passages.agg(F.sum("suffixes")).first()[0] or 0
    num_groups = max(
        -(-total_suffixes // suffixes_per_group),
        4 * spark.sparkContext.defaultParallelism,
    )
    frequency_threshold = max(
        total_suffixes // (num_groups * _PREFIXES_PER_GROUP),
        _SAMPLES_PER_FREQUENT_PREFIX,
    )
    sample_fn = partial(
        _sample_prefixes,
        depth=depth,
        one_in=frequency_threshold // _SAMPLES_PER_FREQUENT_PREFIX,
    )
    prefixes = passages.select("doc_id", "text_key", "at", "text").mapInArrow(
        sample_fn, "length long, prefix long"
    )
    prefix_counts = prefixes.groupBy("length", "prefix").count()
    frequent_prefixes = materialize(
        prefix_counts.where(col("count") >= _SAMPLES_PER_FREQUENT_PREFIX)
    )
    length_counts = frequent_prefixes.groupBy("length").count().collect()
    valid_lengths = (
        k
        for k in range(1, depth + 1)
        if sum(n for length, n in length_counts if length >= k)
        <= get_broadcast_row_limit(spark)
    )
    min_length = next(valid_lengths)
    hashes = (
        frequent_prefixes.where(col("length") >= min_length)
        .toArrow()["prefix"]
        .to_numpy()
    )
    return PrefixPlan(np.unique(hashes).view(np.uint64), min_length, num_groups)


def _partition_suffixes(
    rows: Iterator[pa.RecordBatch], plan: Broadcast, depth: int
) -> Iterator[pa.RecordBatch]:
    """Assign each suffix to its group, first resolving duplicates within each chunk to avoid skew."""
    for chunk in batches.chunk_by_text_bytes(rows, _CHUNK_BYTES):
        suffixes = Suffixes.of(chunk["text"], depth)
        leaves = _build_leaves(chunk, suffixes)
        groups = plan.value.groups_of(suffixes)
        suffix_indices, node_ids = find_nodes_at_depth(
            suffixes.words.indices.to_numpy(), suffixes.starts, depth
        )
        duplicates = suffix_indices[
            _duplicate_leaf_mask(node_ids, leaves["doc_id"][suffix_indices])
        ]
        groups[duplicates] = hash_to_bucket(
            hash_keys(leaves["doc_id"][duplicates], leaves["at"][duplicates] >> 10),
            plan.value.groups,
        )
        branch_ids = np.arange(len(leaves))
        branch_ids[suffix_indices] = len(leaves) + node_ids
        branch_ids[duplicates] = -1

        branch_order = np.argsort(branch_ids, kind="stable")
        order, destinations, offsets = parcels.group_by_destination(
            groups[branch_order]
        )
        order = branch_order[order]
        leaves = leaves[order]
        branch_ids = branch_ids[order]
        leaves["state"][1:][branch_ids[1:] == branch_ids[:-1]] = _SAME
        leaves["state"][branch_ids < 0] = _SETTLED
        has_words = leaves["state"] == _SPELLED
        suffix_words = suffixes.words.take(
            (suffixes.starts[order[has_words], None] + np.arange(depth)).ravel()
        )
        texts = batches.join_words(
            suffix_words.dictionary_decode(),
            depth * batches.lengths_to_offsets(has_words)[offsets],
        )
        words = parcels.compress_parts(text.as_buffer() for text in texts)
        yield pa.record_batch(
            {
                "group": destinations,
                "leaves": parcels.pack_records(leaves, offsets),
                "words": words,
            }
        )


def _search_subtrees(group: pa.Table, depth: int) -> np.ndarray:
    leaves = parcels.unpack_records(group["leaves"], _LEAF_DTYPE)
    words, _ = batches.split_words(
        pa.array(parcels.decompress_parts(group["words"]), pa.binary()).view(
            pa.string()
        )
    )
    is_duplicate = leaves["state"] == _SETTLED
    candidates = np.flatnonzero(~is_duplicate)
    starts = depth * (np.cumsum(leaves["state"] == _SPELLED) - 1)[candidates]
    suffix_indices, node_ids = find_nodes_at_depth(
        words.dictionary_encode().indices.to_numpy(), starts, depth
    )
    is_duplicate[candidates[suffix_indices]] = _duplicate_leaf_mask(
        node_ids, leaves["doc_id"][candidates[suffix_indices]]
    )
    return leaves[is_duplicate]


def find_repeated_suffixes(
    passages: DataFrame, depth: int, suffixes_per_group: int
) -> DataFrame:
    """Return, per document, runs of positions whose next ``depth`` words also occur in a document with a smaller id.

    ``passages`` must be a materialized table of ``text`` segments, each with its ``doc_id``, ``text_key``,
    starting word offset (``at``) and suffix count (``suffixes``).
    """
    plan = passages.sparkSession.sparkContext.broadcast(
        plan_prefixes(passages, depth, suffixes_per_group)
    )
    partitioned = passages.mapInArrow(
        partial(_partition_suffixes, plan=plan, depth=depth),
        "group long, leaves binary, words binary",
    )
    search_fn = partial(_search_subtrees, depth=depth)
    return parcels.find_marked_runs(
        partitioned.groupBy("group"),
        search_fn,
        ["doc_id", "text_key"],
        plan.value.groups // 4,
    )
