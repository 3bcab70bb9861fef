"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet).

Each half of the 64-bit fingerprints is indexed separately. Two fingerprints within distance d differ by at most
d // 2 bits in one half, so each fingerprint probes a small Hamming ball around both halves and verifies the
candidates on the full distance. Only distinct fingerprints are searched, so exact duplicates add no search cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
)

from desklake.functions.search import long_array
from desklake.llm import batches, corpus
from desklake.operators.graph import connected_components
from desklake.sources.lookup import broadcast_if_small
from desklake.sources.scratch import materialize

_SEED = 42
_HALF_BITS = 32
_MAX_DISTANCE = 5
_CHUNK_BYTES = 1 << 19
_HASH_BATCH_SIZE = 1 << 17
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def hamming_ball(n_bits: int, radius: int) -> list[int]:
    """Return all masks of width ``n_bits`` with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in flipped)
        for count in range(radius + 1)
        for flipped in combinations(range(n_bits), count)
    ]


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of XXH64 shingle hashes and the number of shingles in each text."""
    words, offsets = batches.split_words(pc.ascii_lower(texts))
    text_bytes = batches.to_utf8_bytes(
        batches.join_words(words, np.array([0, len(words)]))
    )[0].tobytes()
    word_starts = batches.lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    n_words = np.diff(offsets)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_word = np.repeat(offsets[:-1], n_shingles) + batches.positions_in_runs(
        n_shingles
    )
    starts = word_starts[first_word]
    ends = word_starts[first_word + np.repeat(width, n_shingles)] - 1
    hashes = np.empty(len(first_word), "<u8")
    for batch_start in range(0, len(first_word), _HASH_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
        shingles = map(
            text_bytes.__getitem__,
            map(slice, starts[batch_slice].tolist(), ends[batch_slice].tolist()),
        )
        hashes[batch_slice] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
    return hashes, n_shingles


def _fingerprint_batches(
    rows: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in batches.chunk_by_text_bytes(rows, _CHUNK_BYTES, max_rows=1024):
        hashes, n_shingles = _hash_shingles(chunk["text"], shingle_words)
        bins = np.repeat(np.arange(chunk.num_rows) * 256, n_shingles)
        # Derive the per-bit counts from one histogram per hash byte.
        histograms = [
            np.bincount(bins + byte, minlength=256 * chunk.num_rows)
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bit_counts = np.hstack(
            [histogram.reshape(-1, 256) @ _BYTE_BITS for histogram in histograms]
        )
        simhashes = (
            np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
            .view("<i8")
            .ravel()
        )
        yield chunk.drop_columns("text").append_column(
            "fingerprint", pa.array(simhashes)
        )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key`` and SimHash ``fingerprint`` (bitwise majority of shingle hashes).

    Shingles are ASCII-lowercased word n-grams. A text shorter than ``shingle_words`` is a single shingle, and a
    null or blank text has fingerprint 0. Tied bits are 0.
    """
    texts = docs.select(
        col("doc_id").cast("long"), corpus.text_key(), corpus.text_or_empty()
    )
    schema = "doc_id long, text_key long, fingerprint long"
    return texts.mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words), schema
    )


def _fingerprint_half(value: Column, half: int) -> Column:
    return shiftrightunsigned(value, half * _HALF_BITS).bitwiseAND(
        (1 << _HALF_BITS) - 1
    )


def _find_pairs_by_half(
    fingerprints_df: DataFrame, half: int, radius: int, max_distance: int
) -> DataFrame:
    """Return the unique pairs within ``max_distance`` that differ by at most ``radius`` bits in the given half.

    A bucket is skewed if it has more members than the Hamming ball of the other half. Instead of scanning such
    a bucket, each value in the ball is looked up directly, which bounds the cost per probe regardless of skew.
    """
    fingerprint = col("fingerprint")
    other_half_masks = [
        mask << (1 - half) * _HALF_BITS
        for mask in hamming_ball(_HALF_BITS, max_distance)
    ]
    index_df = fingerprints_df.select(
        _fingerprint_half(fingerprint, half).alias("key"), fingerprint.alias("other")
    )
    skewed_keys = materialize(
        index_df.groupBy("key")
        .count()
        .filter(col("count") > len(other_half_masks))
        .select("key")
    )
    n_skewed = skewed_keys.count()
    skewed_keys = broadcast_if_small(skewed_keys, n_skewed)

    exploded_df = fingerprints_df.withColumn(
        "flip", explode(long_array(hamming_ball(_HALF_BITS, radius)))
    )
    probes = exploded_df.select(
        fingerprint,
        _fingerprint_half(fingerprint, half).bitwiseXOR(col("flip")).alias("key"),
    )
    probes = probes.filter(col("key") <= _fingerprint_half(fingerprint, half))

    def is_match(other: Column) -> Column:
        is_ordered = (
            _fingerprint_half(other, half) < _fingerprint_half(fingerprint, half)
        ) | (other < fingerprint)
        return is_ordered & (bit_count(other.bitwiseXOR(fingerprint)) <= max_distance)

    unskewed_df = (
        index_df.join(skewed_keys, "key", "left_anti") if n_skewed else index_df
    )
    buckets = unskewed_df.groupBy("key").agg(collect_list("other").alias("members"))
    pairs = probes.join(buckets, "key").select(
        fingerprint, explode(F.filter("members", is_match)).alias("other")
    )
    if not n_skewed:
        return pairs

    signed_masks = long_array(mask - (mask >> 63 << 64) for mask in other_half_masks)
    probe_value = fingerprint.bitwiseXOR(
        shiftleft(
            col("key").bitwiseXOR(_fingerprint_half(fingerprint, half)),
            half * _HALF_BITS,
        )
    )
    neighbors = F.filter(
        transform(signed_masks, lambda mask: probe_value.bitwiseXOR(mask)), is_match
    )
    candidates = probes.join(skewed_keys, "key", "left_semi").select(
        fingerprint, explode(neighbors).alias("other")
    )
    return pairs.unionByName(
        candidates.join(
            index_df.join(skewed_keys, "key", "left_semi"), "other", "left_semi"
        )
    )


def find_hamming_pairs(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each (``fingerprint``, ``other``) pair within ``max_distance`` bits once. Inputs must be distinct."""
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_DISTANCE}")
    low_radius = max_distance // 2
    pair_dfs = [_find_pairs_by_half(fingerprints_df, 0, low_radius, max_distance)]
    if max_distance > low_radius:
        # Pairs missed in the low half differ by more than low_radius bits there, which bounds the high-half radius.
        missed = (
            bit_count(_fingerprint_half(col("fingerprint").bitwiseXOR(col("other")), 0))
            > low_radius
        )
        pair_dfs.append(
            _find_pairs_by_half(
                fingerprints_df, 1, max_distance - low_radius - 1, max_distance
            ).filter(missed)
        )
    return reduce(DataFrame.unionByName, pair_dfs)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (smallest id in its connected component).

    ``is_first`` flags the document with that id. Null and blank texts form one group. Every input row produces
    an output row, including duplicates. Null ids sort last, and ties on the smallest id are broken by
    ``text_key``. Texts are hashed without truncation, and an empty corpus returns no rows.
    """
    hashed_df = materialize(fingerprints(docs, shingle_words))
    sort_key = struct(corpus.id_sort_key().alias("order"), "text_key", "doc_id")
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_hamming_pairs(distinct_df.select("fingerprint"), max_distance)
    )
    labeled_df = distinct_df.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    labeled_df = materialize(
        labeled_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_docs = materialize(
        labeled_df.groupBy("root").agg(F.min("first").alias("first"))
    )
    groups = materialize(
        labeled_df.drop("first")
        .join(canonical_docs, "root")
        .select("fingerprint", "first")
    )
    return hashed_df.join(groups, "fingerprint").select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        sort_key.eqNullSafe(col("first")).alias("is_first"),
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id and preserving all columns of ``docs``."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = materialize(
        groups.groupBy("doc_id", "text_key", "is_first")
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    deduped_df = corpus.join_document_attributes(
        docs, duplicates.select("doc_id", "text_key"), "left_anti"
    )
    canonical_duplicates = duplicates.filter("is_first").select("doc_id", "text_key")
    if not canonical_duplicates.isEmpty():
        deduped_df = deduped_df.unionByName(
            corpus.join_document_attributes(
                docs, canonical_duplicates, "left_semi"
            ).dropDuplicates(["doc_id", "text_key"])
        )
    return deduped_df.select("doc.*")
