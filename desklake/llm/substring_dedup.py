"""Exact substring deduplication: remove passages that already appear in an earlier document.

Duplicates are found with prefix-partitioned suffix trees, which compare the actual words. Indexing every suffix
would shuffle each word ``window`` times, so a hash prefilter first drops suffixes with a unique prefix hash:
these become leaves before reaching the window depth. A hash collision only shuffles an extra suffix and never
changes the result. Identical texts have the same leaves, so only the first is searched and the others are
marked as duplicates in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex

from desklake.llm import batches, corpus, parcels
from desklake.llm.parcels import ShuffleRoute, hash_to_bucket, hash_keys
from desklake.llm.suffix_trees import Suffixes, find_repeated_suffixes
from desklake.sources.lookup import broadcast_if_small
from desklake.sources.scratch import materialize, work_scope

_ENTRY_FIELDS = (("check", "<u4"), ("at", "<i4"), ("doc_id", "<i8"))
_DUPLICATE_SENTINEL = 0
_CHUNK_BYTES = 1 << 22
_BUCKET_BYTES = 8 << 20
_SUFFIXES_PER_PASSAGE = 4096
_END_OF_TEXT = 2**31 - 1


def _partition_hashes(
    rows: Iterator[pa.RecordBatch], window: int, route: ShuffleRoute
) -> Iterator[pa.RecordBatch]:
    """Partition each chunk's distinct hashes into buckets. Duplicates within a chunk always pass the prefilter."""
    for chunk in batches.chunk_by_text_bytes(rows, _CHUNK_BYTES):
        suffixes = Suffixes.of(chunk["text"], window)
        *_, hashes = suffixes.prefix_hashes()
        codes, distinct_hashes = pd.factorize(hashes[suffixes.starts])
        first_idx = batches.run_offsets(np.maximum.accumulate(codes))[:-1]
        emit_idx = np.concatenate(
            [first_idx, np.flatnonzero(np.bincount(codes)[codes] > 1)]
        )
        entries = np.full(len(emit_idx), _DUPLICATE_SENTINEL, route.record)
        entries["check"][: len(first_idx)] = distinct_hashes.astype(np.uint32)
        entries["at"], entries["doc_id"] = (
            suffixes.at[emit_idx],
            chunk["doc_id"].to_numpy()[suffixes.row[emit_idx]],
        )
        duplicates = entries[len(first_idx) :]
        partition_hashes = np.concatenate(
            [distinct_hashes, hash_keys(duplicates["doc_id"], duplicates["at"] >> 10)]
        )
        entries["to"] = hash_to_bucket(partition_hashes, route.receivers)
        yield route.post(entries)


def _filter_duplicate_hashes(sieve: pa.Table, route: ShuffleRoute) -> np.ndarray:
    entries = route.opened(sieve)
    return entries[
        pd.Series(entries["check"]).duplicated(keep=False).to_numpy()
        | (entries["check"] == _DUPLICATE_SENTINEL)
    ]


def _join_runs(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    n_runs = runs.agg(F.sum(F.size("firsts"))).first()[0] or 0
    return texts.join(broadcast_if_small(runs, n_runs), runs.columns[:-2], how)


def _flatten_runs(
    chunk: pa.RecordBatch, n_words: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's row index and first and last positions, clipped to the text's last full window."""
    counts = chunk["firsts"].value_lengths().fill_null(0).to_numpy()
    row_idx = np.repeat(np.arange(len(counts)), counts)
    firsts = chunk["firsts"].flatten().to_numpy()
    lasts = np.minimum(chunk["lasts"].flatten().to_numpy(), n_words[row_idx] - window)
    return row_idx[firsts <= lasts], firsts[firsts <= lasts], lasts[firsts <= lasts]


def _passage_batches(
    rows: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the text covered by each run's windows, split into passages of bounded length."""
    for chunk in batches.chunk_by_text_bytes(rows, _CHUNK_BYTES):
        words, offsets = batches.split_words(chunk["text"])
        row_idx, firsts, lasts = _flatten_runs(chunk, np.diff(offsets), window)
        n_passages = (lasts - firsts) // _SUFFIXES_PER_PASSAGE + 1
        row_idx, starts = np.repeat(row_idx, n_passages), np.repeat(
            firsts, n_passages
        ) + _SUFFIXES_PER_PASSAGE * batches.positions_in_runs(n_passages)
        n_suffixes = np.minimum(
            np.repeat(lasts, n_passages) - starts + 1, _SUFFIXES_PER_PASSAGE
        )
        lengths = n_suffixes + window - 1
        passage_words = words.take(
            np.repeat(offsets[row_idx] + starts, lengths)
            + batches.positions_in_runs(lengths)
        )
        text = batches.join_words(passage_words, batches.lengths_to_offsets(lengths))
        doc_keys = {name: chunk[name].take(row_idx) for name in ("doc_id", "text_key")}
        yield pa.record_batch(
            {**doc_keys, "at": starts, "suffixes": n_suffixes, "text": text}
        )


def _find_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the keys of rows whose text also appears under a smaller id, and the total bytes of distinct texts."""
    digest = unhex(sha2("text", 256)).alias("digest")
    size = octet_length("text").alias("size")
    digests = materialize(texts.select("doc_id", "text_key", digest, size))
    canonical_docs = materialize(
        digests.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.min("size").alias("size")
        )
    )
    duplicate_keys = (
        digests.join(canonical_docs, "digest")
        .where("doc_id > first")
        .select("doc_id", "text_key")
    )
    return (
        materialize(duplicate_keys.distinct()),
        canonical_docs.agg(F.sum("size")).first()[0] or 0,
    )


def _find_duplicate_runs(
    docs: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    texts = docs.select(
        corpus.id_sort_key().alias("doc_id"), corpus.text_key(), corpus.text_or_empty()
    )
    corpus.use_small_batches(docs.sparkSession)
    with work_scope() as keep:
        duplicate_keys, total_bytes = _find_exact_duplicates(texts)
        deduped_df = texts.join(
            broadcast_if_small(duplicate_keys), duplicate_keys.columns, "left_anti"
        ).drop("text_key")
        n_buckets = max(
            -(-total_bytes // _BUCKET_BYTES),
            4 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        route = ShuffleRoute.to(docs.sparkSession, n_buckets, _ENTRY_FIELDS)
        entries = route.deliver(
            deduped_df.mapInArrow(
                partial(_partition_hashes, window=window, route=route), route.SCHEMA
            )
        )
        candidates = materialize(
            parcels.find_marked_runs(
                entries,
                partial(_filter_duplicate_hashes, route=route),
                ["doc_id"],
                n_buckets,
            )
        )
        passages = _join_runs(texts, candidates, "inner").mapInArrow(
            partial(_passage_batches, window=window),
            "doc_id long, text_key long, at long, suffixes long, text string",
        )
        full_text_runs = duplicate_keys.withColumns(
            {"firsts": lit([0]), "lasts": lit([_END_OF_TEXT])}
        )
        # An exact duplicate has passages if another text shares its id. Filtering it here avoids shuffling text.
        runs = find_repeated_suffixes(materialize(passages), window, group_suffixes)
        return keep(
            runs.join(duplicate_keys, duplicate_keys.columns, "left_anti").unionByName(
                full_text_runs
            )
        )


def _remove_runs_from_batches(
    rows: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in batches.chunk_by_text_bytes(rows, _CHUNK_BYTES):
        words, offsets = batches.split_words(chunk["text"])
        row_idx, firsts, lasts = _flatten_runs(chunk, np.diff(offsets), window)
        start_counts, end_counts = (
            np.bincount(offsets[row_idx] + pos, minlength=len(words) + 1)
            for pos in (firsts, lasts + window)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        output_offsets = batches.lengths_to_offsets(keep_mask)[offsets]
        spans = pa.StructArray.from_arrays(
            [firsts, (lasts + window - firsts).astype(np.int32)],
            ["first_word", "n_words"],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["given_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - output_offsets),
                "text": batches.join_words(words.filter(keep_mask), output_offsets),
                "repeats": batches.to_list_array(
                    np.searchsorted(row_idx, np.arange(len(offsets))), spans
                ),
            }
        )


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, group_suffixes: int = 200_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed`` and deduplicated ``text`` (words joined by spaces).

    A word is removed if it is in a span of ``window`` words that also occurs in a document with a smaller id.
    Windows are matched against the original input. ``repeats`` lists the maximal runs of duplicate windows, which
    can overlap if they match different texts. Each task builds subtrees for about ``group_suffixes`` suffixes at once.

    Null texts are treated as empty. Texts shorter than the window and repeats within one document are preserved.
    Every input row produces an output row, and rows with the same id are not deduplicated against each other.
    Null ids sort last. Texts are searched without truncation, and an empty corpus returns no rows.
    """
    id_cols = [
        col("doc_id").cast("long").alias("given_id"),
        corpus.id_sort_key().alias("doc_id"),
    ]
    texts = docs.select(*id_cols, corpus.text_key(), corpus.text_or_empty())
    return _join_runs(
        texts, _find_duplicate_runs(docs, window, group_suffixes), "left"
    ).mapInArrow(
        partial(_remove_runs_from_batches, window=window),
        "doc_id long, n_words long, n_removed long, text string, repeats array<struct<first_word: int, n_words: int>>",
    )
