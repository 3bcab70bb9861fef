"""Score documents with a byte-level language model trained on the corpus and a word unigram baseline.

Both models are tables that grow with the corpus, and neither is pruned or collected in full. A bounded number of
their most frequent entries are broadcast and cover nearly all of the text. Each document's remaining keys are
joined to the tables. That join has no hot keys, because the broadcast lookup handles every frequent key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from desklake.llm import batches, context_tree, corpus
from desklake.sources.scratch import materialize, work_scope

_SMOOTHING = 0.1
# Terminates a text and left-pads its initial context. Never occurs within a word.
_END_OF_TEXT = "\n"
_CHUNK_BYTES = 1 << 21
_MAX_BUFFERED_KEYS = 1 << 20
_MAX_FREQUENT_WORD_BYTES = 64


def _extract_ngrams(
    words: pa.Array, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, and per-text offsets.

    Each text consists of its words joined by single spaces, followed by the end-of-text marker.
    """
    texts = batches.join_words(words, offsets)
    markers = [
        pa.scalar(marker, texts.type) for marker in (_END_OF_TEXT * 7, _END_OF_TEXT, "")
    ]
    data, byte_offsets = batches.to_utf8_bytes(
        pc.binary_join_element_wise(markers[0], texts, *markers[1:])
    )
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    text_mask = np.ones(len(data), bool)
    text_mask[byte_offsets[:-1, None] + np.arange(7)] = False
    return (windows & (1 << 8 * (depth + 1)) - 1)[
        text_mask[7:]
    ], byte_offsets - 7 * np.arange(len(byte_offsets))


def _count_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    ngrams, _ = _extract_ngrams(*batches.split_words(pc.ascii_lower(texts)), depth)
    ngrams.sort()
    run_offsets = batches.run_offsets(ngrams)
    return pa.array(ngrams[run_offsets[:-1]]), np.diff(run_offsets)


def _count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    keys, counts = (
        batches.split_words(pc.ascii_lower(texts))[0].value_counts().flatten()
    )
    return keys, counts.to_numpy()


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("key", use_threads=False)
        .aggregate([("trained", "sum"), ("seen", "sum")])
    )
    return totals.select(["key", "trained_sum", "seen_sum"]).rename_columns(
        ["key", "trained", "seen"]
    )


def _count_batches(
    rows: Iterator[pa.RecordBatch], count: Callable
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate key counts within a task, using a bounded buffer."""
    partial_counts: list[pa.Table] = []
    for chunk in batches.chunk_by_text_bytes(rows, 2 * _CHUNK_BYTES):
        for training in (False, True):
            texts = chunk["text"].filter(pc.equal(chunk["training"], training))
            if len(texts):
                keys, counts = count(texts)
                partial_counts.append(
                    pa.table(
                        {"key": keys, "trained": counts * training, "seen": counts}
                    )
                )
        if sum(map(len, partial_counts)) > _MAX_BUFFERED_KEYS:
            partial_counts = [_merge_counts(partial_counts)]
            if len(partial_counts[0]) > 3 * _MAX_BUFFERED_KEYS // 4:
                yield from partial_counts.pop().to_batches()
    if partial_counts:
        yield from _merge_counts(partial_counts).to_batches()


def _build_count_table(
    texts: DataFrame, count: Callable, key_col: str, key_type: str
) -> DataFrame:
    """Count each key's occurrences in the training documents (``trained``) and in all documents (``seen``)."""
    counts_df = texts.mapInArrow(
        partial(_count_batches, count=count), f"key {key_type}, trained long, seen long"
    )
    totals_df = counts_df.groupBy("key").agg(
        F.sum("trained").alias("trained"), F.sum("seen").alias("seen")
    )
    return materialize(totals_df.withColumnRenamed("key", key_col))


def _collect_most_frequent(table: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows with the highest ``seen`` counts, using a histogram to pick the threshold."""
    bucket_expr = floor(8 * log2("seen"))
    min_bucket, total_rows = 8 * 64, 0
    for bucket, count in sorted(
        table.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        total_rows += count
        if total_rows > max_rows:
            break
        min_bucket = bucket
    return (
        table.where(bucket_expr >= min_bucket).drop("seen").toArrow().combine_chunks()
    )


def _sum_hits_and_find_misses(
    indices: np.ndarray, offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text sums of the broadcast lookup's hits, and the positions and per-text offsets of its misses."""
    missing = np.flatnonzero(indices < 0)
    return (
        batches.run_sums(values[indices], offsets),
        missing,
        np.searchsorted(missing, offsets),
    )


def _score_batches(
    rows: Iterator[pa.RecordBatch], heads: Broadcast, depth: int
) -> Iterator[pa.RecordBatch]:
    word_lookup, ngram_lookup = heads.value
    frequent_words = word_lookup["word"].combine_chunks()
    ngram_index = pd.Index(ngram_lookup["gram"].to_numpy())
    # Lookup misses have index -1, which selects the appended 0.
    ngram_scores = np.append(ngram_lookup["score"].to_numpy(), 0.0)
    word_values = np.column_stack(
        [
            np.append(word_lookup[name].to_numpy(), 0.0)
            for name in ("base_score", "n_known")
        ]
    )
    for chunk in batches.chunk_by_text_bytes(rows, _CHUNK_BYTES):
        words, offsets = batches.split_words(pc.ascii_lower(chunk["text"]))
        indices = (
            pc.index_in(words, value_set=frequent_words.cast(words.type))
            .fill_null(-1)
            .to_numpy()
        )
        word_sums, word_misses, word_offsets = _sum_hits_and_find_misses(
            indices, offsets, word_values
        )
        ngrams, byte_offsets = _extract_ngrams(words, offsets, depth)
        score, ngram_misses, ngram_offsets = _sum_hits_and_find_misses(
            ngram_index.get_indexer(ngrams), byte_offsets, ngram_scores
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "training": chunk["training"],
                "n_tokens": np.diff(offsets) + 1,
                "n_bytes": np.diff(byte_offsets),
                "n_known": word_sums[:, 1].astype(np.int64),
                "base_score": word_sums[:, 0],
                "score": score,
                "words": batches.to_list_array(word_offsets, words.take(word_misses)),
                "grams": batches.to_list_array(ngram_offsets, ngrams[ngram_misses]),
            }
        )


def _score_texts(
    texts: DataFrame, depth: int, head_words: int, head_grams: int
) -> DataFrame:
    ngram_counts_df = _build_count_table(
        texts, partial(_count_ngrams, depth=depth), "gram", "long"
    )
    ngrams_df = context_tree.score_ngrams(ngram_counts_df, depth)

    word_counts_df = _build_count_table(texts, _count_words, "word", "string")
    n_train_docs = texts.where("training").count()
    n_train_words, vocab_size = word_counts_df.agg(
        F.sum("trained"), count_if(col("trained") > 0)
    ).first()
    n_train_tokens = (n_train_words or 0) + n_train_docs
    smoothed_total = n_train_tokens + _SMOOTHING * (vocab_size + (n_train_docs > 0) + 1)

    def score_unigram(count: Column) -> Column:
        return log10((count + _SMOOTHING) / smoothed_total)

    n_known = (col("trained") > 0).cast("long").alias("n_known")
    words_df = word_counts_df.select(
        "word", "seen", score_unigram(col("trained")).alias("base_score"), n_known
    )

    lookups = _collect_most_frequent(
        words_df.where(octet_length("word") <= _MAX_FREQUENT_WORD_BYTES), head_words
    ), _collect_most_frequent(ngrams_df, head_grams)
    partial_scores_df = texts.mapInArrow(
        partial(
            _score_batches,
            heads=texts.sparkSession.sparkContext.broadcast(lookups),
            depth=depth,
        ),
        "doc_id long, training boolean, n_tokens long, n_bytes long, n_known long, base_score double, score double,"
        " words array<string>, grams array<long>",
    )
    # Materialize the row ids so they stay stable across reads and distinguish even duplicate rows.
    partial_scores_df = materialize(
        partial_scores_df.withColumn("row", monotonically_increasing_id())
    )
    rare_words_df = (
        partial_scores_df.select("row", explode("words").alias("word"))
        .join(words_df, "word")
        .groupBy("row")
    )
    rare_words_df = rare_words_df.agg(
        F.sum("base_score").alias("rare_base"), F.sum("n_known").alias("rare_known")
    )
    rare_ngrams_df = (
        partial_scores_df.select("row", explode("grams").alias("gram"))
        .join(ngrams_df, "gram")
        .groupBy("row")
    )
    rare_ngrams_df = rare_ngrams_df.agg(F.sum("score").alias("rare_score"))

    score = col("score") + zeroifnull("rare_score")
    return (
        partial_scores_df.join(rare_words_df, "row", "left")
        .join(rare_ngrams_df, "row", "left")
        .select(
            "doc_id",
            "training",
            "n_tokens",
            (col("n_known") + zeroifnull("rare_known") + int(n_train_docs > 0)).alias(
                "n_known"
            ),
            lit(n_train_tokens).cast("long").alias("train_tokens"),
            (
                col("base_score")
                + zeroifnull("rare_base")
                + score_unigram(lit(n_train_docs))
            ).alias("base_score"),
            score.alias("score"),
            "n_bytes",
            (-score * np.log2(10).item() / col("n_bytes")).alias("bits_per_byte"),
        )
    )


def score_documents(
    docs_df: DataFrame,
    training: Column,
    depth: int = 5,
    head_words: int = 1 << 18,
    head_grams: int = 1 << 20,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score the full text of every row.

    Each text is ASCII-lowercased, split into words and terminated with an end-of-text marker. Each result row has:

    - ``doc_id`` and ``training``;
    - ``score``, the text's log10 probability under context-tree weighting with ``depth`` bytes of context,
      and its code length as ``bits_per_byte`` over ``n_bytes``;
    - ``base_score``, its log10 probability under the add-0.1 unigram model of the ``train_tokens`` training
      tokens, and its ``n_tokens``, of which ``n_known`` occur in training.

    ``head_words`` and ``head_grams`` limit the broadcast table sizes and do not affect the result. A null text
    is treated as empty, so only its end-of-text marker is scored. A null ``training`` is treated as false.
    Duplicate rows are each counted and scored. With no training data, each byte costs 8 bits. An empty corpus
    returns no rows.
    """
    if not context_tree.MIN_DEPTH <= depth <= context_tree.MAX_DEPTH:
        raise ValueError(
            f"depth must be from {context_tree.MIN_DEPTH} to {context_tree.MAX_DEPTH}"
        )
    corpus.use_small_batches(docs_df.sparkSession)
    is_training = coalesce(training, lit(False)).alias("training")
    texts_df = docs_df.select(
        col("doc_id").cast("long"), is_training, corpus.text_or_empty()
    )
    with work_scope() as keep:
        return keep(_score_texts(texts_df, depth, head_words, head_grams))
