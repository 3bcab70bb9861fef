"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle).

A profile lists the top character n-grams of a text or language in descending order of frequency. Each document
is assigned the language whose profile has the smallest out-of-place distance. Prediction requires no shuffle.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import partial
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from desklake.llm import batches, corpus

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_CHUNK_BYTES, _CHUNK_ROWS = 1 << 17, 512
_SPACE = 0x20
_NGRAM_BITS = np.uint64(32)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageProfiles:
    """The 32-bit hashes of each language's ``size`` most frequent n-grams of 1 to ``max_n`` characters."""

    grams: dict[str, list[int]]
    size: int
    max_n: int


class _CharNormalizer:
    """Lowercases letters and combining marks and maps other characters to a space, using a lazy lookup table."""

    def __init__(self):
        self.folded = np.zeros(0x110000, np.uint32)
        self.is_letter = np.zeros(0x110000, bool)

    def fold(self, code_points: np.ndarray) -> np.ndarray:
        normalized = self.folded[code_points]
        if normalized.all():
            return normalized
        for code_point in np.unique(code_points[normalized == 0]).tolist():
            category = unicodedata.category(chr(code_point))[0]
            self.folded[code_point] = (
                ord(chr(code_point).lower()[0]) if category in "LM" else _SPACE
            )
            self.is_letter[code_point] = category == "L"
        return self.folded[code_points]


def _count_ngrams(
    texts: pa.Array, normalizer: _CharNormalizer, max_n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ``row << 32 | gram`` keys, their counts, and a mask of rows containing a letter.

    Words are padded with a space on both sides, and n-grams never cross word boundaries.
    """
    code_points, offsets = batches.to_code_points(
        [f" {text} " for text in texts.to_pylist()]
    )
    normalized = normalizer.fold(code_points)
    has_letter = np.logical_or.reduceat(normalizer.is_letter[code_points], offsets[:-1])
    row_keys = batches.run_indices(offsets).astype(np.uint64) << _NGRAM_BITS
    non_space = normalized != _SPACE
    ngrams = normalized * _HASH_MULTIPLIER
    is_valid = non_space
    keys = []
    for n in range(1, max_n + 1):
        if n > 1:
            ngrams = (
                (ngrams ^ (ngrams >> np.uint32(15)))[:-1] + normalized[n - 1 :]
            ) * _HASH_MULTIPLIER
            is_valid = (
                non_space[:-1] | non_space[1:]
                if n == 2
                else is_valid[:-1] & non_space[n - 2 : -1]
            )
        keys.append((row_keys[: len(ngrams)] | ngrams)[is_valid])
    keys = np.concatenate(keys)
    keys.sort()
    runs = batches.run_offsets(keys)
    return keys[runs[:-1]], np.diff(runs), has_letter


def _rank_ngrams(
    keys: np.ndarray, counts: np.ndarray, rows: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated profiles of all rows and the length of each. Ties in count are broken by hash."""
    bounds = np.searchsorted(keys, np.arange(rows + 1, dtype=np.uint64) << _NGRAM_BITS)
    # A chunk has either few rows or few characters, so the row index and count fit together in 32 bits.
    count_bits = np.uint64(32 - (rows - 1).bit_length())
    inverted_counts = (np.uint64(1) << count_bits) - counts.astype(np.uint64)
    ranked = (
        (keys >> _NGRAM_BITS << count_bits | inverted_counts) << _NGRAM_BITS
    ) | keys.astype(np.uint32)
    ranked.sort()
    lengths = np.minimum(np.diff(bounds), size)
    return (
        ranked[
            np.repeat(bounds[:-1], lengths) + batches.positions_in_runs(lengths)
        ].astype(np.uint32),
        lengths,
    )


def _count_ngrams_by_language(
    rows: Iterator[pa.RecordBatch], max_n: int
) -> Iterator[pa.RecordBatch]:
    normalizer = _CharNormalizer()
    for batch in batches.chunk_by_text_bytes(rows, 32 * _CHUNK_BYTES):
        partial_counts = []
        for chunk in batches.chunk_by_text_bytes([batch], _CHUNK_BYTES, _CHUNK_ROWS):
            keys, counts, _ = _count_ngrams(chunk["text"], normalizer, max_n)
            ngrams = keys.astype(np.uint32).astype(np.int64)
            partial_counts.append(
                pa.table(
                    {
                        "lang": chunk["lang"].take(keys >> _NGRAM_BITS),
                        "gram": ngrams,
                        "n": counts,
                    }
                )
            )
        totals = (
            pa.concat_tables(partial_counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from totals.select(["lang", "gram", "n_sum"]).to_batches()


def fit_profiles(
    docs: DataFrame, size: int = 400, max_n: int = 4, sample_per_language: int = 4000
) -> LanguageProfiles:
    """Fit a profile for each ``lang`` from the ``text`` of about ``sample_per_language`` of its documents.

    Languages with fewer documents use all of them. Documents are sampled by a hash of ``doc_id``, and texts
    are deduplicated within each language. Rows with no label or no letters do not contribute.
    """
    sample_key = (pmod(xxhash64("doc_id"), 2**40) / 2**40).alias("lot")
    labelled = docs.select(
        col("lang").cast("string"), sample_key, corpus.text_or_empty()
    ).where("lang IS NOT NULL")
    doc_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    fractions = pd.DataFrame(
        [(lang, sample_per_language / count) for lang, count in doc_counts],
        columns=["lang", "share"],
    )
    fractions = docs.sparkSession.createDataFrame(
        pa.Table.from_pandas(fractions), "lang string, share double"
    )
    sample = labelled.join(broadcast(fractions), "lang").where("lot < share")
    texts = sample.select("lang", "text").distinct()
    counts = texts.mapInArrow(
        partial(_count_ngrams_by_language, max_n=max_n),
        "lang string, gram long, n_sum long",
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n_sum").alias("n"))
    ranked = totals.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    )
    ngrams_by_lang: dict[str, list[int]] = {}
    for lang, _, ngram in sorted(
        ranked.where(col("rank") <= size).select("lang", "rank", "gram").collect()
    ):
        ngrams_by_lang.setdefault(lang, []).append(ngram)
    return LanguageProfiles(ngrams_by_lang, size, max_n)


class _Classifier:
    """Classifies texts using a lookup table of each known n-gram's rank in each language."""

    def __init__(self, profiles: LanguageProfiles):
        self.profiles = profiles
        self.alphabet = _CharNormalizer()
        self.names = pa.array([*profiles.grams, UNDETERMINED])
        self.known = pd.Index(
            np.unique(np.array(sum(profiles.grams.values(), []), np.uint32))
        )
        # The default rank of 2 * size always incurs the maximum penalty. The last column is for unknown n-grams.
        self.ranks = np.full(
            (len(self.names), len(self.known) + 1), 2 * profiles.size, np.int32
        )
        for ranks, ngrams in zip(self.ranks, profiles.grams.values()):
            ranks[self.known.get_indexer(np.array(ngrams, np.uint32))] = np.arange(
                len(ngrams)
            )

    def classify(self, texts: pa.Array) -> pa.StructArray:
        size = self.profiles.size
        keys, counts, has_letter = _count_ngrams(
            texts, self.alphabet, self.profiles.max_n
        )
        ngrams, lengths = _rank_ngrams(keys, counts, len(texts), size)
        ngram_idx = self.known.get_indexer(ngrams)
        doc_ranks = batches.positions_in_runs(lengths)
        offsets = batches.lengths_to_offsets(lengths)
        distances = np.array(
            [
                batches.run_sums(
                    np.minimum(abs(ranks[ngram_idx] - doc_ranks), size), offsets
                )
                for ranks in self.ranks
            ]
        )
        best = np.where(has_letter, distances.argmin(axis=0), len(self.names) - 1)
        score = np.where(
            has_letter, 1 - distances.min(axis=0) / (size * np.maximum(lengths, 1)), 0.0
        )
        return pa.StructArray.from_arrays(
            [pc.take(self.names, best), pa.array(score)], ["lang_pred", "score"]
        )


def _predict_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``lang_pred`` and ``score``. Only the text is sent to Python."""

    def predict(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(profiles)
        for texts in text_batches:
            chunks = batches.chunk_by_text_bytes(
                [pa.record_batch({"text": texts})], _CHUNK_BYTES, _CHUNK_ROWS
            )
            yield pa.concat_arrays(
                [classifier.classify(chunk["text"]) for chunk in chunks]
            )

    # Mark the UDF nondeterministic so the optimizer does not copy it into a downstream filter and run it twice.
    predict_udf = arrow_udf(
        predict, "lang_pred string, score double"
    ).asNondeterministic()
    return docs.select(
        struct("*").alias("doc"), predict_udf(corpus.text_or_empty()).alias("guess")
    ).select("doc", "guess.*")


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1, based only on its full text.

    The score is 1 minus the out-of-place distance normalized by its maximum possible value. Ties are broken
    by language name. Null texts and texts with no letters get ``und`` and a score of 0, as do all texts if
    ``profiles`` has no languages. Duplicate rows are preserved, and an empty input returns no rows.
    """
    return _predict_languages(docs.select("doc_id", "text"), profiles).select(
        "doc.doc_id", "lang_pred", "score"
    )


def filter_identified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.05
) -> DataFrame:
    """Return the rows of ``docs`` identified as a known language, with ``lang`` set to the prediction.

    Texts with no letters, or that score below ``min_score`` against every profile, are dropped.
    """
    identified = _predict_languages(docs, profiles).where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    return identified.select(
        col("doc").withField("lang", col("lang_pred")).alias("doc")
    ).select("doc.*")
