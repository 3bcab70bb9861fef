"""Read and write token ids as ORC files sorted by document id.

A dataset is a directory of shards, each a single ORC file covering a range of document ids, plus a small table
of shard sizes. ORC stores the token ids and counts with integer run-length encoding, in stripes that can be read
in parallel. The row index and a Bloom filter on ``doc_id`` let a point lookup skip every file, stripe and row
group except the one containing the document.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length
from tokenizers import Tokenizer

from desklake.functions.search import bisect_right
from desklake.llm import batches, corpus
from desklake.llm.ranges import compute_range_bounds, exclusive_running_sum
from desklake.sources.lookup import broadcast_if_small

_ROW_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = "shard int, documents long, tokens long, first_token long"
_CHUNK_BYTES = 1 << 23
_MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_BATCH = 1 << 13


def default_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Encoder:
    """Encodes texts, caching token ids per distinct word if the tokenizer handles words independently."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        probe = " It's  2 words,\tthen\r\nmore\x0b\x0c. "
        self._by_word = (
            self._encode([probe]).values == self._encode(probe.split()).values
        )
        self._words, self._ids = pa.array([], pa.string()), self._encode([])

    def _encode(self, texts: list[str]) -> pa.ListArray:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        offsets = batches.lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64, len(ids))
        )
        return batches.to_list_array(
            offsets, np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
        )

    def _lookup(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct word. The cache never evicts, since frequent words appear early."""
        positions = pc.index_in(self._words, value_set=distinct_words)
        cache_hits = np.flatnonzero(positions.is_valid().to_numpy(zero_copy_only=False))
        indices = np.full(len(distinct_words), -1)
        indices[positions.drop_null().to_numpy()] = cache_hits
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        encoded = [
            self._encode(new_words[i : i + _WORDS_PER_BATCH].to_pylist())
            for i in range(0, len(new_words), _WORDS_PER_BATCH)
        ]
        ids = pa.concat_arrays([self._ids, *encoded])
        if len(self._words) < _MAX_CACHED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        if not self._by_word:
            ids = pa.concat_arrays([self._encode([text.as_py()]) for text in texts])
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words, offsets = batches.split_words(texts.cast(pa.string()))
        dict_encoded = words.dictionary_encode()
        ids = self._lookup(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]


def _encode_shard(
    rows: Iterator[pa.RecordBatch], definition: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder, tokens_written = None, 0
    for chunk in batches.chunk_by_text_bytes(rows, _CHUNK_BYTES):
        encoder = encoder or _Encoder(definition.value)
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        columns = [
            chunk["doc_id"],
            chunk["shard"],
            tokens_written + offsets[:-1],
            np.diff(offsets),
            batches.to_list_array(offsets, ids),
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "shard", "offset", "n_tokens", "ids"]
        )
        tokens_written += int(offsets[-1])


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 256 << 20,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and write the dataset to a new directory.

    Each shard covers about ``shard_bytes`` of text, or less if needed to use all cores. Texts are shuffled once,
    and the token ids are written without another shuffle. The shard table is written last, so a readable
    dataset is always complete.

    Null or empty text encodes to just ``end_id``, and texts are never truncated. Duplicate rows are preserved.
    Rows with the same id are sorted by text, and null ids sort last. An empty corpus produces an empty dataset.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), corpus.text_or_empty())
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        -(-total_bytes // shard_bytes), spark.sparkContext.defaultParallelism
    )
    bounds = compute_range_bounds(texts, corpus.id_sort_key(), num_shards)
    partitioned = texts.withColumn(
        "shard", bisect_right(corpus.id_sort_key(), bounds)
    ).repartitionById(len(bounds) + 1, "shard")
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))
    encoded = partitioned.sortWithinPartitions(corpus.id_sort_key(), "text").mapInArrow(
        partial(_encode_shard, definition=definition, end_id=end_id), _ROW_SCHEMA
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1000,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded.write.options(**orc_options).orc(f"{dataset_dir}/tokens")

    tokens = spark.read.schema(_ROW_SCHEMA).orc(f"{dataset_dir}/tokens")
    shard_sizes = tokens.groupBy("shard").agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    shard_sizes.withColumn(
        "first_token", exclusive_running_sum("tokens", Window.orderBy("shard"))
    ).write.orc(f"{dataset_dir}/shards")


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``n_tokens``, ``ids`` and global token offset (``start``).

    Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters.
    """
    shards = broadcast_if_small(
        spark.read.schema(_SHARD_SCHEMA).orc(f"{dataset_dir}/shards")
    )
    tokens = (
        spark.read.schema(_ROW_SCHEMA)
        .orc(f"{dataset_dir}/tokens")
        .join(shards, "shard")
    )
    return tokens.select(
        "doc_id", (col("first_token") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def _checksum_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        ids, offsets = batch["ids"].values.to_numpy().view("<u4"), batch[
            "ids"
        ].offsets.to_numpy().astype(np.int64)
        checksums = np.fromiter(
            (zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])),
            np.int64,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start": batch["start"],
                "n_tokens": np.diff(offsets),
                "ids_crc32": checksums,
            }
        )


def compute_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids encoded as little-endian 32-bit integers."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return tokens.select("doc_id", "start", "ids").mapInArrow(_checksum_batches, schema)
