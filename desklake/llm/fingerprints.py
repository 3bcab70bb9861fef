"""Document fingerprinting with polynomial prefix hashes (Rabin-Karp).

A single pass over a text computes the hash of every prefix. Any span can then be hashed in constant time,
and the longest common extension of two positions is found by binary search. The prefix arrays are local
to each task; only a few numbers per document are returned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from desklake.llm import batches, corpus

# Three primes below 2**31, each with its own base. Their residues combine into a 93-bit hash.
MODULI = (2147483647, 2147483629, 2147483587)
BASES = (1103515245, 1664525011, 1234567891)
# Minimum match length in code points outside the common prefix and suffix. Shorter spans match by chance.
MIN_SPAN = 16

_BLOCK_SIZE = 1 << 15
_CHUNK_BYTES = 1 << 21


def _fast_mod(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute ``values % modulus`` using floor division, which is several times faster in NumPy."""
    return values - values // modulus * modulus


def _build_power_table(base: int, modulus: int, count: int) -> np.ndarray:
    table = np.ones(1, np.uint64)
    while len(table) < count:
        table = np.concatenate(
            [table, _fast_mod(table * pow(base, len(table), modulus), modulus)]
        )
    return table


class _ModularPrefixSums:
    """Prefix sums of ``(code point + 1) * base ** position`` under a single modulus."""

    def __init__(self, code_points: np.ndarray, base: int, modulus: int):
        self.modulus = modulus
        self.prefix = np.zeros(len(code_points) + 1, np.uint32)
        powers = _build_power_table(base, modulus, _BLOCK_SIZE)
        stride = pow(base, _BLOCK_SIZE, modulus)
        for offset in range(0, len(code_points), _BLOCK_SIZE):
            block = code_points[offset : offset + _BLOCK_SIZE] + 1
            sums = (
                np.cumsum(_fast_mod(powers[: len(block)] * block, modulus))
                + self.prefix[offset]
            )
            self.prefix[offset + 1 : offset + 1 + len(block)] = _fast_mod(sums, modulus)
            powers = _fast_mod(powers * stride, modulus)
        self._back_within = _build_power_table(
            pow(base, -1, modulus), modulus, _BLOCK_SIZE
        )
        self._back_blocks = _build_power_table(
            pow(stride, -1, modulus), modulus, len(code_points) // _BLOCK_SIZE + 1
        )

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        shifted = (
            self.prefix[starts + lengths].astype(np.uint64)
            + self.modulus
            - self.prefix[starts]
        )
        inverse_powers = _fast_mod(
            self._back_blocks[starts // _BLOCK_SIZE]
            * self._back_within[starts % _BLOCK_SIZE],
            self.modulus,
        )
        return _fast_mod(shifted * inverse_powers, self.modulus)


class PrefixHashes:
    """Prefix hash arrays over concatenated texts. Text ``i`` starts at position ``starts[i]``.

    All methods are vectorized. Positions and lengths are arrays, measured in code points.
    """

    def __init__(self, texts: list[str]):
        code_points, offsets = batches.to_code_points(texts)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self._residues = [
            _ModularPrefixSums(code_points, base, modulus)
            for base, modulus in zip(BASES, MODULI)
        ]

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one row of residues per span. The hash depends only on the span's content, not its position."""
        return np.stack(
            [residues.spans(starts, lengths) for residues in self._residues], axis=1
        )

    def equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return whether the spans starting at ``left`` and ``right`` have equal hashes."""
        return (
            self.span_hashes(left, lengths) == self.span_hashes(right, lengths)
        ).all(axis=1)

    def common_extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_lengths: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension of two positions, forward or backward, capped at ``max_lengths``."""
        low = np.zeros_like(max_lengths)
        high = max_lengths
        while (low < high).any():
            mid = (low + high + 1) // 2
            is_equal = self.equal(left - mid * backward, right - mid * backward, mid)
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid - 1)
        return low

    def shared_lengths(
        self,
        text_pairs: np.ndarray,
        prefix_len: np.ndarray,
        suffix_len: np.ndarray,
        span_len: int,
    ) -> np.ndarray:
        """Count each text's code points covered by the pair's common prefix, common suffix or a shared span.

        ``text_pairs`` holds two rows of text indices, one column per pair. Spans are matched at every offset, so
        longer matches are fully covered. A prefilter on a single residue discards spans that have no match or
        cannot add coverage beyond the common prefix and suffix.
        """
        table_size = 1 << int(8 * self.lengths[text_pairs].sum()).bit_length()
        sides = []
        for side in text_pairs:
            counts = np.maximum(self.lengths[side] - span_len + 1, 0)
            pair_idx = np.repeat(np.arange(len(side)), counts)
            offsets = batches.positions_in_runs(counts)
            in_middle = (offsets + span_len > prefix_len[pair_idx]) & (
                offsets < (self.lengths[side] - suffix_len)[pair_idx]
            )
            positions = self.starts[side][pair_idx] + offsets
            slots = (
                self._residues[0].spans(positions, span_len).view(np.int64)
                + pair_idx * BASES[0]
            ) & (table_size - 1)
            seen = np.zeros(table_size, np.uint8)
            seen[slots] = 1
            seen[slots[in_middle]] = 2
            sides.append((pair_idx, positions, slots, in_middle, seen))
        candidates = []
        for (pair_idx, positions, slots, in_middle, _), (*_, seen) in zip(
            sides, sides[::-1]
        ):
            is_candidate = seen[slots] + in_middle > 1
            candidates.append(
                np.stack([pair_idx[is_candidate], positions[is_candidate]])
            )
        pair_idx, positions = np.hstack(candidates)
        hashes = self.span_hashes(positions, span_len).view(np.int64)
        keys = np.stack(
            [pair_idx << 31 | hashes[:, 0], hashes[:, 1] << 31 | hashes[:, 2]]
        )
        order = np.lexsort(keys)
        group_ids = np.cumsum(np.diff(keys[:, order], prepend=-1).any(axis=0))
        is_right = order >= candidates[0].shape[1]
        shared = []
        for side, side_mask in zip(text_pairs, (~is_right, is_right)):
            matched = np.sort(
                order[
                    side_mask
                    & (
                        np.bincount(
                            group_ids[~side_mask], minlength=len(group_ids) + 1
                        )[group_ids]
                        > 0
                    )
                ]
            )
            row_idx = pair_idx[matched]
            starts = positions[matched]
            ends = np.minimum(
                starts + span_len,
                (self.starts[side] + self.lengths[side] - suffix_len)[row_idx],
            )
            ends[:-1] = np.minimum(ends[:-1], starts[1:])
            added = np.maximum(
                ends - np.maximum(starts, (self.starts[side] + prefix_len)[row_idx]), 0
            )
            shared.append(
                prefix_len
                + suffix_len
                + np.bincount(row_idx, added, len(side)).astype(np.int64)
            )
        return np.stack(shared)

    def fingerprints(self) -> list[str]:
        """Encode each text's length and residues as 32 hexadecimal digits."""
        fields = np.column_stack(
            [
                self.lengths.astype(np.uint64),
                self.span_hashes(self.starts, self.lengths),
            ]
        )
        return [row.tobytes().hex() for row in fields.astype(">u4")]


def _hash_text_chunks(
    rows: Iterator[pa.RecordBatch], text_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, PrefixHashes]]:
    """Yield each chunk of rows without its text columns, along with their prefix hashes in column-major order."""
    for batch in rows:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in text_cols
        )
        for chunk in batches.chunk_by_size(batch, sizes, _CHUNK_BYTES):
            yield chunk.drop_columns(list(text_cols)), PrefixHashes(
                [text for name in text_cols for text in chunk[name].to_pylist()]
            )


def _compare_batches(
    rows: Iterator[pa.RecordBatch], others: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for chunk, hashes in _hash_text_chunks(rows, ["text", *others]):
        n_rows = len(hashes.starts) // (len(others) + 1)
        fingerprints = pa.array(hashes.fingerprints())
        starts = hashes.starts.reshape(-1, n_rows)
        lengths = hashes.lengths.reshape(-1, n_rows)
        columns = {"n_chars": lengths[0], "fingerprint": fingerprints[:n_rows]}
        for k, name in enumerate(others, 1):
            min_len = np.minimum(lengths[0], lengths[k])
            max_len = np.maximum(lengths[0], lengths[k])
            prefix_len = hashes.common_extension(starts[0], starts[k], min_len)
            suffix_len = hashes.common_extension(
                starts[0] + lengths[0],
                starts[k] + lengths[k],
                min_len - prefix_len,
                True,
            )
            columns[f"{name}_fingerprint"] = fingerprints[k * n_rows : (k + 1) * n_rows]
            columns[f"{name}_prefix"], columns[f"{name}_suffix"] = (
                prefix_len,
                suffix_len,
            )
            pairs = np.arange(n_rows) + np.array([[0], [k * n_rows]])
            shared = hashes.shared_lengths(pairs, prefix_len, suffix_len, MIN_SPAN).min(
                axis=0
            )
            columns[f"near_{name}"] = np.where(
                max_len > 0, shared / np.maximum(max_len, 1), 1.0
            )
        yield pa.record_batch(
            {**dict(zip(chunk.column_names, chunk.columns)), **columns}
        )


def fingerprint_texts(
    docs: DataFrame, others: Sequence[str] = (), keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with the text columns listed in ``others``.

    The result contains ``keep_cols``, ``n_chars`` and ``fingerprint``. Each column ``x`` in ``others`` adds:
    ``x_fingerprint``; ``x_prefix`` and ``x_suffix``, the lengths in code points of the common prefix and the
    non-overlapping common suffix; and ``near_x``, the shared code points as a fraction of the longer text.
    Shared code points include that prefix and suffix, plus every span of at least ``MIN_SPAN`` that occurs
    anywhere in the other text. They are counted in both texts and the minimum is used, so repeating a passage
    does not inflate the similarity.

    Null texts are treated as empty, and two empty texts have similarity 1. Texts are never truncated. Each
    input row produces one output row, with no shuffle, and an empty input returns no rows.
    """
    texts = docs.select(
        *keep_cols, *[corpus.text_or_empty(name) for name in ("text", *others)]
    )
    fields = [f"`{name}` {dtype}" for name, dtype in texts.dtypes[: len(keep_cols)]] + [
        "n_chars long",
        "fingerprint string",
    ]
    for name in others:
        fields += [
            f"`{name}_fingerprint` string",
            f"`{name}_prefix` long",
            f"`{name}_suffix` long",
            f"`near_{name}` double",
        ]
    return texts.mapInArrow(
        partial(_compare_batches, others=list(others)), ", ".join(fields)
    )


def _common_extension_batches(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk, hashes in _hash_text_chunks(rows, ["text", "other"]):
        starts = hashes.starts.reshape(2, -1)
        lengths = hashes.lengths.reshape(2, -1)
        offset_pairs = chunk["places"]
        row_idx = pc.list_parent_indices(offset_pairs).to_numpy()
        offsets = np.array(
            [
                field.fill_null(-1).to_numpy()
                for field in offset_pairs.flatten().flatten()
            ]
        )
        in_bounds = ((offsets >= 0) & (offsets <= lengths[:, row_idx])).all(axis=0)
        left, right = starts[:, row_idx] + offsets * in_bounds
        match_lengths = hashes.common_extension(
            left, right, (lengths[:, row_idx] - offsets).min(axis=0) * in_bounds
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_idx),
                "at": offsets[0],
                "other_at": offsets[1],
                "length": match_lengths,
            }
        )


def common_extensions(
    docs: DataFrame, other_col: str, offset_pairs: Column
) -> DataFrame:
    """Compute the longest common extension of ``text`` and ``other_col`` for each pair in an array of offset pairs.

    Returns one row per pair: ``doc_id``, ``at``, ``other_at`` and ``length``. Two spans of ``n`` code points
    are equal if ``length`` is at least ``n``. Offsets are zero-based; a null or out-of-bounds offset gives length 0.
    """
    queries = docs.select(
        col("doc_id").cast("long"),
        corpus.text_or_empty(),
        corpus.text_or_empty(other_col).alias("other"),
        offset_pairs.cast("array<struct<at: long, other_at: long>>").alias("places"),
    )
    return queries.mapInArrow(
        _common_extension_batches, "doc_id long, at long, other_at long, length long"
    )
