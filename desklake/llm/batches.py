"""Array helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunk_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, max_size: int, max_rows: int = 1 << 16
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks whose row sizes sum to at most ``max_size``. An oversized row gets its own chunk."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < batch.num_rows:
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right"))
            - 1
            - start
        )
        num_rows = min(max(rows_within_limit, 1), max_rows)
        yield batch.slice(start, num_rows)
        start += num_rows
        # Arrow's pool would otherwise retain the previous chunk's freed memory, leaving it unavailable to NumPy.
        pa.default_memory_pool().release_unused()


def chunk_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 1 << 16
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte length of ``text`` to bound the size of the arrays a task builds from it."""
    for batch in batches:
        yield from chunk_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), max_bytes, max_rows
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each contiguous run. Empty runs sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points and per-text offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and per-text offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if is_nonempty.all():
        return words, offsets
    return words.filter(is_nonempty), offsets - np.searchsorted(
        np.flatnonzero(~is_nonempty), offsets
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each run of words into a space-separated string."""
    return pc.binary_join(to_list_array(offsets, words), pa.scalar(" ", words.type))
