"""Detect benchmark contamination in documents using only DataFrame operations.

1. Slide a window over each document, one word at a time, and compute a 64-bit SimHash of each window.
2. Split each fingerprint into four 16-bit blocks. Two fingerprints within the Hamming radius nearly match in at
   least one block, so an equi-join against an index of item blocks and their near variants finds every such pair.
3. If a matched window has the same words as the item's, score every passage containing it by exact weighted
   shingle overlap.

Windows are one shingle long, because edits can break every longer window in a copy that still meets the threshold.
Each item is indexed by enough of its highest-weighted shingles that the remaining weight is below the threshold.
Any passage that meets the threshold therefore contains an unmodified indexed window, so there are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from desklake.functions.search import long_array
from desklake.llm import corpus
from desklake.llm.simhash import hamming_ball
from desklake.llm.window_simhash import with_window_fingerprints
from desklake.sources.lookup import broadcast_if_small, get_broadcast_row_limit
from desklake.sources.scratch import materialize, work_scope

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_BLOCKS, _BLOCK_BITS = 4, 16
_SEGMENT_WORDS = 9216
_SEGMENT_KEYS = ["doc_id", "text_key", "segment"]
_DOC_ITEM_KEYS = ["doc_id", "text_key", "item"]
_ROUNDING_DIGITS = 9


def _tokens() -> Column:
    return regexp_extract_all(lower(corpus.text_or_empty()), lit(_TOKEN_PATTERN), 0)


def _with_block_keys(df: DataFrame) -> DataFrame:
    """Explode fingerprints into blocks, with a ``probe`` join key packing window length, block offset and bits."""
    bits = f"shiftrightunsigned(fingerprint, shift) & {(1 << _BLOCK_BITS) - 1}"
    blocks = df.withColumn("shift", explode(lit(list(range(0, 64, _BLOCK_BITS)))))
    return blocks.withColumn(
        "probe", expr(f"shiftleft(shiftleft(shape, 6) | shift, {_BLOCK_BITS}) | {bits}")
    )


def _shingles(length: Column) -> Column:
    """Return all shingles of the given length from the ``words`` column, including duplicates."""
    starts = sequence(lit(1), greatest(size("words") - length + 1, lit(1)))
    return transform(
        starts, lambda start: concat_ws(" ", F.slice("words", start, length))
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Tokenize benchmark items and drop those with no words.

    ``item`` is a hash of the words. ``extent`` is the passage length in words, padded to allow for insertions.
    """
    tokenized = benchmark.select("item_id", _tokens().alias("words")).filter(
        "size(words) > 0"
    )
    length = size("words")
    return tokenized.distinct().select(
        "item_id",
        "words",
        xxhash64("words").alias("item"),
        least(length, lit(shingle_words)).alias("shingle_words"),
        (length + 2 * ceil(length * (1 - threshold))).cast("int").alias("extent"),
    )


def _build_index(
    weights: DataFrame, window_sizes: list[int], radius: int, threshold: float
) -> DataFrame:
    """Index enough shingles per item that any leak must contain at least one.

    Each shingle is stored under all the block keys needed to match fingerprints within the Hamming radius.
    """
    by_weight = Window.partitionBy("item").orderBy(
        desc("share"), desc(F.length("shingle")), "shingle"
    )
    weight = col("in_item") * col("share")
    ranked = weights.withColumn("remaining", 1 - F.sum(weight).over(by_weight) + weight)
    top_shingles = ranked.filter(col("remaining") >= threshold - 10**-_ROUNDING_DIGITS)
    fingerprints = with_window_fingerprints(
        top_shingles, split("shingle", " "), window_sizes
    ).filter("shape = shingle_words")
    flip_masks = long_array(hamming_ball(_BLOCK_BITS, radius // _BLOCKS))
    keyed = _with_block_keys(fingerprints).withColumn("flip", explode(flip_masks))
    return keyed.selectExpr(
        "probe ^ flip AS key", "fingerprint AS item_print", "item", "extent", "shingle"
    )


def _split_into_segments(docs: DataFrame, overlap: int) -> DataFrame:
    """Split documents into segments whose ``words`` start at ``origin`` and include ``overlap`` extra on each side."""
    starts = f"explode(sequence(0, greatest(size(tokens) - 1, 0), {_SEGMENT_WORDS})) AS segment"
    tokenized = docs.select(
        "doc_id", corpus.text_key(), _tokens().alias("tokens")
    ).selectExpr("*", starts)
    return tokenized.selectExpr(
        *_SEGMENT_KEYS,
        "size(tokens) AS doc_words",
        f"greatest(segment - {overlap}, 0) AS origin",
        f"least(segment, {overlap}) AS skipped",
        f"slice(tokens, greatest(segment - {overlap}, 0) + 1, {_SEGMENT_WORDS + 2 * overlap}) AS words",
    )


def _fingerprint_windows(
    segments: DataFrame, window_sizes: list[int], overlap: int
) -> DataFrame:
    """Compute each sliding window's ``fingerprint`` and its offset ``at`` in the segment's ``words``."""
    windows = with_window_fingerprints(
        segments,
        F.slice("words", col("skipped") + 1, _SEGMENT_WORDS + overlap),
        window_sizes,
    )
    return windows.filter(col("at") < _SEGMENT_WORDS).withColumn(
        "at", col("skipped") + col("at")
    )


def _probe_index(fingerprints: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    join_condition = expr(
        f"probe = key AND bit_count(fingerprint ^ item_print) <= {radius}"
    )
    return _with_block_keys(fingerprints).join(index, join_condition)


def _probe_index_with_shuffle(
    segments: DataFrame, windows: DataFrame, index: DataFrame, radius: int
) -> DataFrame:
    """Probe an index of any size, deduplicating fingerprints first so repeated text cannot skew a join key."""
    fingerprint_keys = ["shape", "fingerprint"]
    item_cols = ["item", "item_print", "extent", "shingle"]
    with work_scope() as keep:
        windows = materialize(windows.select(*_SEGMENT_KEYS, "at", *fingerprint_keys))
        hits = _probe_index(windows.select(*fingerprint_keys).distinct(), index, radius)
        distinct_hits = materialize(
            hits.select(*fingerprint_keys, *item_cols).distinct()
        )
        segment_key = struct(*_SEGMENT_KEYS).alias("owner")
        matches = keep(
            windows.join(distinct_hits, fingerprint_keys)
            .select(segment_key, *fingerprint_keys, "at", *item_cols)
            .distinct()
        )
    return segments.withColumn("owner", struct(*_SEGMENT_KEYS)).join(
        broadcast_if_small(matches), "owner"
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, weights: DataFrame, radius: int, threshold: float
) -> DataFrame:
    """Return the ``words`` around each match of an ``item``'s indexed window, starting at ``first_word``.

    These words cover every passage containing the window. An index within the broadcast limit is broadcast,
    which takes one corpus scan and no shuffle. A larger index is shuffle-joined with the window fingerprints,
    and a second scan fetches the words for each hit.
    """
    window_sizes, overlap = items.agg(
        collect_set("shingle_words"), zeroifnull(F.max("extent"))
    ).first()
    index = materialize(_build_index(weights, window_sizes or [1], radius, threshold))
    segments = _split_into_segments(docs, overlap)
    windows = _fingerprint_windows(segments, window_sizes or [1], overlap)
    if index.count() <= get_broadcast_row_limit(docs.sparkSession):
        hits = _probe_index(windows, broadcast(index), radius)
    else:
        hits = _probe_index_with_shuffle(segments, windows, index, radius)
    # Common words cause many near matches. Every leak contains an unmodified window, so keep only exact matches.
    hits = hits.filter(
        "IF(fingerprint = item_print, concat_ws(' ', slice(words, at + 1, shape)), NULL) = shingle"
    )
    return hits.withColumn("lead", expr("least(at, extent - shape)")).selectExpr(
        *_DOC_ITEM_KEYS,
        "doc_words",
        "shape",
        "origin + at - lead AS first_word",
        "slice(words, at - lead + 1, lead + extent) AS words",
    )


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Count each shingle per item and compute the normalized weight of a single occurrence.

    Shingles are weighted by inverse document frequency (IDF) across items, so phrasing shared by many
    questions contributes little.
    """
    item_cols = ["item", "shingle_words", "extent"]
    shingled = items.select(
        *item_cols, explode(_shingles(col("shingle_words"))).alias("shingle")
    )
    counts = shingled.groupBy(*item_cols, "shingle").agg(count("*").alias("in_item"))
    idf = counts.groupBy("shingle").agg(
        log1p(items.count() / count("*")).alias("rarity")
    )
    total_weight = F.sum(col("in_item") * col("rarity")).over(
        Window.partitionBy("item")
    )
    return counts.join(idf, "shingle").select(
        *item_cols, "shingle", "in_item", (col("rarity") / total_weight).alias("share")
    )


def _select_best_passages(matches: DataFrame, threshold: float) -> DataFrame:
    """Select the ``best`` passage meeting the threshold per document and item, given matched shingle positions.

    A shingle occurrence adds to the score of every passage containing it, unless earlier occurrences in that
    passage already reach the item's count. The start offsets of those passages form one contiguous range,
    so a running sum over the range boundaries (a sweep line) scores all passages.
    """
    shingle_keys = [*_DOC_ITEM_KEYS, "shingle"]
    occurrence_slot = row_number().over(
        Window.partitionBy(*shingle_keys).orderBy("place")
    ) % col("in_item")
    prev_position = lag("place").over(
        Window.partitionBy(*shingle_keys, "turn").orderBy("place")
    )
    ranges = (
        matches.repartition(*_DOC_ITEM_KEYS)
        .withColumn("turn", occurrence_slot)
        .withColumn("earlier", prev_position)
    )
    start_event = "struct(greatest(place + shingle_words - extent, earlier + 1) AS start, share AS change)"
    end_event = "struct(place + 1 AS start, -share AS change)"
    events = ranges.selectExpr(
        *_DOC_ITEM_KEYS,
        "doc_words",
        "extent",
        f"inline(array({start_event}, {end_event}))",
    )
    by_start = Window.partitionBy(*_DOC_ITEM_KEYS).orderBy("start")
    scored = events.withColumns(
        {
            "similarity": F.round(F.sum("change").over(by_start), _ROUNDING_DIGITS),
            "until": lead("start").over(by_start),
        }
    )
    verified = scored.filter(
        (col("until") > col("start")) & (col("similarity") >= threshold)
    )
    # Among adjacent passages with equal scores, pick the middle one so that the leak is centred.
    middle = expr("shiftright(start + until - 1, 1)")
    start = greatest(middle, lit(0))
    end = least(middle + col("extent"), col("doc_words"))
    passage = struct(
        "similarity", start.alias("first_word"), (end - start).alias("n_words")
    )
    return verified.groupBy(*_DOC_ITEM_KEYS).agg(
        max_by(passage, struct("similarity", -col("start"))).alias("best")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = 7,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per document and leaked item, with ``doc_id``, ``item_id``, ``similarity`` and the best passage.

    Words are lowercased runs of letters and digits. The passage spans ``n_words`` words starting at
    ``first_word``: the item's length plus padding on both sides for insertions. ``similarity`` is the weighted
    fraction of the item's shingles found in the passage, and is at least ``threshold``. Every passage that
    meets the threshold is detected, regardless of case, punctuation and edits. ``radius`` is the Hamming
    radius for fingerprint lookups and does not affect the result.

    Texts and items that are null or have no words never match. An item shorter than a shingle is treated as
    one shingle. Long documents are searched in full, in overlapping segments. Duplicate rows in either table
    count once, and identical items with different ids each get a row. An empty input returns no rows.
    """
    items_with_ids = materialize(
        _prepare_benchmark_items(benchmark, shingle_words, threshold)
    )
    items = materialize(items_with_ids.drop("item_id").dropDuplicates(["item"]))
    weights = materialize(_compute_shingle_weights(items))
    shingles = _find_candidates(docs, items, weights, radius, threshold).select(
        *_DOC_ITEM_KEYS,
        "doc_words",
        "first_word",
        posexplode(_shingles(col("shape"))).alias("at", "shingle"),
    )
    shingle_positions = shingles.selectExpr(
        *_DOC_ITEM_KEYS, "doc_words", "first_word + at AS place", "shingle"
    )
    # Join before deduplicating, so shingles that are not in the item are dropped ahead of the shuffle.
    matches = shingle_positions.join(
        broadcast_if_small(weights), ["item", "shingle"]
    ).distinct()
    leaks = _select_best_passages(matches, threshold)
    item_ids = broadcast_if_small(items_with_ids.select("item", "item_id"))
    return leaks.join(item_ids, "item").select(
        "doc_id", "item_id", "best.*", "text_key"
    )


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``similarity`` (or 0) per row of ``docs``."""
    leak_stats = leaks.groupBy("doc_id", "text_key").agg(
        count("*").alias("n"), F.max("similarity").alias("highest")
    )
    return corpus.join_document_attributes(
        docs.select("doc_id", "text"), leak_stats, "left"
    ).selectExpr(
        "doc.doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0L) AS n_items",
        "coalesce(highest, 0D) AS similarity",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, preserving all columns."""
    return corpus.join_document_attributes(
        docs, leaks.select("doc_id", "text_key").distinct(), "left_anti"
    ).select("doc.*")
