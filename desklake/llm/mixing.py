"""Mix sources according to target weights, using only DataFrame operations.

1. Concatenate each source's documents and split them into blocks with a fixed number of words.
2. Sample how many slots each source fills in each output shard.
3. Map each source's slots, in shard order, to a pseudorandom permutation of its block indexes, with a new
   permutation for each epoch.
4. Join slots to blocks on the block index.

Only sizes and indexes are shuffled until the texts are requested. All randomness comes from hashing the seed, so
reruns and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from desklake.llm import corpus
from desklake.llm.ranges import exclusive_running_sum, with_start_offset
from desklake.sources.lookup import broadcast_if_small
from desklake.sources.scratch import materialize

_SWAP_ROUNDS = 48
_DRAWS_PER_ROW = 4096


@dataclass(frozen=True)
class MixturePlan:
    """The sampling plan for a data mixture.

    ``documents`` has each input row's ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
    ``spans`` describes the contents of each ``shard`` and ``slot``: ``n_words`` words of a document starting at
    ``first_word``, placed at ``position`` and sampled in the source's given ``epoch``. All indexes are zero-based.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        join_keys = ["source_no", "start", "size"]
        sampled_counts_df = self.spans.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(sampled_counts_df, join_keys, "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0L) AS taken",
            "source",
        )

    def taken_documents(self, docs_df: DataFrame) -> DataFrame:
        """Return each row of ``docs_df`` once per epoch in which it is sampled, with the same columns.

        Fully sampled texts are unchanged. Other texts are replaced by their sampled words, joined by spaces.
        """
        epoch_spans_df = self.spans.groupBy(
            "source_no", "start", "epoch", "doc_id", "text_key", "source", "size"
        ).agg(
            sort_array(collect_list(struct("first_word", "n_words"))).alias("parts"),
            F.sum("n_words").alias("taken"),
        )
        joined_df = _join_distinct_documents(docs_df, epoch_spans_df).withColumn(
            "text", col("doc.text")
        )
        # The one-element array binds the words to a lambda variable, so each text is split once, not once per span.
        sampled_text = transform(
            array(corpus.words()), lambda words: _concat_word_spans(words, col("parts"))
        )[0]
        text = when(col("taken") == col("size"), col("text")).otherwise(sampled_text)
        return joined_df.select(col("doc").withField("text", text).alias("doc")).select(
            "doc.*"
        )

    def blocks(self, docs_df: DataFrame) -> DataFrame:
        """Build the mixture, returning the ``words`` and ``source`` for every ``shard`` and ``slot``."""
        doc_spans_df = self.spans.groupBy("doc_id", "text_key", "source").agg(
            collect_list(
                struct("shard", "slot", "position", "first_word", "n_words")
            ).alias("parts")
        )
        texts_df = _join_distinct_documents(docs_df, doc_spans_df).select(
            "source", "parts", "doc.text"
        )
        spans_df = texts_df.select(
            "source", "parts", corpus.words().alias("words")
        ).select("*", inline("parts"))
        span = struct(
            "position",
            F.slice("words", col("first_word") + 1, col("n_words")).alias("words"),
        )
        ordered_words = flatten(sort_array(collect_list(span))["words"])
        return spans_df.groupBy("shard", "slot", "source").agg(
            ordered_words.alias("words")
        )


def _concat_word_spans(words: Column, spans: Column) -> Column:
    return concat_ws(
        " ",
        flatten(
            transform(
                spans, lambda span: F.slice(words, span.first_word + 1, span.n_words)
            )
        ),
    )


def _join_distinct_documents(docs_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Deduplicate the documents and join each one to its ``metadata_df`` rows as a ``doc`` struct."""
    join_keys = ["doc_id", "text_key", "origin"]
    source_key = array(col("source").cast("string")).alias("origin")
    keyed_df = docs_df.select(
        struct("*").alias("doc"),
        corpus.id_sort_key().alias("doc_id"),
        corpus.text_key(),
        source_key,
    )
    numbered_df = keyed_df.withColumn(
        "copy", row_number().over(Window.partitionBy(*join_keys).orderBy("doc_id"))
    )
    metadata_df = metadata_df.withColumns(
        {"doc_id": corpus.id_sort_key(), "origin": source_key}
    )
    return numbered_df.filter("copy = 1").join(metadata_df, join_keys)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``0 .. size - 1`` selected by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway: each round pairs the indexes around a pivot,
    and a hash determines whether each pair swaps. Works for any size without a lookup table or a sort.
    """

    def swap_or_not(current: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - current, size)
        return when(
            xxhash64(key, round_no, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


def assign_round_robin_weights(
    docs_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = lit([float(value) for value in weights])[source_index % len(weights)]
    return docs_df.select("source").distinct().select("source", weight.alias("weight"))


def _compute_targets(
    sizes_df: DataFrame, weights_df: DataFrame, fraction: float, max_repeats: int
) -> DataFrame:
    """Return one row per source with its ``source_no``, ``source_size`` and ``target`` word count.

    Uses water-filling: sources reach their caps in order of cap per unit weight. For each source, compute the
    words per unit weight left if all earlier sources are capped. The maximum of these is the final fill level.
    """
    source_weights_df = weights_df.groupBy(
        col("source").cast("string").alias("named")
    ).agg(F.sum("weight").alias("weight"))
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = totals_df.join(
        source_weights_df, col("source").eqNullSafe(col("named")), "left"
    ).select(
        "source",
        "source_size",
        greatest(col("weight").cast("double"), lit(0.0)).alias("weight"),
        (col("source_size") * max_repeats).alias("most"),
    )
    cap_window = Window.orderBy(try_divide("most", "weight").asc_nulls_last(), "source")
    global_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    words_left = fraction * F.sum("source_size").over(
        global_window
    ) - exclusive_running_sum("most", cap_window)
    weight_left = F.sum("weight").over(global_window) - exclusive_running_sum(
        "weight", cap_window
    )
    levels_df = sources_df.withColumn(
        "level", when(col("weight") > 0, try_divide(words_left, weight_left))
    )
    fill_level = coalesce(F.max("level").over(global_window), lit(0.0))
    return levels_df.select(
        "source",
        row_number().over(cap_window).alias("source_no"),
        "source_size",
        least(col("most").cast("double"), fill_level * col("weight")).alias("target"),
    )


def _compute_quotas(sources_df: DataFrame, block_words: int) -> DataFrame:
    """Compute the word quota, block count and number of draws for each source with a positive quota."""
    active_sources_df = sources_df.selectExpr(
        "source_no", "source_size", "bigint(round(target)) AS quota"
    ).filter("quota > 0")
    n_blocks_sql = f"(source_size + {block_words - 1}) DIV {block_words}"
    partial_epoch_draws_sql = (
        f"(quota % source_size + {block_words - 1}) DIV {block_words}"
    )
    quotas_df = active_sources_df.selectExpr(
        "*",
        f"{n_blocks_sql} AS blocks",
        f"(quota DIV source_size) * ({n_blocks_sql}) + {partial_epoch_draws_sql} AS draws",
    )
    return quotas_df.withColumn(
        "first_lot", exclusive_running_sum("draws", Window.orderBy("source_no"))
    )


def _sample_shard_counts(
    quotas_df: DataFrame, total_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample the number of slots each source fills in each shard.

    The counts are multinomial, conditioned on the per-source totals: shards sample without replacement from
    the pool of all allocated draws. Independent draws would randomly miss the targets and could exceed a
    source's repeat limit.
    """
    ranges_df = quotas_df.selectExpr(
        "*", f"explode(sequence(0L, draws - 1, {_DRAWS_PER_ROW}L)) AS run"
    )
    repartitioned_df = ranges_df.repartition(
        corpus.get_shuffle_partitions(quotas_df.sparkSession), "source_no", "run"
    )
    draws_df = repartitioned_df.selectExpr(
        "*", f"explode(sequence(run, least(run + {_DRAWS_PER_ROW}, draws) - 1)) AS lot"
    )
    shuffled_index = permute_index(
        col("first_lot") + col("lot"), lit(total_slots), lit(seed)
    )
    assigned_df = draws_df.select("source_no", shuffled_index.alias("turn")).selectExpr(
        "source_no", f"turn DIV {shard_blocks} AS shard"
    )
    return assigned_df.groupBy("shard", "source_no").agg(count("*").alias("filled"))


def _assign_slots(
    quotas_df: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each shard and slot a source ``block`` index and the number of words to read (``wanted``)."""
    total_slots = quotas_df.agg(F.sum("draws")).first()[0] or 1
    counts_df = _sample_shard_counts(quotas_df, total_slots, shard_blocks, seed).join(
        broadcast_if_small(quotas_df), "source_no"
    )
    counts_df = counts_df.withColumn(
        "first_draw",
        exclusive_running_sum(
            "filled", Window.partitionBy("source_no").orderBy("shard")
        ),
    )
    counts_df = counts_df.repartition(
        corpus.get_shuffle_partitions(quotas_df.sparkSession), "shard"
    )
    counts_df = counts_df.withColumn(
        "first_seat",
        exclusive_running_sum(
            "filled", Window.partitionBy("shard").orderBy("source_no")
        ),
    )
    draws_df = counts_df.selectExpr(
        "*", "explode(sequence(0L, filled - 1)) AS nth"
    ).selectExpr(
        "*",
        "(first_draw + nth) DIV blocks AS epoch",
        "(first_draw + nth) % blocks AS step",
    )
    # Keep a source's partial block last in each epoch, so a draw's word offset in the epoch is step * block_words.
    step = col("step")
    full_blocks = expr(f"source_size DIV {block_words}")
    shuffled_block = permute_index(
        step, full_blocks, xxhash64(lit(seed), "source_no", "epoch")
    )
    shard_slots = least(lit(shard_blocks), total_slots - col("shard") * shard_blocks)
    return draws_df.select(
        "shard",
        permute_index(
            col("first_seat") + col("nth"), shard_slots, xxhash64(lit(seed), "shard")
        ).alias("slot"),
        "source_no",
        "epoch",
        when(step < full_blocks, shuffled_block).otherwise(step).alias("block"),
        expr(
            f"least({block_words}, quota - epoch * source_size - step * {block_words})"
        ).alias("wanted"),
    )


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``fraction`` times the corpus word count, allocated across sources by weight.

    ``docs_df`` has ``doc_id``, ``text`` and ``source``; ``weights_df`` has ``source`` and ``weight``. No word is
    sampled more than ``max_repeats`` times, and a source's shortfall is redistributed to the others by weight.
    Each source contributes its target rounded to the nearest word, so the last block of each epoch may be partial.

    Null or blank texts have size 0 and are never sampled. A null source is treated as a separate source.
    Sources without a positive weight contribute nothing. Long texts span multiple blocks. Duplicate rows and
    rows with null or duplicate ids are treated as separate documents. An empty corpus produces an empty mixture.
    """
    word_count = (
        regexp_count(corpus.text_or_empty(), lit(corpus.WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    sizes_df = materialize(
        docs_df.select(
            "doc_id", corpus.text_key(), col("source").cast("string"), word_count
        )
    )
    sources_df = materialize(
        _compute_targets(sizes_df, weights_df, fraction, max_repeats)
    )
    source_lookup_df = broadcast_if_small(
        sources_df.withColumnRenamed("source", "named")
    )
    joined_df = sizes_df.join(
        source_lookup_df, col("source").eqNullSafe(col("named"))
    ).drop("named")
    doc_offsets_df = materialize(
        with_start_offset(
            joined_df, "size", "source_no", corpus.id_sort_key(), "text_key"
        )
    )

    doc_blocks_df = doc_offsets_df.filter("size > 0").selectExpr(
        "*",
        f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})) AS block",
    )
    slots_df = _assign_slots(
        materialize(_compute_quotas(sources_df, block_words)),
        block_words,
        shard_blocks,
        seed,
    )
    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    span_end = least(col("start") + col("size"), block_start + col("wanted"))
    # Force a sort-merge join: Spark estimates the size of slots_df from its few pre-explode rows and would broadcast it.
    spans_df = doc_blocks_df.join(
        slots_df.hint("merge"), ["source_no", "block"]
    ).select(
        "shard",
        "slot",
        (span_start - block_start).cast("int").alias("position"),
        "doc_id",
        (span_start - col("start")).cast("int").alias("first_word"),
        (span_end - span_start).cast("int").alias("n_words"),
        *("epoch", "source", "block", "source_no", "start", "size", "text_key"),
    )
    return MixturePlan(doc_offsets_df, spans_df.filter("n_words > 0"))
