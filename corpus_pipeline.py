"""Training data pipeline: language identification, deduplication, decontamination, source mixing and tokenization.

Every stage takes a session, the previous stage's output and the data directory. All but the last return only
the columns of ``documents``. Each stage's result is materialized before the next one starts, so losing an
executor only recomputes part of one stage. Empty input produces empty output at every stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from desklake.llm import decontamination, language_id, mixing, simhash, token_files
from desklake.llm.corpus import read_table
from desklake.llm.queries import EOS_TOKEN_ID, SOURCE_WEIGHTS, is_language_holdout
from desklake.sources.scratch import materialize, new_output_folder, work_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

log = logging.getLogger(__name__)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Detect each document's language, dropping documents with null text, no letters or an unknown script.

    Language profiles are fitted on the labelled documents. If there are none, every document is dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language_id.filter_identified(
        docs, language_id.fit_profiles(docs.filter(~is_language_holdout()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the row with the lowest ID in each group.

    Exact matches, near matches, repeated rows and texts without words all count as duplicates.
    """
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    leaks_df = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight, returning a document's sampled words once for each pass that selects it.

    Documents without words are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    mixture = mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    return mixture.taken_documents(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row as token IDs to ORC files, and return each row's position, length and checksum.

    Null text is encoded as just the EOS token. A document repeated by source mixing is written each time.
    """
    output = output or new_output_folder(spark)
    token_files.write_token_files(
        docs, output, token_files.default_tokenizer_path(), EOS_TOKEN_ID
    )
    log.info("Wrote the token files to %s", output)
    return token_files.compute_checksums(token_files.read_token_files(spark, output))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, **options: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's result.

    Options are passed to the final stage: ``output`` is a new directory for the token files, created under the
    shared directory by default.
    """
    *transform_stages, (_, write_stage) = STAGES
    with work_scope() as retain:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in transform_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return retain(write_stage(spark, docs, sf_dir, **options))
