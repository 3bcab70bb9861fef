"""Queries that run the corpus operators with production parameters on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, lpad, sha2

from desklake.llm import (
    decontamination,
    fingerprints,
    html_extraction,
    language_id,
    licenses,
    lm_scoring,
    mixing,
    simhash,
    substring_dedup,
    token_files,
)
from desklake.llm.corpus import assign_fold, read_table
from desklake.sources.scratch import new_output_folder

SOURCE_WEIGHTS = (1, 2, 3)
EOS_TOKEN_ID = 2


def is_language_holdout() -> Column:
    """Return a predicate for the 25% of documents held out from language profile training."""
    return assign_fold(4) == 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a mix with round-robin source weights 1, 2, 3 and at most three epochs."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and how closely they match."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.contamination_report(docs, leaks)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under context-tree and unigram models trained on 90% of documents."""
    scores = lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), training=assign_fold(10) != 0
    )
    return scores.select(
        "doc_id", (~col("training")).alias("held_out"), *scores.columns[2:]
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's length and polynomial fingerprint. Identical texts have the same fingerprint."""
    return fingerprints.fingerprint_texts(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text using weights trained on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    weights = html_extraction.fit_weights(html_extraction.auto_label_pages(pages))
    return html_extraction.extract_main_text(pages, weights).withColumn(
        "n_chars", length("text").cast("long")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans found in earlier documents and return word counts and a digest of the remaining text."""
    deduped_df = substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the labeled documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        docs, language_id.fit_profiles(docs.filter(~is_language_holdout()))
    )
    return predictions.select(
        "doc_id", is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all documents as token ids to ORC files, then read back each one's position, length and checksum."""
    output_dir = output_dir or new_output_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, token_files.default_tokenizer_path(), EOS_TOKEN_ID
    )
    return token_files.compute_checksums(
        token_files.read_token_files(spark, output_dir)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and license notices in each document."""
    return licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), licenses.known_licenses(spark)
    )
