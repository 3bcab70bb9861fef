import random
from collections import Counter

import pytest
from pyspark.sql.functions import array_distinct, length, size, split

import corpus_pipeline
from desklake.llm import queries
from desklake.statements import get_query_sql
from tests.llm.samples import make_edge_case_rows, prose, table, words
from tests.support import assert_matches_sql, get_data_dir, rows

BENCHMARK_ITEM = prose(random.Random(13), 25)


def write_input_data(spark, data_dir, input_rows) -> str:
    table(spark, input_rows).withColumn(
        "n_chars", length("text").cast("long")
    ).write.parquet(f"{data_dir}/documents.parquet")
    table(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    contaminated_row = (
        500,
        f"{prose(random.Random(14), 80)} {BENCHMARK_ITEM}.",
        "aa",
        "s1",
    )
    return write_input_data(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*make_edge_case_rows(long_words=3000), contaminated_row],
    )


def test_each_stage_processes_previous_stage_output(spark, data, tmp_path):
    docs = spark.read.parquet(f"{data}/documents.parquet")
    input_rows, results = docs.collect(), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())
    assert all(
        tuple(result[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for result in results[:-1]
    )
    raw, identified, deduped, clean, mixed, written = (
        Counter(row.doc_id for row in result) for result in (input_rows, *results)
    )
    assert set(raw - identified) == {1, 2, 4, 7}
    assert {30, 60, 93} <= set(identified - deduped) <= {
        10,
        30,
        60,
        93,
        None,
    } and deduped[60] == 1
    assert set(deduped - clean) == {500}
    assert set(mixed) <= set(clean) and max(mixed.values()) > 1
    clean_words, mixed_words = (
        sum(len(words(row.text)) for row in result) for result in results[2:4]
    )
    assert mixed_words == pytest.approx(clean_words, abs=4)
    assert all(row.n_chars == len(row.text) for row in results[3])
    assert written == mixed


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_data(spark, tmp_path, [])).collect()
        == []
    )


def test_fingerprints_map_one_to_one_to_distinct_texts(spark):
    data_dir = get_data_dir("sf0.01")
    joined_df = queries.document_fingerprints(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    pairs = set(rows(joined_df, "text", "fingerprint"))
    assert (
        len(pairs)
        == len(dict(pairs))
        == len(set(dict(pairs).values()))
        < joined_df.count()
    )


def test_passage_removal_matches_sql_on_sample_corpus(spark):
    query = queries.repeated_passage_removal
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        query(spark, data_dir).toArrow(), get_query_sql(query), data_dir, ["documents"]
    )


def test_language_id_is_accurate_on_held_out_sample_and_keeps_valid_documents(spark):
    data_dir = get_data_dir("sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.97
    valid_df = docs.filter(size(array_distinct(split("text", " "))) >= 20)
    assert valid_df.join(
        corpus_pipeline.identify_language(spark, docs, data_dir), "doc_id", "left_anti"
    ).isEmpty()
