import random
import struct
import zlib

import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from desklake.llm import token_files
from tests.llm.samples import make_edge_case_rows, prose, table
from tests.support import assert_rows

EDGE_CASE_TEXT = (
    "It's  ΟΔΟΣ İ é ́x 12,5 € <|endoftext|>a<|ENDOFTEXT|> don't 's \x85\x1c'll"
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_writes_all_token_ids_in_document_order(spark, tmp_path, name):
    input_rows = [*make_edge_case_rows(), (11, EDGE_CASE_TEXT)]
    tokenizer_path = token_files.default_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    offset = 0
    for doc_id, text in sorted(
        ((row[0], row[1] or "") for row in input_rows),
        key=lambda row: (row[0] is None, *row),
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    token_files.write_token_files(
        table(spark, input_rows), str(tmp_path), tokenizer_path, end_id=2
    )
    tokens_df = token_files.read_token_files(spark, str(tmp_path))
    assert_rows(tokens_df, expected)
    expected_checksums = [
        (*row, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))) for *row, ids in expected
    ]
    assert_rows(token_files.compute_checksums(tokens_df), expected_checksums)


def test_point_lookup_scans_one_row_group_and_bloom_filter_skips_missing_ids(
    spark, tmp_path
):
    rng = random.Random(11)
    docs = table(
        spark,
        [
            (2 * k, prose(rng, 12))
            for k in range(3000 * spark.sparkContext.defaultParallelism)
        ],
    )
    token_files.write_token_files(
        docs,
        str(tmp_path),
        token_files.default_tokenizer_path(),
        2,
        stripe_bytes=1 << 14,
    )
    files = [orc.ORCFile(path) for path in tmp_path.glob("tokens/*.orc")]
    assert all(
        (file.file_version, file.row_index_stride) == ("0.12", 1000)
        and file.nstripes > 1
        for file in files
    )

    def count_scanned_rows(doc_id: int) -> int:
        lookup = spark.read.orc(str(tmp_path / "tokens")).filter(f"doc_id = {doc_id}")
        lookup.collect()
        return (
            lookup._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    assert 0 < count_scanned_rows(2500) <= 1000
    assert count_scanned_rows(2501) == 0


def test_empty_corpus_writes_empty_dataset_and_rejects_overwrite(spark, tmp_path):
    args = table(spark, []), str(tmp_path), token_files.default_tokenizer_path(), 2
    token_files.write_token_files(*args)
    assert (
        token_files.compute_checksums(
            token_files.read_token_files(spark, str(tmp_path))
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        token_files.write_token_files(*args)
