"""Tests for how a micro-batch is passed to its processing step. The page bodies are synthetic."""

from pyspark.sql.functions import spark_partition_id

from desklake.sources.folders import Location
from desklake.streaming.cycles import apply_batch_once
from tests.builders import pages
from tests.support import rows, settings


def test_large_page_partition_is_split_across_tasks_and_temp_files_are_removed(
    spark, warehouse
):
    pages_df = pages(
        spark, *[(n, 0, 200, f"page {n} " * 100) for n in range(2000)]
    ).coalesce(1)
    temp_files = []

    def process_batch(_release, batch_df, _batch_id):
        assert rows(batch_df) == rows(pages_df)
        assert (
            max(
                count
                for _, count in rows(batch_df.groupBy(spark_partition_id()).count())
            )
            <= 500
        )
        temp_files.extend(batch_df.inputFiles())

    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": "16k", "parquet.block.size": "16384"},
    ):
        apply_batch_once(warehouse, "pages", process_batch, pages_df, 0)
    assert temp_files and not any(Location(spark, file).exists() for file in temp_files)
