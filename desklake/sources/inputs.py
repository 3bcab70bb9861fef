"""Readers for the input tables. Each is a Parquet file or folder named ``<name>.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from desklake import schemas

PAGE_TABLES = {"tickets": "ticket_pages", "users": "user_pages"}


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition so that parsing uses every core when compressed JSON yields fewer input splits than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, partition_key)
    )


def ticket_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ticket records delivered by refresh runs, typed but not cleaned; ``seq`` is the arrival order."""
    return _read_table(spark, data_dir, "ticket_feed", schemas.TICKET_FEED_SCHEMA)


def user_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all user records delivered by refresh runs; ``seq`` is the arrival order."""
    return _read_table(spark, data_dir, "user_feed", schemas.USER_FEED_SCHEMA)


def read_landed_pages(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read all HTTP responses landed by ``tickets`` or ``users`` exports, including failures."""
    return _read_table(spark, data_dir, PAGE_TABLES[entity], schemas.PAGE_SCHEMA)


def pages(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read the landed responses, repartitioning if needed for parallel parsing."""
    return ensure_parallelism(read_landed_pages(spark, data_dir, entity), "response_id")


def snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a full snapshot, with one row per pair of ticket and user files."""
    return ensure_parallelism(
        _read_table(spark, data_dir, "snapshot_files", schemas.SNAPSHOT_SCHEMA),
        "pair_id",
    )


def support_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the support groups that tickets are assigned to."""
    return _read_table(spark, data_dir, "support_groups", schemas.GROUP_SCHEMA)


def sla_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the SLA reply and resolution targets, in minutes, for each priority."""
    return _read_table(spark, data_dir, "sla_targets", schemas.SLA_SCHEMA)


def agent_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shift schedule, with one row per shift that an agent works for a group."""
    return _read_table(spark, data_dir, "agent_shifts", schemas.SHIFT_SCHEMA)


def work_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the work intervals that agents logged on tickets."""
    return _read_table(spark, data_dir, "work_log", schemas.WORK_SCHEMA)


def business_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the help desk's business hours for each day."""
    return _read_table(spark, data_dir, "business_calendar", schemas.CALENDAR_SCHEMA)
