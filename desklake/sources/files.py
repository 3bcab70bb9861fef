"""Readers for exports stored as JSON files rather than tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    struct,
    substring_index,
    unix_micros,
    when,
    xxhash64,
)

from desklake.functions.time import from_micros
from desklake.operators.pages import HTTP_OK, page_records
from desklake.operators.records import explode_json_arrays
from desklake.sources.scratch import materialize

# Captures the export folder and page number in <folder>/page-0.json, page-0.<attempt>.json or page_no=0/<any file>.
_PAGE_PATH_PATTERN = r"^(.*)/page(?:-|_no=)(-?\d+)(?:(?:\.[^/]*)?\.json|/[^/]+)$"
_DATED_FOLDER_PATTERN = (
    r"[/=](\d{4}[-/]\d\d[-/]\d\d(?:[-/T_ ]\d\d(?:[-/_.]?\d\d){0,2})?)Z?$"
)
_NUMBERED_FOLDER_PATTERN = r"/(?:export-|export_id=)?(-?\d+)$"
_UTF8_TEXT_EXPR = "try_validate_utf8(string(content))"

# JSON strings cannot contain raw newlines, so with two-space indentation this only matches the start of a record.
_RECORD_START = "\n  {"
# Matches text that must be followed by an array element: a lone opening bracket, or content ending in a comma.
_RECORD_PREFIX_PATTERN = r"(?:\A([ \t\r\n]*\[)|([^\[ \t\r\n])[ \t\r\n]*,)[ \t\r\n]*\z"


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )


def _with_empty_files(documents: DataFrame, files: DataFrame) -> DataFrame:
    """Add a row with null text for each zero-byte file, which Spark lists but returns no row for."""
    # Reuse Spark's file listing and keep it in the JVM to avoid transferring the paths to Python.
    input_files = files._jdf.inputFiles()
    if files.count() == len(input_files):
        return documents

    def strip_scheme(column: str) -> Column:
        return regexp_replace(column, r"^[^/]*/+", "")

    spark = files.sparkSession
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    path_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        input_files
    )
    listed_paths = DataFrame(
        spark._jsparkSession.createDataset(path_seq, string_encoder).toDF(), spark
    ).toDF("file")
    read_paths = files.select("_metadata.file_path")
    empty_files = listed_paths.join(
        read_paths, strip_scheme("file") == strip_scheme("file_path"), "left_anti"
    )
    return documents.unionByName(empty_files, allowMissingColumns=True)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read files recursively into ``file`` and ``text`` columns. The text is null for empty or non-UTF-8 files."""
    files = _read_binary_files(spark, path)
    return _with_empty_files(
        files.selectExpr("_metadata.file_path AS file", f"{_UTF8_TEXT_EXPR} AS text"),
        files,
    )


def split_documents(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_documents`, but for arbitrarily large JSON arrays with two-space indentation.

    Each file is read in parallel and split at record boundaries. Each chunk becomes a separate array, with
    its position appended to ``file``. If all chunks of a file are valid JSON, the original file is too.
    """
    raw_chunks = spark.read.text(
        str(path), lineSep=_RECORD_START, recursiveFileLookup=True
    )
    chunks = materialize(
        raw_chunks.selectExpr(
            "_metadata.file_path",
            "_metadata.file_size",
            "format_string('%019d-%019d', _metadata.file_block_start, monotonically_increasing_id()) AS place",
            "try_validate_utf8(value) AS piece",
            "octet_length(value) AS size",
        )
    )
    file_stats = chunks.groupBy("file_path").agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        (
            F.sum("size") + (count("*") - 1) * len(_RECORD_START) == F.max("file_size")
        ).alias("adds_up"),
    )
    prefixed_chunk = expr("IF(place = first_place, piece, concat('[{', piece))")
    json_array = when(expr("place = last_place"), prefixed_chunk).otherwise(
        nullif(
            regexp_replace(prefixed_chunk, _RECORD_PREFIX_PATTERN, "$1$2]"),
            prefixed_chunk,
        )
    )
    documents = chunks.join(materialize(file_stats), "file_path").select(
        concat_ws("#", "file_path", "place").alias("file"),
        when(col("adds_up"), json_array).alias("text"),
    )
    return _with_empty_files(documents, _read_binary_files(spark, path))


def _parse_export_id(folder: Column, root: str) -> Column:
    """Derive the export id from a folder's date/time digits or number, else 0 for the root or a hash of the name."""
    date_id = regexp_replace(
        regexp_extract(folder, _DATED_FOLDER_PATTERN, 1), r"\D", ""
    ).try_cast("bigint")
    name = substring_index(folder, "/", -1)
    fallback_id = when(name == root.rstrip("/").rpartition("/")[2], 0).otherwise(
        shiftrightunsigned(xxhash64(name), 1)
    )
    return coalesce(
        date_id,
        regexp_extract(folder, _NUMBERED_FOLDER_PATTERN, 1).try_cast("bigint"),
        fallback_id,
    )


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<export>/page-<number>.json`` files, or the equivalent partitioned layout, as landed responses.

    Retries of a page may be stored as ``page-<number>.<anything>.json``. The ``response_id`` is a struct that
    includes the file's modification time, path and length, so it sorts in arrival order and a rewritten file
    counts as a new response. An export folder's name may be a number, a date such as ``2020-01-15`` (export id
    20200115), or any other string. Raises ``ValueError`` if two folders map to the same export id.
    """
    files = _read_binary_files(spark, path).filter(
        col("path").rlike(_PAGE_PATH_PATTERN)
    )
    folder = regexp_extract("path", _PAGE_PATH_PATTERN, 1)
    export_id = _parse_export_id(folder, str(path)).alias("export_id")
    export_folders = files.groupBy(export_id).agg(
        F.min(folder).alias("one"), F.max(folder).alias("other")
    )
    if collision := export_folders.filter("one != other").first():
        raise ValueError(f"{collision.one} and {collision.other} name the same export")
    page_no = regexp_extract("path", _PAGE_PATH_PATTERN, 2).cast("int").alias("page_no")
    fetched_at = from_micros(unix_micros("modificationTime")).alias("fetched_at")
    return files.select(
        struct(fetched_at, export_id, page_no, "path", "length").alias("response_id"),
        export_id,
        page_no,
        fetched_at,
        lit(HTTP_OK).alias("http_status"),
        expr(_UTF8_TEXT_EXPR).alias("body"),
    )


def ticket_pages_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read page files into one row per raw ticket record, with its export, page and position."""
    return page_records(read_page_files(spark, path), "tickets")


def user_pages_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read page files into one row per raw user record, with its export, page and position."""
    return page_records(read_page_files(spark, path), "users")


def json_array_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each contain one JSON array into one row per raw record, with its ``file`` and ``pos``."""
    return explode_json_arrays(read_documents(spark, path))
