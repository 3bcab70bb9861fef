"""Record extraction and pagination checks for the landed HTTP responses of paginated exports.

``entity`` is ``tickets`` or ``users``. A response is *usable* if its status is 200 and its body is a valid
JSON object with an array under the entity's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    min_by,
    posexplode_outer,
    when,
)

from desklake.functions.json import is_json_boolean, json_elements, with_document

# The JSON path and value that mark the last page in each export format.
LAST_PAGE_FLAGS = {
    "tickets": ("$.end_of_stream", True),
    "users": ("$.meta.has_more", False),
}
HTTP_OK = 200
HTTP_THROTTLED = 429


def parse_pages(pages: DataFrame, entity: str) -> DataFrame:
    """Replace ``body`` with its parsed ``records``, and add the ``usable`` and ``is_last`` flags."""
    flag_path, flag_value = LAST_PAGE_FLAGS[entity]
    masked_pages = pages.withColumn(
        "body", when(col("http_status") == HTTP_OK, col("body"))
    )
    parsed_pages = with_document(masked_pages, "body").withColumns(
        {
            "records": json_elements("document", f"$.{entity}"),
            "is_last": is_json_boolean("document", flag_path, flag_value),
        }
    )
    return parsed_pages.drop("document").withColumn(
        "usable", col("records").isNotNull()
    )


def explode_pages(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per ``record``, with its ``pos``.

    A page with no records yields one row with a null ``pos``, so jobs can get both the records and the
    status of every response from a single parse.
    """
    return parsed_pages.select(
        "*", posexplode_outer("records").alias("pos", "record")
    ).drop("records")


def page_records(pages: DataFrame, entity: str) -> DataFrame:
    """Return one row per ``record`` of every usable response, with its zero-based ``pos``."""
    return explode_pages(parse_pages(pages, entity)).filter(col("pos").isNotNull())


def collapse_to_responses(exploded_pages: DataFrame) -> DataFrame:
    """Collapse the output of :func:`explode_pages` back to one row per response."""
    first_rows = exploded_pages.filter(col("pos").isNull() | (col("pos") == 0))
    return first_rows.select(
        "response_id", "export_id", "page_no", "http_status", "usable", "is_last"
    )


def summarize_pagination(responses: DataFrame) -> DataFrame:
    """Summarize each export's response counts, first missing page, final page and completeness.

    The first usable response for each page is used. The first missing page is either page 0 or follows a
    requested page, so each response emits those two candidates, which avoids sorting the export.
    """
    candidates = responses.selectExpr(
        "*",
        "stack(3, true, bigint(page_no), false, page_no + 1L, false, 0L) AS (own, page)",
    )
    is_usable_page = col("own") & col("usable") & (col("page") >= 0)
    page_stats = candidates.groupBy("export_id", "page").agg(
        count_if("own").alias("responses"),
        count_if(col("own") & (col("http_status") == HTTP_THROTTLED)).alias(
            "throttled"
        ),
        min_by("is_last", when(is_usable_page, col("response_id"))).alias("is_last"),
    )
    is_missing = col("is_last").isNull() & (col("page") >= 0)
    export_summaries = page_stats.groupBy("export_id").agg(
        F.sum("responses").alias("responses"),
        F.sum("throttled").alias("throttled"),
        count("is_last").alias("usable_pages"),
        F.min(when(is_missing, col("page"))).cast("int").alias("first_absent_page"),
        F.min(when(col("is_last"), col("page"))).cast("int").alias("final_page"),
    )
    return export_summaries.withColumn(
        "complete", expr("coalesce(final_page < first_absent_page, false)")
    )


def select_reachable_pages(
    responses: DataFrame, export_summaries: DataFrame
) -> DataFrame:
    """Select the first usable response per page, up to each given export's final page or first gap."""
    first_responses = (
        responses.filter(col("usable") & (col("page_no") >= 0))
        .groupBy("export_id", "page_no")
        .agg(F.min("response_id").alias("response_id"))
    )
    page_limits = export_summaries.selectExpr(
        "export_id",
        "complete",
        "IF(complete, final_page, first_absent_page - 1) AS last_page",
    )
    return (
        first_responses.join(page_limits, "export_id")
        .filter("page_no <= last_page")
        .drop("last_page")
    )
