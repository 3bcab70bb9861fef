"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of or nt ea ti to it".split(),
    "bb": "sch ein ung ber ver keit lich ü ö ä tz pf zu ge be au ie ch".split(),
    "cc": "при вет ко ло на ми ст ра ду же то ли ны бы".split(),
}
# Column names used internally by the operators that may collide with input columns.
CONFLICTING_COLUMN_NAMES = """doc size start words tokens key item fingerprint text_key row range order score training next shard places
firsts license_id lang_pred guess origin copy parts count a.b""".split()


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return (text or "").encode().lower().decode()


def prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_rows(long_words: int = 30_000) -> list[tuple]:
    """Build regular documents plus nulls, blanks, duplicate texts and rows, reused and extreme IDs, and a long text."""
    rng = random.Random(7)
    langs = list(SYLLABLES)
    rows = [
        (
            3 * k,
            prose(rng, rng.randint(1, 150), langs[k % 3]),
            langs[k % 3],
            f"s{k % 4}",
        )
        for k in range(60)
    ]
    long_text = prose(rng, long_words)
    return rows + [
        (1, None, None, None),
        (2, "", "aa", "s0"),
        (4, " \t\r\n\x0b\x0c ", "aa", None),
        (5, "  Ünï CÖDE 😀 x\x1fY\x00 İß\n\nend ", None, "é"),
        (7, "12 + 34 = 46", "bb", "Z"),
        (8, rows[10][1], "bb", None),
        (10, rows[10][1].upper(), "bb", "s1"),
        rows[20],
        (rows[21][0], prose(rng, 40), "aa", "s2"),
        (None, rows[30][1] + " and more", "aa", "s2"),
        (-(2**62) - 1, rows[31][1], "bb", "s3"),
        (2**62 + 1, long_text, "aa", "s0"),
        (2**62 + 2, long_text[len(long_text) // 3 : len(long_text) // 2], "aa", "s1"),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = SCHEMA, parts: int = 3
) -> DataFrame:
    """Build a DataFrame with ``parts`` partitions and extra conflicting columns. Rows may omit trailing columns."""
    fields = [field.split() for field in schema.split(", ")]
    arrow_types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    columns = {
        name: pa.array([(*row, None, None)[k] for row in rows], arrow_types[type_name])
        for k, (name, type_name) in enumerate(fields)
    }
    conflicting_columns = {
        name: lit("clash") for name in CONFLICTING_COLUMN_NAMES if name not in columns
    }
    return (
        spark.createDataFrame(pa.table(columns))
        .repartition(parts)
        .withColumns(conflicting_columns)
    )


def uses_python(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python code on the executors."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
