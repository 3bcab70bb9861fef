"""Detect licences by matching digests of canonicalized text.

Texts that differ only in case, spacing, punctuation, list markers, copyright lines or equivalent spellings have
the same canonical form. The candidates for each document are its full text, each paragraph, each line, and every
span of lines with the prefix and suffix of a known licence, so multi-paragraph licences embedded in other text
are also detected. The scan emits digests instead of text, and a hash join matches them to known licences.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from desklake.llm import batches, corpus, license_texts
from desklake.sources.lookup import broadcast_if_small, get_broadcast_row_limit
from desklake.sources.scratch import materialize

# Equivalent spellings from the SPDX matching guidelines, with spaces and punctuation removed.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "modelled": "modeled",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_VARIANT_PATTERN = re.compile("|".join(SPELLING_VARIANTS))
_COPYRIGHT_LINE = re.compile(
    r"[^\w©]*?(?:©|\(c\)\s*\d|copyright\s*(?:©|\(c\)|\d|[\[<{]))"
)
_LIST_MARKER = re.compile(r"\W*(?:\d{1,2}|[a-h]|i{1,3}|iv)[.)]\s")
_ASCII_NON_ALNUM = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_WORD_PATTERN = re.compile(r"\W+")
_RIGHTS_RESERVED_TEXT = "allrightsreserved"
_CHUNK_BYTES = 1 << 21
_AFFIX_LENGTH = 16


def _normalize_spelling(text: str) -> str:
    return _VARIANT_PATTERN.sub(lambda match: SPELLING_VARIANTS[match[0]], text)


@dataclass(frozen=True)
class _AffixIndex:
    """Index of canonical licence text ``lengths``, keyed by prefix and then suffix of ``width`` characters."""

    width: int
    lengths: dict[str, dict[str, set[int]]]
    longest: int

    @classmethod
    def of(cls, canonical_df: DataFrame) -> _AffixIndex:
        """Build the index from canonical forms. If there are too many to broadcast, index only their lengths."""
        count, min_length, max_length = canonical_df.agg(
            F.count("*"), F.min("length"), F.max("length")
        ).first()
        width = (
            min(_AFFIX_LENGTH, min_length)
            if 0 < count <= get_broadcast_row_limit(canonical_df.sparkSession)
            else 0
        )
        affixes_df = canonical_df.selectExpr(
            f"left(opening, {width})", f"right(closing, {width})", "length"
        )
        lengths: dict[str, dict[str, set[int]]] = {}
        for prefix, suffix, length in affixes_df.distinct().collect():
            lengths.setdefault(prefix, {}).setdefault(suffix, set()).add(length)
        return cls(width, lengths, max_length or 0)

    def runs(
        self, lines: list[tuple[int, str]]
    ) -> Iterator[tuple[str, tuple[int, int]]]:
        """Yield the normalized text and line range of multi-line spans with an indexed prefix, suffix and length."""
        lines = [
            (line_no, line)
            for line_no, line in lines
            if line and line != _RIGHTS_RESERVED_TEXT
        ]
        text = "".join(line for _, line in lines)
        end_offsets = list(accumulate(len(line) for _, line in lines))
        suffix_cache: dict[int, str] = {}
        for first, start in enumerate([0, *end_offsets][:-2]):
            by_suffix = self.lengths.get(
                _normalize_spelling(
                    text[start : start + 2 * self.width + _AFFIX_LENGTH]
                )[: self.width]
            )
            if by_suffix is None:
                continue
            # The search is bounded because every spelling variant is under twice its normalized length.
            for last in range(
                first + 1, bisect_left(end_offsets, start + 2 * self.longest)
            ):
                end = end_offsets[last]
                if end not in suffix_cache:
                    tail = _normalize_spelling(
                        text[max(end - 3 * _AFFIX_LENGTH, 0) : end]
                    )
                    suffix_cache[end] = tail[len(tail) - self.width :]
                lengths = by_suffix.get(suffix_cache[end])
                if (
                    lengths
                    and end - start < 2 * max(lengths)
                    and len(_normalize_spelling(text[start:end])) in lengths
                ):
                    yield text[start:end], (lines[first][0], lines[last][0])


def _normalize_line(line: str) -> str:
    """Strip the list marker and non-alphanumeric characters from a lowercase line.

    For a copyright line, keep only a trailing "all rights reserved", if present.
    """
    marker = _LIST_MARKER.match(line)
    normalized = (
        line[marker.end() if marker else 0 :]
        .encode()
        .translate(None, _ASCII_NON_ALNUM)
        .decode()
    )
    if not normalized.isascii() and not normalized.isalnum():
        normalized = _NON_WORD_PATTERN.sub("", normalized)
    return (
        _RIGHTS_RESERVED_TEXT * normalized.endswith(_RIGHTS_RESERVED_TEXT)
        if _COPYRIGHT_LINE.match(line)
        else normalized
    )


def _extract_candidate_spans(
    text: str, outlines: _AffixIndex | None
) -> dict[str, tuple[int, int]]:
    """Map each candidate span's normalized text to its first and last line numbers.

    The full text is always a candidate. Given an affix index, so are paragraphs, lines and spans matching the index.
    """
    casefolded = unicodedata.normalize("NFKC", text).casefold().replace("&", "and")
    lines = list(enumerate(map(_normalize_line, casefolded.splitlines()), 1))

    def join_lines(group: list[tuple[int, str]]) -> str:
        return "".join(
            line for _, line in group if line != _RIGHTS_RESERVED_TEXT
        ) or _RIGHTS_RESERVED_TEXT * any(line for _, line in group)

    spans = {join_lines(lines): (1, len(lines))}
    if outlines is not None:
        paragraphs = [
            list(group)
            for has_text, group in groupby(lines, key=lambda line: bool(line[1]))
            if has_text
        ]
        for paragraph in paragraphs:
            spans.setdefault(join_lines(paragraph), (paragraph[0][0], paragraph[-1][0]))
            for line_no, line in paragraph:
                spans.setdefault(line, (line_no, line_no))
        for form, span in outlines.runs(lines):
            spans.setdefault(form, span)
    return spans


def _canonicalize_license_batches(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batches.chunk_by_text_bytes(rows, _CHUNK_BYTES):
        forms = [
            _normalize_spelling(form)
            for text in chunk["text"].to_pylist()
            for form in _extract_candidate_spans(text, None)
        ]
        yield pa.record_batch(
            {
                "license_id": chunk["license_id"],
                "digest": [hashlib.sha256(form.encode()).digest() for form in forms],
                "opening": [form[:_AFFIX_LENGTH] for form in forms],
                "closing": [form[-_AFFIX_LENGTH:] for form in forms],
                "length": [len(form) for form in forms],
            }
        )


def _digest_batches(
    rows: Iterator[pa.RecordBatch], outlines: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in batches.chunk_by_text_bytes(rows, _CHUNK_BYTES):
        spans_per_doc = [
            _extract_candidate_spans(text, outlines.value)
            for text in chunk["text"].to_pylist()
        ]
        forms = [form for spans in spans_per_doc for form in spans]
        for i in pc.indices_nonzero(
            pc.match_substring_regex(pa.array(forms), _VARIANT_PATTERN.pattern)
        ).to_pylist():
            forms[i] = _normalize_spelling(forms[i])
        digests = pa.array([hashlib.sha256(form.encode()).digest() for form in forms])
        first_lines, last_lines = zip(
            *(span for spans in spans_per_doc for span in spans.values())
        )
        fields = [
            digests,
            pa.array(first_lines, pa.int32()),
            pa.array(last_lines, pa.int32()),
        ]
        span_structs = pa.StructArray.from_arrays(
            fields, ["digest", "first_line", "last_line"]
        )
        offsets = batches.lengths_to_offsets([len(spans) for spans in spans_per_doc])
        yield chunk.drop_columns("text").append_column(
            "parts", batches.to_list_array(offsets, span_structs)
        )


def _with_digests(rows: DataFrame, outlines: Broadcast) -> DataFrame:
    """Replace ``text``, which must be the last column, with a ``parts`` array of span digests, full text first."""
    fields = [f"{name} {dtype}" for name, dtype in rows.dtypes[:-1]]
    fields.append(
        "parts array<struct<digest: binary, first_line: int, last_line: int>>"
    )
    return rows.mapInArrow(
        partial(_digest_batches, outlines=outlines), ", ".join(fields)
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue of common licences and their notices, as ``license_id`` and ``text``."""
    ids, texts = zip(*license_texts.iter_license_texts())
    return spark.createDataFrame(pa.table({"license_id": ids, "text": texts}))


def scan_licenses(docs_df: DataFrame, licenses_df: DataFrame) -> DataFrame:
    """Find the licences in ``licenses_df`` that match each document's full text or any span of its lines.

    The result has ``doc_id``; the ``canonical_sha256`` of the full text; ``has_license``; the sorted
    ``licenses``; ``is_license_text``, true if the full text is a licence, which then takes precedence over
    span matches in ``licenses``; and all ``matches``, with their line ranges.

    Null or empty texts have no licence. Rows of ``licenses_df`` with a null or an empty canonical form are
    ignored, and a text listed under two ids matches both. Texts are never truncated. Rows are deduplicated
    by id and text, and an empty corpus returns no rows.
    """
    catalog_df = licenses_df.select(col("license_id").cast("string"), "text").dropna()
    schema = (
        "license_id string, digest binary, opening string, closing string, length long"
    )
    canonical_df = materialize(
        catalog_df.mapInArrow(_canonicalize_license_batches, schema)
        .filter("length > 0")
        .distinct()
    )
    digests_df = canonical_df.select("license_id", "digest")
    affix_index = docs_df.sparkSession.sparkContext.broadcast(
        _AffixIndex.of(canonical_df)
    )
    texts_df = docs_df.select(
        col("doc_id").cast("long"), corpus.text_key(), corpus.text_or_empty()
    )
    spans_df = _with_digests(texts_df, affix_index).select(
        "doc_id", "text_key", posexplode("parts")
    )
    spans_df = spans_df.select(
        "doc_id", "text_key", (col("pos") == 0).alias("entire"), "col.*"
    )
    joined_df = spans_df.join(broadcast_if_small(digests_df), "digest", "left").filter(
        "entire OR license_id IS NOT NULL"
    )
    is_match = col("license_id").isNotNull()
    full_matches = collect_set(when(col("entire"), col("license_id")))
    result_df = joined_df.groupBy("doc_id", "text_key").agg(
        lower(F.hex(F.max(when(col("entire"), col("digest"))))).alias(
            "canonical_sha256"
        ),
        bool_or(is_match).alias("has_license"),
        sort_array(
            when(size(full_matches) > 0, full_matches).otherwise(
                collect_set("license_id")
            )
        ).alias("licenses"),
        (size(full_matches) > 0).alias("is_license_text"),
        sort_array(
            collect_set(when(is_match, struct("first_line", "last_line", "license_id")))
        ).alias("matches"),
    )
    return result_df.drop("text_key")
