"""Parse JSON documents into records, and shred records into typed columns.

A *raw record* is a variant in a column called ``record``. A *typed record* has the nested schema of the
feeds. Type conversion never fails or drops a row: values that cannot be cast are listed in a ``malformed``
column, and the calling job decides how to handle them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from desklake.functions import json
from desklake.functions.casts import cast_scalar
from desklake.functions.quoting import identifier, quote_literal
from desklake.schemas import (
    TAG_WIDTH,
    TICKET_RECORD_FIELDS,
    USER_RECORD_FIELDS,
    Field,
    build_field_tree,
)

RECORD_FIELDS = {"tickets": TICKET_RECORD_FIELDS, "users": USER_RECORD_FIELDS}

_PLAIN_PATH = re.compile(r"\$(\.[a-z][a-z0-9_]*)+")
_MALFORMED_TYPE = (
    "array<struct<path: string, expected_type: string, raw_value: string>>"
)


def snapshot_documents(pairs: DataFrame, entity: str) -> DataFrame:
    """Select the ``tickets`` or ``users`` document from each snapshot pair, as ``(pair_id, text)``."""
    return pairs.select("pair_id", col(f"{entity}_json").alias("text"))


def explode_json_arrays(documents: DataFrame) -> DataFrame:
    """Explode each valid JSON array in ``text`` into one raw record per element, with its zero-based ``pos``."""
    elements = posexplode(json.json_elements("document")).alias("pos", "record")
    return json.with_document(documents, "text").select("*", elements).drop("document")


def snapshot_records(pairs: DataFrame, entity: str) -> DataFrame:
    """Extract the raw ``tickets`` or ``users`` records from snapshot pairs."""
    return explode_json_arrays(snapshot_documents(pairs, entity))


def is_well_formed() -> Column:
    """Return a predicate that matches rows with no malformed values."""
    return size("malformed") == 0


def quarantine_reason(entity: str) -> Column:
    """Return the reason a typed ``tickets`` or ``users`` record cannot be loaded, or null if it is valid."""
    reason = when(~is_well_formed(), "malformed_value").when(
        col("id").isNull(), "null_id"
    )
    return (
        reason.when(col("updated_at").isNull(), "null_updated_at")
        if entity == "tickets"
        else reason
    )


def _with_scalar_strings(records: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Add each field's scalar value as a string column. All simple paths are extracted in a single pass."""
    parent_paths = {
        f.path[:end]
        for f in fields.values()
        for end, char in enumerate(f.path)
        if char == "."
    }
    simple_fields = [
        f
        for f in fields.values()
        if _PLAIN_PATH.fullmatch(f.path) and f.path not in parent_paths
    ]
    extracted_cols = {
        f: identifier("_texts", *f.dotted.split(".")) for f in simple_fields
    }
    scalars = {
        name: json.json_path_value("record", f.path, extracted_cols.get(f))
        for name, f in fields.items()
    }
    return records.withColumn(
        "_texts", json.extract_string_fields("record", build_field_tree(simple_fields))
    ).withColumns(scalars)


def _with_typed_fields(
    records: DataFrame, fields: Sequence[Field], truncate: bool
) -> DataFrame:
    """Add a typed column per field, plus ``malformed``. Each step is a separate projection so it runs once."""
    names = [*records.columns, "malformed", *[f.name for f in fields]]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(
            f"field names must be unique and differ from {[*records.columns, 'malformed']}"
        )
    text_fields = {f"_text{i}": field for i, field in enumerate(fields)}
    casts = {
        f.name: cast_scalar(text, f.type, f.width if truncate else None)
        for text, f in text_fields.items()
    }
    cast_failures = [
        f"""IF({text} IS NOT NULL AND {identifier(f.name)} IS NULL,
               struct({quote_literal(f.dotted)} AS path, '{f.type}' AS expected_type, {text} AS raw_value), NULL)"""
        for text, f in text_fields.items()
        if f.type != "string"
    ]
    malformed = expr(f"array_compact(array({', '.join(cast_failures)}))").cast(
        _MALFORMED_TYPE
    )
    return (
        _with_scalar_strings(records, text_fields)
        .withColumns(casts)
        .withColumn("malformed", malformed)
        .drop("_texts", *text_fields)
    )


def shred_entity(
    records: DataFrame, fields: Sequence[Field], truncate: bool = True
) -> DataFrame:
    """Replace the raw record with one typed column per field, plus ``malformed``.

    A missing path, a null, or an array or object in place of a scalar yields null. Strings are truncated
    to the field's width unless ``truncate`` is false.
    """
    return _with_typed_fields(records, fields, truncate).drop("record")


def shred_tags(records: DataFrame) -> DataFrame:
    """Explode each raw ticket's tag array into rows with ``tag_pos``, ``ticket_id`` and ``tag``."""
    tickets = _with_typed_fields(
        records, [Field("ticket_id", "$.id", "bigint")], truncate=True
    )
    tags = when(is_well_formed(), json.json_scalars("record", "$.tags"))
    exploded_tags = tickets.select("*", posexplode(tags).alias("tag_pos", "tag"))
    source_cols = [name for name in records.columns if name != "record"]
    return exploded_tags.select(
        *source_cols,
        "tag_pos",
        "ticket_id",
        substring("tag", 1, TAG_WIDTH).alias("tag"),
    )


def build_nested_columns(
    fields: Sequence[Field],
    get_value: Callable[[Field], Column],
    object_exists: Callable[[str], Column],
) -> list[Column]:
    """Build a typed record's top-level columns, using callbacks for field values and object existence."""

    def build_column(path: str, node: Field | dict) -> Column:
        if isinstance(node, Field):
            return get_value(node)
        child_cols = [
            build_column(f"{path}.{key}", child).alias(key)
            for key, child in node.items()
        ]
        return when(object_exists(path), struct(*child_cols))

    return [
        build_column(f"$.{key}", node).alias(key)
        for key, node in build_field_tree(fields).items()
    ]


def type_records(records: DataFrame, entity: str) -> DataFrame:
    """Add the typed ``tickets`` or ``users`` columns and ``malformed``, keeping the raw record."""
    fields = RECORD_FIELDS[entity]
    columns = build_nested_columns(
        fields,
        lambda f: expr(identifier(f.name)),
        lambda path: json.is_json_object("record", path),
    )
    if entity == "tickets":
        columns.append(json.json_scalars("record", "$.tags").alias("tags"))
    return _with_typed_fields(records, fields, truncate=False).select(
        *records.columns, *columns, "malformed"
    )


def lookup_paths(records: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return one row per raw record and path, with the JSON ``kind`` and the scalar value or JSON fragment."""
    lookups = [
        struct(
            lit(path).alias("path"),
            json.json_kind("record", path).alias("kind"),
            json.json_path_value("record", path).alias("scalar_value"),
            json.json_fragment("record", path).alias("fragment"),
        )
        for path in paths
    ]
    return records.select("*", inline(array(*lookups))).drop("record")


def _leaf_paths(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name)


def flatten_records(records: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested fields into top-level columns named by their paths. Arrays are not expanded."""
    select_exprs = [
        f"{identifier(*path)} AS {identifier(sep.join(path))}"
        for path in _leaf_paths(records.schema)
    ]
    return records.selectExpr(*select_exprs)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )
