"""Strict, lossless JSON handling on Spark's ``VARIANT`` type. Documents that Spark can parse never leave the JVM.

Spark's own parser ignores text after the first value and normalizes numbers (``1.50`` becomes ``1.5``,
``12.0`` becomes ``12``). :func:`parse_document` works around both, and the other functions operate on its
output. The expression helpers take a column name or a SQL expression and return a ``Column``.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    posexplode_outer,
    raise_error,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from desklake.functions.quoting import identifier, quote_literal

SKIP_UNLOADABLE_CONF = "spark.desklake.skipUnloadableJson"

# Numbers that Spark would normalize are encoded as strings prefixed with a marker. If the marker's first
# character appears in the input, it is escaped by doubling.
_ESCAPE = "\ufdd0"
_NUMBER_MARKER = f"{_ESCAPE}\ufdd1"
_ESCAPE_IN_JSON = rf"\\\\|({_ESCAPE}|\\u[fF][dD][dD]0)"

# Each match resumes after the previous one, skips strings and plain integers, and ends on a number to encode.
# Possessive quantifiers keep the scan linear and avoid stack overflows. Encoding never makes invalid JSON valid.
_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_PLAIN_INTEGER = r"(?:0|-?[1-9][0-9]{0,18}+)(?![0-9.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_UP_TO_OTHER_NUMBER = rf'(?:[^"0-9-]*(?:{_STRING}|{_PLAIN_INTEGER}))*+[^"0-9-]*+'
_NEXT_OTHER_NUMBER = rf"\G({_UP_TO_OTHER_NUMBER})({_NUMBER})(?=[ \t\r\n]*+[,\]}}])"

_CONTAINER_START = r"^[ \t\r\n]*[\[{]"

_EXPLODED_LEVELS = 4

_UNLOADABLE_MESSAGE = (
    "A valid JSON document is beyond what Spark can load: 128 MiB, 20 million characters in a string, 50,000 in a"
    f" key, or 1,000 levels. Split it, or set {SKIP_UNLOADABLE_CONF} to go on without it"
)


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` so it is evaluated once, however often ``body`` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _unescape(text: str) -> str:
    return f"replace({text}, '{_ESCAPE * 2}', '{_ESCAPE}')"


def parse_document(text: str) -> Column:
    """Parse the text as a variant. Return null unless it is exactly one RFC 8259 array or object that Spark can load.

    To detect trailing text, the input is parsed as the first element of an array whose second element is a
    checksum. Any trailing text displaces the checksum.
    """
    may_have_escape = " OR ".join(
        f"contains({text}, {quote_literal(prefix)})"
        for prefix in (_ESCAPE, r"\uf", r"\uF")
    )
    escaped = f"IF({may_have_escape}, regexp_replace({text}, {quote_literal(_ESCAPE_IN_JSON)}, '$0$1'), {text})"
    wrapped = f"concat('[', {escaped}, ',', xxhash64({text}), '.5]')"
    replacement = quote_literal(f'$1"{_NUMBER_MARKER}$2"')
    parsed = f"try_parse_json(regexp_replace({wrapped}, {quote_literal(_NEXT_OTHER_NUMBER)}, {replacement}))"
    checksum_matches = f"try_variant_get(_pair, '$[1]', 'string') = concat('{_NUMBER_MARKER}', xxhash64({text}), '.5')"
    unwrapped = f"IF({checksum_matches}, variant_get(_pair, '$[0]'), NULL)"
    return expr(
        f"IF({text} RLIKE {quote_literal(_CONTAINER_START)}, {_let('_pair', parsed, unwrapped)}, NULL)"
    )


def parse_structure(text: str) -> Column:
    """Parse :func:`canonical_json` output as a variant to inspect its keys and nulls. Numbers may be normalized.

    The input is known to be valid, so this falls back to :func:`parse_document` only if Spark rejects a number.
    """
    return coalesce(
        expr(f"try_parse_json(replace({text}, '{_ESCAPE}', '{_ESCAPE * 2}'))"),
        parse_document(text),
    )


def _is_strict_json(text: Column) -> Column:
    """Validate JSON with Python's parser, which has none of Spark's limits. Return false for null."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def is_valid(document: str) -> bool:
        decoder = json.JSONDecoder(
            parse_int=len,
            parse_float=len,
            parse_constant=reject_constant,
            object_pairs_hook=len,
        )
        recursion_limit = sys.getrecursionlimit()
        try:
            try:
                decoder.decode(document)
            except RecursionError:
                # Retry with the pure-Python scanner, which keeps its frames on the heap.
                decoder.scan_once = json.scanner.py_make_scanner(decoder)
                sys.setrecursionlimit(
                    min(recursion_limit + 2 * len(document), 2**31 - 1)
                )
                decoder.decode(document)
        except ValueError:
            return False
        finally:
            sys.setrecursionlimit(recursion_limit)
        return True

    def validate_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                document is not None and is_valid(document)
                for document in batch.to_pylist()
            ],
            pa.bool_(),
        )

    return arrow_udf(validate_batch, "boolean")(text)


def with_checked_document(df: DataFrame, text_col: str) -> DataFrame:
    """Replace ``text_col`` with the parsed ``document`` and a ``valid`` flag.

    Text is valid if it is exactly one RFC 8259 array or object. Spark rejects some valid documents for their size
    or depth, so only the text it rejects is revalidated in Python. Documents over those limits are flagged as
    valid with a null ``document``. Duplicate keys are allowed and the last value is used. This function enables
    the session config that Spark needs to accept them.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_parsed = col("document").isNotNull()
    rejected_text = when(
        ~is_parsed & col(text_col).rlike(_CONTAINER_START), col(text_col)
    )
    parsed_df = df.withColumn("document", parse_document(text_col))
    return parsed_df.withColumn(
        "valid", is_parsed | _is_strict_json(rejected_text)
    ).drop(text_col)


def with_document(df: DataFrame, text_col: str) -> DataFrame:
    """Replace ``text_col`` with the parsed ``document``, which is null if the text is invalid.

    Unless ``SKIP_UNLOADABLE_CONF`` is enabled, valid JSON that Spark cannot load fails the job, because treating
    it as invalid would silently drop its records.
    """
    checked_df = with_checked_document(df, text_col)
    if df.sparkSession.conf.get(SKIP_UNLOADABLE_CONF, "false") == "true":
        return checked_df.drop("valid")
    unloadable_error = when(col("valid"), raise_error(_UNLOADABLE_MESSAGE))
    return checked_df.withColumn(
        "document", coalesce("document", unloadable_error)
    ).drop("valid")


def _at(variant: str, path: str, data_type: str = "variant") -> str:
    return f"try_variant_get({variant}, {quote_literal(path.replace(_ESCAPE, _ESCAPE * 2))}, '{data_type}')"


def _is_object(variant: str, path: str) -> str:
    return f"{_at(variant, path, 'struct<>')} IS NOT NULL"


def _is_array(variant: str, path: str) -> str:
    return f"{_at(variant, path, 'array<variant>')} IS NOT NULL"


def json_elements(variant: str, path: str = "$") -> Column:
    """Return the elements of the array at ``path`` as variants, or null if the value is not an array."""
    return expr(_at(variant, path, "array<variant>"))


def is_json_object(variant: str, path: str = "$") -> Column:
    """Return whether the value at ``path`` is an object. The result is never null."""
    return expr(_is_object(variant, path))


def is_json_boolean(variant: str, path: str, expected: bool) -> Column:
    """Return whether the value at ``path`` is an unquoted boolean equal to ``expected``. The result is never null."""
    return expr(f"to_json({_at(variant, path)}) <=> '{str(expected).lower()}'")


def json_kind(variant: str, path: str = "$") -> Column:
    """Classify the value at ``path`` as ``scalar``, ``array``, ``object`` or ``absent`` (missing or null)."""
    return expr(f"""CASE WHEN {_is_object(variant, path)} THEN 'object'
                 WHEN {_is_array(variant, path)} THEN 'array'
                 WHEN {_at(variant, path, 'string')} IS NULL THEN 'absent'
                 ELSE 'scalar' END""")


def _string_struct_schema(field_tree: dict) -> str:
    fields = [
        f"{key}: {_string_struct_schema(node) if isinstance(node, dict) else 'string'}"
        for key, node in field_tree.items()
    ]
    return f"struct<{', '.join(fields)}>"


def extract_string_fields(variant: str, field_tree: dict) -> Column:
    """Extract multiple object fields at once into a struct of strings, nested like ``field_tree``.

    The keys of ``field_tree`` must be plain identifiers.
    """
    return expr(_at(variant, "$", _string_struct_schema(field_tree)))


def _scalar_expr(variant: str, path: str, text: str | None = None) -> str:
    text = text or _at(variant, path, "string")
    # Skip the type check unless the text looks like an array or object.
    return f"""
        CASE WHEN startswith({text}, '{_NUMBER_MARKER}') THEN substring({text}, {len(_NUMBER_MARKER) + 1})
             WHEN NOT startswith({text}, '{{') AND NOT startswith({text}, '[') THEN {_unescape(text)}
             WHEN {text} IS NOT NULL AND NOT ({_is_object(variant, path)} OR {_is_array(variant, path)})
             THEN {_unescape(text)}
        END"""


def json_path_value(variant: str, path: str = "$", text: str | None = None) -> Column:
    """Return the scalar at ``path`` as unquoted text, or null for any other value. Number formatting is preserved.

    To avoid a second lookup, pass the :func:`extract_string_fields` field for this path as ``text``.
    """
    return expr(_scalar_expr(variant, path, text))


def json_scalars(variant: str, path: str = "$") -> Column:
    """Apply :func:`json_path_value` to each element of the array at ``path``. Return null if it is not an array."""
    return expr(
        f"transform({_at(variant, path, 'array<variant>')}, _item -> {_scalar_expr('_item', '$')})"
    )


def json_leaves(variant: str) -> Column:
    """Return each distinct dotted ``path`` to a non-object value, with ``filled`` true if the value is non-null."""
    map_type = "map<string, variant>"
    children = f"""flatten(transform(_walk.objects, _object -> transform(map_entries(_object.members), _entry -> struct(
        concat_ws('.', _object.path, {_unescape('_entry.key')}) AS path,
        {_at('_entry.value', '$', map_type)} AS members,
        NOT is_variant_null(_entry.value) AS filled))))"""
    traversal = _let(
        "_children",
        children,
        """struct(filter(_children, _child -> _child.members IS NOT NULL) AS objects,
            concat(_walk.paths, filter(_children, _child -> _child.members IS NULL AND _child.filled).path) AS paths,
            concat(_walk.nulls, filter(_children, _child -> NOT _child.filled).path) AS nulls)""",
    )
    initial_state = f"""struct(
        filter(array(struct(string(NULL) AS path, {_at(variant, '$', map_type)} AS members, true AS filled)),
               _root -> _root.members IS NOT NULL) AS objects,
        CAST(array() AS array<string>) AS paths, CAST(array() AS array<string>) AS nulls)"""
    # SQL has no while loop, so emulate one with nested aggregates that short-circuit once no objects remain.
    # They cover 4,096 levels, more than a variant's maximum depth of 1,000.
    for state in ("_walk", "_walk", "_walk", initial_state):
        traversal = f"aggregate(sequence(1, 8), {state}, (_walk, _) -> IF(size(_walk.objects) = 0, _walk, {traversal}))"
    leaves = """concat(
        transform(array_distinct(_found.paths), _path -> struct(_path AS path, true AS filled)),
        transform(array_except(_found.nulls, _found.paths), _path -> struct(_path AS path, false AS filled)))"""
    return expr(_let("_found", traversal, leaves))


def _explode_level(nodes_df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Explode each object with no dots in its own keys into one row per member. Other nodes are unchanged."""
    keys = f"map_keys({_at('_node', '$', 'map<string, struct<>>')})"
    prepared_df = nodes_df.withColumn(
        "_opened", expr(f"IF(NOT contains(array_join({keys}, ''), '.'), _node, NULL)")
    )
    members_df = nodes_df.sparkSession.tvf.variant_explode_outer(
        col("_opened").outer()
    ).alias("_member")
    return prepared_df.lateralJoin(members_df).selectExpr(
        *passthrough_cols,
        "IF(_opened IS NULL, _path, concat_ws('.', _path, _member.key)) AS _path",
        "IF(_opened IS NULL, _node, _member.value) AS _node",
        "_first AND coalesce(_member.pos, 0) = 0 AS _first",
    )


def explode_leaves(df: DataFrame, variant_col: str) -> DataFrame:
    """Explode ``variant_col`` into one row per :func:`json_leaves` entry, with ``path`` and ``filled`` columns.

    Exactly one row per input value has ``first`` set. Rows with a null path are placeholders, not leaves. The top
    levels are exploded, which is several times faster than traversing them. Traversal is used only for deeper
    levels and for objects with a dot in a key, the only place where two leaves can share a path.
    """
    passthrough_cols = [identifier(name) for name in df.columns if name != variant_col]
    nodes_df = df.selectExpr(
        *passthrough_cols,
        "string(NULL) AS _path",
        f"{identifier(variant_col)} AS _node",
        "true AS _first",
    )
    for _ in range(_EXPLODED_LEVELS):
        nodes_df = _explode_level(nodes_df, passthrough_cols)
    frontier_df = nodes_df.selectExpr(
        *passthrough_cols,
        "_first",
        f"IF(_node IS NULL, NULL, {_unescape('_path')}) AS _path",
        "NOT is_variant_null(_node) AS _filled",
        f"IF({_is_object('_node', '$')}, _node, NULL) AS _rest",
    )
    nested_leaves = posexplode_outer(
        when(col("_rest").isNotNull(), json_leaves("_rest"))
    ).alias("_place", "_leaf")
    return frontier_df.select("*", nested_leaves).selectExpr(
        *passthrough_cols,
        "CASE WHEN _rest IS NULL THEN _path WHEN _leaf IS NOT NULL THEN concat_ws('.', _path, _leaf.path) END AS path",
        "coalesce(_leaf.filled, _filled) AS filled",
        "_first AND coalesce(_place, 0) = 0 AS first",
    )


def canonical_json(variant: str) -> Column:
    """Serialize to compact JSON, sorting keys by code point at every level and preserving nulls and number formats."""
    # Spark sorts keys by UTF-16 code unit, which puts U+E000 to U+FFFF after the supplementary characters.
    # Prefixing that range with U+D7FF and reparsing restores code point order.
    prefixed = "regexp_replace(_json, '[\ud7ff\ue000-\uffff]', '\ud7ff$0')"
    sorted_json = f"regexp_replace(to_json(parse_json({prefixed})), '\ud7ff(.)', '$1')"
    decoded = _unescape(
        f"""regexp_replace({sorted_json}, '"{_NUMBER_MARKER}([-+.0-9eE]+)"', '$1')"""
    )
    # In UTF-8, every character in that range, including the number marker, starts with 0xEE or 0xEF.
    needs_rewrite = "contains(CAST(_json AS BINARY), X'EE') OR contains(CAST(_json AS BINARY), X'EF')"
    return expr(
        _let("_json", f"to_json({variant})", f"IF({needs_rewrite}, {decoded}, _json)")
    )


def json_fragment(variant: str, path: str = "$") -> Column:
    """Return the array or object at ``path`` as JSON text, or null for any other value."""
    return when(
        json_kind(variant, path).isin("array", "object"),
        canonical_json(_at(variant, path)),
    )


def _sorted_struct_expr(schema: StructType, parent_path: tuple[str, ...] = ()) -> str:
    field_exprs = []
    for field in sorted(schema, key=lambda field: field.name):
        value = identifier(*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            value = f"IF({value} IS NULL, NULL, {_sorted_struct_expr(field.dataType, (*parent_path, field.name))})"
        field_exprs.append(f"{quote_literal(field.name)}, {value}")
    return f"named_struct({', '.join(field_exprs)})"


def record_to_json(schema: StructType) -> Column:
    """Serialize a typed row to JSON in the export format, sorting nested struct keys and keeping nulls."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    }
    return to_json(expr(_sorted_struct_expr(schema)), options)
