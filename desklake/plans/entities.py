"""Generic single-table loader. Adding an entity requires only its raw records and a list of fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from desklake.operators.records import is_well_formed, shred_entity
from desklake.schemas import Field
from desklake.sources.scratch import materialize, work_scope
from desklake.sources.warehouse import Warehouse


def load_entity(
    warehouse: Warehouse, table_name: str, records: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Overwrite ``table_name`` and return it. Records with malformed values go to ``<table_name>_rejects``."""
    with work_scope(), warehouse.release() as release:
        typed_rows = materialize(shred_entity(records, fields))
        release.replace(
            table_name, typed_rows.filter(is_well_formed()).drop("malformed")
        )
        release.replace(f"{table_name}_rejects", typed_rows.filter(~is_well_formed()))
    return release.read(table_name)
