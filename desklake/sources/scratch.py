"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from desklake.sources.folders import ScratchFolder

_current_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "work_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="desklake-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique default output path under the checkpoint directory. It is not cleaned up automatically."""
    return f"{get_checkpoint_dir(spark)}/desklake-output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back, so it is computed only once.

    Besides truncating lineage, this gives downstream steps column pruning and accurate size statistics for
    broadcast decisions. It also puts a plain shuffle under a downstream join, the only plan shape in which
    adaptive query execution splits a skewed key. The table is deleted when the enclosing :func:`work_scope`
    or the application exits.
    """
    return _materialize(rows, _current_scope.get())


def _materialize(rows: DataFrame, scope: list[ScratchFolder] | None) -> DataFrame:
    spark = rows.sparkSession
    folder = ScratchFolder(spark, get_checkpoint_dir(spark))
    rows.write.parquet(folder.path)
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def work_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the temporary tables that :func:`materialize` created inside the block.

    Yields a function that materializes a DataFrame in the parent scope, so that it outlives the block.
    """
    folders: list[ScratchFolder] = []
    materialize_in_parent = partial(_materialize, scope=_current_scope.get())
    token = _current_scope.set(folders)
    try:
        yield materialize_in_parent
    finally:
        _current_scope.reset(token)
        for folder in folders:
            folder.remove()
