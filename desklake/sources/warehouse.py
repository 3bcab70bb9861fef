"""A file-based warehouse with atomic multi-table commits.

Spark writes every change to a new folder, ``<root>/<table>/write=<id>``. Once all writes of a job have
succeeded, one commit marker, ``<root>/_releases/<number>.json``, lists the folders that make up each table.
Readers use the latest marker, so they never see partial writes, and a read is a plain scan.

Upsert targets are range-partitioned and sorted by key. An upsert rewrites only the partitions that contain
its keys, and the new marker references the existing folders for all other partitions.
Nothing under the root is ever overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from desklake.functions.quoting import identifier
from desklake.sources.folders import Location, write_text_files
from desklake.sources.lookup import BatchKeys, range_partition_id
from desklake.sources.scratch import materialize, new_output_folder

MAX_PARALLEL_WRITES = 8
_WRITE, _RANGE = "write", "key_range"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """A table's file format, write options and partitioning.

    With ``range_by``, each partition covers ``2 ** range_bits`` values of that column, or days for a timestamp.
    With 0 bits, an integer column is an ordinary partition column. ``partition_by`` adds subpartitions.
    """

    format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: dict[str, str] = field(default_factory=dict)
    range_by: str | None = None
    range_bits: int = 0

    @property
    def range_folder(self) -> str:
        """The partition column name used in range folder paths."""
        return _RANGE if self.range_bits else self.range_by

    @property
    def file_per_row(self) -> bool:
        """Whether each row is written to a separate plain text file."""
        return self.format == "text" and self.options == {"maxRecordsPerFile": "1"}


def range_layout(column: str, bits: int) -> Layout:
    """Return a Parquet layout that is range-partitioned by ``column``."""
    return Layout(range_by=column, range_bits=bits)


@dataclass(frozen=True)
class _Table:
    schema: dict
    layout: Layout
    folders: Sequence[str]
    changed_in: int

    def folders_of(self, keys: BatchKeys) -> set[str]:
        """Return the folders that may contain any of the keys."""
        if not self.layout.range_by or not self.folders:
            return set(self.folders)
        range_ids = set(keys.ranges(self.layout.range_bits))
        return {
            folder
            for folder in self.folders
            if int(folder.rpartition("=")[2]) in range_ids
        }


class Tables:
    """The tables of a warehouse as of one release."""

    def __init__(self, spark: SparkSession, root: str, marker: dict):
        self.spark = spark
        self.root = root
        self.number: int = marker["number"]
        self._batches: dict[str, int] = marker["batches"]
        self._tables = {
            name: _Table(**t | {"layout": Layout(**t["layout"])})
            for name, t in marker["tables"].items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self.names()

    def names(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's active data folders, for external readers. Any other folders under the table are stale."""
        return [f"{self.root}/{name}/{folder}" for folder in self._table(name).folders]

    def layout(self, name: str) -> Layout:
        """Return a table's storage layout."""
        return self._table(name).layout

    def marker(self) -> dict:
        """Return the contents of this release's commit marker."""
        tables = {name: asdict(self._table(name)) for name in self.names()}
        return {"number": self.number, "batches": self._batches, "tables": tables}

    def has_applied(self, source_id: str, batch_id: int) -> bool:
        """Return whether a source's batch has already been applied."""
        return source_id in self._batches and batch_id <= self._batches[source_id]

    def written_together(self, *names: str) -> bool:
        """Return whether all the named tables exist and were last modified by the same release."""
        return (
            all(name in self for name in names)
            and len({self._table(name).changed_in for name in names}) == 1
        )

    def read(self, name: str, keys: BatchKeys | None = None) -> DataFrame:
        """Read a table. If ``keys`` is given, prune range partitions and return only the matching rows."""
        table = self._table(name)
        if keys is None:
            return self._scan(name, table, table.folders)
        if table.layout.range_by not in (None, keys.columns[0]):
            raise ValueError(
                f"keys of table {name!r} must begin with {table.layout.range_by}"
            )
        return keys.find_in(self._scan(name, table, table.folders_of(keys)))

    def missing_from(
        self, name: str, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return the rows whose key is not in the table, or all rows if the table does not exist.

        Only the key columns are joined against the table.
        """
        if name not in self:
            return df
        keys = df.select(*key_columns)
        missing_keys = materialize(
            keys.join(self.read(name, BatchKeys(keys)), list(key_columns), "left_anti")
        )
        return BatchKeys(missing_keys).find_in(df)

    def register_views(self, names: Sequence[str] | None = None) -> None:
        """Register the named tables (all by default) as temporary views for ``spark.sql``."""
        for name in names or self.names():
            self.read(name).createOrReplaceTempView(name)

    def _table(self, name: str) -> _Table:
        if name not in self._tables:
            raise KeyError(f"no table {name!r} in {self.root}")
        return self._tables[name]

    def _scan(self, name: str, table: _Table, folders: Iterable[str]) -> DataFrame:
        base_path = f"{self.root}/{name}"
        schema = StructType.fromJson(table.schema)
        paths = [f"{base_path}/{folder}" for folder in sorted(folders)]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = (
            self.spark.read.format(table.layout.format)
            .option("basePath", base_path)
            .schema(schema)
        )
        return reader.load(paths).selectExpr(*map(identifier, schema.names))


class Release(Tables):
    """Changes staged for an atomic commit. Writes run concurrently; reading a table waits for its write."""

    def __init__(self, previous: Tables, pool: ThreadPoolExecutor):
        super().__init__(
            previous.spark,
            previous.root,
            previous.marker() | {"number": previous.number + 1},
        )
        self._pool = pool
        self._writes: dict[str, Future[_Table]] = {}
        self._folder = f"{_WRITE}={self.number:010d}-{uuid.uuid4().hex[:12]}"

    def names(self) -> list[str]:
        """Return all table names, including tables still being written."""
        return sorted({*self._tables, *self._writes})

    def replace(self, name: str, df: DataFrame, layout: Layout = Layout()) -> None:
        """Replace a table's contents with ``df``."""
        self._submit(name, df, layout, kept=[])

    def append(self, name: str, df: DataFrame, layout: Layout = Layout()) -> None:
        """Append rows to a table, creating it with ``layout`` if it does not exist."""
        if table := self._tables.get(name):
            self._submit(
                name,
                self._stacked(name, self._scan(name, table, []), df),
                table.layout,
                table.folders,
            )
        else:
            self.replace(name, df, layout)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        replacing: BatchKeys | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Upsert ``df`` into a table, rewriting only the affected range partitions.

        ``replacing`` gives the keys to replace and must include every key in ``df``. If omitted, the keys are
        taken from ``df``, which is then evaluated more than once. By default, a new table is range-partitioned
        by the first key column, which must be an id.
        """
        keys = replacing or BatchKeys(df.select(*key_columns))
        if table := self._tables.get(name):
            if table.layout.range_by not in (None, key_columns[0]):
                raise ValueError(
                    f"keys of table {name!r} must begin with {table.layout.range_by}"
                )
            affected = table.folders_of(keys)
            merged_df = self._stacked(
                name,
                keys.remove_from(self._scan(name, table, affected), key_columns),
                df,
            )
            self._submit(
                name,
                merged_df,
                table.layout,
                [folder for folder in table.folders if folder not in affected],
            )
        else:
            self.replace(
                name, df, layout or range_layout(key_columns[0], keys.fitting_bits())
            )

    def new_folder(self, name: str) -> str:
        """Return this release's output path for a table."""
        return f"{self.root}/{name}/{self._folder}"

    def appended(self, name: str) -> DataFrame:
        """Return the rows that this release added to a table."""
        table = self._writes[name].result()
        return self._scan(
            name,
            table,
            [folder for folder in table.folders if folder.startswith(self._folder)],
        )

    def withdraw(self, name: str) -> None:
        """Discard this release's staged write to a table, leaving the table unchanged."""
        self._writes.pop(name).result()

    def mark_applied(self, source_id: str, batch_id: int) -> None:
        """Record a source's batch as applied in this release, so that replays can be skipped."""
        self._batches = {**self._batches, source_id: batch_id}

    def _table(self, name: str) -> _Table:
        return (
            self._writes[name].result()
            if name in self._writes
            else super()._table(name)
        )

    @staticmethod
    def _stacked(name: str, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Union existing and new rows. Columns the new rows lack, such as ones added later, are filled with nulls."""
        if not set(new_df.dtypes) <= set(existing_df.dtypes):
            raise ValueError(
                f"the new rows of table {name!r} have other columns than the stored ones"
            )
        return existing_df.unionByName(new_df, allowMissingColumns=True)

    def _submit(
        self, name: str, df: DataFrame, layout: Layout, kept: Sequence[str]
    ) -> None:
        if name in self._writes:
            raise ValueError(f"table {name!r} is written twice in one release")
        write = inheritable_thread_target(self.spark)(self._write)
        self._writes[name] = self._pool.submit(write, name, df, layout, kept)

    def _write(
        self, name: str, df: DataFrame, layout: Layout, kept: Sequence[str]
    ) -> _Table:
        path = self.new_folder(name)
        schema = df.schema
        partition_cols = list(layout.partition_by)
        if layout.range_by:
            partition_cols.insert(0, layout.range_folder)
        if layout.range_bits:
            with_range_id = df.withColumn(
                _RANGE, range_partition_id(df, layout.range_by, layout.range_bits)
            )
            df = with_range_id.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, layout.range_by
            )
        local_path = (
            layout.file_per_row
            and partition_cols == [layout.range_by]
            and Location(self.spark, path).mounted_path()
        )
        if local_path:
            write_text_files(df, local_path, layout.range_by)
        else:
            df.write.format(layout.format).options(**layout.options).partitionBy(
                *partition_cols
            ).save(path)

        new_folders = [self._folder]
        if layout.range_by:
            range_paths = Location(
                self.spark, f"{path}/{layout.range_folder}=*"
            ).matches()
            new_folders = [
                f"{self._folder}/{range_path.rpartition('/')[2]}"
                for range_path in range_paths
            ]
        return _Table(schema.jsonValue(), layout, [*kept, *new_folders], self.number)


class Warehouse:
    """A set of tables under ``root``, which defaults to a new folder in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_output_folder(spark)
        if set(self.root) & set("*?[]{}"):
            raise ValueError(f"Spark would read {self.root!r} as a glob pattern")

    def current(self) -> Tables:
        """Return the latest release as a consistent snapshot, unaffected by later commits."""
        marker_path = Location(self.spark, f"{self.root}/_releases/*.json").last_match()
        if marker_path is None:
            return Tables(
                self.spark, self.root, {"number": 0, "batches": {}, "tables": {}}
            )
        return Tables(
            self.spark,
            self.root,
            json.loads(Location(self.spark, marker_path).read_text()),
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(name)

    def publish(self, name: str, df: DataFrame, layout: Layout = Layout()) -> DataFrame:
        """Replace a single table in a new release and read it back."""
        with self.release() as release:
            release.replace(name, df, layout)
        return release.read(name)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage changes and commit them atomically if the block and all its writes succeed."""
        with ThreadPoolExecutor(MAX_PARALLEL_WRITES) as pool:
            release = Release(self.current(), pool)
            yield release
        marker_path = f"{self.root}/_releases/{release.number:010d}.json"
        Location(self.spark, marker_path).create_text(json.dumps(release.marker()))
        log.info("Published release %d of %s", release.number, self.root)
