"""Parquet table storage with atomic multi-table commits.

Overwriting a Parquet table in place loses data if the job fails midway. Instead, rows are always written to new
directories, and the job then commits a *release*: a small JSON manifest that lists the current directories of every
table and holds job metadata (`notes`), such as a stream's last batch ID. Files that no release references are
ignored, so every job is safe to stop and restart. Nothing is ever deleted.
"""

import json
import threading
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.errors import ConcurrentChange, MissingInput
from adtally.operators.prepare import union_all
from adtally.session import run_concurrently
from adtally.sources.catalog import BY_RUN_SUFFIX, create_schemas, point_catalog_at
from adtally.sources.files import Location
from adtally.sources.run_folders import RUN_FOLDER, from_run_folders, with_run_folder
from adtally.sources.scratch import resolve_output_dir

_RELEASES_DIR = "_releases"
_PARTITION_COLUMN = "partition_label"
# Warehouses share the session catalog. This lock prevents threads from updating its entries concurrently.
publish_lock = threading.RLock()


@dataclass(frozen=True)
class CreateIfNotExists:
    """Ensure the table exists with the schema of `rows`, without writing any data."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`, optionally partitioned by run."""

    table: str
    rows: DataFrame
    by_run: bool = False


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table without modifying existing files."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class ReplacePartitions:
    """Overwrite the partitions present in `rows` and clear any others in `labels`, leaving the rest unchanged."""

    table: str
    rows: DataFrame
    label: Column
    labels: Collection[str] = ()


Write = CreateIfNotExists | Replace | Append | ReplacePartitions


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return (
        spark.range(1)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether a release has ever been published in `folder`."""
    return Location(spark, f"{folder}/{_RELEASES_DIR}").exists()


class Warehouse:
    """Tables stored under `root`, which defaults to a new directory in the shared checkpoint directory.

    Published tables are also registered in the Spark catalog. Schema-qualified names, such as
    `mart.snap_ads_kpis`, are used as is; unqualified names are registered in `database`.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str = "warehouse"
    ):
        self.spark = spark
        self.database = database
        self.root = Location(spark, resolve_output_dir(spark, root)).uri
        self._releases = Location(spark, f"{self.root}/{_RELEASES_DIR}")
        self._number = max(self._release_numbers(), default=0)
        self._release = self._load(self._number)
        self._as_read: dict[str, Any] = {}

    def has(self, table: str) -> bool:
        """Return whether the table has been published."""
        return table in self._current()["tables"]

    def was_written(self, table: str) -> bool:
        """Return whether the table exists and has at least one data directory."""
        return self.has(table) and bool(self._current()["tables"][table]["folders"])

    def read(self, table: str, labels: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot of the table or the given partitions. Later releases do not affect the result."""
        entry = self._current()["tables"].get(table)
        if entry is None:
            raise MissingInput(f"the warehouse has no table {table}")
        self._as_read.setdefault(table, entry)
        schema = StructType.fromJson(entry["schema"])
        folders = [
            f
            for label, f in entry["folders"].items()
            if labels is None or label in labels
        ]
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self._home(table)}/{folder}" for folder in folders]
        layout_groups = [
            list(group)
            for _, group in groupby(paths, lambda path: path.endswith(BY_RUN_SUFFIX))
        ]
        return union_all(
            from_run_folders(self.spark.read.schema(schema).parquet(*group), group[0])
            for group in layout_groups
        )

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value from the latest release, or `default` if the key is missing."""
        return self._current()["notes"].get(key, default)

    def publish(self, *writes: Write, notes: Mapping[str, Any] | None = None) -> None:
        """Stage all writes, then commit them atomically with the metadata in `notes`."""
        if not writes and not notes:
            return
        staged_folders = run_concurrently(
            self.spark, [partial(self._write, write) for write in writes]
        )
        with publish_lock:
            read_snapshots = {
                write.table: self._as_read.pop(write.table, None) for write in writes
            }
            committed = False
            while not committed:
                next_release = _build_next_release(
                    self._current(),
                    zip(writes, staged_folders),
                    notes or {},
                    read_snapshots,
                )
                committed = self._file(self._number + 1).create_text(
                    json.dumps(next_release)
                )
            self.register(*[write.table for write in writes])

    def catalog_name(self, table: str) -> str:
        """Return the table's qualified name in the Spark catalog."""
        return table if "." in table else f"{self.database}.{table}"

    def register(self, *tables: str) -> None:
        """Register the latest published version of each table in the catalog, sequentially in write order."""
        with publish_lock:
            create_schemas(self.spark, map(self.catalog_name, tables))
            for table, entry in self._current()["tables"].items():
                if table in tables:
                    schema, folders = (
                        StructType.fromJson(entry["schema"]),
                        entry["folders"].values(),
                    )
                    point_catalog_at(
                        self.spark,
                        self.catalog_name(table),
                        schema,
                        self._home(table),
                        folders,
                    )

    def tables(self) -> list[str]:
        """List the names of all published tables."""
        return sorted(self._current()["tables"])

    def appended_tables(self) -> list[str]:
        """List the tables built from multiple appends. Overwriting one with itself compacts its small files."""
        folders_by_table = {
            name: list(entry["folders"].values())
            for name, entry in self._current()["tables"].items()
        }
        return sorted(
            name
            for name, folders in folders_by_table.items()
            if len(folders) > 1 and _PARTITION_COLUMN not in folders[0]
        )

    def retired_folders(self, keep_releases: int = 10) -> list[str]:
        """List directories that the last `keep_releases` releases no longer reference. Deletion is manual."""
        if keep_releases < 1:
            raise ValueError("the current release must be kept")
        release_folders = [
            self._folders_of(number) for number in self._release_numbers()
        ]
        return sorted(
            set()
            .union(*release_folders[:-keep_releases])
            .difference(*release_folders[-keep_releases:])
        )

    def _write(self, write: Write) -> dict[str, str]:
        """Stage a write in a new directory and return the relative output paths, keyed by label."""
        if isinstance(write, CreateIfNotExists):
            return {}
        version = uuid.uuid4().hex
        path = f"{self._home(write.table)}/{version}"
        if isinstance(write, Replace) and write.by_run:
            with_run_folder(write.rows).write.partitionBy(RUN_FOLDER).parquet(
                path + BY_RUN_SUFFIX
            )
            # An empty partitioned write produces no files, so it needs an unpartitioned write to preserve the schema.
            if Location(self.spark, path + BY_RUN_SUFFIX).count(f"{RUN_FOLDER}=*"):
                return {version: version + BY_RUN_SUFFIX}
        if not isinstance(write, ReplacePartitions):
            write.rows.write.parquet(path)
            return {version: version}
        labelled_df = write.rows.withColumn(_PARTITION_COLUMN, write.label)
        labelled_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        partition_dirs = Location(self.spark, path).children(f"{_PARTITION_COLUMN}=*")
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{version}/{name}"
            for name in partition_dirs
        }

    def _home(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def _folders_of(self, number: int) -> set[str]:
        tables = self._load(number)["tables"]
        return {
            f"{self._home(table)}/{folder}"
            for table in tables
            for folder in tables[table]["folders"].values()
        }

    def _file(self, number: int) -> Location:
        return self._releases / f"{number:010d}.json"

    def _release_numbers(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self._releases.children("*.json")
        ]

    def _load(self, number: int) -> dict[str, Any]:
        return (
            json.loads(self._file(number).read_text())
            if number
            else {"tables": {}, "notes": {}}
        )

    def _current(self) -> dict[str, Any]:
        """Return the latest release, which may have been published by another process."""
        with publish_lock:
            while self._file(self._number + 1).exists():
                self._number += 1
                self._release = self._load(self._number)
            return self._release


def _build_next_release(
    release: Mapping[str, Any],
    staged_writes: Iterable[tuple[Write, dict[str, str]]],
    notes: Mapping[str, Any],
    read_snapshots: Mapping[str, Any],
) -> dict[str, Any]:
    tables = dict(release["tables"])
    for write, folders in staged_writes:
        entry = tables.pop(write.table, {"folders": {}})
        if read_snapshots[write.table] not in (None, entry):
            raise ConcurrentChange(
                f"another job changed {write.table} after this one had read it"
            )
        retained_folders = _get_retained_folders(write, entry["folders"])
        tables[write.table] = {
            "schema": write.rows.schema.jsonValue(),
            "folders": retained_folders | folders,
        }
    return {"tables": tables, "notes": {**release["notes"], **notes}}


def _get_retained_folders(write: Write, folders: Mapping[str, str]) -> dict[str, str]:
    if isinstance(write, Replace):
        return {}
    cleared_labels = write.labels if isinstance(write, ReplacePartitions) else ()
    return {
        label: folder
        for label, folder in folders.items()
        if label not in cleared_labels
    }
