"""A folder-based warehouse of Parquet tables with atomic loads.

Any folder of ``<table>.parquet`` files or folders is a warehouse. A load writes its rows to new folders
``<table>/<random name>`` and then commits one small manifest, ``_manifests/<version>.json``, that lists
the folders of every table. Uncommitted data is invisible to readers, so an interrupted job is safe to rerun.
Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskmart.sources.files import Location
from riskmart.sources.schemas import (
    ID_COLUMNS,
    INPUT_TABLES,
    SCHEMAS,
    SOURCE_COLUMN,
    WAREHOUSE_TABLES,
)
from riskmart.sources.workspace import save, create_small_df


class WriteConflictError(RuntimeError):
    """A concurrent job modified the same tables first. Nothing was committed; retry the job."""


class Warehouse:
    """A snapshot of a warehouse folder. Only ``refresh`` and ``load`` advance it to a newer version."""

    def __init__(self, spark: SparkSession, folder: object):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._number = 0
        self._tables: dict[str, list[str]] = {}
        self._notes: dict[str, Any] = {}
        self.refresh()

    def refresh(self) -> None:
        """Read the latest manifest to pick up loads committed by other jobs."""
        if not self._manifest(self._number + 1).exists():
            return
        latest_filename = (self.folder / "_manifests").last_name("*.json")
        version = int(latest_filename.removesuffix(".json"))
        manifest = json.loads(self._manifest(version).read_text())
        self._number, self._tables, self._notes = (
            version,
            manifest["tables"],
            manifest["notes"],
        )

    def has_table(self, name: str) -> bool:
        return bool(self._parts(name))

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet files or folders."""
        if parts := self._parts(name):
            return self._resolve(parts)
        raise FileNotFoundError(f"{self.folder} has no table {name}")

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with its declared schema. Job-private tables require an explicit ``schema``."""
        return self.spark.read.schema(schema or SCHEMAS[name]).parquet(
            *self.paths(name)
        )

    def table_or_empty(self, name: str) -> DataFrame:
        """Read a table that is created on first write, returning an empty DataFrame if it does not exist yet."""
        return self._read(self._parts(name), SCHEMAS[name])

    def added(self, name: str) -> DataFrame:
        """Read the facts or drift events that loads wrote to this folder, each with its source row's ``seq_no``."""
        return self._read(self._own_parts(name), f"{SCHEMAS[name]}, {SOURCE_COLUMN}")

    def commits(self) -> DataFrame:
        """Return a streaming DataFrame with one row per commit, including the current version and all later ones."""
        if not self._number:
            with self.load() as load:
                load.notes["followed"] = True
        manifests = self.spark.readStream.text(
            str(self.folder / "_manifests"), pathGlobFilter="*.json"
        )
        return manifests.select("_metadata.file_name")

    def note(self, key: str, default: Any = None) -> Any:
        """Return the latest commit metadata value for ``key``."""
        return self._notes.get(key, default)

    def largest_id(self, name: str) -> int:
        """Return a table's maximum ID, or 0 if it is empty. After one scan, the value is tracked in metadata."""
        key = f"largest_id/{name}"
        if key not in self._notes:
            self._notes[key] = (
                self.table_or_empty(name).agg(F.max(ID_COLUMNS[name])).first()[0] or 0
            )
        return self._notes[key]

    def branch(self, folder: object) -> Warehouse:
        """Create a writable shallow clone in ``folder`` that references this warehouse's tables without copying them.

        If the branch already exists, it is opened unchanged.
        """
        branch = Warehouse(self.spark, folder)
        if not branch._number:
            table_names = filter(self.has_table, WAREHOUSE_TABLES | INPUT_TABLES)
            tables = {
                name: [Location(self.spark, path).uri() for path in self.paths(name)]
                for name in table_names
            }
            branch._publish(tables, {})
        return branch

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Open a multi-table transaction that commits atomically when the block exits without an error."""
        self.refresh()
        base_tables = dict(self._tables)
        base_metadata = dict(self._notes)
        load = Load(self)
        yield load
        while load.tables or load.notes:
            self.refresh()
            conflicts = [
                name
                for name in load.tables
                if self._tables.get(name) != base_tables.get(name)
            ]
            conflicts += [
                key
                for key in load.notes
                if self._notes.get(key) != base_metadata.get(key)
            ]
            if conflicts:
                raise WriteConflictError(
                    f"Another job changed {', '.join(conflicts)} in {self.folder}"
                )
            max_ids = {
                f"largest_id/{name}": value for name, value in load.largest_ids.items()
            }
            try:
                return self._publish(load.tables, load.notes | max_ids)
            except FileExistsError:
                continue

    def _parts(self, name: str) -> list[str]:
        if name in self._tables:
            return self._tables[name]
        return [f"{name}.parquet"] if (self.folder / f"{name}.parquet").exists() else []

    def _own_parts(self, name: str) -> list[str]:
        return [part for part in self._parts(name) if part.startswith(f"{name}/")]

    def _resolve(self, parts: list[str]) -> list[str]:
        """Resolve parts to full paths. Local parts are relative so the folder can move; inherited parts are URIs."""
        return [part if ":/" in part else str(self.folder / part) for part in parts]

    def _read(self, parts: list[str], schema: str) -> DataFrame:
        if not parts:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*self._resolve(parts))

    def _manifest(self, version: int) -> Location:
        return self.folder / "_manifests" / f"{version:012d}.json"

    def _publish(self, tables: dict[str, list[str]], metadata: dict[str, Any]) -> None:
        tables = self._tables | tables
        metadata = self._notes | metadata
        self._manifest(self._number + 1).publish_text(
            json.dumps({"tables": tables, "notes": metadata})
        )
        self._number, self._tables, self._notes = self._number + 1, tables, metadata


class Load:
    """A write transaction whose changes are staged but not yet committed.

    ``notes`` holds small JSON metadata values that are committed with the rows, such as stream offsets.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.started_at = datetime.now(UTC).replace(tzinfo=None)
        self.notes: dict[str, Any] = {}
        self.tables: dict[str, list[str]] = {}
        self.largest_ids: dict[str, int] = {}

    def table(self, name: str) -> DataFrame:
        """Read a table including this load's staged changes. The result is empty if the table does not exist yet."""
        return self.warehouse._read(self._parts(name), SCHEMAS[name])

    def largest_id(self, name: str) -> int:
        """Return a table's maximum ID, including rows staged by this load."""
        return (
            self.largest_ids[name]
            if name in self.largest_ids
            else self.warehouse.largest_id(name)
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the written rows."""
        existing_parts = self._parts(name)
        part, written_df = self._write(name, rows)
        if name in ID_COLUMNS:
            max_id = written_df.agg(F.max(ID_COLUMNS[name])).first()[0]
            if max_id is not None:
                self.largest_ids[name] = max(max_id, self.largest_id(name))
            elif existing_parts:
                return written_df
        self.tables[name] = [*existing_parts, part]
        return written_df

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table's contents with ``rows`` and return the written rows."""
        part, written_df = self._write(name, rows)
        self.tables[name] = [part]
        return written_df

    def merge_small_parts(self, name: str, threshold_bytes: int) -> int:
        """Compact the small parts written by loads into one, sorted by ID if any. Return the number compacted."""
        warehouse = self.warehouse
        small_parts = [
            p
            for p in warehouse._own_parts(name)
            if (warehouse.folder / p).size() < threshold_bytes
        ]
        if len(small_parts) < 2:
            return 0
        df = warehouse.spark.read.parquet(
            *warehouse._resolve(small_parts), mergeSchema=True
        )
        compacted, _ = self._write(
            name,
            (
                df.orderBy(ID_COLUMNS[name])
                if name in ID_COLUMNS
                else df.hint("rebalance")
            ),
        )
        self.tables[name] = [
            *(p for p in self._parts(name) if p not in small_parts),
            compacted,
        ]
        return len(small_parts)

    def _parts(self, name: str) -> list[str]:
        return self.tables.get(name) or self.warehouse._parts(name)

    def _write(self, name: str, rows: DataFrame) -> tuple[str, DataFrame]:
        part = f"{name}/{uuid4().hex}"
        return part, save(rows, self.warehouse.folder / part, self.warehouse.spark)
