"""Versioned tables with atomic overwrites.

Parquet cannot be updated in place, so each write creates a new numbered folder and then commits it as the current
version with a marker file. A failed write leaves the table unchanged, and a job can read the table it overwrites.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from duebook.session import run_concurrently
from duebook.sources.files import Location, OwnedFolder
from duebook.sources.layouts import StorageLayout

COMMIT_MARKER = "_COMPLETE"
# Written for each table in a multi-table commit. It references the marker in the store root that commits them all.
_PREPARED = "_PREPARED"

# A table's initial data: a Parquet path, or a function that loads it from another source.
Seed = str | Callable[[], DataFrame]


def _get_group_commit_schema(version: Location) -> str | None:
    """Return the schema JSON of a version in a completed multi-table commit, or ``None`` for any other version."""
    if (marker_text := version.read_marker(_PREPARED)) is None:
        return None
    commit_marker, _, schema_json = marker_text.partition("\n")
    store_root = Location(version.spark, version.path.rsplit("/", 2)[0])
    return schema_json if (store_root / commit_marker).exists() else None


def is_complete(folder: Location) -> bool:
    return (folder / COMMIT_MARKER).exists() or _get_group_commit_schema(
        folder
    ) is not None


def number_of(version: Location) -> int:
    return int(version.name.partition("_")[0])


def get_version_label(version: Location) -> str:
    return version.name.partition("_")[2]


def _read_marker_metadata(folder: Location) -> tuple[StructType, StorageLayout]:
    """Return the schema and storage layout recorded in a committed folder's marker."""
    metadata = json.loads(
        folder.read_marker(COMMIT_MARKER) or _get_group_commit_schema(folder)
    )
    return StructType.fromJson(metadata), StorageLayout(**metadata.get("layout", {}))


def write_folder(
    folder: Location,
    rows: DataFrame,
    verify: Callable[[DataFrame], None] | None = None,
    notes: Sequence[str] = (),
    layout: StorageLayout = StorageLayout(),
) -> DataFrame:
    """Write rows to a new folder and commit it, unless ``verify`` raises on the written data.

    Columns listed in ``notes`` are written and returned, but omitted from the schema that later readers use.
    """
    layout.write(rows, folder)
    written_df = layout.read(folder, rows.schema)
    if verify:
        verify(written_df)
    schema = StructType([field for field in rows.schema if field.name not in notes])
    folder.write_marker(
        COMMIT_MARKER, json.dumps({**schema.jsonValue(), "layout": asdict(layout)})
    )
    return written_df


def read_folder(folder: Location, since: datetime | None = None) -> DataFrame:
    """Read a committed folder with its recorded schema, pruning any date partitions entirely before ``since``."""
    schema, layout = _read_marker_metadata(folder)
    return layout.read(folder, schema, since)


@dataclass(frozen=True)
class DatasetVersions:
    """The version folders of a dataset, such as ``000007`` or, with a label, ``000007_load``."""

    root: Location

    def newest_first(self) -> Iterator[Location]:
        """Iterate over the committed versions, newest first."""
        return filter(is_complete, reversed(self.all()))

    def current(self, label: str | None = None) -> Location | None:
        """Return the latest committed version, optionally filtered by ``label``."""
        candidates = (
            folder
            for folder in reversed(self.all())
            if label in (None, get_version_label(folder))
        )
        return next(filter(is_complete, candidates), None)

    def upcoming(self, label: str | None = None) -> Location:
        """Return the location for the next version."""
        next_number = 1 + max(map(number_of, self.all()), default=0)
        return self.root / (
            f"{next_number:06d}_{label}" if label else f"{next_number:06d}"
        )

    def obsolete(self) -> list[Location]:
        """Return all versions older than the current one, committed or not."""
        current = self.current()
        return [
            folder
            for folder in self.all()
            if current and number_of(folder) < number_of(current)
        ]

    def all(self) -> list[Location]:
        version_folders = (
            child
            for child in self.root.children()
            if child.name.partition("_")[0].isdigit()
        )
        return sorted(version_folders, key=number_of)


class TableSink(Protocol):
    def write(self, name: str, rows: DataFrame) -> object:
        """Overwrite the named table."""


@dataclass(frozen=True)
class TableStore:
    """A folder of versioned Parquet tables.

    ``seeds`` provide read-only initial data for tables that have not been written yet. A ``label`` makes writes
    idempotent: each table is written at most once, and a retry after a restart returns the data from the first write.
    ``made`` tracks the folders created by ``write`` so that ``free_replaced`` can clean them up.
    """

    root: Location
    seeds: Mapping[str, Seed] = field(default_factory=dict)
    label: str | None = None
    made: list[OwnedFolder] = field(default_factory=list, compare=False)

    def __contains__(self, name: str) -> bool:
        return name in self.seeds or self.versions(name).current() is not None

    def names(self) -> list[str]:
        return sorted(
            {
                *self.seeds,
                *(child.name for child in self.root.children() if child.name in self),
            }
        )

    def read(
        self,
        name: str,
        seed_schema: StructType | None = None,
        since: datetime | None = None,
    ) -> DataFrame:
        """Read the current version with ``read_folder``, falling back to the table's seed.

        A seed path is read with ``seed_schema`` if given; otherwise its schema is inferred from the files.
        """
        if current := self.versions(name).current():
            return read_folder(current, since)
        if name not in self.seeds:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        seed = self.seeds[name]
        return (
            seed()
            if callable(seed)
            else self.root.spark.read.load(seed, "parquet", seed_schema)
        )

    def read_for_join(
        self, name: str, seed_schema: StructType | None = None
    ) -> DataFrame:
        """Like ``read``, but preserve bucketing so a join on the bucket key does not shuffle this table."""
        versions = self.versions(name)
        if not (current := versions.current(self.label) or versions.current()):
            return self.read(name, seed_schema)
        schema, layout = _read_marker_metadata(current)
        return layout.read_for_join(current, schema)

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in self.names()}

    def layout(self, name: str) -> StorageLayout:
        """Return the current version's storage layout, or the default layout for a seed or missing table."""
        current = self.versions(name).current()
        return _read_marker_metadata(current)[1] if current else StorageLayout()

    def write(
        self,
        name: str,
        rows: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
        notes: Sequence[str] = (),
        layout: StorageLayout = StorageLayout(),
    ) -> DataFrame:
        """Overwrite a table using ``write_folder`` and return the written data."""
        versions = self.versions(name)
        if self.label and (existing_version := versions.current(self.label)):
            return _read_marker_metadata(existing_version)[1].read(
                existing_version, rows.schema
            )
        folder = OwnedFolder(versions.root, versions.upcoming(self.label).name)
        self.made.append(folder)
        return write_folder(folder, rows, verify, notes, layout)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables atomically. They share one commit marker, so a crash cannot commit only some."""
        commit_marker = f"_COMMIT_{uuid.uuid4().hex}"
        folders = {name: self.versions(name).upcoming(self.label) for name in tables}
        run_concurrently(
            self.root.spark,
            [
                partial(StorageLayout().write, rows, folders[name])
                for name, rows in tables.items()
            ],
        )
        for name, rows in tables.items():
            folders[name].write_marker(
                _PREPARED, f"{commit_marker}\n{rows.schema.json()}"
            )
        self.root.write_marker(commit_marker)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a new version containing the existing data and ``rows``, unioned by column name."""
        return self.write(
            name, self.read(name).unionByName(rows) if name in self else rows
        )

    def obsolete(self) -> list[Location]:
        """Return the version folders that are no longer needed to read the current tables."""
        return [
            folder
            for child in self.root.children()
            for folder in DatasetVersions(child).obsolete()
        ]

    def free_replaced(self) -> None:
        """Delete the folders tracked in ``made`` that are now obsolete."""
        obsolete_paths = {folder.path for folder in self.obsolete()}
        for folder in self.made:
            if folder.path in obsolete_paths:
                folder.remove()

    def versions(self, name: str) -> DatasetVersions:
        return DatasetVersions(self.root / name)


class Quarantine(TableStore):
    """Tables of rejected rows. Every write appends, because a rejected row is not extracted again until it changes."""

    def read(
        self,
        name: str,
        seed_schema: StructType | None = None,
        since: datetime | None = None,
    ) -> DataFrame:
        """Read the rows rejected in all runs. ``rejected_in`` is a row's folder, which can be deleted once resolved."""
        if not (folders := list(self.versions(name).newest_first())):
            raise FileNotFoundError(f"no table {name} in {self.root}")
        rows = self.root.spark.read.schema(
            _read_marker_metadata(folders[0])[0]
        ).parquet(*(folder.path for folder in folders))
        return rows.withColumn(
            "rejected_in", expr("split_part(_metadata.file_path, '/', -2)")
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        return self.write(name, rows)

    def obsolete(self) -> list[Location]:
        return [folder for folder in super().obsolete() if not is_complete(folder)]
