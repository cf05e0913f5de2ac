"""Full snapshots of the master tables, stored by date."""

from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from duebook.functions.dates import ONE_DAY
from duebook.rules import SNAPSHOT_HISTORY_DAYS
from duebook.session import run_concurrently
from duebook.sources.files import Location, OwnedFolder
from duebook.sources.store import (
    COMMIT_MARKER,
    TableStore,
    DatasetVersions,
    read_folder,
    write_folder,
)
from duebook.workspace import Workspace

_EXPIRED = "_EXPIRED"


class Snapshots:
    """Snapshot storage with one folder per day. A snapshot is committed only after all of its tables are written."""

    def __init__(self, root: Location) -> None:
        self.root = root
        self._made: dict[date, OwnedFolder] = {}

    @classmethod
    def of(cls, workspace: Workspace) -> Self:
        return cls(workspace.root / "snapshots")

    def days(self) -> list[date]:
        """Return the dates that have a restorable snapshot."""
        return [day for day in self._stored_days() if self._current(day)]

    def take(self, day: date, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables as the snapshot for ``day``, superseding any existing snapshot for that date."""
        if not self._folder(day).exists():
            self._made[day] = OwnedFolder(self.root, day.isoformat())
        version = DatasetVersions(self._folder(day)).upcoming()
        run_concurrently(
            self.root.spark,
            [partial(write_folder, version / name, df) for name, df in tables.items()],
        )
        version.write_marker(COMMIT_MARKER)

    def read(self, day: date) -> dict[str, DataFrame]:
        version = self._current(day)
        if version is None:
            raise FileNotFoundError(f"no snapshot of {day} in {self.root}")
        return {table.name: read_folder(table) for table in version.children()}

    def restore(self, day: date, masters: TableStore) -> None:
        """Restore the master tables from a day's snapshot. Fail without changes if any of it is missing or unreadable."""
        masters.write_all(self.read(day))

    def prune(self, today: date, retention_days: int = SNAPSHOT_HISTORY_DAYS) -> None:
        """Expire snapshots older than ``retention_days``.

        Only day folders created by this run are deleted. Pre-existing snapshots are marked as expired
        instead, and ``obsolete`` lists them for external cleanup.
        """
        for day in self._stored_days():
            if day >= today - retention_days * ONE_DAY:
                break
            if day in self._made:
                self._made.pop(day).remove()
            elif version := self._current(day):
                version.write_marker(_EXPIRED)

    def obsolete(self) -> list[Location]:
        """List the folders of expired days and of snapshots superseded by a later one for the same day."""
        folders = []
        for folder in map(self._folder, self._stored_days()):
            latest = DatasetVersions(folder).current()
            folders += (
                [folder]
                if latest and (latest / _EXPIRED).exists()
                else DatasetVersions(folder).obsolete()
            )
        return folders

    def _folder(self, day: date) -> Location:
        return self.root / day.isoformat()

    def _stored_days(self) -> list[date]:
        return [date.fromisoformat(folder.name) for folder in self.root.children()]

    def _current(self, day: date) -> Location | None:
        version = DatasetVersions(self._folder(day)).current()
        return None if version is None or (version / _EXPIRED).exists() else version
