"""Permanent SCD Type 2 history of a master table, unaffected by retention and snapshot pruning.

A version spans consecutive snapshots in which a key has the same values, ignoring ``lastmod``. It is valid from the
date of its first snapshot until the date of the first snapshot without it, and is closed as ``changed`` or
``removed``. A key that reappears starts a new version.

Versions closed on each day are written once and never rewritten. That day's open versions go in a separate partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from duebook.archive.snapshots import Snapshots
from duebook.operators.columns import empty_table
from duebook.operators.joins import bloom_prefilter
from duebook.schemas import DATE, INT, ITEM_MASTER, Field, Table
from duebook.sources.files import Location
from duebook.sources.store import COMMIT_MARKER, DatasetVersions, get_version_label
from duebook.workspace import Workspace

_FOLDER = "history"
_OPEN = "open"
_VERSION_FIELDS = (
    Field("version_no", INT),
    Field("valid_from", DATE),
    Field("valid_to", DATE),
    Field("end_reason"),
)


def build_history_table(master: Table) -> Table:
    return Table(
        master.name,
        (*master.without("lastmod").fields, *_VERSION_FIELDS),
        (*master.key, "valid_from"),
    )


def merge_snapshot(
    current: DataFrame,
    removed: DataFrame,
    snapshot: DataFrame,
    day: date,
    master: Table,
) -> DataFrame:
    """Merge a snapshot into the ``current`` versions and return the unchanged, closed and new versions.

    Only keys and version numbers are read from ``removed``, to continue the numbering of keys that reappear.
    """
    key = list(master.key)
    date_literal = f"DATE '{day}'"
    values = f"struct({', '.join(master.without('lastmod', *key).columns)})"
    last_removed = (
        bloom_prefilter(removed, snapshot, key)
        .groupBy(*key)
        .agg(F.max("version_no").alias("removed_no"))
    )
    previous = current.selectExpr(*key, f"{values} AS old", "version_no", "valid_from")
    joined = previous.join(
        snapshot.selectExpr(*key, f"{values} AS new").join(last_removed, key, "left"),
        key,
        "full_outer",
    )
    existing_version = f"""struct(
        old AS state, version_no, valid_from, IF(old <=> new, NULL, {date_literal}) AS valid_to,
        CASE WHEN new IS NULL THEN 'removed' WHEN old != new THEN 'changed' END AS end_reason)"""
    new_version = f"""struct(
        IF(old <=> new, NULL, new) AS state, coalesce(version_no, removed_no, 0) + 1 AS version_no,
        {date_literal} AS valid_from, date(NULL) AS valid_to, string(NULL) AS end_reason)"""
    versions = joined.selectExpr(
        *key, f"inline(array({existing_version}, {new_version}))"
    ).filter("state IS NOT NULL")
    return versions.select("*", "state.*").select(*build_history_table(master).columns)


def _get_history_versions(workspace: Workspace, master: Table) -> DatasetVersions:
    return DatasetVersions(workspace.root / _FOLDER / master.name)


def _list_partitions(commits: Sequence[Location], *names: str) -> list[Location]:
    return [
        partition
        for commit in commits
        for name in names
        if (partition := commit / f"part={name}").exists()
    ]


def _read(
    workspace: Workspace, master: Table, partitions: Sequence[Location]
) -> DataFrame:
    table = build_history_table(master)
    if not partitions:
        return empty_table(workspace.spark, table)
    return workspace.spark.read.schema(table.schema).parquet(
        *(partition.path for partition in partitions)
    )


def read_history(workspace: Workspace, master: Table = ITEM_MASTER) -> DataFrame:
    """Return all closed versions and the open versions from the latest commit."""
    if not (commits := list(_get_history_versions(workspace, master).newest_first())):
        raise FileNotFoundError(f"no history of {master.name} in {workspace.root}")
    return _read(
        workspace,
        master,
        _list_partitions(commits, "changed", "removed")
        + _list_partitions(commits[:1], _OPEN),
    )


def add_snapshot(
    workspace: Workspace, day: date, master: Table = ITEM_MASTER
) -> DataFrame:
    """Atomically merge a day's snapshot into the stored history without reading earlier snapshots.

    Rerunning the latest day is a no-op. An earlier day raises ``ValueError``.
    """
    history = _get_history_versions(workspace, master)
    label = day.isoformat()
    commits = list(history.newest_first())
    latest_label = get_version_label(commits[0]) if commits else ""
    if latest_label > label:
        raise ValueError(f"the history of {master.name} already reaches {latest_label}")
    if latest_label < label:
        current = _read(workspace, master, _list_partitions(commits[:1], _OPEN))
        removed = _read(workspace, master, _list_partitions(commits, "removed"))
        versions = merge_snapshot(
            current,
            removed,
            Snapshots.of(workspace).read(day)[master.name],
            day,
            master,
        )
        folder = history.upcoming(label)
        partition_col = coalesce("end_reason", lit(_OPEN))
        versions.withColumn("part", partition_col).write.parquet(
            folder.path, partitionBy="part"
        )
        folder.write_marker(COMMIT_MARKER)
    return read_history(workspace, master)


def obsolete(workspace: Workspace) -> list[Location]:
    """List the open-version partitions of all but the latest commit. Closed-version partitions must be kept permanently."""
    histories = (
        list(DatasetVersions(table).newest_first())
        for table in (workspace.root / _FOLDER).children()
    )
    return [
        partition
        for commits in histories
        for partition in _list_partitions(commits[1:], _OPEN)
    ]
