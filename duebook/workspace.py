"""The workspace directory, where jobs persist state between runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import constraints
from duebook.operators.columns import empty_table
from duebook.schemas import Table
from duebook.sources.files import Location, OwnedFolder
from duebook.sources.layouts import StorageLayout
from duebook.sources.scratch import materialize, new_scratch_location
from duebook.sources.store import Quarantine, Seed, TableStore
from duebook.sources.tables import ParquetSources


@dataclass(frozen=True)
class Workspace:
    """Master tables, staging tables, quarantined rows and outputs under one ``root``.

    ``seeds`` provides existing master tables as the initial state, and ``made`` tracks master versions written since.
    """

    root: Location
    seeds: Mapping[str, Seed] = field(default_factory=dict)
    step: str | None = None
    made: list[OwnedFolder] = field(default_factory=list, compare=False)

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def masters(self) -> TableStore:
        return TableStore(self.root / "masters", self.seeds, self.step, self.made)

    @property
    def staging(self) -> TableStore:
        return self.store("staging")

    @property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.root / "quarantine", label=self.step)

    def store(self, name: str) -> TableStore:
        return TableStore(self.root / name, label=self.step)

    def for_step(self, step: str) -> Workspace:
        """Return this workspace scoped to ``step``. Writes are idempotent: each table is written once across reruns."""
        return replace(self, step=step)

    def master(self, table: Table, since: datetime | None = None) -> DataFrame:
        """Read the current rows of a master table. Raises if it has been neither seeded nor loaded.

        ``since`` prunes earlier date partitions, for callers that will filter out the rows before it anyway.
        """
        return self.masters.read(table.name, table.schema, since)

    def master_so_far(self, table: Table, since: datetime | None = None) -> DataFrame:
        """Like ``master``, but return an empty DataFrame before the initial load."""
        return (
            self.master(table, since)
            if table.name in self.masters
            else empty_table(self.spark, table)
        )

    def replace_master(
        self,
        table: Table,
        df: DataFrame,
        notes: Sequence[str] = (),
        layout: StorageLayout | None = None,
    ) -> DataFrame:
        """Overwrite the master with its columns from ``df`` and return the stored rows, plus any ``notes`` columns.

        The existing storage layout is preserved, unless the caller passes a ``layout`` and has arranged ``df`` for it.
        """
        df = df.selectExpr(*table.columns, *notes)
        if layout is None:
            layout = self.masters.layout(table.name)
            df = layout.arrange(df)
        return self.masters.write(table.name, df, notes=notes, layout=layout)

    def admit(self, name: str, df: DataFrame, table: Table) -> DataFrame:
        """Return the distinct rows that satisfy the constraints of ``table`` and quarantine the rest under ``name``."""
        checked_df = materialize(constraints.check_constraints(df, table))
        self.quarantine.write(name, constraints.get_rejected_rows(checked_df, table))
        return constraints.get_valid_rows(checked_df)


def open_temp_workspace(
    spark: SparkSession, data_dir: str
) -> tuple[ParquetSources, Workspace]:
    """Return the source tables in ``data_dir`` and a temporary workspace seeded with the master tables among them."""
    sources = ParquetSources(spark, data_dir)
    return sources, Workspace(new_scratch_location(spark), sources.master_seeds())
