"""The nightly run: load the master tables, enrich them, publish the feeds and take a snapshot.

Each stage persists its output to the workspace and is recorded in the journal. Restarting with the same
run time skips completed stages, and an interrupted stage never writes a table twice, so a resumed run
produces the same result as an uninterrupted one.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from duebook import rules
from duebook.archive.snapshots import Snapshots
from duebook.customers.jobs import refresh_customers
from duebook.enrichment.jobs import enrich_customers, enrich_items
from duebook.feeds.jobs import (
    draft_feed,
    drafts_folder,
    get_feed_watermarks,
    release_staged_feed,
)
from duebook.feeds.layouts import FEEDS, Feed
from duebook.functions.dates import run_id
from duebook.ledger.jobs import CLEAR_DATE_LAYOUT, refresh_items, refresh_settlements
from duebook.plans.journal import Journal
from duebook.session import run_concurrently
from duebook.sources.files import Location
from duebook.sources.layouts import StorageLayout
from duebook.sources.tables import Sources
from duebook.statements.files import StatementSource
from duebook.statements.jobs import refresh_statements
from duebook.workspace import Workspace


@dataclass(frozen=True)
class NightlyRun:
    """A single attempt of the nightly run for ``as_of``.

    ``previous_run`` is when the masters were last processed, used as a fallback if the workspace has no record of it.
    ``on_stage`` is called with each stage's name before the stage starts; if it raises, the stage fails.
    """

    sources: Sources
    statements: StatementSource
    workspace: Workspace
    as_of: datetime
    previous_run: datetime | None = None
    history_days: int = rules.HISTORY_DAYS
    history_months: int = rules.STATEMENT_HISTORY_MONTHS
    snapshot_days: int = rules.SNAPSHOT_HISTORY_DAYS
    staged_overlay: bool = False
    on_stage: Callable[[str], None] | None = None

    @property
    def journal(self) -> Journal:
        return Journal(self.workspace.root / "runs")

    def run(self) -> None:
        """Run all phases. After a failure, wait for in-flight loads but start no further stages.

        On completion, delete the intermediate master versions that this attempt loaded and enrichment superseded.
        """
        attempt = replace(self, workspace=replace(self.workspace, made=[]))
        attempt.load()
        attempt.enrich()
        attempt.publish()
        attempt.archive()
        attempt.workspace.masters.free_replaced()

    def load(self) -> None:
        """Refresh the four master tables. They are independent, so they load concurrently."""
        ledger_kwargs = {"as_of": self.as_of, "history_days": self.history_days}
        jobs = {
            # Enrichment rewrites the items, so partitioning by day is deferred to that write.
            "load_items": partial(
                refresh_items, self.sources, layout=StorageLayout(), **ledger_kwargs
            ),
            "load_settlements": partial(
                refresh_settlements, self.sources, **ledger_kwargs
            ),
            "load_statements": partial(
                refresh_statements,
                self.statements,
                as_of=self.as_of,
                history_months=self.history_months,
            ),
            "load_customers": partial(
                refresh_customers,
                self.sources,
                as_of=self.as_of,
                staged_overlay=self.staged_overlay,
            ),
        }
        run_concurrently(
            self.workspace.spark,
            (self._begin(stage, job, stamps=True) for stage, job in jobs.items()),
        )

    def enrich(self) -> None:
        since = (
            self.journal.last_run_of("enrich_customers", self.as_of)
            or self.previous_run
            or datetime.min
        )
        self._stage(
            "enrich_customers",
            partial(enrich_customers, since=since, as_of=self.as_of),
            stamps=True,
        )
        self._stage(
            "enrich_items",
            partial(enrich_items, as_of=self.as_of, layout=CLEAR_DATE_LAYOUT),
            stamps=True,
        )

    def publish(self) -> None:
        """Write the feeds concurrently to a staging folder hidden from consumers, then publish them sequentially."""
        with drafts_folder(self.workspace) as staging_dir:
            run_concurrently(
                self.workspace.spark,
                [partial(self._draft, feed, staging_dir) for feed in FEEDS],
            )
            for feed in FEEDS:
                self._release(feed, staging_dir)

    def archive(self) -> None:
        snapshots = Snapshots.of(self.workspace)
        run_date = self.as_of.date()
        self._stage(
            "take_snapshot",
            lambda workspace: snapshots.take(run_date, workspace.masters.read_all()),
        )
        self._stage(
            "prune_snapshots", lambda _: snapshots.prune(run_date, self.snapshot_days)
        )

    def _draft(self, feed: Feed, staging_dir: Location) -> None:
        """Write a feed to staging ahead of its write stage. Staged output is per attempt, so it is never stale."""
        stage = f"write_{feed.name}"
        if stage in self.journal.finished_stages(self.as_of):
            return
        with self.journal.recording_failure(self.as_of, stage):
            since = (
                get_feed_watermarks(self.workspace).current(feed.name)
                or self.previous_run
            )
            draft_feed(
                self._step(stage),
                feed,
                self.workspace.master(feed.master),
                since,
                self.as_of,
                staging_dir,
            )

    def _release(self, feed: Feed, staging_dir: Location) -> None:
        self._stage(
            f"write_{feed.name}",
            lambda workspace: release_staged_feed(
                workspace, feed, self.as_of, staging_dir
            ),
        )
        self._stage(
            f"mark_{feed.name}",
            lambda workspace: get_feed_watermarks(workspace).advance(
                feed.name, self.as_of
            ),
        )

    def _step(self, stage: str) -> Workspace:
        return self.workspace.for_step(f"{run_id(self.as_of)}-{stage}")

    def _begin(
        self, stage: str, job: Callable[[Workspace], object], stamps: bool = False
    ) -> Callable[[], None]:
        """Call ``on_stage`` and return the stage's runner. With ``stamps``, ``as_of`` must not lag the feed watermarks."""
        if stage in self.journal.finished_stages(self.as_of):
            return lambda: None
        with self.journal.recording_failure(self.as_of, stage):
            if self.on_stage:
                self.on_stage(stage)
            if stamps:
                get_feed_watermarks(self.workspace).require_unsent(self.as_of)
        return partial(
            self.journal.run, self.as_of, stage, partial(job, self._step(stage))
        )

    def _stage(
        self, stage: str, job: Callable[[Workspace], object], stamps: bool = False
    ) -> None:
        self._begin(stage, job, stamps)()
