"""Command-line interface: ``python -m duebook <job> --sources <folder> --workspace <folder> --as-of <time>``."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from duebook import rules, schemas
from duebook.archive import dumps, history
from duebook.archive.snapshots import Snapshots
from duebook.catalog import discover_queries
from duebook.customers import jobs as customers
from duebook.customers import overlay_file
from duebook.enrichment import jobs as enrichment
from duebook.feeds import jobs as feeds
from duebook.feeds.layouts import ITEM_FEED
from duebook.feeds.reconcile import reconcile_items
from duebook.forecasting import jobs as forecasting
from duebook.functions.dates import DayWindow
from duebook.ledger import jobs as ledger
from duebook.ledger.rejects import retry_items
from duebook.ledger.revaluation import revalue_receivables
from duebook.plans.nightly import NightlyRun
from duebook.plans.status import (
    high_water_marks,
    find_obsolete_folders,
    quarantine_summary,
)
from duebook.session import build_session
from duebook.sources.external import ConfiguredSources, JdbcTables
from duebook.sources.files import Location
from duebook.sources.tables import ParquetSources, Sources
from duebook.statements import jobs as statements
from duebook.statements.files import LandingFolder, StatementArchive, StatementSource
from duebook.streaming.ledger import CustomerBalances, ItemStates, SettlementTotals
from duebook.streaming.statements import AccountingDates, StatementIntake
from duebook.warehouse import jobs as warehouse
from duebook.workspace import Workspace


@dataclass
class Invocation:
    """Job context: the parsed arguments and the resources built from them."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def sources(self) -> Sources:
        path = self.args.sources
        if path.endswith(".toml"):
            return ConfiguredSources(self.spark, _read_settings(path))
        return ParquetSources(self.spark, path)

    @cached_property
    def workspace(self) -> Workspace:
        return Workspace(
            Location(self.spark, self.given("workspace")), self.sources.master_seeds()
        )

    @property
    def stamp(self) -> datetime:
        """The run timestamp, validated against the feed watermarks so that rows stamped with it get published."""
        feeds.get_feed_watermarks(self.workspace).require_unsent(self.args.as_of)
        return self.args.as_of

    @property
    def landing(self) -> LandingFolder:
        return LandingFolder(Location(self.spark, self.given("landing")))

    @property
    def statements(self) -> StatementSource:
        return (
            self.landing
            if self.args.landing
            else StatementArchive(self.sources.statement_files)
        )

    @property
    def night(self) -> NightlyRun:
        settings = {name: getattr(self.args, name) for name in _NIGHTLY_OPTIONS}
        return NightlyRun(
            self.sources, self.statements, self.workspace, self.args.as_of, **settings
        )

    def arrivals(self, table: schemas.Table) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.args.max_files} if self.args.max_files else {}
        )
        return self.spark.readStream.load(
            f"{self.given('arrivals')}/{table.name}", "parquet", table.schema, **options
        )

    def put_out(self, result: DataFrame) -> None:
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show(truncate=False)

    def given(self, option: str) -> str:
        if not (value := getattr(self.args, option)):
            raise SystemExit(f"{self.args.job} needs --{option}")
        return value


def _read_settings(path: str) -> dict:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


_DATE_OPTION = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
_FLAG = {"action": "store_true"}
_REQUIRED = {"required": True}
_HISTORY_DAYS = {"type": int, "default": rules.HISTORY_DAYS}
_HISTORY_MONTHS = {"type": int, "default": rules.STATEMENT_HISTORY_MONTHS}
_OUTPUT = {
    "output": {
        "help": "a new folder for the result as Parquet; without it the first rows are shown"
    }
}
_DUMP_MASTER_OPTION = {"choices": list(dumps.DUMPS), "required": True}

_COMMON_OPTIONS = {
    "sources": {
        **_REQUIRED,
        "help": "a folder of <table>.parquet, or a .toml file of reader options",
    },
    "workspace": {"help": "the folder that holds the masters and all outputs"},
    "landing": {
        "help": "the folder of statement files; without it they come from the table statement_files"
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the run time (default: now); give it again to resume",
    },
}
_NIGHTLY_OPTIONS = {
    "previous_run": {
        "type": datetime.fromisoformat,
        "help": "when the masters of a new workspace were last sent",
    },
    "history_days": _HISTORY_DAYS,
    "history_months": _HISTORY_MONTHS,
    "snapshot_days": {"type": int, "default": rules.SNAPSHOT_HISTORY_DAYS},
    "staged_overlay": {
        **_FLAG,
        "help": "use the overlay of load-overlay instead of reading its source",
    },
}

_JOBS: list[tuple[Callable[[Invocation], None], dict[str, dict]]] = []


def _register_job(**options: dict) -> Callable:
    """Register a function as a subcommand. ``options`` maps option names to ``add_argument`` keyword arguments."""

    def register(
        function: Callable[[Invocation], None],
    ) -> Callable[[Invocation], None]:
        _JOBS.append((function, options))
        return function

    return register


@_register_job(
    **_NIGHTLY_OPTIONS,
    only={
        "choices": ["load", "enrich", "publish", "archive"],
        "help": "run just this phase",
    },
)
def nightly(run: Invocation) -> None:
    """Load and enrich the master tables, publish the feeds and take a snapshot."""
    getattr(run.night, run.args.only or "run")()


@_register_job()
def load_calendar(run: Invocation) -> None:
    """Overwrite the workspace's fiscal calendar with the source calendar."""
    run.workspace.replace_master(schemas.FISCAL_CALENDAR, run.sources.calendar)


@_register_job(history_days=_HISTORY_DAYS)
def rebuild_receivables(run: Invocation) -> None:
    """Rebuild the item and settlement masters from the ledger alone."""
    ledger.rebuild_receivables(
        run.sources, run.workspace, run.stamp, run.args.history_days
    )


@_register_job(days={"type": int, "default": 1})
def resync(run: Invocation) -> None:
    """Reload the items that changed in the last N full days."""
    enrichment.resync_days(run.sources, run.workspace, run.stamp, run.args.days)


@_register_job(
    output={"help": "a new folder for each item's outcome and violations, as Parquet"}
)
def retry_rejects(run: Invocation) -> None:
    """Load the quarantined items that have been corrected in the ledger."""
    outcomes = retry_items(run.sources, run.workspace, run.stamp)
    if run.args.output:
        outcomes.write.parquet(run.args.output)
    outcomes.groupBy("outcome").count().orderBy("outcome").show()


@_register_job(history_days=_HISTORY_DAYS)
def trim_items(run: Invocation) -> None:
    """Drop the items that cleared before the retention window."""
    ledger.trim_items(run.workspace, run.args.as_of, run.args.history_days)


@_register_job()
def repair_alternate_amounts(run: Invocation) -> None:
    """Correct the alternate currency and amounts of open items."""
    ledger.repair_alternate_amounts(run.sources, run.workspace, run.stamp)


@_register_job(rebuild={**_FLAG, "help": "also replace the stored due dates"})
def due_dates(run: Invocation) -> None:
    """Derive the missing due dates."""
    enrichment.update_due_dates(run.workspace, run.stamp, rebuild=run.args.rebuild)


@_register_job()
def clean_hierarchy(run: Invocation) -> None:
    """Remove self-references, dangling parent references and short cycles from the customer master."""
    customers.clean_hierarchy(run.workspace)


@_register_job(
    first=_DATE_OPTION,
    last=_DATE_OPTION,
    history_months=_HISTORY_MONTHS,
    load={**_FLAG, "help": "add them to the master too"},
)
def backfill_statements(run: Invocation) -> None:
    """Stage the statements for a range of accounting dates."""
    backfill_args = run.statements, run.workspace, run.args.first, run.args.last
    if run.args.load:
        statements.load_backfill(
            *backfill_args, run.args.as_of, run.args.history_months
        )
    else:
        statements.backfill_statements(*backfill_args)


@_register_job(path=_REQUIRED, separator={"default": "|"})
def export_overlay(run: Invocation) -> None:
    """Export the overlay as quoted, delimited text."""
    overlay_file.export_overlay(run.sources, run.args.path, run.args.separator)


@_register_job(path=_REQUIRED, separator={"default": ";"})
def load_overlay(run: Invocation) -> None:
    """Stage the overlay from quoted, delimited text."""
    overlay_file.load_overlay_file(run.workspace, run.args.path, run.args.separator)


@_register_job(day=_DATE_OPTION, name=_REQUIRED)
def resend_since(run: Invocation) -> None:
    """Resend the customers that changed on or after the given date."""
    print(feeds.resend_customers_since(run.workspace, run.args.day, run.args.name))


@_register_job(
    ids={**_REQUIRED, "help": "a text file with a header and one id per line"},
    name=_REQUIRED,
)
def resend_listed(run: Invocation) -> None:
    """Resend the listed customers, including dormant ones."""
    print(feeds.resend_customers(run.workspace, run.args.ids, run.args.name))


@_register_job(
    lost={"nargs": "+", "default": (), "help": "the feeds that never arrived"},
    name=_REQUIRED,
    **_OUTPUT,
)
def catch_up_items(run: Invocation) -> None:
    """Send the items that are missing or stale downstream."""
    sent = feeds.list_sent_feeds(run.workspace, ITEM_FEED)
    if unknown := set(run.args.lost) - {folder.name for folder in sent.values()}:
        raise SystemExit(f"no item feed is named {min(unknown)}")
    delivered = {
        run_time: folder
        for run_time, folder in sent.items()
        if folder.name not in run.args.lost
    }
    run.put_out(
        reconcile_items(
            run.workspace,
            delivered,
            run.workspace.master(schemas.ITEM_MASTER),
            run.args.name,
        )
    )


@_register_job(**_OUTPUT)
def statement_funding(run: Invocation) -> None:
    """Report amounts collected against statement charges by security ID and period."""
    run.put_out(statements.report_funding(run.statements, run.sources, run.workspace))


@_register_job(last_month_end=_DATE_OPTION)
def revalue(run: Invocation) -> None:
    """Store the daily exchange rates and the month-end FX gain or loss on unpaid foreign-currency documents."""
    revalue_receivables(run.sources, run.workspace, run.args.last_month_end)


@_register_job(compression={"choices": ["gzip", "bzip2"]})
def reports(run: Invocation) -> None:
    """Write the full reports of uncleared items and of customers."""
    print(feeds.report_open_items(run.workspace, run.args.compression))
    print(feeds.report_customers(run.workspace, run.args.compression))


@_register_job(
    jdbc={
        "help": "a .toml file with JDBC writer options; without it the warehouse is in the workspace"
    }
)
def update_warehouse(run: Invocation) -> None:
    """Copy the master tables to the warehouse and flatten the customer hierarchy."""
    target = (
        JdbcTables(_read_settings(run.args.jdbc))
        if run.args.jdbc
        else run.workspace.store("warehouse")
    )
    warehouse.update_warehouse(run.workspace.masters, target)


@_register_job()
def dashboard_extracts(run: Invocation) -> None:
    """Publish full extracts of the item and customer masters for dashboards."""
    warehouse.publish_dashboard_extracts(
        run.workspace, run.workspace.store("dashboards")
    )


@_register_job(cutoff=_DATE_OPTION, evaluate_before=_DATE_OPTION)
def forecast_days(run: Invocation) -> None:
    """Train on payments before the cutoff and predict days to pay for invoices dated on or after it."""
    forecasting.forecast_days_to_pay(
        run.sources, run.workspace, run.args.cutoff, run.args.evaluate_before
    )


@_register_job(first=_DATE_OPTION, last=_DATE_OPTION)
def score_risk(run: Invocation) -> None:
    """Score the probability of slow payment for invoices in a date range."""
    forecasting.score_slow_payment(
        run.sources, run.workspace, DayWindow.through(run.args.first, run.args.last)
    )


@_register_job(day=_DATE_OPTION)
def restore_snapshot(run: Invocation) -> None:
    """Roll the master tables back to the snapshot for the given date."""
    Snapshots.of(run.workspace).restore(run.args.day, run.workspace.masters)


@_register_job(day=_DATE_OPTION)
def extend_history(run: Invocation) -> None:
    """Merge the snapshot for the given date into the SCD Type 2 item history."""
    history.add_snapshot(run.workspace, run.args.day)


@_register_job(master=_DUMP_MASTER_OPTION, path=_REQUIRED)
def dump(run: Invocation) -> None:
    """Export a master table as text and quarantine rows that the format cannot represent."""
    dump_format = dumps.DUMPS[run.args.master]
    rejected_df = dumps.write_dump(
        run.workspace.master(dump_format.master), dump_format, run.args.path
    )
    run.workspace.quarantine.write(f"{run.args.master}_dump", rejected_df)


@_register_job(master=_DUMP_MASTER_OPTION, path=_REQUIRED, pattern={"default": "*.txt"})
def restore_dump(run: Invocation) -> None:
    """Overwrite a master table with rows from text dumps."""
    dumps.restore_dump(
        run.workspace, dumps.DUMPS[run.args.master], run.args.path, run.args.pattern
    )


@_register_job(
    table={
        "choices": [
            "items",
            "settlements",
            "balances",
            "statements",
            "accounting_dates",
        ],
        "required": True,
    },
    arrivals={
        "help": "a folder with a subfolder per source table, in which new Parquet files appear"
    },
    max_files={
        "type": int,
        "help": "the most files in one batch; the rest follow in further batches",
    },
    every={
        "help": "an interval such as '5 minutes'; without it the stream stops when it has caught up"
    },
    check_seconds={
        "type": int,
        "default": 600,
        "help": "how often to look for landed files that a stream cannot see",
    },
)
def stream(run: Invocation) -> None:
    """Update a table incrementally as rows or files arrive. Accounting dates use the statement stream's output."""
    folder = run.workspace.root / "streams" / run.args.table
    trigger_interval = run.args.every
    match run.args.table:
        case "items":
            stream_query = ItemStates(run.sources, folder).start(
                run.arrivals(schemas.LEDGER_LINES), trigger_interval
            )
        case "settlements":
            stream_query = SettlementTotals(run.sources, folder).start(
                run.arrivals(schemas.LEDGER_PAYLINES), trigger_interval
            )
        case "balances":
            stream_query = CustomerBalances(run.sources, folder).start(
                run.arrivals(schemas.LEDGER_LINES), trigger_interval
            )
        case "statements" if run.args.landing:
            intake = StatementIntake(folder)
            stream_query = intake.watch(
                run.landing, trigger_interval, run.args.max_files
            )
            try:
                while not stream_query.awaitTermination(run.args.check_seconds):
                    intake.check(run.landing)
            finally:
                stream_query.stop()
        case "statements":
            stream_query = StatementIntake(folder).start(
                run.arrivals(schemas.STATEMENT_FILES), trigger_interval
            )
        case _:
            transactions = StatementIntake(
                run.workspace.root / "streams" / "statements"
            ).follow()
            stream_query = AccountingDates(folder).start(
                run.arrivals(schemas.ITEM_MASTER), transactions, trigger_interval
            )
    stream_query.awaitTermination()


@_register_job(
    rows={
        "type": int,
        "default": 50,
        "help": "how many of the most frequent violations to show",
    }
)
def status(run: Invocation) -> None:
    """Show the master tables' high-water marks and a summary of quarantined rows."""
    high_water_marks(run.workspace).show(vertical=True)
    quarantine_summary(run.workspace).orderBy("row_count", ascending=False).show(
        run.args.rows, truncate=False
    )


@_register_job()
def list_obsolete(run: Invocation) -> None:
    """Print the folders of replaced tables and expired snapshots, which are safe to delete."""
    for folder in find_obsolete_folders(run.workspace):
        print(folder)


@_register_job(
    name={
        "choices": list(discover_queries()),
        "required": True,
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    set={
        "action": "append",
        "metavar": "PARAMETER=VALUE",
        "help": "a day, time, number or text to pass",
    },
    **_OUTPUT,
)
def query(run: Invocation) -> None:
    """Run a built-in query on a folder of tables."""
    function = discover_queries()[run.args.name]
    settings = dict(setting.split("=", 1) for setting in run.args.set or ())
    parameters = {
        name: _parse_parameter(function, name, text) for name, text in settings.items()
    }
    run.put_out(function(run.spark, run.args.sources, **parameters))


def _parse_parameter(function: Callable, name: str, text: str) -> object:
    parsers = {str: str, int: int, datetime: datetime.fromisoformat}
    parsers |= dict.fromkeys([date, date | None], date.fromisoformat)
    annotation = inspect.get_annotations(function).get(name)
    if annotation not in parsers:
        raise SystemExit(
            f"{function.__name__} has no parameter {name} that can be set here"
        )
    return parsers[annotation](text)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="duebook", description="Accounts-receivable jobs on Apache Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for function, options in _JOBS:
        summary = inspect.getdoc(function)
        command = commands.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        for name, settings in {**_COMMON_OPTIONS, **options}.items():
            command.add_argument(f"--{name.replace('_', '-')}", **settings)
        command.set_defaults(
            function=function, as_of=datetime.now().replace(microsecond=0)
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    args.function(Invocation(build_session(), args))
