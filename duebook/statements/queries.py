"""Built-in statement queries over a folder of tables. Jobs run in a temporary workspace."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from duebook.defaults import RUN_TIME, TODAY
from duebook.functions.dates import months_before
from duebook.rules import STATEMENT_HISTORY_MONTHS
from duebook.sources.tables import ParquetSources, Sources
from duebook.statements import audits, jobs, records, selection
from duebook.statements.files import StatementArchive
from duebook.workspace import open_temp_workspace


def read_archived_details(sources: Sources) -> DataFrame:
    return records.read_details(StatementArchive(sources.statement_files).lines())


def statement_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete record of each transaction across all statements."""
    sources, workspace = open_temp_workspace(spark, data_dir)
    return jobs.stage_statements(StatementArchive(sources.statement_files), workspace)


def select_statement_files(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    last_loaded: date | None = None,
) -> DataFrame:
    """Classify the daily files expected in each folder as selected, missing or stale (left from last year)."""
    cutoff = months_before(as_of, STATEMENT_HISTORY_MONTHS)
    pending_days = selection.get_pending_days(last_loaded, cutoff, as_of.date())
    return selection.classify_files(
        ParquetSources(spark, data_dir).statement_files, pending_days, cutoff
    )


def new_statements(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    last_loaded: date | None = date(2016, 6, 24),
) -> DataFrame:
    """Return the detail records that an incremental run would read, given the last loaded accounting date."""
    archive = StatementArchive(ParquetSources(spark, data_dir).statement_files)
    return records.read_details(
        archive.lines(selection.is_new(last_loaded, as_of, STATEMENT_HISTORY_MONTHS))
    )


def statement_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each statement file for header issues, unparseable fields, and truncated or duplicate detail lines."""
    return audits.audit_files(
        StatementArchive(ParquetSources(spark, data_dir).statement_files).lines()
    )


def misdated_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement files whose accounting date is inconsistent with their name or arrival time."""
    return audits.find_misdated_files(
        StatementArchive(ParquetSources(spark, data_dir).statement_files).lines()
    )


def statement_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose stored accounting date differs from one that a statement reports for their transaction."""
    sources = ParquetSources(spark, data_dir)
    return audits.find_date_mismatches(sources.items, read_archived_details(sources))


def unbilled_transactions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return statement transactions not referenced by any posted receivable."""
    sources = ParquetSources(spark, data_dir)
    return audits.unbilled(
        records.deduplicate_transactions(read_archived_details(sources)),
        sources.lines,
        sources.heads,
        today,
    )


def double_billed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement transactions referenced by more than one posted receivable."""
    sources = ParquetSources(spark, data_dir)
    return audits.find_double_billed(
        records.deduplicate_transactions(read_archived_details(sources)),
        sources.lines,
        sources.heads,
    )
