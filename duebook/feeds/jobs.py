"""Jobs that write feeds and reports.

Each output is a folder of part files that becomes visible only once complete. The file formats have no
quoting, so rows containing a pipe or line break are written to a quarantine table named after the output.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from duebook.feeds.layouts import CUSTOMER_FEED, FEED_DIALECT, REPORT_DIALECT, Feed
from duebook.feeds.marks import FeedMarks
from duebook.functions.dates import run_id, timestamp
from duebook.functions.text import clean
from duebook.operators.constraints import with_violations
from duebook.operators.joins import lookup
from duebook.schemas import CUSTOMER_MASTER, ITEM_MASTER, TEXT
from duebook.session import run_concurrently
from duebook.sources.delimited import (
    Dialect,
    breaks_layout,
    build_delimiter_rules,
    read_delimited,
    write_delimited,
)
from duebook.sources.files import Location, OwnedFolder
from duebook.sources.store import COMMIT_MARKER, DatasetVersions
from duebook.workspace import Workspace

RESEND_LIST = "customers_to_resend"


def get_feed_watermarks(workspace: Workspace) -> FeedMarks:
    return FeedMarks(workspace.root / "marks")


def get_outbox(workspace: Workspace) -> Location:
    return workspace.root / "feeds"


def read_text_fields(folder: Location, columns: Sequence[str]) -> DataFrame:
    """Read the data rows of a feed or report as strings, treating empty fields as null."""
    schema = StructType([StructField(name, TEXT) for name in columns])
    return read_delimited(folder.spark, folder.path, schema, FEED_DIALECT)


def _write_export(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    folder: Location,
    dialect: Dialect,
    compression: str | None = None,
) -> None:
    is_invalid = breaks_layout(df, dialect)
    quarantined = with_violations(
        df.filter(is_invalid), build_delimiter_rules(df, dialect)
    )
    writes = [
        lambda: write_delimited(
            df.filter(~is_invalid), folder.path, dialect, compression
        ),
        lambda: workspace.quarantine.write(name, quarantined),
    ]
    run_concurrently(workspace.spark, writes)


@contextmanager
def drafts_folder(workspace: Workspace) -> Iterator[Location]:
    """Yield a new hidden staging folder in the outbox. On exit, delete it along with any unpublished output."""
    folder = OwnedFolder(get_outbox(workspace), f"_pending-{uuid.uuid4().hex}")
    try:
        yield folder
    finally:
        folder.remove()


def _draft(
    workspace: Workspace, df: DataFrame, folder: Location, marker_content: str = ""
) -> Location:
    _write_export(workspace, folder.name, df, folder, FEED_DIALECT)
    folder.write_marker(COMMIT_MARKER, marker_content)
    return folder


def write_to_outbox(workspace: Workspace, name: str, df: DataFrame) -> Location:
    """Write rows already in a feed's layout to the outbox. Fail if ``name`` already exists."""
    target = get_outbox(workspace) / name
    if target.exists():
        raise FileExistsError(f"{target} has been sent already")
    with drafts_folder(workspace) as staging_dir:
        _draft(workspace, df, staging_dir / name).rename(target)
    return target


def get_feed_folder(workspace: Workspace, feed: Feed, as_of: datetime) -> Location:
    """Return the feed's output folder, named by run date, or by run ID if another run already used that date."""
    daily_folder = get_outbox(workspace) / f"{as_of.date()}_{feed.name}"
    if daily_folder.read_marker(COMMIT_MARKER) in (None, run_id(as_of)):
        return daily_folder
    return get_outbox(workspace) / f"{run_id(as_of)}_{feed.name}"


def list_sent_feeds(workspace: Workspace, feed: Feed) -> dict[datetime, Location]:
    """Return the feed's published folders keyed by run time, excluding resends and catch-up feeds."""
    folders = (
        folder
        for folder in get_outbox(workspace).children()
        if folder.name.endswith(f"_{feed.name}")
    )
    return {
        datetime.fromisoformat(run): folder
        for folder in folders
        if (run := folder.read_marker(COMMIT_MARKER))
    }


def draft_feed(
    workspace: Workspace,
    feed: Feed,
    df: DataFrame,
    since: datetime | None,
    as_of: datetime,
    staging_dir: Location,
) -> None:
    """Write rows changed after ``since`` to ``staging_dir``, unless this run's feed is already published."""
    folder = get_feed_folder(workspace, feed, as_of)
    if folder.exists():
        return
    if since and since > as_of:
        raise ValueError(
            f"{feed.name} has been sent up to {since}; choose a run time after that"
        )
    _draft(
        workspace,
        feed.lay_out(feed.changes(df, since)),
        staging_dir / folder.name,
        run_id(as_of),
    )


def release_staged_feed(
    workspace: Workspace, feed: Feed, as_of: datetime, staging_dir: Location
) -> Location:
    """Move a staged feed into the outbox, unless this run's feed is already published."""
    folder = get_feed_folder(workspace, feed, as_of)
    if not folder.exists():
        (staging_dir / folder.name).rename(folder)
    return folder


def write_feed(
    workspace: Workspace,
    feed: Feed,
    df: DataFrame,
    since: datetime | None,
    as_of: datetime,
) -> Location:
    """Write rows changed after ``since`` to the outbox, unless this run's feed is already published."""
    with drafts_folder(workspace) as staging_dir:
        draft_feed(workspace, feed, df, since, as_of, staging_dir)
        return release_staged_feed(workspace, feed, as_of, staging_dir)


def publish_feed(
    workspace: Workspace, feed: Feed, df: DataFrame, as_of: datetime
) -> Location:
    """Write rows changed since the feed's watermark, advancing it only after the write succeeds."""
    watermarks = get_feed_watermarks(workspace)
    folder = write_feed(workspace, feed, df, watermarks.current(feed.name), as_of)
    watermarks.advance(feed.name, as_of)
    return folder


def resend_customers_since(
    workspace: Workspace, start_date: date, name: str
) -> Location:
    """Resend non-dormant customers changed on or after ``start_date``, without updating watermarks."""
    changed = workspace.master(CUSTOMER_MASTER).filter(
        col("lastmod") >= timestamp(start_date)
    )
    return write_to_outbox(
        workspace,
        name,
        CUSTOMER_FEED.lay_out(CUSTOMER_FEED.changes(changed, since=None)),
    )


def stage_resend_list(workspace: Workspace, path: str) -> DataFrame:
    """Stage the distinct customer IDs from a text file, or folder of files, with a header and one ID per line."""
    ids = read_text_fields(Location(workspace.spark, path), ["custid"]).select(
        clean("custid").alias("custid")
    )
    return workspace.staging.write(RESEND_LIST, ids.dropna().distinct())


def resend_customers(workspace: Workspace, id_list_path: str, name: str) -> Location:
    """Resend the customers in an ID list, including dormant ones, without updating watermarks."""
    ids = stage_resend_list(workspace, id_list_path)
    customers = lookup(workspace.master(CUSTOMER_MASTER), ids, ["custid"], "left_semi")
    return write_to_outbox(workspace, name, CUSTOMER_FEED.lay_out(customers))


def get_report_versions(workspace: Workspace, name: str) -> DatasetVersions:
    return DatasetVersions(workspace.root / "reports" / name)


def _replace_report(
    workspace: Workspace, name: str, df: DataFrame, compression: str | None
) -> Location:
    folder = get_report_versions(workspace, name).upcoming()
    _write_export(workspace, f"{name}_report", df, folder, REPORT_DIALECT, compression)
    folder.write_marker(COMMIT_MARKER)
    return folder


def report_open_items(workspace: Workspace, compression: str | None = None) -> Location:
    """Replace the report of all uncleared items."""
    open_items = workspace.master(ITEM_MASTER).filter("cleardate IS NULL")
    return _replace_report(workspace, "open_items", open_items, compression)


def report_customers(workspace: Workspace, compression: str | None = None) -> Location:
    """Replace the report of all customers."""
    return _replace_report(
        workspace, "customers", workspace.master(CUSTOMER_MASTER), compression
    )
