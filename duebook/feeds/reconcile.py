"""Reconcile the item feed receiver's state after a lost delivery, and resend missing or stale items.

For each item, the receiver keeps the records from the latest delivery that included it. Records are compared in their
serialized feed format, so changes the feed does not expose, such as padding or due dates, are not reported.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, sha2, struct, unhex

from duebook.feeds.jobs import read_text_fields, write_to_outbox
from duebook.feeds.layouts import FEED_DIALECT, ITEM_FEED
from duebook.functions.dates import timestamp
from duebook.functions.text import clean
from duebook.operators.columns import empty_table
from duebook.operators.joins import lookup
from duebook.schemas import ITEM_MASTER, MONEY
from duebook.sources.delimited import breaks_layout, format_record
from duebook.sources.files import Location
from duebook.sources.scratch import materialize
from duebook.workspace import Workspace

_KEY = ITEM_MASTER.key


def _with_key_and_digest(df: DataFrame) -> DataFrame:
    """Project typed or string feed rows to a cleaned key, a ``digest`` of the serialized line and a ``row`` struct."""
    return df.select(
        *(
            col(name).try_cast("bigint") if name == "docnum" else clean(name)
            for name in _KEY
        ),
        col("openval_doc").try_cast(MONEY),
        isnull("cleardate"),
        unhex(sha2(format_record(df, FEED_DIALECT), 256)),
        struct("*"),
    ).toDF(*_KEY, "openval_doc", "uncleared", "digest", "row")


def _read_receiver_state(
    workspace: Workspace, deliveries: Mapping[datetime, Location]
) -> DataFrame:
    """Return ``_with_key_and_digest`` output for each item's latest delivery, with ``sent_at`` instead of ``row``."""
    empty_feed = ITEM_FEED.lay_out(empty_table(workspace.spark, ITEM_MASTER))
    feeds_by_time = {
        sent_at: read_text_fields(folder, ITEM_FEED.columns)
        for sent_at, folder in deliveries.items()
    }
    timestamped_feeds = (
        _with_key_and_digest(df).drop("row").withColumn("sent_at", timestamp(sent_at))
        for sent_at, df in (feeds_by_time or {datetime.min: empty_feed}).items()
    )
    delivered = materialize(reduce(DataFrame.union, timestamped_feeds))
    latest = delivered.groupBy(*_KEY).agg(F.max("sent_at").alias("sent_at"))
    return materialize(
        lookup(delivered, latest, [*_KEY, "sent_at"], "left_semi", nulls_match=True)
    )


def reconcile_items(
    workspace: Workspace,
    deliveries: Mapping[datetime, Location],
    master: DataFrame,
    name: str,
) -> DataFrame:
    """Compare ``master`` with the received ``deliveries``, keyed by run time, and write the catch-up feed ``name``.

    Return the discrepancies. An item is ``stale`` if the receiver's records differ and ``missing`` if it has none. Both
    are ``resent``, unless they would break the file format, in which case they are quarantined. An uncleared record
    whose item is no longer in the master is ``orphaned`` and cannot be corrected by a feed. ``held_from`` is the date
    of the item's latest delivery. The feed's watermark is not updated.
    """
    receiver_state = _read_receiver_state(workspace, deliveries)
    current = _with_key_and_digest(ITEM_FEED.lay_out(master))
    to_resend = materialize(
        lookup(
            current, receiver_state.select("digest"), ["digest"], "left_anti"
        ).select("row.*")
    )
    write_to_outbox(workspace, name, to_resend)

    is_invalid = breaks_layout(to_resend, FEED_DIALECT)
    sent, quarantined = (
        _with_key_and_digest(to_resend.filter(condition))
        for condition in (~is_invalid, is_invalid)
    )
    flagged = sent.withColumn("resent", lit(True)).union(
        quarantined.withColumn("resent", lit(False))
    )
    out_of_sync = lookup(
        flagged,
        receiver_state.select(*_KEY, "sent_at").distinct(),
        _KEY,
        nulls_match=True,
    )
    orphans = lookup(
        receiver_state.filter("uncleared"),
        current.select(*_KEY),
        _KEY,
        "left_anti",
        nulls_match=True,
    )
    detail_exprs = "to_date(sent_at) AS held_from", "openval_doc"
    findings = out_of_sync.selectExpr(
        *_KEY,
        "IF(sent_at IS NULL, 'missing', 'stale') AS finding",
        *detail_exprs,
        "resent",
    )
    return findings.union(
        orphans.selectExpr(*_KEY, "'orphaned'", *detail_exprs, "false")
    )
