from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest

from duebook.archive.snapshots import Snapshots
from duebook.feeds.jobs import (
    draft_feed,
    get_feed_folder,
    get_feed_watermarks,
    get_outbox,
    read_text_fields,
)
from duebook.feeds.layouts import CUSTOMER_FEED, FEEDS, ITEM_FEED, SETTLEMENT_FEED
from duebook.plans.nightly import NightlyRun
from duebook.plans.queries import LOADED_MASTERS, create_trial_run
from duebook.plans.status import find_obsolete_folders
from duebook.rules import OPEN, PAID
from duebook.schemas import FISCAL_CALENDAR, ITEM_MASTER
from duebook.sources.files import Location
from duebook.statements.files import StatementArchive
from duebook.workspace import Workspace
from tests.support import (
    RUN_TIME,
    TODAY,
    assert_same_rows,
    make_df,
    make_head,
    ledger,
    line,
    make_payline,
    values,
)


class SimulatedCrash(Exception):
    pass


@pytest.fixture(scope="module")
def undisturbed(spark, data_dir):
    run = create_trial_run(spark, data_dir)
    run.run()
    return run


def read_sent_feed(run, feed):
    return read_text_fields(
        get_feed_folder(run.workspace, feed, run.as_of), feed.columns
    )


def test_run_publishes_feeds_advances_watermarks_and_snapshots_masters(undisturbed):
    workspace = undisturbed.workspace
    assert {folder.name for folder in get_outbox(workspace).children()} == {
        f"2016-07-01_{feed.name}" for feed in FEEDS
    }
    assert [get_feed_watermarks(workspace).current(feed.name) for feed in FEEDS] == [
        RUN_TIME
    ] * 3
    snapshot = Snapshots.of(workspace).read(TODAY)
    for table in LOADED_MASTERS.values():
        assert_same_rows(snapshot[table.name], workspace.master(table))


def test_run_writes_each_master_with_expected_layout(undisturbed):
    layouts = (
        undisturbed.workspace.masters.layout(table.name)
        for table in LOADED_MASTERS.values()
    )
    assert {layout.dated_by or layout.key for layout in layouts} == {
        "cleardate",
        "paydate",
        "acctdate",
        ("custid",),
    }


def test_run_deletes_its_own_superseded_versions(undisturbed):
    assert find_obsolete_folders(undisturbed.workspace) == []
    versions = undisturbed.workspace.masters.versions(ITEM_MASTER.name).all()
    assert [folder.name for folder in versions] == [
        "000002_20160701T060000-enrich_items"
    ]


def test_stages_are_idempotent_when_interrupted_before_journal_write(
    spark, data_dir, undisturbed, monkeypatch
):
    crash_markers = {
        "load_items.done",
        "enrich_customers.done",
        "write_AR_EXTRACT.done",
        "mark_AR_EXTRACT.done",
    }
    write_marker = Location.write_marker

    def fail_once(folder, name, text=""):
        if name in crash_markers:
            crash_markers.remove(name)
            raise SimulatedCrash(name)
        write_marker(folder, name, text)

    monkeypatch.setattr(Location, "write_marker", fail_once)
    run = create_trial_run(spark, data_dir)
    while crash_markers:
        with pytest.raises(SimulatedCrash):
            run.run()
    run.run()

    for table in LOADED_MASTERS.values():
        assert_same_rows(
            run.workspace.master(table), undisturbed.workspace.master(table)
        )
    for feed in FEEDS:
        assert_same_rows(read_sent_feed(run, feed), read_sent_feed(undisturbed, feed))
    assert (
        run.workspace.quarantine.read("items").count()
        == undisturbed.workspace.quarantine.read("items").count()
    )

    next_run = replace(run, as_of=RUN_TIME + timedelta(days=1), previous_run=None)
    next_run.run()
    assert set(values(read_sent_feed(next_run, SETTLEMENT_FEED), "paydate")) <= {
        "2016-07-01"
    }
    assert (
        read_sent_feed(next_run, CUSTOMER_FEED)
        .join(read_sent_feed(run, CUSTOMER_FEED), "custid")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="has been sent up to"):
        replace(run, as_of=RUN_TIME + timedelta(hours=1)).run()


def test_failure_is_recorded_and_skips_later_stages(spark, small_data_dir):
    def fail_stage(stage):
        raise SimulatedCrash(stage)

    run = replace(create_trial_run(spark, small_data_dir), on_stage=fail_stage)
    with pytest.raises(SimulatedCrash):
        run.run()
    (run_folder,) = run.journal.root.children()
    assert {entry.name.split(".")[0] for entry in run_folder.children()} == {
        "load_items"
    }
    assert run.journal.finished_stages(RUN_TIME) == set()
    assert [child.name for child in run.workspace.root.children()] == ["runs"]


def test_feed_failure_blocks_later_feeds(spark, small_data_dir):
    def fail_customer_feed(stage):
        if stage == f"write_{CUSTOMER_FEED.name}":
            raise SimulatedCrash(stage)

    run = replace(create_trial_run(spark, small_data_dir), on_stage=fail_customer_feed)
    with pytest.raises(SimulatedCrash):
        run.run()
    assert [folder.name for folder in get_outbox(run.workspace).children()] == [
        f"2016-07-01_{SETTLEMENT_FEED.name}"
    ]
    assert [
        get_feed_watermarks(run.workspace).current(feed.name) for feed in FEEDS
    ] == [RUN_TIME, None, None]
    assert not any(
        entry.path.startswith("_") for entry in get_outbox(run.workspace).walk()
    )


def test_failed_draft_blocks_all_feeds_and_leaves_outbox_empty(
    undisturbed, folder, monkeypatch
):
    def fail_after_item_draft(workspace, feed, *args):
        draft_feed(workspace, feed, *args)
        if feed is ITEM_FEED:
            raise SimulatedCrash(feed.name)

    seeds = {
        table.name: partial(undisturbed.workspace.master, table)
        for table in LOADED_MASTERS.values()
    }
    run = replace(undisturbed, workspace=Workspace(folder, seeds))
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr("duebook.plans.nightly.draft_feed", fail_after_item_draft)
        run.publish()
    assert list(get_outbox(run.workspace).walk()) == []
    assert [
        get_feed_watermarks(run.workspace).current(feed.name) for feed in FEEDS
    ] == [None] * 3
    (run_folder,) = run.journal.root.children()
    assert [entry.name.partition("-")[0] for entry in run_folder.children()] == [
        f"write_{ITEM_FEED.name}.failed"
    ]

    run.publish()
    for feed in FEEDS:
        assert_same_rows(read_sent_feed(run, feed), read_sent_feed(undisturbed, feed))


def test_next_run_sends_paid_new_and_reopened_items_exactly_once(workspace):
    def run_nightly(lines, heads, paylines, as_of):
        sources = ledger(lines, heads, paylines=paylines)
        run = NightlyRun(
            sources,
            StatementArchive(sources.statement_files),
            Workspace(workspace.root),
            as_of,
        )
        run.run()
        return run

    workspace.replace_master(FISCAL_CALENDAR, make_df(FISCAL_CALENDAR, []))
    unchanged_lines = [
        line(1, 1, OPEN, 10),
        line(9, 1, OPEN, 90, descr="too long " * 9),
    ]
    heads = [
        make_head(1, inpdate="2016-06-30 09:00"),
        make_head(2),
        make_head(3),
        make_head(9),
    ]
    paylines, noon = [make_payline(3, 1, 70, "2016-06-28 10:00")], "2016-07-01 12:00"
    first_run = run_nightly(
        [*unchanged_lines, line(2, 1, OPEN, 20), line(3, 1, PAID, 30)],
        heads,
        paylines,
        RUN_TIME,
    )
    changed_lines = [
        line(docnum, 1, pay_status, 10 * docnum, moddate=noon)
        for docnum, pay_status in ((2, PAID), (3, OPEN), (4, OPEN))
    ]
    paylines += [make_payline(2, 1, 71, noon), make_payline(3, 1, 0, noon)]
    second_run = run_nightly(
        [*unchanged_lines, *changed_lines],
        [*heads, make_head(4, inpdate=noon)],
        paylines,
        RUN_TIME + timedelta(days=1),
    )

    columns = ("docnum", "openval_doc", "cleardate")
    assert values(read_sent_feed(first_run, ITEM_FEED), *columns) == [
        ("1", "10", None),
        ("2", "20", None),
        ("3", None, "2016-06-28"),
    ]
    assert values(read_sent_feed(second_run, ITEM_FEED), *columns) == [
        ("2", None, "2016-07-01"),
        ("3", "30", None),
        ("4", "40", None),
    ]
    assert [
        values(read_sent_feed(run, SETTLEMENT_FEED), "matchref")
        for run in (first_run, second_run)
    ] == [["70"], ["71"]]
    assert [
        values(read_sent_feed(run, CUSTOMER_FEED), "custid")
        for run in (first_run, second_run)
    ] == [["123456"], []]

    rejected = values(workspace.quarantine.read("open_items"), "docnum", "rejected_in")
    assert rejected == [(9, "000001_20160701T060000-load_items")]
    obsolete_paths = [folder.path for folder in find_obsolete_folders(workspace)]
    assert any("item_master" in path for path in obsolete_paths) and not any(
        "/quarantine/" in path for path in obsolete_paths
    )
