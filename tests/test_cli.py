from pathlib import Path

import pytest

from duebook.cli import main
from duebook.feeds.jobs import write_feed
from duebook.feeds.layouts import ITEM_FEED
from duebook.ledger.sql import ALL_SETTLEMENTS
from duebook.schemas import CUSTOMER_MASTER, FISCAL_CALENDAR, ITEM_MASTER
from duebook.sources.tables import ParquetSources
from duebook.streaming.ledger import SettlementTotals
from tests.support import (
    RUN_TIME,
    assert_matches_sql,
    assert_same_rows,
    values,
)


@pytest.fixture
def duebook(small_data_dir, workspace, capsys):
    """Return a function that runs a CLI command on the small dataset and returns its stdout."""

    def run(command):
        job, *options = command.split()
        main(
            [
                job,
                "--sources",
                small_data_dir,
                "--workspace",
                workspace.root.path,
                "--as-of",
                str(RUN_TIME),
                *options,
            ]
        )
        return capsys.readouterr().out

    return run


def test_nightly_run_then_maintenance_then_rollback(duebook, workspace, tmp_path):
    duebook(f"export-overlay --path {tmp_path}/overlay --separator ;")
    duebook(f"load-overlay --path {tmp_path}/overlay")
    duebook("nightly --previous-run 2016-06-27T06:00 --staged-overlay")
    nightly_items_df = workspace.master(ITEM_MASTER)
    assert "2016-07-01" in duebook("status")

    with pytest.raises(ValueError, match="has been sent up to"):
        duebook("resync")
    for command in (
        "resync --days 3",
        "retry-rejects",
        "repair-alternate-amounts",
        "backfill-statements --first 2016-06-01 --last 2016-06-30 --load",
        "rebuild-receivables --history-days 30",
        "due-dates --rebuild",
        "clean-hierarchy",
        "trim-items --history-days 0",
        "update-warehouse",
        "dashboard-extracts",
    ):
        duebook(f"{command} --as-of 2016-07-01T14:00")
    assert (
        workspace.store("warehouse")
        .read(ITEM_MASTER.name)
        .filter("cleardate IS NOT NULL")
        .isEmpty()
    )
    assert all(
        Path(folder, "_COMPLETE").exists() for folder in duebook("reports").split()
    )

    duebook("restore-snapshot --day 2016-07-01")
    assert_same_rows(workspace.master(ITEM_MASTER), nightly_items_df)
    assert "item_master/000002" in duebook("list-obsolete")


def test_dump_restore_and_resend(duebook, workspace, tmp_path):
    duebook(f"dump --master customer_master --path {tmp_path}/dump")
    duebook(f"restore-dump --master customer_master --path {tmp_path}/dump")
    custid = values(workspace.master(CUSTOMER_MASTER), "custid")[0]
    (tmp_path / "ids.txt").write_text(f"CUSTID\n{custid}\n")
    feed_dir = Path(
        duebook(f"resend-listed --ids {tmp_path}/ids.txt --name again").strip()
    )
    assert any(f"\n{custid}|" in file.read_text() for file in feed_dir.glob("part-*"))
    assert (
        duebook("resend-since --day 2016-06-01 --name june")
        .strip()
        .endswith("feeds/june")
    )


def test_query_accepts_parameters(spark, duebook, tmp_path):
    duebook(
        f"query --name settlements_days --set start=2016-06-01 --set days=10 --output {tmp_path}/out"
    )
    pay_dates = values(spark.read.parquet(f"{tmp_path}/out"), "paydate")
    assert "2016-06-01" <= pay_dates[0] <= pay_dates[-1] < "2016-06-11"
    with pytest.raises(SystemExit, match="no parameter colour"):
        duebook("query --name open_items --set colour=red")


def test_sources_can_be_defined_in_config_file(duebook, workspace, tmp_path):
    (tmp_path / "calendar.csv").write_text("PERIOD,YEAR,CLOSEDATE\n")
    config_path = tmp_path / "sources.toml"
    config_path.write_text(
        f'[fiscal_calendar]\nformat = "csv"\nheader = true\npath = "{tmp_path}/calendar.csv"\n'
    )
    with pytest.raises(
        LookupError, match="lacks the columns cutoffdate, lastmod, startdate"
    ):
        duebook(f"load-calendar --sources {config_path}")

    (tmp_path / "calendar.csv").write_text(
        "PERIOD,YEAR,CLOSEDATE,STARTDATE,CUTOFFDATE,LASTMOD\n7,2016,2016-07-29\n"
    )
    duebook(f"load-calendar --sources {config_path}")
    assert values(workspace.master(FISCAL_CALENDAR), "year", "period", "closedate") == [
        (2016, 7, "2016-07-29")
    ]


def test_stream_processes_input_files_in_bounded_batches(
    spark, duebook, workspace, small_data_dir, tmp_path
):
    sources = ParquetSources(spark, small_data_dir)
    sources.paylines.repartition(2).write.parquet(
        f"{tmp_path}/arrivals/ledger_paylines"
    )
    duebook(f"stream --table settlements --arrivals {tmp_path}/arrivals --max-files 1")
    job = SettlementTotals(sources, workspace.root / "streams" / "settlements")
    assert len(job.table.root.children()) == 2
    assert_matches_sql(job.read(), ALL_SETTLEMENTS, small_data_dir)


def test_catch_up_recovers_lost_feed(duebook, workspace, small_data_dir, spark):
    write_feed(
        workspace,
        ITEM_FEED,
        ParquetSources(spark, small_data_dir).items,
        None,
        RUN_TIME,
    )
    assert "missing" in duebook(
        "catch-up-items --lost 2016-07-01_AR_EXTRACT --name again"
    )
    assert (workspace.root / "feeds" / "again").exists()
    with pytest.raises(SystemExit, match="no item feed is named typo"):
        duebook("catch-up-items --lost typo --name other")


def test_month_end_jobs(duebook, workspace):
    assert "collected_late" in duebook("statement-funding")
    duebook("revalue --last-month-end 2016-05-31")
    assert workspace.store("revaluation").names() == [
        "daily_rates",
        "revalued_documents",
    ]
