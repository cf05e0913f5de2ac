from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from duebook.feeds import jobs
from duebook.feeds.layouts import CUSTOMER_FEED, SETTLEMENT_FEED
from duebook.plans.status import quarantine_summary
from duebook.rules import DORMANT_TIMESTAMP
from duebook.schemas import CUSTOMER_MASTER, SETTLEMENT_MASTER
from tests.support import RUN_TIME, customers, make_df, values


def read_sent_ids(folder):
    return values(jobs.read_text_fields(folder, CUSTOMER_FEED.columns), "custid")


def stamped(**lastmod_by_custid):
    return customers(
        *(
            {"custid": custid, "lastmod": lastmod}
            for custid, lastmod in lastmod_by_custid.items()
        )
    )


def test_settlement_feed_file_format(workspace):
    row = (
        "C165",
        " 012345 ",
        "AR PAYMENT",
        9,
        30_000_000_001,
        "2016-06-30",
        "-1200.50",
        None,
        RUN_TIME,
    )
    folder = jobs.publish_feed(
        workspace, SETTLEMENT_FEED, make_df(SETTLEMENT_MASTER, [row]), RUN_TIME
    )
    assert folder.name == "2016-07-01_Payment_Cross_Reference"
    header = b"CMPCODE|DOCTYPE|DOCNUM|CUSTID|PAYDATE|MATCHREF|DOCCURR|PAYVAL_DOC\r\n"
    data = b"C165|AR PAYMENT|9|012345|2016-06-30|30000000001||-1200.5\r\n"
    assert [file.read_bytes() for file in sorted(Path(folder.path).glob("part-*"))] == [
        header,
        header + data,
    ]


def test_changes_are_published_exactly_once_across_same_day_runs(workspace):
    afternoon = datetime(2016, 7, 1, 14)
    morning_df = stamped(A=RUN_TIME, DORMANT=DORMANT_TIMESTAMP, UNSTAMPED=None)
    first_output = jobs.publish_feed(workspace, CUSTOMER_FEED, morning_df, RUN_TIME)
    rerun_output = jobs.publish_feed(workspace, CUSTOMER_FEED, morning_df, RUN_TIME)
    second_output = jobs.publish_feed(
        workspace, CUSTOMER_FEED, stamped(A=RUN_TIME, B=afternoon), afternoon
    )

    assert rerun_output.path == first_output.path
    assert (read_sent_ids(first_output), read_sent_ids(second_output)) == (["A"], ["B"])
    assert jobs.get_feed_watermarks(workspace).current(CUSTOMER_FEED.name) == afternoon


def test_failed_feed_is_not_published_and_does_not_advance_watermark(spark, workspace):
    failing_df = workspace.replace_master(
        CUSTOMER_MASTER, stamped(A=RUN_TIME)
    ).withColumn("terms", expr("int(raise_error('lost midway'))"))
    with pytest.raises(Exception, match="lost midway"):
        jobs.publish_feed(workspace, CUSTOMER_FEED, failing_df, RUN_TIME)
    assert jobs.get_outbox(workspace).children() == []
    assert jobs.get_feed_watermarks(workspace).current(CUSTOMER_FEED.name) is None


def test_rows_with_embedded_delimiters_or_newlines_are_quarantined(workspace):
    names = {"A": "Pipe | Co", "B": "Two\nLines", "C": "Trailing\r\n"}
    customers_df = customers(
        *(
            {"custid": custid, "name": name, "lastmod": RUN_TIME}
            for custid, name in names.items()
        )
    )
    folder = jobs.publish_feed(workspace, CUSTOMER_FEED, customers_df, RUN_TIME)
    assert read_sent_ids(folder) == ["C"]
    assert values(workspace.quarantine.read(folder.name), "custid") == ["A", "B"]
    assert values(quarantine_summary(workspace)) == [
        (folder.name, "breaks_layout", "name", 2)
    ]


def test_resends_do_not_advance_watermarks(workspace, tmp_path):
    customers_df = stamped(
        CUSTID=DORMANT_TIMESTAMP, EVE="2016-06-19 23:59:59", MIDNIGHT="2016-06-20"
    )
    workspace.replace_master(CUSTOMER_MASTER, customers_df)
    ids_path = tmp_path / "ids.txt"
    ids_path.write_bytes(b"CUSTID\r\n EVE\t\r\n\r\nEVE\r\nCUSTID\r\nnobody\r\n")

    assert read_sent_ids(
        jobs.resend_customers_since(workspace, date(2016, 6, 20), "recent")
    ) == ["MIDNIGHT"]
    assert read_sent_ids(
        jobs.resend_customers_since(workspace, date(2001, 1, 1), "all")
    ) == ["EVE", "MIDNIGHT"]
    assert read_sent_ids(jobs.resend_customers(workspace, str(ids_path), "listed")) == [
        "CUSTID",
        "EVE",
    ]
    assert jobs.get_feed_watermarks(workspace).current(CUSTOMER_FEED.name) is None
    with pytest.raises(FileExistsError):
        jobs.resend_customers_since(workspace, date(2016, 6, 20), "recent")


def test_report_replaces_previous_version(workspace):
    workspace.replace_master(CUSTOMER_MASTER, customers())
    jobs.report_customers(workspace)
    workspace.replace_master(CUSTOMER_MASTER, stamped(A="2016-06-09 18:05"))
    compressed_output = jobs.report_customers(workspace, "gzip")
    assert {file.suffix for file in Path(compressed_output.path).glob("part-*")} == {
        ".gz"
    }
    current_df = jobs.read_text_fields(
        jobs.get_report_versions(workspace, "customers").current(),
        CUSTOMER_MASTER.columns,
    )
    assert values(current_df, "custid", "lastmod") == [("A", "06/09/2016 18:05:00")]
