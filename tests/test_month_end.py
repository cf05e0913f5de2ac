"""Test allocations, revaluation, funding, catch-up feeds and load status against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from duebook import schemas
from duebook.analytics.matches import allocate_payments
from duebook.feeds import jobs as feeds
from duebook.feeds.layouts import ITEM_FEED
from duebook.feeds.reconcile import reconcile_items
from duebook.ledger.revaluation import revalue_receivables
from duebook.plans.queries import high_water_marks, load_rejects
from duebook.rules import OPEN, PAID
from duebook.statements.files import StatementArchive
from duebook.statements.jobs import TRANSACTIONS_TABLE, report_funding
from tests.support import (
    RUN_TIME,
    detail_line,
    element,
    make_df,
    make_head,
    header_line,
    make_item,
    items,
    ledger,
    line,
    make_payline,
    statement_file,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")


def cast_int(column):
    return col(column).cast("int")


def test_allocates_credits_to_oldest_charges_first_and_leaves_remainder_unallocated():
    amounts = {
        (1, 1): 30,
        (1, 2): 20,
        (2, 1): 10,
        (3, 1): 5,
        (4, 1): -25,
        (5, 1): -35,
        (6, 1): None,
        (7, 1): -4,
    }
    lines = [line(*key, PAID, amount) for key, amount in amounts.items()]
    paylines = [
        make_payline(*key, 8 if key == (7, 1) else 7, None)
        for key in [*amounts, (1, 1)]
    ]
    heads = [
        make_head(1),
        make_head(2, docdate="2016-05-01"),
        make_head(4),
        make_head(5),
    ]
    sources = ledger(lines, heads, paylines=paylines)
    allocations_df = allocate_payments(sources.paylines, sources.lines, sources.heads)
    assert values(
        allocations_df,
        "matchref",
        cast_int("credit_docnum"),
        cast_int("charge_docnum"),
        "amount_home",
    ) == [
        (7, None, 3, 10),
        (7, 4, 1, 30),
        (7, 4, 2, 20),
        (7, 5, 1, 70),
        (8, 7, None, 8),
    ]


def test_large_match_yields_one_row_per_allocation_interval():
    lines = [
        line(docnum, 1, PAID, -3 if docnum < 2000 else 2) for docnum in range(5000)
    ]
    sources = ledger(
        lines, paylines=[make_payline(docnum, 1, 7, None) for docnum in range(5000)]
    )
    allocations_df = allocate_payments(sources.paylines, sources.lines, sources.heads)
    assert values(allocations_df.groupBy("amount_home").count()) == [
        (2, 2000),
        (4, 2000),
    ]


def test_revaluation_uses_latest_rate_and_rounds_each_value_once(workspace):
    lines = [
        line(1, 1, PAID, 100, valuehome=130, moddate="2016-06-30"),
        line(2, 1, PAID, 10**7, valuehome="14999994.99", moddate=None),
        line(3, 1, OPEN, 1, valuedoc="-0.01", valuehome=None, doccode="JOURNAL"),
        line(4, 1, OPEN, 9),
    ]
    heads = [
        make_head(1, docdate="2016-04-30", curdoc="USD"),
        make_head(2, docdate="2016-05-31", curdoc="USD"),
        make_head(3, docdate="2016-03-31", curdoc="USD", doccode="JOURNAL"),
        make_head(4),
    ]
    revalued_df = revalue_receivables(
        ledger(lines, heads), workspace, date(2016, 7, 30)
    )
    april_rate = Decimal("1.3")
    may_rate = Decimal("1.499999")
    cent = Decimal("0.01")
    assert values(
        revalued_df, cast_int("docnum"), "month_end", "booked_home", "rate", "gain_home"
    ) == [
        (1, "2016-04-30", 130, april_rate, 0),
        (1, "2016-05-31", 130, may_rate, 20),
        (3, "2016-03-31", 0, None, None),
        (3, "2016-04-30", 0, april_rate, -cent),
        (3, "2016-05-31", 0, may_rate, -cent),
        (3, "2016-06-30", 0, may_rate, -cent),
    ]
    rates_df = workspace.store("revaluation").read("daily_rates")
    assert values(rates_df) == [
        ("USD", "CAD", "2016-04-30", april_rate),
        ("USD", "CAD", "2016-05-31", may_rate),
    ]


def test_funding_report_assigns_each_statement_amount_to_one_status(workspace):
    def make_charge_line(xactid, cents):
        return detail_line(xactid).ljust(117) + cents

    charges = [
        make_charge_line(str(xactid), f"{100 * 10**xactid:013d}")
        for xactid in (1, 2, 3, 4)
    ]
    edge_cases = [
        make_charge_line("1", "9" * 13),
        make_charge_line("5", "1" * 12),
        make_charge_line("6", "no number 123"),
        make_charge_line("7", "-50".rjust(13)),
    ]
    files = [
        statement_file(
            "a", "2016-06-11", header_line("20160610"), *charges, *edge_cases, "AK20"
        ),
        statement_file(
            "b",
            "2016-06-30",
            header_line("20160629"),
            make_charge_line("2", "7" * 13),
            make_charge_line("8", f"{25:013d}"),
        ),
    ]
    bills = [
        (2, PAID, None),
        (2, None, None),
        (3, PAID, None),
        (3, PAID, "2016-07-01"),
        (4, PAID, "2016-06-30 23:59"),
    ]
    sources = ledger(
        [
            line(1, line_no, pay_status, 1, ref1=f"123{xactid}", moddate=moddate)
            for line_no, (xactid, pay_status, moddate) in enumerate(bills)
        ]
    )
    sources.tables["fiscal_calendar"] = [
        (2016, 6, "2016-06-01", "2016-06-28", "2016-06-30", None)
    ]
    assert values(
        report_funding(
            StatementArchive(make_df(schemas.STATEMENT_FILES, files)),
            sources,
            workspace,
        )
    ) == [
        (123, None, None, None, 1, 0, 0.25, 0.25, 0, 0, 0),
        (123, 2016, 6, "2016-06-30", 7, 2, 11109.5, 9.5, 100, 1000, 10_000),
    ]
    assert values(
        workspace.quarantine.read(TRANSACTIONS_TABLE), "file_path", "line_no"
    ) == [("a", 10)]


def test_catch_up_feed_syncs_receiver_with_master(workspace):
    def make_items_with_lastmod(*rows):
        return items(*({**row, "lastmod": "2016-06-01"} for row in rows))

    initial_df = make_items_with_lastmod(
        make_item(1, docdesc="x"),
        make_item(2),
        make_item(3, openval_doc=5),
        make_item(4, cleardate="2016-06-01"),
        make_item(7),
    )
    feeds.write_feed(workspace, ITEM_FEED, initial_df, None, datetime(2016, 6, 27))
    feeds.write_feed(
        workspace,
        ITEM_FEED,
        make_items_with_lastmod(make_item(2, openval_doc=1)),
        None,
        datetime(2016, 6, 29),
    )
    master_df = items(
        make_item(1, " 123456", docdesc="x ", duedate="2016-07-01"),
        make_item(2),
        make_item(5),
        make_item(7, docdesc="a|b"),
    )
    sent_feeds = feeds.list_sent_feeds(workspace, ITEM_FEED)
    findings_df = reconcile_items(workspace, sent_feeds, master_df, "catch_up")
    assert values(
        findings_df, "docnum", "finding", "held_from", "openval_doc", "resent"
    ) == [
        (2, "stale", "2016-06-29", None, True),
        (3, "orphaned", "2016-06-27", 5, False),
        (5, "missing", None, None, True),
        (7, "stale", "2016-06-27", None, False),
    ]
    assert values(workspace.quarantine.read("catch_up"), "docnum") == [7]

    sent_feeds[RUN_TIME] = feeds.get_outbox(workspace) / "catch_up"
    assert values(
        feeds.read_text_fields(sent_feeds[RUN_TIME], ITEM_FEED.columns), "docnum"
    ) == ["2", "5"]
    assert values(
        reconcile_items(workspace, sent_feeds, master_df, "again"), "docnum"
    ) == [3, 7]
    assert (
        values(reconcile_items(workspace, {}, master_df, "everything"), "finding")
        == ["missing"] * 4
    )


@pytest.fixture
def few_tables(tmp_path):
    lines = [
        line(1, 1, OPEN, 1, descr="x" * 49),
        line(2, 1, OPEN, 1, descr="y" * 49),
        line(3, 1, PAID, 1, el5=None),
    ]
    paylines = [
        make_payline(1, 1, 7, "2016-06-25 23:59"),
        make_payline(1, 1, 8, "2016-06-27"),
        make_payline(3, 1, 9, "2016-06-26"),
    ]
    sources = ledger(
        lines,
        [make_head(1), make_head(2, docdate=None), make_head(3)],
        [element(sic="12345")],
        paylines,
    )
    sources.tables["item_master"] = [make_item(8, postdate="2016-06-20"), make_item(9)]
    sources.tables["statement_files"] = [
        statement_file(
            "a/lik840302.txt",
            "2016-03-02",
            header_line("20160301"),
            detail_line("1"),
            "AK20",
        ),
        statement_file(
            "a/lik840611.txt", "2016-06-11", header_line("20160610"), detail_line("2")
        ),
        statement_file(
            "a/lik840630.txt", "2016-06-30", header_line("20160629"), detail_line("3")
        ),
    ]
    for table in (*schemas.SOURCE_TABLES, schemas.ITEM_MASTER):
        sources.read(table).write.parquet(f"{tmp_path}/{table.name}.parquet")
    return str(tmp_path)


def test_high_water_marks_include_only_data_loaded_by_run_time(spark, few_tables):
    assert values(high_water_marks(spark, few_tables)) == [
        ("2016-06-21", "2016-06-26", "2016-06-10", "2016-03-01")
    ]


def test_rejects_are_counted_once_per_violated_constraint(spark, few_tables):
    assert values(load_rejects(spark, few_tables)) == [
        ("items", "missing", "docdate", 1),
        ("items", "too_wide", "docdesc", 2),
        ("ledger_customers", "too_wide", "sic", 1),
        ("settlements", "missing", "custid", 1),
        ("statement_transactions", "missing", "xactid", 1),
    ]
