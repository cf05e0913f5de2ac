from datetime import date, datetime

import pytest
from pyspark.sql.functions import inline

from duebook.functions.dates import DayWindow
from duebook.ledger import jobs
from duebook.ledger.balances import compute_net_balances
from duebook.ledger.items import closed_items, item_delta, open_items
from duebook.ledger.settlements import settlements
from duebook.rules import OPEN, PAID
from duebook.schemas import ITEM_MASTER, LEDGER_BALANCES, SETTLEMENT_MASTER
from tests.support import (
    ELEMENT_CODE,
    RUN_TIME,
    TODAY,
    element,
    make_df,
    make_head,
    make_item,
    items,
    ledger,
    line,
    make_payline,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")

JUNE = DayWindow(date(2016, 6, 1), TODAY)
OTHER_ELEMENT_CODE = "CLO654321000"


def test_open_item_has_document_home_alternate_and_normalized_amounts():
    lines = [
        line(1, 1, PAID, 100, ref1=" 123000000007\t", descr=" "),
        line(1, 2, OPEN, 40),
    ]
    (row,) = open_items(ledger(lines), TODAY).collect()
    assert (row.custid, row.docnum, row.glacct, row.xactref, row.docdesc) == (
        "123456",
        1,
        112111,
        "123000000007",
        None,
    )
    assert (row.doccurr, row.homecurr, row.altcurr, row.cleardate) == (
        "CAD",
        "CAD",
        "USD",
        None,
    )
    assert (row.orgval_doc, row.orgval_home, row.orgval_alt, row.orgval_norm) == (
        100,
        200,
        300,
        300,
    )
    assert (row.openval_doc, row.openval_home, row.openval_alt, row.openval_norm) == (
        40,
        80,
        120,
        120,
    )
    assert (row.payval_doc, row.payval_home, row.payval_alt, row.payval_norm) == (
        100,
        200,
        300,
        300,
    )


def test_open_items_excludes_ineligible_documents():
    lines = [
        *(line(docnum, 1, OPEN, 5) for docnum in (1, 2, 3, 4)),
        *(line(5, 1, OPEN, 0), line(5, 2, OPEN, 50)),
        line(6, 1, OPEN, None),
        line(7, 1, PAID, 5),
        line(8, 1, OPEN, 5, matchlevel=4),
        line(9, 1, OPEN, 5, el5=None),
        line(10, 1, OPEN, 5, doccode="YB-CLOSE"),
        line(11, 1, OPEN, 5, cmpcode="C310"),
    ]
    headers = [
        *(make_head(docnum) for docnum in (1, 5, 6, 7, 8, 9)),
        make_head(2, status=None),
        make_head(3, inpdate="2016-07-01"),
        make_head(10, doccode="YB-CLOSE"),
        make_head(11, cmpcode="C310"),
    ]
    assert values(
        open_items(ledger(lines, headers, [element(), element(cmpcode="C310")]), TODAY),
        "docnum",
    ) == [1]


def test_lines_without_currency_group_add_to_invoice_but_cannot_be_lead_line():
    lines = [line(1, 1, OPEN, 7, el5="CLO999999000"), line(1, 2, OPEN, 30)]
    multi_group_elements = [
        element(grpcodes=["USE", "XXX"]),
        element(elmlevel=4, grpcodes=["CAD"]),
    ]
    open_items_df = open_items(ledger(lines, elements=multi_group_elements), TODAY)
    assert values(open_items_df, "custid", "orgval_doc", "openval_doc", "altcurr") == [
        ("123456", 30, 37, None)
    ]


def test_journal_has_one_item_per_element_and_no_original_amount():
    lines = [
        line(1, 1, OPEN, 10, doccode="JOURNAL"),
        line(
            1,
            2,
            OPEN,
            -10,
            doccode="JOURNAL",
            el5=OTHER_ELEMENT_CODE,
            moddate="2016-05-01",
        ),
    ]
    sources = ledger(lines, elements=[element(), element(OTHER_ELEMENT_CODE)])
    assert values(open_items(sources, TODAY), "custid", "orgval_doc") == [
        ("123456", 0),
        ("654321", 0),
    ]
    assert values(item_delta(sources, JUNE), "custid") == ["123456"]


def test_item_clears_only_when_no_open_amount_remains():
    lines = [
        *(line(1, 1, OPEN, 10), line(1, 2, OPEN, -10)),
        *(
            line(2, 1, PAID, 10, moddate="2016-01-05"),
            line(2, 2, PAID, 5, moddate="2016-06-30 23:59:59"),
        ),
        line(3, 1, 1, 10),
        line(4, 1, PAID, 10, moddate=None),
    ]
    assert values(
        item_delta(ledger(lines), JUNE),
        "docnum",
        "openval_doc",
        "payval_doc",
        "cleardate",
    ) == [
        (1, 0, None, None),
        (2, None, 15, "2016-06-30 23:59:59"),
        (3, None, None, None),
    ]


def test_closed_items_use_dual_currency_as_alternate_by_default():
    sources = ledger([line(1, 1, PAID, 10)], [make_head(1, curdoc="USD")])
    assert values(closed_items(sources, JUNE), "altcurr", "payval_alt") == [("USD", 30)]
    assert values(
        closed_items(sources, JUNE, alternate_is_dual=False), "altcurr", "payval_alt"
    ) == [("CAD", 20)]


def test_settlements_include_duplicate_pay_lines_and_unposted_documents():
    paylines = [
        *[make_payline(1, 1, 7, "2016-06-02 10:00")] * 2,
        make_payline(1, 1, 7, "2016-06-03 00:00"),
        make_payline(1, 1, 0, "2016-06-02"),
        make_payline(1, 1, None, "2016-06-02"),
        make_payline(1, 1, 8, "2016-07-01"),
        make_payline(1, 9, 7, "2016-06-02"),
    ]
    sources = ledger(
        [line(1, 1, PAID, 10, el5=None)], [make_head(1, status=0)], paylines=paylines
    )
    assert values(
        settlements(sources, JUNE), "custid", "paydate", "matchref", "payval_doc"
    ) == [
        (None, "2016-06-02 00:00:00", 7, 20),
        (None, "2016-06-03 00:00:00", 7, 10),
    ]


def test_net_balances_add_period_movements_to_opening_balance():
    def make_balance_row(el5, period, amount, balcode="ACTUAL"):
        return ("C165", "112111", el5, 2016, period, balcode, 0, "USD", amount)

    rows = [
        make_balance_row(ELEMENT_CODE, 0, 1),
        make_balance_row("CAL123456000", 5, 2),
        make_balance_row(ELEMENT_CODE, 6, 4),
        make_balance_row(ELEMENT_CODE, 1, 8, "BUDGET"),
    ]
    balances_df = compute_net_balances(
        make_df(LEDGER_BALANCES, [*rows, make_balance_row("C", 1, None)]), 2016, 5
    )
    assert values(balances_df, "acct", "net_bal") == [(None, None), ("123456", 3)]


def test_refresh_resets_derived_dates_quarantines_invalid_rows_and_applies_retention(
    workspace,
):
    existing_df = items(
        make_item(1, duedate="2016-07-01", k84acctdate="2016-06-03"),
        make_item(2, docdesc="kept", lastmod="2016-06-03"),
        make_item(3, cleardate="2016-06-24 05:59"),
    )
    workspace.replace_master(ITEM_MASTER, existing_df)
    sources = ledger(
        [line(1, 1, OPEN, 5), line(2, 1, OPEN, 5, descr="x" * 49), line(4, 1, OPEN, 5)]
    )

    assert values(
        jobs.refresh_items(sources, workspace, RUN_TIME),
        "docnum",
        "docdesc",
        "duedate",
        "lastmod",
    ) == [
        (1, None, None, str(RUN_TIME)),
        (2, "kept", None, "2016-06-03 00:00:00"),
        (4, None, None, str(RUN_TIME)),
    ]
    rejected_df = workspace.quarantine.read("items")
    assert values(rejected_df, "docnum", inline("violations")) == [
        (2, "too_wide", "docdesc", 49)
    ]


def test_empty_item_master_is_rebuilt(workspace):
    lines = [
        line(1, 1, OPEN, 5, moddate="2015-01-01"),
        line(2, 1, PAID, 5),
        line(3, 1, PAID, 5, moddate="2016-06-23"),
    ]
    assert values(jobs.refresh_items(ledger(lines), workspace, RUN_TIME), "docnum") == [
        1,
        2,
    ]


def test_settlements_are_inserted_once_and_keys_with_multiple_pay_dates_are_quarantined(
    workspace,
):
    paylines = [
        *(make_payline(1, 1, 7, "2016-06-27"), make_payline(1, 2, 7, "2016-06-30")),
        *(make_payline(1, 1, 8, "2016-06-29"), make_payline(1, 2, 8, "2016-06-30")),
        make_payline(1, 1, 9, "2016-06-24 23:00"),
    ]
    sources = ledger([line(1, 1, PAID, 10), line(1, 2, PAID, 99)], paylines=paylines)
    assert values(
        jobs.refresh_settlements(sources, workspace, datetime(2016, 6, 29, 6)),
        "matchref",
    ) == [7, 9]
    jobs.refresh_settlements(sources, workspace, RUN_TIME)
    assert values(workspace.master(SETTLEMENT_MASTER), "matchref", "payval_doc") == [
        (7, 10)
    ]
    assert values(workspace.quarantine.read("settlements"), "matchref") == [8, 8]


def test_repair_updates_only_alternate_columns_and_skips_conflicts(workspace):
    existing_df = items(
        make_item(1, openval_doc=1, payval_alt=1),
        make_item(2, doctype="JOURNAL", openval_alt=1),
    )
    workspace.replace_master(ITEM_MASTER, existing_df)
    same_customer_element_code = "CAL123456000"
    lines = [
        line(1, 1, OPEN, 10),
        line(2, 1, OPEN, 10, doccode="JOURNAL"),
        line(2, 2, OPEN, 20, doccode="JOURNAL", el5=same_customer_element_code),
    ]
    sources = ledger(lines, elements=[element(), element(same_customer_element_code)])
    repaired_df = jobs.repair_alternate_amounts(sources, workspace, RUN_TIME)
    assert values(
        repaired_df, "docnum", "openval_doc", "openval_alt", "payval_alt"
    ) == [
        (1, 1, 30, None),
        (2, None, 1, None),
    ]
    assert values(
        workspace.quarantine.read("alternate_corrections"), "openval_doc"
    ) == [10, 20]
