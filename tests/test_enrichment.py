from datetime import date, datetime

import pytest

from duebook.enrichment import jobs
from duebook.enrichment.accounting_dates import stamp_accounting_dates
from duebook.enrichment.activity import reactivate_dormant_customers, stamp_activity
from duebook.enrichment.due_dates import set_due_dates
from duebook.rules import DORMANT_TIMESTAMP
from duebook.schemas import (
    CUSTOMER_MASTER,
    FISCAL_CALENDAR,
    ITEM_MASTER,
    STATEMENT_MASTER,
)
from tests.support import RUN_TIME, customers, make_df, make_item, items, values

pytestmark = pytest.mark.usefixtures("spark")

SINCE = datetime(2016, 6, 24, 6)
NOW = str(RUN_TIME)
DORMANT = str(DORMANT_TIMESTAMP)


def calendar():
    may = (2016, 5, "2016-04-25", "2016-05-25", "2016-05-31")
    june = (2016, 6, "2016-05-25", "2016-06-25", "2016-06-30")
    return make_df(FISCAL_CALENDAR.without("lastmod"), [may, june])


def make_customers_with_terms(*terms_codes):
    return customers(*({"custid": str(terms), "terms": terms} for terms in terms_codes))


def make_transactions(*rows):
    return make_df(
        STATEMENT_MASTER,
        [(secid, xactid, None, acctdate, None) for secid, xactid, acctdate in rows],
    )


def test_each_due_date_rule():
    cases = [
        (make_item(0, "stranger"), "unknown_customer", None),
        (make_item(1, "None"), "no_terms", None),
        (make_item(2, "-1"), "no_terms", None),
        (make_item(3, "30", docdate="2016-01-31"), "net_days", "2016-03-01"),
        (make_item(4, "0"), "net_days", "2016-06-01"),
        (
            make_item(5, "98", docdate="2016-05-25", k84acctdate="2016-05-01"),
            "month_end",
            "2016-06-30",
        ),
        (make_item(6, "98", docdate="2016-06-25"), "month_end", None),
        (make_item(7, "22", k84acctdate="2016-05-24"), "statement", "2016-05-31"),
        (
            make_item(8, "22", docdate="2015-01-30", k84acctdate="2015-02-01"),
            "statement",
            None,
        ),
        (make_item(9, "22", docdate="2015-01-30"), "old_document", "2015-01-28"),
        (make_item(10, "22", docdate="2016-01-04"), "awaiting_statement", None),
    ]
    items_df = items(*(row for row, _, _ in cases))
    result_df = set_due_dates(
        items_df,
        make_customers_with_terms(None, -1, 0, 22, 30, 98),
        calendar(),
        date(2016, 1, 4),
        RUN_TIME,
    )
    expected = [(row["docnum"], rule, due, due and NOW) for row, rule, due in cases]
    assert values(result_df, "docnum", "due_rule", "duedate", "lastmod") == expected


def test_old_document_rule_does_not_apply_without_statements():
    result_df = set_due_dates(
        items(make_item(1, "22", docdate="2001-01-01")),
        make_customers_with_terms(22),
        calendar(),
        None,
        RUN_TIME,
    )
    assert values(result_df, "due_rule", "duedate") == [("awaiting_statement", None)]


@pytest.mark.parametrize(
    ("rebuild", "due"), [(False, "2000-01-01"), (True, "2016-07-01")]
)
def test_existing_due_dates_are_overwritten_only_on_rebuild_with_non_null_date(
    rebuild, due
):
    items_df = items(
        make_item(1, "30", duedate="2000-01-01"),
        make_item(2, "-1", duedate="2000-01-01"),
    )
    result_df = set_due_dates(
        items_df, make_customers_with_terms(30, -1), calendar(), None, RUN_TIME, rebuild
    )
    assert values(result_df, "docnum", "duedate") == [(1, due), (2, "2000-01-01")]


def test_missing_accounting_dates_are_filled_from_earliest_matching_transaction():
    already_dated_item = make_item(2, xactref="1237", k84acctdate="2016-01-01")
    items_df = items(
        make_item(1, xactref="1237"),
        already_dated_item,
        make_item(3),
        make_item(4, xactref="9"),
    )
    transactions_df = make_transactions(
        (123, "7", "2016-06-10"), (12, "37", "2016-06-09")
    )
    assert values(
        stamp_accounting_dates(items_df, transactions_df, RUN_TIME),
        "docnum",
        "k84acctdate",
        "lastmod",
    ) == [
        (1, "2016-06-09", NOW),
        (2, "2016-01-01", None),
        (3, None, None),
        (4, None, None),
    ]


def test_last_activity_uses_exclusive_watermark_and_can_move_backwards():
    customers_df = customers({"custid": "A", "lastaract": RUN_TIME}, {"custid": "B"})
    items_df = items(
        make_item(1, "A", lastmod="2016-06-25"),
        make_item(2, "B", lastmod=SINCE),
        make_item(3, "B"),
        make_item(4, lastmod=NOW),
    )
    assert values(
        stamp_activity(customers_df, items_df, SINCE), "custid", "lastaract", "lastmod"
    ) == [
        ("A", "2016-06-25 00:00:00", None),
        ("B", None, None),
    ]


def test_reactivation_requires_exact_dormant_timestamp_and_later_activity():
    timestamps = [
        (NOW, DORMANT),
        (DORMANT, DORMANT),
        (None, DORMANT),
        (NOW, "2013-12-31 00:00:01"),
        (NOW, None),
    ]
    rows = [(str(i), *pair) for i, pair in enumerate(timestamps)]
    customers_df = make_df(
        "custid string, lastaract timestamp_ntz, lastmod timestamp_ntz", rows
    )
    result = values(
        reactivate_dormant_customers(customers_df, RUN_TIME),
        "custid",
        "lastaract",
        "lastmod",
        "reactivated",
    )
    assert result[0] == ("0", DORMANT, NOW, True)
    assert [row[1:] for row in result[1:]] == [
        (*unchanged, False) for unchanged in timestamps[1:]
    ]


def test_accounting_date_sets_due_date_in_same_run_without_updating_activity(workspace):
    workspace.replace_master(ITEM_MASTER, items(make_item(1, "22", xactref="1237")))
    workspace.replace_master(CUSTOMER_MASTER, make_customers_with_terms(22))
    workspace.replace_master(
        STATEMENT_MASTER, make_transactions((123, "7", "2016-06-10"))
    )
    workspace.masters.write(FISCAL_CALENDAR.name, calendar())

    enriched_df = jobs.enrich_masters(workspace, SINCE, RUN_TIME)
    assert values(enriched_df, "k84acctdate", "duedate", "lastmod") == [
        ("2016-06-10", "2016-06-30", NOW)
    ]
    assert enriched_df.schema == ITEM_MASTER.schema
    assert values(workspace.master(CUSTOMER_MASTER), "lastaract") == [None]
