from datetime import timedelta

import pytest

from duebook.analytics import (
    accounts,
    exposure,
    matches,
    overdue,
    payments,
    queries,
    reconciliation,
)
from duebook.analytics.sql import ACTIVE_CUSTOMERS
from duebook.rules import OPEN, PAID
from tests.support import (
    TODAY,
    customers,
    connect_duckdb,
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


def test_aging_bucket_bounds_are_inclusive():
    days_overdue = [0, 1, 30, 31, 60, 61, 90, 91]
    due_items = [
        make_item(days, openval_norm=1, duedate=TODAY - timedelta(days))
        for days in days_overdue
    ]
    other_items = [
        make_item(100, openval_norm=-5),
        make_item(101),
        make_item(102, openval_norm=9, cleardate="2016-06-30"),
    ]
    assert values(overdue.compute_aging(items(*due_items, *other_items), TODAY)) == [
        ("123456", 9, 1, 2, 2, 2, 1, -5, 3)
    ]


def test_worklist_breaks_ties_by_id_and_excludes_credit_balances():
    balances = {"A": 5, "B": 5, "C": 9, "D": -1, "E": 1}
    items_df = items(
        *(
            make_item(1, custid, openval_norm=balance, duedate="2016-06-30")
            for custid, balance in balances.items()
        )
    )
    customers_df = customers(
        *(
            {"custid": custid, "cst": "T" if custid in "ABC" else None}
            for custid in balances
        )
    )
    worklist_df = overdue.build_collections_worklist(
        items_df, customers_df, TODAY, per_team=2
    )
    assert values(worklist_df, "cst", "team_rank", "custid") == [
        (None, 1, "E"),
        ("T", 1, "C"),
        ("T", 2, "A"),
    ]


def test_credits_apply_to_oldest_charges_in_same_currency():
    amounts = [
        (1, "2016-03-01", 10),
        (2, "2016-01-01", 10),
        (3, "2016-04-01", 10),
        (4, "2016-05-01", -13),
    ]
    usd_items = [
        make_item(docnum, docdate=day, openval_doc=amount, doccurr="USD")
        for docnum, day, amount in amounts
    ]
    null_currency_items = [make_item(6, openval_doc=10), make_item(7, openval_doc=-4)]
    items_df = items(
        *usd_items,
        make_item(5, docdate="2015-01-01", openval_doc=10, doccurr="CAD"),
        *null_currency_items
    )
    remaining = values(overdue.apply_credits(items_df), "docnum", "remaining_doc")
    assert remaining == [(1, 7), (2, 0), (3, 10), (5, 10), (6, 6)]


def test_zero_credit_limit_is_not_treated_as_missing():
    items_df = items(
        make_item(1, "111111001", openval_norm=1),
        make_item(2, "111111", openval_norm=2),
        make_item(3, openval_norm=4),
    )
    exposure_df = exposure.compute_credit_exposure(
        items_df, customers({"custid": "111111", "creditlim": 0})
    )
    assert values(exposure_df) == [
        ("111111", 2, 3, 0, -3, True),
        ("123456", 1, 4, None, None, None),
    ]


def test_balance_summary_includes_grand_total_for_empty_input():
    assert values(exposure.summarize_balances(items())) == [
        (0, None, None, None, 0, 0, 0, 0, 0)
    ]


def test_median_and_weighted_payment_days():
    rows = [("A", -2, 1), ("A", 10, 3), ("A", 13, None), ("A", 13, -9), ("B", 4, 0)]
    payments_df = make_df("custid string, days int, orgval_norm decimal(20,2)", rows)
    assert values(payments.summarize_payment_days_by_customer(payments_df)) == [
        ("A", 4, 8.5, 11.5, 13, 7.0),
        ("B", 1, 4.0, 4.0, 4, None),
    ]


def test_rollforward_fills_months_without_postings():
    rows = [
        ("SALE-INV-CDN", "2016-03-31", 100),
        ("AR PAYMENT", "2016-05-01", -40),
        ("JOURNAL", "2016-07-01", 1),
    ]
    postings_df = make_df(
        "doccode string, docdate date, amount_usd decimal(20,2)", rows
    ).selectExpr("*", "'A' AS custid")
    assert values(accounts.monthly_rollforward(postings_df, TODAY).drop("custid")) == [
        ("2016-03-01", 0, 100, 0, 100, 31.0),
        ("2016-04-01", 100, 0, 0, 100, None),
        ("2016-05-01", 100, 0, -40, 60, None),
        ("2016-06-01", 60, 0, 0, 60, None),
    ]


def test_each_open_line_gets_first_matching_outcome():
    lines = [
        line(1, 1, OPEN, 1, doccode="DISPERSE"),
        *(line(docnum, 1, OPEN, 1) for docnum in (2, 3, 4, 7)),
        line(5, 1, OPEN, 1, el5=None),
        *(line(6, 1, PAID, None), line(6, 2, OPEN, 1), line(6, 3, OPEN, None)),
        line(8, 1, OPEN, 1, cmpcode="C310"),
    ]
    heads = [
        make_head(3, status=None, inpdate=None),
        make_head(4, inpdate=None),
        make_head(5),
        make_head(6),
        make_head(7),
    ]
    heads.append(make_head(8, cmpcode="C310"))
    outcome_counts = dict(
        values(
            reconciliation.summarize_dropped_receivables(ledger(lines, heads), TODAY),
            "outcome",
            "line_count",
        )
    )
    single_line_outcomes = "out_of_scope no_header not_posted no_company entered_late no_valid_group extracted".split()
    assert outcome_counts == dict.fromkeys(single_line_outcomes, 1) | {
        "zero_first_line": 2
    }


def test_partial_payments_form_settlement_chain_within_one_company():
    lines = [
        line(docnum, doclinenum, PAID, 1)
        for docnum in (1, 2, 3)
        for doclinenum in (1, 2)
    ]
    links = [
        (1, 1, 30),
        (1, 2, 20),
        (1, 2, 20),
        (2, 1, 20),
        (2, 2, 40),
        (3, 1, 10),
        (3, 2, 0),
        (9, 1, 10),
    ]
    sources = ledger(
        [*lines, line(1, 1, PAID, 1, cmpcode="U125")],
        paylines=[
            *(make_payline(*link, None) for link in links),
            make_payline(1, 1, 30, None, cmpcode="U125"),
        ],
    )
    assert values(matches.find_settlement_chains(sources.paylines, sources.lines)) == [
        ("C165", 10, 10, 1, 1),
        ("C165", 20, 20, 3, 2),
        ("C165", 30, 20, 3, 2),
        ("C165", 40, 20, 3, 2),
        ("U125", 30, 30, 1, 1),
    ]


def test_customer_stays_active_for_twelve_months():
    changes = [
        ("CLO111111000", "2015-01-31 23:59"),
        ("CAL111111000", "2015-01-01"),
        ("CLO222222000", "2015-12-31"),
        ("CLO333333000", "2016-01-01"),
        *[(None, "2015-06-01"), (" ", "2015-06-01"), ("CLO444444000", None)],
    ]
    lines = [
        line(1, doclinenum, OPEN, 1, el5=el5, moddate=moddate)
        for doclinenum, (el5, moddate) in enumerate(changes)
    ]
    assert values(
        accounts.estimate_active_customers(ledger(lines).lines).drop("cmpcode")
    ) == [
        ("2015-01-01", 2, 1, 1),
        ("2015-12-01", 1, 1, 2),
        ("2016-01-01", 1, 1, 2),
    ]


def test_active_customer_estimates_are_close_to_exact_counts(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_rows = sorted(connect_duckdb(data_dir).execute(ACTIVE_CUSTOMERS).fetchall())
    estimated_rows = sorted(
        queries.active_customers_estimate(spark, data_dir).collect()
    )
    for estimate, exact in zip(estimated_rows, exact_rows, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.03, abs=1)
