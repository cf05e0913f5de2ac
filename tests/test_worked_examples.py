"""Test reports against hand-calculated results on small datasets covering nulls, ties and boundary values."""

from datetime import date

import pytest

from duebook import schemas
from duebook.analytics import exposure, matches, overdue, payments, reconciliation
from duebook.analytics.roll_rates import compute_roll_rates
from duebook.customers import hierarchy
from duebook.customers.queries import flatten_hierarchy
from duebook.functions.dates import DayWindow
from duebook.ledger.jobs import stage_changed_lines
from duebook.plans.queries import master_delta_load
from duebook.rules import OPEN, PAID
from duebook.statements import audits
from duebook.statements.files import StatementArchive
from duebook.statements.records import read_details
from tests.support import (
    RUN_TIME,
    TODAY,
    customers,
    detail_line,
    make_customer_hierarchy,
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


def calendar():
    """Return a fiscal calendar with overlapping periods on May 30 and a gap on June 28 and 29."""
    periods = [
        (2016, 5, "2016-05-01", "2016-05-31", "2016-06-03", None),
        (2016, 6, "2016-05-30", "2016-06-28", "2016-06-30", None),
        (2016, 7, "2016-06-30", "2016-07-28", "2016-07-29", None),
    ]
    return make_df(schemas.FISCAL_CALENDAR, periods)


def test_family_exposure_groups_by_root_even_if_root_customer_is_missing():
    customers_df = customers(
        {"custid": "A", "name": "Head", "ttmrev": 100},
        {"custid": "B", "parent": "A", "ttmrev": 20},
        {"custid": "C", "parent": "B"},
        {"custid": "D", "parent": "gone"},
    )
    open_items = [
        make_item(1, "B", openval_norm=7),
        make_item(2, "B", openval_norm=-2),
        make_item(3, "C", openval_norm=1),
    ]
    excluded_items = [
        make_item(4, "A"),
        make_item(5, "D", openval_norm=9, cleardate="2016-06-30"),
        make_item(6, "a", openval_norm=50),
    ]
    exposure_df = exposure.family_exposure(
        items(*open_items, *excluded_items), customers_df
    )
    assert values(exposure_df) == [
        ("A", "Head", 3, 3, 6, 120),
        ("gone", None, 1, 0, 0, None),
    ]


def test_cash_due_is_assigned_to_one_period_and_not_overdue_on_due_date():
    due_dates = [
        "2016-05-30",
        "2016-05-31",
        "2016-06-28",
        None,
        "2016-06-30",
        "2016-07-01",
    ]
    open_items = [
        make_item(docnum, duedate=due_date, openval_doc=2**docnum)
        for docnum, due_date in enumerate(due_dates)
    ]
    credit_item = make_item(9, duedate="2016-05-30", openval_doc=-3, doccurr="USD")
    assert values(
        overdue.compute_cash_due(
            items(*open_items, credit_item, make_item(10)), calendar(), TODAY
        ).drop("cmpcode")
    ) == [
        (None, None, None, 2, 12, 4),
        (None, 2016, 5, 1, 1, 1),
        (None, 2016, 6, 1, 2, 2),
        (None, 2016, 7, 2, 48, 16),
        ("USD", 2016, 5, 1, -3, -3),
    ]


def test_master_drift_sums_ledger_by_key_and_treats_null_as_mismatch():
    amounts = [(1, 4), (1, 6), (2, "10.01"), (3, None), (4, 10), (6, 10), (None, 10)]
    ledger_df = items(
        *(make_item(docnum, openval_doc=amount) for docnum, amount in amounts)
    )
    master_rows = [make_item(docnum, openval_doc=10) for docnum in (1, 2, 3, 5)]
    master_df = items(
        *master_rows, make_item(6, openval_doc=10, cleardate="2016-06-30"), make_item(7)
    )
    drift_df = reconciliation.find_master_drift(ledger_df, master_df).selectExpr(
        "docnum", "drift", "string(ledger_open)"
    )
    assert values(drift_df) == [
        (2, "amount_differs", "10.01"),
        (3, "amount_differs", None),
        (4, "ledger_only", "10.00"),
        (5, "master_only", None),
        (6, "ledger_only", "10.00"),
    ]


def test_reconciliation_treats_missing_balance_as_zero():
    items_df = items(
        make_item(1, "A", openval_norm=5),
        make_item(2, "A"),
        make_item(3, "B", openval_norm=2),
        make_item(4, None),
    )
    balances_df = make_df(
        "acct string, net_bal decimal(20,2)",
        [("A", 5), ("C", -1), ("D", None), (None, 9)],
    )
    assert values(reconciliation.reconcile_balances(items_df, balances_df)) == [
        ("A", 5, 5, 2, 0, True),
        ("B", 0, 2, 1, -2, False),
        ("C", -1, 0, 0, -1, False),
        ("D", 0, 0, 0, 0, True),
    ]


def test_find_unbalanced_matches_deduplicates_lines_per_match():
    lines = [
        line(1, 1, PAID, 5),
        line(1, 2, PAID, None),
        line(2, 1, PAID, -5),
        line(3, 1, PAID, -4),
    ]
    payline_keys = [
        (1, 1, 7),
        (1, 1, 7),
        (2, 1, 7),
        (1, 1, 8),
        (1, 2, 8),
        (3, 1, 8),
        (1, 2, 9),
        (3, 1, 0),
    ]
    paylines = [make_payline(*key, "2016-06-01") for key in payline_keys]
    paylines += [
        make_payline(3, 1, 8, "2016-06-02"),
        make_payline(4, 1, 8, "2016-06-09"),
        make_payline(5, 1, 8, "2016-06-09"),
    ]
    sources = ledger([*lines, line(4, 1, PAID, 99, el1="400000")], paylines=paylines)
    unbalanced_df = matches.find_unbalanced_matches(sources.paylines, sources.lines)
    assert values(unbalanced_df) == [("C165", 8, 3, 2, 1, 2, "2016-06-02 00:00:00")]


def test_date_mismatches_include_file_count_per_reported_date():
    dates_by_path = {
        "a": "20160610",
        "b": "20160608",
        "c": "20160608",
        "d": "20160611",
        "e": "NO DATE ",
    }
    files = [
        statement_file(path, RUN_TIME, header_line(day), *map(detail_line, "11"))
        for path, day in dates_by_path.items()
    ]
    details_df = read_details(
        StatementArchive(make_df(schemas.STATEMENT_FILES, files)).lines()
    )
    date_fields = {"k84acctdate": "2016-06-10"}
    master_df = items(
        make_item(1, xactref="1231", **date_fields),
        make_item(2, xactref="1231"),
        make_item(3, xactref="001231", **date_fields),
    )
    mismatches = values(
        audits.find_date_mismatches(master_df, details_df),
        "docnum",
        "reported_date",
        "days_apart",
        "file_count",
    )
    assert mismatches == [(1, "2016-06-08", -2, 2), (1, "2016-06-11", 1, 1)]


def test_ancestor_chain_stops_at_missing_parent_and_follows_cycles():
    ancestors_df = hierarchy.build_ancestor_chain(
        make_customer_hierarchy({"A": "B", "B": "C", "C": "gone", "R": "S", "S": "R"}),
        depth=3,
    )
    assert values(ancestors_df) == [
        ("A", "B", "C", None),
        ("B", "C", None, None),
        ("C", None, None, None),
        ("R", "S", "R", "S"),
        ("S", "R", "S", "R"),
    ]


def test_flatten_hierarchy_populates_all_five_levels(spark, tmp_path):
    make_customer_hierarchy(dict(zip("ABCDEF", [None, *"ABCDE"]))).write.parquet(
        str(tmp_path / "customer_master.parquet")
    )
    flattened = values(flatten_hierarchy(spark, str(tmp_path)))
    assert flattened[3:] == [("D", *"ABCD", None), ("E", *"ABCDE"), ("F", *"BCDEF")]


def test_payment_days_quantiles_are_not_interpolated():
    rows = [("C165", "2016-05-31", days) for days in [3] * 5 + [4, 5, 6, 7, 100]] + [
        ("C165", "2016-06-01", -2)
    ]
    quantiles_df = payments.compute_payment_days_quantiles(
        make_df("cmpcode string, docdate date, days int", rows)
    )
    assert values(quantiles_df) == [
        ("C165", "2016-05-01", 10, 3, 7, 100),
        ("C165", "2016-06-01", 1, -2, -2, -2),
    ]


def test_flags_late_entries_and_documents_in_calendar_gaps_or_overlaps():
    dates = [
        ("2016-05-30", "2016-06-03 23:59"),
        ("2016-05-30", "2016-06-04"),
        ("2016-05-31", None),
        ("2016-06-28", "2016-12-01"),
        (None, "2016-12-01"),
    ]
    rows = [
        make_head(docnum, docdate=docdate, inpdate=inpdate)
        for docnum, (docdate, inpdate) in enumerate(dates)
    ]
    heads_df = make_df(schemas.LEDGER_HEADS, rows)
    assigned_periods = values(
        reconciliation.assign_document_periods(heads_df, calendar()),
        "docnum",
        "fiscal_period",
        "entered_late",
    )
    assert [row[1:] for row in assigned_periods] == [
        (5, False),
        (5, True),
        (6, None),
        (None, None),
        (None, None),
    ]
    calendar_issues = values(
        reconciliation.find_calendar_gaps_and_overlaps(heads_df, calendar())
    )
    assert calendar_issues == [("2016-05-30", "overlap", 2), ("2016-06-28", "gap", 1)]


def test_subtotals_count_distinct_customers_and_group_null_currency_separately():
    rows = [
        ("A", "X", "CAD", 5),
        ("A", "X", None, -2),
        ("B", "Y", "CAD", None),
        (None, "Y", "CAD", 1),
    ]
    items_df = items(
        *(
            make_item(1, custid, sourcesys=system, doccurr=currency, openval_norm=usd)
            for custid, system, currency, usd in rows
        )
    )
    assert values(exposure.summarize_balances(items_df)) == [
        (0, None, None, None, 4, 2, 6, -2, 4),
        (1, "C165", None, None, 4, 2, 6, -2, 4),
        (2, "C165", "X", None, 2, 1, 5, -2, 3),
        (2, "C165", "Y", None, 2, 1, 1, 0, 1),
        (3, "C165", "X", None, 1, 1, 0, -2, -2),
        (3, "C165", "X", "CAD", 1, 1, 5, 0, 5),
        (3, "C165", "Y", "CAD", 2, 1, 1, 0, 1),
    ]


def test_stage_changed_lines_includes_all_lines_of_changed_items_only(workspace):
    in_window = {"moddate": "2016-06-20"}
    journal = {"doccode": "JOURNAL"}
    lines = [
        line(1, 1, OPEN, 1, **in_window),
        line(1, 2, PAID, 1, el5="other", moddate=None),
        line(2, 1, OPEN, 1, el5=None, **journal, **in_window),
        line(2, 2, OPEN, 1, el5=None, **journal),
        line(2, 3, OPEN, 1, **journal),
        line(3, 1, OPEN, 1, moddate="2016-06-27"),
        line(3, 2, OPEN, 1, el1="400000", **in_window),
    ]
    staged_df = stage_changed_lines(
        ledger(lines, heads=[]),
        workspace,
        DayWindow(date(2016, 6, 20), date(2016, 6, 27)),
    )
    staged_rows = values(staged_df.selectExpr("int(docnum)", "doclinenum", "in_window"))
    assert staged_rows == [(1, 1, True), (1, 2, False), (2, 1, True), (2, 2, False)]


def test_delta_load_counts_reflect_inserts_updates_and_deletes(spark, tmp_path):
    lines = [
        line(1, 1, PAID, 10),
        line(2, 1, OPEN, 10),
        line(3, 1, OPEN, 10, descr="too long " * 9),
    ]
    sources = ledger(
        lines,
        paylines=[
            make_payline(1, 1, 7, "2016-06-28"),
            make_payline(1, 1, 8, "2016-06-24"),
        ],
    )
    sources.tables |= {
        "item_master": [
            make_item(1),
            make_item(8),
            make_item(9, cleardate="2016-06-24 05:59"),
            make_item(10, cleardate="2016-06-01"),
        ],
        "customer_master": [{"custid": "left"}],
        "statement_files": [
            statement_file(
                "lik840701.txt",
                RUN_TIME,
                header_line(),
                *map(detail_line, "122"),
                "AK20",
            )
        ],
    }
    for table in (*schemas.SOURCE_TABLES, schemas.ITEM_MASTER, schemas.CUSTOMER_MASTER):
        sources.read(table).write.parquet(str(tmp_path / f"{table.name}.parquet"))
    counts = values(master_delta_load(spark, str(tmp_path)))
    assert counts == [
        ("customers", 1, 2, 1),
        ("items", 4, 3, 2),
        ("settlements", 0, 1, 1),
        ("statements", 0, 2, 2),
    ]


def test_roll_rates_carry_balances_forward_until_payment_month():
    lines = [
        line(1, 1, PAID, 6, moddate="2016-04-30 23:59"),
        line(1, 2, PAID, 2, moddate="2016-05-01"),
        line(1, 3, PAID, 50, moddate=None),
        line(2, 1, OPEN, 5, moddate=None),
        line(2, 2, PAID, -4, moddate="2016-06-15"),
        line(3, 1, OPEN, -7),
        line(4, 1, OPEN, 7),
    ]
    heads = [
        make_head(1, docdate="2016-03-01"),
        make_head(2, docdate="2016-04-30"),
        make_head(3, docdate="2016-03-01"),
        make_head(4),
    ]
    assert values(
        compute_roll_rates(ledger(lines, heads), date(2016, 5, 31)).drop("cmpcode")
    ) == [
        ("2016-03-31", "0-30", 1, 24, 1, 6, 0.25),
        ("2016-04-30", "0-30", 1, 3, 1, 3, 1),
        ("2016-04-30", "31-60", 1, 6, 0, 0, 0),
        ("2016-05-31", "31-60", 1, 3, 1, 3, 1),
    ]
