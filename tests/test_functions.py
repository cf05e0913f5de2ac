from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, struct

from duebook.functions import codes, money
from duebook.functions.dates import (
    DayWindow,
    date_spine,
    midnight,
    months_before,
    parse_run_id,
    run_id,
)
from duebook.functions.formats import money_text, timestamp_text
from duebook.functions.text import parse_compact_date, parse_integer, clean, map_values
from tests.support import TODAY, make_df, values

pytestmark = pytest.mark.usefixtures("spark")


def assert_evaluates_to(expression, cases, layout="a string"):
    """Check ``expression`` against ``cases``, which maps each input (a tuple for multiple columns) to its expected value."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = [row[0] for row in make_df(layout, rows).select(expression).collect()]
    assert dict(zip(cases, results, strict=True)) == cases


def test_clean_strips_control_characters_but_not_unicode_whitespace():
    cases = {
        "\t a b\r\n\x00": "a b",
        " \x1f ": None,
        "": None,
        None: None,
        "\xa0é ": "\xa0é ",
    }
    assert_evaluates_to(clean("a"), cases)


def test_parse_integer_accepts_only_plain_integers_within_range():
    invalid_cases = dict.fromkeys(
        ["+5", "5.0", "1 2", "N30", "-", "٣", "2147483648", "", None]
    )
    assert_evaluates_to(
        parse_integer("a", "int"),
        {"\t30 ": 30, "-07": -7, "2147483647": 2147483647, **invalid_cases},
    )


def test_parse_compact_date_accepts_only_valid_dates():
    invalid_cases = dict.fromkeys(
        ["20150229", "20161301", "2016022", "201602290", "00000101", "2016 229", None]
    )
    assert_evaluates_to(
        parse_compact_date("a"), {"20160229": date(2016, 2, 29), **invalid_cases}
    )


def test_map_values_distinguishes_mapped_null_from_default():
    assert_evaluates_to(
        map_values("a", {"x": "1", "y": None}, "other"),
        {"x": "1", "y": None, "X": "other", None: "other"},
    )


def test_customer_and_parent_ids():
    cases = {
        "CLO123456000": ("123456", None),
        "CLO123456010": ("123456010", "123456"),
        "CLO12345601099": ("123456010", "123456"),
        "CJN0042": ("CJN0042", None),
        "CLO123456": ("123456", "123456"),
        "CLO": (None, None),
        " ": (None, None),
        None: (None, None),
    }
    assert_evaluates_to(struct(codes.customer_id("a"), codes.parent_id("a")), cases)


def test_client_id():
    assert_evaluates_to(
        codes.client_id("a"),
        {"123456010": "123456", "123456": "123456", "CJN004200": "CJN004200"},
    )


def test_terms_code():
    cases = {
        ("D030", None): 30,
        ("D7", None): 7,
        ("DUE", None): None,
        ("d030", None): -1,
        ("00LL", "Direct GST"): 22,
        ("00LL", "Month End Settlement"): 98,
        ("00LL", "Open Terms"): -1,
        ("COD", "Direct GST"): -1,
        (None, None): -1,
    }
    assert_evaluates_to(codes.terms_code("a", "b"), cases, "a string, b string")


def test_statuses_and_bond_types():
    assert_evaluates_to(
        codes.account_status("a"),
        {"ACTIVE": None, "CANCEL": "C", "ACTIVE ": "ACTIVE", None: None},
    )
    assert_evaluates_to(
        codes.bond_type("a"), {"Direct Bond": "D", "direct bond": None, None: None}
    )


def test_only_invoices_map_to_a_billing_source_system():
    cases = {
        ("SALE-INV-USD", "CAL1"): "Alliance",
        ("SALE-INV-CDN", "CXX1"): "Unknown",
        ("JOURNAL", "CAL1"): "CODA",
    }
    assert_evaluates_to(codes.source_system("a", "b"), cases, "a string, b string")


def test_currency_group_returns_minimum_valid_code():
    group_codes_df = make_df(
        "a array<string>", [(["USE", None, "AAA", "USD"],), (["XXX"],), ([],), (None,)]
    )
    assert values(group_codes_df, codes.currency_group("a")) == [
        None,
        None,
        None,
        "USD",
    ]


def test_equivalent_currency():
    cases = {
        ("U125", "CAD"): "CAD",
        ("U125", "USE"): None,
        ("C165", "USE"): "USD",
        ("C165", "CAD"): None,
    }
    assert_evaluates_to(
        money.equivalent_currency("a", "b"), cases, "a string, b string"
    )


def test_normalized_value_falls_back_to_dual_currency():
    assert_evaluates_to(
        money.normalized_value(lit(2), lit(3), "a"), {"USD": 2, "CAD": 3, None: 3}
    )


def test_original_mask():
    cases = {
        "SALE-INV-CDN": 1,
        "K84 GST CDN": 1,
        "AR CREDIT": 1,
        "ARREARS FEE": 0,
        "JOURNAL": 0,
    }
    assert_evaluates_to(money.original_mask("a"), cases)


def test_money_text_has_no_trailing_zeros():
    cases = {
        "100": "100",
        "0.50": "0.5",
        "-3.25": "-3.25",
        "0": "0",
        "999999999999999999.99": "999999999999999999.99",
    }
    assert_evaluates_to(money_text("a"), {**cases, None: None}, "a decimal(20,2)")


def test_timestamps_ignore_session_timezone_dst_gap(configure):
    configure({"spark.sql.session.timeZone": "America/Toronto"})
    dst_gap_time = "2016-03-13 02:30:59.999999"
    formatted_col = timestamp_text("a", "MM/dd/yyyy", "HH:mm:ss.SSS")
    assert_evaluates_to(
        formatted_col, {dst_gap_time: "03/13/2016 02:30:59.999"}, "a timestamp_ntz"
    )
    assert_evaluates_to(
        midnight("a"), {dst_gap_time: datetime(2016, 3, 13)}, "a timestamp_ntz"
    )


@pytest.mark.parametrize(
    ("days", "end"), [(3, date(2016, 6, 4)), (0, date(2016, 6, 2)), (-1, TODAY)]
)
def test_window_length(days, end):
    assert DayWindow.of_days(date(2016, 6, 1), days, TODAY).end == end


def test_window_start_is_inclusive_and_end_is_exclusive():
    window = DayWindow.through(date(2016, 6, 1), date(2016, 6, 2))
    cases = {
        "2016-05-31 23:59:59.999": False,
        "2016-06-01": True,
        "2016-06-02 23:59:59.999": True,
        "2016-06-03": False,
    }
    assert_evaluates_to(window.contains("a"), cases, "a timestamp_ntz")


def test_months_before_clamps_to_end_of_shorter_month():
    assert months_before(datetime(2016, 8, 31, 6), 6) == datetime(2016, 2, 29, 6)
    assert months_before(datetime(2016, 1, 15), 13) == datetime(2014, 12, 15)


def test_date_spine_skips_reversed_and_null_ranges():
    ranges_df = make_df(
        "a date, b date",
        [("2016-02-28", "2016-03-01"), ("2016-05-02", "2016-05-01"), (None, None)],
    )
    assert values(ranges_df, date_spine("a", "b")) == [
        "2016-02-28",
        "2016-02-29",
        "2016-03-01",
    ]


@pytest.mark.parametrize(
    "moment", [datetime(2016, 7, 1, 6), datetime(2016, 7, 1, 6, 0, 0, 12)]
)
def test_run_id_round_trip(moment):
    assert parse_run_id(run_id(moment)) == moment
