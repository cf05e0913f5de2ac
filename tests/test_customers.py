from datetime import timedelta
from decimal import Decimal

import pytest

from duebook.customers import extracts, hierarchy, jobs, overlay_file
from duebook.customers.merge import merge_customers, count_source_conflicts
from duebook.schemas import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_EXTRACT,
    CUSTOMER_MASTER,
    LEDGER_ELEMENTS,
    OVERLAY_EXTRACT,
)
from tests.support import (
    RUN_TIME,
    MemorySources,
    assert_same_rows,
    customers,
    element,
    make_customer_hierarchy,
    make_df,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")


def client(client_number, revenue="1", **overrides):
    return {
        "client_number": client_number,
        "revenue": revenue and {"roll_12_mth_rev": Decimal(revenue)},
        **overrides,
    }


def test_ledger_customers_use_latest_active_element():
    elements = [
        element("CLO111111000", name="old", moddate="2016-01-01"),
        element(
            "CLO111111000",
            name="tied, later company",
            moddate="2016-02-01",
            cmpcode="U125",
        ),
        element("CSB111111000", name="tied", moddate="2016-02-01"),
        element(
            "CAL111111000", name="deleted", moddate="2016-03-01", deldate="2016-03-01"
        ),
        element("CAS111111000", name="no group", moddate="2016-03-01", grpcodes=None),
        element("CLO222222000", name="dated", moddate="2016-03-01"),
        element("CSB222222000", name="undated", crlim=5),
        element("CLO222222001", name="account", crlim=5),
        element("CER333333000", name="staff"),
    ]
    assert values(
        extracts.ledger_customers(make_df(LEDGER_ELEMENTS, elements)),
        "custid",
        "name",
        "creditlim",
    ) == [
        ("111111", "tied", None),
        ("222222", "undated", 5),
        ("222222001", "account", None),
    ]


def test_selects_minimum_address_per_role_without_mixing_fields():
    addresses = [
        {"catagory": "BILL TO", "add1": "1 First St", "add5": "Aville"},
        {"catagory": "BILL TO", "add5": " Bville "},
        {"catagory": "sales rep", "add1": "wrong case"},
        None,
    ]
    customers_df = extracts.ledger_customers(
        make_df(LEDGER_ELEMENTS, [element(addresses=addresses)])
    )
    assert values(customers_df, "add1", "city", "csm") == [(None, "Bville", None)]


def test_accounts_inherit_from_their_client_even_if_it_has_no_revenue():
    accounts = [
        ("111111", "001"),
        ("111111", None),
        ("222222", "001"),
        ("999999", "001"),
    ]
    sources = MemorySources(
        overlay_clients=[
            client("111111", payment_terms="\t30 "),
            *[client("222222", None, payment_terms="N30")] * 2,
        ],
        overlay_accounts=[
            {"client_number": number, "client_account": suffix}
            for number, suffix in accounts
        ],
    )
    assert values(
        extracts.overlay_customers(sources.clients, sources.accounts),
        "custid",
        "parent",
        "terms",
    ) == [
        (None, "111111", 30),
        ("111111", None, 30),
        ("111111001", "111111", 30),
        ("222222001", "222222", None),
        ("222222001", "222222", None),
    ]


@pytest.mark.parametrize(
    ("by_field", "merged"),
    [
        (False, ("A", "new", None, None, -1)),
        (True, ("A", "new", "Aville", "2010-01-01", 30)),
    ],
)
def test_merge_keeps_ledger_keys_and_applies_overlay_attributes(by_field, merged):
    ledger_row = {
        "custid": "A",
        "name": "old",
        "city": "Aville",
        "createdate": "2010-01-01",
        "terms": 30,
    }
    base_df = make_df(CUSTOMER_EXTRACT, [ledger_row, {"custid": "B", "name": "kept"}])
    overlay_df = make_df(
        OVERLAY_EXTRACT, [{"custid": "A", "name": "new"}, {"custid": "C"}]
    )
    result = values(
        merge_customers(base_df, overlay_df, by_field),
        "custid",
        "name",
        "city",
        "createdate",
        "terms",
    )
    assert result == [merged, ("B", "kept", None, None, -1)]


def test_conflicts_list_every_attribute_even_without_shared_customers():
    counts_df = count_source_conflicts(
        make_df(CUSTOMER_EXTRACT, [{"custid": "A"}]),
        make_df(OVERLAY_EXTRACT, [{"custid": "B"}]),
    )
    assert values(counts_df) == [
        (name, 0, 0, 0, 0, 0) for name in sorted(CUSTOMER_ATTRIBUTES)
    ]


def test_clean_hierarchy_breaks_short_cycles_at_clients_only(workspace):
    six_node_cycle = {f"R{i}": f"R{(i + 1) % 6}" for i in range(6)}
    parents = {
        "A": "B",
        "B": "A",
        "A00000001": "A",
        "S": "S",
        "BELOW": "S",
        "M": "gone",
        "TOP": None,
        **six_node_cycle,
    }
    workspace.replace_master(CUSTOMER_MASTER, make_customer_hierarchy(parents))

    actions_df = jobs.clean_hierarchy(workspace).filter("action != 'none'")
    assert values(actions_df, "custid", "action") == [
        ("A", "cycle"),
        ("B", "cycle"),
        ("M", "missing"),
        ("S", "self"),
    ]
    assert dict(
        values(workspace.master(CUSTOMER_MASTER), "custid", "parent")
    ) == parents | dict.fromkeys("ABMS")
    assert values(workspace.staging.read(jobs.HIERARCHY_ERRORS)) == [
        ("A", "B", "A", "B", "A", "B"),
        ("A00000001", "A", "B", "A", "B", "A"),
        ("B", "A", "B", "A", "B", "A"),
    ]


@pytest.mark.parametrize(
    ("levels", "deepest"),
    [(5, ("B", "C", "D", "E", "F")), (4, ("C", "D", "E", "F", None))],
)
def test_flatten_lists_the_path_from_the_top_down(levels, deepest):
    chain_df = make_customer_hierarchy(
        {"A": "A", "B": "A", "C": "B", "D": "C", "E": "D", "F": "E", "X": "gone"}
    )
    flattened = values(
        hierarchy.flatten(chain_df, levels), "custid", *hierarchy.LEVEL_COLUMNS
    )
    paths = {custid: tuple(path) for custid, *path in flattened}
    assert paths["A"] == ("A", None, None, None, None)
    assert paths["X"] == ("gone", "X", None, None, None)
    assert paths["F"] == deepest


def test_refresh_is_idempotent_with_recurring_source_errors(workspace):
    existing_df = customers(
        {"custid": "111111", "lastaract": "2016-05-05"},
        {"custid": "LEFT", "lastmod": "2014-01-01"},
    )
    workspace.replace_master(CUSTOMER_MASTER, existing_df)
    sources = MemorySources(
        ledger_elements=[
            element("CLO111111000"),
            element("CLO222222000", name="from the ledger"),
        ],
        overlay_clients=[
            client("111111", parent_code="gone"),
            client("222222", "1"),
            client("222222", "2"),
        ],
    )

    first_run_df = jobs.refresh_customers(sources, workspace, RUN_TIME)
    assert values(first_run_df, "custid", "name", "parent", "lastaract", "lastmod") == [
        ("111111", None, None, "2016-05-05 00:00:00", str(RUN_TIME)),
        ("222222", "from the ledger", None, None, str(RUN_TIME)),
        ("LEFT", None, None, None, "2014-01-01 00:00:00"),
    ]
    states = values(workspace.staging.read(jobs.SNAPSHOT), "custid", "laststate")
    assert states == [("111111", "changed"), ("222222", "new"), ("LEFT", None)]
    assert values(workspace.quarantine.read(jobs.OVERLAY), "custid") == [
        "222222",
        "222222",
    ]
    assert_same_rows(
        jobs.refresh_customers(sources, workspace, RUN_TIME + timedelta(days=1)),
        first_run_df,
    )


def test_exported_overlay_can_replace_its_source(workspace, tmp_path):
    name = 'Semi; "Quoted"\r\nand Broken\nLtd\\'
    clients = [
        client("011111", "0.25", client_name=name, credit_lim_per_client="2.50"),
        client(None),
    ]
    path = tmp_path / "overlay"
    overlay_file.export_overlay(MemorySources(overlay_clients=clients), str(path), ";")
    # Add a deliberately truncated record.
    (path / "more.txt").write_bytes(b"HEADER\r\n\r\n333333;cut\r\n")

    staged_df = overlay_file.load_overlay_file(workspace, str(path))
    assert values(staged_df, "custid", "name", "creditlim", "ttmrev") == [
        ("011111", name, 2, Decimal("0.2"))
    ]
    assert values(workspace.quarantine.read(jobs.OVERLAY), "custid") == [None]
    assert values(workspace.quarantine.read("overlay_file"), "malformed_record") == [
        "333333;cut"
    ]

    ledger_only = MemorySources(ledger_elements=[element("CLO011111000")])
    assert values(
        jobs.refresh_customers(ledger_only, workspace, RUN_TIME, staged_overlay=True),
        "name",
    ) == [name]
