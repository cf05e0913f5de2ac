from datetime import timedelta

import pytest
from pyspark.sql.functions import inline

from duebook.ledger import jobs
from duebook.ledger.rejects import retry_items
from duebook.rules import OPEN
from duebook.schemas import ITEM_MASTER
from tests.support import RUN_TIME, element, make_item, items, ledger, line, values

pytestmark = pytest.mark.usefixtures("spark")

LATER = RUN_TIME + timedelta(hours=1)
SAME_CUSTOMER = "CAL123456000"
OTHER_CUSTOMER = "CLO654321000"


def make_ledger_sources(description, second_element):
    lines = [
        line(1, 1, OPEN, 5),
        line(2, 1, OPEN, 6, descr=description),
        line(3, 1, OPEN, 7, descr="y" * 50),
        line(4, 1, OPEN, 8, doccode="JOURNAL"),
        line(4, 2, OPEN, 9, doccode="JOURNAL", el5=second_element),
        line("X5", 1, OPEN, 10),
    ]
    return ledger(
        lines, elements=[element(), element(SAME_CUSTOMER), element(OTHER_CUSTOMER)]
    )


def test_retry_loads_corrected_items_once_and_reports_remaining_violations(workspace):
    assert values(
        jobs.rebuild_items(
            make_ledger_sources("x" * 49, SAME_CUSTOMER), workspace, RUN_TIME
        ),
        "docnum",
    ) == [1]
    corrected_sources = make_ledger_sources("x" * 48, OTHER_CUSTOMER)

    first_retry_df = retry_items(corrected_sources, workspace, LATER)
    assert values(first_retry_df.filter("outcome = 'loaded'"), "docnum") == [2, 4, 4]
    assert values(first_retry_df, "outcome", "docnum", inline("violations")) == [
        ("rejected", None, "missing", "docnum", None),
        ("rejected", 3, "too_wide", "docdesc", 50),
    ]

    second_retry_df = retry_items(
        corrected_sources, workspace, LATER + timedelta(hours=1)
    )
    assert values(second_retry_df, "outcome") == ["rejected"] * 2 + ["unchanged"] * 3
    assert values(
        workspace.master(ITEM_MASTER), "docnum", "custid", "openval_doc", "lastmod"
    ) == [
        (1, "123456", 5, str(RUN_TIME)),
        (2, "123456", 6, str(LATER)),
        (4, "123456", 8, str(LATER)),
        (4, "654321", 9, str(LATER)),
    ]


def test_retry_without_quarantined_rows_does_not_write_master(workspace):
    workspace.replace_master(ITEM_MASTER, items(make_item(1)))
    assert retry_items(ledger([line(2, 1, OPEN, 5)]), workspace, LATER).count() == 0
    assert len(workspace.masters.versions(ITEM_MASTER.name).all()) == 1
