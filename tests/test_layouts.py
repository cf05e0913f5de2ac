"""Check that bucketing avoids shuffles in the customer refresh and that retention prunes expired date partitions."""

import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import count

from duebook.customers import jobs as customer_jobs
from duebook.enrichment.jobs import enrich_customers
from duebook.ledger import jobs as ledger_jobs
from duebook.rules import PAID
from duebook.schemas import CUSTOMER_MASTER, ITEM_MASTER, SETTLEMENT_MASTER
from duebook.sources.layouts import StorageLayout
from duebook.sources.store import TableStore
from duebook.workspace import open_temp_workspace
from tests.support import (
    RUN_TIME,
    assert_same_rows,
    make_df,
    make_item,
    items,
    ledger,
    line,
    make_payline,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")

ROWS = [
    (1, None),
    (2, "2016-05-31 23:59"),
    (3, "2016-06-23 23:59"),
    (4, "2016-06-24 05:00"),
    (None, "2016-06-25"),
]
LAYOUTS = [
    StorageLayout(["id"], 4),
    StorageLayout(dated_by="at"),
    StorageLayout(dated_by="at", monthly=True),
]


def list_period_partitions(workspace, table):
    return [
        child.name.partition("=")[2]
        for child in workspace.masters.versions(table.name).current().children()
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("given", [ROWS, []])
def test_layout_preserves_rows_and_columns_and_leaves_catalog_empty(
    spark, folder, layout, given
):
    df = make_df("id int, at timestamp_ntz", given)
    store = TableStore(folder / "it's 100%", label="night")
    store.write("t", layout.arrange(df), layout=layout)
    assert_same_rows(store.write("t", df.limit(0)), df)
    assert_same_rows(TableStore(store.root).read("t"), df)
    assert_same_rows(store.read_for_join("t"), df)
    assert (store.layout("t"), spark.sql("SHOW TABLES LIKE 'duebook*'").count()) == (
        layout,
        0,
    )


@pytest.mark.parametrize(
    ("monthly", "read"), [(False, [None, 1, 4]), (True, [None, 1, 3, 4])]
)
def test_read_prunes_expired_partitions(folder, monthly, read):
    store = TableStore(folder)
    store.write(
        "t",
        make_df("id int, at timestamp_ntz", ROWS),
        layout=StorageLayout(dated_by="at", monthly=monthly),
    )
    (expired_file,) = Path(folder.path).glob("t/*/*=2016-05-*/part-*")
    expired_file.write_text("corrupted on purpose for the test")
    assert values(store.read("t", since=datetime(2016, 6, 24, 6)), "id") == read


def test_item_master_is_partitioned_by_clear_date_and_trimmed_at_exact_cutoff(
    workspace,
):
    clear_dates = [
        None,
        "2016-06-23",
        "2016-06-24 07:00",
        "2016-06-25 05:59",
        "2016-06-25 06:00",
    ]
    workspace.replace_master(
        ITEM_MASTER,
        items(
            *(
                make_item(docnum, cleardate=cleardate)
                for docnum, cleardate in enumerate(clear_dates)
            )
        ),
    )
    ledger_jobs.refresh_items(ledger([]), workspace, RUN_TIME)
    assert list_period_partitions(workspace, ITEM_MASTER)[:-1] == [
        "2016-06-24",
        "2016-06-25",
    ]

    for expired_file in Path(workspace.root.path).glob(
        "masters/*/*/*=2016-06-24/part-*"
    ):
        expired_file.write_text("corrupted on purpose for the test")
    assert values(
        ledger_jobs.trim_items(workspace, RUN_TIME + timedelta(days=1)), "docnum"
    ) == [0, 4]
    assert list_period_partitions(workspace, ITEM_MASTER)[:-1] == ["2016-06-25"]


def test_expired_settlement_still_blocks_insert_with_same_key(workspace):
    paylines = [
        make_payline(1, 1, 7, "2016-06-20"),
        make_payline(1, 1, 7, "2016-06-30"),
        make_payline(1, 1, 8, "2016-06-30"),
    ]
    sources = ledger([line(1, 1, PAID, 10)], paylines=paylines)
    assert values(
        ledger_jobs.refresh_settlements(sources, workspace, datetime(2016, 6, 21)),
        "matchref",
    ) == [7]
    assert values(
        ledger_jobs.refresh_settlements(sources, workspace, RUN_TIME), "matchref"
    ) == [8]
    assert list_period_partitions(workspace, SETTLEMENT_MASTER) == ["2016-06-30"]


def test_snapshot_and_master_join_without_shuffle_after_nightly_run(
    spark, small_data_dir, capsys
):
    sources, workspace = open_temp_workspace(spark, small_data_dir)
    refreshed_df = customer_jobs.refresh_customers(sources, workspace, RUN_TIME)
    assert (
        len(refreshed_df.inputFiles())
        <= workspace.masters.layout(CUSTOMER_MASTER.name).buckets
    )
    enrich_customers(workspace, datetime.min, RUN_TIME)

    snapshot_df = workspace.staging.read(customer_jobs.SNAPSHOT)
    changes_df = customer_jobs.get_pending_changes(workspace)
    changes_df.explain()
    assert re.findall("Exchange|SortMergeJoin", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]
    assert values(changes_df.groupBy("flag").agg(count("*"))) == [
        ("identical", snapshot_df.count())
    ]
