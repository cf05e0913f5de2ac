from duebook.schemas import CUSTOMER_MASTER, ITEM_MASTER
from duebook.warehouse import jobs
from tests.support import customers, make_customer_hierarchy, make_df, items, values


def test_replication_copies_new_tables_and_comparison_detects_drift(spark, workspace):
    masters = workspace.masters
    warehouse = workspace.store("warehouse")
    masters.write("empty", spark.range(0))
    masters.write(
        "notes", make_df("id int, text string", [(1, None), (1, None), (2, "")])
    )
    jobs.replicate_tables(masters, warehouse)
    assert values(jobs.compare_replicas(masters, warehouse)) == [
        ("empty", 0, 0, 1, 0),
        ("notes", 3, 3, 2, 0),
    ]

    masters.write("notes", make_df("id int, text string", [(1, None), (2, None)]))
    assert values(jobs.compare_replicas(masters, warehouse))[1] == ("notes", 2, 3, 2, 3)


def test_update_warehouse_adds_ancestors_and_hierarchy_levels(workspace):
    workspace.replace_master(
        CUSTOMER_MASTER, make_customer_hierarchy({"A": "A", "B": "A", "C": "B"})
    )
    warehouse = workspace.store("warehouse")
    jobs.update_warehouse(workspace.masters, warehouse)

    replica_df = warehouse.read(CUSTOMER_MASTER.name)
    assert replica_df.columns == [
        *CUSTOMER_MASTER.columns,
        "gparent",
        "ggparent",
        "gggparent",
    ]
    assert values(replica_df, "custid", "parent", "gparent") == [
        ("A", None, None),
        ("B", "A", None),
        ("C", "B", "A"),
    ]
    assert values(warehouse.read(jobs.HIERARCHY_TABLE))[2] == (
        "C",
        "A",
        "B",
        "C",
        None,
        None,
    )


def test_dashboard_extracts_use_double_and_timestamp_types(workspace):
    master_df = customers(
        {"custid": "A", "creditlim": "0.10", "createdate": "2016-03-13"}
    )
    workspace.replace_master(CUSTOMER_MASTER, master_df)
    extract_store = workspace.store("dashboards")
    workspace.replace_master(ITEM_MASTER, items())
    jobs.publish_dashboard_extracts(workspace, extract_store)
    extract_df = extract_store.read(CUSTOMER_MASTER.name)
    assert values(extract_df, "creditlim", "ttmrev", "createdate") == [
        (0.1, None, "2016-03-13 00:00:00")
    ]
