"""Predefined warehouse queries over a directory of tables. Jobs run in a temporary workspace."""

from pyspark.sql import DataFrame, SparkSession

from duebook.schemas import ITEM_MASTER
from duebook.warehouse import jobs
from duebook.workspace import open_temp_workspace


def replicate_tables(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Replicate each master table and compare it with its replica. Reruns must overwrite rather than append."""
    _, workspace = open_temp_workspace(spark, data_dir)
    warehouse = workspace.store("warehouse")
    for _ in range(num_runs):
        jobs.replicate_tables(workspace.masters, warehouse)
    return jobs.compare_replicas(workspace.masters, warehouse)


def update_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse and return each customer's ancestors and five hierarchy levels."""
    _, workspace = open_temp_workspace(spark, data_dir)
    return jobs.update_warehouse(workspace.masters, workspace.store("warehouse"))


def bi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both dashboard extracts and read back the item extract."""
    _, workspace = open_temp_workspace(spark, data_dir)
    extracts = workspace.store("dashboards")
    jobs.publish_dashboard_extracts(workspace, extracts)
    return extracts.read(ITEM_MASTER.name)
