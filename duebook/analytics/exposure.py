"""Receivables exposure by client, by corporate family, by customer subtree and in total.

Items are pre-aggregated by customer before any join to avoid skew: a customer with a large share of all items
contributes only one row to each join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, grouping, lit

from duebook.analytics.overdue import filter_outstanding_items
from duebook.customers import hierarchy
from duebook.functions import money
from duebook.functions.codes import client_id
from duebook.operators.graph import subtree_totals


def _sum_outstanding_by_customer(items: DataFrame) -> DataFrame:
    return (
        filter_outstanding_items(items)
        .groupBy("custid")
        .agg(count("*").alias("items"), F.sum("openval_norm").alias("owed"))
    )


def compute_credit_exposure(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare each client's outstanding balance, including its accounts, with its credit limit."""
    client_totals = (
        _sum_outstanding_by_customer(items)
        .groupBy(client_id("custid").alias("client_id"))
        .agg(
            count("*").alias("account_count"), money.sum_money("owed").alias("open_usd")
        )
    )
    credit_limit = col("creditlim")
    balance = col("open_usd")
    with_limits = client_totals.join(
        customers.selectExpr("custid AS client_id", "creditlim"), "client_id", "left"
    )
    return with_limits.withColumns(
        {
            "headroom": money.as_money(credit_limit - balance),
            "over_limit": balance > credit_limit,
        }
    )


def family_exposure(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate receivables and revenue by corporate family (the top level of the flattened hierarchy)."""
    members = (
        customers.select("custid", "ttmrev")
        .join(hierarchy.flatten(customers).select("custid", "l1"), "custid")
        .join(_sum_outstanding_by_customer(items), "custid", "left")
    )
    family_totals = members.groupBy("l1").agg(
        count("*").alias("members"),
        coalesce(F.sum("items"), lit(0)).alias("item_count"),
        money.or_zero(F.sum("owed")).alias("open_usd"),
        money.sum_money("ttmrev").alias("revenue"),
    )
    return customers.selectExpr("custid AS l1", "name AS family_name").join(
        family_totals, "l1", "right"
    )


def compute_subtree_exposure(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each customer's own outstanding balance and the total including all its descendants."""
    customer_totals = customers.select("custid").join(
        _sum_outstanding_by_customer(items), "custid", "left"
    )
    own_balances = customer_totals.select(
        "custid", money.or_zero("owed").alias("own_usd")
    )
    nodes = own_balances.selectExpr(
        "custid AS node", "bigint(1) AS subtree_size", "own_usd AS subtree_usd"
    )
    edges = hierarchy.get_parent_links(hierarchy.clear_self_parents(customers))
    totals = subtree_totals(
        nodes, edges, ["subtree_size", "subtree_usd"]
    ).withColumnRenamed("node", "custid")
    return own_balances.join(totals, "custid").withColumn(
        "subtree_usd", money.as_money("subtree_usd")
    )


def summarize_balances(open_items: DataFrame) -> DataFrame:
    """Roll up open items by company, source system and currency. ``detail_level`` 0 is the grand total."""
    dimensions = ["cmpcode", "sourcesys", "doccurr"]
    amount = col("openval_norm")
    customer_totals = open_items.groupBy(*dimensions, "custid").agg(
        count("*").alias("items"),
        money.sum_money(amount, amount > 0).alias("debit"),
        money.sum_money(amount, amount < 0).alias("credit"),
    )
    # A rollup of empty input has no grand total row. A zero-item placeholder forces one without affecting any totals.
    placeholder_row = open_items.sparkSession.range(1, numPartitions=1).toDF("items")
    detail_level = len(dimensions) - sum(grouping(name) for name in dimensions)
    summary = (
        customer_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            detail_level.cast("int").alias("detail_level"),
            F.sum("items").alias("item_count"),
            count_distinct("custid").alias("customer_count"),
            money.or_zero(F.sum("debit")).alias("debit_usd"),
            money.or_zero(F.sum("credit")).alias("credit_usd"),
        )
        .filter("item_count > 0 OR detail_level = 0")
    )
    net_usd = money.as_money(col("debit_usd") + col("credit_usd")).alias("net_usd")
    return summary.select(
        "detail_level",
        *dimensions,
        "item_count",
        "customer_count",
        "debit_usd",
        "credit_usd",
        net_usd
    )
