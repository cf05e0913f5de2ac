"""Audit, repair and flatten the parent hierarchy.

Traversals use only the ``custid`` and ``parent`` columns; the wide customer rows are joined at most once.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    get,
    isnull,
    length,
    lit,
    nullif,
    size,
    when,
)

from duebook.operators import graph
from duebook.operators.joins import lookup
from duebook.rules import CLIENT_ID_LENGTH

AUDIT_DEPTH = 5
ANCESTOR_COLUMNS = ("parent", "gparent", "ggparent", "gggparent")
LEVEL_COLUMNS = ("l1", "l2", "l3", "l4", "l5")


def clear_self_parents(customers: DataFrame) -> DataFrame:
    return customers.withColumn("parent", nullif("parent", "custid"))


def find_orphans(customers: DataFrame) -> DataFrame:
    """Return the customers whose non-null parent does not match any customer id."""
    customer_ids = customers.selectExpr("custid AS parent")
    return lookup(
        customers.filter("parent IS NOT NULL"), customer_ids, ["parent"], "left_anti"
    )


def get_parent_links(customers: DataFrame) -> DataFrame:
    """Return a (``node``, ``ancestor``) edge for each customer whose parent is also a customer."""
    edges = customers.filter("parent IS NOT NULL").selectExpr(
        "custid AS node", "parent AS ancestor"
    )
    return lookup(
        edges, customers.selectExpr("custid AS ancestor"), ["ancestor"], "left_semi"
    )


def _join_ancestors(
    df: DataFrame, edges: DataFrame, path_columns: list[str], how: str
) -> DataFrame:
    """Add each column after ``path_columns[0]`` by joining ``edges`` on the preceding column."""
    for child_col, parent_col in zip(path_columns, path_columns[1:]):
        salt_columns = ["custid"] if how == "left" else []
        df = lookup(
            df,
            edges.toDF(child_col, parent_col),
            [child_col],
            how,
            spread_nulls_by=salt_columns,
        )
    return df


def _audit_columns(depth: int) -> list[str]:
    return [f"h{level}" for level in range(1, depth + 1)]


def build_ancestor_chain(customers: DataFrame, depth: int = AUDIT_DEPTH) -> DataFrame:
    """Return each customer with its ancestors ``h1``, ``h2``, etc. The chain stops before an unknown parent id."""
    return _join_ancestors(
        customers.select("custid"),
        get_parent_links(customers),
        ["custid", *_audit_columns(depth)],
        "left",
    )


def find_short_cycles(customers: DataFrame, depth: int = AUDIT_DEPTH) -> DataFrame:
    """Return the rows of ``build_ancestor_chain`` that contain a repeated id.

    A cyclic chain never terminates, so inner joins are sufficient, and each one reduces the input to the next.
    """
    ancestor_cols = _audit_columns(depth)
    edges = customers.filter("parent IS NOT NULL").select("custid", "parent")
    chains = _join_ancestors(
        edges.toDF("custid", ancestor_cols[0]), edges, ancestor_cols, "inner"
    )
    return chains.filter(size(array_distinct(array("custid", *ancestor_cols))) <= depth)


def repair_parents(
    customers: DataFrame, cycles: DataFrame, edges: DataFrame | None = None
) -> DataFrame:
    """Set invalid parents to null, recording the original value in ``old_parent`` and the reason in ``action``.

    The actions are ``self``, ``missing``, ``cycle`` and ``none``. ``cycles`` is the output of ``find_short_cycles``
    after clearing self-parents; only the clients in it lose their parent, because an account requires its client.
    If ``customers`` is expensive to compute, pass its ``custid`` and ``parent`` columns as ``edges``.
    """
    edges = customers if edges is None else edges
    violations = {
        "self": edges.filter("parent = custid"),
        "missing": find_orphans(edges.select("custid", "parent")),
        "cycle": cycles.filter(length("custid") <= CLIENT_ID_LENGTH),
    }
    actions = reduce(
        DataFrame.union,
        (
            df.select("custid", lit(action).alias("action"))
            for action, df in violations.items()
        ),
    )
    repaired = lookup(customers, actions, ["custid"]).withColumns(
        {"old_parent": col("parent"), "parent": when(isnull("action"), col("parent"))}
    )
    return repaired.fillna({"action": "none"})


def flatten(customers: DataFrame, levels: int = len(LEVEL_COLUMNS)) -> DataFrame:
    """Return each customer with its ``ANCESTOR_COLUMNS`` and its top-down path in ``LEVEL_COLUMNS``.

    An unknown parent id ends the path but is included in it. With fewer ``levels``, the path starts at a nearer
    ancestor and the unused columns are null.
    """
    if not 2 <= levels <= len(LEVEL_COLUMNS):
        raise ValueError(
            f"levels must be between 2 and {len(LEVEL_COLUMNS)}, not {levels}"
        )
    edges = clear_self_parents(customers.select("custid", "parent"))
    ancestor_cols = list(ANCESTOR_COLUMNS[: levels - 1])
    ancestors = _join_ancestors(
        edges, edges.filter("parent IS NOT NULL"), ancestor_cols, "left"
    ).withColumns(
        {name: lit(None).cast("string") for name in ANCESTOR_COLUMNS[levels - 1 :]}
    )
    paths = ancestors.withColumn(
        "path", array_compact(array(*reversed(ancestor_cols), "custid"))
    )
    return paths.withColumns(
        {name: get("path", index) for index, name in enumerate(LEVEL_COLUMNS)}
    ).drop("path")


def find_roots(customers: DataFrame) -> DataFrame:
    """Return each customer's root and depth. Cycle members and their descendants are flagged as ``unrooted``."""
    roots = graph.find_roots(
        customers.selectExpr("custid AS node"),
        get_parent_links(clear_self_parents(customers)),
    )
    return roots.selectExpr(
        "node AS custid", "root AS root_id", "depth", "root IS NULL AS unrooted"
    )


def rings(customers: DataFrame) -> DataFrame:
    """Return the customers in a parent cycle of any length, with the cycle's id and size."""
    members = graph.find_cycles(get_parent_links(customers)).toDF("custid", "ring_id")
    cycle_sizes = members.groupBy("ring_id").agg(count("*").alias("ring_size"))
    members_with_size = lookup(members, cycle_sizes, ["ring_id"], "inner")
    return lookup(
        customers.select("custid", "parent"), members_with_size, ["custid"], "inner"
    )
