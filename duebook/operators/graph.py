"""Arbitrary-depth hierarchy traversal and connected components, using pointer doubling.

Links are rows of ``node`` and ``ancestor``, at most one per node and without nulls. Self-joining the links
gives every node its second ancestor, self-joining that result gives its fourth, and so on, so the number of
iterations is logarithmic in the depth. A node drops out as soon as its path ends, and no iteration ever
enumerates all the ancestors or descendants of a node.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode

from duebook.operators.joins import semi_join, lookup
from duebook.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class _JumpTables:
    """``tables[k]`` maps each node to its ancestor 2**k steps up, with the ``lowest`` node on the path before it.

    ``endless`` holds the next level of jumps, which exist only for nodes in a cycle or leading into one.
    """

    tables: list[DataFrame]
    endless: DataFrame

    def ring_members(self) -> DataFrame:
        """Return the nodes in cycles. Jumps longer than any path into a cycle land on exactly these nodes."""
        jump_targets = self.endless.selectExpr("ancestor AS node")
        return semi_join(
            self.endless.selectExpr("node", "lowest AS ring"), jump_targets, ["node"]
        )


def _count_distinct_ancestors(jumps: DataFrame) -> int:
    return jumps.select("ancestor").distinct().count()


def _build_jump_tables(links: DataFrame, identify_rings: bool = False) -> _JumpTables:
    """Double the jump length until all acyclic paths end and, with ``identify_rings``, jumps span whole cycles."""
    row_count = count("*")
    jumps, metrics = materialize_with_metrics(
        links.selectExpr("node", "ancestor", "node AS lowest"), rows=row_count
    )
    tables = []
    while metrics["rows"]:
        tables.append(jumps)
        next_jumps = jumps.selectExpr(
            "node AS ancestor", "ancestor AS further", "lowest AS lowest_further"
        )
        doubled_jumps = lookup(jumps, next_jumps, ["ancestor"], "inner").selectExpr(
            "node",
            "further AS ancestor",
            "least(lowest, lowest_further) AS lowest",
            "lowest_further < lowest AS lowered",
        )
        previous_count = metrics["rows"]
        jumps, metrics = materialize_with_metrics(
            doubled_jumps, rows=row_count, lowered=count_if("lowered")
        )
        if metrics["rows"] < previous_count:
            continue
        if not identify_rings or (
            not metrics["lowered"]
            and _count_distinct_ancestors(jumps)
            == _count_distinct_ancestors(tables[-1])
        ):
            return _JumpTables(tables[:-1], tables[-1])
    return _JumpTables(tables, jumps.limit(0))


def find_roots(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``node`` and its ``depth`` below that root.

    Both are null for a node that is in a cycle or leads into one.
    """
    jumps = _build_jump_tables(links)
    paths = nodes.selectExpr("*", "node AS root", "0 AS depth")
    for level, table in reversed(list(enumerate(jumps.tables))):
        paths = lookup(
            paths, table.selectExpr("node AS root", "ancestor"), ["root"]
        ).selectExpr(
            *nodes.columns,
            "coalesce(ancestor, root) AS root",
            f"depth + nvl2(ancestor, {2**level}, 0) AS depth",
        )
    return lookup(
        paths, jumps.endless.selectExpr("node", "true AS endless"), ["node"]
    ).selectExpr(
        *nodes.columns,
        "IF(endless, NULL, root) AS root",
        "IF(endless, NULL, depth) AS depth",
    )


def find_cycles(links: DataFrame) -> DataFrame:
    """Return each ``node`` that is in a cycle, with the cycle's smallest node as ``ring``."""
    return _build_jump_tables(links, identify_rings=True).ring_members()


def subtree_totals(
    nodes: DataFrame, links: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Sum ``value_cols`` over each ``node`` and all its descendants, counting each node once."""
    jumps = _build_jump_tables(links, identify_rings=True)
    cycle_members = materialize(jumps.ring_members())
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]

    totals = nodes.select("node", *value_cols)
    for table in jumps.tables:
        # Totals cover descendants fewer than 2**k steps down; propagating them 2**k steps up doubles that range.
        totals = (
            lookup(totals, table.select("node", "ancestor"), ["node"])
            .select(explode(array("node", "ancestor")).alias("node"), *value_cols)
            .filter("node IS NOT NULL")
            .groupBy("node")
            .agg(*sum_exprs)
        )

    # Propagating around a cycle double-counts, so each member instead gets the total of all nodes reaching its cycle.
    nodes_reaching_cycles = lookup(
        nodes, jumps.endless.select("node", "ancestor"), ["node"], "inner"
    )
    cycle_totals = (
        lookup(
            nodes_reaching_cycles,
            cycle_members.withColumnRenamed("node", "ancestor"),
            ["ancestor"],
            "inner",
        )
        .groupBy("ring")
        .agg(*sum_exprs)
    )
    member_totals = lookup(cycle_members, cycle_totals, ["ring"], "inner").drop("ring")
    return lookup(totals, cycle_members, ["node"], "left_anti").unionByName(
        member_totals
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined_df = lookup(df, roots.withColumnRenamed("node", column), [column])
    return joined_df.withColumn(column, coalesce("root", column)).drop("root")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node connected to it by edges (``a``, ``b``).

    Each node is linked to its smallest neighbour, and the resulting trees are contracted into their roots.
    This repeats on the remaining edges between trees, and at least halves the node count every two iterations.
    """
    labelled_df = nodes.withColumn("component", col("node"))
    while True:
        oriented_edges = (
            edges.filter("a != b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        edges, metrics = materialize_with_metrics(oriented_edges, rows=count("*"))
        if not metrics["rows"]:
            return labelled_df
        parent_links = edges.groupBy("a").agg(F.min("b")).toDF("node", "ancestor")
        roots = materialize(
            find_roots(parent_links.select("node"), parent_links).select("node", "root")
        )
        edges = _relabel(_relabel(edges, "a", roots), "b", roots)
        labelled_df = _relabel(labelled_df, "component", roots)
