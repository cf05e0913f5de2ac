"""Connected components of the document link graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from duebook.llm.tasks import Columns, map_groups
from duebook.operators.graph import connected_components
from duebook.sources.scratch import materialize


def _contract_edges(links: pa.Table) -> Columns:
    """Map each node to the smallest node id in its component, considering only the given edges."""
    nodes, edges = np.unique(
        np.stack([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (edges := roots[edges][:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return nodes, nodes[roots]


def components(links: DataFrame, links_per_task: int = 2**20) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with the smallest node id of its ``component``.

    ``links`` should be materialized, since it is counted and then contracted to star graphs in groups of bounded
    size. If there are multiple groups, the distributed ``connected_components`` operator merges their star graphs.
    """
    num_groups = links.count() // links_per_task + 1
    bucketed_links = links.select("a", "b").withColumn(
        "group", pmod(xxhash64("a", "b"), lit(num_groups))
    )
    star_edges = materialize(
        map_groups(
            bucketed_links, ["group"], _contract_edges, "node long, component long"
        )
    )
    if num_groups == 1:
        return star_edges
    return materialize(
        connected_components(
            star_edges.select("node").distinct(), star_edges.toDF("a", "b")
        )
    )
