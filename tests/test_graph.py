"""Check the pointer-doubling graph operators against a naive edge-by-edge traversal."""

import random

import pytest

from duebook.operators import graph
from tests.support import make_df, values

pytestmark = pytest.mark.usefixtures("spark")

NODES = range(120)


def _random_parents():
    rng = random.Random(7)
    return {node: rng.choice(NODES) for node in NODES if rng.random() < 0.95}


GRAPH_SHAPES = {
    "no links": {},
    "chain and star": {node: node + 1 for node in range(32)}
    | dict.fromkeys(range(41, 120), 40),
    "rings with a long tail": {node: node + 1 for node in range(48)}
    | {48: 41, 50: 50, 60: 61, 61: 62, 62: 60},
    "random": _random_parents(),
}


def _ancestor_path(parents, node):
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def _make_edges_df(parents):
    return make_df("node int, ancestor int", parents.items())


def _make_nodes_df():
    return make_df("node int, weight bigint", [(node, node * node) for node in NODES])


@pytest.mark.parametrize("parents", GRAPH_SHAPES.values(), ids=GRAPH_SHAPES)
def test_find_roots(parents):
    paths = [_ancestor_path(parents, node) for node in NODES]
    expected = [
        (
            (path[0], None, None)
            if path[-1] in parents
            else (path[0], path[-1], len(path) - 1)
        )
        for path in paths
    ]
    assert (
        values(
            graph.find_roots(_make_nodes_df(), _make_edges_df(parents)),
            "node",
            "root",
            "depth",
        )
        == expected
    )


@pytest.mark.parametrize("parents", GRAPH_SHAPES.values(), ids=GRAPH_SHAPES)
def test_find_cycles(parents):
    paths = [_ancestor_path(parents, node) for node in NODES]
    expected = [
        (path[0], min(path)) for path in paths if parents.get(path[-1]) == path[0]
    ]
    assert values(graph.find_cycles(_make_edges_df(parents))) == expected


@pytest.mark.parametrize("parents", GRAPH_SHAPES.values(), ids=GRAPH_SHAPES)
def test_subtree_totals(parents):
    expected = [
        (
            node,
            sum(
                descendant * descendant
                for descendant in NODES
                if node in _ancestor_path(parents, descendant)
            ),
        )
        for node in NODES
    ]
    assert (
        values(
            graph.subtree_totals(_make_nodes_df(), _make_edges_df(parents), ["weight"])
        )
        == expected
    )


def test_connected_components_of_shuffled_paths():
    shuffled_nodes = random.Random(3).sample(NODES, len(NODES))
    components = [
        shuffled_nodes[:90],
        shuffled_nodes[90:117],
        shuffled_nodes[117:119],
        shuffled_nodes[119:],
    ]
    edges = [edge for component in components for edge in zip(component, component[1:])]
    edges_with_duplicates_df = make_df(
        "a int, b int",
        [*edges, edges[0], edges[1][::-1], (shuffled_nodes[5], shuffled_nodes[5])],
    )
    expected = sorted(
        (node, min(component)) for component in components for node in component
    )
    assert (
        values(
            graph.connected_components(_make_nodes_df(), edges_with_duplicates_df),
            "node",
            "component",
        )
        == expected
    )
