"""Test the graph algorithms on difficult graph topologies."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from clickmill.graphs.communities import communities
from clickmill.graphs.components import connected_components
from clickmill.graphs.edges import Edges
from clickmill.graphs.pagerank import pagerank
from clickmill.scaling import joins
from tests.support.rows import collect_sorted_rows
from tests.support.standards import power_iteration

EDGES_SCHEMA = "source long, target long, weight long"


@pytest.mark.parametrize(
    "limits",
    [{}, {"BROADCAST_BYTES": 0}, {"BROADCAST_BYTES": 0, "ROWS_PER_SALT": 1}],
    ids=["broadcast", "shuffled", "salted"],
)
def test_edges_are_joined_with_source_node_values(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(joins, name, limit)
    graph = Edges(
        spark.createDataFrame([(0, 1, 1), (0, 2, 1), (2, 0, 1)], EDGES_SCHEMA)
    )
    values_df = spark.range(3).selectExpr("id AS node", "10 + id AS value")
    assert collect_sorted_rows(graph.carry(values_df), "target", "value") == [
        (0, 12),
        (1, 10),
        (2, 10),
    ]


def test_node_values_are_never_broadcast(spark, capsys):
    graph = Edges(
        spark.createDataFrame([(0, 1, 1), (0, 2, 1), (2, 0, 1)], EDGES_SCHEMA)
    )
    values_df = spark.range(3).selectExpr("id AS node", "10 + id AS value")
    for joined_df in (
        graph.carry(values_df),
        graph.attach(graph.table, values_df.toDF("target", "value"), "target"),
    ):
        assert len(joined_df.collect()) == 3
        joined_df.explain()
        assert "Broadcast" not in capsys.readouterr().out


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(1, 20_000).selectExpr("id AS node", "id - 1 AS parent")
    assert connected_components(chain_df).groupBy("parent").count().collect() == [
        (0, 19_999)
    ]


def test_connected_components_of_random_trees(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 300)
    trees = [nodes[:2], nodes[2:30], nodes[30:]]
    edges = [
        (tree[n], rng.choice(tree[max(n - 3, 0) : n]))
        for tree in trees
        for n in range(1, len(tree))
    ]
    parents_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = {node: min(tree) for tree in trees for node in tree if node != min(tree)}
    assert dict(connected_components(parents_df).collect()) == expected


def test_pagerank_handles_cycle_dangling_node_and_disconnected_component(spark):
    edges = [(n, (n + 1) % 5, 1) for n in range(5)] + [
        (0, 5, 1),
        (6, 0, 9),
        (7, 8, 1),
        (8, 7, 4),
    ]
    actual = dict(pagerank(spark.createDataFrame(edges, EDGES_SCHEMA)).collect())
    assert actual == pytest.approx(power_iteration(*np.array(edges).T), rel=1e-9)


def test_pagerank_requires_damping_below_one(spark):
    with pytest.raises(ValueError, match="damping"):
        pagerank(spark.createDataFrame([], EDGES_SCHEMA), damping=1)


def test_loosely_connected_cliques_form_separate_communities(spark):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    edges = [
        (*pair, 5) for clique in cliques for pair in itertools.permutations(clique, 2)
    ]
    for left, right in itertools.pairwise(cliques):
        edges += [(left[-1], right[0], 1), (right[0], left[-1], 1)]
    labels = dict(communities(spark.createDataFrame(edges, EDGES_SCHEMA)).collect())
    groups = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert groups == set(map(frozenset, cliques))


def test_sparse_graph_modularity_is_close_to_category_baseline(spark):
    rng = np.random.default_rng(0)
    transitions = rng.integers(2_000, size=(2, 52_000)) + np.arange(52_000) % 13 * 2_000
    transitions = transitions[:, transitions[0] != transitions[1]]
    sources, targets = np.hstack([transitions, transitions[::-1]])

    def modularity(labels):
        volumes = np.bincount(labels[sources]) / len(sources)
        return (labels[sources] == labels[targets]).mean() - volumes @ volumes

    edges = pa.table(
        {"source": sources, "target": targets, "weight": np.ones_like(sources)}
    )
    assignments = communities(spark.createDataFrame(edges)).toArrow()
    labels = np.arange(26_000)
    labels[assignments["node"].to_numpy()] = assignments["community"].to_numpy()
    assert modularity(labels) >= 0.9 * modularity(np.arange(26_000) // 2_000)
