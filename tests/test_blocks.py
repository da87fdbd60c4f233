"""Tests for partitioning links into blocks by page name."""

import numpy as np
import pytest

from linkrank.operators import graph as graph_module
from linkrank.operators.graph import Graph
from linkrank.plans.blocks import compute
from tests.brute_force import ReferenceGraph
from tests.odd_tables import make_web_graph
from tests.support import make_links_df
from tests.test_recovery import simulate_executor_loss


def test_hub_links_are_colocated_with_their_other_endpoints(spark):
    pages = [f"page{i}" for i in range(8000)]
    links = [(page, "hub") for page in pages] + [("index", page) for page in pages]
    with Graph(make_links_df(spark, links)).blocks(8) as blocks:
        collected = blocks.compute(lambda block: block).values().collect()
    edge_counts = [
        sum(len(edges.outputs) for edges in (block.inner, block.outward, block.inward))
        for block in collected
    ]
    assert max(edge_counts) < len(links) / 5
    assert sum(block.outward.size for block in collected) <= 2 * 7
    assert (
        sum(block.out_degree.sum() for block in collected)
        == sum(block.in_degree.sum() for block in collected)
        == len(links)
    )


@pytest.mark.parametrize("by_node", [True, False])
def test_iteration_handles_id_collisions_and_executor_loss(spark, monkeypatch, by_node):
    def send_messages(block, walk_counts):
        return block.address(block.outward.sums(walk_counts), np.ndarray.tobytes)

    def update(block, walk_counts, messages):
        return block.inner.sums(walk_counts) + block.inward.sums(
            block.collect(messages, np.frombuffer)
        )

    monkeypatch.setattr(graph_module, "ID_BITS", 9)
    reference = ReferenceGraph(make_web_graph(9))
    with Graph(make_links_df(spark, make_web_graph(9))).blocks(
        3, by_node=by_node
    ) as blocks:
        one_hop_counts = blocks.iterate(
            blocks.compute(lambda block: np.ones(len(block.nodes))),
            send_messages,
            update,
            1,
        )
        simulate_executor_loss(spark)
        two_hop_counts = blocks.iterate(one_hop_counts, send_messages, update, 1)
        named_counts = compute(
            lambda pages, counts: list(zip(pages["name"].to_pylist(), counts)),
            blocks.pages("name"),
            two_hop_counts,
        )
        actual = dict(named_counts.values().flatMap(list).collect())
    assert actual == {
        node: sum(len(reference.referrers[src]) for src in reference.referrers[node])
        for node in reference.nodes
    }
