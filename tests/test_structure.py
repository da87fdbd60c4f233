import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import pytest

from linkrank.operators import communities
from linkrank.operators.adjacency import Adjacency
from linkrank.operators.cohesion import core_decomposition
from linkrank.operators.communities import MIN_GAIN, find_communities
from linkrank.operators.components import (
    strongly_connected_components,
    weakly_connected_components,
)
from linkrank.operators.paths import entry_distances
from linkrank.operators.placement import partition_pages
from linkrank.operators.redirects import merge_aliases, resolve_redirects
from linkrank.operators.similarity import find_similar_by_targets
from linkrank.operators.sketches import (
    find_heavy_hitter_targets,
    estimate_site_referrers,
)
from linkrank.queries import structure
from linkrank.session import session_settings
from linkrank.sources.tables import read_table
from tests.brute_force import ReferenceGraph
from tests.odd_tables import HUB, PAGES, make_chain, make_ring, make_web_graph
from tests.support import assert_rows_equal, data_dir, make_df, make_links_df, traffic

NULL_ENDPOINT_LINKS = [(None, HUB), (HUB, None)]


def make_clique(prefix: str, size: int) -> list[tuple[str, str]]:
    return list(combinations([f"{prefix}{i}" for i in range(size)], 2))


@pytest.fixture(scope="module")
def sample(session) -> ReferenceGraph:
    return ReferenceGraph(
        read_table(session, data_dir("sf0.001"), "link_edges").collect()
    )


def test_weak_components_with_long_chain(spark, as_if_large):
    links = make_web_graph(1) + make_chain("long", 400) + NULL_ENDPOINT_LINKS
    assert_rows_equal(
        weakly_connected_components(make_links_df(spark, links)),
        ReferenceGraph(links).weak_components(),
    )


def test_strong_components_of_linked_cycles(spark, as_if_large):
    cycles = [link for i in range(4) for link in make_ring(f"r{i}-", i + 2)]
    links = (
        make_web_graph(2)
        + cycles
        + [(f"r{i}-0", f"r{i + 1}-1") for i in range(3)]
        + NULL_ENDPOINT_LINKS
    )
    assert_rows_equal(
        strongly_connected_components(make_links_df(spark, links)),
        ReferenceGraph(links).strong_components(),
    )


def test_strong_components_preserve_cycles_attached_to_trees(spark):
    trees = (
        make_chain("stem", 25)
        + [("stem5", "twig0"), *make_chain("twig", 4)]
        + make_chain("bare", 25)
    )
    cycles = [
        ("twig4", "loop0"),
        *make_ring("loop", 9),
        ("loop3", "pair0"),
        *make_ring("pair", 2),
    ]
    links = (
        make_clique("core", 5)
        + [("core4", "core0")]
        + trees
        + cycles
        + [("bare3", "bare9")]
    )
    assert_rows_equal(
        strongly_connected_components(make_links_df(spark, links)),
        ReferenceGraph(links).strong_components(),
    )


def test_entry_distances_along_long_chains(spark):
    pagination_links = make_chain("page", 90)
    links = (
        make_chain("day", 120)
        + pagination_links
        + [(dst, src) for src, dst in pagination_links]
        + [("day40", "page70")]
    )
    entry_pages = ["day0", "page0"]
    result_df = entry_distances(
        make_links_df(spark, links), make_df(spark, "url string", zip(entry_pages))
    )
    assert_rows_equal(result_df, ReferenceGraph(links).entry_distances(entry_pages))


def test_entry_distances_break_ties_by_name(spark, as_if_large):
    links = (
        make_web_graph(3)
        + [("\U0001f332", "tail0"), ("\uff5e", "tail0")]
        + NULL_ENDPOINT_LINKS
    )
    entry_pages = [
        "\U0001f332",
        "\uff5e",
        "\uff5e",
        PAGES[9],
        PAGES[20],
        "unknown",
        None,
    ]
    result_df = entry_distances(
        make_links_df(spark, links), make_df(spark, "url string", zip(entry_pages))
    )
    assert_rows_equal(result_df, ReferenceGraph(links).entry_distances(entry_pages))


def test_core_numbers_of_nested_link_farms(spark, as_if_large):
    rng = random.Random(4)
    peripheral_links = [
        (f"h{n}", f"big{member}")
        for n in range(14, 36, 3)
        for member in rng.sample(range(40), n)
    ]
    links = (
        make_web_graph(4)
        + make_clique("big", 40)
        + make_clique("edge", 17)
        + make_clique("below", 16)
        + peripheral_links
        + NULL_ENDPOINT_LINKS
    )
    assert_rows_equal(
        core_decomposition(make_links_df(spark, links)),
        ReferenceGraph(links).core_numbers(),
    )


def test_core_decomposition_of_long_chains_converges_in_few_iterations(
    spark, monkeypatch
):
    ladder = (
        make_chain("left", 150)
        + make_chain("right", 150)
        + [(f"left{n}", f"right{n}") for n in range(151)]
    )
    bridge = [("a0", "span0"), *make_chain("span", 60), ("span60", "b0")]
    links = (
        make_clique("a", 5)
        + make_clique("b", 4)
        + bridge
        + [("span30", "tail0"), *make_chain("tail", 2000)]
        + ladder
    )
    iterate_spy = Mock(wraps=Adjacency.iterate)
    monkeypatch.setattr(
        Adjacency, "iterate", lambda *args, **kwargs: iterate_spy(*args, **kwargs)
    )
    assert_rows_equal(
        core_decomposition(make_links_df(spark, links)),
        ReferenceGraph(links).core_numbers(),
    )
    assert iterate_spy.call_count < 12


def test_long_core_decomposition_prunes_links_of_finalized_pages(
    spark, as_if_large, monkeypatch
):
    links = make_clique("farm", 12) + [("farm0", "tail0"), *make_chain("tail", 12)]
    original_iterate = Adjacency.iterate
    adjacency_stats = []

    def iterate_spy(adjacency, *args, **kwargs):
        adjacency_stats.append(
            (
                sum(row.out_weight for row in adjacency.sources().collect()),
                bool(adjacency.hubs),
            )
        )
        return original_iterate(adjacency, *args, **kwargs)

    monkeypatch.setattr(Adjacency, "iterate", iterate_spy)
    assert_rows_equal(
        core_decomposition(make_links_df(spark, links)),
        ReferenceGraph(links).core_numbers(),
    )
    assert adjacency_stats[0] == (2 * len(links), True) and adjacency_stats[-1] == (
        14,
        False,
    )


def test_long_redirect_chains_and_loops(spark):
    result_df = resolve_redirects(
        make_links_df(spark, make_chain("hop", 300) + make_ring("loop", 64))
    )
    resolved_rows = [(f"hop{i}", "hop300", 300 - i, False) for i in range(300)]
    assert_rows_equal(
        result_df, resolved_rows + [(f"loop{i}", None, None, True) for i in range(64)]
    )


def test_merge_aliases_shuffles_few_unaffected_links(spark):
    links = make_chain("page", 3000)
    canonical_by_alias = {f"page{i}": f"moved{i}" for i in (0, 7, 8, 500, 3000)}
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), traffic(spark) as row_counts:
        merged_df = merge_aliases(
            make_links_df(spark, links + NULL_ENDPOINT_LINKS),
            make_links_df(spark, canonical_by_alias.items()),
        )
        assert_rows_equal(
            merged_df,
            [
                (canonical_by_alias.get(src, src), canonical_by_alias.get(dst, dst))
                for src, dst in links
            ],
        )
    assert row_counts["shuffled"] < len(links) / 4


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_similar_pages_match_brute_force_jaccard(spark, as_if_large, threshold):
    rng = random.Random(5)
    templates = [rng.sample(range(60), size) for size in (2, 5, 6, 9, 17, 40)]
    targets = {
        f"page{n:02d}": {t for t in rng.choice(templates) if rng.random() < 0.9} | {0}
        for n in range(70)
    }
    expected = [
        (a, b, len(targets[a] & targets[b]), similarity)
        for a, b in combinations(sorted(targets), 2)
        if min(len(targets[a]), len(targets[b])) >= 2
        and (similarity := len(targets[a] & targets[b]) / len(targets[a] | targets[b]))
        >= threshold
    ]
    links_df = make_links_df(
        spark, [(page, str(target)) for page in targets for target in targets[page]]
    )
    assert_rows_equal(
        find_similar_by_targets(links_df, threshold, min_targets=2), expected
    )


def test_communities_recover_planted_partition(spark, as_if_large):
    links = [link for group in "abcd" for link in make_clique(group, 7)] + [
        ("a0", "b0"),
        ("b1", "c1"),
        ("z", "z"),
    ]
    expected = [(f"{group}{i}", f"{group}0", 7) for group in "abcd" for i in range(7)]
    assert_rows_equal(
        find_communities(make_links_df(spark, links + NULL_ENDPOINT_LINKS)),
        expected + [("z", "z", 1)],
    )


def test_sample_communities_have_high_modularity_and_are_connected(spark, sample):
    community_by_node = {
        row.node: row.community
        for row in structure.link_communities(spark, data_dir("sf0.001")).collect()
    }
    intra_community_graph = ReferenceGraph(
        edge
        for edge in sample.edges
        if community_by_node[edge[0]] == community_by_node[edge[1]]
    )
    component_by_node = {
        node: component
        for node, component, _ in intra_community_graph.weak_components()
    }
    assert sample.modularity(community_by_node) > 0.45
    assert all(
        component_by_node.get(node, node) == community
        for node, community in community_by_node.items()
    )


def test_community_detection_continues_while_modularity_improves(spark):
    links = make_ring("page", 300)

    def compute_modularity(min_gain):
        rows = find_communities(make_links_df(spark, links), min_gain).collect()
        return ReferenceGraph(links).modularity(
            {row.node: row.community for row in rows}
        )

    assert compute_modularity(min_gain=5) < 0.5 < 0.85 < compute_modularity(MIN_GAIN)


def test_community_sweep_shuffles_each_link_once_per_direction(spark, monkeypatch):
    rng = random.Random(3)
    original_sweep = communities._sweep
    shuffle_counts = []
    links = rng.sample(make_clique("page", 200), 3000)

    def sweep_spy(adjacency, *args):
        adjacency.load()
        with traffic(spark) as row_counts:
            members = original_sweep(adjacency, *args)
        shuffle_counts.append(row_counts["shuffled"])
        return members

    monkeypatch.setattr(communities, "partitions_for", lambda *_: 32)
    monkeypatch.setattr(communities, "_sweep", sweep_spy)
    find_communities(make_links_df(spark, links), min_gain=5)
    assert len(links) < max(shuffle_counts) < 2 * len(links) + 6 * 200


def test_partitioning_continues_while_edge_cut_decreases(spark):
    links_df = make_links_df(
        spark, [link for group in range(12) for link in make_clique(f"g{group}-", 7)]
    )
    cut_sizes = [
        sum(
            row.n_cut_edges
            for row in partition_pages(links_df, 2, 1, min_gain).collect()
        )
        for min_gain in (1, 0)
    ]
    assert cut_sizes[0] > 100 and cut_sizes[1] == 0


def test_partitioning_is_balanced_with_small_edge_cut(spark, sample):
    rows = structure.locality_partitioning(spark, data_dir("sf0.001")).collect()
    worker_by_node = {row.node: row.worker for row in rows}
    loads = Counter()
    for node in sample.nodes:
        loads[worker_by_node[node]] += 1 + len(sample.targets[node])
    cut_size = sum(
        worker_by_node[src] != worker_by_node[dst] for src, dst in sample.edges
    )
    assert (
        loads.keys() == {0, 1, 2, 3} and max(loads.values()) <= 1.05 * loads.total() / 4
    )
    assert cut_size == sum(row.n_cut_edges for row in rows)
    assert cut_size < 0.3 * len(sample.edges)


def test_partitioning_outperforms_hash_partitioning_without_sites(spark, as_if_large):
    links = [link for group in range(12) for link in make_clique(f"g{group}-", 7)]
    rows = partition_pages(
        make_links_df(spark, links + NULL_ENDPOINT_LINKS), workers=2, slack=0.2
    ).collect()
    assert sum(row.n_cut_edges for row in rows) < 0.2 * len(links)


def test_approx_reach_is_close_to_exact_counts(spark, sample):
    estimates = dict(structure.approx_reach(spark, data_dir("sf0.001")).collect())
    exact_counts = {
        node: len(sample.distances(node, sample.referrers, limit=3))
        for node in sample.nodes
    }
    assert estimates == pytest.approx(exact_counts, rel=0.2, abs=2)
    assert all(
        estimates[node] == 1 for node in sample.nodes if not sample.referrers[node]
    )


def test_site_referrer_estimates(spark):
    high_cardinality_df = spark.range(120_000).selectExpr(
        "'<http://b.example/' || (id % 40000) AS src", "'<http://a.example>' AS dst"
    )
    intra_site_links = [
        ("<http://a.example/1>", "<http://a.example/2>"),
        ("<http://d.example/1>", "<http://d.example/2>"),
    ]
    edge_case_links = [
        ("", "<http://c.example/1>"),
        ("", "<http://c.example/2>"),
        (HUB, "no site"),
        *NULL_ENDPOINT_LINKS,
    ]
    estimates = {
        row.site: row[1:]
        for row in estimate_site_referrers(
            high_cardinality_df.unionByName(
                make_links_df(spark, intra_site_links + edge_case_links)
            )
        ).collect()
    }
    assert estimates == {
        "a.example": (120_000, pytest.approx(40_000, rel=0.05)),
        "c.example": (2, 1),
    }


def test_heavy_hitters_when_distinct_targets_exceed_sketch_capacity(spark):
    when_clauses = "WHEN id % 500 = 0 THEN 'barely' WHEN id % 1001 = 1 THEN 'light' WHEN id % 4 = 2 THEN ''"
    links_df = spark.range(400_000).selectExpr(
        f"CASE {when_clauses} ELSE string(id) END AS dst"
    )
    exact_counts = dict(
        links_df.filter("dst IN ('barely', '')").groupBy("dst").count().collect()
    )
    rows = find_heavy_hitter_targets(links_df).collect()
    assert {row.dst: row.est_edges for row in rows} == pytest.approx(
        exact_counts, abs=400
    )
    assert {row.total_edges for row in rows} == {400_000}
