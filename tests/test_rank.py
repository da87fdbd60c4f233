import re

import pytest
from pyspark.sql import functions as F

from linkrank.operators import adjacency as adjacency_module
from linkrank.operators import graph as graph_module
from linkrank.operators.adjacency import STEPS_PER_WRITE_WITH_HUBS, Adjacency
from linkrank.operators.graph import Graph
from linkrank.operators.rank import (
    initial_ranks,
    rank_links,
    rank_nodes,
    rank_step,
    rank_weighted_links,
    rank_excluding_sources,
)
from linkrank.operators.rank_reports import estimate_site_quantiles
from linkrank.operators.scores import (
    TOPICS_PER_ROW,
    compute_hits_scores,
    settled_ranks,
    compute_topic_ranks,
)
from linkrank.plans import skew
from linkrank.session import session_settings
from tests import brute_force
from tests.odd_tables import HUB, make_chain, make_ring, make_web_graph
from tests.support import (
    assert_rows_equal,
    get_upstream_operators,
    make_df,
    make_links_df,
    count_shuffles,
    traffic,
)

# Covers a duplicate link, a page with no in-links (d), a dangling node (e) and an isolated self-loop (f).
SMALL_GRAPH = [tuple(link) for link in "ab ab ac bc ca ce da ff".split()]


@pytest.mark.parametrize(
    ("count_repeats", "iterations", "expected"),
    [
        (True, 0, dict(a=1, b=1, c=1, d=1, f=1)),
        (True, 1, dict(a=1.425, b=0.716667, c=1.283333, e=0.575, f=1)),
        (True, 10, dict(a=0.412985, b=0.388477, c=0.601583, e=0.412985, f=1)),
        (False, 2, dict(a=0.755625, b=0.755625, c=1.244375, e=0.755625, f=1)),
        (False, 10, dict(a=0.416071, b=0.33044, c=0.614457, e=0.416071, f=1)),
    ],
)
def test_ranks_match_values_precomputed_with_exact_arithmetic(
    spark, count_repeats, iterations, expected
):
    ranks_df = rank_links(
        make_links_df(spark, SMALL_GRAPH), iterations, count_repeats=count_repeats
    )
    assert dict(ranks_df.collect()) == pytest.approx(expected, abs=1e-6)


def test_acyclic_graph_eventually_yields_empty_ranks(spark):
    links_df = make_links_df(spark, make_chain("p", 6))
    assert [row.src for row in rank_links(links_df, 6).collect()] == ["p6"]
    assert rank_links(links_df, 7).isEmpty()


def test_rejects_negative_iterations(spark):
    with pytest.raises(ValueError, match="negative"):
        rank_links(make_links_df(spark, SMALL_GRAPH), -1)


def test_hash_collisions_do_not_merge_nodes(spark, monkeypatch):
    monkeypatch.setattr(graph_module, "ID_BITS", 8)
    links = make_web_graph(5)
    assert_rows_equal(
        rank_links(make_links_df(spark, links), 3),
        brute_force.ranks(set(links), 3).items(),
    )


@pytest.mark.parametrize("scale", [1e-320, 5e307])
def test_weighted_ranks_are_invariant_to_extreme_weight_scaling(spark, scale):
    weights = [1, 3, 2, 1, 2, 2, 1, 3]
    links_df = make_df(
        spark,
        "src string, dst string, weight double",
        [(*e, w * scale) for e, w in zip(SMALL_GRAPH, weights)],
    )
    repeated_links = [
        link for link, weight in zip(SMALL_GRAPH, weights) for _ in range(weight)
    ]
    assert_rows_equal(
        rank_weighted_links(links_df, 3), brute_force.ranks(repeated_links, 3).items()
    )


def test_each_iteration_adds_one_shuffle_and_cache_is_released(spark):
    graph = Graph(make_links_df(spark, SMALL_GRAPH))
    with graph.out_links() as adjacency, adjacency.planning():
        step = rank_step(adjacency)
        one_step_df = step(initial_ranks(adjacency))
        assert (
            count_shuffles(step(step(one_step_df))) == count_shuffles(one_step_df) + 2
        )
        rank_nodes(adjacency, 1)
        assert spark.sparkContext._jsc.getPersistentRDDs()
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_ranking_uses_one_partition_per_core_and_does_not_split_small_adjacency_lists(
    spark, monkeypatch
):
    cores = max(spark.sparkContext.defaultParallelism, 2)
    original_iterate = Adjacency.iterate
    layouts = []
    links = make_ring("page", 40 * cores) + [("page0", f"page{i}") for i in range(2, 9)]

    def spy_iterate(adjacency, *args):
        with adjacency.planning():
            layouts.append(
                (adjacency.sources().rdd.getNumPartitions(), bool(adjacency.hubs))
            )
        return original_iterate(adjacency, *args)

    monkeypatch.setattr(Adjacency, "iterate", spy_iterate)
    monkeypatch.setattr(adjacency_module, "MIN_LINKS_PER_PARTITION", 1)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_PART", 1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(5 * cores)}):
        assert_rows_equal(
            rank_links(make_links_df(spark, links), 2),
            brute_force.ranks(links, 2).items(),
        )
    assert layouts == [(cores, False)]


def test_hub_links_are_distributed_across_partitions(spark, as_if_large):
    graph = Graph(
        make_links_df(spark, [(HUB, f"page{i}") for i in range(400)] + SMALL_GRAPH)
    )
    with graph.out_links(partitions=4) as adjacency, adjacency.planning():
        messages_df = adjacency.send(initial_ranks(adjacency)).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = [
            row["count"] for row in messages_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 407 and max(partition_sizes) < 160


def test_hub_broadcasts_do_not_depend_on_edges_and_only_hubs_are_reshuffled(
    spark, as_if_large
):
    links = (
        [(HUB, f"page{i}") for i in range(40)]
        + [("a", HUB), ("page1", "a")]
        + SMALL_GRAPH
    )
    graph = Graph(make_links_df(spark, links))
    with graph.out_links(partitions=4) as adjacency, adjacency.planning():
        step = rank_step(adjacency)
        two_steps_df = step(step(initial_ranks(adjacency)))
        broadcast_inputs = get_upstream_operators(
            two_steps_df, "BroadcastExchange", into_caches=True
        )
        assert broadcast_inputs and not any(
            re.search("Exchange|InMemoryTableScan|dst", inputs)
            for inputs in broadcast_inputs
        )
        contribution_shuffle_input, hub_shuffle_input = get_upstream_operators(
            two_steps_df, "Exchange"
        )
        assert "partial_sum" in contribution_shuffle_input and re.search(
            r"explode\(sequence\(0, \(n_parts", hub_shuffle_input
        )
        assert_rows_equal(
            graph.named(adjacency.store(two_steps_df).df),
            brute_force.ranks(set(links), 2).items(),
        )
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_ranks_converge_within_tolerance(spark):
    links = (
        make_web_graph(6)
        + [(f"fan{i}", "sink0") for i in range(200)]
        + make_ring("sink", 7)
    )
    rows = settled_ranks(make_links_df(spark, links)).collect()
    expected = brute_force.ReferenceGraph(links).settled_ranks()
    assert {row.node: row.rank for row in rows} == pytest.approx(expected, rel=1e-3)
    assert len({row.n_rounds for row in rows}) == 1
    assert (
        settled_ranks(make_links_df(spark, make_chain("p", 3))).first().n_rounds
        < rows[0].n_rounds
    )


def test_convergence_with_hubs_keeps_lineage_bounded(spark, as_if_large, monkeypatch):
    original_send = Adjacency.send

    def checked_send(adjacency, state):
        assert (
            adjacency.hubs and len(adjacency._held_states) < STEPS_PER_WRITE_WITH_HUBS
        )
        return original_send(adjacency, state)

    monkeypatch.setattr(Adjacency, "send", checked_send)
    links = [(HUB, f"page{i}") for i in range(12)] + [("page0", HUB)]
    ranks = dict(
        settled_ranks(make_links_df(spark, links)).select("node", "rank").collect()
    )
    assert ranks == pytest.approx(
        brute_force.ReferenceGraph(links).settled_ranks(), rel=1e-3
    )


def test_topic_ranks_pack_multiple_topics_per_shuffled_row(spark):
    pages = [f"page{i}" for i in range(200)]
    topics = [f"topic{n}" for n in range(TOPICS_PER_ROW + 3)]
    links_df = make_links_df(
        spark, [(topic, HUB) for topic in topics] + [(HUB, page) for page in pages]
    )
    shared_ranks = [(HUB, 0.85 * 0.15)] + [
        (page, 0.85**2 * 0.15 / len(pages)) for page in pages
    ]
    expected = [
        (topic, *node_rank)
        for topic in topics
        for node_rank in [(topic, 0.15), *shared_ranks]
    ]
    with traffic(spark) as shuffle_metrics:
        assert_rows_equal(
            compute_topic_ranks(
                links_df,
                make_df(spark, "topic string, url string", zip(topics, topics)),
                4,
            ),
            expected,
        )
    assert shuffle_metrics["shuffled"] < len(expected)


def test_excluding_sources_does_not_shuffle_individual_links(spark):
    links = [
        (f"page{src}", f"page{dst}") for src in range(60) for dst in range(src // 2, 60)
    ] + [("page7", "prize")]
    baseline_ranks = brute_force.ranks(links, 2)
    filtered_ranks = brute_force.ranks(
        [link for link in links if link[0] != "page7"], 2
    )
    expected = [
        (page, rank, filtered_ranks.get(page), 1 - filtered_ranks.get(page, 0) / rank)
        for page, rank in baseline_ranks.items()
    ]
    excluded_df = make_df(spark, "url string", zip(["page7", "page7", "unknown", None]))
    with traffic(spark) as shuffle_metrics:
        assert_rows_equal(
            rank_excluding_sources(make_links_df(spark, links), excluded_df, 2),
            expected,
        )
    assert shuffle_metrics["shuffled"] < len(links)


def test_hits_scores_stay_normalized_over_many_iterations(spark):
    links_df = make_links_df(spark, [("list", "a"), ("list", "b"), ("other", "c")])
    low_score = 1 / (2**17 + 1)
    expected = [
        ("list", 1 - low_score, 0.0),
        ("other", low_score, 0.0),
        ("c", 0.0, low_score),
    ]
    assert_rows_equal(
        compute_hits_scores(links_df, 17),
        expected + [(page, 0.0, (1 - low_score) / 2) for page in "ab"],
    )


def test_site_quantile_error_is_within_half_percent(spark):
    large_df = spark.range(1, 50_001).selectExpr(
        "concat('<http://big.example/', id, '>') AS src", "double(id) AS rank"
    )
    small_df = make_df(
        spark,
        "src string, rank double",
        [("<http://one.example>", 2.5), ("no site", 1.0)],
    )
    rows_by_site = {
        row.site: row
        for row in estimate_site_quantiles(
            large_df.repartition(8, "src").unionByName(small_df)
        ).collect()
    }
    assert rows_by_site.keys() == {"big.example", "one.example"}
    assert rows_by_site["one.example"][1:] == (1, 2.5, 2.5, 2.5)
    assert rows_by_site["big.example"][1:] == pytest.approx(
        (50_000, 25_000, 45_000, 49_500), abs=250
    )
