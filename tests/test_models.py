import random

import numpy as np
import pytest

from linkrank.models.embeddings import embed_pages
from linkrank.models.run_time import fit_run_times
from linkrank.sources.tables import read_table
from tests.brute_force import ReferenceGraph, compute_auc
from tests.odd_tables import make_site_graph, make_web_graph
from tests.support import data_dir, make_df, make_links_df, traffic


def test_embeddings_predict_held_out_links(spark):
    graph = ReferenceGraph(
        read_table(spark, data_dir("sf0.01"), "link_edges").collect()
    )
    rng = random.Random(1)
    pairs = sorted({tuple(sorted(edge)) for edge in graph.edges if edge[0] != edge[1]})
    rng.shuffle(pairs)
    held_out_links = pairs[:1000]
    train_links = pairs[1000:] + [("alone", "alone"), ("", None)]
    vectors = {
        node: np.array(vector)
        for node, vector in embed_pages(make_links_df(spark, train_links)).collect()
    }
    nodes = ReferenceGraph(train_links).nodes
    assert sorted(vectors) == nodes
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)
    positive_scores = [
        vectors[a] @ vectors[b]
        for a, b in held_out_links
        if a in vectors and b in vectors
    ]
    negative_scores = [
        vectors[rng.choice(nodes)] @ vectors[rng.choice(nodes)] for _ in range(1000)
    ]
    assert compute_auc(positive_scores, negative_scores) > 0.8


def reference_embeddings(
    spark, links: list[tuple], dimensions: int, iterations: int
) -> np.ndarray:
    graph = ReferenceGraph(links)
    initial_rows = embed_pages(
        make_links_df(spark, links), dimensions, iterations=0
    ).collect()
    vectors = {
        node: np.sign(vector) / np.sqrt(dimensions) for node, vector in initial_rows
    }
    for _ in range(iterations):
        messages = {
            node: vector / np.sqrt(1 + len(graph.neighbours[node]))
            for node, vector in vectors.items()
        }
        sums = {
            node: sum(
                (messages[neighbour] for neighbour in graph.neighbours[node]),
                vectors[node],
            )
            for node in graph.nodes
        }
        vectors = {node: total / np.linalg.norm(total) for node, total in sums.items()}
    return np.array([vectors[node] for node in graph.nodes])


def test_embeddings_do_not_shuffle_vectors_for_intra_block_links(spark, small_blocks):
    links = make_site_graph()
    with traffic(spark, with_bytes=True) as shuffle_metrics:
        actual = np.array(
            [
                vector
                for _, vector in sorted(
                    embed_pages(make_links_df(spark, links)).collect()
                )
            ]
        )
    assert np.abs(actual - reference_embeddings(spark, links, 32, 6)).max() < 6e-8
    assert shuffle_metrics["bytes"] < 350 * len(links)


def test_embeddings_match_reference_with_hubs_duplicates_and_self_loops_over_many_iterations(
    spark, as_if_large
):
    links = make_web_graph(3) + [(None, "ghost")]
    actual = np.array(
        [
            vector
            for _, vector in sorted(
                embed_pages(make_links_df(spark, links), 9, 12).collect()
            )
        ]
    )
    assert np.abs(actual - reference_embeddings(spark, links, 9, 12)).max() < 6e-8


def test_run_time_fit_is_numerically_stable_for_large_similar_worker_counts(spark):
    rows = [
        ("j", "p", workers, 30 + 9000 / workers - 0.02 * workers)
        for workers in (997, 998, 998, 1000)
    ]
    rows += [("j", "too few", workers, 5.0) for workers in (1, 2, 2)]
    runs_df = make_df(
        spark,
        "job string, partitioning string, workers int, elapsed_seconds double",
        rows,
    )
    (fit,) = fit_run_times(runs_df).collect()
    assert fit[2:] == pytest.approx((4, 30, 9000, -0.02), rel=1e-7)
