"""Balanced graph partitioning: assign pages to workers with even loads and few cut edges.

A page's load is 1 plus its out-degree, the number of rows it adds to a rank iteration. Most links stay inside a
site, so pages are first sorted by site and split into ranges of equal load. Pages then move to the worker that
holds most of their links, highest gain first, subject to that worker's capacity (Ugander and
Backstrom, "Balanced label propagation for partitioning massive graphs", 2013).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import extract_site
from linkrank.operators.adjacency import Adjacency
from linkrank.operators.graph import Graph, join_node_values
from linkrank.plans.ordering import SlicedOrder
from linkrank.plans.scratch import Stored, scratch_scope, store


def _partition_by_site(graph: Graph, workers: int, total_load: int) -> Stored:
    degrees = graph.distinct_edges.df.groupBy(F.col("src").alias("node")).count()
    site = F.xxhash64(F.coalesce(extract_site(F.col("name")), "name")).alias("site")
    pages = graph.nodes.join(degrees, "node", "left").select(
        "node", site, F.expr("1 + coalesce(count, 0) AS load")
    )
    site_order = SlicedOrder([], ["site", "node"])
    cumulative_loads = site_order.with_running_sum(
        site_order.slice(pages), F.col("load"), "upto"
    )
    # Assign each page to the worker whose range contains the midpoint of the page's load.
    worker_expr = f"int((2 * upto - load) * {workers} div {2 * total_load})"
    return store(
        cumulative_loads.selectExpr("node", "load", f"{worker_expr} AS worker")
    )


def _propose_moves(adjacency: Adjacency, assignments: DataFrame) -> Stored:
    """Find each page's most connected worker and the change in cut edges if only that page moved there.

    The statistics are ``n_cut``, the current number of cut edges, and ``prospect``, the summed gain of all moves.
    """
    affinities = (
        adjacency.send_and_keep(assignments)
        .groupBy("node", "worker")
        .agg(
            F.expr("sum(if(own, 0, weight)) AS ties"),
            F.expr("max(if(own, load, NULL)) AS load"),
        )
    )
    proposals = affinities.groupBy("node").agg(
        F.expr("max(struct(ties, worker)).worker AS wanted"),
        F.expr("max(if(load IS NULL, 0, ties)) - max(ties) AS cut_change"),
        F.expr("sum(if(load IS NULL, ties, 0)) AS cut_ends"),
        F.max("load").alias("load"),
    )
    estimated_gain = F.expr("-coalesce(sum(cut_change), 0)")
    return adjacency.store(
        proposals, n_cut=F.expr("sum(cut_ends) div 2"), prospect=estimated_gain
    )


def _apply_moves(
    proposals: DataFrame, assignments: DataFrame, capacity: float, iteration: int
) -> DataFrame:
    """Apply the proposed moves that fit within each worker's capacity.

    Only half of the pages are eligible, so neighbours rarely swap workers. Each pair of iterations covers all pages.
    """
    candidates = proposals.filter(
        f"cut_change < 0 AND pmod(xxhash64(node, {iteration // 2}), 2) = {iteration % 2}"
    )
    gain_order = SlicedOrder(["wanted"], ["per_load", "node"])
    sliced = gain_order.slice(
        candidates.withColumn("per_load", F.expr("cut_change / load"))
    )
    # One row per worker, so it is small enough to broadcast.
    free_capacity = store(
        assignments.groupBy(F.col("worker").alias("wanted")).agg(
            (capacity - F.sum("load")).alias("room")
        )
    ).df
    moves = gain_order.with_running_sum(sliced, F.col("load"), "upto").join(
        F.broadcast(free_capacity), "wanted"
    )
    with_moves = assignments.join(
        moves.filter("upto <= room").select("node", "wanted"), "node", "left"
    )
    return with_moves.selectExpr("node", "load", "coalesce(wanted, worker) AS worker")


def _refine_partitions(
    adjacency: Adjacency, assignments: Stored, capacity: float, min_cut_reduction: float
) -> Stored:
    """Move pages until the estimated gain, or that of the last two iterations, is at most ``min_cut_reduction``."""
    cut_history = []
    while True:
        with scratch_scope() as keep:
            proposals, iteration = _propose_moves(adjacency, assignments.df), len(
                cut_history
            )
            cut_history.append(proposals.stats["n_cut"])
            stalled = (
                iteration > 0
                and iteration % 2 == 0
                and cut_history[-3] - cut_history[-1] <= min_cut_reduction
            )
            if stalled or proposals.stats["prospect"] <= min_cut_reduction:
                return assignments
            previous, assignments = assignments, keep(
                _apply_moves(proposals.df, assignments.df, capacity, iteration)
            )
        previous.discard()


def partition_pages(
    links: DataFrame, workers: int = 4, slack: float = 0.05, min_gain: float = 0.002
) -> DataFrame:
    """Return each page's zero-based ``worker``, its ``out_degree`` and the ``n_cut_edges`` among its out-links.

    No move takes a worker above ``1 + slack`` times the mean load. The initial partitioning can exceed the mean by
    the load of a single page. Refinement continues while it reduces the cut by more than ``min_gain`` of all edges.
    """
    if workers < 1:
        raise ValueError(f"at least one worker is needed, got {workers}")
    graph = Graph(links.select("src", "dst"))
    edges = graph.distinct_edges
    total_load = max(edges.rows + graph.n_nodes, 1)
    assignments = _partition_by_site(graph, workers, total_load)
    undirected_edges = (
        edges.df.filter("src != dst")
        .groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(F.count("*").alias("weight"))
    )
    with graph.neighbours(undirected_edges) as adjacency:
        assignments = _refine_partitions(
            adjacency,
            assignments,
            (1 + slack) * total_load / workers,
            max(min_gain, 0) * edges.rows,
        )
    cut_counts = (
        join_node_values(
            edges.df, assignments.df.select("node", "worker"), graph.hot_ends
        )
        .groupBy(F.col("src").alias("node"))
        .agg(F.expr("count_if(src_worker != dst_worker) AS n_cut_edges"))
    )
    return graph.named(assignments.df.join(cut_counts, "node", "left")).selectExpr(
        "node",
        "worker",
        "load - 1 AS out_degree",
        "coalesce(n_cut_edges, 0) AS n_cut_edges",
    )
