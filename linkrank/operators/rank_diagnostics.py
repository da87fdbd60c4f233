"""Diagnostics for a PageRank run: rank contributions and per-iteration statistics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import extract_site
from linkrank.operators.graph import Graph
from linkrank.operators.rank import (
    ITERATIONS,
    STANDARD_DAMPING,
    initial_ranks,
    rank_nodes,
    rank_step,
)
from linkrank.plans.scratch import store
from linkrank.plans.skew import HotKeys, salted_join


def compute_final_contributions(
    links: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute each link's rank contribution in the last iteration and its share of the target's incoming total."""
    graph = Graph(links.select("src", "dst"))
    with graph.out_links(partitions=graph.partitions_for_sums()) as adjacency:
        ranks = rank_nodes(adjacency, iterations - 1).join(
            graph.nodes.selectExpr("node", "name AS src"), "node"
        )
        messages = adjacency.send(ranks).select(
            "node", "src", adjacency.share_of("rank").alias("contribution")
        )
        contributions = adjacency.store(messages).df
    target_totals = (
        contributions.groupBy("node")
        .agg(F.sum("contribution").alias("received"))
        .join(graph.nodes.selectExpr("node", "name AS dst"), "node")
    )
    return salted_join(
        contributions, target_totals, ["node"], hot=graph.hot_targets
    ).selectExpr("src", "dst", "contribution", "contribution / received AS dst_share")


def compute_site_flows(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Aggregate the last iteration's rank contributions by ``src_site`` and ``dst_site``.

    ``n_edges`` counts the links contributing to ``flow``, and ``dst_share`` is its share of the target site's total
    inflow from all sites, including itself. Links whose source or target has no site are excluded.
    """
    flows = store(
        compute_final_contributions(links, iterations)
        .groupBy(
            *(
                extract_site(F.col(endpoint)).alias(f"{endpoint}_site")
                for endpoint in ("src", "dst")
            )
        )
        .agg(F.count("*").alias("n_edges"), F.sum("contribution").alias("flow"))
        .dropna()
    )
    inflows = flows.df.groupBy("dst_site").agg(F.sum("flow").alias("received"))
    return salted_join(
        flows.df, inflows, ["dst_site"], hot=HotKeys.of(flows, ["dst_site"])
    ).selectExpr(
        "src_site", "dst_site", "n_edges", "flow", "flow / received AS dst_share"
    )


def _build_rank_history(graph: Graph, iterations: int) -> DataFrame:
    """Return ``iteration``, ``node`` and ``rank`` for the initial state (iteration 0) and every iteration."""
    with graph.out_links(partitions=graph.partitions_for_sums()) as adjacency:
        step = rank_step(adjacency)
        history = [adjacency.store(initial_ranks(adjacency)).df]
        for _ in range(iterations):
            history.append(adjacency.store(step(history[-1])).df)
    snapshots = (
        ranks.withColumn("iteration", F.lit(iteration))
        for iteration, ranks in enumerate(history)
    )
    return reduce(DataFrame.unionByName, snapshots)


def trace_iterations(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Report each iteration's ranked page count, total rank, rank held by dangling nodes and total absolute change."""
    graph = Graph(links.select("src", "dst"))
    iteration_range = range(iterations + 1)
    ranks_by_node = (
        _build_rank_history(graph, iterations)
        .groupBy("node")
        .agg(
            *(
                F.expr(f"max(if(iteration = {n}, rank, NULL)) AS rank_{n}")
                for n in iteration_range
            )
        )
        .join(graph.nodes.selectExpr("node", "out_rows = 0 AS dangling"), "node")
    )
    stack_args = ", ".join(
        f"{n}, rank_{n}, rank_{max(n - 1, 0)}" for n in iteration_range
    )
    ranks = ranks_by_node.selectExpr(
        "dangling",
        f"stack({len(iteration_range)}, {stack_args}) AS (round_no, rank, previous)",
    )
    all_iterations = graph.spark.range(
        len(iteration_range), numPartitions=1
    ).selectExpr("int(id) AS round_no")
    return (
        ranks.unionByName(all_iterations, allowMissingColumns=True)
        .groupBy("round_no")
        .agg(
            F.expr("count(rank) AS n_nodes"),
            F.expr("sum(coalesce(rank, 0D)) AS rank_sum"),
            F.expr("sum(if(dangling, coalesce(rank, 0D), 0D)) AS dangling_sum"),
            F.expr(
                "sum(if(round_no > 0, abs(coalesce(rank, 0D) - coalesce(previous, 0D)), NULL)) AS total_change"
            ),
        )
    )


def find_dropped_pages(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Find pages that drop out of the ranking, with their last rank and the iteration that produced it."""
    graph = Graph(links.select("src", "dst"))
    with graph.out_links(partitions=graph.partitions_for_sums()) as adjacency:
        rank = STANDARD_DAMPING.apply(
            F.sum(F.when(~F.col("own"), adjacency.share_of("last_rank")))
        )
        # Retain pages with no incoming contributions; ``idle`` counts the iterations since they were last ranked.
        aggregates = [
            F.coalesce(rank, F.expr("max(if(own, last_rank, NULL))")).alias(
                "last_rank"
            ),
            F.when(rank.isNull(), F.max("idle") + 1).otherwise(0).alias("idle"),
        ]
        final_state = adjacency.iterate(
            initial_ranks(adjacency, "last_rank").withColumn("idle", F.lit(0)),
            lambda state: adjacency.send_and_keep(state, only="idle = 0")
            .groupBy("node")
            .agg(*aggregates),
            iterations,
        )
    return graph.named(
        final_state.df.filter("idle > 0").selectExpr(
            "node", f"{iterations} - idle AS last_round", "last_rank"
        )
    )
