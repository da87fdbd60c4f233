"""Local graph density metrics: k-core decomposition and triangle counting."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.adjacency import (
    MIN_LINKS_PER_PARTITION,
    STEPS_PER_WRITE,
    Adjacency,
    Step,
    partitions_for_sums,
)
from linkrank.operators.components import connected_component_labels
from linkrank.operators.graph import Graph, join_node_values, both_ways
from linkrank.plans.scratch import Stored, scratch_scope, store
from linkrank.plans.skew import HotKeys, salted_join

# Number of values of k evaluated together in one peeling pass.
LEVELS_PER_PASS = 16

# A pass that has not converged after this many writes is probably removing a long chain one node at a time.
WRITES_PER_CASCADE = 8

# Rebuild the adjacency lists once at most this fraction of their nodes is still pending.
SHRINK_THRESHOLD = 0.6


def _neighbour_counts(graph: Graph) -> DataFrame:
    symmetric_edges = both_ways(graph.neighbour_pairs.df)
    return store(
        symmetric_edges.groupBy(F.col("src").alias("node")).agg(
            F.count("*").alias("n_neighbours")
        )
    ).df


def _with_level(state: DataFrame, pending_levels: range) -> DataFrame:
    """Add each node's highest remaining ``level`` and an ``active`` flag, set until its neighbours are notified."""
    level = " + ".join(
        [
            str(pending_levels.start - 1),
            *(f"int(slack_{n} >= 0)" for n in pending_levels),
        ]
    )
    return state.selectExpr("*", f"{level} AS level", f"{level} < announced AS active")


def _peel_step(adjacency: Adjacency, pending_levels: range) -> Step:
    """Build a step in which active nodes decrement their neighbours' slack at each level they were removed from."""
    slack_aggs = [
        F.expr(
            f"sum(if(own, slack_{n}, -int(level < {n} AND {n} <= announced))) AS slack_{n}"
        )
        for n in range(pending_levels.start - 1, pending_levels.stop)
    ]
    announced_agg = F.expr("max(if(own, level, NULL)) AS announced")

    def step(state: DataFrame) -> DataFrame:
        aggregated = (
            adjacency.send_and_keep(state, only="active")
            .groupBy("node")
            .agg(announced_agg, *slack_aggs)
        )
        # Filter out finished nodes, which still receive messages but have no state row.
        return _with_level(aggregated.filter("announced IS NOT NULL"), pending_levels)

    return step


def _slack_at_level(levels: range) -> Column:
    return F.get(
        F.array(*(f"slack_{n}" for n in levels)), F.col("level") - levels.start
    )


def _cascade_removals(
    state: DataFrame, pending_levels: range, edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Remove whole chains of nodes from their level at once, instead of one node per step.

    A node with zero slack is removed as soon as any neighbour is, so a connected component of such nodes
    is removed entirely if it is adjacent to an active node.
    """
    candidates = state.filter(
        F.col("active") | (_slack_at_level(pending_levels) == 0)
    ).select("node", "announced")
    chain_edges = (
        join_node_values(edges, candidates, hot_keys)
        .filter("src_announced = dst_announced")
        .select("src", "dst")
    )
    chains = store(connected_component_labels(store(chain_edges)))
    active_chains = (
        chains.df.join(state.filter("active"), "node")
        .selectExpr("label", "true AS falls")
        .distinct()
    )
    removed_nodes = salted_join(
        chains.df, active_chains, ["label"], hot=HotKeys.of(chains, ["label"])
    )
    slack_updates = {
        f"slack_{n}": F.expr(f"if(falls AND announced = {n}, -1, slack_{n})")
        for n in pending_levels
    }
    updated = (
        state.join(removed_nodes, "node", "left")
        .withColumns(slack_updates)
        .drop("level", "active", "label", "falls")
    )
    return _with_level(updated, pending_levels)


def _build_adjacency(
    edges: Stored, hot_keys: HotKeys, pending_levels: range
) -> Adjacency:
    partitions = partitions_for_sums(
        edges.df.sparkSession, 2 * edges.rows, len(pending_levels) + 2
    )
    return Adjacency(both_ways(edges.df), hot_keys, partitions)


def _peel(
    edges: Stored, hot_keys: HotKeys, bounds: DataFrame, n_nodes: int
) -> DataFrame:
    """Run one k-core peeling pass for ``k = low + level * stride`` at all levels simultaneously.

    A node's slack at a level is its number of remaining neighbours minus that k. When the slack becomes
    negative, the node is removed from the level and notifies its neighbours once. Returns each node's highest
    remaining ``level`` (possibly 0) and its ``slack`` at that level.

    Most levels converge early, but the one that removes most of the graph takes many steps. Iteration
    therefore continues only for the pending levels, on the subgraph induced by their nodes.
    """
    pending_levels, results = range(1, LEVELS_PER_PASS + 1), []
    cascade_interval = next_cascade_at = WRITES_PER_CASCADE
    slack_exprs = (
        f"support - low - {n} * stride AS slack_{n}" for n in range(LEVELS_PER_PASS + 1)
    )
    state = _with_level(
        bounds.selectExpr("node", f"{LEVELS_PER_PASS} AS announced", *slack_exprs),
        pending_levels,
    )
    with ExitStack() as exit_stack:
        adjacency = exit_stack.enter_context(
            _build_adjacency(edges, hot_keys, pending_levels)
        )
        while True:
            checkpoint = adjacency.iterate(
                state,
                _peel_step(adjacency, pending_levels),
                STEPS_PER_WRITE,
                fallen_to=F.expr("coalesce(min(if(active, level, NULL)), 0)"),
                fallen_from=F.expr("coalesce(max(if(active, announced, NULL)), 0)"),
                n_active=F.count_if("active"),
                **{
                    f"n_resting_{n}": F.expr(f"count_if(level = {n} AND NOT active)")
                    for n in pending_levels
                },
            )
            slack = _slack_at_level(
                range(pending_levels.start - 1, pending_levels.stop)
            )
            pending_levels = range(
                checkpoint.stats["fallen_to"] + 1, checkpoint.stats["fallen_from"] + 1
            )
            is_pending = F.col("active") | F.col("level").between(
                pending_levels.start, pending_levels.stop - 1
            )
            results.append(
                checkpoint.df.filter(~is_pending).select(
                    "node", "level", slack.alias("slack")
                )
            )
            if not pending_levels:
                return reduce(DataFrame.unionByName, results)
            state, n_active = (
                checkpoint.df.filter(is_pending),
                checkpoint.stats["n_active"],
            )
            n_pending = n_active + sum(
                checkpoint.stats[f"n_resting_{n}"] for n in pending_levels
            )
            if n_pending <= SHRINK_THRESHOLD * n_nodes and (
                hot_keys or edges.rows > MIN_LINKS_PER_PARTITION
            ):
                exit_stack.close()
                edges, n_nodes = (
                    store(join_node_values(edges.df, state.select("node"), hot_keys)),
                    n_pending,
                )
                hot_keys = hot_keys and HotKeys.measure(
                    both_ways(edges.df), ["src"], 2 * edges.rows
                )
                adjacency = exit_stack.enter_context(
                    _build_adjacency(edges, hot_keys, pending_levels)
                )
            if len(results) == next_cascade_at:
                cascaded = store(
                    _cascade_removals(state, pending_levels, edges.df, hot_keys),
                    n_active=F.count_if("active"),
                )
                # Back off if regular steps would have removed as many nodes within one interval.
                should_back_off = (
                    cascaded.stats["n_active"]
                    < n_active * cascade_interval * STEPS_PER_WRITE
                )
                cascade_interval = (
                    2 * cascade_interval if should_back_off else WRITES_PER_CASCADE
                )
                state, next_cascade_at = cascaded.df, next_cascade_at + cascade_interval


def core_decomposition(links: DataFrame) -> DataFrame:
    """Compute each page's ``n_neighbours`` and exact ``core_number``.

    The first peeling pass resolves all core numbers below ``LEVELS_PER_PASS``. The remaining nodes are peeled
    with increasing strides until they are removed, then with decreasing strides, so a dense link farm costs a
    few extra passes over a small graph rather than one per value of k. ``support`` counts a node's neighbours
    in the ``low``-core. Neighbours known to be in a higher core are never removed, so only edges between
    nodes with equal bounds are kept.
    """
    graph = Graph(links.select("src", "dst"))
    edges = graph.neighbour_pairs
    hot_keys = graph.hot_ends
    previous_tables = []
    n_unresolved = graph.n_nodes
    bounds = _neighbour_counts(graph).selectExpr(
        "*", "n_neighbours AS support", "0L AS low", "1L AS stride"
    )
    while n_unresolved:
        with scratch_scope() as store_result:
            peeled = _peel(edges, hot_keys, bounds.filter("stride > 0"), n_unresolved)
            refined_bounds = bounds.join(peeled, "node", "left").selectExpr(
                "node",
                "n_neighbours",
                "coalesce(slack + low + level * stride, support) AS support",
                "low + coalesce(level * stride, 0) AS low",
                f"if(level = {LEVELS_PER_PASS}, stride * {LEVELS_PER_PASS}, stride div {LEVELS_PER_PASS}) AS stride",
            )
            checkpoint = store_result(
                refined_bounds, n_open=F.expr("count_if(stride > 0)")
            )
        bounds = checkpoint.df
        current_tables = [checkpoint]
        if checkpoint.stats["n_open"]:
            unresolved = bounds.filter("stride > 0").select("node", "low")
            edges = store(
                join_node_values(edges.df, unresolved, hot_keys)
                .filter("src_low = dst_low")
                .select("src", "dst")
            )
            current_tables.append(edges)
        for table in previous_tables:
            table.discard()
        previous_tables = current_tables
        n_unresolved = checkpoint.stats["n_open"]
    core_numbers = bounds.selectExpr("node", "n_neighbours", "low AS core_number")
    return graph.named(core_numbers, all_nodes=True).fillna(
        0, ["n_neighbours", "core_number"]
    )


def count_triangles(links: DataFrame) -> DataFrame:
    """Compute each page's ``n_neighbours``, ``n_triangles`` and ``clustering`` coefficient.

    Each edge is oriented towards its higher-degree endpoint. This limits every node to sqrt(2m) successors,
    regardless of its degree, and each triangle is found once, as a common successor of an edge's endpoints.
    """
    graph = Graph(links.select("src", "dst"))
    degrees = _neighbour_counts(graph)
    in_degree_order = "src_n_neighbours <= dst_n_neighbours"
    successors = store(
        join_node_values(graph.neighbour_pairs.df, degrees, graph.hot_ends)
        .groupBy(F.expr(f"if({in_degree_order}, src, dst) AS node"))
        .agg(F.expr(f"collect_list(if({in_degree_order}, dst, src)) AS successors"))
    ).df
    edges = successors.filter("size(successors) > 1").selectExpr(
        "node AS src", "explode(successors) AS dst", "successors AS of_src"
    )
    joined = salted_join(
        edges, successors.toDF("dst", "of_dst"), ["dst"], hot=graph.hot_ends
    )
    triangle_nodes = joined.selectExpr(
        "src", "dst", "explode(array_intersect(of_src, of_dst)) AS third"
    ).selectExpr("stack(3, src, dst, third) AS node")
    counts = degrees.join(
        triangle_nodes.groupBy("node").agg(F.count("*").alias("n_triangles")),
        "node",
        "left",
    )
    clustering = F.expr(
        "if(n_neighbours < 2, 0D, 2D * n_triangles / n_neighbours / (n_neighbours - 1))"
    )
    pages = graph.named(counts, all_nodes=True).fillna(
        0, ["n_neighbours", "n_triangles"]
    )
    return pages.withColumn("clustering", clustering)
