"""Graph connectivity: weakly and strongly connected components and bow-tie decomposition."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.adjacency import Adjacency
from linkrank.operators.graph import (
    Graph,
    join_node_values,
    both_ways,
    to_undirected_edges,
)
from linkrank.operators.paths import (
    breadth_first_search,
    compute_min_labels,
    propagate_min_label,
)
from linkrank.plans.scratch import Stored, scratch_scope, store
from linkrank.plans.skew import HotKeys, salted_join

STEPS_PER_CONTRACTION = 5

# Sentinel smaller than every node id, so min-label propagation always selects it.
_REACHED = -1


def describe_groups(
    graph: Graph, labels: DataFrame, group_col: str, attributes: DataFrame | None = None
) -> DataFrame:
    """Annotate pages with the groups defined by ``labels`` (``node``, ``label``); unlabelled nodes are singletons.

    Returns every page as ``node``, with the minimum name in its group as ``group_col``, the group size as
    ``<group_col>_size``, and the other columns of ``attributes``, which must have at most one row per ``label``.
    """
    size_col = f"{group_col}_size"
    members = store(
        graph.nodes.join(labels, "node", "left").selectExpr(
            "name", "coalesce(label, node) AS label"
        )
    )
    groups = store(
        members.df.groupBy("label").agg(
            F.min("name").alias(group_col), F.count("*").alias(size_col)
        ),
        largest=F.max(size_col),
    )
    hot_groups = HotKeys.from_counts(
        groups.df,
        ["label"],
        F.col(size_col),
        members.rows,
        groups.stats["largest"] or 0,
    )
    enriched_groups = (
        groups.df if attributes is None else groups.df.join(attributes, "label", "left")
    )
    pages = members.df.withColumnRenamed("name", "node")
    return salted_join(pages, enriched_groups, ["label"], hot=hot_groups).drop("label")


def connected_component_labels(edges: Stored) -> DataFrame:
    """Return each ``node`` of the undirected ``edges`` with the minimum id in its component as ``label``.

    Propagates labels for a few steps, contracts nodes with the same label, and recurses on the much smaller
    graph. Each contraction shortens chains by a factor, so the step count is logarithmic in their length.
    """
    with Adjacency.measured(both_ways(edges.df), 2 * edges.rows) as adjacency:
        seeds = adjacency.sources().withColumn("label", F.col("node"))
        propagated = propagate_min_label(
            adjacency, seeds, patience=STEPS_PER_CONTRACTION
        )
    labels = propagated.df.select("node", "label")
    if not propagated.stats["n_active"]:
        return labels
    label_edges = join_node_values(edges.df, labels, adjacency.hubs).selectExpr(
        "src_label AS src", "dst_label AS dst"
    )
    contracted = store(to_undirected_edges(label_edges))
    roots = (
        connected_component_labels(contracted).toDF("label", "root")
        if contracted.rows
        else None
    )
    contracted.discard()
    if roots is None:
        return labels
    with_roots = salted_join(
        labels, roots, ["label"], "left", HotKeys.of(propagated, ["label"])
    )
    return with_roots.selectExpr("node", "coalesce(root, label) AS label")


def weakly_connected_components(links: DataFrame) -> DataFrame:
    """Compute each page's ``component`` and ``component_size``, ignoring edge direction."""
    graph = Graph(links.select("src", "dst"))
    return describe_groups(
        graph, connected_component_labels(graph.neighbour_pairs), "component"
    )


def _mirror_edges(edges: DataFrame) -> DataFrame:
    """Add a reversed copy of the graph with bitwise-complemented ids, so one search covers both directions."""
    return edges.selectExpr("stack(2, src, dst, ~dst, ~src) AS (src, dst)")


def _mirror_seeds(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr("stack(2, node, node, ~node, node) AS (node, label)")


def _unmirror_labels(labels: DataFrame) -> DataFrame:
    """Return each visited ``node`` with its minimum ``upstream`` seed and minimum ``downstream`` seed."""
    directed_labels = labels.selectExpr(
        "greatest(node, ~node) AS node", "node >= 0 AS forward", "label"
    )
    return directed_labels.groupBy("node").agg(
        F.expr("max(if(forward, label, NULL)) AS upstream"),
        F.expr("max(if(forward, NULL, label)) AS downstream"),
    )


def _reachability_from_pivot(graph: Graph, pivot: DataFrame) -> DataFrame:
    """Return every ``node`` with the single ``pivot`` node as ``upstream`` and ``downstream`` where a path exists."""
    edges = graph.distinct_edges
    labels = breadth_first_search(
        _mirror_edges(edges.df), 2 * edges.rows, _mirror_seeds(pivot)
    )
    return graph.nodes.select("node").join(_unmirror_labels(labels), "node", "left")


def _search_cycle_candidates(edges: Stored, hot_keys: HotKeys) -> DataFrame:
    """Return ``upstream`` and ``downstream`` for nodes that may be on a cycle, using all of them as seeds.

    Nodes with the same upstream seed are reachable from it within their induced subgraph. That subgraph is a
    tree unless one of its nodes has a second in-edge or the seed has any. Trees of any depth are pruned.
    """
    seeds = (
        edges.df.selectExpr("stack(2, src, true, dst, false) AS (node, leaves)")
        .groupBy("node")
        .agg(F.expr("bool_or(leaves) AND bool_or(NOT leaves) AS passable"))
        .filter("passable")
    )
    reachability = store(
        _unmirror_labels(
            compute_min_labels(store(_mirror_edges(edges.df)), _mirror_seeds(seeds))
        )
    )
    non_tree_seeds = (
        join_node_values(edges.df, reachability.df.select("node", "upstream"), hot_keys)
        .filter("src_upstream = dst_upstream")
        .groupBy("dst", F.col("dst_upstream").alias("upstream"))
        .count()
        .filter("count > 1 OR dst = upstream")
        .select("upstream")
        .distinct()
    )
    return salted_join(
        reachability.df,
        non_tree_seeds,
        ["upstream"],
        hot=HotKeys.of(reachability, ["upstream"]),
    )


def _strong_component_labels(graph: Graph) -> DataFrame:
    """Assign a common ``label`` to the nodes of each strongly connected component; singletons may be omitted.

    Uses forward-backward search. A node with the same upstream and downstream seed is in that seed's component.
    Nodes that differ in either seed cannot share a component, so the edges between them are dropped and the
    resulting subgraphs are searched again in parallel. The first search uses a single high-degree pivot to
    remove the giant component cheaply.
    """
    edges = graph.distinct_edges
    hot_keys = graph.hot_ends
    results = []
    pivot = graph.nodes.orderBy(F.least("in_rows", "out_rows").desc(), "node").limit(1)
    while edges.rows or not results:
        with scratch_scope() as store_result:
            reachability = (
                _search_cycle_candidates(edges, hot_keys)
                if results
                else _reachability_from_pivot(graph, pivot)
            )
            checkpoint = store_result(
                reachability, n_solved=F.expr("count_if(upstream = downstream)")
            )
        results.append(
            checkpoint.df.filter("upstream = downstream").selectExpr(
                "node", "upstream AS label"
            )
        )
        if checkpoint.stats["n_solved"] == checkpoint.rows:
            break
        unresolved = checkpoint.df.filter("(upstream = downstream) IS NOT TRUE")
        internal_edges = join_node_values(
            edges.df.filter("src != dst"), unresolved, hot_keys
        ).filter("src_upstream <=> dst_upstream AND src_downstream <=> dst_downstream")
        previous = edges
        edges = store(internal_edges.select("src", "dst"))
        if previous is not graph.distinct_edges:
            previous.discard()
    if edges is not graph.distinct_edges:
        edges.discard()
    return reduce(DataFrame.unionByName, results)


def strongly_connected_components(links: DataFrame) -> DataFrame:
    """Compute each page's strongly connected ``component`` and ``component_size``.

    ``is_trap`` marks spider traps: components that have out-links, all of which stay within the component.
    """
    graph = Graph(links.select("src", "dst"))
    labels = store(
        graph.nodes.join(_strong_component_labels(graph), "node", "left").selectExpr(
            "node", "coalesce(label, node) AS label"
        )
    ).df
    trap_flags = (
        join_node_values(graph.distinct_edges.df, labels, graph.hot_ends)
        .groupBy(F.col("src_label").alias("label"))
        .agg(F.expr("bool_and(src_label = dst_label) AS is_trap"))
    )
    return describe_groups(graph, labels, "component", trap_flags).fillna(
        {"is_trap": False}
    )


def bow_tie_decomposition(links: DataFrame) -> DataFrame:
    """Compute each page's ``graph_region`` relative to the pivot, the page with the highest in-degree.

    'core' pages have paths both to and from the pivot, 'in' pages only to it, and 'out' pages only from it.
    Other pages are 'attached' if they are weakly connected to the pivot and 'apart' otherwise.
    """
    graph = Graph(links.select("src", "dst"))
    edges = graph.distinct_edges
    in_degrees = edges.df.groupBy(F.col("dst").alias("node")).count()
    pivot = store(
        in_degrees.join(graph.nodes, "node").orderBy(F.desc("count"), "name").limit(1)
    ).df
    nodes = store(
        _reachability_from_pivot(graph, pivot).selectExpr(
            "node", "upstream IS NOT NULL AS fed", "downstream IS NOT NULL AS feeds"
        )
    ).df
    # Contract all visited nodes into one, so connected components runs on a much smaller graph.
    contracted = join_node_values(
        edges.df,
        nodes.selectExpr("node", f"if(fed OR feeds, {_REACHED}, node) AS id"),
        graph.hot_ends,
    )
    labels = connected_component_labels(
        store(
            to_undirected_edges(contracted.selectExpr("src_id AS src", "dst_id AS dst"))
        )
    )
    region = (
        F.when(F.col("fed") & F.col("feeds"), "core")
        .when(F.col("feeds"), "in")
        .when(F.col("fed"), "out")
        .when(F.col("label") == _REACHED, "attached")
        .otherwise("apart")
    )
    return graph.named(
        nodes.join(labels, "node", "left").select("node", region.alias("graph_region"))
    )
