"""Louvain community detection: maximise modularity by alternating local moves and community aggregation.

Implements Blondel et al., "Fast unfolding of communities in large networks" (2008), with all moves in a
sweep applied in parallel. Weights are integers and node sampling is hash-based, so results are deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.adjacency import Adjacency, partitions_for
from linkrank.operators.components import connected_component_labels, describe_groups
from linkrank.operators.graph import Graph, join_node_values, both_ways
from linkrank.plans.scratch import Stored, scratch_scope, store
from linkrank.plans.skew import HotKeys, salted_join

# Default convergence threshold. For scale, modularity ranges from -1/2 to 1.
MIN_GAIN = 0.005


def _sweep(
    adjacency: Adjacency, members: Stored, total_volume: int, turn: int
) -> Stored:
    """Move half of the nodes to the neighbouring community with the highest modularity gain.

    Moving all nodes at once would make neighbours swap communities indefinitely. Each pair of consecutive
    sweeps covers all nodes. The result's stats are ``modularity``, measured before the moves, and
    ``prospect``, the potential gain: the sum over all nodes of the gain from each node's best move.
    """
    assignments = members.df.select("node", "volume", "label")
    group_volumes = assignments.groupBy("label").agg(
        F.sum("volume").alias("group_volume")
    )
    messages = adjacency.send_and_keep(
        salted_join(
            assignments, group_volumes, ["label"], hot=HotKeys.of(members, ["label"])
        )
    )
    community_edges = messages.selectExpr(
        "node",
        "label",
        "if(own, 0, weight) AS weight",
        "if(own, volume, dst_volume) AS volume",
        "group_volume - if(own, volume, 0) AS others_volume",
    )
    # Partition by node, salting hot nodes, so only each task's best candidate per node is shuffled again.
    partitioned = adjacency.hubs.scatter(
        community_edges, ["node"], by=["label"]
    ).repartition("node", "part")
    candidates = partitioned.groupBy("node", "part", "label").agg(
        F.expr("bool_or(weight = 0) AS stays"),
        F.expr("sum(weight) AS ties"),
        F.expr("max(volume) AS volume"),
        F.expr("min(others_volume) AS others_volume"),
    )
    gain = F.expr(f"ties - volume / {total_volume} * others_volume")
    best_moves = candidates.groupBy("node").agg(
        F.max("volume").alias("volume"),
        F.max(F.struct(gain.alias("gain"), "stays", "label")).alias("best"),
        F.max(
            F.when(
                F.col("stays"), F.struct(gain.alias("gain"), "others_volume", "label")
            )
        ).alias("now"),
        F.expr("sum(if(stays, 0, ties)) AS outward"),
    )
    reassigned = best_moves.selectExpr(
        "node",
        "volume",
        f"if(pmod(xxhash64(node, {turn // 2}), 2) = {turn % 2}, best.label, now.label) AS label",
        f"volume - outward - volume / {total_volume} * (volume + now.others_volume) AS modularity",
        "best.gain - now.gain AS prospect",
    )
    return adjacency.store(
        reassigned,
        **{name: F.sum(name) / total_volume for name in ("modularity", "prospect")},
    )


def _run_local_moves(
    adjacency: Adjacency, singletons: Stored, total_volume: int, min_gain: float
) -> tuple[Stored, float]:
    """Sweep until the potential gain, or the gain from the last two sweeps, is below ``min_gain``.

    Returns the community assignments and the total modularity gain.
    """
    members, modularities = singletons, []
    while True:
        previous = members
        members = _sweep(adjacency, members, total_volume, len(modularities))
        # Keep the initial table: it is needed to recompute adjacency lists after an executor is lost.
        if previous is not singletons:
            previous.discard()
        modularities.append(members.stats["modularity"])
        stalled = (
            len(modularities) > 2
            and len(modularities) % 2 == 1
            and modularities[-1] - modularities[-3] < min_gain
        )
        if stalled or members.stats["prospect"] < min_gain:
            return members, modularities[-1] - modularities[0]


def _build_hierarchy(graph: Graph, min_gain: float) -> list[Stored]:
    """Return one table per level mapping each ``node`` to its community ``label``, a node of the next level."""
    pairs = graph.neighbour_pairs
    total_volume = 2 * graph.neighbour_pairs.rows
    weighted_edges = pairs.df.withColumn("weight", F.expr("1L"))
    volumes = both_ways(weighted_edges).selectExpr("src AS label", "weight AS volume")
    levels: list[Stored] = []
    while pairs.rows:
        with scratch_scope() as store_result:
            group_volumes = volumes.groupBy("label").agg(
                F.sum("volume").alias("volume")
            )
            singletons = store(group_volumes.withColumn("node", F.col("label")))
            hot_keys = HotKeys.measure(
                both_ways(weighted_edges), ["src"], singletons.rows
            )
            edges = join_node_values(
                both_ways(weighted_edges),
                singletons.df.select("node", "volume"),
                hot_keys,
                ends=["dst"],
            )
            with Adjacency(
                edges, hot_keys, partitions_for(graph.spark, 2 * pairs.rows)
            ) as adjacency:
                members, gain = _run_local_moves(
                    adjacency, singletons, total_volume, min_gain
                )
            levels.append(store_result(members.df.select("node", "volume", "label")))
            if gain < min_gain:
                break
            cross_edges = join_node_values(
                weighted_edges, members.df.select("node", "label"), hot_keys
            ).filter("src_label != dst_label")
            endpoints = F.least("src_label", "dst_label").alias("src"), F.greatest(
                "src_label", "dst_label"
            ).alias("dst")
            previous, pairs = pairs, store_result(
                cross_edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))
            )
        if previous is not graph.neighbour_pairs:
            previous.discard()
        weighted_edges, volumes = pairs.df, levels[-1].df
    return levels


def find_communities(links: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Compute each page's ``community``, identified by its minimum page name, and ``community_size``.

    Sweeps and levels continue while they improve the measured modularity by at least ``min_gain``. Internally
    disconnected communities are then split into connected components, which can only increase modularity.
    """
    if min_gain <= 0:
        raise ValueError(f"the least gain must be positive, got {min_gain}")
    graph = Graph(links.select("src", "dst"))
    labels = graph.nodes.selectExpr("node", "node AS label").limit(0)
    for level in reversed(_build_hierarchy(graph, min_gain)):
        hot_groups = HotKeys.of(level, ["label"])
        joined = salted_join(
            level.df, labels.toDF("label", "top"), ["label"], "left", hot_groups
        )
        labels = joined.selectExpr("node", "coalesce(top, label) AS label")
    labelled_edges = join_node_values(
        graph.neighbour_pairs.df, store(labels).df, graph.hot_ends
    )
    internal_edges = store(
        labelled_edges.filter("src_label = dst_label").select("src", "dst")
    )
    component_labels = connected_component_labels(internal_edges)
    internal_edges.discard()
    return describe_groups(graph, component_labels, "community")
