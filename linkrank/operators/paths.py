"""Graph traversals of unbounded depth: minimum-label propagation and shortest link distances.

A traversal advances one hop per step. Most of a web graph is shallow, but it has a few very long chains, such as
calendars and paginated lists, so the first steps run on the whole graph and the rest only on the unvisited
subgraph. Very long chains get shortcut edges, which make the number of steps logarithmic in their length.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.adjacency import Adjacency
from linkrank.operators.graph import Graph
from linkrank.plans.ordering import SlicedOrder
from linkrank.plans.scratch import Stored, store
from linkrank.plans.skew import HotKeys, salted_join

STEPS_PER_PHASE = 10

# Building shortcuts costs about as much as this many regular steps, so those are tried first.
STEPS_BEFORE_SHORTCUTS = 20

# Number of shortcut lengths added after each phase that ends without converging.
SHORTCUT_LENGTHS_PER_PHASE = 5


def propagate_min_label(
    adjacency: Adjacency,
    seeds: DataFrame,
    cost: Column | int = 0,
    patience: float = math.inf,
) -> Stored:
    """Propagate the minimum label to every node reachable from ``seeds`` (``node``, ``label``).

    A label increases by ``cost`` on every link. Only nodes whose label just improved are ``active`` and propagate it.
    """
    is_own, label = F.col("own"), F.col("label")
    min_label = F.min(F.when(is_own, label).otherwise(label + cost))
    improved = ~min_label.eqNullSafe(F.max(F.when(is_own, label)))
    aggregates = [min_label.alias("label"), improved.alias("active")]

    def step(state: DataFrame) -> DataFrame:
        return (
            adjacency.send_and_keep(state, only="active")
            .groupBy("node")
            .agg(*aggregates)
        )

    return adjacency.settle(
        seeds.selectExpr("node", "label", "true AS active"), step, patience
    )


def _generate_shortcuts(edges: Stored) -> Iterator[Stored]:
    """Yield tables of increasingly long paths (``src``, ``dst``, ``hops``) along chains, until none remain.

    A chain passes through nodes with a single in-link, ignoring a back link from the next node. Each path records
    its ``second`` and ``last_but_one`` node, so two paths that overlap in one link can be joined into one of about
    twice the length. Each link ends at most one path, so no table is larger than ``edges``.
    """
    predecessors = (
        edges.df.groupBy(F.col("dst").alias("src"))
        .agg(
            F.min("src").alias("one"),
            F.max("src").alias("other"),
            F.count("*").alias("n_ways"),
        )
        .filter("n_ways <= 2")
    )
    paths = (
        salted_join(edges.df, predecessors, ["src"], hot=HotKeys.of(edges, ["src"]))
        .filter(
            "(one = other AND one != dst) OR (one != other AND dst IN (one, other))"
        )
        .selectExpr(
            "if(one = dst, other, one) AS src",
            "src AS second",
            "src AS last_but_one",
            "dst",
        )
    )
    hops = 2
    while hops <= edges.rows:
        table = store(
            paths.filter("src != dst").withColumn("hops", F.lit(hops).cast("bigint"))
        )
        if not table.rows:
            return
        yield table
        prefixes = table.df.selectExpr(
            "src", "second", "last_but_one AS via_src", "dst AS via_dst"
        )
        suffixes = table.df.selectExpr(
            "src AS via_src", "second AS via_dst", "last_but_one", "dst"
        )
        joined = salted_join(
            suffixes,
            prefixes,
            ["via_src", "via_dst"],
            hot=HotKeys.of(table, ["src", "second"]),
        )
        paths = joined.drop("via_src", "via_dst")
        hops = 2 * hops - 1


def compute_min_labels(edges: Stored, seeds: DataFrame, cost: int = 0) -> DataFrame:
    """Run ``propagate_min_label`` over distinct ``edges`` until convergence, returning ``node`` and ``label``.

    A shortcut has the same cost as the path it represents, so shortcuts never change the result.
    """
    link_dfs = [edges.df.selectExpr("src", "dst", "1L AS hops")]
    n_links = edges.rows
    shortcuts = _generate_shortcuts(edges)
    max_steps = STEPS_BEFORE_SHORTCUTS
    while True:
        with Adjacency.measured(
            reduce(DataFrame.unionByName, link_dfs), n_links
        ) as adjacency:
            state = propagate_min_label(
                adjacency, seeds, F.col("hops") * cost, max_steps
            )
        seeds = state.df.select("node", "label")
        if not state.stats["n_active"]:
            return seeds
        new_shortcuts = list(islice(shortcuts, SHORTCUT_LENGTHS_PER_PHASE))
        link_dfs += [
            table.df.select("src", "dst", "hops").distinct() for table in new_shortcuts
        ]
        n_links += sum(table.rows for table in new_shortcuts)
        max_steps = (
            STEPS_PER_PHASE
            if len(new_shortcuts) == SHORTCUT_LENGTHS_PER_PHASE
            else math.inf
        )


def breadth_first_search(
    edges: DataFrame, n_edges: int, seeds: DataFrame, cost: int = 0
) -> DataFrame:
    """Compute labels like ``compute_min_labels``, for seeds whose labels differ by at most ``cost``.

    A node's label is then final on its first visit, so links into visited nodes can be pruned.
    """
    with Adjacency.measured(edges, n_edges) as adjacency:
        first_phase = propagate_min_label(adjacency, seeds, cost, STEPS_PER_PHASE)
    finished = first_phase.df.filter("NOT active").select("node", "label")
    if not first_phase.stats["n_active"]:
        return finished
    visited = first_phase.df.selectExpr("node AS dst", "label")
    hot_keys = HotKeys.measure(edges, ["dst"], n_edges)
    labeled_edges = salted_join(
        edges.distinct() if hot_keys else edges, visited, ["dst"], "left", hot_keys
    )
    remaining_edges = store(
        labeled_edges.filter("label IS NULL AND src != dst")
        .select("src", "dst")
        .distinct()
    )
    return finished.unionByName(
        compute_min_labels(remaining_edges, first_phase.df.filter("active"), cost)
    )


def entry_distances(links: DataFrame, entry_pages: DataFrame) -> DataFrame:
    """Return each page's nearest ``entry_page`` among ``entry_pages`` (``url``) and its ``distance`` from it.

    Ties are broken by name, ascending. Both columns are null for pages unreachable from any entry page.
    """
    graph = Graph(links.select("src", "dst"))
    entry_nodes = graph.nodes.join(
        entry_pages.selectExpr("url AS name"), "name", "left_semi"
    ).select("node", "name")
    entries = store(SlicedOrder([], ["name"]).number(entry_nodes, "entry_no"))
    # Pack both values into one number that sorts by distance first: label = distance * base + entry_no.
    base = entries.rows + 1
    labels = breadth_first_search(
        graph.edges,
        graph.n_rows,
        entries.df.withColumnRenamed("entry_no", "label"),
        cost=base,
    )
    distances = labels.selectExpr(
        "node", f"int(label div {base}) AS distance", f"label % {base} AS entry_no"
    )
    entry_names = entries.df.selectExpr("entry_no", "name AS entry_page")
    nearest = salted_join(
        distances,
        entry_names,
        ["entry_no"],
        hot=HotKeys.measure(distances, ["entry_no"], graph.n_nodes),
    )
    return graph.named(nearest.select("node", "distance", "entry_page"), all_nodes=True)
