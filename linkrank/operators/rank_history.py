"""Ranks for historical snapshots of the link graph."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.changes import outcomes_by_week
from linkrank.operators.graph import Graph
from linkrank.operators.rank import ITERATIONS, RankVariant, rank_variants
from linkrank.plans.scratch import store


def compute_weekly_ranks(
    links: DataFrame,
    changes: DataFrame,
    weeks: Mapping[str, date],
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return ``src`` and one column per week with the page's rank at the end of that week, or null if unranked.

    ``weeks`` maps column names to Mondays. Weekly snapshots share nearly all their links, so the graph is stored
    once, with a one-byte flag per link and week indicating whether the link existed.
    """
    initial_links = links.selectExpr("src", "dst", "true AS at_start")
    graph = Graph(
        initial_links.unionByName(
            store(outcomes_by_week(changes, weeks)).df, allowMissingColumns=True
        )
    )
    weight_cols = (
        F.expr(f"if(coalesce(max({name}), max(at_start)), 1Y, NULL) AS weight_{name}")
        for name in weeks
    )
    variants = {name: RankVariant(f"weight_{name}") for name in weeks}
    return rank_variants(
        graph, graph.edges.groupBy("src", "dst").agg(*weight_cols), variants, iterations
    )
