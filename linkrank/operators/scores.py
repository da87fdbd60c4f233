"""Link scores that retain pages without in-links: converged, normalized and personalized PageRank, and HITS."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.adjacency import Adjacency, Step
from linkrank.operators.graph import Graph
from linkrank.operators.rank import ITERATIONS, STANDARD_DAMPING, Damping, initial_ranks
from linkrank.plans.ordering import SlicedOrder
from linkrank.plans.scratch import Stored, store
from linkrank.plans.skew import HotKeys, salted_join

CONVERGENCE_CHECK_INTERVAL = 10

TOPICS_PER_ROW = 16

# Unnormalized hub scores grow by at most a factor of the edge count per iteration, so this interval avoids overflow.
RESCALE_INTERVAL = 15


def _sum_incoming(adjacency: Adjacency, score_col: str) -> Column:
    """Sum a node's incoming ``score_col`` contributions from ``send_and_keep``, excluding its own state row."""
    return F.sum(F.when(F.col("own"), 0.0).otherwise(adjacency.share_of(score_col)))


def _build_teleport_step(
    adjacency: Adjacency, score_cols: Sequence[str], damping: Damping
) -> Step:
    """Build a step that sets each score to ``teleport * base + factor * received``, with base in ``<score>_base``."""
    aggregates = []
    for name in score_cols:
        base = F.sum(F.when(F.col("own"), F.col(f"{name}_base")).otherwise(0.0))
        score = (
            base * damping.teleport + _sum_incoming(adjacency, name) * damping.factor
        )
        aggregates += [base.alias(f"{name}_base"), score.alias(name)]
    return lambda state: adjacency.send_and_keep(state).groupBy("node").agg(*aggregates)


def settled_ranks(
    links: DataFrame, tolerance: float = 1e-3, damping: Damping = STANDARD_DAMPING
) -> DataFrame:
    """Iterate until every rank is guaranteed to be within relative ``tolerance`` of its limit.

    Let ``first`` be the ranks after one block of iterations from zero. The limit is ``first`` plus the rank
    propagated from ``first`` over one, two and more blocks. A page's ``pending`` rank is its residual, which has not
    been propagated yet. Once every residual is at most ``tolerance * first``, all later blocks together add at most
    ``tolerance`` times the limit. Pages with small residuals defer propagation, so the last blocks are cheap.
    """
    if tolerance <= 0 or not 0 <= damping.factor < 1 or damping.teleport <= 0:
        raise ValueError(
            "ranks settle only with a positive tolerance and teleport and a factor below 1"
        )
    graph = Graph(links.select("src", "dst"))
    is_active = F.expr("pending > allowed / 2")
    with graph.out_links(partitions=graph.partitions_for_sums()) as adjacency:
        rank = damping.apply(_sum_incoming(adjacency, "rank")).alias("rank")
        delta = (F.sum(adjacency.share_of("gain")) * damping.factor).alias("gain")
        checkpoint = adjacency.iterate(
            graph.nodes.select("node", F.lit(damping.teleport).alias("rank")),
            lambda ranks: adjacency.send_and_keep(ranks).groupBy("node").agg(rank),
            CONVERGENCE_CHECK_INTERVAL - 1,
            n_unsettled=F.count("*"),
        )
        state = checkpoint.df.withColumns(
            {"pending": F.col("rank"), "allowed": F.col("rank") * tolerance}
        )
        completed_iterations = CONVERGENCE_CHECK_INTERVAL - 1
        while checkpoint.stats["n_unsettled"]:
            deltas = adjacency.iterate(
                state.filter(is_active).selectExpr("node", "pending AS gain"),
                lambda active_nodes: adjacency.send(active_nodes)
                .groupBy("node")
                .agg(delta),
                CONVERGENCE_CHECK_INTERVAL,
            )
            residuals = state.withColumn(
                "pending", F.when(is_active, 0.0).otherwise(F.col("pending"))
            )
            updated = residuals.join(deltas.df, "node", "left").selectExpr(
                "node",
                "rank + coalesce(gain, 0) AS rank",
                "pending + coalesce(gain, 0) AS pending",
                "allowed",
            )
            previous, checkpoint = checkpoint, adjacency.store(
                updated, n_unsettled=F.expr("count_if(pending > allowed)")
            )
            previous.discard()
            deltas.discard()
            state, completed_iterations = (
                checkpoint.df,
                completed_iterations + CONVERGENCE_CHECK_INTERVAL,
            )
    return graph.named(
        state.select("node", "rank", F.lit(completed_iterations).alias("n_rounds"))
    )


def compute_normalized_ranks(
    links: DataFrame, iterations: int = ITERATIONS, damping: Damping = STANDARD_DAMPING
) -> DataFrame:
    """Compute ranks (``node``, ``rank``) that sum to 1 by redistributing the rank of dangling nodes to all pages."""
    graph = Graph(links.select("src", "dst"))
    n_nodes = max(graph.n_nodes, 1)
    ranks = graph.nodes.select("node", F.lit(1 / n_nodes).alias("rank"))
    total_mass = 1.0
    checkpoint = None
    with graph.out_links(partitions=graph.partitions_for_sums()) as adjacency:
        received = _sum_incoming(adjacency, "rank").alias("received")
        for _ in range(iterations):
            previous = checkpoint
            incoming_totals = (
                adjacency.send_and_keep(ranks).groupBy("node").agg(received)
            )
            checkpoint = adjacency.store(incoming_totals, delivered=F.sum("received"))
            dangling_mass = max(
                total_mass - (checkpoint.stats["delivered"] or 0.0), 0.0
            )
            base_rank = (damping.teleport + damping.factor * dangling_mass) / n_nodes
            ranks = checkpoint.df.select(
                "node", (F.col("received") * damping.factor + base_rank).alias("rank")
            )
            total_mass = damping.teleport + damping.factor * total_mass
            if previous:
                previous.discard()
    return graph.named(ranks)


def compute_topic_ranks(
    links: DataFrame, topic_pages: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute personalized PageRank (``topic``, ``node``, ``rank``) from each topic's seed pages (``topic``, ``url``).

    All topics share the same shuffles. Topics are packed into a ``bundle`` with one column each, which is null
    until the topic reaches the page. A bundle has rows only for pages reached by at least one of its topics.
    """
    graph = Graph(links.select("src", "dst"))
    seeds = store(
        graph.numbered(
            topic_pages.filter("topic IS NOT NULL").select("topic", "url").distinct(),
            "url",
        )
    )
    seed_weights = seeds.df.groupBy("topic").agg(F.expr("1D / count(1) AS base"))
    numbered_topics = store(SlicedOrder([], ["topic"]).number(seed_weights, "position"))
    bundle_size = min(max(numbered_topics.rows, 1), TOPICS_PER_ROW)
    rank_cols = [f"rank_{slot}" for slot in range(bundle_size)]
    topics = numbered_topics.df.selectExpr(
        "topic",
        "base",
        f"(position - 1) div {bundle_size} AS bundle",
        f"int((position - 1) % {bundle_size}) AS slot",
    )
    initial_state = store(
        salted_join(seeds.df, topics, ["topic"], hot=HotKeys.of(seeds, ["topic"]))
        .groupBy("node", "bundle")
        .agg(
            *(
                F.expr(f"max(if(slot = {slot}, base, NULL)) AS {name}")
                for slot, name in enumerate(rank_cols)
            )
        )
    ).df
    teleport_ranks = initial_state.withColumns(
        {name: F.col(name) * STANDARD_DAMPING.teleport for name in rank_cols}
    )
    with graph.out_links(
        partitions=graph.partitions_for_sums(numbered_topics.rows)
    ) as adjacency:
        contribution_cols = [
            (adjacency.share_of(name) * STANDARD_DAMPING.factor).alias(name)
            for name in rank_cols
        ]
        aggregates = [F.sum(name).alias(name) for name in rank_cols]

        def update_ranks(state: DataFrame) -> DataFrame:
            contributions = adjacency.send(state).select(
                "node", "bundle", *contribution_cols
            )
            return (
                contributions.unionByName(teleport_ranks)
                .groupBy("node", "bundle")
                .agg(*aggregates)
            )

        ranks = adjacency.iterate(initial_state, update_ranks, iterations)
    topic_names = topics.groupBy("bundle").agg(
        F.expr("sort_array(collect_list(struct(slot, topic))).topic AS topics")
    )
    bundled_ranks = salted_join(
        graph.named(ranks.df),
        store(topic_names).df,
        ["bundle"],
        hot=HotKeys.of(ranks, ["bundle"]),
    )
    exploded_ranks = bundled_ranks.select(
        "node", "topics", F.posexplode(F.array(*rank_cols)).alias("slot", "rank")
    )
    return exploded_ranks.filter("rank IS NOT NULL").selectExpr(
        "topics[slot] AS topic", "node", "rank"
    )


def compute_trusted_share(
    links: DataFrame, trusted_pages: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute each page's ``total_rank``, its ``trusted_rank`` from ``trusted_pages`` (``url``), and their ratio."""
    graph = Graph(links.select("src", "dst"))
    trusted_seeds = trusted_pages.selectExpr("url AS name", "1D AS trust").distinct()
    initial_state = graph.nodes.join(trusted_seeds, "name", "left").selectExpr(
        "node",
        "1D AS total_rank_base",
        "1D AS total_rank",
        "coalesce(trust, 0D) AS trusted_rank_base",
        "coalesce(trust, 0D) AS trusted_rank",
    )
    with graph.out_links(partitions=graph.partitions_for_sums()) as adjacency:
        step = _build_teleport_step(
            adjacency, ["total_rank", "trusted_rank"], STANDARD_DAMPING
        )
        scores = adjacency.iterate(initial_state, step, iterations).df
    return graph.named(scores).selectExpr(
        "node",
        "total_rank",
        "trusted_rank",
        "trusted_rank / total_rank AS trusted_share",
    )


def compute_hits_scores(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute Kleinberg's HITS ``hub`` and ``authority`` scores for every page; each column sums to 1.

    Both updates are linear, so normalizing once at the end is equivalent to normalizing at every step.
    """
    if iterations < 1:
        raise ValueError(
            f"hubs and authorities need at least one iteration, got {iterations}"
        )
    graph = Graph(links.select("src", "dst"))
    score_sum = F.sum("score")

    def propagate(adjacency: Adjacency, scores: DataFrame) -> DataFrame:
        return adjacency.send(scores).groupBy("node").agg(score_sum.alias("score"))

    def normalize(scores: Stored, output_col: str = "score") -> DataFrame:
        return scores.df.select(
            "node", (F.col("score") / (scores.stats["total"] or 1.0)).alias(output_col)
        )

    with graph.out_links() as forward, graph.in_links() as backward:
        # With split adjacency lists, the query plan doubles in size at each propagation, so materialize more often.
        checkpoint_interval = 2 if forward.hubs or backward.hubs else RESCALE_INTERVAL
        authorities = forward.store(
            propagate(forward, initial_ranks(forward, "score")), total=score_sum
        )
        for completed_iterations in range(1, iterations, checkpoint_interval):
            previous, authorities = authorities, forward.iterate(
                normalize(authorities),
                lambda scores: propagate(forward, propagate(backward, scores)),
                min(iterations - completed_iterations, checkpoint_interval),
                total=score_sum,
            )
            backward.release_states()
            previous.discard()
        hubs = backward.store(propagate(backward, authorities.df), total=score_sum)
    scores = normalize(hubs, "hub").join(
        normalize(authorities, "authority"), "node", "full"
    )
    return graph.named(scores.fillna(0.0, ["hub", "authority"]))
