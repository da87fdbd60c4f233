"""Exact Jaccard similarity join on the referrer or target sets of pages, without an all-pairs comparison.

Uses prefix filtering from Xiao et al., "Efficient similarity joins for near duplicate detection" (2008).
Items in each set are sorted by ascending frequency. If two sets must share n items, their first shared item
cannot be among the last n - 1 of either set. The join therefore only needs the rare items, and popular pages
that appear in nearly every set generate no candidates. Candidates are then verified against the full sets.
Pages with identical sets, as in a link farm, are deduplicated to one representative and expanded in the result.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph, join_node_values, both_ways
from linkrank.plans.ordering import choose_group_order
from linkrank.plans.scratch import Stored, store
from linkrank.plans.skew import HotKeys, salted_join


def _min_overlap_sql(ratio: Fraction, size_sql: str, min_shared: int) -> str:
    """Return SQL for ``max(ceil(ratio * size_sql), min_shared)`` using integer arithmetic only."""
    return f"greatest(({ratio.numerator} * ({size_sql}) + {ratio.denominator - 1}) div {ratio.denominator}, {min_shared})"


def _generate_candidate_pairs(
    members: DataFrame, threshold: Fraction, min_shared: int
) -> Stored:
    """Return a superset of the pairs that meet the threshold, as ``small``, ``large`` and their set sizes."""
    overlap_ratio = threshold / (1 + threshold)
    prefixes = store(
        members.withColumn("remaining", F.expr("size - position + 1"))
        .filter(
            f"frequency > 1 AND remaining >= {_min_overlap_sql(threshold, 'size', min_shared)}"
        )
        .select("item", "owner", "size", "remaining")
    )
    # The smaller set of a pair must share a larger fraction of its items, so a shorter prefix is enough.
    small_prefixes = prefixes.df.filter(
        f"remaining >= {_min_overlap_sql(overlap_ratio, '2 * size', min_shared)}"
    )
    prefix_matches = salted_join(
        prefixes.df.toDF("item", "large", "large_size", "large_remaining"),
        small_prefixes.toDF("item", "small", "small_size", "small_remaining"),
        ["item"],
        hot=HotKeys.of(prefixes, ["item"]),
    )
    min_overlap = _min_overlap_sql(overlap_ratio, "small_size + large_size", min_shared)
    candidates = prefix_matches.filter(
        "small_size < large_size OR (small_size = large_size AND small < large)"
    ).filter(f"least(small_remaining, large_remaining) >= {min_overlap}")
    return store(
        candidates.select("small", "large", "small_size", "large_size").distinct()
    )


def _count_shared_items(
    candidates: Stored, members: DataFrame, hot_owners: HotKeys
) -> DataFrame:
    """Add the intersection size ``n_shared`` to each candidate pair.

    Large sets are split by item hash into a power-of-two number of buckets. Bucket p of one set can only
    overlap bucket p modulo the other set's bucket count, so sets are intersected bucket by bucket.
    """
    item_buckets = store(
        hot_owners.scatter(members.select("owner", "item"), ["owner"], by=["item"])
        .groupBy("owner", "part")
        .agg(F.collect_list("item").alias("items"))
    ).df
    pairs = candidates.df
    for side in ("small", "large"):
        pairs = hot_owners.with_parts(pairs, [side]).withColumnRenamed(
            "parts", f"{side}_parts"
        )
    pairs = pairs.withColumn(
        "piece", F.expr("explode(sequence(0, greatest(small_parts, large_parts) - 1))")
    )
    for side in ("small", "large"):
        pairs = salted_join(
            pairs.withColumn(f"{side}_part", F.expr(f"piece % {side}_parts")),
            item_buckets.toDF(side, f"{side}_part", f"{side}_items"),
            [side, f"{side}_part"],
            hot=HotKeys.measure(
                candidates.df.select(side, F.lit(0).alias("part")),
                [side, "part"],
                candidates.rows,
            ),
        )
    intersection_size = F.sum(F.size(F.array_intersect("small_items", "large_items")))
    return pairs.groupBy(*candidates.df.columns).agg(
        intersection_size.alias("n_shared")
    )


def _group_identical_sets(
    members: DataFrame, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Group owners with identical sets into equivalence classes.

    Returns the classes (``class``, ``size``, ``n_pages``) and a mapping from ``page`` to ``class``.
    The class ID is its minimum owner ID. Sets are compared by size and a 128-bit hash.
    """
    fingerprint_cols = ["size", "hash_0", "hash_1"]
    hashes = (
        F.expr(f"bit_xor(xxhash64({seed}, item)) AS hash_{seed}") for seed in (0, 1)
    )
    owners = store(
        members.groupBy("owner")
        .agg(F.count("*").alias("size"), *hashes)
        .filter(F.col("size") >= min_size)
    )
    classes = store(
        owners.df.groupBy(*fingerprint_cols).agg(
            F.min("owner").alias("class"), F.count("*").alias("n_pages")
        )
    ).df
    page_classes = salted_join(
        owners.df, classes, fingerprint_cols, hot=HotKeys.of(owners, fingerprint_cols)
    )
    return (
        classes.select("class", "size", "n_pages"),
        store(page_classes.selectExpr("class", "owner AS page")).df,
    )


def _expand_class_pairs(
    pairs: DataFrame, classes: DataFrame, page_classes: DataFrame
) -> DataFrame:
    """Expand class pairs into page pairs, with ``src`` from class ``small`` and ``dst`` from class ``large``."""
    for side, page_col in (("small", "src"), ("large", "dst")):
        pairs = store(pairs).df
        fanout_counts = (
            pairs.groupBy(side)
            .count()
            .join(classes.withColumnRenamed("class", side), side)
        )
        hot_classes = HotKeys.from_counts(
            fanout_counts, [side], F.expr("count * n_pages"), n_rows=None, largest=None
        )
        pairs = salted_join(
            pairs, page_classes.toDF(side, page_col), [side], hot=hot_classes
        )
    return pairs.filter("small != large OR src < dst")


def _find_similar_pages(
    graph: Graph,
    owner_col: str,
    threshold: Fraction,
    min_shared: int = 1,
    min_size: int = 1,
) -> DataFrame:
    """Group edges by ``owner_col`` and return the page pairs whose neighbor sets meet the Jaccard threshold."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must lie above 0 and not above 1, got {threshold}"
        )
    if owner_col == "src":
        item_col = "dst"
        frequency_col = "in_rows"
        hot_owners = graph.hot_sources
        hot_items = graph.hot_targets
    else:
        item_col = "src"
        frequency_col = "out_rows"
        hot_owners = graph.hot_targets
        hot_items = graph.hot_sources
    all_members = graph.distinct_edges.df.selectExpr(
        f"{owner_col} AS owner", f"{item_col} AS item"
    )
    classes, page_classes = _group_identical_sets(
        all_members, max(min_size, min_shared)
    )
    members = store(
        salted_join(
            all_members, classes.selectExpr("class AS owner"), ["owner"], hot=hot_owners
        )
    ).df
    frequencies = graph.nodes.selectExpr(
        "node AS item", f"{frequency_col} AS frequency"
    )
    ranked_members = choose_group_order(
        ["owner"], ["frequency", "item"], large_groups=bool(hot_owners)
    ).number(
        salted_join(members, frequencies, ["item"], hot=hot_items),
        "position",
        total="size",
    )
    candidates = _generate_candidate_pairs(ranked_members, threshold, min_shared)
    n_shared = F.col("n_shared")
    union_size = F.expr("small_size + large_size - n_shared")
    between_classes = (
        _count_shared_items(candidates, members, hot_owners)
        .filter(
            (n_shared >= min_shared)
            & (n_shared * threshold.denominator >= union_size * threshold.numerator)
        )
        .select(
            "small", "large", "n_shared", (n_shared / union_size).alias("similarity")
        )
    )
    within_classes = classes.filter("n_pages > 1").selectExpr(
        "class", "class", "size", "1D"
    )
    pairs = store(
        _expand_class_pairs(
            between_classes.union(within_classes), classes, page_classes
        ).drop("small", "large")
    )
    hot_pages = HotKeys.measure(both_ways(pairs.df), ["src"], pairs.rows)
    return join_node_values(
        pairs.df, graph.nodes.select("node", "name"), hot_pages
    ).selectExpr(
        "least(src_name, dst_name) AS page_a",
        "greatest(src_name, dst_name) AS page_b",
        "n_shared",
        "similarity",
    )


def find_similar_by_referrers(
    links: DataFrame, threshold: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Return all page pairs with at least ``min_shared`` common referrers and Jaccard ``similarity`` >= threshold."""
    return _find_similar_pages(
        Graph(links.select("src", "dst")),
        "dst",
        Fraction(str(threshold)),
        min_shared=min_shared,
    )


def find_similar_by_targets(
    links: DataFrame, threshold: float = 0.8, min_targets: int = 5
) -> DataFrame:
    """Return all page pairs with at least ``min_targets`` targets each and Jaccard ``similarity`` >= threshold."""
    return _find_similar_pages(
        Graph(links.select("src", "dst")),
        "src",
        Fraction(str(threshold)),
        min_size=min_targets,
    )
