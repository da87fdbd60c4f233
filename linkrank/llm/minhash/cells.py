"""Partition candidate shingle sets into cells: bounded-size groups that are each verified by a single task.

Both assignment strategies return ``node``, its current component ``label`` and an array of its ``cells``.
``load`` is a node's memory footprint within a cell.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.plans.scratch import Stored, store
from linkrank.plans.skew import HotKeys, salted_join


def store_groups(groups_df: DataFrame, **stats) -> Stored:
    """Materialize one row per group, along with the ``n_members`` statistics that ``join_groups`` needs."""
    return store(
        groups_df, largest=F.max("n_members"), n_members=F.sum("n_members"), **stats
    )


def join_groups(members_df: DataFrame, groups: Stored, join_key: str) -> DataFrame:
    """Join each member to its group's columns, salting large groups to handle skew."""
    stats = groups.stats
    hot_keys = HotKeys.from_counts(
        groups.df,
        [join_key],
        F.col("n_members"),
        stats["n_members"],
        stats["largest"] or 0,
    )
    return salted_join(
        members_df, groups.df.drop("n_members"), [join_key], hot=hot_keys
    )


def find_bucket_collisions(entries_df: DataFrame) -> DataFrame:
    """Return the (``node``, ``bucket``) entries that share a bucket, with the bucket's minimum node as ``pivot``.

    Few entries collide. A window needs one shuffle, whereas aggregating and joining back would need two. Hot
    buckets bypass the window and use a broadcast join.
    """
    hot_keys = HotKeys.measure(entries_df, ["bucket"])
    bucket_window = Window.partitionBy("bucket")
    hot_df, non_hot_df = (
        hot_keys.separate(entries_df, ["bucket"]) if hot_keys else (None, entries_df)
    )
    counted_df = non_hot_df.withColumns(
        {
            "pivot": F.min("node").over(bucket_window),
            "n_members": F.count("*").over(bucket_window),
        }
    )
    collisions_df = counted_df.filter("n_members > 1").drop("n_members")
    if not hot_keys:
        return collisions_df
    # Safe to broadcast: one row per hot bucket, so at most MAX_HOT_KEYS rows.
    pivots_df = store(hot_df.groupBy("bucket").agg(F.min("node").alias("pivot"))).df
    return collisions_df.unionByName(hot_df.join(F.broadcast(pivots_df), "bucket"))


def add_neighbourhood_cell_counts(nodes_df: DataFrame, cell_load: int) -> Stored:
    """Add ``n_cells``, the number of cells each node's ``neighbourhood`` needs.

    The ``n_crowded`` statistic counts the nodes whose neighbourhood needs more than one cell.
    """
    stored_nodes = store(nodes_df)
    sizes_df = stored_nodes.df.groupBy("neighbourhood").agg(
        F.count("*").alias("n_members"),
        F.ceil(F.sum("load") / cell_load).alias("n_cells"),
    )
    sized_nodes_df = join_groups(
        stored_nodes.df, store_groups(sizes_df), "neighbourhood"
    )
    return store(sized_nodes_df, n_crowded=F.expr("count_if(n_cells > 1)"))


def prefix_filter_links(entries_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate edges that connect all similar sets in ``entries_df`` (``node``, ``n_shingles``, ``shingle``).

    Each set is sorted by ascending shingle frequency. Two sets that must overlap in n shingles share at least one
    in their prefixes, which exclude the last n - 1 shingles. Each set is linked to the pivot node of every shingle
    in its prefix, so texts that share only boilerplate are not connected. Edges may include false positives.
    """
    shingle_counts_df = entries_df.groupBy("shingle").agg(
        F.count("*").alias("n_members"), F.min("node").alias("pivot")
    )
    shared_shingles = store_groups(
        shingle_counts_df.filter("n_members > 1").withColumn(
            "frequency", F.col("n_members")
        )
    )
    sorted_pivots = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle", "pivot"))
    )["pivot"]
    sets_df = (
        join_groups(entries_df, shared_shingles, "shingle")
        .groupBy("node", "n_shingles")
        .agg(sorted_pivots.alias("pivots"))
    )
    min_overlap_expr = f"(n_shingles * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    prefix_expr = f"array_distinct(slice(pivots, 1, int(greatest(size(pivots) - {min_overlap_expr} + 1, 0))))"
    return sets_df.selectExpr(f"explode({prefix_expr}) AS src", "node AS dst").filter(
        "src != dst"
    )


def assign_neighbourhood_cells(sized_nodes_df: DataFrame) -> DataFrame:
    """Assign nodes to cells, using a single cell for each neighbourhood that fits in one.

    Larger neighbourhoods are hash-partitioned twice, independently. The two partitionings overlap, which connects
    a large cluster of near-duplicates into one component with work linear in its size.
    """
    cell_expr = "xxhash64(neighbourhood, deal, pmod(xxhash64(deal, node), n_cells))"
    cells_expr = f"transform(sequence(1, least(n_cells, 2)), deal -> {cell_expr})"
    return sized_nodes_df.selectExpr("node", "node AS label", f"{cells_expr} AS cells")


def assign_bucket_cells(members_df: DataFrame, cell_load: int) -> DataFrame:
    """Assign cells so that any two members of a ``bucket`` with different ``label`` values share a cell.

    Members with the bucket's highest-load label are split into main blocks, and the rest into secondary blocks
    (``n_stray``). Each cell pairs a secondary block with any other block, so two main blocks are never paired.
    Buckets with identical members are deduplicated.
    """
    label_stats_df = members_df.groupBy("bucket", "label").agg(
        F.count("*").alias("n_members"),
        F.sum("load").alias("load"),
        F.expr("bit_xor(xxhash64(node)) AS content"),
    )
    multi_label_buckets_df = (
        label_stats_df.groupBy("bucket")
        .agg(
            F.sum("n_members").alias("n_members"),
            F.min("label").alias("least_label"),
            F.expr("max(struct(load, label)).label AS main_label"),
            F.expr(f"ceil(2 * (sum(load) - max(load)) / {cell_load}) AS n_stray"),
            F.expr(f"ceil(2 * max(load) / {cell_load}) AS n_main"),
            F.bit_xor("content").alias("content"),
        )
        .filter("n_stray > 0")
    )
    distinct_buckets = store_groups(
        multi_label_buckets_df.groupBy(
            *multi_label_buckets_df.drop("bucket").columns
        ).agg(F.min("bucket").alias("bucket"))
    )
    block_pairs_df = join_groups(members_df, distinct_buckets, "bucket").selectExpr(
        "node",
        "label",
        "bucket",
        "if(label = main_label, n_stray + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_stray)) AS block",
        "explode(sequence(0, n_stray + if(label = main_label, 0, n_main) - 1)) AS partner",
    )
    cell_id = F.expr(
        "xxhash64(bucket, least(block, partner), greatest(block, partner))"
    )
    return (
        block_pairs_df.filter("block != partner")
        .groupBy("node", "label")
        .agg(F.collect_list(cell_id).alias("cells"))
    )
