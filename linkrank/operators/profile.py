"""Non-iterative profiling of a link table.

Everything here is a chain of aggregations with map-side combining and no join keyed on a page, so skew from a
page that holds a large share of the links adds no extra cost.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.text import extract_site
from linkrank.operators.graph import drop_incomplete_links, distinct_links
from linkrank.plans.ordering import SlicedOrder
from linkrank.plans.scratch import store
from linkrank.plans.tuning import aggregate_with_sort_hash, with_sort_hash


def out_link_lists(links: DataFrame) -> DataFrame:
    """Return each source's sorted ``links``, including duplicates, with its ``out_degree`` and ``distinct_degree``.

    This is an export format: a page's entire list must fit in a single array value. Duplicates are counted
    first and expanded last. For graphs with larger hubs use ``out_link_parts``.
    """
    adjacency_lists = aggregate_with_sort_hash(
        drop_incomplete_links(links).groupBy("src", "dst").count(),
        ["src"],
        F.sort_array(F.collect_list(F.struct("dst", "count"))).alias("counted"),
        F.sum("count").alias("out_degree"),
        F.count("*").alias("distinct_degree"),
    )
    expand_expr = (
        "flatten(transform(counted, link -> array_repeat(link.dst, int(link.count))))"
    )
    return adjacency_lists.selectExpr(
        "src",
        f"if(out_degree = distinct_degree, counted.dst, {expand_expr}) AS links",
        "out_degree",
        "distinct_degree",
    )


def out_link_parts(links: DataFrame, length: int) -> DataFrame:
    """Split each source's distinct targets, sorted by name, into chunks of ``length`` to bound row size for hubs.

    Returns ``src``, a one-based ``part_no``, the ``links`` in that chunk, and the number of ``copies`` of each.
    """
    link_counts = store(drop_incomplete_links(links).groupBy("src", "dst").count()).df
    numbered = SlicedOrder(["sort_hash", "src"], ["dst"]).number(
        with_sort_hash(link_counts, ["src"]), "position"
    )
    parts = aggregate_with_sort_hash(
        numbered.withColumn("part_no", F.expr(f"(position - 1) div {length} + 1")),
        ["src", "part_no"],
        F.sort_array(F.collect_list(F.struct("dst", "count"))).alias("counted"),
    )
    return parts.selectExpr(
        "src", "part_no", "counted.dst AS links", "counted.count AS copies"
    )


def page_degrees(links: DataFrame) -> DataFrame:
    """Count each page's distinct in-links, out-links and mutual links; classify it as dangling, unlinked or inner."""
    pairs = (
        drop_incomplete_links(links)
        .groupBy(
            F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
        )
        .agg(
            F.expr("bool_or(src <= dst) AS upward"),
            F.expr("bool_or(src > dst) AS downward"),
        )
    )
    endpoints = pairs.selectExpr(
        "stack(2, low, upward, downward, high, downward, upward) AS (node, leaves, enters)"
    )
    return (
        endpoints.groupBy("node")
        .agg(
            F.expr("count_if(enters) AS in_degree"),
            F.expr("count_if(leaves) AS out_degree"),
            F.expr("count_if(enters AND leaves) AS n_mutual"),
        )
        .withColumn(
            "node_kind",
            F.expr(
                "CASE WHEN out_degree = 0 THEN 'dangling' WHEN in_degree = 0 THEN 'unlinked' ELSE 'inner' END"
            ),
        )
    )


def degree_distribution(links: DataFrame) -> DataFrame:
    """Return the page count per direction and degree, and the share of edges at that degree or higher."""
    counts = (
        page_degrees(links)
        .selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("n_nodes"))
    )
    # A graph with m edges has at most about sqrt(2m) distinct degrees, so the window partitions stay small.
    window = Window.partitionBy("direction")
    edge_count = F.sum(F.col("degree") * F.col("n_nodes"))
    return counts.withColumn(
        "edge_share",
        edge_count.over(window.orderBy(F.desc("degree"))) / edge_count.over(window),
    )


def summarize_links(links: DataFrame) -> DataFrame:
    """Return one row of counts, data quality metrics and maximum degrees, computed in a single scan."""
    pairs = (
        links.groupBy("src", "dst")
        .count()
        .withColumn("is_edge", F.expr("src IS NOT NULL AND dst IS NOT NULL"))
    )
    endpoints = pairs.selectExpr(
        "stack(2, if(is_edge, src, NULL), true, if(is_edge, dst, NULL), false) AS (node, is_src)",
        "count",
        "is_edge",
        "src = dst AS is_self_link",
    )
    # Rows with a null endpoint are grouped under the null node.
    node_stats = endpoints.groupBy("node").agg(
        F.expr("sum(if(is_src, count, 0)) AS n_rows"),
        F.expr("count_if(is_edge AND is_src) AS out_degree"),
        F.expr("count_if(is_edge AND NOT is_src) AS in_degree"),
        F.expr("count_if(is_self_link AND is_src) AS n_self_links"),
    )
    metrics = {
        "n_rows": "sum(n_rows)",
        "n_null_rows": "sum(if(node IS NULL, n_rows, 0))",
        "n_edges": "sum(out_degree)",
        "n_repeats": "sum(if(node IS NULL, 0, n_rows - out_degree))",
        "n_self_links": "sum(n_self_links)",
        "n_nodes": "count(node)",
        "n_dangling": "count_if(node IS NOT NULL AND out_degree = 0)",
        "n_unlinked": "count_if(node IS NOT NULL AND in_degree = 0)",
        "max_in_degree": "max(in_degree)",
        "max_out_degree": "max(out_degree)",
    }
    return node_stats.selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in metrics.items())
    )


def _links_with_sites(links: DataFrame) -> DataFrame:
    """Return the distinct links whose endpoints both have a site, adding ``src_site`` and ``dst_site``."""
    url_links = links.filter(
        F.col("src").contains("://") & F.col("dst").contains("://")
    )
    return distinct_links(url_links).withColumns(
        {f"{end}_site": extract_site(F.col(end)) for end in ("src", "dst")}
    )


def cross_site_links(links: DataFrame) -> DataFrame:
    """Return site-level links (``src``, ``dst``) between different sites; ``weight`` counts the distinct page links."""
    cross_site = _links_with_sites(links).filter("src_site != dst_site")
    return (
        cross_site.groupBy("src_site", "dst_site").count().toDF("src", "dst", "weight")
    )


def site_matrix(links: DataFrame) -> DataFrame:
    """Count the links, source pages, target pages and reverse links for each ordered pair of sites."""
    matrix = (
        _links_with_sites(links)
        .selectExpr(
            "src_site", "dst_site", "stack(2, src, true, dst, false) AS (page, is_src)"
        )
        .groupBy("src_site", "dst_site", "page", "is_src")
        .count()
        .groupBy("src_site", "dst_site")
        .agg(
            F.expr("sum(if(is_src, count, 0)) AS n_edges"),
            F.expr("count_if(is_src) AS n_sources"),
            F.expr("count_if(NOT is_src) AS n_targets"),
        )
    )
    site_pair_window = Window.partitionBy(
        F.least("src_site", "dst_site"), F.greatest("src_site", "dst_site")
    )
    forward_count = F.expr("if(src_site = dst_site, 0, n_edges)")
    return matrix.withColumn(
        "n_back_edges", F.sum("n_edges").over(site_pair_window) - forward_count
    )


def diff_links(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the links present in only one of the two tables, with ``change_kind`` 'added' or 'removed'."""
    tagged = old.selectExpr("src", "dst", "false AS is_new").unionByName(
        new.selectExpr("src", "dst", "true AS is_new")
    )
    return (
        drop_incomplete_links(tagged)
        .groupBy("src", "dst")
        .agg(
            F.expr("bool_or(is_new) AS in_new"), F.expr("bool_or(NOT is_new) AS in_old")
        )
        .filter("in_new != in_old")
        .selectExpr("src", "dst", "if(in_new, 'added', 'removed') AS change_kind")
    )


def hash_partition_cuts(
    links: DataFrame, worker_counts: Sequence[int] = (2, 4)
) -> DataFrame:
    """Count each shard's edges and cut edges when pages are hash-partitioned by URL or by site."""

    def hash_endpoints(scheme: str, key_fn: Callable[[Column], Column]) -> Column:
        hashes = (
            F.crc32(key_fn(F.col(end)).cast("binary")).alias(f"{end}_hash")
            for end in ("src", "dst")
        )
        return F.struct(F.lit(scheme).alias("scheme"), *hashes)

    key_fns = {
        "url": lambda name: name,
        "site": lambda name: F.coalesce(extract_site(name), name),
    }
    workers = F.explode(F.lit(list(worker_counts))).alias("workers")
    sharded_edges = (
        distinct_links(links)
        .select(
            F.inline(
                F.array(
                    *(
                        hash_endpoints(scheme, key_fn)
                        for scheme, key_fn in key_fns.items()
                    )
                )
            )
        )
        .select("*", workers)
        .withColumn("shard", F.expr("int(src_hash % workers)"))
        .selectExpr(
            "scheme", "workers", "shard", "dst_hash % workers != shard AS is_cut"
        )
    )
    all_shards = (
        links.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(key_fns))).alias("scheme"))
        .select("scheme", workers)
        .selectExpr("*", "explode(sequence(0, workers - 1)) AS shard")
    )
    return (
        sharded_edges.unionByName(all_shards, allowMissingColumns=True)
        .groupBy("scheme", "workers", "shard")
        .agg(
            F.count("is_cut").alias("n_edges"),
            F.count_if("is_cut").alias("n_cut_edges"),
        )
    )
