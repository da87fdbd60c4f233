"""Reports on a table of ranks (``src``, ``rank``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.text import extract_site
from linkrank.plans.ordering import SlicedOrder
from linkrank.plans.scratch import store

# Floating-point sums vary slightly between runs, so ranks that are equal after rounding are treated as ties.
TIE_DECIMALS = 6

# Bounds the quantile error at 1/2,000 of a site's page count.
QUANTILE_ACCURACY = 2_000


def _rank_desc_order() -> list[Column]:
    return [F.round("rank", TIE_DECIMALS).desc(), F.col("src")]


def _with_site(ranks: DataFrame) -> DataFrame:
    return ranks.withColumn("site", extract_site(F.col("src")))


def get_top_pages(ranks: DataFrame, links: DataFrame, limit: int = 100) -> DataFrame:
    """Return the highest-ranked pages with their ``place`` and in-degree (distinct linking pages in ``links``)."""
    top_ranks = ranks.orderBy(*_rank_desc_order()).limit(limit)
    top_pages = store(
        top_ranks.withColumn(
            "place", F.row_number().over(Window.orderBy(*_rank_desc_order()))
        )
    ).df
    # Broadcast at most ``limit`` page names to filter the links without a shuffle.
    inbound_links = links.join(
        F.broadcast(top_pages.selectExpr("src AS dst")), "dst", "left_semi"
    )
    in_degrees = inbound_links.groupBy("dst").agg(
        F.count_distinct("src").alias("in_degree")
    )
    return top_pages.join(
        in_degrees.withColumnRenamed("dst", "src"), "src", "left"
    ).selectExpr("src", "place", "rank", "coalesce(in_degree, 0) AS in_degree")


def get_top_pages_by_site(ranks: DataFrame, limit: int = 3) -> DataFrame:
    """Return the highest-ranked pages of each site. Each task applies the limit locally before the shuffle."""
    place = F.row_number().over(Window.partitionBy("site").orderBy(*_rank_desc_order()))
    ranked_pages = (
        _with_site(ranks).filter("site IS NOT NULL").withColumn("place", place)
    )
    return ranked_pages.filter(F.col("place") <= limit).select(
        "site", "place", "src", "rank"
    )


def compute_site_totals(ranks: DataFrame) -> DataFrame:
    """Compute each site's page count, rank sum, maximum rank and share of the total rank.

    The total includes pages without a site.
    """
    site_totals = store(
        _with_site(ranks)
        .groupBy("site")
        .agg(
            F.count("*").alias("n_pages"),
            F.sum("rank").alias("rank_sum"),
            F.max("rank").alias("rank_max"),
        ),
        total=F.sum("rank_sum"),
    )
    share = F.col("rank_sum") / (site_totals.stats["total"] or 1.0)
    return site_totals.df.filter("site IS NOT NULL").withColumn("rank_share", share)


def estimate_site_quantiles(ranks: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each site's ranks using mergeable quantile sketches."""
    quantiles = F.percentile_approx("rank", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _with_site(ranks)
        .filter("site IS NOT NULL")
        .groupBy("site")
        .agg(F.count("*").alias("n_pages"), quantiles.alias("quantiles"))
        .selectExpr(
            "site",
            "n_pages",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def compute_concentration_bands(ranks: DataFrame, n_bands: int = 100) -> DataFrame:
    """Split pages into equal-sized bands by descending rank and return each band's range and cumulative rank share."""
    numbered = SlicedOrder([], ["descending", "tie_break"]).number(
        ranks.selectExpr("rank", "-rank AS descending", "xxhash64(src) AS tie_break"),
        "place",
        total="n_pages",
    )
    band_stats = numbered.groupBy(
        F.expr(f"int({n_bands} * (place - 1) div n_pages + 1) AS band")
    ).agg(
        F.count("*").alias("n_nodes"),
        F.min("rank").alias("rank_min"),
        F.max("rank").alias("rank_max"),
        F.sum("rank").alias("rank_sum"),
    )
    # Unpartitioned windows are safe here because there is only one row per band.
    cumulative_window = Window.orderBy("band")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("rank_sum").over(cumulative_window) / F.sum("rank_sum").over(
        total_window
    )
    return band_stats.withColumn("cumulative_share", share).drop("rank_sum")
