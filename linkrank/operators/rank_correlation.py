"""Exact Kendall's tau between two rankings, computed without enumerating pairs.

Pages get one row number ordered by the first ranking with ties broken by the second, and another ordered the other
way round. A pair is discordant if and only if the two row numbers order it oppositely. Both orderings are split into
blocks. Pairs within a block are counted locally by one task; all other pairs are derived from the page count of each
cell in the resulting grid of blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.plans.ordering import choose_group_order
from linkrank.plans.scratch import store
from linkrank.plans.skew import compute_rows_per_salt
from linkrank.sources.run_store import DISTINCT_JOB, MULTI_JOB


def _count_inversions_within_blocks(
    pages: DataFrame, block_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Count the inversions ``n`` of ``value_col``, sorted by ``order_col``, per ``execution`` and ``block_col``."""

    def count_inversions(block: pa.Table) -> pa.Table:
        values = np.unique(
            block.sort_by(order_col)[value_col].to_numpy(), return_inverse=True
        )[1]
        n_inversions = 0
        # Count each pair at its most significant differing bit. Earlier passes made equal prefixes contiguous.
        for bit in reversed(range(int(values.max()).bit_length())):
            is_set = (values >> bit) & 1
            prefixes = values >> (bit + 1)
            set_before = np.cumsum(is_set) - is_set
            n_inversions += int(
                (set_before - set_before[np.searchsorted(prefixes, prefixes)])[
                    is_set == 0
                ].sum()
            )
            values = values[np.argsort(values >> bit, kind="stable")]
        return pa.table({"execution": block["execution"][:1], "n": [n_inversions]})

    blocks = pages.select("execution", block_col, order_col, value_col).groupBy(
        "execution", block_col
    )
    return blocks.applyInArrow(count_inversions, "execution string, n bigint")


def _count_inversions_across_cells(pages: DataFrame) -> DataFrame:
    """Count, per grid cell, the pairs ``n`` between its pages and pages in an earlier row and a later column."""
    cell_counts = pages.groupBy("execution", "grid_row", "grid_column").count()
    row_window = Window.partitionBy("execution", "grid_row").orderBy(
        F.desc("grid_column")
    )
    # Fill gaps: each cell also emits a record for every empty cell directly before it in its grid row.
    filled_cells = cell_counts.select(
        "*",
        F.sum("count").over(row_window).alias("from_here"),
        F.sequence(
            F.lead("grid_column", default=-1).over(row_window) + 1, "grid_column"
        ).alias("columns"),
    ).withColumn("at", F.explode("columns"))
    cell_size = F.expr("if(at = grid_column, count, 0)")
    earlier_rows = (
        Window.partitionBy("execution", "at")
        .orderBy("grid_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return filled_cells.select(
        "execution",
        (cell_size * F.sum(F.col("from_here") - cell_size).over(earlier_rows)).alias(
            "n"
        ),
    )


def _count_tied_pairs(pages: DataFrame, output_col: str, *rank_cols: str) -> DataFrame:
    return (
        pages.groupBy("execution", *rank_cols)
        .agg(F.expr(f"count(1) * (count(1) - 1) div 2 AS {output_col}"))
        .drop(*rank_cols)
    )


def compute_job_correlation(
    saved_ranks: DataFrame, jobs: tuple[str, str] = (MULTI_JOB, DISTINCT_JOB)
) -> DataFrame:
    """Compute the rank correlation of two jobs per ``execution``, over the ``n_pages`` ranked by both.

    Each page uses its maximum rank within a job. ``n_concordant`` and ``n_discordant`` count the pairs in the same
    and in opposite order; a pair tied in either job counts as neither. ``kendall_tau`` is tau-b, and is null if a
    job gives all pages the same rank.
    """
    max_ranks = (
        F.max(F.when(F.col("job") == job, F.col("rank"))).alias(name)
        for job, name in zip(jobs, "xy")
    )
    common_pages = store(
        saved_ranks.groupBy("execution", "src")
        .agg(*max_ranks)
        .dropna(subset=["x", "y"])
    )
    block_size = compute_rows_per_salt(saved_ranks.sparkSession, common_pages.rows)
    numbered = common_pages.df
    for name, order_cols in {
        "by_x": ["x", "y", "src"],
        "by_y": ["y", "x", "src"],
    }.items():
        numbered = choose_group_order(
            ["execution"], order_cols, large_groups=common_pages.rows > block_size
        ).number(numbered, name)
    grid_exprs = (
        f"(by_x - 1) div {block_size} AS grid_row",
        f"(by_y - 1) div {block_size} AS grid_column",
    )
    pages = store(
        numbered.selectExpr("execution", "x", "y", "by_x", "by_y", *grid_exprs)
    ).df
    counts = pages.groupBy("execution").agg(F.count("*").alias("n_pages"))
    for partial_counts in (
        _count_inversions_within_blocks(pages, "grid_row", "by_x", "by_y"),
        _count_inversions_within_blocks(pages, "grid_column", "by_y", "grid_row"),
        _count_inversions_across_cells(pages),
        _count_tied_pairs(pages, "tied_x", "x"),
        _count_tied_pairs(pages, "tied_y", "y"),
        _count_tied_pairs(pages, "tied_both", "x", "y"),
    ):
        counts = counts.unionByName(partial_counts, allowMissingColumns=True)
    totals = counts.groupBy("execution").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    return totals.selectExpr(
        "*", "n_pages * (n_pages - 1) div 2 AS n_pairs"
    ).selectExpr(
        "execution",
        "n_pages",
        "n_pairs - tied_x - tied_y + tied_both - n AS n_concordant",
        "n AS n_discordant",
        "try_divide(n_concordant - n, sqrt(double(n_pairs - tied_x) * (n_pairs - tied_y))) AS kendall_tau",
    )
