"""Checks across the saved ranks of multiple runs, as parsed by ``sources.rank_files.split_saved_lines``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.text import extract_match
from linkrank.sources.run_store import EXECUTION_MARKER


def check_run_agreement(saved_ranks: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Count, per execution, the pages that are missing from a run, duplicated in one, or ranked inconsistently."""
    execution_key = ["job", "execution"]
    # Add a sentinel page with a null ``src`` to every run, so its run count equals the execution's total.
    lines = saved_ranks.withColumn("src", F.explode(F.array("src", F.lit(None))))
    per_run_stats = lines.groupBy(*execution_key, "src", "partitioning", "workers").agg(
        F.count("*").alias("n_lines"),
        F.min("rank").alias("low"),
        F.max("rank").alias("high"),
    )
    page_stats = per_run_stats.groupBy(*execution_key, "src").agg(
        F.count("*").alias("in_runs"),
        F.max("n_lines").alias("n_lines"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    exceeds_tolerance = (
        F.expr("high - low") > F.expr("greatest(abs(low), abs(high))") * tolerance
    )
    is_page = F.col("src").isNotNull()
    counts_by_coverage = page_stats.groupBy(*execution_key, "in_runs").agg(
        F.count_if(is_page).alias("n_nodes"),
        F.count_if(is_page & (F.col("n_lines") > 1)).alias("n_repeated"),
        F.count_if(is_page & exceeds_tolerance).alias("n_differing"),
    )
    return counts_by_coverage.groupBy(*execution_key).agg(
        F.expr("max(in_runs) AS n_runs"),
        F.expr("sum(n_nodes) AS n_nodes"),
        F.expr("sum(n_nodes) - max_by(n_nodes, in_runs) AS n_missing"),
        F.expr("sum(n_repeated) AS n_repeated"),
        F.expr("sum(n_differing) AS n_differing"),
    )


def find_rank_movers(saved_ranks: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find pages whose rank rose or fell by at least ``factor`` since the last numbered execution that ranked them."""
    execution_no = extract_match("execution", rf"\A{EXECUTION_MARKER}([0-9]{{1,9}})\z")
    ranks = (
        saved_ranks.filter("rank > 0")
        .groupBy("job", "src", execution_no.cast("bigint").alias("execution_no"))
        .agg(F.max("rank").alias("rank"))
        .filter("execution_no IS NOT NULL")
    )
    # Duplicates are aggregated above, so each window partition has one row per execution.
    history_window = Window.partitionBy("job", "src").orderBy("execution_no")
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    return ranks.withColumns(
        {
            "previous_no": F.lag("execution_no").over(history_window),
            "previous_rank": F.lag("rank").over(history_window),
        }
    ).filter((rank >= previous_rank * factor) | (rank * factor <= previous_rank))
