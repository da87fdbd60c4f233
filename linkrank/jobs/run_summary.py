"""Jobs that summarize the run times in a result store."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.run_times import (
    DEFAULT_GRID,
    ConfigGrid,
    compute_mean_times,
    build_time_series,
    compute_timer_status,
)
from linkrank.plans.scratch import store
from linkrank.sources.folders import write_and_read_back
from linkrank.sources.run_store import scan_store

log = logging.getLogger(__name__)

PROBLEM_DESCRIPTIONS = {
    "no_folder": "are missing",
    "no_data_file": "have no data file",
    "unreadable": "could not be read",
    "not_a_number": "hold no number",
}


@dataclass(frozen=True)
class RunSummary:
    """Mean run times per configuration, and the timer folders without a valid sample.

    ``problems`` holds the failed rows from ``compute_timer_status``, with an added ``folder`` column.
    """

    means: DataFrame
    problems: DataFrame


def summarize_files(files: DataFrame, grid: ConfigGrid = DEFAULT_GRID) -> RunSummary:
    """Average the run times in a result store's file inventory. Invalid timer folders are reported and skipped."""
    status_df = compute_timer_status(files, grid)
    problem_counts = {
        problem: F.count_if(F.col("status") == problem)
        for problem in PROBLEM_DESCRIPTIONS
    }
    means = store(
        compute_mean_times(status_df, grid, **problem_counts),
        **{name: F.sum(name) for name in ["n_samples", *PROBLEM_DESCRIPTIONS]},
    )
    for problem, description in PROBLEM_DESCRIPTIONS.items():
        if means.stats[problem]:
            log.warning(
                "%d of %d timer folders %s",
                means.stats[problem],
                sum(means.stats.values()),
                description,
            )
    folder = F.format_string(
        "%s/%s/%s/timer/timer-%dworkers", "job", "execution", "partitioning", "workers"
    )
    return RunSummary(
        means.df.drop(*PROBLEM_DESCRIPTIONS),
        status_df.filter("status != 'ok'").withColumn("folder", folder),
    )


def summarize_folder(
    spark: SparkSession, root: str, grid: ConfigGrid = DEFAULT_GRID
) -> RunSummary:
    """Scan the directory tree under ``root`` and summarize it with ``summarize_files``."""
    return summarize_files(store(scan_store(spark, root, timers_only=True)).df, grid)


def save_summary(
    spark: SparkSession,
    root: str,
    output_dir: str,
    grid: ConfigGrid = DEFAULT_GRID,
    timers_only: bool = False,
) -> RunSummary:
    """Scan the directory tree under ``root`` once and write the results as Parquet tables to a new ``output_dir``.

    ``run_files.parquet`` lists every file, so ``output_dir`` can be used as the data directory for all run reports.
    ``run_time_means.parquet``, ``run_time_series.parquet`` and ``timer_problems.parquet`` contain the summary.
    """
    inventory = store(scan_store(spark, root, timers_only))
    inventory.df.filter(~F.col("file_path").endswith("/")).write.parquet(
        f"{output_dir}/run_files.parquet"
    )
    summary = summarize_files(inventory.df, grid)
    means = write_and_read_back(summary.means, f"{output_dir}/run_time_means.parquet")
    build_time_series(means).write.parquet(f"{output_dir}/run_time_series.parquet")
    problems = write_and_read_back(
        summary.problems, f"{output_dir}/timer_problems.parquet"
    )
    inventory.discard()
    return RunSummary(means, problems)
