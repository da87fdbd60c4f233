"""Queries on recorded PageRank runs: run times, completeness and saved ranks."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs.run_summary import summarize_files
from linkrank.models.run_time import fit_run_times
from linkrank.operators import run_times, saved_ranks
from linkrank.operators.rank_correlation import compute_job_correlation
from linkrank.sources.rank_files import split_saved_lines
from linkrank.sources.tables import read_table


def _read_timed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_times.extract_timed_runs(read_table(spark, data_dir, "run_files"))


def _read_saved_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks, _ = split_saved_lines(read_table(spark, data_dir, "saved_rank_lines"))
    return ranks


def run_time_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean run time per job, partitioning and worker count, including combinations with no samples."""
    return summarize_files(read_table(spark, data_dir, "run_files")).means


def run_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one series of mean run time by worker count for each job and partitioning, for plotting."""
    return run_times.build_time_series(run_time_summary_job(spark, data_dir))


def run_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the executions of each job, numbered in name order."""
    return run_times.list_executions(read_table(spark, data_dir, "run_files"))


def timer_folder_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed time in each expected timer folder, or the reason it is missing."""
    return run_times.compute_timer_status(read_table(spark, data_dir, "run_files"))


def run_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that did not finish writing and should be rerun."""
    return run_times.find_incomplete_runs(read_table(spark, data_dir, "run_files"))


def run_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speedup of each worker count relative to a single worker."""
    return run_times.compute_speedups(_read_timed_runs(spark, data_dir))


def run_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly median run time of each configuration and its week-over-week change."""
    return run_times.compute_weekly_trend(_read_timed_runs(spark, data_dir))


def partitioning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run time saved by partitioning by URL."""
    return run_times.compute_partitioning_savings(_read_timed_runs(spark, data_dir))


def job_time_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the run times of the two rank jobs for each partitioning and worker count."""
    return run_times.compute_job_time_ratios(_read_timed_runs(spark, data_dir))


def run_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose elapsed time is an outlier for their configuration."""
    return run_times.find_outlier_runs(_read_timed_runs(spark, data_dir))


def run_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a run time model with fixed, parallel and per-worker terms."""
    return fit_run_times(_read_timed_runs(spark, data_dir))


def saved_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all runs of each execution saved the same ranks."""
    return saved_ranks.check_run_agreement(_read_saved_ranks(spark, data_dir))


def saved_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose saved rank at least doubled or halved between executions."""
    return saved_ranks.find_rank_movers(_read_saved_ranks(spark, data_dir))


def saved_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau between the two jobs' ranks, to show whether the jobs are interchangeable."""
    return compute_job_correlation(_read_saved_ranks(spark, data_dir))
