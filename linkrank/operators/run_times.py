"""Reports on the runs in a result store.

``files`` is the store as a table of ``file_path``, ``file_text`` and ``modified_at``, such as an
inventory export or the result of ``linkrank.sources.run_store.scan_store``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.clock import utc_week_start
from linkrank.functions.text import parse_number
from linkrank.plans.ordering import SlicedOrder, exact_median
from linkrank.plans.scratch import store
from linkrank.plans.skew import HotKeys, salted_join
from linkrank.plans.tuning import aggregate_with_sort_hash, with_columns_no_pushdown
from linkrank.sources.folders import SUCCESS_MARKER
from linkrank.sources.run_store import (
    URL_PARTITIONING,
    DATA_FILE_MARKER,
    DISTINCT_JOB,
    EXECUTION_MARKER,
    JOBS,
    MULTI_JOB,
    NO_URL_PARTITIONING,
    PARTITIONINGS,
    RUN_KEY,
    select_run_files,
)

CONFIG_KEY = ("job", "partitioning", "workers")


@dataclass(frozen=True)
class ConfigGrid:
    """The expected configurations in a store: each job, with both partitionings and 1 to ``max_workers`` workers."""

    jobs: Sequence[str] = JOBS
    max_workers: int = 4

    def __post_init__(self) -> None:
        if not self.jobs or self.max_workers < 1:
            raise ValueError("a grid needs at least one job and one worker")

    @property
    def size(self) -> int:
        return len(self.jobs) * len(PARTITIONINGS) * self.max_workers


DEFAULT_GRID = ConfigGrid()


def _select_execution_files(files: DataFrame, jobs: Sequence[str]) -> DataFrame:
    """Select the files that belong to an execution of one of ``jobs``, adding ``job`` and ``execution`` columns."""
    segments = F.split("file_path", "/", 3)
    return (
        files.filter(F.col("file_path").contains(EXECUTION_MARKER))
        .withColumns({"job": F.get(segments, 0), "execution": F.get(segments, 1)})
        .filter(F.col("job").isin(*jobs))
    )


def _cross_join_settings(df: DataFrame, grid: ConfigGrid) -> DataFrame:
    """Repeat each row for every ``partitioning`` and number of ``workers``."""
    return df.withColumn(
        "partitioning", F.explode(F.lit(list(PARTITIONINGS)))
    ).withColumn("workers", F.explode(F.sequence(F.lit(1), F.lit(grid.max_workers))))


def list_executions(files: DataFrame, jobs: Sequence[str] = JOBS) -> DataFrame:
    """List each job's executions, numbered in name order, with their file count and last modification time."""
    executions = (
        _select_execution_files(files, jobs)
        .groupBy("job", "execution")
        .agg(F.count("*").alias("n_files"), F.max("modified_at").alias("last_modified"))
    )
    numbered = SlicedOrder(["job"], ["execution"]).number(executions, "sort_no")
    return numbered.select("job", "execution", "sort_no", "n_files", "last_modified")


def _is_data_file() -> Column:
    return F.col("file_path").contains(DATA_FILE_MARKER)


def extract_timer_readings(files: DataFrame) -> DataFrame:
    """Parse each timer folder's last data file into ``chosen_path``, ``modified_at``, ``readable``, ``elapsed_seconds``.

    A run writes its elapsed time to its last part file in name order. If that file does not contain a number,
    there is no fallback to another file.
    """
    reading = F.struct(
        F.col("file_path").alias("chosen_path"),
        "modified_at",
        F.col("file_text").isNotNull().alias("readable"),
        parse_number(F.col("file_text")).alias("elapsed_seconds"),
    )
    timer_files = with_columns_no_pushdown(
        select_run_files(files).filter("is_timer"),
        reading=F.when(_is_data_file(), reading),
    )
    return aggregate_with_sort_hash(
        timer_files, RUN_KEY, F.max("reading").alias("last")
    ).select(*RUN_KEY, "last.*")


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep the timer readings that belong to an execution and have a numeric elapsed time."""
    return readings.filter(
        F.col("execution").contains(EXECUTION_MARKER)
        & F.col("elapsed_seconds").isNotNull()
    )


def extract_timed_runs(files: DataFrame) -> DataFrame:
    """Return the ``RUN_KEY`` columns, ``modified_at`` and ``elapsed_seconds`` for each run with a recorded time."""
    return filter_valid_readings(
        extract_timer_readings(files.filter(_is_data_file()))
    ).select(*RUN_KEY, "modified_at", "elapsed_seconds")


def compute_timer_status(
    files: DataFrame, grid: ConfigGrid = DEFAULT_GRID
) -> DataFrame:
    """Return each execution's expected timer folders, with the elapsed time or the reason it is missing."""
    expected_runs = _cross_join_settings(
        _select_execution_files(files, grid.jobs).select("job", "execution").distinct(),
        grid,
    )
    status = (
        F.when(F.col("found").isNull(), "no_folder")
        .when(F.col("chosen_path").isNull(), "no_data_file")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("elapsed_seconds").isNull(), "not_a_number")
        .otherwise("ok")
    )
    readings = extract_timer_readings(files).withColumn("found", F.lit(True))
    return expected_runs.join(readings, list(RUN_KEY), "left").select(
        *RUN_KEY, "chosen_path", status.alias("status"), "elapsed_seconds"
    )


def compute_mean_times(
    timer_status: DataFrame, grid: ConfigGrid = DEFAULT_GRID, **extra_aggregates: Column
) -> DataFrame:
    """Compute the mean time of every configuration, including those without samples.

    Takes the output of ``compute_timer_status``. ``extra_aggregates`` are additional aggregates over the timer
    folders of each configuration.
    """
    aggregates = {
        "n_samples": F.count("elapsed_seconds"),
        "mean_seconds": F.avg("elapsed_seconds"),
        **extra_aggregates,
    }
    jobs = timer_status.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(grid.jobs))).alias("job")
    )
    return (
        timer_status.unionByName(
            _cross_join_settings(jobs, grid), allowMissingColumns=True
        )
        .groupBy(*CONFIG_KEY)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )


def build_time_series(mean_times: DataFrame) -> DataFrame:
    """Collect the worker counts that have samples, and their mean times, per job and partitioning.

    Takes the output of ``compute_mean_times``.
    """
    point = F.when(F.col("n_samples") > 0, F.struct("workers", "mean_seconds"))
    series = mean_times.groupBy("job", "partitioning").agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    return series.select("job", "partitioning", "points.workers", "points.mean_seconds")


def find_incomplete_runs(files: DataFrame) -> DataFrame:
    """Find runs whose output folder or timer folder is missing its success marker."""
    is_success_marker = F.col("file_name").eqNullSafe(SUCCESS_MARKER)
    is_timer = F.col("is_timer")
    return (
        select_run_files(files)
        .filter(F.col("execution").contains(EXECUTION_MARKER))
        .groupBy(*RUN_KEY)
        .agg(
            F.bool_or(is_success_marker & ~is_timer).alias("output_done"),
            F.bool_or(is_success_marker & is_timer).alias("timer_done"),
        )
        .filter("NOT (output_done AND timer_done)")
    )


def compute_speedups(runs: DataFrame) -> DataFrame:
    """Compute each configuration's mean and median time, and its speedup and efficiency relative to one worker.

    Takes the output of ``extract_timed_runs``.
    """
    stored_runs = store(runs)
    means = stored_runs.df.groupBy(*CONFIG_KEY).agg(
        F.count("*").alias("n_runs"), F.avg("elapsed_seconds").alias("mean_seconds")
    )
    medians = exact_median(
        stored_runs.df,
        CONFIG_KEY,
        "elapsed_seconds",
        "median_seconds",
        n_rows=stored_runs.rows,
    )
    baseline_seconds = F.expr("max(if(workers = 1, mean_seconds, NULL))").over(
        Window.partitionBy("job", "partitioning")
    )
    return (
        means.join(medians, list(CONFIG_KEY))
        .withColumn("speedup", F.try_divide(baseline_seconds, "mean_seconds"))
        .withColumn("efficiency", F.expr("speedup / workers"))
    )


def compute_weekly_trend(runs: DataFrame) -> DataFrame:
    """Compute the median time per configuration and UTC week, to detect performance regressions.

    Takes the output of ``extract_timed_runs``. ``change`` is relative to the most recent earlier week with runs;
    it is null if there is no such week or its median is 0.
    """
    week_start = utc_week_start(F.col("modified_at")).alias("week_start")
    weekly_runs = store(runs.select(*CONFIG_KEY, week_start, "elapsed_seconds"))
    group_cols = [*CONFIG_KEY, "week_start"]
    weekly_medians = exact_median(
        weekly_runs.df,
        group_cols,
        "elapsed_seconds",
        "median_seconds",
        total="n_runs",
        n_rows=weekly_runs.rows,
    )
    # Window partitions stay small: each configuration has one row per week.
    previous_median = F.lag("median_seconds").over(
        Window.partitionBy(*CONFIG_KEY).orderBy("week_start")
    )
    return weekly_medians.withColumn(
        "change", F.try_divide("median_seconds", previous_median) - 1
    )


def _elapsed_seconds_where(column: str, value: str) -> Column:
    return F.max(F.when(F.col(column) == value, F.col("elapsed_seconds")))


def compute_partitioning_savings(runs: DataFrame) -> DataFrame:
    """Summarize the seconds saved by URL partitioning, comparing runs within the same execution.

    Takes the output of ``extract_timed_runs``.
    """
    saving = _elapsed_seconds_where(
        "partitioning", NO_URL_PARTITIONING
    ) - _elapsed_seconds_where("partitioning", URL_PARTITIONING)
    pairs = (
        runs.groupBy("job", "execution", "workers")
        .agg(saving.alias("saving"))
        .filter("saving IS NOT NULL")
    )
    return pairs.groupBy("job", "workers").agg(
        F.expr("count(1) AS n_pairs"),
        F.expr("count_if(saving > 0) AS n_faster"),
        F.expr("avg(saving) AS mean_saving"),
        F.expr("stddev_samp(saving) / sqrt(count(1)) AS std_error"),
    )


def compute_job_time_ratios(runs: DataFrame) -> DataFrame:
    """Compare the multigraph job's elapsed time with the distinct job's within the same execution.

    Takes the output of ``extract_timed_runs``.
    """
    group_cols = ["partitioning", "workers"]
    pairs = store(
        runs.groupBy("execution", *group_cols)
        .agg(
            _elapsed_seconds_where("job", MULTI_JOB).alias("multi"),
            _elapsed_seconds_where("job", DISTINCT_JOB).alias("once"),
        )
        .filter("multi > 0 AND once > 0")
        .selectExpr(
            *group_cols, "multi < once AS multi_faster", "multi / once AS ratio"
        )
    )
    counts = pairs.df.groupBy(*group_cols).agg(
        F.count("*").alias("n_pairs"),
        F.count_if("multi_faster").alias("n_multi_faster"),
    )
    return counts.join(
        exact_median(pairs.df, group_cols, "ratio", "median_ratio", n_rows=pairs.rows),
        group_cols,
    )


def find_outlier_runs(runs: DataFrame, mad_threshold: float = 5) -> DataFrame:
    """Find runs more than ``mad_threshold`` median absolute deviations (MAD) from their configuration's median.

    Takes the output of ``extract_timed_runs``.
    """
    stored_runs = store(runs)
    hot_keys = HotKeys.of(stored_runs, CONFIG_KEY)

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        medians = store(
            exact_median(df, CONFIG_KEY, value_col, output_col, n_rows=stored_runs.rows)
        )
        return salted_join(df, medians.df, CONFIG_KEY, hot=hot_keys)

    deviations = with_median(
        stored_runs.df, "elapsed_seconds", "median_seconds"
    ).withColumn("distance", F.expr("abs(elapsed_seconds - median_seconds)"))
    return (
        with_median(deviations, "distance", "median_deviation")
        .filter(F.col("distance") > F.col("median_deviation") * mad_threshold)
        .select(*RUN_KEY, "elapsed_seconds", "median_seconds", "median_deviation")
    )
