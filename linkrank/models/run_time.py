"""A cost model of run time: ``fixed + parallel / workers + per_worker * workers``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SERIES_KEYS = ("job", "partitioning")


def fit_run_times(runs: DataFrame) -> DataFrame:
    """Fit the cost model by least squares for each job and partitioning with at least three distinct worker counts.

    ``runs`` is the output of ``extract_timed_runs``. Runs with the same worker count are averaged and weighted by
    the number of runs, which gives the same fit from only a few rows. The terms are orthogonalized with modified
    Gram-Schmidt, which, unlike the normal equations, stays accurate when worker counts are large and close together.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS)

    def projection_coefficient(target: str, term: str) -> Column:
        weighted_term = F.col("n_runs") * F.col(term)
        return F.sum(weighted_term * F.col(target)).over(series_window) / F.sum(
            weighted_term * F.col(term)
        ).over(series_window)

    points = (
        runs.groupBy(*_SERIES_KEYS, "workers")
        .agg(F.count("*").alias("n_runs"), F.avg("elapsed_seconds").alias("seconds"))
        .withColumn("n_points", F.count("*").over(series_window))
        .filter("n_points >= 3")
        .selectExpr(
            "*",
            "1D AS constant",
            "double(workers) AS linear",
            "1D / workers AS inverse",
        )
    )
    columns = ["constant", "linear", "inverse", "seconds"]
    for index, term in enumerate(columns[:-1]):
        remaining = columns[index + 1 :]
        points = points.withColumns(
            {
                f"{name}_on_{term}": projection_coefficient(name, term)
                for name in remaining
            }
        )
        points = points.withColumns(
            {name: F.expr(f"{name} - {name}_on_{term} * {term}") for name in remaining}
        )
    parallel = F.col("seconds_on_inverse")
    per_worker = F.col("seconds_on_linear") - parallel * F.col("inverse_on_linear")
    variable = parallel * F.col("inverse_on_constant") + per_worker * F.col(
        "linear_on_constant"
    )
    fixed = F.col("seconds_on_constant") - variable
    return points.groupBy(*_SERIES_KEYS).agg(
        F.sum("n_runs").alias("n_runs"),
        F.max(fixed).alias("fixed_seconds"),
        F.max(parallel).alias("parallel_seconds"),
        F.max(per_worker).alias("per_worker_seconds"),
    )
