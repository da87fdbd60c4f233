"""Check run reports against hand-computed values and brute-force reference results."""

import math
import random
from itertools import combinations

from linkrank.jobs.run_summary import save_summary
from linkrank.operators import run_times
from linkrank.operators.rank_correlation import compute_job_correlation
from linkrank.sources.run_store import URL_PARTITIONING, JOBS, NO_URL_PARTITIONING
from linkrank.sources.tables import SCHEMAS
from tests.odd_tables import timestamp_at
from tests.support import assert_rows_equal, make_df


def make_run_files_df(spark, contents_by_path: dict[str, str | None]):
    return make_df(
        spark,
        SCHEMAS["run_files"],
        [(path, content, timestamp_at()) for path, content in contents_by_path.items()],
    )


def make_timed_runs_df(
    spark, seconds_by_config: dict[tuple[str, str, int], list[float]]
):
    contents_by_path = {
        f"{job}/execution-{execution_number}/{partitioning}/timer/timer-{workers}workers/part-0": f"{seconds}\n"
        for (job, partitioning, workers), durations in seconds_by_config.items()
        for execution_number, seconds in enumerate(durations, start=1)
    }
    return run_times.extract_timed_runs(make_run_files_df(spark, contents_by_path))


def test_crashed_run_with_only_temporary_files_is_incomplete(spark):
    paths = [
        "j/execution-1/p/output-2workers/_temporary/0/part-0",
        "j/execution-2/p/timer/timer-2workers/_temporary/_SUCCESS",
        "j/execution-3/p/output-2workers/_SUCCESS",
        "j/execution-3/p/timer/timer-2workers/_temporary/0/part-0",
        "j/execution-4/p/output-2workers/_SUCCESS",
        "j/execution-4/p/timer/timer-2workers/_SUCCESS",
    ]
    expected = [("j", f"execution-{i}", "p", 2, i == 3, False) for i in (1, 2, 3)]
    assert_rows_equal(
        run_times.find_incomplete_runs(make_run_files_df(spark, dict.fromkeys(paths))),
        expected,
    )


def test_speedup_and_efficiency(spark):
    runs_df = make_timed_runs_df(
        spark,
        {
            ("j", URL_PARTITIONING, 1): [90, 100, 170],
            ("j", URL_PARTITIONING, 4): [30, 50],
            ("j", NO_URL_PARTITIONING, 2): [70],
        },
    )
    columns = (
        "partitioning",
        "workers",
        "n_runs",
        "mean_seconds",
        "median_seconds",
        "speedup",
        "efficiency",
    )
    expected = [
        (URL_PARTITIONING, 1, 3, 120.0, 100.0, 1.0, 1.0),
        (URL_PARTITIONING, 4, 2, 40.0, 40.0, 3.0, 0.75),
        (NO_URL_PARTITIONING, 2, 1, 70.0, 70.0, None, None),
    ]
    assert_rows_equal(run_times.compute_speedups(runs_df).select(*columns), expected)


def test_only_runs_beyond_five_median_absolute_deviations_are_outliers(spark):
    outliers_df = run_times.find_outlier_runs(
        make_timed_runs_df(
            spark, {("j", URL_PARTITIONING, 2): [90, 98, 100, 100, 102, 102, 111]}
        )
    )
    assert_rows_equal(
        outliers_df.select("execution", "median_seconds", "median_deviation"),
        [("execution-7", 100.0, 2.0)],
    )


def test_rank_correlation_matches_brute_force_kendall_tau_b(spark, as_if_large):
    rng = random.Random(1)
    executions = {
        "tied": [(x := rng.randrange(9), x + rng.randrange(9)) for _ in range(150)],
        "opposed": [(x, -x) for x in range(13)],
        "flat": [(1, y) for y in range(3)],
        "single": [(1, 1)],
    }
    rows = [("rank_multi", "unshared", "p", 1.0), ("rank_multi", "opposed", "0", -5.0)]
    expected = []
    for execution, rank_pairs in executions.items():
        for page, ranks in enumerate(rank_pairs):
            rows += [
                (job, execution, str(page), rank * 1.0)
                for job, rank in zip(JOBS, ranks)
            ]
        deltas = [(b[0] - a[0], b[1] - a[1]) for a, b in combinations(rank_pairs, 2)]
        concordant = sum(x * y > 0 for x, y in deltas)
        discordant = sum(x * y < 0 for x, y in deltas)
        denominator = math.sqrt(
            sum(x != 0 for x, _ in deltas) * sum(y != 0 for _, y in deltas)
        )
        expected.append(
            (
                execution,
                len(rank_pairs),
                concordant,
                discordant,
                (concordant - discordant) / denominator if denominator else None,
            )
        )
    assert_rows_equal(
        compute_job_correlation(
            make_df(
                spark, "job string, execution string, src string, rank double", rows
            )
        ),
        expected,
    )


def test_inventory_records_every_file_verbatim(spark, tmp_path):
    # Synthetic files; the last one is deliberately invalid UTF-8.
    files = {
        "_SUCCESS": b"",
        "a b/%20/.part.crc": b" x\r\n",
        "a b/é/deep/er/log.gz": "é".encode(),
        "binary": b"\xff",
    }
    for name, content in files.items():
        (tmp_path / "store" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "store" / name).write_bytes(content)
    save_summary(spark, str(tmp_path / "store"), str(tmp_path / "saved"))
    inventory_df = spark.read.parquet(str(tmp_path / "saved/run_files.parquet")).drop(
        "modified_at"
    )
    expected = [
        (name, None if name == "binary" else raw.decode(), len(raw))
        for name, raw in files.items()
    ]
    assert_rows_equal(inventory_df, expected)
