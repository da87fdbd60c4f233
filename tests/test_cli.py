"""End-to-end CLI tests, with commands chained through their output directories as a scheduler would run them."""

from datetime import date

import pytest

from linkrank.cli import main
from linkrank.jobs.edge_tables import open_links
from linkrank.sources.tables import SCHEMAS
from linkrank.streaming import activity, live_graph
from tests import brute_force
from tests.odd_tables import timestamp_at
from tests.support import assert_rows_equal, data_dir, make_df, make_links_df

LINKS = [("a", "b"), ("b", "a"), ("b", "c")]
CHANGES = [
    (1, "c", "a", "add", timestamp_at(days=1), timestamp_at(days=1)),
    (2, "b", "a", "remove", timestamp_at(days=8), timestamp_at(days=8)),
]
LINKS_AFTER_ADD = [*LINKS, ("c", "a")]
LINKS_AFTER_ALL_CHANGES = [("a", "b"), ("b", "c"), ("c", "a")]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``./`` to a temp directory containing ``links`` and ``changes``."""
    make_links_df(spark, LINKS).write.parquet(str(tmp_path / "links"))
    make_df(spark, SCHEMAS["link_changes"], CHANGES).write.parquet(
        str(tmp_path / "changes")
    )
    return lambda command: main(
        [arg.replace("./", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_load_merge_and_publish_pipeline(spark, run, tmp_path, capsys):
    (tmp_path / "dump.nt").write_text(
        "".join(f"{src} p {dst} .\n" for src, dst in LINKS * 2) + "cut\n"
    )
    run("load_edges ./dump.nt ./loaded")
    assert "3 links stored, 1 lines set aside" in capsys.readouterr().out
    run("merge_changes ./loaded ./changes ./live --batches 2")
    assert_rows_equal(
        open_links(spark, str(tmp_path / "live")), LINKS_AFTER_ALL_CHANGES
    )
    run("publish_ranks ./live ./published")
    assert "|inserted|3|" in capsys.readouterr().out.replace(" ", "")


def test_shard_number_and_rank_pipeline(run, table):
    run("shard_links ./links ./shards --shards 2")
    run("number_graph ./shards ./numbered")
    run("rank_numbered ./numbered ./ranks --iterations 2")
    assert_rows_equal(table("ranks"), brute_force.ranks(LINKS, 2).items())


def test_rank_at_computes_point_in_time_ranks_from_history(run, table):
    run("link_history ./links ./changes ./history")
    links_by_timestamp = {
        "2025-03-04T00:59+01:00": LINKS,
        "2025-03-04": LINKS_AFTER_ADD,
        "2025-03-11": LINKS_AFTER_ALL_CHANGES,
    }
    for i, (timestamp, links) in enumerate(links_by_timestamp.items()):
        run(f"rank_at ./history ./ranks{i} {timestamp} --iterations 1")
        assert_rows_equal(table(f"ranks{i}"), brute_force.ranks(links, 1).items())


def test_resumable_run_writes_ranks_only_on_completion(run, table, tmp_path):
    run("rank_resumable ./links ./progress ./ranks --iterations 2 --stop-after 1")
    assert not (tmp_path / "ranks").exists()
    run("rank_resumable ./links ./progress ./ranks --iterations 2")
    assert_rows_equal(table("ranks"), brute_force.ranks(LINKS, 2).items())


def test_backfill_single_week(run, table):
    run("backfill ./links ./changes ./weeks --weeks 2025-03-03")
    assert_rows_equal(
        table("weeks"),
        [
            (*row, date(2025, 3, 3))
            for row in brute_force.ranks(LINKS_AFTER_ADD).items()
        ],
    )


def test_streaming_jobs_drain_closed_feed(spark, run, tmp_path):
    run("close_feed ./changes")
    run("stream sessions ./changes ./sessions")
    assert sorted(
        row.src
        for row in activity.read_sessions(spark, str(tmp_path / "sessions")).collect()
    ) == ["b", "c"]
    run("stream in_degrees ./changes ./links ./degrees")
    expected = [("a", 1, 1, True), ("b", 1, 1, False), ("c", 1, 1, False)]
    assert_rows_equal(
        live_graph.read_in_degrees(spark, str(tmp_path / "degrees")), expected
    )


def test_run_times_supports_custom_job_names(spark, run, tmp_path, capsys):
    timer_dir = (
        tmp_path / "store/nightly/execution-1/url-partionner/timer/timer-1workers"
    )
    timer_dir.mkdir(parents=True)
    (timer_dir / "part-00000").write_text("12.5\n")
    run("run_times ./store --jobs nightly --max-workers 1 --problems ./problems")
    assert "|nightly|url-partionner|1|1|12.5|" in capsys.readouterr().out.replace(
        " ", ""
    )
    problems_df = spark.read.csv(str(tmp_path / "problems"), header=True)
    assert_rows_equal(
        problems_df.select("partitioning", "status"),
        [("no-url-partionner", "no_folder")],
    )


def test_sweep_summary_tables_are_readable_by_run_reports(run, table, tmp_path, capsys):
    (tmp_path / "dump.nt").write_text(
        "".join(f"{src} p {dst} .\n" for src, dst in LINKS)
    )
    run("sweep ./dump.nt ./store --workers 2 1 --iterations 1")
    run("run_times ./store --output ./saved")
    assert (
        "rank_distinct/execution-1/url-partionner/timer/timer-3workers: no folder"
        in capsys.readouterr().out
    )
    run("query run_time_series ./saved --output ./series")
    expected = []
    for partitioning in ("url-partionner", "no-url-partionner"):
        timer_files = sorted(
            tmp_path.glob(
                f"store/rank_distinct/execution-1/{partitioning}/timer/*/part-*"
            )
        )
        seconds = [float(path.read_text()) for path in timer_files]
        expected += [
            ("rank_distinct", partitioning, [1, 2], seconds),
            ("rank_multi", partitioning, [], []),
        ]
    assert_rows_equal(table("series"), expected)
    assert_rows_equal(table("saved/run_time_series.parquet"), expected)
    assert table("saved/run_time_means.parquet").filter("n_samples = 1").count() == 4


def test_event_time_jobs_reject_max_files_option(run):
    with pytest.raises(SystemExit):
        run("stream sessions ./changes ./sessions --max-files 1")


def test_query_command_runs_builtin_query(spark, table, tmp_path):
    main(
        [
            "query",
            "graph_summary",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert table("out").first().n_edges > 0
