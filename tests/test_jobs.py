from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from linkrank.cli import main
from linkrank.jobs import rank_run
from linkrank.jobs.edge_tables import (
    LiveEdges,
    load_dump,
    write_numbered_graph,
    write_shards,
)
from linkrank.jobs.rank_run import describe_runs, run_rank_job, run_sweep
from linkrank.jobs.rank_tables import (
    backfill_weeks,
    import_saved_ranks,
    publish_ranks,
    get_rank_table,
    refresh_ranks,
)
from linkrank.jobs.resume import CheckpointMismatchError, resumable_rank
from linkrank.jobs.run_summary import summarize_folder
from linkrank.operators.graph import Graph
from linkrank.operators.rank import Damping
from linkrank.queries.storage import rank_table_upsert
from linkrank.queries.storage_sql import EDGE_CHANGES_MERGE
from linkrank.sources.link_files import MalformedLinesError
from linkrank.sources.rank_files import read_ranks
from linkrank.sources.run_store import RunLocation, read_timer
from linkrank.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.odd_tables import timestamp_at, make_ring, make_site_graph, make_web_graph
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    make_df,
    make_links_df,
    snapshot_mtimes,
    traffic,
)

LINKS = [(src or "x", dst or "x") for src, dst in make_web_graph(8)]
BAD_LINES = ["", "cut short", "cut short"]


@pytest.fixture
def link_file(tmp_path) -> str:
    path = tmp_path / "links.nt"
    path.write_text(
        "\n".join(BAD_LINES + [f"{src} <p>\t{dst} ." for src, dst in LINKS]),
        encoding="utf-8",
    )
    return str(path)


def test_multigraph_job_writes_csv_and_overwrites(spark, link_file, tmp_path):
    args = [str(tmp_path), "ranks", "clock", "execution-1", "2", "URL-Partionner"]
    run_dir = tmp_path / "rank_multi/execution-1/url-partionner"
    main(["rank_multi", link_file, "0", *args])
    assert_rows_equal(
        read_ranks(spark, str(run_dir / "ranks")), brute_force.ranks(LINKS, 0).items()
    )
    assert_rows_equal(
        spark.read.text(str(run_dir / "quarantine/ranks/*")), zip(BAD_LINES)
    )
    main(["rank_multi", link_file, "3", *args, "--single-file"])
    assert_rows_equal(
        read_ranks(spark, str(run_dir / "ranks")), brute_force.ranks(LINKS, 3).items()
    )
    assert len(list((run_dir / "ranks").glob("*.csv"))) == 1
    (timer_file,) = (run_dir / "timer/clock").glob("*.csv")
    assert float(timer_file.read_text()) > 0


def test_distinct_job_never_overwrites(spark, link_file, tmp_path):
    def make_location(output: str, timer: str) -> RunLocation:
        return RunLocation(
            str(tmp_path),
            "rank_distinct",
            "execution-1",
            "no-url-partionner",
            output,
            timer,
        )

    run = run_rank_job(
        spark, link_file, make_location("ranks", "clock"), workers=1, iterations=3
    )
    assert_rows_equal(
        read_ranks(spark, run.location.output), brute_force.ranks(set(LINKS), 3).items()
    )
    assert read_timer(spark, run.location.timer).collect() == [(run.elapsed_seconds,)]
    mtimes_before = snapshot_mtimes(tmp_path)
    for conflicting_location in (
        make_location("ranks", "other"),
        make_location("other", "clock"),
    ):
        with pytest.raises(FileExistsError):
            run_rank_job(spark, link_file, conflicting_location, workers=1)
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_strict_mode_fails_before_writing_output(spark, link_file, tmp_path):
    with pytest.raises(MalformedLinesError, match="3 lines"):
        main(
            [
                "rank_multi",
                link_file,
                "1",
                str(tmp_path / "store"),
                "o",
                "t",
                "e",
                "1",
                "p",
                "--strict",
            ]
        )
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize("job", ["rank_multi", "rank_distinct"])
@pytest.mark.parametrize("count", [7, 9])
def test_wrong_argument_count_prints_usage(capsys, job, count):
    with pytest.raises(SystemExit) as exc_info:
        main([job, *["1"] * count])
    assert exc_info.value.code != 0 and "usage:" in capsys.readouterr().err


def test_summary_matches_sweep_output(spark, link_file, tmp_path):
    root = str(tmp_path / "store")
    ranks = brute_force.ranks(set(LINKS), 2)
    runs = run_sweep(
        spark, link_file, root, worker_counts=[1, 4], executions=2, iterations=2
    )
    totals = (len(ranks), sum(ranks.values()))
    expected = [
        (
            r.location.execution,
            r.location.partitioning,
            r.workers,
            *totals,
            r.elapsed_seconds,
        )
        for r in runs
    ]
    assert_rows_equal(describe_runs(spark, runs), expected)
    expected_means = [
        (
            "rank_distinct",
            a.location.partitioning,
            a.workers,
            2,
            (a.elapsed_seconds + b.elapsed_seconds) / 2,
        )
        for a, b in zip(runs[:4], runs[4:], strict=True)
    ]
    assert_rows_equal(
        summarize_folder(spark, root).means.filter("n_samples > 0"), expected_means
    )


@pytest.mark.parametrize("job", ["rank_multi", "rank_distinct"])
def test_iteration_shuffles_only_cross_block_values(spark, tmp_path, job):
    links = make_site_graph()
    dump_path = tmp_path / "sites.nt"
    shuffle_metrics = {}
    dump_path.write_text("".join(f"{src} <p> {dst} .\n" for src, dst in links))
    for iterations in (1, 5):
        location = RunLocation.standard(
            str(tmp_path / "store"), job, iterations, "url-partionner", 4
        )
        with traffic(spark, with_bytes=True) as shuffle_metrics[iterations]:
            run_rank_job(spark, str(dump_path), location, 4, iterations)
    expected = brute_force.ranks(links if job == "rank_multi" else set(links), 5)
    assert_rows_equal(read_ranks(spark, location.output), expected.items())
    assert (shuffle_metrics[5]["bytes"] - shuffle_metrics[1]["bytes"]) / 4 < 3 * len(
        links
    )


def test_partition_count_scales_with_workers_for_large_runs(
    spark, link_file, tmp_path, monkeypatch
):
    monkeypatch.setattr(rank_run, "MAX_LINKS_PER_PARTITION", len(LINKS) // 5 + 1)
    original_out_links = Graph.out_links
    partition_counts = []

    def spy_out_links(graph, partitions, **kwargs):
        partition_counts.append(partitions)
        return original_out_links(graph, partitions=partitions, **kwargs)

    monkeypatch.setattr(Graph, "out_links", spy_out_links)
    for workers in (1, 2, 4):
        location = RunLocation.standard(
            str(tmp_path / "single"), "rank_distinct", 1, "url-partionner", workers
        )
        run_rank_job(spark, link_file, location, workers, iterations=0)
    run_sweep(spark, link_file, str(tmp_path / "sweep"), iterations=0)
    assert partition_counts == [5, 10, 20] * 3


def test_summarize_folder_reports_problems_without_failing(spark, tmp_path, caplog):
    # Synthetic timer files, most of them malformed.
    files = {
        "execution-1/url-partionner/timer/timer-1workers/part-00001": b"12.5\n",
        "execution-2/url-partionner/timer/timer-1workers/part-00000": b" 1.75e1",
        "execution-1/url-partionner/timer/timer-2workers/part-00000": b"99\n",
        "execution-1/url-partionner/timer/timer-2workers/part-00001": b"",
        "execution-1/url-partionner/timer/timer-3workers/_SUCCESS": b"",
        "execution-1/url-partionner/timer/timer-4workers/part-00000": b"\xff\xfe",
    }
    for name, content in files.items():
        path = tmp_path / "a store/rank_multi" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    summary = summarize_folder(spark, str(tmp_path / "a store"))
    assert summary.means.count() == 16
    assert_rows_equal(
        summary.means.filter("n_samples > 0"),
        [("rank_multi", "url-partionner", 1, 2, 15.0)],
    )
    status_counts = Counter(row.status for row in summary.problems.collect())
    assert status_counts == {
        "no_folder": 11,
        "not_a_number": 1,
        "no_data_file": 1,
        "unreadable": 1,
    }
    assert "11 of 16 timer folders are missing" in caplog.text


def test_resume_skips_completed_iterations_and_ignores_partial_checkpoint(
    spark, tmp_path
):
    links_df = make_links_df(spark, LINKS)
    first_run = resumable_rank(links_df, str(tmp_path), 4, stop_after=2)
    assert (first_run.reached, first_run.resumed_after) == (2, None)
    partial_checkpoint = tmp_path / "iterations/0000000003-full-ffff"
    partial_checkpoint.mkdir()
    (partial_checkpoint / "part-0.parquet").write_bytes(b"PAR1")
    mtimes_before = snapshot_mtimes(tmp_path)
    resumed_run = resumable_rank(
        make_links_df(spark, reversed(LINKS)), str(tmp_path), 4
    )
    assert (resumed_run.reached, resumed_run.resumed_after) == (4, 2)
    assert_rows_equal(resumed_run.ranks, brute_force.ranks(set(LINKS), 4).items())
    written_iterations = {
        path.parent.name[:10]
        for path, _ in snapshot_mtimes(tmp_path).items() - mtimes_before.items()
    }
    assert written_iterations == {"0000000003", "0000000004"}


def test_resume_rejects_checkpoint_from_different_run(spark, tmp_path):
    links_df = make_links_df(spark, LINKS)
    resumable_rank(links_df, str(tmp_path), stop_after=0)
    with pytest.raises(CheckpointMismatchError):
        resumable_rank(
            make_links_df(spark, [*LINKS[1:], ("new", "link")]), str(tmp_path)
        )
    with pytest.raises(CheckpointMismatchError):
        resumable_rank(links_df, str(tmp_path), damping=Damping(0.5, 0.5))


def test_load_dump_overwrites_previous_load(spark, link_file, tmp_path):
    first_load = load_dump(spark, link_file, str(tmp_path / "table"))
    assert_rows_equal(
        first_load.edges, [(*link, count) for link, count in Counter(LINKS).items()]
    )
    assert_rows_equal(first_load.quarantined, zip(BAD_LINES))
    (tmp_path / "next.nt").write_text("a p b\n")
    second_load = load_dump(spark, str(tmp_path / "next.nt"), str(tmp_path / "table"))
    assert (
        second_load.edges.collect() == [("a", "b", 1)]
        and second_load.quarantined.isEmpty()
    )


def test_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    changes_df = read_table(spark, odd_dir, "link_changes")
    live_edges = LiveEdges(spark, str(tmp_path))
    live_edges.start_from(read_table(spark, odd_dir, "link_edges"))
    is_after_cutoff = F.coalesce(
        F.col("changed_at") > timestamp_at(days=3), F.lit(True)
    )
    is_removal = F.col("op").eqNullSafe("remove")
    for batch_filter in (
        is_after_cutoff & is_removal,
        is_after_cutoff & ~is_removal,
        ~is_after_cutoff,
        is_after_cutoff & is_removal,
    ):
        live_edges.merge(changes_df.filter(batch_filter))
    live_edges.start_from(make_links_df(spark, [("ignored", "restart")]))
    assert_matches_sql(live_edges.current(), EDGE_CHANGES_MERGE, odd_dir)
    assert live_edges.quarantine.read().count() == 7


def test_publish_retires_and_reinserts_pages_and_is_idempotent(spark, tmp_path):
    def publish(pages: str):
        return publish_ranks(make_links_df(spark, zip(pages, pages)), str(tmp_path))

    publish("abc")
    publish("ad")
    expected = [("a", 1.0, 1.0, "updated"), ("b", None, 1.0, "inserted")] + [
        (p, 1.0, None, "retired") for p in "cd"
    ]
    assert_rows_equal(publish("ab"), expected)
    mtimes_before = snapshot_mtimes(tmp_path)
    assert_rows_equal(publish("ba"), expected)
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_upsert_updates_every_page_when_dump_matches_crawl(spark, tmp_path):
    tables = {
        "link_edges": [("a", "b", 1.0), ("b", "a", 1.0)],
        "link_lines": [("f", "a p b"), ("f", "b p a")],
    }
    for name, rows in tables.items():
        make_df(spark, SCHEMAS[name], rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_rows_equal(
        rank_table_upsert(spark, str(tmp_path)),
        [(page, 1.0, 1.0, "updated") for page in "ab"],
    )


def test_refresh_warm_starts_from_saved_ranks_and_saves_result(spark, tmp_path):
    table = get_rank_table(spark, str(tmp_path))
    table.replace(make_df(spark, table.schema, [("p0", 3.0), ("gone", 1.0)]))
    assert_rows_equal(
        refresh_ranks(table, make_links_df(spark, make_ring("p", 2)), 1),
        [("p0", 1.0, 3.0), ("p1", 2.7, None)],
    )
    assert_rows_equal(table.read(), [("p0", 1.0), ("p1", 2.7)])


def test_backfill_rerun_overwrites_only_requested_week_partition(spark, tmp_path):
    change_rows = [
        (1, "b", "b", "add", timestamp_at(days=1), timestamp_at()),
        (2, "b", "b", "remove", timestamp_at(days=8), timestamp_at()),
    ]
    changes_df = make_df(spark, SCHEMAS["link_changes"], change_rows)
    first_week = date(2025, 3, 3)
    second_week = date(2025, 3, 10)
    backfilled_df = backfill_weeks(
        make_links_df(spark, [("a", "a")]), changes_df, str(tmp_path)
    )
    assert_rows_equal(
        backfilled_df,
        [(first_week, "a", 1.0), (first_week, "b", 1.0), (second_week, "a", 1.0)],
    )
    mtimes_before = snapshot_mtimes(tmp_path / "week_start=2025-03-03")
    backfill_weeks(make_links_df(spark, []), changes_df, str(tmp_path), [second_week])
    assert snapshot_mtimes(tmp_path / "week_start=2025-03-03") == mtimes_before
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)),
        [("a", 1.0, first_week), ("b", 1.0, first_week)],
    )


def test_imported_and_quarantined_counts_sum_to_input_count(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "saved_rank_lines")
    ranks_df = import_saved_ranks(lines_df, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantined_df.count() == 12 and quarantined_df.exceptAll(lines_df).isEmpty()
    assert ranks_df.count() == lines_df.count() - 12


@pytest.mark.parametrize("shards", [3, 4])
def test_shards_are_balanced_and_depend_only_on_src(spark, tmp_path, shards):
    links_df = read_table(spark, data_dir("sf0.01"), "link_edges").select("src", "dst")
    sharded_df = write_shards(links_df, str(tmp_path / "all"), shards)
    assert_rows_equal(sharded_df.drop("shard"), links_df.dropna().collect())
    assignments = set(sharded_df.select("src", "shard").collect())
    assert len(assignments) == len(dict(assignments))
    assert {path.name for path in (tmp_path / "all").glob("shard=*")} == {
        f"shard={n}" for n in range(shards)
    }
    assert all(
        0.8 < size * shards / len(assignments) < 1.2
        for size in Counter(shard for _, shard in assignments).values()
    )
    assert (
        set(
            write_shards(links_df.limit(50), str(tmp_path / "few"), shards)
            .select("src", "shard")
            .collect()
        )
        < assignments
    )


def test_numbered_edges_decode_to_original_links(spark, tmp_path):
    dictionary_df, edges_df = write_numbered_graph(
        make_links_df(spark, LINKS), str(tmp_path)
    )
    names_by_id = {row.node_id: row.node for row in dictionary_df.collect()}
    assert sorted(
        (names_by_id[src], names_by_id[dst]) for src, dst in edges_df.collect()
    ) == sorted(set(LINKS))
