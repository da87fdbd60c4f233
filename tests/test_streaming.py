"""Streaming job tests. Each job is restarted after every input batch, so the tests also cover checkpoint recovery."""

import os
import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from linkrank.jobs.edge_tables import LiveEdges
from linkrank.sources import keyed_table
from linkrank.sources.tables import SCHEMAS
from linkrank.streaming import activity, ingest, live_graph, run_times, runtime
from linkrank.streaming.feed import close_feed, read_changes
from linkrank.streaming.runtime import DroppedRowsError, await_all
from tests import brute_force
from tests.odd_tables import timestamp_at
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_df,
    make_links_df,
    traffic,
)

PAGE = "<http://a.example/1>"


def make_change(change_id, src, dst, op, minute, received=None):
    return (
        change_id,
        src,
        dst,
        op,
        timestamp_at(minutes=minute),
        timestamp_at(minutes=minute if received is None else received),
    )


def to_local_datetime(minute):
    """Convert a minute offset to a naive local datetime, matching how Spark returns timestamps to Python."""
    return timestamp_at(minutes=minute).astimezone().replace(tzinfo=None)


# The event time is years ahead due to clock skew; it must not cause subsequent changes to be treated as late.
FUTURE_DATED_CHANGE = make_change(999, PAGE, "x", "add", 5_000_040, received=0)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path, out):
    feed_dir = str(tmp_path / "feed")

    def append_and_run(start_job, rows, is_last=False):
        make_df(spark, SCHEMAS["link_changes"], rows).coalesce(1).write.parquet(
            feed_dir, mode="append"
        )
        if is_last:
            close_feed(spark, feed_dir)
        await_all(start_job(read_changes(spark, feed_dir), out))

    return append_and_run


def test_site_hours_count_delayed_changes_once_and_reject_late_changes(
    spark, deliver, out
):
    first_batch = [
        make_change(1, PAGE, "x", "add", 0),
        make_change(2, PAGE, "x", "remove", 59.99),
        make_change(3, "no site", "x", "add", 5),
    ]
    deliver(
        activity.start_site_hours,
        [*first_batch, FUTURE_DATED_CHANGE, make_change(4, PAGE, "x", "add", 1439)],
    )
    second_batch = [
        make_change(5, PAGE, "y", "add", 1, received=1441),
        make_change(6, PAGE, "y", "add", 1, received=1441.01),
    ]
    deliver(
        activity.start_site_hours,
        [*second_batch, first_batch[0], make_change(7, PAGE, "y", "ADD", 1500)],
        is_last=True,
    )
    hourly_counts = [(0, 2, 1), (1380, 1, 0), (5_000_040, 1, 0)]
    assert_rows_equal(
        activity.read_site_hours(spark, out),
        [
            ("a.example", to_local_datetime(start), *counts)
            for start, *counts in hourly_counts
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{out}/set_aside").select("change_id", "reason"),
        [(6, "late"), (7, "invalid")],
    )


def test_burst_alerts_count_distinct_sources_and_are_written_once(spark, deliver, out):
    def start_job(changes_df, output_dir):
        return activity.start_burst_alerts(changes_df, output_dir, min_sources=3)

    deliver(
        start_job,
        [
            make_change(1, "a", "t", "add", 0),
            make_change(2, "a", "t", "add", 1),
            FUTURE_DATED_CHANGE,
        ],
    )
    second_batch = [
        make_change(3, "b", "t", "add", 30),
        make_change(4, "c", "t", "add", 44, 900),
    ]
    second_batch.append(make_change(5, "d", "t", "remove", 9, 900))
    last_burst = [
        make_change(10 + n, f"p{n}", "u", "add", 6000 + 25 * n) for n in range(3)
    ]
    deliver(start_job, second_batch + last_burst)
    closed_windows = [("t", to_local_datetime(-15), 3), ("t", to_local_datetime(0), 3)]
    assert_rows_equal(activity.read_burst_alerts(spark, out), closed_windows)
    deliver(start_job, [], is_last=True)
    assert_rows_equal(
        activity.read_burst_alerts(spark, out),
        [*closed_windows, ("u", to_local_datetime(6000), 3)],
    )


def test_delayed_change_merges_two_open_sessions(spark, deliver, out):
    first_batch = [
        make_change(1, "a", "x", "add", 0),
        make_change(2, "a", "x", "remove", 60),
        make_change(3, "a", "y", "add", 90.001),
    ]
    deliver(activity.start_sessions, [*first_batch, FUTURE_DATED_CHANGE])
    second_batch = [
        make_change(4, "a", "z", "add", 30, 1000),
        make_change(5, "a", "w", "add", 30, 1000),
        first_batch[1],
    ]
    deliver(activity.start_sessions, second_batch, is_last=True)
    sessions = [
        ("a", 0, 60, 3, 1),
        ("a", 90.001, 90.001, 1, 0),
        (PAGE, 5_000_040, 5_000_040, 1, 0),
    ]
    assert_rows_equal(
        activity.read_sessions(spark, out),
        [
            (src, to_local_datetime(start), to_local_datetime(end), *counts)
            for src, start, end, *counts in sessions
        ],
    )


def test_reverts_match_across_batches_in_either_order(spark, deliver, out):
    minute_by_change_id = {4: 50, 6: 50, 7: 110, 8: 110.001, 9: 49}
    remove_changes = [
        make_change(change_id, "a", "b", "remove", minute)
        for change_id, minute in minute_by_change_id.items()
    ]
    deliver(activity.start_reverts, [*remove_changes, FUTURE_DATED_CHANGE])
    add_change = make_change(5, "a", "b", "add", 50, received=1400)
    deliver(
        activity.start_reverts,
        [
            add_change,
            add_change,
            make_change(10, "a", "c", "remove", 55, received=1400),
        ],
    )
    expected = [
        (5, 6, "a", "b", to_local_datetime(50), to_local_datetime(50)),
        (5, 7, "a", "b", to_local_datetime(50), to_local_datetime(110)),
    ]
    assert_rows_equal(activity.read_reverts(spark, out), expected)


@pytest.mark.parametrize("job", ["site_hours", "burst_alerts", "sessions", "reverts"])
def test_backlog_with_reversed_file_mtimes_drops_no_rows(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(runtime, "MAX_BYTES_PER_BATCH", 1)
    ops = list(enumerate(["add"] * 10 + ["remove"] * 2))
    weekly_batches = [
        [
            make_change(100 * week + n, f"{PAGE}{n % 10}", "t", op, 10_080 * week + n)
            for n, op in ops
        ]
        for week in range(4)
    ]

    def run_job(name, batches):
        feed_dir = tmp_path / name
        output_dir = str(tmp_path / f"{name}-out")
        feed_dir.mkdir()
        for i, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(SCHEMAS["link_changes"], rows),
                path := feed_dir / f"{i}.parquet",
            )
            os.utime(path, 2 * (path.stat().st_mtime - 60 * (i + 1),))
        close_feed(spark, str(feed_dir))
        await_all(
            getattr(activity, f"start_{job}")(
                read_changes(spark, str(feed_dir)), output_dir
            )
        )
        return getattr(activity, f"read_{job}")(spark, output_dir)

    single_file_rows = run_job("whole", [sum(weekly_batches, [])]).collect()
    assert (
        len(single_file_rows)
        == 4 * {"site_hours": 1, "burst_alerts": 4, "sessions": 10, "reverts": 2}[job]
    )
    assert_rows_equal(run_job("backlog", weekly_batches), single_file_rows)


def test_batch_behind_watermark_raises_dropped_rows_error(deliver):
    deliver(activity.start_sessions, [make_change(1, "a", "x", "add", 10_000)])
    with pytest.raises(DroppedRowsError, match="1 rows"):
        deliver(activity.start_sessions, [make_change(2, "a", "x", "add", 0)])


def test_in_degrees_recover_from_failure_between_table_writes(
    spark, deliver, out, monkeypatch
):
    links_df = make_links_df(
        spark, [("a", "t"), ("a", "t"), ("b", "t"), ("a", "quiet"), (None, "t")]
    )

    def start_job(changes_df, output_dir):
        return live_graph.start_in_degrees(changes_df, links_df, output_dir)

    def fail_merge(*_):
        raise OSError("stopped")

    first_batch = [
        make_change(1, "a", "t", "remove", 10),
        make_change(2, "b", "t", "add", 10),
        make_change(3, "a", "new", "add", 10),
    ]
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(LiveEdges, "merge", fail_merge)
        deliver(start_job, first_batch)
    deliver(
        start_job,
        [
            make_change(4, "a", "t", "add", 5, 99_999),
            make_change(5, "c", "none", "remove", 20),
            first_batch[2],
        ],
    )
    expected = [
        ("t", 2, 1, True),
        ("new", 0, 1, True),
        ("none", 0, 0, True),
        ("quiet", 1, 1, False),
    ]
    assert_rows_equal(live_graph.read_in_degrees(spark, out), expected)


def test_in_degrees_stay_current_when_tables_are_compacted_at_different_times(
    spark, deliver, out, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    # All links target one page: the large edge table only has its deltas compacted, while the small degree table is rewritten.
    links_df = spark.range(20_000).selectExpr("sha1(string(id)) AS src", "'t' AS dst")
    deliver(
        lambda changes_df, output_dir: live_graph.start_in_degrees(
            changes_df, links_df, output_dir
        ),
        [make_change(0, "0", "t", "add", 0)],
    )
    for i in range(1, 4):
        batch_df = make_df(
            spark, SCHEMAS["link_changes"], [make_change(i, str(i), "t", "add", i)]
        )
        live_graph.update_in_degrees(batch_df, out)
    assert_rows_equal(
        live_graph.read_in_degrees(spark, out), [("t", 20_000, 20_004, True)]
    )


def test_ranks_are_published_after_each_batch(spark, deliver, out):
    edges = [("a", "b"), ("b", "a"), ("b", "c")]

    def start_job(changes_df, output_dir):
        return live_graph.start_rank_refresh(
            changes_df, make_links_df(spark, edges), output_dir
        )

    deliver(start_job, [make_change(1, "c", "a", "add", 10)])
    assert_rows_equal(
        live_graph.read_published_ranks(spark, out),
        brute_force.ranks([*edges, ("c", "a")]).items(),
    )
    deliver(
        start_job,
        [
            make_change(2, "c", "a", "remove", 5, 99_999),
            make_change(3, "b", "a", "remove", 20),
        ],
    )
    assert_rows_equal(
        live_graph.read_published_ranks(spark, out), [(page, 1.0) for page in "abc"]
    )


def test_ingest_deduplicates_links_across_batches(spark, tmp_path, out):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for files in (
        {"1.nt": "a p b .\na q b .\ncut\n", "2.nt": "c p c\na p b\n"},
        {"3.nt": "a p b\ncut\nb p a\n"},
    ):
        for name, text in files.items():
            (input_dir / name).write_text(text)
        await_all(
            queries := ingest.start_ingest(
                ingest.read_arriving_lines(spark, str(input_dir), max_files=1), out
            )
        )
    assert not any(
        re.search("Arrow|Python|State|Dedup", query._jsq.explainInternal(False))
        for query in queries
    )
    expected_links = [("a", "b"), ("c", "c"), ("b", "a")]
    assert_rows_equal(ingest.read_ingested_edges(spark, out), expected_links)
    assert_rows_equal(
        spark.read.parquet(f"{out}/edges/*").select("src", "dst"), expected_links
    )
    assert_rows_equal(spark.read.parquet(f"{out}/quarantine"), [("cut",), ("cut",)])


def test_ingest_shuffles_each_line_once_and_never_shuffles_stored_links(
    spark, tmp_path, out
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    with traffic(spark) as row_counts:
        for offset in (0, 50, 100):
            (input_dir / f"{offset}.nt").write_text(
                "".join(f"a p b{i}\n" for i in range(offset, offset + 100))
            )
            await_all(
                ingest.start_ingest(
                    ingest.read_arriving_lines(spark, str(input_dir)), out
                )
            )
        assert_rows_equal(
            ingest.read_ingested_edges(spark, out), [("a", f"b{i}") for i in range(200)]
        )
    assert row_counts == {"shuffled": 300, "written": 200}


def test_streaming_run_summary_updates_and_retracts_run_times(spark, tmp_path, out):
    feed_dir = str(tmp_path / "feed")

    def append_run_files(*files):
        rows = [
            (f"j/execution-{run}/p/timer/timer-2workers/{name}", text, timestamp_at())
            for run, name, text in files
        ]
        make_df(spark, SCHEMAS["run_files"], rows).coalesce(1).write.parquet(
            feed_dir, mode="append"
        )

    append_run_files((1, "part-1", "10"), (2, "part-1", "20"), (3, "part-1", "60"))
    await_all(
        run_times.start_run_summary(run_times.read_landing_files(spark, feed_dir), out)
    )
    assert_rows_equal(
        run_times.read_run_summary(spark, out), [("j", "p", 2, 3, 30.0, 10.0, 60.0)]
    )
    (query,) = run_times.start_run_summary(
        run_times.read_landing_files(spark, feed_dir), out, timedelta(seconds=0.2)
    )
    try:
        append_run_files(
            (1, "part-2", "14"),
            (2, "part-0", "99"),
            (3, "part-2", None),
            (1, "_SUCCESS", ""),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        run_times.read_run_summary(spark, out), [("j", "p", 2, 2, 17.0, 14.0, 20.0)]
    )
