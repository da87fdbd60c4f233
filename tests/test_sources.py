import ast
import re
import sys
from pathlib import Path

import pytest

from linkrank.session import session_settings
from linkrank.sources import keyed_table
from linkrank.sources.keyed_table import KeyedTable
from linkrank.sources.link_files import parse_lines
from linkrank.sources.rank_files import read_ranks, write_csv, write_tuples
from linkrank.sources.run_store import RunLocation
from tests.odd_tables import EDGE_CASE_NAMES
from tests.support import (
    assert_rows_equal,
    get_upstream_operators,
    make_failing_df,
    make_df,
    get_physical_plan,
)

# Synthetic names that exercise quoting and trimming edge cases.
SPECIAL_CHAR_NAMES = [
    '"',
    '""',
    "'",
    "'a'",
    '"a"',
    "\\",
    "a,\\",
    '\\"',
    "\\\\,",
    "#x",
    "\x01a\x02",
    "a, 1.0)",
    ",",
    "(a",
]


def test_parse_lines_splits_only_on_unicode_whitespace(spark):
    whitespace_chars = [
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    ]
    non_whitespace_chars = ["\u200b", "\ufeff", "\u180e", "\x00", "\x1b"]
    lines = [
        f"a{char}p{char}{char}b{char}."
        for char in whitespace_chars + non_whitespace_chars
    ]
    lines += ["", " ", "a", "a p", "a p ", " a p", "  a p b .", "a p b c d ."]
    expected = [(line, *(re.split(r"\s+", line) + [None, None])[:3]) for line in lines]
    assert_rows_equal(
        parse_lines(make_df(spark, "line_text string", zip(lines))), expected
    )


@pytest.mark.parametrize("write", [write_csv, write_tuples])
def test_ranks_round_trip_exactly(spark, tmp_path, write):
    names = ["\ufefffirst", *EDGE_CASE_NAMES, *SPECIAL_CHAR_NAMES]
    ranks = {name: 10.0 ** (i - 9) / 3 for i, name in enumerate(names)}
    write(
        make_df(spark, "src string, rank double", ranks.items()),
        str(tmp_path / "out"),
        "error",
    )
    assert dict(read_ranks(spark, str(tmp_path / "out")).collect()) == ranks


def test_tuple_lines_are_python_literals(spark, tmp_path):
    ranks = dict.fromkeys(EDGE_CASE_NAMES + SPECIAL_CHAR_NAMES, 1.5e-7)
    write_tuples(
        make_df(spark, "src string, rank double", ranks.items()),
        str(tmp_path / "out"),
        "error",
    )
    assert (
        dict(
            ast.literal_eval(row.value)
            for row in spark.read.text(str(tmp_path / "out")).collect()
        )
        == ranks
    )


@pytest.mark.parametrize("output", ["", "..", "a/../..", "timer"])
def test_run_location_rejects_output_paths_overlapping_other_runs(output):
    with pytest.raises(ValueError):
        RunLocation(
            "root",
            "rank_multi",
            "execution-1",
            "url-partionner",
            output,
            "timer-1workers",
        )


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark,
        str(tmp_path / "table"),
        "id bigint, age int, text string",
        ["id"],
        newest=["age"],
    )


def test_upserts_keep_latest_row_across_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    assert table.version() is None and table.read().isEmpty()
    for rows in (
        [(1, None, "a"), (2, 5, "b")],
        [(1, 1, "c"), (2, 4, "old")],
        [(3, 1, "d")],
        [(3, 1, "e"), (1, 0, "old")],
    ):
        table.upsert(make_df(spark, table.schema, rows))
    assert_rows_equal(table.read(), [(1, 1, "c"), (2, 5, "b"), (3, 1, "e")])
    assert_rows_equal(table.read(matching=spark.range(2, 3)), [(2, 5, "b")])
    assert len(table.superseded_folders()) == 3


def test_small_upserts_are_compacted_without_rewriting_large_snapshot(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    table.replace(
        spark.range(20_000).selectExpr("id", "5 AS age", "sha1(string(id)) AS text")
    )
    for row in [(1, 6, "new"), (2, 4, "stale"), (1, 6, "newer"), (-1, 0, "added")]:
        table.upsert(make_df(spark, table.schema, [row]))
    assert_rows_equal(
        table.read().filter("text != sha1(string(id))"),
        [(1, 6, "newer"), (-1, 0, "added")],
    )
    assert table.read().count() == 20_001
    active_dirs = {str(path) for path in Path(table.path).iterdir()} - set(
        table.superseded_folders()
    )
    assert sorted(path.split("-")[-2] for path in active_dirs) == ["folded", "full"]
    assert len(list(Path(table.path).glob("*-full-*"))) == 1


def test_bucketed_snapshot_is_not_shuffled_after_upsert(spark, as_if_large, table):
    table.replace(spark.range(1000).selectExpr("id", "1 AS age", "'old' AS text"))
    table.upsert(make_df(spark, table.schema, [(1, 2, "new")]))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        for df in (table.read(), table.read(matching=spark.range(2))):
            shuffle_inputs = get_upstream_operators(df, "Exchange")
            assert "Bucketed: true" in get_physical_plan(df) and not any(
                "Bucketed" in inputs for inputs in shuffle_inputs
            )
            assert_rows_equal(df.filter("id < 2"), [(0, 1, "old"), (1, 2, "new")])
    assert not spark.catalog.listTables()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_df(spark, table.schema, [(1, 1, "a")]))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            make_failing_df(spark).selectExpr("id", "2 AS age", "'b' AS text")
        )
    assert_rows_equal(table.read(), [(1, 1, "a")])
    table.replace(make_df(spark, table.schema, [(2, 1, "c")]))
    assert_rows_equal(table.read(), [(2, 1, "c")])
    assert table.version() == 1
