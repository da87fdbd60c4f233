import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from linkrank.plans import skew
from linkrank.plans.ordering import exact_median, choose_group_order
from linkrank.plans.scratch import CHECKPOINT_DIR_KEY, scratch_scope, store
from linkrank.plans.skew import HotKeys, salted_join, deduplicate_within_batches
from linkrank.queries import links
from linkrank.session import session_settings
from linkrank.sources.folders import exists
from tests.support import assert_rows_equal, data_dir, make_df, get_physical_plan

GROUPS = {
    "few": [5, 1],
    "one": [3],
    "tied": [2] * 40,
    "wide": random.Random(1).choices(range(50), k=200),
}


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "foreign").write_text("kept")
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(
            spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}
        ), scratch_scope():
            table = store(spark.range(5), total=F.sum("id"))
            assert (table.rows, table.stats, table.df.count()) == (5, {"total": 10}, 5)
            assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["foreign"]


def test_retained_table_outlives_inner_scope_but_not_outer_scope(spark):
    with scratch_scope():
        with scratch_scope() as retain:
            temp_table = store(spark.range(3))
            files = [
                table.df.inputFiles()[0]
                for table in (temp_table, retain(temp_table.df))
            ]
        assert [exists(spark, path) for path in files] == [False, True]
    assert not exists(spark, files[1])


def test_session_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_regardless_of_salted_keys(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    facts_df = spark.range(600).selectExpr(
        "CASE WHEN id < 300 THEN 0 WHEN id < 550 THEN id % 20 END AS key", "id"
    )
    lookup_df = spark.range(30).selectExpr("id % 15 AS key", "id AS value")
    assert HotKeys.measure(facts_df, ["key"]).table.count() == 1
    assert_rows_equal(
        salted_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how).collect(),
    )


def test_all_keys_above_hot_key_threshold_are_salted(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 10)
    counts_df = spark.range(100).selectExpr("id AS key", "if(id < 6, 1000, 5) AS n")
    hot_keys = HotKeys.from_counts(
        counts_df, ["key"], F.col("n"), n_rows=None, largest=None
    )
    assert_rows_equal(
        hot_keys.with_parts(counts_df, ["key"]).filter("parts > 1"),
        [(key, 1000, 256) for key in range(6)],
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    joined_df = salted_join(
        spark.range(1000).selectExpr("0L AS key", "id"),
        spark.range(3).toDF("key"),
        ["key"],
    )
    partition_sizes = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 350


def test_batch_deduplication_keeps_all_distinct_rows_and_removes_most_duplicates(spark):
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "if(id < 50, string(id), NULL) AS name", "id % 2 AS side"
    )
    deduplicated_rows = deduplicate_within_batches(df).collect()
    assert set(deduplicated_rows) == set(df.distinct().collect())
    assert len(deduplicated_rows) < 70


@pytest.mark.parametrize("large_groups", [True, False])
def test_running_sum_and_lag_with_and_without_slicing(spark, as_if_large, large_groups):
    rows = [
        (group, step, value)
        for group, values in GROUPS.items()
        for step, value in enumerate(values)
    ]
    order = choose_group_order(["name"], ["step"], large_groups=large_groups)
    sliced_df = order.slice(make_df(spark, "name string, step int, value int", rows))
    if large_groups:
        assert sliced_df.filter("name = 'wide'").select("slice").distinct().count() > 2
    result_df = order.with_previous(
        order.with_running_sum(sliced_df, F.col("value"), "upto", "all"),
        F.col("value"),
        "last",
    )
    expected = [
        (
            group,
            step,
            values[step],
            running_sum,
            sum(values),
            values[step - 1] if step else None,
        )
        for group, values in GROUPS.items()
        for step, running_sum in enumerate(accumulate(values))
    ]
    assert_rows_equal(result_df.drop("slice"), expected)


def test_exact_median_per_group(spark, as_if_large):
    df = make_df(
        spark,
        "name string, value double",
        [(group, v) for group, values in GROUPS.items() for v in values],
    )
    expected = [
        (group, statistics.median(values) * 1.0) for group, values in GROUPS.items()
    ]
    assert_rows_equal(exact_median(df, ["name"], "value", "median"), expected)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_physical_plan(links.node_degrees(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
    assert "ReadSchema: struct<src:string,dst:string>" in plan


def test_filtering_on_tokens_does_not_duplicate_split_expression(spark):
    plan = get_physical_plan(
        links.edge_extract(spark, data_dir("sf0.001")).filter("src != dst")
    )
    assert plan.count("split(") == 1
