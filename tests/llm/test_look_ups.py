"""Tests for joining lookup tables to documents, covering the join strategy for each lookup table size."""

import pytest
from pyspark.sql import functions as F

from linkrank.llm.frames import (
    BROADCAST_BYTES_SETTING,
    join_lookup,
    row_key,
    store_lookup,
)
from linkrank.llm.sieve import BYTES_PER_WORD, BloomFilter
from linkrank.plans.scratch import store
from linkrank.session import session_settings
from tests.llm.support import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import assert_rows_equal, get_physical_plan

PLAN_OPERATORS = ["BroadcastHashJoin", "Union", "ShuffledHashJoin", "SortMergeJoin"]


@pytest.mark.parametrize(
    ("max_bytes", "max_passing"), [(10**6, 0.03), (4000, 0.3), (2000, 0.5)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_bytes, max_passing
):
    keys_df = spark.range(25_000).toDF("key")
    bloom_filter = BloomFilter.of(store(keys_df.filter("key < 5000")), max_bytes)
    candidates, rejected = (
        [row.key for row in df.collect()] for df in bloom_filter.separate(keys_df)
    )
    assert (
        sorted(candidates + rejected) == list(range(25_000)) and min(rejected) >= 5000
    )
    assert len(candidates) - 5000 < max_passing * 20_000
    assert bloom_filter.words.count() * BYTES_PER_WORD <= max_bytes


@pytest.mark.parametrize(("n_keys", "max_bytes"), [(0, 1000), (5000, 1000), (1, -1)])
def test_bloom_filter_is_not_built_when_empty_or_saturated(spark, n_keys, max_bytes):
    assert BloomFilter.of(store(spark.range(n_keys).toDF("key")), max_bytes) is None


@pytest.mark.parametrize(
    ("max_bytes", "steps"),
    [
        (10**6, {"BroadcastHashJoin"}),
        (3000, {"BroadcastHashJoin", "Union", "ShuffledHashJoin"}),
        (100, {"BroadcastHashJoin", "Union", "SortMergeJoin"}),
        (-1, {"SortMergeJoin"}),
    ],
)
def test_every_join_strategy_returns_correct_lookup_values(
    spark, as_if_large, max_bytes, steps
):
    rows = [*EDGE_CASE_ROWS, *((i, "x" * i) for i in range(100, 300))]
    docs_df = with_clashing_columns(documents(spark, rows))
    lookup_df = docs_df.select(
        row_key().alias("key"), F.length("text").alias("size")
    ).filter("size % 2 = 0")
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(max_bytes)}):
        joined_df = join_lookup(docs_df, store_lookup(lookup_df.distinct()))
    plan = get_physical_plan(joined_df)
    assert {operator for operator in PLAN_OPERATORS if operator in plan} == steps
    expected = [
        (doc_id, text, None if text is None or len(text) % 2 else len(text), "mine")
        for doc_id, text in rows
    ]
    assert_rows_equal(joined_df.select("doc_id", "text", "size", "key"), expected)
