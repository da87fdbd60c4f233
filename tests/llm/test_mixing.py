import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkrank.llm import mixing
from linkrank.llm.mixing import SourceMix, assign_round_robin_weights
from linkrank.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import data_dir, make_df, get_physical_plan

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_mix_targets(sizes, weights, budget, max_epochs=2):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_sources_match_targets(rows, targets):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    assert {
        source: source_rows[0].target for source, source_rows in by_source.items()
    } == pytest.approx(targets)
    for source, source_rows in by_source.items():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert max(row.copies for row in source_rows) <= min(
            min(row.copies for row in source_rows) + 1, 2
        )


def test_nested_budgets_meet_targets_with_multiple_refinement_passes(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    rng = random.Random(2)
    weights = {"hot": 1.0, "small": 30.0, "even": 2.0, None: 1.0}
    rows = [
        (n, "w " * rng.randrange(30), rng.choices(list(weights), [9, 1, 3, 3])[0])
        for n in range(900)
    ]
    sizes = {
        source: sum(
            len(words(text)) for _, text, doc_source in rows if doc_source == source
        )
        for source in weights
    }
    mix = SourceMix(
        make_df(spark, SCHEMA, rows),
        make_df(spark, WEIGHTS_SCHEMA, weights.items()),
        [0.3, 1.2, 5],
    )
    previous_copies = Counter()
    for budget in (0.3, 1.2, 5):
        allocation = mix.allocation(budget).collect()
        assert_sources_match_targets(
            allocation, reference_mix_targets(sizes, weights, budget)
        )
        copies = Counter({row.doc_id: row.copies for row in allocation})
        assert previous_copies <= copies
        previous_copies = copies


def test_mixed_documents_match_allocation_without_sorting(spark):
    docs = make_df(
        spark, SCHEMA, [(n, "w " * (1 + n % 5), "ab"[n % 2]) for n in range(200)]
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("a", 3.0), ("b", 1.0)])
    mixed = SourceMix(docs, weights).documents()
    allocation = SourceMix(docs.repartition(5), weights).allocation().collect()
    expected = sorted(
        (row.doc_id, epoch) for row in allocation for epoch in range(row.copies)
    )
    assert sorted(mixed.select("doc_id", "epoch").collect()) == expected
    assert "Sort" not in get_physical_plan(mixed)


def test_handles_edge_case_rows_and_invalid_weights(spark):
    rows = [(*row, "main") for row in EDGE_CASE_ROWS] + [
        (1, None, "hollow"),
        (2, "a b", "unweighted"),
        (3, "a", "negative"),
    ]
    weights = [
        ("main", 1.0),
        ("main", None),
        ("hollow", 5.0),
        ("negative", -1.0),
        ("absent", 9.0),
    ]
    docs = with_clashing_columns(make_df(spark, SCHEMA, rows))
    mixed = (
        SourceMix(docs, make_df(spark, WEIGHTS_SCHEMA, weights), [3])
        .documents()
        .select("source", "epoch", "size", "plan")
    )
    assert Counter(mixed.collect()) == {
        ("main", epoch, "mine", "mine"): len(EDGE_CASE_ROWS) for epoch in (0, 1)
    }


def test_supports_custom_size_column(spark):
    docs = make_df(
        spark,
        f"{SCHEMA}, tokens int",
        [(n, "w", "a", None if n == 0 else 10) for n in range(11)],
    )
    allocation = (
        SourceMix(
            docs, assign_round_robin_weights(docs, [1]), [0.5], size=F.col("tokens")
        )
        .allocation()
        .collect()
    )
    assert sum(row.size * row.copies for row in allocation) == 50


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark, as_if_large):
    names = ["", "B", "a", "src10", "src2", "～", "\U0001f332", None]
    docs = make_df(spark, SCHEMA, [(0, "", name) for name in 2 * names[::-1]])
    assert dict(assign_round_robin_weights(docs, (3, 1, 2)).collect()) == dict(
        zip(names, [3, 1, 2] * 3)
    )


def test_source_mix_matches_reference_on_sample_data(spark):
    sizes = Counter()
    for row in read_sample_rows("documents"):
        sizes[row["source"]] += len(words(row["text"]))
    rows = source_mix(spark, data_dir("sf0.01")).collect()
    assert_sources_match_targets(
        rows,
        reference_mix_targets(
            sizes, dict(zip(sorted(sizes), [3, 1, 2] * len(sizes))), 1.5
        ),
    )
    assert all(row.taken == row.size * row.copies for row in rows)
