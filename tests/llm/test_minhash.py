import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from linkrank.llm.minhash.cells import (
    assign_bucket_cells,
    prefix_filter_links,
    find_bucket_collisions,
)
from linkrank.llm.minhash.dedup import MinHashSettings, NearDuplicates
from linkrank.llm.minhash.signatures import (
    DIMENSION_BITS,
    CirculantMinHash,
    generate_permutations,
    shingle_set,
)
from linkrank.llm.minhash.verification import merge_similar
from tests.brute_force import ReferenceGraph
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, make_df


def get_shingles(text):
    tokens = words(ascii_lower(text or ""))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def brute_force_components(rows, threshold):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    pairs = combinations(shingles.items(), 2)
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if len(set_a & set_b) >= threshold * len(set_a | set_b) > 0
    ]
    components = ReferenceGraph(
        edges + [(doc_id, doc_id) for doc_id in shingles]
    ).weak_components()
    return [
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id, size)
        for doc_id, min_id, size in components
    ]


def generate_near_duplicates(seed, count, n_words=120):
    """Generate texts by changing a few words of an earlier one, so similarities fall on both sides of the threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, n_words).split()]
    for _ in range(count - 1):
        texts.append(list(rng.choice(texts)))
        for _ in range(rng.randrange(5)):
            texts[-1][rng.randrange(n_words)] = generate_text(rng.random(), 1)
    return [" ".join(text) for text in texts]


def test_signatures_are_minima_under_circular_shifts_and_estimate_jaccard_similarity():
    initial, shifted = generate_permutations(seed=0)
    minhash = CirculantMinHash(initial, shifted, n_bands=200, band_rows=5)
    set_a, set_b = (
        shingle_set(f"{generate_text(0, 1504)} {generate_text(seed, 500)}".encode(), 5)
        for seed in (1, 2)
    )
    coordinates = initial[set_a >> (64 - DIMENSION_BITS)]
    assert minhash.signature(set_a).tolist() == [
        shifted[(coordinates + k) % len(shifted)].min() for k in range(1000)
    ]
    assert np.mean(
        minhash.signature(set_a) == minhash.signature(set_b)
    ) == pytest.approx(0.6, abs=0.05)


@pytest.mark.parametrize(("n_shared", "labels"), [(85, [0, 0]), (84, [0, 1])])
def test_similarity_threshold_is_inclusive(n_shared, labels):
    shingles = shingle_set(generate_text(1, 104).encode(), 5)
    assert (
        merge_similar(
            [shingles, shingles[:n_shared]], np.arange(2), Fraction(85, 100)
        ).tolist()
        == labels
    )


def test_components_match_all_pairs_comparison(spark):
    texts = [
        text
        for seed in range(6)
        for text in generate_near_duplicates(seed, 10 * seed + 1)
    ]
    texts += [
        "Two words",
        "two\tWORDS\n",
        "words two",
        "É",
        "é",
        "a " * 9,
        "A " * 70,
        None,
        "",
        " ",
        LONG_TEXT,
    ]
    rows = list(enumerate([*texts, LONG_TEXT + " more"], start=-5))
    near_duplicates = NearDuplicates(
        documents(spark, rows), MinHashSettings(threshold=0.85)
    )
    expected = brute_force_components(rows, Fraction(85, 100))
    assert_rows_equal(near_duplicates.membership(), expected)
    assert_rows_equal(
        near_duplicates.survivors().select("doc_id"),
        [row[:1] for row in expected if row[3]],
    )


def test_splitting_buckets_into_many_cells_preserves_components(spark, as_if_huge):
    skewed_texts = [f"{generate_text('crowd', 120)} {i}" for i in range(40)] + [
        generate_text("copied", 30)
    ] * 60
    rows = list(
        enumerate(
            generate_near_duplicates(7, 90)
            + generate_near_duplicates(8, 3)
            + skewed_texts
        )
    )
    near_duplicates = NearDuplicates(
        documents(spark, rows), MinHashSettings(cell_bytes=20_000)
    )
    assert_rows_equal(
        near_duplicates.membership(), brute_force_components(rows, Fraction(4, 5))
    )


def test_colliding_nodes_are_labelled_with_min_node_of_bucket(spark, either_size):
    buckets = {1: [7], 2: [9, 8], 3: range(5, 45)}
    entries = [(node, bucket) for bucket, nodes in buckets.items() for node in nodes]
    collisions_df = find_bucket_collisions(
        make_df(spark, "node long, bucket long", entries)
    )
    assert_rows_equal(
        collisions_df,
        [
            (node, bucket, min(buckets[bucket]))
            for node, bucket in entries
            if bucket != 1
        ],
    )


def test_prefix_filter_does_not_link_texts_sharing_only_boilerplate(spark):
    texts = [
        f"{generate_text('boilerplate', 140)} {generate_text(i // 2, 60)} {i}"
        for i in range(60)
    ]
    shingle_sets = [
        shingle_set(text.encode(), 5).view(np.int64).tolist() for text in texts
    ]
    entries = [
        (node, len(shingles), shingle)
        for node, shingles in enumerate(shingle_sets)
        for shingle in shingles
    ]
    links_df = prefix_filter_links(
        make_df(spark, "node long, n_shingles long, shingle long", entries),
        Fraction(4, 5),
    )
    assert_rows_equal(links_df, [(node, node + 1) for node in range(0, 60, 2)])


def test_large_component_is_compared_only_with_nodes_outside_it(spark):
    rows = [(1, node, 0 if node < 1000 else node, 10) for node in range(1003)]
    assigned_df = assign_bucket_cells(
        make_df(spark, "bucket long, node long, label long, load long", rows),
        cell_load=1000,
    )
    cells = {row.node: set(row.cells) for row in assigned_df.collect()}
    assert all(
        cells[singleton] & node_cells
        for singleton in range(1000, 1003)
        for node_cells in cells.values()
    )
    assert {len(cells[node]) for node in range(1000)} == {1}
    assert (
        max(
            Counter(
                cell for node_cells in cells.values() for cell in node_cells
            ).values()
        )
        <= 100
    )


def test_keeps_one_row_per_component_with_null_ids_ties_and_duplicates(
    spark, either_size
):
    rows = [
        *EDGE_CASE_ROWS,
        (50, "NO ID"),
        (60, "same set"),
        (60, "Same  Set"),
        (None, "all null"),
        (None, "all null"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    near_duplicates = NearDuplicates(docs_df)
    deduped_df = near_duplicates.survivors()
    dropped_rows = Counter(rows) - Counter(
        deduped_df.select("doc_id", "text").collect()
    )
    assert Counter(doc_id for doc_id, _ in dropped_rows.elements()) == {
        None: 2,
        60: 1,
        90: 1,
    }
    assert deduped_df.dtypes == docs_df.dtypes
    null_id_df = (
        near_duplicates.membership()
        .filter("doc_id IS NULL")
        .select("component_id", "kept", "component_size")
    )
    assert Counter(null_id_df.collect()) == {
        (50, False, 2): 1,
        (None, True, 1): 1,
        (None, True, 2): 2,
    }
