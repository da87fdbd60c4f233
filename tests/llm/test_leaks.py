import random
import re

import numpy as np
import pytest

from linkrank.llm.leaks import qgrams
from linkrank.llm.leaks.decontaminate import drop_contaminated, find_leaks
from linkrank.llm.leaks.qgrams import LeakSettings, PassageIndex, normalize_texts
from linkrank.llm.queries import benchmark_leaks
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, data_dir, make_df, get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text("question", 60)
SHORT_QUESTION = generate_text("short", 7)


def reference_edit_distance(passage, text):
    """Return the minimum edit distance from the passage to any substring of the text, using the full DP table."""
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(passage, start=1):
        row = np.append(i, np.minimum(row[:-1] + (text != char), row[1:] + 1))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def add_typos(rng, text, n_edits, alphabet):
    """Return a copy of the text with random insertions, deletions and substitutions."""
    chars = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randrange(2)] = rng.choices(alphabet, k=rng.randrange(2))
    return "".join(chars)


@pytest.mark.parametrize("max_hits", [50, qgrams.MAX_HITS])
@pytest.mark.parametrize(
    ("settings", "alphabet"),
    [
        (LeakSettings(), "abcdé "),
        (LeakSettings(passage_chars=24, error_rate=0.2, q=4, min_chars=9), "abc"),
    ],
)
def test_qgram_filter_and_banded_alignment_match_full_alignment(
    monkeypatch, settings, alphabet, max_hits
):
    monkeypatch.setattr(qgrams, "MAX_HITS", max_hits)
    rng = random.Random(4)
    items = [
        "".join(rng.choices(alphabet, k=length)) for length in (5, 23, 50, 90, 130)
    ] + ["ab" * 45]
    index = PassageIndex.build(items, settings)
    n_fuzzy_matches = 0
    for _ in range(40):
        fragments = [
            add_typos(rng, rng.choice(items), rng.randrange(16), alphabet)
            for _ in range(3)
        ]
        codes = normalize_texts(
            ["".join(rng.choices(alphabet, k=40)).join(fragments) + "ab" * 200],
            settings.band_width,
        ).codes
        min_edits = {}
        for passage, _, edits in index.search(codes, settings):
            min_edits[passage] = min(edits, min_edits.get(passage, edits))
        distances = [
            reference_edit_distance(index.codes[start:end], codes)
            for start, end in zip(index.starts, index.ends)
        ]
        budgets = settings.edit_budget(index.ends - index.starts)
        assert min_edits == {
            passage: edits
            for passage, edits in enumerate(distances)
            if edits <= budgets[passage]
        }
        n_fuzzy_matches += sum(edits > 0 for edits in min_edits.values())
    assert n_fuzzy_matches > 50


def test_quotes_at_any_offset_match_brute_force_alignment(spark):
    def normalize(text):
        return normalize_texts([text], border=1).codes

    rng = random.Random(5)
    item = generate_text("offsets", 30)
    codes = np.trim_zeros(normalize(item))
    passages = [codes[offset : offset + 80] for offset in range(len(codes) - 79)]
    quotes = [
        add_typos(rng, item[offset : offset + length], n_edits, "qx")
        for offset in range(32)
        for length, n_edits in [(73, 0), (76, 0), (82, 7)]
    ]
    expected = []
    for doc_id, quote in enumerate(map(normalize, quotes)):
        match_edits = [
            int(edits)
            for passage in passages
            if (edits := reference_edit_distance(passage, quote)) <= 6
        ]
        if match_edits:
            expected.append(
                (doc_id, len(match_edits) / len(passages), min(match_edits))
            )
    docs_df = documents(spark, enumerate(quotes))
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, item)])
    leaks_df = find_leaks(docs_df, items_df).selectExpr("doc_id", "inline(leaks)")
    assert 32 < len(expected) < len(quotes)
    assert drop_contaminated(docs_df, items_df).count() == len(quotes) - len(expected)
    assert_rows_equal(leaks_df.select("doc_id", "share", "edits"), expected)


@pytest.mark.parametrize("block_chars", [150, 10**6])
def test_flags_fuzzy_and_partial_matches_but_not_clean_texts(spark, block_chars):
    prefix = generate_text(1, 30) + " \U0001f332 "
    midpoint = len(SHORT_QUESTION) // 2
    contaminated = {
        100: f"{prefix}{QUESTION}. {generate_text(2, 30)}",
        101: QUESTION.upper().replace(" ", " ,\n"),
        102: add_typos(random.Random(1), QUESTION, 20, "qx"),
        103: f"{generate_text(3, 9)} {QUESTION[100:200]}",
        104: f"{LONG_TEXT} {SHORT_QUESTION} {QUESTION}",
    }
    clean = {
        110: QUESTION[100:160],
        111: SHORT_QUESTION[:midpoint],
        112: SHORT_QUESTION[midpoint:],
        113: "yes it is",
    }
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, SHORT_QUESTION),
        (3, None),
        (4, ""),
        (5, "yes it is"),
        (6, "?" * 99),
    ]
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                *contaminated.items(),
                *clean.items(),
                (103, contaminated[103]),
            ],
        )
    )
    rows = (
        find_leaks(
            docs_df, make_df(spark, ITEMS_SCHEMA, items), block_chars=block_chars
        )
        .drop("text")
        .collect()
    )
    leaks = {row.doc_id: row.leaks for row in rows}
    assert sorted(row.doc_id for row in rows if row.contaminated) == [
        100,
        101,
        102,
        103,
        103,
        104,
    ]
    assert leaks[100] == [(1, len(prefix), len(prefix + QUESTION), 1.0, 0)]
    assert 0 < leaks[103][0].share < 0.2 and leaks[102][0].edits > 0
    assert [leak.item_id for leak in leaks[104]] == [None, 1] and leaks[110] == []


def test_drop_contaminated_preserves_clean_rows_and_schema(spark, as_if_huge):
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (90, QUESTION), (None, QUESTION)])
    )
    clean_df = drop_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)]))
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows_equal(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert (
        drop_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, [])).count()
        == docs_df.count()
    )


@pytest.mark.parametrize("operator", [find_leaks, drop_contaminated])
def test_single_block_benchmark_is_searched_once_without_join_or_shuffle(
    spark, as_if_huge, operator
):
    plan = get_physical_plan(
        operator(
            documents(spark, [(1, QUESTION)]),
            make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)]),
        )
    )
    assert plan.count("search_passages(") == 1
    assert "Join" not in plan and "Exchange" not in plan


def test_drop_contaminated_checks_every_benchmark_block(spark, as_if_huge):
    items = [(i, generate_text(i, 20)) for i in range(8)]
    docs_df = documents(spark, [*items, (8, QUESTION), (9, None)])
    assert_rows_equal(
        drop_contaminated(
            docs_df, make_df(spark, ITEMS_SCHEMA, items), block_chars=400
        ),
        [(8, QUESTION), (9, None)],
    )


def test_sample_data_leaks_match_documents_quoting_benchmark_items(spark):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = {
        row["item_id"]: normalize(row["text"]) for row in read_sample_rows("benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in read_sample_rows("documents")
    }
    leaks = set(
        benchmark_leaks(spark, data_dir("sf0.01"))
        .selectExpr("doc_id", "explode(leaks.item_id)")
        .collect()
    )
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert exact_matches and exact_matches <= leaks
    assert all(
        any(
            items[item_id][i : i + 40] in texts[doc_id]
            for i in range(len(items[item_id]) - 39)
        )
        for doc_id, item_id in leaks
    )
