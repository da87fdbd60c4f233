import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm.quality import (
    MAX_PRIOR_DOCS,
    fit_beta_prior,
    extract_host,
    evaluate_document_quality,
    add_quality_metrics,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_workers,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, make_df, count_shuffles

COUNTS_SCHEMA = "n_docs bigint, n_failed bigint"


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_without_udfs_or_shuffles(spark):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(["a ", "A ", "b\n", "<é> ", "\n", " \n", "#"], k=n))
        for n in range(150)
    ]
    half_repeated = " ".join(f"w{n}" for n in [*range(15), *range(45)])
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *texts,
                half_repeated,
                "a a a a",
                LONG_TEXT + LONG_TEXT[:5000],
                "again " * 100_000,
            ]
        ),
    ]
    metrics_df = add_quality_metrics(with_clashing_columns(documents(spark, rows)))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert_rows_equal(
        metrics_df.select("doc_id", *columns),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )
    assert not uses_python_workers(metrics_df) and count_shuffles(metrics_df) == 0


def test_recovers_beta_prior_with_skewed_host_sizes(spark):
    rng = np.random.default_rng(7)
    sizes = np.append(rng.integers(1, 60, 5000), 10**9)
    hosts = make_df(
        spark,
        COUNTS_SCHEMA,
        zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()),
    )
    assert fit_beta_prior(hosts) == pytest.approx((0.2, 10), rel=0.15)


@pytest.mark.parametrize(
    ("hosts", "mean"),
    [
        ([], 0),
        ([(4, 1)], 0.25),
        ([(1, 0), (1, 1)], 0.5),
        ([(3, 3), (9, 9)], 1),
        ([(5, 2), (5, 3)], 0.5),
    ],
)
def test_prior_has_max_strength_without_overdispersion(spark, hosts, mean):
    assert fit_beta_prior(make_df(spark, COUNTS_SCHEMA, hosts)) == (
        mean,
        MAX_PRIOR_DOCS,
    )


@pytest.mark.parametrize("keep_text", [False, True])
def test_rejects_large_low_quality_host_but_not_host_with_few_documents(
    spark, either_size, keep_text
):
    hosts = {"farm": (20, 80), "unlucky": (1, 2), None: (1, 9)} | {
        f"site{n}": (9, 1) for n in range(20)
    }
    rows = [
        (
            n,
            generate_text(n, 60) if n < n_passing else None,
            host and f"https://WWW.{host}.example/{n}",
        )
        for host, (n_passing, n_failing) in hosts.items()
        for n in range(n_passing + n_failing)
    ]
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string, url string", rows)
    )
    quality_df = evaluate_document_quality(
        docs, extract_host(F.col("url")), keep_text=keep_text
    )
    actual = quality_df.collect()
    expected = {
        host and f"{host}.example": n_passing
        for host, (n_passing, _) in hosts.items()
        if host != "farm"
    }
    assert Counter(row.host for row in actual if row.kept) == expected and len(
        actual
    ) == len(rows)
    assert ("text" in quality_df.columns) == keep_text and not uses_python_workers(
        quality_df
    )


def test_symbols_and_duplicate_lines_penalize_host_but_not_document(spark):
    # Synthetic pages of 100 words or 10 non-empty lines, just above and exactly at the thresholds.
    pages = {
        "symbols": generate_text(1, 100) + "#" * 11,
        "few symbols": generate_text(1, 100) + "#" * 10,
        "menus": "\n\n".join([generate_text(n, 20) for n in range(5)] + ["Home"] * 5),
        "few menus": "\n\n".join(
            [generate_text(n, 20) for n in range(6)] + ["Home"] * 4
        ),
    }
    rows = [(n, *page) for n, page in enumerate([*pages.items()] * 20)]
    quality_df = evaluate_document_quality(
        make_df(spark, "doc_id bigint, source string, text string", rows),
        F.col("source"),
    )
    expected = [
        (host, False, not host.startswith("few"), host.startswith("few"))
        for host in pages
    ]
    assert_rows_equal(
        quality_df.select("host", "base_failed", "host_rejected", "kept"), expected * 20
    )
