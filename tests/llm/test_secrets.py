import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkrank.llm.queries import secret_scan
from linkrank.llm.secrets import CHARACTER_CLASSES, find_secrets, max_window_entropy
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    uses_python_workers,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, data_dir, count_shuffles

# All credentials in this file are fake test data.
RANDOM_KEY = "q7Zp2LxV9rTb4KmW8sYc1HdN6fGj"

# Secret kind -> (regex, capture group to check, minimum length of that group).
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(text):
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def test_pattern_spans_match_reference_without_udfs_or_shuffles(spark):
    rng = random.Random(8)
    fragments = ["Token", "API_KEY", "ſecret", "secret", "=", ": ", "'", " ", "\n"]
    fragments += ["AKIA", "Q7Q7Q7", "0a1b2c3d" * 2, "\U0001f332"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *texts,
                "token=secret: abcdefghij",
                LONG_TEXT + " passwd = 'abcdefgh' é" * 20_000,
            ]
        ),
    ]
    secrets_df = find_secrets(with_clashing_columns(documents(spark, rows)))
    spans = [
        [span for span in row.secrets if span.kind in REFERENCE_PATTERNS]
        for row in secrets_df.select("secrets").collect()
    ]
    assert spans == [find_pattern_spans(text) for _, text in rows]
    assert not uses_python_workers(secrets_df) and count_shuffles(secrets_df) == 0


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.name
)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    rng = random.Random(9)
    window_size = characters.window
    runs = [
        "".join(rng.choices(characters.alphabet[: 1 + n], k=window_size + n * n // 4))
        for n in range(64)
    ]
    actual = (
        documents(spark, enumerate(runs))
        .select(max_window_entropy(F.col("text"), characters))
        .collect()
    )
    expected = [
        max(
            entropy(run[start : start + window_size])
            for start in range(len(run) - window_size + 1)
        )
        for run in runs
    ]
    assert [row[0] for row in actual] == pytest.approx(expected, abs=1e-8)


def test_detects_high_entropy_substring_in_low_entropy_string(spark):
    padded = "A" * 300 + RANDOM_KEY + "A" * 300
    (row,) = find_secrets(
        documents(spark, [(1, f"é {padded} and {'xy1' * 30}")])
    ).collect()
    assert entropy(padded) < 1 and row.secrets == [
        ("entropy_base64", 2, 2 + len(padded))
    ]


def test_key_shorter_than_window_is_scored_in_full(spark):
    keys = [RANDOM_KEY[:length] for length in range(16, 25)]
    non_secrets = [
        RANDOM_KEY[:15],
        "xy1" * 7,
        "test_test_test_2024",
        "internationalization",
    ]
    docs = documents(
        spark,
        enumerate(f"é {run}== ok" for run in [*keys, "9f3a9f3a7c1e7c1e", *non_secrets]),
    )
    expected = (
        [[("entropy_base64", 2, 2 + len(key))] for key in keys]
        + [[("entropy_hex", 2, 18)]]
        + [[]] * len(non_secrets)
    )
    assert [row.secrets for row in find_secrets(docs).collect()] == expected


def test_entropy_threshold_scales_with_length_for_short_runs(spark):
    rng = random.Random(12)
    base64 = CHARACTER_CLASSES[1]
    runs = [
        "".join(rng.choices(base64.alphabet, k=length))
        for length in range(16, 24)
        for _ in range(100)
    ]
    rows = find_secrets(
        documents(spark, enumerate(runs)), classes=[base64], allow_list=()
    ).collect()
    expected = [entropy(run) >= 4 * math.log(len(run), 24) for run in runs]
    assert [bool(row.secrets) for row in rows] == expected and 0.9 * len(runs) < sum(
        expected
    ) < len(runs)


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    allowed = [f"sha384-{RANDOM_KEY}", f"{RANDOM_KEY}EXAMPLE"]
    allowed += ["QuickBrownFxJmpsVertheLazyDg", "abcdefghijklmnopqrstuvwx12"]
    docs = documents(spark, enumerate([*allowed, f"token={RANDOM_KEY}EXAMPLE"]))
    assert [
        row.kind for row in find_secrets(docs).select("secrets.kind").collect()
    ] == [[], [], [], [], ["assign"]]
    unfiltered = find_secrets(docs, allow_list=()).select("secrets.kind")
    assert all("entropy_base64" in row.kind for row in unfiltered.collect())


def test_secret_scan_matches_reference_on_sample_data(spark):
    expected = []
    for row in read_sample_rows("documents"):
        spans = find_pattern_spans(row["text"])
        counts, serialized = Counter(kind for kind, _, _ in spans), ",".join(
            ":".join(map(str, span)) for span in spans
        )
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (row["doc_id"], *(counts[kind] for kind in REFERENCE_PATTERNS), digest)
        )
    assert_rows_equal(secret_scan(spark, data_dir("sf0.01")).drop("spans"), expected)
