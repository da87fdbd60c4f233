import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm.expressions import let
from linkrank.llm.licenses.features import create_labelled_texts_df, ngrams, tokens
from linkrank.llm.licenses.scan import scan_licenses
from linkrank.llm.licenses.templates import NONE, generate_training_paragraphs
from linkrank.llm.licenses.training import default_license_model, fit_license_model
from linkrank.plans.scratch import scratch_scope
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_workers,
    with_clashing_columns,
)
from tests.support import make_df, count_shuffles

# Synthetic paragraphs, worded differently from the model's training data.
NOTICES = {
    "Our toolkit comes to you under the APACHE LICENCE (v2), see the accompanying file.": "apache",
    "Feel free to reuse these snippets; the MIT license applies.": "mit",
    "Photo by a reader, CC BY-SA 3.0, via an archive.": "cc-by-sa",
    "Course notes: CC BY-NC 4.0.": "cc-by-nc",
    "Figures are shared under Creative Commons Attribution 4.0.": "cc-by",
    "You should have received a copy of the GNU General Public License along with this program.": "gpl",
    "You should have received a copy of the GNU Lesser General Public License along with this library.": "lgpl",
    "© 2021 Made-up Media Ltd. All Rights Reserved.": "proprietary",
    "Copyright 2019 Someone. All rights reserved. Covered by a BSD-style license found in this folder.": "bsd",
    f"{generate_text(1, 300)} Released under the Mozilla Public License. {generate_text(2, 300)}": "mpl",
}
NON_NOTICES = [
    "He lost his driving license and took public transport to MIT.",
    "The Apache helicopter was reserved for the general.",
    "Er kommt mit dem Rad.",
]

LGPL_HEADER = """\
This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.

This library is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
Lesser General Public License for more details.

You should have received a copy of the GNU Lesser General Public
License along with this library; if not, write to the Free Software
Foundation, Inc.
"""


@pytest.fixture(scope="module")
def model(session):
    with scratch_scope():
        return default_license_model(session)


def test_detects_unseen_notices_and_ignores_unrelated_mentions(spark, model):
    texts = [*NOTICES, *NON_NOTICES]
    licenses_by_text = dict(
        scan_licenses(documents(spark, enumerate(texts)), model)
        .select("text", "licenses")
        .collect()
    )
    assert licenses_by_text == {
        text: [NOTICES[text]] if text in NOTICES else [] for text in texts
    }


def test_confirms_hard_wrapped_standard_header(spark, model):
    texts = [LGPL_HEADER, textwrap.indent(LGPL_HEADER, " * ").replace("\n", "\r\n")]
    for row in scan_licenses(documents(spark, enumerate(texts)), model).collect():
        assert row.licenses == ["lgpl"]
        assert [n.paragraph + n.n_lines - 1 for n in row.notices if n.confirmed] == [
            2,
            8,
            11,
        ]


def test_detects_adjacent_notices_at_any_line_width(spark, model):
    rows = [
        (
            "\n".join(
                [
                    *textwrap.wrap(text, width, break_long_words=False),
                    "Dedicated to the public domain.",
                ]
            ),
            family,
        )
        for text, family in NOTICES.items()
        for width in (1, 12, 25, 40, 72)
    ]
    results = scan_licenses(
        make_df(spark, "text string, family string", rows), model
    ).collect()
    assert [
        row.text
        for row in results
        if not {row.family, "public-domain"} <= set(row.licenses)
    ] == []


def test_unsupported_license_family_is_unknown_and_unconfirmed(spark, model):
    docs_df = documents(
        spark,
        [(1, "Intro.\nLicensed under the Quokka Reciprocal License, Version 2.0.")],
    )
    (row,) = scan_licenses(docs_df, model).collect()
    assert row.licenses == [] and [
        (n.paragraph, n.family, n.confirmed) for n in row.notices
    ] == [(1, "unknown", False)]


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    docs_df = documents(spark, [(1, "Released under the MIT License.")])
    (row,) = scan_licenses(
        docs_df, model, templates={"mit": ["Permission is hereby granted"]}
    ).collect()
    assert row.licenses == [] and [(n.family, n.confirmed) for n in row.notices] == [
        ("mit", False)
    ]


def test_held_out_scores_match_dense_model_and_are_calibrated(spark, model):
    held_out = sorted(
        set(generate_training_paragraphs(seed=1)) - set(generate_training_paragraphs())
    )
    docs_df = make_df(spark, "text string, family string", held_out).withColumn(
        "grams", let(tokens(F.col("text")), ngrams)
    )
    rows = scan_licenses(docs_df, model, min_probability=0).collect()
    is_correct, confidences = [], []
    for row in rows:
        odds = np.exp(
            np.sum(
                [
                    model.intercepts,
                    *(model.weights[g] for g in row.grams if g in model.weights),
                ],
                axis=0,
            )
        )
        family = model.classes[odds.argmax()]
        probability = odds.max() / odds.sum()
        expected = [] if family == NONE else [(family, pytest.approx(probability))]
        assert [
            (notice.family, notice.probability) for notice in row.notices
        ] == expected
        is_correct.append(family == row.family)
        confidences.append(probability)
    assert np.mean(is_correct) > 0.97 and np.mean(confidences) == pytest.approx(
        np.mean(is_correct), abs=0.02
    )


def test_scans_edge_case_rows_in_full_without_python_workers_or_shuffle(spark, model):
    lines = [
        "All rights reserved.",
        LONG_TEXT,
        "Released under the MIT License.",
        "All rights reserved.",
    ]
    rows = [*EDGE_CASE_ROWS, (100, "\n".join(lines))]
    scanned_df = scan_licenses(with_clashing_columns(documents(spark, rows)), model)
    assert [row.licenses for row in scanned_df.collect()] == [[]] * len(
        EDGE_CASE_ROWS
    ) + [["mit", "proprietary"]]
    assert not uses_python_workers(scanned_df) and count_shuffles(scanned_df) == 0
    assert scan_licenses(documents(spark, []), model).collect() == []


def test_fit_raises_without_labelled_examples(spark):
    with pytest.raises(ValueError, match="no labelled paragraphs"):
        fit_license_model(
            create_labelled_texts_df(spark, [(None, "mit"), ("text", None)])
        )
