import random
from functools import reduce

import pytest
from pyspark.sql import functions as F

from linkrank.llm.queries import toxicity_scores
from linkrank.llm.tables import read_table
from linkrank.llm.toxicity.grammar import ABUSE, ALPHABET, ClauseScorer, build_cascade
from linkrank.llm.toxicity.lexicon import SEED_INSULTS
from linkrank.llm.toxicity.scoring import ToxicityModel, drop_toxic, score_toxicity
from linkrank.llm.toxicity.training import fit_toxicity
from linkrank.llm.toxicity.transducer import Transducer
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    make_df,
    get_physical_plan,
    count_shuffles,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


# All abusive text in this file is synthetic test data.
@pytest.mark.parametrize(
    ("clause", "score"),
    [
        ("What an idiot", 1),
        ("You are such an IDIOT", 2),
        ("You’re a stupid idiot", 4),
        ("You are not an idiot", 0.3),
        ("Not today, idiot", 1),
        ("The witness said the man was an idiot", 0.2),
        ('The word "idiot" is rude', 0.2),
        ('"Fine" then, idiot', 1),
        ("I will kill you", 4),
        ("I will never hurt you", 0.6),
        ("The letter said I will kill you", 0.8),
        ("Kill the process before you leave", 0),
        ("A closer look at the oxymoron", 0),
    ],
)
def test_scores_clauses_by_pattern(clause, score):
    text = f"Harmless İ start. {clause}! Not you."
    expected = [(18, 19 + len(clause), pytest.approx(score))] if score else []
    assert ClauseScorer(SEED_INSULTS).clauses(text) == expected


def test_composed_grammar_matches_transducers_applied_sequentially():
    def apply_transducer(transducer, symbols, weight):
        paths = [((), weight, transducer.start)]
        for symbol in symbols:
            arcs = (
                (path, arc)
                for path in paths
                for arc in transducer.arcs[path[2]][symbol]
            )
            paths = [
                ((*path[0], out_symbol), path[1] * arc_weight, next_state)
                for path, (out_symbol, arc_weight, next_state) in arcs
            ]
        return [path[:2] for path in paths if path[2] in transducer.finals]

    rng, cascade = random.Random(5), build_cascade()
    composed = reduce(Transducer.compose, cascade)
    for _ in range(2000):
        symbols = rng.choices(
            [symbol for symbol in ALPHABET if symbol != ABUSE], k=rng.randrange(10)
        )
        parses = [(symbols, 1.0)]
        for stage in cascade:
            parses = [
                output for parse in parses for output in apply_transducer(stage, *parse)
            ]
        assert all(out_symbols.count(ABUSE) == 1 for out_symbols, _ in parses)
        total = composed.total_weight((symbol, 1.0) for symbol in symbols)
        assert total == pytest.approx(sum(weight for _, weight in parses))


def test_learns_new_stem_but_not_co_occurring_words(spark):
    def make_text(n):
        abuse = " ".join(
            f"Qwark{generate_text((n, k), 1)}" for k in range(3)
        ) + " bystander" * (n % 3 == 0)
        return f"{generate_text(n, 40)} {abuse if n % 8 == 0 else ''} {generate_text(-n, 40)}"

    docs = with_clashing_columns(
        documents(
            spark, [(n, make_text(n)) for n in range(400)] + [(401, "a bystander " * 3)]
        )
    )
    labels = [(n, int(n % 8 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    model = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels), max_examples=200)
    assert model.insults.keys() - SEED_INSULTS.keys() == {"qwark*"}
    assert_rows_equal(
        drop_toxic(docs, model).select("doc_id"),
        [(n,) for n in [*range(400), 401] if n % 8],
    )


@pytest.mark.parametrize("labels", [[], [(4, 1), (90, 1)]])
def test_falls_back_to_base_model_when_a_class_has_no_examples(spark, labels):
    assert (
        fit_toxicity(
            documents(spark, EDGE_CASE_ROWS), make_df(spark, LABELS_SCHEMA, labels)
        )
        == ToxicityModel()
    )


def test_scores_edge_case_rows_in_one_pass_without_truncation(spark):
    docs = with_clashing_columns(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (100, LONG_TEXT + "\nI will kill you, idiot." * 12)],
        )
    )
    scored = score_toxicity(docs)
    *benign_scores, toxic_score = (
        row.score for row in scored.select("score").collect()
    )
    assert (
        len(set(benign_scores)) == 1
        and 0 < benign_scores[0] < 0.05
        and 0.5 < toxic_score <= 1
    )
    assert (
        count_shuffles(scored) == 0
        and get_physical_plan(drop_toxic(docs)).count("score_clauses(") == 1
    )
    assert drop_toxic(docs).dtypes == docs.dtypes


def test_held_out_precision_and_recall_on_sample_data(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    rows = toxicity_scores(spark, data_dir("sf0.1")).filter("held_out").collect()
    outcomes = [
        (row.predicted, labels[row.doc_id]) for row in rows if row.doc_id in labels
    ]
    true_pos, false_pos, false_neg = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_pos) > 0.95
        and true_pos / (true_pos + false_neg) > 0.9
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    folder = data_dir("sf0.01")
    flipped = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    read_table(spark, folder, "labels").withColumn("toxic", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, folder, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, folder).collect()
    )
