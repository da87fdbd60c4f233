"""Tests for the predefined corpus queries and the corpus pipeline."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkrank.llm import queries, queries_sql
from linkrank.llm.tables import SCHEMAS, read_table
from linkrank.plans.scratch import store
from tests.llm.support import EDGE_CASE_ROWS, generate_text, with_clashing_columns
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
)
from tests.test_recovery import fail_first_attempt, simulate_executor_loss

QUERIES = """
    section_token_counts source_mix license_scan line_dedup near_duplicates benchmark_leaks toxicity_scores
    host_quality secret_scan
""".split()


def write_corpus(folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("name", ["line_dedup", "near_duplicates", "host_quality"])
def test_query_matches_sql_on_sample_data(spark, name):
    folder = data_dir("sf0.01")
    assert_matches_sql(
        getattr(queries, name)(spark, folder),
        getattr(queries_sql, name.upper()),
        folder,
        SCHEMAS,
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, tmp_path, name):
    assert getattr(queries, name)(spark, write_corpus(tmp_path)).collect() == []


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    footer = "A footer that three pages share"
    question = generate_text("question", 30)
    texts = {n: generate_text(n, 100) for n in range(100, 140)}
    # Synthetic toxic text.
    texts[100] += ". You stupid idiot, I will kill you."
    texts |= {n: f"{texts[n]}\n{footer}" for n in (101, 102, 103)}
    texts |= {105: texts[104] + " more", 106: f"{texts[106]} {question}"}
    rows = [
        (n, text, None, None, None if text is None else len(text))
        for n, text in EDGE_CASE_ROWS
    ]
    rows += [(n, text, "en", f"source{n % 2}", len(text)) for n, text in texts.items()]
    labels = [(n, 1, int(n == 100)) for n in texts]
    folder = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, question)]
    )
    docs, changes = with_clashing_columns(read_table(spark, folder, "documents")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, store(stage(spark, docs, folder)).df
        assert docs.dtypes == input_df.dtypes
        old_rows, new_rows = (
            Counter(df.drop("tags").collect()) for df in (input_df, docs)
        )
        changes[name] = sorted(row.doc_id for row in old_rows - new_rows), sorted(
            row[:5] for row in new_rows - old_rows
        )
    trimmed = [
        (n, generate_text(n, 100), "en", f"source{n % 2}", len(generate_text(n, 100)))
        for n in (101, 102)
    ]
    assert changes == {
        "toxicity": ([100], []),
        "line_dedup": ([101, 102], trimmed),
        "near_dedup": ([90, 105], []),
        "decontamination": ([106], []),
    }
    mixed = (
        corpus_pipeline.mix_sources(spark, docs, folder)
        .select("doc_id", "text", "epoch")
        .collect()
    )
    assert {row.epoch for row in mixed if row.doc_id == 110} == {0, 1}
    assert Counter(
        corpus_pipeline.run(spark, folder).select("doc_id", "text", "epoch").collect()
    ) == Counter(mixed)


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup", "mixing"])
def test_stages_recover_from_task_failures_and_executor_loss(spark, name):
    folder = data_dir("sf0.001")
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = read_table(spark, folder, "documents")
    retried_df = stage(spark, fail_first_attempt(docs), folder)
    simulate_executor_loss(spark)
    assert_rows_equal(retried_df, stage(spark, docs, folder).collect())
