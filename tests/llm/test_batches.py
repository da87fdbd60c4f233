"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkrank.llm.batches import (
    BATCH_BYTES_SETTING,
    DEFAULT_BATCH_BYTES,
    chunk_udf,
    map_chunks,
)
from linkrank.session import session_settings

TEXT_BYTES = 100_000


@pytest.fixture
def texts(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    return spark.range(100, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), TEXT_BYTES, "x").alias("text")
    )


def test_batch_size_is_bounded_by_default(texts):
    def measure_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"n_rows": [len(batch)], "batch_bytes": [batch.get_total_buffer_size()]}
        )

    batch_stats = map_chunks(
        texts, measure_batch, "n_rows bigint, batch_bytes bigint"
    ).collect()
    assert sum(row.n_rows for row in batch_stats) == 100
    assert (
        max(row.batch_bytes for row in batch_stats)
        < DEFAULT_BATCH_BYTES + 2 * TEXT_BYTES
    )


def test_session_batch_limit_is_preserved_and_oversized_texts_are_not_truncated(
    spark, texts
):
    def get_lengths(batch: list[str]) -> list[int]:
        return [len(text) for text in batch]

    with session_settings(spark, {BATCH_BYTES_SETTING: "1000"}):
        assert (
            texts.select(chunk_udf(get_lengths, "int")("text")).collect()
            == [(TEXT_BYTES,)] * 100
        )
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1000"
