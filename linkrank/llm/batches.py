"""Running array code over the texts of a partition, a bounded chunk at a time."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from linkrank.llm.expressions import text_or_empty

# Working arrays take some tens of bytes per character, and stay in the processor's cache at this size.
CHUNK_BYTES = 1 << 19

# A batch on its way to Python is held several times over outside the heap, and Spark's own bound is 64 MiB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 2 << 20


def text_as_bytes() -> Column:
    """``text`` for tasks that work on UTF-8 bytes; null is empty."""
    return text_or_empty().cast("binary")


def text_as_valid_utf8() -> Column:
    """``text`` for tasks that work on code points; null is empty, and a broken byte sequence is U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def _chunk_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    filled = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    return pairwise([0, *(np.flatnonzero(np.diff(filled)) + 1), len(texts)])


def _set_default_batch_size(spark: SparkSession) -> None:
    """Give a session that names no batch size a small one. It stays, because the rows are computed later."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    returns: StructType | str,
) -> DataFrame:
    """The rows that ``function`` makes of each chunk of whole ``rows``, which have a non-null ``text``."""
    _set_default_batch_size(rows.sparkSession)

    def over_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            function(batch[start:end])
            for batch in batches
            for start, end in _chunk_ranges(batch["text"])
        )

    over_chunks.__name__ = function.__name__
    return rows.mapInArrow(over_chunks, returns)


def chunk_udf(function: Callable[..., Iterable], returns: str) -> Callable[..., Column]:
    """An Arrow UDF whose first argument is a non-null text.

    ``function`` gets one list per argument, for a chunk of whole rows, and gives one value per row.
    """
    _set_default_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def over_chunks(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[start:end].to_pylist() for column in columns]
            for start, end in _chunk_ranges(columns[0])
        )
        return pa.concat_arrays(
            [pa.array(list(function(*chunk)), arrow_type) for chunk in chunks]
        )

    over_chunks.__name__ = function.__name__
    return F.arrow_udf(over_chunks, spark_type)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every pair (i, value) with ``starts[i] <= value < ends[i]``, as two arrays in order."""
    lengths = np.maximum(ends - starts, 0)
    owners = np.repeat(np.arange(len(starts)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts - np.cumsum(lengths) + lengths)[owners],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that spreads every bit over all others (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
