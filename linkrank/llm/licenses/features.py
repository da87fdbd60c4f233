"""Word n-gram features for paragraphs, shared by training, scanning and template matching."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal column."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_labelled_texts_df(
    spark: SparkSession, rows: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a small DataFrame of ``text`` and ``family``, embedded in the query plan as a literal."""
    records = [{"text": text, "family": family} for text, family in rows]
    records_literal = nested_literal(
        records, "array<struct<text: string, family: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records_literal))


def tokens(paragraph: Column) -> Column:
    """Split a paragraph into lowercase alphanumeric tokens, normalizing 'licence' to 'license'."""
    normalized = F.replace(F.lower(paragraph), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams. ``words`` is evaluated several times, so it should be cheap."""
    next_words = F.slice(words, 2, F.size(words))
    return F.array_distinct(
        F.concat(
            words,
            F.transform(next_words, lambda word, i: F.concat_ws(" ", words[i], word)),
        )
    )
