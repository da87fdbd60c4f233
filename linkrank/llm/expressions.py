"""Row-level column expressions for strings and arrays, using only Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the ``words`` in ``text``."""
    return F.size(words(text)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would re-evaluate it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def sorted_distinct(values: Column) -> Column:
    """Sort and deduplicate an array that has no nulls. Avoids ``array_distinct``, which is quadratic for structs."""
    return let(
        F.sort_array(values),
        lambda xs: F.filter(xs, lambda value, i: ~value.eqNullSafe(F.get(xs, i - 1))),
    )


def prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty integer array by recursive doubling, in O(n log n) instead of O(n^2)."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    return let(
        values,
        lambda xs: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(xs)).cast("int")), xs, add_shifted
        ),
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``start``, ``end`` and ``value``.

    Offsets are zero-based code points and ``end`` is exclusive. ``pattern`` must not match the empty string.
    """

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        return F.when(
            F.size(values) > 0, F.zip_with(values, ends, build_span)
        ).otherwise(F.array())

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
