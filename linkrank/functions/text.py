"""Column expressions for extracting tokens, numbers and sites from text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII separators U+001C to U+001F.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

# A decimal number with optional sign and exponent. A plain cast would also accept "2.5d" and "NaN".
DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def split_tokens(line: Column, num_tokens: int) -> Column:
    """Split a line into an array that starts with its first ``num_tokens`` tokens.

    Leading or trailing whitespace produces an empty token. ``split`` recompiles its pattern for every row
    unless it is a single character, so whitespace is normalized to single spaces first. Most lines start
    with printable ASCII separated by single spaces, and skip the normalization as well.
    """
    is_normalized = line.rlike(r"\A" + "[!-~]+ " * num_tokens)
    normalized = F.when(is_normalized, line).otherwise(
        F.regexp_replace(line, f"{WHITE_SPACE}+", " ")
    )
    return F.split(normalized, " ", num_tokens + 1)


def extract_match(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of ``pattern``, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def extract_finite_number(text: Column | str, pattern: str) -> Column:
    """Extract the ``DECIMAL`` in the first capture group of ``pattern`` as a double; null on no match or overflow."""
    # Unlike a conditional on the value, this evaluates the regex only once and never casts non-numeric text.
    numbers = F.regexp_extract_all(text, F.lit(pattern), 1).cast("array<double>")
    return F.get(F.array_remove(F.array_remove(numbers, math.inf), -math.inf), 0)


def parse_number(text: Column) -> Column:
    """Parse text as a single finite decimal number, ignoring surrounding whitespace; null if invalid."""
    return extract_finite_number(
        text, rf"\A{WHITE_SPACE}*+({DECIMAL}){WHITE_SPACE}*+\z"
    )


def extract_site(url: Column) -> Column:
    """Extract the text from after the first ``://`` to the next ``/``, ``>`` or the end; null without ``://``."""
    scheme_end = F.instr(url, "://")
    after_scheme = F.substr(url, scheme_end + 3)
    return F.when(
        scheme_end > 0,
        F.substring_index(F.substring_index(after_scheme, "/", 1), ">", 1),
    )
