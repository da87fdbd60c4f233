"""Finding credentials in texts by pattern and by entropy, in built-in functions only and without a shuffle.

A key is often a random stretch within a longer string, whose entropy as a whole says little. So a window slides
over each candidate. One character enters and one leaves per step, which changes two counts, and the sum of
c log c over the counts is corrected for those two instead of being computed anew.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.expressions import let, find_match_spans, text_or_empty
from linkrank.llm.frames import with_struct_fields

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
LONG_HEX_PATTERN = r"[0-9a-f]{32,}"

# Candidates that look random but are no credentials. A pattern may match anywhere in the candidate.
ALLOW_LIST = (
    r"^[^0-9]*$",  # words, paths and identifiers
    r"^[^A-Za-z]*$",  # numbers
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity hashes
    r"(?i)example|sample|dummy|placeholder|changeme|xxxxxx",  # stand-ins from documentation
    r"(?i)abcdefgh|01234567|12345678",  # alphabets written out
)

# Sums of c log c are kept as integers in these units, so that a long slide gathers no rounding error.
_UNITS_PER_BIT = 1 << 32


@dataclass(frozen=True)
class CharacterClass:
    """Runs of ``alphabet`` are secrets if some ``window`` of them has an entropy of ``min_bits`` per character.

    A shorter run of at least ``min_chars`` is one window. Below that, entropy does not tell keys from names.
    """

    name: str
    alphabet: str
    window: int
    min_bits: float
    min_chars: int = 16

    @property
    def pattern(self) -> str:
        """Matches the runs that are long enough to be scored."""
        return f"[{re.escape(self.alphabet)}]{{{min(self.min_chars, self.window)},}}"

    def width(self, run: Column) -> Column:
        """The length of the windows of a run."""
        return F.least(F.length(run), F.lit(self.window))

    def limit(self, run: Column) -> Column:
        """``min_bits``, scaled for a short run by the most entropy that its length allows."""
        scale = F.when(
            F.length(run) < self.window, F.log2(F.length(run)) / math.log2(self.window)
        ).otherwise(1.0)
        return self.min_bits * scale


# The limits lie about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "base64", string.ascii_letters + string.digits + "+/_-", window=24, min_bits=4.0
    ),
)


def max_window_entropy(candidate: Column, characters: CharacterClass) -> Column:
    """The largest Shannon entropy, in bits per character, among the windows of a run of the class."""
    window = characters.window
    terms = [
        round(count * math.log2(count or 1) * _UNITS_PER_BIT)
        for count in range(window + 1)
    ]
    gains = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def state(counts: Column, total: Column, least: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    def slide(now: Column, step: Column) -> Column:
        enters = step["enters"]
        leaves = step["leaves"]
        counts = now["counts"]
        lost = F.when(leaves >= 0, gains[counts[leaves] - 1]).otherwise(0)
        total = now["total"] + F.when(
            enters != leaves, gains[counts[enters]] - lost
        ).otherwise(0)
        moved = F.transform(
            counts,
            lambda n, code: n
            + (code == enters).cast("int")
            - (code == leaves).cast("int"),
        )
        return state(
            moved, total, F.when(step["is_full"], F.least(now["least"], total))
        )

    def steps(codes: Column) -> Column:
        def step(code: Column, i: Column) -> Column:
            leaves = F.coalesce(F.get(codes, i - window), F.lit(-1))
            return F.struct(
                code.alias("enters"),
                leaves.alias("leaves"),
                (i >= window - 1).alias("is_full"),
            )

        return F.transform(codes, step)

    coded = F.transform(
        F.split(candidate, ""),
        lambda char: F.position(char, F.lit(characters.alphabet)) - 1,
    )
    empty = state(
        F.array_repeat(F.lit(0), len(characters.alphabet)),
        F.expr("0L"),
        F.lit(None).cast("bigint"),
    )
    least = F.aggregate(
        let(coded, steps),
        empty,
        slide,
        lambda end: F.coalesce(end["least"], end["total"]),
    )
    width = characters.width(candidate)
    return F.log2(width) - least / (width * _UNITS_PER_BIT)


def _find_high_entropy_runs(
    text: Column, characters: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_secret(run: Column) -> Column:
        allowed = (
            run["value"].rlike("|".join(f"(?:{rule})" for rule in allow_list))
            if allow_list
            else F.lit(False)
        )
        return ~allowed & (
            max_window_entropy(run["value"], characters)
            >= characters.limit(run["value"])
        )

    return F.filter(find_match_spans(text, characters.pattern), is_secret)


def _find_pattern_matches(text: Column) -> dict[str, Column]:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    return {
        "assign": F.filter(find_match_spans(text, ASSIGNMENT_PATTERN), is_long_enough),
        "access": find_match_spans(text, ACCESS_KEY_PATTERN),
        "hex": find_match_spans(text, LONG_HEX_PATTERN),
    }


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` (code points from 0, exclusive) of each finding.

    The kinds 'assign' (a value given to a name such as password), 'access' (an access key id) and 'hex' are whole
    pattern matches and are always reported. 'entropy_NAME' is a whole run of one of the ``classes`` with a random
    window, unless the Java patterns of ``allow_list`` match in it. Findings of different kinds may overlap. They
    come by start, and at equal starts in the order of the kinds as given here.

    Each row is scanned by itself and whole. Null and empty texts have no findings.
    """
    text = text_or_empty()
    kinds = _find_pattern_matches(text) | {
        f"entropy_{each.name}": _find_high_entropy_runs(text, each, allow_list)
        for each in classes
    }

    def sortable(matches: Column, rank: int) -> Column:
        ranked = F.transform(
            matches, lambda match: F.struct(match.start, F.lit(rank), match.end)
        )
        return ranked.cast("array<struct<start: int, rank: int, end: int>>")

    def named(span: Column) -> Column:
        return F.struct(
            F.lit(list(kinds))[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    in_order = F.sort_array(
        F.concat(
            *(sortable(matches, rank) for rank, matches in enumerate(kinds.values()))
        )
    )
    return with_struct_fields(
        docs, F.struct(F.transform(in_order, named).alias("secrets"))
    )
