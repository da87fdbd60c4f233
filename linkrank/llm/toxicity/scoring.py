"""Document-level toxicity scores, aggregated from clause scores in a single pass with no shuffle."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import chunk_udf, text_as_valid_utf8
from linkrank.llm.frames import with_struct_fields
from linkrank.llm.toxicity.grammar import ClauseScorer
from linkrank.llm.toxicity.lexicon import SEED_INSULTS

# Added to the word count so that a single word does not dominate the score of a very short text.
SMOOTHING_WORDS = 50

_EVIDENCE_SCHEMA = (
    "intensity double, clauses array<struct<start: int, end: int, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted insults and stems for the grammar, and the logistic parameters mapping intensity to probability."""

    insults: Mapping[str, float] = field(default_factory=SEED_INSULTS.copy)
    intercept: float = -4.0
    slope: float = 30.0


def length_discount(text: str) -> float:
    """Return the length normalization factor: the inverse square root of the smoothed word count.

    The square root is a compromise: long texts accumulate spurious matches, but abuse in them should still count.
    """
    return (len(text.split()) + SMOOTHING_WORDS) ** -0.5


def extract_evidence(model: ToxicityModel) -> Column:
    """Return a struct of the matched ``clauses`` in ``text`` and their ``intensity`` (length-normalized score sum)."""
    scorer = ClauseScorer(model.insults)

    def score_clauses(texts: list[str]) -> Iterator[tuple]:
        for text in texts:
            clauses = scorer.clauses(text)
            yield (
                sum(score for _, _, score in clauses) * length_discount(text)
                if clauses
                else 0.0
            ), clauses

    return chunk_udf(score_clauses, _EVIDENCE_SCHEMA)(text_as_valid_utf8())


def _probability(intensity: Column, model: ToxicityModel) -> Column:
    return 1 / (1 + F.exp(-model.intercept - model.slope * intensity))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a ``score`` from 0 to 1, plus the underlying ``intensity`` and ``clauses`` (0-based code point offsets).

    Each row is scored independently, using only its full text. Null or empty text gets no clauses and the
    model's lowest score.
    """
    score = _probability(F.col("intensity"), model).alias("score")
    return with_struct_fields(
        with_struct_fields(docs, extract_evidence(model)), F.struct(score)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    return docs.filter(
        _probability(extract_evidence(model)["intensity"], model) < threshold
    )
