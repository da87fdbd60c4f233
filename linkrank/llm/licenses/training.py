"""Train and calibrate the license paragraph classifier, an L1-regularized multinomial logistic regression."""

import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.expressions import let
from linkrank.llm.frames import bounded_sample
from linkrank.llm.licenses.features import create_labelled_texts_df, ngrams, tokens
from linkrank.llm.licenses.templates import NONE, UNKNOWN, generate_training_paragraphs

# English stop words. N-grams that contain only stop words and numbers are not used as features.
STOP_WORDS = frozenset(
    "a all an and any are as at be by can for from he her if in into is it its may no not of on or she that the this"
    " to was with you".split()
)

HOLDOUT_MODULUS = 5

_GRADIENT_STEPS = 300
_TEMPERATURES = np.geomspace(0.5, 4, 13)
_UNKNOWN_OFFSETS = np.linspace(-2, 2, 17)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated linear model. Logits for ``classes`` are ``intercepts`` plus the ``weights`` of matching n-grams."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]

    @property
    def cue_words(self) -> list[str]:
        """The longest content word of each n-gram. A paragraph with none of these words matches no feature."""
        return sorted({max(_content_words(ngram), key=len) for ngram in self.weights})


def _content_words(ngram: str) -> list[str]:
    return [
        word for word in ngram.split() if word not in STOP_WORDS and not word.isdigit()
    ]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


class _BinaryFeatureMatrix:
    """Sparse binary paragraph-by-feature matrix, with a final column of ones for the intercept."""

    def __init__(self, paragraphs: Sequence[Sequence[str]], features: Sequence[str]):
        feature_index = {ngram: column for column, ngram in enumerate(features)}
        columns_by_row = [
            [feature_index[ngram] for ngram in paragraph if ngram in feature_index]
            + [len(features)]
            for paragraph in paragraphs
        ]
        self.shape = len(paragraphs), len(features) + 1
        self._rows = np.array(
            [row for row, columns in enumerate(columns_by_row) for _ in columns],
            np.int64,
        )
        self._columns = np.array(
            [column for columns in columns_by_row for column in columns], np.int64
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self._rows, vector[self._columns], self.shape[0])
                for vector in matrix.T
            ]
        )

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self._columns, vector[self._rows], self.shape[1])
                for vector in matrix.T
            ]
        )


def _fit_weights(
    feature_matrix: _BinaryFeatureMatrix, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the weights with accelerated proximal gradient descent (FISTA).

    Step sizes are derived from the row sums of the Gram matrix, which bound the curvature.
    """
    step_sizes = 2 / feature_matrix.transposed_times(
        feature_matrix.times(np.ones((feature_matrix.shape[1], 1)))
    )
    shrinkage = step_sizes * penalty
    shrinkage[-1] = 0
    weights = lookahead = np.zeros((feature_matrix.shape[1], targets.shape[1]))
    for step in range(_GRADIENT_STEPS):
        updated = lookahead - step_sizes * feature_matrix.transposed_times(
            np.exp(_log_softmax(feature_matrix.times(lookahead))) - targets
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights


def _fit_calibration(
    logits: np.ndarray, targets: np.ndarray, is_unknown: np.ndarray
) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class offset that maximize the holdout likelihood.

    Ties are broken in favor of the smallest adjustment.
    """

    def loss(params: tuple[float, float]) -> tuple[float, float]:
        temperature, offset = params
        log_likelihood = (
            _log_softmax(logits / temperature + offset * is_unknown) * targets
        ).sum()
        return -log_likelihood, abs(np.log(temperature)) + abs(offset)

    return min(product(_TEMPERATURES, _UNKNOWN_OFFSETS), key=loss)


def fit_license_model(
    examples: DataFrame, max_examples: int = 20_000, penalty: float = 0.2
) -> LicenseModel:
    """Fit a model on paragraphs (``text``) whose ``family`` label is a license family, 'unknown' or 'none'.

    Training runs in driver memory on a hash-based sample of at most ``max_examples`` distinct rows without nulls.
    About a fifth of the sample is held out for calibration. A larger ``penalty`` keeps fewer n-grams in the model.
    """
    sample_df = bounded_sample(
        examples.select("text", "family").dropna().distinct(), max_examples
    )
    rows = sample_df.select(
        "text", "family", let(tokens(F.col("text")), ngrams).alias("grams")
    ).collect()
    holdout_mask = np.array(
        [zlib.crc32(row.text.encode()) % HOLDOUT_MODULUS == 0 for row in rows], bool
    )
    if holdout_mask.all():
        raise ValueError("there are no labelled paragraphs to fit on")
    classes = [NONE, UNKNOWN, *sorted({row.family for row in rows} - {NONE, UNKNOWN})]
    targets = np.array(
        [[row.family == name for name in classes] for row in rows], float
    )
    train_ngrams, holdout_ngrams = (
        [
            row.grams
            for row, is_holdout in zip(rows, holdout_mask)
            if is_holdout == split
        ]
        for split in (False, True)
    )
    counts = Counter(ngram for paragraph in train_ngrams for ngram in paragraph)
    features = sorted(
        ngram for ngram, count in counts.items() if count > 1 and _content_words(ngram)
    )
    weights = _fit_weights(
        _BinaryFeatureMatrix(train_ngrams, features), targets[~holdout_mask], penalty
    )
    is_unknown = np.array(classes) == UNKNOWN
    temperature, offset = _fit_calibration(
        _BinaryFeatureMatrix(holdout_ngrams, features).times(weights),
        targets[holdout_mask],
        is_unknown,
    )
    weights = (weights / temperature).round(3)
    nonzero_weights = {
        ngram: row.tolist() for ngram, row in zip(features, weights) if row.any()
    }
    return LicenseModel(
        classes, (weights[-1] + offset * is_unknown).tolist(), nonzero_weights
    )


def default_license_model(spark: SparkSession) -> LicenseModel:
    """Fit a model for common open and proprietary licenses on synthetic paragraphs generated from the templates."""
    return fit_license_model(
        create_labelled_texts_df(spark, generate_training_paragraphs())
    )
