"""Learn corpus-specific insults and calibrate the toxicity score from labelled documents.

No fixed lexicon covers every language, and abusive words are inflected. A Spark job finds candidate stems that are
much more frequent in toxic examples. Most of them merely co-occur with abuse, so a stem is selected only if it
explains labels that the current lexicon does not.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import chunk_udf, text_as_valid_utf8
from linkrank.llm.frames import bounded_sample
from linkrank.llm.toxicity.lexicon import WordMatcher, lower_case
from linkrank.llm.toxicity.scoring import (
    ToxicityModel,
    extract_evidence,
    length_discount,
)
from linkrank.plans.scratch import Stored, store

MIN_STEM_CHARS, MAX_STEM_CHARS = 3, 9
STEM_WEIGHTS = (1.0, 0.5)

# Log-likelihood gain required to select a stem, set higher than any single example can contribute.
STEM_PENALTY = 5.0

# Standard deviations of the calibration prior on the intercept and the slope.
_PRIOR_STD = np.array([2.0, 20.0])


def _word_stems(word: Column) -> Column:
    lengths = F.sequence(
        F.lit(MIN_STEM_CHARS), F.least(F.length(word), F.lit(MAX_STEM_CHARS))
    )
    return F.transform(lengths, lambda length: F.left(word, length))


def _select_candidate_stems(examples: Stored, max_stems: int) -> list[str]:
    """Return the stems most associated with toxic examples, breaking ties in favour of longer stems."""
    n_toxic = examples.stats["n_toxic"]
    prefixes = F.regexp_extract_all(
        F.lower("text"), F.lit(rf"(?U)(\w{{{MIN_STEM_CHARS},{MAX_STEM_CHARS}}})\w*")
    )
    stems = F.array_distinct(
        F.flatten(F.transform(F.array_distinct(prefixes), _word_stems))
    )
    counts = (
        examples.df.select("toxic", F.explode_outer(stems).alias("stem"))
        .groupBy("stem")
        .agg(
            F.count_if("toxic").alias("n_toxic"),
            F.count_if(~F.col("toxic")).alias("n_clean"),
        )
    )
    lift = (F.col("n_toxic") / (n_toxic + 1)) / (
        (F.col("n_clean") + 1) / (examples.rows - n_toxic + 1)
    )
    candidates = counts.filter(
        F.col("stem").isNotNull() & (F.col("n_toxic") > 1) & (lift > 2)
    )
    top_stems = candidates.orderBy(
        F.desc(F.col("n_toxic") * F.log(lift)), F.desc(F.length("stem")), "stem"
    ).limit(max_stems)
    return [f"{row.stem}*" for row in top_stems.collect()]


class _StemSelector:
    """Sparse logistic regression with weights from ``STEM_WEIGHTS``, fitted by greedy forward selection and swaps.

    The grammar counts each word once, so words in the base lexicon are excluded here, and a stem is never selected
    together with a longer or shorter form of itself.
    """

    def __init__(self, examples: DataFrame, stems: list[str], base: ToxicityModel):
        candidate_matcher = WordMatcher(stems)
        base_matcher = WordMatcher(list(base.insults))

        def count_stems(texts: list[str]) -> Iterator[tuple]:
            for text in map(lower_case, texts):
                base_matches, discount = dict(base_matcher.find(text)), length_discount(
                    text
                )
                counts = Counter(
                    index
                    for start, index in candidate_matcher.find(text)
                    if start not in base_matches
                )
                yield list(counts), [count * discount for count in counts.values()]

        stem_matches = chunk_udf(
            count_stems, "stems array<int>, intensities array<double>"
        )(F.col("text"))
        features = examples.select(
            "doc_id",
            "toxic",
            extract_evidence(base)["intensity"].alias("known"),
            stem_matches.alias("found"),
        )
        table = (
            features.select("doc_id", "toxic", "known", "found.*")
            .toArrow()
            .sort_by("doc_id")
        )
        occurrences = table["stems"].combine_chunks()
        self._n_stems = len(stems)
        has_prefix = np.strings.startswith(
            np.array(stems)[:, None], np.strings.rstrip(stems, "*")
        )
        self._related = has_prefix | has_prefix.T
        self._rows = occurrences.value_parent_indices().to_numpy()
        self._stems = occurrences.flatten().to_numpy()
        # Margins are logits multiplied by the label sign, so larger is better.
        signs = np.where(table["toxic"].to_numpy(), 1.0, -1.0)
        self._base = signs * (base.intercept + base.slope * table["known"].to_numpy())
        self._effects = (
            signs[self._rows]
            * base.slope
            * table["intensities"].combine_chunks().flatten().to_numpy()
        )

    def select(self) -> np.ndarray:
        """Return each stem's weight, mostly 0. A broad stem selected early is replaced if narrower ones fit better."""
        weights = self._extended(np.zeros(self._n_stems))
        for stem in np.flatnonzero(weights):
            refit_weights = self._extended(
                np.where(np.arange(self._n_stems) == stem, 0.0, weights), barred=stem
            )
            weights = min(weights, refit_weights, key=self._cost)
        return weights

    def _margins(self, weights: np.ndarray) -> np.ndarray:
        return self._base + np.bincount(
            self._rows, self._effects * weights[self._stems], len(self._base)
        )

    def _cost(self, weights: np.ndarray) -> float:
        return np.logaddexp(
            0, -self._margins(weights)
        ).sum() + STEM_PENALTY * np.count_nonzero(weights)

    def _extended(self, weights: np.ndarray, barred: int = -1) -> np.ndarray:
        while True:
            margins = self._margins(weights)
            losses, margins = np.logaddexp(0, -margins)[self._rows], margins[self._rows]
            loss_reductions = (
                losses - np.logaddexp(0, -margins - weight * self._effects)
                for weight in STEM_WEIGHTS
            )
            gains = np.array(
                [
                    np.bincount(self._stems, reduction, self._n_stems)
                    for reduction in loss_reductions
                ]
            )
            gains[
                :,
                self._related[weights > 0].any(axis=0)
                | (np.arange(self._n_stems) == barred),
            ] = 0
            weight_index, stem = np.unravel_index(gains.argmax(), gains.shape)
            if gains[weight_index, stem] <= STEM_PENALTY:
                return weights
            weights[stem] = STEM_WEIGHTS[weight_index]


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the intercept and slope by Newton's method, with a Gaussian prior centred on their current values."""
    table = (
        examples.select(
            "doc_id", "toxic", extract_evidence(model)["intensity"].alias("x")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    signs = np.where(table["toxic"].to_numpy(), 1.0, -1.0)
    inputs = np.column_stack([signs, signs * table["x"].to_numpy()])
    params = prior = np.array([model.intercept, model.slope])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -inputs @ candidate).sum()
            + (((candidate - prior) / _PRIOR_STD) ** 2).sum() / 2
        )

    while True:
        errors = np.exp(-np.logaddexp(0, inputs @ params))
        hessian = (inputs.T * errors * (1 - errors)) @ inputs + np.diag(_PRIOR_STD**-2)
        step = np.linalg.solve(
            hessian, inputs.T @ errors - (params - prior) / _PRIOR_STD**2
        )
        next_params = min(
            (params + step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(params) - loss(next_params) < 1e-9:
            return replace(model, intercept=float(params[0]), slope=float(params[1]))
        params = next_params


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base: ToxicityModel = ToxicityModel(),
    max_examples: int = 20_000,
    max_stems: int = 2_000,
) -> ToxicityModel:
    """Extend and calibrate ``base`` on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The fit uses at most ``max_examples`` labelled documents, sampled by hash, and ``max_stems`` candidate stems,
    which bounds the size of the in-memory count table. Null ids and labels are ignored, identical texts are
    deduplicated, and conflicting labels resolve to toxic. Returns ``base`` unchanged unless both classes are present.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    )
    sampled_labels = bounded_sample(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id"), max_examples
    )
    labelled = docs.select("doc_id", text_as_valid_utf8().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    examples = store(deduplicated, n_toxic=F.count_if("toxic"))
    model = base
    if 0 < examples.stats["n_toxic"] < examples.rows:
        if stems := _select_candidate_stems(examples, max_stems):
            weights = _StemSelector(examples.df, stems, base).select()
            learned_insults = {
                stem: weight for stem, weight in zip(stems, weights.tolist()) if weight
            }
            model = replace(base, insults=learned_insults | dict(base.insults))
        model = _calibrate(model, examples.df)
    examples.discard()
    return model
