"""Classify each document's paragraphs with row-level expressions. The model is embedded in the plan as a literal."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.expressions import let, text_or_empty
from linkrank.llm.frames import with_struct_fields
from linkrank.llm.licenses.features import (
    nested_literal,
    create_labelled_texts_df,
    ngrams,
    tokens,
)
from linkrank.llm.licenses.templates import NONE, TEMPLATES, UNKNOWN
from linkrank.llm.licenses.training import LicenseModel


def _get_template_ngrams(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> dict[str, list[list[str]]]:
    """Map each license family to the n-grams of each of its templates."""
    df = create_labelled_texts_df(
        spark, ((text, family) for family, texts in templates.items() for text in texts)
    )
    rows = df.select(
        "family", let(tokens(F.col("text")), ngrams).alias("grams")
    ).collect()
    return {
        family: [row.grams for row in rows if row.family == family and row.grams]
        for family in templates
    }


def _paragraph_ranges(lines: Column, known_bigrams: list[str]) -> Column:
    """Return the ``first`` and ``last`` line index of each paragraph, in order, given the tokens of each line."""

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"))

    def is_paragraph_start(index: Column) -> Column:
        prev_word = F.try_element_at(F.get(lines, index - 1), F.lit(-1))
        next_word = F.get(F.get(lines, index), 0)
        return ~F.coalesce(
            F.concat(prev_word, F.lit(" "), next_word).isin(known_bigrams), F.lit(False)
        )

    def find_multiline_spans(starts: Column) -> Column:
        spans = F.transform(
            starts, lambda first, i: build_span(first, F.get(starts, i + 1) - 1)
        )
        return F.filter(spans, lambda span: span["last"] > span["first"])

    multiline_spans = let(
        F.filter(F.sequence(F.lit(0), F.size(lines)), is_paragraph_start),
        find_multiline_spans,
    )
    return F.sort_array(
        F.concat(
            F.transform(lines, lambda _, index: build_span(index, index)),
            multiline_spans,
        )
    )


def class_probabilities(grams: Column, model: LicenseModel) -> Column:
    """Compute the probability of each model class from a paragraph's distinct n-grams."""
    weights = nested_literal(model.weights, "map<string, array<double>>")

    def add_weights(logits: Column, gram: Column) -> Column:
        return F.zip_with(logits, weights[gram], lambda logit, weight: logit + weight)

    def normalize(scores: Column) -> Column:
        total = F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + score)
        return let(
            total, lambda divisor: F.transform(scores, lambda score: score / divisor)
        )

    def softmax(logits: Column) -> Column:
        return let(
            F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits))),
            normalize,
        )

    features = F.filter(grams, lambda gram: gram.isin(list(model.weights)))
    return F.aggregate(
        features,
        nested_literal(model.intercepts, "array<double>"),
        add_weights,
        softmax,
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add each document's detected license ``notices`` and its confirmed license families as ``licenses``.

    Every line is treated as a paragraph. So is any run of lines, of any length, in which every line break falls
    within a bigram from the templates or the model. This rejoins hard-wrapped notices without merging unrelated
    adjacent lines.

    A paragraph is a notice unless its most likely class is 'none'. Each notice has ``paragraph`` (the zero-based
    index of its first line), ``n_lines``, the ``probability`` of the predicted class, and ``family`` (that class,
    or 'unknown' below ``min_probability``). ``similarity`` is the highest fraction of a template's n-grams found in
    the notice, across the family's ``templates``. The notice is ``confirmed`` if this is at least
    ``min_similarity``. Ties between classes are broken by the model's class order.

    Each row is scanned independently and in full. Null and empty texts have no notices.
    """
    grams_by_family = _get_template_ngrams(docs.sparkSession, templates)
    template_grams = nested_literal(
        grams_by_family, "map<string, array<array<string>>>"
    )
    vocabulary = set(model.weights).union(
        *(grams for gram_lists in grams_by_family.values() for grams in gram_lists)
    )
    known_bigrams = sorted(gram for gram in vocabulary if " " in gram)

    def predict_family(probabilities: Column) -> Column:
        top_probability = F.array_max(probabilities)
        top_class = F.lit(model.classes)[
            F.array_position(probabilities, top_probability) - 1
        ]
        family = F.when(top_probability >= min_probability, top_class).otherwise(
            UNKNOWN
        )
        return F.when(
            top_class != NONE,
            F.struct(family.alias("family"), top_probability.alias("probability")),
        )

    def build_notice(prediction: Column, grams: Column, span: Column) -> Column:
        def containment(template: Column) -> Column:
            return F.size(F.array_intersect(template, grams)) / F.size(template)

        similarity = F.coalesce(
            F.array_max(F.transform(template_grams[prediction.family], containment)),
            F.lit(0.0),
        )
        fields = {
            "paragraph": span["first"],
            "n_lines": span["last"] - span["first"] + 1,
            "family": prediction.family,
            "probability": prediction.probability,
            "similarity": similarity,
            "confirmed": similarity >= min_similarity,
        }
        return F.when(
            prediction.isNotNull(),
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    def detect_notice(lines: Column, span: Column) -> Column:
        def classify(grams: Column) -> Column:
            prediction = let(class_probabilities(grams, model), predict_family)
            return let(prediction, lambda result: build_notice(result, grams, span))

        def classify_if_candidate(words: Column) -> Column:
            return F.when(
                F.exists(words, lambda word: word.isin(model.cue_words)),
                let(ngrams(words), classify),
            )

        return let(
            F.flatten(
                F.transform(F.sequence(span["first"], span["last"]), lambda i: lines[i])
            ),
            classify_if_candidate,
        )

    def find_notices(lines: Column) -> Column:
        notices = F.transform(
            _paragraph_ranges(lines, known_bigrams),
            lambda span: detect_notice(lines, span),
        )
        return F.filter(notices, lambda notice: notice.isNotNull())

    def summarize_notices(notices: Column) -> Column:
        families = F.sort_array(
            F.array_distinct(
                F.filter(notices, lambda notice: notice.confirmed)["family"]
            )
        )
        return F.struct(families.alias("licenses"), notices.alias("notices"))

    words_by_line = F.transform(F.split(text_or_empty(), "\n"), tokens)
    return with_struct_fields(
        docs, let(let(words_by_line, find_notices), summarize_notices)
    )
