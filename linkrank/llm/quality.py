"""Quality rules for documents and for the hosts they come from, in built-in functions only.

A host whose documents mostly fail the rules is unlikely to be good in the rest. Small hosts have noisy rates, so
each rate is shrunk towards the corpus under a beta prior that is estimated from all hosts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.expressions import WORD_PATTERN, let, text_or_empty, words
from linkrank.llm.frames import (
    join_lookup,
    null_safe_key,
    store_lookup,
    with_struct_fields,
)
from linkrank.plans.scratch import Stored, store

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# The prior weighs as much as this many documents: at least as a uniform prior does, and finitely if hosts are alike.
MIN_PRIOR_DOCS, MAX_PRIOR_DOCS = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """The limits for a document, and the largest shrunk share of failing documents that a host may have.

    Symbols are counted per word, and duplicate lines per line with a word. A good page, such as a listing or a
    song, can exceed these two limits, so they count only against its host.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30


def extract_host(url: Column) -> Column:
    """The host of a URL in lower case and without ``www.``; null if there is none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _count_repeated_words(tokens: Column) -> Column:
    """The number of words inside windows that occur more than once. Sorting puts equal windows side by side."""

    def window(start: Column) -> Column:
        text = F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(WINDOW_WORDS))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def covered(windows: Column) -> Column:
        def positions(i: Column) -> Column:
            return F.sequence(
                windows[i]["start"], windows[i]["start"] + WINDOW_WORDS - 1
            )

        later = F.sequence(F.lit(1), F.size(windows) - 1)
        repeats = F.filter(
            later, lambda i: windows[i]["text"] == windows[i - 1]["text"]
        )
        return F.array_distinct(
            F.flatten(
                F.transform(repeats, lambda i: F.concat(positions(i - 1), positions(i)))
            )
        )

    in_order = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(tokens) - WINDOW_WORDS), window)
    )
    return F.when(
        F.size(tokens) > WINDOW_WORDS, F.size(let(in_order, covered))
    ).otherwise(0)


def _quality_metrics(text: Column) -> Column:
    def counted(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_filled_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda tokens: let(filled_lines, lambda lines: counted(tokens, lines)),
    )


def add_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the measures of each whole text, all 0 for a null one, and whether it fails the rules (``base_failed``).

    ``word_chars`` are the code points in its ``n_words`` words. ``n_symbols`` counts markup characters,
    ``n_filled_lines`` the lines with a word, ``n_dup_lines`` those of them that equal an earlier line, and
    ``n_repeat_words`` the words inside three-word windows that occur more than once.
    """
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < rules.min_words) | repetitive
    return with_struct_fields(
        with_struct_fields(docs, _quality_metrics(text_or_empty())),
        F.struct(failed.alias("base_failed")),
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean and the weight in documents of a beta prior for ``n_failed`` / ``n_docs``, by the method of moments.

    Every host counts alike, so a giant one does not set the prior. The variance of the rates is that of the
    prior plus binomial noise, and only the former is wanted.
    """
    mean, variance, noise_share = hosts.selectExpr(
        "avg(n_failed / n_docs)", "var_samp(n_failed / n_docs)", "avg(1 / n_docs)"
    ).first()
    if not variance or noise_share == 1:
        return mean or 0.0, MAX_PRIOR_DOCS
    correlation = (variance / (mean * (1 - mean)) - noise_share) / (1 - noise_share)
    weight = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_DOCS
    return mean, min(max(weight, MIN_PRIOR_DOCS), MAX_PRIOR_DOCS)


def _compute_host_failure_rates(measured: DataFrame, rules: QualityRules) -> Stored:
    many_symbols = 100 * F.col("n_symbols") > rules.max_symbol_percent * F.col(
        "n_words"
    )
    many_dup_lines = 100 * F.col("n_dup_lines") > rules.max_dup_line_percent * F.col(
        "n_filled_lines"
    )
    failed = F.col("base_failed") | many_symbols | many_dup_lines
    counts = F.count("*").alias("n_docs"), F.count_if(failed).alias("n_failed")
    hosts = store(measured.filter("host IS NOT NULL").groupBy("host").agg(*counts))
    mean, weight = fit_beta_prior(hosts.df)
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    key = null_safe_key(F.col("host")).alias("key")
    rates = store_lookup(
        hosts.df.select(
            key, F.col("n_docs").alias("host_docs"), shrunk.alias("host_failure_rate")
        )
    )
    hosts.discard()
    return rates


def evaluate_document_quality(
    docs: DataFrame,
    host: Column,
    rules: QualityRules = QualityRules(),
    keep_text: bool = False,
) -> DataFrame:
    """Measure every document and add the verdict on its ``host``.

    Besides the columns of ``measure_documents`` there are ``host``, ``host_docs``, the shrunk
    ``host_failure_rate``, ``host_rejected``, and ``kept`` for documents that pass and whose host does. With
    ``keep_text`` the texts stay in the result, and are measured twice so that they need not be stored.

    A host's rate counts the documents that are ``base_failed`` or have too many symbols or duplicate lines.
    A document with a null host is judged by itself alone. Repeated rows each count. A rate equal to the limit
    passes. An empty table gives an empty result.
    """
    hosted = with_struct_fields(docs, F.struct(host.alias("host")))
    key = null_safe_key(F.col("host"))
    measured = store(add_quality_metrics(hosted, rules).drop("text")).df
    rates = _compute_host_failure_rates(measured, rules)
    rated = (
        add_quality_metrics(join_lookup(hosted, rates, key), rules)
        if keep_text
        else join_lookup(measured, rates, key)
    )
    rejected = F.coalesce(
        F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    verdict = F.struct(
        rejected.alias("host_rejected"),
        (~F.col("base_failed") & ~rejected).alias("kept"),
    )
    return with_struct_fields(rated, verdict)
