"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.expressions import text_or_empty
from linkrank.llm.leaks.decontaminate import find_leaks
from linkrank.llm.licenses.scan import scan_licenses
from linkrank.llm.licenses.training import default_license_model
from linkrank.llm.lines.dedup import drop_repeated_lines
from linkrank.llm.minhash.dedup import MinHashSettings, NearDuplicates
from linkrank.llm.mixing import SourceMix, assign_round_robin_weights
from linkrank.llm.quality import evaluate_document_quality
from linkrank.llm.secrets import find_secrets
from linkrank.llm.tables import read_table
from linkrank.llm.tokens import count_tokens
from linkrank.llm.toxicity.scoring import ToxicityModel, score_toxicity
from linkrank.llm.toxicity.training import fit_toxicity


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the 20% holdout set."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def build_training_mix(docs: DataFrame) -> SourceMix:
    """Build a mix with a 1.5x word budget, round-robin source weights of 3, 1 and 2, and at most two epochs."""
    return SourceMix(
        docs, assign_round_robin_weights(docs, (3, 1, 2)), budgets=[1.5], max_epochs=2
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, broken down by lead sentence and paragraph."""
    token_counts = count_tokens(read_table(spark, data_dir, "documents"))
    return token_counts.select(
        "doc_id", "n_tokens", "n_crossing", "n_outside", "sections"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    allocation = build_training_mix(
        read_table(spark, data_dir, "documents")
    ).allocation()
    sampled_words = F.expr("size * copies AS taken")
    return allocation.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license families and the paragraphs classified as license notices."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), default_license_model(spark)
    )
    return scanned.select("doc_id", "licenses", "notices")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, returning line counts and a hash of the remaining text."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents"), report=True
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("bigint").alias("n_dropped"),
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a similarity threshold of 0.85, and whether it is kept."""
    return NearDuplicates(
        read_table(spark, data_dir, "documents"), MinHashSettings(threshold=0.85)
    ).membership()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, and list the matching items and their locations."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks.selectExpr(
        "doc_id", "contaminated", "bigint(size(leaks)) AS n_items", "leaks"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        F.expr("bigint(size(clauses)) AS n_clauses"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its host pass, using ``source`` as the host."""
    evaluated = evaluate_document_quality(
        read_table(spark, data_dir, "documents"), host=F.col("source")
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's secret pattern matches, plus all spans including entropy findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = "assign", "access", "hex"
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
