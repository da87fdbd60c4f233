"""Parse link files: text with one ``source predicate target ...`` statement per line, such as N-Triples."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import split_tokens
from linkrank.plans.scratch import store
from linkrank.plans.tuning import with_columns_no_pushdown


class MalformedLinesError(ValueError):
    """Raised when a strict read finds lines with fewer than three tokens."""


@dataclass(frozen=True)
class ParsedLinkDump:
    """The parsed links (``src``, ``dst``) and rejected lines (``line_text``) of a dump."""

    links: DataFrame
    rejected: DataFrame
    n_rejected: int


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the first three tokens of ``line_text`` as ``src``, ``predicate`` and ``dst``.

    Tokens are kept verbatim, even if empty. ``dst`` is null for lines with fewer than three tokens.
    """
    fields = [
        F.get("_tokens", index).alias(name)
        for index, name in enumerate(["src", "predicate", "dst"])
    ]
    return with_columns_no_pushdown(
        lines_df, _tokens=split_tokens(F.col("line_text"), 3)
    ).select(*lines_df.columns, *fields)


def extract_links(lines_df: DataFrame) -> DataFrame:
    """Return one row (``src``, ``predicate``, ``dst``) per well-formed line, including duplicates."""
    return (
        parse_lines(lines_df)
        .filter("dst IS NOT NULL")
        .select("src", "predicate", "dst")
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the input rows that cannot be parsed as a link, unchanged."""
    return parse_lines(lines_df).filter("dst IS NULL").select(*lines_df.columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, folder or glob as rows of ``dump_file`` and ``line_text``."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS dump_file", "value AS line_text"
    )


def read_dump(spark: SparkSession, path: str, strict: bool = False) -> ParsedLinkDump:
    """Parse link files in a single pass. With ``strict``, raise ``MalformedLinesError`` if any line is malformed."""
    parsed_df = parse_lines(read_lines(spark, path))
    compact_df = parsed_df.selectExpr(
        "src", "dst", "if(dst IS NULL, line_text, NULL) AS line_text"
    )
    table = store(compact_df, n_rejected=F.count("line_text"))
    dump = ParsedLinkDump(
        links=table.df.filter("dst IS NOT NULL").select("src", "dst"),
        rejected=table.df.filter("dst IS NULL").select("line_text"),
        n_rejected=table.stats["n_rejected"],
    )
    if strict and dump.n_rejected:
        sample_line = dump.rejected.first().line_text
        raise MalformedLinesError(
            f"{dump.n_rejected} lines of {path} give no link, such as {sample_line!r}"
        )
    return dump


def validate_files(lines_df: DataFrame) -> DataFrame:
    """Per ``dump_file``, count blank lines, short lines, links with an empty name and valid links."""
    is_malformed = F.col("dst").isNull()
    is_blank = is_malformed & (F.concat_ws("", "src", "predicate") == "")
    has_empty_name = (F.col("src") == "") | (F.col("dst") == "")
    return (
        parse_lines(lines_df)
        .groupBy("dump_file")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_blank).alias("n_blank"),
            F.count_if(is_malformed & ~is_blank).alias("n_short"),
            F.count_if(~is_malformed & has_empty_name).alias("n_empty_name"),
            F.count_if(~is_malformed & ~has_empty_name).alias("n_good"),
            F.bool_and(~is_malformed).alias("passes_strict"),
        )
    )
