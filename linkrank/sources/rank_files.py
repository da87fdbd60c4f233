"""Read and write ranks in two formats: CSV lines ``name,rank`` and tuple lines ``('name', rank)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import DECIMAL, extract_finite_number, extract_match
from linkrank.plans.tuning import with_columns_no_pushdown

# Patterns for the text after the last comma of a line.
_CSV_SUFFIX_PATTERN = rf"\A({DECIMAL})\z"
_TUPLE_SUFFIX_PATTERN = rf"\A ({DECIMAL})\)\z"

_OUTPUT_FOLDER_PATTERN = r"\Aoutput-([0-9]{1,4})workers\z"


def write_csv(ranks: DataFrame, path: str, mode: str) -> None:
    """Write ``src,rank`` without a header. Names are quoted where needed and never trimmed."""
    # Readers strip a byte order mark at the start of a file, so sort names that begin with one last.
    sorted_df = ranks.select("src", "rank").sortWithinPartitions(
        F.col("src").startswith("\N{BOM}")
    )
    sorted_df.write.csv(
        path, mode=mode, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def write_tuples(ranks: DataFrame, path: str, mode: str) -> None:
    """Write one ``('src', rank)`` per line, backslash-escaping single quotes and backslashes in the name."""
    escaped_name = F.regexp_replace("src", r"(['\\])", r"\\$1")
    line = F.concat(
        F.lit("('"),
        escaped_name,
        F.lit("', "),
        F.col("rank").cast("string"),
        F.lit(")"),
    )
    ranks.select(line).write.mode(mode).text(path)


def _unquote(name: Column, is_csv: Column) -> Column:
    def is_enclosed_in(quote: str) -> Column:
        return name.startswith(quote) & name.endswith(quote) & (F.length(name) > 1)

    inner_text = F.substr(name, F.lit(2), F.length(name) - 2)
    is_quoted = is_enclosed_in('"') | (~is_csv & is_enclosed_in("'"))
    return F.when(
        is_quoted, F.regexp_replace(inner_text, r"(?s)\\(.)", "$1")
    ).otherwise(name)


def parse_rank_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``src`` and ``rank`` to rows of ``file_path`` and ``line_text``. Malformed lines get a null rank."""
    line = F.col("line_text")
    is_csv = F.col("file_path").endswith(".csv")
    suffix = F.substring_index(line, ",", -1)
    rank = (
        F.when(~line.contains(","), None)
        .when(is_csv, extract_finite_number("_end", _CSV_SUFFIX_PATTERN))
        .when(
            line.startswith("("), extract_finite_number("_end", _TUPLE_SUFFIX_PATTERN)
        )
    )
    name_start = F.when(is_csv, 1).otherwise(2)
    name = F.substr(line, name_start, F.length(line) - F.length("_end") - name_start)
    parsed_df = with_columns_no_pushdown(
        lines_df.withColumn("_end", suffix), _name=name, rank=rank
    )
    return parsed_df.select(
        *lines_df.columns, _unquote(F.col("_name"), is_csv).alias("src"), "rank"
    )


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read the ranks (``src``, ``rank``) from an output folder in either format, skipping malformed lines."""
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_name AS file_path", "value AS line_text"
    )
    return parse_rank_lines(lines_df).filter("rank IS NOT NULL").select("src", "rank")


def split_saved_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output lines of multiple runs into parsed ranks and rejected rows.

    ``file_path`` must match ``JOB/EXECUTION/PARTITIONING/output-Wworkers/FILE``. Parsed rows have
    ``job``, ``execution``, ``partitioning``, ``workers``, ``src`` and ``rank``; rejected rows are unchanged.
    """
    segments_df = lines_df.withColumn("_segments", F.split("file_path", "/"))
    segments = F.col("_segments")
    workers = F.when(
        F.size(segments) == 5,
        extract_match(F.get(segments, 3), _OUTPUT_FOLDER_PATTERN).cast("int"),
    )
    run_cols = {
        name: F.get(segments, index)
        for index, name in enumerate(["job", "execution", "partitioning"])
    }
    parsed_df = parse_rank_lines(
        with_columns_no_pushdown(segments_df, **run_cols, workers=workers)
    )
    is_valid = F.expr("workers IS NOT NULL AND rank IS NOT NULL")
    return (
        parsed_df.filter(is_valid).select(*run_cols, "workers", "src", "rank"),
        parsed_df.filter(~is_valid).select(*lines_df.columns),
    )
