"""Synthetic documents and helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, make_df, get_physical_plan

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yö zu".split()

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """
    key row found fields fate plan part parts node label cell hash size weight score kept host epoch copies turns
    n_words n_lines n_tokens sections secrets leaks licenses dropped_lines component_id segment _key _parts
""".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate a text of random pseudo-words. Texts from different seeds have no passage in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_text(("long", line), 150) for line in range(700))

# Null, empty and blank texts, control characters, multi-byte characters, and one text of over 600,000 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "a",
    "nul\x00 \u00a0 \u2003 İ ß \U0001f332 e\u0301 \\ '",
    LONG_TEXT,
]

# The edge-case texts as rows, plus null ids, duplicate rows and an id shared by two different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (None, None),
    (90, "twice over"),
    (90, "twice over"),
    (90, "other"),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, a dotted column name, and an unhashable map column."""
    extra_columns = {name: F.lit("mine") for name in [*CLASHING_NAMES, "a.b"]}
    return df.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("k"), F.lit("v"))}
    )


def read_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(df)))
