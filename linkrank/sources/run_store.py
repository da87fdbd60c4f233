"""Layout and readers for the result store, which holds each run's ranks and elapsed time.

ROOT/JOB/EXECUTION/PARTITIONING/output-Wworkers/
ROOT/JOB/EXECUTION/PARTITIONING/timer/timer-Wworkers/
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import parse_number
from linkrank.plans.tuning import with_columns_no_pushdown

MULTI_JOB = "rank_multi"
DISTINCT_JOB = "rank_distinct"
JOBS = (MULTI_JOB, DISTINCT_JOB)

# Folder names of the two partitioning modes. The misspelling is kept for compatibility with existing stores.
URL_PARTITIONING = "url-partionner"
NO_URL_PARTITIONING = "no-url-partionner"
PARTITIONINGS = (NO_URL_PARTITIONING, URL_PARTITIONING)

EXECUTION_MARKER = "execution-"
DATA_FILE_MARKER = "part-"

RUN_KEY = ("job", "execution", "partitioning", "workers")

_RUN_FOLDER_PATTERN = (
    r"\A[^/]*/[^/]*/[^/]*/(?:timer/timer|output)-([1-9][0-9]{0,3})workers/"
)

# The top folder levels (jobs, executions) are listed one at a time to parallelize the listing across tasks.
_FAN_OUT_LEVELS = 2

# Larger files do not fit in a single column value and are treated as unreadable.
MAX_TEXT_BYTES = 1 << 30

_TEXT_BYTES_PER_BATCH = 32 << 20


@dataclass(frozen=True)
class RunLocation:
    """Paths for one run's ranks (``output``), elapsed time (``timer``) and rejected lines (``quarantine``)."""

    root: str
    job: str
    execution: str
    partitioning: str
    output_name: str
    timer_name: str

    @classmethod
    def standard(
        cls, root: str, job: str, execution_no: int, partitioning: str, workers: int
    ) -> "RunLocation":
        """Build a location that follows the naming convention expected by the run-time reports."""
        execution = f"{EXECUTION_MARKER}{execution_no}"
        return cls(
            root,
            job,
            execution,
            partitioning,
            f"output-{workers}workers",
            f"timer-{workers}workers",
        )

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.job}/{self.execution}/{self.partitioning.lower()}"

    @property
    def output(self) -> str:
        return f"{self.folder}/{self.output_name}"

    @property
    def timer(self) -> str:
        return f"{self.folder}/timer/{self.timer_name}"

    @property
    def quarantine(self) -> str:
        return f"{self.folder}/quarantine/{self.output_name}"

    def __post_init__(self) -> None:
        # An empty or relative path segment could make a job overwrite the results of other runs.
        for name in (
            self.job,
            self.execution,
            self.partitioning,
            self.output_name,
            self.timer_name,
        ):
            if {"", ".", ".."} & set(name.split("/")):
                raise ValueError(f"{name!r} is not a folder name")
        if self.output_name.split("/")[0] in ("timer", "quarantine"):
            raise ValueError(f"the output name {self.output_name!r} is reserved")


def read_timer(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``elapsed_seconds`` from a timer folder."""
    return spark.read.text(folder).select(
        parse_number(F.col("value")).alias("elapsed_seconds")
    )


def select_run_files(files_df: DataFrame) -> DataFrame:
    """Filter to the files under an output or timer folder.

    Adds the ``RUN_KEY`` columns, ``is_timer``, and ``file_name``, which is null for files in subfolders.
    """
    workers = F.explode(
        F.regexp_extract_all("file_path", F.lit(_RUN_FOLDER_PATTERN), 1).cast(
            "array<int>"
        )
    )
    segments = F.col("_segments")
    is_timer = F.get(segments, 3) == "timer"
    depth = F.when(is_timer, 6).otherwise(5)
    return with_columns_no_pushdown(
        files_df.withColumn("workers", workers), _segments=F.split("file_path", "/")
    ).select(
        *files_df.columns,
        *(F.get(segments, index).alias(name) for index, name in enumerate(RUN_KEY[:3])),
        "workers",
        is_timer.alias("is_timer"),
        F.when(F.size(segments) == depth, F.get(segments, depth - 1)).alias(
            "file_name"
        ),
    )


def scan_store(spark: SparkSession, root: str, timers_only: bool = False) -> DataFrame:
    """Scan a folder tree into rows of ``file_path`` (relative), ``file_text``, ``modified_at`` and ``n_bytes``.

    Spark's file sources skip empty and hidden files, both of which affect a run's status, so tasks list the tree
    directly. Folder paths have a trailing slash. ``file_text`` is null for unreadable files. With ``timers_only``
    it is also null for files outside timer folders, which can be very large and are not needed by any report.
    """
    uri = root if urlparse(root).scheme else os.path.abspath(root)

    def make_folder_lister(recursive: bool):
        def list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            file_system, base_path = fs.FileSystem.from_uri(uri)
            prefix = base_path.rstrip("/") + "/"
            for batch in batches:
                yield batch.assign(unlisted=False)
                for folder in batch.file_path[batch.unlisted]:
                    rows = []
                    for info in file_system.get_file_info(
                        fs.FileSelector(prefix + folder, recursive=recursive)
                    ):
                        is_folder = info.type == fs.FileType.Directory
                        path = info.path.removeprefix(prefix) + (
                            "/" if is_folder else ""
                        )
                        rows.append(
                            (
                                path,
                                (info.mtime_ns or 0) // 1000,
                                info.size or 0,
                                is_folder and not recursive,
                            )
                        )
                    if rows:
                        yield pd.DataFrame(rows, columns=batch.columns)

        return list_folders

    def read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, base_path = fs.FileSystem.from_uri(uri)

        def read_text(path: str, n_bytes: int) -> str | None:
            if (
                path.endswith("/")
                or n_bytes > MAX_TEXT_BYTES
                or (timers_only and path.split("/")[3:4] != ["timer"])
            ):
                return None
            try:
                with file_system.open_input_stream(
                    f"{base_path.rstrip('/')}/{path}", compression=None
                ) as stream:
                    return stream.read().decode("utf-8")
            except (OSError, UnicodeDecodeError):
                return None

        for batch in batches:
            for _, chunk in batch.groupby(
                batch.n_bytes.cumsum() // _TEXT_BYTES_PER_BATCH
            ):
                yield chunk.assign(
                    file_text=list(map(read_text, chunk.file_path, chunk.n_bytes))
                )

    num_partitions = spark.sparkContext.defaultParallelism
    listing_schema = "file_path string, micros bigint, n_bytes bigint, unlisted boolean"
    entries_df = spark.sql(
        "SELECT '' AS file_path, 0L AS micros, 0L AS n_bytes, true AS unlisted"
    )
    for level in range(_FAN_OUT_LEVELS + 1):
        listing_df = entries_df.mapInPandas(
            make_folder_lister(recursive=level == _FAN_OUT_LEVELS), listing_schema
        )
        entries_df = listing_df.repartition(num_partitions, "file_path")
    files_df = entries_df.where("file_path != ''").mapInPandas(
        read_files, f"{listing_schema}, file_text string"
    )
    return files_df.select(
        "file_path",
        "file_text",
        F.timestamp_micros("micros").alias("modified_at"),
        "n_bytes",
    )
