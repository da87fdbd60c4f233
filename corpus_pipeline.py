"""From raw documents to a training mix: toxicity, shared lines, near-duplicates, benchmark leaks, mixing.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
Null ids, null or empty texts and empty tables are handled as documented by the operators in ``linkrank.llm``.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.leaks.decontaminate import drop_contaminated
from linkrank.llm.lines.dedup import drop_repeated_lines
from linkrank.llm.minhash.dedup import NearDuplicates
from linkrank.llm.queries import train_toxicity_model, build_training_mix
from linkrank.llm.tables import read_table
from linkrank.llm.toxicity.scoring import drop_toxic
from linkrank.plans.scratch import scratch_scope, store
from linkrank.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher, using a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three documents from all but the last. Keeps every row and recomputes ``n_chars``."""
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (similarity 0.8). Texts without words are kept."""
    return NearDuplicates(docs).survivors()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. ``epoch`` numbers the copies of a document."""
    return build_training_mix(docs).documents()


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = store(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.df
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents, labels and benchmark, each as NAME.parquet",
    )
    parser.add_argument("output", help="new folder for the training mix, as Parquet")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
