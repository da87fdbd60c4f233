"""A link-spam classifier based on each page's rank, link structure and labelled neighbours."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph
from linkrank.operators.rank import rank_nodes
from linkrank.plans.ordering import SlicedOrder
from linkrank.plans.scratch import store

log = logging.getLogger(__name__)

# Maps each feature name to a SQL expression over a page's rank and neighbour aggregates.
FEATURES = {
    "log_rank": "log1p(rank)",
    "log_in_degree": "log1p(in_degree)",
    "log_out_degree": "log1p(out_degree)",
    "rank_per_in_link": "log1p(rank / (1 + in_degree))",
    "mutual_share": "(in_degree + out_degree - n_neighbours) / (1 + n_neighbours)",
    "neighbour_size": "log_degree_sum / (1 + n_neighbours)",
    "spam_share": "n_spam / (1 + n_spam + n_honest)",
    "honest_share": "n_honest / (1 + n_spam + n_honest)",
    "log_spam_neighbours": "log1p(n_spam)",
    "log_honest_neighbours": "log1p(n_honest)",
}


@dataclass(frozen=True)
class SpamScores:
    """Spam scoring results.

    ``scores`` has the columns ``node``, ``label_use`` and ``spam_score``. ``test_auc`` is None unless the test set
    contains both classes.
    """

    scores: DataFrame
    test_auc: float | None


def build_page_features(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return ``node`` and the ``FEATURES`` for every page, given ``labels`` (``node``, ``is_spam``) for a subset.

    Labels propagate one hop and never along self-links, so a page's own label cannot leak into its features.
    """
    with graph.out_links() as adjacency:
        ranks = rank_nodes(adjacency)
    undirected_edges = (
        graph.edges.filter("src != dst")
        .groupBy(
            F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
        )
        .agg(
            F.expr("bool_or(src < dst) AS upward"),
            F.expr("bool_or(src > dst) AS downward"),
        )
        .withColumnsRenamed({"low": "src", "high": "dst"})
    )
    with graph.neighbours(undirected_edges) as adjacency:
        neighbour_stats = adjacency.store(
            adjacency.send(graph.nodes.select("node").join(labels, "node", "left"))
            .groupBy("node")
            .agg(
                F.expr("count(1) AS n_neighbours"),
                F.expr("count_if(if(sender < node, upward, downward)) AS in_degree"),
                F.expr("count_if(if(sender < node, downward, upward)) AS out_degree"),
                F.expr("sum(ln(out_weight)) AS log_degree_sum"),
                F.expr("count_if(is_spam) AS n_spam"),
                F.expr("count_if(NOT is_spam) AS n_honest"),
            )
        ).df
    pages = (
        graph.nodes.select("node")
        .join(ranks, "node", "left")
        .join(neighbour_stats, "node", "left")
        .fillna(0)
    )
    return pages.selectExpr(
        "node", *(f"double({sql}) AS {name}" for name, sql in FEATURES.items())
    )


def train_spam_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to rows of ``FEATURES`` and ``is_spam``."""
    # Add one low-weight, all-zero example per class so the fit is well defined when a class has no labels.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in FEATURES),
        "double(id) AS label",
        "0.01D AS weight",
    )
    train_df = examples.selectExpr(
        *FEATURES, "double(is_spam) AS label", "1D AS weight"
    ).unionByName(pseudo_examples)
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(train_df)


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the probability that a spam page has a higher ``spam_score`` than a non-spam page; ties count as half."""
    counts_by_score = scored.groupBy("spam_score").agg(
        F.expr("count_if(is_spam) AS n_spam"),
        F.expr("count_if(NOT is_spam) AS n_honest"),
    )
    score_order = SlicedOrder([], ["spam_score"])
    cumulative = score_order.with_running_sum(
        score_order.slice(counts_by_score), F.col("n_honest"), "honest_upto"
    )
    u_statistic = "sum(n_spam * (honest_upto - n_honest / 2))"
    return cumulative.selectExpr(
        f"try_divide({u_statistic}, double(sum(n_spam)) * sum(n_honest))"
    ).first()[0]


def score_spam(
    links: DataFrame, labels: DataFrame, test_from: datetime, model_path: str
) -> SpamScores:
    """Train on the labels reviewed before ``test_from``, save the model and score every page with it.

    ``labels`` has one row per ``url``, with ``is_spam`` and ``reviewed_at``. Later labels are held out for evaluation.
    """
    graph = Graph(links.select("src", "dst"))
    split = (
        F.when(F.col("reviewed_at") < F.lit(test_from), "train")
        .otherwise("test")
        .alias("label_use")
    )
    node_labels = graph.numbered(
        labels.filter("is_spam IS NOT NULL").select("url", "is_spam", split), "url"
    )
    train_labels = store(
        node_labels.filter("label_use = 'train'").select("node", "is_spam")
    ).df
    features = store(build_page_features(graph, train_labels)).df
    train_spam_model(features.join(train_labels, "node")).save(model_path)
    predictions = PipelineModel.load(model_path).transform(features)
    scores = predictions.select(
        "node", vector_to_array("probability")[1].alias("spam_score")
    )
    scored = store(
        scores.join(node_labels, "node", "left").fillna({"label_use": "none"})
    ).df
    test_auc = area_under_roc(scored.filter("label_use = 'test'"))
    log.info(
        "spam model saved to %s; area under the ROC curve on test verdicts: %s",
        model_path,
        test_auc,
    )
    return SpamScores(
        graph.named(scored.select("node", "label_use", "spam_score")), test_auc
    )
