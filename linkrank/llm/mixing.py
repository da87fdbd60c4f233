"""Sample and mix sources to target weights using hash thresholds.

Each source is repeated for as many full epochs as its target allows. The remainder is filled with the documents
whose hash is below a threshold. The threshold is found from a histogram of sizes over the leading hash bits,
refining only the bucket that contains the target, so documents are never sorted. All budgets use the same hash
order, so the mix for a smaller budget is a subset of the mix for any larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.expressions import text_or_empty, word_count
from linkrank.llm.frames import (
    join_lookup,
    join_lookup_as_struct,
    null_safe_key,
    store_lookup,
    unique_column_name,
)
from linkrank.plans.ordering import SlicedOrder
from linkrank.plans.scratch import Stored, store

HASH_BITS = 60
BUCKET_BITS = 12


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", F.isnull("source"))
    numbered = SlicedOrder([], ["is_null", "source"]).number(sources, "place")
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("place") - 1) % len(weights)
    ]
    return numbered.select("source", weight.alias("weight"))


def _solve_size_per_weight(
    sources: DataFrame, total: float, max_epochs: float
) -> float:
    """Return the size per unit weight for ``total``, redistributing capped sources' excess until convergence."""
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (
            F.col("weight") * size_per_weight >= F.col("source_size") * max_epochs
        )
        n_capped, capped_size, uncapped_weight = (
            sources.filter("weight > 0")
            .agg(
                F.count_if(is_capped),
                F.sum(F.when(is_capped, F.col("source_size"))),
                F.sum(F.when(~is_capped, F.col("weight"))),
            )
            .first()
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = max(
            size_per_weight, (total - max_epochs * (capped_size or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _find_boundary_buckets(
    doc_sizes: DataFrame, quotas: DataFrame, shift: int
) -> DataFrame:
    """For each quota, find the bucket under its hash ``prefix`` where the cumulative size exceeds ``rest``."""
    preceding_buckets = (
        Window.partitionBy("key", "prefix")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = (
        doc_sizes.groupBy("key", F.shiftright("hash", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("size"),
            F.min("hash").alias("least"),
            F.expr("min(hash) = max(hash) AS settled"),
        )
        .withColumn("prefix", F.shiftright("bucket", BUCKET_BITS))
        .withColumn(
            "before", F.coalesce(F.sum("size").over(preceding_buckets), F.lit(0))
        )
    )
    boundaries = histogram.join(quotas, ["key", "prefix"]).filter(
        "before <= rest AND rest < before + size"
    )
    return boundaries.selectExpr(
        "key",
        "budget",
        "bucket AS prefix",
        "rest - before AS rest",
        "if(settled, least + int(2 * (rest - before) > size), NULL) AS threshold",
    )


def _find_hash_thresholds(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each source ``key`` and ``budget``, find the hash ``threshold`` below which sizes sum closest to ``rest``."""
    quotas = quotas.selectExpr("key", "budget", "0L AS prefix", "rest")
    thresholds = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = store(
            _find_boundary_buckets(doc_sizes, quotas, shift),
            n_open=F.expr("count_if(threshold IS NULL)"),
        )
        thresholds.append(
            boundaries.df.filter("threshold IS NOT NULL").select(
                "key", "budget", "threshold"
            )
        )
        if not boundaries.stats["n_open"]:
            break
        quotas = boundaries.df.filter("threshold IS NULL").drop("threshold")
        unresolved_buckets = store_lookup(
            quotas.selectExpr(
                "struct(key, prefix) AS key", "true AS is_open"
            ).distinct()
        )
        bucket_key = F.struct("key", F.shiftright("hash", shift).alias("prefix"))
        doc_sizes = store(
            join_lookup(doc_sizes, unresolved_buckets, bucket_key).filter("is_open")
        ).df
    return reduce(DataFrame.union, thresholds)


class SourceMix:
    """Weighted mixes of ``docs`` by ``source`` for one or more budgets. Thresholds are computed on construction.

    A budget is a multiple of the total size, split across sources by ``weights`` (``source``, ``weight``). Each
    source is capped at ``max_epochs`` epochs, and its excess is redistributed to the others by weight. Documents
    are never split, and each source ends within half a document of its target. ``size`` defaults to the word count.

    A null source is treated like any other, and a null text has size 0. Sources with no positive weight or with
    zero size are excluded. If a source has several weights, the largest is used. Duplicate rows share a hash and
    are sampled together as one document. Empty input produces an empty mix. The mix is deterministic for a given
    ``seed``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_epochs: float = 2,
        size: Column | None = None,
        seed: int = 0,
    ):
        if not budgets or min(budgets) < 0 or max_epochs <= 0:
            raise ValueError(
                "need at least one budget, none of them negative, and max_epochs above 0"
            )
        self._docs = docs
        self._budgets = list(dict.fromkeys(map(float, budgets)))
        self._key = null_safe_key(F.col("source"))
        self._hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - HASH_BITS
        )
        size = (
            word_count(text_or_empty())
            if size is None
            else F.greatest(size.cast("bigint"), F.lit(0))
        )
        self._sized = store(
            docs.select(
                "doc_id", "source", size.alias("size"), self._hash.alias("hash")
            )
        ).df
        doc_sizes = self._sized.select("doc_id", self._key.alias("key"), "size", "hash")
        quotas = self._quotas(doc_sizes, weights, max_epochs)
        thresholds = _find_hash_thresholds(
            doc_sizes.filter("size > 0"), quotas.filter("rest > 0")
        )
        self._plans = (
            quotas.drop("rest")
            .join(thresholds, ["key", "budget"], "left")
            .fillna({"threshold": 0})
        )

    def allocation(self, budget: float | None = None) -> DataFrame:
        """Return the number of copies of each document for ``budget``, which defaults to the first budget.

        The columns are ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, and ``copies``.
        """
        with_plan = join_lookup_as_struct(
            self._sized, self._plan(budget), "plan", self._key
        )
        copies = self._copies(F.col("plan"), F.col("hash"))
        return with_plan.select(
            "doc_id",
            "source",
            "size",
            "plan.source_size",
            "plan.target",
            copies.alias("copies"),
        )

    def documents(self, budget: float | None = None) -> DataFrame:
        """Return the sampled documents with all their columns, one row per zero-based ``epoch`` they appear in."""
        plan_col = unique_column_name(self._docs, "plan")
        with_plan = join_lookup_as_struct(
            self._docs, self._plan(budget), plan_col, self._key
        ).drop("epoch")
        sampled = with_plan.withColumn(
            plan_col, self._copies(F.col(plan_col), self._hash)
        ).filter(F.col(plan_col) > 0)
        return sampled.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col(plan_col) - 1))
        ).drop(plan_col)

    @staticmethod
    def _copies(plan: Column, doc_hash: Column) -> Column:
        return plan["epochs"] + (doc_hash < plan["threshold"]).cast("bigint")

    def _plan(self, budget: float | None) -> Stored:
        budget = self._budgets[0] if budget is None else budget
        if budget not in self._budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self._budgets}, not {budget}"
            )
        return store_lookup(
            self._plans.filter(F.col("budget") == budget).drop("budget")
        )

    def _quotas(
        self, doc_sizes: DataFrame, weights: DataFrame, max_epochs: float
    ) -> DataFrame:
        """Compute the ``target`` size, full ``epochs`` and remainder (``rest``) for each source and budget."""
        clean_weight = F.greatest(
            F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)
        )
        source_weights = weights.groupBy(self._key.alias("key")).agg(
            F.max(clean_weight).alias("weight")
        )
        source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        sources = store(
            source_sizes.join(source_weights, "key", "left").fillna({"weight": 0.0}),
            size=F.sum("source_size"),
        )
        size_per_weight = {
            b: _solve_size_per_weight(
                sources.df, b * (sources.stats["size"] or 0), max_epochs
            )
            for b in self._budgets
        }
        exploded_budgets = F.explode(
            F.map_from_arrays(
                F.lit(list(size_per_weight)), F.lit(list(size_per_weight.values()))
            )
        )
        target = F.least(
            F.col("weight") * F.col("level"), F.col("source_size") * float(max_epochs)
        )
        return (
            sources.df.select("*", exploded_budgets.alias("budget", "level"))
            .select("key", "budget", "source_size", target.alias("target"))
            .withColumn("epochs", F.expr("floor(target / greatest(source_size, 1))"))
            .withColumn("rest", F.expr("target - epochs * source_size"))
        )
