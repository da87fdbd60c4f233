"""Resolve redirect chains to their final targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import drop_incomplete_links
from linkrank.plans.scratch import Stored, store
from linkrank.plans.skew import HotKeys, salted_join

# Maximum size of the broadcast alias Bloom filter, in 64-bit words. As it fills, more false positives are joined.
MAX_ALIAS_WORDS = 2**19


def resolve_redirects(redirects: DataFrame) -> DataFrame:
    """Return each redirecting page's ``final_page`` and ``n_hops``, or nulls and ``in_loop`` if it leads to a cycle.

    A page with several targets uses the lexicographically smallest. Pointer jumping advances every unresolved
    page to its target's current target, so a chain of n hops takes log2(n) iterations. Chain lengths are
    contiguous, so once an iteration resolves no pages, all remaining pages lead to cycles.
    """
    first_hops = (
        drop_incomplete_links(redirects).groupBy("src").agg(F.min("dst").alias("page"))
    )
    chains = store(
        first_hops.selectExpr("src", "page", "1L AS n_hops", "false AS ended"),
        n_open=F.count("*"),
    )
    while chains.stats["n_open"]:
        unresolved = chains.df.filter("NOT ended").drop("ended")
        next_hops = chains.df.selectExpr(
            "src AS page", "page AS next_page", "n_hops AS next_hops", "ended"
        )
        hot_keys = HotKeys.measure(unresolved, ["page"], chains.stats["n_open"])
        advanced = salted_join(
            unresolved, next_hops, ["page"], "left", hot_keys
        ).selectExpr(
            "src",
            "coalesce(next_page, page) AS page",
            "n_hops + coalesce(next_hops, 0) AS n_hops",
            "coalesce(ended, true) AS ended",
        )
        previous = chains
        chains = store(
            chains.df.filter("ended").unionByName(advanced),
            n_open=F.expr("count_if(NOT ended)"),
        )
        previous.discard()
        if chains.stats["n_open"] == previous.stats["n_open"]:
            break
    return chains.df.selectExpr(
        "src",
        "if(ended, page, NULL) AS final_page",
        "if(ended, n_hops, NULL) AS n_hops",
        "NOT ended AS in_loop",
    )


def _flag_alias_candidates(links: DataFrame, aliases: Stored) -> DataFrame:
    """Add a ``suspect`` flag to links whose source or target may be an alias (``src`` in ``aliases``).

    Uses a single-hash Bloom filter, so there may be a few false positives but no false negatives.
    """
    n_words = min(aliases.rows // 2 + 1, MAX_ALIAS_WORDS)

    def word_index_sql(column: str) -> str:
        return f"pmod(xxhash64({column}) >> 6, {n_words})"

    def bit_mask_sql(column: str) -> str:
        return f"shiftleft(1L, int(xxhash64({column}) & 63))"

    words = aliases.df.groupBy(F.expr(f"{word_index_sql('src')} AS word")).agg(
        F.expr(f"bit_or({bit_mask_sql('src')}) AS bits")
    )
    bloom_filter = F.broadcast(store(words).df)
    flagged_links = links.withColumn("suspect", F.lit(False))
    for endpoint in ("src", "dst"):
        flagged_links = flagged_links.join(
            bloom_filter, F.expr(f"word = {word_index_sql(endpoint)}"), "left"
        ).selectExpr(
            "src",
            "dst",
            f"suspect OR (coalesce(bits, 0) & {bit_mask_sql(endpoint)}) != 0 AS suspect",
        )
    return flagged_links


def merge_aliases(links: DataFrame, redirects: DataFrame) -> DataFrame:
    """Replace each link's ``src`` and ``dst`` with their final pages, leaving pages that lead to a cycle unchanged.

    Only links that may reference an alias are joined with the final pages. The rest are not shuffled.
    """
    final_pages = store(
        resolve_redirects(redirects).filter("NOT in_loop").select("src", "final_page")
    )
    flagged_links = _flag_alias_candidates(
        drop_incomplete_links(links).select("src", "dst"), final_pages
    )
    n_rows = links.count()
    candidates = flagged_links.filter("suspect").drop("suspect")
    hot_keys_by_endpoint = {
        endpoint: HotKeys.measure(drop_incomplete_links(links), [endpoint], n_rows)
        for endpoint in ("src", "dst")
    }
    # Salting cannot spread duplicates of one link. Heavy duplication is only possible if both endpoints are hot keys.
    if all(hot_keys_by_endpoint.values()):
        candidates = candidates.distinct()
    for endpoint, hot_keys in hot_keys_by_endpoint.items():
        candidates = salted_join(
            candidates,
            final_pages.df.toDF(endpoint, f"final_{endpoint}"),
            [endpoint],
            "left",
            hot_keys,
        )
    resolved_links = candidates.selectExpr(
        "coalesce(final_src, src) AS src", "coalesce(final_dst, dst) AS dst"
    )
    return resolved_links.unionByName(
        flagged_links.filter("NOT suspect").drop("suspect")
    )
