"""DuckDB SQL equivalents of the ``ranking`` queries."""

from linkrank.queries.shared_sql import (
    CRAWL_EDGES,
    CRAWL_NODES,
    CRAWL_RANKS,
    CRAWL_ROWS,
    DUMP_EDGES,
    DUMP_RANKS,
    DUMP_ROWS,
    rank_iterations_sql,
    ranks,
    site,
)
from linkrank.queries.structure_sql import REDIRECT_RESOLUTION


def _unroll_iterations_sql(start: str, step_sql: str) -> str:
    """Build a WITH clause that unrolls ten iterations over the crawl graph.

    ``s0`` is ``start``; ``s1`` to ``s10`` each run ``step_sql`` with PREVIOUS replaced by the preceding CTE.
    """
    step_ctes = "".join(
        f", s{n + 1} AS MATERIALIZED ({step_sql.replace('PREVIOUS', f's{n}')})"
        for n in range(10)
    )
    return f"{rank_iterations_sql(CRAWL_EDGES, 0)}, nodes AS MATERIALIZED ({CRAWL_NODES}), s0 AS MATERIALIZED ({start}){step_ctes}"


_RESTART_STEP = """
    SELECT topic, node, base, 0.15::DOUBLE * base + 0.85::DOUBLE * coalesce(received, 0) AS rank
    FROM PREVIOUS LEFT JOIN (
        SELECT topic, dst AS node, sum(rank * share) AS received FROM e JOIN PREVIOUS ON node = src GROUP BY topic, dst
    ) USING (topic, node)"""

RANK_CRAWL = CRAWL_RANKS

RANK_START = ranks(CRAWL_EDGES, 0)

RANK_FIRST_STEP = ranks(CRAWL_ROWS, 1)

TOP_RANKED_PAGES = f"""
    SELECT src, (row_number() OVER (ORDER BY round(rank, 6) DESC, src))::INT AS place, rank, in_degree
    FROM ({DUMP_RANKS}) JOIN (SELECT dst AS src, count(*) AS in_degree FROM ({DUMP_EDGES}) GROUP BY dst) USING (src)
    QUALIFY place <= 100"""

TOP_PAGES_PER_SITE = f"""
    SELECT site, (row_number() OVER (PARTITION BY site ORDER BY round(rank, 6) DESC, src))::INT AS place, src, rank
    FROM (SELECT *, {site("src")} AS site FROM ({CRAWL_RANKS})) WHERE site IS NOT NULL
    QUALIFY place <= 3"""

SITE_RANK_TOTALS = f"""
    SELECT {site("src")} AS site, count(*) AS n_pages, sum(rank) AS rank_sum, max(rank) AS rank_max,
           sum(rank) / sum(sum(rank)) OVER () AS rank_share
    FROM ({CRAWL_RANKS}) GROUP BY site QUALIFY site IS NOT NULL"""

RANK_PERCENTILES = f"""
    SELECT band, count(*) AS n_nodes, min(rank) AS rank_min, max(rank) AS rank_max,
           sum(sum(rank)) OVER (ORDER BY band) / sum(sum(rank)) OVER () AS cumulative_share
    FROM (SELECT rank, (100 * (row_number() OVER (ORDER BY rank DESC) - 1) // count(*) OVER () + 1)::INT AS band
          FROM ({CRAWL_RANKS}))
    GROUP BY band"""

RANK_REPEAT_INFLATION = f"""
    SELECT src, m.rank AS multi_rank, d.rank AS distinct_rank, m.rank / d.rank AS inflation
    FROM ({ranks(CRAWL_ROWS)}) m JOIN ({CRAWL_RANKS}) d USING (src)"""

RANK_CONTRIBUTIONS = f"""
    {rank_iterations_sql(CRAWL_EDGES, 9)}
    SELECT src, dst, rank * share AS contribution,
           rank * share / sum(rank * share) OVER (PARTITION BY dst) AS dst_share
    FROM e JOIN r9 USING (src)"""

SITE_RANK_FLOW = f"""
    SELECT src_site, dst_site, count(*) AS n_edges, sum(contribution) AS flow,
           sum(contribution) / sum(sum(contribution)) OVER (PARTITION BY dst_site) AS dst_share
    FROM (SELECT {site("src")} AS src_site, {site("dst")} AS dst_site, contribution FROM ({RANK_CONTRIBUTIONS}))
    WHERE src_site IS NOT NULL AND dst_site IS NOT NULL GROUP BY src_site, dst_site"""

_HISTORY = " UNION ALL ".join(
    f"SELECT {n} AS round_no, src, rank FROM r{n}" for n in range(11)
)

RANK_ITERATION_TRACE = f"""
    {rank_iterations_sql(CRAWL_EDGES)}, history AS ({_HISTORY}),
    paired AS (
        SELECT * FROM history
        FULL JOIN (SELECT round_no + 1 AS round_no, src, rank AS previous FROM history) USING (round_no, src))
    SELECT round_no::INT AS round_no, count(rank) AS n_nodes, coalesce(sum(rank), 0) AS rank_sum,
           coalesce(sum(rank) FILTER (src NOT IN (SELECT src FROM e)), 0) AS dangling_sum,
           CASE WHEN round_no > 0 THEN sum(abs(coalesce(rank, 0) - coalesce(previous, 0))) END AS total_change
    FROM range(11) t(round_no) LEFT JOIN paired USING (round_no) GROUP BY round_no"""

RANK_DROPOUTS = f"""
    {rank_iterations_sql(CRAWL_EDGES)}
    SELECT src AS node, max(round_no) AS last_round, arg_max(rank, round_no) AS last_rank
    FROM ({_HISTORY}) GROUP BY src HAVING last_round < 10"""

RANK_BY_PREDICATE = f"""
    {rank_iterations_sql(f"SELECT DISTINCT * FROM ({DUMP_ROWS})", layer="predicate")}
    SELECT layer AS predicate, src, rank FROM r10"""

_SITE_LINKS = f"SELECT * FROM (SELECT {site('src')} AS src, {site('dst')} AS dst FROM ({CRAWL_EDGES})) WHERE src != dst"

SITE_GRAPH_RANK = f"SELECT src AS site, rank FROM ({ranks(_SITE_LINKS)})"

_TRADES = """
    SELECT unnest([c, s]) AS src, unnest([s, c]) AS dst
    FROM (SELECT DISTINCT 'c:' || o_custkey AS c, 's:' || l_suppkey AS s
          FROM orders JOIN lineitem ON o_orderkey = l_orderkey)
    WHERE c IS NOT NULL AND s IS NOT NULL"""

RANK_TRADE_GRAPH = ranks(_TRADES)

RANK_WEIGHTED = ranks(
    "SELECT * FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight) AND weight > 0",
    weight="weight",
)

RANK_DAMPING_SWEEP = f"""
    SELECT src, a.rank AS rank_50, b.rank AS rank_70, c.rank AS rank_85, d.rank AS rank_95
    FROM ({ranks(CRAWL_EDGES, factor=0.5, teleport=0.5)}) a
    JOIN ({ranks(CRAWL_EDGES, factor=0.7, teleport=0.3)}) b USING (src)
    JOIN ({CRAWL_RANKS}) c USING (src)
    JOIN ({ranks(CRAWL_EDGES, factor=0.95, teleport=0.05)}) d USING (src)"""

_RESOLVED_EDGES = f"""
    SELECT DISTINCT coalesce(a.final_page, l.src) AS src, coalesce(b.final_page, l.dst) AS dst
    FROM ({CRAWL_ROWS}) l
    LEFT JOIN ({REDIRECT_RESOLUTION}) a ON a.src = l.src
    LEFT JOIN ({REDIRECT_RESOLUTION}) b ON b.src = l.dst"""

RANK_AFTER_REDIRECTS = ranks(_RESOLVED_EDGES)

_NORMALIZED_STEP = """
    SELECT node, 0.15::DOUBLE / count(*) OVER () + 0.85::DOUBLE * (coalesce(received, 0)
        + (SELECT coalesce(sum(rank), 0) FROM PREVIOUS ANTI JOIN e ON node = src) / count(*) OVER ()) AS rank
    FROM nodes LEFT JOIN (
        SELECT dst AS node, sum(rank * share) AS received FROM e JOIN PREVIOUS ON node = src GROUP BY dst
    ) USING (node)"""

RANK_NORMALIZED = f"""
    {_unroll_iterations_sql("SELECT node, 1 / count(*) OVER () AS rank FROM nodes", _NORMALIZED_STEP)}
    SELECT node, rank FROM s10"""

_TOPIC_BASES = """
    SELECT topic, node, (url IS NOT NULL)::INT / greatest(count(url) OVER (PARTITION BY topic), 1) AS base, base AS rank
    FROM (SELECT t.topic, node, url
          FROM (SELECT DISTINCT topic FROM topic_pages WHERE topic IS NOT NULL) t JOIN nodes ON true
          LEFT JOIN (SELECT DISTINCT * FROM topic_pages) p ON p.topic = t.topic AND url = node)"""

RANK_BY_TOPIC = f"{_unroll_iterations_sql(_TOPIC_BASES, _RESTART_STEP)} SELECT topic, node, rank FROM s10 WHERE rank > 0"

_TRUST_BASES = """
    SELECT topic, node, (topic = 'total' OR url IS NOT NULL)::DOUBLE AS base, base AS rank
    FROM (SELECT node, unnest(['total', 'trusted']) AS topic FROM nodes)
    LEFT JOIN (SELECT DISTINCT url FROM page_labels WHERE NOT is_spam) ON url = node"""

RANK_TRUSTED_SHARE = f"""
    {_unroll_iterations_sql(_TRUST_BASES, _RESTART_STEP)}
    SELECT node, max(rank) FILTER (topic = 'total') AS total_rank,
           max(rank) FILTER (topic = 'trusted') AS trusted_rank, trusted_rank / total_rank AS trusted_share
    FROM s10 GROUP BY node"""

_CLEAN_EDGES = f"FROM ({CRAWL_EDGES}) ANTI JOIN page_labels ON url = src AND is_spam"

RANK_WITHOUT_SPAM = f"""
    SELECT src, whole.rank, clean.rank AS clean_rank, 1 - coalesce(clean.rank, 0) / whole.rank AS lost_share
    FROM ({CRAWL_RANKS}) whole LEFT JOIN ({ranks(_CLEAN_EDGES)}) clean USING (src)"""

_HUB_STEP = """
    WITH a AS MATERIALIZED (
        SELECT dst AS node, sum(hub) / sum(sum(hub)) OVER () AS authority
        FROM e JOIN PREVIOUS ON node = src GROUP BY dst),
    h AS (SELECT src AS node, sum(authority) / sum(sum(authority)) OVER () AS hub
          FROM e JOIN a ON node = dst GROUP BY src)
    SELECT node, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority FROM h FULL JOIN a USING (node)"""

HUB_AUTHORITY_SCORES = f"{_unroll_iterations_sql('SELECT node, 1::DOUBLE AS hub FROM nodes', _HUB_STEP)} SELECT * FROM s10"
