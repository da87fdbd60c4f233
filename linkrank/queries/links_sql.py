"""DuckDB reference SQL that computes exact results for the ``links`` queries."""

from linkrank.queries.shared_sql import (
    CRAWL_EDGES,
    CRAWL_NODES,
    CRAWL_ROWS,
    DUMP_EDGES,
    DUMP_ROWS,
    DUMP_TOKENS,
    WHITESPACE_CHARS,
    site,
)

EDGE_EXTRACT = DUMP_ROWS

EDGE_REJECTS = f"SELECT dump_file, line_text FROM ({DUMP_TOKENS}) WHERE len(t) < 3"

LINK_FILE_VALIDATION = f"""
    SELECT dump_file, count(*) AS n_lines,
           count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'short') AS n_short,
           count(*) FILTER (kind = 'empty') AS n_empty_name, count(*) FILTER (kind = 'good') AS n_good,
           n_blank + n_short = 0 AS passes_strict
    FROM (SELECT dump_file,
                 CASE WHEN regexp_full_match(line_text, '[{WHITESPACE_CHARS}]*') THEN 'blank' WHEN len(t) < 3 THEN 'short'
                      WHEN t[1] = '' OR t[3] = '' THEN 'empty' ELSE 'good' END AS kind
          FROM ({DUMP_TOKENS}))
    GROUP BY dump_file"""

ADJACENCY_LISTS = f"""
    SELECT src, list(dst ORDER BY dst) AS links, count(*) AS out_degree, count(DISTINCT dst) AS distinct_degree
    FROM ({CRAWL_ROWS}) GROUP BY src"""

ADJACENCY_PARTS = f"""
    SELECT src, part_no, list(dst ORDER BY dst) AS links, list(n ORDER BY dst) AS copies
    FROM (SELECT src, dst, count(*) AS n, (row_number() OVER (PARTITION BY src ORDER BY dst) - 1) // 50 + 1 AS part_no
          FROM ({CRAWL_ROWS}) GROUP BY src, dst)
    GROUP BY src, part_no"""

NODE_DEGREES = f"""
    WITH e AS MATERIALIZED ({CRAWL_EDGES})
    SELECT *, CASE WHEN out_degree = 0 THEN 'dangling' WHEN in_degree = 0 THEN 'unlinked' ELSE 'inner' END AS node_kind
    FROM (SELECT node,
                 (SELECT count(*) FROM e WHERE dst = node) AS in_degree,
                 (SELECT count(*) FROM e WHERE src = node) AS out_degree,
                 (SELECT count(*) FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
                  WHERE a.src = node AND a.dst != a.src) AS n_mutual
          FROM ({CRAWL_NODES}))"""

DEGREE_HISTOGRAM = f"""
    SELECT direction, degree, count(*) AS n_nodes,
           sum(sum(degree)) OVER (PARTITION BY direction ORDER BY degree DESC)
               / sum(sum(degree)) OVER (PARTITION BY direction) AS edge_share
    FROM (SELECT unnest(['in', 'out']) AS direction, unnest([in_degree, out_degree]) AS degree FROM ({NODE_DEGREES}))
    GROUP BY direction, degree"""

GRAPH_SUMMARY = f"""
    SELECT (SELECT count(*) FROM link_edges) AS n_rows,
           (SELECT count(*) FROM link_edges WHERE src IS NULL OR dst IS NULL) AS n_null_rows,
           (SELECT count(*) FROM ({CRAWL_EDGES})) AS n_edges,
           (SELECT count(*) - count(DISTINCT (src, dst)) FROM ({CRAWL_ROWS})) AS n_repeats,
           (SELECT count(*) FROM ({CRAWL_EDGES}) WHERE src = dst) AS n_self_links,
           count(*) AS n_nodes,
           count(*) FILTER (out_degree = 0) AS n_dangling, count(*) FILTER (in_degree = 0) AS n_unlinked,
           coalesce(max(in_degree), 0) AS max_in_degree, coalesce(max(out_degree), 0) AS max_out_degree
    FROM ({NODE_DEGREES})"""

SITE_LINK_MATRIX = f"""
    WITH m AS (
        SELECT {site("src")} AS src_site, {site("dst")} AS dst_site,
               count(*) AS n_edges, count(DISTINCT src) AS n_sources, count(DISTINCT dst) AS n_targets
        FROM ({CRAWL_EDGES}) WHERE src_site IS NOT NULL AND dst_site IS NOT NULL GROUP BY src_site, dst_site)
    SELECT m.*, coalesce(back.n_edges, 0) AS n_back_edges
    FROM m LEFT JOIN m back ON back.src_site = m.dst_site AND back.dst_site = m.src_site"""

CRAWL_DIFF = f"""
    SELECT *, 'added' AS change_kind FROM ({DUMP_EDGES} EXCEPT {CRAWL_EDGES})
    UNION ALL SELECT *, 'removed' FROM ({CRAWL_EDGES} EXCEPT {DUMP_EDGES})"""


def _shard_sql(name: str) -> str:
    """Return SQL for the shard ID of column ``name``, given the ``scheme`` and ``workers`` columns.

    DuckDB has no CRC-32 function, so the checksum is computed bit by bit.
    """
    shard_key = (
        f"CASE WHEN scheme = 'url' THEN {name} ELSE coalesce({site(name)}, {name}) END"
    )
    key_bytes = f"list_transform(regexp_extract_all(hex(encode({shard_key})), '..'), lambda pair: ('0x' || pair)::BIGINT)"
    key_bits = f"flatten(list_transform({key_bytes}, lambda octet: list_transform(range(8), lambda n: (octet >> n) & 1)))"
    crc_register = f"list_reduce({key_bits}, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295)"
    return f"(xor({crc_register}, 4294967295) % workers)::INT"


PARTITION_CUT_REPORT = f"""
    WITH setups AS (SELECT scheme, unnest([2, 4]) AS workers FROM unnest(['url', 'site']) t(scheme)),
    placed AS MATERIALIZED (SELECT *, {_shard_sql("node")} AS shard FROM setups JOIN ({CRAWL_NODES}) ON true),
    cut AS (SELECT a.scheme, a.workers, a.shard, a.shard != b.shard AS is_cut
            FROM ({CRAWL_EDGES}) JOIN placed a ON a.node = src
            JOIN placed b ON b.node = dst AND b.scheme = a.scheme AND b.workers = a.workers)
    SELECT scheme, workers, shard, count(is_cut) AS n_edges, count(*) FILTER (is_cut) AS n_cut_edges
    FROM (SELECT *, unnest(range(workers))::INT AS shard FROM setups) LEFT JOIN cut USING (scheme, workers, shard)
    GROUP BY scheme, workers, shard"""
