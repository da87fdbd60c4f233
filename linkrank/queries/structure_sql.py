"""DuckDB SQL equivalents of the ``structure`` queries that can be expressed in SQL."""

from linkrank.queries.shared_sql import CRAWL_EDGES, CRAWL_NODES

REDIRECT_RESOLUTION = """
    WITH RECURSIVE hop AS (
        SELECT src, min(dst) AS dst FROM page_redirects WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src),
    walk AS (
        SELECT src, dst AS page, [src] AS seen FROM hop
        UNION ALL
        SELECT walk.src, hop.dst, list_append(seen, page) FROM walk JOIN hop ON hop.src = page
        WHERE NOT list_contains(seen, page))
    SELECT src, page AS final_page, len(seen) AS n_hops, page IS NULL AS in_loop
    FROM hop LEFT JOIN (SELECT * FROM walk WHERE page NOT IN (SELECT src FROM hop)) USING (src)"""

BOW_TIE_REGIONS = f"""
    WITH RECURSIVE e AS MATERIALIZED ({CRAWL_EDGES}),
    centre AS (SELECT dst AS node FROM e GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1),
    fed AS (SELECT node FROM centre UNION SELECT dst FROM fed JOIN e ON src = node),
    feeding AS (SELECT node FROM centre UNION SELECT src FROM feeding JOIN e ON dst = node),
    joined AS (
        SELECT node FROM centre
        UNION SELECT dst FROM joined JOIN (SELECT src, dst FROM e UNION ALL SELECT dst, src FROM e) ON src = node)
    SELECT node,
           CASE WHEN node IN (FROM fed) AND node IN (FROM feeding) THEN 'core' WHEN node IN (FROM feeding) THEN 'in'
                WHEN node IN (FROM fed) THEN 'out' WHEN node IN (FROM joined) THEN 'attached' ELSE 'apart'
           END AS graph_region
    FROM ({CRAWL_NODES})"""

TRIANGLE_COUNTS = f"""
    WITH pairs AS MATERIALIZED (
        SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ({CRAWL_EDGES}) WHERE src != dst),
    degrees AS (SELECT node, count(*) AS n FROM (SELECT unnest([a, b]) AS node FROM pairs) GROUP BY node),
    corners AS (
        SELECT node, count(*) AS t
        FROM (SELECT unnest([x.a, x.b, y.b]) AS node
              FROM pairs x JOIN pairs y ON y.a = x.b JOIN pairs z ON z.a = x.a AND z.b = y.b)
        GROUP BY node)
    SELECT node, coalesce(n, 0) AS n_neighbours, coalesce(t, 0) AS n_triangles,
           coalesce(2 * t / (n * (n - 1)), 0) AS clustering
    FROM ({CRAWL_NODES}) LEFT JOIN degrees USING (node) LEFT JOIN corners USING (node)"""


def _overlaps_sql(page_col: str, item_col: str) -> str:
    return f"""
        WITH members AS MATERIALIZED (
            SELECT {page_col} AS page, {item_col} AS item, count(*) OVER (PARTITION BY {page_col}) AS size FROM ({CRAWL_EDGES}))
        SELECT a.page AS page_a, b.page AS page_b, least(a.size, b.size) AS least_size, count(*) AS n_shared,
               count(*) / (a.size + b.size - count(*)) AS similarity
        FROM members a JOIN members b ON a.item = b.item AND a.page < b.page
        GROUP BY a.page, b.page, a.size, b.size"""


COCITED_PAGE_PAIRS = f"""
    SELECT page_a, page_b, n_shared, similarity FROM ({_overlaps_sql("dst", "src")})
    WHERE n_shared >= 3 AND similarity >= 0.5"""

LINK_FARM_PAIRS = f"""
    SELECT page_a, page_b, similarity FROM ({_overlaps_sql("src", "dst")}) WHERE least_size >= 5 AND similarity >= 0.8"""
