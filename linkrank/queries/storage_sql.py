"""DuckDB SQL equivalents of the ``storage`` queries."""

from linkrank.queries.shared_sql import (
    UPDATED_EDGES,
    CRAWL_EDGES,
    CRAWL_NODES,
    CRAWL_RANKS,
    DUMP_RANKS,
    NUMBER_PATTERN,
    VALID_CHANGES,
    rank_iterations_sql,
    ranks,
    week_start_sql,
)

RANK_RESUME_AFTER_STOP = f"SELECT *, 5 AS resumed_after FROM ({CRAWL_RANKS})"

SAVED_RANK_LOAD = rf"""
    SELECT s[1] AS job, s[2] AS execution, s[3] AS partitioning, regexp_extract(s[4], '[0-9]+')::INT AS workers,
           CASE WHEN regexp_full_match(f.name, '".*"') OR (NOT is_csv AND regexp_full_match(f.name, '''.*'''))
                THEN regexp_replace(f.name[2:-2], '\\(.)', '\1', 'g') ELSE f.name END AS src,
           try_cast(f.number AS DOUBLE) AS rank
    FROM (SELECT string_split(file_path, '/') AS s, ends_with(file_path, '.csv') AS is_csv,
                 CASE WHEN is_csv THEN regexp_extract(line_text, '^(.*),({NUMBER_PATTERN})$', ['name', 'number'])
                      ELSE regexp_extract(line_text, '^\((.*), ({NUMBER_PATTERN})\)$', ['name', 'number']) END AS f
          FROM saved_rank_lines)
    WHERE len(s) = 5 AND regexp_full_match(s[4], 'output-[0-9]{{1,4}}workers') AND isfinite(rank)"""

EDGE_CHANGES_MERGE = UPDATED_EDGES

RANK_TABLE_UPSERT = f"""
    SELECT src, earlier.rank AS previous_rank, later.rank AS rank,
           CASE WHEN earlier.rank IS NULL THEN 'inserted' WHEN later.rank IS NULL THEN 'retired' ELSE 'updated' END
               AS merge_action
    FROM ({CRAWL_RANKS}) earlier FULL JOIN ({DUMP_RANKS}) later USING (src)"""

RANK_WARM_START = f"""
    WITH saved AS MATERIALIZED (SELECT src, rank AS previous_rank FROM ({CRAWL_RANKS})),
    changed AS (FROM ({UPDATED_EDGES}) LEFT JOIN saved USING (src))
    SELECT * FROM ({ranks("FROM changed", 3, start="coalesce(previous_rank, 1)")}) LEFT JOIN saved USING (src)"""

_WEEKLY_EDGES = f"""
    WITH dated AS (SELECT *, {week_start_sql("changed_at")} AS week FROM ({VALID_CHANGES}))
    SELECT week_start, src, dst
    FROM (SELECT DISTINCT week AS week_start FROM dated)
    JOIN (FROM dated UNION ALL BY NAME SELECT *, 'add' AS op FROM ({CRAWL_EDGES})) ON week IS NULL OR week <= week_start
    QUALIFY op = 'add' AND row_number() OVER (
        PARTITION BY week_start, src, dst ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1"""

RANK_WEEKLY_SNAPSHOTS = f"""
    {rank_iterations_sql(_WEEKLY_EDGES, layer="week_start")}
    SELECT layer AS week_start, src, rank FROM r10"""

NODE_ID_DICTIONARY = f"""
    SELECT node, row_number() OVER (ORDER BY node) - 1 AS node_id, count(src) AS out_degree
    FROM ({CRAWL_NODES}) LEFT JOIN ({CRAWL_EDGES}) ON src = node GROUP BY node"""

RANK_STORED_GRAPH = CRAWL_RANKS

LINK_HISTORY = f"""
    WITH flips AS (
        SELECT * FROM (({VALID_CHANGES}) UNION ALL BY NAME SELECT *, 'add' AS op FROM ({CRAWL_EDGES}))
        QUALIFY op != lag(op, 1, 'remove') OVER (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id))
    SELECT src, dst, count(*) FILTER (op = 'add') OVER link AS period_no,
           changed_at::TIMESTAMP AS valid_from, (lead(changed_at) OVER link)::TIMESTAMP AS valid_to
    FROM flips WINDOW link AS (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY op = 'add'"""
