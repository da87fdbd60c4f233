"""DuckDB SQL equivalents of the ``runs`` queries."""

from linkrank.queries.shared_sql import (
    DATED_RUNS,
    TIMED_RUNS,
    parse_seconds_sql,
    week_start_sql,
)
from linkrank.queries.storage_sql import SAVED_RANK_LOAD

_SETTINGS = """
    SELECT partitioning, unnest([1, 2, 3, 4]) AS workers
    FROM unnest(['url-partionner', 'no-url-partionner']) t(partitioning)"""

RUN_EXECUTIONS = """
    SELECT job, execution, row_number() OVER (PARTITION BY job ORDER BY execution) AS sort_no,
           count(*) AS n_files, max(modified_at)::TIMESTAMP AS last_modified
    FROM (SELECT *, split_part(file_path, '/', 1) AS job, split_part(file_path, '/', 2) AS execution FROM run_files)
    WHERE job IN ('rank_multi', 'rank_distinct') AND contains(file_path, 'execution-')
    GROUP BY job, execution"""

TIMER_FOLDER_STATUS = f"""
    WITH folders AS (
        SELECT array_to_string(string_split(file_path, '/')[1:5], '/') AS folder,
               max(file_path) FILTER (contains(file_path, 'part-')) AS chosen_path
        FROM run_files WHERE len(string_split(file_path, '/')) > 5 GROUP BY folder)
    SELECT job, execution, partitioning, workers, chosen_path,
           CASE WHEN folder IS NULL THEN 'no_folder' WHEN chosen_path IS NULL THEN 'no_data_file'
                WHEN file_text IS NULL THEN 'unreadable' WHEN {parse_seconds_sql("file_text")} IS NULL THEN 'not_a_number'
                ELSE 'ok' END AS status,
           {parse_seconds_sql("file_text")} AS elapsed_seconds
    FROM ({RUN_EXECUTIONS}) JOIN ({_SETTINGS}) ON true
    LEFT JOIN folders
      ON folder = job || '/' || execution || '/' || partitioning || '/timer/timer-' || workers || 'workers'
    LEFT JOIN run_files ON file_path = chosen_path"""

RUN_TIME_SUMMARY_JOB = f"""
    SELECT job, partitioning, workers, count(elapsed_seconds) AS n_samples, avg(elapsed_seconds) AS mean_seconds
    FROM (SELECT *, unnest(['rank_multi', 'rank_distinct']) AS job FROM ({_SETTINGS}))
    LEFT JOIN ({TIMER_FOLDER_STATUS}) USING (job, partitioning, workers)
    GROUP BY job, partitioning, workers"""

RUN_TIME_SERIES = f"""
    SELECT job, partitioning,
           coalesce(list(workers ORDER BY workers) FILTER (n_samples > 0), []) AS workers,
           coalesce(list(mean_seconds ORDER BY workers) FILTER (n_samples > 0), []) AS mean_seconds
    FROM ({RUN_TIME_SUMMARY_JOB}) GROUP BY job, partitioning"""

RUN_COMPLETENESS_AUDIT = """
    SELECT p.job, p.execution, p.partitioning, p.workers::INT AS workers,
           bool_or(p.kind = 'output' AND p.rest = '_SUCCESS') AS output_done,
           bool_or(p.kind != 'output' AND p.rest = '_SUCCESS') AS timer_done
    FROM (SELECT regexp_extract(
              file_path, '(?s)^([^/]*)/([^/]*)/([^/]*)/(output|timer/timer)-([1-9][0-9]{0,3})workers/(.*)',
              ['job', 'execution', 'partitioning', 'kind', 'workers', 'rest']) AS p
          FROM run_files)
    WHERE contains(p.execution, 'execution-')
    GROUP BY ALL HAVING NOT (output_done AND timer_done)"""

RUN_SPEEDUP = f"""
    WITH cells AS (
        SELECT job, partitioning, workers, count(*) AS n_runs,
               avg(elapsed_seconds) AS mean_seconds, median(elapsed_seconds) AS median_seconds
        FROM ({TIMED_RUNS}) GROUP BY ALL)
    SELECT cells.*, one.mean_seconds / nullif(cells.mean_seconds, 0) AS speedup, speedup / cells.workers AS efficiency
    FROM cells LEFT JOIN (FROM cells WHERE workers = 1) one USING (job, partitioning)"""

RUN_TIME_TREND = f"""
    SELECT *, median_seconds / nullif(lag(median_seconds) OVER earlier, 0) - 1 AS change
    FROM (SELECT job, partitioning, workers, {week_start_sql("modified_at")} AS week_start,
                 count(*) AS n_runs, median(elapsed_seconds) AS median_seconds
          FROM ({DATED_RUNS}) GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY job, partitioning, workers ORDER BY week_start)"""

PARTITIONING_EFFECT = f"""
    SELECT job, workers, count(*) AS n_pairs, count(*) FILTER (saving > 0) AS n_faster,
           avg(saving) AS mean_saving, stddev_samp(saving) / sqrt(count(*)) AS std_error
    FROM (SELECT job, workers, a.elapsed_seconds - b.elapsed_seconds AS saving
          FROM ({TIMED_RUNS}) a JOIN ({TIMED_RUNS}) b USING (job, execution, workers)
          WHERE a.partitioning = 'no-url-partionner' AND b.partitioning = 'url-partionner')
    GROUP BY job, workers"""

JOB_TIME_COMPARISON = f"""
    SELECT partitioning, workers, count(*) AS n_pairs,
           count(*) FILTER (a.elapsed_seconds < b.elapsed_seconds) AS n_multi_faster,
           median(a.elapsed_seconds / b.elapsed_seconds) AS median_ratio
    FROM ({TIMED_RUNS}) a JOIN ({TIMED_RUNS}) b USING (execution, partitioning, workers)
    WHERE a.job = 'rank_multi' AND b.job = 'rank_distinct' AND a.elapsed_seconds > 0 AND b.elapsed_seconds > 0
    GROUP BY partitioning, workers"""

RUN_TIME_OUTLIERS = f"""
    SELECT *, median(abs(elapsed_seconds - median_seconds)) OVER (PARTITION BY job, partitioning, workers)
              AS median_deviation
    FROM (SELECT *, median(elapsed_seconds) OVER (PARTITION BY job, partitioning, workers) AS median_seconds
          FROM ({TIMED_RUNS}))
    QUALIFY abs(elapsed_seconds - median_seconds) > 5 * median_deviation"""

RUN_TIME_MODEL = f"""
    SELECT job, partitioning, n_runs, mt - parallel_seconds * mx - per_worker_seconds * mw AS fixed_seconds,
           parallel_seconds, per_worker_seconds
    FROM (SELECT *, (xt * ww - wt * xw) / (xx * ww - xw * xw) AS parallel_seconds,
                    (wt * xx - xt * xw) / (xx * ww - xw * xw) AS per_worker_seconds
          FROM (SELECT job, partitioning, count(*) AS n_runs, avg(t) AS mt, avg(x) AS mx, avg(w) AS mw,
                       var_pop(x) AS xx, var_pop(w) AS ww, covar_pop(x, w) AS xw,
                       covar_pop(x, t) AS xt, covar_pop(w, t) AS wt
                FROM (SELECT *, elapsed_seconds AS t, 1 / workers AS x, workers AS w FROM ({TIMED_RUNS}))
                GROUP BY job, partitioning HAVING count(DISTINCT w) >= 3))"""

SAVED_RANK_AGREEMENT = f"""
    SELECT job, execution, n_runs, count(*) AS n_nodes, count(*) FILTER (in_runs < n_runs) AS n_missing,
           count(*) FILTER (n_lines > in_runs) AS n_repeated, count(*) FILTER (differs) AS n_differing
    FROM (SELECT job, execution, n_runs, count(DISTINCT (partitioning, workers)) AS in_runs, count(*) AS n_lines,
                 max(rank) - min(rank) > 1e-9 * max(abs(rank)) AS differs
          FROM (SELECT *, count(DISTINCT (partitioning, workers)) OVER (PARTITION BY job, execution) AS n_runs
                FROM ({SAVED_RANK_LOAD}))
          GROUP BY job, execution, n_runs, src)
    GROUP BY job, execution, n_runs"""

SAVED_RANK_MOVERS = f"""
    SELECT *, lag(execution_no) OVER history AS previous_no, lag(rank) OVER history AS previous_rank
    FROM (SELECT job, src, try_cast(execution[11:] AS BIGINT) AS execution_no, max(rank) AS rank
          FROM ({SAVED_RANK_LOAD}) WHERE rank > 0 AND regexp_full_match(execution, 'execution-[0-9]{{1,9}}')
          GROUP BY job, src, execution_no)
    WINDOW history AS (PARTITION BY job, src ORDER BY execution_no)
    QUALIFY rank >= 2 * previous_rank OR 2 * rank <= previous_rank"""

SAVED_RANK_CORRELATION = f"""
    WITH pages AS MATERIALIZED (
        SELECT execution, max(rank) FILTER (job = 'rank_multi') AS x, max(rank) FILTER (job = 'rank_distinct') AS y,
               row_number() OVER () AS page
        FROM ({SAVED_RANK_LOAD}) GROUP BY execution, src HAVING x IS NOT NULL AND y IS NOT NULL)
    SELECT execution, count(*) FILTER (a.page = b.page) AS n_pages,
           count(*) FILTER (a.x < b.x AND a.y < b.y) AS n_concordant,
           count(*) FILTER (a.x < b.x AND a.y > b.y) AS n_discordant,
           (n_concordant - n_discordant)
               / nullif(sqrt(count(*) FILTER (a.x < b.x)::DOUBLE * count(*) FILTER (a.y < b.y)), 0) AS kendall_tau
    FROM pages a JOIN pages b USING (execution) GROUP BY execution"""
