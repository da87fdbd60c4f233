"""DuckDB SQL fragments shared by multiple queries."""

WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

CRAWL_ROWS = "SELECT src, dst FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL"
CRAWL_EDGES = f"SELECT DISTINCT src, dst FROM ({CRAWL_ROWS})"
CRAWL_NODES = (
    f"SELECT src AS node FROM ({CRAWL_ROWS}) UNION SELECT dst FROM ({CRAWL_ROWS})"
)

DUMP_TOKENS = f"SELECT *, string_split(regexp_replace(line_text, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ') AS t FROM link_lines"
DUMP_ROWS = f"SELECT t[1] AS src, t[2] AS predicate, t[3] AS dst FROM ({DUMP_TOKENS}) WHERE len(t) >= 3"
DUMP_EDGES = f"SELECT DISTINCT src, dst FROM ({DUMP_ROWS})"

VALID_CHANGES = """
    SELECT DISTINCT * FROM link_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL AND op IN ('add', 'remove')"""

UPDATED_EDGES = f"""
    SELECT src, dst, change_id AS last_change_id
    FROM ({CRAWL_EDGES}) FULL JOIN (
        SELECT * FROM ({VALID_CHANGES})
        QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
    ) USING (src, dst)
    WHERE op IS DISTINCT FROM 'remove'"""


def site(url_col: str) -> str:
    """Build an expression that extracts the site from a page URL, or null if it has no ``://``."""
    return f"CASE WHEN contains({url_col}, '://') THEN regexp_extract({url_col}, '://([^/>]*)', 1) END"


def week_start_sql(timestamp_col: str) -> str:
    """Build an expression that truncates a timestamp to the Monday of its UTC week."""
    return f"date_trunc('week', make_timestamp(epoch_us({timestamp_col})))::DATE"


def parse_seconds_sql(text_col: str) -> str:
    """Build an expression that parses a timer file's text as a single finite number, or null if invalid."""
    seconds = f"try_cast(regexp_extract({text_col}, '^[{WHITESPACE_CHARS}]*({NUMBER_PATTERN})[{WHITESPACE_CHARS}]*$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({seconds}) THEN {seconds} END"


DATED_RUNS = f"""
    SELECT * FROM (
        SELECT s[1] AS job, s[2] AS execution, s[3] AS partitioning, modified_at,
               regexp_extract(s[5], '[0-9]+')::INT AS workers, {parse_seconds_sql("file_text")} AS elapsed_seconds
        FROM (SELECT *, string_split(file_path, '/') AS s FROM run_files)
        WHERE len(s) >= 6 AND contains(s[2], 'execution-') AND s[4] = 'timer'
          AND regexp_full_match(s[5], 'timer-[1-9][0-9]{{0,3}}workers') AND contains(file_path, 'part-')
        QUALIFY row_number() OVER (PARTITION BY s[1:5] ORDER BY file_path DESC) = 1
    ) WHERE elapsed_seconds IS NOT NULL"""

TIMED_RUNS = f"SELECT * EXCLUDE (modified_at) FROM ({DATED_RUNS})"


def rank_iterations_sql(
    edges_sql: str,
    iterations: int = 10,
    factor: float = 0.85,
    teleport: float = 0.15,
    weight: str = "1",
    layer: str = "0",
    start: str = "1",
) -> str:
    """Build a WITH clause that unrolls the PageRank iterations.

    ``e`` holds each edge's normalized weight as ``share``, ``r0`` holds the initial ranks, and
    ``r1``, ``r2``, ... hold the ranks after each iteration.
    """
    step_ctes = "".join(
        f""", r{n + 1} AS MATERIALIZED (
            SELECT layer, dst AS src, sum(rank * share) * {factor}::DOUBLE + {teleport}::DOUBLE AS rank
            FROM e JOIN r{n} USING (layer, src) GROUP BY layer, dst)"""
        for n in range(iterations)
    )
    return f"""
        WITH e AS MATERIALIZED (
            SELECT {layer} AS layer, src, dst, ({start})::DOUBLE AS start,
                   {weight} / sum({weight}) OVER (PARTITION BY {layer}, src) AS share
            FROM ({edges_sql})),
        r0 AS MATERIALIZED (SELECT DISTINCT layer, src, start AS rank FROM e){step_ctes}"""


def ranks(edges_sql: str, iterations: int = 10, **options) -> str:
    """Build a query that selects ``src`` and ``rank`` from the last iteration of ``rank_iterations_sql``."""
    return f"{rank_iterations_sql(edges_sql, iterations, **options)} SELECT src, rank FROM r{iterations}"


CRAWL_RANKS = ranks(CRAWL_EDGES)
DUMP_RANKS = ranks(DUMP_EDGES)
