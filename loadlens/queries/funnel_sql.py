"""DuckDB reference queries over the input tables that match :mod:`loadlens.queries.funnel` at the default scope."""

_WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"
_WRITE_STATEMENT_PATTERN = (
    rf"((?i:update|insert into|delete|merge))[{_WHITESPACE_CHARS}]+[A-Za-z\[]"
)

SOURCES = r"""
SELECT file_path AS file_name, regexp_replace(file_path, '\.[^.]*$', '') AS base_name, body
FROM procedure_files WHERE NOT contains(file_path, '/')
"""

WRITE_SCREEN_EVIDENCE = rf"""
WITH files AS (SELECT file_name, regexp_split_to_array(body, '\r\n|\r|\n') AS lines FROM ({SOURCES})),
lines AS (SELECT file_name, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text FROM files)
SELECT file_name, line_no, upper(regexp_extract(line_text, '{_WRITE_STATEMENT_PATTERN}', 1)) AS keyword, line_text
FROM lines WHERE regexp_matches(line_text, '{_WRITE_STATEMENT_PATTERN}')
"""

SCREEN_READ_ONLY_PROCEDURES = f"""
SELECT file_name, base_name FROM ({SOURCES}) ANTI JOIN ({WRITE_SCREEN_EVIDENCE}) USING (file_name)
WHERE NOT contains(lower(file_name), 'usp_rpt')
"""


def parsed_names_sql(query: str, column: str) -> str:
    """Build SQL that parses ``column`` of ``query`` into schema and procedure names, dropping blank rows."""
    return f"""
    SELECT *, if(contains({column}, '.'), split_part({column}, '.', 1), 'dbo') AS schema_name,
           if(contains({column}, '.'), split_part({column}, '.', 2), {column}) AS procedure_name
    FROM ({query}) WHERE regexp_matches({column}, '[^{_WHITESPACE_CHARS}]')
    """


LISTED_NAMES = parsed_names_sql("FROM candidate_lines", "line_text")
SOURCE_NAMES = parsed_names_sql(SOURCES, "base_name")
SCREENED_NAMES = parsed_names_sql(SCREEN_READ_ONLY_PROCEDURES, "base_name")

LOAD_CANDIDATE_STAGES = f"""
SELECT DISTINCT schema_name, procedure_name, NULL::INT AS objective_weight, stage FROM ({LISTED_NAMES})
"""

STAGE_1, STAGE_2, STAGE_3 = (
    f"FROM ({LOAD_CANDIDATE_STAGES}) WHERE stage = {stage}" for stage in (1, 2, 3)
)

PLAN_POLLS = "SELECT DISTINCT * FROM procedure_snapshots WHERE database_name = 'app' AND object_type = 'P'"

NAMED_PLAN_POLLS = f"""
SELECT schema_name, object_name AS procedure_name, p.* EXCLUDE (landed_ts, database_name, object_id, object_type)
FROM ({PLAN_POLLS}) p JOIN catalog_objects USING (object_id)
"""

CANDIDATE_PLAN_POLLS = f"FROM ({NAMED_PLAN_POLLS}) SEMI JOIN ({STAGE_1}) USING (schema_name, procedure_name)"


def poll_totals_sql(plan_polls: str) -> str:
    """Build SQL that aggregates counters per procedure and poll."""
    return f"""
    SELECT schema_name, procedure_name, max(cached_time) AS cache_creation_date,
           hour(max(last_execution_time)) BETWEEN 7 AND 18 AS ran_on_peak,
           coalesce(sum(total_physical_reads), 0)::BIGINT AS total_physical_reads,
           coalesce(sum(total_worker_time), 0)::BIGINT AS total_worker_time,
           coalesce(sum(total_elapsed_time), 0)::BIGINT AS total_elapsed_time,
           coalesce(sum(execution_count), 0)::BIGINT AS execution_count,
           max(last_execution_time) AS last_execution_date, poll_ts
    FROM ({plan_polls}) GROUP BY schema_name, procedure_name, poll_ts
    """


def epochs_sql(plan_polls: str) -> str:
    """Build SQL that selects the latest totals for each plan cache epoch."""
    return f"""
    SELECT * REPLACE (bool_or(ran_on_peak) OVER stay AS ran_on_peak) FROM ({poll_totals_sql(plan_polls)})
    WINDOW stay AS (PARTITION BY schema_name, procedure_name, cache_creation_date)
    QUALIFY poll_ts = max(poll_ts) OVER stay
    """


COLLECT_PROCEDURE_STATS = epochs_sql(CANDIDATE_PLAN_POLLS)

COLLECT_ALL_PROCEDURE_STATS = (
    f"SELECT * REPLACE (true AS ran_on_peak) FROM ({epochs_sql(NAMED_PLAN_POLLS)})"
)

UPSERT_CACHE_EPOCHS = f"""
WITH first_polls AS (
    SELECT schema_name, procedure_name, cache_creation_date, min(poll_ts) AS first_poll,
           (SELECT max(poll_ts)::DATE FROM procedure_snapshots) AS cut
    FROM ({poll_totals_sql(CANDIDATE_PLAN_POLLS)}) GROUP BY schema_name, procedure_name, cache_creation_date)
SELECT e.*, CASE WHEN first_poll >= cut THEN 'inserted' WHEN poll_ts >= cut THEN 'refreshed' ELSE 'untouched' END
       AS merge_action
FROM ({COLLECT_PROCEDURE_STATS}) e JOIN first_polls USING (schema_name, procedure_name, cache_creation_date)
"""

IS_ELIGIBLE = """
ran_on_peak AND least(total_physical_reads, total_worker_time, total_elapsed_time, execution_count,
                      date_diff('minute', cache_creation_date, last_execution_date)) > 0
"""


def epoch_totals_sql(stats: str, group_key: str = "1") -> str:
    """Build SQL that sums each procedure's eligible epochs, grouped by the ``group_key`` expression."""
    return f"""
    SELECT {group_key} AS contest, schema_name, procedure_name, count(*) AS epochs,
           sum(execution_count)::BIGINT AS executions,
           sum(date_diff('minute', cache_creation_date, last_execution_date))::BIGINT AS total_minutes,
           sum(total_physical_reads)::BIGINT AS physical_reads, sum(total_worker_time)::BIGINT AS worker_time,
           sum(total_elapsed_time)::BIGINT AS elapsed_time
    FROM ({stats}) WHERE {IS_ELIGIBLE} GROUP BY ALL
    """


def _rate_sql(numerator: str, denominator: str) -> str:
    hundredths = f"(200 * {numerator}::HUGEINT + {denominator}) // (2 * {denominator})"
    return f"(({hundredths} + 50) // 100)::BIGINT"


def _normalized_cost_sql(cost: str) -> str:
    offset = f"({cost} - min({cost}) OVER rivals)"
    span = f"(max({cost}) OVER rivals - min({cost}) OVER rivals)"
    millionths = f"(10000000 * {offset}::HUGEINT // nullif({span}, 0) + 5) // 10"
    return f"(coalesce({millionths}, 0)::INT * 0.000001)::DECIMAL(10, 6)"


def _scores_sql(stats: str, group_key: str = "1") -> str:
    return f"""
    WITH rates AS (
        SELECT * EXCLUDE (physical_reads, worker_time, elapsed_time),
               {_rate_sql("physical_reads", "executions")} AS reads_per_call,
               {_rate_sql("worker_time", "executions")} AS cpu_per_call,
               {_rate_sql("elapsed_time", "executions")} AS elapsed_per_call,
               {_rate_sql("executions", "total_minutes")} AS calls_per_minute,
               elapsed_per_call * calls_per_minute AS wait_cost
        FROM ({epoch_totals_sql(stats, group_key)})),
    terms AS (
        SELECT *, {_normalized_cost_sql("cpu_per_call")} AS cpu_term, {_normalized_cost_sql("reads_per_call")} AS read_term,
               {_normalized_cost_sql("wait_cost")} AS wait_term
        FROM rates WINDOW rivals AS (PARTITION BY contest))
    SELECT *, (cpu_term + read_term + wait_term)::DECIMAL(10, 6) AS objective_value FROM terms
    """


def _top_decile_sql(stats: str, group_key: str = "1") -> str:
    return f"""
    SELECT contest, schema_name, procedure_name, 2 AS stage, objective_value,
           floor(objective_value)::INT AS objective_weight,
           row_number() OVER (PARTITION BY contest ORDER BY objective_value DESC, schema_name, procedure_name)::INT
               AS score_rank
    FROM ({_scores_sql(stats, group_key)}) QUALIFY score_rank <= (count(*) OVER (PARTITION BY contest) + 9) // 10
    """


PROCEDURE_OBJECTIVE_SCORES = (
    f"SELECT * EXCLUDE (contest) FROM ({_scores_sql(COLLECT_PROCEDURE_STATS)})"
)

RANKED_SHORTLIST = (
    f"SELECT * EXCLUDE (contest) FROM ({_top_decile_sql(COLLECT_PROCEDURE_STATS)})"
)

SELECT_COSTLIEST_PROCEDURES = f"SELECT * EXCLUDE (score_rank) FROM ({RANKED_SHORTLIST})"

DAILY_COSTLIEST_PROCEDURES = f"""
SELECT contest AS score_date, schema_name, procedure_name, objective_value, score_rank,
       lag(contest) OVER (PARTITION BY schema_name, procedure_name ORDER BY contest)
       IS DISTINCT FROM contest - 1 AS is_new
FROM ({_top_decile_sql(COLLECT_PROCEDURE_STATS, "last_execution_date::DATE")})
"""

SCORE_WEIGHT_SENSITIVITY = f"""
WITH levels(weight) AS (VALUES (0.5), (1.0), (2.0)),
places AS (
    SELECT schema_name, procedure_name, (count(*) OVER setting + 9) // 10 AS chosen,
           row_number() OVER (setting ORDER BY c.weight * cpu_term + r.weight * read_term + w.weight * wait_term DESC,
                              schema_name, procedure_name) AS place
    FROM ({PROCEDURE_OBJECTIVE_SCORES}), levels c, levels r, levels w
    WINDOW setting AS (PARTITION BY c.weight, r.weight, w.weight))
SELECT schema_name, procedure_name, (count(*) FILTER (place <= chosen))::INT AS times_chosen,
       min(place)::INT AS best_rank, max(place)::INT AS worst_rank
FROM places GROUP BY ALL HAVING times_chosen > 0
"""

PROCEDURE_PARETO_FRONT = f"""
WITH costs AS (
    SELECT schema_name, procedure_name, cpu_per_call, reads_per_call, wait_cost FROM ({PROCEDURE_OBJECTIVE_SCORES}))
SELECT * FROM costs p WHERE NOT EXISTS (
    FROM costs q
    WHERE q.cpu_per_call >= p.cpu_per_call AND q.reads_per_call >= p.reads_per_call AND q.wait_cost >= p.wait_cost
      AND (q.cpu_per_call > p.cpu_per_call OR q.reads_per_call > p.reads_per_call OR q.wait_cost > p.wait_cost))
"""

PROCEDURE_TABLES = """
SELECT DISTINCT p.schema_name, p.object_name AS procedure_name, t.object_name AS table_name
FROM catalog_dependencies d
JOIN catalog_objects p ON p.object_id = d.object_id AND p.object_type = 'P'
JOIN catalog_objects t ON t.object_id = d.referenced_id AND t.object_type = 'U'
"""

REGISTER_DEPENDENT_TABLES = f"""
SELECT *, 0::BIGINT AS total_writes FROM ({PROCEDURE_TABLES}) SEMI JOIN ({STAGE_2}) USING (schema_name, procedure_name)
"""

_SCREENED_EPOCHS = epochs_sql(
    f"FROM ({NAMED_PLAN_POLLS}) SEMI JOIN ({SCREENED_NAMES}) USING (schema_name, procedure_name)"
)

TUNING_FUNNEL = f"""
SELECT schema_name, procedure_name, score_rank, objective_value, objective_weight, count(table_name) AS table_count,
       coalesce(string_agg(table_name, ',' ORDER BY table_name), '') AS table_names
FROM ({_top_decile_sql(_SCREENED_EPOCHS)}) LEFT JOIN ({PROCEDURE_TABLES}) USING (schema_name, procedure_name) GROUP BY ALL
"""

SCREENED_SCORES = _scores_sql(_SCREENED_EPOCHS)

# Each nightly selection is ranked separately, using a point-in-time snapshot of the epochs as of that midnight.
_NIGHTLY_EPOCHS = f"""
SELECT * REPLACE (bool_or(ran_on_peak) OVER stay AS ran_on_peak) FROM ({poll_totals_sql(CANDIDATE_PLAN_POLLS)})
JOIN (SELECT DISTINCT (poll_ts::DATE + 1)::TIMESTAMP AS night FROM procedure_snapshots) ON poll_ts < night
WINDOW stay AS (PARTITION BY night, schema_name, procedure_name, cache_creation_date)
QUALIFY poll_ts = max(poll_ts) OVER stay
"""

WATCH_STARTS = f"""
SELECT table_name, min(contest) AS watched_from
FROM ({_top_decile_sql(_NIGHTLY_EPOCHS, "night")}) JOIN ({PROCEDURE_TABLES}) USING (schema_name, procedure_name) GROUP BY ALL
"""


def _not_exists_sql(procedures: str) -> str:
    join_condition = (
        "x.schema_name = o.schema_name AND x.procedure_name = o.object_name"
    )
    return f"NOT EXISTS (FROM ({procedures}) x WHERE {join_condition})"


FUNNEL_ATTRITION = f"""
WITH stats AS ({_SCREENED_EPOCHS})
SELECT o.schema_name, o.object_name AS procedure_name,
       CASE WHEN {_not_exists_sql(SOURCE_NAMES)} THEN 'no_source'
            WHEN {_not_exists_sql(SCREENED_NAMES)} THEN 'screened_out'
            WHEN {_not_exists_sql("FROM stats")} THEN 'never_polled'
            WHEN {_not_exists_sql("FROM stats WHERE ran_on_peak")} THEN 'off_peak'
            WHEN {_not_exists_sql("FROM stats WHERE " + IS_ELIGIBLE)} THEN 'not_eligible'
            WHEN {_not_exists_sql(TUNING_FUNNEL)} THEN 'below_cut'
            ELSE 'selected' END AS outcome
FROM catalog_objects o WHERE object_type = 'P'
"""
