"""DuckDB SQL over the input tables for the :mod:`loadlens.queries.steps` results not covered by a full job."""

from loadlens.queries import funnel_sql, usage_sql

SCREEN_READ_ONLY = f"""
SELECT file_name, base_name FROM ({funnel_sql.SOURCES}) ANTI JOIN ({funnel_sql.WRITE_SCREEN_EVIDENCE}) USING (file_name)
"""

EXCLUDE_BY_NAME = f"""
SELECT file_name, base_name FROM ({funnel_sql.SOURCES}) WHERE NOT contains(lower(file_name), 'usp_rpt')
"""

SCREENED_NAME_LIST = (
    f"SELECT base_name AS line_text FROM ({funnel_sql.SCREEN_READ_ONLY_PROCEDURES})"
)

CANDIDATES_AFTER_SELECTION = f"""
SELECT * FROM ({funnel_sql.LOAD_CANDIDATE_STAGES}) WHERE stage <> 2
UNION ALL BY NAME {funnel_sql.SELECT_COSTLIEST_PROCEDURES}
"""

FLAG_PEAK_HOURS = funnel_sql.poll_totals_sql(funnel_sql.CANDIDATE_PLAN_POLLS)

PROCEDURE_SNAPSHOT_TOTALS = f"SELECT * EXCLUDE (ran_on_peak) FROM ({FLAG_PEAK_HOURS})"

_SEEN_BEFORE_LAST_DAY = f"""
(FROM ({FLAG_PEAK_HOURS})
 WHERE poll_ts < (SELECT max(poll_ts)::DATE FROM procedure_snapshots WHERE database_name = 'app'))
USING (schema_name, procedure_name, cache_creation_date)
"""

NEW_CACHE_EPOCHS = f"SELECT * FROM ({funnel_sql.COLLECT_PROCEDURE_STATS}) ANTI JOIN {_SEEN_BEFORE_LAST_DAY}"

REFRESH_CACHE_EPOCHS = f"SELECT * FROM ({funnel_sql.COLLECT_PROCEDURE_STATS}) SEMI JOIN {_SEEN_BEFORE_LAST_DAY}"

ELIGIBLE_EPOCHS = f"SELECT * FROM ({funnel_sql.COLLECT_PROCEDURE_STATS}) WHERE {funnel_sql.IS_ELIGIBLE}"

PROCEDURE_TOTALS = f"SELECT * EXCLUDE (contest) FROM ({funnel_sql.epoch_totals_sql(funnel_sql.COLLECT_PROCEDURE_STATS)})"

NORMALIZE_COSTS = (
    f"SELECT * EXCLUDE (objective_value) FROM ({funnel_sql.PROCEDURE_OBJECTIVE_SCORES})"
)

PROCEDURE_RATES = (
    f"SELECT * EXCLUDE (cpu_term, read_term, wait_term) FROM ({NORMALIZE_COSTS})"
)

RESOLVE_INDEX_USAGE = f"SELECT * EXCLUDE (object_type) FROM ({usage_sql.watched_polls_sql()}) WHERE object_type = 'U'"

TABLE_READ_TOTALS = f"SELECT * FROM ({usage_sql.USAGE_TOTALS}) WHERE action_type = 0"

TABLE_WRITE_TOTALS = f"SELECT * FROM ({usage_sql.USAGE_TOTALS}) WHERE action_type = 1"

_LAST_CUTOFF = "SELECT max(poll_ts) - INTERVAL 5 SECOND AS cutoff_ts FROM index_snapshots WHERE database_name = 'app'"

PRIOR_READING = (
    f"SELECT * EXCLUDE (cutoff_ts) FROM ({usage_sql.readings_before_sql(_LAST_CUTOFF)})"
)

SAMPLE_PAGE_LIFE = """
SELECT DISTINCT server_name, poll_ts, cntr_value, object_name, counter_name, instance_name FROM counter_snapshots
WHERE object_name ILIKE '%manager%' AND lower(rtrim(counter_name, ' ')) = 'page life expectancy'
"""
