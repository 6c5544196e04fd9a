"""DuckDB SQL equivalents of :mod:`loadlens.queries.usage`, run against the input tables at the default scope."""

from loadlens.queries.funnel_sql import (
    PROCEDURE_OBJECTIVE_SCORES,
    PROCEDURE_TABLES,
    REGISTER_DEPENDENT_TABLES,
    STAGE_2,
    STAGE_3,
    WATCH_STARTS,
)


def watched_polls_sql(
    watch_list: str = "FROM tracked_tables", polls: str = "FROM index_snapshots"
) -> str:
    """Build SQL that selects snapshots of existing indexes on objects named in the watch list."""
    return f"""
    SELECT object_name AS table_name, object_type, s.* EXCLUDE (landed_ts, database_name)
    FROM ({polls}) s JOIN catalog_objects o USING (object_id)
    WHERE database_name = 'app' AND object_name IN (SELECT w.table_name FROM ({watch_list}) w)
      AND EXISTS (FROM catalog_partitions p WHERE p.object_id = s.object_id AND p.index_id = s.index_id)
    """


def _usage_totals_sql(watched_polls: str) -> str:
    return f"""
    WITH polls AS (SELECT DISTINCT * FROM ({watched_polls}) WHERE object_type = 'U')
    SELECT table_name, 0 AS action_type, poll_ts, max(last_user_seek) AS last_action_time,
           sum(coalesce(user_seeks, 0) + coalesce(user_scans, 0) + coalesce(user_lookups, 0))::BIGINT
               AS total_rows_affected
    FROM polls WHERE last_user_seek >= poll_ts - INTERVAL 5 SECOND GROUP BY table_name, poll_ts
    UNION ALL
    SELECT table_name, 1, poll_ts, max(last_user_update), sum(coalesce(user_updates, 0))::BIGINT
    FROM polls WHERE last_user_update >= poll_ts - INTERVAL 5 SECOND GROUP BY table_name, poll_ts
    """


def _usage_history_sql(watched_polls: str) -> str:
    return f"""
    WITH growth AS (
        SELECT *, total_rows_affected - greatest(0, max(total_rows_affected) OVER earlier) AS delta_rows_affected
        FROM ({_usage_totals_sql(watched_polls)})
        WINDOW earlier AS (PARTITION BY table_name, action_type ORDER BY poll_ts
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT * FROM growth WHERE delta_rows_affected > 0
    """


USAGE_TOTALS = _usage_totals_sql(watched_polls_sql())
USAGE_HISTORY = _usage_history_sql(watched_polls_sql())
CAPTURE_TABLE_READS = f"SELECT * FROM ({USAGE_HISTORY}) WHERE action_type = 0"
CAPTURE_TABLE_WRITES = f"SELECT * FROM ({USAGE_HISTORY}) WHERE action_type = 1"

RESUME_USAGE_HISTORY = f"""
SELECT *, poll_ts >= (SELECT max(poll_ts)::DATE FROM index_snapshots) AS appended FROM ({USAGE_HISTORY})
"""

_ON_TIME_POLLS = """
WITH arrivals AS (SELECT poll_ts, max(landed_ts) AS arrived_ts FROM index_snapshots GROUP BY poll_ts)
FROM index_snapshots WHERE poll_ts NOT IN (
    SELECT p.poll_ts FROM arrivals p JOIN arrivals q ON q.poll_ts > p.poll_ts AND q.arrived_ts < p.arrived_ts)
"""

ON_TIME_USAGE_HISTORY = _usage_history_sql(watched_polls_sql(polls=_ON_TIME_POLLS))

BACKFILL_LATE_POLLS = f"""
SELECT table_name, action_type, poll_ts,
       CASE WHEN o.delta_rows_affected IS NULL THEN 'inserted' WHEN n.delta_rows_affected IS NULL THEN 'deleted'
            ELSE 'updated' END AS repair,
       o.delta_rows_affected AS old_delta, n.delta_rows_affected AS new_delta
FROM ({ON_TIME_USAGE_HISTORY}) o FULL JOIN ({USAGE_HISTORY}) n USING (table_name, action_type, poll_ts)
WHERE old_delta IS DISTINCT FROM new_delta
"""


def _write_totals_sql(watch_list: str) -> str:
    return f"""
    SELECT table_name, poll_ts, max(last_user_update) AS last_action_time,
           sum(user_updates)::BIGINT AS total_rows_affected
    FROM (SELECT DISTINCT * FROM ({watched_polls_sql(watch_list)}))
    WHERE user_updates > 0 AND last_user_seek >= poll_ts - INTERVAL 5 SECOND GROUP BY ALL
    """


def _write_deltas_sql(totals: str) -> str:
    """Build a recursive CTE that computes write deltas, accumulating each table's history in a list."""
    return f"""
    WITH RECURSIVE polls AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY poll_ts) AS step FROM ({totals})),
    walk AS (
        SELECT DISTINCT table_name, 0::BIGINT AS step, []::STRUCT(ts TIMESTAMP, total BIGINT)[] AS history,
               []::BIGINT[] AS baselines
        FROM polls
        UNION ALL
        SELECT table_name, step,
               if(list_min(marks) < total, history || [struct_pack(ts := last_action_time, total := total)], history),
               marks
        FROM (
            SELECT *, if(latest IS NULL, [0], list_distinct([h.total FOR h IN history IF h.ts = latest])) AS marks
            FROM (
                SELECT p.table_name, p.step, last_action_time, total_rows_affected AS total, history,
                       list_max([h.ts FOR h IN history IF h.ts < poll_ts - INTERVAL 5 SECOND]) AS latest
                FROM walk w JOIN polls p ON p.table_name = w.table_name AND p.step = w.step + 1)))
    SELECT table_name, poll_ts, last_action_time, total_rows_affected,
           total_rows_affected - baseline AS delta_rows_affected
    FROM polls JOIN (SELECT table_name, step, unnest(baselines) AS baseline FROM walk) USING (table_name, step)
    WHERE baseline < total_rows_affected
    """


DEPENDENT_WRITE_TOTALS = _write_totals_sql(REGISTER_DEPENDENT_TABLES)
TRACK_DEPENDENT_WRITES = _write_deltas_sql(DEPENDENT_WRITE_TOTALS)

_WATCHED_TOTALS = f"FROM ({_write_totals_sql('FROM starts')}) JOIN starts USING (table_name) WHERE poll_ts >= watched_from"

WRITES_SINCE_WATCHED = f"""
WITH starts AS MATERIALIZED ({WATCH_STARTS})
SELECT * FROM ({_write_deltas_sql(_WATCHED_TOTALS)}) JOIN starts USING (table_name)
"""


def table_writes_sql(watch_list: str) -> str:
    """Build SQL that sums the write deltas for each watched table."""
    return f"""
    SELECT table_name, sum(delta_rows_affected) AS writes FROM ({_usage_history_sql(watched_polls_sql(watch_list))})
    WHERE action_type = 1 GROUP BY table_name
    """


PROCEDURE_WRITE_EXPOSURE = f"""
SELECT schema_name, procedure_name, table_name, coalesce(writes, 0)::BIGINT AS total_writes,
       (sum(coalesce(writes, 0)) OVER (PARTITION BY schema_name, procedure_name))::BIGINT AS procedure_writes
FROM ({REGISTER_DEPENDENT_TABLES}) LEFT JOIN ({table_writes_sql(REGISTER_DEPENDENT_TABLES)}) USING (table_name)
"""


def finalists_sql(shortlist: str, scores: str) -> str:
    """Build SQL that selects the top quarter of a shortlist by ``score * executions / (executions + writes)``."""
    return f"""
    WITH weighed AS (
        SELECT schema_name, procedure_name, objective_value, executions,
               coalesce(sum(writes), 0)::BIGINT AS table_writes
        FROM ({scores}) SEMI JOIN ({shortlist}) USING (schema_name, procedure_name)
        LEFT JOIN ({PROCEDURE_TABLES}) USING (schema_name, procedure_name)
        LEFT JOIN ({table_writes_sql(PROCEDURE_TABLES)}) USING (table_name) GROUP BY ALL)
    SELECT *, executions / (executions + table_writes) AS quiet_share, objective_value * quiet_share AS benefit,
           row_number() OVER (ORDER BY benefit DESC, schema_name, procedure_name)::INT AS finalist_rank,
           3 AS stage, floor(objective_value)::INT AS objective_weight
    FROM weighed QUALIFY finalist_rank <= (count(*) OVER () + 3) // 4
    """


CHOOSE_FINALISTS = finalists_sql(STAGE_2, PROCEDURE_OBJECTIVE_SCORES)

FINALIST_COSTS_AND_WRITES = f"""
SELECT schema_name, procedure_name, objective_value, count(table_name) AS table_count,
       coalesce(sum(writes), 0)::BIGINT AS table_writes
FROM ({STAGE_3}) LEFT JOIN ({PROCEDURE_OBJECTIVE_SCORES}) USING (schema_name, procedure_name)
LEFT JOIN ({PROCEDURE_TABLES}) USING (schema_name, procedure_name)
LEFT JOIN ({table_writes_sql(PROCEDURE_TABLES)}) USING (table_name)
WHERE procedure_name <> '' GROUP BY ALL
"""


def readings_before_sql(cutoffs: str) -> str:
    """Build SQL that selects the latest reading per table and action type before each ``cutoff_ts``."""
    return f"""
    SELECT cutoff_ts, table_name, action_type, last_action_time, total_rows_affected
    FROM ({cutoffs}) JOIN ({USAGE_HISTORY}) ON last_action_time < cutoff_ts
    QUALIFY row_number() OVER (PARTITION BY cutoff_ts, table_name, action_type
                               ORDER BY last_action_time DESC, total_rows_affected DESC) = 1
    """


_END_OF_DAY_CUTOFFS = (
    "SELECT DISTINCT (poll_ts::DATE + 1)::TIMESTAMP AS cutoff_ts FROM index_snapshots"
)

PRIOR_TABLE_READINGS = readings_before_sql(_END_OF_DAY_CUTOFFS)

TABLE_SIZES = """
SELECT schema_name, object_name AS table_name, sum(row_count)::BIGINT AS total_rows
FROM catalog_objects JOIN catalog_partitions USING (object_id)
WHERE object_type = 'U' AND index_id IN (0, 1) GROUP BY ALL
"""

TRACKED_TABLE_ROW_COUNTS = (
    f"SELECT * FROM ({TABLE_SIZES}) SEMI JOIN tracked_tables USING (table_name)"
)

_READ_WRITE_COUNTS = """
coalesce(sum(delta_rows_affected) FILTER (action_type = 0), 0)::BIGINT AS read_count,
coalesce(sum(delta_rows_affected) FILTER (action_type = 1), 0)::BIGINT AS write_count
"""

TABLE_READ_WRITE_PROFILE = f"""
WITH known AS (
    SELECT table_name FROM tracked_tables INTERSECT SELECT object_name FROM catalog_objects WHERE object_type = 'U'),
sizes AS (SELECT table_name, sum(total_rows)::BIGINT AS total_rows FROM ({TABLE_SIZES}) GROUP BY table_name)
SELECT table_name, total_rows, {_READ_WRITE_COUNTS}, read_count / nullif(read_count + write_count, 0) AS read_share,
       max(last_action_time) FILTER (action_type = 1) AS last_write_time
FROM known LEFT JOIN sizes USING (table_name) LEFT JOIN ({USAGE_HISTORY}) USING (table_name)
GROUP BY table_name, total_rows
"""

TABLE_USAGE_ROLLUP = f"""
SELECT breadth || '_' || unit AS grain, if(breadth = 'table', table_name, NULL) AS table_name,
       date_trunc(unit, last_action_time)::TIMESTAMP AS period_start, {_READ_WRITE_COUNTS}
FROM ({USAGE_HISTORY}), (VALUES ('table'), ('all')) b(breadth), (VALUES ('hour'), ('day')) u(unit) GROUP BY 1, 2, 3
"""

INDEX_USEFULNESS = """
WITH polls AS (SELECT DISTINCT * FROM index_snapshots WHERE database_name = 'app'),
steps AS (
    SELECT *, lag(amount) OVER (PARTITION BY object_id, index_id, counter ORDER BY poll_ts) AS previous
    FROM polls UNPIVOT (amount FOR counter IN (user_seeks, user_scans, user_lookups, user_updates))),
growth AS (SELECT *, if(amount >= previous, amount - previous, amount) AS added FROM steps),
totals AS (
    SELECT object_id, index_id, coalesce(sum(added) FILTER (counter <> 'user_updates'), 0)::BIGINT AS read_count,
           coalesce(sum(added) FILTER (counter = 'user_updates'), 0)::BIGINT AS update_count,
           count(DISTINCT poll_ts) FILTER (amount < previous) AS resets
    FROM (SELECT DISTINCT object_id, index_id FROM catalog_partitions JOIN catalog_objects USING (object_id)
          WHERE object_type = 'U')
    LEFT JOIN growth USING (object_id, index_id) GROUP BY ALL)
SELECT *, CASE WHEN NOT EXISTS (FROM polls p WHERE p.object_id = t.object_id AND p.index_id = t.index_id) THEN 'unseen'
               WHEN read_count > 0 THEN 'read' WHEN update_count > 0 THEN 'write_only' ELSE 'idle' END AS verdict
FROM totals t
"""

DELIVERY_LAG = """
SELECT date_trunc('hour', landed_ts) AS hour_start, count(*) AS rows_landed,
       count(*) FILTER (landed_ts > poll_ts + INTERVAL 1 MINUTE) AS delayed_rows,
       max(date_diff('microsecond', poll_ts, landed_ts)) AS max_lag_us, min(poll_ts) AS oldest_poll_ts
FROM index_snapshots WHERE database_name = 'app' GROUP BY ALL
"""
