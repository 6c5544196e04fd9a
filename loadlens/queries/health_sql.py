"""DuckDB SQL equivalents of :mod:`loadlens.queries.health`, run on the input tables with the default scope."""

from loadlens.queries.funnel_sql import LISTED_NAMES, PLAN_POLLS

INGEST_TELEMETRY = """
WITH distinct_rows AS (
    SELECT 'procedure' AS kind, poll_ts, copies, database_name IS DISTINCT FROM 'app' AS is_foreign,
           least(total_physical_reads, total_worker_time, total_elapsed_time, execution_count, 0) < 0
           OR greatest(cached_time, last_execution_time) > poll_ts AS is_bad
    FROM (SELECT *, count(*) AS copies FROM procedure_snapshots GROUP BY ALL)
    UNION ALL
    SELECT 'index', poll_ts, copies, database_name IS DISTINCT FROM 'app',
           least(user_seeks, user_scans, user_lookups, user_updates, 0) < 0
           OR greatest(last_user_seek, last_user_update, poll_ts) > poll_ts
    FROM (SELECT *, count(*) AS copies FROM index_snapshots GROUP BY ALL)
    UNION ALL
    SELECT 'counter', poll_ts, copies, false, coalesce(cntr_value, 0) < 0
    FROM (SELECT *, count(*) AS copies FROM counter_snapshots GROUP BY ALL))
SELECT kind, poll_ts::DATE AS poll_date, sum(copies)::BIGINT AS rows_read,
       sum(if(is_foreign, copies, 0))::BIGINT AS foreign_rows,
       sum(if(is_foreign, 0, copies - 1))::BIGINT AS repeated_rows,
       count(*) FILTER (NOT is_foreign AND is_bad) AS rejected_rows,
       count(*) FILTER (NOT is_foreign AND NOT is_bad) AS stored_rows
FROM distinct_rows GROUP BY ALL
"""

AUDIT_CATALOG = f"""
SELECT *, count(*) AS occurrences FROM (
    SELECT 'unknown_user' AS problem, object_id, NULL::VARCHAR AS listed_name
    FROM catalog_dependencies ANTI JOIN catalog_objects USING (object_id)
    UNION ALL
    SELECT 'unknown_target', referenced_id, NULL
    FROM catalog_dependencies ANTI JOIN catalog_objects o ON o.object_id = referenced_id
    UNION ALL
    SELECT 'unknown_partition_owner', object_id, NULL
    FROM catalog_partitions ANTI JOIN catalog_objects USING (object_id)
    UNION ALL
    SELECT 'unknown_table', NULL, table_name
    FROM tracked_tables ANTI JOIN catalog_objects ON object_name = table_name AND object_type = 'U'
    UNION ALL
    SELECT 'unknown_candidate', NULL, c.schema_name || '.' || procedure_name
    FROM ({LISTED_NAMES}) c
    ANTI JOIN catalog_objects o ON o.schema_name = c.schema_name AND object_name = procedure_name AND object_type = 'P')
GROUP BY ALL
"""

COLLECTOR_OUTAGES = """
SELECT collector, lag(poll_ts) OVER (PARTITION BY collector ORDER BY poll_ts) AS gap_start, poll_ts AS gap_end,
       date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds
FROM (SELECT 'procedure' AS collector, poll_ts FROM procedure_snapshots
      UNION SELECT 'index', poll_ts FROM index_snapshots
      UNION SELECT 'counter:' || server_name, poll_ts FROM counter_snapshots)
QUALIFY gap_seconds > 120
"""

_PLAN_DELTAS = f"""
SELECT object_id, poll_ts,
       greatest(0, execution_count - greatest(0, max(execution_count) OVER earlier)) AS executions,
       greatest(0, total_physical_reads - greatest(0, max(total_physical_reads) OVER earlier)) AS physical_reads,
       greatest(0, total_worker_time - greatest(0, max(total_worker_time) OVER earlier)) AS worker_time,
       greatest(0, total_elapsed_time - greatest(0, max(total_elapsed_time) OVER earlier)) AS elapsed_time
FROM ({PLAN_POLLS})
WINDOW earlier AS (PARTITION BY object_id, plan_id ORDER BY poll_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

PROCEDURE_HOURLY_LOAD = f"""
SELECT object_id, date_trunc('hour', poll_ts) AS hour_start, hour(poll_ts) BETWEEN 7 AND 18 AS on_peak,
       sum(executions)::BIGINT AS executions, sum(physical_reads)::BIGINT AS physical_reads,
       sum(worker_time)::BIGINT AS worker_time, sum(elapsed_time)::BIGINT AS elapsed_time
FROM ({_PLAN_DELTAS}) GROUP BY ALL
"""

PLAN_CACHE_CHURN = f"""
WITH polls AS (SELECT *, count(*) OVER (PARTITION BY object_id, poll_ts) AS at_once FROM ({PLAN_POLLS})),
plans AS (
    SELECT object_id, plan_id, max(execution_count) AS executions, max(at_once) AS at_once,
           greatest(0, date_diff('minute', min(cached_time), max(last_execution_time))) AS lifetime
    FROM polls GROUP BY ALL)
SELECT object_id, count(*) AS plan_count, count(*) FILTER (executions = 1) AS single_use_plans,
       max(at_once) AS max_plans_at_once, median(lifetime) AS median_lifetime_minutes
FROM plans GROUP BY object_id
"""

PLAN_REGRESSIONS = f"""
WITH plans AS (
    SELECT * FROM ({PLAN_POLLS}) WHERE execution_count IS NOT NULL AND total_worker_time IS NOT NULL
    QUALIFY poll_ts = max(poll_ts) OVER (PARTITION BY object_id, plan_id))
SELECT object_id, plan_id, cached_time, total_worker_time / execution_count AS cpu_per_call,
       lag(plan_id) OVER compiled AS previous_plan_id, lag(cpu_per_call) OVER compiled AS previous_cpu_per_call
FROM plans WHERE execution_count >= 10 AND total_worker_time > 0
WINDOW compiled AS (PARTITION BY object_id ORDER BY cached_time, plan_id)
QUALIFY cpu_per_call >= 2 * previous_cpu_per_call
"""

TRACK_PAGE_LIFE = """
SELECT server_name, poll_ts, cntr_value FROM (SELECT DISTINCT * FROM counter_snapshots)
WHERE object_name ILIKE '%manager%' AND lower(rtrim(counter_name, ' ')) = 'page life expectancy'
"""

_READINGS = f"""
SELECT server_name, poll_ts, min(cntr_value) AS cntr_value FROM ({TRACK_PAGE_LIFE}) WHERE cntr_value IS NOT NULL
GROUP BY ALL
"""

PAGE_LIFE_LOW_EPISODES = f"""
WITH numbered AS (
    SELECT *, lead(poll_ts) OVER readings AS next_ts, count(*) FILTER (cntr_value >= 300) OVER readings AS episode
    FROM ({_READINGS}) WINDOW readings AS (PARTITION BY server_name ORDER BY poll_ts))
SELECT server_name, min(poll_ts) AS start_ts, max(poll_ts) AS end_ts, count(*) AS readings,
       min(cntr_value) AS lowest_value, arg_max_null(next_ts, poll_ts) AS recovered_ts
FROM numbered WHERE cntr_value < 300 GROUP BY server_name, episode
"""

PAGE_LIFE_DROPS = f"""
SELECT *, lag(poll_ts) OVER readings AS previous_ts, lag(cntr_value) OVER readings AS previous_value
FROM ({_READINGS}) WINDOW readings AS (PARTITION BY server_name ORDER BY poll_ts)
QUALIFY cntr_value < previous_value / 2
"""

MEMORY_PRESSURE_SUSPECTS = f"""
WITH reads AS (
    SELECT f.poll_ts AS fall_ts, object_id, sum(physical_reads)::BIGINT AS physical_reads
    FROM ({PAGE_LIFE_DROPS}) f
    JOIN ({_PLAN_DELTAS}) g ON g.poll_ts > previous_ts AND g.poll_ts <= f.poll_ts + INTERVAL 60 SECOND
    WHERE server_name = 'srv-app' GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY fall_ts ORDER BY physical_reads DESC, object_id)::INT AS suspect_rank
FROM reads WHERE physical_reads > 0 QUALIFY suspect_rank <= 3
"""

PAGE_LIFE_READ_CORRELATION = f"""
WITH hourly AS ({PROCEDURE_HOURLY_LOAD}),
observed AS (
    SELECT date_trunc('hour', poll_ts) AS hour_start, min(cntr_value) AS page_life FROM ({_READINGS})
    WHERE server_name = 'srv-app' AND date_trunc('hour', poll_ts) IN (SELECT h.hour_start FROM hourly h) GROUP BY ALL),
series AS (
    SELECT object_id, page_life, coalesce(physical_reads, 0) AS reads
    FROM (SELECT DISTINCT object_id FROM hourly)
    LEFT JOIN observed ON true LEFT JOIN hourly USING (object_id, hour_start))
SELECT object_id, count(*) FILTER (reads > 0) AS active_hours,
       if(min(reads) < max(reads) AND min(page_life) < max(page_life), corr(reads, page_life), NULL) AS correlation
FROM series GROUP BY object_id
"""
