"""DuckDB reference queries over the input tables that exactly match :mod:`loadlens.queries.dependencies`."""

from loadlens.queries.funnel_sql import (
    PLAN_POLLS,
    SCREENED_NAMES,
    SOURCE_NAMES,
    STAGE_2,
    WRITE_SCREEN_EVIDENCE,
)
from loadlens.queries.health_sql import PROCEDURE_HOURLY_LOAD
from loadlens.queries.traces_sql import (
    CALLS,
    EVENTS,
    SLOW_CALL_OUTLIERS,
    TRACE_TRANSACTIONS,
)
from loadlens.queries.usage_sql import table_writes_sql

DEPENDENCY_EDGES = """
SELECT DISTINCT a.object_id, a.object_name, a.object_type, referenced_id, b.object_name AS referenced_name,
       b.object_type AS referenced_type
FROM catalog_dependencies d
JOIN catalog_objects a ON a.object_id = d.object_id AND a.object_type IN ('P', 'V', 'FN')
JOIN catalog_objects b ON b.object_id = d.referenced_id AND b.object_type IN ('P', 'V', 'FN', 'U')
"""

DEPENDENCY_PATHS = f"""
WITH RECURSIVE edges AS MATERIALIZED ({DEPENDENCY_EDGES}),
walk AS (
    SELECT DISTINCT [object_name] AS path, NULL::BIGINT AS referenced_id, NULL::VARCHAR AS referenced_type
    FROM catalog_objects WHERE object_type = 'P'
    UNION ALL
    SELECT list_append(path, referenced_name), e.referenced_id, e.referenced_type
    FROM walk JOIN edges e ON object_name = path[-1]
    WHERE NOT list_contains(path, referenced_name) AND len(path) <= 100)
SELECT path[1] AS root_name, (len(path) - 1)::INT AS nesting_level, referenced_id, path[-1] AS referenced_name,
       referenced_type, array_to_string(path, ' > ') AS name_path
FROM walk WHERE len(path) > 1
"""

DETECT_NESTED_OBJECTS = f"""
SELECT root_name, referenced_name AS object_name, nesting_level FROM ({DEPENDENCY_PATHS})
WHERE nesting_level >= 3 AND referenced_type IN ('V', 'U')
"""

# Shortest and longest simple path lengths per (source, target) pair. A path may also end back at its source.
_REACHABILITY = f"""
WITH RECURSIVE edges AS MATERIALIZED ({DEPENDENCY_EDGES}),
walk AS (
    SELECT object_id AS source, [referenced_id] AS path FROM edges
    UNION ALL
    SELECT source, list_append(path, referenced_id) FROM walk JOIN edges ON object_id = path[-1]
    WHERE object_id <> source AND NOT list_contains(path, referenced_id))
SELECT source, path[-1] AS target, min(len(path))::INT AS shortest, max(len(path))::INT AS longest
FROM walk GROUP BY ALL
"""

TRANSITIVE_DEPENDENT_TABLES = f"""
SELECT source AS procedure_id, target AS table_id, shortest AS min_level FROM ({_REACHABILITY})
JOIN catalog_objects p ON p.object_id = source AND p.object_type = 'P'
JOIN catalog_objects t ON t.object_id = target AND t.object_type = 'U'
"""

TABLE_CHANGE_IMPACT = f"""
WITH traffic AS (SELECT object_id AS source, sum(executions) AS executions FROM ({PROCEDURE_HOURLY_LOAD}) GROUP BY ALL)
SELECT t.object_id AS table_id, count(*) FILTER (shortest = 1) AS direct_users,
       count(*) FILTER (u.object_type = 'V') AS dependent_views,
       count(*) FILTER (u.object_type = 'P') AS dependent_procedures,
       coalesce(sum(executions) FILTER (u.object_type = 'P'), 0)::BIGINT AS dependent_executions
FROM catalog_objects t LEFT JOIN ({_REACHABILITY}) r ON target = t.object_id
LEFT JOIN catalog_objects u ON u.object_id = r.source LEFT JOIN traffic USING (source)
WHERE t.object_type = 'U' GROUP BY ALL
"""

INDIRECT_WRITERS = f"""
WITH procedures AS (
    SELECT object_id, schema_name, object_name AS procedure_name FROM catalog_objects WHERE object_type = 'P'),
writers AS (
    SELECT object_id FROM procedures JOIN ({SOURCE_NAMES}) USING (schema_name, procedure_name)
    SEMI JOIN ({WRITE_SCREEN_EVIDENCE}) USING (file_name)),
readers AS (
    SELECT object_id FROM procedures SEMI JOIN ({SCREENED_NAMES}) USING (schema_name, procedure_name)
    EXCEPT FROM writers)
SELECT source AS procedure_id, target AS writer_id, shortest AS hops FROM ({_REACHABILITY})
WHERE source IN (FROM readers) AND target IN (FROM writers)
QUALIFY row_number() OVER (PARTITION BY source ORDER BY shortest, target) = 1
"""

DEPENDENCY_CYCLES = f"""
WITH routes AS ({_REACHABILITY})
SELECT there.source AS object_id, min(there.target) AS cycle_id, count(*) AS cycle_size
FROM routes there JOIN routes back ON back.source = there.target AND back.target = there.source GROUP BY ALL
"""

DEPENDENCY_LAYERS = f"""
WITH circling AS (SELECT object_id AS target, cycle_id FROM ({DEPENDENCY_CYCLES}) WHERE cycle_size > 1)
SELECT object_id, object_type, if(count(cycle_id) = 0, coalesce(max(longest), 0), NULL) AS layer,
       count(cycle_id) > 0 AS reaches_cycle
FROM catalog_objects LEFT JOIN ({_REACHABILITY}) r ON source = object_id AND r.target <> object_id
LEFT JOIN circling USING (target) WHERE object_type IN ('P', 'V', 'FN', 'U') GROUP BY ALL
"""

SHARED_TABLE_PROCEDURE_PAIRS = f"""
WITH uses AS (
    SELECT object_id, referenced_id, count(*) OVER (PARTITION BY object_id) AS size FROM ({DEPENDENCY_EDGES})
    WHERE object_type = 'P' AND referenced_type = 'U')
SELECT a.object_id AS procedure_id, b.object_id AS other_id, count(*) AS shared_tables,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM uses a JOIN uses b USING (referenced_id) WHERE a.object_id < b.object_id
GROUP BY a.object_id, b.object_id, a.size, b.size HAVING shared_tables >= 2 AND jaccard >= 0.5
"""

HIDDEN_TABLE_WRITES = f"""
WITH hidden AS (
    SELECT p.schema_name, p.object_name AS procedure_name, t.object_name AS table_name, min(r.min_level) AS min_level
    FROM ({TRANSITIVE_DEPENDENT_TABLES}) r
    JOIN catalog_objects p ON p.object_id = procedure_id JOIN catalog_objects t ON t.object_id = table_id
    GROUP BY ALL HAVING min(r.min_level) > 1)
SELECT hidden.*, coalesce(writes, 0)::BIGINT AS total_writes
FROM hidden SEMI JOIN ({STAGE_2}) USING (schema_name, procedure_name)
LEFT JOIN ({table_writes_sql("FROM hidden")}) USING (table_name)
"""

UNUSED_OBJECTS = f"""
WITH running AS (SELECT object_id FROM ({PLAN_POLLS}) UNION SELECT object_id FROM ({CALLS}))
SELECT * FROM catalog_objects
WHERE object_type IN ('P', 'V', 'FN', 'U') AND object_id NOT IN (FROM running)
  AND object_id NOT IN (SELECT target FROM ({_REACHABILITY}) WHERE source IN (FROM running))
"""

BLOCKING_SUSPECTS = f"""
WITH reached AS MATERIALIZED ({TRANSITIVE_DEPENDENT_TABLES}),
calls AS (
    SELECT e.*, event_ts - to_microseconds(duration_us) AS start_ts,
           (SELECT list(table_id) FROM reached WHERE procedure_id = e.object_id) AS tables
    FROM ({EVENTS}) e SEMI JOIN ({SLOW_CALL_OUTLIERS}) USING (event_id)),
spans AS (
    SELECT session_id, transaction_id, begin_ts, coalesce(max(end_ts), max(event_ts)) AS last_ts,
           list(DISTINCT table_id) AS tables
    FROM ({TRACE_TRANSACTIONS}) JOIN ({EVENTS}) USING (session_id, transaction_id)
    LEFT JOIN reached ON procedure_id = object_id WHERE begin_ts IS NOT NULL GROUP BY ALL),
suspects AS (
    SELECT event_id, count(*) OVER (PARTITION BY event_id) AS suspects, s.session_id AS suspect_session_id,
           s.transaction_id AS suspect_transaction_id,
           date_diff('microsecond', greatest(start_ts, begin_ts), least(event_ts, last_ts)) AS overlap_us
    FROM calls c JOIN spans s ON start_ts < last_ts AND begin_ts < event_ts AND c.session_id <> s.session_id
    WHERE list_has_any(c.tables, s.tables) AND start_ts < event_ts AND begin_ts < last_ts
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY overlap_us DESC, begin_ts, s.session_id, s.transaction_id) = 1)
SELECT event_id, object_id, coalesce(suspects, 0) AS suspects, suspect_session_id, suspect_transaction_id, overlap_us
FROM calls LEFT JOIN suspects USING (event_id)
"""
