"""Exact DuckDB SQL equivalents of :mod:`loadlens.queries.traces`, run on the input tables with the default scope."""

from loadlens.queries.funnel_sql import SCREENED_SCORES, STAGE_3, TUNING_FUNNEL
from loadlens.queries.usage_sql import finalists_sql

EVENTS = "SELECT DISTINCT * FROM trace_events WHERE database_name = 'app'"
CALLS = f"{EVENTS} AND event_class = 10 AND object_id IS NOT NULL"

_REPLAYABLE = f"""
SELECT event_id, event_ts, session_id, event_class, database_name, object_name, text_data FROM ({EVENTS})
WHERE (event_class IN (10, 11, 191, 192, 196) OR event_class BETWEEN 181 AND 188)
  AND NOT contains(lower(coalesce(text_data, '')), 'sp_trace')
"""

CAPTURE_FINALIST_TRACE = f"""
FROM ({_REPLAYABLE})
WHERE EXISTS (FROM ({STAGE_3}) WHERE procedure_name <> '' AND contains(lower(object_name), lower(procedure_name)))
"""

TRACE_CALL_PAIRS = f"""
WITH halves AS (
    SELECT *, lead(event_ts) OVER s AS next_ts,
           (event_class = 11 AND lead(event_class) OVER s = 10
            AND lead(object_name) OVER s IS NOT DISTINCT FROM object_name) IS TRUE AS opens_pair,
           (event_class = 10 AND lag(event_class) OVER s = 11
            AND lag(object_name) OVER s IS NOT DISTINCT FROM object_name) IS TRUE AS closes_pair
    FROM ({EVENTS}) WHERE event_class IN (10, 11) WINDOW s AS (PARTITION BY session_id ORDER BY event_id))
SELECT event_id AS first_event_id, session_id, object_name,
       CASE WHEN opens_pair THEN 'paired' WHEN event_class = 11 THEN 'start_only' ELSE 'completion_only' END AS status,
       if(event_class = 11, event_ts, NULL) AS start_ts,
       CASE WHEN opens_pair THEN next_ts WHEN event_class = 10 THEN event_ts END AS end_ts
FROM halves WHERE NOT closes_pair
"""

TRACE_TRANSACTIONS = f"""
SELECT session_id, transaction_id, min(event_ts) FILTER (event_class IN (181, 182)) AS begin_ts,
       arg_max(event_ts, event_id) FILTER (event_class IN (186, 188)) AS end_ts,
       CASE arg_max(event_class, event_id) FILTER (event_class IN (186, 188))
            WHEN 186 THEN 'committed' WHEN 188 THEN 'rolled_back' ELSE 'open' END AS outcome,
       date_diff('microsecond', begin_ts, end_ts) AS elapsed_us,
       count(*) FILTER (event_class IN (10, 12)) AS calls, count(*) FILTER (event_class = 192) AS savepoints
FROM ({EVENTS}) WHERE transaction_id IS NOT NULL GROUP BY session_id, transaction_id
"""

# Concurrency peaks at the start of the hour or when a session opens, so only those timestamps need checking.
PEAK_SESSION_CONCURRENCY = f"""
WITH spans AS (SELECT session_id, min(event_ts) AS opened, max(event_ts) AS closed FROM ({EVENTS}) GROUP BY session_id),
stays AS (
    SELECT *, unnest(generate_series(date_trunc('hour', opened), closed, INTERVAL 1 HOUR)) AS hour_start FROM spans),
levels AS (
    SELECT hour_start, a.session_id, count(*) AS open_sessions FROM stays a JOIN stays b USING (hour_start)
    WHERE greatest(a.opened, hour_start) BETWEEN b.opened AND b.closed GROUP BY ALL)
SELECT hour_start, hour(hour_start) BETWEEN 7 AND 18 AS on_peak, count(*) AS sessions,
       max(open_sessions) AS peak_sessions
FROM levels GROUP BY hour_start
"""

CALL_TEMPLATES = rf"""
WITH masked AS (
    SELECT *, regexp_replace(lower(text_data), $$'([^']|'')*('|\z)$$, '?', 'g') AS no_strings,
           regexp_replace(no_strings, '(^|[^\pL_0-9])[0-9]+', '\1?', 'g') AS no_numbers
    FROM ({EVENTS}) WHERE event_class IN (10, 12) AND text_data IS NOT NULL)
SELECT trim(regexp_replace(no_numbers, '[ \t-\r]+', ' ', 'g'), ' ') AS template, count(*) AS calls,
       count(DISTINCT lower(text_data)) AS distinct_texts, coalesce(sum(duration_us), 0)::BIGINT AS total_duration_us,
       coalesce(sum(logical_reads), 0)::BIGINT AS total_logical_reads
FROM masked GROUP BY ALL
"""

CALL_WINDOWS = f"""
SELECT object_id, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, count(*) AS calls,
       coalesce(sum(duration_us), 0)::BIGINT AS total_duration_us, max(duration_us) AS max_duration_us
FROM ({CALLS}) GROUP BY ALL
"""

SLOW_CALL_OUTLIERS = f"""
WITH centred AS (
    SELECT event_id, object_id, duration_us, median(duration_us) OVER (PARTITION BY object_id) AS median_us
    FROM ({CALLS}) WHERE duration_us IS NOT NULL QUALIFY count(*) OVER (PARTITION BY object_id) >= 20)
SELECT *, median(abs(duration_us - median_us)) OVER (PARTITION BY object_id) AS mad_us
FROM centred QUALIFY mad_us > 0 AND duration_us - median_us > 10 * mad_us
"""

REPEAT_CALLS_BETWEEN_WRITES = f"""
WITH calls AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY object_id, lower(text_data) ORDER BY event_ts, event_id) AS previous_ts
    FROM ({CALLS}) WHERE text_data IS NOT NULL),
writes AS (
    SELECT DISTINCT d.object_id, last_user_update
    FROM (SELECT DISTINCT * FROM catalog_dependencies) d
    JOIN catalog_objects t ON t.object_id = referenced_id AND object_type = 'U'
    JOIN index_snapshots s ON s.object_id = referenced_id AND database_name = 'app'),
judged AS (
    SELECT *, previous_ts IS NOT NULL AND NOT EXISTS (
               FROM writes w WHERE w.object_id = c.object_id AND last_user_update BETWEEN previous_ts AND event_ts
           ) AS reusable
    FROM calls c)
SELECT object_id, count(*) AS calls, count(previous_ts) AS repeats, count(*) FILTER (reusable) AS reusable_repeats,
       coalesce(sum(duration_us) FILTER (reusable), 0)::BIGINT AS reusable_duration_us
FROM judged GROUP BY object_id
"""

PROCEDURE_CO_CALL_RULES = f"""
WITH baskets AS (SELECT DISTINCT session_id, object_id FROM ({CALLS})),
leads AS (
    SELECT session_id, a.object_id AS first_id, b.object_id AS second_id,
           count(*) OVER (PARTITION BY a.object_id, b.object_id) AS leading_sessions
    FROM baskets a JOIN baskets b USING (session_id) WHERE a.object_id <= b.object_id),
follows AS (
    SELECT session_id, object_id AS then_id,
           count(*) OVER (PARTITION BY object_id) / (SELECT count(DISTINCT session_id) FROM baskets) AS share
    FROM baskets)
SELECT first_id, second_id, then_id, count(*) AS sessions, count(*) / leading_sessions AS confidence,
       confidence / share AS lift
FROM leads JOIN follows USING (session_id) WHERE then_id NOT IN (first_id, second_id)
GROUP BY first_id, second_id, then_id, leading_sessions, share HAVING sessions >= 10 AND confidence >= 0.5
"""

HEAVY_CALLS = f"""
SELECT lower(text_data) AS call_text, count(*) AS approx_calls, (sum(count(*)) OVER ())::BIGINT AS total_calls
FROM ({EVENTS}) WHERE event_class = 10 AND text_data IS NOT NULL GROUP BY call_text
QUALIFY 1000 * approx_calls >= total_calls
"""

CACHE_LIFETIME_HIT_RATES = f"""
WITH calls AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY object_id, lower(text_data) ORDER BY event_ts, event_id)
              AS idle
    FROM ({CALLS}) WHERE text_data IS NOT NULL)
SELECT object_id, lifetime_s, count(*) AS calls, count(*) FILTER (idle <= to_seconds(lifetime_s)) AS hits,
       coalesce(sum(duration_us) FILTER (idle <= to_seconds(lifetime_s)), 0)::BIGINT AS saved_us,
       hits / count(*) AS hit_share
FROM calls, (VALUES (60), (600), (3600), (86400)) lifetimes(lifetime_s) GROUP BY object_id, lifetime_s
"""

SESSION_CALL_LOOPS = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_id)
              - row_number() OVER (PARTITION BY session_id, object_id ORDER BY event_id) AS run
    FROM ({CALLS}))
SELECT min(event_id) AS first_event_id, session_id, object_id, count(*) AS calls, min(event_ts) AS start_ts,
       max(event_ts) AS end_ts, coalesce(sum(duration_us), 0)::BIGINT AS total_duration_us
FROM runs GROUP BY session_id, object_id, run HAVING calls >= 3
"""

OBSERVED_PEAK_HOURS = f"""
WITH hours AS (
    SELECT event_ts::DATE AS call_date, hour(event_ts)::INT AS hour, count(*) AS n FROM ({EVENTS})
    WHERE event_class = 10 GROUP BY ALL),
sums AS (
    SELECT *, sum(n) OVER (PARTITION BY call_date ORDER BY hour) AS so_far,
           sum(n) OVER (PARTITION BY call_date) AS total
    FROM hours)
SELECT call_date, a.total::BIGINT AS calls, a.hour AS first_hour, b.hour AS last_hour,
       (b.so_far - a.so_far + a.n)::BIGINT AS peak_calls
FROM sums a JOIN sums b USING (call_date) WHERE 5 * peak_calls >= 4 * calls
QUALIFY row_number() OVER (PARTITION BY call_date ORDER BY last_hour - first_hour, peak_calls DESC, first_hour) = 1
"""

CACHING_STUDY = rf"""
WITH chosen AS MATERIALIZED ({finalists_sql(TUNING_FUNNEL, SCREENED_SCORES)}),
kept AS MATERIALIZED (
    SELECT *, regexp_replace(text_data, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{{FFFE}}\x{{FFFF}}]', '', 'g') AS command
    FROM ({_REPLAYABLE}) WHERE EXISTS (FROM chosen WHERE contains(lower(object_name), lower(procedure_name)))),
counts AS (
    SELECT schema_name, procedure_name, finalist_rank, objective_value, table_writes,
           count(*) FILTER (contains(lower(object_name), lower(procedure_name))) AS traced_events,
           count(*) FILTER (event_class = 11 AND contains(command, procedure_name)) AS total_requests,
           count(DISTINCT lower(command)) FILTER (event_class = 11 AND contains(command, procedure_name))
               AS unique_requests
    FROM chosen LEFT JOIN kept ON true GROUP BY ALL)
SELECT *, (total_requests - unique_requests) / nullif(total_requests, 0) AS repeat_share FROM counts
"""

TUNING_EFFECT = f"""
WITH calls AS MATERIALIZED (
    SELECT object_id, duration_us, event_ts < '2025-02-06 12:00:00' AS early
    FROM ({CALLS}) WHERE duration_us IS NOT NULL),
pairs AS (
    SELECT object_id, sum(sign(a.duration_us - b.duration_us) + 1) / 2 AS wins, count(*) AS pairs
    FROM calls a JOIN calls b USING (object_id) WHERE a.early AND NOT b.early GROUP BY ALL),
ties AS (
    SELECT object_id, sum(t) AS n, sum(t * t * t - t) AS tied
    FROM (SELECT object_id, count(*) AS t FROM calls GROUP BY object_id, duration_us) GROUP BY ALL),
sides AS (
    SELECT object_id, count(*) FILTER (early) AS calls_before, count(*) FILTER (NOT early) AS calls_after,
           median(duration_us) FILTER (early) AS median_before_us,
           median(duration_us) FILTER (NOT early) AS median_after_us
    FROM calls GROUP BY ALL)
SELECT sides.*, wins / pairs AS faster_share,
       (wins - pairs / 2) / nullif(sqrt(pairs / 12 * (n + 1 - tied / (n * (n - 1)))), 0) AS z_score
FROM sides JOIN ties USING (object_id) LEFT JOIN pairs USING (object_id)
"""
