"""DuckDB SQL equivalents of the plans in ``plans.monitoring`` that produce exact results."""

from tidemark.plans.sql_text import strip_sql

HOURLY_COUNTS = """
SELECT source_id, date_trunc('hour', created_at) AS hour_start, count(*) AS n_rows,
       count(DISTINCT event_id) AS cnt_total, count(event_id) FILTER (status_code = 1) AS cnt_success,
       count(event_id) FILTER (status_code = 2) AS cnt_errors,
       cnt_success / nullif(cnt_total, 0) AS success_rate, cnt_errors / nullif(cnt_total, 0) AS error_share,
       round_even(success_rate * 10000, 0) AS points,
       CASE WHEN points = 0 THEN 'critical' WHEN points < 1000 THEN 'warning' ELSE 'ok' END AS level
FROM source_events WHERE source_id IS NOT NULL AND created_at IS NOT NULL AND {condition}
GROUP BY source_id, hour_start
"""
ON_TIME = "landed_at <= date_trunc('hour', created_at) + INTERVAL 64 MINUTE"

_HOURS = f"""
WITH counts AS ({HOURLY_COUNTS.format(condition="true")}),
names AS (
    SELECT try_cast(id AS BIGINT) AS source_id, min(source_name) AS name
    FROM (SELECT {strip_sql("source_id")} AS id, source_name FROM source_dictionary)
    WHERE source_name <> '' AND regexp_full_match(id, '[+-]?[0-9]+') GROUP BY ALL
),
every_hour AS (
    SELECT source_id,
           unnest(range(TIMESTAMP '2024-01-22', TIMESTAMP '2024-02-05', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT source_id FROM source_events WHERE source_id IS NOT NULL)
),
levels AS (
    SELECT source_id, hour_start, coalesce(cnt_total, 0) AS cnt_total, coalesce(cnt_success, 0) AS cnt_success,
           points / 10000 AS success_rate, coalesce(level, 'no_data') AS level
    FROM every_hour LEFT JOIN counts USING (source_id, hour_start)
)
"""

HOURLY_METRICS = f"""
{_HOURS}
SELECT source_id, coalesce(name, 'source_' || source_id) AS source_name, hour_start::DATE AS event_date,
       hour(hour_start)::INT AS event_hour, cnt_total, cnt_success, cnt_errors, error_share, success_rate,
       hour_start, hour_start + INTERVAL 1 HOUR AS hour_end
FROM counts LEFT JOIN names USING (source_id)
"""

HOURLY_ALERT_LEVELS = f"{_HOURS} SELECT * FROM levels"

HOURLY_MONITOR = f"""
{_HOURS}
SELECT source_id, hour_start, level,
       '**' || CASE level WHEN 'no_data' THEN 'Hourly monitor: source_' || source_id
                          WHEN 'warning' THEN 'Metric alert for ' || coalesce(name, 'source_' || source_id)
                          ELSE 'Critical metric alert for ' || coalesce(name, 'source_' || source_id) END
       || strftime(hour_start, '**\n\nDate: `%d %B %Y`\nHour: `%H:%M - ')
       || strftime(hour_start + INTERVAL 1 HOUR, '%H:%M (UTC)`\n\n')
       || CASE level WHEN 'no_data' THEN 'No events were registered during the last hour.'
          ELSE '- Success rate: **' || (success_rate * 100)::DECIMAL(9, 2) || '%**\n- Successful events: **'
               || cnt_success || '**\n- Total events: **' || cnt_total || '**\n' END AS message
FROM levels LEFT JOIN names USING (source_id) WHERE level <> 'ok'
"""

ALERT_INCIDENTS = f"""
{_HOURS},
marked AS (
    SELECT *, count(*) FILTER (level = 'ok') OVER (PARTITION BY source_id ORDER BY hour_start) AS ok_so_far
    FROM levels
)
SELECT source_id, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS n_hours, count(*) FILTER (level = 'critical') AS critical_hours,
       count(*) FILTER (level = 'warning') AS warning_hours,
       count(*) FILTER (level = 'no_data') AS no_data_hours, sum(cnt_total)::BIGINT AS n_events,
       ended_at = TIMESTAMP '2024-02-05' AS ongoing
FROM marked WHERE level <> 'ok' GROUP BY source_id, ok_so_far
"""

LATE_EVENT_ALERT_IMPACT = f"""
SELECT source_id, hour_start, coalesce(early.n_rows, 0) AS on_time_rows,
       whole.n_rows - on_time_rows AS late_rows, coalesce(early.level, 'no_data') AS level_at_check,
       whole.level AS final_level, level_at_check <> final_level AS changed
FROM ({HOURLY_COUNTS.format(condition="true")}) whole
LEFT JOIN ({HOURLY_COUNTS.format(condition=ON_TIME)}) early USING (source_id, hour_start)
WHERE late_rows > 0
"""

SUCCESS_RATE_DROP_SCORES = """
WITH hours AS (
    SELECT source_id, date_trunc('hour', created_at) AS hour_start, count(DISTINCT event_id) AS n_events,
           count(DISTINCT event_id) FILTER (status_code = 1) AS n_succeeded
    FROM source_events WHERE event_id IS NOT NULL AND source_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
),
based AS (
    SELECT *, sum(n_succeeded) OVER past / sum(n_events) OVER past AS p FROM hours
    WINDOW past AS (PARTITION BY source_id ORDER BY hour_start
                    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT * EXCLUDE (p), p AS baseline_rate,
       CASE WHEN p > 0 AND p < 1 THEN (n_succeeded - n_events * p) / sqrt(n_events * p * (1 - p)) END AS z_score
FROM based
"""
