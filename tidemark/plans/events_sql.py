"""DuckDB SQL equivalents of ``plans.events``. Each run is modeled explicitly, whereas the plans use one pass."""

_ALL_RUNS = "generate_series(TIMESTAMP '2024-01-22 00:25', TIMESTAMP '2024-02-05 00:25', INTERVAL 1 HOUR)"
_TWO_RUNS = "(VALUES (TIMESTAMP '2024-02-01 14:25'), (TIMESTAMP '2024-02-01 15:25'))"

_LOADS = """
WITH seen AS (
    SELECT run_at, count(landed_at) AS row_count, max(created_at) AS max_created_at,
           max(updated_at) AS max_updated_at
    FROM {runs} runs(run_at) LEFT JOIN source_events ON landed_at <= run_at GROUP BY run_at
),
checks AS (
    SELECT *, coalesce(max_updated_at > lag(max_updated_at) OVER (ORDER BY run_at),
                       max_updated_at IS NOT NULL) AS ready
    FROM seen
),
slices AS (
    SELECT source_events.*, run_at FROM source_events
    JOIN checks ON landed_at <= run_at AND updated_at >= run_at - INTERVAL 2 HOUR WHERE ready
),
history AS (
    SELECT event_id, source_id, source_name, category_id, category_name, actor_id, metric_value, metric_unit,
           status_code, created_at, updated_at, run_at AS snapshot_loaded_at
    FROM slices LEFT JOIN dim_source USING (source_id) LEFT JOIN dim_category USING (category_id)
)
"""

UNIFIED_RECORDS_LOAD = f"{_LOADS.format(runs=_TWO_RUNS)} SELECT * FROM history"

UNIFIED_RECORDS_BACKFILL = f"{_LOADS.format(runs=_ALL_RUNS)} SELECT * FROM history"

UNIFIED_HISTORY_COMPACTION = f"""
{_LOADS.format(runs=_ALL_RUNS)}
SELECT * EXCLUDE (snapshot_loaded_at), min(snapshot_loaded_at) AS first_loaded_at,
       max(snapshot_loaded_at) AS last_loaded_at, count(DISTINCT snapshot_loaded_at) AS n_loads, count(*) AS n_copies
FROM history GROUP BY ALL
"""

UNIFIED_RECORDS_CATCH_UP = f"""
{_LOADS.format(runs=_ALL_RUNS)}
SELECT event_id, source_id, source_name, category_id, category_name, actor_id, metric_value, metric_unit,
       status_code, created_at, updated_at, TIMESTAMP '2024-02-05 01:00' AS snapshot_loaded_at
FROM (
    SELECT * EXCLUDE (landed_at) FROM source_events WHERE landed_at <= TIMESTAMP '2024-02-05 01:00'
        AND (updated_at IS NULL OR updated_at < TIMESTAMP '2024-02-04 23:25')
    EXCEPT SELECT * EXCLUDE (landed_at, run_at) FROM slices
)
LEFT JOIN dim_source USING (source_id) LEFT JOIN dim_category USING (category_id)
"""

UNIFIED_RECORDS_RESTART = f"""
{_LOADS.format(runs=_TWO_RUNS)}, last_load AS (SELECT max(run_at) FROM checks WHERE ready)
SELECT 'stage_1' AS table_name, count(*) AS row_count, max(updated_at) AS max_updated_at
FROM slices WHERE run_at = (FROM last_load)
UNION ALL SELECT 'stage_2', count(*), max(updated_at) FROM history WHERE snapshot_loaded_at = (FROM last_load)
UNION ALL SELECT 'stage_3', count(*), max(updated_at) FROM history
UNION ALL SELECT 'watermark', count(*), max(max_updated_at) FROM checks WHERE ready
"""

LOAD_WATERMARK_LOG = f"""
{_LOADS.format(runs=_ALL_RUNS)}
SELECT run_at, 'source_events' AS table_name, row_count, max_created_at, max_updated_at, ready FROM checks
"""

SOURCE_FRESHNESS_GATE = """
SELECT source_id, max(updated_at) FILTER (landed_at <= TIMESTAMP '2024-02-04 23:25') AS stored_mark,
       max(updated_at) AS source_mark, count(*) FILTER (landed_at > TIMESTAMP '2024-02-04 23:25') AS new_rows,
       source_mark IS NOT NULL AND (stored_mark IS NULL OR stored_mark < source_mark) AS ready
FROM source_events GROUP BY source_id
"""

LOOKBACK_MISSED_ROWS = """
WITH timed AS (
    SELECT *, date_trunc('hour', landed_at) + INTERVAL 25 MINUTE AS this_hour,
           CASE WHEN landed_at <= this_hour THEN this_hour ELSE this_hour + INTERVAL 1 HOUR END AS first_run_at
    FROM source_events
)
SELECT * EXCLUDE (this_hour), CASE WHEN updated_at IS NULL THEN 'no_updated_at' ELSE 'too_late' END AS reason
FROM timed WHERE updated_at IS NULL OR updated_at < first_run_at - INTERVAL 2 HOUR
"""

DIMENSION_KEY_AUDIT = """
WITH counted AS (
    SELECT 'source' AS dimension, source_id AS key_id, count(*) AS event_rows,
           (SELECT count(*) FROM dim_source d WHERE d.source_id = e.source_id) AS dimension_rows,
           (SELECT min(source_name) FROM dim_source d WHERE d.source_id = e.source_id) AS name
    FROM source_events e GROUP BY source_id
    UNION ALL
    SELECT 'category', category_id, count(*),
           (SELECT count(*) FROM dim_category d WHERE d.category_id = e.category_id),
           (SELECT min(category_name) FROM dim_category d WHERE d.category_id = e.category_id)
    FROM source_events e GROUP BY category_id
)
SELECT dimension, key_id,
       CASE WHEN key_id IS NULL THEN 'null_key' WHEN dimension_rows = 0 THEN 'unmatched'
            WHEN dimension_rows > 1 THEN 'repeated' WHEN name IS NULL OR name = '' THEN 'no_name' END AS issue,
       event_rows, dimension_rows,
       CASE WHEN issue = 'repeated' THEN event_rows * (dimension_rows - 1) ELSE 0 END AS extra_rows
FROM counted WHERE issue IS NOT NULL
"""

CURRENT_EVENTS_UPSERT = """
SELECT * FROM source_events WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY updated_at DESC, landed_at DESC, source_id DESC, category_id DESC, actor_id DESC,
             metric_value DESC, metric_unit DESC, status_code DESC, created_at DESC
) = 1
"""

CURRENT_DAILY_TOTALS = f"""
SELECT created_at::DATE AS event_date,
       source_id, (SELECT min(source_name) FROM dim_source d WHERE d.source_id = e.source_id) AS source_name,
       category_id,
       (SELECT min(category_name) FROM dim_category d WHERE d.category_id = e.category_id) AS category_name,
       metric_unit, count(*) AS n_events, count(*) FILTER (status_code = 1) AS n_success,
       count(*) FILTER (status_code = 2) AS n_errors,
       round(sum(metric_value) FILTER (isfinite(metric_value)), 6) AS total_value
FROM ({CURRENT_EVENTS_UPSERT}) e GROUP BY event_date, source_id, category_id, metric_unit
"""
