"""DuckDB SQL equivalents of the ``plans.work_items`` queries that read only the history table."""

WORK_ITEM_CURRENT_STATE = """
SELECT * FROM item_history
QUALIFY row_number() OVER (
    PARTITION BY item_id
    ORDER BY updated_at DESC, captured_at DESC, status DESC, item_name DESC, topic DESC, rollout_flag DESC,
             item_url DESC
) = 1
"""

WORK_ITEM_STATUS_INTERVALS = """
WITH versions AS (
    SELECT item_id, updated_at, status FROM item_history WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id, updated_at ORDER BY captured_at DESC, status DESC) = 1
),
starts AS (
    SELECT * FROM versions WINDOW item AS (PARTITION BY item_id ORDER BY updated_at)
    QUALIFY row_number() OVER item = 1 OR status IS DISTINCT FROM lag(status) OVER item
)
SELECT item_id, status, updated_at AS valid_from, lead(updated_at) OVER item AS valid_to,
       lead(status) OVER item AS next_status, (epoch_us(valid_to) - epoch_us(valid_from)) // 1000000 AS seconds
FROM starts WINDOW item AS (PARTITION BY item_id ORDER BY updated_at)
"""

WORK_ITEM_STALLED = f"""
SELECT item_id, status, valid_from AS since,
       floor((epoch_us(TIMESTAMP '2024-01-01') - epoch_us(valid_from)) / 3600e6)::BIGINT AS hours,
       quantile_disc(seconds // 3600, 0.9) OVER (PARTITION BY status) AS usual_hours
FROM ({WORK_ITEM_STATUS_INTERVALS}) WHERE lower(status) NOT IN ('completed', 'rejected')
QUALIFY valid_to IS NULL AND hours > usual_hours
"""

WORK_ITEM_DAILY_STATUS_COUNTS = """
SELECT day::DATE AS day, topic, status, count(*) AS n_items
FROM (
    SELECT day, topic, status
    FROM generate_series(TIMESTAMP '2023-10-02', TIMESTAMP '2023-12-31', INTERVAL 1 DAY) days(day)
    JOIN item_history ON updated_at < day + INTERVAL 1 DAY
    QUALIFY row_number() OVER (
        PARTITION BY day, item_id ORDER BY updated_at DESC, captured_at DESC, status DESC, topic DESC
    ) = 1
)
GROUP BY ALL
"""
