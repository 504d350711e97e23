"""DuckDB SQL equivalents of the deterministic ``plans.streams`` queries that need no JSON or cryptography."""

from tidemark.plans.lookups_sql import REQUESTS
from tidemark.plans.monitoring_sql import HOURLY_COUNTS, ON_TIME

STREAM_HOURLY_METRICS = f"""
SELECT source_id, hour_start, cnt_total, cnt_success, cnt_errors, success_rate, error_share
FROM ({HOURLY_COUNTS.format(condition=ON_TIME)})
"""

STREAM_LOOKUP_OUTAGES = f"""
SELECT run_at, tenant_id, count(*) AS total_requests, count(*) FILTER (ok) AS successful_requests,
       max(finished_at) AS last_finished_at, successful_requests * 100 <= total_requests * 85 AS outage
FROM ({REQUESTS}) GROUP BY run_at, tenant_id
"""
