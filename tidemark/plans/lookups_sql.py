"""DuckDB SQL equivalents of the plans in ``plans.lookups`` that need no cryptography."""

REQUESTS = (
    "SELECT *, coalesce(list_contains(statuses, 200), false) AS ok FROM lookup_requests"
)

LOOKUP_OUTAGE_ALERT = f"""
SELECT run_at, count(*) AS total_requests, count(*) FILTER (ok) AS successful_requests,
       count(*) FILTER (NOT ok) AS lost_requests, successful_requests / total_requests * 100 AS success_pct,
       successful_requests * 100 <= total_requests * 85 AS outage,
       CASE WHEN outage THEN format(
           '#### External integration partial outage detected:\n- Successful responses: *{{:,}}*\n'
           || '- Lost requests: *{{:,}}*\n- Total requests: *{{:,}}*\n- Loss rate: *{{:.2f}}%*',
           successful_requests, lost_requests, total_requests, lost_requests / total_requests * 100
       ) END AS message
FROM ({REQUESTS}) GROUP BY run_at
"""

TENANT_LOOKUP_HEALTH = f"""
SELECT tenant_id, lookup_type, count(*) AS total_requests, count(*) FILTER (NOT ok) AS lost_requests,
       count(*) FILTER (len(statuses) > 1) AS retried_requests, sum(len(statuses))::BIGINT AS attempts,
       sum(len(ids))::BIGINT AS keys_sent, coalesce(sum(len(ids)) FILTER (NOT ok), 0)::BIGINT AS keys_lost,
       lost_requests * 100 >= total_requests * 15 AS outage
FROM ({REQUESTS}) GROUP BY tenant_id, lookup_type
"""

UNANSWERED_LOOKUP_KEYS = f"""
WITH requests AS ({REQUESTS}),
sent AS (
    SELECT DISTINCT request_id, tenant_id, lookup_type, finished_at, ok, unnest(ids) AS lookup_key FROM requests
),
elements AS (
    SELECT tenant_id, lookup_type, unnest(json_extract(if(json_valid(body), body, '[]'), '$[*]')) AS element
    FROM requests WHERE ok
),
answered AS (
    SELECT [tenant_id, lookup_type, element ->> '$.requested_id'] AS scoped_key
    FROM elements WHERE json_type(element, '$.requested_id') = 'VARCHAR'
)
SELECT tenant_id, lookup_type, lookup_key, count(*) AS n_requests, max(finished_at) AS last_tried_at,
       if(bool_or(ok), 'no_answer', 'request_failed') AS reason
FROM sent ANTI JOIN answered ON scoped_key IS NOT DISTINCT FROM [tenant_id, lookup_type, lookup_key]
WHERE lookup_key IS NOT NULL GROUP BY ALL
"""
