"""DuckDB SQL equivalents of the plans in ``plans.entities`` that need no cryptography."""

ENTITY_SNAPSHOT_REFRESH = (
    "SELECT * EXCLUDE (segment) FROM entity_segments WHERE segment IN ('a', 'b', 'c')"
)

PENDING_ENTITIES = """
SELECT * EXCLUDE (segment) FROM entity_segments s
WHERE NOT EXISTS (SELECT 1 FROM entity_details d WHERE d.entity_uuid IS NOT DISTINCT FROM s.entity_uuid)
"""

PENDING_ENTITY_PAGE = f"""
{PENDING_ENTITIES}
ORDER BY created_at, entity_uuid, group_id, entity_id, updated_at, tenant_id, lookup_type, lookup_key
LIMIT 100000
"""

ENTITY_DETAILS_FRESHNESS = """
SELECT entity_uuid, max(updated_at) AS last_updated_at, max(ingested_at) AS last_ingested_at,
       count(ingested_at) AS detail_rows,
       CASE WHEN count(segment) = 0 THEN 'orphan' WHEN detail_rows = 0 THEN 'missing'
            WHEN last_updated_at > last_ingested_at THEN 'stale' ELSE 'current' END AS state
FROM (FROM entity_segments UNION ALL BY NAME FROM entity_details)
WHERE entity_uuid IS NOT NULL GROUP BY entity_uuid
"""

ENTITY_SEGMENT_CONFLICTS = """
SELECT entity_uuid, count(*) AS n_rows, string_agg(DISTINCT segment, ',' ORDER BY segment) AS segments,
       count(DISTINCT (group_id, entity_id, created_at, updated_at, tenant_id, lookup_type, lookup_key))
           AS n_variants,
       count(DISTINCT (tenant_id, lookup_type, lookup_key)) AS n_lookups
FROM entity_segments WHERE entity_uuid IS NOT NULL GROUP BY entity_uuid HAVING n_rows > 1
"""

SHARED_LOOKUP_KEY_AUDIT = """
SELECT lookup_key, count(DISTINCT [tenant_id, lookup_type]) AS n_scopes,
       count(DISTINCT [tenant_id]) AS n_tenants, count(DISTINCT entity_uuid) AS n_entities
FROM entity_segments WHERE lookup_key IS NOT NULL GROUP BY lookup_key HAVING n_scopes > 1
"""
