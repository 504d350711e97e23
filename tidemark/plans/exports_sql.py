"""DuckDB SQL equivalent of the plan in ``plans.exports`` that has a fixed expected result."""

CSV_EXPORT = """
SELECT nullif(item_url, '') AS item_url, nullif(item_name, '') AS item_name, created_at, completed_at,
       nullif(status, '') AS status
FROM digest_items
"""
