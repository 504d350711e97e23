"""DuckDB SQL equivalents of the ``plans.sheets`` queries, computed at the cell level."""

from tidemark.operators.sheets import RECORD_COLUMNS, STANDARD_HEADERS
from tidemark.plans.sql_text import strip_sql

_COLUMNS = ", ".join(RECORD_COLUMNS)
_PIVOTED = ", ".join(
    f"max(cell) FILTER (column_name = '{name}') AS {name}" for name in RECORD_COLUMNS
)
_DEDUP_WINDOW = "PARTITION BY folder_id, record_id ORDER BY file_seq DESC, file_id DESC, row_idx DESC"
_HAS_INVALID_ID = "(record_id IS NULL OR NOT contains(record_id, '_'))"
_ID_PARTS = ", ".join(
    strip_sql(f"coalesce({name}, '')")
    for name in ("record_name", "category", "actuality")
)
_REPAIRED_ID = f"if({_HAS_INVALID_ID}, trim(regexp_replace(concat_ws('_', {_ID_PARTS}), '_+', '_', 'g'), '_'), record_id)"

_VALIDATION_CTES = f"""
WITH standard(title, name) AS (VALUES {", ".join(map(str, STANDARD_HEADERS.items()))}),
usable AS (SELECT * FROM sheet_files WHERE file_kind = 'spreadsheet' AND NOT trashed),
header_cells AS (
    SELECT file_id, unnest(cells) AS header, generate_subscripts(cells, 1) - 1 AS position
    FROM sheet_rows SEMI JOIN usable USING (file_id) WHERE sheet_name = 'Data' AND row_idx = 0
),
named_cells AS (
    SELECT *, {strip_sql("header")} AS title,
           position - lag(position, 1, -1) OVER (PARTITION BY file_id ORDER BY position) - 1 AS blanks_before
    FROM header_cells WHERE {strip_sql("header")} <> ''
),
header_map AS (
    SELECT file_id, position::INT AS position, header, coalesce(name, title) AS column_name,
           list_contains({[*RECORD_COLUMNS, "source_file", "snapshot_dt"]}, column_name) AS expected
    FROM named_cells LEFT JOIN standard USING (title)
    QUALIFY max(blanks_before) OVER (PARTITION BY file_id ORDER BY position) < 3
),
findings AS (
    SELECT *,
           (SELECT list(column_name ORDER BY column_name) FROM (
                SELECT file_id, column_name FROM header_map GROUP BY ALL HAVING count(*) > 1
            ) h WHERE h.file_id = f.file_id) AS duplicates,
           (SELECT list(DISTINCT column_name ORDER BY column_name) FROM header_map h
            WHERE h.file_id = f.file_id AND NOT expected) AS unexpected,
           (SELECT list(name ORDER BY name) FROM standard
            WHERE name NOT IN (SELECT column_name FROM header_map h WHERE h.file_id = f.file_id)) AS missing,
           file_id IN (SELECT file_id FROM sheet_rows WHERE sheet_name = 'Data' AND row_idx > 0) AS has_rows
    FROM usable f
),
verdicts AS (
    SELECT *, CASE WHEN list_contains(sheet_names, 'Data') IS NOT TRUE THEN 'no_worksheet'
                   WHEN NOT has_rows THEN 'empty'
                   WHEN list_contains(missing, 'record_name') THEN 'no_record_name'
                   WHEN duplicates IS NOT NULL OR unexpected IS NOT NULL THEN 'bad_structure'
                   WHEN missing IS NOT NULL THEN 'missing_columns' END AS reason,
           CASE WHEN reason IS NULL THEN 'accept' WHEN reason = 'missing_columns' THEN 'warn'
                ELSE 'reject' END AS verdict
    FROM findings
)
"""


def _records_sql(condition: str = "true") -> str:
    return f"""
    SELECT folder_id, file_seq, file_id, row_idx, {_PIVOTED},
           file_name AS source_file, TIMESTAMP '2024-02-05 08:30' AS snapshot_dt
    FROM (
        SELECT folder_id, file_seq, file_id, file_name, row_idx, column_name, cells[position + 1] AS cell
        FROM (
            SELECT * FROM verdicts WHERE verdict <> 'reject' AND {condition}
            QUALIFY rank() OVER (PARTITION BY folder_id, file_name ORDER BY file_seq DESC, file_id DESC) = 1
        )
        JOIN sheet_rows USING (file_id) JOIN header_map USING (file_id)
        WHERE sheet_name = 'Data' AND row_idx > 0
    )
    WHERE {strip_sql("cell")} <> '' GROUP BY folder_id, file_seq, file_id, row_idx, file_name
    HAVING record_name IS NOT NULL
    """


def _snapshot_sql(condition: str = "true") -> str:
    return f"""
    SELECT * EXCLUDE (file_seq, file_id, row_idx) REPLACE ({_REPAIRED_ID} AS record_id)
    FROM (FROM ({_records_sql(condition)}) QUALIFY row_number() OVER ({_DEDUP_WINDOW}) = 1)
    """


def _finding_list_sql(column_name: str) -> str:
    list_expr = f"CASE WHEN reason IN ('bad_structure', 'missing_columns') THEN {column_name} END"
    return f"coalesce(array_to_string({list_expr}, ','), '') AS {column_name}"


SHEET_HEADER_MAP = f"{_VALIDATION_CTES} SELECT * FROM header_map"

SHEET_FILE_VERDICTS = f"""
{_VALIDATION_CTES}
SELECT file_id, folder_id, file_name, verdict, reason,
       {_finding_list_sql("duplicates")}, {_finding_list_sql("unexpected")}, {_finding_list_sql("missing")}
FROM verdicts
"""

# DuckDB measures edit distance in bytes, so each non-ASCII character is first replaced with a single byte.
SHEET_HEADER_FIXES = f"""
{_VALIDATION_CTES},
offences AS (
    SELECT unnest(unexpected) AS header, folder_id, len(unexpected) = 1 AND duplicates IS NULL AS is_sole
    FROM verdicts WHERE reason = 'bad_structure'
)
SELECT header, count(*) AS n_files, count(DISTINCT folder_id) AS n_folders,
       count(*) FILTER (is_sole) AS n_sole_flaw,
       (SELECT title FROM (
            SELECT title, levenshtein(lower(title), regexp_replace(lower(header), '[^ -~]', '?', 'g')) AS edits
            FROM standard
        ) WHERE edits <= 2 AND edits * 3 <= length(header) ORDER BY edits, title LIMIT 1) AS suggestion
FROM offences GROUP BY header
"""

SHEET_CONFORMED_ROWS = (
    f"{_VALIDATION_CTES} SELECT * EXCLUDE (file_seq) FROM ({_records_sql()})"
)

REFERENCE_SNAPSHOT_LOAD = f"{_VALIDATION_CTES} {_snapshot_sql()}"

REFERENCE_ID_COLLISIONS = f"""
{_VALIDATION_CTES}
SELECT folder_id, {_REPAIRED_ID} AS record_id, count(*) AS n_rows, count(*) FILTER {_HAS_INVALID_ID} AS n_repaired
FROM (FROM ({_records_sql()}) QUALIFY row_number() OVER ({_DEDUP_WINDOW}) = 1) GROUP BY 1, 2 HAVING n_rows > 1
"""

REFERENCE_DUPLICATE_ROWS = f"""
{_VALIDATION_CTES}
SELECT folder_id, file_id, row_idx, record_id, record_name,
       count(*) OVER (PARTITION BY folder_id, record_id) AS n_copies,
       row_number() OVER ({_DEDUP_WINDOW}) = 1 AS kept,
       [{_COLUMNS}] IS DISTINCT FROM first_value([{_COLUMNS}]) OVER ({_DEDUP_WINDOW}) AS differs
FROM ({_records_sql()}) QUALIFY n_copies > 1
"""

REFERENCE_QUALITY_REPORT = f"""
{_VALIDATION_CTES}
SELECT * FROM (
    SELECT folder_id, 'bad_files' AS section, file_id, file_name, NULL::BIGINT AS row_idx, reason AS detail
    FROM verdicts WHERE verdict = 'reject'
    UNION ALL
    SELECT folder_id, 'warning_files', file_id, file_name, NULL, array_to_string(missing, ',')
    FROM verdicts WHERE verdict = 'warn'
    UNION ALL
    SELECT folder_id, 'duplicates', file_id, source_file, row_idx, record_id
    FROM ({_records_sql()}) QUALIFY count(*) OVER (PARTITION BY folder_id, record_id) > 1
)
WHERE folder_id IN (SELECT folder_id FROM verdicts WHERE verdict = 'reject')
"""

REFERENCE_RECORDS_UPSERT = f"""
{_VALIDATION_CTES}
SELECT folder_id, {_COLUMNS}, source_file, repaired
FROM (SELECT * REPLACE ({_REPAIRED_ID} AS record_id), {_HAS_INVALID_ID} AS repaired FROM ({_records_sql()}))
QUALIFY row_number() OVER ({_DEDUP_WINDOW}) = 1
"""

REFERENCE_SNAPSHOT_DIFF = f"""
{_VALIDATION_CTES},
sides AS (
    SELECT *, false AS is_later FROM ({_snapshot_sql("added_at < TIMESTAMP '2024-02-04 08:30'")})
    UNION ALL SELECT *, true FROM ({_snapshot_sql()})
),
compared AS (
    SELECT folder_id, record_id, list_sort(list([{_COLUMNS}]) FILTER (NOT is_later)) AS earlier,
           list_sort(list([{_COLUMNS}]) FILTER (is_later)) AS later
    FROM sides GROUP BY folder_id, record_id
)
SELECT folder_id, record_id,
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(len(earlier), 0) AS rows_before, coalesce(len(later), 0) AS rows_after
FROM compared WHERE earlier IS DISTINCT FROM later
"""

REFERENCE_COLUMN_PROFILE = f"""
{_VALIDATION_CTES}
SELECT folder_id, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(DISTINCT cell) AS n_distinct, count(*) FILTER (cell <> {strip_sql("cell")}) AS n_padded,
       max(length(cell))::INT AS max_length
FROM (
    SELECT folder_id, unnest({list(RECORD_COLUMNS)}) AS column_name, unnest([{_COLUMNS}]) AS cell
    FROM ({_records_sql()})
)
GROUP BY folder_id, column_name
"""

REFERENCE_QUARTER_TOTALS = rf"""
{_VALIDATION_CTES},
typed AS (
    SELECT folder_id, metric_currency, {strip_sql("event_date")} AS day_text,
           {strip_sql("metric_value")} AS amount_text,
           CASE WHEN regexp_full_match(day_text, '\d{{4}}-\d\d-\d\d') AND day_text >= '0001'
                THEN date_trunc('quarter', try_cast(day_text AS DATE))::DATE END AS quarter_start,
           CASE WHEN regexp_full_match(amount_text, '-?\d{{1,18}}(\.\d\d?)?')
                THEN try_cast(amount_text AS DECIMAL(38, 2)) END AS amount
    FROM ({_snapshot_sql()})
)
SELECT folder_id, quarter_start, quarter(quarter_start)::INT AS quarter_number, metric_currency,
       count(*) AS n_records, count(*) - count(amount) AS n_unreadable, sum(amount) AS total_value
FROM typed GROUP BY folder_id, quarter_start, metric_currency
"""

REFERENCE_RECORD_HISTORY = f"""
WITH loads AS (SELECT DISTINCT folder_id, snapshot_dt FROM reference_snapshots),
versions AS (SELECT folder_id, {_COLUMNS}, list(DISTINCT snapshot_dt) AS seen FROM reference_snapshots GROUP BY ALL),
sightings AS (
    SELECT * EXCLUDE (seen),
           (SELECT min(l.snapshot_dt) FROM loads l WHERE l.folder_id = v.folder_id AND l.snapshot_dt > v.seen_at
            AND NOT list_contains(v.seen, l.snapshot_dt)) AS valid_to
    FROM (SELECT *, unnest(seen) AS seen_at FROM versions) v
),
periods AS (
    SELECT folder_id, {_COLUMNS}, min(seen_at) AS valid_from, valid_to, count(*) AS n_snapshots
    FROM sightings GROUP BY ALL
)
SELECT *, CASE WHEN EXISTS (FROM reference_snapshots s WHERE s.folder_id = p.folder_id AND s.record_id = p.record_id
                            AND s.snapshot_dt = p.valid_to) THEN 'changed'
               WHEN valid_to IS NOT NULL THEN 'removed' END AS ended_by
FROM periods p
"""
