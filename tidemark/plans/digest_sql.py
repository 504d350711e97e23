"""DuckDB SQL reference queries for ``plans.digest``."""

_PRIORITY = "CASE status WHEN 'completed' THEN 1 WHEN 'in_progress' THEN 2 ELSE 3 END"

WEEKLY_DIGEST = f"""
SELECT row_number() OVER (ORDER BY {_PRIORITY}, item_name, item_url, created_at, completed_at, status) AS rn,
       item_url AS url, item_name, created_at, completed_at, status,
       ['#00B050', '#0070C0', '#E97132'][{_PRIORITY}] AS color,
       'Work item digest week 5 of January / week 1 of February 29.01.2024-02.02.2024' AS subject
FROM digest_items
WHERE coalesce(date_trunc('week', completed_at) = DATE '2024-01-29', status IN ('in_progress', 'backlog'))
"""

WEEKLY_DIGEST_MAIL = f"""
SELECT (rn + 999) // 1000 AS mail_no, subject, count(*) AS n_items,
       '\n<html>\n<head><meta charset="utf-8"></head>\n<body>\n<p>Hello team,</p>\n'
       || '<p>Here is the work item status update for the previous week:</p>\n'
       || '<table border="0" cellspacing="0" cellpadding="5">\n'
       || string_agg('<tr><td>' || rn || '. ' || coalesce(item_name, 'None')
                     || ' <a href="' || coalesce(url, 'None') || '">' || coalesce(url, 'None')
                     || '</a> (<b><span style="color:' || color || '">' || coalesce(status, 'None')
                     || '</span></b>)</td></tr>', '' ORDER BY rn)
       || '\n</table>\n<br/>\n<p><b>Automated Weekly Digest</b></p>\n</body>\n</html>\n' AS html
FROM ({WEEKLY_DIGEST}) GROUP BY mail_no, subject
"""

WEEKLY_DIGEST_BACKFILL = f"""
WITH labelled AS (
    SELECT *, date_trunc('week', completed_at)::DATE AS week_start,
           isodow(date_trunc('month', week_start)) - 1 AS first_weekday,
           'week ' || ((day(week_start) + if(first_weekday >= 4, 0, first_weekday)) // 7 + 1)
               || ' of ' || monthname(week_start) AS this_month,
           'week 1 of ' || monthname(last_day(week_start) + 1) AS next_month
    FROM digest_items WHERE completed_at IS NOT NULL
)
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY {_PRIORITY}, item_name, item_url, completed_at, status
       ) AS rn,
       'Work item digest '
       || CASE WHEN day(week_start + 1) = 1 THEN next_month
               WHEN 1 IN (day(week_start + 2), day(week_start + 3)) THEN this_month || ' / ' || next_month
               ELSE this_month END
       || strftime(week_start, ' %d.%m.%Y-') || strftime(week_start + 4, '%d.%m.%Y') AS subject,
       item_url, item_name, completed_at, status
FROM labelled
"""

QUARTER_THROUGHPUT = """
WITH created AS (
    SELECT date_trunc('quarter', created_at)::DATE AS quarter_start, count(*) AS n
    FROM digest_items WHERE created_at IS NOT NULL GROUP BY ALL
),
completed AS (
    SELECT date_trunc('quarter', completed_at)::DATE AS quarter_start, count(*) AS n,
           avg(epoch_us(completed_at) - epoch_us(created_at)) FILTER (created_at <= completed_at) AS lead_us
    FROM digest_items WHERE completed_at IS NOT NULL GROUP BY ALL
)
SELECT quarter_start, quarter(quarter_start)::INT AS quarter_number, coalesce(created.n, 0) AS n_created,
       coalesce(completed.n, 0) AS n_completed, lead_us / 86400e6 AS mean_lead_days
FROM created FULL JOIN completed USING (quarter_start)
"""
