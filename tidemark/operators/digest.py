"""Build the weekly work item digest: filtering, ranking, subject line and HTML rendering."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    date_add,
    date_diff,
    date_format,
    dayofmonth,
    floor,
    format_string,
    last_day,
    lit,
    quarter,
    sort_array,
    struct,
    trunc,
    weekday,
    when,
)

from tidemark.functions.text import escape_html, to_display_string
from tidemark.functions.times import as_utc, at, days_between, quarter_start, week_start
from tidemark.operators.ordering import with_row_number

WEEK = timedelta(days=7)
OPEN_STATUSES = ("in_progress", "backlog")
ITEMS_PER_MAIL = 1_000

COLOR_COMPLETED = "#00B050"
COLOR_IN_PROGRESS = "#0070C0"
COLOR_OTHER = "#E97132"

# Email HTML templates. MAIL_ROW placeholders: row number, item name, link target, link text, color and status.
MAIL_HEAD = (
    '\n<html>\n<head><meta charset="utf-8"></head>\n<body>\n<p>Hello team,</p>\n'
    "<p>Here is the work item status update for the previous week:</p>\n"
    '<table border="0" cellspacing="0" cellpadding="5">\n'
)
MAIL_ROW = '<tr><td>%d. %s <a href="%s">%s</a> (<b><span style="color:%s">%s</span></b>)</td></tr>'
MAIL_TAIL = (
    "\n</table>\n<br/>\n<p><b>Automated Weekly Digest</b></p>\n</body>\n</html>\n"
)


def previous_monday(run_at: datetime) -> date:
    """Return the Monday of the week before the one containing ``run_at``."""
    run_date = as_utc(run_at).date()
    return run_date - timedelta(days=run_date.weekday()) - WEEK


def week_subject(monday: Column) -> Column:
    """The subject line for a working week, such as ``Work item digest week 2 of May 06.05.2024-10.05.2024``.

    A month that starts on a Friday or a weekend counts its weeks from the Monday after. A week in which the
    next month starts goes to that month if that happens on its Tuesday, and to both on Wednesday or Thursday.
    """
    friday = date_add(monday, 4)
    first_weekday = weekday(trunc(monday, "month"))
    day_offset = when(first_weekday < 4, first_weekday).otherwise(0)
    week_number = floor((dayofmonth(monday) + day_offset) / 7) + 1
    days_left_in_month = date_diff(last_day(monday), monday) + 1
    current_month_label = format_string(
        "week %d of %s", week_number, date_format(monday, "MMMM")
    )
    next_month_label = format_string("week 1 of %s", date_format(friday, "MMMM"))
    label = concat_ws(
        " / ",
        when(days_left_in_month > 1, current_month_label),
        when(days_left_in_month < 4, next_month_label),
    )
    formatted_dates = (date_format(day, "dd.MM.yyyy") for day in (monday, friday))
    return format_string("Work item digest %s %s-%s", label, *formatted_dates)


def _by_status(completed: object, in_progress: object, default: object) -> Column:
    status = col("status")
    return (
        when(status == "completed", completed)
        .when(status == "in_progress", in_progress)
        .otherwise(default)
    )


def _rank_order(*columns: str) -> list[Column]:
    return [_by_status(1, 2, 3), *(asc_nulls_last(name) for name in columns)]


def filter_items_for_week(items: DataFrame, monday: date) -> DataFrame:
    """Return open items, plus items of any status completed in the seven days starting on ``monday``."""
    start = datetime.combine(monday, time())
    completed_at = col("completed_at")
    completed_in_week = (completed_at >= at(start)) & (completed_at < at(start + WEEK))
    return items.filter(
        completed_in_week | (completed_at.isNull() & col("status").isin(*OPEN_STATUSES))
    )


def build_ranked_digest(items: DataFrame, monday: date) -> DataFrame:
    """Rank the week's items in ``rn`` by status (completed, in progress, other), then by name."""
    order_by = _rank_order(
        "item_name", "item_url", "created_at", "completed_at", "status"
    )
    return with_row_number(filter_items_for_week(items, monday), order_by).select(
        "rn",
        col("item_url").alias("url"),
        "item_name",
        "created_at",
        "completed_at",
        "status",
        _by_status(COLOR_COMPLETED, COLOR_IN_PROGRESS, COLOR_OTHER).alias("color"),
        week_subject(lit(monday)).alias("subject"),
    )


def render_digest_emails(
    digest: DataFrame, items_per_mail: int = ITEMS_PER_MAIL, escape: bool = True
) -> DataFrame:
    """Render the output of ``build_ranked_digest`` as HTML, one row per email of up to ``items_per_mail`` items.

    Disable ``escape`` only for trusted names and links, since any markup in them reaches the recipient unescaped.
    """
    name, url, status = (
        to_display_string(col(column)) for column in ("item_name", "url", "status")
    )
    if escape:
        name, url, status = map(escape_html, (name, url, status))
    row_html = format_string(MAIL_ROW, "rn", name, url, url, "color", status)
    sorted_rows = sort_array(collect_list(struct("rn", row_html.alias("html"))))["html"]
    return digest.groupBy(
        ceil(col("rn") / items_per_mail).alias("mail_no"), "subject"
    ).agg(
        count("*").alias("n_items"),
        concat(lit(MAIL_HEAD), array_join(sorted_rows, ""), lit(MAIL_TAIL)).alias(
            "html"
        ),
    )


def rank_completed_by_week(items: DataFrame) -> DataFrame:
    """Rank completed items within their completion week and add that week's subject line."""
    columns = ["item_url", "item_name", "completed_at", "status"]
    completed = items.filter(col("completed_at").isNotNull()).select(
        week_start(col("completed_at")).alias("week_start"), *columns
    )
    order_by = _rank_order("item_name", "item_url", "completed_at", "status")
    return with_row_number(completed, order_by, within=["week_start"]).select(
        "week_start", "rn", week_subject(col("week_start")).alias("subject"), *columns
    )


def lead_days() -> Column:
    """Return the days from creation to completion, or null if either is missing or they are out of order."""
    created_at = col("created_at")
    completed_at = col("completed_at")
    return when(created_at <= completed_at, days_between(created_at, completed_at))


def compute_quarterly_throughput(items: DataFrame) -> DataFrame:
    """Compute created and completed item counts and the mean lead time per calendar quarter."""
    milestones = items.withColumn("lead_days", lead_days()).unpivot(
        "lead_days", ["created_at", "completed_at"], "milestone", "time"
    )
    is_completion = col("milestone") == "completed_at"
    return (
        milestones.filter(col("time").isNotNull())
        .withColumn("quarter_start", quarter_start(col("time")))
        .groupBy("quarter_start")
        .agg(
            quarter("quarter_start").alias("quarter_number"),
            count_if(~is_completion).alias("n_created"),
            count_if(is_completion).alias("n_completed"),
            avg(when(is_completion, col("lead_days"))).alias("mean_lead_days"),
        )
    )
