"""Queue the weekly digest of work items that were completed last week or are still open."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidemark.functions.times import utc_now
from tidemark.operators import digest
from tidemark.sources.outbox import Outbox

MESSAGE_KIND = "weekly_digest"


def run_weekly_digest(
    items_df: DataFrame,
    outbox: Outbox,
    to: Sequence[str],
    cc: Sequence[str] = (),
    *,
    run_at: datetime | None = None,
    items_per_mail: int = digest.ITEMS_PER_MAIL,
    escape: bool = True,
) -> DataFrame:
    """Queue the digest for the week before ``run_at`` as HTML emails and return its ranked items.

    Nothing is queued if the week has no items or its digest is already in the outbox.
    """
    run_at = run_at or utc_now()
    week_start = digest.previous_monday(run_at)
    ranked_df = digest.build_ranked_digest(items_df, week_start)
    emails_df = digest.render_digest_emails(ranked_df, items_per_mail, escape)
    outbox.post_mail(
        emails_df.withColumnRenamed("html", "body").withColumn(
            "week_start", lit(week_start)
        ),
        kind=MESSAGE_KIND,
        about=["week_start"],
        day="week_start",
        parts=["mail_no"],
        to=to,
        cc=cc,
        created_at=run_at,
    )
    return ranked_df


def read_queued_emails(outbox: Outbox) -> DataFrame:
    """Read the digest emails from the outbox, with their week, sequence number and item count."""
    return outbox.read(MESSAGE_KIND, "week_start date, mail_no bigint, n_items bigint")
