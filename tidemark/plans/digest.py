"""Work item reports: the weekly digest, its emails, its backfill and quarterly throughput."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.jobs.weekly_digest import read_queued_emails, run_weekly_digest
from tidemark.operators import digest
from tidemark.plans import sample
from tidemark.sources.datasets import read_table
from tidemark.sources.outbox import Outbox


def _queue_digest(spark: SparkSession, data_dir: str, outbox: Outbox) -> DataFrame:
    items = read_table(spark, data_dir, "digest_items")
    return run_weekly_digest(
        items,
        outbox,
        sample.DIGEST_TO,
        sample.DIGEST_CC,
        run_at=sample.DIGEST_RUN,
        escape=False,
    )


def weekly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the digest for Monday's run and return its ranked items."""
    return _queue_digest(spark, data_dir, sample.create_outbox(spark))


def weekly_digest_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the weekly digest and read its emails back from the outbox."""
    outbox = sample.create_outbox(spark)
    _queue_digest(spark, data_dir, outbox)
    return read_queued_emails(outbox).select(
        "mail_no", "subject", "n_items", col("body").alias("html")
    )


def weekly_digest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the completed items within each week and add that week's subject line."""
    return digest.rank_completed_by_week(read_table(spark, data_dir, "digest_items"))


def quarter_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of items created and completed per quarter, with their mean lead time."""
    return digest.compute_quarterly_throughput(
        read_table(spark, data_dir, "digest_items")
    )
