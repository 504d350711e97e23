"""Monitor each source per closed hour and queue chat alerts for missing events, failures and low success rates."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidemark.functions.times import as_utc, at, utc_now
from tidemark.operators import monitoring
from tidemark.sources.outbox import Outbox
from tidemark.sources.tables import Table

MESSAGE_KIND = "hourly_alert"


def run_hourly_monitor(
    events: DataFrame,
    outbox: Outbox,
    channels: str | Sequence[str],
    *,
    dictionary: DataFrame | None = None,
    source_ids: Sequence[int] | DataFrame | None = None,
    first_hour: datetime | None = None,
    last_hour: datetime | None = None,
    run_at: datetime | None = None,
    warning_below: float = monitoring.WARNING_BELOW,
) -> None:
    """Queue one alert per channel, source and alerting hour, skipping alerts already in the outbox.

    Defaults to the last closed hour as of ``run_at`` and never checks a later one. Pass a list of IDs or the result
    of ``known_sources`` as ``source_ids`` to read only the requested hours. Otherwise, all events are scanned to
    find the source IDs.
    """
    run_at = run_at or utc_now()
    last_closed_hour = monitoring.last_closed_hour(run_at)
    last_hour = (
        min(as_utc(last_hour), last_closed_hour) if last_hour else last_closed_hour
    )
    levels = monitoring.alert_levels(
        events, first_hour or last_hour, last_hour, source_ids, warning_below
    )
    outbox.post_chat(
        monitoring.alert_messages(levels, dictionary),
        kind=MESSAGE_KIND,
        about=monitoring.SOURCE_HOUR,
        day="hour_start",
        channels=channels,
        created_at=run_at,
    )


def known_sources(events: DataFrame, path: str) -> DataFrame:
    """Update the small source table at ``path`` from newly landed events and return every source seen so far."""
    table = Table(
        events.sparkSession, path, "source_id bigint, landed_at timestamp_ntz"
    )
    watermark = table.read().agg(F.max("landed_at")).first()[0] or datetime.min
    new_events = events.filter(col("landed_at") >= at(watermark)).select(
        *table.schema.names
    )
    table.replace(
        table.read()
        .union(new_events)
        .groupBy("source_id")
        .agg(F.max("landed_at").alias("landed_at"))
    )
    return table.read()


def read_queued_alerts(outbox: Outbox) -> DataFrame:
    """Return the monitor's outbox messages with their source, hour and alert level."""
    return outbox.read(
        MESSAGE_KIND, "source_id bigint, hour_start timestamp_ntz, level string"
    )
