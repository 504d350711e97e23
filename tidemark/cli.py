"""Run one job from the command line, as a scheduler would."""

import argparse
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.functions.crypto import Cipher
from tidemark.functions.times import as_utc, at, format_run_label, utc_now
from tidemark.jobs import (
    collector,
    entity_snapshot,
    reference_load,
    refresh_plan,
    staged_load,
)
from tidemark.jobs.backlog import BacklogProcessor
from tidemark.jobs.compaction import compact_history
from tidemark.jobs.delivery import DeliveryLog
from tidemark.jobs.hourly_monitor import known_sources, run_hourly_monitor
from tidemark.jobs.quality_report import publish_quality_report
from tidemark.jobs.weekly_digest import run_weekly_digest
from tidemark.jobs.work_items import StatusHistory, run_status_alerts
from tidemark.operators.entities import PAGE_SIZE, split_segments
from tidemark.operators.sheets import DEFAULT_WORKSHEET
from tidemark.operators.staging import LOOKBACK
from tidemark.session import build_session
from tidemark.sources.catalog import CatalogTable
from tidemark.sources.datasets import ensure_min_partitions, read_table
from tidemark.sources.outbox import Outbox
from tidemark.sources.service import Credentials, LookupService
from tidemark.sources.transport import http_transport
from tidemark.sources.workbooks import read_csv_folders, read_export_folders

log = logging.getLogger(__name__)

EVENT_INPUTS = ("source_events", "dim_source", "dim_category")
REPORT_SECTIONS = ("bad_files", "warning_files", "duplicates")


class JobFailed(Exception):
    """A job could not do what it was asked to, for a reason that needs no stack trace."""


@dataclass(frozen=True)
class Workspace:
    """Where a job finds its input tables and keeps its own."""

    spark: SparkSession
    data_dir: str | None
    database: str | None
    target_dir: str | None

    def table(self, name: str) -> DataFrame:
        """An input table, from the folder or from the catalog."""
        if self.database:
            return self.spark.table(f"{self.database}.{name}")
        if not self.data_dir:
            raise JobFailed(f"Pass --data or --database, so that the job finds {name}")
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        """The location of a target table."""
        return f"{self.target_dir}/{name}"

    def outbox(self) -> Outbox:
        """The outbox that all jobs share."""
        return Outbox(self.spark, self.path("outbox"))


def load_events(space: Workspace, args: argparse.Namespace) -> None:
    """Load recently updated events into the stamped history, if the source has advanced."""
    inputs = {name: space.table(name) for name in EVENT_INPUTS}
    stages = (
        staged_load.sql_stages(args.stage)
        if args.stage
        else staged_load.STANDARD_STAGES
    )
    target = space.path("unified_records")
    staged_load.run_staged_load(
        inputs, target, args.run_at, lookback=args.lookback, stages=stages
    )


def backfill_events(space: Workspace, args: argparse.Namespace) -> None:
    """Do the hourly event loads from --first-run through --run-at in one pass."""
    inputs = {name: space.table(name) for name in EVENT_INPUTS}
    target = space.path("unified_records")
    staged_load.run_backfill(
        inputs, target, args.first_run, args.run_at, lookback=args.lookback
    )


def catch_up_events(space: Workspace, args: argparse.Namespace) -> None:
    """Append the event versions that the hourly loads have missed."""
    inputs = {name: space.table(name) for name in EVENT_INPUTS}
    target = space.path("unified_records")
    staged_load.run_catch_up(
        inputs, target, args.run_at, args.landed_since, lookback=args.lookback
    )


def compact_events(space: Workspace, args: argparse.Namespace) -> None:
    """Fold the copies that the loads since the last compaction have left in the event history."""
    history = staged_load.history_table(space.spark, space.path("unified_records"))
    compact_history(history, space.path("compacted_records"))


def monitor(space: Workspace, args: argparse.Namespace) -> None:
    """Queue alerts for silent, failing and weak hours."""
    events = space.table("source_events")
    run_hourly_monitor(
        events,
        space.outbox(),
        args.channel,
        dictionary=space.table("source_dictionary"),
        source_ids=args.source or known_sources(events, space.path("known_sources")),
        first_hour=args.first_hour,
        run_at=args.run_at,
    )


def deliver(space: Workspace, args: argparse.Namespace) -> None:
    """Hand the outbox's undelivered messages to a sender."""
    delivery = DeliveryLog(space.spark, space.path("deliveries"))
    delivery.run(
        space.outbox().read(),
        args.sender,
        args.run_at,
        args.connections,
        args.queued_since,
    )


def digest(space: Workspace, args: argparse.Namespace) -> None:
    """Queue the digest of last week's work items as mail."""
    run_weekly_digest(
        space.table("digest_items"),
        space.outbox(),
        args.to,
        args.cc,
        run_at=args.run_at,
    )


def refresh_entities(space: Workspace, args: argparse.Namespace) -> None:
    """Rebuild the entity snapshot from its segments."""
    snapshot = entity_snapshot.snapshot_table(
        space.spark, space.path("entity_snapshot")
    )
    entity_snapshot.refresh_snapshot(
        snapshot, split_segments(space.table("entity_segments"))
    )


def refresh_tables(space: Workspace, args: argparse.Namespace) -> None:
    """Replace catalog tables with the rows of their views, in order, and stop at the first that fails."""
    try:
        refresh_plan.refresh_tables(
            space.spark, {table: views for table, *views in args.refresh}, args.database
        )
    except refresh_plan.RefreshFailed as failure:
        raise JobFailed(f"{failure}: {failure.__cause__}") from failure


def collect_details(space: Workspace, args: argparse.Namespace) -> None:
    """Rebuild the entity snapshot, then fetch and store the missing details page by page."""
    credentials = Credentials(
        _get_env_secret("TIDEMARK_CLIENT_ID"), _get_env_secret("TIDEMARK_CLIENT_SECRET")
    )
    iv = os.environ.get("TIDEMARK_IV_HEX")
    job = collector.Collector(
        LookupService(
            args.base_url,
            credentials,
            args.transport,
            pause_seconds=args.pause,
            connections=args.connections,
        ),
        Cipher(
            bytes.fromhex(_get_env_secret("TIDEMARK_KEY_HEX")),
            bytes.fromhex(iv) if iv else None,
        ),
        details=collector.details_table(space.spark, space.path("entity_details")),
        request_log=collector.request_log_table(
            space.spark, space.path("lookup_requests")
        ),
        outbox=space.outbox(),
        channel=args.channel,
    )
    snapshot = entity_snapshot.snapshot_table(
        space.spark, space.path("entity_snapshot")
    )
    entity_snapshot.refresh_snapshot(
        snapshot, split_segments(space.table("entity_segments"))
    )
    drain = BacklogProcessor(
        job.details, space.path(f"backlog/{format_run_label(args.run_at)}")
    )
    drain.plan(snapshot.read(), args.page_size)
    drain.collect(job, args.run_at)


def load_sheets(space: Workspace, args: argparse.Namespace) -> None:
    """Append today's reference snapshot from spreadsheets, and report their issues."""
    if args.export:
        files, rows = read_export_folders(space.spark, args.export)
    elif args.csv:
        files, rows = read_csv_folders(space.spark, args.csv, args.sheet, args.encoding)
    else:
        files = space.table("sheet_files")
        rows = space.table("sheet_rows")
    if args.table:
        target = CatalogTable(space.spark, args.table)
    else:
        target = reference_load.snapshot_table(
            space.spark, space.path("reference_snapshot")
        )
    worksheet = args.sheet if args.sheet_index is None else args.sheet_index
    load = reference_load.run_reference_load(
        files,
        rows,
        target,
        space.path("sheet_issues"),
        args.run_at,
        folders=args.folder,
        worksheet=worksheet,
    )
    switches = {
        f"report_{section}": section in args.report_on for section in REPORT_SECTIONS
    }
    reports = space.path("quality_reports")
    publish_quality_report(
        load.issues, reports, space.outbox(), args.channel, args.run_at, **switches
    )
    if n_bad := load.bad_cells.count():
        log.warning(
            "%d cells could not be read as their type; see %s",
            n_bad,
            space.path("sheet_issues"),
        )
    if n_failed := load.failed_folders.count():
        raise JobFailed(
            f"{n_failed} folders have no valid spreadsheet; see {space.path('sheet_issues')}"
        )


def track_items(space: Workspace, args: argparse.Namespace) -> None:
    """Announce status changes in new tracker polls, load the polls, and print the next poll's cursor."""
    polls = ensure_min_partitions(
        space.table("item_payloads").filter(
            col("captured_at") >= at(args.captured_since)
        )
    )
    history = StatusHistory(space.spark, space.path("status_history"))
    cursor = run_status_alerts(
        polls, history, space.outbox(), args.channel, args.run_at
    )
    print(f"{cursor.isoformat()}Z")


def import_tables(space: Workspace, args: argparse.Namespace) -> None:
    """Take over existing details and status history before the first run. Doing so again changes nothing."""
    targets = {
        "entity_details": collector.details_table(
            space.spark, space.path("entity_details")
        ),
        "item_history": StatusHistory(
            space.spark, space.path("status_history")
        ).versions,
    }
    for name in args.tables:
        targets[name].append(space.table(name), "imported")


def _get_env_secret(variable: str) -> str:
    if not os.environ.get(variable):
        raise JobFailed(f"Set the environment variable {variable}")
    return os.environ[variable]


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def build_parser() -> argparse.ArgumentParser:
    """The parser with one sub-command per job."""
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(
        job: Callable[[Workspace, argparse.Namespace], None],
        has_inputs: bool = True,
        has_target: bool = True,
    ) -> Callable[..., argparse.Action]:
        sub = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job, data=None, database=None, target=None)
        if has_inputs:
            inputs = sub.add_mutually_exclusive_group()
            inputs.add_argument("--data", help="the folder of input tables")
            inputs.add_argument(
                "--database", help="the catalog database of input tables"
            )
        if has_target:
            sub.add_argument(
                "--target", required=True, help="the folder for the jobs' own tables"
            )
        sub.add_argument(
            "--run-at",
            type=_time,
            default=utc_now(),
            help="ISO time; keep it for a retry",
        )
        return sub.add_argument

    function = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    lookback = {"type": _hours, "default": LOOKBACK, "metavar": "HOURS"}
    channel = {"default": "", "help": "the chat channel to notify; none by default"}

    option = command(load_events)
    option("--lookback", **lookback)
    option(
        "--stage",
        nargs=2,
        action="append",
        metavar=("TABLE", "SQL_FILE"),
        help="own stages, in order",
    )

    option = command(backfill_events)
    option("--first-run", type=_time, required=True)
    option("--lookback", **lookback)

    option = command(catch_up_events)
    option(
        "--landed-since",
        type=_time,
        default=datetime.min,
        help="look only at rows landed since then",
    )
    option("--lookback", **lookback)

    command(compact_events, has_inputs=False)

    option = command(monitor)
    option("--channel", nargs="+", required=True)
    option(
        "--source", nargs="+", type=int, help="the source ids to check; all by default"
    )
    option(
        "--first-hour",
        type=_time,
        help="check from this hour on; only the last closed one by default",
    )

    option = command(digest)
    option("--to", nargs="+", required=True)
    option("--cc", nargs="+", default=[])

    option = command(deliver, has_inputs=False)
    option(
        "--sender",
        required=True,
        help="takes a message and returns an HTTP status",
        **function,
    )
    option(
        "--connections",
        type=int,
        default=1,
        help="how many messages may be sent at once",
    )
    option(
        "--queued-since",
        type=_time,
        default=datetime.min,
        help="look only at messages queued since then",
    )

    command(refresh_entities)

    option = command(refresh_tables, has_inputs=False, has_target=False)
    option(
        "--database",
        help="the database of the names that give none; the current one by default",
    )
    option(
        "--refresh",
        nargs="+",
        action="append",
        required=True,
        metavar=("TABLE", "VIEW"),
    )

    option = command(collect_details)
    option("--base-url", required=True)
    option(
        "--connections",
        type=int,
        required=True,
        help="how many requests the service can take at once",
    )
    option(
        "--pause",
        type=float,
        default=LookupService.pause_seconds,
        help="seconds before each attempt",
    )
    option(
        "--page-size",
        type=int,
        default=PAGE_SIZE,
        help="how many entities to ask about before storing",
    )
    option(
        "--transport",
        default=http_transport,
        help="sends one request; plain HTTP by default",
        **function,
    )
    option("--channel", **channel)

    option = command(load_sheets)
    option(
        "--export",
        nargs="+",
        help="folders of exported workbooks to read instead of the sheet tables",
    )
    option(
        "--csv",
        nargs="+",
        help="folders of CSV files to read instead of the sheet tables",
    )
    option("--folder", nargs="+", help="the folder ids to load; all by default")
    option("--sheet", default=DEFAULT_WORKSHEET, help="the worksheet's title")
    option(
        "--sheet-index",
        type=int,
        help="the worksheet's position from 0, instead of its title",
    )
    option("--encoding", default="utf-8-sig", help="the encoding of CSV files")
    option(
        "--table",
        help="a catalog table to append to, whose columns and types then apply",
    )
    option("--report-on", nargs="*", choices=REPORT_SECTIONS, default=["bad_files"])
    option("--channel", **channel)

    option = command(track_items)
    option(
        "--captured-since",
        type=_time,
        default=datetime.min,
        help="look only at polls captured since then",
    )
    option("--channel", **channel)

    option = command(import_tables)
    option("tables", nargs="+", choices=["entity_details", "item_history"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job that ``argv`` names, and return the process's exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    spark = build_session(f"tidemark {args.job.__name__}")
    try:
        args.job(Workspace(spark, args.data, args.database, args.target), args)
    except JobFailed as failure:
        log.error("%s", failure)
        return 1
    return 0
