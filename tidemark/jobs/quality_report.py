"""Report data quality issues in a spreadsheet load: rejected files, missing columns and duplicate rows."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count_if, format_string, lit

from tidemark.functions.times import at, format_run_label
from tidemark.operators.columns import union_by_name
from tidemark.operators.reference_records import find_duplicate_records
from tidemark.scratch import materialize_to_parquet
from tidemark.session import run_concurrently
from tidemark.sources.outbox import Outbox
from tidemark.sources.tables import Table

MESSAGE_KIND = "quality_report"
# Chat notification for a report. The placeholders are the folder, each section's count and the report location.
REPORT_TEMPLATE = (
    "#### Spreadsheets in `%s` need a look\n"
    "Files rejected: *%d*. Files lacking columns: *%d*. Rows sharing an id: *%d*.\n"
    "Details: %s"
)


@dataclass(frozen=True)
class Issues:
    """Data quality issues in a set of spreadsheets. Each row identifies its folder and file and has a ``detail``."""

    bad_files: DataFrame
    warning_files: DataFrame
    duplicates: DataFrame

    def sections(self) -> dict[str, DataFrame]:
        """Return the three DataFrames keyed by section name."""
        return dict(vars(self))

    def saved_to(self, output_dir: str) -> "Issues":
        """Write each section to its own table in ``output_dir`` and return ``Issues`` backed by those tables."""
        spark = self.bad_files.sparkSession

        def save_section(section: str, df: DataFrame) -> DataFrame:
            table = Table(spark, f"{output_dir}/{section}", df.schema.toNullable())
            table.replace(df)
            return table.read()

        return Issues(
            *run_concurrently(
                spark,
                *(partial(save_section, *item) for item in self.sections().items()),
            )
        )

    def overview(self) -> DataFrame:
        """Return the union of all sections. ``row_idx`` is set for duplicates only."""
        labeled_dfs = (
            df.withColumn("section", lit(name)) for name, df in self.sections().items()
        )
        columns = ("folder_id", "section", "file_id", "file_name", "row_idx", "detail")
        return union_by_name(labeled_dfs).select(*columns)


def find_issues(verdicts: DataFrame, records: DataFrame) -> Issues:
    """Find rejected files, files with missing columns, and rows with duplicate IDs within a folder."""
    file_columns = ["folder_id", "file_id", "file_name"]
    verdict = col("verdict")
    return Issues(
        bad_files=verdicts.filter(verdict == "reject").select(
            *file_columns, col("reason").alias("detail"), "duplicates", "unexpected"
        ),
        warning_files=verdicts.filter(verdict == "warn").select(
            *file_columns, array_join("missing", ",").alias("detail")
        ),
        duplicates=find_duplicate_records(records).withColumns(
            {"file_name": col("source_file"), "detail": col("record_id")}
        ),
    )


def publish_quality_report(
    issues: Issues,
    report_dir: str,
    outbox: Outbox,
    channel: str,
    run_at: datetime,
    *,
    report_bad_files: bool = True,
    report_warning_files: bool = False,
    report_duplicates: bool = False,
) -> Issues:
    """Write a report and queue a chat notification for each folder with an issue of an enabled type.

    The ``report_*`` flags only control which folders get a report; every report includes all three sections.
    A run's reports share one table per section, keyed by ``folder_id``. Returns the stored reports.
    """
    flags = {
        "bad_files": report_bad_files,
        "warning_files": report_warning_files,
        "duplicates": report_duplicates,
    }
    labeled_dfs = (
        df.select("folder_id", lit(name).alias("section"))
        for name, df in issues.sections().items()
    )
    folder_counts = materialize_to_parquet(
        union_by_name(labeled_dfs)
        .groupBy("folder_id")
        .agg(*(count_if(col("section") == name).alias(name) for name in flags))
        .filter(
            sum(col(name) * int(is_enabled) for name, is_enabled in flags.items()) > 0
        )
    )
    sections = {
        name: df.join(folder_counts, "folder_id", "left_semi")
        for name, df in issues.sections().items()
    }
    location = f"{report_dir}/{format_run_label(run_at)}"
    report = Issues(**sections).saved_to(location)

    body = format_string(REPORT_TEMPLATE, "folder_id", *flags, lit(location))
    messages = folder_counts.withColumns(
        {"run_at": at(run_at), "body": body, "attachment_uri": lit(location)}
    )
    outbox.post_chat(
        messages,
        kind=MESSAGE_KIND,
        about=["folder_id", "run_at"],
        day="run_at",
        channels=channel,
        created_at=run_at,
    )
    return report
