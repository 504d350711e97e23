"""CLI tests that run against the smallest sample dataset."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, collect_sorted_column, get_dataset_dir
from tidemark.cli import main
from tidemark.jobs.compaction import read_compacted_history
from tidemark.jobs.delivery import DeliveryLog
from tidemark.sources.datasets import read_table
from tidemark.sources.outbox import Outbox
from tidemark.sources.tables import BatchTable, Table


@pytest.fixture
def run(folder, set_conf, spark):
    set_conf(
        {"spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone")}
    )

    def run_job(command, run_at="2024-02-05T00:25:00Z"):
        return main(
            [
                *command.split(),
                "--data",
                get_dataset_dir("sf0.001"),
                "--target",
                folder,
                "--run-at",
                run_at,
            ]
        )

    return run_job


def test_backfill_and_incremental_load_share_watermark(spark, folder, run):
    assert run("backfill-events --first-run 2024-02-01T12:25", "2024-02-01T13:25") == 0
    assert run("load-events --lookback 24") == 0
    assert BatchTable(spark, f"{folder}/unified_records/watermark").read().count() == 3
    assert main(["compact-events", "--target", folder]) == 0
    copy_counts = collect_sorted_column(
        read_compacted_history(spark, f"{folder}/compacted_records"), "n_copies"
    )
    assert (
        sum(copy_counts)
        == BatchTable(spark, f"{folder}/unified_records/stage_3").count()
    )


def test_notification_jobs_share_outbox(spark, folder, run, capsys):
    assert run("monitor --channel ops --source 1") == 0
    assert run("digest --to team@example.invalid") == 0
    assert run("track-items --channel ops") == 0
    kinds = set(collect_sorted_column(Outbox(spark, f"{folder}/outbox").read(), "kind"))
    assert kinds == {"hourly_alert", "weekly_digest", "status_changes"}
    assert capsys.readouterr().out.startswith("2024-02-0")

    # The stub sender returns len(message), which is not an HTTP success status.
    assert main(["deliver", "--target", folder, "--sender", "builtins:len"]) == 0
    states_df = DeliveryLog(spark, f"{folder}/deliveries").states(
        Outbox(spark, f"{folder}/outbox").read()
    )
    assert_rows_equal(
        states_df.select("route", "state", "attempts").distinct(),
        [("chat", "queued", 1), ("mail", "queued", 1)],
    )


def test_import_tables_is_idempotent(spark, folder, run):
    assert [run("import-tables entity_details item_history") for _ in range(2)] == [
        0,
        0,
    ]
    for name, path in (
        ("entity_details", "entity_details"),
        ("item_history", "status_history/versions"),
    ):
        assert_rows_equal(
            BatchTable(spark, f"{folder}/{path}").read(),
            read_table(spark, get_dataset_dir("sf0.001"), name),
        )


def test_folder_without_valid_sheets_fails_job_after_loading_other_folders(
    spark, folder, run
):
    assert run("load-sheets --folder fld-main no-such-folder") == 1
    assert set(
        collect_sorted_column(
            BatchTable(spark, f"{folder}/reference_snapshot").read(), "folder_id"
        )
    ) == {"fld-main"}


def test_collect_details_requires_secrets_and_reports_unreachable_service(
    spark, folder, run, monkeypatch
):
    command = "collect-details --base-url nowhere://lookup --connections 2 --pause 0 --channel ops"
    monkeypatch.delenv("TIDEMARK_CLIENT_ID", raising=False)
    assert run(command) == 1
    # Dummy secrets for this test only.
    for name, value in (
        ("CLIENT_ID", "client"),
        ("CLIENT_SECRET", "secret"),
        ("KEY_HEX", "00" * 32),
    ):
        monkeypatch.setenv(f"TIDEMARK_{name}", value)
    assert run(command) == 0
    assert Table(spark, f"{folder}/entity_snapshot").exists()
    assert collect_sorted_column(Outbox(spark, f"{folder}/outbox").read(), "kind") == [
        "lookup_outage"
    ]


@pytest.mark.usefixtures("run")
def test_refresh_tables_stops_at_failing_view_and_preserves_target_table(
    spark, database, caplog
):
    for table in ("first", "second", "third"):
        spark.sql(
            f"CREATE TABLE {database}.{table} (n bigint, part bigint) USING parquet PARTITIONED BY (part)"
        )
        spark.sql(f"INSERT INTO {database}.{table} VALUES (9, 9)")
    spark.sql(
        f"CREATE VIEW {database}.good AS SELECT n + 1 AS part, 0 AS n FROM {database}.first"
    )
    spark.sql(
        f"CREATE VIEW {database}.bad AS SELECT id, 1 AS part FROM range(3) WHERE assert_true(id < 2) IS NULL"
    )
    refresh_args = (
        "--refresh first good good --refresh second good bad --refresh third good"
    )
    assert main(f"refresh-tables --database {database} {refresh_args}".split()) == 1
    assert "second could not be refreshed" in caplog.text
    for table, expected_rows in (
        ("first", [(10, 0), (10, 0)]),
        ("second", [(9, 9)]),
        ("third", [(9, 9)]),
    ):
        assert_rows_equal(spark.table(f"{database}.{table}"), expected_rows)


def test_csv_load_into_typed_catalog_table_is_idempotent(
    spark, folder, run, database, tmp_path
):
    columns = "record_id string, record_name string, metric_value decimal(20,2), event_date date, size double"
    spark.sql(
        f"CREATE TABLE {database}.prices ({columns}, snapshot_dt timestamp) USING parquet"
    )
    lines = [
        "ID,Name,Value,Date,size",
        "a_1,é, 1.5 ,2024-02-29,2",
        "a_2,b,1.005,2024,n/a",
    ]
    (tmp_path / "list.csv").write_text("\n".join(lines), "cp1252")
    command = f"load-sheets --csv {tmp_path} --encoding cp1252 --sheet-index 0 --table {database}.prices"
    assert [run(command), run(command)] == [0, 0]
    expected_rows = [
        ("a_1", "é", Decimal("1.5"), date(2024, 2, 29), 2.0),
        ("a_2", "b", None, None, None),
    ]
    assert_rows_equal(
        spark.table(f"{database}.prices").drop("snapshot_dt"), expected_rows
    )
    bad_cells_df = Table(
        spark, f"{folder}/sheet_issues/20240205T002500000000/bad_cells"
    ).read()
    expected_bad_cells = [
        ("metric_value", "1.005"),
        ("event_date", "2024"),
        ("size", "n/a"),
    ]
    assert_rows_equal(
        bad_cells_df.drop("folder_id", "file_id"),
        [("list.csv", 2, *cell) for cell in expected_bad_cells],
    )
