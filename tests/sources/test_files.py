"""Test exports and workbook folder ingestion against non-Spark readers and writers."""

import csv
import json
from itertools import product

import pytest

from tests.odd_rows import TEXTS
from tests.support import assert_rows_equal, collect_sorted_column, make_df, ts
from tidemark.operators.sheets import Worksheets
from tidemark.sources import exports
from tidemark.sources.datasets import ensure_min_partitions
from tidemark.sources.workbooks import read_csv_folders, read_export_folders


def test_csv_export_is_readable_by_stdlib_and_overwrites_previous_export(tmp_path):
    schema = "text string, time timestamp_ntz"
    timestamp = ts("2024-03-10 02:30:00.000001")
    exports.export_csv(make_df(schema, [("earlier", None)]), str(tmp_path))
    exports.export_csv(
        make_df(schema, [*((text, timestamp) for text in TEXTS), (None, None)]),
        str(tmp_path),
    )
    actual = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file, strict=True)
        assert header == ["text", "time"]
        actual += rows
    assert_rows_equal(
        actual, [*((text or "", str(timestamp)) for text in TEXTS), ("", "")]
    )


@pytest.mark.parametrize("schema", ["a string", "a string, b string"])
def test_csv_round_trips_special_characters(spark, folder, schema):
    texts = [
        "".join(parts)
        for parts in product(["", '"', ",", "\n", "\r", "\\", " ", "\0", "#"], repeat=3)
    ]
    n_columns = schema.count("string")
    exports.export_csv(make_df(schema, [[text] * n_columns for text in texts]), folder)
    assert_rows_equal(
        exports.read_csv(spark, folder, schema),
        [[text or None] * n_columns for text in texts],
    )


@pytest.mark.parametrize("export", [exports.export_csv, exports.export_json_lines])
def test_export_does_not_overwrite_unrelated_files(tmp_path, export):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for target in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            export(make_df("a int", [(1,)]), str(target))
    assert notes_path.read_text() == "keep"


def write_workbook(path, **metadata):
    metadata = {
        "file_id": path.stem,
        "file_kind": "spreadsheet",
        "trashed": False,
        **metadata,
    }
    rows = [
        {"sheet_name": "Data", "row_idx": 0, "cells": ["Name"]},
        {"sheet_name": "Data", "row_idx": 1, "cells": []},
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(map(json.dumps, [metadata, *rows])))


def test_reads_only_top_level_untrashed_spreadsheets(spark, tmp_path):
    write_workbook(tmp_path / "wanted.jsonl")
    write_workbook(tmp_path / "trashed.jsonl", trashed=True)
    write_workbook(tmp_path / "picture.jsonl", file_kind="image")
    write_workbook(tmp_path / "backup.bak")
    write_workbook(tmp_path / "archive" / "nested.jsonl")
    files_df, rows_df = read_export_folders(spark, [str(tmp_path)])
    assert collect_sorted_column(files_df, "file_id") == ["wanted"]
    assert_rows_equal(
        rows_df, [("wanted", "Data", 0, ["Name"]), ("wanted", "Data", 1, [])]
    )


def test_csv_sheets_preserve_per_file_headers_row_order_and_line_breaks(
    spark, tmp_path
):
    (tmp_path / "first.csv").write_text(
        'ID,Name\r\na_1," two\nlines"\r\n\r\na_2,é\r\n', "utf-8-sig", newline=""
    )
    (tmp_path / "second list.csv").write_text("Name,ID\nshort\n")
    records_df = Worksheets(*read_csv_folders(spark, [str(tmp_path)])).records(
        ts("2024-02-05")
    )
    assert set(collect_sorted_column(records_df, "folder_id")) == {f"file:{tmp_path}"}
    assert_rows_equal(
        records_df.select("source_file", "row_idx", "record_id", "record_name"),
        [
            ("first.csv", 1, "a_1", " two\nlines"),
            ("first.csv", 3, "a_2", "é"),
            ("second list.csv", 1, None, "short"),
        ],
    )


def test_every_csv_file_is_fully_loaded_or_reported_as_rejected(spark, tmp_path):
    # The invalid files are synthetic test data.
    contents = {
        "east 100%/2024/list.csv": b"Name\neast\n",
        "west/2024/list.csv": b"Name\n" + b"west\n" * 5_000,
        "west/2024/_draft.csv": b"Name\ndraft\n",
        "west/2024/UP.CSV": b"Name\nup\n",
        "west/2024/empty.csv": b"",
        "west/2024/legacy.csv": "Name\nCafé\n".encode("cp1252"),
        "west/2024/cut.csv": b'Name\nfine\n"never closed\n',
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    sheets = Worksheets(*read_csv_folders(spark, [f"{tmp_path}/*/2024"]))
    assert_rows_equal(
        sheets.verdicts().filter("verdict = 'reject'").select("file_name", "reason"),
        [
            ("empty.csv", "empty"),
            ("legacy.csv", "undecodable"),
            ("cut.csv", "malformed"),
        ],
    )
    name_counts_df = sheets.records(ts("2024-02-05")).groupBy("record_name").count()
    assert_rows_equal(
        name_counts_df, [("east", 1), ("west", 5_000), ("draft", 1), ("up", 1)]
    )
    assert ["Café"] in collect_sorted_column(
        read_csv_folders(spark, [f"{tmp_path}/west/2024"], encoding="cp1252").rows,
        "cells",
    )


def test_single_large_file_is_not_repartitioned(spark, folder, set_conf):
    spark.range(0, 100_000, numPartitions=1).write.parquet(folder)
    set_conf({"spark.sql.files.maxPartitionBytes": "1k"})
    df = spark.read.parquet(folder)
    assert ensure_min_partitions(df) is df
