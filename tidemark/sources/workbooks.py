"""Readers that load exported spreadsheets in the format of the ``sheet_files`` and ``sheet_rows`` tables.

Each workbook is exported as one JSON Lines file. The first line holds the file metadata, using the
``sheet_files`` columns, and each subsequent line is a worksheet row:

    {"file_id": "f1", "file_name": "Prices", "file_kind": "spreadsheet", "sheet_names": ["Data"], ...}
    {"sheet_name": "Data", "row_idx": 0, "cells": ["ID", "Name"]}

Each row includes its index, so large workbooks can be read in parallel without losing row order. A single
worksheet can also be supplied as a CSV file.
"""

import codecs
import csv
import io
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tidemark.operators.sheets import DEFAULT_WORKSHEET, filter_spreadsheets
from tidemark.scratch import materialize_to_parquet
from tidemark.sources.datasets import SCHEMAS
from tidemark.sources.files import expand_glob
from tidemark.tasks import (
    Batches,
    resolve_arrow_filesystem,
    map_batches,
    get_shuffle_partitions,
)

EXTENSION = ".jsonl"
_ROW_SCHEMA = "sheet_name string, row_idx bigint, cells array<string>"
_ROW_COLUMNS = ("sheet_name", "row_idx", "cells")
_CSV_ROW_TYPE = pa.struct(
    {
        "file_id": pa.string(),
        "row_idx": pa.int64(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)
_ROWS_PER_BATCH = 2_000


class Workbooks(NamedTuple):
    """A manifest of spreadsheet files and the rows of all their worksheets."""

    files: DataFrame
    rows: DataFrame


def read_export_folders(spark: SparkSession, folders: Sequence[str]) -> Workbooks:
    """Read non-trashed spreadsheets from ``folders`` (paths or glob patterns), non-recursively.

    Exports contain many small files, so each is read once and materialized to Parquet. A malformed JSON line
    indicates a corrupt export and fails the read.
    """
    reader = spark.read.schema(f"{SCHEMAS['sheet_files']}, {_ROW_SCHEMA}")
    raw_df = reader.json(list(folders), pathGlobFilter=f"*{EXTENSION}", mode="FAILFAST")
    lines_df = materialize_to_parquet(
        raw_df.withColumn("path", col("_metadata.file_path"))
    )
    manifest_df = filter_spreadsheets(lines_df.filter(col("file_id").isNotNull())).drop(
        *_ROW_COLUMNS
    )
    rows_df = lines_df.filter(col("row_idx").isNotNull()).select("path", *_ROW_COLUMNS)
    return Workbooks(
        manifest_df,
        manifest_df.select("path", "file_id").join(rows_df, "path").drop("path"),
    )


def read_csv_folders(
    spark: SparkSession,
    folders: Sequence[str],
    sheet_name: str = DEFAULT_WORKSHEET,
    encoding: str = "utf-8-sig",
) -> Workbooks:
    """Read each CSV file directly under ``folders`` (paths or glob patterns) as a single-worksheet spreadsheet.

    File and folder IDs are full paths, and ``file_seq`` is the modification time. The manifest lists every
    ``.csv`` file (case-insensitive). For unreadable files, ``problem`` is ``undecodable`` (invalid for
    ``encoding``) or ``malformed`` (invalid quoting).

    Spark's readers skip empty and ``_``-prefixed files, provide no row numbers and require the same column count
    in every file. Tasks therefore list the folders and stream the files directly, one batch of rows at a time.
    """
    codecs.lookup(encoding)
    uris = set()
    for pattern in folders:
        if not (matches := expand_glob(spark, pattern)):
            raise FileNotFoundError(f"No folder matches {pattern}")
        uris.update(matches)
    num_partitions = get_shuffle_partitions(spark)
    folders_df = spark.createDataFrame(
        pa.table({"folder_id": sorted(uris)})
    ).repartition(num_partitions)
    files_df = materialize_to_parquet(
        map_batches(
            folders_df,
            _list_csv_files,
            "folder_id string, file_name string, file_seq bigint",
        )
    )
    files_df = files_df.withColumn("file_id", concat_ws("/", "folder_id", "file_name"))

    schema = "file_id string, row_idx bigint, cells array<string>, problem string"
    lines_df = materialize_to_parquet(
        map_batches(
            files_df.select("file_id").repartition(num_partitions),
            partial(_read_csv_files, encoding),
            schema,
        )
    )
    has_error = col("problem").isNotNull()
    manifest_df = files_df.join(
        lines_df.filter(has_error).select("file_id", "problem"), "file_id", "left"
    ).withColumns(
        {
            "sheet_names": lit([sheet_name]),
            "file_kind": lit("spreadsheet"),
            "trashed": lit(False),
        }
    )
    rows_df = (
        lines_df.filter(~has_error)
        .withColumn("sheet_name", lit(sheet_name))
        .select("file_id", *_ROW_COLUMNS)
    )
    return Workbooks(manifest_df, rows_df)


def _resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    return resolve_arrow_filesystem(quote(path, safe="/:@"))


def _list_csv_files(batches: Batches) -> Batches:
    for folder_id in chain.from_iterable(
        batch["folder_id"].to_pylist() for batch in batches
    ):
        filesystem, folder = _resolve_arrow_path(folder_id)
        if filesystem.get_file_info(folder).is_file:
            raise NotADirectoryError(
                f"{folder_id} is a file; name the folder that it lies in"
            )
        csv_files = [
            {
                "folder_id": folder_id,
                "file_name": file.base_name,
                "file_seq": file.mtime_ns // 1_000,
            }
            for file in filesystem.get_file_info(fs.FileSelector(folder))
            if file.is_file and file.base_name.lower().endswith(".csv")
        ]
        if csv_files:
            yield pa.RecordBatch.from_pylist(csv_files)


def _read_csv_files(encoding: str, batches: Batches) -> Batches:
    file_ids = chain.from_iterable(batch["file_id"].to_pylist() for batch in batches)
    rows = chain.from_iterable(
        _iter_csv_rows(file_id, encoding) for file_id in file_ids
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _CSV_ROW_TYPE))


def _iter_csv_rows(file_id: str, encoding: str) -> Iterator[tuple]:
    """Yield a file's indexed rows, followed by an error record if decoding or parsing fails."""
    csv.field_size_limit(2**31 - 1)
    filesystem, path = _resolve_arrow_path(file_id)
    with io.TextIOWrapper(
        filesystem.open_input_stream(path, compression=None), encoding, newline=""
    ) as stream:
        try:
            for row_idx, cells in enumerate(csv.reader(stream, strict=True)):
                yield file_id, row_idx, cells, None
        except UnicodeError:
            yield file_id, None, None, "undecodable"
        except csv.Error:
            yield file_id, None, None, "malformed"
