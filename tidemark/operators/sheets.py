"""Normalize ragged spreadsheet grids with varying headers into rows with a standard schema.

Headers are processed as data. Each file is reduced to one row holding its validation result and the cell position
of every standard column, and that row is joined to the grid. This loads any number of layouts in one query plan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    least,
    length,
    levenshtein,
    lit,
    lower,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tidemark.functions.text import is_blank, map_lookup, strip
from tidemark.functions.times import at
from tidemark.operators.columns import with_columns_once
from tidemark.operators.ordering import get_latest_per_key

# Maps each standard header to its target column.
STANDARD_HEADERS = {
    "ID": "record_id",
    "Name": "record_name",
    "Category": "category",
    "Type": "type",
    "Group": "group_name",
    "Segment": "segment",
    "Region": "region",
    "Channel": "channel",
    "Value": "metric_value",
    "Currency": "metric_currency",
    "Status": "status_tag",
    "Priority": "priority",
    "Owner": "owner_name",
    "Comments": "comments",
    "Date": "event_date",
    "Actuality": "actuality",
    "Tags": "tags",
}
RECORD_COLUMNS = tuple(STANDARD_HEADERS.values())
LINEAGE_COLUMNS = ("source_file", "snapshot_dt")
REQUIRED_COLUMN = "record_name"
DEFAULT_WORKSHEET = "Data"
HEADER_END_BLANK_COUNT = 3
MAX_EDIT_DISTANCE = 2
FILE_ORDER = ("file_seq", "file_id")


def filter_spreadsheets(
    files: DataFrame, folders: Sequence[str] | None = None
) -> DataFrame:
    """Filter a file listing to non-trashed spreadsheets, optionally only those directly in ``folders``."""
    spreadsheets = files.filter((col("file_kind") == "spreadsheet") & ~col("trashed"))
    return (
        spreadsheets
        if folders is None
        else spreadsheets.filter(col("folder_id").isin(list(folders)))
    )


def parse_header_fields(cells: Column) -> Column:
    """Parse the non-blank cells of a header row into ``(position, header, column_name)`` structs.

    Anything after three consecutive blank cells is treated as a side note and ignored.
    """
    cell_mask = array_join(
        transform(cells, lambda cell: when(is_blank(cell), " ").otherwise("x")), ""
    )
    width = length(substring_index(cell_mask, " " * HEADER_END_BLANK_COUNT, 1))

    def build_field(cell: Column, position: Column) -> Column:
        name = coalesce(map_lookup(strip(cell), STANDARD_HEADERS), strip(cell))
        return struct(
            position.alias("position"), cell.alias("header"), name.alias("column_name")
        )

    return F.filter(
        transform(F.slice(cells, 1, width), build_field),
        lambda field: field["column_name"] != "",
    )


@dataclass(frozen=True)
class Worksheets:
    """One worksheet from each spreadsheet in ``files``, selected by title or zero-based index.

    ``rows`` holds the grids of all worksheets, and ``columns`` lists the columns a sheet is expected to have.
    """

    files: DataFrame
    rows: DataFrame
    worksheet: str | int = DEFAULT_WORKSHEET
    columns: Sequence[str] = RECORD_COLUMNS

    def chosen(self) -> DataFrame:
        """Return the files with the selected worksheet's title in ``sheet_name``, or null if it is missing."""
        if isinstance(self.worksheet, int):
            return self.files.withColumn(
                "sheet_name", get("sheet_names", self.worksheet)
            )
        title = when(array_contains("sheet_names", self.worksheet), self.worksheet)
        return self.files.withColumn("sheet_name", title)

    def sizes(self) -> DataFrame:
        """Return the row, cell and character counts of each file's worksheet, all 0 if it is missing."""
        metrics = {
            "n_rows": lit(1),
            "n_cells": F.size("cells"),
            "n_chars": length(array_join("cells", "")),
        }
        sheet_keys = ["file_id", "sheet_name"]
        totals = self.rows.groupBy(*sheet_keys).agg(
            *(F.sum(size).alias(name) for name, size in metrics.items())
        )
        sheet_sizes = (
            self.chosen().join(totals, sheet_keys, "left").fillna(0, list(metrics))
        )
        return sheet_sizes.select(
            "folder_id", "file_id", "file_name", "sheet_name", *metrics
        )

    def header_map(self) -> DataFrame:
        """Return one row per non-blank header cell with its position, target column and ``expected`` flag."""
        return (
            self._headers()
            .join(self.files, "file_id", "left_semi")
            .select("file_id", inline(parse_header_fields(col("cells"))))
            .withColumn(
                "expected", col("column_name").isin(*self.columns, *LINEAGE_COLUMNS)
            )
        )

    def verdicts(self) -> DataFrame:
        """Validate each file, returning ``accept``, ``warn`` or ``reject`` with the reason and offending columns.

        ``positions`` holds the cell index for each of ``columns``, or null if the column is missing. A file
        whose reader reported a ``problem`` is rejected with that problem as the reason.
        """
        non_empty_files = (
            self._data_rows()
            .select("file_id")
            .distinct()
            .withColumn("has_rows", lit(True))
        )
        file_headers = with_columns_once(
            self.chosen()
            .join(self._headers(), "file_id", "left")
            .join(non_empty_files, "file_id", "left"),
            header=parse_header_fields(coalesce("cells", array())),
        ).withColumn("names", col("header.column_name"))

        names = col("names")
        expected = lit(list(self.columns))
        problem = (
            col("problem")
            if "problem" in self.files.columns
            else lit(None).cast("string")
        )
        read_error = (
            when(problem.isNotNull(), problem)
            .when(col("sheet_name").isNull(), "no_worksheet")
            .when(col("has_rows").isNull(), "empty")
            .when(~array_contains(names, REQUIRED_COLUMN), "no_record_name")
        )
        schema_issues = {
            "duplicates": F.filter(
                names, lambda name, index: array_position(names, name) <= index
            ),
            "unexpected": array_except(
                names, concat(expected, lit(list(LINEAGE_COLUMNS)))
            ),
            "missing": array_except(expected, names),
        }
        issue_columns = {
            issue: when(
                read_error.isNull(), sort_array(array_distinct(column_names))
            ).otherwise(array())
            for issue, column_names in schema_issues.items()
        }
        is_malformed = F.size("duplicates") + F.size("unexpected") > 0
        rejection = coalesce(read_error, when(is_malformed, "bad_structure"))
        warning = when(F.size("missing") > 0, "missing_columns")
        verdict = when(rejection.isNotNull(), "reject").when(
            warning.isNotNull(), "warn"
        )

        def get_cell_position(name: Column) -> Column:
            return get("header", (array_position(names, name) - 1).cast("int"))[
                "position"
            ]

        return with_columns_once(file_headers, **issue_columns).select(
            *self.files.columns,
            verdict.otherwise("accept").alias("verdict"),
            coalesce(rejection, warning).alias("reason"),
            *issue_columns,
            transform(expected, get_cell_position).alias("positions"),
        )

    def records(
        self, snapshot_dt: datetime, verdicts: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of valid files that have a record name, mapped to ``columns`` with source and lineage.

        Valid files are deduplicated by folder and name, keeping the latest. Blank and missing cells become
        null, and other cells are left untrimmed. Pass ``verdicts`` if they have already been computed.
        """
        valid_files = (self.verdicts() if verdicts is None else verdicts).filter(
            col("verdict") != "reject"
        )
        dedup_keys = ["folder_id", "file_name"]
        layouts = valid_files.select(*dedup_keys, *FILE_ORDER, "positions")
        rows_with_layout = self._data_rows().join(
            get_latest_per_key(layouts, dedup_keys, FILE_ORDER), "file_id"
        )
        # Repeating these two steps per column would generate a method too large for the JIT compiler.
        selected_cells = transform("positions", lambda position: get("cells", position))
        values = transform(selected_cells, lambda cell: when(~is_blank(cell), cell))
        return (
            with_columns_once(rows_with_layout, values=values)
            .select(
                "folder_id",
                *FILE_ORDER,
                "row_idx",
                *(
                    get("values", index).alias(name)
                    for index, name in enumerate(self.columns)
                ),
                col("file_name").alias("source_file"),
                at(snapshot_dt.replace(microsecond=0)).alias("snapshot_dt"),
            )
            .filter(col(REQUIRED_COLUMN).isNotNull())
        )

    def _grid(self) -> DataFrame:
        if isinstance(self.worksheet, int):
            return self.rows.join(self.chosen(), ["file_id", "sheet_name"], "left_semi")
        return self.rows.filter(col("sheet_name") == self.worksheet)

    def _headers(self) -> DataFrame:
        return self._grid().filter(col("row_idx") == 0).select("file_id", "cells")

    def _data_rows(self) -> DataFrame:
        return (
            self._grid()
            .filter(col("row_idx") > 0)
            .select("file_id", "row_idx", "cells")
        )


def suggest_header_fixes(verdicts: DataFrame) -> DataFrame:
    """List the unexpected headers that cause rejections, suggesting a standard header where one is a close match.

    ``n_sole_flaw`` counts the files in which the header is the only structural error.
    """

    def score_candidate(title: Column) -> Column:
        distance = levenshtein(lower(title), lower("header"))
        return struct(distance.alias("distance"), title.alias("title"))

    best_match = array_min(transform(lit(list(STANDARD_HEADERS)), score_candidate))
    is_close = best_match["distance"] <= least(
        lit(MAX_EDIT_DISTANCE), length("header") / 3
    )
    is_only_error = (F.size("unexpected") == 1) & (F.size("duplicates") == 0)
    return (
        verdicts.select(
            "folder_id",
            is_only_error.alias("sole"),
            explode("unexpected").alias("header"),
        )
        .groupBy("header")
        .agg(
            count("*").alias("n_files"),
            count_distinct("folder_id").alias("n_folders"),
            count_if("sole").alias("n_sole_flaw"),
        )
        .withColumn("suggestion", when(is_close, best_match["title"]))
    )
