"""Tests for header parsing, file validation and ID repair on small worksheets."""

from tests.support import assert_rows_equal, collect_sorted_column, make_df, ts
from tidemark.operators import reference_records
from tidemark.operators.sheets import Worksheets, suggest_header_fixes

RUN_AT = ts("2024-02-05 08:30")


def make_worksheets(*grids, worksheet="Data"):
    """Build ``Worksheets`` with one file per grid, all in one folder, each with a cover sheet before the data sheet."""
    files = [
        (str(i), f"list {i}", i, ["Cover", "Data"], "f", "spreadsheet", False, RUN_AT)
        for i in range(len(grids))
    ]
    rows = [
        (str(i), "Data", *row)
        for i, grid in enumerate(grids)
        for row in enumerate(grid)
    ]
    return Worksheets(
        make_df("sheet_files", files), make_df("sheet_rows", rows), worksheet
    )


def test_header_ends_at_three_blank_cells_but_not_two():
    sheets = make_worksheets([["ID", "", " ", "Name"]], [["ID", "", None, " ", "Name"]])
    assert_rows_equal(
        sheets.header_map().select("file_id", "position"),
        [("0", 0), ("0", 3), ("1", 0)],
    )


def test_first_failed_check_determines_validation_result():
    headers = [["ID"], [" Name ", "id"], ["ID", "record_id", "Name"], ["ID", "Name"]]
    sheets = make_worksheets(
        [], [["ID", "Name"]], *([header, ["x"]] for header in headers)
    )
    assert_rows_equal(
        sheets.verdicts().select(
            "file_seq", "verdict", "reason", "duplicates", "unexpected"
        ),
        [
            (0, "reject", "empty", [], []),
            (1, "reject", "empty", [], []),
            (2, "reject", "no_record_name", [], []),
            (3, "reject", "bad_structure", [], ["id"]),
            (4, "reject", "bad_structure", ["record_id"], []),
            (5, "warn", "missing_columns", [], []),
        ],
    )


def test_worksheet_can_be_selected_by_index():
    grid = [["Name"], ["a"]]
    assert collect_sorted_column(
        make_worksheets(grid, worksheet=1).records(RUN_AT), "record_name"
    ) == ["a"]
    reasons = [
        collect_sorted_column(
            make_worksheets(grid, worksheet=index).verdicts(), "reason"
        )
        for index in (0, 2, -1)
    ]
    assert reasons == [["empty"], ["no_worksheet"], ["no_worksheet"]]


def test_cells_are_mapped_by_per_file_header_and_not_trimmed():
    sheets = make_worksheets(
        [["ID", "Name"], ["  ", " a ", "surplus"], ["x"]],
        [["Name", "ID"], ["b", "b_1"], ["c"]],
    )
    assert_rows_equal(
        sheets.records(RUN_AT).select("record_id", "record_name"),
        [(None, " a "), ("b_1", "b"), (None, "c")],
    )


def test_ids_are_repaired_after_or_before_deduplication():
    header = ["ID", "Name", "Category", "Actuality"]
    first_grid = [
        header,
        ["a_1", "old"],
        [" a_1 ", "padded"],
        ["", "lost"],
        ["17", " Bolt ", "", "2024"],
    ]
    records_df = make_worksheets(
        first_grid, [header, ["a_1", "new"], ["", "_a__b", "c"]]
    ).records(RUN_AT)
    common_rows = [
        ("a_1", "new"),
        (" a_1 ", "padded"),
        ("Bolt_2024", " Bolt "),
        ("a_b_c", "_a__b"),
    ]
    for repair_first, expected in (
        (False, common_rows),
        (True, [*common_rows, ("lost", "lost")]),
    ):
        snapshot_df = reference_records.build_snapshot(records_df, repair_first)
        assert_rows_equal(snapshot_df.select("record_id", "record_name"), expected)


def test_header_fixes_are_suggested_only_for_close_matches():
    sheets = make_worksheets(
        *([["Name", header], ["x"]] for header in ("id", "Curency", "No", "Remarks"))
    )
    assert_rows_equal(
        suggest_header_fixes(sheets.verdicts()).select("header", "suggestion"),
        [("id", "ID"), ("Curency", "Currency"), ("No", None), ("Remarks", None)],
    )
