"""Tests for parsing response envelopes, IDs and attributes. All responses, including malformed ones, are synthetic."""

import json

from tests.support import assert_rows_equal, collect_sorted_column, make_df, ts
from tidemark.operators import tracker

UPDATED_AT_FIELD = {"updated_at": "2024-01-05T10:00:00Z"}


def make_polls(*responses):
    bodies = [
        response if isinstance(response, str) else json.dumps(response)
        for response in responses
    ]
    return make_df(
        "item_payloads",
        [(i, "ws", ts("2024-01-06"), body) for i, body in enumerate(bodies)],
    )


def test_first_array_envelope_is_used_even_if_empty():
    polls_df = make_polls(
        {"data": [{"id": 1}], "items": []},
        {"items": 5, "data": [{}, 7, "{}"]},
        None,
        "[1] trailing",
    )
    assert_rows_equal(
        tracker.audit_polls(polls_df).drop("workspace_id", "captured_at"),
        [
            (0, "items", 0, 0),
            (1, "data", 3, 1),
            (2, "none", 0, 0),
            (3, "invalid", 0, 0),
        ],
    )


def test_numeric_zero_id_is_missing_but_string_zero_is_valid():
    id_cases = [
        {"id": 0, "gid": "9"},
        {"id": "0", "gid": "9"},
        {"id": "12.7"},
        {"id": "abc", "gid": 1},
        {"id": False},
    ]
    items_df = tracker.read_items(
        make_polls([{**id_fields, **UPDATED_AT_FIELD} for id_fields in id_cases])
    )
    assert_rows_equal(
        items_df.select("item_pos", "item_id", "reason"),
        [
            (0, 9, None),
            (1, 0, None),
            (2, 12, None),
            (3, None, "bad_id"),
            (4, None, "no_id"),
        ],
    )


def test_rejected_records_preserve_json_text():
    rejected_df = tracker.rejected(
        tracker.read_items(make_polls('[{"id": 1.50, "title": "x"}]', '{"items": ['))
    )
    assert_rows_equal(
        rejected_df.select("reason", "json"),
        [("no_time", '{"id":1.50,"title":"x"}'), ("bad_body", '{"items": [')],
    )


def test_attribute_precedence_uses_candidate_order_for_maps_and_element_order_for_lists():
    cases = [
        ({"state": "Blocked", "STATUS": "Ready"}, "Ready"),
        ({"Status": "Draft", "status": "Ready"}, "Ready"),
        ({"status": None, "state": "Ready"}, "Ready"),
        ({"status": " ", "state": "Ready"}, None),
        ({"status": " REJECTED by QA"}, "Rejected"),
        (
            [
                {"name": " State", "display_value": "Blocked"},
                {"name": "status", "display_value": "Ready"},
            ],
            "Blocked",
        ),
        ([{"name": "status", "display_value": "", "text_value": "Ready"}], None),
        (
            [{"name": "status", "text_value": "", "enum_value": {"name": "Ready"}}],
            "Ready",
        ),
    ]
    items = [
        {"id": i, "attributes": attrs, **UPDATED_AT_FIELD}
        for i, (attrs, _) in enumerate(cases, start=1)
    ]
    versions_df = tracker.extract_item_versions(make_polls(items))
    assert_rows_equal(
        versions_df.select("item_pos", "status"),
        enumerate(status for _, status in cases),
    )


def test_flags_are_normalized_to_lowercase_strings():
    items = [
        {"id": 1, "attributes": {"feature_flag": flag}, **UPDATED_AT_FIELD}
        for flag in (" YES ", True, "")
    ]
    assert collect_sorted_column(
        tracker.extract_item_versions(make_polls(items)), "rollout_flag"
    ) == [None, "true", "yes"]
