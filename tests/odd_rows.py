"""Edge-case rows for every input table, sampled from small value pools so that keys and timestamps often collide.

All data is synthetic, including the deliberately malformed JSON and ciphertext.
"""

import json
import random
from datetime import datetime, timedelta

from tests.brute_force import encrypt
from tidemark.operators.sheets import STANDARD_HEADERS

NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
ZERO_WIDTH_SPACE = chr(0x200B)
TEXTS = [
    *(
        None,
        "",
        " ",
        "a",
        "A",
        " a ",
        "b",
        "NULL",
        "None",
        "#1",
        "100%s",
        "$1",
        "a,b",
        "a/b",
        "<b>&",
    ),
    *(
        'say "hi"',
        '"',
        "back\\slash",
        "ends\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rreturn",
        "tab\t",
    ),
    *(
        "é",
        "ΟΔΟΣ",
        "ｚ",
        "😀",
        "\x1f\x7f",
        f"{NO_BREAK_SPACE}x{WIDE_SPACE}",
        ZERO_WIDTH_SPACE,
    ),
]
KEYS = [
    None,
    "",
    "unknown",
    "k1",
    "k2",
    "K1",
    " k1",
    'k"3',
    "k/4",
    "ké",
    "😀",
    "\\uABCD",
    "\x1f",
    "7",
]
TENANTS = [None, "", "t1", "t2"]
LOOKUP_TYPES = [None, "code", "email", "device"]
STATUSES = [
    None,
    "",
    "Ready",
    "ready",
    "Blocked",
    "In Progress",
    "Completed",
    "Rejected",
    "Draft",
]
TIMESTAMP_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
]

EDGE_CASE_JSON = [
    "null",
    "false",
    "true",
    "0",
    "-0",
    "0.0",
    "0e3",
    "7",
    "1.50",
    "1E+2",
    '""',
    '"0"',
    '"[]"',
    "[]",
]
EDGE_CASE_JSON += [
    "{}",
    "[ ]",
    '"false"',
    '[1, "x"]',
    '{"b": 1, "a": [null]}',
    '"{\\"id\\": 1}"',
    "1" + "0" * 30,
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "[1,]",
    "[1] x",
    "[1]]",
    "[1],[2]",
    "[NaN]",
    "[01]",
    "{'a': 1}",
]
MALFORMED_BODIES += [
    '["a\nb"]',
    '[{"requested_id": "k1"',
    '{"items": [{"id": 1}]}}',
    "{1: 2}",
    '"open',
]
ITEM_IDS = [
    "1",
    "2",
    "3",
    '"3"',
    '"+04"',
    "2.9",
    '"0.5"',
    '"-1.999999999999999999999"',
    '"4e0"',
    "30e-1",
]
ITEM_IDS += [
    "9007199254740993",
    '"9223372036854775807.5"',
    '"9223372036854775808"',
    '" 1"',
    '"x"',
    '"1e99"',
]
ITEM_TIMES = [
    "2024-01-05",
    "2024-01-05T00:00:00Z",
    "2024-01-05 05:30:00+05:30",
    "2023-11-01T10:00:00",
]
ITEM_TIMES += [
    "2024-03-10T02:30:00.1234567-00:30",
    "2024-01-06T23:59:59.5Z",
    "1969-12-31T23:59:59.999999",
]
INVALID_TIMESTAMPS = [
    "2024-02-30",
    "2024-01-05Z",
    "2024-01-05T24:00:00",
    "2024-01-05T10:00",
    "2024-1-5",
    "2024-01-05\n",
]


class _RandomDataGenerator(random.Random):
    def one(self, *values: object) -> object:
        return self.choice(values)

    def near(self, *timestamps: str, or_null: bool = True) -> datetime | None:
        """Return one of ``timestamps`` with up to 1 microsecond of jitter, or occasionally None if ``or_null``."""
        if or_null and self.random() < 0.1:
            return None
        return datetime.fromisoformat(self.choice(timestamps)) + self.choice(
            TIMESTAMP_OFFSETS
        )

    def some(self, values: list, max_count: int) -> list:
        return self.choices(values, k=self.randint(0, max_count))

    def with_repeats(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 5)

    def quoted(self, text: str | None) -> str:
        json_text = json.dumps(text, ensure_ascii=self.random() < 0.5)
        return self.one(json_text, json_text.replace("/", "\\/"))

    def or_odd(self, json_text: str) -> str:
        return json_text if self.random() < 0.75 else self.choice(EDGE_CASE_JSON)

    def json_array(self, elements: list[str]) -> str:
        return "[" + self.one(",", ",\n  ").join(elements) + "]"

    def json_object(self, members: dict[str, str], keep: float = 0.8) -> str:
        sampled_members = [
            f"{json.dumps(name)} : {value}"
            for name, value in members.items()
            if self.random() < keep
        ]
        return "{" + ",".join(self.sample(sampled_members, len(sampled_members))) + "}"


def _generate_event_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    boundaries = (
        "2024-02-01 12:25",
        "2024-02-01 13:25",
        "2024-02-01 14:00",
        "2024-02-01 14:25",
        "2024-02-01 15:04",
    )
    boundaries += (
        "2024-02-01 15:25",
        "2024-01-29",
        "2024-01-22",
        "2024-01-30 12:04",
        "2024-02-04 23:25",
    )

    def make_event() -> tuple:
        landed_at = rng.near(
            *boundaries,
            "2024-01-21",
            "2024-02-05 00:25",
            "2024-03-10 02:30",
            or_null=False,
        )
        lags = [timedelta(minutes=minutes) for minutes in (-10, 0, 4, 64, 120, 180)]
        created_at = rng.one(
            landed_at - rng.choice(lags),
            rng.near(*boundaries, "1969-12-31 23:30", "2031-01-01"),
        )
        return (
            rng.one(
                None,
                rng.randrange(-3, 60),
                rng.randrange(60),
                rng.randrange(60),
                2**63 - 1,
            ),
            rng.one(None, -7, 1, 1, 2, 1001),
            rng.one(None, -1, -2, -3, -4),
            rng.one(None, 1, 2, rng.randrange(500)),
            rng.one(
                None,
                0.0,
                1.25,
                -3.5,
                0.1,
                1e15,
                float("nan"),
                float("inf"),
                float("-inf"),
            ),
            rng.one(None, "", "ms", "MS"),
            rng.one(None, 0, 1, 2, 2, 2, 2, 2, 2),
            created_at,
            rng.one(
                None, *(landed_at - lag + rng.choice(TIMESTAMP_OFFSETS) for lag in lags)
            ),
            landed_at,
        )

    dictionary_ids = [
        None,
        "1",
        "+001",
        " -7\t",
        f"{WIDE_SPACE}2",
        "2.0",
        "1e0",
        "١",
        "0" * 30 + "2",
        "9" * 20,
    ]
    return {
        "source_events": rng.with_repeats([make_event() for _ in range(600)]),
        "dim_source": [
            (rng.one(None, -7, 1, 1), rng.choice(TEXTS[:5])) for _ in range(4)
        ],
        "dim_category": [
            (None, "x"),
            (-1, None),
            (-2, ""),
            (-3, "😀"),
            (-3, "ｚ"),
            (-3, None),
        ],
        "source_dictionary": [
            (source_id, rng.choice(TEXTS)) for source_id in dictionary_ids * 2
        ],
    }


def _generate_entity_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    uuids = [None, "", "U1", " u1", "😀", "ｚ", *(f"u{i}" for i in range(60))]
    timestamps = ("2024-01-01", "2024-02-04 01:00")

    def make_entity() -> tuple:
        ids = (rng.one(None, 1), rng.one(None, 1, 2), rng.choice(uuids))
        lookup_fields = (
            rng.choice(TENANTS),
            rng.choice(LOOKUP_TYPES),
            rng.choice(KEYS),
        )
        return (
            *ids,
            rng.near(*timestamps),
            rng.near(*timestamps),
            *lookup_fields,
            rng.choice("aabbccAd"),
        )

    def make_encrypted_payload() -> str:
        plaintext = rng.one(
            make_lookup_result(),
            make_lookup_result(),
            "",
            "not JSON",
            make_lookup_result() + "x",
        )
        ciphertext = encrypt(plaintext.encode())
        non_utf8_payload = encrypt(b"\xed\xa0\x80")
        return rng.one(
            ciphertext,
            ciphertext,
            ciphertext.upper(),
            ciphertext[:-1],
            ciphertext[:-2],
            ciphertext[:32],
            "",
            "zz" * 16,
            non_utf8_payload,
        )

    def make_lookup_result() -> str:
        members = {
            "requested_id": rng.quoted(rng.choice(KEYS)),
            "nøte": rng.quoted(rng.choice(TEXTS)),
        }
        members |= {
            "score": rng.choice(EDGE_CASE_JSON),
            "query": '{"requested_id": "k1"}',
        }
        return rng.or_odd(
            rng.json_object(
                {name: rng.or_odd(value) for name, value in members.items()}
            )
        )

    def make_request(request_id: int) -> tuple:
        results_json = rng.json_array(
            [make_lookup_result() for _ in range(rng.randint(0, 5))]
        )
        body = rng.one(
            results_json,
            results_json,
            f" {results_json}\n",
            make_lookup_result(),
            rng.choice(MALFORMED_BODIES),
        )
        scope = (rng.choice(TENANTS), rng.choice(LOOKUP_TYPES))
        statuses = rng.some([None, 0, 200, 200, 200, 201, 500], 4)
        run_at = datetime(2024, 2, 4, rng.randrange(3))
        finished_at = rng.near(*timestamps, or_null=False)
        return (
            request_id,
            run_at,
            *scope,
            rng.some(KEYS, 6),
            statuses,
            finished_at,
            body,
        )

    large_tenant_rows = [
        (1, 1, f"b{i}", None, None, "t1", "code", f"b{i % 70}", "a") for i in range(230)
    ]
    details = [
        (None, 1, rng.choice(uuids[::3]), make_encrypted_payload()) for _ in range(40)
    ]
    return {
        "entity_segments": rng.with_repeats([make_entity() for _ in range(110)])
        + large_tenant_rows,
        "entity_details": rng.with_repeats(
            [(*row, rng.near(*timestamps, or_null=False)) for row in details]
        ),
        "lookup_requests": [make_request(i) for i in range(150)],
    }


def _generate_sheet_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    values_by_column = {
        "ID": [None, "", "1", "2", "a_1", " a_1 ", "A_1", "_", "a_b"],
        "Name": [None, " ", "a", "_a__b", " a ", "__", f"b{WIDE_SPACE}"],
        "Value": [
            "1",
            " -2.5 ",
            "3.456",
            "+1",
            "1e3",
            "9" * 18 + ".99",
            "9" * 19,
            "1.",
            "١",
            "7\n",
        ],
        "Date": [
            "2024-03-31",
            " 2024-04-01\t",
            "2023-02-29",
            "0000-01-01",
            "0001-01-01",
            "9999-12-31",
            "2024-1-1",
        ],
    }
    extra_columns = [
        ["", None],
        ["", " ", WIDE_SPACE, "note"],
        ["id"],
        ["record_id"],
        ["source_file"],
        ["é", "z", "é"],
    ]
    files, rows = [], []
    for i in range(70):
        file_id, added_at = f"odd-{i}", rng.near("2024-02-04 08:30", or_null=False)
        sheet_names = rng.one(
            *[["Data"]] * 8, ["Cover", "Data"], [None, "Data"], ["data"], [], None
        )
        folder_and_type = (
            rng.one("f1", "f1", "f2", "", f"alone-{i}"),
            rng.one(*["spreadsheet"] * 9, "image"),
        )
        file_name = f"list {rng.randrange(12)}"
        is_trashed = rng.random() < 0.1
        files.append(
            (
                file_id,
                file_name,
                rng.randrange(8),
                sheet_names,
                *folder_and_type,
                is_trashed,
                added_at,
            )
        )

        columns = rng.sample(list(STANDARD_HEADERS), rng.one(17, 17, 16, 12))
        insert_idx = rng.randint(0, len(columns))
        columns[insert_idx:insert_idx] = (
            rng.choice(extra_columns) if rng.random() < 0.4 else []
        )
        header = [
            rng.one(column, f" {column or ''}\n", STANDARD_HEADERS.get(column, column))
            for column in columns
        ]
        grid = [
            [
                rng.choice(values_by_column.get(column, TEXTS))
                for column in [*columns, "surplus"]
            ]
            for _ in range(8)
        ]
        ragged_rows = [
            cells[: rng.one(0, 9, 99, 99, 99)] for cells in rng.some(grid, 10)
        ]
        for sheet_name in ("Data", "Cover"):
            indexed_rows = enumerate(
                [header, *ragged_rows], start=rng.one(*[0] * 12, 1)
            )
            rows += [
                (file_id, sheet_name, row_idx, cells) for row_idx, cells in indexed_rows
            ]
    return {"sheet_files": files, "sheet_rows": rows}


def _generate_work_item_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    field_names = [
        "status",
        "Status",
        "STATUS",
        " status",
        "state",
        "workflow_status",
        "topic",
        "METHOD",
        "points",
    ]
    field_names += ["rollout_enabled", "Feature_Flag"]
    field_values = [
        *STATUSES,
        *STATUSES,
        " Ready\n",
        "REJECTED by QA",
        "not rejected",
        " YES ",
        "yes",
        "ΟΔΟΣ",
        " ",
    ]

    def make_value() -> str:
        return rng.or_odd(rng.quoted(rng.choice(field_values)))

    def make_custom_field() -> str:
        members = {
            "name": rng.or_odd(json.dumps(rng.choice(field_names))),
            "display_value": rng.one("null", make_value()),
        }
        members |= {
            "text_value": make_value(),
            "enum_value": rng.or_odd(rng.json_object({"name": make_value()})),
        }
        return rng.or_odd(rng.json_object(members))

    def make_attributes() -> str:
        map_json = rng.json_object(
            {name: make_value() for name in field_names}, keep=0.4
        )
        return rng.or_odd(
            rng.one(map_json, rng.json_array([make_custom_field() for _ in range(5)]))
        )

    def make_item() -> str:
        members = {name: make_attributes() for name in ("attributes", "custom_fields")}
        members |= {name: rng.or_odd(rng.choice(ITEM_IDS)) for name in ("id", "gid")}
        for name in ("title", "name", "url", "permalink_url"):
            members[name] = rng.or_odd(rng.quoted(rng.choice(TEXTS)))
        for name in ("updated_at", "modified_at"):
            members[name] = rng.or_odd(
                json.dumps(rng.choice(ITEM_TIMES * 5 + INVALID_TIMESTAMPS))
            )
        return rng.or_odd(rng.json_object(members))

    def make_response_body() -> str | None:
        item_arrays = [
            rng.json_array([make_item() for _ in range(rng.randint(0, 12))])
            for _ in range(4)
        ]
        envelope = dict(
            zip(
                ("items", "data", "results", "Items"),
                map(rng.or_odd, item_arrays),
                strict=True,
            )
        )
        valid_json = rng.or_odd(
            rng.one(item_arrays[0], rng.json_object(envelope, keep=0.6))
        )
        return rng.one(valid_json, valid_json, valid_json, rng.choice(MALFORMED_BODIES))

    def make_item_version() -> tuple:
        updated_at = rng.near(
            "2023-09-01", "2023-10-03", "2023-11-01 10:00", "2024-01-01", "2024-01-05"
        )
        text_fields = (
            rng.one("", "n"),
            rng.one(None, "t", "T"),
            rng.choice(STATUSES),
            rng.one(None, "yes"),
            "u",
        )
        return (
            rng.randrange(-2, 4),
            *text_fields,
            updated_at,
            rng.near("2023-12-01", "2024-01-22", or_null=False),
        )

    def make_digest_item() -> tuple:
        timestamps = (
            "2024-01-29",
            "2024-02-05",
            "2024-01-01",
            "2023-12-01",
            "2024-03-10 02:30",
            "1969-12-31",
        )
        completed_at = rng.one(
            None,
            rng.near(*timestamps),
            datetime(2023, 1, 1) + timedelta(rng.randrange(800)),
        )
        status = rng.one(None, "completed", "in_progress", "backlog", "Completed", "")
        return (
            rng.choice(TEXTS),
            rng.choice(TEXTS),
            rng.near(*timestamps),
            completed_at,
            status,
        )

    poll_times = (
        "2024-01-08 09:00",
        "2024-01-08 09:20",
        "2024-01-22",
        "2024-03-10 02:30",
    )
    return {
        "item_payloads": [
            (i, "ws", rng.near(*poll_times, or_null=False), make_response_body())
            for i in range(160)
        ],
        "item_history": rng.with_repeats([make_item_version() for _ in range(80)]),
        "digest_items": rng.with_repeats([make_digest_item() for _ in range(300)])
        + [(None,) * 5],
    }


def _generate_snapshot_and_outbox_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    snapshots = [
        {
            "folder_id": rng.choice(["odd-1", "odd-2"]),
            "record_id": rng.choice(["a_1", "A_1", "a_1 ", ""]),
            "record_name": rng.choice([None, None, "NULL", "é"]),
            "source_file": rng.choice(TEXTS),
            "snapshot_dt": datetime(
                2024, 1, rng.choice([1, 2, 3, 7, 8]), rng.choice([8, 8, 20])
            ),
        }
        for _ in range(120)
    ]
    messages = [
        {
            "message_id": -i,
            "channel_id": rng.choice([None, "", " ", "ops"]),
            "to_recipients": rng.choice(
                [None, [], [None, ""], ["", "team@example.invalid"]]
            ),
            "body": rng.choice([None, *TEXTS]),
            "created_at": datetime(2024, 2, rng.choice([1, 5]))
            + rng.choice(TIMESTAMP_OFFSETS),
            "statuses": rng.choices(
                [None, 0, 199, 200, 299, 300, 503], k=rng.randrange(4)
            ),
        }
        for i in range(1, 80)
    ]
    return {
        "reference_snapshots": snapshots,
        "outbox_messages": messages + messages[:9],
    }


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    """Generate edge-case rows for each table, satisfying only the few constraints the real tables guarantee."""
    rng = _RandomDataGenerator(seed)
    return (
        _generate_event_tables(rng)
        | _generate_entity_tables(rng)
        | _generate_sheet_tables(rng)
        | _generate_work_item_tables(rng)
        | _generate_snapshot_and_outbox_tables(rng)
    )
