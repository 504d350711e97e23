"""Row-by-row Python reference implementations of logic that SQL cannot express: JSON handling and cryptography."""

import hmac
import json
import re
from datetime import UTC, datetime
from decimal import Decimal
from functools import cache
from types import SimpleNamespace

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tests.support import records
from tidemark.functions.crypto import Cipher
from tidemark.plans.sample import DETAILS_CIPHER

INVALID = object()


class Number:
    """A JSON number that preserves its original text."""

    def __init__(self, literal: str) -> None:
        self.written = literal

    def __bool__(self) -> bool:
        return bool(Decimal(self.written))


def parse(text: str | None) -> object:
    """Parse ``text`` as strict JSON, returning ``INVALID`` on failure."""
    try:
        return json.loads(
            text, parse_int=Number, parse_float=Number, parse_constant=int
        )
    except (TypeError, ValueError):
        return INVALID


def compact(value: object, ensure_ascii: bool = False) -> str:
    match value:
        case Number():
            return value.written
        case list():
            return (
                "["
                + ",".join(compact(element, ensure_ascii) for element in value)
                + "]"
            )
        case dict():
            pairs = (
                ":".join(compact(part, ensure_ascii) for part in pair)
                for pair in value.items()
            )
            return "{" + ",".join(pairs) + "}"
    return json.dumps(value, ensure_ascii=ensure_ascii)


@cache
def _create_cbc_cipher(is_encrypting: bool, cipher: Cipher) -> object:
    """Create an AES-CBC cipher directly from ``javax.crypto``, bypassing Spark's AES functions."""
    crypto = SparkSession.active()._jvm.javax.crypto
    jvm_cipher = crypto.Cipher.getInstance("AES/CBC/NoPadding")
    key = crypto.spec.SecretKeySpec(cipher.key, "AES")
    iv = crypto.spec.IvParameterSpec(cipher.iv)
    jvm_cipher.init(1 if is_encrypting else 2, key, iv)
    return jvm_cipher


def encrypt(plaintext: bytes, cipher: Cipher = DETAILS_CIPHER) -> str:
    padding = 16 - len(plaintext) % 16
    return bytes(
        _create_cbc_cipher(True, cipher).doFinal(plaintext + bytes([padding]) * padding)
    ).hex()


def decrypt(ciphertext: str) -> str | None:
    if not re.fullmatch("([0-9a-fA-F]{32})+", ciphertext):
        return None
    padded = bytes(
        _create_cbc_cipher(False, DETAILS_CIPHER).doFinal(bytes.fromhex(ciphertext))
    )
    plaintext = padded[: -padded[-1]].decode(errors="ignore")
    return plaintext if encrypt(plaintext.encode()) == ciphertext.lower() else None


def decrypt_gcm(ciphertext: str, key: bytes) -> str | None:
    crypto = SparkSession.active()._jvm.javax.crypto
    data = bytes.fromhex(ciphertext)
    jvm_cipher = crypto.Cipher.getInstance("AES/GCM/NoPadding")
    jvm_cipher.init(
        2,
        crypto.spec.SecretKeySpec(key, "AES"),
        crypto.spec.GCMParameterSpec(128, data[:12]),
    )
    try:
        return bytes(jvm_cipher.doFinal(data[12:])).decode()
    except Py4JJavaError:
        return None


def signature(payload: str) -> str:
    """Compute the HMAC-SHA512 request signature using the sample's dummy credentials."""
    return hmac.digest(
        b"test-secret", f"client-01/v1/entity/details{payload}".encode(), "sha512"
    ).hex()


def read_rows(data_dir: str, table: str) -> list[SimpleNamespace]:
    return [SimpleNamespace(**record) for record in records(data_dir, table)]


def select_fields(rows: list[SimpleNamespace], field_names: list[str]) -> list[tuple]:
    return [tuple(getattr(row, name) for name in field_names) for row in rows]


def pending_rows(data_dir: str) -> list[SimpleNamespace]:
    collected_uuids = {row.entity_uuid for row in read_rows(data_dir, "entity_details")}
    return [
        row
        for row in read_rows(data_dir, "entity_segments")
        if row.entity_uuid not in collected_uuids
    ]


@cache
def answers(data_dir: str) -> list[SimpleNamespace]:
    """Return one row per lookup result in the request log, including the columns of its request."""
    results = []
    for request in records(data_dir, "lookup_requests"):
        response = parse(request["body"]) if 200 in request["statuses"] else None
        for position, element in enumerate(
            response if isinstance(response, list) else []
        ):
            match element:
                case {"requested_id": str(key)}:
                    result = SimpleNamespace(
                        **request, element_pos=position, lookup_key=key
                    )
                    result.raw_payload, result.ingested_at = (
                        compact(element, True),
                        result.finished_at,
                    )
                    result.encrypted = encrypt(result.raw_payload.encode())
                    results.append(result)
    return results


def envelope(body: str | None) -> tuple[str, list]:
    match response := parse(body):
        case list():
            return "array", response
        case {"items": list(items)}:
            return "items", items
        case {"data": list(items)}:
            return "data", items
        case {"results": list(items)}:
            return "results", items
    return "invalid" if response is INVALID else "none", []


def _to_text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else compact(value)


def _first_non_empty(item: dict, *keys: str) -> object:
    return next(filter(None, map(item.get, keys)), None)


def _parse_item_id(value: object) -> int | None:
    if re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", _to_text(value), re.ASCII
    ):
        number = int(Decimal(_to_text(value)))
        return number if -(2**63) <= number < 2**63 else None
    return None


def _parse_iso_timestamp(value: object) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    try:
        return (
            datetime.fromisoformat(value)
            if re.fullmatch(pattern, _to_text(value))
            else None
        )
    except ValueError:
        return None


def _get_field_value(field: dict) -> object:
    match field:
        case {"display_value": value} if value is not None:
            return value
        case {"text_value": value} if value:
            return value
        case {"enum_value": {"name": value}}:
            return value
    return None


def _get_attribute(attributes: object, *aliases: str) -> str | None:
    candidates = []
    if isinstance(attributes, dict):
        alias_matches = [
            [value for key, value in attributes.items() if key.lower() == alias]
            for alias in aliases
        ]
        candidates = [
            values[-1] for values in alias_matches if values and values[-1] is not None
        ]
    elif isinstance(attributes, list):
        fields = [field for field in attributes if isinstance(field, dict)]
        candidates = [
            _get_field_value(field)
            for field in fields
            if _to_text(field.get("name")).strip().lower() in aliases
        ]
    return _to_text(candidates[0] if candidates else None).strip() or None


def _populate_item_fields(item: dict, row: SimpleNamespace) -> None:
    raw_id, row.time_text = _first_non_empty(item, "id", "gid"), _first_non_empty(
        item, "updated_at", "modified_at"
    )
    row.item_id, parsed_ts = _parse_item_id(raw_id), _parse_iso_timestamp(row.time_text)
    checks = {
        "no_id": raw_id,
        "no_time": row.time_text,
        "bad_time": parsed_ts,
        "bad_id": row.item_id,
    }
    row.reason = next(
        (reason for reason, value in checks.items() if value is None), None
    )
    if row.reason:
        return
    row.wall_time = parsed_ts.replace(tzinfo=None)
    row.offset_minutes = parsed_ts.tzinfo and int(
        parsed_ts.utcoffset().total_seconds() / 60
    )
    row.updated_at = row.utc_time = (
        parsed_ts.astimezone(UTC).replace(tzinfo=None)
        if parsed_ts.tzinfo
        else parsed_ts
    )
    row.item_name = _to_text(_first_non_empty(item, "title", "name"))
    row.item_url = _to_text(_first_non_empty(item, "url", "permalink_url"))
    attributes = _first_non_empty(item, "attributes", "custom_fields")
    row.topic = _get_attribute(attributes, "topic", "stream", "category", "method")
    status = _get_attribute(attributes, "status", "workflow_status", "state")
    row.status = "Rejected" if status and status[:6].lower() == "reject" else status
    row.rollout_flag = (
        _get_attribute(attributes, "rollout_enabled", "feature_flag") or ""
    ).lower() or None


@cache
def polled(data_dir: str) -> list[SimpleNamespace]:
    """Return one row per item or unparseable response, with its poll's columns and a ``reason`` if rejected."""
    rows = []
    for poll in records(data_dir, "item_payloads"):
        envelope_type, items = envelope(poll["body"])
        if envelope_type == "invalid":
            rows.append(SimpleNamespace(**poll, item_pos=None, reason="bad_body"))
        for position, item in enumerate(items):
            if isinstance(item, dict):
                rows.append(SimpleNamespace(**poll, item_pos=position))
                _populate_item_fields(item, rows[-1])
    return rows


def get_valid_polled_items(data_dir: str) -> list[SimpleNamespace]:
    return [item for item in polled(data_dir) if item.reason is None]


def get_latest_row(
    rows: list[SimpleNamespace], *order_by: str
) -> SimpleNamespace | None:
    """Return the row that sorts last by the ``order_by`` columns (nulls first), or ``None`` if there are no rows."""

    def sort_key(row: SimpleNamespace) -> list:
        return [
            (getattr(row, name) is not None, getattr(row, name)) for name in order_by
        ]

    return max(rows, key=sort_key, default=None)


def status_changes(data_dir: str, poll_order: list[str]) -> list[SimpleNamespace]:
    """Return polled items whose status is null or differs from their previous status.

    The previous status comes from the item's latest row, if any, across the history and the polls strictly earlier
    in ``poll_order``.
    """
    items = get_valid_polled_items(data_dir)
    history = read_rows(data_dir, "item_history")
    changes = []
    history_by_id = group_rows(history, "item_id")
    polls_by_id = group_rows(items, "item_id")
    for item in items:
        poll_key = select_fields([item], poll_order)
        earlier_polls = [
            row
            for row in polls_by_id[item.item_id,]
            if select_fields([row], poll_order) < poll_key
        ]
        previous = get_latest_row(
            history_by_id.get((item.item_id,), []) + earlier_polls,
            "updated_at",
            "captured_at",
            "status",
        )
        old_status = previous and previous.status
        if item.status is None or item.status != old_status:
            change = SimpleNamespace(
                **vars(item),
                status_old=old_status,
                status_new=item.status,
                is_new=not previous,
            )
            change.alertable = item.status in (
                "In Progress",
                "Completed",
                "Ready",
                "Blocked",
                "Rejected",
            )
            changes.append(change)
    return changes


def group_rows(rows: list, *keys: str) -> dict[tuple, list]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(getattr(row, key) for key in keys), []).append(row)
    return groups
