"""Test the JSON, signing and encryption plans against plain Python reference implementations."""

import json
import math
from collections import Counter
from types import SimpleNamespace

from tests import brute_force
from tests.brute_force import (
    answers,
    select_fields,
    group_rows,
    get_latest_row,
    pending_rows,
    read_rows,
)
from tests.support import assert_rows_equal
from tidemark.plans import entities, lookups, sample, streams

ID_COLUMNS = ["group_id", "entity_id", "entity_uuid"]
SCOPED_KEY = ("tenant_id", "lookup_type", "lookup_key")


def get_expected_details(data_dir):
    responses_by_key = group_rows(answers(data_dir), "lookup_key")
    return [
        (
            row.group_id,
            row.entity_id,
            row.entity_uuid,
            response.encrypted,
            response.ingested_at,
        )
        for row in pending_rows(data_dir)
        for response in responses_by_key.get((row.lookup_key,), [])
    ]


def test_response_rows(spark, data_dir):
    result = lookups.lookup_response_rows(spark, data_dir)
    assert_rows_equal(result, select_fields(answers(data_dir), result.columns))


def test_signed_post_requests(spark, data_dir):
    expected = []
    for request in read_rows(data_dir, "lookup_requests"):
        payload = {
            "tenant": request.tenant_id,
            "lookup_type": request.lookup_type,
            "ids": request.ids,
        }
        body = json.dumps(payload, separators=(",", ":"))
        expected.append((request.request_id, body, brute_force.signature(body)))
    assert_rows_equal(lookups.signed_post_requests(spark, data_dir), expected)


def test_signed_get_requests(spark, data_dir):
    expected = []
    for tenant, lookup_type, key in group_rows(
        read_rows(data_dir, "entity_segments"), *SCOPED_KEY
    ):
        if key is not None:
            payload = key + (lookup_type or "") + (tenant or "")
            expected.append(
                (tenant, lookup_type, key, payload, brute_force.signature(payload))
            )
    assert_rows_equal(lookups.signed_get_requests(spark, data_dir), expected)


def test_request_batches_are_full_and_cover_all_pending_keys(spark, data_dir):
    batches = group_rows(
        lookups.lookup_request_batches(spark, data_dir).collect(),
        "tenant_id",
        "lookup_type",
    )
    pending_by_scope = group_rows(pending_rows(data_dir), "tenant_id", "lookup_type")
    assert batches.keys() == pending_by_scope.keys()
    for scope, rows in pending_by_scope.items():
        expected_sizes = [
            min(100, len(rows) - start) for start in range(0, len(rows), 100)
        ]
        assert sorted(
            (batch.batch_no, batch.n_ids) for batch in batches[scope]
        ) == list(enumerate(expected_sizes))
        assert all(
            len(json.loads(batch.ids_json)) == batch.n_ids for batch in batches[scope]
        )
        key_counts = Counter(
            key for batch in batches[scope] for key in json.loads(batch.ids_json)
        )
        assert key_counts == Counter(row.lookup_key for row in rows)


def test_encrypted_payloads_round_trip_and_use_unique_ivs(spark, data_dir):
    encrypted = lookups.lookup_payloads_seal(spark, data_dir).collect()
    decrypted = [
        (
            *row[:3],
            brute_force.decrypt_gcm(row.sealed_payload, sample.AEAD_KEY),
            row.n_bytes,
        )
        for row in encrypted
    ]
    expected = select_fields(
        answers(data_dir), ["request_id", "element_pos", "ingested_at", "raw_payload"]
    )
    assert_rows_equal(decrypted, [(*row, len(row[3]) + 28) for row in expected])
    assert len({row.sealed_payload[:24] for row in encrypted}) == len(encrypted)


def test_details_load(spark, data_dir):
    assert_rows_equal(
        entities.entity_details_load(spark, data_dir), get_expected_details(data_dir)
    )


def test_backlog_drain_processes_each_entity_once_in_full_pages(spark, data_dir):
    result = entities.entity_backlog_drain(spark, data_dir).collect()
    backlog = {row.entity_uuid for row in pending_rows(data_dir)} - {None}
    row_counts = Counter(row[2] for row in get_expected_details(data_dir))
    assert_rows_equal(
        select_fields(result, ["entity_uuid", "stored_rows"]),
        [(uuid, row_counts[uuid]) for uuid in backlog],
    )
    page_size = min(100_000, math.ceil(len(backlog) / 3))
    assert sorted(row.page_no for row in result) == [
        index // page_size + 1 for index in range(len(backlog))
    ]


def test_streaming_enrichment(spark, data_dir):
    earliest = {}
    for _, _, uuid, payload, ingested_at in get_expected_details(data_dir):
        if uuid is not None:
            earliest[uuid, payload] = min(
                ingested_at, earliest.get((uuid, payload), ingested_at)
            )
    assert_rows_equal(
        streams.stream_entity_enrichment(spark, data_dir),
        [(*key, timestamp) for key, timestamp in earliest.items()],
    )


def test_tenant_upsert(spark, data_dir):
    candidates = [
        SimpleNamespace(**vars(row), origin="stored")
        for row in read_rows(data_dir, "entity_details")
    ]
    responses_by_key = group_rows(answers(data_dir), *SCOPED_KEY)
    for row in read_rows(data_dir, "entity_segments"):
        for response in responses_by_key.get(
            (row.tenant_id, row.lookup_type, row.lookup_key), []
        ):
            payload = {
                "raw_payload": response.encrypted,
                "ingested_at": response.ingested_at,
            }
            candidates.append(
                SimpleNamespace(
                    entity_uuid=row.entity_uuid, **payload, origin="fetched"
                )
            )
    rows_by_entity = group_rows(
        [row for row in candidates if row.entity_uuid is not None], "entity_uuid"
    )
    latest_rows = [
        get_latest_row(rows, "ingested_at", "raw_payload", "origin")
        for rows in rows_by_entity.values()
    ]
    result = entities.entity_details_tenant_upsert(spark, data_dir)
    assert_rows_equal(result, select_fields(latest_rows, result.columns))


def test_decrypt(spark, data_dir):
    stored_rows = read_rows(data_dir, "entity_details")
    for row in stored_rows:
        row.payload = brute_force.decrypt(row.raw_payload)
        row.readable, row.requested_id = row.payload is not None, None
        match brute_force.parse(row.payload):
            case {"requested_id": str(key)}:
                row.requested_id = key
    result = entities.entity_details_decrypt(spark, data_dir)
    assert_rows_equal(result, select_fields(stored_rows, result.columns))


def test_key_rotation(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "entity_details"):
        if (plaintext := brute_force.decrypt(row.raw_payload)) is not None:
            row.raw_payload = brute_force.encrypt(
                plaintext.encode(), sample.NEXT_DETAILS_CIPHER
            )
            expected.append(row)
    result = entities.entity_details_rekey(spark, data_dir)
    assert_rows_equal(
        result, select_fields(expected, [*ID_COLUMNS, "raw_payload", "ingested_at"])
    )


def test_identity_groups(spark, data_dir):
    rows = [
        row
        for row in read_rows(data_dir, "entity_segments")
        if row.entity_uuid is not None
    ]
    group_by_uuid = {row.entity_uuid: {row.entity_uuid} for row in rows}
    for (_, _, key), matching_rows in group_rows(rows, *SCOPED_KEY).items():
        if key not in (None, "", "unknown"):
            merged = set().union(
                *(group_by_uuid[row.entity_uuid] for row in matching_rows)
            )
            group_by_uuid.update(dict.fromkeys(merged, merged))
    expected = [(uuid, min(group), len(group)) for uuid, group in group_by_uuid.items()]
    assert_rows_equal(entities.entity_identity_groups(spark, data_dir), expected)
