"""Tests for the collector and related jobs against a fake lookup service. All keys and responses are synthetic."""

import json
import re
from dataclasses import replace
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql.functions import get_json_object, lit

from tests.support import (
    assert_rows_equal,
    collect_sorted_column,
    get_executed_plan,
    inject_task_failure,
    make_df,
    stop_before,
    ts,
)
from tidemark.functions.crypto import Cipher
from tidemark.jobs import stored_details
from tidemark.jobs.backlog import BacklogProcessor
from tidemark.jobs.collector import (
    CollectionReport,
    Collector,
    details_table,
    request_log_table,
)
from tidemark.jobs.entity_snapshot import refresh_snapshot, snapshot_table
from tidemark.operators.details import (
    CROSS_TENANT_JOIN_KEYS,
    decrypt_details,
    encrypt_responses,
    get_latest_scoped_responses,
)
from tidemark.operators.lookups import find_unanswered_keys
from tidemark.plans import sample
from tidemark.sources.datasets import ENTITY_SCHEMA
from tidemark.sources.service import LookupService
from tidemark.sources.tables import Table
from tidemark.streaming.entities import start_collection
from tidemark.streaming.replay import replay

FIRST_RUN = ts("2024-02-05 00:00")
SECOND_RUN = ts("2024-02-05 01:00")


def make_entities(*rows):
    """Build an entity DataFrame from ``(uuid, tenant, key)`` tuples, with creation times one day apart."""
    indexed_rows = enumerate(rows, start=1)
    entity_rows = [
        (1, 1, uuid, ts(f"2024-01-{day:02}"), None, tenant, "code", key)
        for day, (uuid, tenant, key) in indexed_rows
    ]
    return make_df(ENTITY_SCHEMA, entity_rows)


@pytest.fixture
def calls(tmp_path):
    """Create the file where the fake service logs the lookup keys of each request attempt."""
    path = tmp_path / "calls.txt"
    path.touch()
    return path


@pytest.fixture
def collector(spark, folder, outbox, calls):
    def fake_transport(request):
        payload = json.loads(request.body)
        with calls.open("a") as call_log:
            call_log.write(",".join(payload["ids"]) + "\n")
        results = [
            {"requested_id": key, "owner": payload["tenant"]} for key in payload["ids"]
        ]
        return (
            (503, None) if payload["tenant"] == "down" else (200, json.dumps(results))
        )

    service = LookupService(
        "https://lookup.invalid", sample.CREDENTIALS, fake_transport, pause_seconds=0
    )
    details = details_table(spark, f"{folder}/details")
    request_log = request_log_table(spark, f"{folder}/log")
    return Collector(
        replace(service, connections=2),
        Cipher(sample.AEAD_KEY),
        details,
        request_log,
        outbox,
        "ops",
    )


def owners(collector):
    decrypted_df = decrypt_details(collector.details.read(), collector.cipher)
    return decrypted_df.select("entity_uuid", get_json_object("payload", "$.owner"))


def test_shared_key_is_tenant_scoped_unless_cross_tenant_join_is_enabled(collector):
    collector.run(make_entities(("a", "t1", "k"), ("b", "t2", "k")), FIRST_RUN)
    replace(collector, match_on=CROSS_TENANT_JOIN_KEYS).run(
        make_entities(("c", "t1", "k"), ("d", "t2", "k")), SECOND_RUN
    )
    assert_rows_equal(
        owners(collector),
        [("a", "t1"), ("b", "t2"), ("c", "t1"), ("c", "t2"), ("d", "t1"), ("d", "t2")],
    )
    assert collector.outbox.read().count() == 0


def test_retry_is_idempotent_and_next_run_requests_only_missing_keys(collector, calls):
    pending_df = make_entities(("a", "t1", "good"), ("b", "down", "lost"))
    with stop_before(collector.details, "append"):
        collector.run(pending_df, FIRST_RUN)
    with pytest.raises(Exception, match="does not decrypt"):
        replace(collector, cipher=Cipher(bytes(32))).run(pending_df, FIRST_RUN)
    for _ in range(2):
        assert collector.run(pending_df, FIRST_RUN) == CollectionReport(
            2, 2, 1, 1, outage=True
        )
    assert sorted(calls.read_text().split()) == ["good", "lost", "lost", "lost"]
    assert [
        "*50.00%*" in body
        for body in collect_sorted_column(collector.outbox.read(), "body")
    ] == [True]

    assert collector.run(pending_df, SECOND_RUN) == CollectionReport(
        1, 1, 0, 0, outage=True
    )
    assert calls.read_text().count("good") == 1
    assert not any(
        "good" in (body or "")
        for body in collect_sorted_column(collector.request_log.read(), "body")
    )


def test_empty_input_does_not_report_outage(collector):
    report = collector.run(make_entities(), FIRST_RUN)
    assert (report.total_requests, report.outage, report.success_pct) == (0, False, 100)


def test_page_size_selects_oldest_pending_entities(collector):
    replace(collector, page_size=1).run(
        make_entities(("z", "t1", "k1"), ("a", "t1", "k2")), FIRST_RUN
    )
    assert_rows_equal(owners(collector), [("z", "t1")])


def test_refresh_unions_by_position_and_failed_refresh_skips_collection(
    spark, folder, collector, calls
):
    snapshot = snapshot_table(spark, f"{folder}/snapshot")
    segment_df = make_entities(("a", "t1", "k"))
    refresh_snapshot(
        snapshot, [segment_df, segment_df.toDF(*reversed(segment_df.columns))]
    )
    with pytest.raises(ValueError, match="7 columns"):
        collector.refresh_and_run(snapshot, [segment_df.drop("lookup_key")])
    with pytest.raises(Exception, match="stopped"):
        collector.refresh_and_run(snapshot, [inject_task_failure(snapshot.read())])
    assert_rows_equal(snapshot.read(), segment_df.union(segment_df))
    assert calls.read_text() == ""
    refresh_snapshot(snapshot, [])
    assert snapshot.read().count() == 0


def test_backlog_resumes_mid_page_and_completes_despite_failures(
    folder, collector, calls
):
    pending_df = make_entities(
        ("a", "t1", "k1"),
        ("a", "t1", "k2"),
        ("b", "t1", "k3"),
        ("c", "down", "k4"),
        (None, "t1", "k5"),
    )
    interrupted = BacklogProcessor(collector.details, f"{folder}/drain")
    interrupted.plan(pending_df, page_size=2)
    with stop_before(interrupted.tried, "append"):
        interrupted.collect(collector, FIRST_RUN)

    resumed = BacklogProcessor(collector.details, f"{folder}/drain")
    resumed.plan(pending_df, page_size=2)
    assert resumed.collect(collector, FIRST_RUN) == CollectionReport(
        4, 2, 1, 3, outage=True
    )
    assert_rows_equal(
        resumed.request_outcome(collector),
        [("a", 1, 2, 2, 0), ("b", 1, 1, 1, 0), ("c", 2, 0, 0, 1)],
    )
    assert collector.outbox.read().count() == 1
    assert sorted(calls.read_text().split()) == ["k1,k2,k3", "k4", "k4", "k4"]


@pytest.fixture
def recorded_log():
    """Build a request log with one request for two keys, where the response contains only the first key."""
    request = {"tenant_id": "t1", "lookup_type": "code", "ids": ["k1", "k2"]}
    return make_df(
        "lookup_requests",
        [{**request, "statuses": [200], "body": '[{"requested_id": "k1"}]'}],
    )


def get_lookup_key_joins(df):
    return re.findall(r"(\w+Join) .*lookup_key", get_executed_plan(df))


def test_backlog_does_not_broadcast_responses_or_pages(folder, collector, recorded_log):
    processor = BacklogProcessor(collector.details, f"{folder}/drain")
    processor.plan(make_entities(("a", "t1", "k1"), ("b", "t1", "k1")), page_size=1)
    with patch.object(
        processor, "_store_by_page", wraps=processor._store_by_page
    ) as store_spy:
        fetch = processor.fetch_recorded(
            encrypt_responses(recorded_log, collector.cipher)
        )
    joins = get_lookup_key_joins(store_spy.call_args.args[1])

    def fetch_and_record_joins(page):
        df = fetch(page)
        joins.extend(get_lookup_key_joins(df))
        return df

    processor.run(fetch_and_record_joins)
    assert joins == ["SortMergeJoin"] * 3
    assert_rows_equal(processor.outcome(), [("a", 1, 1), ("b", 2, 1)])


def test_parsed_responses_are_never_broadcast(collector, recorded_log):
    pending_df = make_entities(("a", "t1", "k1"))
    collector.fetch(pending_df, "first")
    joined_dfs = [
        get_latest_scoped_responses(
            pending_df, encrypt_responses(recorded_log, collector.cipher)
        ),
        find_unanswered_keys(recorded_log),
        collector.trace(pending_df.withColumn("batch", lit("first")), ["first"]),
    ]
    assert [get_lookup_key_joins(df) for df in joined_dfs] == [["SortMergeJoin"]] * 3


def test_streaming_collection_requests_each_entity_once(folder, collector, calls):
    entities_df = make_entities(
        ("a", "t1", "k1"), ("b", "t1", "k2"), ("a", "t1", "k1"), ("c", "t1", "k3")
    )
    job = partial(
        start_collection, collector=collector, checkpoint=f"{folder}/progress"
    )
    replay(entities_df, "created_at", job, min_deliveries=2)
    assert_rows_equal(owners(collector), [("a", "t1"), ("b", "t1"), ("c", "t1")])
    assert calls.read_text().split() == ["k1,k2", "k3"]


def test_load_logged_responses_is_idempotent(collector):
    log_entry = {
        "tenant_id": "t1",
        "lookup_type": "code",
        "statuses": [200],
        "body": '[{"requested_id": "k"}]',
    }
    args = (
        make_entities(("a", "t1", "k")),
        make_df("lookup_requests", [log_entry]),
        collector.details,
        collector.cipher,
    )
    assert [stored_details.load_logged_responses(*args).count() for _ in range(2)] == [
        1,
        0,
    ]


def test_rekey_reencrypts_valid_rows_and_quarantines_corrupt_rows(spark, folder):
    old_cipher = sample.DETAILS_CIPHER
    new_cipher = Cipher(sample.AEAD_KEY)
    valid_df = make_df("entity_details", [{}]).withColumn(
        "raw_payload", old_cipher.encrypt(lit("text"))
    )
    corrupt_df = make_df(
        "entity_details", [{"entity_uuid": "b", "raw_payload": "not hex"}]
    )
    target = Table(spark, f"{folder}/new")
    quarantine = Table(spark, f"{folder}/quarantine")
    stored_details.rekey_details(
        valid_df.union(corrupt_df), old_cipher, new_cipher, target, quarantine
    )
    assert collect_sorted_column(
        decrypt_details(target.read(), new_cipher), "payload"
    ) == ["text"]
    assert_rows_equal(quarantine.read(), corrupt_df)
