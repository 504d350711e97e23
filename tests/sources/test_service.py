"""Test the lookup service client and HTTP transport. All credentials are dummy values."""

import io
import json
import urllib.error
import urllib.request
import urllib.response
from email.message import Message

import pytest

from tests import brute_force
from tests.support import make_df
from tidemark.operators import lookups
from tidemark.plans.sample import CREDENTIALS
from tidemark.sources import transport
from tidemark.sources.service import Credentials, LookupService

REQUEST = transport.Request(
    "POST", "https://lookup.invalid/v1", {"X-Signature": "s"}, '{"é":1}', row={}
)


@pytest.mark.parametrize(
    ("client_id", "secret"), [(None, "s"), ("", "s"), ("c", " \n"), ("c", None)]
)
def test_missing_credentials_are_rejected(client_id, secret):
    with pytest.raises(ValueError, match="missing or empty"):
        Credentials(client_id, secret)


def test_repr_omits_secret():
    assert "test-secret" not in repr(
        LookupService("https://lookup.invalid", CREDENTIALS)
    )


def test_signature_matches_sent_payload():
    def echo_transport(request):
        return 200, json.dumps(
            [request.method, request.url, request.headers, request.body]
        )

    service = LookupService(
        " https://lookup.invalid/ ", CREDENTIALS, echo_transport, pause_seconds=0
    )
    schema = (
        "tenant_id string, lookup_type string, lookup_key string, ids array<string>"
    )
    df = make_df(schema, [("t", None, "a&é", ["é"])])
    url = "https://lookup.invalid/v1/entity/details"
    headers = {"Content-Type": "application/json", "X-Client-Id": "client-01"}

    body = json.dumps(
        {"tenant": "t", "lookup_type": None, "ids": ["é"]}, separators=(",", ":")
    )
    post_request = json.loads(service.post(df, lookups.build_post_body()).first().body)
    assert post_request == [
        "POST",
        url,
        {**headers, "X-Signature": brute_force.signature(body)},
        body,
    ]

    get_request = json.loads(
        service.get(df, lookups.build_query_parameters()).first().body
    )
    signed_headers = {**headers, "X-Signature": brute_force.signature("a&ét")}
    assert get_request == ["GET", f"{url}?tenant=t&id=a%26%C3%A9", signed_headers, None]


@pytest.mark.parametrize(
    ("script", "expected"),
    [
        ([200, 500], ([200], "reply")),
        ([500, None, 200], ([500, 0, 200], "reply")),
        ([201, 429, None, 200], ([201, 429, 0], None)),
    ],
)
def test_send_with_retries_sleeps_before_every_attempt(monkeypatch, script, expected):
    def fake_transport(request):
        if script[request.attempt - 1] is None:
            raise TimeoutError
        return script[request.attempt - 1], "reply"

    sleep_calls = []
    monkeypatch.setattr(transport.time, "sleep", sleep_calls.append)
    assert (
        transport.send_with_retries(
            fake_transport, REQUEST, attempts=3, pause_seconds=0.5
        )
        == expected
    )
    assert sleep_calls == [0.5] * len(expected[0])


def test_http_transport_returns_http_errors_as_status_codes(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.get_method() == "GET":
            raise urllib.error.HTTPError(
                request.full_url, 503, "busy", Message(), io.BytesIO()
            )
        assert (request.get_header("X-signature"), timeout) == ("s", 60)
        return urllib.response.addinfourl(
            io.BytesIO(request.data), Message(), request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert transport.http_transport(REQUEST) == (200, REQUEST.body)
    assert transport.http_transport(REQUEST._replace(method="GET", body=None)) == (
        503,
        None,
    )
