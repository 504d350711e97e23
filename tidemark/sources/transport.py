"""Executor-side HTTP transport: sends a single request with throttling and retries."""

import logging
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark import cloudpickle

HTTP_OK = 200
NO_RESPONSE_STATUS = 0
TIMEOUT_SECONDS = 60

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)


class Request(NamedTuple):
    """A single request attempt. ``row`` holds the column values of the source DataFrame row."""

    method: str
    url: str
    headers: Mapping[str, str]
    body: str | None
    row: Mapping[str, Any]
    attempt: int = 1


Transport = Callable[[Request], tuple[int, str | None]]


def http_transport(request: Request) -> tuple[int, str | None]:
    """Send a request over HTTP and return the response status and body."""
    data = None if request.body is None else request.body.encode()
    http_request = urllib.request.Request(
        request.url, data, dict(request.headers), method=request.method
    )
    try:
        with urllib.request.urlopen(http_request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8")
            )
    except urllib.error.HTTPError as error:
        return error.code, None


def send_with_retries(
    transport: Transport, request: Request, attempts: int, pause_seconds: float
) -> tuple[list[int], str | None]:
    """Try up to ``attempts`` times for HTTP 200. Return all statuses and the successful response body, if any.

    Transport exceptions are recorded as failed attempts with status 0, so they do not affect other requests.
    """
    statuses = []
    for attempt in range(1, attempts + 1):
        time.sleep(pause_seconds)
        try:
            status, text = transport(request._replace(attempt=attempt))
        except Exception as error:
            log.info("Attempt %d failed: %r", attempt, error)
            status, text = NO_RESPONSE_STATUS, None
        statuses.append(status)
        if status == HTTP_OK:
            return statuses, text
    return statuses, None
