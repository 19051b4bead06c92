"""HTTP client that fetches feeds from Spark tasks, with retries and service key redaction."""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantfeed.functions.log_lines import KEY_PLACEHOLDER, without_service_key
from plantfeed.operators.row_work import with_python_columns
from plantfeed.sources.charsets import decode_response

# The query parameters that the feeds expect.
KEY_PARAMETER = "serviceKey"
PLANT_PARAMETER = "genName"

MAX_TRIES = 10

_RESPONSE_SCHEMA = (
    "tries int, errors array<string>, http_status int, body string, undecodable binary"
)
_UNDECODABLE_MESSAGE = "Undecodable: the answer is not valid in its character set"


class RequestAttempt(NamedTuple):
    """A single request attempt. ``request`` is the request row and ``try_no`` starts at 1."""

    request: Mapping[str, Any]
    params: Mapping[str, str]
    headers: Mapping[str, str]
    timeout_seconds: float
    try_no: int


# Executes one attempt and returns (status, body), or raises if no response is received. An
# undecodable body is returned as raw bytes.
Transport = Callable[[RequestAttempt], tuple[int | None, str | bytes]]


def http_get(call: RequestAttempt) -> tuple[int | None, str | bytes]:
    """Send a GET to the request's ``url``. HTTP error responses are returned, not raised."""
    url = call.request["url"]
    if call.params:
        url += ("&" if "?" in url else "?") + urllib.parse.urlencode(call.params)
    request = urllib.request.Request(url, headers=dict(call.headers))
    try:
        response = urllib.request.urlopen(request, timeout=call.timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        content = response.read()
        text = decode_response(content, response.headers.get_content_charset()).body
        return response.status, content if text is None else text


def replay(call: RequestAttempt) -> tuple[int | None, str]:
    """Replay the request's ``recording``, including its failed attempts."""
    recording = call.request["recording"]
    if recording and call.try_no <= len(recording["errors"]):
        raise ConnectionError(recording["errors"][call.try_no - 1])
    if not recording or recording["body"] is None:
        raise ConnectionError("no answer was recorded")
    return recording["http_status"], recording["body"]


@dataclass(frozen=True)
class FeedClient:
    """Client that fetches feeds with retries and exponential backoff.

    Attributes:
        transport: callable that executes a single attempt.
        service_key: sent with every request. Never stored in a column, and redacted from results.
        headers: HTTP headers sent with every request.
        max_tries: maximum number of attempts per request.
        timeout_seconds: timeout for each attempt.
        backoff_seconds: initial retry delay. Doubles after each failure, capped at the timeout.
        calls_per_task: maximum number of concurrent requests per Spark task.
    """

    transport: Transport = http_get
    service_key: str | None = field(default=None, repr=False)
    headers: Mapping[str, str] = field(default_factory=dict)
    max_tries: int = MAX_TRIES
    timeout_seconds: float = 30.0
    backoff_seconds: float = 0.5
    calls_per_task: int = 8

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Send each request, retrying until any response arrives or ``max_tries`` is reached.

        A request's ``gen_name``, if present, is sent as the plant parameter. Adds ``tries``,
        ``http_status``, ``body`` (null without a response) and the ``errors`` of failed attempts.
        An undecodable response also has a null body; its raw bytes are kept in ``undecodable``.
        Every action on the result resends the requests, so materialize it before use.
        """

        def fetch_batch(batch: list[dict]) -> list[tuple]:
            if self.calls_per_task == 1:
                return [self._call(request) for request in batch]
            with ThreadPoolExecutor(self.calls_per_task) as pool:
                return list(pool.map(self._call, batch))

        packed_df = requests_df.withColumn("_request", F.struct("*")).drop("recording")
        responses_df = with_python_columns(
            packed_df, fetch_batch, ["_request"], _RESPONSE_SCHEMA, drop=["_request"]
        )
        return responses_df.withColumn(
            "errors", F.transform("errors", without_service_key)
        )

    def _call(self, request: Mapping[str, Any]) -> tuple:
        optional_params = {
            KEY_PARAMETER: self.service_key,
            PLANT_PARAMETER: request.get("gen_name"),
        }
        params = {name: value for name, value in optional_params.items() if value}
        errors = []
        for try_no in range(1, self.max_tries + 1):
            if errors and self.backoff_seconds:
                time.sleep(
                    min(
                        self.backoff_seconds * 2 ** (len(errors) - 1),
                        self.timeout_seconds,
                    )
                )
            try:
                attempt = RequestAttempt(
                    request, params, self.headers, self.timeout_seconds, try_no
                )
                status, body = self.transport(attempt)
            except Exception as error:
                errors.append(self._without_key(f"{type(error).__name__}: {error}"))
            else:
                if isinstance(body, str):
                    return try_no, errors, status, self._without_key(body), None
                content = self._without_key(body.decode("latin-1")).encode("latin-1")
                return try_no, [*errors, _UNDECODABLE_MESSAGE], status, None, content
        return self.max_tries, errors, None, None, None

    def _without_key(self, text: str) -> str:
        if key := self.service_key:
            for key_variant in (
                key,
                urllib.parse.quote_plus(key),
                urllib.parse.quote(key),
            ):
                text = text.replace(key_variant, KEY_PLACEHOLDER)
        return text


# Recorded responses return immediately, so backoff and concurrency are unnecessary.
REPLAY_CLIENT = FeedClient(replay, backoff_seconds=0, calls_per_task=1)
