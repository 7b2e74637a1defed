"""A reporting API client that runs on the executors.

Each input row is one paginated request. Cursor pagination is inherently sequential, so work is
parallelised across requests. The client does minimal parsing: it yields one row per HTTP attempt
in the traffic log schema and leaves further processing to Spark.
"""

import hashlib
import json
import os
import re
import sys
import time
from collections import Counter
from collections.abc import Callable, Generator, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http import client
from itertools import islice
from typing import Any, NamedTuple
from urllib.parse import parse_qsl, quote, urlencode, urlsplit
from urllib.request import getproxies, proxy_bypass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adloom.functions.tokens import REDACTED, TOKEN_PARAMETER, TOKEN_PATTERN
from adloom.sources.inputs import RESPONSE_SCHEMA

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Status code for a request that the client rejected before sending. The body contains the reason.
STATUS_NOT_SENT = 0

_BOUND_PATTERN = re.compile(" *[0-9]{1,18} *")
# A page can be several megabytes, so buffer only a few before passing them to Spark.
_ATTEMPTS_PER_BATCH = 64


class ApiResponse(NamedTuple):
    """An HTTP status and body. Both are None if no response was received."""

    status: int | None
    body: str | None


class HttpTransport:
    """The default transport. Each task reuses one persistent connection for all its pages.

    Redirects are not followed, as they could leak a token. HTTPS honours the proxy settings.
    """

    def __init__(self) -> None:
        self._connections: dict[tuple[str, str], client.HTTPConnection] = {}

    def __reduce__(self) -> tuple:
        return type(self), ()

    def __call__(self, url: str, timeout: float) -> ApiResponse:
        parts = urlsplit(url)
        origin = parts.scheme, parts.netloc
        cached_connection = self._connections.pop(origin, None)
        connection = cached_connection or _connect(*origin, timeout)
        try:
            connection.request(
                "GET", parts._replace(scheme="", netloc="", fragment="").geturl()
            )
            response = connection.getresponse()
            api_response = ApiResponse(
                response.status, response.read().decode("utf-8", "replace")
            )
        except (OSError, client.HTTPException) as error:
            connection.close()
            # A server may close an idle connection at any time, so reconnect without failing the attempt.
            was_stale = cached_connection and isinstance(error, ConnectionError)
            return self(url, timeout) if was_stale else ApiResponse(None, None)
        self._connections[origin] = connection
        return api_response


def _connect(scheme: str, host: str, timeout: float) -> client.HTTPConnection:
    if scheme != "https":
        return client.HTTPConnection(host, timeout=timeout)
    proxy = None if proxy_bypass(host) else getproxies().get("https")
    connection = client.HTTPSConnection(
        urlsplit(proxy).netloc if proxy else host, timeout=timeout
    )
    if proxy:
        connection.set_tunnel(host)
    return connection


def token_from_environment(token_ref: str) -> str | None:
    """Default token resolver: read `shop-eu` from the executor's `ADLOOM_TOKEN_SHOP_EU` variable."""
    return os.environ.get("ADLOOM_TOKEN_" + re.sub(r"\W", "_", token_ref).upper())


@dataclass(frozen=True)
class ApiClient:
    """API client with pagination, retries and rate limiting. `base_url` includes the API version.

    Tables store only token references. `resolve_token` looks up the token on the executor, and
    the token is redacted from every returned URL and body.
    """

    base_url: str
    resolve_token: Callable[[str], str | None] = token_from_environment
    transport: Callable[[str, float], ApiResponse] = field(
        default_factory=HttpTransport
    )
    parallel_requests: int = 100
    lanes_per_token: int = 4
    page_size: int = 300
    timeout_seconds: float = 300
    max_attempts: int = 4
    backoff_seconds: float = 2
    pause_every_pages: int = 5
    pause_seconds: float = 5
    sleep: Callable[[float], None] = time.sleep

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Paginate through each request in `requests_df` and return one row per HTTP attempt.

        A token's requests run in at most `lanes_per_token` tasks, each of which pauses every
        `pause_every_pages` pages for that token. This caps its request rate at any cluster size.

        Failures are isolated per request. Spark repeats the API calls whenever it recomputes the
        result, so materialise it before using it more than once.
        """
        schema = StructType.fromDDL(RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pages_by_token = Counter()
            attempts = (
                attempt
                for batch in batches
                for request in batch.to_pylist()
                for attempt in self.follow(request, pages_by_token)
            )
            while chunk := list(islice(attempts, _ATTEMPTS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        salt = F.pmod(F.xxhash64("request_id"), F.lit(self.lanes_per_token))
        return (
            requests_df.select(
                "request_id", "token_ref", "first_url", "paging_key", "params_json"
            )
            .repartition(self.parallel_requests, "token_ref", salt)
            .mapInArrow(fetch_partition, schema)
        )

    def follow(
        self, request: dict[str, Any], pages_by_token: Counter | None = None
    ) -> Iterator[dict[str, Any]]:
        """Yield a request's attempts until pagination ends, fails or reaches its `until` bound.

        A page that cannot be requested yields a single attempt with status `STATUS_NOT_SENT`.
        """
        page_counts = Counter() if pages_by_token is None else pages_by_token
        request_id = request["request_id"]
        url = request["first_url"]
        visited = set()
        if not (token := self.resolve_token(request["token_ref"])):
            yield _build_unsent_record(request_id, url, "unknown_token")
            return
        params = _parse_json_object(request["params_json"])
        if params is None or not _BOUND_PATTERN.fullmatch(
            upper_bound := str(params.get("until") or 0)
        ):
            yield _build_unsent_record(request_id, url, "bad_parameters")
            return
        while url and url not in visited:
            if not self._is_own(url):
                yield _build_unsent_record(request_id, url, "foreign_link")
                return
            if 0 < self.pause_every_pages <= page_counts[token]:
                self.sleep(self.pause_seconds)
                page_counts[token] = 0
            page_counts[token] += 1
            visited.add(url)
            page = yield from self._attempts(request_id, url, params, token)
            url = _get_next_url(page, request["paging_key"])
            params = {}
            until_match = re.search(r"until=([0-9]+)", url or "")
            if (
                until_match
                and _BOUND_PATTERN.fullmatch(until_match[1])
                and 0 < int(upper_bound) <= int(until_match[1])
            ):
                return

    def _is_own(self, url: str) -> bool:
        """Check that `url` has the API's origin, so pagination links cannot leak a token."""
        origin = urlsplit(self.base_url)
        return url.startswith(f"{origin.scheme}://{origin.netloc}/")

    def _attempts(
        self, request_id: int, url: str, params: dict[str, Any], token: str
    ) -> Generator[dict[str, Any], None, dict[str, Any] | None]:
        """Fetch `url` with retries, yielding each attempt. Return the page, or None on failure."""
        authenticated_url = _with_query_params(url, {**params, TOKEN_PARAMETER: token})
        for attempt_no in range(self.max_attempts):
            if attempt_no:
                self.sleep(self.backoff_seconds * 2 ** (attempt_no - 1))
            start_time = time.monotonic()
            status, body = self.transport(authenticated_url, self.timeout_seconds)
            if body and status != 200:
                # An error message may contain the token outside of a URL.
                body = body.replace(token, "REDACTED")
            latency_ms = int((time.monotonic() - start_time) * 1000)
            yield _build_attempt_record(
                request_id, url, ApiResponse(status, body), attempt_no, latency_ms
            )
            if status == 200 and (page := _parse_json_object(body)) is not None:
                return page
            if status not in (None, 200, 429) and status < 500:
                break
        return None


def _build_attempt_record(
    request_id: int,
    url: str,
    response: ApiResponse,
    attempt_no: int = 0,
    latency_ms: int = 0,
) -> dict[str, Any]:
    fetched_at = datetime.now(UTC)
    return {
        "response_id": _hash64(request_id, url, attempt_no, fetched_at),
        "request_id": request_id,
        "url": re.sub(TOKEN_PATTERN, REDACTED, url),
        "fetched_at": fetched_at,
        "status_code": response.status,
        "latency_ms": latency_ms,
        "body": response.body and re.sub(TOKEN_PATTERN, REDACTED, response.body),
    }


def _build_unsent_record(request_id: int, url: str, error_code: str) -> dict[str, Any]:
    return _build_attempt_record(
        request_id,
        url,
        ApiResponse(STATUS_NOT_SENT, json.dumps({"error": {"code": error_code}})),
    )


def _with_query_params(url: str, params: dict[str, Any]) -> str:
    parts = urlsplit(url)
    existing_params = [
        pair for pair in parse_qsl(parts.query, True) if pair[0] not in params
    ]
    return parts._replace(
        query=urlencode([*existing_params, *params.items()], quote_via=quote)
    ).geturl()


def _parse_json_object(body: str | None) -> dict[str, Any] | None:
    try:
        value = json.loads(body or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _get_next_url(page: dict[str, Any] | None, paging_key: str | None) -> str | None:
    value = page and page.get(paging_key, page)
    for key in ("paging", "next"):
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, str) else None


def _hash64(*parts: object) -> int:
    digest = hashlib.blake2b(repr(parts).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)
