"""Asking the weather service from the executors."""

import http.client
import threading
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import repeat
from typing import Any, NamedTuple
from urllib.parse import SplitResult, quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.urls import KEY_PARAMETER, MASK, mask_keys
from skyledger.operators.responses import decode
from skyledger.schema import BIGINT, INT, STRING, TIMESTAMP, struct_of
from skyledger.session import materialize

TOO_MANY_REQUESTS = 429
# The environment variable that holds the access key, which keeps it off command lines and out of settings.
ACCESS_KEY_VARIABLE = "SKYLEDGER_ACCESS_KEY"

_SERVICE_RESPONSE_SCHEMA = struct_of(
    http_status=INT, body=STRING, error=STRING, answer_seq=BIGINT, fetched_at=TIMESTAMP
)


class Request(NamedTuple):
    """One call to a service, which must give up after ``timeout`` seconds.

    ``context`` is the request row's column of that name, if it has one.
    """

    url: str
    timeout: float
    attempt: int = 1
    context: Any = None


class ServiceResponse(NamedTuple):
    """What came back. ``answer_seq`` is the service's own number for the answer, if it has one."""

    http_status: int | None = None
    body: str | None = None
    error: str | None = None
    answer_seq: int | None = None


def _connect(address: SplitResult, timeout: float) -> http.client.HTTPConnection:
    """A connection to an address, tunnelled through the proxy that the environment names for it, if any."""
    kinds = {"http": http.client.HTTPConnection, "https": http.client.HTTPSConnection}
    if address.scheme not in kinds:
        raise ValueError(f"unknown protocol {address.scheme!r}")
    proxy = urllib.request.getproxies().get(address.scheme)
    if not proxy or urllib.request.proxy_bypass(address.hostname):
        return kinds[address.scheme](address.netloc, timeout=timeout)
    connection = kinds[address.scheme](urlsplit(proxy).netloc, timeout=timeout)
    connection.set_tunnel(address.netloc)
    return connection


def _get(
    connection: http.client.HTTPConnection, address: SplitResult, timeout: float
) -> ServiceResponse:
    deadline = time.monotonic() + timeout
    connection.request("GET", f"{address.path or '/'}?{address.query}")
    with connection.getresponse() as reply:
        body = bytearray()
        # The socket's timeout restarts with every packet, so a trickling body needs its own deadline.
        while chunk := reply.read1(65_536):
            if time.monotonic() > deadline:
                raise TimeoutError(f"no whole answer in {timeout:g} s")
            body += chunk
        return ServiceResponse(
            reply.status,
            body.decode(reply.headers.get_content_charset("utf-8"), "replace"),
        )


class HttpService:
    """The real service, over one lasting connection per thread. Any status is an answer; a network failure raises.

    Redirects are not followed, since they would carry the access key to another address.
    """

    def __init__(self) -> None:
        self._idle: dict[tuple, http.client.HTTPConnection] = {}

    def __call__(self, request: Request) -> ServiceResponse:
        address = urlsplit(request.url)
        owner = (threading.get_ident(), address.scheme, address.netloc)
        reused = self._idle.pop(owner, None)
        connection = reused or _connect(address, request.timeout)
        try:
            answer = _get(connection, address, request.timeout)
        except Exception as failure:
            connection.close()
            # A server may close an idle connection at any time, which is no fault of this request.
            if reused and isinstance(failure, ConnectionError):
                return self(request)
            raise
        self._idle[owner] = connection
        return answer


@dataclass(frozen=True)
class Client:
    """How to reach the service. At most ``tasks`` times ``threads`` requests are under way at once.

    A request that meets a passing fault is made up to ``attempts`` times, ``pause`` seconds apart.
    """

    endpoint: str
    access_key: str = field(repr=False)
    service: Callable[[Request], ServiceResponse] = field(default_factory=HttpService)
    units: str = "standard"
    timeout: float = 30.0
    tasks: int = 4
    threads: int = 4
    attempts: int = 1
    pause: float = 10.0

    def __post_init__(self) -> None:
        if min(self.tasks, self.threads, self.attempts) < 1:
            raise ValueError("tasks, threads and attempts must be at least 1")

    def ask(self, url: str, attempt: int = 1, context: Any = None) -> ServiceResponse:
        """Make one request. Any failure becomes an answer, and the access key is in no answer."""
        key = quote(self.access_key, safe="")
        try:
            answer = self.service(
                Request(f"{url}&{KEY_PARAMETER}={key}", self.timeout, attempt, context)
            )
        except Exception as failure:
            answer = ServiceResponse(error=str(failure) or type(failure).__name__)

        def without_key(text: str | None) -> str | None:
            return (
                text.replace(key, MASK).replace(self.access_key, MASK)
                if text and key
                else text
            )

        return answer._replace(
            body=without_key(answer.body), error=without_key(answer.error)
        )


def _send_requests(requests: DataFrame, client: Client, attempt: int) -> DataFrame:
    """Add an answer to every request. Each action on the result would send the requests again."""
    answer_schema = to_arrow_schema(_SERVICE_RESPONSE_SCHEMA)
    passed = [
        column
        for column in requests.schema
        if column.name != "context" or attempt < client.attempts
    ]
    names = [column.name for column in passed]

    def ask(url: str, context: Any) -> dict:
        return {
            **client.ask(url, attempt, context)._asdict(),
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        }

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(client.threads) as pool:
            each = pool.map if client.threads > 1 else map
            for batch in batches:
                contexts = (
                    batch["context"].to_pylist()
                    if "context" in batch.schema.names
                    else repeat(None)
                )
                answers = pa.RecordBatch.from_pylist(
                    list(each(ask, batch["url"].to_pylist(), contexts)), answer_schema
                )
                yield pa.record_batch(
                    batch.select(names).columns + answers.columns,
                    names + answer_schema.names,
                )

    spread = requests.repartition(client.tasks, "run_id", "place_id")
    answered = spread.mapInArrow(
        ask_all, StructType([*passed, *_SERVICE_RESPONSE_SCHEMA])
    )
    return answered.withColumns(
        {"error": mask_keys("error"), "attempts": F.lit(attempt)}
    )


def fetch(requests: DataFrame, client: Client) -> DataFrame:
    """Send each request (``run_id``, ``place_id``, ``url``) and add its last answer. All but ``context`` stays.

    ``outcome`` is ``gave_up`` after a passing fault (no answer, no JSON, throttling or a server error),
    ``refused`` after any other error status, else ``fetched``. Each attempt's answers are saved before
    anything reads them, so using the result sends nothing.
    """
    status = F.col("http_status")
    failure = F.col("failure")
    refused = (failure == "http") & (status != TOO_MANY_REQUESTS) & (status < 500)
    outcome = (
        F.when(failure.isNull(), "fetched")
        .when(refused, "refused")
        .otherwise("gave_up")
    )
    unsettled = F.col("outcome") == "gave_up"

    def answers_from(pending: DataFrame, attempt: int) -> DataFrame:
        judged = decode(_send_requests(pending, client, attempt)).withColumn(
            "outcome", outcome
        )
        if "context" in judged.columns:
            judged = judged.withColumn("context", F.when(unsettled, F.col("context")))
        answers = materialize(judged.drop("bad_sections", "failure"))
        if attempt == client.attempts or answers.where(unsettled).isEmpty():
            return answers.drop("context")
        time.sleep(client.pause)
        later = answers_from(
            answers.where(unsettled).select(*requests.columns), attempt + 1
        )
        return answers.where(~unsettled).drop("context").unionByName(later)

    return answers_from(requests, 1)
