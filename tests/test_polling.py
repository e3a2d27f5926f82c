"""Tests for polling, using fake services and a dummy access key."""

import http.client
import io
import json
import os
import time
import uuid
from email.message import Message
from functools import partial
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest
from skyledger.jobs.poll import NOTIFICATIONS, poll, poll_and_summarize
from skyledger.plans import polling
from skyledger.reports.summaries import compute_unit_aware_daily_means
from skyledger.schema import LOCATION_SCHEMA, RUN_SCHEMA
from skyledger.sources.inputs import read_parquet, read_response_files
from skyledger.sources.layouts import OBSERVATIONS, SUMMARY
from skyledger.sources.locations import default_locations
from skyledger.sources.service import ServiceResponse, Client, HttpService, Request
from tests.compare import assert_same_rows
from tests.rows import (
    make_document,
    make_df,
    make_observation,
    observations,
    make_response,
    responses,
)

ENDPOINT = "https://weather.invalid/current"
ACCESS_KEY = "made up/key"


def parse_query_params(request):
    return {
        name: values[0]
        for name, values in parse_qs(urlsplit(request.url).query).items()
    }


def weather(request):
    """Return 20 °C for any position, in the requested units."""
    params = parse_query_params(request)
    if params["appid"] != ACCESS_KEY or "lat" not in params:
        return ServiceResponse(400, "{}")
    temp = 20.0 if params["units"] == "metric" else 293.15
    return ServiceResponse(
        200,
        json.dumps(
            make_document(
                latitude=float(params["lat"]), longitude=float(params["lon"]), temp=temp
            )
        ),
    )


def logged(folder, service, request):
    """Record each call's start and end time in its own file, then delegate to ``service``."""
    start = time.time()
    time.sleep(0.05)
    Path(folder, f"{uuid.uuid4().hex}.call").write_text(f"{start} {time.time()}")
    return service(request)


def unreliable(request):
    """Simulate a connection error, authentication failure or rate limit, depending on the latitude."""
    latitude = float(parse_query_params(request)["lat"])
    if latitude == 0:
        raise ConnectionError(f"no route to {request.url}")
    if latitude == 1:
        return ServiceResponse(401, f"unknown key {ACCESS_KEY}")
    return ServiceResponse(429, "") if request.attempt < latitude else weather(request)


def crashing(folder, request):
    """Simulate executor loss by killing the worker process on the first request for latitude 3."""
    if (
        float(parse_query_params(request)["lat"]) == 3
        and not Path(folder, "crashed").exists()
    ):
        Path(folder, "crashed").touch()
        os._exit(1)
    return weather(request)


def places(spark, *latitudes):
    return make_df(
        spark,
        [
            {"place_id": place_id, "lat": lat, "lon": 2.0}
            for place_id, lat in enumerate(latitudes)
        ],
        LOCATION_SCHEMA,
    )


def test_polls_each_location_once_with_bounded_concurrency(spark, tmp_path):
    client = Client(
        ENDPOINT, ACCESS_KEY, partial(logged, tmp_path, weather), tasks=2, threads=2
    )
    landed_df = poll(default_locations(spark), client, str(tmp_path / "landing"))
    assert landed_df.count() == 20
    assert [row.city for row in landed_df.orderBy("ingest_seq").collect()][::19] == [
        "New York",
        "Riyadh",
    ]
    calls = [
        tuple(map(float, file.read_text().split())) for file in tmp_path.glob("*.call")
    ]
    assert len(calls) == 20
    assert (
        2
        <= max(
            sum(start <= timestamp < end for start, end in calls)
            for timestamp, _ in calls
        )
        <= 4
    )


def test_retries_only_transient_errors_and_never_stores_access_key(
    spark, table, tmp_path, monkeypatch
):
    retry_delays = []
    notifications = table("notifications", NOTIFICATIONS)
    client = Client(
        ENDPOINT,
        ACCESS_KEY,
        partial(logged, tmp_path, unreliable),
        attempts=3,
        pause=7.5,
    )
    original_sleep = time.sleep
    monkeypatch.setattr(
        time,
        "sleep",
        lambda seconds: (
            retry_delays.append(seconds) if seconds == 7.5 else original_sleep(seconds)
        ),
    )
    landed_df = poll(
        places(spark, 0.0, 1.0, 2.0, 9.0),
        client,
        str(tmp_path / "landing"),
        notifications,
    )
    expected = [
        (0, 3, "gave_up", None),
        (1, 1, "refused", 401),
        (2, 2, "fetched", 200),
        (3, 3, "gave_up", 429),
    ]
    assert_same_rows(
        landed_df.select("place_id", "attempts", "outcome", "http_status"), expected
    )
    assert_same_rows(notifications.read().select("place_id"), [(0,), (1,), (3,)])
    assert len(list(tmp_path.glob("*.call"))) == 9 and retry_delays == [7.5, 7.5]
    assert (
        "made" not in f"{landed_df.collect()} {notifications.read().collect()} {client}"
    )


def test_location_without_coordinates_does_not_fail_the_poll(spark, tmp_path):
    landed_df = poll(
        places(spark, None, 5.0),
        Client(ENDPOINT, ACCESS_KEY, weather),
        str(tmp_path / "landing"),
    )
    assert_same_rows(
        landed_df.select("place_id", "outcome"), [(0, "refused"), (1, "fetched")]
    )


def test_task_failure_does_not_drop_or_duplicate_rows(spark, tmp_path):
    client = Client(ENDPOINT, ACCESS_KEY, partial(crashing, tmp_path), tasks=2)
    landed_df = poll(
        places(spark, *map(float, range(8))), client, str(tmp_path / "landing")
    )
    assert (tmp_path / "crashed").exists()
    assert_same_rows(
        landed_df.select("place_id", "outcome"),
        [(place_id, "fetched") for place_id in range(8)],
    )


def test_ingest_seq_increases_across_runs(spark, tmp_path):
    for latitudes in ([1.0, 2.0], [1.0]):
        poll(
            places(spark, *latitudes),
            Client(ENDPOINT, ACCESS_KEY, weather),
            str(tmp_path / "landing"),
        )
    landed_rows = (
        read_response_files(spark, str(tmp_path / "landing"))
        .orderBy("ingest_seq")
        .collect()
    )
    assert [(row.run_id, row.place_id) for row in landed_rows] == [
        (1, 0),
        (1, 1),
        (2, 0),
    ]


@pytest.mark.parametrize(
    ("units", "options", "expected"),
    [
        ("standard", {}, 20.0),
        ("metric", {}, 20.0),
        ("standard", {"temp_unit": "celsius"}, 20.0),
        ("metric", {"as_received": True}, -253.15),
    ],
)
def test_end_to_end_run_converts_from_requested_units(
    spark, table, tmp_path, units, options, expected
):
    store = table("observations", OBSERVATIONS)
    summary = table("summary", SUMMARY)
    client = Client(ENDPOINT, ACCESS_KEY, weather, units=units)
    poll_and_summarize(
        default_locations(spark),
        client,
        str(tmp_path / "landing"),
        store,
        summary,
        **options,
    )
    assert store.read().count() == 20
    assert_same_rows(summary.read().select("avg_temp_celsius"), [(expected,)])


def test_metric_run_is_recorded_and_preserves_historical_means(spark, table, tmp_path):
    store = table("observations", OBSERVATIONS)
    summary = table("summary", SUMMARY)
    landing_path = str(tmp_path / "landing")
    store.replace(observations(spark, make_observation(dt=0, temp=283.15)))
    client = Client(ENDPOINT, ACCESS_KEY, weather, units="metric")
    poll_and_summarize(places(spark, 1.0), client, landing_path, store, summary)
    assert_same_rows(
        summary.read().selectExpr("year(day)", "avg_temp_celsius"),
        [(1970, 10.0), (2024, 20.0)],
    )
    runs_df = read_parquet(spark, f"{landing_path}-runs", RUN_SCHEMA)
    assert_same_rows(
        runs_df.selectExpr("run_id", "started_at IS NOT NULL", "units"),
        [(1, True, "metric")],
    )
    assert (
        compute_unit_aware_daily_means(
            read_response_files(spark, landing_path), runs_df
        )
        .first()
        .avg_temp_celsius
        == 20.0
    )


def test_live_poll_uses_session_config_and_reads_no_recorded_responses(
    spark, tmp_path, monkeypatch
):
    places(spark, 1.0, 2.0).write.parquet(str(tmp_path / "poll_locations.parquet"))
    session, clients = spark.newSession(), []
    session.conf.set(polling.ENDPOINT_SETTING, ENDPOINT)
    session.conf.set("spark.skyledger.threads", "9")
    monkeypatch.setenv("SKYLEDGER_ACCESS_KEY", ACCESS_KEY)

    def make_client(*args, **kwargs):
        clients.append(Client(*args, weather, **kwargs))
        return clients[-1]

    monkeypatch.setattr(polling, "Client", make_client)
    summary_df = polling.poll_live_service(session, str(tmp_path))
    assert_same_rows(summary_df.select("avg_temp_celsius", "live"), [(20.0, True)])
    assert clients == [Client(ENDPOINT, ACCESS_KEY, weather, threads=9, attempts=3)]


def test_replay_ingests_latest_responses_without_sending_requests(
    spark, tmp_path, monkeypatch
):
    locations_df = make_df(
        spark, [{"place_id": place_id} for place_id in range(1, 6)], LOCATION_SCHEMA
    )
    locations_df.write.parquet(str(tmp_path / "poll_locations.parquet"))
    # Synthetic data: places 2 and 3 share a key, 4's latest request failed, 5 has no response and 6 is not listed.
    recorded_df = responses(
        spark,
        make_response(1, make_document(latitude=1.0, temp=253.15), place_id=1),
        make_response(2, make_document(latitude=1.0, temp=283.15), place_id=1),
        make_response(3, make_document(latitude=2.0, temp=303.15), place_id=3),
        make_response(4, make_document(latitude=2.0, temp=253.15), place_id=2),
        make_response(5, make_document(latitude=4.0, temp=253.15), place_id=4),
        make_response(6, place_id=4, http_status=None, body=None, error="timed out"),
        make_response(7, make_document(latitude=6.0, temp=253.15), place_id=6),
    )
    recorded_df.write.parquet(str(tmp_path / "poll_responses.parquet"))
    monkeypatch.setattr(
        "skyledger.jobs.poll.fetch",
        lambda *_: pytest.fail("a rehearsal has nobody to ask"),
    )
    summary_df = polling.poll_live_service(spark, str(tmp_path))
    assert_same_rows(summary_df.select("avg_temp_celsius", "live"), [(20.0, False)])


class FakeHttpResponse(io.BytesIO):
    headers = Message()

    def __init__(self, status=200, text=""):
        super().__init__(text.encode())
        self.status = status


@pytest.fixture
def wire(monkeypatch):
    """Patch ``HTTPSConnection`` with a fake that returns the queued ``replies`` in order and logs its calls."""

    class FakeConnection:
        replies, log = [], []

        def __init__(self, host, timeout):
            self.log.append(f"open {host} {timeout}")

        def request(self, method, target):
            self.log.append(f"{method} {target}")

        def getresponse(self):
            if isinstance(response := self.replies.pop(0), Exception):
                raise response
            return response

        def close(self):
            self.log.append("close")

    monkeypatch.setenv("no_proxy", "*")
    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    return FakeConnection


def test_reuses_connection_after_success_or_http_error_until_reset(wire):
    wire.replies += [
        FakeHttpResponse(200, "é"),
        FakeHttpResponse(503, "later"),
        ConnectionResetError(),
        FakeHttpResponse(200, "again"),
    ]
    service = HttpService()
    results = [service(Request(f"{ENDPOINT}?n={index}", 3)) for index in range(3)]
    assert results == [
        ServiceResponse(200, "é"),
        ServiceResponse(503, "later"),
        ServiceResponse(200, "again"),
    ]
    open_call = "open weather.invalid 3"
    request_calls = [f"GET /current?n={index}" for index in range(3)]
    assert wire.log == [open_call, *request_calls, "close", open_call, request_calls[2]]


def test_endless_response_body_times_out(wire):
    class EndlessHttpResponse(FakeHttpResponse):
        def read1(self, _):
            time.sleep(0.01)
            return b" "

    wire.replies.append(EndlessHttpResponse())
    assert Client(ENDPOINT, ACCESS_KEY, timeout=0.05).ask(ENDPOINT) == ServiceResponse(
        error="no whole answer in 0.05 s"
    )
