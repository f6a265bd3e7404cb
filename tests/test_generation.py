"""Tests for batch inference using mock endpoints."""

import errno
import json
import threading
import uuid
from urllib.error import HTTPError, URLError

import pytest

from tests.support import SimulatedJobKill, assert_rows, stop_at_commit
from veragauge.jobs import generation
from veragauge.operators import prompts
from veragauge.operators.inference import Endpoints, call_endpoints
from veragauge.sources.inputs import read_table


def make_counting_endpoint(output_dir):
    """Create an endpoint that writes one marker file per call, prefixed with the request ID."""

    def endpoint(request):
        (output_dir / f"{request['request_id']}-{uuid.uuid4().hex}.call").touch()
        return json.dumps({"movie": request.get("movie_title"), "ratings": "4/5"})

    return Endpoints(endpoint)


def test_falls_back_only_on_connection_errors(spark):
    def primary(request):
        errors_by_id = {
            0: ConnectionRefusedError,
            1: ConnectionResetError,
            2: TimeoutError,
        }
        if request["id"] in errors_by_id:
            raise errors_by_id[request["id"]]
        return {3: "primary", 4: None, 5: chr(0xD800)}[request["id"]]

    def fallback(request):
        if request["id"] == 0:
            raise ConnectionError
        return "fallback"

    responses_df = call_endpoints(spark.range(6), Endpoints(primary, fallback))
    assert_rows(
        responses_df.drop("call_error"),
        [
            (0, None, False, "connection"),
            (1, "fallback", False, None),
            (2, None, True, "other"),
            (3, "primary", True, None),
            (4, None, True, "other"),
            (5, None, True, "other"),
        ],
    )


def make_chained_exception(cause: Exception) -> Exception:
    error = RuntimeError("the client's own error")
    error.__cause__ = cause
    return error


@pytest.mark.parametrize(
    ("error", "falls_back"),
    [
        (URLError(ConnectionRefusedError()), True),
        (
            make_chained_exception(
                OSError(make_chained_exception(ConnectionResetError()))
            ),
            True,
        ),
        (
            make_chained_exception(
                ExceptionGroup("tried all", [OSError(errno.EHOSTUNREACH, "no route")])
            ),
            True,
        ),
        (HTTPError("http://model.example", 400, "Bad Request", {}, None), False),
        (make_chained_exception(ValueError()), False),
    ],
)
def test_wrapped_connection_errors_trigger_fallback(error, falls_back):
    def primary(request):
        raise error

    assert (
        Endpoints(primary, lambda request: "fallback").ask({})["source_used"]
        != falls_back
    )


def test_calls_run_concurrently_within_a_task(spark):
    barriers = {}

    def endpoint(request):
        return str(
            barriers.setdefault("all four", threading.Barrier(4)).wait(timeout=20)
        )

    responses_df = call_endpoints(
        spark.range(4, numPartitions=1), Endpoints(endpoint), concurrency=4
    )
    assert_rows(responses_df.select("response"), zip("0123"))


def test_default_prompts_include_ingested_fields(spark, awkward_dir):
    tables = ("price_responses", "movies", "model_registry")
    specs_df, movies_df, registry_df = (
        read_table(spark, awkward_dir, name) for name in tables
    )
    assert (
        '"month": "YYYY-MM", "median_price_usd"'
        in prompts.price_requests(specs_df).first().prompt
    )
    assert '"ratings"' in prompts.review_requests(movies_df, registry_df).first().prompt


def test_restart_skips_committed_requests(spark, warehouse, tmp_path):
    requests_df = spark.range(40).toDF("request_id")
    table = warehouse.table("answers")

    def generate():
        endpoints = make_counting_endpoint(tmp_path)
        small_batch_config = generation.Pace(tasks=2, commit_calls=7, commit_seconds=0)
        generation.generate_responses(table, requests_df, endpoints, small_batch_config)

    with stop_at_commit("answers", skip=1), pytest.raises(SimulatedJobKill):
        generate()
    committed_ids = [row.request_id for row in table.read().collect()]
    generate()

    assert 0 < len(committed_ids) < 40
    assert all(
        len(list(tmp_path.glob(f"{request_id}-*.call"))) == 1
        for request_id in committed_ids
    )
    assert_rows(table.read().select("request_id"), zip(range(40)))
