"""Batch inference. Answers cannot be reproduced, so every outcome is stored before it is used."""

import math
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veragauge.functions.months import utc_now
from veragauge.operators import prompts
from veragauge.operators.inference import Endpoints, call_endpoints
from veragauge.scratch import materialize
from veragauge.sources.tables import StoredTable
from veragauge.sources.warehouse import Warehouse

_WAVES_PER_MERGE = 64


@dataclass(frozen=True)
class Pace:
    """How many calls are made at once, and how much work a stop can lose.

    Attributes:
        tasks: The tasks that call at the same time; by default one per core.
        concurrency: The calls that each task keeps in flight. Above 1, endpoints must be
            thread-safe.
        commit_calls: Answers are stored after about so many calls per task.
        commit_seconds: If endpoints are so fast that those calls take less than this, more calls
            are stored together, so that storing does not dominate. With 0 they never are.
    """

    tasks: int | None = None
    concurrency: int = 8
    commit_calls: int = 200
    commit_seconds: float = 60


def generate_responses(
    responses: StoredTable,
    requests: DataFrame,
    endpoints: Endpoints,
    pace: Pace = Pace(),
) -> DataFrame:
    """Answer the ``requests`` whose ``request_id`` is not stored yet, and return the whole table.

    Requests go out in waves that are stored one by one, so a stop loses at most the wave under way.
    """
    tasks = pace.tasks or requests.sparkSession.sparkContext.defaultParallelism
    unanswered = responses.unseen(requests, ["request_id"])
    lots = max(math.ceil(unanswered.count() / (tasks * pace.commit_calls)), 1)
    dealt = unanswered.withColumn("lot", F.pmod(F.xxhash64("request_id"), F.lit(lots)))
    # Stored in order, so that a wave's scan skips the other lots.
    pending = materialize(dealt.orderBy("lot"))
    done = 0
    step = 1
    while done < lots:
        began = time.monotonic()
        due = pending.filter(F.col("lot").between(done, done + step - 1)).drop("lot")
        answered = call_endpoints(
            due.repartition(tasks, "request_id"), endpoints, pace.concurrency
        )
        responses.append(answered.withColumn("received_at", utc_now()))
        responses.compact(above=_WAVES_PER_MERGE * tasks)
        done += step
        step = max(int(step * pace.commit_seconds / (time.monotonic() - began)), 1)
    return responses.read()


def generate_price_responses(
    warehouse: Warehouse,
    specs: DataFrame,
    endpoints: Endpoints,
    template: str = prompts.PRICE_TEMPLATE,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ask for the price series in ``specs``; the stored ``price_responses`` are ready to ingest."""
    requests = prompts.price_requests(specs, template).drop(
        "expected_months", "month_count"
    )
    return generate_responses(
        warehouse.table("price_responses"), requests, endpoints, pace
    )


def generate_review_responses(
    warehouse: Warehouse,
    movies: DataFrame,
    registry: DataFrame,
    endpoints: Endpoints,
    template: str = prompts.REVIEW_TEMPLATE,
    pace: Pace = Pace(),
    base_seed: int = 42,
) -> DataFrame:
    """Ask each review model about each film; the stored ``review_responses`` are ready to ingest.

    Requests get their ids from the ``review_requests`` table, so they keep them when films or
    models are added. The draws for one film and model form a batch.
    """
    key = ["movie_title", "model", "draw", "seed"]
    wanted = prompts.review_requests(movies, registry, template, base_seed=base_seed)
    wanted = wanted.withColumn(
        "batch_id", F.xxhash64(F.lit(base_seed), "movie_title", "model")
    )
    requests = warehouse.table("review_requests")
    requests.append_numbered(requests.unseen(wanted, key), "request_id", key)
    return generate_responses(
        warehouse.table("review_responses"), requests.read(), endpoints, pace
    )
