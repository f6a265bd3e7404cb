"""Streaming queries that monitor data quality.

Late rows are never dropped, so state cannot be evicted. State that grows with the number of runs or
requests is therefore kept in stored tables, where each micro-batch accesses only the affected
partitions. Spark's state store holds only aggregates by model and area or day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veragauge.operators import accuracy, kpis, outages, ratings
from veragauge.operators.grouping import join_null_safe
from veragauge.operators.ordering import rank_by
from veragauge.rules import QUALITY_GATE
from veragauge.scratch import cached
from veragauge.sources.warehouse import Warehouse
from veragauge.streaming.runner import LiveTable, maintain

_SERIES_KEYS = ["run_id", "model", "area"]
_COUNTER_COLUMNS = ["total_records", "null_prices", "out_of_range", "valid_records"]


def watch_run_quality(
    warehouse: Warehouse, prices: DataFrame, every: str | None = None
) -> LiveTable:
    """Maintain ``run_alerts``: the series that fail the quality gate, removed once they pass.

    ``run_counters`` stores each series' counts and the id of the last batch applied, so a replayed
    batch is not double-counted.
    """
    template_df = kpis.run_quality(prices).drop("validity_rate_pct")
    alerts = warehouse.table("run_alerts", "run_id").create(
        template_df.drop("valid_records").schema
    )
    counters_schema = template_df.selectExpr("*", "0L AS batch").schema
    counters = warehouse.table("run_counters", "run_id").create(counters_schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            kpis.run_quality(batch_df).select(*_SERIES_KEYS, *_COUNTER_COLUMNS)
        ) as batch_counts_df:
            existing_df = counters.read(around=batch_counts_df, key="run_id")
            existing_df = existing_df.select(
                *_SERIES_KEYS, F.struct(*_COUNTER_COLUMNS, "batch").alias("old")
            )
            totals_df = join_null_safe(
                batch_counts_df, existing_df, _SERIES_KEYS, "left"
            ).selectExpr(
                *_SERIES_KEYS,
                *(
                    f"nvl(old.{c}, 0) + if(old.batch = {batch_id}, 0, {c}) AS {c}"
                    for c in _COUNTER_COLUMNS
                ),
                f"{batch_id} AS batch",
            )
            gate_status = F.expr(QUALITY_GATE.sql("valid_records", "total_records"))
            with cached(
                totals_df.withColumn("quality_gate", gate_status)
            ) as quality_df:
                counters.upsert(quality_df, _SERIES_KEYS)
                alerts.upsert(
                    quality_df, _SERIES_KEYS, keep=F.col("quality_gate") != "PASS"
                )

    return maintain(alerts, prices, process_batch, "append", every, [counters])


def monitor_model_accuracy(
    warehouse: Warehouse,
    prices: DataFrame,
    actual_prices: DataFrame,
    every: str | None = None,
) -> LiveTable:
    """Maintain ``area_leaderboard``: models ranked per area by MAPE against static ground truth."""

    def rank_models(totals_df: DataFrame) -> DataFrame:
        return rank_by(totals_df, "mape_pct", "area_rank", by=["area"])

    totals_df = accuracy.area_accuracy(prices, actual_prices)
    leaderboard = warehouse.table("area_leaderboard").create(
        rank_models(totals_df).schema
    )
    return maintain(
        leaderboard,
        totals_df,
        lambda batch_df, _: leaderboard.replace(rank_models(batch_df)),
        "complete",
        every,
    )


def watch_ratings(
    warehouse: Warehouse, reviews: DataFrame, every: str | None = None
) -> LiveTable:
    """Maintain ``rating_windows``: each model's ratings over one-week sliding windows.

    The state store holds daily totals, so a review is counted once rather than once per window.
    """
    daily_df = ratings.daily_totals(reviews)
    table = warehouse.table("rating_windows").create(
        ratings.rating_windows(daily_df).schema
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(ratings.rating_windows(batch_df))

    return maintain(table, daily_df, process_batch, "complete", every)


def watch_fallback_outages(
    warehouse: Warehouse, answers: DataFrame, every: str | None = None
) -> LiveTable:
    """Maintain ``fallback_outages``: the periods in which a model was served by the fallback.

    ``fallback_requests`` stores deduplicated requests and ``fallback_slots`` their counts per time
    slot. Each batch recomputes the affected slots, so replays are idempotent and a late request can
    still merge two outages. Only changed outages are written.
    """
    slot_keys = ["model", "slot"]
    outage_keys = ["model", "started_at"]
    request_stream = outages.fallback_requests(answers)
    template_df = outages.count_requests_per_slot(request_stream)
    requests = warehouse.table("fallback_requests", "slot").create(
        request_stream.schema
    )
    slots = warehouse.table("fallback_slots", "slot").create(template_df.schema)
    table = warehouse.table("fallback_outages", "started_at")
    table.create(outages.sessionize_slots(template_df).schema)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.dropDuplicates(["request_id"])) as deduped_df:
            requests.append(requests.unseen(deduped_df, ["request_id"]))
            affected_slots_df = deduped_df.select(*slot_keys).distinct()
            slot_requests_df = join_null_safe(
                requests.read(affected_slots_df, "slot"),
                affected_slots_df,
                slot_keys,
                "left_semi",
            )
            slots.upsert(outages.count_requests_per_slot(slot_requests_df), slot_keys)
        with cached(outages.sessionize_slots(slots.read())) as current_df:
            superseded_df = join_null_safe(
                table.read(), current_df.select(*outage_keys), outage_keys, "left_anti"
            )
            changes_df = current_df.unionByName(
                superseded_df.withColumn("requests", F.lit(0))
            )
            table.upsert(changes_df, outage_keys, keep=F.col("requests") > 0)

    return maintain(
        table, request_stream, process_batch, "append", every, [requests, slots]
    )
