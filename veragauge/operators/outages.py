"""Detect outages: periods in which a model was served by the fallback endpoint.

An outage ends when no fallback request follows within the session gap. Requests are pre-aggregated
into tumbling windows (slots) of that length, since a slot cannot span two outages. The number of
slots per model and day is bounded regardless of traffic, so a standard window can sessionize them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUTAGE_GAP = "30 minutes"


def fallback_requests(responses: DataFrame, gap: str = OUTAGE_GAP) -> DataFrame:
    """Return the requests routed to the fallback, each with the start of its time ``slot``."""
    fallbacks = responses.filter("NOT source_used").withColumn(
        "slot", F.window("received_at", gap)
    )
    failed = F.col("call_error").isNotNull().alias("failed")
    slot = F.col("slot.start").alias("slot")
    return fallbacks.select("request_id", "model", "received_at", failed, slot)


def count_requests_per_slot(requests: DataFrame) -> DataFrame:
    """Aggregate deduplicated :func:`fallback_requests` to one row per model and slot."""
    return requests.groupBy("model", "slot").agg(
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
        F.count("*").alias("requests"),
        F.count_if("failed").alias("failed_calls"),
    )


def fallback_slots(responses: DataFrame, gap: str = OUTAGE_GAP) -> DataFrame:
    """Count distinct fallback requests per model and time slot."""
    return count_requests_per_slot(
        fallback_requests(responses, gap).dropDuplicates(["request_id"])
    )


def sessionize_slots(slots: DataFrame, gap: str = OUTAGE_GAP) -> DataFrame:
    """Merge a model's slots whose requests are at most ``gap`` apart into one row per outage."""
    window = Window.partitionBy("model").orderBy("started_at")
    session_expiry = F.lag("ended_at").over(window) + F.expr(f"INTERVAL {gap}")
    return (
        slots.withColumn("begins", F.col("started_at") > session_expiry)
        .withColumn("outage", F.count_if("begins").over(window))
        .groupBy("model", "outage")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.sum("failed_calls").alias("failed_calls"),
        )
        .drop("outage")
    )
