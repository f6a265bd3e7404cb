"""Partition a corpus into evenly sized shards, co-locating linked documents.

Uses balanced label propagation (after Ugander and Backstrom, 2013). Linked documents are initially
hash-partitioned by id. Each pass uses a join to count every document's neighbours per shard and
proposes a move to a shard that holds more of them. Moves are accepted up to the target shard's free
capacity, prioritized by edge-cut reduction per byte. Finally, unlinked documents and the overflow
from oversized shards are distributed over the remaining capacity.

Only a few aggregates per shard are collected to the driver. Capacity checks, final placement and
slot numbering use range-partitioned running totals, so no single task processes an entire shard or
all neighbours of a high-degree node.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veragauge.llm.tasks import select_id_and_text, text_key
from veragauge.operators.grouping import broadcast_if_small, join_null_safe
from veragauge.operators.ordering import running_totals, with_position
from veragauge.scratch import materialize

# Storage overhead per row, excluding the text.
ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class ShardingConfig:
    """Number of ``shards`` and label propagation settings.

    Attributes:
        passes: Maximum number of propagation passes; stops early when no moves remain. The
            assignment is complete and balanced regardless; more passes only reduce the edge cut.
        slack: How far linked documents may exceed the target shard size during propagation, as a
            fraction of that size. Only matters if nearly all documents have links.
    """

    shards: int = 40
    passes: int = 20
    slack: float = 0.2

    def __post_init__(self):
        if self.shards < 1:
            raise ValueError(f"At least one shard is needed, not {self.shards}")


def assign_shards(
    documents: DataFrame,
    links: DataFrame | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Assign each row to a shard, returning ``doc_id, text_key, text_crc32, size, shard, slot``.

    ``size`` is the text's UTF-8 byte length (0 if null) plus :data:`ROW_OVERHEAD_BYTES`. Each
    shard's total size is within about one document of the mean. Slots are numbered from 0 in each
    shard, ordered by id hash. Groups of linked documents too large for one shard are split.

    Args:
        links: Two-column edge list of ids. Direction, duplicates, self-loops, nulls and unknown ids
            are ignored, and rows with the same id move together. Defaults to linking exact
            duplicate texts.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(content).cast("long") + ROW_OVERHEAD_BYTES
    checksum = F.crc32(content).alias("text_crc32")
    df = select_id_and_text(documents).select(
        "doc_id", text_key(), checksum, size.alias("size")
    )
    # Add a unique tiebreaker so that even identical rows can be sorted across multiple tasks.
    df = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
    total_size, mean_size = df.agg(F.sum("size"), F.avg("size")).first()
    target_size = (total_size or 0) / sharding.shards

    links = (_link_exact_duplicates(df) if links is None else links).toDF(
        "doc_id", "neighbour"
    )
    edges = links.union(links.select("neighbour", "doc_id")).filter(
        "doc_id != neighbour"
    )
    nodes, loads = _propagate_labels(
        df, materialize(edges.distinct()), target_size, sharding
    )
    node_shards = _unassign_overflow(nodes, loads, target_size).select(
        "doc_id", "anchor", "shard"
    )
    assigned = _assign_remaining_rows(
        df.join(broadcast_if_small(node_shards), "doc_id", "left"), mean_size, sharding
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "text_key", "serial"]
    numbered = with_position(
        assigned.select(*df.columns, "shard"), sort_keys, ["shard"]
    )
    return numbered.withColumn("slot", F.col("position") - 1).drop("serial", "position")


def write_shards(documents: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ``doc_id, text, slot`` to a new ``output_dir`` as Parquet, partitioned by shard."""
    texts = select_id_and_text(documents, text_key()).distinct()
    sharded = join_null_safe(assignment, texts, ["doc_id", "text_key"])
    sharded = sharded.select("doc_id", "text", "shard", "slot").repartitionByRange(
        "shard", "slot"
    )
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard"
    )


def _link_exact_duplicates(df: DataFrame) -> DataFrame:
    """Link each duplicate to the lowest id with the same text, as a star rather than all pairs."""
    content_keys = ["text_key", "size"]
    min_id = F.min("doc_id").alias("first")
    copy_count = F.count("*").alias("copies")
    groups = df.groupBy(*content_keys).agg(min_id, copy_count)
    groups = materialize(groups.filter(F.col("copies") > 1))
    return df.join(broadcast_if_small(groups), content_keys).select("doc_id", "first")


def _propagate_labels(
    df: DataFrame, edges: DataFrame, target_size: float, sharding: ShardingConfig
) -> tuple[DataFrame, list[int]]:
    """Run label propagation; return the linked ``doc_id, size, anchor, shard`` and shard loads.

    ``anchor`` is the smallest id among a document and its neighbours.
    """
    anchors = edges.groupBy("doc_id").agg(
        F.min(F.least("doc_id", "neighbour")).alias("anchor")
    )
    nodes = (
        df.groupBy("doc_id").agg(F.sum("size").alias("size")).join(anchors, "doc_id")
    )
    initial_shard = F.pmod(F.xxhash64("doc_id"), F.lit(sharding.shards)).cast("int")
    nodes = materialize(nodes.withColumn("shard", initial_shard))
    loads = _compute_shard_loads(nodes, sharding.shards)
    capacity = max(
        target_size, sum(loads) / sharding.shards + sharding.slack * target_size
    )

    # Each pass moves documents in one direction only (towards smaller or larger ids), so that two
    # neighbours never swap shards.
    to_smaller = False
    for _ in range(sharding.passes):
        free_bytes = [capacity - load for load in loads]
        proposals = materialize(_propose_moves(nodes, edges, F.lit(free_bytes)))
        demands = (
            proposals.groupBy("to_smaller", "target")
            .agg(F.sum("size").alias("bytes"))
            .collect()
        )
        if not demands:
            break
        if any(demand.to_smaller != to_smaller for demand in demands):
            to_smaller = not to_smaller
        moves = proposals.filter(F.col("to_smaller") == to_smaller)
        if any(
            d.to_smaller == to_smaller and d.bytes > free_bytes[d.target]
            for d in demands
        ):
            priority_order = [F.desc("gain_per_byte"), "doc_id"]
            moves = running_totals(
                moves, {"taken": F.col("size")}, priority_order, ["target"]
            )
            moves = moves.filter(F.col("taken") <= F.lit(free_bytes)[F.col("target")])
        joined = nodes.join(moves.select("doc_id", "target"), "doc_id", "left")
        nodes = materialize(
            joined.withColumn("shard", F.coalesce("target", "shard")).drop("target")
        )
        loads = _compute_shard_loads(nodes, sharding.shards)
    return nodes, loads


def _propose_moves(nodes: DataFrame, edges: DataFrame, free_bytes: Column) -> DataFrame:
    """Return each document's best ``target`` shard with capacity, if moving reduces the edge cut."""
    labels = nodes.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
    )
    votes = edges.join(broadcast_if_small(labels), "neighbour").groupBy(
        "doc_id", "target"
    )
    votes = votes.agg(F.count("*").alias("votes"), F.min("neighbour").alias("eldest"))
    is_current_shard = F.col("target") == F.col("shard")
    has_capacity = F.col("size") <= free_bytes[F.col("target")]
    candidate = F.struct((-F.col("votes")).alias("cost"), "eldest", "target")
    candidates = votes.join(nodes, "doc_id").groupBy("doc_id", "size")
    candidates = candidates.agg(
        F.sum(F.when(is_current_shard, F.col("votes")).otherwise(0)).alias(
            "votes_at_home"
        ),
        F.min(F.when(~is_current_shard & has_capacity, candidate)).alias("best"),
    )
    gain = -F.col("best.cost") - F.col("votes_at_home")
    return candidates.filter(gain > 0).select(
        "doc_id",
        "size",
        "best.target",
        (gain / F.col("size")).alias("gain_per_byte"),
        (F.col("best.eldest") < F.col("doc_id")).alias("to_smaller"),
    )


def _unassign_overflow(
    nodes: DataFrame, loads: Sequence[int], target_size: float
) -> DataFrame:
    """Set ``shard`` to null for nodes whose midpoint offset in the shard exceeds ``target_size``."""
    if max(loads) <= target_size:
        return nodes
    cumulative = running_totals(
        nodes, {"filled": F.col("size")}, ["anchor", "doc_id"], ["shard"]
    )
    within_target = F.col("filled") - F.col("size") / 2 <= target_size
    return materialize(
        cumulative.withColumn("shard", F.when(within_target, F.col("shard")))
    )


def _assign_remaining_rows(
    df: DataFrame, mean_size: float | None, sharding: ShardingConfig
) -> DataFrame:
    """Assign shards to unassigned rows: large rows first, then small rows to balance the loads."""
    df = materialize(df.withColumn("large", F.col("size") > (mean_size or 0)))
    assigned = df.filter(F.col("shard").isNotNull())
    sort_keys = [
        F.xxhash64(F.coalesce("anchor", "doc_id")),
        "doc_id",
        "text_key",
        "serial",
    ]
    unassigned = running_totals(
        df.filter(F.isnull("shard")), {"end": F.col("size")}, sort_keys, ["large"]
    )
    midpoint = F.col("end") - F.col("size") / 2
    for is_large in (True, False):
        batch = unassigned.filter(F.col("large") == is_large)
        batch_bytes = batch.agg(F.sum("size")).first()[0] or 0
        bounds = list(
            accumulate(
                _water_fill_allocation(
                    _compute_shard_loads(assigned, sharding.shards), batch_bytes
                )
            )
        )
        assigned_batch = batch.withColumn(
            "shard", _find_bucket(midpoint, bounds, 0, sharding.shards)
        )
        assigned = assigned.unionByName(assigned_batch.drop("end"))
    return assigned


def _compute_shard_loads(df: DataFrame, num_shards: int) -> list[int]:
    bytes_by_shard = dict(df.groupBy("shard").agg(F.sum("size")).collect())
    return [bytes_by_shard.get(shard, 0) for shard in range(num_shards)]


def _water_fill_allocation(loads: Sequence[int], num_bytes: int) -> list[float]:
    """Allocate ``num_bytes`` across shards by raising the least loaded to a common level."""
    cumulative_loads = accumulate(sorted(loads))
    level = min(
        (load + num_bytes) / count for count, load in enumerate(cumulative_loads, 1)
    )
    return [max(level - load, 0) for load in loads]


def _find_bucket(
    value: Column, upper_bounds: Sequence[float], start: int, stop: int
) -> Column:
    """Binary search ``upper_bounds[start:stop]`` for the index of the first bound above ``value``."""
    if stop - start == 1:
        return F.lit(start)
    mid = (start + stop) // 2
    left = _find_bucket(value, upper_bounds, start, mid)
    right = _find_bucket(value, upper_bounds, mid, stop)
    return F.when(value < upper_bounds[mid - 1], left).otherwise(right)
