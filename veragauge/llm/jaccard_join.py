"""An exact n-gram Jaccard self-join, implemented as a blocked sparse matrix product.

Multiplying the document-by-n-gram incidence matrix by its transpose gives the overlap of every
document pair. Only tiles that can contain a link (a pair that meets the threshold) are computed:
rows are bucketed by their ``leaders`` (see ``incidence``), and large buckets are split into blocks
of bounded size. Each tile sums overlaps and drops pairs below the minimum for their set sizes.

Counting or listing links requires every tile, so it is quadratic in the size of a near-duplicate
group. Finding only the connected components is cheaper: adjacent blocks are multiplied first, and
rows already known to be connected are not compared again.

Text is split on ASCII whitespace, A to Z are lower-cased, and words are compared by 64-bit hash. A
document's set is its distinct n-grams. A text shorter than n words is a single n-gram; a null or
blank text has an empty set and no links. The threshold is inclusive.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veragauge.llm.arrays import (
    RaggedArray,
    bounded_slices,
    concat_ranges,
    find_run_offsets,
)
from veragauge.llm.components import connected_components
from veragauge.llm.incidence import IncidenceMatrix, build_incidence
from veragauge.llm.tasks import map_groups, match_documents
from veragauge.operators.grouping import broadcast_if_small
from veragauge.scratch import materialize

# A column that covers more than this fraction of a tile is cheaper to multiply as a dense panel.
_DENSITY_THRESHOLD = 1 / 256
_PANEL_COLUMNS = 512
_PRODUCT_BATCH_SIZE = 2**20

_PAIR_SCHEMA = "one long, other long, overlap long, jaccard double"
_STAR_EDGE_SCHEMA = "row long, hub long, links long"


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity and partitioning settings. ``block_rows`` and ``part_entries`` never affect results.

    Attributes:
        width: Words per n-gram.
        threshold: Minimum Jaccard similarity for two documents to be linked.
        block_rows: Average number of rows per side of a tile.
        part_entries: Average number of matrix entries a task holds at a time.
    """

    width: int = 5
    threshold: float = 0.75
    block_rows: int = 1024
    part_entries: int = 2**20

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.block_rows, self.part_entries) < 1
        ):
            raise ValueError(
                f"The threshold must be in (0, 1] and all sizes positive: {self}"
            )

    @property
    def bound(self) -> Fraction:
        """The threshold as a fraction, so comparisons can use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)


class _TileLinks(NamedTuple):
    """The linked pairs of one tile, as indices into its ``rows``."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


def find_near_duplicate_groups(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, including its own,
    and ``n_links`` is the number of other rows linked to it. Links are counted per tile without
    emitting pairs. Duplicate rows count as separate copies. Rows with a null id are included; their
    ``component_id`` is null only if every id in the component is null.
    """
    matrix = build_incidence(documents, config.width, config.bound, config.part_entries)
    star_edges = materialize(
        _multiply_tiles(
            _build_all_tiles(matrix, config),
            config,
            _links_to_star_edges,
            _STAR_EDGE_SCHEMA,
        )
    )
    link_counts = star_edges.groupBy("row").agg(F.sum("links").alias("links"))
    sets = _get_linked_sets(
        matrix, connected_components(star_edges.select("row", "hub"))
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    sets = sets.join(link_counts, "row", "left").withColumn("n_links", n_links)
    sets = materialize(sets.select("set_key", "first_id", "root", "n_links"))
    component_ids = materialize(
        sets.groupBy("root").agg(F.min("first_id").alias("name"))
    )
    labelled = matrix.documents.join(broadcast_if_small(sets), "set_key", "left")
    labelled = labelled.join(broadcast_if_small(component_ids), "root", "left").fillna(
        {"n_links": 0}
    )
    component_id = F.coalesce("name", "doc_id").alias("component_id")
    return labelled.select("doc_id", "n_shingles", component_id, "n_links")


def find_similar_pairs(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find similar pairs of distinct sets and map each document to its set's representative.

    Returns ``left_id, right_id, overlap, jaccard`` and ``doc_id, representative_id``. A set is
    represented by its smallest document id; a document with an empty set represents itself.
    """
    matrix = build_incidence(documents, config.width, config.bound, config.part_entries)
    pairs = _multiply_tiles(
        _build_all_tiles(matrix, config), config, _links_to_pairs, _PAIR_SCHEMA
    )
    for side in ("one", "other"):
        ids = matrix.sets.select(
            F.col("row").alias(side), F.col("first_id").alias(f"{side}_id")
        )
        pairs = pairs.join(broadcast_if_small(ids), side)
    sorted_ids = F.array_sort(F.array("one_id", "other_id"))
    pairs = pairs.select(
        sorted_ids[0].alias("left_id"),
        sorted_ids[1].alias("right_id"),
        "overlap",
        "jaccard",
    )
    members = matrix.documents.join(broadcast_if_small(matrix.sets), "set_key", "left")
    representative = F.coalesce("first_id", "doc_id").alias("representative_id")
    return pairs, members.select("doc_id", representative)


def drop_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    Null ids sort last, and ties are broken by text hash. Exact duplicate rows are reduced to one.
    Null and blank texts have no links, so they are all kept.
    """
    matrix = build_incidence(documents, config.width, config.bound, config.part_entries)
    sets = materialize(
        _get_linked_sets(matrix, _find_component_roots(matrix, config)).select(
            "set_key", "root"
        )
    )
    linked = matrix.documents.join(broadcast_if_small(sets), "set_key")
    linked = materialize(linked.groupBy("root", "doc_id", "text_key").count())
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    representatives = materialize(
        linked.groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    linked = linked.join(broadcast_if_small(representatives), "root")
    linked = linked.withColumn("stays", sort_key == F.col("first"))
    duplicates = linked.filter(~F.col("stays") | (F.col("count") > 1))
    duplicates = materialize(duplicates.select("doc_id", "text_key", "stays"))
    repeated_docs = match_documents(documents, duplicates.filter("stays"), "left_semi")
    unique_docs = match_documents(documents, duplicates, "left_anti")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _get_linked_sets(matrix: IncidenceMatrix, roots: DataFrame) -> DataFrame:
    """Return the sets that have a link or multiple documents, with their component's ``root`` row."""
    sets = matrix.sets.join(roots.withColumnRenamed("node", "row"), "row", "left")
    sets = sets.filter(F.col("root").isNotNull() | (F.col("copies") > 1))
    return sets.withColumn("root", F.coalesce("root", "row"))


def _find_component_roots(
    matrix: IncidenceMatrix, config: JaccardJoinConfig
) -> DataFrame:
    """Find the rows' connected components, skipping tiles whose rows are already connected."""
    members = _assign_blocks(_explode_bucket_members(matrix), config)
    block_id = F.col("own")
    num_blocks = F.col("blocks")
    adjacent_blocks = F.array_distinct(
        F.array(
            block_id, F.pmod(block_id - 1, num_blocks), F.pmod(block_id + 1, num_blocks)
        )
    )
    star_edges = _multiply_tiles(
        members.withColumn("facing", adjacent_blocks),
        config,
        _links_to_star_edges,
        _STAR_EDGE_SCHEMA,
    )
    roots = connected_components(star_edges.select("row", "hub"))

    # The adjacent-block pass already covers every tile of buckets with up to three blocks.
    large_buckets = members.filter(num_blocks > 3).drop("own", "blocks")
    if large_buckets.isEmpty():
        return roots
    large_buckets = large_buckets.join(
        roots.withColumnRenamed("node", "row"), "row", "left"
    )
    star_edges = _multiply_tiles(
        _build_cross_component_tiles(large_buckets, config),
        config,
        _links_to_star_edges,
        _STAR_EDGE_SCHEMA,
    )
    return connected_components(star_edges.select("row", "hub").union(roots))


def _explode_bucket_members(matrix: IncidenceMatrix) -> DataFrame:
    return matrix.rows.withColumn("leader", F.explode("leaders"))


def _block_count(config: JaccardJoinConfig, condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks the rows matching ``condition`` need."""
    num_rows = F.count_if(condition)
    num_entries = F.sum(F.when(condition, F.octet_length("columns") / 8))
    required_blocks = F.greatest(
        num_rows / config.block_rows, 2 * num_entries / config.part_entries
    )
    return F.least(F.ceil(required_blocks), num_rows)


def _assign_blocks(members: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Drop single-row buckets and add the block count (``blocks``) and each row's block id (``own``)."""
    num_blocks = _block_count(config, F.lit(True)).alias("blocks")
    buckets = members.groupBy("leader").agg(F.count("*").alias("members"), num_blocks)
    buckets = materialize(buckets.filter(F.col("members") > 1).drop("members"))
    bucketed_rows = members.join(broadcast_if_small(buckets), "leader")
    return bucketed_rows.withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")))


def _build_all_tiles(matrix: IncidenceMatrix, config: JaccardJoinConfig) -> DataFrame:
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    return _assign_blocks(_explode_bucket_members(matrix), config).withColumn(
        "facing", all_blocks
    )


def _build_cross_component_tiles(
    members: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Assign rows outside a bucket's largest component to separate blocks, paired with every block."""
    component_sizes = members.dropna(subset="root").groupBy("leader", "root").count()
    largest = component_sizes.groupBy("leader").agg(
        F.max_by("root", "count").alias("largest")
    )
    members = members.join(broadcast_if_small(materialize(largest)), "leader", "left")
    in_largest = (F.col("root") == F.col("largest")).eqNullSafe(True)
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    buckets = members.groupBy("leader").agg(
        _block_count(config, ~in_largest).alias("outer"),
        _block_count(config, in_largest).alias("inner"),
    )
    members = members.join(
        broadcast_if_small(materialize(buckets.filter(num_outer > 0))), "leader"
    )
    row_hash = F.xxhash64("row")
    block_id = F.when(in_largest, num_outer + F.pmod(row_hash, num_inner)).otherwise(
        F.pmod(row_hash, num_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return members.withColumns({"own": block_id, "facing": paired_blocks})


def _multiply_tiles(
    members: DataFrame,
    config: JaccardJoinConfig,
    format_links: Callable[[_TileLinks], pa.Table],
    schema: str,
) -> DataFrame:
    """Multiply each row's ``own`` block by its ``facing`` blocks and apply ``format_links`` per tile."""
    tiles = members.withColumn("facing", F.explode("facing")).select(
        "leader",
        F.least("own", "facing").alias("low"),
        F.greatest("own", "facing").alias("high"),
        *("own", "row", "size", "copies", "columns", "weights"),
        F.filter("leaders", lambda bucket_key: bucket_key < F.col("leader")).alias(
            "earlier"
        ),
    )
    return map_groups(
        tiles,
        ["leader", "low", "high"],
        lambda tile: format_links(_find_tile_links(tile, config.bound)),
        schema,
    )


def _find_tile_links(tile: pa.Table, threshold: Fraction) -> _TileLinks:
    """Find the links between a tile's two blocks, or within the single block of a diagonal tile.

    A pair that shares multiple buckets is emitted only in the bucket with the smallest key.
    """
    tile = tile.sort_by("own")
    block_ids = tile["own"].to_numpy()
    sizes = tile["size"].to_numpy()
    left_end = np.searchsorted(block_ids, tile["low"][0].as_py(), "right")
    right_start = np.searchsorted(block_ids, tile["high"][0].as_py())

    columns = RaggedArray.from_binary(tile["columns"], np.int64)
    weights = RaggedArray.from_binary(tile["weights"], np.int64).values
    overlap = _weighted_overlap_matrix(columns, weights, left_end, right_start)
    # overlap / (a + b - overlap) >= t is equivalent to overlap >= (a + b) * t / (1 + t).
    scaled_min_overlap = (
        np.add.outer(sizes[:left_end], sizes[right_start:]) * threshold.numerator
    )
    is_linked = np.triu(
        overlap * (threshold.numerator + threshold.denominator) >= scaled_min_overlap,
        1 - right_start,
    )

    earlier_keys = pc.list_flatten(tile["earlier"]).to_numpy()
    if len(earlier_keys) and is_linked.any():
        earlier_buckets = RaggedArray.from_lengths(
            earlier_keys, pc.list_value_length(tile["earlier"]).to_numpy()
        )
        is_linked &= (
            _weighted_overlap_matrix(
                earlier_buckets, np.ones_like(earlier_keys), left_end, right_start
            )
            == 0
        )
    left, right = np.nonzero(is_linked)
    return _TileLinks(tile, left, right + right_start, overlap[is_linked])


def _weighted_overlap_matrix(
    rows: RaggedArray, weights: np.ndarray, left_end: int, right_start: int
) -> np.ndarray:
    """Sum the weights of the columns shared by each pair from ``rows[:left_end]`` and
    ``rows[right_start:]``, accumulating one outer product per column."""
    shape = left_end, len(rows.lengths) - right_start
    order = np.argsort(rows.values, kind="stable")
    postings = RaggedArray(rows.owners()[order], find_run_offsets(rows.values[order]))
    weights = weights[order]
    row, column = postings.values, postings.owners()
    left_counts = np.bincount(column[row < left_end], minlength=len(postings.lengths))
    right_counts = np.bincount(
        column[row >= right_start], minlength=len(postings.lengths)
    )
    is_dense = left_counts * right_counts > _DENSITY_THRESHOLD * shape[0] * shape[1]
    product = np.zeros(shape)

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        panel_columns = dense_columns[start : start + _PANEL_COLUMNS]
        entries = postings.take(panel_columns)
        panel = np.zeros((len(rows.lengths), len(panel_columns)))
        panel[entries.values, entries.owners()] = 1
        product += (
            panel[:left_end] * weights[postings.offsets[panel_columns]]
        ) @ panel[right_start:].T

    sparse_entries = np.flatnonzero((row < left_end) & ~is_dense[column])
    for batch_slice in bounded_slices(
        right_counts[column[sparse_entries]], _PRODUCT_BATCH_SIZE
    ):
        left_idx = sparse_entries[batch_slice]
        match_counts = right_counts[column[left_idx]]
        right_idx = concat_ranges(
            postings.offsets[column[left_idx] + 1] - match_counts, match_counts
        )
        flat_idx = (
            np.repeat(row[left_idx], match_counts) * shape[1]
            + row[right_idx]
            - right_start
        )
        sums = np.bincount(
            flat_idx, np.repeat(weights[left_idx], match_counts), product.size
        )
        product += sums.reshape(shape)
    return product.astype(np.int64)


def _links_to_pairs(links: _TileLinks) -> pa.Table:
    row_ids = links.rows["row"].to_numpy()
    sizes = links.rows["size"].to_numpy()
    union_sizes = sizes[links.left] + sizes[links.right] - links.overlap
    pair_ids = {"one": row_ids[links.left], "other": row_ids[links.right]}
    return pa.table(
        {**pair_ids, "overlap": links.overlap, "jaccard": links.overlap / union_sizes}
    )


def _links_to_star_edges(links: _TileLinks) -> pa.Table:
    """Return each linked row's component root (``hub``) and linked document count within this tile."""
    row_ids = links.rows["row"].to_numpy()
    copies = links.rows["copies"].to_numpy()
    degree = np.bincount(links.left, copies[links.right], len(row_ids))
    degree += np.bincount(links.right, copies[links.left], len(row_ids))

    id_order = np.argsort(row_ids)
    rank = np.argsort(id_order)
    parent = np.arange(len(row_ids))
    src, dst = rank[links.left], rank[links.right]
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    star_edges = {
        "row": row_ids,
        "hub": row_ids[id_order[parent[rank]]],
        "links": degree.astype(np.int64),
    }
    return pa.table(star_edges).filter(degree > 0)
