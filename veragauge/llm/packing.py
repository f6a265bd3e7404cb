"""Pack tokenized documents into training sequences of several allowed lengths.

Uses best-fit decreasing bin packing with variable bin sizes and costs. Pieces are placed longest
first, each in the open sequence with the tightest fit. If none has room, a new sequence is opened
at the length with the lowest cost per token that fits the piece. Finally, every sequence is
downsized to the cheapest length that fits its contents.

A document is split only if it exceeds the maximum sequence length. Pieces are hash-partitioned into
pools of thousands of sequences, which are packed in parallel; this also mixes the sources.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veragauge.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from veragauge.llm.tasks import (
    MEGABYTE,
    sanitize_utf8,
    select_id_and_text,
    map_batches,
    map_groups,
    text_bytes,
    text_chunks,
    text_key,
)
from veragauge.llm.tokenizer import Tokenizer

_POOLS_PER_TASK = 8

_PIECE_SCHEMA = "doc_id long, text_key long, repeat long, start long, tokens binary"
_SEQUENCE_SCHEMA = (
    "sequence_id long, capacity int, n_tokens int, doc_ids array<long>, doc_starts array<long>, "
    "piece_lengths array<int>, token_ids array<int>"
)


def sequence_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_span: float = 32768,
) -> dict[int, float]:
    """Return the training cost, in tokens, of one sequence of each length.

    There is a fixed ``overhead`` per sequence, and attention doubles the cost of a token at a
    length of ``attention_span``. With the defaults, 2,048 is the cheapest length per token.
    """
    return {
        length: overhead + length * (1 + length / attention_span) for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Pack ``sizes`` into bins, returning each item's bin index and each bin's capacity.

    Items of equal size are placed in input order. Ties on fit go to the earlier bin. Ties on cost
    go to the larger capacity when opening a bin and to the smaller when downsizing.
    """
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    bin_ids = [0] * len(sizes)
    loads = []
    open_bins = []
    for item_idx in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item_idx]
        best_fit = bisect_left(open_bins, (size, 0))
        if best_fit < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit)
        else:
            free_space = next(cap for cap in by_unit_cost if cap >= size)
            bin_id = len(loads)
            loads.append(0)
        bin_ids[item_idx] = bin_id
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids, [next(cap for cap in by_cost if cap >= load) for load in loads]


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] | None = None,
    pool_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Tokenize and pack all texts, producing one row per sequence.

    Returns ``sequence_id, capacity, n_tokens`` and the unpadded ``token_ids``. Three parallel
    arrays describe the pieces in order: ``doc_ids``, ``doc_starts`` (each piece's token offset
    within its document) and ``piece_lengths``.

    Every document ends with the end-of-text token, so a null or empty text yields only that token.
    All rows are packed, including duplicates and rows with null ids. Unless there are duplicate
    rows, the result is independent of input order and partitioning.

    Args:
        costs: Cost of a sequence of each allowed length; see :func:`sequence_costs`.
        pool_bytes: Target bytes of text per pool, which bounds memory use per task.
    """
    costs = sequence_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive."
        )
    texts = select_id_and_text(documents, text_key()).withColumn(
        "text", sanitize_utf8("text")
    )
    n_pools = max(1, math.ceil(text_bytes(documents) / pool_bytes))
    bc_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    pieces = map_batches(
        texts,
        lambda batches: _tokenize_and_split(batches, bc_tokenizer.value, max(costs)),
        _PIECE_SCHEMA,
    )
    pool_id = F.pmod(
        F.xxhash64("doc_id", "text_key", "repeat", "start"), F.lit(n_pools)
    )
    pooled = pieces.withColumn("pool", pool_id).drop("repeat")
    id_type = tokenizer.id_type
    n_tasks = n_pools // _POOLS_PER_TASK
    return map_groups(
        pooled,
        ["pool"],
        lambda pool: _pack_pool(pool, costs, id_type),
        _SEQUENCE_SCHEMA,
        n_tasks,
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, max_len: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into pieces of at most ``max_len`` tokens.

    Duplicate rows get an occurrence number, which salts the hash to spread them across pools.
    """
    occurrences = Counter()
    for chunk in text_chunks(batches):
        encoded = [tokenizer.encode(text or "") for text in chunk["text"].to_pylist()]
        salts = []
        for row_key in zip(chunk["doc_id"].to_pylist(), chunk["text_key"].to_pylist()):
            salts.append(occurrences[row_key])
            occurrences[row_key] += 1
        lengths = np.array([len(tokens) for tokens in encoded])
        n_pieces = -(-lengths // max_len)
        doc_idx = np.repeat(np.arange(len(chunk)), n_pieces)
        start = max_len * concat_ranges(0, n_pieces)
        sizes = np.minimum(lengths[doc_idx] - start, max_len)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "text_key": chunk["text_key"].take(doc_idx),
                "repeat": np.array(salts)[doc_idx],
                "start": start,
                "tokens": RaggedArray.from_lengths(
                    np.concatenate(encoded), sizes
                ).to_binary(),
            }
        )


def _pack_pool(
    pieces: pa.Table, costs: Mapping[int, float], id_type: np.dtype
) -> pa.Table:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "text_key", "start")]
    )
    sizes = RaggedArray.from_binary(pieces["tokens"], id_type).lengths
    bin_ids, capacities = pack_best_fit(sizes.tolist(), costs)
    pieces = pieces.take(np.argsort(bin_ids, kind="stable"))
    tokens = RaggedArray.from_binary(pieces["tokens"], id_type)
    bin_offsets = lengths_to_offsets(np.bincount(bin_ids))
    sequences = RaggedArray(tokens.values.astype(np.int32), tokens.offsets[bin_offsets])
    return pa.table(
        {
            "sequence_id": (pieces["pool"][0].as_py() << 32)
            + np.arange(len(capacities)),
            "capacity": np.array(capacities, np.int32),
            "n_tokens": sequences.lengths.astype(np.int32),
            "doc_ids": RaggedArray(
                pieces["doc_id"].combine_chunks(), bin_offsets
            ).to_list(),
            "doc_starts": RaggedArray(
                pieces["start"].combine_chunks(), bin_offsets
            ).to_list(),
            "piece_lengths": RaggedArray(
                tokens.lengths.astype(np.int32), bin_offsets
            ).to_list(),
            "token_ids": sequences.to_list(),
        }
    )
