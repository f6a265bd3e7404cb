"""Vectorized 64-bit hashing of words and word n-grams over the UTF-8 bytes of a batch."""

import numpy as np
import pyarrow as pa

from veragauge.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases ASCII and maps ``separators`` to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Word tokenization modes. Both treat all non-ASCII characters as word characters.
SPLIT_ON_WHITESPACE = _build_translation_table(b" \t\n\v\f\r")
SPLIT_ON_PUNCTUATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def hash_words(
    texts: pa.Array, translation_table: bytes = SPLIT_ON_WHITESPACE
) -> RaggedArray:
    """Return the word hashes of each text, in order. A null text produces an empty row."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    normalized = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))

    def hash_blocks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        blocks = uint64_view[offsets] & _LOW_BYTE_MASKS.take(bytes_left, mode="clip")
        return mix64(blocks + bytes_left.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    block_hashes = hash_blocks(
        starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
    )
    hashes[long_words] += RaggedArray.from_lengths(
        block_hashes, extra_block_counts
    ).sums()

    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
    return RaggedArray(hashes, np.searchsorted(starts, text_starts))


def hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete sliding window of ``ngram_size`` words."""
    count = max(len(words) - ngram_size + 1, 0)
    hashes = words[:count].copy()
    for offset in range(1, ngram_size):
        hashes *= GOLDEN_RATIO_64
        hashes += words[offset : offset + count]
    return hashes


def shingle_sets(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Return each row's sorted, distinct n-gram hashes, padding short non-empty rows to one n-gram."""
    padding = np.where(words.lengths > 0, np.maximum(ngram_size - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    lengths = words.lengths + padding
    counts = np.maximum(lengths - ngram_size + 1, 0)
    ngram_starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    shingles = RaggedArray.from_lengths(
        hash_ngrams(padded, ngram_size)[ngram_starts], counts
    )
    for row in np.split(shingles.values, shingles.offsets[1:-1]):
        row.sort()
    unique_idx = find_run_offsets(shingles.values, shingles.owners())[:-1]
    return RaggedArray(
        shingles.values[unique_idx], np.searchsorted(unique_idx, shingles.offsets)
    )
