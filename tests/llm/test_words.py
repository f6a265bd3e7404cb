"""Test the array helpers and word hashing against Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_tokenize
from veragauge.llm.arrays import bounded_slices, sort_hashes
from veragauge.llm.words import SPLIT_ON_PUNCTUATION, SPLIT_ON_WHITESPACE, hash_words

TEXT_FRAGMENTS = [*"aAb_0 \t\n\x00\x1c\x85\xa0,Éé🙂", "abcdefgh", "ABCDEFGH"]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@pytest.mark.parametrize(
    ("cut", "pattern"),
    [
        (SPLIT_ON_WHITESPACE, r"[^\x20\x09-\x0D]+"),
        (SPLIT_ON_PUNCTUATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_words_and_hashes_correspond_one_to_one(cut, pattern, texts):
    hashed = hash_words(pa.array(texts, pa.string()), cut)
    words = [reference_tokenize(text, pattern) for text in texts]
    assert hashed.lengths.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashed.values.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(hashed.values))


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
@settings(deadline=None)
def test_sort_hashes_is_exact_and_stable(values):
    sorted_hashes, indices = sort_hashes(np.array(values, np.uint64))
    assert sorted_hashes.tolist() == sorted(values)
    assert indices.tolist() == sorted(range(len(values)), key=values.__getitem__)


def test_oversized_item_gets_its_own_slice():
    slices = bounded_slices(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
