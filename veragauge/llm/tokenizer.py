"""Pretrained byte-level BPE tokenizer, loaded from a merge ranks file."""

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import tiktoken

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, symbols, whitespace.
_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
_DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Regex stack usage grows with the length of a whitespace run, so longer runs are encoded in chunks.
_MAX_RUN_LENGTH = 2**16


@dataclass(frozen=True)
class Tokenizer:
    """Tokenizer backed by a ``.tiktoken`` file's contents. The end-of-text id follows the last rank."""

    ranks: bytes

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load from ``path``, defaulting to ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR.")
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)).read_bytes()
        )

    def __reduce__(self):
        return type(self), (self.ranks,)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The tiktoken encoding, built lazily in the process that uses it."""
        lines = map(bytes.split, self.ranks.splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        return tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @property
    def end_of_text(self) -> int:
        """The token id that marks the end of a document."""
        return self.encoding.n_vocab

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.end_of_text)

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token ids and append :attr:`end_of_text`."""
        offsets = range(_MAX_RUN_LENGTH, len(text), _MAX_RUN_LENGTH)
        split_points = [
            offset
            for offset in offsets
            if text[offset - _MAX_RUN_LENGTH : offset].isspace()
        ]
        chunks = [
            self.encoding.encode_to_numpy(text[start:stop], disallowed_special=())
            for start, stop in zip([0, *split_points], [*split_points, len(text)])
        ]
        return np.concatenate(
            [*chunks, [self.end_of_text]], dtype=self.id_type, casting="unsafe"
        )
