"""A byte-level BPE tokenizer read from a rank file, shipped to the tasks."""

from __future__ import annotations

import base64
import os

import numpy as np
import regex
import tiktoken

#: How the tokenizer's authors split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Longer runs of white space would exhaust the stack of the splitting pattern.
LONGEST_BLANK = 10_000


class ByteTokenizer:
    """Encodes texts and tells how many bytes each token covers.

    The ranks are read once where the object is made and pickled with it; each
    Python worker builds its encoder on first use."""

    def __init__(self, path: str | None = None):
        """``path``: a rank file; by default the 50k one in ``TOKENIZER_DIR``."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self._encoding = self._sizes = None

    def __getstate__(self):
        return {"ranks": self.ranks, "_encoding": None, "_sizes": None}

    @property
    def encoding(self) -> tiktoken.Encoding:
        if self._encoding is None:
            self._encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return self._encoding

    @property
    def sizes(self) -> np.ndarray:
        """The bytes of each token."""
        if self._sizes is None:
            self._sizes = np.zeros(max(self.ranks.values()) + 1, dtype=np.int64)
            for token, rank in self.ranks.items():
                self._sizes[rank] = len(token)
        return self._sizes

    def encode(self, text: str) -> list[int]:
        if len(text) <= LONGEST_BLANK:
            return self.encoding.encode_ordinary(text)
        # The pattern takes a run of blanks up to the last one before a word as one stretch.
        tokens, at = [], 0
        for run in regex.finditer(r"\s{%d,}" % LONGEST_BLANK, text):
            end = run.end() - (run.end() < len(text))
            tokens += self.encoding.encode_ordinary(text[at:run.start()])
            tokens += self.encoding._encode_single_piece(text[run.start():end])
            at = end
        return tokens + self.encoding.encode_ordinary(text[at:])

    def decode(self, tokens: list[int]) -> str:
        return self.encoding.decode_bytes(tokens).decode()

    def ends(self, text: str) -> np.ndarray:
        """The byte position after each token of the text."""
        return np.cumsum(self.sizes[self.encode(text)])
